"""Reference SQL (DuckDB dialect) for the furniture queries with an exact answer."""

# Hash of (seed 100, piece_id) in [0, 1): first 8 hex digits of MD5('100:<id>') over 2^32.
_U = "('0x' || substr(md5('100:' || piece_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"

FURNITURE_LABEL_INDEX_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM furniture_pieces), c AS (SELECT shape, count(*) AS n FROM p GROUP BY shape)
SELECT shape, CAST(row_number() OVER (ORDER BY n DESC, shape) - 1 AS DOUBLE) AS idx, n FROM c
"""

FURNITURE_STRATIFIED_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM furniture_pieces)
SELECT piece_id, shape,
  CASE WHEN {_U} < CASE shape WHEN 'table' THEN 0.8 WHEN 'chair' THEN 0.8 WHEN 'kids_chair' THEN 0.8 ELSE 0.0 END
       THEN 'train' ELSE 'test' END AS split
FROM p
"""

FURNITURE_SPLIT_EXCEPT_REMAINDER_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM furniture_pieces),
s AS (SELECT *, CASE WHEN {_U} < CASE shape WHEN 'table' THEN 0.8 WHEN 'chair' THEN 0.8
                                             WHEN 'kids_chair' THEN 0.8 ELSE 0.0 END
                THEN 'train' ELSE 'test' END AS split FROM p)
SELECT height, hand_rest, shape FROM s
EXCEPT
SELECT height, hand_rest, shape FROM s WHERE split = 'train'
"""

FURNITURE_HEIGHT_BY_SHAPE_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM furniture_pieces)
SELECT shape, count(*) AS pieces, sum(CASE WHEN height IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_heights,
  min(height) AS min_height, max(height) AS max_height, avg(height) AS mean_height
FROM p GROUP BY shape
"""

HAND_REST_ONE_HOT_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM furniture_pieces WHERE hand_rest IS NOT NULL),
c AS (SELECT hand_rest, count(*) AS n FROM p GROUP BY 1),
d AS (SELECT hand_rest, row_number() OVER (ORDER BY n DESC, hand_rest) - 1 AS idx,
        count(*) OVER () AS k FROM c)
SELECT p.piece_id, p.hand_rest, CAST(d.idx AS DOUBLE) AS idx,
  list_transform(range(d.k - 1), lambda i: CASE WHEN i = d.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM p JOIN d USING (hand_rest)
"""
