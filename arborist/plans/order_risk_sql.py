"""Reference SQL (DuckDB dialect) for the order-risk queries.

The tree trained on the planted label reproduces the planted rule, so the
rule itself, written as a CASE, is the reference for its predictions.
"""

ORDER_RISK_TABLE_SQL = r"""
SELECT o_orderkey AS id, c_mktsegment AS segment, o_orderpriority AS priority, n_name AS nation,
  CAST(floor(o_totalprice / 25000) AS DOUBLE) AS price_band,
  CAST(floor(c_acctbal / 1000) AS DOUBLE) AS balance_band,
  CAST(year(o_orderdate) AS DOUBLE) AS order_year,
  CASE WHEN coalesce((o_totalprice >= 250000 AND c_mktsegment IN ('AUTOMOBILE', 'BUILDING'))
                     OR (o_orderpriority = '1-URGENT' AND c_acctbal >= 5000), false)
       THEN 'high' ELSE 'low' END AS planted,
  CASE WHEN o_orderkey % 20 = 0 THEN
         CASE WHEN coalesce((o_totalprice >= 250000 AND c_mktsegment IN ('AUTOMOBILE', 'BUILDING'))
                            OR (o_orderpriority = '1-URGENT' AND c_acctbal >= 5000), false)
              THEN 'low' ELSE 'high' END
       ELSE CASE WHEN coalesce((o_totalprice >= 250000 AND c_mktsegment IN ('AUTOMOBILE', 'BUILDING'))
                               OR (o_orderpriority = '1-URGENT' AND c_acctbal >= 5000), false)
                 THEN 'high' ELSE 'low' END END AS label
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
"""

# Hash of (seed 100, id) in [0, 1): first 8 hex digits of MD5('100:<id>') over 2^32.
_SPLIT = "CASE WHEN ('0x' || substr(md5('100:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END"

ORDER_RISK_SPLIT_COUNTS_SQL = f"""
WITH t AS ({ORDER_RISK_TABLE_SQL}), s AS (SELECT *, {_SPLIT} AS split FROM t)
SELECT split, count(*) AS rows, sum(id)::BIGINT AS id_sum FROM s GROUP BY split
"""

ORDER_RISK_CONFUSION_SQL = f"""
WITH t AS ({ORDER_RISK_TABLE_SQL}), s AS (SELECT *, {_SPLIT} AS split FROM t),
test AS (SELECT label, planted FROM s WHERE split = 'test'),
pairs AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES ('high'), ('low')) a(v), (VALUES ('high'), ('low')) p(v))
SELECT actual, predicted, (SELECT count(*) FROM test WHERE label = actual AND planted = predicted) AS n FROM pairs
"""

ORDER_RISK_STUMP_SQL = f"""
WITH t AS ({ORDER_RISK_TABLE_SQL}), s AS (SELECT *, {_SPLIT} AS split FROM t),
r AS (SELECT price_band, label FROM s WHERE split = 'train' AND segment IN ('AUTOMOBILE', 'BUILDING')
      AND price_band IS NOT NULL),
b AS (SELECT price_band, count(*) AS n, sum(CASE WHEN label = 'high' THEN 1 ELSE 0 END) AS h FROM r GROUP BY 1),
c AS (SELECT price_band, lead(price_band) OVER (ORDER BY price_band) AS nxt,
        sum(n) OVER (ORDER BY price_band) AS nl, sum(h) OVER (ORDER BY price_band) AS hl,
        sum(n) OVER () AS nt, sum(h) OVER () AS ht FROM b),
g AS (SELECT (price_band + nxt) / 2 AS threshold,
        (1 - (ht/nt)*(ht/nt) - (1-ht/nt)*(1-ht/nt))
        - (nl/nt) * (1 - (hl/nl)*(hl/nl) - (1-hl/nl)*(1-hl/nl))
        - ((nt-nl)/nt) * (1 - ((ht-hl)/(nt-nl))*((ht-hl)/(nt-nl)) - (1-(ht-hl)/(nt-nl))*(1-(ht-hl)/(nt-nl))) AS gain
      FROM c WHERE nxt IS NOT NULL)
SELECT 'price_band' AS feature, threshold, gain FROM g ORDER BY gain DESC, threshold ASC LIMIT 1
"""
