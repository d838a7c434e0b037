"""Reference SQL (DuckDB dialect) for the survey queries that have an exact answer.

Each constant states, independently of the Spark code, what one query returns
over the survey tables registered as views under their own names. The test
suite runs both and compares them.
"""

# Non-blank lines once per line_id, cut at commas, cleaned, with validity and reason.
CLEAN_RECORDS_CTE = r"""
once AS (
  SELECT DISTINCT line_id, batch, file, line_no, line
  FROM census_lines WHERE trim(line, ' ') <> ''
),
parsed AS (
  SELECT line_id, batch, file, line_no, line, string_split(line, ',') AS p FROM once
),
clean AS (
  SELECT line_id, batch, file, line_no, line, len(p) AS pieces,
    TRY_CAST(ltrim(p[1], ' ') AS DOUBLE) AS "age",
    ltrim(p[2], ' ') AS "workclass",
    TRY_CAST(ltrim(p[3], ' ') AS DOUBLE) AS "fnlwgt",
    ltrim(p[4], ' ') AS "education",
    TRY_CAST(ltrim(p[5], ' ') AS DOUBLE) AS "education-num",
    ltrim(p[6], ' ') AS "marital-status",
    ltrim(p[7], ' ') AS "occupation",
    ltrim(p[8], ' ') AS "relationship",
    ltrim(p[9], ' ') AS "race",
    ltrim(p[10], ' ') AS "sex",
    TRY_CAST(ltrim(p[11], ' ') AS DOUBLE) AS "capital-gain",
    TRY_CAST(ltrim(p[12], ' ') AS DOUBLE) AS "capital-loss",
    TRY_CAST(ltrim(p[13], ' ') AS DOUBLE) AS "hours-per-week",
    ltrim(p[14], ' ') AS "native-country",
    replace(ltrim(p[15], ' '), '.', '') AS "label"
  FROM parsed
),
checked AS (
  SELECT *,
    (pieces = 15 AND "age" IS NOT NULL AND "fnlwgt" IS NOT NULL AND "education-num" IS NOT NULL
     AND "capital-gain" IS NOT NULL AND "capital-loss" IS NOT NULL AND "hours-per-week" IS NOT NULL
     AND coalesce("label" IN ('<=40K', '>40K'), false)) AS valid
  FROM clean
),
records AS (SELECT * FROM checked WHERE valid),
train AS (SELECT * FROM records WHERE batch = 'train')
"""

PARSE_CENSUS_LINES_SQL = r"""
WITH once AS (
  SELECT DISTINCT line_id, batch, file, line FROM census_lines WHERE trim(line, ' ') <> ''
), parsed AS (SELECT line_id, batch, file, string_split(line, ',') AS p FROM once)
SELECT line_id, batch, file,
  p[1] AS _c0, p[2] AS _c1, p[3] AS _c2, p[4] AS _c3, p[5] AS _c4, p[6] AS _c5, p[7] AS _c6,
  p[8] AS _c7, p[9] AS _c8, p[10] AS _c9, p[11] AS _c10, p[12] AS _c11, p[13] AS _c12,
  p[14] AS _c13, p[15] AS _c14
FROM parsed
"""

QUARANTINED_LINES_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT line_id, batch, file, line_no,
  CASE WHEN line LIKE '|%' OR line LIKE '#%' THEN 'note'
       WHEN pieces <> 15 THEN 'field_count'
       WHEN "age" IS NULL OR "fnlwgt" IS NULL OR "education-num" IS NULL OR "capital-gain" IS NULL
            OR "capital-loss" IS NULL OR "hours-per-week" IS NULL THEN 'bad_number'
       ELSE 'bad_label' END AS reason,
  CAST(pieces AS INTEGER) AS pieces
FROM checked WHERE NOT valid
"""

ROW_COUNTS_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
, raw AS (SELECT batch, count(*) AS rows, count(DISTINCT line_id) AS line_ids FROM census_lines GROUP BY batch),
blank AS (SELECT batch, count(DISTINCT line_id) AS blank FROM census_lines WHERE trim(line, ' ') = '' GROUP BY batch),
rec AS (SELECT batch, sum(CASE WHEN valid THEN 1 ELSE 0 END) AS records,
               sum(CASE WHEN valid THEN 0 ELSE 1 END) AS quarantined FROM checked GROUP BY batch)
SELECT raw.batch, raw.rows, raw.line_ids, coalesce(blank.blank, 0)::BIGINT AS blank,
  coalesce(rec.records, 0)::BIGINT AS records, coalesce(rec.quarantined, 0)::BIGINT AS quarantined
FROM raw LEFT JOIN blank USING (batch) LEFT JOIN rec USING (batch)
"""

CLASS_BALANCE_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
, c AS (SELECT batch, "label" AS label, count(*) AS n FROM records GROUP BY ALL)
SELECT batch, label, n, n / sum(n) OVER (PARTITION BY batch) AS share FROM c
"""

# Running class counts of the stream equal the batch counts once every line is in.
STREAM_CLASS_COUNTS_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT batch, "label" AS label, count(*) AS n FROM records GROUP BY ALL
"""

# The survey fields by position in a line, with their kind (the codebook).
_FIELDS = (
    (1, "age", "continuous"), (2, "workclass", "categorical"), (3, "fnlwgt", "continuous"),
    (4, "education", "categorical"), (5, "education-num", "continuous"), (6, "marital-status", "categorical"),
    (7, "occupation", "categorical"), (8, "relationship", "categorical"), (9, "race", "categorical"),
    (10, "sex", "categorical"), (11, "capital-gain", "continuous"), (12, "capital-loss", "continuous"),
    (13, "hours-per-week", "continuous"), (14, "native-country", "categorical"), (15, "label", "label"),
)


def _field_struct(pos: int, name: str, kind: str) -> str:
    text = f"ltrim(p[{pos}], ' ')"
    if kind == "continuous":
        value = f"CAST(TRY_CAST({text} AS DOUBLE) + 0.0 AS VARCHAR)"
    elif kind == "label":
        value = f"replace({text}, '.', '')"
    else:
        value = text
    return f"{{'field': '{name}', 'text': {text}, 'value': {value}}}"


DATA_QUALITY_SQL = r"""
WITH once AS (
  SELECT DISTINCT line_id, batch, line FROM census_lines WHERE trim(line, ' ') <> ''
), parsed AS (SELECT batch, string_split(line, ',') AS p FROM once),
long AS (
  SELECT batch, f.field, f.text, f.value FROM (
    SELECT batch, unnest([""" + ", ".join(_field_struct(*f) for f in _FIELDS) + r"""]) AS f FROM parsed
  )
)
SELECT batch, field, count(*) AS n,
  sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END)::BIGINT AS nulls,
  sum(CASE WHEN text = '?' THEN 1 ELSE 0 END)::BIGINT AS unknown,
  count(DISTINCT value) AS distinct_values
FROM long GROUP BY batch, field
"""

TRAIN_TEST_OVERLAP_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
, keyed AS (
  SELECT line_id, batch, "label" AS label,
    ("age", "workclass", "fnlwgt", "education", "education-num", "marital-status", "occupation",
     "relationship", "race", "sex", "capital-gain", "capital-loss", "hours-per-week", "native-country") AS k
  FROM records
)
SELECT t.line_id, count(DISTINCT r.line_id) AS train_matches, bool_or(r.label = t.label) AS same_label
FROM keyed t JOIN keyed r ON t.k = r.k AND r.batch = 'train'
WHERE t.batch = 'test'
GROUP BY t.line_id
"""

NUMERIC_SUMMARY_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
, long AS (
  SELECT batch, "label" AS label, field, value FROM records
  UNPIVOT (value FOR field IN ("age", "fnlwgt", "education-num", "capital-gain", "capital-loss", "hours-per-week"))
)
SELECT batch, label, field, count(*) AS n, avg(value) AS mean, min(value) AS min_value,
  max(value) AS max_value, stddev_samp(value) AS stddev
FROM long GROUP BY ALL
"""

AGE_VALUE_COUNTS_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT "age" AS age, count(*) AS n FROM train GROUP BY 1 ORDER BY 1
"""

_CATEGORICAL_LONG = r"""
, long AS (
  SELECT line_id, batch, "label" AS label, field, value FROM records
  UNPIVOT (value FOR field IN ("workclass", "education", "marital-status", "occupation", "relationship",
                               "race", "sex", "native-country"))
)
"""

FIELD_VALUE_COUNTS_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + r"""
SELECT field, value, count(*) AS n FROM long WHERE batch = 'train' GROUP BY ALL
UNION ALL
SELECT 'label', "label", count(*) FROM train GROUP BY ALL
"""

DISTINCT_VALUES_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + r"""
, d AS (SELECT DISTINCT field, value FROM long WHERE batch = 'train')
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position FROM d
"""

CATEGORY_MAPPING_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + r"""
, c AS (
  SELECT field, value, count(*) AS n FROM long WHERE batch = 'train' GROUP BY ALL
  UNION ALL
  SELECT 'label', "label", count(*) FROM train GROUP BY ALL
)
SELECT field, value,
  CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n
FROM c
"""

INCOME_RATE_BY_VALUE_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + r"""
SELECT field, value, count(*) AS n, sum(CASE WHEN label = '>40K' THEN 1 ELSE 0 END)::BIGINT AS high,
  sum(CASE WHEN label = '>40K' THEN 1 ELSE 0 END) / count(*) AS high_share
FROM long WHERE batch = 'train' GROUP BY ALL
"""

_REQUESTS_LONG = r"""
, req AS (SELECT DISTINCT * FROM census_requests),
req_long AS (
  SELECT request_id, field, value FROM (
    SELECT request_id, workclass AS "workclass", education AS "education", marital_status AS "marital-status",
      occupation AS "occupation", relationship AS "relationship", race AS "race", sex AS "sex",
      native_country AS "native-country"
    FROM req)
  UNPIVOT INCLUDE NULLS (value FOR field IN ("workclass", "education", "marital-status", "occupation",
                                             "relationship", "race", "sex", "native-country"))
)
"""

CATEGORY_DRIFT_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + _REQUESTS_LONG + r"""
, src AS (
  SELECT batch AS source, field, value FROM long
  UNION ALL SELECT 'request', field, value FROM req_long WHERE value IS NOT NULL
),
c AS (
  SELECT field, value,
    sum(CASE WHEN source = 'train' THEN 1 ELSE 0 END) AS a,
    sum(CASE WHEN source = 'test' THEN 1 ELSE 0 END) AS b,
    sum(CASE WHEN source = 'request' THEN 1 ELSE 0 END) AS r
  FROM src GROUP BY ALL
)
SELECT field, value,
  coalesce(a / nullif(sum(a) OVER (PARTITION BY field), 0), 0.0) AS train_share,
  coalesce(b / nullif(sum(b) OVER (PARTITION BY field), 0), 0.0) AS test_share,
  coalesce(r / nullif(sum(r) OVER (PARTITION BY field), 0), 0.0) AS request_share
FROM c
"""

MAX_BINS_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + r"""
SELECT field, count(DISTINCT value) AS n_values, count(DISTINCT value) + 1 AS bins_needed
FROM long WHERE batch = 'train' AND field NOT IN ('relationship') GROUP BY field
"""

FEATURE_SLOTS_SQL = r"""
WITH f AS (
  SELECT position, name, kind FROM census_fields
  WHERE kind <> 'label' AND name NOT IN ('fnlwgt', 'education-num', 'relationship')
)
SELECT CAST(row_number() OVER (ORDER BY CASE kind WHEN 'categorical' THEN 0 ELSE 1 END, position) - 1 AS INTEGER) AS slot,
  name AS field, kind
FROM f
"""

UNSEEN_CATEGORIES_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + _REQUESTS_LONG + r"""
, seen AS (SELECT DISTINCT field, value FROM long WHERE batch = 'train')
SELECT r.field, r.value, count(DISTINCT r.request_id) AS requests
FROM req_long r WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.field = r.field AND s.value = r.value)
GROUP BY ALL
"""

REQUEST_VOLUME_HOURLY_SQL = r"""
SELECT client, date_trunc('hour', requested_at) AS window_start, count(DISTINCT request_id) AS requests
FROM census_requests GROUP BY ALL
"""

# Model features: categorical (dictionary index, unseen or null -> k) then continuous.
_MODEL_CATEGORICAL = ("workclass", "education", "marital-status", "occupation", "race", "sex", "native-country")
_MODEL_CONTINUOUS = ("age", "capital-gain", "capital-loss", "hours-per-week")

_DICTIONARIES = r"""
, counts AS (SELECT field, value, count(*) AS n FROM long WHERE batch = 'train' GROUP BY ALL),
dict AS (
  SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) - 1 AS idx,
    count(*) OVER (PARTITION BY field) AS k
  FROM counts
),
sizes AS (SELECT DISTINCT field, k FROM dict)
"""


def _vector_sql(source: str, key: str, column_of, extra_select: str, extra_from: str) -> str:
    joins, slots = [], []
    for i, f in enumerate(_MODEL_CATEGORICAL):
        joins.append(
            f"LEFT JOIN dict d{i} ON d{i}.field = '{f}' AND d{i}.value = s.\"{column_of(f)}\" "
            f"JOIN sizes k{i} ON k{i}.field = '{f}'"
        )
        slots.append(f"coalesce(d{i}.idx, k{i}.k)")
    slots += [f's."{column_of(f)}"' for f in _MODEL_CONTINUOUS]
    return (
        f"SELECT s.{key}{extra_select}, CAST([{', '.join(slots)}] AS DOUBLE[]) AS features\n"
        f"FROM {source} s {' '.join(joins)}{extra_from}"
    )


FEATURE_VECTORS_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + _DICTIONARIES + r"""
, labels AS (
  SELECT "label" AS value, row_number() OVER (ORDER BY count(*) DESC, "label") - 1 AS idx FROM train GROUP BY 1
)
SELECT line_id, batch, features, indexedLabel FROM (
""" + _vector_sql(
    "records", "line_id", lambda f: f,
    ", s.batch, CAST(coalesce(l.idx, (SELECT count(*) FROM labels)) AS DOUBLE) AS indexedLabel",
    " LEFT JOIN labels l ON l.value = s.\"label\"",
) + "\n)"

REQUEST_FEATURE_VECTORS_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + _DICTIONARIES + r"""
, req AS (
  SELECT DISTINCT * FROM census_requests
  WHERE age IS NOT NULL AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
)
""" + _vector_sql("req", "request_id", lambda f: f.replace("-", "_"), "", "")

REQUESTS_REJECTED_SQL = r"""
WITH req AS (SELECT DISTINCT * FROM census_requests)
SELECT request_id, client,
  CASE WHEN age IS NULL THEN 'missing age'
       WHEN capital_gain IS NULL THEN 'missing capital-gain'
       WHEN capital_loss IS NULL THEN 'missing capital-loss'
       ELSE 'missing hours-per-week' END AS reason
FROM req
WHERE age IS NULL OR capital_gain IS NULL OR capital_loss IS NULL OR hours_per_week IS NULL
"""

POPULATION_ESTIMATES_SQL = "WITH " + CLEAN_RECORDS_CTE + r"""
, sums AS (
  SELECT education, sex, count(*) AS records, sum(fnlwgt) AS people,
    coalesce(sum(fnlwgt) FILTER (label = '>40K'), 0.0) AS high_people
  FROM records GROUP BY CUBE (education, sex) HAVING count(*) > 0
)
SELECT *, high_people / nullif(people, 0) AS high_share FROM sums
"""

SPELLING_VARIANTS_SQL = "WITH " + CLEAN_RECORDS_CTE + _CATEGORICAL_LONG + _REQUESTS_LONG + r"""
, c AS (
  SELECT field, value, count(*) AS n
  FROM (SELECT field, value FROM long UNION ALL SELECT field, value FROM req_long WHERE value IS NOT NULL)
  GROUP BY ALL
), s AS (
  SELECT *, first_value(value) OVER best AS standard, first_value(n) OVER best AS standard_n
  FROM c WINDOW best AS (PARTITION BY field, lower(trim(value, E' \t\n\r\x0b\x0c')) ORDER BY n DESC, value)
)
SELECT field, value, standard, n, standard_n FROM s WHERE value <> standard
"""
