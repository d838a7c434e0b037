"""Reference SQL (DuckDB dialect) for the credit queries with an exact answer."""

# Hash of (seed 100, ID) in [0, 1): first 8 hex digits of MD5('100:<ID>') over 2^32.
_SPLIT = (
    "CASE WHEN ('0x' || substr(md5('100:' || ID::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < "
    "CASE default_payment_next_month WHEN 0 THEN 0.8 WHEN 1 THEN 0.8 ELSE 0.0 END THEN 'train' ELSE 'test' END"
)

CREDIT_TABLE_SQL = "SELECT * FROM credit_clients"

CREDIT_STRATIFIED_SPLIT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM credit_clients)
SELECT ID, default_payment_next_month, {_SPLIT} AS split FROM c
"""

CREDIT_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM credit_clients), s AS (SELECT *, {_SPLIT} AS split FROM c)
SELECT split, default_payment_next_month, count(*) AS n FROM s GROUP BY ALL
UNION ALL
SELECT 'all', default_payment_next_month, count(*) FROM s GROUP BY ALL
"""

CREDIT_PAYMENT_STATUS_COUNTS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM credit_clients)
SELECT pay_column, status, count(*) AS n FROM (
  SELECT pay_column, status FROM c
  UNPIVOT INCLUDE NULLS (status FOR pay_column IN (PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6))
) GROUP BY ALL
"""

# One row per client and step, from the earliest month to the latest.
CREDIT_STATUS_TRANSITIONS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM credit_clients),
moves AS (
  SELECT 'PAY_6' AS from_month, 'PAY_5' AS to_month, PAY_6 AS from_status, PAY_5 AS to_status FROM c
  UNION ALL SELECT 'PAY_5', 'PAY_4', PAY_5, PAY_4 FROM c
  UNION ALL SELECT 'PAY_4', 'PAY_3', PAY_4, PAY_3 FROM c
  UNION ALL SELECT 'PAY_3', 'PAY_2', PAY_3, PAY_2 FROM c
  UNION ALL SELECT 'PAY_2', 'PAY_0', PAY_2, PAY_0 FROM c
),
counted AS (SELECT from_month, to_month, from_status, to_status, count(*) AS n FROM moves GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY from_month, from_status) AS share FROM counted
"""
