"""Reference SQL (DuckDB) for streaming jobs whose final result is exact, over the change log as a view."""

WHOLE_TRANSACTIONS = """
WITH named AS (
  SELECT coalesce(CASE WHEN json_valid("transaction") THEN json_extract_string("transaction", '$.id') END, source.gtid) AS tx,
         coalesce(CASE WHEN json_valid("transaction") THEN TRY_CAST(json_extract("transaction", '$.total_order') AS BIGINT) END, 0) AS total_order,
         source.file AS f, source.pos AS p, source."row" AS r, ts_ms
  FROM change_log WHERE op IN ('c', 'r', 'u', 'd')
),
changes AS (SELECT tx, f, p, r, min(ts_ms) AS arrival, arg_min(total_order, ts_ms) AS total_order FROM named WHERE tx IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, ROW_NUMBER() OVER w AS n, max(total_order) OVER (w ROWS UNBOUNDED PRECEDING) AS highest, LEAD(arrival) OVER w AS next_arrival
  FROM changes WINDOW w AS (PARTITION BY tx ORDER BY arrival, f, p, r)
),
complete AS (
  SELECT tx, min(n) AS released, min(arrival) AS completed_ts FROM placed
  WHERE n >= highest AND (next_arrival IS NULL OR next_arrival > arrival + INTERVAL 24 HOURS) GROUP BY tx
)
SELECT tx AS transaction_id, coalesce(any_value(c.released), 0) AS released, any_value(c.completed_ts) AS completed_ts, count(*) - coalesce(any_value(c.released), 0) AS withheld
FROM placed LEFT JOIN complete c USING (tx) GROUP BY tx
"""

TRADES_AFTER_PRICE_CHANGE = """
WITH rows AS (
  SELECT source."table" AS source_table, op, source.ts_ms AS moment, CASE WHEN json_valid("after") THEN "after" END AS a, CASE WHEN json_valid("before") THEN "before" END AS b,
         CASE WHEN json_valid(key) AND json_type(key, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(key, '$.id') AS BIGINT) END AS id
  FROM change_log
),
trades_made AS (
  SELECT DISTINCT id AS trade_id, CAST(json_extract(a, '$.listing_id') AS BIGINT) AS listing_id, moment AS trade_ts
  FROM rows WHERE source_table = 'trades' AND op = 'c' AND id IS NOT NULL AND moment IS NOT NULL AND json_type(a, '$.listing_id') IN ('BIGINT', 'UBIGINT')
),
changes AS (
  SELECT DISTINCT id, moment AS change_ts, CAST(json_extract(b, '$.price') AS DOUBLE) AS old_price, CAST(json_extract(a, '$.price') AS DOUBLE) AS new_price
  FROM rows WHERE source_table = 'listings' AND op = 'u' AND id IS NOT NULL AND moment IS NOT NULL
    AND json_type(a, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(b, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT trade_id, listing_id, trade_ts, change_ts, old_price, new_price
FROM trades_made JOIN changes ON listing_id = changes.id AND trade_ts BETWEEN change_ts AND change_ts + INTERVAL 1 HOUR
WHERE old_price <> new_price
"""
