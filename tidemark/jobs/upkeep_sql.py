"""Reference SQL (DuckDB) for the jobs in ``upkeep.py``, over the source tables as views."""

from tidemark.jobs.changes_sql import _ROWS, _STORED, _TYPES, _typed

# Rows that can change a record and have a place in the log.
_PLACED = _ROWS + """,
placed AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY source_table, id
    ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST, op DESC, source_ts_ms DESC NULLS LAST, "after" DESC NULLS LAST
  ) AS from_last
  FROM rows
  WHERE op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND source_file IS NOT NULL AND source_pos IS NOT NULL
    AND (op = 'd' OR after_obj)
)"""


def _last_images(table: str) -> str:
    columns = ", ".join(_typed(c, "aj", t) + f' AS "{c}"' for c, t in _TYPES[table] if c != "id")
    return f"SELECT id, {columns}, source_file, source_pos, source_row FROM placed WHERE source_table = '{table}' AND from_last = 1 AND op <> 'd'"


def _unchanged(table: str) -> str:
    return f"SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM placed WHERE source_table = '{table}')"


# The last change in log order decides, whenever it arrived.
LISTINGS_SINCE_MARK = "WITH" + _PLACED + f""",
now AS (
  SELECT *, NULL AS source_file, NULL AS source_pos, NULL AS source_row FROM ({_unchanged("listings")})
  UNION ALL {_last_images("listings")}
)
SELECT *, (SELECT max(ts_ms) FROM change_log) AS next_mark FROM now
"""

SELLER_SALES = "WITH" + _PLACED + f""",
now AS ({_unchanged("trades")} UNION ALL BY NAME SELECT * EXCLUDE (source_file, source_pos, source_row) FROM ({_last_images("trades")}))
SELECT seller_id, CAST(timezone('UTC', created) AS DATE) AS sale_day, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, CAST(sum(fee) AS DECIMAL(38, 2)) AS fee
FROM now WHERE status = 'completed' GROUP BY ALL
"""

ERASED_HISTORY = "WITH" + _PLACED + """,
ends AS (
  SELECT id, op, rank() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST) AS place
  FROM placed WHERE source_table = 'members'
),
marked AS (
  SELECT *, coalesce(source_table = 'members' AND id IN (SELECT id FROM ends WHERE place = 1 AND op = 'd'), false) AS gone,
         '{"id":' || id || '}' AS stub
  FROM rows
)
SELECT key, CASE WHEN gone AND "before" IS NOT NULL THEN stub ELSE "before" END AS "before",
       CASE WHEN gone AND "after" IS NOT NULL THEN stub ELSE "after" END AS "after",
       op, ts_ms, "transaction", database_name, ddl,
       CASE WHEN gone THEN struct_update(source, query := NULL::VARCHAR) ELSE source END AS source
FROM marked
"""

RECENT_CHANGE_DAYS = "WITH" + _STORED + """,
kept AS (SELECT *, coalesce(ingest_day >= DATE '2025-03-02', true) AS keep FROM per_day)
SELECT changelog_table, count(*) FILTER (keep) AS days_kept, count(*) FILTER (NOT keep) AS days_dropped,
       CAST(coalesce(sum(events) FILTER (keep), 0) AS BIGINT) AS events_kept, min(ingest_day) FILTER (keep) AS oldest_day
FROM kept GROUP BY changelog_table
"""

_EXCLUDED = {"members": ("password_hash", "phone"), "listings": (), "trades": ("card_token",)}
_MARK = "TIMESTAMPTZ '2025-03-30 00:00:00+00'"


def _copy(table: str, arrived: str) -> str:
    """(id, v): a table's rows without excluded columns after the changes that fulfil a condition."""
    types = {c: t for c, t in _TYPES[table] if c != "id" and c not in _EXCLUDED[table]}
    stored = ", ".join(f'"{c}" := "{c}"' for c in types)
    image = ", ".join(f'"{c}" := ' + _typed(c, "aj", t) for c, t in types.items())
    return f"""(
  WITH last AS (
    SELECT * FROM placed WHERE source_table = '{table}' AND {arrived}
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST, op DESC, source_ts_ms DESC NULLS LAST, "after" DESC NULLS LAST) = 1
  )
  SELECT id, struct_pack({stored}) AS v FROM {table} WHERE id NOT IN (SELECT id FROM last)
  UNION ALL SELECT id, struct_pack({image}) FROM last WHERE op <> 'd'
)"""


# Each table's copy as of the mark, held against its copy after all changes.
CURRENT_TABLES_REFRESHED = "WITH" + _PLACED + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(b.id) AS rows, count_if(a.id IS NULL) AS inserted, count_if(a.v IS DISTINCT FROM b.v AND a.id IS NOT NULL AND b.id IS NOT NULL) AS updated,
       count_if(b.id IS NULL) AS deleted, (SELECT max(ts_ms) FROM change_log) AS next_mark
FROM {_copy(table, f"ts_ms <= {_MARK}")} a FULL JOIN {_copy(table, "true")} b ON a.id = b.id
"""
    for table in _EXCLUDED
)

# Sampled members, what they own, and what that refers to: listings first, then members.
MARKETPLACE_SAMPLE = """
WITH s AS (SELECT id FROM members WHERE id % 100 = 7),
l AS (SELECT id, seller_id FROM listings WHERE seller_id IN (FROM s)),
t AS (SELECT id, listing_id, buyer_id, seller_id FROM trades WHERE buyer_id IN (FROM s) OR seller_id IN (FROM s)),
rl AS (SELECT id, seller_id FROM listings WHERE id IN (SELECT listing_id FROM t) AND id NOT IN (SELECT id FROM l)),
rm AS (
  SELECT id FROM members WHERE id NOT IN (FROM s)
  AND id IN (SELECT seller_id FROM l UNION SELECT seller_id FROM rl UNION SELECT buyer_id FROM t UNION SELECT seller_id FROM t)
)
SELECT 'members' AS table_name, id, 'sampled' AS reason FROM s
UNION ALL SELECT 'listings', id, 'owned' FROM l UNION ALL SELECT 'trades', id, 'owned' FROM t
UNION ALL SELECT 'listings', id, 'referenced' FROM rl UNION ALL SELECT 'members', id, 'referenced' FROM rm
"""
