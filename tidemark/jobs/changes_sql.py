"""Reference SQL (DuckDB) for the change-log jobs in ``changes.py``.

Each constant states a job's result directly over the source tables,
registered as views under their table names; the tests compare the Spark
jobs with them.  Images and keys are inspected with DuckDB's JSON
functions; days are UTC.
"""

# Change rows with their record id and log position, and a validity flag.
_ROWS = """
rows AS (
  SELECT c.*,
         c.source."table" AS source_table, c.source.file AS source_file,
         c.source.pos AS source_pos, c.source."row" AS source_row,
         c.source.ts_ms AS source_ts_ms,
         CASE WHEN json_type(CASE WHEN json_valid(c.key) THEN c.key END) = 'OBJECT'
                   AND json_type(CASE WHEN json_valid(c.key) THEN c.key END, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(CASE WHEN json_valid(c.key) THEN c.key END, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_valid(c."after") THEN c."after" END AS aj,
         CASE WHEN json_valid(c."before") THEN c."before" END AS bj,
         coalesce(json_type(CASE WHEN json_valid(c."after") THEN c."after" END) = 'OBJECT', false) AS after_obj,
         coalesce(json_type(CASE WHEN json_valid(c."before") THEN c."before" END) = 'OBJECT', false) AS before_obj
  FROM change_log c
),
valid AS (
  SELECT * FROM rows
  WHERE op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND source_table IS NOT NULL
    AND source_file IS NOT NULL AND source_pos IS NOT NULL
    AND (op NOT IN ('c', 'r', 'u') OR after_obj)
    AND (op NOT IN ('u', 'd') OR before_obj)
)"""

# One row per event; the earliest-arriving copy supplies op and commit time.
_EVENTS = _ROWS + """,
events AS (
  SELECT source_table, id, source_file, source_pos, source_row,
         arg_min(op, ts_ms) AS op, arg_min(source_ts_ms, ts_ms) AS source_ts_ms,
         min(ts_ms) AS first_ts_ms, count(*) AS copies
  FROM valid GROUP BY ALL
)"""

DEDUPE_CHANGE_EVENTS = "WITH" + _EVENTS + """
SELECT source_table, id, source_file, source_pos, source_row, op, source_ts_ms, first_ts_ms, copies FROM events
"""

CHANGES_PER_TABLE_DAY = "WITH" + _EVENTS + """
SELECT source_table, CAST(timezone('UTC', source_ts_ms) AS DATE) AS change_day, op, count(*) AS events
FROM events WHERE source_ts_ms IS NOT NULL GROUP BY ALL
"""

DUPLICATE_DELIVERY_SUMMARY = "WITH" + _ROWS + """,
per_event AS (
  SELECT source_table, id, source_file, source_pos, source_row, count(*) AS n,
         count(DISTINCT (key, "before", "after", op, ts_ms, "transaction", database_name, ddl, source)) AS d
  FROM valid GROUP BY ALL
)
SELECT source_table, CAST(sum(n) AS BIGINT) AS rows, count(*) AS events,
       CAST(sum(n - d) AS BIGINT) AS exact_repeats,
       CAST(sum(n) - count(*) - sum(n - d) AS BIGINT) AS redeliveries,
       max(n) AS max_copies
FROM per_event GROUP BY source_table
"""

LATEST_IMAGE_PER_KEY = "WITH" + _ROWS + """,
last AS (
  SELECT source_table, id,
         arg_max(op, (source_file, source_pos, source_row, op, source_ts_ms, "after")) AS last_op,
         arg_max(source_ts_ms, (source_file, source_pos, source_row, op, source_ts_ms, "after")) AS source_ts_ms,
         arg_max("after", (source_file, source_pos, source_row, op, source_ts_ms, "after")) AS "after"
  FROM valid GROUP BY ALL
)
SELECT * FROM last WHERE last_op <> 'd'
"""

DELETED_KEYS = "WITH" + _ROWS + """,
last AS (
  SELECT source_table, id,
         arg_max(op, (source_file, source_pos, source_row, op, source_ts_ms, "before")) AS op,
         arg_max(source_ts_ms, (source_file, source_pos, source_row, op, source_ts_ms, "before")) AS deleted_at,
         arg_max("before", (source_file, source_pos, source_row, op, source_ts_ms, "before")) AS "before"
  FROM valid GROUP BY ALL
)
SELECT source_table, id, deleted_at, "before" FROM last WHERE op = 'd'
"""

HOT_KEYS_TOP_K = "WITH" + _EVENTS + """,
per AS (SELECT source_table, id, count(*) AS events FROM events GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_table ORDER BY events DESC, id) AS INTEGER) AS rank
  FROM per
)
SELECT source_table, rank, id, events FROM ranked WHERE rank <= 10
"""

LATE_CHANGE_EVENTS = "WITH" + _EVENTS + """
SELECT source_table, id, source_file, source_pos, source_row, source_ts_ms, first_ts_ms,
       (epoch_us(first_ts_ms) - epoch_us(source_ts_ms)) / 1e6 AS lag_seconds
FROM events
WHERE source_ts_ms IS NOT NULL AND (epoch_us(first_ts_ms) - epoch_us(source_ts_ms)) / 1e6 > 3600
"""

DDL_HISTORY = """
SELECT source."table" AS source_table, source.ts_ms AS source_ts_ms, ddl,
       arg_min(database_name, ts_ms) AS database_name,
       upper(regexp_extract(ddl, '^\\s*(\\S+)', 1)) AS kind,
       min(ts_ms) AS first_ts_ms
FROM change_log WHERE ddl IS NOT NULL GROUP BY 1, 2, 3
"""

TRANSACTION_SIZES = "WITH" + _ROWS + """,
ev AS (
  SELECT source_table, id, source_file, source_pos, source_row,
         min(json_extract_string(CASE WHEN json_valid("transaction") THEN "transaction" END, '$.id')) AS transaction_id,
         arg_min(source_ts_ms, ts_ms) AS source_ts_ms
  FROM valid GROUP BY ALL
),
tx AS (SELECT * FROM ev)
SELECT transaction_id, count(*) AS events, list_sort(list(DISTINCT source_table)) AS tables,
       min(source_ts_ms) AS first_ts, max(source_ts_ms) AS last_ts
FROM tx WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

OUT_OF_ORDER_EVENTS = "WITH" + _EVENTS + """,
w AS (
  SELECT *, max(first_ts_ms) OVER (PARTITION BY source_table, id ORDER BY source_file, source_pos, source_row
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms
  FROM events
)
SELECT source_table, id, source_file, source_pos, source_row, first_ts_ms, prior_max_ts_ms
FROM w WHERE first_ts_ms < prior_max_ts_ms
"""

CHANGE_BURSTS = "WITH" + _EVENTS + """,
g AS (
  SELECT *, CASE WHEN lag(source_ts_ms) OVER w IS NULL
                   OR epoch_us(source_ts_ms) - epoch_us(lag(source_ts_ms) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_burst
  FROM events WHERE source_ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY source_table, id ORDER BY source_ts_ms, source_file, source_pos, source_row)
),
b AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY source_table, id ORDER BY source_ts_ms, source_file, source_pos, source_row
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM g
)
SELECT source_table, id, min(source_ts_ms) AS burst_start, max(source_ts_ms) AS burst_end, count(*) AS events
FROM b GROUP BY source_table, id, burst
"""

_UPDATES = _ROWS + """,
upd AS (
  SELECT source_table, id, source_file, source_pos, source_row,
         arg_min(source_ts_ms, ts_ms) AS source_ts_ms,
         arg_min(bj, ts_ms) AS "before", arg_min(aj, ts_ms) AS "after"
  FROM rows
  WHERE op = 'u' AND id IS NOT NULL AND source_table IS NOT NULL AND source_file IS NOT NULL
    AND source_pos IS NOT NULL AND before_obj AND after_obj
  GROUP BY ALL
)"""

MEMBER_STATUS_TRANSITIONS = "WITH" + _UPDATES + """,
t AS (
  SELECT id, json_extract_string("before", '$.status') AS from_status,
         json_extract_string("after", '$.status') AS to_status
  FROM upd WHERE source_table = 'members'
)
SELECT from_status, to_status, count(*) AS events, count(DISTINCT id) AS members
FROM t WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

LISTING_PRICE_CHANGES = "WITH" + _UPDATES + """,
p AS (
  SELECT id, source_file, source_pos, source_row, source_ts_ms,
         CASE WHEN json_type("before", '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract("before", '$.price') AS DOUBLE) END AS old_price,
         CASE WHEN json_type("after", '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract("after", '$.price') AS DOUBLE) END AS new_price
  FROM upd WHERE source_table = 'listings'
)
SELECT *, CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS change_pct
FROM p WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
"""

ORPHAN_CHANGE_EVENTS = "WITH" + _ROWS + """,
per AS (
  SELECT source_table, id, bool_or(op IN ('c', 'r')) AS cr,
         count(DISTINCT (source_file, source_pos, source_row)) AS events,
         min(source_ts_ms) AS first_source_ts
  FROM valid WHERE source_table IN ('members', 'listings', 'trades') GROUP BY ALL
),
ids AS (
  SELECT 'members' AS source_table, id FROM members
  UNION ALL SELECT 'listings', id FROM listings
  UNION ALL SELECT 'trades', id FROM trades
)
SELECT p.source_table, p.id, p.events, p.first_source_ts
FROM per p WHERE NOT p.cr AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.source_table = p.source_table AND i.id = p.id)
"""

LOG_COVERAGE_BY_TABLE = "WITH" + _ROWS + """,
rec AS (
  SELECT source_table, id, bool_or(op = 'c') AS created,
         arg_max(op, (source_file, source_pos, source_row, op)) AS last_op
  FROM valid WHERE source_table IN ('members', 'listings', 'trades') GROUP BY ALL
),
ids AS (
  SELECT 'members' AS source_table, id FROM members
  UNION ALL SELECT 'listings', id FROM listings
  UNION ALL SELECT 'trades', id FROM trades
),
sizes AS (SELECT source_table, count(*) AS snapshot_rows FROM ids GROUP BY 1),
t AS (
  SELECT source_table,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ids i WHERE i.source_table = rec.source_table AND i.id = rec.id)) AS touched,
         count(*) FILTER (WHERE created) AS created,
         count(*) FILTER (WHERE last_op = 'd') AS deleted
  FROM rec GROUP BY 1
)
SELECT s.source_table AS table_name, s.snapshot_rows, coalesce(t.touched, 0) AS touched,
       coalesce(t.created, 0) AS created, coalesce(t.deleted, 0) AS deleted,
       CASE WHEN s.snapshot_rows > 0 THEN coalesce(t.touched, 0) / s.snapshot_rows END AS touched_share
FROM sizes s LEFT JOIN t USING (source_table)
"""

CHANGE_EVENT_REJECTS = "WITH" + _ROWS + """,
r AS (
  SELECT key, op, ts_ms, source_table, source_file, source_pos, source_row,
         CASE WHEN ddl IS NOT NULL THEN NULL
              WHEN op IS NULL AND "before" IS NULL AND "after" IS NULL THEN 'tombstone'
              WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
              WHEN id IS NULL THEN 'bad_key'
              WHEN source IS NULL OR source_table IS NULL OR source_file IS NULL OR source_pos IS NULL THEN 'no_source'
              WHEN op IN ('c', 'r', 'u') AND NOT after_obj THEN 'bad_after'
              WHEN op IN ('u', 'd') AND NOT before_obj THEN 'bad_before' END AS reason
  FROM rows
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_LISTING_STATE = _ROWS + """,
st AS (
  SELECT * FROM rows
  WHERE source_table = 'listings' AND op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
    AND (op NOT IN ('c', 'r', 'u') OR after_obj)
)"""

_LISTING_COLUMNS = """
  CAST(json_extract(a, '$.seller_id') AS BIGINT) AS seller_id,
  json_extract_string(a, '$.title') AS title,
  json_extract_string(a, '$.description') AS description,
  CAST(json_extract(a, '$.category_id') AS INTEGER) AS category_id,
  json_extract_string(a, '$.item_condition') AS item_condition,
  CAST(json_extract(a, '$.price') AS DOUBLE) AS price,
  json_extract_string(a, '$.currency') AS currency,
  json_extract_string(a, '$.status') AS status,
  CAST(json_extract(a, '$.weight_kg') AS FLOAT) AS weight_kg,
  make_timestamptz(CAST(json_extract(a, '$.created') AS BIGINT)) AS created,
  make_timestamptz(CAST(json_extract(a, '$.updated') AS BIGINT)) AS updated"""


def _current_listings(cond: str) -> str:
    return (
        "WITH"
        + _LISTING_STATE
        + f""",
last AS (
  SELECT id, arg_max(op, (source_file, source_pos, source_row, op, "after")) AS op,
         arg_max(aj, (source_file, source_pos, source_row, op, "after")) AS a
  FROM st WHERE {cond} GROUP BY id
)
SELECT l.* FROM listings l WHERE l.id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, {_LISTING_COLUMNS}
FROM last WHERE op <> 'd'
"""
    )


MERGE_CHANGES_INTO_SNAPSHOT = _current_listings("true")

POINT_IN_TIME_STATE = _current_listings("source_ts_ms <= TIMESTAMPTZ '2025-02-15 00:00:00+00'")

ASOF_LISTING_PRICE_FOR_TRADES = "WITH" + _ROWS + """,
imaged AS (SELECT * FROM rows WHERE op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND (op = 'd' OR after_obj)),
tr AS (
  SELECT id AS trade_id,
         CAST(json_extract(arg_min(aj, (source_file, source_pos, source_row)), '$.listing_id') AS BIGINT) AS listing_id,
         CAST(json_extract(arg_min(aj, (source_file, source_pos, source_row)), '$.created') AS BIGINT) AS created
  FROM imaged WHERE source_table = 'trades' AND op = 'c' GROUP BY id
),
ver AS (
  SELECT id AS listing_id, epoch_us(source_ts_ms) AS at, source_file, source_pos, source_row,
         op = 'd' AS deleted,
         CASE WHEN json_type(aj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(aj, '$.price') AS DOUBLE) END AS price
  FROM imaged WHERE source_table = 'listings' AND source_ts_ms IS NOT NULL
  UNION ALL
  SELECT id, NULL, NULL, NULL, NULL, false, price FROM listings
),
pick AS (
  SELECT t.trade_id, t.listing_id, t.created,
         (SELECT CASE WHEN v.deleted THEN NULL ELSE v.price END FROM ver v
          WHERE v.listing_id = t.listing_id AND (v.at IS NULL OR v.at <= t.created)
          ORDER BY v.at DESC NULLS LAST, v.source_file DESC NULLS LAST, v.source_pos DESC NULLS LAST,
                   v.source_row DESC NULLS LAST
          LIMIT 1) AS listing_price
  FROM tr t
)
SELECT trade_id, listing_id, make_timestamptz(created) AS trade_created, listing_price FROM pick
"""


# Column types of the source tables, in source order, for typed images.
_TYPES = {
    "members": [
        ("id", "BIGINT"), ("email", "VARCHAR"), ("password_hash", "VARCHAR"), ("nickname", "VARCHAR"),
        ("phone", "VARCHAR"), ("birth_date", "DATE"), ("country", "VARCHAR"), ("status", "VARCHAR"),
        ("rating", "DOUBLE"), ("bio", "VARCHAR"), ("created", "TIMESTAMPTZ"), ("updated", "TIMESTAMPTZ"),
    ],
    "listings": [
        ("id", "BIGINT"), ("seller_id", "BIGINT"), ("title", "VARCHAR"), ("description", "VARCHAR"),
        ("category_id", "INTEGER"), ("item_condition", "VARCHAR"), ("price", "DOUBLE"), ("currency", "VARCHAR"),
        ("status", "VARCHAR"), ("weight_kg", "FLOAT"), ("created", "TIMESTAMPTZ"), ("updated", "TIMESTAMPTZ"),
    ],
    "trades": [
        ("id", "BIGINT"), ("listing_id", "BIGINT"), ("buyer_id", "BIGINT"), ("seller_id", "BIGINT"),
        ("amount", "DECIMAL(12,2)"), ("fee", "DECIMAL(12,2)"), ("status", "VARCHAR"), ("card_token", "VARCHAR"),
        ("paid_on", "DATE"), ("shipped_at", "TIMESTAMPTZ"), ("created", "TIMESTAMPTZ"), ("updated", "TIMESTAMPTZ"),
    ],
}


def _typed(col: str, image: str, sql_type: str) -> str:
    """A column read from a JSON image: micros as timestamps, days as dates,
    decimals from text."""
    path = f"'$.{col}'"
    if sql_type == "TIMESTAMPTZ":
        return f"make_timestamptz(TRY_CAST(json_extract({image}, {path}) AS BIGINT))"
    if sql_type == "DATE":
        return f"DATE '1970-01-01' + TRY_CAST(json_extract({image}, {path}) AS INTEGER)"
    if sql_type == "VARCHAR" or sql_type.startswith("DECIMAL"):
        return f"TRY_CAST(json_extract_string({image}, {path}) AS {sql_type})"
    return f"TRY_CAST(json_extract({image}, {path}) AS {sql_type})"


def _typed_list(table: str, image: str, skip: tuple[str, ...] = (), with_id: bool = False) -> str:
    return ", ".join(f"{_typed(c, image, t)} AS {c}" for c, t in _TYPES[table] if c not in skip and (with_id or c != "id"))


def _state_rows(table: str) -> str:
    return _ROWS + f""",
st AS (
  SELECT * FROM rows
  WHERE source_table = '{table}' AND op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
    AND (op NOT IN ('c', 'r', 'u') OR after_obj)
),
last AS (
  SELECT id, arg_max(op, (source_file, source_pos, source_row, op, "after")) AS op,
         arg_max(aj, (source_file, source_pos, source_row, op, "after")) AS a
  FROM st GROUP BY id
)"""


CURRENT_MEMBERS_REDACTED = "WITH" + _state_rows("members") + f"""
SELECT id, email, nickname, birth_date, country, status, rating, bio, created, updated
FROM members WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, {_typed_list("members", "a", ("password_hash", "phone"))}
FROM last WHERE op <> 'd'
"""

MERGE_WITH_SCHEMA_EVOLUTION = "WITH" + _state_rows("listings") + f"""
SELECT l.*, CAST(NULL AS VARCHAR) AS ship_from FROM listings l WHERE l.id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, {_typed_list("listings", "a")}, json_extract_string(a, '$.ship_from') AS ship_from
FROM last WHERE op <> 'd'
"""

SCD2_HISTORY = "WITH" + _state_rows("listings") + """,
ev AS (
  SELECT id, source_file, source_pos, source_row, arg_min(op, ts_ms) AS op,
         arg_min(source_ts_ms, ts_ms) AS source_ts_ms, arg_min(aj, ts_ms) AS a
  FROM st GROUP BY id, source_file, source_pos, source_row
),
seqrows AS (
  SELECT id, 0 AS kind, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS source_pos,
         CAST(NULL AS BIGINT) AS source_row, CAST(NULL AS VARCHAR) AS op, CAST(NULL AS TIMESTAMPTZ) AS source_ts_ms,
         price, status
  FROM listings
  UNION ALL
  SELECT id, 1, source_file, source_pos, source_row, op, source_ts_ms,
         CASE WHEN op <> 'd' THEN TRY_CAST(json_extract(a, '$.price') AS DOUBLE) END,
         CASE WHEN op <> 'd' THEN json_extract_string(a, '$.status') END
  FROM ev
),
seq AS (
  SELECT *, lead(source_ts_ms) OVER w AS valid_to, lead(kind) OVER w AS next_kind,
         sum(CASE WHEN kind = 0 OR op <> 'd' THEN 1 ELSE 0 END) OVER (
           PARTITION BY id ORDER BY kind, source_file NULLS FIRST, source_pos NULLS FIRST, source_row NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_n
  FROM seqrows
  WINDOW w AS (PARTITION BY id ORDER BY kind, source_file NULLS FIRST, source_pos NULLS FIRST, source_row NULLS FIRST)
)
SELECT id, CAST(coalesce(before_n, 0) AS INTEGER) AS version, source_ts_ms AS valid_from, valid_to,
       valid_to IS NULL AS is_current, price, status
FROM seq WHERE kind = 0 OR op <> 'd'
"""

DAILY_STATUS_COUNTS = "WITH" + _state_rows("listings") + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
ev AS (
  SELECT id, source_file, source_pos, source_row, op = 'd' AS gone,
         CASE WHEN op <> 'd' THEN json_extract_string(aj, '$.status') END AS status, epoch_us(source_ts_ms) AS t
  FROM st WHERE source_ts_ms IS NOT NULL
),
won AS (
  SELECT d.day, e.id,
         arg_max(e.gone, (e.source_file, e.source_pos, e.source_row, e.gone, e.status)) AS gone,
         arg_max(e.status, (e.source_file, e.source_pos, e.source_row, e.gone, e.status)) AS status
  FROM days d JOIN ev e ON e.t < (datediff('day', DATE '1970-01-01', d.day) + 1) * 86400000000
  GROUP BY d.day, e.id
),
state AS (
  SELECT d.day, l.id, l.status FROM days d CROSS JOIN listings l
  ANTI JOIN won w ON w.day = d.day AND w.id = l.id
  UNION ALL
  SELECT day, id, status FROM won WHERE NOT gone
)
SELECT day, status, count(*) AS listings FROM state GROUP BY ALL
"""

_STORED = _ROWS + """,
stored AS (
  SELECT source_table, id, source_file, source_pos, source_row,
         arg_min_null(source_ts_ms, (ts_ms, key, "before", "after", op)) AS source_ts_ms
  FROM valid GROUP BY ALL
),
targets AS (
  SELECT trim(table_name) AS source_table, trim(changelog_table) AS changelog_table
  FROM load_settings WHERE changelog_table IS NOT NULL
),
per_day AS (
  SELECT t.changelog_table, CAST(timezone('UTC', s.source_ts_ms) AS DATE) AS ingest_day, count(*) AS events
  FROM stored s JOIN targets t USING (source_table) GROUP BY ALL
)"""

INGEST_CHANGE_EVENTS = "WITH" + _STORED + """
SELECT * FROM per_day
"""

BACKFILL_CHANGE_DAYS = "WITH" + _STORED + """
SELECT * FROM per_day WHERE ingest_day BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'
"""

# The earliest copy of an event: by arrival, then by content with NULLs
# ordered first.
_FIRST = "(ts_ms, " + ", ".join(
    f'{c} IS NOT NULL, {c}' for c in ("key", '"before"', '"after"', "op", '"transaction"', "database_name", "ddl")
) + ")"

COMPACT_CHANGE_LOG = "WITH" + _ROWS + f""",
ev AS (
  SELECT source_table, id, source_file, source_pos, source_row,
         arg_min((key, "before", "after", op, ts_ms, "transaction", database_name, ddl, source), {_FIRST}) AS e,
         arg_min(op, {_FIRST}) AS op,
         arg_min(source_ts_ms, {_FIRST}) AS source_ts_ms
  FROM valid WHERE source_ts_ms IS NOT NULL GROUP BY ALL
),
old_last AS (
  SELECT source_table, id, arg_max(op, (source_file, source_pos, source_row, op)) AS op,
         max((source_file, source_pos, source_row, op)) AS p
  FROM ev WHERE source_ts_ms < TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY ALL
),
kept AS (
  SELECT e FROM ev WHERE source_ts_ms >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  UNION ALL
  SELECT ev.e FROM ev JOIN old_last o USING (source_table, id)
  WHERE ev.source_ts_ms < TIMESTAMPTZ '2025-03-01 00:00:00+00' AND o.op <> 'd'
    AND (ev.source_file, ev.source_pos, ev.source_row, ev.op) = o.p
)
SELECT e[1] AS key, e[2] AS "before", e[3] AS "after", e[4] AS op, e[5] AS ts_ms, e[6] AS "transaction",
       e[7] AS database_name, e[8] AS ddl, e[9] AS source
FROM kept
"""

SCHEMA_DRIFT_COLUMNS = "WITH" + _ROWS + """,
f AS (
  SELECT source_table, id, source_file, source_pos, source_row, source_ts_ms,
         unnest(list_distinct(list_concat(
           coalesce(CASE WHEN before_obj THEN json_keys(bj) END, []),
           coalesce(CASE WHEN after_obj THEN json_keys(aj) END, [])))) AS field
  FROM valid
),
known AS (SELECT DISTINCT table_name, lower(column_name) AS c FROM source_columns)
SELECT source_table, field, min(source_ts_ms) AS first_seen,
       count(DISTINCT (id, source_file, source_pos, source_row)) AS events
FROM f WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.table_name = f.source_table AND k.c = lower(f.field))
GROUP BY ALL
"""

PARSE_CHANGE_IMAGES = "WITH" + _ROWS + f""",
img AS (
  SELECT *, CASE WHEN op = 'd' THEN bj ELSE aj END AS im,
         CASE WHEN op = 'd' THEN before_obj ELSE after_obj END AS im_obj
  FROM rows
  WHERE source_table = 'listings' AND op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
    AND source_file IS NOT NULL AND source_pos IS NOT NULL
),
ev AS (
  SELECT id, source_file, source_pos, source_row, arg_min(op, ts_ms) AS op,
         arg_min(source_ts_ms, ts_ms) AS source_ts_ms, arg_min(im, ts_ms) AS a
  FROM img WHERE im_obj GROUP BY id, source_file, source_pos, source_row
)
SELECT op, source_file, source_pos, source_row, source_ts_ms, {_typed_list("listings", "a", with_id=True)}
FROM ev
"""

COLUMN_CHANGE_FREQUENCY = "WITH" + _UPDATES + """,
f AS (
  SELECT source_table, id, source_file, source_pos, source_row, "before" AS b, "after" AS a,
         unnest(list_distinct(list_concat(json_keys("before"), json_keys("after")))) AS field
  FROM upd
),
v AS (
  SELECT *, json_extract(b, '$."' || field || '"') AS vb, json_extract(a, '$."' || field || '"') AS va FROM f
),
changed AS (
  SELECT source_table, field FROM v
  WHERE (vb IS NULL) <> (va IS NULL)
     OR (vb IS NOT NULL AND va IS NOT NULL AND CASE
           WHEN json_type(vb) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(va) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(vb AS DOUBLE) <> CAST(va AS DOUBLE)
           ELSE CAST(vb AS VARCHAR) <> CAST(va AS VARCHAR) END)
),
per_table AS (SELECT source_table, count(*) AS n FROM upd GROUP BY 1)
SELECT c.source_table, c.field, count(*) AS events, count(*) / any_value(p.n) AS share
FROM changed c JOIN per_table p USING (source_table) GROUP BY ALL
"""


def _diff_flags(table: str, left: str, right: str) -> str:
    cols = [c for c, _ in _TYPES[table]]
    flags = ", ".join(f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END" for c in cols)
    return f"list_sort(list_filter([{flags}], lambda x: x IS NOT NULL))"


def _current_vs_snapshot(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.id,
       CASE WHEN s.id IS NULL AND c.op <> 'd' THEN 'inserted'
            WHEN s.id IS NOT NULL AND c.op = 'd' THEN 'deleted'
            WHEN s.id IS NOT NULL THEN 'updated' END AS change,
       CASE WHEN s.id IS NOT NULL AND c.op <> 'd' THEN {_diff_flags(table, "c", "s")} ELSE [] END AS columns
FROM (SELECT id, op, {_typed_list(table, "a")} FROM last_{table}) c LEFT JOIN {table} s ON s.id = c.id"""


def _last_per_table(table: str) -> str:
    return f"""last_{table} AS (
  SELECT id, arg_max(op, (source_file, source_pos, source_row, op, "after")) AS op,
         arg_max(aj, (source_file, source_pos, source_row, op, "after")) AS a
  FROM rows
  WHERE source_table = '{table}' AND op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
    AND (op NOT IN ('c', 'r', 'u') OR after_obj)
  GROUP BY id
)"""


CURRENT_VS_SNAPSHOT_DIFF = (
    "WITH"
    + _ROWS
    + ",\n"
    + ",\n".join(_last_per_table(t) for t in _TYPES)
    + ",\nd AS ("
    + "\nUNION ALL".join(_current_vs_snapshot(t) for t in _TYPES)
    + "\n)\nSELECT * FROM d WHERE change IS NOT NULL AND (change <> 'updated' OR len(columns) > 0)\n"
)


def _reconcile(table: str) -> str:
    return f"""
SELECT r.source_table, r.id,
       CASE WHEN s.id IS NULL THEN 'missing'
            WHEN len({_diff_flags(table, "c", "s")}) = 0 THEN 'match' ELSE 'differs' END AS status,
       CASE WHEN s.id IS NULL THEN [] ELSE {_diff_flags(table, "c", "s")} END AS columns
FROM recs r
JOIN (SELECT source_table, id AS key_id, {_typed("id", "b", "BIGINT")} AS id, {_typed_list(table, "b")}
      FROM recs WHERE source_table = '{table}') c
  ON c.source_table = r.source_table AND c.key_id = r.id
LEFT JOIN {table} s ON s.id = r.id
WHERE r.source_table = '{table}'"""


RECONCILE_SNAPSHOT_WITH_LOG = (
    "WITH"
    + _ROWS
    + """,
recs AS (
  SELECT source_table, id,
         arg_min(bj, (source_file, source_pos, source_row, "before")) FILTER (WHERE op IN ('u', 'd')) AS b
  FROM valid GROUP BY ALL
  HAVING NOT bool_or(op = 'c') AND count(*) FILTER (WHERE op IN ('u', 'd')) > 0
)"""
    + "\nUNION ALL".join(_reconcile(t) for t in _TYPES)
    + "\n"
)


def _versions(table: str, columns: dict[str, str]) -> str:
    """Periods of a record's states by commit time, the table row first."""
    stored = ", ".join(columns)
    image = ", ".join(_typed(c, "aj", t) + f" AS {c}" for c, t in columns.items())
    order = 'source_file DESC NULLS LAST, source_pos DESC NULLS LAST, source_row DESC NULLS LAST, op DESC, "after" DESC NULLS LAST'
    return f"""
  SELECT * FROM (
    SELECT *, LEAD(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS until FROM (
      SELECT id, CAST(NULL AS TIMESTAMPTZ) AS since, '' AS op, {stored} FROM {table}
      UNION ALL
      SELECT id, source_ts_ms, op, {image} FROM (
        SELECT * FROM rows
        WHERE source_table = '{table}' AND op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND source_ts_ms IS NOT NULL AND (op = 'd' OR after_obj)
        QUALIFY ROW_NUMBER() OVER (PARTITION BY id, source_ts_ms ORDER BY {order}) = 1
      )
    )
  ) WHERE op <> 'd'"""


LISTING_MEMBER_OVERLAPS = "WITH" + _ROWS + f""",
offers AS ({_versions("listings", {"seller_id": "BIGINT", "price": "DOUBLE"})}),
accounts AS ({_versions("members", {"status": "VARCHAR"})}),
together AS (
  SELECT o.id AS listing_id, greatest(o.since, a.since) AS since, least(o.until, a.until) AS until, seller_id, price, status
  FROM offers o JOIN accounts a ON o.seller_id = a.id
  WHERE greatest(o.since, a.since) IS NULL OR least(o.until, a.until) IS NULL OR greatest(o.since, a.since) < least(o.until, a.until)
),
flagged AS (
  SELECT *, CASE WHEN LAG(until) OVER w = since AND LAG((seller_id, price, status)) OVER w IS NOT DISTINCT FROM (seller_id, price, status) THEN 0 ELSE 1 END AS starts
  FROM together WINDOW w AS (PARTITION BY listing_id ORDER BY since NULLS FIRST)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY since NULLS FIRST) AS n FROM flagged)
SELECT listing_id, CASE WHEN count(since) = count(*) THEN min(since) END AS valid_from,
       CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to, seller_id, price, status AS seller_status
FROM numbered GROUP BY listing_id, n, seller_id, price, status
"""
