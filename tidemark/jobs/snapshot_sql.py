"""Reference SQL (DuckDB) for the snapshot and quality jobs.

Each constant states a job's result directly over the source tables,
registered as views under their table names; the tests compare the Spark
jobs with them.  Times are converted with UTC epoch arithmetic.
"""

_MEMBERS = "id, email, password_hash, nickname, phone, birth_date, country, status, rating, bio, created, updated"
_MEMBERS_KEPT = "id, email, nickname, birth_date, country, status, rating, bio, created, updated"
_ZERO_POSITION = "TIMESTAMPTZ '1970-01-01 00:00:00+00' AS binlog_ts_ms, 0 AS binlog_pos, 0 AS binlog_row"

TABLE_SCAN = f"SELECT {_MEMBERS} FROM members"

SPLIT_SCAN_INTEGER = """
WITH b AS (SELECT min(id) AS lo, max(id) + 1 AS e FROM members),
w AS (SELECT lo, e, (e - lo) // 4 AS width FROM b)
SELECT m.*, CAST(CASE WHEN w.width <= 1000 OR m.id IS NULL THEN 0
                      ELSE greatest(0, least((m.id - w.lo) // w.width, 3)) END AS INTEGER) AS split_id
FROM members m, w
"""

SPLIT_SCAN_DATE = """
WITH s AS (SELECT *, (birth_date - DATE '1970-01-01') * 86400 AS secs FROM members),
b AS (SELECT min(secs) AS lo, max(secs) + 1000 AS e FROM s),
w AS (SELECT lo, e, CAST(floor((e - lo) / 4) AS BIGINT) AS width FROM b)
SELECT s.* EXCLUDE (secs),
       CAST(CASE WHEN w.width <= 1000 OR s.secs IS NULL THEN 0
                 ELSE greatest(0, least(CAST(floor((s.secs - w.lo) / w.width) AS BIGINT), 3)) END AS INTEGER) AS split_id
FROM s, w
"""

SPLIT_SCAN_TIMESTAMP = """
WITH s AS (SELECT *, CAST(floor(epoch_us(created) / 1e6) AS BIGINT) AS secs FROM trades),
b AS (SELECT min(secs) AS lo, max(secs) + 1000 AS e FROM s),
w AS (SELECT lo, e, (e - lo) // 24 AS width FROM b)
SELECT s.* EXCLUDE (secs),
       CAST(CASE WHEN w.width <= 1000 OR s.secs IS NULL THEN 0
                 ELSE greatest(0, least((s.secs - w.lo) // w.width, 23)) END AS INTEGER) AS split_id
FROM s, w
"""

SPLIT_SCAN_FLOAT = """
WITH b AS (SELECT min(price) AS lo, max(price) + 1.0 AS e FROM listings),
w AS (SELECT lo, e, (e - lo) / 16 AS width FROM b),
edges AS (SELECT round(w.lo + i * w.width, 6) AS edge FROM w, range(1, 16) t(i) WHERE w.width > 1000)
SELECT l.*, CAST((SELECT count(*) FROM edges WHERE l.price IS NOT NULL AND edges.edge <= l.price) AS INTEGER) AS split_id
FROM listings l
"""

KEY_BOUNDS = """
SELECT 'members' AS table_name, 'id' AS split_column,
       CAST(max(id) AS DOUBLE) AS max_value, CAST(min(id) AS DOUBLE) AS min_value FROM members
UNION ALL
SELECT 'listings', 'price', max(price), min(price) FROM listings
UNION ALL
SELECT 'trades', 'created', CAST(max(floor(epoch_us(created) / 1e6)) AS DOUBLE),
       CAST(min(floor(epoch_us(created) / 1e6)) AS DOUBLE) FROM trades
"""

EXCLUDE_COLUMNS = f"SELECT {_MEMBERS_KEPT} FROM members"

STAMP_SNAPSHOT_POSITION = f"SELECT *, {_ZERO_POSITION} FROM trades"

LOAD_SNAPSHOT = f"SELECT {_MEMBERS_KEPT}, {_ZERO_POSITION} FROM members"

OVERWRITE_TABLE = f"SELECT {_MEMBERS} FROM members WHERE status = 'active'"

WRITE_DAY_PARTITIONED = """
SELECT CAST(timezone('UTC', created) AS DATE) AS created_day, count(*) AS rows FROM trades GROUP BY 1
"""

WRITE_IF_ABSENT = "SELECT *, DATE '2025-01-01' AS ingest_day FROM listings WHERE status = 'on_sale'"

SNAPSHOT_TABLES = """
SELECT 'members__snapshot__' AS destination, count(*) AS rows, 13 AS columns,
       CAST(sum(id) AS DECIMAL(38,0)) AS id_sum, 'created' AS partition_column FROM members
UNION ALL
SELECT 'listings__snapshot__', count(*), 15, CAST(sum(id) AS DECIMAL(38,0)), 'created' FROM listings
UNION ALL
SELECT 'trades__snapshot__', count(*), 14, CAST(sum(id) AS DECIMAL(38,0)), 'created' FROM trades
"""

PROVISION_CHANGELOG_TABLES = """
SELECT trim(changelog_table) AS table_name, CAST(0 AS BIGINT) AS rows, 10 AS fields
FROM load_settings WHERE enabled AND changelog_table IS NOT NULL
"""

DUPLICATE_MEMBER_EMAILS = """
WITH p AS (SELECT DISTINCT lower(trim(email)) AS email, id FROM members WHERE email IS NOT NULL)
SELECT email, count(*) AS accounts, list_sort(list(id)) AS ids FROM p GROUP BY email HAVING count(*) >= 2
"""

ORPHAN_REFERENCES = """
SELECT 'listings' AS table_name, id AS row_id, 'seller_id' AS column_name, seller_id AS missing_id
FROM listings WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades', id, 'listing_id', listing_id FROM trades
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades', id, 'buyer_id', buyer_id FROM trades
WHERE buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades', id, 'seller_id', seller_id FROM trades
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
"""

TRADE_QUALITY_FLAGS = """
WITH f AS (
  SELECT t.id, coalesce(t.buyer_id = t.seller_id, false) AS buyer_is_seller,
         coalesce(t.created < l.created, false) AS before_listing
  FROM trades t LEFT JOIN listings l ON t.listing_id = l.id
)
SELECT * FROM f WHERE buyer_is_seller OR before_listing
"""

RANGE_CHECKSUMS = """
WITH b AS (SELECT min(id) AS lo, max(id) + 1 AS e FROM trades),
w AS (SELECT lo, (e - lo) // 4 AS width, CASE WHEN (e - lo) // 4 <= 1000 THEN 1 ELSE 4 END AS n FROM b),
t AS (
  SELECT tr.*, CAST(CASE WHEN w.n = 1 OR tr.id IS NULL THEN 0
                         ELSE greatest(0, least((tr.id - w.lo) // w.width, 3)) END AS INTEGER) AS split_id
  FROM trades tr, w
),
ids AS (SELECT CAST(i AS INTEGER) AS split_id FROM w, range(0, w.n) r(i))
SELECT ids.split_id, count(t.split_id) AS rows, CAST(sum(t.id) AS DECIMAL(38,0)) AS id_sum,
       CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount_sum, min(t.id) AS min_id, max(t.id) AS max_id
FROM ids LEFT JOIN t USING (split_id) GROUP BY ids.split_id
"""

INCREMENTAL_EXTRACT_BY_UPDATED = """
SELECT t.*, (SELECT max(updated) FROM trades) AS next_mark
FROM trades t WHERE updated > TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

OVERWRITE_CHANGED_DAYS = """
WITH d AS (SELECT *, CAST(timezone('UTC', created) AS DATE) AS created_day FROM trades),
changed AS (SELECT DISTINCT created_day FROM d WHERE updated > TIMESTAMPTZ '2024-12-01 00:00:00+00')
SELECT d.created_day, count(*) AS rows, CAST(sum(id) AS DECIMAL(38,0)) AS id_sum,
       bool_or(c.created_day IS NOT NULL OR (d.created_day IS NULL AND EXISTS (SELECT 1 FROM changed WHERE created_day IS NULL))) AS rewritten
FROM d LEFT JOIN changed c ON d.created_day = c.created_day
GROUP BY d.created_day
"""

SPLIT_SCAN_AUTO = """
WITH m AS (SELECT min(id) AS lo, max(id) + 1 AS e FROM members),
mw AS (SELECT lo, e, (e - lo) // 100 AS width, CASE WHEN (e - lo) // 100 <= 1000 THEN 1 ELSE 100 END AS n FROM m),
mr AS (
  SELECT 'members' AS table_name, CAST(i AS INTEGER) AS split_id,
         CAST(CASE WHEN n = 1 THEN lo ELSE lo + i * width END AS DOUBLE) AS lo,
         CAST(CASE WHEN i = n - 1 THEN e ELSE lo + (i + 1) * width END AS DOUBLE) AS hi
  FROM mw, range(0, 100) t(i) WHERE i < n
),
mc AS (
  SELECT CAST(CASE WHEN w.n = 1 OR x.id IS NULL THEN 0 ELSE greatest(0, least((x.id - w.lo) // w.width, w.n - 1)) END AS INTEGER) AS split_id,
         count(*) AS rows
  FROM members x, mw w GROUP BY 1
),
l AS (SELECT min(price) AS lo, max(price) + 1.0 AS e FROM listings),
lw AS (SELECT lo, e, (e - lo) / 16 AS width, CASE WHEN (e - lo) / 16 <= 1000 THEN 1 ELSE 16 END AS n FROM l),
le AS (
  SELECT i, CASE WHEN i = lw.n THEN round(lw.e, 6) ELSE round(lw.lo + i * lw.width, 6) END AS edge
  FROM lw, range(0, 17) t(i) WHERE i <= lw.n
),
lr AS (
  SELECT 'listings' AS table_name, CAST(a.i AS INTEGER) AS split_id, a.edge AS lo, b.edge AS hi
  FROM le a JOIN le b ON b.i = a.i + 1
),
lc AS (
  SELECT CAST((SELECT count(*) FROM le WHERE le.i > 0 AND le.i < (SELECT n FROM lw) AND x.price IS NOT NULL
               AND le.edge <= x.price) AS INTEGER) AS split_id, count(*) AS rows
  FROM listings x GROUP BY 1
),
t AS (SELECT min(floor(epoch_us(created) / 1e6)) AS lo, max(floor(epoch_us(created) / 1e6)) + 1000 AS e FROM trades),
tw AS (SELECT CAST(lo AS BIGINT) AS lo, CAST(e AS BIGINT) AS e, CAST(e - lo AS BIGINT) // 24 AS width,
              CASE WHEN CAST(e - lo AS BIGINT) // 24 <= 1000 THEN 1 ELSE 24 END AS n FROM t),
tr AS (
  SELECT 'trades' AS table_name, CAST(i AS INTEGER) AS split_id,
         CAST(lo + i * width AS DOUBLE) AS lo,
         CAST(CASE WHEN i = n - 1 THEN e ELSE lo + (i + 1) * width END AS DOUBLE) AS hi
  FROM tw, range(0, 24) r(i) WHERE i < n
),
tc AS (
  SELECT CAST(CASE WHEN w.n = 1 OR x.created IS NULL THEN 0
                   ELSE greatest(0, least((CAST(floor(epoch_us(x.created) / 1e6) AS BIGINT) - w.lo) // w.width, w.n - 1)) END AS INTEGER) AS split_id,
         count(*) AS rows
  FROM trades x, tw w GROUP BY 1
)
SELECT r.table_name, r.split_id, r.lo, r.hi, coalesce(c.rows, 0) AS rows FROM mr r LEFT JOIN mc c USING (split_id)
UNION ALL
SELECT r.table_name, r.split_id, r.lo, r.hi, coalesce(c.rows, 0) FROM lr r LEFT JOIN lc c USING (split_id)
UNION ALL
SELECT r.table_name, r.split_id, r.lo, r.hi, coalesce(c.rows, 0) FROM tr r LEFT JOIN tc c USING (split_id)
"""

COPY_RANGE_RECONCILIATION = (
    "WITH r AS ("
    + RANGE_CHECKSUMS
    + """)
SELECT split_id, rows AS source_rows, rows AS copy_rows, id_sum AS source_id_sum, id_sum AS copy_id_sum,
       amount_sum AS source_amount_sum, amount_sum AS copy_amount_sum, true AS matches
FROM r
"""
)
