"""Transaction-log jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (as views
named after them); the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators import aggregates as A
from ..operators import logs as L
from ..operators import pivots as P
from ..session import stored
from ..sources.tables import RawTables


def trans_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return L.timed_trans_log(raw.train_trans, raw.testb_trans)


def _stored_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The timed log for jobs that read it more than once, so that repeated rows are dropped in one shuffle."""
    return stored(trans_log(spark, data_dir).select("user", *columns), "timed-trans")


# ----------------------------------------------------------------------------- SQL

TIMED_TRANS_SQL = r"""
SELECT *, 86400 * CAST(regexp_extract(tm_diff, '^(\d+) days? ', 1) AS BIGINT)
          + 3600 * CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 1) AS BIGINT)
          + 60 * CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 2) AS BIGINT)
          + CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 3) AS BIGINT) AS timestamp,
       CAST(regexp_extract(tm_diff, '^(\d+) days? ', 1) AS INTEGER) AS days_diff,
       CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 1) AS INTEGER) AS hour,
       CAST(CAST(regexp_extract(tm_diff, '^(\d+) days? ', 1) AS INTEGER) % 7 AS INTEGER) AS week
FROM (
  SELECT DISTINCT user, platform, tunnel_in, tunnel_out, amount, type1, type2, ip, ip_3, tm_diff, 'train' AS split
  FROM train_trans
  UNION ALL
  SELECT user, platform, tunnel_in, tunnel_out, amount, type1, type2, ip, ip_3, tm_diff, 'test' AS split
  FROM testb_trans
) s
WHERE regexp_full_match(tm_diff, '(\d+) days? ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?')
"""

TIMED_TRANS_LOG_SQL = TIMED_TRANS_SQL

AMOUNT_PROFILE_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL}),
m AS (SELECT user, avg(amount) AS mu FROM t GROUP BY user),
g AS (
  SELECT t.user, min(amount) AS mn, max(amount) AS mx, avg(amount) AS mean,
         stddev_samp(amount) AS sd, median(amount) AS med, var_samp(amount) AS var,
         coalesce(sum(amount), 0.0) AS total, count(amount) AS n,
         avg(power(amount - mu, 2)) AS m2, avg(power(amount - mu, 3)) AS m3
  FROM t JOIN m USING (user) GROUP BY t.user
)
SELECT user, mn AS user_amount_min, mx AS user_amount_max, mean AS user_amount_mean,
       sd AS user_amount_std, med AS user_amount_median,
       CASE WHEN n < 3 THEN NULL WHEN mx = mn THEN 0.0
            ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS user_amount_skew,
       var AS user_amount_var, total AS user_amount_sum, n AS user_amount_cnt
FROM g
"""

DISTINCT_COUNTS_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user,
  count(DISTINCT days_diff) AS user_trans_days_diff_nuniq,
  count(DISTINCT coalesce(platform, '-999')) AS user_trans_platform_nuniq,
  count(DISTINCT coalesce(tunnel_in, '-999')) AS user_trans_tunnel_in_nuniq,
  count(DISTINCT coalesce(tunnel_out, '-999')) AS user_trans_tunnel_out_nuniq,
  count(DISTINCT coalesce(type1, '-999')) AS user_trans_type1_nuniq,
  count(DISTINCT coalesce(type2, '-999')) AS user_trans_type2_nuniq,
  count(DISTINCT ip) AS user_trans_ip_nuniq,
  count(DISTINCT ip_3) AS user_trans_ip_3_nuniq
FROM t GROUP BY user
"""

NULL_PROFILE_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, CAST(sum(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS user_trans_ip_null_cnt,
       avg(CASE WHEN ip IS NULL THEN 1.0 ELSE 0.0 END) AS user_trans_ip_null_ratio
FROM t GROUP BY user
"""

VALUE_COUNT_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, count(ip) AS user_ip_count FROM t GROUP BY user
"""

LAST_EVENT_TIME_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, max(timestamp) AS user_max_time FROM t GROUP BY user
"""

FIRST_DAY_OF_CATEGORY_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, min(days_diff) AS user_type1_min_day FROM t
WHERE type1 = '{C.TYPE1_OF_INTEREST}' GROUP BY user
"""


def _windowed_sql(kind: str, windows, pred_sql: str, window_col: str) -> str:
    values = ", ".join(f"({w})" for w in windows)
    return f"""
WITH t AS ({TIMED_TRANS_SQL}),
w(win) AS (VALUES {values}),
u AS (SELECT DISTINCT user FROM t),
p AS (
  SELECT t.user, w.win, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
         max(amount) AS amount_max, min(amount) AS amount_min, coalesce(sum(amount), 0.0) AS amount_sum,
         median(amount) AS amount_med, count(amount) AS amount_cnt
  FROM t JOIN w ON {pred_sql} GROUP BY t.user, w.win
)
SELECT u.user, CAST(w.win AS INTEGER) AS {window_col}, p.amount_mean, p.amount_std, p.amount_max, p.amount_min,
       p.amount_sum, p.amount_med, p.amount_cnt
FROM u CROSS JOIN w LEFT JOIN p ON p.user = u.user AND p.win = w.win
"""


STATS_AFTER_DAY_SQL = _windowed_sql("d", C.DAY_WINDOWS, "t.days_diff > w.win", "window")
STATS_AFTER_HOUR_SQL = _windowed_sql("h", C.HOUR_WINDOWS, "t.hour > w.win", "window")
STATS_BY_WEEKDAY_SQL = _windowed_sql("w", C.WEEK_SLOTS, "t.week = w.win", "slot")

TRANS_CATEGORY_FILL_SQL = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, split, coalesce(platform, '-999') AS platform, coalesce(tunnel_in, '-999') AS tunnel_in,
       coalesce(tunnel_out, '-999') AS tunnel_out, coalesce(type1, '-999') AS type1,
       coalesce(type2, '-999') AS type2, amount, timestamp
FROM t
"""


def _pivot_sql(dims, measures: str, zero: str) -> str:
    stacked = " UNION ALL ".join(
        f"SELECT user, '{d}' AS dimension, coalesce({d}, '-999') AS category, amount, timestamp FROM t" for d in dims
    )
    return f"""
WITH t AS ({TIMED_TRANS_SQL}),
s AS ({stacked}),
v AS (SELECT DISTINCT dimension, category FROM s),
u AS (SELECT DISTINCT user FROM t),
g AS (SELECT user, dimension, category, {measures} FROM s GROUP BY user, dimension, category)
SELECT u.user, v.dimension, v.category, {zero}
FROM u CROSS JOIN v LEFT JOIN g ON g.user = u.user AND g.dimension = v.dimension AND g.category = v.category
"""


AMOUNT_PIVOT_SQL = _pivot_sql(
    C.AMOUNT_PIVOT_DIMENSIONS,
    "count(amount) AS c, sum(amount) AS s, max(amount) AS mx, min(amount) AS mn",
    "coalesce(g.c, 0) AS amount_count, coalesce(g.s, 0.0) AS amount_sum, "
    "coalesce(g.mx, 0.0) AS amount_max, coalesce(g.mn, 0.0) AS amount_min",
)

LAST_SEEN_PIVOT_SQL = _pivot_sql(
    C.LAST_SEEN_DIMENSIONS, "max(timestamp) AS ts", "CAST(coalesce(g.ts, 0) AS BIGINT) AS timestamp_max"
)

DEDUP_ROWS_SQL = """
SELECT user, platform, tunnel_in, tunnel_out, amount, type1, type2, ip, ip_3, tm_diff, count(*) AS copies
FROM train_trans GROUP BY ALL
"""

# ----------------------------------------------------------------------------- jobs

def timed_trans_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows deduplicated, both splits stacked, time parsed."""
    return trans_log(spark, data_dir)


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each user's transaction amounts."""
    return A.amount_profile(_stored_log(spark, data_dir, "amount"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days, channels, types and addresses per user."""
    return A.distinct_counts(trans_log(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of a user's transactions without an ip address."""
    return A.null_profile(trans_log(spark, data_dir))


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per user that carry an ip address."""
    return A.value_count(trans_log(spark, data_dir))


def last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest transaction time per user."""
    return A.last_event_time(trans_log(spark, data_dir))


def first_day_of_category(spark: SparkSession, data_dir: str, value: str = C.TYPE1_OF_INTEREST) -> DataFrame:
    """First day each user paid with the given type1 value."""
    return A.first_day_of_category(trans_log(spark, data_dir), value)


def _windowed(spark, data_dir, specs, window_col):
    long = A.windowed_amount_stats(_stored_log(spark, data_dir, "amount", "days_diff", "hour", "week"), specs)
    out = long.drop("tag")
    return out.withColumnRenamed("window", window_col) if window_col != "window" else out


def stats_after_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics after each day threshold (strictly later days)."""
    return _windowed(spark, data_dir, A.day_windows(C.DAY_WINDOWS), "window")


def stats_after_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics after each hour-of-day threshold."""
    return _windowed(spark, data_dir, A.hour_windows(C.HOUR_WINDOWS), "window")


def stats_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics in each 7-day slot."""
    return _windowed(spark, data_dir, A.week_windows(C.WEEK_SLOTS), "slot")


def trans_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with missing categories written as '-999'."""
    log = L.fill_categories(trans_log(spark, data_dir))
    return log.select("user", "split", *C.TRANS_CATEGORIES, "amount", "timestamp")


def amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled amount count, sum, max and min per user and category, long form."""
    log = L.fill_categories(_stored_log(spark, data_dir, *C.TRANS_CATEGORIES, "amount", "timestamp"))
    return P.amount_pivot_long(log, C.AMOUNT_PIVOT_DIMENSIONS)


def last_seen_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled latest time per user and type1 / type2 category, long form."""
    log = L.fill_categories(_stored_log(spark, data_dir, *C.TRANS_CATEGORIES, "amount", "timestamp"))
    return P.last_seen_pivot_long(log, C.LAST_SEEN_DIMENSIONS)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training transactions with the number of copies of each."""
    return L.dedup_rows(RawTables(spark, data_dir).train_trans, count_col="copies")


def approx_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median amount per user, bounded memory even for the busiest user."""
    return A.approx_amount_median(trans_log(spark, data_dir))
