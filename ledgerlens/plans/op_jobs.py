"""Operation-log jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators import aggregates as A
from ..operators import exposure as X
from ..operators import logs as L
from ..operators import overlap as O
from ..operators import text as TX
from ..session import stored
from ..sources.tables import RawTables
from .trans_jobs import TIMED_TRANS_SQL, trans_log


def op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return L.timed_op_log(raw.train_op, raw.testb_op)


def timed_op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both operation splits stacked as they are, time parsed."""
    return op_log(spark, data_dir)


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation count, busiest day and operations per active day."""
    return A.activity_profile(op_log(spark, data_dir))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's operations numbered in time order."""
    return L.order_events(op_log(spark, data_dir)).select("user", "seq", "timestamp", "op_type", "op_mode")


def ip_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the ip addresses a user operates from and pays from."""
    return O.set_overlap(op_log(spark, data_dir), trans_log(spark, data_dir), "ip")


def day_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the days a user operated the app and the days they paid."""
    return O.set_overlap(op_log(spark, data_dir), trans_log(spark, data_dir), "days_diff")


def ip_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a user shares an ip address with other users, and how many of those are known to be risky."""
    both = op_log(spark, data_dir).select("user", "ip").unionByName(trans_log(spark, data_dir).select("user", "ip"))
    return X.shared_value_exposure(both, RawTables(spark, data_dir).train_label, "ip")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct ips and operation modes per user."""
    return A.approx_distinct_counts(trans_log(spark, data_dir), op_log(spark, data_dir))


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's operation types and modes as one comma-joined document."""
    return TX.user_documents(op_log(spark, data_dir), C.EMBED_SOURCES)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per user and source."""
    return TX.term_counts(op_log(spark, data_dir), C.EMBED_SOURCES)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token index, document frequency and total count per source."""
    return TX.token_vocabulary(TX.term_counts(op_log(spark, data_dir), C.EMBED_SOURCES))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF weights, L2-normalised per user."""
    op = op_log(spark, data_dir)
    counts = stored(TX.term_counts(op, C.EMBED_SOURCES), "term-counts")
    return TX.tfidf_weights(counts, TX.token_vocabulary(counts), TX.document_counts(op, C.EMBED_SOURCES))


def _embeddings(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    from .features import behaviour_embeddings_long

    return behaviour_embeddings_long(spark, op_log(spark, data_dir), kind)


def tfidf_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-dimensional SVD embedding of TF-IDF weights per (user, source)."""
    return _embeddings(spark, data_dir, "tfidf")


def count_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-dimensional SVD embedding of raw token counts per (user, source)."""
    return _embeddings(spark, data_dir, "count")


# ----------------------------------------------------------------------------- SQL

TIMED_OP_SQL = r"""
SELECT *, 86400 * CAST(regexp_extract(tm_diff, '^(\d+) days? ', 1) AS BIGINT)
          + 3600 * CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 1) AS BIGINT)
          + 60 * CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 2) AS BIGINT)
          + CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 3) AS BIGINT) AS timestamp,
       CAST(regexp_extract(tm_diff, '^(\d+) days? ', 1) AS INTEGER) AS days_diff,
       CAST(regexp_extract(tm_diff, ' (\d\d):(\d\d):(\d\d)', 1) AS INTEGER) AS hour
FROM (
  SELECT *, 'train' AS split FROM train_op
  UNION ALL
  SELECT *, 'test' AS split FROM testb_op
) s
WHERE regexp_full_match(tm_diff, '(\d+) days? ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?')
"""

TIMED_OP_LOG_SQL = TIMED_OP_SQL

ACTIVITY_PROFILE_SQL = f"""
WITH o AS ({TIMED_OP_SQL}),
d AS (SELECT user, days_diff, count(op_type) AS c FROM o GROUP BY user, days_diff)
SELECT user, CAST(sum(c) AS BIGINT) AS op_count, max(c) AS click_day_max, sum(c) / count(*) AS click_day_count
FROM d GROUP BY user
"""


def _overlap_sql(column: str) -> str:
    return f"""
WITH o AS ({TIMED_OP_SQL}), t AS ({TIMED_TRANS_SQL}),
u AS (SELECT user FROM o UNION SELECT user FROM t),
a AS (SELECT DISTINCT user, {column} AS v FROM o WHERE {column} IS NOT NULL),
b AS (SELECT DISTINCT user, {column} AS v FROM t WHERE {column} IS NOT NULL),
j AS (SELECT coalesce(a.user, b.user) AS user, a.v IS NOT NULL AS in_a, b.v IS NOT NULL AS in_b
      FROM a FULL OUTER JOIN b ON a.user = b.user AND a.v = b.v)
SELECT u.user,
  CAST(coalesce(sum(CASE WHEN in_a AND in_b THEN 1 ELSE 0 END), 0) AS BIGINT) AS in_both,
  CAST(coalesce(sum(CASE WHEN in_a OR in_b THEN 1 ELSE 0 END), 0) AS BIGINT) AS in_either,
  CAST(coalesce(sum(CASE WHEN in_a AND NOT in_b THEN 1 ELSE 0 END), 0) AS BIGINT) AS op_only,
  CAST(coalesce(sum(CASE WHEN in_b AND NOT in_a THEN 1 ELSE 0 END), 0) AS BIGINT) AS trans_only,
  CAST(coalesce(sum(CASE WHEN in_a <> in_b THEN 1 ELSE 0 END), 0) AS BIGINT) AS in_one
FROM u LEFT JOIN j ON u.user = j.user GROUP BY u.user
"""


IP_SET_OVERLAP_SQL = _overlap_sql("ip")
DAY_SET_OVERLAP_SQL = _overlap_sql("days_diff")

_SQL_TOKEN = r"[\p{L}\p{N}_]{2,}"


def _stacked_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT user, '{s}' AS source, coalesce({s}, 'nan') AS value, timestamp FROM o" for s in C.EMBED_SOURCES)


USER_DOCUMENTS_SQL = f"""
WITH o AS ({TIMED_OP_SQL}), s AS ({_stacked_sql()})
SELECT user, source, string_agg(value, ',' ORDER BY timestamp, value) AS document FROM s GROUP BY user, source
"""

TERM_COUNTS_SQL = f"""
WITH o AS ({TIMED_OP_SQL}), s AS ({_stacked_sql()}),
t AS (SELECT source, user, unnest(regexp_extract_all(lower(value), '{_SQL_TOKEN}')) AS token FROM s)
SELECT source, user, token, count(*) AS count FROM t GROUP BY source, user, token
"""

TOKEN_VOCABULARY_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
v AS (SELECT source, token, count(*) AS doc_freq, CAST(sum(count) AS BIGINT) AS total_count FROM c GROUP BY source, token)
SELECT source, token, CAST(row_number() OVER (PARTITION BY source ORDER BY token) - 1 AS INTEGER) AS token_index,
       doc_freq, total_count
FROM v
"""

TFIDF_WEIGHTS_SQL = f"""
WITH o AS ({TIMED_OP_SQL}),
c AS ({TERM_COUNTS_SQL}),
n AS (SELECT count(DISTINCT user) AS n FROM o),
v AS (SELECT source, token, count(*) AS df FROM c GROUP BY source, token),
w AS (SELECT c.source, c.user, c.token, c.count * (ln((1 + n.n) / (1 + v.df)) + 1) AS w
      FROM c JOIN v USING (source, token) CROSS JOIN n)
SELECT source, user, token, w / sqrt(sum(w * w) OVER (PARTITION BY source, user)) AS weight FROM w
"""

IP_RISK_EXPOSURE_SQL = f"""
WITH pairs AS (
  SELECT user, ip FROM ({TIMED_OP_SQL}) WHERE ip IS NOT NULL
  UNION
  SELECT user, ip FROM ({TIMED_TRANS_SQL}) WHERE ip IS NOT NULL
),
meetings AS (
  SELECT a.user, a.ip, b.user AS other, l.label
  FROM pairs a LEFT JOIN pairs b ON a.ip = b.ip AND a.user <> b.user LEFT JOIN train_label l ON l.user = b.user
)
SELECT user, count(DISTINCT ip) AS ips, count(DISTINCT ip) FILTER (other IS NOT NULL) AS shared_ips, count(other) AS meetings,
       count(label) AS labelled_meetings, count(*) FILTER (label = 1) AS risky_meetings,
       count(*) FILTER (label = 1) / nullif(count(label), 0) AS risky_share
FROM meetings GROUP BY user
"""
