"""Jobs over both event logs together: each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import groups as G
from ..operators import history as H
from ..session import stored
from ..sources.tables import RawTables
from .op_jobs import TIMED_OP_SQL, op_log
from .trans_jobs import TIMED_TRANS_SQL, trans_log


def _logs(spark: SparkSession, data_dir: str, when: str) -> tuple[DataFrame, DataFrame]:
    """Payments and operations, parsed once and written, since the jobs read them more than once."""
    return (stored(trans_log(spark, data_dir).select("user", when, "ip", "amount"), "timed-trans"),
            stored(op_log(spark, data_dir).select("user", when, "ip"), "timed-op"))


def payment_context(spark: SparkSession, data_dir: str, window: int = 86400) -> DataFrame:
    """Each payment with what came before it: recent payments and operations, and whether its ip address is new."""
    return H.payment_context(trans_log(spark, data_dir), op_log(spark, data_dir), window)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each user from each active day on, written as a table."""
    return stored(H.user_history(*_logs(spark, data_dir, "days_diff")), "user-history")


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users with largely the same ip addresses, who may be the same people."""
    both = op_log(spark, data_dir).select("user", "ip").unionByName(trans_log(spark, data_dir).select("user", "ip"))
    return G.account_groups(both, RawTables(spark, data_dir).train_label)


# ----------------------------------------------------------------------------- SQL

EVENTS_SQL = f"""
SELECT user, timestamp, days_diff, amount, ip, 1 AS pay FROM ({TIMED_TRANS_SQL})
UNION ALL SELECT user, timestamp, days_diff, NULL, ip, 0 FROM ({TIMED_OP_SQL})
"""

PAYMENT_CONTEXT_SQL = f"""
WITH e AS ({EVENTS_SQL})
SELECT user, timestamp, amount, ip, CAST(coalesce(sum(pay) OVER recent, 0) AS BIGINT) AS payments_before,
       CAST(coalesce(sum(1 - pay) OVER recent, 0) AS BIGINT) AS ops_before, coalesce(sum(amount) OVER recent, 0.0) AS amount_before,
       timestamp - max(CASE WHEN pay = 0 THEN timestamp END) OVER (
         PARTITION BY user ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since_last_op,
       CASE WHEN ip IS NOT NULL THEN timestamp = min(timestamp) OVER (PARTITION BY user, ip) END AS new_ip
FROM e WINDOW recent AS (PARTITION BY user ORDER BY timestamp RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY pay = 1
"""

USER_HISTORY_SQL = f"""
WITH e AS ({EVENTS_SQL}), d AS (SELECT DISTINCT user, days_diff FROM e)
SELECT d.user, d.days_diff AS valid_from,
       (SELECT min(n.days_diff) FROM d n WHERE n.user = d.user AND n.days_diff > d.days_diff) AS valid_to,
       count(DISTINCT e.days_diff) AS active_days, count(*) FILTER (e.pay = 0) AS op_rows, count(*) FILTER (e.pay = 1) AS trans_rows,
       coalesce(sum(e.amount), 0.0) AS amount_sum, max(e.amount) AS amount_max, count(DISTINCT e.ip) AS ips
FROM d JOIN e ON e.user = d.user AND e.days_diff <= d.days_diff GROUP BY d.user, d.days_diff
"""

ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT user, ip FROM ({EVENTS_SQL}) WHERE ip IS NOT NULL),
n AS (SELECT user, count(*) AS k FROM s GROUP BY user),
c AS (SELECT a.user AS a, b.user AS b, count(*) AS common FROM s a JOIN s b ON a.ip = b.ip AND a.user <> b.user GROUP BY a.user, b.user),
l AS (SELECT a, b FROM c JOIN n x ON x.user = a JOIN n y ON y.user = b WHERE common >= 2 AND 2 * common >= x.k + y.k - common),
r AS (SELECT a AS user, a AS other FROM l UNION SELECT r.user, l.b FROM r JOIN l ON l.a = r.other),
g AS (SELECT user, min(other) AS group_id FROM r GROUP BY user),
t AS (SELECT group_id, count(*) AS group_size, count(label) AS labelled, count(*) FILTER (label = 1) AS risky
      FROM g LEFT JOIN train_label USING (user) GROUP BY group_id)
SELECT g.user, group_id, group_size, (SELECT count(*) FROM l WHERE l.a = g.user) AS links, labelled, risky FROM g JOIN t USING (group_id)
"""
