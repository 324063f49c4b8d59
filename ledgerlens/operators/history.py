"""What was known about a user at a moment: the context of each payment, and the history by day.

Both look back only.  A very active user's rows are first added up by second or
by day, so that few are left to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY
from ..session import stored_by


def stacked_events(payments: DataFrame, operations: DataFrame, when: str, key: str = KEY) -> DataFrame:
    """Both logs as (user, ``when``, ip, amount, payments, operations); the last two are 1 or 0."""
    parts = [log.select(key, when, "ip", amount.cast("double").alias("amount"), F.lit(pay).alias("payments"), F.lit(1 - pay).alias("operations"))
             for log, amount, pay in ((payments, F.col("amount"), 1), (operations, F.lit(None), 0))]
    return parts[0].unionByName(parts[1])


def payment_context(payments: DataFrame, operations: DataFrame, window: int = 86400, key: str = KEY) -> DataFrame:
    """Per payment: the user's payments and operations in the ``window`` seconds before it, and whether its ip is new.

    Rows of the same second don't count for each other.  Time is cut into blocks
    of ``window`` seconds.  What lies in the window of a payment is then the end
    of one block and the beginning of the next, and each is a running sum inside
    its block.  Nothing is subtracted, so empty windows are exactly 0.

    Both logs are dealt out by user once and stay there: all rows of a user are
    read by one task, which can spill.
    """
    events = stored_by(stacked_events(payments, operations, "timestamp", key), key, "events")
    t, sums = F.col("timestamp"), ("payments", "operations", "amount")
    moments = events.groupBy(key, "timestamp").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.max(F.when(F.col("operations") > 0, t)).alias("op_time"))
    # Beside each moment with a payment stands the moment at which its window begins.
    moment = F.struct("timestamp", *sums, "op_time", F.lit(False).alias("is_start"))
    start = F.struct((t - window).alias("timestamp"), *[F.lit(0).cast(moments.schema[c].dataType).alias(c) for c in sums],
                     F.lit(None).cast("long").alias("op_time"), F.lit(True).alias("is_start"))
    rows = moments.select(key, F.inline(F.when(F.col("payments") > 0, F.array(moment, start)).otherwise(F.array(moment))))
    rows = rows.withColumn("block", t - F.pmod(t, F.lit(window)))

    block = Window.partitionBy(key, "block")
    earlier = block.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    onwards = block.orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("is_start")
    halves = rows.select(
        key, "block", "is_start", F.when(start, t + window).otherwise(t).alias("timestamp"), F.col("payments").alias("here"),
        *[F.when(start, F.sum(c).over(onwards)).otherwise(F.sum(c).over(earlier)).alias(f"{c}_before") for c in sums],
        F.max("op_time").over(earlier).alias("op_time")).where("is_start or here > 0")
    around = halves.groupBy(key, "timestamp").agg(
        *[F.coalesce(F.sum(f"{c}_before"), F.lit(0)).alias(f"{c}_before") for c in sums],
        F.max(F.when(~start, F.col("op_time"))).alias("op_time"), F.max(F.when(~start, F.col("block"))).alias("block"))

    blocks = moments.groupBy(key, (t - F.pmod(t, F.lit(window))).alias("block")).agg(F.max("op_time").alias("last"))
    blocks = blocks.select(key, "block", F.max("last").over(
        Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("older_op_time"))
    around = around.join(blocks, [key, "block"]).withColumn("op_time", F.coalesce("op_time", "older_op_time"))
    met = events.where("ip is not null").groupBy(key, "ip").agg(F.min("timestamp").alias("met"))
    return events.where("payments = 1").select(key, "timestamp", "amount", "ip").join(around, [key, "timestamp"]).join(met, [key, "ip"], "left").select(
        key, "timestamp", "amount", "ip", "payments_before", F.col("operations_before").alias("ops_before"), "amount_before",
        (t - F.col("op_time")).alias("since_last_op"), (F.col("met") >= t).alias("new_ip"))


def user_history(payments: DataFrame, operations: DataFrame, key: str = KEY) -> DataFrame:
    """One row per user and active day, with totals of all the user's rows up to and including that day.

    The row holds from its day until the user's next active day, so the state of
    any past day is ``valid_from <= day and (valid_to is null or day < valid_to)``.
    """
    events = stacked_events(payments, operations, "days_diff", key)
    days = events.groupBy(key, "days_diff").agg(
        F.sum("operations").alias("ops"), F.sum("payments").alias("trans"), F.sum("amount").alias("total"), F.max("amount").alias("most"))
    # An ip address counts from the day on which the user is first seen with it.
    met = events.where("ip is not null").groupBy(key, "ip").agg(F.min("days_diff").alias("days_diff"))
    days = days.join(met.groupBy(key, "days_diff").agg(F.count("ip").alias("met")), [key, "days_diff"], "left")
    by_day = Window.partitionBy(key).orderBy("days_diff")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        key, F.col("days_diff").alias("valid_from"), F.lead("days_diff").over(by_day).alias("valid_to"),
        F.count(F.lit(1)).over(so_far).alias("active_days"), F.sum("ops").over(so_far).alias("op_rows"),
        F.sum("trans").over(so_far).alias("trans_rows"), F.coalesce(F.sum("total").over(so_far), F.lit(0.0)).alias("amount_sum"),
        F.max("most").over(so_far).alias("amount_max"), F.coalesce(F.sum("met").over(so_far), F.lit(0)).alias("ips"))
