"""Mix sources to target weights along a training run.

Each source has a schedule of weights over training time, from 0 (start) to 1
(end).  The integral of a source's weight up to some time is its share of the
demand so far.  Documents of a source are laid out in a fixed pseudo-random
order, and the number of words before a document is put into the inverse of the
source's demand: that gives the time at which training reaches it.  Sorting by
that time mixes the sources as scheduled.

A source with more demand than words starts again, at most ``MOST_PASSES``
times; demand beyond that goes to the other sources by weight.  A source with
less demand ends early: the words taken from it add up to its demand, the last
document being taken up to the word where demand ends.

A null source counts as a source of its own.  A null or empty text has size 0
and is taken 0 words.  An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import running_totals, written

MOST_PASSES = 3


@dataclass(frozen=True)
class Schedule:
    """Weights at the start and at the end of training, given in turn to the sources in code-point order, nulls last.

    Between the two a weight moves in a straight line, so a source's demand up
    to time t is ``start * t + (end - start) * t * t / 2`` and has a closed inverse.

    By default the weights are 5, 2 and 1 on average.  The first source leads at
    the start, and the smaller ones catch up towards the end.
    """

    start: tuple[float, ...] = (6.0, 1.5, 0.5)
    end: tuple[float, ...] = (4.0, 2.5, 1.5)


def word_count(text):
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_demand(sizes: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Per source of (``source``, ``size``): its size, its weights, and ``target``, the words that the mix asks of it.

    All targets add up to all words.  Where ``MOST_PASSES`` caps a target, the
    rest is dealt again by weight.  Filling up to a common level is the same as
    finding the level at which the capped targets add up to the total; sources
    are sorted by the level at which they reach their cap, so running sums find it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on, so a single window is small.
    turn = Window.orderBy(F.col("source").isNull(), "source")
    starts, ends = (F.array(*[F.lit(float(w)) for w in x]) for x in (schedule.start, schedule.end))
    at = (F.row_number().over(turn) - 1) % len(schedule.start)
    sources = sources.select("source", "source_size", F.get(starts, at).alias("w0"), F.get(ends, at).alias("w1"))
    sources = sources.withColumn("weight", (F.col("w0") + F.col("w1")) / 2)
    cap = F.col("source_size") * MOST_PASSES
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if this source and all later ones stay under their caps.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    leveled = sources.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") > cap)
    # The first source that stays under its cap sets the level for all after it.
    common = F.min(F.when(~F.col("capped"), F.struct(cap / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)
    return leveled.select("source", "source_size", "w0", "w1",
                          F.least(cap.cast("double"), F.coalesce(common["level"], F.lit(0.0)) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, schedule: Schedule = Schedule(), keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """One row per document, with the columns ``keep`` that identify it: ``size``, its source's size and ``target``, ``taken`` words, and ``positions``.

    ``positions`` holds the training time (0 to 1) of each pass that takes the
    document, so its length says how often it is used.
    """
    key = F.xxhash64(F.lit("order"), "doc_id")
    sizes = docs.select(*keep, "source", word_count("text").alias("size"), key.alias("key"))
    laid = running_totals(sizes, ["source", "key", *keep, "size"], "size", "mix-order")
    demand = written(source_demand(laid, schedule), "demand")
    # Words of all sources that sort earlier, to make the running total one of the source alone.
    ahead = demand.select("source", "source_size", "target", "w0", "w1", F.coalesce(
        F.sum("source_size").over(Window.orderBy(F.col("source").isNotNull(), "source").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("ahead")).withColumnRenamed("source", "of")
    rows = laid.join(ahead, F.col("source").eqNullSafe(F.col("of"))).withColumn("before", F.col("before") - F.col("ahead"))
    passes = F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))
    # Targets are cut to whole words.
    words = F.floor("target")

    def begin(p):
        return p * F.col("source_size") + F.col("before")

    taken = F.aggregate(passes, F.lit(0).cast("long"),
                        lambda s, p: s + F.greatest(F.lit(0), F.least("size", words - begin(p))).cast("long"))
    used = F.filter(passes, lambda p: (begin(p) < words) & (F.col("size") > 0))
    slope, middle = F.col("w1") - F.col("w0"), (F.col("w0") + F.col("w1")) / 2

    def time(p):
        share = begin(p) / words * middle
        return F.when(slope == 0, begin(p) / words).otherwise(
            F.coalesce(F.try_divide(2 * share, F.col("w0") + F.sqrt(F.greatest(F.lit(0.0), F.col("w0") * F.col("w0") + 2 * slope * share))), F.lit(0.0)))

    return rows.select(*keep, "source", "size", "source_size", "target", taken.alias("taken"),
                       F.transform(used, time).alias("positions"))


def mixed_documents(docs: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """The documents themselves, one row for each pass that takes them, sorted by training time.

    A document in which a source's demand ends stays whole.  Documents without
    words carry nothing to mix and are kept once, at the start.
    """
    # Two hashes of the whole row tell rows apart, also where ids are null or repeat; equal rows share their times.
    key = {"__a": F.xxhash64(*docs.columns), "__b": F.xxhash64(F.lit(1), *docs.columns)}
    keyed = docs.withColumns(key)
    times = mix(keyed, schedule, ["doc_id", *key]).select(*key, F.explode(
        F.when(F.col("size") > 0, F.col("positions")).otherwise(F.array(F.lit(0.0)))).alias("__time"))
    return keyed.dropDuplicates([*key]).join(times, [*key]).orderBy("__time", *key).select(docs.columns)
