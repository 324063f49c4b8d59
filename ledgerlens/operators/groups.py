"""Groups of users who largely share a set of values, such as ip addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY, LABEL
from ..session import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a").where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``first``) for every node of the links (``a``, ``b``): the smallest node it is connected to.

    Links are turned into stars around ever smaller nodes until they no longer
    change.  Every round is written; the driver sees only a count and a checksum.
    """
    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    links, seen = stored(links.select("a", "b").where("a <> b"), "links"), None
    while (now := mark(links)) != seen:
        links, seen = stored(_stars(_stars(links, larger=True), larger=False), "links"), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("first")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("first")).distinct())


def _marked(sets: DataFrame) -> DataFrame:
    """Add ``bits``: two words in which every value of the set has set one bit each."""
    whole = Window.partitionBy("set")
    return sets.withColumn("bits", F.array(*[
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({seed}, v), 64) as int))")).over(whole) for seed in (2, 3)]))


def candidate_pairs(rare: DataFrame, least_common: int) -> DataFrame:
    """Pairs of different sets that share a rare value and may be half the same: ``a``, ``b`` and their sizes.

    A bit that only one set has stands for at least one value that the other
    lacks.  And if a shared value is the first one, the sets have only what
    comes after it in common besides.  Pairs that can't reach the number of common values
    are dropped where they are found, before anything is dealt out again.
    """
    a, b = (rare.select("v", *[F.col(c).alias(f"{c}_{s}") for c in ("set", "n", "place", "bits")]) for s in ("a", "b"))
    need = F.greatest(F.lit(least_common), F.ceil((F.col("n_a") + F.col("n_b")) / 3))
    possible = F.lit(True)
    for x, y in (("a", "b"), ("b", "a")):
        possible &= F.col(f"n_{x}") - F.col(f"place_{x}") + 1 >= need
        for i in (0, 1):
            alone = F.col(f"bits_{x}")[i].bitwiseAND(F.bitwise_not(F.col(f"bits_{y}")[i]))
            possible &= F.col(f"n_{x}") - F.bit_count(alone) >= need
    return a.join(b, "v").where((F.col("set_a") < F.col("set_b")) & possible).select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), "n_a", "n_b").distinct()


def similar_sets(log: DataFrame, column: str, least_common: int = 2, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Which users have largely the same values: at least ``least_common`` in common, and half of all that the two have.

    Returns (user, ``set``, ``users``), where users with equal sets share the name
    of their first user, and the links (``a``, ``b``) between different sets.

    Two sets that are half the same must share one of their rarest values: of n
    values the n + 1 - max(``least_common``, n / 2) rarest are enough.  So a value that
    very many users have, such as the address of a mobile network, pairs only
    users who have hardly any other.
    """
    values = stored(log.where(F.col(column).isNotNull()).select(key, F.col(column).alias("v")).distinct(), "user-values")
    # The size and two 64-bit hashes tell sets apart.
    marks = values.groupBy(key).agg(F.count("v").alias("n"), F.bit_xor(F.xxhash64("v")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "v")).alias("y"))
    marks = stored(marks.where(F.col("n") >= least_common), "sets")
    kinds = marks.groupBy("n", "x", "y").agg(F.min(key).alias("set"), F.count(key).alias("users"))
    members = stored(marks.join(kinds, ["n", "x", "y"]).select(key, "set", "users", "n"), "set-members")

    sets = values.join(members.where(F.col(key) == F.col("set")).select("set", "n"), F.col(key) == F.col("set")).select("set", "n", "v")
    spread = sets.groupBy("v").agg(F.count("set").alias("spread"))
    place = F.row_number().over(Window.partitionBy("set").orderBy("spread", "v"))
    sets = stored(_marked(sets.join(spread, "v").select("set", "n", "v", place.alias("place"))), "ranked-values")
    rare = sets.where(F.col("place") <= F.col("n") + 1 - F.greatest(F.lit(least_common), F.ceil(F.col("n") / 2)))
    common = (candidate_pairs(rare, least_common).join(sets.select(F.col("set").alias("a"), "v"), "a").join(sets.select(F.col("set").alias("b"), "v"), ["b", "v"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.count("v").alias("common")))
    links = common.where((F.col("common") >= least_common) & (3 * F.col("common") >= F.col("n_a") + F.col("n_b"))).select("a", "b")
    return members.select(key, "set", "users"), stored(links, "set-links")


def account_groups(log: DataFrame, labels: DataFrame, column: str = "ip", key: str = KEY, label: str = LABEL) -> DataFrame:
    """One row per user who is linked to another: the group, its size, the user's own links, and labelled and risky users in it."""
    members, links = similar_sets(log, column, key=key)
    sizes = members.select("set", "users").distinct()
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = ends.join(sizes, F.col("b") == F.col("set")).groupBy(F.col("a").alias("set")).agg(F.sum("users").alias("others"))
    found = (members.join(linked, "set", "left").join(connected(links).withColumnRenamed("node", "set"), "set", "left")
             .select(key, F.coalesce("first", "set").alias("group_id"), (F.col("users") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
             .where("links > 0"))
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("risk"))
    found = stored(found.join(known, key, "left"), "grouped-users")
    totals = found.groupBy("group_id").agg(F.count(key).alias("group_size"), F.count("risk").alias("labelled"), F.count_if(F.col("risk") == 1).alias("risky"))
    return found.join(totals, "group_id").select(key, "group_id", "group_size", "links", "labelled", "risky")
