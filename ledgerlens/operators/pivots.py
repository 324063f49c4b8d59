"""Dense per-user pivots of transaction categories.

A pivot cell exists for every (user, category) pair, zero-filled where the
user never used the category.  The category vocabularies are found by one
small distinct job over all splits; their size is checked before they are
broadcast, since a code vocabulary is small but not promised to be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KEY


def _stack(log: DataFrame, dims: Sequence[str], key: str, extra: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in dims])
    return log.select(key, *extra, F.inline(pairs))


def category_vocabulary(log: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Distinct (dimension, category) pairs over all rows."""
    return _stack(log, dims, KEY, []).select("dimension", "category").distinct()


def _dense_spine(log: DataFrame, dims: Sequence[str], key: str, max_categories: int) -> DataFrame:
    """One row per (user with rows, dimension, category of that dimension)."""
    vocab = category_vocabulary(log, dims).groupBy("dimension").agg(F.collect_list("category").alias("cats"))
    n = category_vocabulary(log, dims).count()
    if n <= max_categories:
        vocab = F.broadcast(vocab)
    users = log.select(key).distinct()
    per_dim = users.select(key, F.explode(F.array(*[F.lit(d) for d in dims])).alias("dimension"))
    return per_dim.join(vocab, "dimension").select(key, "dimension", F.explode("cats").alias("category"))


def pivot_long(log: DataFrame, dims: Sequence[str], measures: Sequence[tuple[str, Column]], extra: Sequence[str],
               zero: dict[str, Column], key: str = KEY, max_categories: int = 10000) -> DataFrame:
    """Aggregate ``measures`` per (user, dimension, category), zero-filled over the vocabulary."""
    sparse = _stack(log, dims, key, extra).groupBy(key, "dimension", "category").agg(
        *[m.alias(name) for name, m in measures])
    spine = _dense_spine(log, dims, key, max_categories)
    joined = spine.join(sparse, [key, "dimension", "category"], "left")
    return joined.select(key, "dimension", "category",
                         *[F.coalesce(F.col(name), zero[name]).alias(name) for name, _ in measures])


def amount_pivot_long(log: DataFrame, dims: Sequence[str], key: str = KEY) -> DataFrame:
    """amount_count, amount_sum, amount_max, amount_min per (user, dimension, category)."""
    measures = [
        ("amount_count", F.count("amount")),
        ("amount_sum", F.sum("amount")),
        ("amount_max", F.max("amount")),
        ("amount_min", F.min("amount")),
    ]
    zero = {"amount_count": F.lit(0).cast("long"), "amount_sum": F.lit(0.0), "amount_max": F.lit(0.0),
            "amount_min": F.lit(0.0)}
    return pivot_long(log, dims, measures, ["amount"], zero, key)


def last_seen_pivot_long(log: DataFrame, dims: Sequence[str], key: str = KEY) -> DataFrame:
    """timestamp_max per (user, dimension, category), 0 where unused."""
    measures = [("timestamp_max", F.max("timestamp"))]
    return pivot_long(log, dims, measures, ["timestamp"], {"timestamp_max": F.lit(0).cast("long")}, key)


def pivot_cells(log: DataFrame, amount_dims: Sequence[str], time_dims: Sequence[str], key: str = KEY) -> DataFrame:
    """(user, pivots): each user's cells as (name, value) pairs, ascending by name.

    A category C of dimension D in which the user has a row gives
    ``user_D_C_amount_<count|sum|max|min>`` and, for ``time_dims``,
    ``user_D_C_timestamp_max``.  A name that isn't listed means 0.  Categories
    never become columns, so their number doesn't matter to the plan, and a user
    holds only the cells of categories that the user has.
    """
    dims = sorted({*amount_dims, *time_dims})
    found = _stack(log, dims, key, ["amount", "timestamp"]).groupBy(key, "dimension", "category").agg(
        F.count("amount").alias("count"), F.sum("amount").alias("sum"), F.max("amount").alias("max"), F.min("amount").alias("min"),
        F.max("timestamp").alias("time"))

    def cells(c: Column) -> Column:
        def cell(column: str, name: str) -> Column:
            return F.struct(F.concat(F.lit("user_"), c["dimension"], F.lit("_"), c["category"], F.lit(f"_{name}")).alias("name"),
                            F.coalesce(c[column].cast("double"), F.lit(0.0)).alias("value"))

        none = F.array().cast("array<struct<name: string, value: double>>")
        amounts = F.when(c["dimension"].isin(*amount_dims), F.array(*[cell(m, f"amount_{m}") for m in ("count", "sum", "max", "min")])).otherwise(none)
        times = F.when(c["dimension"].isin(*time_dims), F.array(cell("time", "timestamp_max"))).otherwise(none)
        return F.concat(amounts, times)

    # The long names are made last, so that they aren't sent between tasks.
    listed = found.groupBy(key).agg(F.collect_list(F.struct("dimension", "category", "count", "sum", "max", "min", "time")).alias("c"))
    return listed.select(key, F.sort_array(F.flatten(F.transform("c", cells))).alias("pivots"))
