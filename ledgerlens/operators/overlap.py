"""Per-user comparison of the value sets two logs hold.

For each user, A is the set of distinct non-null values of a column in the
operation log and B the same in the transaction log.  The sizes of their
intersection, union and differences are computed relationally: rows of both
logs are reduced to distinct (user, value) pairs tagged by side, then
counted per user.  Both steps are partial aggregates, so no user's set is
ever gathered into one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEY


def set_overlap(left: DataFrame, right: DataFrame, column: str, key: str = KEY) -> DataFrame:
    """in_both, in_either, op_only, trans_only, in_one per user present in either log."""
    tagged = (
        left.select(key, F.col(column).alias("_v"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
        .unionByName(right.select(key, F.col(column).alias("_v"), F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    )
    pairs = tagged.groupBy(key, "_v").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    present = F.col("_v").isNotNull()
    both = present & (F.col("_l") == 1) & (F.col("_r") == 1)
    l_only = present & (F.col("_l") == 1) & (F.col("_r") == 0)
    r_only = present & (F.col("_l") == 0) & (F.col("_r") == 1)
    return pairs.groupBy(key).agg(
        F.count_if(both).alias("in_both"),
        F.count_if(present).alias("in_either"),
        F.count_if(l_only).alias("op_only"),
        F.count_if(r_only).alias("trans_only"),
        (F.count_if(l_only) + F.count_if(r_only)).alias("in_one"),
    )
