"""Second stage of the scoring run: one wide feature row per user."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import aggregates as A
from ..operators import logs as L
from ..operators import pivots as P
from ..operators import profile as PR
from ..operators import svd as S
from ..operators import text as TX
from ..session import stored

EMBED_KINDS = {"tfidf": "svd_tfidf", "count": "svd_countvec"}


def embedding_matrix(op: DataFrame, kind: str, sources=C.EMBED_SOURCES,
                     counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(long matrix, vocabulary) for the TF-IDF or count embedding.

    The long matrix has rows (source, user, token_index, value).  Term
    counts and the vocabulary are read several times (document frequencies,
    size checks, the matrix itself), so both are written out first.
    """
    counts = counts if counts is not None else stored(TX.term_counts(op, sources), "term-counts")
    vocab = stored(TX.token_vocabulary(counts), "vocabulary")
    if kind == "tfidf":
        values = TX.tfidf_weights(counts, vocab, TX.document_counts(op, sources)).withColumnRenamed("weight", "value")
    else:
        values = counts.withColumn("value", F.col("count").cast("double"))
    long = values.join(vocab.select("source", "token", "token_index"), ["source", "token"]).select("source", C.KEY, "token_index", "value")
    return long, vocab


def behaviour_embeddings_long(spark: SparkSession, op: DataFrame, kind: str, sources=C.EMBED_SOURCES,
                              dim: int = C.EMBED_DIM, counts: DataFrame | None = None) -> DataFrame:
    """(user, source, svd_0..svd_{dim-1}) for every user with an operation row."""
    long, vocab = embedding_matrix(op, kind, sources, counts)
    sizes = {r["source"]: r["n"] for r in vocab.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    users = op.select(C.KEY).distinct()
    parts = []
    for s in sources:
        rows = stored(S.sparse_rows(long.where(F.col("source") == s)), "embedding-matrix")
        proj = S.project(rows, S.right_singular_vectors(rows, int(sizes.get(s, 0)), dim), "svd_")
        emb = users.join(proj, C.KEY, "left").select(
            C.KEY, F.lit(s).alias("source"),
            *[F.coalesce(F.col(f"svd_{j}"), F.lit(0.0)).alias(f"svd_{j}") for j in range(dim)])
        parts.append(emb)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def embedding_axes(spark: SparkSession, op: DataFrame, sources=C.EMBED_SOURCES, dim: int = C.EMBED_DIM,
                   counts: DataFrame | None = None) -> DataFrame:
    """What the embeddings learn: (source, token, idf, tfidf, count), the last two with the token's place on each axis."""
    counts = counts if counts is not None else stored(TX.term_counts(op, sources), "term-counts")
    matrices = {kind: embedding_matrix(op, kind, sources, counts) for kind in EMBED_KINDS}
    vocab = matrices["count"][1]
    sizes = {r["source"]: r["n"] for r in vocab.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}

    def place(kind: str, source: str) -> DataFrame:
        rows = stored(S.sparse_rows(matrices[kind][0].where(F.col("source") == source)), "embedding-matrix")
        v = S.right_singular_vectors(rows, int(sizes.get(source, 0)), dim)
        return spark.createDataFrame([(kind, source, i, row) for i, row in enumerate(v.tolist())],
                                     "kind string, source string, token_index int, axes array<double>")

    # Each search is a chain of short passes, so all run side by side.
    with ThreadPoolExecutor() as pool:
        places = reduce(DataFrame.unionByName, pool.map(place, *zip(*((k, s) for k in EMBED_KINDS for s in sources))))
    axes = places.groupBy("source", "token_index").agg(*[F.first(F.when(F.col("kind") == k, F.col("axes")), True).alias(k) for k in EMBED_KINDS])
    idf = vocab.join(TX.document_counts(op, sources), "source").select("source", "token", "token_index", TX.idf().alias("idf"))
    return idf.join(axes, ["source", "token_index"]).select("source", "token", "idf", *EMBED_KINDS)


def embed(op: DataFrame, axes: DataFrame, sources=C.EMBED_SOURCES, dim: int = C.EMBED_DIM, counts: DataFrame | None = None) -> DataFrame:
    """The forty embedding columns per user with operation rows, from fitted axes; tokens without a place don't count.

    ``svd_tfidf_<source>_<i>`` then ``svd_countvec_<source>_<i>``.
    """
    # A user's tokens meet before they get their places, since a count is much shorter than all the sums it adds to.
    counts = (counts if counts is not None else TX.term_counts(op, sources)).withColumnRenamed("count", "n").repartition(C.KEY)
    weighted = {"tfidf": F.col("n") * F.col("idf"), "count": F.col("n")}
    names = {f"{EMBED_KINDS[k]}_{s}_{j}": (k, s, j) for k in EMBED_KINDS for s in sources for j in range(dim)}
    sums = counts.join(axes, ["source", "token"]).groupBy(C.KEY).agg(
        *[F.sqrt(F.sum(F.when(F.col("source") == s, F.pow(weighted["tfidf"], 2)))).alias(f"norm_{s}") for s in sources],
        *[F.sum(F.when(F.col("source") == s, weighted[k] * F.col(k)[j])).alias(name) for name, (k, s, j) in names.items()])
    scaled = [(F.col(name) / F.col(f"norm_{s}") if k == "tfidf" else F.col(name)).alias(name) for name, (k, s, _) in names.items()]
    users = op.select(C.KEY).distinct()  # a user without a known token has a place too: 0 on every axis
    return users.join(sums.select(C.KEY, *scaled), C.KEY, "left").select(C.KEY, *[F.coalesce(name, F.lit(0.0)).alias(name) for name in names])


def behaviour_embeddings_wide(spark: SparkSession, op: DataFrame) -> DataFrame:
    """The forty embedding columns, fitted on the operations given."""
    counts = stored(TX.term_counts(op, C.EMBED_SOURCES), "term-counts")
    return embed(op, stored(embedding_axes(spark, op, counts=counts), "axes"), counts=counts)


# ----------------------------------------------------------------------------- feature matrix

def trans_block(trans: DataFrame, type1_value: str = C.TYPE1_OF_INTEREST) -> DataFrame:
    """Amount distribution, distinct counts, missing-ip share, last time and first day of a type.

    The non-distinct statistics share one aggregate; distinct counts, which
    multiply the rows, run in their own; the exact median comes from per-value
    counts.  All three are keyed by user.
    """
    from ..functions.stats import amount_profile_columns

    main = trans.groupBy(C.KEY).agg(
        *amount_profile_columns("amount", "user_amount"),
        *A.null_profile_columns("ip"),
        F.max("timestamp").alias("user_max_time"),
        F.min(F.when(F.col("type1") == F.lit(type1_value), F.col("days_diff"))).alias("user_type1_min_day"),
    )
    nuniq = A.distinct_counts(trans)
    med = A.exact_median(trans.select(C.KEY, "amount"), [C.KEY], "amount", out="user_amount_median")
    cols = ([f"user_amount_{s}" for s in ("min", "max", "mean", "std", "median", "skew", "var", "sum", "cnt")]
            + [f"user_trans_{c}_nuniq" for c in C.DISTINCT_COLUMNS]
            + ["user_trans_ip_null_cnt", "user_trans_ip_null_ratio", "user_max_time", "user_type1_min_day"])
    return main.join(nuniq, C.KEY).join(med, C.KEY, "left").select(C.KEY, *cols)


LOG_RATIO_COLUMNS = ("user_amount_per_days", "user_amount_per_cnt", "op1_cnt_per_user_amount_cnt",
                     "op2_cnt_per_user_amount_cnt", "ctr", "user_amount_cnt_per_acc_count")


def log_ratio_columns() -> dict:
    from ..functions.values import safe_ratio

    col = F.col
    return {
        "user_amount_per_days": safe_ratio(col("user_amount_sum"), col("user_trans_days_diff_nuniq")),
        "user_amount_per_cnt": safe_ratio(col("user_amount_sum"), col("user_amount_cnt")),
        "op1_cnt_per_user_amount_cnt": safe_ratio(col("op1_cnt"), col("user_amount_cnt")),
        "op2_cnt_per_user_amount_cnt": safe_ratio(col("op2_cnt"), col("user_amount_cnt")),
        "ctr": safe_ratio(col("op_count"), col("user_amount_cnt")),
        "user_amount_cnt_per_acc_count": safe_ratio(col("user_amount_cnt"), col("acc_count")),
    }


def pivot_block(trans: DataFrame) -> DataFrame:
    """Amount and last-seen pivots as one column of named cells."""
    return P.pivot_cells(L.fill_categories(trans), C.AMOUNT_PIVOT_DIMENSIONS, C.LAST_SEEN_DIMENSIONS)


def windowed_block(trans: DataFrame) -> DataFrame:
    """The 112 filtered amount statistics as ``user_amount_<stat>_<window>`` columns."""
    specs = A.day_windows(C.DAY_WINDOWS) + A.hour_windows(C.HOUR_WINDOWS) + A.week_windows(C.WEEK_SLOTS)
    return A.windowed_stats_wide(trans, specs)


def feature_matrix(spark: SparkSession, profile: DataFrame, trans: DataFrame, op: DataFrame, with_embeddings: bool = True,
                   counts: DataFrame | None = None, axes: DataFrame | None = None) -> DataFrame:
    """One row per profile user: profile arithmetic, log aggregates, pivots, embeddings.

    Blocks are per-user aggregates joined to the profile on the user key.
    A user absent from a block gets null in all its columns.  The pivots are one
    column of (name, value) pairs, since their categories have no bound.  Text
    columns left in the profile are replaced by dense codes.  ``counts`` and
    ``axes`` are frequencies and embedding axes fitted before; by default they
    are fitted on the rows given.  The blocks are joined where their
    aggregates end, already dealt out by user, so their wide rows are neither
    written nor sent once more.  Payments are dealt out by user before they are
    added up: a user has few of them, and each is much shorter than the sums it
    adds to.  All payments of a user are then read by one task, which can spill.
    """
    from ..operators.clean import encode_string_columns

    trans = trans.repartition(C.KEY)
    base = profile.drop("service3_level").withColumns(PR.ratio_columns(C.PROFILE_RATIO_PAIRS[:3]))
    base = PR.with_value_counts(base, PR.value_counts(base, C.FREQUENCY_COLUMNS) if counts is None else counts, C.FREQUENCY_COLUMNS)
    base = base.withColumns(PR.product_columns(base, C.PRODUCT_PAIRS))
    base = base.withColumns(PR.ratio_columns(C.PROFILE_RATIO_PAIRS[3:]))
    # Text columns exist only in the profile; encoding them here keeps the
    # dictionary job off the wide joined plan.
    base = encode_string_columns(base, exclude=(C.KEY, "split"))
    blocks = [trans_block(trans), A.activity_profile(op), windowed_block(trans), pivot_block(trans)]
    if with_embeddings:
        blocks.append(embed(op, axes) if axes is not None else behaviour_embeddings_wide(spark, op))
    out = base
    for b in blocks:
        out = out.join(b, C.KEY, "left")
    return out.withColumns(log_ratio_columns())
