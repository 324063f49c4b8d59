"""Operation documents, token counts, vocabulary and TF-IDF weights.

A user's document for a source column is the column's values over the
user's operation rows, a null written 'nan', joined with ','.  Since values
hold no commas and tokens never span a comma, the bag of tokens of a
document equals the union of the tokens of its values: the counts are
therefore built straight from the log rows with a partial aggregate, and
the document text itself is only materialised by ``user_documents``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY

# Runs of two or more word characters: Unicode letters, digits, underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
NULL_TOKEN_TEXT = "nan"

# Vocabularies up to this many tokens are broadcast to joins.
MAX_BROADCAST_VOCABULARY = 1_000_000


def value_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_TOKEN_TEXT))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def stack_sources(op: DataFrame, sources: Sequence[str], key: str = KEY, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (operation row, source) with the source's value text as ``value``."""
    pairs = F.array(*[F.struct(F.lit(s).alias("source"), value_text(s).alias("value")) for s in sources])
    return op.select(key, *extra, F.inline(pairs))


def user_documents(op: DataFrame, sources: Sequence[str], key: str = KEY, time_col: str = "timestamp",
                   day_col: str = "days_diff") -> DataFrame:
    """(user, source, document): values in time order (ties by value text) joined with ','.

    The document is one string per user and so grows with the user's rows.
    Its sorting work is split by day: each (user, source, day) chunk is
    sorted and joined by its own task, and since days are consecutive time
    ranges the final step only orders and joins at most one chunk per day.
    """
    stacked = stack_sources(op, sources, key, [time_col, day_col])
    pairs = F.collect_list(F.struct(F.col(time_col).alias("t"), F.col("value").alias("v")))
    chunks = stacked.groupBy(key, "source", day_col).agg(
        F.array_join(F.transform(F.array_sort(pairs), lambda p: p["v"]), ",").alias("_chunk"))
    parts = F.collect_list(F.struct(F.col(day_col).alias("d"), F.col("_chunk").alias("c")))
    return chunks.groupBy(key, "source").agg(
        F.array_join(F.transform(F.array_sort(parts), lambda p: p["c"]), ",").alias("document"))


def term_counts(op: DataFrame, sources: Sequence[str], key: str = KEY) -> DataFrame:
    """(source, user, token, count) for every token of each user's document."""
    stacked = stack_sources(op, sources, key)
    toks = stacked.select("source", key, F.explode(tokens(F.col("value"))).alias("token"))
    return toks.groupBy("source", key, "token").agg(F.count(F.lit(1)).alias("count"))


def token_vocabulary(counts: DataFrame, key: str = KEY) -> DataFrame:
    """(source, token, token_index, doc_freq, total_count) from term counts.

    token_index is the 0-based code-point rank within the source; the window
    runs over one row per distinct token.
    """
    vocab = counts.groupBy("source", "token").agg(
        F.count(key).alias("doc_freq"), F.sum("count").cast("long").alias("total_count"))
    w = Window.partitionBy("source").orderBy("token")
    return vocab.select("source", "token", (F.row_number().over(w) - 1).cast("int").alias("token_index"),
                        "doc_freq", "total_count")


def _maybe_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_VOCABULARY) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def idf() -> Column:
    """Smoothed inverse document frequency from ``n_docs`` and ``doc_freq``."""
    return F.log((1 + F.col("n_docs")) / (1 + F.col("doc_freq"))) + 1


def tfidf_weights(counts: DataFrame, vocab: DataFrame, n_docs: DataFrame, key: str = KEY) -> DataFrame:
    """(source, user, token, weight): count * (ln((1+N)/(1+df)) + 1), L2-normalised per user.

    ``n_docs`` has one row per source with column ``n_docs`` (N, users with
    any operation row).  The vocabulary and N are joined by broadcast after
    a size check; the norm is a per-(source, user) window over at most the
    vocabulary size.  Rows are dealt out by user alone, so that what is next
    gathered by user needn't be sent again.
    """
    weights = vocab.join(n_docs, "source").select("source", "token", idf().alias("_idf"))
    raw = counts.join(_maybe_broadcast(weights), ["source", "token"]).withColumn("_w", F.col("count") * F.col("_idf")).repartition(key)
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("source", key)))
    return raw.select("source", key, "token", (F.col("_w") / norm).alias("weight"))


def document_counts(op: DataFrame, sources: Sequence[str], key: str = KEY) -> DataFrame:
    """(source, n_docs): users with at least one operation row, per source."""
    n = op.select(key).distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    src = F.explode(F.array(*[F.lit(s) for s in sources])).alias("source")
    return n.select(src, "n_docs")
