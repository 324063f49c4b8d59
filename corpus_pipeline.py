"""Prepare a corpus: each stage reads what the one before it kept.

Languages are identified, near copies removed, personal data masked, sources
mixed to their target weights, and the result packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, mixing, packing, pii, simhash
from ledgerlens.llm.tables import read, written


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents in which no language can be told go.

    If there is nothing to learn languages from, as when ``lang`` is null in
    every row, all documents with letters stay and keep their ``lang``.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model, docs.columns, ("__lang", "__score"))
    return found.where(F.col("__lang") != language.UNDETERMINED).withColumn("lang", F.col("__lang")).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_of_groups(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder where a text holds an email or ip address, a card or a phone number."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    return mixing.mixed_documents(docs)


#: Runs of the training order that are packed one after the other.  Between two copies of a document lies more than an
#: eighth of the training order, so they never meet in a sequence.
SEGMENTS = 8


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence; sequences are numbered in training order."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(packing.with_segment(docs, SEGMENTS), vocabulary, segment="__segment"))


STAGES = [
    ("language", identify_languages),
    ("near copies", remove_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder, writing each one's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
