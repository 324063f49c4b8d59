"""The operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import idfiles, language, licences, mixing, nearest, packing, pii, quality, scoring, simhash
from ledgerlens.llm.tables import id_remainder, read
from ledgerlens.session import work_dir


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document, with their positions in the source text."""
    return pii.scan_report(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; the last fifth is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.where("not held_out"), labels)
    scored = quality.with_score(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, with the sentences that say so."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(read(spark, data_dir, "documents"), vocabulary))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the last quarter is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"))
    return language.with_language(docs, language.train(docs.where("not held_out")), ["doc_id", "held_out"], ("lang_pred", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = nearest.whole_vectors(read(spark, data_dir, "embeddings"))
    return nearest.top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them; the last tenth is held out."""
    scored = scoring.score_texts(read(spark, data_dir, "documents"), id_remainder(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and tell from these where each document's ids lie.

    The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    folder = work_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    idfiles.write_ids(idfiles.token_ids(read(spark, data_dir, "documents"), vocabulary), folder)
    return idfiles.read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
