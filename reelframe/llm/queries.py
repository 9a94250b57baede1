"""Runnable jobs of this package: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (contamination, fingerprints, jaccard, language, likelihood, lines, neighbours, packing, phrases, secrets,
               substrings, toxicity)
from .text import learning_rows, read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(learning_rows())
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (~learning_rows()).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether its label was kept from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(learning_rows()))
    found = language.identify_language(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", (~learning_rows()).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = read_table(spark, folder, "benchmark")
    found = contamination.find_leaks(docs, items, keep=["doc_id"])
    n_hit = contamination.leaked_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaked_items").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratio = secrets.train_markov(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, ratio, keep=["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS[:3]),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(packing.pack_documents(docs, tokenizer))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their token ids in place of the ids."""
    @F.pandas_udf("long")
    def checksum(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda ids: zlib.crc32(np.asarray(ids, dtype="<u4").tobytes()))

    return pieces.select("doc_id", "start", "length", checksum("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=90)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's words are, each given the words on both sides."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = likelihood.count_words(docs)
    network = likelihood.train_network(docs, vocabulary)
    return likelihood.score_likelihood(docs, vocabulary, network, keep=["doc_id"])


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of 100-byte strings that occurred before."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next one.

    Their agreement shows what the fingerprints make of a known change and of a chance neighbour.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    taken = F.floor(size / 4).cast("int")
    edited = fingerprints.with_next(docs.withColumn("own", fingerprints.fingerprint(F.col("text")))).select(
        "doc_id", "own", "next_own", size.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), size - taken), F.substring("next_text", F.lit(1), taken)).alias("text"))
    found = fingerprints.fingerprints(edited.withColumn("edited_sha256", F.sha2(F.col("text").cast("binary"), 256)))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("samples")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("samples")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, folder, "documents").select("text", "lang"))
