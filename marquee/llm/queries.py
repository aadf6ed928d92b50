"""Corpus queries: each applies one operator to the whole tables of a data folder.

They take ``(spark, data_dir)`` and return a DataFrame. Where an operator yields
texts, spans or token ids, the query returns digests of them, which are small
enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (decontaminate, infilling, language, lines, overlap, packing, resampling, rules, simhash,
                         suffixes, trees, wavelet)
from marquee.llm.common import table
from marquee.llm.statistics import text_statistics
from marquee.session import fresh_dir
from marquee.sources.tables import input_files


def hashed_fold(folds: int) -> Column:
    """The document's fold, 0 to ``folds - 1``, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each text is of good quality.

    Trees learn from labelled documents outside fold 1 of 3, which is held out.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(hashed_fold(3) == 1, F.lit(False))
    model = trees.train_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"),
                         trees.quality_score(model)(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups linked by at most two differing bits."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def common_lines(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)``: texts without lines that ten documents share.

    The table's files are added as up to ``batches`` successive batches.
    """
    docs = table(spark, data_dir, "documents")
    files = input_files(docs)
    size = max(1, -(-len(files) // batches))
    runs = lines.LineRuns(spark)
    for start in range(0, len(files), size):
        runs.add(spark.read.schema(docs.schema).parquet(*files[start:start + size]))
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return runs.clean(docs.select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds.

    ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``.
    """
    found = decontaminate.contamination(table(spark, data_dir, "documents"),
                                        table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's pieces lie in sequences of 2048 tokens.

    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from token shards."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "llm/token-shards")
    wavelet.write_shards(table(spark, data_dir, "documents"), path, folder)
    tokens = wavelet.read_tokens(wavelet.read_shards(spark, folder))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``: the language of each text.

    Profiles are learned from documents outside fold 2 of 4, which is held out.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(hashed_fold(4) == 2, F.lit(False))
    found = language.identify(docs, language.train_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics of each text and whether it passes fixed limits and the learned rules.

    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    rejected_by)``. Texts under 20 words, or with over 30 percent of their words in repeated
    eight-word windows, fail the limits.
    """
    docs = table(spark, data_dir, "documents")
    learned = rules.train_rules(docs, table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = rules.rejecting_rule(learned)
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rejected.isNull()).alias("kept"),
        rejected.alias("rejected_by"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``: texts without passages found elsewhere.

    A passage is a string of 200 bytes; ``n_spans`` counts the stretches that went.
    """
    found = suffixes.without_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``: the twentieth of the texts drawn to resemble the benchmark.

    ``rank`` is null for texts that are not drawn.
    """
    found = resampling.ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each text was cut for fill-in-the-middle training, with digests of the output and of the text
    rebuilt from it.

    ``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``.
    """
    found = infilling.with_originals(infilling.fill_in_middle(table(spark, data_dir, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(F.col("original").cast("binary"), 256).alias("restored_sha256"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups linked by nine tenths of their three-word runs."""
    return overlap.overlap_groups(table(spark, data_dir, "documents"))
