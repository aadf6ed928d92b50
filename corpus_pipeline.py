"""From raw documents to packed training sequences.

``STAGES`` lists the steps. Each takes ``(spark, docs, sf_dir)``, works on all
documents that the step before it kept, and returns a DataFrame that is written
as Parquet and read again as the next step's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, lines, packing, simhash, trees
from marquee.llm.common import table, written


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return trees.drop_low_quality(docs, table(spark, sf_dir, "labels"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share."""
    return lines.drop_common_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with the training sequence and offset that each one is packed at."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
