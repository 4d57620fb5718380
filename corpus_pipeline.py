"""From raw documents to training pieces, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the source tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.copies import without_near_copies
from basketlens.llm.jobs import read
from basketlens.llm.lines import without_boilerplate
from basketlens.llm.passages import clean_of_passages
from basketlens.llm.pieces import encode_pieces
from basketlens.llm.quality import learn_quality, score_quality
from basketlens.sources.scratch import work_folder

#: A line on more than this share of a source's documents is boilerplate.
LINE_RATIO = 0.02


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled texts are mostly good."""
    model = learn_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that fill their source's documents."""
    found = without_boilerplate(docs, "source", ratio=LINE_RATIO)
    return found.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return clean_of_passages(docs, read(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's sampled pieces, ready for training."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "source", "lang", "pieces")


STAGES = [
    ("quality", good_quality),
    ("lines", without_common_lines),
    ("copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written before the next reads it."""
    docs, folder = read(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
