"""Training-data jobs: each takes a SparkSession and the folder that holds the
tables (``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages``;
one Parquet dataset each), runs one operator over a whole table and returns
one row per document, page or vector with figures and digests of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.alignment import align_tokens
from basketlens.llm.copies import near_copies
from basketlens.llm.language import score_difference
from basketlens.llm.lines import host, html_text, without_boilerplate
from basketlens.llm.packing import pack, token_pieces
from basketlens.llm.passages import find_passages
from basketlens.llm.pieces import decode_pieces, encode_pieces
from basketlens.llm.quality import learn_quality, score_quality
from basketlens.llm.repeats import without_repeats
from basketlens.llm.token_files import read_tokens, write_tokens
from basketlens.llm.toxicity import learn_insults, score_toxicity
from basketlens.llm.vectors import near_vectors
from basketlens.llm.whitening import whiten
from basketlens.sources.scratch import work_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, folder, "benchmark"))
    hits = F.size("passage_words").cast("long")
    return found.select(
        "doc_id",
        F.col("passage_total").alias("n_words"),
        hits.alias("n_hit"),
        F.size("passage_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passage_items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded token ids, and where the files hold each, as read back."""
    path = work_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path, digests=True).select(F.col("id").alias("doc_id"), "start", F.col("tokens").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur elsewhere."""
    found = without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_runs", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_runs").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, folder, "documents").select("doc_id", "text"), _remainder(3) == 1
    model = learn_quality(docs, read(spark, folder, "labels"), ~held_out)
    return _scored(score_quality(docs, model), held_out, "quality_score")


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from four fifths of the labelled ones."""
    docs, held_out = read(spark, folder, "documents").select("doc_id", "text"), _remainder(5) == 0
    lexicon = learn_insults(docs, read(spark, folder, "labels"), ~held_out)
    return _scored(score_toxicity(docs, lexicon), held_out, "toxicity_score")


def _remainder(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, held_out: Column, score: str) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into pieces, and whether these decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, folder, "documents").select("doc_id", F.col("text").alias("source"))
    decoded = decode_pieces(encode_pieces(docs, model, text="source", digests=True), model)
    same = F.col("text") == F.coalesce("source", F.lit(""))
    return decoded.select("doc_id", "piece_count", "pieces_crc32", same.alias("restored"), "pieces")


#: Ids (8 bytes each) up to which a list of documents is sent to every task.
BROADCAST_IDS = 4_000_000


def domain_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole collection."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    good = F.broadcast(good) if good.count() <= BROADCAST_IDS else good
    docs = docs.join(good, "doc_id", "left")
    return score_difference(docs, F.col("good"), docs).drop("text", "good")


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The readable text of each web page without the lines that fill its site's pages."""
    pages = read(spark, folder, "pages")
    return without_boilerplate(pages.select("page_id", host(F.col("url")).alias("site"), html_text(F.col("html")).alias("text")), "site")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings at a cosine of 0.9 or more, and the groups they form."""
    found = near_vectors(read(spark, folder, "embeddings"))
    return found.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), _kept("vec_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 % alike."""
    found = near_copies(read(spark, folder, "documents"), shingle=4)
    return found.select("doc_id", F.col("shingles").alias("n_shingles"), F.col("component").alias("component_id"), _kept("doc_id"))


def _kept(id: str) -> Column:
    return (F.col(id) == F.col("component")).alias("kept")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row for each."""
    found = whiten(read(spark, folder, "embeddings"), components=16)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "x"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.col("vectors").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "x.whitened",
        "x.explained",
        "identity_error",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2048 tokens."""
    pieces = token_pieces(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.withColumnRenamed("sequence", "sequence_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in each document."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(read(spark, folder, "documents"), a, b, digest=True)
    return found.toDF("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
