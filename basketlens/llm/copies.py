"""Group documents that are near copies of each other (MinHash with tensored banding).

Two documents link when their sets of word shingles have a Jaccard similarity
of at least 0.8.  Candidates come from hash tables as usual, but the tables'
keys are not made of fresh minhashes each: two small collections of half keys
are computed, and every pair of one half from each is the key of a table.  So
2 x 8 halves serve 64 tables, for about a quarter of the minhashes.

Documents that share a bucket are only joined to the bucket's first one, which
gives candidate groups without listing pairs.  Inside a group, similarities
are exact: intersection sizes of whole shingle sets, counted by blocks.  A
group too large for one task is cut into parts and each pair of parts is a
task, so nothing is dropped however many copies a document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import components, local_roots
from basketlens.llm.shingles import minhashes, shingle_sets
from basketlens.llm.text import SPACES, mix, texts
from basketlens.sources.scratch import checkpoint_root

SHINGLE = 5
PERCENT = 80
HALVES = 8
HALF_SIZE = 2
PART_ROWS = 512
#: A table of candidates up to this many rows (16 bytes each) is sent to every task.
BROADCAST_ROWS = 1_000_000
SEED = 41


def _sketches(shingle: int, halves: int, half_size: int):
    def sketch(batches):
        for chunk in texts(batches):
            hashes, bounds = shingle_sets(chunk, shingle, SPACES)
            sizes = np.diff(bounds)
            sums = np.append(np.uint64(0), np.cumsum(hashes))
            squares = np.append(np.uint64(0), np.cumsum(mix(hashes)))
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(chunk), 2 * halves), np.uint64)
            if len(full):
                least = minhashes(hashes, np.append(bounds[full], len(hashes)), 2 * halves * half_size, SEED)
                least = least.reshape(len(full), 2 * halves, half_size)
                for k in range(half_size):
                    keys[full] = mix(keys[full] + least[:, :, k])
            offsets = pa.array(np.arange(len(chunk) + 1, dtype=np.int32) * 2 * halves)
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.rows.column("id"),
                    pa.array(sizes, pa.int64()),
                    *(pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in (sums, squares)),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "shingles", "k1", "k2", "halves"],
            )

    return sketch


def _with_sets(shingle: int):
    def add(batches):
        for chunk in texts(batches):
            hashes, bounds = shingle_sets(chunk, shingle, SPACES)
            sets = pa.Array.from_buffers(pa.large_binary(), len(chunk), [None, pa.py_buffer(bounds.astype(np.int64) * 8), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([*(chunk.rows.column(x) for x in ("id", "candidate", "parts")), sets.cast(pa.binary())], ["id", "candidate", "parts", "hashes"])

    return add


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each pair of sets."""
    n = len(sets)
    flat, row = np.concatenate(sets), np.repeat(np.arange(n), [len(x) for x in sets])
    order = np.argsort(flat)
    flat, row = flat[order], row[order]
    new = np.append(True, flat[1:] != flat[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.cumsum(new[shared]) - 1
    total = np.zeros((n, n), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        present = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
        present[row[a:b], column[a:b] - at] = 1
        total += present @ present.T
    return total


def _compare(percent: int):
    def links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids = rows.column("id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("hashes")]
        sizes = np.array([len(x) for x in sets])
        both = common_counts(sets)
        a, b = np.nonzero(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
        root = local_roots(len(ids), a, b)
        joined = root != np.arange(len(ids))
        return pa.table({"id": ids[joined], "root": ids[root[joined]]})

    return links


def dealt_sets(source: DataFrame, candidates: DataFrame, shingle: int, part_rows: int = PART_ROWS) -> DataFrame:
    """The shingle sets of each candidate group's documents, once for every pair of the group's parts.

    The number of parts comes with the candidates, before the texts are
    joined: a join by group would keep all parts of a group in one task.
    """
    parts = candidates.groupBy("candidate").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    chosen = candidates.join(parts, "candidate").select(F.col("node").alias("id"), "candidate", "parts")
    if candidates.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    members = source.join(chosen, "id").mapInArrow(_with_sets(shingle), "id long, candidate long, parts int, hashes binary")
    members = members.withColumn("part", F.pmod(F.hash("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return members.select("id", "hashes", "candidate", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT, halves: int = HALVES, half_size: int = HALF_SIZE) -> DataFrame:
    """Each document's number of distinct shingles and its group of near copies.

    Returns for every row of ``docs``: ``id`` under its own name,
    ``shingles`` (long) and ``component`` (the smallest id that links lead to,
    its own included).  Words are runs of anything but ASCII white space, with
    A-Z in lower case; a text of fewer than ``shingle`` words is one shingle.
    Texts that are null or without words have no shingle and link with
    nothing, nor do rows without an id.  Rows with equal sets always link.
    Ids are integers and may repeat.  Other columns are ignored.

    A pair exactly at the threshold is found with a chance above 0.999 with the
    default numbers of halves; every pair that links was compared on its whole sets.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = source.mapInArrow(_sketches(shingle, halves, half_size), "id long, shingles long, k1 long, k2 long, halves array<long>").checkpoint()

    sets = rows.where("shingles > 0 and id is not null").groupBy("k1", "k2").agg(F.min("id").alias("id"), F.min(F.col("halves")).alias("halves"))
    first, second = F.slice("halves", 1, halves), F.slice("halves", halves + 1, halves)
    keys = F.flatten(F.transform(first, lambda x, i: F.transform(second, lambda y, j: F.xxhash64(i, x, j, y))))
    keyed = sets.select("id", F.explode(keys).alias("key"))
    # One row for each bucket with at least two members: its first one and the others.
    buckets = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    candidates = components(keyed.join(buckets, "key").select("id", "first")).withColumnRenamed("component", "candidate").checkpoint()

    links = dealt_sets(source, candidates, shingle).groupBy("candidate", "low", "high").applyInArrow(_compare(percent), "id long, root long")

    groups = components(links)
    each = sets.select("k1", "k2", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select("k1", "k2", F.coalesce("component", "id").alias("component"), F.lit(True).alias("linked"))
    found = rows.select("id", "shingles", F.when(F.col("shingles") > 0, F.col("k1")).alias("k1"), "k2").join(each, ["k1", "k2"], "left")
    return found.select(F.col("id").alias(id), "shingles", F.when(F.col("id").isNull(), F.col("id")).otherwise(F.coalesce("component", "id")).alias("component"))


def without_near_copies(docs: DataFrame, *, id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, with their columns, that have the smallest id of their group.

    Rows without an id stay.  Of rows that share a kept id all stay.
    """
    others = near_copies(docs, id=id, **options).where(F.col(id) != F.col("component")).select(id).distinct()
    return docs.join(others, id, "left_anti").select(*docs.columns)
