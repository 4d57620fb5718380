"""Link vectors that point nearly the same way (embedding near-duplicates).

Random hyperplanes give each vector a signature of signs in several tables.
Two vectors at a small angle share a whole signature in some table with high
probability, so only vectors of one bucket are compared - exactly, by cosine
in double precision.  Equal vectors are compared once, with their number.  A
bucket too large for one task is cut into parts, and each pair of parts is a
task of its own, so no pair is lost and no task grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import components, local_roots
from basketlens.sources.scratch import checkpoint_root

COSINE = 0.9
#: Chance that a pair exactly at the threshold shares a bucket; closer pairs have a better one.
RECALL = 0.999
BUCKET_ROWS = 64
PART_ROWS = 2048
#: A list of large buckets up to this many rows (16 bytes each) is sent to every task.
BROADCAST_ROWS = 1_000_000
SEED = 20240607
#: What one task compares: a pair of parts of a bucket of vectors of one length.
BUCKET_PART = ["table", "bucket", "size", "low", "high"]


def table_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a signature and number of tables: buckets keep their size as the rows grow."""
    bits = min(24, max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Dividing by the largest component first keeps the squares from running over or under.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _signatures(bits: int, tables: int):
    def sign(batches):
        for batch in batches:
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([SEED, int(size)]).standard_normal((int(size), tables * bits))
                above = (_matrix(rows.column("v")) @ planes > 0).reshape(len(rows), tables, bits)
                keys = above @ (1 << np.arange(bits, dtype=np.int64))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables)
                signed = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, signed], ["id", "n", "v", "signature"])

    return sign


def _compare(cosine: float):
    def links(key: tuple, rows: pa.Table) -> pa.Table:
        """How many vectors each one links to that it meets in no earlier table, and its smallest partner."""
        order = np.argsort(rows.column("id").to_numpy(), kind="stable")
        rows = rows.take(pa.array(order))
        table, low, high = key[0].as_py(), key[3].as_py(), key[4].as_py()
        ids, n, part = (rows.column(x).to_numpy() for x in ("id", "n", "part"))
        x = _matrix(rows.column("v"))
        signature = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)[:, :table]
        count, a, b = np.zeros(len(ids), np.int64), [], []
        for at in range(0, len(ids), 512):
            i, j = np.nonzero(x[at : at + 512] @ x.T >= cosine)
            i += at
            keep = (i < j) if low == high else (i < j) & (part[i] != part[j])
            i, j = i[keep], j[keep]
            a.append(i)
            b.append(j)
            new = np.ones(len(i), bool)
            for t in range(table):
                new &= signature[i, t] != signature[j, t]
            np.add.at(count, i[new], n[j[new]])
            np.add.at(count, j[new], n[i[new]])
        a, b = np.concatenate(a), np.concatenate(b)
        root = local_roots(len(ids), a, b)
        linked = np.zeros(len(ids), bool)
        linked[a] = linked[b] = True
        return pa.table({"id": ids[linked], "links": count[linked], "root": ids[root[linked]]})

    return links


def dealt_buckets(signed: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Each vector in its bucket of every table, once for every pair of the bucket's parts.

    Rows are dealt by part: after a join by bucket, Spark would otherwise
    leave all parts of a bucket in one task.
    """
    bucket = BUCKET_PART[:3]
    dealt = signed.select("*", F.size("v").alias("size"), F.posexplode("signature").alias("table", "bucket"))
    large = dealt.groupBy(*bucket).count().where(F.col("count") > part_rows)
    large = large.select(*bucket, F.ceil(F.col("count") / part_rows).cast("int").alias("parts")).checkpoint()
    large = F.broadcast(large) if large.count() <= BROADCAST_ROWS else large
    dealt = dealt.join(large, bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.hash("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts").repartition(*BUCKET_PART)


def near_vectors(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Each vector's number of links and its group.

    Two vectors link when their cosine is at least ``cosine``.  Returns, for
    every row of ``vectors``, its ``id`` column, ``links`` (long, other rows
    linked to it) and ``component`` (the smallest id that links lead to, its
    own included).  Vectors that are null, empty or all zero, or hold a null,
    NaN or infinite component, link with nothing, nor do vectors of different
    lengths.  Rows with equal vectors link to each other, repeated rows too.
    Ids are integers; a null id stays a row without links.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    v = F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0) & F.col(id).isNotNull()
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.when(sound, v).alias("v"))
    rows = rows.withColumns({"k1": F.when(F.col("v").isNotNull(), F.xxhash64("v")), "k2": F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(1), "v"))})
    classes = rows.where("v is not null").groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v")).checkpoint()
    bits, tables = table_shape(classes.count(), cosine, recall)

    kind = classes.schema["v"].dataType.simpleString()
    signed = classes.select("id", "n", "v").mapInArrow(_signatures(bits, tables), f"id long, n long, v {kind}, signature array<int>").checkpoint()
    found = dealt_buckets(signed).groupBy(*BUCKET_PART).applyInArrow(_compare(cosine), "id long, links long, root long").checkpoint()

    groups = components(found.where("id <> root").select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    each = (
        classes.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.drop("v").join(each, ["k1", "k2"], "left").select(F.col("id").alias(id), F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component"))
