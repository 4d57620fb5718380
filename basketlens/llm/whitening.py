"""Whiten embeddings: components without correlation and of equal spread.

Vectors are rounded to fixed point, so that equal ones are found exactly and
sums are exact.  Many rows hold the same vector.  Each different one goes once
into the covariance, with a weight, is whitened once, and the result is joined
back to its rows.  Every task multiplies its own vectors (centred first) and
returns one small matrix; only the sum of these reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import work_folder

#: Steps of the fixed point in one unit, and what is added to the number of steps.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Larger entries do not fit the fixed point.
LARGEST = 1 << 40
#: Deviations are squared in two halves of so many bits.
HALF = 25


def _matrix(column: pa.ListArray, type_: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(type_, copy=False).reshape(len(column), -1)


def _total(frame: DataFrame, part, rows: int, kind: str) -> np.ndarray:
    """The sum over all batches of ``part``, a matrix of so many rows; each row is added up in a group of its own."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows, dtype=np.int32)), pa.array(total.tolist())], ["row", "sums"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"row": [key[0].as_py()], "sums": [_matrix(table.column("sums").combine_chunks(), None).sum(axis=0).tolist()]}, schema=table.schema)

    schema = f"row int, sums array<{kind}>"
    found = frame.mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).toPandas().sort_values("row")
    return np.array(found["sums"].tolist())


def _sums(frame: DataFrame, column: str, exact: bool) -> np.ndarray:
    """The weighted sums of all dimensions."""
    kind = np.int64 if exact else np.float64
    size = len(frame.select(column).first()[0])
    return _total(frame, lambda b: (b.column("weight").to_numpy().astype(kind) @ _matrix(b.column(column), kind)).reshape(size, 1), size, "long" if exact else "double")[:, 0]


def _covariance(frame: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Of weighted vectors with these sums; centred before they are multiplied."""

    def product(batch: pa.RecordBatch) -> np.ndarray:
        centred = _matrix(batch.column(column), np.float64) - sums / n
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    return _total(frame, product, len(sums), "double") / n


def _fixed(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + F.lit(OFFSET).cast("long"))


def whiten(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, by_rows: bool = False) -> DataFrame:
    """Each vector in the directions of greatest spread, scaled to a variance of one.

    Each different vector counts once for the covariance, or with ``by_rows``
    as often as it occurs.  Returns, for each row with a sound vector, its
    ``id`` column and

    - ``whitened`` (array<double>): its components, by falling variance;
    - ``explained`` (array<double>): each component's share of all variance;
    - ``vectors`` (long): the sum of the weights, n;
    - ``deviation`` (decimal(38,0)): the squared distance of n times its
      fixed-point vector from the sum of all, exact;
    - ``identity_error`` (double): how far the covariance of the result is
      from the identity, at most, in any entry.

    Vectors that are null or empty or hold a null, NaN, infinite or very large
    component (above 2**40 steps) are left out, as are those whose length is
    not the most common one.  Directions without spread give no component, so
    there may be fewer than asked for, none if all vectors are equal.  Ids may
    be null or repeat; other columns are ignored; without a sound vector the
    result is empty.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "whitening")
    v = F.col(vector)
    sound = (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * SCALE < float(LARGEST)))
    rows = vectors.where(sound).select(F.col(id), _fixed(v).alias("x"))
    rows = rows.withColumns({"k1": F.xxhash64("x"), "k2": F.xxhash64(F.lit(1), "x")})
    same = rows.groupBy("k1", "k2").agg(F.first("x").alias("x"), F.count("*").alias("copies"))
    same.withColumn("weight", F.col("copies") if by_rows else F.lit(1).cast("long")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    added = "whitened array<double>, explained array<double>, vectors long, deviation decimal(38,0), identity_error double"
    usual = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], f"{added}").select(F.lit(None).cast(vectors.schema[id].dataType).alias(id), "*")
    distinct = distinct.where(F.size("x") == usual["size"])

    n, low, high = distinct.agg(F.sum("weight"), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if n * max(high - low, abs(high), abs(low)) >= 1 << 62 or n * (high - low) * len(distinct.first()["x"]) ** 0.5 >= 1 << HALF + 31:
        raise ValueError("vectors lie too far apart for exact sums; scale them down")
    sums = _sums(distinct, "x", exact=True)
    values, axes = np.linalg.eigh(covariance := _covariance(distinct, "x", n, sums))
    values, axes = values[::-1], axes[:, ::-1]
    # Rounding leaves a little variance where there is none.
    kept = int((values[:components] > values[0] * len(values) * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    axes = axes[:, :kept] / np.sqrt(values[:kept])
    explained = (values[:kept] / np.trace(covariance)).tolist() if kept else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_mean = n * _matrix(batch.column("x"), np.int64) - sums
            high = from_mean >> HALF
            low = from_mean - (high << HALF)
            squares = [pa.array((a * b).sum(axis=1)) for a, b in ((high, high), (high, low), (low, low))]
            result = pa.array((from_mean / n @ axes).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("k1", "k2", "weight")), result, *squares], ["k1", "k2", "weight", "whitened", "hh", "hl", "ll"])

    distinct.mapInArrow(project, "k1 long, k2 long, weight long, whitened array<double>, hh long, hl long, ll long").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = float(np.abs(_covariance(whitened, "whitened", n, _sums(whitened, "whitened", exact=False)) - np.eye(kept)).max()) if kept else None
    hh, hl, ll = (F.col(c).cast("decimal(19,0)") for c in ("hh", "hl", "ll"))
    deviation = hh * F.lit(1 << 2 * HALF).cast("decimal(18,0)") + hl * F.lit(2 << HALF).cast("decimal(18,0)") + ll
    each = whitened.select(
        "k1", "k2", "whitened", F.lit(explained).cast("array<double>").alias("explained"), F.lit(n).cast("long").alias("vectors"),
        deviation.cast("decimal(38,0)").alias("deviation"), F.lit(error).cast("double").alias("identity_error"),
    )
    return rows.select(id, "k1", "k2").join(each, ["k1", "k2"]).drop("k1", "k2")
