"""Remove long passages that occur more than once in a collection.

Every byte covered by a 400-byte string that also starts elsewhere is taken
out.  Sorting all suffixes of all documents would need many times the data's
size, so three steps leave only the doubtful ones:

1. Each 400-byte string is filed under its *anchor*, the 200-byte piece of it
   with the least hash.  Equal strings have equal anchors at the same place,
   and neighbouring strings mostly share one, so a document is a short list
   of stretches with one anchor each.
2. An anchor that occurs once rules its stretch out.  A stretch that occurs
   twice as a whole is a repeat as a whole.
3. Stretches that share an anchor but differ around it repeat in part.  Their
   texts, each once, get an enhanced suffix array per task, whose
   common-prefix intervals give the maximal repeats with all occurrences.

An anchor with very many different surroundings (a passage quoted everywhere)
is not gathered in one task: its strings are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.suffixes import covered
from basketlens.llm.text import Rolling, texts
from basketlens.sources.scratch import checkpoint_root

LENGTH = 400
#: Different surroundings of one anchor that one suffix array takes at most.
CROWD = 1000
ARRAY_BYTES = 1 << 20
#: Rows of positions (40 bytes each) up to which they are sent to every task.
BROADCAST_ROWS = 200_000


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive hashes."""
    n = len(hashes)
    rows = np.full((n // width + 2) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = hashes
    rows = rows.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: n - width + 1], up[width - 1 : n])


def _stretches(length: int):
    piece = length // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts(batches):
            long = np.flatnonzero(chunk.ends - chunk.starts >= length)
            if not len(long):
                continue
            rolling = Rolling(chunk.data)
            hashes = rolling.windows(piece)
            least = _least(hashes, length - piece + 1)
            begins = chunk.starts[long]
            counts = chunk.ends[long] - length + 1 - begins
            valid = np.zeros(len(least) + 1, np.int8)
            valid[begins] += 1
            valid[begins + counts] -= 1
            # The anchor moves when its hash changes, or its first place falls behind.
            new = np.append(True, (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]))
            new[begins] = True
            inside = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
            first = np.flatnonzero(new & inside)
            row = long[np.searchsorted(begins, first, "right") - 1]
            # A stretch ends where the next begins, or with its document.
            last = np.minimum(np.append(first[1:], len(least)), chunk.ends[row] - length + 1) - 1
            start = first - chunk.starts[row]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.rows.column("key").take(pa.array(row)),
                    pa.array(start.astype(np.int32)),
                    pa.array((start + last - first + length).astype(np.int32)),
                    pa.array(least[first].view(np.int64)),
                    pa.array(rolling.spans(first, last + length).view(np.int64)),
                ],
                ["key", "start", "end", "anchor", "whole"],
            )

    return cut


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the stretches listed in ``at``."""
    for batch in batches:
        out: dict[str, list] = {x: [] for x in ("key", "start", "anchor", "crowded", "piece")}
        for key, text, at in zip(*(batch.column(x) for x in ("key", "text", "at")), strict=True):
            data = text.as_py().encode()
            for x in at.as_py():
                for name, value in (("key", key.as_py()), ("start", x["start"]), ("anchor", x["anchor"]), ("crowded", x["crowded"]), ("piece", data[x["start"] : x["end"]])):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("key", pa.int64()), ("start", pa.int32()), ("anchor", pa.int64()), ("crowded", pa.bool_()), ("piece", pa.binary())]))


def _by_suffix_array(length: int):
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = [(key, start + a, start + b) for (key, start, _, _), x in zip(rows, covered([r[3] for r in rows], length), strict=True) for a, b in x]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(x, pa.int32()) for x in columns[1:])], ["key", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; an array takes several anchors, each with all its rows."""
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("key", "start", "anchor", "piece")), strict=True):
                if size >= ARRAY_BYTES and row[2] != rows[-1][2]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)

    return search


def _strings(length: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, piece in zip(*(batch.column(x).to_pylist() for x in ("key", "start", "piece")), strict=True):
                hashes = Rolling(np.frombuffer(piece, np.uint8)).windows(length)
                at = start + np.arange(len(hashes), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), key)), pa.array(at), pa.array(at + np.int32(length)), pa.array(hashes.view(np.int64))], ["key", "start", "end", "string"])

    return each


def _cut(names: list[str], text: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten(), strict=True))
            kept, runs = [], []
            for value, spans in zip(columns[text], batch.column("spans"), strict=True):
                data = (value.as_py() or "").encode()
                merged: list[list[int]] = []
                for a, b in sorted((x["start"], x["end"]) for x in spans.as_py() or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                edges = [0, *(x for run in merged for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                runs.append(merged)
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(kept, pa.binary()), pa.array(runs, pa.list_(pa.list_(pa.int32())))], [*names, "kept_bytes", "removed_runs"])

    return keep


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``key`` and ``start``, ``end``: spans made up of repeated strings; they may overlap.

    ``docs`` has ``key`` (long) and ``text``.
    """
    found = docs.mapInArrow(_stretches(length), "key long, start int, end int, anchor long, whole long").checkpoint()
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = found.join(shared, "anchor").checkpoint()

    # One row for each different stretch, with one place where it stands.
    kinds = shared.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "end")).alias("at")).checkpoint()
    twice = shared.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("key", "start", "end")

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    doubtful = kinds.join(mixed, "anchor").select("anchor", (F.col("kinds") > CROWD).alias("crowded"), "at.*")
    places = doubtful.groupBy("key").agg(F.collect_list(F.struct("anchor", "crowded", "start", "end")).alias("at")).checkpoint()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    pieces = docs.join(places, "key").mapInArrow(_pieces, "key long, start int, anchor long, crowded boolean, piece binary").checkpoint()
    in_part = pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_by_suffix_array(length), "key long, start int, end int")

    strings = pieces.where("crowded").mapInArrow(_strings(length), "key long, start int, end int, string long")
    common = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return twice.union(in_part).union(strings.join(common, "string").select("key", "start", "end"))


def without_repeats(docs: DataFrame, *, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Take every string of ``length`` bytes that occurs more than once out of the texts.

    Returns each row and column of ``docs`` with two columns added, which
    replace any of the same name: ``kept_bytes`` (binary, what is left of the
    text's UTF-8 bytes, which may begin or end inside a character) and
    ``removed_runs`` (array of [start, end) positions in bytes, ascending and
    apart).  A string counts wherever it starts again, in the same text too,
    overlapping or not; all copies go.  Strings never run from one document
    into the next.  Null texts are empty; texts shorter than ``length`` are
    kept whole.  Repeated rows are copies of each other and lose all that they
    share.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("kept_bytes", "removed_runs")
    names = docs.columns
    keyed = docs.select(F.struct(*names).alias("row"), F.col(text).alias("text"), F.xxhash64(F.struct(*names)).alias("key"))
    spans = repeated_spans(keyed.select("key", "text"), length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = docs.withColumns({"kept_bytes": F.lit(None).cast("binary"), "removed_runs": F.lit(None).cast("array<array<int>>")}).schema
    return keyed.join(spans, "key", "left").select("row", "spans").mapInArrow(_cut(names, text), schema)
