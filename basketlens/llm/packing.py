"""Pack documents into as few training sequences of a fixed length as possible.

How full the sequences get depends only on how many pieces there are of each
length, a table with one row for each possible length, however large the
collection.  A search over that table (bin completion with branch and bound)
gives a list of fillings and how often to use each.  The pieces of a length
are then numbered across all partitions, and each finds its place from its number.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import ByteLevel, Remembered, cut
from basketlens.sources.scratch import work_folder

LENGTH = 2048
END_ID = 0
#: Steps of the search for fuller sequences than best fit finds.
STEPS = 10_000
#: Fillings tried for one largest piece, and sets of pieces looked at to find them.
BRANCHES, TRIED = 10, 100
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

#: Sequences filled alike: the lengths in them, and their number.
Fillings = list[tuple[tuple[int, ...], int]]


def fewest(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can go below.

    For any k up to half a sequence, pieces longer than size - k leave no room
    for those of k or more, and pieces longer than half a sequence need one each.
    """
    n = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        n[length] = count
    above = np.append(np.cumsum(n[::-1])[::-1], 0)
    tokens = np.append(np.cumsum((n * np.arange(size + 1))[::-1])[::-1], 0)
    best, half = -(-int(tokens[0]) // size), size // 2 + 1
    for k in range(1, size // 2 + 1):
        alone, large = int(above[size - k + 1]), int(above[half] - above[size - k + 1])
        middle = int(tokens[k] - tokens[size - k + 1])
        best = max(best, alone + large + max(0, -(-(middle - large * size) // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> Fillings:
    """Put the longest pieces first, each where it leaves the least room."""
    rooms: list[int] = []
    open_: dict[int, Counter] = {}

    def put(room: int, filling: tuple[int, ...], n: int) -> None:
        if room not in open_:
            open_[room] = Counter()
            insort(rooms, room)
        open_[room][filling] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                # Full sequences of this length alone come at once.
                each = min(size // length, left)
                put(size - each * length, (length,) * each, left // each)
                left %= each
                continue
            room = rooms[at]
            filling, n = open_[room].popitem()
            used = min(n, left)
            if n > used:
                open_[room][filling] = n - used
            if not open_[room]:
                del open_[room], rooms[at]
            put(room - length, (*filling, length), used)
            left -= used
    return [x for fillings in open_.values() for x in fillings.items()]


def _near(sums: int, spare: int, least: int, most: int) -> bool:
    """Whether a length in ``spare`` is above one in ``sums`` by ``least`` to ``most`` (both as bits)."""
    if most < least:
        return False
    # OR of all shifts by 0 to most - least, doubled as often as fits.
    width = 1
    while 2 * width <= most - least + 1:
        sums |= sums << width
        width *= 2
    sums |= sums << (most - least + 1 - width)
    return bool(sums << least & spare)


def completions(counts: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` from the pieces there are, the fullest first.

    A filling is left out if a spare piece could take the place of some of its
    pieces that are together no longer: what that frees is at least as useful elsewhere.
    """
    lengths = sorted(x for x in counts if x <= room)
    all_spare = sum(1 << x for x in lengths)
    found, tried = [], 0
    stack: list[tuple[tuple[int, ...], int, int]] = [((), room, room)]
    while stack and tried < TRIED and len(found) < BRANCHES:
        chosen, left, most = stack.pop()
        at = bisect_right(lengths, min(left, most)) - 1
        if at >= 0 and chosen and chosen[-1] == lengths[at] and chosen.count(lengths[at]) == counts[lengths[at]]:
            at -= 1
        if at >= 0:
            x = lengths[at]
            if at:
                stack.append((chosen, left, x - 1))
            stack.append(((*chosen, x), left - x, x))
            continue
        tried += 1
        spare, one, several = all_spare, 0, 0
        for x in chosen:
            several |= (one | several) << x
            one |= 1 << x
            if chosen.count(x) == counts[x]:
                spare &= ~(1 << x)
        # Pieces passed over on the way may still fit or do better than those chosen.
        if not (_near(1, spare, 1, left) or _near(several, spare, 0, left) or _near(one, spare, 1, left)):
            found.append((left, chosen))
            if not left and len(chosen) < 2:
                break
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def plan_sequences(counts: dict[int, int], size: int, steps: int = STEPS) -> Fillings:
    """Fill sequences of ``size`` with pieces, of which ``counts`` has the number by length (1 to ``size``).

    Branch and bound: around the longest piece left, each undominated filling
    is tried, the fullest first and as often as there are pieces for it.  A
    branch ends when its unused room exceeds what a better packing than the
    best known could have.  Best fit completes branches on the way, and the
    search ends at a proven minimum or after ``steps`` steps.
    """
    counts = {x: n for x, n in counts.items() if n}
    best, least = best_fit(counts, size), fewest(counts, size)
    bins = sum(n for _, n in best)
    tokens = sum(x * n for x, n in counts.items())

    def choices(left: dict[int, int]) -> Iterator[tuple[tuple[int, ...], int]]:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        if not rest[longest]:
            del rest[longest]
        for filling in completions(rest, size - longest) or [()]:
            filling = (longest, *filling)
            most = min(left[x] // k for x, k in Counter(filling).items())
            yield from ((filling, n) for n in (range(most, 0, -1) if most < 10 else (most, most // 2, 1)))

    path: list[tuple[tuple[int, ...], int]] = []
    levels = [(counts, 0, choices(counts))] if counts and bins > least else []
    for step in range(steps):
        if not levels or bins <= least:
            break
        left, waste, options = levels[-1]
        option = next(options, None)
        if option is None:
            levels.pop()
            if path:
                path.pop()
            continue
        filling, n = option
        waste += (size - sum(filling)) * n
        if waste > (bins - 1) * size - tokens:
            continue
        left = dict(left)
        for x in filling:
            left[x] -= n
            if not left[x]:
                del left[x]
        if not left or step % 100 == 0:
            full = [*path, option, *best_fit(left, size)]
            if (used := sum(k for _, k in full)) < bins:
                best, bins = full, used
        if left:
            path.append(option)
            levels.append((left, waste, choices(left)))
    return best


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition, and how many rows of the same length it has before each row."""
    part, before = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        lengths = pd.Series(batch.column("length").to_numpy(zero_copy_only=False))
        earlier = lengths.map(lambda x: before[x]).to_numpy(np.int64) if len(lengths) else np.zeros(0, np.int64)
        nth = earlier + lengths.groupby(lengths).cumcount().to_numpy(np.int64)
        before.update(lengths.value_counts().to_dict())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), part, np.int32)), pa.array(nth)], [*batch.schema.names, "part", "nth"])


def pack(pieces: DataFrame, *, size: int = LENGTH, steps: int = STEPS) -> DataFrame:
    """Give each piece its place in a sequence.

    ``pieces`` needs a column ``length`` (1 to ``size``; others fail the job).
    Returns its rows and columns with ``sequence`` (long) and ``offset``
    (long, the place of the piece's first token there) added; columns of these
    names, ``part`` and ``nth`` are replaced.  A sequence's pieces follow one
    another from 0 on without gaps.  Repeated rows are pieces of their own;
    an empty table gives an empty result.
    """
    spark, folder = pieces.sparkSession, work_folder(pieces.sparkSession, "pieces")
    pieces = pieces.drop("sequence", "offset", "part", "nth")
    names = pieces.columns
    pieces = pieces.withColumn("length", F.col("length").cast("long"))
    numbered = pieces.withColumns({"part": F.lit(0), "nth": F.lit(0).cast("long")}).schema
    pieces.mapInArrow(_numbered, numbered).write.parquet(folder)
    stored = spark.read.schema(numbered).parquet(folder)
    groups = stored.groupBy("length", "part").agg(F.count("*").alias("n"))
    # One row for each length comes to the driver.
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and (None in counts or min(counts) < 1 or max(counts) > size):
        raise ValueError(f"pieces must have a length of 1 to {size}")

    # A run of equally long pieces, by number, goes to the same offset of successive sequences.
    runs, sequence, used = [], 0, Counter()
    for filling, n in plan_sequences(counts, size, steps):
        offset = 0
        for length in filling:
            runs.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, (batch.column("length").to_numpy(zero_copy_only=False) << 48) + number, side="right") - 1
            new = [pa.array(table[at, 2] + number - table[at, 1]), pa.array(table[at, 3])]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *new], [*names, "sequence", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = stored.join(before, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    return rows.mapInArrow(place, pieces.withColumns({"sequence": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


@cache
def _encoder(file: str) -> tuple[Remembered, Remembered]:
    """The ids, as bytes, of words after a space and of words that start a text."""
    vocabulary = ByteLevel(file, plain=False)

    def ids(text: str) -> bytes:
        return np.array(vocabulary.encode(text), "<u4").tobytes()

    return Remembered(lambda word: ids(" " + word), REMEMBERED), Remembered(ids, REMEMBERED // 10)


def token_pieces(docs: DataFrame, tokenizer: str, *, id: str = "doc_id", text: str = "text", end: int = END_ID, size: int = LENGTH) -> DataFrame:
    """The token ids of every whole text and the end id after them, cut only where they exceed ``size``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file, which
    every executor must have.  Returns ``id``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers).  A long document's first piece takes what full
    ones leave over.  A null or empty text is the end id alone; rows may
    repeat; other columns are ignored.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    last = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, first = _encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for key, value in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                words = cut(value.as_py() or "")
                ids = b"".join([first[words[0]], *map(following.__getitem__, words[1:]), last])
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                rows += [(key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True))]
                held += len(ids)
                if held > 1 << 24:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    found = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return found.mapInArrow(encode, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence`` and ``ids``, from pieces with their ``ids``."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence").agg(F.aggregate(placed, F.lit(b""), lambda all, x: F.concat(all, x["ids"])).alias("ids"))
