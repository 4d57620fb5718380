"""Align the tokens of two tokenizers, and weigh each link by how usual it is.

Where tokens of both sides end at the same byte, they are cut into groups; every token of a
group links to every one of the other side.  How many documents of the whole
collection hold a pair of ids linked tells usual pairs from accidents.

Counting pairs takes an external sort in three steps:

1. Each task writes its documents in chunks.  A chunk's different pairs, with
   the number of its documents that hold each, are dealt by the first id into
   slices and stored as sorted, zstd-compressed runs.
2. A slice's runs are merged in order of the first id through a heap.  That
   gives each pair's count, and right after the last pair of a first id, its
   highest count.  Both go back to the runs they came from.
3. Each chunk adds up its documents' shares with the answers to its own runs.

A pair that is in every document is one entry in each run, so no task's work
grows with the documents that hold it.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import ByteLevel, Remembered, cut
from basketlens.sources.scratch import work_folder

#: Links after which a chunk of documents ends.
CHUNK_LINKS = 4_000_000
#: Words whose tokens a worker remembers.
REMEMBERED = 300_000

Word = tuple[int, int, int, str, bytes]


class Aligner:
    """What a byte-level BPE (A) and a SentencePiece model with byte fallback (B) make of each word."""

    def __init__(self, a: str, b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteLevel(a, plain=True), SentencePieceProcessor(model_file=b)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(len(self.b))]
        if any("▁" in x.lstrip("▁") for x, _ in pieces):
            raise ValueError(f"{b} has pieces that reach across spaces")
        #: The bytes of each piece, with spaces as such.
        self.pieces = [bytes([int(x[3:5], 16)]) if byte else x.replace("▁", " ").encode() for x, byte in pieces]
        self.space = self.b.piece_to_id("▁")
        self.words = Remembered(self.align, REMEMBERED)

    def align(self, word: str) -> Word | None:
        """For a word after a space: tokens of A and B, groups, these in text form, and the linked pairs.

        None if either side's tokens do not spell the word.
        """
        raw = f" {word}".encode()
        a = self.a.encode(f" {word}")
        # SentencePiece adds a space before a text, but none to an empty one.
        b = self.b.encode(word) if word else [self.space]
        spelled_a, spelled_b = [self.a.bytes[i] for i in a], [self.pieces[i] for i in b]
        if b"".join(spelled_a) != raw or b"".join(spelled_b) != raw:
            return None
        groups, pairs = [], array("Q")
        i = j = at_a = at_b = 0
        while i < len(a):
            first_a, first_b = i, j
            at_a, i = at_a + len(spelled_a[i]), i + 1
            at_b, j = at_b + len(spelled_b[j]), j + 1
            while at_a != at_b:
                if at_a < at_b:
                    at_a, i = at_a + len(spelled_a[i]), i + 1
                else:
                    at_b, j = at_b + len(spelled_b[j]), j + 1
            left, right = a[first_a:i], b[first_b:j]
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            pairs.extend([x << 32 | y for x in left for y in right])
        return len(a), len(b), len(groups), ";".join(groups), pairs.tobytes()

    def document(self, text: str | None) -> Word:
        """The same for a whole text."""
        words = [self.words[x] for x in cut(text)] if text else [None]
        if None in words:
            return 0, 0, 0, "", b""
        a, b, groups, written, pairs = zip(*words, strict=True)
        return sum(a), sum(b), sum(groups), ";".join(written), b"".join(pairs)


@cache
def _aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def _pack(*columns: np.ndarray) -> bytes:
    """Arrays of one length, compressed with equal-ranking bytes side by side."""
    return zstandard.compress(b"".join(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in columns), 1)


def _unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    raw, widths = np.frombuffer(zstandard.decompress(data), np.uint8), [np.dtype(k).itemsize for k in kinds]
    n = len(raw) // sum(widths)
    ends = np.cumsum(widths) * n
    return [np.ascontiguousarray(raw[e - w * n : e].reshape(w, n).T).view(k).reshape(n) for k, w, e in zip(kinds, widths, ends, strict=True)]


FIGURES = ["tokens_a", "tokens_b", "groups", "links"]
CHUNKS = f"chunk long, ids array<long>, {', '.join(f'{x} array<long>' for x in FIGURES)}, digests array<string>, pairs binary, runs array<struct<slice: int, run: binary>>"


def _chunks(a: str, b: str, slices: int, digest: bool):
    def chunk(number: int, ids: list, found: list[Word]) -> pa.RecordBatch:
        links = np.frombuffer(b"".join(x[4] for x in found), np.uint64)
        sizes = np.array([len(x[4]) // 8 for x in found], np.int64)
        pairs, index = np.unique(links, return_inverse=True)
        # The pairs in order of slice, and in order of first and second id within it.
        slice_of = ((pairs >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
        order = np.argsort(slice_of, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        held, times = np.unique(np.repeat(np.arange(len(found)), sizes) * max(len(pairs), 1) + rank[index], return_counts=True)
        row, held = np.divmod(held, max(len(pairs), 1))
        documents = np.bincount(held, minlength=len(pairs)).astype(np.uint32)
        # Ranks rise within a document, so their steps are small.
        steps = np.diff(held, prepend=0)
        steps[np.flatnonzero(np.diff(row, prepend=-1))] = held[np.flatnonzero(np.diff(row, prepend=-1))]
        starts = np.flatnonzero(np.diff(slice_of[order], prepend=-1))
        runs = [
            {"slice": int(slice_of[order[x]]), "run": _pack(np.diff(pairs[order[x:y]], prepend=np.uint64(0)), documents[x:y])}
            for x, y in pairwise(np.append(starts, len(order)))
        ]
        columns = [[number], [ids], *([[x[k] for x in found]] for k in range(3)), [sizes.tolist()], [[x[3] for x in found]]]
        columns += [[_pack(row.astype(np.uint32), steps.astype(np.uint32), times.astype(np.uint32))], [runs]]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(a, b), TaskContext.get().partitionId() << 32
        ids, found, held = [], [], 0
        for batch in batches:
            for id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                one = aligner.document(text.as_py())
                written = hashlib.sha256(one[3].encode()).hexdigest() if digest and one[3] else one[3]
                ids.append(id)
                found.append((*one[:3], written, one[4]))
                held += len(one[4]) // 8
                if held >= CHUNK_LINKS or len(ids) >= CHUNK_LINKS // 10:
                    yield chunk(number, ids, found)
                    number, ids, found, held = number + 1, [], [], 0
        if ids:
            yield chunk(number, ids, found)

    return align


SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), *((x, pa.list_(pa.int64())) for x in FIGURES), ("digests", pa.list_(pa.string())),
    ("pairs", pa.binary()), ("runs", pa.list_(pa.struct([("slice", pa.int32()), ("run", pa.binary())]))),
])


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Merge sorted runs of pairs (first id << 32 | second) and document counts.

    Returns for each run, in its order, twice each pair's count in all runs,
    plus one where no pair with the same first id has a higher count.
    """
    answers = [np.empty(len(pairs), np.int64) for pairs, _ in runs]
    firsts = [pairs >> np.uint64(32) for pairs, _ in runs]
    bounds = [np.append(np.flatnonzero(np.diff(x, prepend=np.uint64(1 << 40))), len(x)).tolist() for x in firsts]
    heap = [(int(x[0]), run, 0) for run, x in enumerate(firsts) if len(x)]
    heapq.heapify(heap)
    while heap:
        first, parts = heap[0][0], []
        while heap and heap[0][0] == first:
            _, run, k = heap[0]
            low, high = bounds[run][k], bounds[run][k + 1]
            parts.append((run, low, high))
            if high < len(firsts[run]):
                heapq.heapreplace(heap, (int(firsts[run][high]), run, k + 1))
            else:
                heapq.heappop(heap)
        _, index = np.unique(np.concatenate([runs[run][0][low:high] for run, low, high in parts]), return_inverse=True)
        counts = np.zeros(int(index.max()) + 1, np.int64)
        np.add.at(counts, index, np.concatenate([runs[run][1][low:high] for run, low, high in parts]))
        told, at = (2 * counts + (counts == counts.max()))[index], 0
        for run, low, high in parts:
            answers[run][low:high] = told[at : at + high - low]
            at += high - low
    return answers


def _merge(key: tuple, table: pa.Table) -> pa.Table:
    runs = []
    for run in table.column("run").to_pylist():
        steps, documents = _unpack(run, np.uint64, np.uint32)
        runs.append((np.cumsum(steps, dtype=np.uint64), documents))
    return pa.table({"chunk": table.column("chunk"), "slice": table.column("slice"), "answer": pa.array([_pack(x) for x in merge_runs(runs)], pa.binary())})


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in range(batch.num_rows):
            one = batch.slice(chunk, 1)
            ids = one.column("ids").flatten()
            answers = sorted(one.column("answers")[0].as_py() or [], key=lambda x: x["slice"])
            told = np.concatenate([np.zeros(0, np.int64), *(_unpack(x["answer"], np.int64)[0] for x in answers)])
            row, steps, times = (x.astype(np.int64) for x in _unpack(one.column("pairs")[0].as_py(), np.uint32, np.uint32, np.uint32))
            # Undo the steps within each document.
            total = np.cumsum(steps)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            before = np.repeat(np.append(0, total)[starts], np.diff(np.append(starts, len(row))))
            found = told[total - before] if len(row) else told[:0]
            best, counts = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            np.add.at(best, row, times * (found & 1))
            np.add.at(counts, row, times * (found >> 1))
            yield pa.RecordBatch.from_arrays(
                [ids, *(one.column(x).flatten() for x in FIGURES), pa.array(best), pa.array(counts), one.column("digests").flatten()],
                ["id", *FIGURES, "best_links", "link_documents", "alignment"],
            )


def align_tokens(docs: DataFrame, a: str, b: str, *, id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """How two tokenizers' tokens of each text correspond, weighed over all texts.

    ``a`` is the path of a byte-level ``tokenizers`` JSON file and ``b`` that
    of a SentencePiece model, which every executor must have.  Both encode the
    text with a space before it; special tokens' names are ordinary text.
    Returns for every row its ``id`` column and

    - ``tokens_a``, ``tokens_b``, ``groups``, ``links`` (long): their numbers;
    - ``best_links`` (long): links whose pair is in as many documents as any
      pair with the same id of ``a``;
    - ``link_documents`` (long): over all links, how many documents hold the pair;
    - ``alignment`` (string): the groups as ``a1,a2|b1;a3|b2,b3``, or with
      ``digest`` its SHA-256 in lower-case hex; empty without tokens.

    A text that is null or empty, or that either side's tokens do not spell
    (such as one with the sign that stands for spaces), has no tokens.  Rows
    may repeat, each counting as a document, and ids may be null; other
    columns are ignored; an empty table gives an empty result.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "alignment")
    # A slice for each partition of the merge, as the session sizes them.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_chunks(a, b, slices, digest), CHUNKS).write.parquet(folder)
    chunks = spark.read.schema(CHUNKS).parquet(folder)
    runs = chunks.select("chunk", F.explode("runs").alias("x")).select("chunk", "x.slice", "x.run")
    merged = runs.groupBy("slice").applyInArrow(_merge, "chunk long, slice int, answer binary")
    answers = merged.groupBy("chunk").agg(F.collect_list(F.struct("slice", "answer")).alias("answers"))
    numbers = ", ".join(f"{x} long" for x in [*FIGURES, "best_links", "link_documents"])
    found = chunks.drop("runs").join(answers, "chunk", "left").mapInArrow(_shares, f"id long, {numbers}, alignment string")
    return found.withColumnRenamed("id", id)
