"""Write documents as files of coded token ids, and read them back.

A token file set is a Parquet dataset whose rows are blocks of about a million
ids in ascending order of document: the ids coded by :mod:`coder`, each
document's id and length, and the block's place.  Any block can be read alone.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketlens.llm.coder import compress, decompress
from basketlens.llm.text import SPACES, Rolling, Texts, texts

END_ID = 2
BLOCK_IDS = 1 << 20
BLOCKS = "part int, before long, docs array<long>, sizes array<long>, ids binary"
#: Different words whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED = 4_000_000
#: Words that go to the tokenizer as one text.
JOINED = 200
#: 1 for the bytes of ASCII letters and digits, 2 for ASCII punctuation.
KINDS = sum(k * np.isin(np.arange(256), list(x.encode())).astype(np.uint8) for k, x in ((1, string.ascii_letters + string.digits), (2, string.punctuation)))


class Words:
    """Ids of whole texts, with each different word sent to the tokenizer once.

    This needs a tokenizer that drops white space and never joins words across
    it; :func:`word_tokenizer` tests that.  Where the tokenizer ignores case,
    or always splits a word before a punctuation mark, so does the list of
    words, which makes it much shorter.
    """

    def __init__(self, file: str):
        # Spark has a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        split, normal = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        marks = string.punctuation
        self.apart = split is not None and all(split.pre_tokenize_str(f"{a}{m}a")[0][1] == (0, 1) for a in "a7" for m in marks)
        self.ignores_case = normal is not None and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for x, i in vocabulary.items() if suffix and x.endswith(suffix)]] = True
        self.forget()

    def words(self, rows: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`Texts.words`, with punctuation after a letter or digit as a word of its own.

        Special tokens depend on case and hold punctuation, so texts with one keep their words.
        """
        raw = rows.data.tobytes().lower()
        plain = not any(x in raw for x in self.special)
        data, starts, ends, first = rows.words(SPACES, lower=self.ignores_case and plain)
        if self.apart and plain:
            kinds = KINDS[data]
            after = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
            starts, ends = np.sort(np.append(starts, after), kind="stable"), np.sort(np.append(ends, after), kind="stable")
            first = np.append(np.searchsorted(starts, rows.starts), len(starts))
        return data, starts, ends, first

    def forget(self) -> None:
        self.hashes, self.at, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Which words are remembered."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, given in ascending order of their hashes."""
        # Words of letters alone come first: each ends with one id that ends a word.
        alone = np.array([x.isalpha() for x in words]) & self.ends_word.any()
        order = np.argsort(~alone, kind="stable")
        words, letters = [words[i] for i in order.tolist()], int(alone.sum())
        ids, last = self.joined(words[:letters])
        if len(last) != letters:
            letters, ids, last = 0, ids[:0], last[:0]
        rest = [x.ids for x in self.tokenizer.encode_batch_fast(words[letters:], add_special_tokens=False)]
        sizes = np.append(np.diff(last, prepend=-1), np.array([len(x) for x in rest], np.int64))
        by = np.argsort(order)
        place = np.searchsorted(self.hashes, hashes)
        self.at = np.insert(self.at, place, (len(self.ids) + np.cumsum(sizes) - sizes)[by])
        self.sizes, self.hashes = np.insert(self.sizes, place, sizes[by]), np.insert(self.hashes, place, hashes)
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in rest for i in x], np.uint32)])

    def joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words sent many to a text, which is faster, and where ids that end a word are."""
        lines = [" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)])
        return ids, np.flatnonzero(self.ends_word[ids])

    def encode(self, rows: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids, and how many each has."""
        data, starts, ends, first = self.words(rows)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        which, distinct = pd.factorize(Rolling(data).words(starts, ends))
        # In order, the words are looked up side by side in memory.
        order = np.argsort(distinct)
        distinct, which = distinct[order], np.argsort(order)[which]
        known = self.known(distinct)
        if not known.all():
            if len(self.hashes) > REMEMBERED:
                self.forget()
                known[:] = False
            example = np.empty(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw, new = data.tobytes(), example[~known]
            words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            self.learn(distinct[~known], words)
        place = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[place][which]
        ends_out = np.cumsum(sizes)
        source = np.repeat(self.at[place][which] - (ends_out - sizes), sizes) + np.arange(ends_out[-1])
        totals = np.append(0, ends_out)[first]
        return self.ids[source], np.diff(totals)


@cache
def word_tokenizer(file: str) -> Words:
    """The worker's encoder for a tokenizer file."""
    words = Words(file)
    text = "One two,\n three' four\t1234 été"
    apart = [i for x in text.split() for i in words.tokenizer.encode(x, add_special_tokens=False).ids]
    if apart != words.tokenizer.encode(text, add_special_tokens=False).ids:
        raise ValueError(f"{file} keeps white space; only tokenizers that drop it can be used here")
    return words


def _blocks(tokenizer: str, end: int, block: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        docs: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            nonlocal before
            flat = np.concatenate(ids)
            columns = [[part], [before], [pa.concat_arrays(docs)], [np.concatenate(sizes)], [compress(flat)]]
            before += len(flat)
            for x in (docs, sizes, ids):
                x.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array([columns[2][0].to_pylist()], pa.list_(pa.int64())), pa.array(columns[3], pa.list_(pa.int64())), pa.array(columns[4], pa.binary())],
                ["part", "before", "docs", "sizes", "ids"],
            )

        for chunk in texts(batches):
            flat, counts = encoder.encode(chunk)
            # Each document's ids are followed by the end id.
            with_end = np.full(len(flat) + len(counts), end, np.uint32)
            at = np.ones(len(with_end), bool)
            at[np.cumsum(counts + 1) - 1] = False
            with_end[at] = flat
            docs.append(chunk.rows.column("id"))
            sizes.append(counts + 1)
            ids.append(with_end)
            if sum(map(len, ids)) >= block:
                yield row()
        if ids:
            yield row()

    return code


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, id: str = "doc_id", text: str = "text", end: int = END_ID, block: int = BLOCK_IDS) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``id``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, which every
    executor must have.  A null or empty text is the end id alone.  Rows
    without an id come first; rows that share one keep their ids side by
    side.  Other columns are ignored; ``path`` must not exist.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    rows.mapInArrow(_blocks(tokenizer, end, block), BLOCKS).write.parquet(path)


def _documents(digests: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, docs, sizes, block in zip(*batch.columns, strict=True):
                ids = decompress(block.as_py())
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                if digests:
                    raw = memoryview(ids).cast("B")
                    last = pa.array([zlib.crc32(raw[4 * (b - n) : 4 * b]) for n, b in zip(sizes.tolist(), ends.tolist(), strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part.as_py(), np.int32)), docs.values, pa.array(before.as_py() + ends - sizes), pa.array(sizes), last],
                    ["part", "id", "start", "tokens", "crc32" if digests else "ids"],
                )

    return read


def read_tokens(spark: SparkSession, path: str, *, digests: bool = False) -> DataFrame:
    """The documents of a token file set.

    Returns ``id``, ``start`` (ids of all documents before it), ``tokens``
    (its number of ids) and ``ids`` (array of int) - or, with ``digests``,
    ``crc32`` of its ids as little-endian unsigned 32-bit integers instead.
    Every block's checksum is verified; a damaged file fails the job.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    last = "crc32 long" if digests else "ids array<int>"
    rows = blocks.mapInArrow(_documents(digests), f"part int, id long, start long, tokens long, {last}")
    # One number for each written partition goes through the window and to the tasks.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(earlier), "part").select("id", (F.col("start") + F.col("offset")).alias("start"), "tokens", last.split()[0])
