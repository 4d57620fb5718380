"""Select text like a target collection by cross-entropy difference.

Two bigram models, one of the target texts and one of the background, count
every word and every pair of neighbours of every text.  A document's score is
the mean over its words of the loss under the target model less that under
the background model: the lower, the more it reads like the target.

Words and pairs ("grams") are known by 63-bit hashes.  The texts are dealt into
parts of a few megabytes, and each part counts its own grams.  Most grams occur
in one part only, which then knows their counts; the parts are told the counts
of the others.  Grams with more than a fixed share of all occurrences can only
be so many, so every task gets their counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from basketlens.llm.text import PUNCTUATION, Rolling, Texts, mix, texts
from basketlens.sources.scratch import work_folder

#: A gram is frequent with more than one in about this many of all occurrences.
FREQUENT = 1 << 22
#: Text of one part; a longer text is in one part all the same.  In larger parts more grams
#: are repeated, so fewer are shuffled, but a task needs some 20 times this memory.
PART_BYTES = 8 << 20
PAIR_SHARE = 0.7
#: The first bits of a gram name its range; enough ranges to fill thousands of tasks evenly.
RANGE_BITS = 14


def grams(rows: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word (an even number), each pair of neighbours in a row (odd), the index of each pair's second word, and the rows' first words."""
    data, starts, ends, first = rows.words(PUNCTUATION)
    words = Rolling(data).spans(starts, ends)
    follows = np.ones(len(words), bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    second = np.flatnonzero(follows)
    pairs = mix(words[second] + words[second - 1] * np.uint64(0x9E3779B97F4A7C15))
    return (words & ~np.uint64(1)).view(np.int64), (pairs | np.uint64(1)).view(np.int64), second, first


def _dealt(docs: DataFrame, target: DataFrame | Column, background: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """The three collections' rows with their ``__part`` and whether they are scored and count for the target and the background; and their bytes."""
    one, none, inside = F.lit(1), F.lit(0), target.cast("int") if isinstance(target, Column) else F.lit(0)
    same = docs.sameSemantics(background)
    frames = [(docs, inside if same else none, one if same else none, True)]
    if not same:
        frames.append((background, inside, one, False))
    if not isinstance(target, Column):
        frames.append((target, one, none, False))
    rows = None
    for frame, in_target, in_background, scored in frames:
        spread = F.xxhash64(*[F.col(c) for c in (id, text) if c in frame.columns])
        frame = frame.withColumns({"__part": spread, "__target": F.coalesce(in_target, none), "__background": in_background, "__scored": F.lit(scored)})
        if not scored:
            frame = frame.select(text, "__part", "__target", "__background", "__scored")
        rows = frame if rows is None else rows.unionByName(frame, allowMissingColumns=True)
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return rows.withColumn("__part", F.pmod("__part", F.lit(1 + size // PART_BYTES)).cast("int")), size


class _Part:
    """The grams of a part's rows in ascending order, and how often its own texts of the target and the background hold them."""

    def __init__(self, rows: pa.Table, text: str):
        self.chunks, found, counted = [], [np.zeros(0, np.int64)], ([np.zeros(0, bool)], [np.zeros(0, bool)])
        for chunk in texts(rows.to_batches(), text):
            words, pairs, second, first = grams(chunk)
            self.chunks.append((len(words), second, first))
            found += [words, pairs]
            for flags, name in zip(counted, ("__target", "__background"), strict=True):
                of_words = np.repeat(chunk.column(name) > 0, np.diff(first))
                flags += [of_words, of_words[second]]
        found = np.concatenate(found)
        self.grams, self.at = np.unique(found, return_inverse=True)
        self.counts = [np.bincount(self.at[np.concatenate(flags)], minlength=len(self.grams)) for flags in counted]

    def tell(self, known: np.ndarray, counts: list[np.ndarray]) -> None:
        """Replace the part's own counts by those of all texts."""
        if len(self.grams) and len(known):
            at = np.minimum(np.searchsorted(self.grams, known), len(self.grams) - 1)
            here = self.grams[at] == known
            for own, n in zip(self.counts, counts, strict=True):
                own[at[here]] = n[here]


def _counter(text: str):
    def count(rows: pa.Table) -> pa.Table:
        part = _Part(rows, text)
        number = np.full(len(part.grams), rows.column("__part")[0].as_py(), np.int32)
        return pa.table({"part": number, "gram": part.grams} | dict(zip(("target", "background"), part.counts, strict=True)))

    return count


def _loss(words: np.ndarray, pairs: np.ndarray, second: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Of each word, in nats, from the counts of the words and pairs; a row's first word has no pair."""
    chance = (words + 1) / (total + vocabulary)
    chance[second] = PAIR_SHARE * pairs / np.maximum(words[second - 1], 1) + (1 - PAIR_SHARE) * chance[second]
    return -np.log(chance)


def score_difference(docs: DataFrame, target: DataFrame | Column, background: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row and column of ``docs`` with ``target_loss``, ``background_loss`` and their difference ``loss_difference`` added.

    Losses are means over the text's words, in nats.  Columns of these names
    are replaced.  Texts that are null or without words have null losses.
    With an empty target or background all words are equally likely there.
    ``target`` and ``background`` need a column ``text``; a target that is part
    of the background can be a condition on its rows.  ``id`` only spreads
    the rows over the tasks; it need not be unique.
    """
    added = ["target_loss", "background_loss", "loss_difference"]
    names = [c for c in docs.columns if c not in added]
    schema = docs.drop(*added).withColumns({n: F.lit(None).cast("double") for n in added}).schema
    rows, size = _dealt(docs, target, background, id, text)
    rows = rows.drop(*added)
    # A gram occurs for every three bytes of text or so.
    limit = size // (3 * FREQUENT)

    # A part's grams are in ascending order.  Dealt by range, those that reach a task one after
    # another begin alike and take less room than scattered ones.
    everywhere, sums = Window.partitionBy("gram", "range"), Observation()
    own = rows.select("__part", text, "__target", "__background").groupBy("__part").applyInArrow(_counter(text), "part int, gram long, target long, background long")
    in_range = F.shiftright("gram", 64 - RANGE_BITS)
    own = own.repartition(in_range).withColumn("range", in_range)
    is_word, both = F.col("gram").bitwiseAND(F.lit(1).cast("long")) == 0, F.col("all_target") + F.col("all_background")
    is_first = F.col("part") == F.col("first")
    counts = own.withColumns({
        "all_target": F.sum("target").over(everywhere), "all_background": F.sum("background").over(everywhere), "first": F.min("part").over(everywhere),
    }).observe(
        sums,
        F.sum(F.when(is_word, F.col("target"))).alias("target"),
        F.sum(F.when(is_word, F.col("background"))).alias("background"),
        F.count(F.when(is_word & (both > 0) & is_first, 1)).alias("words"),
    )
    folder = work_folder(docs.sparkSession, "grams")
    elsewhere = (F.col("all_target") != F.col("target")) | (F.col("all_background") != F.col("background"))
    # A frequent gram is stored once, not for every part.
    counts.where(F.when(both > limit, is_first).otherwise(elsewhere)).select("part", "gram", "all_target", "all_background").write.option("compression", "zstd").parquet(folder)
    shared = docs.sparkSession.read.parquet(folder)
    total = {k: v or 0 for k, v in sums.get.items()}
    # All words that occur nowhere share the chance of one.
    vocabulary = total["words"] + 1
    table = shared.where(both > limit).select("gram", "all_target", "all_background").toArrow()
    frequent, *known = [c.to_numpy() for c in table.columns]

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(rows, text)
        part.tell(frequent, known)
        part.tell(told.column("gram").to_numpy(), [told.column(n).to_numpy() for n in ("all_target", "all_background")])
        losses, empty, start = ([], []), [], 0
        for words, second, first in part.chunks:
            at, sizes = part.at[start : start + words + len(second)], np.diff(first)
            row = np.repeat(np.arange(len(sizes)), sizes)
            start += len(at)
            empty.append(sizes == 0)
            for found, n, name in zip(losses, part.counts, ("target", "background"), strict=True):
                loss = _loss(n[at[:words]], n[at[words:]], second, total[name], vocabulary)
                found.append(np.bincount(row, loss, minlength=len(sizes)) / np.maximum(sizes, 1))
        of_target, of_background = map(np.concatenate, losses)
        new = [pa.array(x, pa.float64(), mask=np.concatenate(empty)) for x in (of_target, of_background, of_target - of_background)]
        return pa.table([*rows.select(names).columns, *new], [*names, *added]).filter(rows.column("__scored"))

    told = shared.where(both <= limit)
    return rows.groupBy("__part").cogroup(told.groupBy("part")).applyInArrow(score, schema)
