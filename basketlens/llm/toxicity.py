"""Score toxicity by clauses, with a weighted finite-state grammar.

Words fall into classes: insults (learned from labelled texts), threats,
targets, negations, words of reported speech and ends of clauses.  Small
transducers read the classes of a text in order, each with one concern, and
are composed into one table before any text is read.  So an insult counts
more after somebody is addressed, and less when negated or quoted, and a
threat counts only with a target in its clause; no word is scored alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.labelled import PER_CLASS, labelled_sample
from basketlens.llm.text import PUNCTUATION, Rolling, Texts, mix, texts
from basketlens.sources.scratch import checkpoint_root

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

#: Words of the closed classes, in English, French, German and Spanish.
WORDS = {
    THREAT: "kill murder strangle stab burn hurt tuer tuerai frapper frapperai umbringen töten verprügeln matar mataré golpear",
    TARGET: "you your yours he him she her they them people tu toi vous il elle ils elles eux du dich dir euch ihr er sie ihn tú ti usted ustedes él ella ellos ellas",
    NEGATION: "not no never isn't aren't don't pas jamais aucun non nicht kein keine nie niemals nunca jamás tampoco",
    REPORT: "said says wrote writes called calls claimed reported quoted dit disait écrit selon sagte sagt schrieb angeblich dijo dice escribió según",
}
CLAUSE_END = re.compile(rb"[.!?;\n]")

PREFIXES = (4, 5, 6)
LEAST_TEXTS = 4
LEAST_RATIO = 8.0

Arcs = dict[tuple[int, int], tuple[int, float]]


def compose(*machines: Arcs) -> tuple[dict[tuple[int, ...], int], np.ndarray, np.ndarray]:
    """One machine that runs all of them side by side and multiplies their weights.

    An arc (state, class) leads to (state, weight); without one the state stays
    and the weight is 1.  Returns the joint states' numbers, and by state and
    class the next state and the weight.
    """
    numbers, todo, rows = {(0,) * len(machines): 0}, [(0,) * len(machines)], []
    for state in todo:
        row = []
        for kind in range(END + 1):
            arcs = [m.get((s, kind), (s, 1.0)) for m, s in zip(machines, state, strict=True)]
            after = tuple(s for s, _ in arcs)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append((numbers[after], float(np.prod([w for _, w in arcs]))))
        rows.append(row)
    table = np.array(rows)
    return numbers, table[:, :, 0].astype(int), table[:, :, 1]


def grammar() -> tuple[np.ndarray, np.ndarray]:
    """The composed transducers: next state and weight by state and class."""
    # What counts at all: insults always, threats with a target before or after them.
    offence: Arcs = {(s, k): (s, 0.0) for s in range(3) for k in (OTHER, NEGATION, REPORT)}
    offence |= {(0, TARGET): (1, 0.0), (0, THREAT): (2, 0.0), (1, TARGET): (1, 0.0), (1, THREAT): (0, 1.0), (2, THREAT): (2, 0.0), (2, TARGET): (1, 1.0)}
    offence |= {(s, END): (0, 0.0) for s in range(3)}
    addressed: Arcs = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5), (1, END): (0, 1.0)}
    # A threat may be completed by its target only, so these weigh targets too; alone, a target counts nothing.
    offences = (INSULT, THREAT, TARGET)
    # A negation reaches over two words, and from a threat on over two more.
    negated: Arcs = {(s, k): (s - 1, 0.6 if k in offences else 1.0) for s in (1, 2, 3) for k in (OTHER, INSULT, TARGET, REPORT)}
    negated |= {(s, THREAT): (3, 0.6) for s in (1, 2, 3)} | {(s, NEGATION): (3, 1.0) for s in range(4)} | {(s, END): (0, 1.0) for s in range(4)}
    reported: Arcs = {(0, REPORT): (1, 1.0), (1, END): (0, 1.0)} | {(1, k): (1, 0.6) for k in offences}
    _, after, weight = compose(offence, addressed, negated, reported)
    return after, weight


def _terms(rows: Texts) -> tuple[np.ndarray, list[np.ndarray], tuple[np.ndarray, ...]]:
    """The hashes of each word and of its beginnings (0 where the word is no longer than that)."""
    data, starts, ends, first = rows.words(PUNCTUATION)
    rolling = Rolling(data)
    found = [rolling.spans(starts, ends)]
    for size in PREFIXES:
        longer = ends - starts > size
        hashes = np.zeros(len(starts), np.uint64)
        hashes[longer] = mix(rolling.spans(starts[longer], starts[longer] + size))
        found.append(hashes)
    return data, found, (starts, ends, first)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each word or beginning occurs."""
    for chunk in texts(batches):
        _, found, (_, _, first) = _terms(chunk)
        counts = np.diff(first)
        row = np.tile(np.repeat(np.arange(len(chunk)), counts), len(found))
        terms = np.concatenate(found)
        order = np.lexsort((row, terms))
        terms, row = terms[order], row[order]
        new = np.append(True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])) if len(terms) else np.zeros(0, bool)
        new &= terms != 0
        terms, label = terms[new], chunk.column("label")[row[new]]
        at = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, int)
        if len(at):
            toxic = np.add.reduceat(label.astype(np.int64), at)
            yield pa.RecordBatch.from_arrays([pa.array(terms[at].view(np.int64)), pa.array(toxic), pa.array(np.diff(np.append(at, len(terms))) - toxic)], ["term", "toxic", "clean"])


def _contexts(terms: np.ndarray):
    """Each use of one of the ``terms``, with the word before it."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts(batches):
            _, found, (_, _, first) = _terms(chunk)
            label = np.repeat(chunk.column("label"), np.diff(first))
            before = np.append(np.uint64(0), found[0])
            for hashes in found:
                at = np.flatnonzero(np.isin(hashes, terms))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(before[at].view(np.int64)), pa.array(label[at])], ["term", "before", "label"])

    return each


def _telling(a: float, b: float, least: float) -> tuple[Column, Column]:
    """Whether x toxic and y clean uses, of a and b texts, make an insult; and how much likelier it is there."""
    x, y = F.col("x"), F.col("y")
    expected = (x + y) * a / (a + b)
    evidence = 2 * (x * F.log(x / expected) + F.when(y > 0, y * F.log(y / (x + y - expected))).otherwise(0.0))
    ratio = (x + 0.5) / a / ((y + 0.5) / b)
    return (x >= LEAST_TEXTS) & (evidence >= least) & (ratio >= LEAST_RATIO), ratio


@dataclass
class Lexicon:
    """Hashes of words and beginnings of words, ascending, with their class and weight."""

    terms: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray


def learn_insults(docs: DataFrame, labels: DataFrame, usable: Column | None = None, *, label: str = "toxic", id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS) -> Lexicon:
    """Learn which words, and beginnings of words, mark toxic texts.

    At most ``per_class`` labelled texts of each class are read.  A term is an
    insult if its texts are toxic far more often than chance explains (a
    likelihood ratio test) and its rate there is at least eight times higher.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, usable, id=id, text=text, per_class=per_class).select("text", "label")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    a, b = (float(totals.get(k, 0)) for k in (1, 0))
    closed = {w: k for k, words in WORDS.items() for w in words.split()}
    batch = pa.RecordBatch.from_pydict({"text": list(closed)})
    known = np.concatenate([_whole(t) for t in texts([batch])])
    kinds, weights = np.array(list(closed.values())), np.ones(len(closed))
    if a and b:
        rows = sample.mapInArrow(_evidence, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("x"), F.sum("clean").alias("y"))
        rows = rows.where(F.col("x") + F.col("y") >= LEAST_TEXTS).checkpoint()
        # So high that among as many terms without a bearing less than one gets there.
        least = 2 * math.log(rows.count() + 1)
        telling, ratio = _telling(a, b, least)
        likely = rows.where(telling).select("term").toPandas()["term"].to_numpy().view(np.uint64)
        # Copies of one text would prove anything: only uses after different words count.
        uses = sample.mapInArrow(_contexts(likely), "term long, before long, label int").distinct()
        rows = uses.groupBy("term").agg(F.count_if(F.col("label") == 1).alias("x"), F.count_if(F.col("label") == 0).alias("y"))
        rows = rows.where(telling).select("term", ratio.alias("ratio")).toPandas()
        learned = rows["term"].to_numpy().view(np.uint64)
        new = ~np.isin(learned, known)
        known = np.append(known, learned[new])
        kinds = np.append(kinds, np.full(new.sum(), INSULT))
        weights = np.append(weights, np.minimum(1.5, 0.7 + np.log(rows["ratio"].to_numpy()[new] / LEAST_RATIO) / 4))
    order = np.argsort(known)
    return Lexicon(known[order], kinds[order], weights[order])


def _whole(rows: Texts) -> np.ndarray:
    """One hash for each row, which is a single word."""
    data = rows.words(PUNCTUATION)[0]
    return Rolling(data).spans(rows.starts, rows.ends)


def toxic_weights(rows: Texts, lexicon: Lexicon, machine: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The summed weight of each row's offending clauses."""
    after, weight = machine
    total = np.zeros(len(rows))
    data, found, (starts, ends, first) = _terms(rows)
    kinds, values = np.zeros(len(starts), np.int64), np.zeros(len(starts))
    for hashes in found:
        at = np.minimum(np.searchsorted(lexicon.terms, hashes), len(lexicon.terms) - 1)
        hit = np.flatnonzero((lexicon.terms[at] == hashes) & (kinds == OTHER))
        kinds[hit], values[hit] = lexicon.kinds[at[hit]], lexicon.weights[at[hit]]
    marked = np.flatnonzero(kinds)
    row = np.searchsorted(first, marked, "right") - 1
    offends = np.bincount(row[np.isin(kinds[marked], (INSULT, THREAT))], minlength=len(rows)) > 0
    keep = offends[row]
    raw, state, last, last_row = data.tobytes(), 0, -1, -1
    for r, k in zip(row[keep].tolist(), marked[keep].tolist(), strict=True):
        if r != last_row:
            state, last_row = 0, r
        elif CLAUSE_END.search(raw, ends[last], starts[k]):
            state = after[state, END]
        else:
            # Only the first few plain words in between can matter.
            for _ in range(min(3, k - last - 1)):
                state = after[state, OTHER]
        total[r] += weight[state, kinds[k]] * values[k]
        state, last = after[state, kinds[k]], k
    return total


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, text: str = "text") -> DataFrame:
    """Each row and column of ``docs`` with ``toxicity_score`` added: 0 to 1, higher is more toxic.

    It replaces a column of that name.  One plain insult gives about a half,
    each further one halves the distance to 1.  Null and empty texts, and
    texts without an insult or threat, score 0.
    """
    docs = docs.drop("toxicity_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = grammar()
        for chunk in texts(batches, text):
            total = toxic_weights(chunk, lexicon, machine)
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns, pa.array(1 - np.exp2(-total))], [*names, "toxicity_score"])

    return docs.mapInArrow(score, docs.withColumn("toxicity_score", F.lit(None).cast("double")).schema)
