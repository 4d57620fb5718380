"""Repeats, near copies and near vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import copies, repeats, vectors
from basketlens.llm.components import components
from basketlens.llm.suffixes import maximal_repeats
from basketlens.sources.scratch import checkpoint_root


def groups(ids, linked):
    """The smallest id reachable from each one."""
    root = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(139, 200), (5, 5), (200, 139)]
    random.Random(1).shuffle(links)
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    want = groups({x for link in links for x in link}, links)
    assert {r.node: r.component for r in components(frame).collect()} == want
    assert components(frame.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    found = {(n, tuple(sorted(zip(owner.tolist(), at.tolist(), strict=True)))) for n, owner, at in maximal_repeats([b"xabcdy", b"abcd", b"zabce"], 3)}
    assert found == {(4, ((0, 1), (1, 0))), (3, ((0, 1), (1, 0), (2, 1)))}


@pytest.mark.parametrize("crowd", [1000, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    """Made-up passages in made-up surroundings, with a text that repeats within itself."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw, length = random.Random(3), 40
    text = lambda n: " ".join("".join(draw.choice("abcdé") for _ in range(draw.randint(1, 5))) for _ in range(n))
    passages, docs = [text(60) for _ in range(5)], []
    for _ in range(120):
        a = draw.randint(0, 60)
        docs.append(text(draw.randint(0, 30)) + draw.choice(passages)[a : a + draw.randint(30, 200)] + text(3))
    docs += [None, "", "ab" * 300, "q" * 41, docs[5], docs[5]]
    data, places = [(t or "").encode() for t in docs], {}
    for k, x in enumerate(data):
        for i in range(len(x) - length + 1):
            places.setdefault(x[i : i + length], []).append((k, i))
    gone = [bytearray(len(x)) for x in data]
    for at in places.values():
        for k, i in at if len(at) > 1 else ():
            gone[k][i : i + length] = b"\1" * length
    want = [bytes(c for c, g in zip(x, y, strict=True) if not g) for x, y in zip(data, gone, strict=True)]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(docs)], "id long, text string, kept_bytes string")
    rows = repeats.without_repeats(frame.repartition(4), length=length).orderBy("id").collect()
    assert [bytes(r.kept_bytes) for r in rows] == want
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(copies, "PART_ROWS", 4)
    draw, docs = random.Random(8), []
    for _ in range(12):
        base = [str(draw.randint(0, 10**6)) for _ in range(80)]
        for _ in range(draw.randint(1, 9)):
            own = list(base)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(80)] = "edit"
            docs.append(" ".join(own))
    docs += [None, "", " \n", "two words", "TWO\twords", docs[0].upper()]

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(t) for t in docs]
    linked = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(range(len(docs)), linked)
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(docs)], "doc_id long, text string, component int").repartition(3)
    rows = copies.near_copies(frame).collect()
    assert {r.doc_id: (r.shingles, r.component) for r in rows} == {k: (len(sets[k]), want[k]) for k in want}
    assert sorted(r.doc_id for r in copies.without_near_copies(frame).collect()) == sorted(set(want.values()))
    assert copies.near_copies(frame.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 16)
    draw = np.random.default_rng(2)
    rows = [[float(x) for x in c + draw.normal(0, 0.25, 12)] for c in draw.normal(0, 1, (12, 12)) for _ in range(9)]
    rows += [rows[0], rows[0], [x * 1e200 for x in rows[1]], None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    sound = {k: np.array(v) / np.abs(v).max() for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, x in sound.items() for b, y in sound.items() if a > b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9]
    want, degree = groups(range(len(rows)), linked), np.bincount(np.array(linked).ravel(), minlength=len(rows))
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.links, r.component) for r in vectors.near_vectors(frame).collect()}
    assert found == {k: (degree[k], want[k]) for k in want}
    assert vectors.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_parts_of_large_groups_are_tasks_of_their_own(spark, monkeypatch, broadcast):
    """One group of 300, in parts of 20: the last exchange deals by part, and no part pair is missing or repeated."""
    monkeypatch.setattr(copies, "BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(vectors, "BROADCAST_ROWS", broadcast)
    checkpoint_root(spark)
    source = spark.range(300).select("id", F.lit("one two three four five six").alias("text"))
    candidates = spark.range(300).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("candidate"))
    signed = spark.range(300).select("id", F.lit(1).cast("long").alias("n"), F.array(F.lit(1.0)).alias("v"), F.array(F.lit(7)).alias("signature"))
    for dealt, key in (
        (copies.dealt_sets(source, candidates, 5, part_rows=20), ["candidate", "low", "high"]),
        (vectors.dealt_buckets(signed, part_rows=20), vectors.BUCKET_PART),
    ):
        plan = dealt.groupBy(*key).applyInPandas(lambda rows: rows[["id"]], "id long")._jdf.queryExecution().executedPlan().toString()
        last = next(line for line in plan.splitlines() if "Exchange" in line)
        assert "low#" in last and "high#" in last, last
        pairs = Counter((r["low"], r["high"]) for r in dealt.select("low", "high").distinct().collect())
        assert pairs == Counter((a, b) for a in range(15) for b in range(a, 15))
        assert dealt.count() == 300 * 15
