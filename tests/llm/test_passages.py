"""Passage search against a plain scan over every word position."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from basketlens.llm.passages import clean_of_passages, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_scan(texts, items, width):
    found = []
    for text in texts:
        own, hits, ids = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            for k in range(max(1, len(other) - width + 1) if other else 0):
                window = other[k : k + width]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        ids.add(str(item))
        found.append((len(own), sorted(hits), sorted(ids)))
    return found


def test_equals_a_plain_scan(spark):
    """Made-up words from a small alphabet, so that windows overlap and repeat."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "Bb", "c-c", "é", "É", "dd,", "12"]) for _ in range(n))
    items = [(k, text(draw.randint(1, 9))) for k in range(30)] + [(31, None), (32, " ,. "), (3, "one more for an id"), (10, "a")]
    docs = [text(draw.randint(0, 60)) for _ in range(80)] + [None, "", "...", items[4][1], "xa a ax", "long " * 30_000 + items[5][1]]
    frame = spark.createDataFrame(list(enumerate(docs)), "id long, text string").withColumn("passage_words", F.lit("clash"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_bytes": 200}):
        rows = find_passages(frame, bench, width=4, **options).orderBy("id").collect()
        assert [(r.passage_total, r.passage_words, r.passage_items) for r in rows] == by_scan(docs, items, 4)


def test_nothing_to_find(spark):
    frame = spark.createDataFrame([(1, "some text", 7)], "id long, text string, more int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert clean_of_passages(frame, none).collect() == frame.collect()
    assert find_passages(frame.limit(0), none).count() == 0
