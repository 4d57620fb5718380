"""Packing: the fewest sequences on small sets, every piece placed once, ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlens.llm.packing import fewest, pack, plan_sequences, sequences, token_pieces

DOCS = "doc_id long, text string, length string, part string"
# Made up for the test: white space of all kinds, contractions, scripts, a special token's name, long words.
TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a   b \n c\n\n  d", "it's we'll I'M don't", "x  y  z　  q", "1234 56,7 8.9%", "x\x1c y \x1cz",
    "naïve café Straße привет мир 你好 世界 👩‍👩‍👧 ok", "<|endoftext|> a<|endoftext|>b <|endo", "word. " * 900, "ab" * 5000, "\t\r\n\x00 end", "▁ ▁x",
]


def _least(items: list[int], size: int) -> int:
    """The fewest sequences, by trying every place for every piece."""
    best, items = len(items), sorted(items, reverse=True)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= items[i]}.values():
            place(i + 1, [*rooms[:j], rooms[j] - items[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, size - items[i]])

    place(0, [])
    return best


def test_search_finds_the_fewest_sequences():
    draw = random.Random(5)
    for _ in range(300):
        size = draw.choice([20, 50, 100])
        items = [draw.randint(1, size) if draw.random() < 0.3 else draw.randint(size // 5, size // 2) for _ in range(draw.randint(1, 10))]
        plan = plan_sequences(Counter(items), size)
        placed = Counter()
        for filling, n in plan:
            assert sum(filling) <= size
            placed.update({x: k * n for x, k in Counter(filling).items()})
        least = _least(items, size)
        assert placed == Counter(items)
        assert fewest(Counter(items), size) <= least == sum(n for _, n in plan), items


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(i, x, "clash", "clash") for i, x in enumerate(TEXTS)] + [(3, "again", None, None), (None, "no id", None, None)], DOCS)
    found = defaultdict(list)
    for row in token_pieces(docs, tokenizer, size=64).collect():
        assert row["length"] == len(row["ids"]) // 4 <= 64
        found[row["doc_id"]].append(row)
    for i, text in enumerate(TEXTS):
        if i == 3:
            continue
        rows = sorted(found[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in rows), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0], repr(text)
        assert [r["start"] for r in rows] == np.cumsum([0, *(r["length"] for r in rows[:-1])]).tolist()
        assert all(r["length"] == 64 for r in rows[1:])
    assert len(found[3]) == 2 and len(found[None]) == 1


def test_every_piece_has_its_place(spark, tokenizer):
    docs = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)], "clash", "clash") for i in range(200)], DOCS).repartition(7)
    pieces = token_pieces(docs, tokenizer, size=100)
    packed = pack(pieces, size=100).checkpoint()
    rows = packed.collect()
    assert Counter((r["doc_id"], r["piece"]) for r in rows) == Counter((r["doc_id"], r["piece"]) for r in pieces.collect())
    places = defaultdict(list)
    for r in rows:
        places[r["sequence"]].append((r["offset"], r["length"]))
    for at in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(at)])
        assert [offset for offset, _ in sorted(at)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len(places) <= -(-sum(r["length"] for r in rows) // 100) + 1
    whole = {r["sequence"]: r["ids"] for r in sequences(packed).collect()}
    assert all(whole[r["sequence"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])] == r["ids"] for r in rows)


def test_packing_odd_tables(spark):
    empty = pack(spark.createDataFrame([], "id long, length int, sequence string, nth string"))
    assert empty.collect() == [] and set(empty.columns) == {"id", "length", "sequence", "offset"}
    same = pack(spark.createDataFrame([(1, 5)] * 7, "id long, length int"), size=10).collect()
    assert Counter((r["sequence"], r["offset"]) for r in same) == Counter(set((r["sequence"], r["offset"]) for r in same)) and len({r["sequence"] for r in same}) == 4
    for wrong in (0, 11, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(1, wrong)], "id long, length int"), size=10)
