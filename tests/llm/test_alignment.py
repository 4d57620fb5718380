"""Token alignment against whole-text encodings and plain counting."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlens.llm import alignment
from basketlens.llm.alignment import align_tokens, merge_runs
from basketlens.llm.words import byte_letters

# Made up for the test: white space of all kinds, scripts, names of special tokens, and the sign that stands for spaces.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b \n c\n\n  d", "it's we'll I'M don't", "x  y  z　  q", "1234 56,7 8.9%", "x\x1c y \x1cz",
    "naïve café Straße привет мир 你好 世界 👩‍👩‍👧 ok", "<|endoftext|> a<s>b </s> <unk> <0x41>", "word, other word. " * 50, "ab" * 3000, "\t\r\n\x00 end", "a ▁x", "the end of the word", "the end of the word",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _groups(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    letters, raw = byte_letters(), f" {text}".encode()
    ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)]
    spelled = [
        [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    ]
    if any(b"".join(x) != raw for x in spelled):
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelled]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(side, end, strict=True) if low < e <= high] for side, end in zip(ids, ends, strict=True)) for low, high in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("chunk_links", [4_000_000, 40])
def test_matches_plain_counting(spark, files, monkeypatch, chunk_links):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", chunk_links)
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [_groups(x, a, b) for x in TEXTS]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    held = Counter(pair for x in links for pair in x)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(4)
    found = {r["doc_id"]: r for r in align_tokens(docs, *files).collect()}
    hashed = {r["doc_id"]: r["alignment"] for r in align_tokens(docs, *files, digest=True).collect()}
    assert len(found) == len(TEXTS)
    for i, g in enumerate(groups):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        best = sum(n for (x, y), n in links[i].items() if held[x, y] == highest[x])
        expected = (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links[i].values()), best, sum(n * held[p] for p, n in links[i].items()), written)
        assert tuple(found[i]) == expected, repr(TEXTS[i])
        assert hashed[i] == (hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_empty_table_and_repeated_rows(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
    same = align_tokens(spark.createDataFrame([(None, "one two")] * 3, "doc_id long, text string"), *files).collect()
    assert len(same) == 3 and all(r["link_documents"] == 3 * r["links"] and r["best_links"] == r["links"] for r in same)


def test_merged_runs_equal_a_count():
    draw = np.random.default_rng(1)
    runs = []
    for size in (0, 1, 50, 400):
        pairs = np.unique(draw.integers(0, 20, size).astype(np.uint64) << np.uint64(32) | draw.integers(0, 30, size).astype(np.uint64))
        runs.append((pairs, draw.integers(1, 9, len(pairs)).astype(np.uint32)))
    total, highest = Counter(), defaultdict(int)
    for pairs, counts in runs:
        total.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)) if len(pairs) else {})
    for pair, n in total.items():
        highest[pair >> 32] = max(highest[pair >> 32], n)
    for (pairs, _), answer in zip(runs, merge_runs(runs), strict=True):
        assert answer.tolist() == [2 * total[p] + (total[p] == highest[p >> 32]) for p in pairs.tolist()]
