"""Coded token files and sampled pieces give back exactly what went in."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.llm.coder import compress, decompress
from basketlens.llm.jobs import sampled_pieces
from basketlens.llm.pieces import decode_pieces, encode_pieces
from basketlens.llm.shingles import shingle_sets
from basketlens.llm.text import SPACES, texts
from basketlens.llm.token_files import read_tokens, write_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

#: Two different words of 2,048 letters to which a polynomial hash modulo 2**64 gives one value.
MIRRORED = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in range(2)]
#: Made up for the tests: blanks, marks that look like pieces, and characters outside every vocabulary.
TEXTS = ["", None, " ", "Plain words, and more words.", "  two  spaces \n\n line\ttab", "▁ ▁▁a <0x41>", "日本語 🙂 é", "x" * 5000, "again again again", "again again again", "<|endoftext|> it's", "x.<|endoftext|>.K <|ENDOFTEXT|>", "a'b.'s x's 'S É.é…. x̂. İI A.B-c_d 1.2,3%", "ΑΣ. ΑΣ क़. ≠", " ".join(MIRRORED)]


def test_long_words_have_hashes_of_their_own():
    batch = pa.RecordBatch.from_pydict({"text": [*MIRRORED, MIRRORED[0]]})
    (rows,) = texts([batch])
    hashes, _ = shingle_sets(rows, 4, SPACES)
    assert hashes[0] == hashes[2] != hashes[1]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 131071) | st.integers(0, 5), max_size=2000))
def test_coder_round_trip(ids):
    assert decompress(compress(np.array(ids, np.uint32))).tolist() == ids


def test_coder_uses_repetition_and_detects_damage():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 5000), 8)
    block = compress(ids)
    assert len(block) < len(ids)
    damaged = bytearray(block)
    damaged[-100] ^= 1
    for bad in (bytes(damaged), block[:-4], b"other"):
        with pytest.raises(ValueError):
            decompress(bad)
    with pytest.raises(ValueError):
        compress(np.array([1 << 17]))


@needs_files
def test_files_hold_every_document_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [(len(TEXTS) - k, t, "extra") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    write_tokens(docs, str(tmp_path / "tokens"), file, block=40)
    plain = Tokenizer.from_file(file)
    want, start = [], 0
    for id, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((id, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in read_tokens(spark, str(tmp_path / "tokens")).orderBy("id").collect()] == want
    sums = {r.id: r.crc32 for r in read_tokens(spark, str(tmp_path / "tokens"), digests=True).collect()}
    assert sums == {id: zlib.crc32(np.array(ids, "<u4").tobytes()) for id, _, _, ids in want}
    write_tokens(docs.limit(0), str(tmp_path / "none"), file)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


@needs_files
def test_pieces_decode_to_the_same_text(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    coded = encode_pieces(docs, file, alpha=0.3)
    back = decode_pieces(coded.withColumnRenamed("text", "source"), file).collect()
    assert all(r.text == (r.source or "") for r in back)
    again = encode_pieces(docs.repartition(5), file, alpha=0.3)
    assert sorted(map(str, coded.collect())) == sorted(map(str, again.collect()))
    assert all(r.restored for r in encode_pieces(docs, file, digests=True).collect())


@needs_files
def test_sampled_pieces_are_returned_and_restore_every_text(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in sampled_pieces(spark, str(tmp_path)).collect()}
    assert {k: r.pieces for k, r in found.items()} == {r.doc_id: r.pieces for r in encode_pieces(docs, file).collect()}
    for r in found.values():
        assert r.restored and r.piece_count == len(r.pieces) and r.pieces_crc32 == zlib.crc32(np.array(r.pieces, "<u4").tobytes())
    broken = decode_pieces(spark.createDataFrame([(1, None), (2, [])], "doc_id long, pieces array<int>"), file)
    assert {r.doc_id: r.text for r in broken.collect()} == {1: None, 2: ""}


@needs_files
def test_pieces_are_drawn_by_their_probability(spark):
    from basketlens.llm.pieces import vocabulary

    file, word, n = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "there", 4000
    rows = encode_pieces(spark.range(n).selectExpr("id doc_id", f"'{word}' text"), file, alpha=0.5).collect()
    seen = Counter(tuple(r.pieces) for r in rows)
    arcs = list(zip(*(x.tolist() for x in vocabulary(file).arcs(np.frombuffer(word.encode(), np.uint8), np.full(len(word), len(word)))), strict=True))
    ways = {}

    def walk(at, ids, chance):
        if at == len(word):
            ways[tuple(ids)] = np.exp(chance)
        for a, b, id, c in arcs:
            if a == at:
                walk(b, [*ids, id], chance + 0.5 * c)

    walk(0, [], 0.0)
    for ids, weight in ways.items():
        assert abs(seen[ids] / n - weight / sum(ways.values())) < 0.04


@needs_files
def test_pieces_with_a_carriage_return_are_drawn(spark):
    from basketlens.llm.pieces import vocabulary

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    piece = vocabulary(file).bytes.index(b";\r")
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("end;\r\nnext").alias("text"))
    assert any(piece in r.pieces for r in encode_pieces(docs, file).collect())
