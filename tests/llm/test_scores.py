"""Classifiers on labels they have not seen; line removal and language scores on small rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from basketlens.llm import jobs, language
from basketlens.llm.language import score_difference
from basketlens.llm.lines import host, html_text, without_boilerplate
from basketlens.llm.quality import learn_quality, score_quality
from basketlens.llm.toxicity import INSULT, REPORT, TARGET, grammar, learn_insults, score_toxicity
from basketlens.sources import scratch


@pytest.mark.parametrize("job,label,least", [(jobs.text_quality, "quality", 0.98), (jobs.text_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    rows = job(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
    hits = rows.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).collect()
    assert len(hits) == 2 and all(share >= least for _, share in hits)


def test_scores_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.quality_score for r in score_quality(docs, learn_quality(docs, labels)).collect()} == {0.5}
    assert {r.toxicity_score for r in score_toxicity(docs, learn_insults(docs, labels)).collect()} == {0.0}


def test_grammar_weighs_an_insult_by_its_clause():
    after, weight = grammar()
    assert weight[0, INSULT] == 1
    assert weight[after[0, TARGET], INSULT] > 1 > weight[after[0, REPORT], INSULT] > 0


def test_threat_needs_a_target(spark):
    """Made-up sentences."""
    docs = spark.createDataFrame([(1, "I will hurt you"), (2, "it may hurt. you know"), (3, "he said: never hurt you")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.toxicity_score for r in score_toxicity(docs, learn_insults(docs, labels)).orderBy("doc_id").collect()]
    assert scores[0] >= 0.5 > scores[2] > scores[1] == 0


def test_boilerplate_lines(spark):
    """Made-up pages: a menu on every page of a site, one page that is all menu, copies of a page, and pages without a site."""
    rows = [(k, "a", f"Menu\nstory number {k} of this site\n\nend {k}") for k in range(20)]
    rows += [(20, "a", "Menu"), (21, None, "Menu"), (22, "b", "Menu\nother"), (23, "a", None), (24, "a", "")]
    rows += [(k, "a", "A copied story\nand its end") for k in range(25, 35)]
    frame = spark.createDataFrame(rows, "id long, site string, text string").withColumn("lines_dropped", F.lit("clash"))
    found = {r.id: (r.text, r.lines_dropped) for r in without_boilerplate(frame, "site").collect()}
    want = {k: (t.removeprefix("Menu\n"), 1) if k < 20 else (t, 0) for k, _, t in rows} | {20: ("", 1)}
    assert found == want
    assert without_boilerplate(frame.limit(0), "site").count() == 0


def test_menu_of_a_small_site(spark):
    """Made-up pages: two that share a menu, and a site that holds one page twice."""
    rows = [(1, "a", "Menu\none"), (2, "a", "Menu\ntwo"), (3, "b", "Menu\none"), (4, "b", "Menu\none")]
    found = without_boilerplate(spark.createDataFrame(rows, "id long, site string, text string"), "site").orderBy("id").collect()
    assert [(r.text, r.lines_dropped) for r in found] == [("one", 1), ("two", 1), ("Menu\none", 0), ("Menu\none", 0)]


def test_host_and_text_of_a_page(spark):
    page = "<html><style>p{}</style><p>One <b>two</b></p><!-- x --><div class='a'>three</div></html>"
    urls = ["http://www.A.example/x", "https://me@b.example:80", "c.example/x", None]
    row = spark.createDataFrame([(u, page) for u in urls], "url string, html string").select(host(F.col("url")), html_text(F.col("html"))).collect()
    assert [r[0] for r in row] == ["a.example", "b.example", None, None]
    assert row[0][1].split() == ["One", "two", "three"]


def test_line_feeds_in_the_source_do_not_end_a_line(spark):
    page = "<p>A sentence that\r\ngoes on\nhere.</p><p\nclass='a'>Next</p>"
    text = spark.createDataFrame([(page,)], "html string").select(html_text(F.col("html"))).first()[0]
    assert text.split("\n") == ["", "A sentence that goes on here.", "", "Next", ""]


def test_text_like_the_target_scores_lower(spark):
    a, b = "green tea with a little honey", "the engine needs new oil"
    docs = spark.createDataFrame([(1, a), (2, b), (3, None), (4, "...")], "doc_id long, text string")
    rows = score_difference(docs, docs.where("doc_id = 1"), docs).orderBy("doc_id").collect()
    assert rows[0].loss_difference < 0 < rows[1].loss_difference
    assert rows[2].loss_difference is None and rows[3].target_loss is None
    assert score_difference(docs.limit(0), docs, docs.limit(0)).count() == 0


def test_losses_come_from_the_counts_of_real_words(spark, monkeypatch):
    """More different words than any fixed table of counts would keep apart, against counts by text."""
    made = random.Random(5)
    texts = [" ".join(f"w{int(made.paretovariate(0.3)) % 400_000}" for _ in range(1000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    new = spark.createDataFrame([(0, "w1 w2 never seen w1"), (1, texts[7])], "doc_id long, text string")
    models = []
    for part in (texts[:30], texts):
        rows = [t.split() for t in part]
        models.append((Counter(w for r in rows for w in r), Counter(p for r in rows for p in pairwise(r)), sum(map(len, rows))))
    vocabulary = len(models[1][0]) + 1

    def loss(text, words, pairs, size):
        row, total = text.split(), 0.0
        for before, word in zip([None, *row], row, strict=False):
            chance = (words[word] + 1) / (size + vocabulary)
            total -= math.log(chance if before is None else 0.7 * pairs[before, word] / max(words[before], 1) + 0.3 * chance)
        return total / len(row)

    want = {t: [loss(t, *m) for m in models] for t in [*texts, "w1 w2 never seen w1"]}
    for frequent in (language.FREQUENT, 1000):
        monkeypatch.setattr(language, "FREQUENT", frequent)
        for rows, of in ((docs, texts), (new, ["w1 w2 never seen w1", texts[7]])):
            for r in score_difference(rows, docs.where("doc_id < 30"), docs).collect():
                assert [r.target_loss, r.background_loss] == pytest.approx(want[of[r.doc_id]])


def test_target_as_a_condition_is_counted_with_the_background(spark, monkeypatch):
    """Made-up words.  Only grams that several parts hold are stored, and a null condition is false."""
    monkeypatch.setattr(language, "PART_BYTES", 2000)
    monkeypatch.setattr(language, "FREQUENT", 1)
    made = random.Random(6)
    rows = [(k, " ".join(f"w{int(made.paretovariate(0.5)) % 5000}" for _ in range(50)), k < 30 or None) for k in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, True), (201, "!", None)], "doc_id long, text string, good boolean")
    stored = []
    monkeypatch.setattr(language, "work_folder", lambda *job: stored.append(scratch.work_folder(*job)) or stored[-1])
    both = [{r.doc_id: (r.target_loss, r.background_loss) for r in score_difference(docs, t, docs).collect()} for t in (F.col("good"), docs.where("good"))]
    assert both[0].keys() == both[1].keys() == set(range(202)) and both[0][200] == both[0][201] == (None, None)
    assert all(both[0][k] == pytest.approx(both[1][k]) for k in range(200))
    shared = spark.read.parquet(stored[0])
    assert shared.groupBy("gram").count().where("count = 1").isEmpty() and not shared.isEmpty()


def test_words_of_one_range_are_counted_in_one_task(spark, monkeypatch):
    """Made-up words.  Each task stores a file."""
    monkeypatch.setattr(language, "PART_BYTES", 2000)
    monkeypatch.setattr(language, "RANGE_BITS", 5)
    stored = []
    monkeypatch.setattr(language, "work_folder", lambda *job: stored.append(scratch.work_folder(*job)) or stored[-1])
    made = random.Random(7)
    docs = spark.createDataFrame([(k, " ".join(f"w{made.randrange(500)}" for _ in range(50))) for k in range(200)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert score_difference(docs, docs.where("doc_id < 30"), docs).count() == 200
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = spark.read.parquet(stored[0]).select(F.shiftright("gram", 59).alias("range"), F.input_file_name().alias("file")).distinct().collect()
    assert len({r.range for r in found}) == len(found) and len({r.file for r in found}) > 1
