"""Forecasts, recommendations and campaign planning against plain Python
counts, their quality limits, and the jobs they are built from."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens import jobs, read_tables
from basketlens.functions.time import ntz_literal
from basketlens.operators.baskets import pair_counts, sku_pairs
from basketlens.operators.clusters import buying_profiles, customer_clusters
from basketlens.operators.customers import activity_at, customer_segment, segments_at
from basketlens.operators.offers import average_check_offers
from basketlens.operators.recommendations import _best_of_range, _table_of_chances
from basketlens.operators.registrations import merge_registrations, merged_cards
from basketlens.operators.returns import return_forecast
from basketlens.sources.store import TableStore
from tests.compare import duck

CUT, DAYS = jobs.FORECAST_CUT, 90


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _before(tables, date):
    return tables.with_tables(receipts=tables.receipts.where(F.col("transaction_datetime") < ntz_literal(date)))


def test_pair_counts_split_large_baskets(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 30), draw.randint(0, 60)) for _ in range(900)] + [(99, i) for i in range(57)] + [(None, 1), (1, None)]
    held = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            held[basket].add(item)
    expected = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    for block in (1, 7, 19, 1000):
        found = pair_counts(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", block=block)
        assert {(r["first"], r["second"]): r["together"] for r in found.collect()} == expected, block


def test_sku_pairs_do_not_depend_on_block_size(spark, small):
    tables = read_tables(spark, small)
    assert _bag(sku_pairs(tables, block=3)) == _bag(sku_pairs(tables))


def _ranked_better(rows: list, score) -> float:
    """Share of (returned, not returned) pairs in which the returned one scores higher; ties count half."""
    yes, no = ([score(r) for r in rows if r["returned"] == x] for x in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_return_forecast_is_good_and_calibrated(spark, data_dir, size):
    rows = jobs.return_forecast(spark, os.path.join(data_dir, size)).collect()
    assert _ranked_better(rows, lambda r: r["return_probability"]) >= _ranked_better(rows, lambda r: -r["inactive_days"]) - 0.01
    p = sum(r["returned"] for r in rows) / len(rows)
    assert sum((r["return_probability"] - r["returned"]) ** 2 for r in rows) / len(rows) <= 0.8 * p * (1 - p)


def test_return_forecast_does_not_look_ahead(spark, small, tmp_path):
    tables = read_tables(spark, small)
    known, blind = (
        {r["customer_id"]: r for r in return_forecast(t, TableStore(spark, str(tmp_path / name)), cut=CUT, days=DAYS).collect()}
        for name, t in (("known", tables), ("blind", _before(tables, CUT)))
    )
    assert known.keys() == blind.keys() and not any(r["returned"] for r in blind.values())
    assert all(known[k]["return_probability"] == pytest.approx(blind[k]["return_probability"], abs=1e-9) for k in known)


def test_return_forecast_without_history(spark, small, tmp_path):
    tables = read_tables(spark, small)
    first = tables.receipts.agg(F.min("transaction_datetime")).first()[0]
    rows = return_forecast(tables, TableStore(spark, str(tmp_path / "new")), cut=first + dt.timedelta(days=5), days=DAYS).collect()
    assert rows and {r["return_probability"] for r in rows} == {0.5}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_recommendations_are_new_sold_nearby_and_hit(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    found = defaultdict(dict)
    for r in jobs.sku_recommendations(spark, folder).collect():
        assert r["position"] not in found[r["customer_id"]]
        found[r["customer_id"]][r["position"]] = r["sku_id"]
    con = duck(folder)
    lines = con.sql(
        "SELECT DISTINCT customer_id, transaction_id, sku_id, transaction_datetime FROM checks JOIN receipts USING (transaction_id) "
        "JOIN cards USING (customer_card_id) WHERE customer_id IS NOT NULL AND sku_id IS NOT NULL AND transaction_datetime IS NOT NULL"
    ).fetchall()
    end, bought, later, sold = CUT + dt.timedelta(days=DAYS), defaultdict(set), defaultdict(set), Counter()
    for customer, _, sku, time in lines:
        if time < CUT:
            bought[customer].add(sku)
            sold[sku] += 1
        elif time < end:
            later[customer].add(sku)
    ranges = defaultdict(set)
    for store, sku in con.sql("SELECT transaction_store_id, sku_id FROM stores JOIN product_grid USING (sku_id)").fetchall():
        ranges[store].add(sku)
    stores = jobs.cu.primary_store(_before(read_tables(spark, folder), CUT)).collect()
    hits = by_popularity = 0
    for customer, store in stores:
        candidates = ranges[store] - bought[customer]
        mine = found.pop(customer, {})
        assert sorted(mine) == list(range(1, min(10, len(candidates)) + 1))
        assert set(mine.values()) <= candidates and len(set(mine.values())) == len(mine)
        hits += bool(set(mine.values()) & later[customer])
        by_popularity += bool(set(sorted(candidates, key=lambda s: (-sold[s], s))[:10]) & later[customer])
    assert not found
    assert hits >= 0.8 * by_popularity - 2, (hits, by_popularity)


def test_scores_are_summed_a_few_at_a_time(spark):
    draw = random.Random(5)
    chances = {(sku, other): draw.randint(1, 5) for sku in range(30) for other in draw.sample(range(40), 6)}
    baskets = {customer: draw.sample(range(45), draw.randint(0, 12)) for customer in range(25)}
    store = draw.sample(range(50), 20)
    expected = []
    for customer, skus in baskets.items():
        def order(sku, skus=skus):
            return -sum(chances.get((own, sku), 0) for own in skus), store.index(sku)
        best = sorted(set(store) - set(skus), key=order)[:4]
        expected += [(customer, at + 1, sku) for at, sku in enumerate(best)]
    model = _table_of_chances(spark.createDataFrame([(*pair, x) for pair, x in chances.items()], "sku_id long, candidate long, chance long"))
    customers = pa.table({"customer_id": list(baskets), "skus": pa.array(baskets.values(), pa.list_(pa.int64()))})
    range_ = pa.table({"sku_id": store[::-1], "place": list(range(20, 0, -1))})
    for held in (1, 70, 10_000):
        found = _best_of_range(model, 4, held)(customers, range_)
        assert list(zip(*found.to_pydict().values(), strict=True)) == expected, held


def test_backtest_makes_the_offers_of_that_day(spark, small):
    tables, cut = read_tables(spark, small), jobs.BACKTEST_CUT
    past = _before(tables, cut).with_tables(analysis_date=spark.createDataFrame([(cut,)], "analysis_formation timestamp_ntz"))
    offers = average_check_offers(past, first_date=dt.date(2023, 1, 1), last_date=dt.date(2023, 12, 31))
    rows = jobs.offer_backtest(spark, small).collect()
    assert Counter(tuple(r)[:4] for r in rows) == _bag(offers)

    con, later, with_group = duck(small), defaultdict(list), defaultdict(set)
    owned = f"receipts JOIN cards USING (customer_card_id) WHERE transaction_datetime >= '{cut}' AND transaction_datetime < '{cut + dt.timedelta(days=90)}'"
    for customer, total in con.sql(f"SELECT customer_id, transaction_summ FROM {owned}").fetchall():
        later[customer].append(total)
    lines = "checks JOIN product_grid USING (sku_id) JOIN sku_group USING (group_id)"
    for customer, group, id in con.sql(f"SELECT customer_id, group_name, transaction_id FROM ({lines}) JOIN (SELECT * FROM {owned}) USING (transaction_id)").fetchall():
        with_group[customer, group].add(id)
    for r in rows:
        totals = [x for x in later[r["customer_id"]] if x is not None]
        mean = float(sum(totals) / len(totals)) if totals else None
        assert r["followup_receipts"] == len(later[r["customer_id"]])
        assert r["followup_average_check"] == (None if mean is None else pytest.approx(mean))
        assert r["reward_group_receipts"] == len(with_group[r["customer_id"], r["group_name"]])
        if mean is None or abs(mean - r["required_check_measure"]) > 1e-6:
            assert r["target_reached"] == (mean is not None and mean > r["required_check_measure"])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_segments_at_a_date_equal_those_computed_then(spark, data_dir, size):
    tables, dates = read_tables(spark, os.path.join(data_dir, size)), jobs.MIGRATION_DATES
    activity = activity_at(tables, dates)
    segments = {(r["customer_id"], r["at"]): r["segment"] for r in segments_at(activity, dates).collect()}
    for at in (1, 6, len(dates) - 1):
        midnight = dt.datetime.combine(dates[at], dt.time())
        then = customer_segment(_before(tables, midnight), as_of=midnight)
        assert {k[0]: v for k, v in segments.items() if k[1] == at} == {r["customer_id"]: r["customer_segment"] for r in then.collect()}

    expected = Counter()
    for at in range(1, len(dates)):
        for customer in {c for c, a in segments if a == at}:
            expected[dates[at - 1], dates[at], segments.get((customer, at - 1), 0), segments[customer, at]] += 1
    assert {tuple(r)[:4]: r["customers"] for r in jobs.segment_migration(spark, os.path.join(data_dir, size)).collect()} == expected


def test_registrations_of_one_person(spark):
    # Made-up people; the second name of the first two is the same letter in two Unicode forms.
    people = spark.createDataFrame(
        [
            (5, "Zoë", "Kos", "zoe@mail.example", "1"), (3, " ZOË ", "kos ", "Zoe@Mail.example\t", None), (9, "Zoe", "Kos", "zoe@mail.example", "1"),
            (7, "Ann", None, "ann@mail.example", None), (8, "ann", " ", "ann@mail.example", None),
            (1, "Bo", "Li", None, "2"), (2, "Bo", "Li", "  ", "2"), (4, "Bo", "Li", None, "2"),
        ],
        "customer_id long, customer_name string, customer_surname string, customer_primary_email string, customer_primary_phone string",
    )
    persons = merge_registrations(people).checkpoint()
    assert {r[0]: r[1:] for r in persons.collect()} == {5: (3, 2), 3: (3, 2), 9: (9, 1), 7: (7, 2), 8: (7, 2), 1: (1, 1), 2: (2, 1), 4: (4, 1)}
    tables = read_tables(spark, "").with_tables(cards=spark.createDataFrame([(1, 5), (2, 3), (3, None), (4, 77), (5, 8)], "customer_card_id long, customer_id long"))
    merged = merged_cards(tables, persons).checkpoint()
    assert dict(_bag(merged)) == dict.fromkeys([(1, 3), (2, 3), (3, None), (4, 77), (5, 7)], 1)
    assert _bag(merged_cards(tables.with_tables(cards=merged), persons)) == _bag(merged)


def test_scenarios_count_the_offers_of_their_limits(spark, small):
    jobs.materialize_marts(spark, small)
    marts = jobs.stored_marts(spark, small)
    s = jobs.SCENARIOS[2]
    limits = {"max_churn": s.max_churn, "margin_share": s.margin_share}
    expected = {
        "average_check": jobs.average_check_offers(spark, small, marts, **limits, max_discount_share=s.max_discount_share),
        "visit_frequency": jobs.visit_frequency_offers_corrected(spark, small, marts, **limits, max_transaction_share=s.max_discount_share),
        "cross_sell": jobs.cross_sell_offers(spark, small, marts, **limits),
    }
    rows = jobs.campaign_scenarios(spark, small).collect()
    assert len(rows) == 3 * len(jobs.SCENARIOS)
    for r in rows:
        if r["scenario"] == s.name:
            offers = expected[r["offer_kind"]].collect()
            assert (r["customers"], r["offers"]) == (len({o["customer_id"] for o in offers}), len(offers))
            assert r["mean_discount_depth"] == pytest.approx(float(sum(o["offer_discount_depth"] for o in offers)) / len(offers))
    alone = jobs.campaign_scenarios(spark, small, [s]).collect()
    assert Counter(map(tuple, alone)) == Counter(tuple(r) for r in rows if r["scenario"] == s.name)
    # No customer churns at a negative rate, so nobody gets an offer.
    none = jobs.campaign_scenarios(spark, small, [jobs.scenarios.Scenario("none", -1e9, 0, 0)]).collect()
    assert [tuple(r)[2:] for r in none] == [(0, 0, None)] * 3


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_dispatch_holds_back_an_exact_share(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = jobs.campaign_dispatch(spark, folder, control_share=0.29).collect()
    assert Counter(map(tuple, rows)) == _bag(jobs.campaign_dispatch(spark, folder, control_share=0.29))
    people = {r["customer_id"]: r for r in read_tables(spark, folder).personal_information.collect()}
    reached, held = Counter(), Counter()
    for r in rows:
        person = people.get(r["customer_id"])
        contacts = [((person and person[c]) or "").strip() for c in ("customer_primary_email", "customer_primary_phone")]
        expected = ("email", contacts[0]) if contacts[0] else ("phone", contacts[1]) if contacts[1] else ("none", None)
        assert (r["channel"], r["address"]) == expected
        assert r["address"] or not r["held_back"]
        reached[r["customer_segment"]] += r["address"] is not None
        held[r["customer_segment"]] += r["held_back"]
    assert rows and all(held[s] == 29 * n // 100 for s, n in reached.items())


def test_clusters_are_as_tight_as_other_divisions(spark, small, tmp_path):
    history = jobs.purchase_history(spark, small)
    profiles = {r[0]: r[1] for r in buying_profiles(history).collect()}
    found = dict(jobs.customer_clusters(spark, small).collect())
    assert found.keys() == profiles.keys() and set(found.values()) <= set(range(1, 9))
    points, labels = np.array([profiles[c] for c in found]), np.array(list(found.values()))

    def spread(labels):
        return sum(((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels.tolist()))

    draw, best = np.random.default_rng(1), np.inf
    for _ in range(100):
        means = points[draw.choice(len(points), 8, replace=False)]
        for _ in range(30):
            other = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[other == c].mean(axis=0) if (other == c).any() else means[c] for c in range(8)])
        best = min(best, spread(other))
    assert spread(labels) <= 1.1 * best, (spread(labels), best)

    few = history.join(spark.createDataFrame([(c,) for c in list(found)[:5]], "customer_id long"), "customer_id")
    apart = dict(customer_clusters(few, TableStore(spark, str(tmp_path / "few")), k=8).collect())
    assert len(apart) == 5 and len(set(apart.values())) == len({tuple(profiles[c]) for c in apart})


def test_return_forecast_works_after_observed_metrics(spark, small):
    from pyspark.sql import Observation, functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert not jobs.return_forecast(spark, small).isEmpty()
