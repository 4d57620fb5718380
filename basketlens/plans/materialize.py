"""Store the four marts for offer jobs, and refresh them after loading the tills' feeds.

The marts of one build are parts of one version in a ``TableStore``.  They are
written in dependency order - purchase history and periods, then customers,
then groups - each from the stored earlier ones, and become visible together
once all are complete.  A run that was stopped leaves a version nobody reads,
so readers never see marts of different builds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame

from basketlens.operators.groups import GROUP_COLUMNS
from basketlens.operators.marts import Marts
from basketlens.sources.feeds import Loaded, load_check_feed, load_receipt_feed
from basketlens.sources.store import TableStore
from basketlens.tables import Tables

MARTS = "marts"
MART_ORDER = ("purchase_history", "periods", "customers", "groups")
#: What offers read besides the marts, in the order in which it is built.
PARTS = ("receipt_groups", "purchase_history", "periods", "customer_activity", "customers", "groups_with_offer_inputs")


def materialize_marts(tables: Tables, store: TableStore, *, as_of: dt.datetime | None = None) -> tuple[Marts, DataFrame]:
    """Write a new version of the four marts, which replaces the one before.

    Returns the marts as stored and (mart_name, rows).
    """
    version, stored = store.start(MARTS), {}
    for part in PARTS:
        made = getattr(Marts(tables, as_of, stored=stored), part)
        stored[part] = store.write(MARTS, version, part, made)
    store.publish(MARTS, version)
    marts = read_marts(tables, store, as_of=as_of)
    sizes = [(name, getattr(marts, name).count()) for name in MART_ORDER]
    return marts, tables.spark.createDataFrame(sizes, "mart_name string, rows bigint")


def read_marts(tables: Tables, store: TableStore, *, as_of: dt.datetime | None = None) -> Marts:
    """The latest complete marts of ``store``, for offer jobs over ``tables``."""
    version = store.current_version(MARTS)
    if version is None:
        raise ValueError(f"{store.root} holds no complete marts")
    stored = {part: tables.spark.read.parquet(store.path(MARTS, version, part)) for part in PARTS}
    return Marts(tables, as_of, stored=stored | {"groups": stored["groups_with_offer_inputs"].select(*GROUP_COLUMNS)})


def store_load(store: TableStore, name: str, loaded: Loaded) -> None:
    """Publish a load's new rows, quarantine and loaded positions together, all taken from the feed as judged once."""
    version = store.start(name)
    loaded = replace(loaded, feed=store.write(name, version, "feed", loaded.feed))
    for part, rows in (("data", loaded.appended), ("quarantine", loaded.quarantine), ("loaded_positions", loaded.appended_positions)):
        store.write(name, version, part, rows)
    store.publish(name, version)


def load_feeds(tables: Tables, store: TableStore) -> Tables:
    """Append the tills' feeds to receipts and checks.

    Only the new rows are written, each load as a version of its own; the
    tables are the base tables and all committed additions together.  Receipts
    are committed first, then lines, each with the feed positions they came
    from, which later loads pass over.  So a load repeated, or stopped between
    the two commits and started again, adds nothing twice.  The latest
    version's quarantine lists every feed row that is not loaded.
    """

    def grown(name: str, base: DataFrame) -> DataFrame:
        added = store.read_all(name)
        return base if added is None else base.unionByName(added)

    rec = load_receipt_feed(grown("receipts", tables.receipts), tables.receipt_feed, store.read_all("receipts", "loaded_positions"))
    store_load(store, "receipts", rec)
    receipts = grown("receipts", tables.receipts)

    chk = load_check_feed(tables.checks, receipts, tables.check_feed, store.read_all("checks", "loaded_positions"))
    store_load(store, "checks", chk)
    return tables.with_tables(receipts=receipts, checks=grown("checks", tables.checks))


def refresh_marts_after_load(
    tables: Tables, store: TableStore, *, as_of: dt.datetime | None = None
) -> tuple[Marts, DataFrame]:
    """Load the feeds, then rebuild and store the four marts over the
    enlarged tables."""
    enlarged = load_feeds(tables, store)
    return materialize_marts(enlarged, store, as_of=as_of)

