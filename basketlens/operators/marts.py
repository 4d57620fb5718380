"""The four marts of one data set, built once per job and shared.

Offer jobs read the customers mart and the groups mart, and both of those
read the receipt lines summed up per receipt and product group.  ``Marts`` hands
every consumer the same DataFrame objects, so Spark reuses the shuffles of a
shared subplan inside one query instead of recomputing them.  The marts can
also come from storage (see ``basketlens.plans.materialize``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from basketlens.operators import customers as customers_ops
from basketlens.operators import groups as groups_ops
from basketlens.operators import history as history_ops
from basketlens.sources.store import TableStore
from basketlens.tables import Tables


@dataclass
class Marts:
    """Lazily built marts over ``tables``; ``stored`` supplies prebuilt ones.

    ``stored`` may hold ``receipt_groups``, ``purchase_history``, ``periods``,
    ``customers``, ``groups`` and ``pair_line_stats`` frames read back from storage.

    With ``staging`` every intermediate mart is written to that store when
    first needed and read back from it.  Later steps then scan the stored,
    column-pruned result instead of re-running the joins over the receipt
    lines in every branch of their plans, and the lineage is cut, so a lost
    executor costs at most the step it was working on.
    """

    tables: Tables
    as_of: dt.datetime | None = None
    stored: dict[str, DataFrame] = field(default_factory=dict)
    staging: TableStore | None = None
    _built: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _get(self, name: str, build) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name not in self._built:
            df = build()
            if self.staging is not None:
                self.staging.commit(name, {"data": df})
                df = self.staging.read(name)
            self._built[name] = df
        return self._built[name]

    @property
    def customer_activity(self) -> DataFrame:
        return self._get("customer_activity", lambda: customers_ops.customer_activity(self.tables))

    @property
    def receipt_groups(self) -> DataFrame:
        return self._get("receipt_groups", lambda: history_ops.receipt_groups(self.tables))

    @property
    def purchase_history(self) -> DataFrame:
        if "purchase_history" in self.stored:
            return self.stored["purchase_history"]
        return history_ops.priced_history(self.receipt_groups)

    @property
    def pair_line_stats(self) -> DataFrame:
        return self._get("pair_line_stats", lambda: history_ops.pair_line_stats(self.tables, self.receipt_groups))

    @property
    def periods(self) -> DataFrame:
        return self._get("periods", lambda: history_ops.periods(self.tables, self.pair_line_stats))

    @property
    def customers(self) -> DataFrame:
        return self._get(
            "customers", lambda: customers_ops.customers(self.tables, self.as_of, activity=self.customer_activity)
        )

    @property
    def groups_with_offer_inputs(self) -> DataFrame:
        return self._get(
            "groups_with_offer_inputs",
            lambda: groups_ops.groups(self.tables, as_of=self.as_of, parts=self.receipt_groups, with_offer_inputs=True),
        )

    @property
    def groups(self) -> DataFrame:
        if "groups" in self.stored:
            return self.stored["groups"]
        return self.groups_with_offer_inputs.select(*groups_ops.GROUP_COLUMNS)
