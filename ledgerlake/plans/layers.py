"""The layer graph as lazy DataFrames over a folder of raw tables.

``Layers`` builds each model once per job and shares it between the models
that depend on it, so one Spark plan covers, say, silver accounts feeding both
the flagged transactions and the account summary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import bronze, gold, silver
from ledgerlake.sources.tables import read_raw, read_table


@dataclass
class Layers:
    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, entity: str) -> DataFrame:
        return self._memo(f"raw_{entity}", lambda: read_raw(self.spark, self.root, entity))

    def table(self, name: str) -> DataFrame:
        return self._memo(name, lambda: read_table(self.spark, self.root, name))

    def bronze(self, entity: str) -> DataFrame:
        return self._memo(f"bronze_{entity}", lambda: bronze.bronze(self.raw(entity), entity))

    def silver(self, entity: str) -> DataFrame:
        return self._memo(f"silver_{entity}", lambda: silver.silver(self.raw(entity), entity))

    def gold_transactions_flagged(self) -> DataFrame:
        return self._memo(
            "gold_transactions_flagged",
            lambda: gold.gold_transactions_flagged(self.silver("transactions"), self.silver("accounts")),
        )

    def gold_account_summary(self) -> DataFrame:
        return self._memo(
            "gold_account_summary",
            lambda: gold.gold_account_summary(self.silver("accounts"), self.silver("transactions")),
        )

    def gold_customer_risk(self) -> DataFrame:
        return self._memo(
            "gold_customer_risk",
            lambda: gold.gold_customer_risk(self.silver("customers"), self.gold_account_summary()),
        )
