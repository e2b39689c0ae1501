"""Named jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the given tables (``raw_customers``, ``raw_accounts``,
``raw_transactions``, ``landed_feeds``, ``dq_rules``). Jobs that write files
write under a fresh folder of the session's shared working folder unless an
output folder is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import customer_records, feed_profile, gold, investigations, learned, periods, quality, reports, signals, snapshots
from ledgerlake.plans import models
from ledgerlake.plans.layers import Layers
from ledgerlake.schemas import ENTITIES
from ledgerlake.session import cut_lineage, fresh_dir
from ledgerlake.sources import envelopes, exports, landing


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    """All raw customer rows, unchanged."""
    return Layers(spark, root).bronze("customers")


def bronze_accounts(spark: SparkSession, root: str) -> DataFrame:
    """All raw account rows, unchanged."""
    return Layers(spark, root).bronze("accounts")


def bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """All raw transaction rows, unchanged."""
    return Layers(spark, root).bronze("transactions")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Valid customers with cleaned text and parsed dates."""
    return Layers(spark, root).silver("customers")


def silver_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Valid accounts with cleaned codes, money in cents and parsed dates."""
    return Layers(spark, root).silver("accounts")


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions with cleaned codes, cents and parsed event time."""
    return Layers(spark, root).silver("transactions")


def gold_transactions_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Every silver transaction scored for fraud, with its account's type and status."""
    return Layers(spark, root).gold_transactions_flagged()


def gold_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per silver account row: volumes, mean and largest amount, flags and fraud rate."""
    return Layers(spark, root).gold_account_summary()


def gold_customer_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per silver customer row: account and transaction totals and the risk profile."""
    return Layers(spark, root).gold_customer_risk()


# Fraud reports -------------------------------------------------------------


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: scored transactions by risk class, flags, volumes and fraud rate."""
    lay = Layers(spark, root)
    return reports.daily_fraud_summary(lay.silver("transactions"), lay.silver("accounts"))


def fraud_by_merchant_category(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant category: scored rows, flagged rows, volume and fraud rate."""
    lay = Layers(spark, root)
    return reports.fraud_by_merchant_category(lay.silver("transactions"), lay.silver("accounts"))


def fraud_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction country: scored rows, flags, foreign signals, volume and fraud rate."""
    lay = Layers(spark, root)
    return reports.fraud_by_country(lay.silver("transactions"), lay.silver("accounts"))


def fraud_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Per account type and status (unknown accounts together): rows, flags, volume, rate."""
    lay = Layers(spark, root)
    return reports.fraud_by_account_type(lay.silver("transactions"), lay.silver("accounts"))


def weekly_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account and week of the run date: rows, volume, flags and completed volume."""
    lay = Layers(spark, root)
    return reports.weekly_account_activity(lay.silver("transactions"), lay.silver("accounts"))


def customer_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment and risk profile, with their volume and active rows."""
    return reports.customer_risk_distribution(Layers(spark, root).gold_customer_risk())


def top_fraud_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts with the most flagged transactions."""
    lay = Layers(spark, root)
    return reports.top_fraud_accounts(lay.silver("transactions"), lay.silver("accounts"))


def top_risky_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the most fraud flags across their accounts."""
    return reports.top_risky_customers(Layers(spark, root).gold_customer_risk())


def merchant_volume_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchants with the largest completed volume in each category."""
    return reports.merchant_volume_ranking(Layers(spark, root).silver("transactions"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per merchant category."""
    return reports.approx_amount_quantiles(Layers(spark, root).silver("transactions"))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts transacting per run date."""
    return reports.approx_daily_active_accounts(Layers(spark, root).silver("transactions"))


def approx_distinct_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct merchants per merchant category."""
    return reports.approx_distinct_merchants(Layers(spark, root).silver("transactions"))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Account ids used by transactions that no silver account has."""
    lay = Layers(spark, root)
    return reports.orphan_transactions(lay.silver("transactions"), lay.silver("accounts"))


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids named by accounts that no silver customer has."""
    lay = Layers(spark, root)
    return reports.orphan_accounts(lay.silver("accounts"), lay.silver("customers"))


def customers_without_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers that own no silver account."""
    lay = Layers(spark, root)
    return reports.customers_without_accounts(lay.silver("customers"), lay.silver("accounts"))


def negative_balance_recheck(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose negative-balance flag disagrees with the balance."""
    return reports.negative_balance_recheck(Layers(spark, root).silver("accounts"))


def late_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: late, future-dated and timeless transactions."""
    return reports.late_transactions_report(Layers(spark, root).silver("transactions"))


def flatten_address(spark: SparkSession, root: str) -> DataFrame:
    """Customer addresses with line feeds replaced by ', '."""
    return reports.flatten_address(Layers(spark, root).raw("customers"))


def cap_batch(spark: SparkSession, root: str, ds=None, n: int = 500) -> DataFrame:
    """The first ``n`` raw transactions of run date ``ds`` by id (default: the latest run date)."""
    raw = Layers(spark, root).raw("transactions")
    if ds is None:
        ds = raw.agg(F.max("partition_date")).first()[0]
    return reports.cap_batch(raw, ds, n)


# Publishing single models ------------------------------------------------------


def _published(spark: SparkSession, root: str, name: str, warehouse: str | None) -> DataFrame:
    lay = Layers(spark, root)
    return models.publish_table(spark, warehouse or fresh_dir(spark, "warehouse"), name, _model_tables(lay)[name]())


def publish_bronze_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish all raw customer rows as the bronze view."""
    return models.publish_bronze(spark, root, warehouse or fresh_dir(spark, "warehouse"), "customers")


def publish_bronze_accounts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish all raw account rows as the bronze view."""
    return models.publish_bronze(spark, root, warehouse or fresh_dir(spark, "warehouse"), "accounts")


def publish_bronze_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish all raw transaction rows as the bronze view."""
    return models.publish_bronze(spark, root, warehouse or fresh_dir(spark, "warehouse"), "transactions")


def publish_silver_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the silver customers table."""
    return _published(spark, root, "silver_customers", warehouse)


def publish_silver_accounts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the silver accounts table."""
    return _published(spark, root, "silver_accounts", warehouse)


def publish_silver_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the silver transactions table."""
    return _published(spark, root, "silver_transactions", warehouse)


def publish_gold_transactions_flagged(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the scored transactions."""
    return _published(spark, root, "gold_transactions_flagged", warehouse)


def publish_gold_account_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the account summary."""
    return _published(spark, root, "gold_account_summary", warehouse)


def publish_gold_customer_risk(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the customer risk profiles."""
    return _published(spark, root, "gold_customer_risk", warehouse)


# Investigations --------------------------------------------------------------


def inactive_account_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on accounts that were closed or dormant by what was known on the run date."""
    lay = Layers(spark, root)
    return investigations.inactive_account_transactions(lay.silver("transactions"), lay.silver("accounts"))


def fraud_investigation_cases(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each account's flagged transactions as cases, with the customer to contact."""
    lay = Layers(spark, root)
    return investigations.fraud_investigation_cases(lay.silver("transactions"), lay.silver("accounts"), lay.silver("customers"), days)


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's accounts, those defrauded after a visit, and how far that exceeds the usual share."""
    lay = Layers(spark, root)
    return investigations.compromised_merchants(lay.silver("transactions"), lay.table("transaction_reviews"))


def fraud_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Investigators' verdicts for each combination of the three fraud signals."""
    lay = Layers(spark, root)
    return investigations.fraud_rule_evaluation(lay.silver("transactions"), lay.table("transaction_reviews"))


# History-based signals -----------------------------------------------------


def account_running_average(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the mean amount of its account's earlier transactions."""
    return signals.account_running_average(Layers(spark, root).silver("transactions"))


def rapid_succession_signal(spark: SparkSession, root: str) -> DataFrame:
    """The rapid-succession signal recomputed from each account's previous transaction."""
    return signals.rapid_succession_signal(Layers(spark, root).silver("transactions"))


def foreign_country_signal(spark: SparkSession, root: str) -> DataFrame:
    """The foreign signal recomputed from each account's most frequent country."""
    return signals.foreign_country_signal(Layers(spark, root).silver("transactions"))


def high_value_signal_recompute(spark: SparkSession, root: str) -> DataFrame:
    """The high-value signal recomputed against the running account average."""
    return signals.high_value_signal_recompute(Layers(spark, root).silver("transactions"))


def rescored_transactions_flagged(spark: SparkSession, root: str) -> DataFrame:
    """The flagged table with all three signals recomputed from history."""
    lay = Layers(spark, root)
    return signals.rescored_transactions_flagged(lay.silver("transactions"), lay.silver("accounts"))


def signal_agreement_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and signal: feed positives, recomputed positives, disagreements."""
    return signals.signal_agreement_report(Layers(spark, root).silver("transactions"))


# Current-state tables --------------------------------------------------------


def _upsert_job(spark: SparkSession, rows: DataFrame, key: str, name: str, state_dir: str | None) -> DataFrame:
    state_dir = state_dir or fresh_dir(spark, name)
    return snapshots.upsert_table(spark, state_dir, rows, key)


def latest_account_snapshot(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Upsert all silver account rows into a current-state table keyed by account_id."""
    return _upsert_job(spark, Layers(spark, root).silver("accounts"), "account_id", "accounts_current", state_dir)


def latest_customer_snapshot(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Upsert all silver customer rows into a current-state table keyed by customer_id."""
    return _upsert_job(spark, Layers(spark, root).silver("customers"), "customer_id", "customers_current", state_dir)


def customer_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge all run dates of the silver customers into a stored history: periods of unchanged details."""
    state_dir = state_dir or fresh_dir(spark, "customer_history")
    return periods.merge_history(spark, state_dir, Layers(spark, root).silver("customers"))


def transactions_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge all silver transactions into a table keyed by transaction_id; later sends win."""
    state_dir = state_dir or fresh_dir(spark, "transactions_keyed")
    return snapshots.upsert_dated(spark, state_dir, Layers(spark, root).silver("transactions"), "transaction_id")


def account_summary_current(spark: SparkSession, root: str) -> DataFrame:
    """Account summary over latest snapshots, each transaction counted once."""
    lay = Layers(spark, root)
    latest = snapshots.latest_per_key(lay.silver("accounts"), "account_id")
    return snapshots.account_summary_current(latest, lay.silver("transactions"))


def customer_risk_current(spark: SparkSession, root: str) -> DataFrame:
    """Customer risk over latest snapshots and current account summaries."""
    lay = Layers(spark, root)
    latest_accounts = snapshots.latest_per_key(lay.silver("accounts"), "account_id")
    latest_customers = snapshots.latest_per_key(lay.silver("customers"), "customer_id")
    summary = snapshots.account_summary_current(latest_accounts, lay.silver("transactions"))
    return snapshots.customer_risk_current(latest_customers, summary)


def balance_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Current balances and account counts per currency and status."""
    latest = snapshots.latest_per_key(Layers(spark, root).silver("accounts"), "account_id")
    return reports.balance_by_currency(latest)


# Data quality ----------------------------------------------------------------


def _model_tables(lay: Layers) -> dict:
    return {
        "raw_customers": lambda: lay.raw("customers"),
        "raw_accounts": lambda: lay.raw("accounts"),
        "raw_transactions": lambda: lay.raw("transactions"),
        "silver_customers": lambda: lay.silver("customers"),
        "silver_accounts": lambda: lay.silver("accounts"),
        "silver_transactions": lambda: lay.silver("transactions"),
        "gold_transactions_flagged": lay.gold_transactions_flagged,
        "gold_account_summary": lay.gold_account_summary,
        "gold_customer_risk": lay.gold_customer_risk,
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared column rules over the raw, silver and gold tables.

    Silver rules read straight from the raw tables. The gold tables need joins, so each is built once, from the built
    silver and gold tables below it, and the rules read what was written.
    """
    lay = Layers(spark, root)
    tables = _model_tables(lay)
    out = fresh_dir(spark, "quality_report")

    def built(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    silver = {e: built(f"silver_{e}", lay.silver(e)) for e in ENTITIES}
    flagged = built("gold_transactions_flagged", gold.gold_transactions_flagged(silver["transactions"], silver["accounts"]))
    summary = built("gold_account_summary", gold.gold_account_summary(silver["accounts"], silver["transactions"]))
    risk = built("gold_customer_risk", gold.gold_customer_risk(silver["customers"], summary))
    found = {f"silver_{e}": df for e, df in silver.items()} | {
        "gold_transactions_flagged": flagged, "gold_account_summary": summary, "gold_customer_risk": risk,
    }
    return quality.quality_report(lay.table("dq_rules"), tables | {name: (lambda df=df: df) for name, df in found.items()})


def dq_not_null(spark: SparkSession, root: str, table: str = "raw_transactions", column: str = "amount") -> DataFrame:
    """Rows of a table whose column is null (default: raw transaction amounts)."""
    return quality.not_null_violations(_model_tables(Layers(spark, root))[table](), column)


def dq_unique(spark: SparkSession, root: str, table: str = "silver_accounts", column: str = "account_id") -> DataFrame:
    """Values repeated in a column that must be unique (default: silver account ids)."""
    return quality.unique_violations(_model_tables(Layers(spark, root))[table](), column)


def dq_accepted_values(
    spark: SparkSession,
    root: str,
    table: str = "raw_customers",
    column: str = "risk_level",
    values: tuple[str, ...] = ("low", "medium", "high"),
) -> DataFrame:
    """Values outside a column's accepted list (default: raw risk levels)."""
    return quality.accepted_values_violations(_model_tables(Layers(spark, root))[table](), column, values)


def silver_reject_counts(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write rejected raw rows with their reason to a quarantine table, then count them."""
    lay = Layers(spark, root)
    quarantine_dir = quarantine_dir or fresh_dir(spark, "silver_quarantine")
    written = {}
    for entity in ENTITIES:
        path = f"{quarantine_dir}/{entity}"
        rejected = quality.rejected_rows(lay.raw(entity), entity)
        rejected.write.mode("errorifexists").partitionBy("partition_date").parquet(path)
        written[entity] = spark.read.schema(rejected.schema).parquet(path)
    return quality.reject_counts(written)


def layer_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and run date: raw rows, kept rows, rejects and repeated ids."""
    lay = Layers(spark, root)
    return quality.layer_row_reconciliation({e: lay.raw(e) for e in ENTITIES})


# Landing, loading and publishing ---------------------------------------------


def build_models(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw tables and publish them; returns customer risk."""
    return models.build_models(spark, root, warehouse or fresh_dir(spark, "warehouse"))


def land_feed_envelopes(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Write each landed envelope to ``landing_root/object_key`` and read the files back."""
    objects = Layers(spark, root).table("landed_feeds")
    return landing.land_feed_envelopes(spark, objects, landing_root or fresh_dir(spark, "landing"))


def landing_validation_report(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Check every landed envelope; objects that would not load are copied to a quarantine folder.

    Statuses are computed once and kept in the shared checkpoint folder (a few
    small columns per object); only the bodies of bad objects are read again.
    """
    objects = Layers(spark, root).table("landed_feeds")
    report = cut_lineage(
        envelopes.inspect_envelopes(objects).select("object_key", "entity", "ds", "status", "records", "extra_key_records")
    )
    bad = objects.join(report.where(F.col("status") != "ok").select("object_key"), "object_key", "left_semi")
    landing.write_objects(bad, quarantine_root or fresh_dir(spark, "quarantine"))
    return report


def export_feed_envelopes(spark: SparkSession, root: str, source: str = "Core Banking Feed") -> DataFrame:
    """Each raw table's run-date slices rendered back into feed envelopes."""
    lay = Layers(spark, root)
    out = None
    for entity in ENTITIES:
        part = envelopes.render_envelopes(lay.raw(entity), entity, source)
        out = part if out is None else out.unionByName(part)
    return out


def flagged_transactions_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write fraud-flagged scored transactions partitioned by run date, replacing only those dates."""
    flagged = Layers(spark, root).gold_transactions_flagged().where(F.col("is_fraud_flagged"))
    return exports.export_partitioned(flagged, out_dir or fresh_dir(spark, "flagged_export"), "partition_date")


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The keys that the landed feeds carry, since when, and with what types of values."""
    return feed_profile.feed_schema_drift(Layers(spark, root).table("landed_feeds"))


#: The most records in an envelope, as the feed sends them.
ENVELOPE_RECORDS = {"customers": 100, "accounts": 200, "transactions": 500}


def rebuild_landing_store(
    spark: SparkSession, root: str, landing_root: str | landing.Store | None = None, source: str = "Core Banking Feed",
    most: dict[str, int] = ENVELOPE_RECORDS,
) -> DataFrame:
    """Write the raw tables back to a landing store as feed envelopes, and read the files."""
    slices = {entity: Layers(spark, root).raw(entity) for entity in ENTITIES}
    return landing.rebuild_landing(slices, landing_root or fresh_dir(spark, "rebuilt_landing"), source, most)


def customer_data_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every record held on each customer as JSON, in a folder where one customer's are found quickly."""
    lay = Layers(spark, root)
    records = customer_records.records_held({entity: lay.silver(entity) for entity in ENTITIES})
    return exports.export_by_key(records, out_dir or fresh_dir(spark, "customer_data"), "customer_id")


# Learned scoring -----------------------------------------------------------------


def learned_fraud_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Fraud likelihood per silver transaction from a model trained on behavioural features."""
    return learned.learned_fraud_scores(Layers(spark, root).silver("transactions"))


def learned_amount_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each transaction's amount, merchant and country are for its account."""
    return learned.amount_anomalies(Layers(spark, root).silver("transactions"))


# Feed health -------------------------------------------------------------------


def resent_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: transactions sent again after an earlier run date, and repeats within a load."""
    return reports.resent_transactions_report(Layers(spark, root).silver("transactions"))


def account_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of account status or negative balance between consecutive snapshots."""
    return reports.account_status_transitions(Layers(spark, root).silver("accounts"))
