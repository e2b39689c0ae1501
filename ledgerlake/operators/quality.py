"""Declared column rules and layer reconciliation.

A rule passes when it finds nothing. ``quality_report`` evaluates every rule
of a table in as few passes as possible: all not-null and accepted-value rules
of a table share one aggregation, and each uniqueness rule is one grouped
count. The rule list is configuration (a few dozen rows), so it is read on the
driver to build the plan; the data never is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.silver import is_valid, reject_reason
from ledgerlake.schemas import ID_COLUMNS


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null; empty strings are not null."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """(value, n) for each non-null value held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """(value, n) for each non-null value outside ``values``, compared exactly."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _table_failures(df: DataFrame, rules: list[dict]) -> DataFrame:
    """(rule_id, failures) for the rules of one table."""
    parts = []
    single_pass = {}
    for r in rules:
        col = F.col(r["column_name"])
        if r["rule"] == "not_null":
            single_pass[r["rule_id"]] = F.count_if(col.isNull())
        elif r["rule"] == "accepted_values":
            outside = F.when(col.isNotNull() & ~col.isin(list(r["accepted_values"] or [])), col)
            single_pass[r["rule_id"]] = F.count_distinct(outside)
        elif r["rule"] == "unique":
            parts.append(
                unique_violations(df, r["column_name"]).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(r["rule_id"]).cast("int").alias("rule_id"), "failures")
            )
        else:
            raise ValueError(f"unknown rule {r['rule']!r}")
    if single_pass:
        ids = list(single_pass)
        wide = df.agg(*[single_pass[i].cast("bigint").alias(f"r{i}") for i in ids])
        stack = ", ".join(f"{int(i)}, r{i}" for i in ids)
        parts.append(wide.selectExpr(f"stack({len(ids)}, {stack}) as (rule_id, failures)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("rule_id").cast("int"), F.col("failures").cast("bigint"))


def quality_report(rules: DataFrame, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """One row per rule: its fields, the failure count and whether it passed.

    ``tables`` maps a table name to a function building that table, so only
    tables that rules name are planned.
    """
    spec = [r.asDict() for r in rules.collect()]
    by_table: dict[str, list[dict]] = {}
    for r in spec:
        by_table.setdefault(r["table_name"], []).append(r)
    failures = None
    for name, table_rules in by_table.items():
        if name not in tables:
            raise KeyError(f"rules name an unknown table {name!r}")
        part = _table_failures(tables[name](), table_rules)
        failures = part if failures is None else failures.unionByName(part)
    report = rules.join(F.broadcast(failures), "rule_id", "left")
    return report.select(
        F.col("rule_id").cast("int"),
        "layer",
        "table_name",
        "column_name",
        "rule",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def rejected_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows the silver filter drops, with the first rule each breaks."""
    return raw.withColumn("reject_reason", reject_reason(entity)).where(F.col("reject_reason").isNotNull())


def reject_counts(rejected: dict[str, DataFrame]) -> DataFrame:
    """(entity, partition_date, reason, rejected_rows) over quarantined rows per entity."""
    out = None
    for entity, rows in rejected.items():
        part = rows.groupBy("partition_date", F.col("reject_reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("rejected_rows")
        ).select(F.lit(entity).alias("entity"), "partition_date", "reason", "rejected_rows")
        out = part if out is None else out.unionByName(part)
    return out


def layer_row_reconciliation(raws: dict[str, DataFrame]) -> DataFrame:
    """Per entity and run date: raw rows, rows silver keeps, rejects and repeated ids.

    One aggregation over each raw table; the silver predicate is evaluated
    in place rather than re-reading a silver table.
    """
    out = None
    for entity, raw in raws.items():
        keep = is_valid(entity)
        ident = F.col(ID_COLUMNS[entity])
        part = (
            raw.groupBy("partition_date")
            .agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(keep).alias("silver_rows"),
                F.count_distinct(F.when(keep, ident)).alias("silver_distinct_ids"),
            )
            .select(
                F.lit(entity).alias("entity"),
                "partition_date",
                "raw_rows",
                "silver_rows",
                (F.col("raw_rows") - F.col("silver_rows")).alias("rejected_rows"),
                "silver_distinct_ids",
                (F.col("silver_rows") - F.col("silver_distinct_ids")).alias("repeated_id_rows"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "accepted_values_violations",
    "layer_row_reconciliation",
    "not_null_violations",
    "quality_report",
    "reject_counts",
    "rejected_rows",
    "unique_violations",
]
