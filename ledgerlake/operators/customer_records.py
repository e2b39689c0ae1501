"""All records that the bank holds on a customer, as readable JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import iso_text
from ledgerlake.operators.skew import salted_join


def record_json(rows: DataFrame) -> Column:
    """A row as a JSON object with all columns but the load's own; dates and times as ISO text, nulls kept."""
    fields = [
        (iso_text(F.col(f.name)) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)).alias(f.name)
        for f in rows.schema if f.name not in ("ingested_at", "partition_date")
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def records_held(silver: dict[str, DataFrame]) -> DataFrame:
    """(customer_id, entity, partition_date, record) for every silver row of a customer; repeats are kept.

    A transaction is held on every customer whom a row of its account names. An account that holds a large share of
    the transactions is spread over several tasks in the join with its owners.
    """
    owners = silver["accounts"].select("account_id", "customer_id").distinct()
    txns = silver["transactions"]
    rows = {
        "customers": silver["customers"].select("customer_id", "partition_date", record_json(silver["customers"]).alias("record")),
        "accounts": silver["accounts"].select("customer_id", "partition_date", record_json(silver["accounts"]).alias("record")),
        "transactions": salted_join(txns.select("account_id", "partition_date", record_json(txns).alias("record")), owners, "account_id", "inner"),
    }
    return reduce(DataFrame.unionByName, [df.select("customer_id", F.lit(entity).alias("entity"), "partition_date", "record") for entity, df in rows.items()])
