"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a settlement
account holding a third of all transactions would serialise the job. The
salted join finds the heaviest keys from a small sample, spreads each one's
left rows over several salt buckets by a hash of the row, and copies the
matching right rows into every bucket. The hot-key table lists only keys that
outweigh a task, so broadcasting it is safe; keys that are not detected simply take the ordinary path, which is still exact.
Adaptive query execution's skew handling stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_FANOUT = "__fanout"


def hot_keys(
    df: DataFrame,
    key: str | list[str],
    *,
    sample_fraction: float = 0.02,
    rows_per_task: int = 2_000_000,
    seed: int = 7,
) -> DataFrame:
    """(key, fanout) for the heaviest keys of ``df``, estimated from a sample.

    ``fanout`` is how many buckets the key's rows are spread over so that each
    holds about ``rows_per_task`` rows. Only keys with more rows than that are
    listed, so there are fewer of them than tasks. The sample is taken once, here:
    both sides of a join must see the same keys.
    """
    keys = _columns(key)
    sampled = df.select(*keys).dropna().sample(fraction=sample_fraction, seed=seed)
    per_task = max(1, int(rows_per_task * sample_fraction))
    heavy = (
        sampled.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("sampled"))
        .where(F.col("sampled") > per_task)
        .select(*keys, F.ceil(F.col("sampled") / per_task).cast("int").alias(_FANOUT))
    )
    return df.sparkSession.createDataFrame(heavy.collect(), heavy.schema)


def _columns(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    how: str = "left",
    hot: DataFrame | None = None,
    **hot_options,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``key`` (a column or several) with the heavy keys of ``left`` salted.

    Supports ``inner`` and ``left`` joins, which is all the layers need. The
    result has the same rows as ``left.join(right, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    hot = hot_keys(left, key, **hot_options) if hot is None else hot
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.join(hot, key, "left").withColumn(
        _SALT, F.when(F.col(_FANOUT).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_FANOUT)).cast("int"))
    ).drop(_FANOUT)
    salted_right = right.join(hot, key, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_FANOUT).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(_FANOUT) - 1))
        ),
    ).drop(_FANOUT)
    return salted_left.join(salted_right, [*_columns(key), _SALT], how).drop(_SALT)
