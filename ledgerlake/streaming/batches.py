"""Names for the micro-batches of a stream, so that a result knows which ones it holds."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint. A new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"].replace("-", "")


def batch_label(stream: str, batch_id: int) -> str:
    return f"{stream}.{batch_id}"
