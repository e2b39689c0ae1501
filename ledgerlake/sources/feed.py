"""Fetching envelopes from the core-banking feed service.

Requests are rows of a DataFrame (entity, ds, url), so fetching is spread over
the executors: each task fetches its share with a per-request timeout. An HTTP
error status or an unreachable URL fails the task, and therefore the job,
after Spark's usual task retries, matching a fetch that must not silently skip
a day. Responses come back as rows, ready to land or load.
"""

from __future__ import annotations

import datetime as dt
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = "entity string, ds date, url string, http_status int, body string, fetched_at timestamp_ntz"


def feed_url(base_url: str, entity: str, limit: int) -> str:
    """The feed's endpoint for one entity: ``<base>/api/<entity>?limit=<n>``."""
    return f"{base_url.rstrip('/')}/api/{entity}?limit={int(limit)}"


def _fetch_chunk(pdf: pd.DataFrame, timeout: float) -> pd.DataFrame:
    statuses, bodies, times = [], [], []
    for url in pdf["url"]:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            if status >= 400:
                raise RuntimeError(f"feed request failed with HTTP {status}: {url}")
            bodies.append(response.read().decode("utf-8"))
            statuses.append(status)
            times.append(dt.datetime.now())
    return pd.DataFrame(
        {
            "entity": pdf["entity"],
            "ds": pdf["ds"],
            "url": pdf["url"],
            "http_status": pd.Series(statuses, dtype="int32"),
            "body": bodies,
            "fetched_at": pd.Series(times, dtype="datetime64[us]"),
        }
    )


def _fetch_all(timeout: float, chunk: int):
    """Fetch each input batch a few requests at a time, so only ``chunk`` bodies are held at once."""

    def fetch(batches):
        for whole in batches:
            for start in range(0, len(whole), chunk):
                yield _fetch_chunk(whole.iloc[start : start + chunk].reset_index(drop=True), timeout)

    return fetch


def fetch_envelopes(
    requests: DataFrame, timeout: float = 30.0, parallelism: int | None = None, bodies_in_memory: int = 16
) -> DataFrame:
    """Fetch one envelope per request row (entity, ds, url) on the executors.

    Requests are few and slow, so they are dealt out to ``parallelism`` tasks, by default one for each core.
    """
    reqs = requests.select("entity", F.col("ds").cast("date"), "url")
    reqs = reqs.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)
    return reqs.mapInPandas(_fetch_all(timeout, bodies_in_memory), FETCHED_SCHEMA)
