"""Fetching API pages as a distributed Spark job.

Requests are rows of a DataFrame (category, season, round, url). Each fetch
pass is a ``mapInPandas`` over a capped number of partitions: a task walks
its requests one at a time with a timeout and a pause between requests, so
the request rate against the API is at most ``partitions / pause`` per
second. A failed request is recorded with its status and error, never
raised, so one bad URL cannot stop a run.

The first pass fetches each planned URL; the follow-up offsets are then read
from the first pages (``page_offsets``) and fetched in a second pass. Each
pass is checkpointed before it is reused, so recomputation or a lost
executor never repeats requests that already succeeded.

The transport is pluggable: ``HttpTransport`` talks to the real API; tests
and replays supply their own object with the same ``get`` method. It must be
picklable, as it runs on the executors.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir
from paddock.sources.pages import page_offsets

FETCH_SCHEMA = (
    "category string, season bigint, round bigint, request_url string, page_offset bigint, "
    "http_status bigint, fetched_at timestamp_ntz, body string, error string"
)
FETCH_COLUMNS = [c.split()[0] for c in FETCH_SCHEMA.split(", ")]

# Client settings: seconds before a request times out, and between requests of one task.
REQUEST_TIMEOUT = 10.0
REQUEST_PAUSE = 0.3
# Most fetch tasks that run at once against the API.
MAX_FETCH_PARTITIONS = 4


class HttpTransport:
    """GET over HTTP(S) with the standard library."""

    def __init__(self, user_agent: str = "paddock-fetch"):
        self.user_agent = user_agent

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        """``(status, body, error)``; body is None unless the status is 200."""
        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                status = response.status
                body = response.read().decode("utf-8")
                return status, body if status == 200 else None, None
        except urllib.error.HTTPError as err:
            return err.code, None, f"HTTP {err.code}"
        except Exception as err:  # network errors are reported per request, not raised
            return None, None, f"{type(err).__name__}: {err}"


def _fetch_batches(transport, timeout: float, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            rows = []
            for req in pdf.itertuples(index=False):
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                status, body, error = transport.get(req.request_url, timeout)
                rows.append(
                    {
                        "category": req.category,
                        "season": req.season,
                        "round": req.round,
                        "request_url": req.request_url,
                        "page_offset": req.page_offset,
                        "http_status": status,
                        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                        "body": body,
                        "error": error,
                    }
                )
            out = pd.DataFrame(rows, columns=FETCH_COLUMNS)
            out["season"] = out["season"].astype("Int64")
            out["round"] = out["round"].astype("Int64")
            out["page_offset"] = out["page_offset"].astype("Int64")
            out["http_status"] = out["http_status"].astype("Int64")
            yield out

    return run


def _ship_by_value(transport) -> None:
    """Pickle the fetch loop and the transport's class by value, so executors need neither installed."""
    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def fetch_pass(
    requests: DataFrame,
    transport,
    timeout: float = REQUEST_TIMEOUT,
    pause: float = REQUEST_PAUSE,
    partitions: int = MAX_FETCH_PARTITIONS,
) -> DataFrame:
    """Fetch every request (``category, season, round, request_url, page_offset``) once; checkpointed."""
    checkpoint_dir(requests.sparkSession)
    _ship_by_value(transport)
    fetched = requests.repartition(partitions).mapInPandas(
        _fetch_batches(transport, timeout, pause), FETCH_SCHEMA
    )
    return fetched.checkpoint(eager=True)


def fetch_pages(
    plan: DataFrame,
    transport,
    timeout: float = REQUEST_TIMEOUT,
    pause: float = REQUEST_PAUSE,
    partitions: int = MAX_FETCH_PARTITIONS,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the planned URLs and all their follow-up pages.

    ``plan`` has ``category, season, round, url``. Returns ``(pages,
    failures)``: pages in the fetched-pages layout with a ``page_id``, and
    the requests that did not return a 200 with a body.
    """
    firsts = fetch_pass(
        plan.select(
            "category", "season", "round", F.col("url").alias("request_url"), F.lit(0).cast("bigint").alias("page_offset")
        ),
        transport,
        timeout,
        pause,
        partitions,
    )
    offsets = page_offsets(firsts)
    origin = firsts.select("request_url", "category", "season", "round").distinct()
    follow_requests = offsets.join(origin, "request_url").select(
        "category", "season", "round", F.col("follow_url").alias("request_url"), "page_offset"
    )
    follow = fetch_pass(follow_requests, transport, timeout, pause, partitions)
    pages = firsts.unionByName(follow).withColumn(
        "page_id", F.xxhash64("request_url", "page_offset", "fetched_at")
    )
    pages = pages.checkpoint(eager=True)
    failures = pages.where(
        (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("body").isNull()
    ).select("request_url", "page_offset", "http_status", "error")
    return pages.select("page_id", *FETCH_COLUMNS), failures
