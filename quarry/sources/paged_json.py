"""Paged JSON sources: responses shaped ``[metadata, records]`` where the metadata carries the
page count, and a one-element response carries no records.

``fetch_pages`` gets page 1 of every key, reads each key's page count, expands the remaining
(key, page) requests with ``explode(sequence(2, pages))`` and spreads them over ``parallelism``
tasks. Each task calls ``fetch`` for its requests one after another with ``pause`` seconds
between calls, so the request rate is bounded by ``parallelism / pause`` whatever the data size.
Every response keeps its status, so failed pages are reported instead of silently skipped.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

PAGE_SCHEMA = "key string, page int, status int, body string"

Fetch = Callable[[str, int], tuple[int, str | None]]


def _fetcher(fetch: Fetch, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            out = []
            for key, page in zip(batch["key"], batch["page"]):
                if not first and pause:
                    time.sleep(pause)
                first = False
                status, body = fetch(str(key), int(page))
                out.append((str(key), int(page), int(status), body))
            yield pd.DataFrame(out, columns=["key", "page", "status", "body"])

    return run


def page_count(body):
    """Total pages named in a response's metadata (NULL when the body is not a page)."""
    return F.get_json_object(body, "$[0].pages").try_cast("int")


def fetch_pages(keys: DataFrame, fetch: Fetch, parallelism: int = 8, pause: float = 0.3) -> DataFrame:
    """Every page of every key in ``keys`` (column ``key``): key, page, status, body."""
    first = keys.select("key", F.lit(1).alias("page")).repartition(parallelism)
    # Page 1 feeds both the page counts and the result: keep it in the shared checkpoint folder
    # so the service is asked for it exactly once.
    first_pages = cut_lineage(first.mapInPandas(_fetcher(fetch, pause), PAGE_SCHEMA))
    rest = (
        first_pages.where((F.col("status") == 200) & (page_count("body") > 1))
        .select("key", F.explode(F.sequence(F.lit(2), page_count("body"))).alias("page"))
        .repartition(parallelism)
        .mapInPandas(_fetcher(fetch, pause), PAGE_SCHEMA)
    )
    return first_pages.unionByName(rest)


def page_records(pages: DataFrame, record_schema: str) -> DataFrame:
    """One row per record of every successful page: key, page, then the record's fields.

    A body with only metadata (no second element) contributes no rows.
    """
    records = F.from_json(F.get_json_object("body", "$[1]"), f"array<struct<{record_schema}>>")
    ok = pages.where(F.col("status") == 200)
    return ok.select("key", "page", F.explode(records).alias("_r")).select("key", "page", "_r.*")
