"""Downloading whole reports: page chains that are taken up again after a failure.

Many chains are followed side by side on executors. A chain that meets a failed page stops there,
and the next round takes it up at that page, while the pages it already has stay saved. Only the
API's own host is asked, whatever the links say.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import Any
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.util import quote
from tarmac.session import new_work_dir
from tarmac.sources.api import API_ROW_FIELDS, ROWS_TYPE
from tarmac.sources.files import read_parquet, write_parquet

CHAINS = "request_id bigint, page int, url string, tries int, path array<string>"
#: ``outcome`` is NULL where the chain goes on, else 'complete', 'incomplete' or 'failed', the latter to be tried again.
PAGES = f"request_id bigint, page int, url string, tries int, outcome string, reason string, rows {ROWS_TYPE}"

_ROWS = pa.list_(pa.struct([(field, pa.string()) for field in API_ROW_FIELDS]))
PAGES_ARROW = pa.schema(
    [("request_id", pa.int64()), ("page", pa.int32()), ("url", pa.string()), ("tries", pa.int32())]
    + [("outcome", pa.string()), ("reason", pa.string()), ("rows", _ROWS)]
)

# Asks for a URL that failed so many times before: status, body and what went wrong.
Ask = Callable[[str, int], tuple[int | None, str | None, str | None]]


def same_host(url: str, base: str) -> bool:
    """Whether ``url`` is an http or https page of the host and port that ``base`` names."""
    try:
        here, there = urlsplit(url), urlsplit(base)
        ports = [part.port or {"http": 80, "https": 443}.get(part.scheme) for part in (here, there)]
        return here.scheme in ("http", "https") and here.hostname == there.hostname and ports[0] == ports[1]
    except ValueError:
        return False


def _text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def read_page(body: str | None) -> tuple[list[dict] | None, str | None]:
    """The report rows of a response and its next link as written; no rows (None) if it has no list of them.

    Numbers keep their spelling. A row that isn't an object has no fields.
    """
    try:
        page = json.loads(body or "", parse_int=str, parse_float=str)
    except ValueError:
        return None, None
    if not isinstance(page, dict) or not isinstance(page.get("Rows"), list):
        return None, None
    rows = [{f: _text(row.get(f)) for f in API_ROW_FIELDS} if isinstance(row, dict) else {} for row in page["Rows"]]
    header = page.get("Header")
    links = header.get("links") if isinstance(header, dict) else None
    links = [link for link in links if isinstance(link, dict)] if isinstance(links, list) else []
    return rows, next((_text(link.get("href")) for link in links if link.get("rel") == "nextPage"), None)


def follow(chain: dict, ask: Ask, base: str) -> Iterator[dict]:
    """One row per page of a chain (see ``CHAINS``, ``PAGES``), until it ends or a page fails."""
    url, tries, seen = chain["url"], chain["tries"], set(chain["path"])
    page = chain["page"]
    while True:
        row = {"request_id": chain["request_id"], "page": page, "url": url, "tries": tries}
        status, body, error = ask(url, tries)
        if status != 200:
            yield row | {"outcome": "failed", "reason": f"no page: {error or f'status {status}'}"}
            return
        rows, link = read_page(body)
        if rows is None:
            yield row | {"outcome": "incomplete", "reason": "no list of rows"}
            return
        seen.add(url)
        following = None if link is None else urljoin(url, link)
        if following is None:
            ending = {"outcome": "complete"}
        elif following in seen:
            ending = {"outcome": "incomplete", "reason": "loop"}
        elif not same_host(following, base):
            ending = {"outcome": "incomplete", "reason": "link to another host"}
        else:
            ending = {}
        yield row | {"rows": rows} | ending
        if ending:
            return
        url, tries, page = following, 0, page + 1


def asking(transport: Callable[[str], tuple], base: str, partitions: int) -> Callable[[DataFrame], DataFrame]:
    """A fetcher for :func:`download_chains` that calls ``transport`` on executors, from ``partitions`` tasks."""

    def fetch(chains: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chain in batch.to_pylist():
                    pages = follow(chain, lambda url, _tries: transport(url), base)
                    yield from (pa.RecordBatch.from_pylist([page], schema=PAGES_ARROW) for page in pages)

        return chains.repartition(partitions, "request_id").mapInArrow(run, PAGES)

    return fetch


def download_chains(
    seeds: DataFrame, fetch: Callable[[DataFrame], DataFrame], attempts: int, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(pages, outcomes)`` of the chains that start at ``seeds`` (``request_id, url``).

    Each round's pages are saved before the next, which asks again for those that failed, up to
    ``attempts`` times each. ``pages`` has ``request_id, page, rows``; ``outcomes`` has
    ``request_id, complete, reason``.
    """
    spark = seeds.sparkSession
    folder = folder or new_work_dir(spark, "report-pages")
    start = {"page": F.lit(1), "tries": F.lit(0), "path": F.array().cast("array<string>")}
    open_chains = seeds.withColumns(start).select("request_id", "page", "url", "tries", "path")
    saved: list[str] = []
    while True:
        saved.append(f"{folder}/round={len(saved)}")
        write_parquet(fetch(open_chains), saved[-1])
        failed = read_parquet(spark, saved[-1]).filter((F.col("outcome") == "failed") & (F.col("tries") + 1 < attempts))
        if failed.isEmpty():
            break
        pages = read_parquet(spark, saved)
        paths = pages.filter("rows is not null").groupBy("request_id").agg(F.collect_list("url").alias("path"))
        open_chains = failed.join(paths, "request_id", "left").select(
            "request_id", "page", "url", (F.col("tries") + 1).alias("tries"), F.coalesce("path", F.array().cast("array<string>")).alias("path")
        )
    pages = read_parquet(spark, saved)
    last = F.max_by(F.struct("outcome", "reason"), F.struct("page", "tries")).alias("last")
    outcomes = pages.filter("outcome is not null").groupBy("request_id").agg(last)
    return pages.filter("rows is not null").select("request_id", "page", "rows"), outcomes.select(
        "request_id", (F.col("last.outcome") == "complete").alias("complete"), "last.reason"
    )


def row_fields(names: dict[str, str]) -> Sequence:
    """The fields of an exploded report row ``row`` under the given names."""
    return [F.col(f"row.{quote(field)}").alias(name) for name, field in names.items()]
