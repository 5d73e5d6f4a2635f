"""Live page fetches: an injected client, one polite queue per host, and a log that keeps every page.

The log has the columns of the page fetch log, so a crawl over it is the same as over recorded
fetches. Pages are added in parts; a stopped crawl loses at most the part it was fetching.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefit import config
from sitefit.config import CrawlConfig
from sitefit.functions import text as T
from sitefit.operators import crawl as C
from sitefit.operators.waves import LogFetcher
from sitefit.sources import versions

FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int, error string, html string"
LOG_SCHEMA = f"page_id long, {FETCH_SCHEMA}"


@dataclass
class LiveFetcher:
    """Requests pages with ``client(url) -> (http_status, html)``, built once per task.

    All URLs of a host are in one of the ``queues``, where hosts take turns and at least
    ``pause_seconds`` pass between two requests to the same host. A client that raises gives a
    row with the error. Only http and https URLs are requested. Keeping the client away from
    private addresses, and its time limit, are the client's part.
    """

    client_factory: Callable[[], Callable[[str], tuple[int, str | None]]]
    pause_seconds: float = 0.0
    queues: int = 8

    def _run(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = self.client_factory()
        free_at: dict[str, float] = {}
        for batch in batches:
            rows = []
            for url, host in zip(batch["url"], batch["host"]):
                status, html, error = None, None, None
                if url.lower().startswith(("http://", "https://")):
                    time.sleep(max(0.0, free_at.get(host, 0.0) - time.monotonic()))
                    try:
                        status, html = client(url)
                    except Exception as exc:
                        error = str(exc) or type(exc).__name__
                    free_at[host] = time.monotonic() + self.pause_seconds
                else:
                    error = "not an http URL"
                rows.append((url, datetime.now(timezone.utc).replace(tzinfo=None), status, error, html))
            found = pd.DataFrame(rows, columns=["url", "fetched_at", "http_status", "error", "html"])
            yield found.astype({"http_status": "Int32"})

    def fetch(self, urls: DataFrame) -> DataFrame:
        """One fetch for each distinct ``url``."""
        hosts = urls.select("url").distinct().withColumn(
            "host", F.coalesce(C.host_of(C.url_authority("url")), F.lit("")))
        turn = F.row_number().over(Window.partitionBy("host").orderBy("url"))
        queued = hosts.withColumn("turn", turn).repartition(self.queues, "host").sortWithinPartitions("turn", "host")
        return queued.select("url", "host").mapInPandas(self._run, FETCH_SCHEMA)


@dataclass
class PageLog:
    """Fetched pages under ``path``, in folders that are only ever added.

    A URL with a usable page is never requested again, and a failed one at most once by this
    object; the next crawl tries it anew. ``fetch`` returns each URL as a sub-page candidate.
    """

    spark: SparkSession
    path: str
    fetcher: LiveFetcher
    parts: int = 1
    cfg: CrawlConfig = config.DEFAULT_CRAWL
    written: list[int] = field(default_factory=list)

    def fetches(self) -> DataFrame:
        """All fetches so far."""
        if not versions.list_versions(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(f"{LOG_SCHEMA}, v int").parquet(self.path)

    def add(self, urls: DataFrame) -> None:
        """Request the URLs that still need it and keep the pages."""
        for part in range(self.parts):
            log = self.fetches()
            done = T.http_ok("http_status", "html")
            if self.written:
                done = done | F.col("v").isin(self.written)  # also what failed in this crawl
            wanted = urls.where(F.pmod(F.xxhash64("url"), F.lit(self.parts)) == part).select("url").distinct()
            missing = wanted.join(log.where(done).select("url").distinct(), "url", "left_anti")
            if missing.isEmpty():
                continue
            found = self.fetcher.fetch(missing).withColumn("page_id", F.xxhash64("url", "fetched_at"))
            self.written.append(versions.write_version(found, self.path))

    def fetch(self, urls: DataFrame) -> DataFrame:
        self.add(urls)
        return LogFetcher(C.current_pages(self.fetches().join(urls, "url", "left_semi")), self.cfg).fetch(urls)
