"""When a polite fetcher may request each URL that still lacks a usable fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit.functions import text as T
from sitefit.functions.ranking import rank_sorted
from sitefit.operators.crawl import host_of, url_authority

#: Seconds between two requests to an idle host that never failed.
BASE_GAP_S = 10.0


def request_host(url: str) -> F.Column:
    """The host a fetcher would ask for ``url``; null when it isn't an HTTP address."""
    stripped = T.strip(url)
    return F.when(stripped.rlike(r"(?i)^https?://"), host_of(url_authority(stripped)))


def fetch_schedule(queue: DataFrame, site_pages: DataFrame, base_gap_s: float = BASE_GAP_S) -> DataFrame:
    """``queue`` (``url``, ``role``) with each URL's place in its host's line and earliest start.

    The gap between requests grows with the host's share of the queue and with the share of its
    earlier fetches that failed. Seeds go first. Places come from one rank over range
    partitions, so a host with much of the queue is spread over many tasks. URLs that can't be
    fetched have no slot.
    """
    hosted = queue.select("url", (F.col("role") != "seed").alias("later"), request_host("url").alias("host"))
    ranked = rank_sorted(hosted, [F.col("host"), F.col("later"), F.col("url")], "rank")
    fetchable = ranked.where("host IS NOT NULL")
    total = fetchable.count()
    failed = site_pages.groupBy(request_host("url").alias("host")).agg(
        F.avg(F.when(T.http_ok("http_status", "html"), 0.0).otherwise(1.0)).alias("failures"))
    hosts = fetchable.groupBy("host").agg(F.min("rank").alias("first"), F.count("url").alias("n")).join(
        failed, "host", "left").select("host", "first", (F.lit(base_gap_s) * (
            1 + F.col("n") / F.lit(total or 1) + F.coalesce("failures", F.lit(0.0)))).alias("gap_s"))
    slots = fetchable.join(hosts, "host").withColumn("position", F.col("rank") - F.col("first") + 1).select(
        "url", "host", "position", "gap_s", ((F.col("position") - 1) * F.col("gap_s")).alias("start_s"))
    return slots.unionByName(ranked.where("host IS NULL").select("url"), allowMissingColumns=True)
