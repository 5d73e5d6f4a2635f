"""The sub-page crawl in waves, as a live fetcher would run it.

Wave 1 fetches the seeds. Each later wave gives every unfinished seed (fewer than k chosen
sub-pages, candidates left) its next candidates in document order, as many as it still
misses, skipping targets it already chose. The distinct targets of the wave that were not
fetched in an earlier wave are fetched once, whichever seeds want them; a target counts
when its fetch is usable and its clean text is long enough. Each wave's fetches, choices and
progress are written before the next wave starts, so the loop can resume and a lost
executor recomputes one wave at most.

Because every seed walks its candidates in order and never re-chooses a target, the chosen
sub-pages equal the one-shot selection (first k distinct usable targets per seed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit import config
from sitefit.config import CrawlConfig
from sitefit.sources.tables import materialize


@dataclass
class LogFetcher:
    """Offline fetcher: a URL's fetch is its current page in the log (``current_pages``)."""

    pages: DataFrame
    cfg: CrawlConfig = config.DEFAULT_CRAWL

    def fetch(self, urls: DataFrame) -> DataFrame:
        """url -> usable (fetch ok and enough clean text) and the clean text."""
        got = urls.join(self.pages.select("url", "ok", "text", "n_chars"), "url", "left")
        usable = F.coalesce(F.col("ok") & (F.col("n_chars") >= self.cfg.min_subpage_chars),
                            F.lit(False))
        return got.select("url", usable.alias("usable"), F.when(usable, F.col("text")).alias("text"))


def crawl_in_waves(relevant: DataFrame, fetcher, work: str, max_waves: int = 10,
                   seeds: DataFrame | None = None) -> DataFrame:
    """Chosen sub-pages (url, slot, pos, target, wave) after running the waves.

    ``relevant`` holds the candidate links (url, pos, target, k); ``seeds`` the URLs of wave 1,
    whose fetches are kept and reused for links that lead to a seed. Per seed the state is one
    row: k, how far down its candidate list it has tried, and the targets chosen so far.
    Each wave writes its fetches and the new state. Stops when no seed can progress or
    after ``max_waves`` waves in total (wave 1 being the seed fetches).
    """
    spark = relevant.sparkSession
    # Written once: every wave joins the candidates, which would otherwise be re-derived
    # from the crawl (link extraction, rules) in each wave.
    cands = materialize(relevant.select("url", "pos", "target", "k"), f"{work}/candidates")
    picks_type = "array<struct<slot:int,pos:int,target:string,wave:int>>"
    state = cands.groupBy("url").agg(F.first("k").alias("k")).select(
        "url", "k", F.lit(0).alias("last_pos"), F.array().cast(picks_type).alias("picks"))
    fetched = spark.createDataFrame([], "url string, usable boolean")
    if seeds is not None:
        fetched = materialize(fetcher.fetch(seeds).select("url", "usable"), f"{work}/wave=1/fetched")
    for wave in range(2, max_waves + 1):
        open_seeds = state.where(F.size("picks") < F.col("k")).select(
            F.col("url").alias("__seed"), "last_pos", F.size("picks").alias("n_chosen"),
            F.transform("picks", lambda p: p["target"]).alias("__taken"))
        j = cands.join(open_seeds, cands["url"] == open_seeds["__seed"])
        j = j.where((F.col("pos") > F.col("last_pos"))
                    & ~F.array_contains("__taken", F.col("target")))
        rank = F.row_number().over(Window.partitionBy("url").orderBy("pos"))
        tried = j.withColumn("__r", rank).where(F.col("__r") <= F.col("k") - F.col("n_chosen")) \
            .select("url", "pos", "target", "n_chosen").persist()
        if tried.isEmpty():
            tried.unpersist()
            break
        new_urls = tried.select(F.col("target").alias("url")).distinct().join(
            fetched.select("url"), "url", "left_anti")
        wave_fetches = materialize(fetcher.fetch(new_urls).select("url", "usable"),
                                   f"{work}/wave={wave}/fetched")
        fetched = fetched.unionByName(wave_fetches)
        ok_targets = fetched.where("usable").select(F.col("url").alias("target"))
        hits = tried.join(ok_targets, "target").groupBy("url", "target").agg(
            F.min("pos").alias("pos"), F.first("n_chosen").alias("n_chosen"))
        slot = F.col("n_chosen") + F.row_number().over(Window.partitionBy("url").orderBy("pos"))
        picked = hits.select("url", F.struct(
            slot.cast("int").alias("slot"), F.col("pos").cast("int").alias("pos"), "target",
            F.lit(wave).alias("wave")).alias("p"))
        step = tried.groupBy(F.col("url").alias("__u")).agg(F.max("pos").alias("__last")).join(
            picked.groupBy(F.col("url").alias("__u")).agg(
                F.array_sort(F.collect_list("p")).alias("__new")), "__u", "left")
        nxt = state.join(step, state["url"] == step["__u"], "left").select(
            "url", "k", F.coalesce("__last", "last_pos").alias("last_pos"),
            F.concat("picks", F.coalesce("__new", F.array().cast(picks_type))).alias("picks"))
        state = materialize(nxt, f"{work}/wave={wave}/state")
        tried.unpersist()
    return state.select("url", F.explode("picks").alias("p")).select(
        "url", "p.slot", "p.pos", "p.target", "p.wave")
