"""Research groups: pages that the sites of several people link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T
from sitefit.operators.crawl import select_relevant_links
from sitefit.operators.roster import dedup_keep_last


def page_members(resolved: DataFrame, rules: config.LinkRules = config.LinkRules()) -> DataFrame:
    """``page`` and ``url_key`` of each site with a relevant link to it, other than the page itself.

    Long home pages count like normal ones. Spellings of one site and repeated links are one row.
    """
    links = resolved.withColumn("depth", F.when(F.col("depth") == "long", "normal").otherwise(F.col("depth")))
    page = T.url_key(F.regexp_replace("target", r"(?s)#.*\z", ""))
    return select_relevant_links(links, rules).select(
        page.alias("page"), T.url_key("url").alias("url_key")).where("page <> url_key").distinct()


def research_group_fit(master: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per page with two members or more: how many were analysed, how many fit well, and where they work.

    Links are distributed by page and site together and summed up before they meet by page, so a
    page that most sites link to is spread over all tasks.
    """
    people = dedup_keep_last(master).where("url_key IS NOT NULL").select(
        "url_key", (~T.is_pending("label")).alias("analysed"),
        T.is_high_fit("label").alias("high_fit"), T.strip("organization").alias("organization"))
    return page_members(resolved).join(people, "url_key").groupBy("page").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if("analysed").alias("n_analysed"),
        F.count_if("high_fit").alias("n_high_fit"),
        F.try_divide(F.count_if("high_fit"), F.count_if("analysed")).alias("high_fit_share"),
        F.array_sort(F.collect_set("organization")).alias("organizations")).where("n_members > 1")
