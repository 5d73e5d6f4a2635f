"""Crawl jobs over the master seeds and the page fetch log.

Every job rebuilds the crawl from ``master_entries`` and ``site_pages`` up to the step it
reports. ``Crawl`` holds the intermediate DataFrames of one crawl so that a caller needing
several of them (the enrichment job, for instance) plans each step once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.config import CrawlConfig
from sitefit.operators import crawl as C
from sitefit.operators import groups as G
from sitefit.operators import schedule as S
from sitefit.operators import waves as W
from sitefit.operators.fetch import LiveFetcher, PageLog
from sitefit.operators.matching import match_profiles
from sitefit.sources.tables import materialize, materialize_bucketed, new_work_dir, read_table


@dataclass
class Crawl:
    """One crawl's steps, each planned once; the Python-heavy one is written out once.

    The parsed current page of every URL (clean text and resolved links) is materialized
    under a fresh folder of the session's shared folder, bucketed by URL, so every later
    step is a native join or window over those files that shuffles only its other, smaller
    side, and a lost executor recomputes from them instead of re-running the HTML parser.
    """

    spark: SparkSession
    master: DataFrame
    site_pages: DataFrame
    cfg: CrawlConfig = config.DEFAULT_CRAWL

    @classmethod
    def from_root(cls, spark: SparkSession, root: str,
                  cfg: CrawlConfig = config.DEFAULT_CRAWL) -> "Crawl":
        return cls(spark, read_table(spark, root, "master_entries"),
                   read_table(spark, root, "site_pages"), cfg)

    @cached_property
    def work(self) -> str:
        return new_work_dir(self.spark, "crawl")

    @cached_property
    def pages(self) -> DataFrame:
        return materialize_bucketed(C.current_pages(self.site_pages), f"{self.work}/pages", "url")

    @cached_property
    def seeded(self) -> DataFrame:
        return C.seed_pages(self.master, self.pages, self.cfg)

    @cached_property
    def fetched(self) -> DataFrame:
        return C.seed_fetches(self.seeded)

    @cached_property
    def home(self) -> DataFrame:
        return C.home_pages(self.seeded)

    @cached_property
    def links(self) -> DataFrame:
        return C.extract_links(self.home)

    @cached_property
    def resolved(self) -> DataFrame:
        return C.resolve_links(self.links)

    @cached_property
    def relevant(self) -> DataFrame:
        return materialize(C.select_relevant_links(self.resolved, self.cfg.rules), f"{self.work}/relevant")

    @cached_property
    def joined(self) -> DataFrame:
        return C.join_subpages(self.relevant, self.pages, self.cfg)

    @cached_property
    def top(self) -> DataFrame:
        return C.top_links_per_page(self.relevant, self.pages, self.cfg)

    @cached_property
    def documents(self) -> DataFrame:
        return C.assemble_site_document(self.seeded, self.top, self.cfg)

    @cached_property
    def frontier(self) -> DataFrame:
        return C.fetch_frontier(C.seeds(self.master), self.relevant)


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each seed with its current fetch and whether it is usable (html only when usable)."""
    return C.fetch_pages(read_table(spark, root, "master_entries"),
                         C.current_fetches(read_table(spark, root, "site_pages")))


FETCH_PAGES_SQL = """
WITH s AS (SELECT DISTINCT url FROM master_entries WHERE contains(url, 'http')),
c AS (SELECT * FROM site_pages
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT s.url, c.page_id, c.http_status,
       coalesce(c.http_status BETWEEN 200 AND 299 AND c.html IS NOT NULL, false) AS ok,
       CASE WHEN c.http_status BETWEEN 200 AND 299 AND c.html IS NOT NULL THEN c.html END AS html
FROM s LEFT JOIN c ON s.url = c.url
"""


def page_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Clean text of every fetched page body."""
    return C.page_clean_text(read_table(spark, root, "site_pages"))


def page_depth_class(spark: SparkSession, root: str) -> DataFrame:
    """Depth class of each usable home page."""
    return C.page_depth_class(Crawl.from_root(spark, root).home)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of each usable home page, in document order."""
    return Crawl.from_root(spark, root).links.select("url", "page_id", "pos", "href", "anchor")


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Links resolved against their seed URL."""
    return Crawl.from_root(spark, root).resolved.select(
        "url", "pos", "href", "anchor", "target", "authority", "path"
    )


def select_relevant_links(spark: SparkSession, root: str) -> DataFrame:
    """Links worth following."""
    return Crawl.from_root(spark, root).relevant.select("url", "pos", "anchor", "target", "depth")


def join_subpages(spark: SparkSession, root: str) -> DataFrame:
    """Relevant links with the clean text of a usable target."""
    return Crawl.from_root(spark, root).joined.select("url", "pos", "anchor", "target", "sub_text")


def top_links_per_page(spark: SparkSession, root: str) -> DataFrame:
    """The chosen sub-pages of each seed."""
    return Crawl.from_root(spark, root).top


def assemble_site_document(spark: SparkSession, root: str) -> DataFrame:
    """One site document per seed."""
    return Crawl.from_root(spark, root).documents


def live_pages(spark: SparkSession, master: DataFrame, fetcher: LiveFetcher, pages_dir: str,
               cfg: CrawlConfig = config.DEFAULT_CRAWL, max_waves: int = 10, parts: int = 1) -> DataFrame:
    """Fetch the master's seeds and, in waves, the sub-pages their documents need.

    Returns the log kept in ``pages_dir``, over which a crawl chooses what the waves chose. A
    crawl that stopped continues there: pages it holds are not requested again.
    """
    log = PageLog(spark, pages_dir, fetcher, parts, cfg)
    log.add(C.seeds(master))
    first = Crawl(spark, master, log.fetches(), cfg)
    W.crawl_in_waves(first.relevant, log, f"{first.work}/waves", max_waves)
    return log.fetches()


def site_pages(spark: SparkSession, root: str, master: DataFrame, fetcher: LiveFetcher | None,
               pages_dir: str | None) -> DataFrame:
    """The pages to crawl: the stored fetch log, or what ``fetcher`` gets."""
    if fetcher is None:
        return read_table(spark, root, "site_pages")
    return live_pages(spark, master, fetcher, pages_dir or new_work_dir(spark, "pages"))


def crawl_sites(spark: SparkSession, root: str, fetcher: LiveFetcher | None = None,
                pages_dir: str | None = None) -> DataFrame:
    """The whole one-hop crawl: per seed its fetch outcome, depth class and site document."""
    master = read_table(spark, root, "master_entries")
    crawl = Crawl(spark, master, site_pages(spark, root, master, fetcher, pages_dir))
    docs = C.site_documents(crawl.seeded, crawl.top, crawl.cfg)
    return docs.select(
        "url", "ok", "depth", F.col("n_chars").alias("home_chars"), "n_subpages", "document",
        F.length("document").alias("document_chars"),
    )


def extraction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Length, preview and status of each seed's site document."""
    return C.extraction_audit(Crawl.from_root(spark, root).documents)


def fetch_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct URLs the crawl must fetch."""
    return Crawl.from_root(spark, root).frontier


def host_crawl_load(spark: SparkSession, root: str) -> DataFrame:
    """Frontier URLs per host, with each host's share of the whole frontier."""
    crawl = Crawl.from_root(spark, root)
    per_host = materialize(C.host_counts(crawl.frontier), f"{crawl.work}/hosts")
    return C.with_share(per_host, per_host.agg(F.sum("n_urls")).first()[0])


def unfetched_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Frontier URLs still lacking a usable fetch."""
    crawl = Crawl.from_root(spark, root)
    return C.unfetched_frontier(crawl.frontier, crawl.site_pages, crawl.pages)


def fetch_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Earliest polite start for each frontier URL that lacks a usable fetch."""
    return S.fetch_schedule(unfetched_frontier(spark, root), read_table(spark, root, "site_pages"))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per host."""
    return C.fetch_error_summary(read_table(spark, root, "site_pages"))


_HOST_SQL = r"""lower(nullif(CASE
  WHEN starts_with(regexp_replace(a, '^.*@', ''), '[')
    THEN regexp_extract(regexp_replace(a, '^.*@', ''), '^\[([^\]]*)\]', 1)
  ELSE regexp_replace(regexp_replace(a, '^.*@', ''), ':.*$', '') END, ''))"""

FETCH_ERROR_SUMMARY_SQL = rf"""
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//')
                 THEN regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) END AS a
  FROM (SELECT *, regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g') AS u
        FROM site_pages))
SELECT {_HOST_SQL} AS host, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       CAST(count_if(coalesce(http_status BETWEEN 200 AND 299 AND html IS NOT NULL, false)) AS BIGINT) AS n_ok,
       CAST(count_if(coalesce(http_status >= 400, false)) AS BIGINT) AS n_http_error,
       CAST(count_if(http_status IS NULL) AS BIGINT) AS n_network,
       max(fetched_at) AS last_fetch
FROM p GROUP BY 1
"""


def seed_site_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Seeds that are one site under several spellings."""
    return C.seed_site_duplicates(read_table(spark, root, "master_entries"))


_AUTH = r"'^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//'"

SEED_SITE_DUPLICATES_SQL = rf"""
WITH s AS (SELECT DISTINCT url FROM master_entries WHERE contains(url, 'http')),
c AS (SELECT url, regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g') AS u
      FROM s),
p AS (SELECT url,
        CASE WHEN regexp_matches(u, {_AUTH})
             THEN regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) END AS a,
        CASE WHEN regexp_matches(u, {_AUTH})
             THEN regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*([^?#]*)', 1) END AS path
      FROM c),
k AS (SELECT url, CASE WHEN {_HOST_SQL} IS NOT NULL
                       THEN regexp_replace({_HOST_SQL}, '^www\.', '')
                            || regexp_replace(path, '/+\z', '') END AS site_key
      FROM p),
g AS (SELECT site_key, count(*) AS n_urls FROM k WHERE site_key IS NOT NULL
      GROUP BY site_key HAVING count(*) > 1)
SELECT k.site_key, k.url, g.n_urls FROM k JOIN g USING (site_key)
"""


def last_result_time(results: DataFrame) -> int | None:
    """Microseconds since the epoch of the latest written result (None when there is none)."""
    return results.agg(F.unix_micros(F.max("written_at"))).first()[0]


def site_document_changes(spark: SparkSession, root: str,
                          as_of_micros: int | None = None) -> DataFrame:
    """Per seed, whether its site document changed since the fetch log stood at ``as_of``.

    ``as_of`` defaults to the time of the latest written result, so the answer says which
    sites changed since the last enrichment and need the model again. The earlier crawl
    runs over the fetches made up to then; the later over the whole log.
    """
    if as_of_micros is None:
        as_of_micros = last_result_time(read_table(spark, root, "result_log"))
    now = Crawl.from_root(spark, root)
    if as_of_micros is None:
        earlier_pages = now.site_pages.where(F.lit(False))
    else:
        earlier_pages = now.site_pages.where(
            F.col("fetched_at") <= F.timestamp_micros(F.lit(as_of_micros)))
    then = Crawl(spark, now.master, earlier_pages, now.cfg)
    return C.document_changes(then.documents, now.documents)


def crawl_in_waves(spark: SparkSession, root: str, max_waves: int = 10) -> DataFrame:
    """The sub-page crawl run in waves, each URL fetched at most once; equals the one-shot choice."""
    crawl = Crawl.from_root(spark, root)
    fetcher = W.LogFetcher(crawl.pages, crawl.cfg)
    return W.crawl_in_waves(crawl.relevant, fetcher, f"{crawl.work}/waves", max_waves, C.seeds(crawl.master))


def research_group_fit(spark: SparkSession, root: str) -> DataFrame:
    """Pages that several people's sites link to, and how well these people fit."""
    crawl = Crawl.from_root(spark, root)
    return G.research_group_fit(crawl.master, crawl.resolved)


def match_profiles_to_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every site's likeness to every candidate profile, to ask the model about the likeliest first."""
    crawl = Crawl.from_root(spark, root)
    documents = materialize(crawl.documents.select("url", "document"), f"{crawl.work}/documents")
    return match_profiles(documents, read_table(spark, root, "candidate_profiles"), f"{crawl.work}/matching")
