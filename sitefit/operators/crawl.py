"""The focused one-hop crawl over a page fetch log.

Offline, "fetching" a URL means taking its current fetch in the log: the latest
``fetched_at`` (ties: larger ``page_id``). Each usable current page is parsed once, in one
Python pass that yields its clean text and its links already resolved against its URL
(``current_pages``); the crawl then runs as native joins and windows:

  seeds -> current page -> depth class -> links -> rules -> distinct targets
        -> current page of each target -> join back -> top-k per seed -> one document per seed

A target shared by many seeds is looked up once, links of long pages are never followed, and
sub-page text is cut to the document cap before the assembly shuffle. Per-seed windows only
ever hold the links of one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit import config
from sitefit.config import CrawlConfig
from sitefit.functions import text as T
from sitefit.functions.html import PAGE_PARTS, page_parts
from sitefit.functions.parsing import with_parsed
from sitefit.functions.skew import join_spread


def current_fetches(site_pages: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch, with ``ok`` (2xx and a body); html only when ok.

    ``max(struct(fetched_at, page_id, ...))`` picks the latest fetch (ties: larger page_id)
    as a partial aggregate, so a URL fetched many times is reduced before the shuffle.
    """
    best = site_pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "http_status", "html")).alias("f")
    )
    ok = T.http_ok("f.http_status", "f.html")
    return best.select(
        "url", F.col("f.page_id").alias("page_id"), F.col("f.fetched_at").alias("fetched_at"),
        F.col("f.http_status").alias("http_status"), F.when(ok, F.col("f.html")).alias("html"),
        ok.alias("ok"),
    )


def fetch_status(site_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per URL without bodies: fetch attempts and the outcome of the latest one.

    The latest outcome comes from ``current_pages`` (already reduced); the attempt counts
    read only the url column of the fetch log, never the page bodies.
    """
    attempts = site_pages.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    latest = pages.select("url", "page_id", "http_status", "ok")
    return attempts.join(latest, "url")


def seeds(master: DataFrame) -> DataFrame:
    """Distinct crawl seeds: master URLs containing 'http' (byte for byte)."""
    return master.where(T.is_crawlable("url")).select("url").distinct()


def fetch_pages(master: DataFrame, current: DataFrame) -> DataFrame:
    """Each seed with its current fetch (from ``current_fetches``); html only when usable."""
    j = seeds(master).join(current, "url", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return j.select("url", "page_id", "http_status", ok.alias("ok"), "html")


def with_page_parts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``text`` (clean page text) and ``links`` (href, anchor, resolved target, in order) instead of ``html``."""
    parsed = with_parsed(pages, html, [url, html], page_parts, PAGE_PARTS, drop=True)
    return parsed.withColumn("text", T.normalize_whitespace("raw_text")).drop("raw_text")


def current_pages(site_pages: DataFrame) -> DataFrame:
    """One row per URL: its current fetch, parsed when usable (text, n_chars, links), no html.

    The latest fetch of each URL is chosen first, so superseded bodies are never parsed. The
    shuffle that chooses it also spreads the parsing over the cluster.
    """
    ok = T.http_ok("http_status", "html")
    latest = site_pages.groupBy("url").agg(F.max(F.struct(
        "fetched_at", "page_id", "http_status", ok.alias("ok"), F.when(ok, F.col("html")).alias("html"))).alias("f"))
    parsed = with_page_parts(latest.select("url", "f.*"))
    return parsed.select("url", "page_id", "fetched_at", "http_status", "ok", "text",
                         F.length("text").cast("int").alias("n_chars"), "links")


def page_clean_text(site_pages: DataFrame) -> DataFrame:
    """Clean text of every fetch that has a body."""
    pages = site_pages.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    return with_page_parts(pages).select("page_id", "url", "text")


def depth_columns(n_chars, cfg: CrawlConfig = config.DEFAULT_CRAWL) -> dict:
    depth = (
        F.when(n_chars < cfg.short_below, "short")
        .when(n_chars <= cfg.long_above, "normal")
        .otherwise("long")
    )
    k = (
        F.when(n_chars < cfg.short_below, cfg.k_short)
        .when(n_chars <= cfg.long_above, cfg.k_normal)
        .otherwise(0)
    )
    return {"depth": depth, "k": k}


def seed_pages(master: DataFrame, pages: DataFrame,
               cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """Each seed with its current page (from ``current_pages``) in one join.

    url, page_id, http_status, ok; and for usable pages text, links, n_chars, depth and k
    (null otherwise). ``seed_fetches`` and ``home_pages`` are views of this one join.
    """
    j = seeds(master).join(pages, "url", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    usable = {c: F.when(ok, F.col(c)) for c in ("text", "links", "n_chars")}
    depth = depth_columns(F.col("n_chars"), cfg)
    return j.select(
        "url", "page_id", "http_status", ok.alias("ok"),
        *[v.alias(k) for k, v in usable.items()],
        *[F.when(ok, v).alias(k) for k, v in depth.items()],
    )


def seed_fetches(seeded: DataFrame) -> DataFrame:
    """Each seed with its current fetch outcome."""
    return seeded.select("url", "page_id", "http_status", "ok")


def home_pages(seeded: DataFrame) -> DataFrame:
    """Usable home pages: url, page_id, text, links, n_chars, depth, k."""
    return seeded.where("ok").select("url", "page_id", "text", "links", "n_chars", "depth", "k")


def page_depth_class(home: DataFrame) -> DataFrame:
    return home.select("url", "page_id", "n_chars", "depth", F.col("k").cast("int"))


def extract_links(home: DataFrame) -> DataFrame:
    """One row per link of each home page, in document order; anchors stripped, lower-cased."""
    exploded = home.select("url", "page_id", "depth", "k",
                           F.posexplode("links").alias("__i", "__link"))
    return exploded.select(
        "url", "page_id", (F.col("__i") + 1).cast("int").alias("pos"),
        F.col("__link.href").alias("href"),
        F.lower(T.strip(F.col("__link.anchor"))).alias("anchor"),
        F.col("__link.target").alias("target"), F.col("__link.authority").alias("authority"),
        F.col("__link.path").alias("path"), "depth", "k",
    )


def resolve_links(links: DataFrame) -> DataFrame:
    """Links whose target resolved against the seed URL; unparsable ones are dropped."""
    return links.where(F.col("target").isNotNull())


def _any(values, pred) -> F.Column:
    out = F.lit(False)
    for v in values:
        out = out | pred(v)
    return out


def select_relevant_links(resolved: DataFrame, rules: config.LinkRules = config.LinkRules()
                          ) -> DataFrame:
    """Links worth following, by the drop rules first and then the keep rules."""
    anchor, href = F.col("anchor"), F.col("href")
    low_href, low_path = F.lower(href), F.lower(F.col("path"))
    dropped = (
        (F.col("target") == F.col("url"))
        | href.startswith("#")
        | (anchor == "")
        | _any(rules.blocked_domains, lambda d: F.col("authority").endswith(d))
        | _any(rules.blocked_extensions, lambda e: low_path.endswith(e))
    )
    keyword = _any(rules.keywords, lambda w: anchor.contains(w) | low_href.contains(w))
    short_ok = (
        (F.col("depth") == "short")
        & (F.length(anchor) >= rules.min_anchor_chars)
        & ~_any(rules.stop_terms, lambda t: anchor.contains(t))
    )
    return resolved.where((F.col("depth") != "long") & ~F.coalesce(dropped, F.lit(False))
                          & F.coalesce(keyword | short_ok, F.lit(False)))


def usable_subpages(pages: DataFrame, cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """Pages a link may lead to: current fetch usable and clean text long enough."""
    return pages.where(F.col("ok") & (F.col("n_chars") >= cfg.min_subpage_chars))


def join_subpages(relevant: DataFrame, pages: DataFrame,
                  cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """Relevant links (a stored table) whose target page is usable and substantial, with its clean text.

    The links to a page that most sites share are spread over several tasks.
    """
    texts = usable_subpages(pages, cfg).select(F.col("url").alias("target"),
                                               F.col("text").alias("sub_text"))
    return join_spread(relevant, texts, "target")


def top_links_per_page(relevant: DataFrame, pages: DataFrame,
                       cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """Per seed, the first k distinct usable targets in document order (k from the depth class).

    Targets are ranked on URLs alone: a semi-join keeps links to usable pages, a partial
    aggregate keeps each target's first link, and a window per seed picks k of them. Only
    the chosen (at most k per seed) targets then get their page text, so page text never
    passes through the ranking shuffles.
    """
    ok_urls = usable_subpages(pages, cfg).select(F.col("url").alias("target"))
    passed = join_spread(relevant, ok_urls, "target", "left_semi")
    first = passed.groupBy("url", "target").agg(
        F.min(F.struct("pos", "anchor", "k")).alias("f")
    ).select("url", "target", "f.pos", "f.anchor", "f.k")
    slot = F.row_number().over(Window.partitionBy("url").orderBy("pos"))
    chosen = first.withColumn("slot", slot.cast("int")).where(F.col("slot") <= F.col("k"))
    texts = pages.select(F.col("url").alias("target"), F.col("text").alias("sub_text"))
    return chosen.join(texts, "target").select(
        "url", "slot", "pos", "anchor", "target", "sub_text"
    )


def site_documents(seeded: DataFrame, top: DataFrame,
                   cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """One document per seed: home section plus chosen sub-page sections, cut to the caps.

    ``seeded`` is ``seed_pages``; ``top`` is ``top_links_per_page``. Returns url, ok, depth,
    n_chars (of the home page), document and n_subpages.
    """
    head_l, head_r = cfg.home_header.split("{url}")
    extra_a, rest = cfg.extra_header.split("{anchor}")
    extra_b, extra_c = rest.split("{target}")
    section = F.concat(
        F.lit(extra_a), F.upper("anchor"), F.lit(extra_b), F.col("target"), F.lit(extra_c),
        F.substring("sub_text", 1, cfg.doc_cap),
    )
    sections = top.select("url", "slot", section.alias("section")).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("slot", "section"))).alias("parts")
    ).select(
        "url",
        F.array_join(F.transform("parts", lambda p: p["section"]), "\n").alias("extra"),
        F.size("parts").alias("n_subpages"),
    )
    j = seeded.select("url", "ok", "depth", "n_chars", "text").join(sections, "url", "left")
    h = F.concat(F.lit(head_l), F.col("url"), F.lit(head_r), F.col("text"), F.lit("\n"))
    long_doc = F.substring(h, 1, cfg.long_doc_cap)
    other = F.substring(F.concat(h, F.coalesce(F.col("extra"), F.lit(""))), 1, cfg.doc_cap)
    document = F.when(~F.col("ok"), F.lit(None).cast("string")).when(
        F.col("depth") == "long", long_doc).otherwise(other)
    n_sub = F.when(F.col("ok") & (F.col("depth") != "long"),
                   F.coalesce(F.col("n_subpages"), F.lit(0))).otherwise(F.lit(0))
    return j.select("url", "ok", "depth", "n_chars", document.alias("document"),
                    n_sub.cast("int").alias("n_subpages"))


def assemble_site_document(seeded: DataFrame, top: DataFrame,
                           cfg: CrawlConfig = config.DEFAULT_CRAWL) -> DataFrame:
    """One document per seed: url, document, n_subpages (see ``site_documents``)."""
    return site_documents(seeded, top, cfg).select("url", "document", "n_subpages")


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per seed, how its site document moved between two crawls (url, document each).

    status: 'unchanged' (equal documents), 'changed', 'new' (only the later crawl has one),
    'lost' (only the earlier one has one) or 'none' (neither). Both inputs hold every seed.
    """
    b = before.select("url", F.col("document").alias("__before"))
    a = after.select("url", F.col("document").alias("__after"))
    j = b.join(a, "url", "full")
    has_b, has_a = F.col("__before").isNotNull(), F.col("__after").isNotNull()
    status = (
        F.when(has_b & has_a & (F.col("__before") == F.col("__after")), "unchanged")
        .when(has_b & has_a, "changed")
        .when(has_a, "new")
        .when(has_b, "lost")
        .otherwise("none")
    )
    return j.select(
        "url", status.alias("status"),
        F.length("__before").cast("int").alias("before_chars"),
        F.length("__after").cast("int").alias("after_chars"),
    )


def extraction_audit(documents: DataFrame, thin_below: int = 200,
                     preview_chars: int = 500) -> DataFrame:
    n = F.coalesce(F.length("document"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("document").isNull() | (F.col("document") == ""), "failed")
        .when(F.length("document") < thin_below, "thin")
        .otherwise("ok")
    )
    return documents.select(
        "url", n.alias("n_chars"), F.substring("document", 1, preview_chars).alias("preview"),
        status.alias("status"),
    )


def _clean_url(url) -> F.Column:
    """A URL as ``urllib.parse.urlsplit`` reads it: leading C0/space and tabs/newlines removed."""
    return F.regexp_replace(F.regexp_replace(T.col_of(url), r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


_WITH_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//"


def url_authority(url) -> F.Column:
    """Authority of a URL the way ``urllib.parse.urlsplit`` finds it (null when absent)."""
    u = _clean_url(url)
    return F.when(u.rlike(_WITH_AUTHORITY), F.regexp_extract(u, _WITH_AUTHORITY + r"([^/?#]*)", 1))


def url_path(url) -> F.Column:
    """Path of a URL with an authority: what follows it up to '?' or '#' (null when absent)."""
    u = _clean_url(url)
    return F.when(u.rlike(_WITH_AUTHORITY),
                  F.regexp_extract(u, _WITH_AUTHORITY + r"[^/?#]*([^?#]*)", 1))


def host_of(authority) -> F.Column:
    """Host of an authority: lower-cased, without userinfo and port; null when empty."""
    a = F.regexp_replace(T.col_of(authority), r"^.*@", "")
    bracketed = F.regexp_extract(a, r"^\[([^\]]*)\]", 1)
    plain = F.regexp_replace(a, r":.*\z", "")
    host = F.when(a.startswith("["), bracketed).otherwise(plain)
    return F.lower(F.nullif(host, F.lit("")))


def site_key(url) -> F.Column:
    """One key per site spelling family: host without 'www.', then the path without trailing
    '/'. Scheme, port, userinfo, host case, query and fragment do not count."""
    host = F.regexp_replace(host_of(url_authority(url)), r"^www\.", "")
    return F.when(host.isNotNull(), F.concat(host, F.regexp_replace(url_path(url), r"/+\z", "")))


def seed_site_duplicates(master: DataFrame) -> DataFrame:
    """Distinct seeds that are one site under several spellings, with the size of each group.

    Group sizes are a partial aggregate joined back to the seeds (no group is collected);
    a very large group is a skewed join key, which AQE splits.
    """
    keyed = seeds(master).select("url", site_key("url").alias("site_key")).where(
        F.col("site_key").isNotNull())
    sizes = keyed.groupBy("site_key").agg(F.count(F.lit(1)).alias("n_urls")).where("n_urls > 1")
    return keyed.join(sizes, "site_key").select("site_key", "url", "n_urls")


def fetch_frontier(seed_urls: DataFrame, relevant: DataFrame) -> DataFrame:
    """Distinct URLs a crawl must fetch: seeds plus relevant targets, with referrer counts."""
    refs = relevant.groupBy(F.col("target").alias("url")).agg(
        F.countDistinct("url").alias("n_referrers")
    )
    s = seed_urls.select("url", F.lit(True).alias("__seed"))
    j = s.join(refs, "url", "full")
    return j.select(
        "url",
        F.when(F.col("__seed"), "seed").otherwise("subpage").alias("role"),
        F.coalesce(F.col("n_referrers"), F.lit(0)).cast("long").alias("n_referrers"),
        host_of(url_authority("url")).alias("host"),
    )


def host_counts(frontier: DataFrame) -> DataFrame:
    """Per host (already lower-cased by ``host_of``): frontier URLs and seeds among them."""
    return frontier.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(F.col("role") == "seed").alias("n_seeds"),
    )


def with_share(per_host: DataFrame, total: int | None) -> DataFrame:
    """Add ``share`` = n_urls / ``total``, the frontier size read once as a scalar.

    Taking the total as a number keeps the per-host table partitioned; a window over all
    hosts would move every host into one task.
    """
    return per_host.withColumn("share", (F.col("n_urls") / F.lit(total or 1)).cast("double"))


def unfetched_frontier(frontier: DataFrame, site_pages: DataFrame,
                       pages: DataFrame) -> DataFrame:
    """Frontier URLs whose latest fetch is missing or unusable, with attempts and last status."""
    status = fetch_status(site_pages, pages)
    j = frontier.join(status, "url", "left")
    missing = F.col("page_id").isNull()
    return j.where(missing | ~F.col("ok")).select(
        "url", "role", "host", F.col("http_status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
    )


def fetch_error_summary(site_pages: DataFrame) -> DataFrame:
    """Fetch outcomes per host across the whole fetch log."""
    s = F.col("http_status")
    return site_pages.groupBy(host_of(url_authority("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("url").alias("n_urls"),
        F.count_if(T.http_ok("http_status", "html")).alias("n_ok"),
        F.count_if(F.coalesce(s >= 400, F.lit(False))).alias("n_http_error"),
        F.count_if(s.isNull()).alias("n_network"),
        F.max("fetched_at").alias("last_fetch"),
    )
