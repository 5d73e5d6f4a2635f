"""The crawl jobs on small made-up sites with the expected results written out."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from conftest import assert_same, rows_of
from sitefit.functions.html import resolve_link
from sitefit.operators.crawl import site_key
from sitefit.plans import crawl as CP
from sitefit.sources.tables import new_work_dir, table_path

HOME = "https://lab.example/"
LONG = "https://long.example/"
FAILED = "https://down.example/"
FILL = "word " * 60


def page(body):
    return f"<html><body>{body}</body></html>"


# Made-up pages. The home page is short, so up to three sub-pages are followed.
LINKS = (
    '<nav><a href="/menu">Research menu</a></nav>'
    '<a href="/research">Research</a>'
    '<a href="/research">Research again</a>'
    '<a href="/thin">Projects</a>'
    '<a href="#top">Research top</a>'
    '<a href="/cv.pdf">Research CV</a>'
    '<a href="http://[bad">Research bad</a>'
    '<a href="/gone">Publications</a>'
    '<a href="pubs">Publications</a>'
)
PAGES = [
    (1, HOME, 1, 200, page("<p>Old home</p>")),
    (2, HOME, 2, 200, page("<script>x()</script><p>Ana   Lab</p>" + LINKS)),
    (3, "https://lab.example/research", 1, 200, page(f"<p>{FILL}</p>")),
    (4, "https://lab.example/thin", 1, 200, page("<p>thin</p>")),
    (5, "https://lab.example/gone", 1, 404, None),
    (6, "https://lab.example/pubs", 1, 200, page(f"<p>{FILL}end</p>")),
    (7, LONG, 1, 200, page("<p>" + "x" * 6000 + '</p><a href="/research">Research</a>')),
    (8, FAILED, 1, 500, "<p>error</p>"),
]


@pytest.fixture(scope="module")
def site(spark):
    """A folder with three seeds, a row without a site, and their pages."""
    root = new_work_dir(spark, "crawl-test")
    spark.createDataFrame([(i, u, None) for i, u in enumerate([HOME, LONG, FAILED, "tbd", None, HOME])],
                          "row_id long, url string, label string").write.parquet(table_path(root, "master_entries"))
    spark.createDataFrame([(i, u, datetime(2024, 1, day), status, None, "text/html", html)
                           for i, u, day, status, html in PAGES],
                          "page_id long, url string, fetched_at timestamp, http_status int, error string, "
                          "content_type string, html string").write.parquet(table_path(root, "site_pages"))
    return root


def test_page_clean_text_drops_scripts_and_joins_lines(spark, site):
    got = {r["page_id"]: r["text"] for r in CP.page_clean_text(spark, site).collect()}
    assert got[1] == "Old home"
    assert got[2].startswith("Ana\nLab") and "x()" not in got[2] and "menu" not in got[2]
    assert 5 not in got


def test_links_come_from_the_latest_page_without_menus(spark, site):
    got = [(r["pos"], r["href"]) for r in CP.extract_links(spark, site).where(f"url = '{HOME}'").orderBy("pos").collect()]
    assert got == list(enumerate(
        ["/research", "/research", "/thin", "#top", "/cv.pdf", "http://[bad", "/gone", "pubs"], start=1))


def test_links_resolve_against_the_seed(spark, site):
    got = {r["href"]: r["target"] for r in CP.resolve_links(spark, site).where(f"url = '{HOME}'").collect()}
    assert got["pubs"] == "https://lab.example/pubs" and got["/research"] == "https://lab.example/research"
    assert got.get("http://[bad") is None


def test_only_relevant_links_are_followed(spark, site):
    got = [r["pos"] for r in CP.select_relevant_links(spark, site).where(f"url = '{HOME}'").orderBy("pos").collect()]
    assert got == [1, 2, 3, 7, 8]


def test_joined_subpages_are_usable_and_substantial(spark, site):
    got = {r["pos"] for r in CP.join_subpages(spark, site).where(f"url = '{HOME}'").collect()}
    assert got == {1, 2, 8}


def test_chosen_subpages_are_distinct_and_in_order(spark, site):
    got = [(r["url"], r["slot"], r["target"]) for r in CP.top_links_per_page(spark, site).orderBy("slot").collect()]
    assert got == [(HOME, 1, "https://lab.example/research"), (HOME, 2, "https://lab.example/pubs")]


def test_crawl_sites_builds_one_document_per_seed(spark, site):
    got = {r["url"]: r for r in CP.crawl_sites(spark, site).collect()}
    assert set(got) == {HOME, LONG, FAILED}
    assert (got[HOME]["depth"], got[HOME]["n_subpages"]) == ("short", 2)
    text = got[HOME]["document"]
    assert text.startswith(f"--- CONTEÚDO DA HOME PAGE ({HOME}) ---\nAna\nLab")
    assert "--- CONTEÚDO EXTRA (RESEARCH) ---\nLink: https://lab.example/research\nword" in text
    assert text.endswith("word end")
    assert (got[LONG]["depth"], got[LONG]["n_subpages"]) == ("long", 0)
    assert not got[FAILED]["ok"] and got[FAILED]["document"] is None


def test_depth_and_audit(spark, site):
    assert {r["url"]: r["depth"] for r in CP.page_depth_class(spark, site).collect()} == {HOME: "short", LONG: "long"}
    audit = {r["url"]: r["status"] for r in CP.extraction_audit(spark, site).collect()}
    assert audit == {HOME: "ok", LONG: "ok", FAILED: "failed"}


def test_frontier_counts_each_url_once(spark, root):
    rows = rows_of(CP.fetch_frontier(spark, root))
    urls = [r[0] for r in rows]
    assert len(urls) == len(set(urls))
    load_rows = CP.host_crawl_load(spark, root).collect()
    assert sum(r["n_urls"] for r in load_rows) == len(urls)
    assert abs(sum(r["share"] for r in load_rows) - 1.0) < 1e-9


def test_unfetched_frontier_lists_failed_and_never_fetched_urls(spark, site):
    got = {r["url"]: r["attempts"] for r in CP.unfetched_frontier(spark, site).collect()}
    assert got == {FAILED: 1, "https://lab.example/gone": 1}


def test_fetch_pages_matches_sql(spark, root):
    assert_same(CP.fetch_pages(spark, root), root, CP.FETCH_PAGES_SQL)


def test_fetch_error_summary_matches_sql(spark, root, odd_root):
    from conftest import assert_same
    assert_same(CP.fetch_error_summary(spark, root), root, CP.FETCH_ERROR_SUMMARY_SQL)
    assert_same(CP.fetch_error_summary(spark, odd_root), odd_root, CP.FETCH_ERROR_SUMMARY_SQL)


def test_resolve_link_examples():
    base = "https://e.org/d/p.html"
    assert resolve_link(base, "x")["target"] == "https://e.org/d/x"
    assert resolve_link(base, "../y")["target"] == "https://e.org/y"
    assert resolve_link(base, "//o.org/z")["target"] == "https://o.org/z"
    assert resolve_link(base, "http://[bad") is None
    r = resolve_link(base, "https://User@Host.Example:8080/A/B.PDF#frag")
    assert r["authority"] == "User@Host.Example:8080" and r["path"] == "/A/B.PDF"


def test_waves_equal_one_shot_selection(spark, root, odd_root):
    for r in (root, odd_root):
        waves = CP.crawl_in_waves(spark, r)
        got = rows_of(waves.select("url", "slot", "pos", "target"))
        want = rows_of(CP.top_links_per_page(spark, r).select("url", "slot", "pos", "target"))
        assert got == want
        assert all(w >= 2 for (w,) in waves.select("wave").collect())


def test_seed_site_duplicates_match_sql(spark, root, odd_root):
    assert_same(CP.seed_site_duplicates(spark, root), root, CP.SEED_SITE_DUPLICATES_SQL)
    assert_same(CP.seed_site_duplicates(spark, odd_root), odd_root, CP.SEED_SITE_DUPLICATES_SQL)


def test_site_key_ignores_spelling_only(spark):
    urls = ["https://www.Lab.example/people/", "http://lab.example/people", "HTTPS://LAB.EXAMPLE/people//",
            "https://user@lab.example:8080/people?x=1#top", "https://lab.example/People", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = [r[0] for r in df.select(site_key("url")).collect()]
    assert keys[:4] == ["lab.example/people"] * 4
    assert keys[4] == "lab.example/People"
    assert keys[5] is None


def test_site_document_changes_compare_two_states_of_the_log(spark, site):
    at = int(datetime(2024, 1, 1, 12).timestamp() * 1e6)
    got = {r["url"]: r["status"] for r in CP.site_document_changes(spark, site, at).collect()}
    assert got == {HOME: "changed", LONG: "unchanged", FAILED: "none"}
