"""Report facts and the fetch schedule on small made-up rows with the results spelled out."""

from sitefit.operators.reports import report_facts
from sitefit.operators.schedule import fetch_schedule
from sitefit.plans import crawl, results

# Reports made up for the test.
FULL = """Intro
**1. Score de Compatibilidade:** about 12 of 20, so 85%
### PONTOS FORTES: see below
* Speaks: Spark
  -  Writes papers\t
Gaps:
- none: really
**Veredito:** **Good match.**
Apply soon. **
Gaps: ignored
- second section
Classificação final: Fit Alto"""


def test_report_sections(spark):
    rows = [(1, FULL), (2, ""), (3, None), (4, "Score de Compatibilidade: 101%"), (5, "Gaps without a colon\nVeredito: **")]
    got = {r[0]: tuple(r)[1:] for r in report_facts(spark.createDataFrame(rows, "row_id long, report string")).collect()}
    assert got == {
        1: (85, ["Speaks: Spark", "Writes papers"], ["none: really"], "Good match.**\nApply soon."),
        2: (None, [], [], None), 4: (None, [], [], None), 5: (None, [], [], None)}


def test_every_report_has_facts(spark, root, odd_root):
    for folder in (root, odd_root):
        facts = results.report_facts(spark, folder)
        reports = spark.read.parquet(f"{folder}/master_entries.parquet").where("report IS NOT NULL")
        assert facts.count() == reports.count()


def test_slots_follow_load_and_failures(spark):
    queue = spark.createDataFrame(
        [("http://a.test/z", "seed"), ("http://A.test:80/b", "subpage"), (" https://u@a.test/a", "subpage"),
         ("HTTP://b.test", "seed"), ("ftp://http.test", "seed"), ("http://", "seed")], "url string, role string")
    pages = spark.createDataFrame(
        [("http://a.test/1", 200, "x"), ("http://a.test/2", 500, "x"), ("http://c.test", None, None)],
        "url string, http_status int, html string")
    got = {r.url: (r.host, r.position, r.gap_s, r.start_s) for r in fetch_schedule(queue, pages).collect()}
    gap = 10 * (1 + 3 / 4 + 1 / 2)
    assert got == {
        "http://a.test/z": ("a.test", 1, gap, 0), " https://u@a.test/a": ("a.test", 2, gap, gap),
        "http://A.test:80/b": ("a.test", 3, gap, 2 * gap), "HTTP://b.test": ("b.test", 1, 12.5, 0),
        "ftp://http.test": (None,) * 4, "http://": (None,) * 4}


def test_schedule_covers_the_queue(spark, root):
    slots = crawl.fetch_schedule(spark, root)
    assert slots.columns == ["url", "host", "position", "gap_s", "start_s"]
    assert slots.count() == crawl.unfetched_frontier(spark, root).count()
