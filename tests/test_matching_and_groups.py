"""Profile matching, research groups, the rebuilt roster and joins on hot keys, against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions.skew import hot_keys, join_spread
from sitefit.operators import crawl as C
from sitefit.operators.ingest import rebuild
from sitefit.operators.matching import match_profiles
from sitefit.plans import crawl as CP
from sitefit.plans import ingest
from sitefit.sources import versions
from sitefit.sources.tables import materialize, new_work_dir

FIT = {label.lower() for label in config.FIT_LABELS}


def key_of(url):
    return None if url is None else url.strip().rstrip("/")


def pending(label):
    return label is None or label == "N/A" or label.strip().lower() in ("", "nan", "none", "erro")


def words_of(text):
    return Counter(re.findall(r"[^\W_]+", text.lower()))


def test_scores_are_cosines_of_word_weights(spark):
    # Made-up documents and profiles; the last profile shares no word with any document.
    texts = ["Machine learning, machine vision and é", "machine learning at scale", "ÉTUDES: é 42", "machine", "...", None]
    profiles = [(1, "Machine LEARNING at 42"), (2, "é é"), (3, "é é é é"), (4, "nothing alike"), (5, "")]
    documents = spark.createDataFrame([(f"u{i}", t) for i, t in enumerate(texts)], "url string, document string")
    got = {(r[0], r[1]): r[2] for r in match_profiles(
        documents, spark.createDataFrame(profiles, "profile_id long, profile_text string"), new_work_dir(spark, "test")).collect()}
    known = [(f"u{i}", words_of(t)) for i, t in enumerate(texts) if t is not None]
    df = Counter(t for _, words in known for t in words)

    def weights(words):
        return {t: n * math.log((len(known) + 1) / (df[t] + 1)) for t, n in words.items()}

    assert len(got) == len(known) * len(profiles)
    for url, words in known:
        for profile, text in profiles:
            a, b = weights(words), weights(words_of(text))
            lengths = math.hypot(*a.values()) * math.hypot(*b.values())
            want = sum(w * b.get(t, 0) for t, w in a.items()) / lengths if lengths else 0
            assert got[profile, url] == pytest.approx(want, abs=1e-9)
            assert 0 <= got[profile, url] <= 1


def test_every_site_is_scored_for_every_profile(spark, root):
    got = CP.match_profiles_to_sites(spark, root)
    documents = CP.assemble_site_document(spark, root).where("document IS NOT NULL").count()
    assert got.count() == got.select("profile_id", "url").distinct().count() == 3 * documents
    assert got.where("score > 0").count() > documents


def test_groups_are_pages_that_several_sites_link_to(spark, root):
    rules = config.LinkRules()
    crawl = CP.Crawl.from_root(spark, root)
    members = defaultdict(set)
    for r in crawl.resolved.collect():
        blocked = (r.target == r.url or r.href.startswith("#") or r.anchor == "" or (r.authority or "").endswith(rules.blocked_domains)
                   or r.path.lower().endswith(rules.blocked_extensions))
        keyword = any(w in r.anchor or w in r.href.lower() for w in rules.keywords)
        short = r.depth == "short" and len(r.anchor) > 2 and not any(t in r.anchor for t in rules.stop_terms)
        page = key_of(r.target.split("#")[0])
        if not blocked and (keyword or short) and page != key_of(r.url):
            members[page].add(key_of(r.url))
    people = {}
    for r in sorted(crawl.master.collect(), key=lambda r: r.row_id):
        people[key_of(r.url)] = r
    want = {}
    for page, keys in members.items():
        if len(keys) > 1:
            rows = [people[k] for k in keys]
            analysed, high = (sum(x) for x in ([not pending(r.label) for r in rows], [r.label in config.HIGH_FIT_LABELS for r in rows]))
            want[page] = (page, len(rows), analysed, high, high / analysed if analysed else None,
                          sorted({r.organization.strip() for r in rows if r.organization is not None}))
    got = {r.page: tuple(r) for r in CP.research_group_fit(spark, root).collect()}
    assert got == want and len(want) > 3


def rebuilt(master, delivered):
    """The rebuilt roster by a loop over all records in order."""
    records = [(r.row_id, r) for r in sorted(master, key=lambda r: r.row_id)]
    records += [(None, r) for r in sorted(delivered, key=lambda r: (r.path.encode(), r.pos))]
    sites = {}
    for i, (row_id, r) in enumerate(records):
        key = key_of(r.url) if r.url and "http" in r.url else i
        site = sites.setdefault(key, {"first_row_id": None, "n_records": 0, **dict.fromkeys(config.ROSTER_COLUMNS), "url": r.url})
        site["n_records"] += 1
        if site["first_row_id"] is None:
            site["first_row_id"] = row_id
        for c in ("name", "organization", "topics", "email"):
            if site[c] is None and r[c] is not None and r[c].strip():
                site[c] = r[c]
        if site["label"] is None and r.label is not None and r.label.strip().lower() in FIT:
            site["label"], site["report"] = r.label, r.report
    return sorted(map(repr, (tuple(s[c] for c in ("first_row_id", "n_records", *config.ROSTER_COLUMNS)) for s in sites.values())))


def test_the_rebuilt_roster_equals_a_loop_over_all_records(spark, root, odd_root, tmp_path):
    for tables in (root, odd_root):
        table = str(tmp_path / tables.rpartition("/")[2])
        got = ingest.rebuild_roster(spark, tables, table, table + "-reports")
        master = spark.read.parquet(f"{tables}/master_entries.parquet")
        delivered = ingest.parse_csv_files(spark, tables)
        assert sorted(repr(tuple(r)) for r in got.collect()) == rebuilt(master.collect(), delivered.collect())
        assert versions.read_version(spark, table, 1).count() == master.count()
        assert spark.read.parquet(f"{table}-reports/rejects").count() == ingest.csv_file_rejects(spark, tables).count()
    again = rebuild(master, delivered.unionByName(delivered.limit(0)))
    assert again.count() == got.count()


def test_a_target_that_most_sites_link_to_is_spread_over_tasks(spark):
    # Made-up links: nine in ten lead to one page.
    links = materialize(spark.range(20_000).select(
        F.concat(F.lit("s"), F.col("id")).alias("url"), F.lit(1).alias("pos"),
        F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), F.col("id"))).alias("target")), new_work_dir(spark, "test"))
    pages = spark.range(20_000).select(
        F.when(F.col("id") == 1, F.lit("hot")).otherwise(F.concat(F.lit("t"), F.col("id"))).alias("url"), F.lit(True).alias("ok"),
        F.lit("text").alias("text"), F.lit(300).alias("n_chars"))
    assert hot_keys(links, "target", 4) == ["hot"]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the shuffle's tasks stay apart
    try:
        joined = C.join_subpages(links, pages)
        assert joined.count() == 20_000
        tasks = joined.where("target = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 18_000
    targets = pages.where("url <> 't10'").select(F.col("url").alias("target"), "text")
    for parts in (1, 2, 64):
        for how, n in (("inner", 19_999), ("left", 20_000), ("left_semi", 19_999)):
            assert join_spread(links, targets, "target", how, parts).count() == n
    assert join_spread(links.limit(0), pages.select(F.col("url").alias("target")), "target").count() == 0
