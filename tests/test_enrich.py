"""Gate, prompt, live model ladder and outcome resolution."""

import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions.text import is_quota_error, parse_label
from sitefit.operators import enrich as E
from sitefit.plans import enrich as N


def docs_of(spark, rows):
    """Made-up site documents (url, document) for the gate and prompt tests."""
    return spark.createDataFrame(rows, "url string, document string")


def test_gate_thresholds(spark):
    docs = docs_of(spark, [("a", "x" * 49), ("b", "x" * 50), ("c", ""), ("d", None)])
    gated = {r["url"]: r["report"] for r in E.gate_content(docs).collect()}
    assert gated == {"a": config.DEFAULT_ENRICH.thin_report, "c": config.DEFAULT_ENRICH.thin_report}
    no_backend = {r["url"] for r in E.gate_content(docs, backend_configured=False).collect()}
    assert no_backend == {"a", "b", "c"}


def test_prompt_keeps_the_first_8000_characters(spark):
    doc = "a" * 7999 + "bc"
    profiles = spark.createDataFrame([(1, "PROFILE-TEXT"), (2, "OTHER")],
                                     "profile_id long, profile_text string")
    row = E.build_prompt(docs_of(spark, [("u", doc)]), profiles).collect()[0]
    assert row["doc_chars_used"] == 8000
    prompt = row["prompt"]
    assert "a" * 7999 + "b" in prompt and "bc" not in prompt
    assert prompt.index("PROFILE-TEXT") < prompt.index("a" * 7999)
    assert "OTHER" not in prompt
    for label in config.FIT_LABELS:
        assert label in prompt


# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scripted_client(script):
    """A made-up model client: answers and errors are scripted per (model, prompt)."""

    def call(model, prompt):
        outcome = script.get((model, prompt), "ok:Final: Fit Alto")
        if outcome.startswith("ok:"):
            return outcome[3:]
        raise RuntimeError(outcome)

    return call


def test_live_ladder_fallback_quota_and_failures(spark):
    script = {
        ("m1", "p2"): "404 model not found",
        ("m1", "p3"): "500 internal error", ("m2", "p3"): "503 unavailable",
        ("m1", "p4"): "429 RESOURCE EXHAUSTED",
    }
    ladder = E.LiveModelLadder(lambda: scripted_client(script), ["m1", "m2"], callers=1)
    requests = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3"), (4, "p4"), (5, "p5")],
                                     "row_id long, prompt string")
    got = {r["row_id"]: (r["status"], r["model_rank"], r["report"])
           for r in ladder.outcomes(requests).collect()}
    assert got[1] == ("ok", 1, "Final: Fit Alto")
    assert got[2] == ("ok", 2, "Final: Fit Alto")
    assert got[3] == ("model_error", None, config.DEFAULT_ENRICH.all_failed_prefix + "503 unavailable")
    assert got[4] == ("deferred", None, None)
    assert got[5] == ("deferred", None, None)


# Made-up model responses.
@pytest.mark.parametrize("text,label", [
    ("Fit Baixo, not Fit Alto", "Fit Alto"), ("FIT MUITO BAIXO", "Fit Muito Baixo"),
    ("unsure", "Fit Baixo"), ("Fit Muito Alto Fit Alto Fit Baixo Fit Muito Baixo", "Fit Muito Alto"),
])
def test_parse_label_priority(spark, text, label):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_label("t")).collect()[0][0] == label


def test_resolve_outcome_rules(spark, root):
    rows = N.resolve_outcome(spark, root).collect()
    master = {r["row_id"]: r for r in spark.read.parquet(f"{root}/master_entries.parquet").collect()}
    counts = Counter(r["status"] for r in rows)
    assert set(counts) <= {"skipped", "fetch_error", "gated", "not_attempted", "deferred",
                           "model_error", "ok"}
    for r in rows:
        m = master[r["row_id"]]
        if r["status"] in ("skipped", "not_attempted", "deferred"):
            assert (r["label"], r["report"]) == (m["label"], m["report"])
        elif r["status"] == "fetch_error":
            assert (r["label"], r["report"]) == ("Erro", "Erro ao acessar site")
        elif r["status"] == "model_error":
            assert r["label"] == "Erro"
            assert r["report"].startswith(config.DEFAULT_ENRICH.all_failed_prefix)
        elif r["status"] == "ok":
            assert r["label"] in config.FIT_LABELS
        if r["status"] == "skipped":
            assert m["url"] is None or "http" not in m["url"]


def test_enrich_pending_writes_back_only_processed_rows(spark, root):
    out = N.enrich_pending(spark, root)
    master = {r["row_id"]: r for r in spark.read.parquet(f"{root}/master_entries.parquet").collect()}
    got = out.collect()
    assert len(got) == len(master)
    for r in got:
        m = master[r["row_id"]]
        if r["status"] in (None, "skipped", "not_attempted", "deferred"):
            assert (r["label"], r["report"]) == (m["label"], m["report"])
        for c in ("name", "organization", "topics", "url", "email", "source_file"):
            assert r[c] == m[c]
    assert out.where(F.col("status") == "ok").count() > 0


class CountingBackend:
    """Recorded calls that also remember which rows were asked for; can stop after some batches."""

    def __init__(self, attempts, batches=None):
        self.calls, self.asked, self.batches = E.RecordedModelCalls(attempts), [], batches

    def outcomes(self, requests):
        if self.batches is not None and len(self.asked) == self.batches:
            raise RuntimeError("stopped")
        self.asked.append({r[0] for r in requests.select("row_id").collect()})
        return self.calls.outcomes(requests)


def test_a_stopped_run_keeps_its_batches_and_the_next_asks_only_for_the_rest(spark, root, tmp_path):
    attempts = spark.read.parquet(f"{root}/model_attempts.parquet")
    attempts = attempts.where(~is_quota_error("error"))  # a quota error would end the run after the first batch
    table, results = str(tmp_path / "master"), str(tmp_path / "results")
    first = CountingBackend(attempts, batches=1)
    with pytest.raises(RuntimeError, match="stopped"):
        N.enrich_pending(spark, root, first, table, results, batches=2)
    finished = {r[0] for r in spark.read.parquet(results).where("status IN ('ok')").select("row_id").collect()}
    assert finished
    second = CountingBackend(attempts)
    N.enrich_pending(spark, root, second, table, results, batches=2)
    assert not finished & set().union(*second.asked)
    done = {r[0] for r in spark.read.parquet(results).where("status = 'ok'").select("row_id").collect()}
    third = CountingBackend(attempts)
    N.enrich_pending(spark, root, third, table, results)
    assert not done & set().union(*third.asked)


def test_unreadable_responses_are_errors_at_once(spark):
    def client():
        return lambda model, prompt: None if model == "m1" else "Fit Alto"
    ladder = E.LiveModelLadder(client, ["m1", "m2"])
    row = ladder.outcomes(spark.createDataFrame([(1, "p")], "row_id long, prompt string")).first()
    assert (row["status"], row["report"]) == ("model_error", config.DEFAULT_ENRICH.unreadable_prefix + "unreadable model response")
