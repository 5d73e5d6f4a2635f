"""Enrichment: gate documents, build prompts, obtain model outcomes, resolve final outcomes.

The model is a pluggable backend. ``RecordedModelCalls`` replays logged attempts (the
offline default); ``LiveModelLadder`` calls an injected client from ``mapInPandas``, one
client and one circuit breaker per partition. Both produce the same outcome columns, so
outcome resolution and write-back do not depend on which one ran.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefit import config
from sitefit.config import EnrichConfig
from sitefit.functions import text as TX
from sitefit.operators import models as M

PROMPT_ROLE = (
    "You are an academic advisor. Judge how well the research group described below fits "
    "the candidate profile.\n\nCANDIDATE PROFILE:\n"
)
PROMPT_SITE = "\n\nRESEARCH GROUP WEBSITE CONTENT:\n"
PROMPT_REQUEST = (
    "\n\nAnswer in Markdown with:\n"
    "1. A compatibility score from 0 to 100%.\n"
    "2. Strengths of the match.\n"
    "3. Gaps or risks.\n"
    "4. A short verdict.\n"
    "5. A final classification with exactly one of: "
    "'Fit Muito Alto', 'Fit Alto', 'Fit Baixo', 'Fit Muito Baixo'.\n"
)

OUTCOME_TYPE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("model_rank", T.IntegerType()),
    T.StructField("report", T.StringType()),
])


def gate_content(documents: DataFrame, backend_configured: bool = True,
                 cfg: EnrichConfig = config.DEFAULT_ENRICH) -> DataFrame:
    """Documents that must not reach the model, with the fixed outcome."""
    docs = documents.where(F.col("document").isNotNull())
    if backend_configured:
        gated = docs.where(F.length("document") < cfg.min_document_chars)
        reason = cfg.thin_report
    else:
        gated, reason = docs, cfg.no_backend_report
    return gated.select("url", F.lit(config.GATED_LABEL).alias("label"),
                        F.lit(reason).alias("report"))


def sendable(documents: DataFrame, cfg: EnrichConfig = config.DEFAULT_ENRICH) -> DataFrame:
    return documents.where(F.col("document").isNotNull()
                           & (F.length("document") >= cfg.min_document_chars))


def build_prompt(documents: DataFrame, profiles: DataFrame, profile_id: int = 1,
                 cfg: EnrichConfig = config.DEFAULT_ENRICH) -> DataFrame:
    """Prompt per sendable document: role, profile, first ``prompt_chars`` characters, request.

    The profile is one short text, read once and placed in the plan as a literal, so
    building prompts is a narrow projection over the documents with no join. An unknown
    ``profile_id`` gives no prompts; a repeated one is an error.
    """
    found = profiles.where(F.col("profile_id") == profile_id).select("profile_text").limit(2)
    texts = [r["profile_text"] for r in found.collect()]
    if len(texts) > 1:
        raise ValueError(f"profile_id {profile_id} is not unique in the profiles table")
    docs = sendable(documents, cfg)
    if not texts:
        docs = docs.where(F.lit(False))
    profile_text = F.lit(texts[0] if texts else None).cast("string")
    used = F.least(F.length("document"), F.lit(cfg.prompt_chars)).cast("int")
    prompt = F.concat(
        F.lit(PROMPT_ROLE), profile_text, F.lit(PROMPT_SITE),
        F.substring("document", 1, cfg.prompt_chars), F.lit(PROMPT_REQUEST),
    )
    return docs.select(*[c for c in documents.columns if c != "document"],
                       used.alias("doc_chars_used"), prompt.alias("prompt"))


@dataclass
class RecordedModelCalls:
    """Outcomes replayed from logged attempts: each row's latest run."""

    attempts: DataFrame
    serial = False

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Outcome per requested ``row_id`` (rows never attempted get none)."""
        per_run = M.infer_with_fallback(self.attempts)
        latest = per_run.groupBy("row_id").agg(
            F.max(F.struct("run_id", "status", "model_rank", "report")).alias("o")
        ).select("row_id", F.col("o.run_id").alias("run_id"), F.col("o.status").alias("status"),
                 F.col("o.model_rank").alias("model_rank"), F.col("o.report").alias("report"))
        return requests.select("row_id").join(latest, "row_id")


@dataclass
class RecordedRun:
    """Outcomes replayed from the logged attempts of one run, made row by row in table order."""

    attempts: DataFrame
    run_id: int
    serial = True

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Outcome per requested ``row_id`` (rows not attempted in this run get none)."""
        run = M.infer_with_fallback(self.attempts.where(F.col("run_id") == self.run_id))
        return requests.select("row_id").join(run, "row_id")


@dataclass
class LiveModelLadder:
    """Calls ``client(model, prompt) -> str`` over an ordered model list, per partition.

    The first answer wins; an answer without text is an error at once. An error whose text marks
    an exhausted quota defers this row and every later row of the partition (the partition's
    circuit breaker); any other error moves to the next model; when all fail the last error is
    reported. ``pause_seconds`` is the pause between rows over the whole job:
    each of the ``callers`` partitions waits that long times their number after every row. Errors come back as
    rows, never as task failures, so a retried task does not lose finished rows.
    """

    client_factory: Callable[[], Callable[[str, str], str]]
    models: Sequence[str]
    pause_seconds: float = 0.0
    callers: int = 8
    quota_markers: Sequence[str] = config.QUOTA_MARKERS
    all_failed_prefix: str = config.DEFAULT_ENRICH.all_failed_prefix
    unreadable_prefix: str = config.DEFAULT_ENRICH.unreadable_prefix

    @property
    def serial(self) -> bool:
        """Whether rows are asked strictly in table order."""
        return self.callers == 1

    def _run_partition(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = self.client_factory()
        stopped = False
        for batch in batches:
            out = []
            for row_id, prompt in zip(batch["row_id"], batch["prompt"]):
                status, rank, report, last_error = "model_error", None, None, None
                if stopped:
                    status = "deferred"
                else:
                    for i, model in enumerate(self.models, start=1):
                        try:
                            answer = client(model, prompt)
                        except Exception as exc:
                            last_error = str(exc)
                            if any(m in last_error.lower() for m in self.quota_markers):
                                status, stopped = "deferred", True
                                break
                            continue
                        if isinstance(answer, str) and answer.strip():
                            status, rank, report = "ok", i, answer
                        else:
                            report = self.unreadable_prefix + "unreadable model response"
                        break
                    else:
                        report = self.all_failed_prefix + (last_error or "")
                    if self.pause_seconds:
                        time.sleep(self.pause_seconds * self.callers)
                out.append((int(row_id), status, rank, report))
            yield pd.DataFrame(out, columns=["row_id", "status", "model_rank", "report"])

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Outcome per request (``row_id``, ``prompt``), calling the models in row_id order."""
        ordered = requests.select("row_id", "prompt").repartition(self.callers, "row_id").sortWithinPartitions("row_id")
        return ordered.mapInPandas(self._run_partition, OUTCOME_TYPE).withColumn(
            "run_id", F.lit(None).cast("long"))


def site_outcomes(pending: DataFrame, fetched: DataFrame, documents: DataFrame,
                  backend_configured: bool = True, cfg: EnrichConfig = config.DEFAULT_ENRICH) -> DataFrame:
    """What each pending row's site decides before any model call.

    Adds ``status``: 'skipped', 'fetch_error' or 'gated' with the label and report that follow
    from it, or null for rows that a model must judge. Rows without a crawlable URL are skipped
    before the joins, where the many nulls and placeholders would each meet in one task.
    """
    crawlable = TX.is_crawlable("url")
    skipped = pending.where(~crawlable).select("row_id", "url", F.lit("skipped").alias("status"), "label", "report")
    gate = gate_content(documents, backend_configured, cfg).select(
        F.col("url").alias("__gurl"), F.col("report").alias("__greport"))
    fetch = fetched.select(F.col("url").alias("__furl"), F.col("ok").alias("__ok"))
    j = pending.where(crawlable)
    j = j.join(fetch, j["url"] == fetch["__furl"], "left").join(gate, j["url"] == gate["__gurl"], "left")
    failed = ~F.coalesce(F.col("__ok"), F.lit(False))
    gated = F.col("__gurl").isNotNull()
    judged = j.select(
        "row_id", "url", F.when(failed, "fetch_error").when(gated, "gated").alias("status"),
        F.when(failed, F.lit(config.ERROR_LABEL)).when(gated, F.lit(config.GATED_LABEL)).otherwise(F.col("label")).alias("label"),
        F.when(failed, F.lit(cfg.fetch_error_report)).when(gated, F.col("__greport")).otherwise(F.col("report")).alias("report"))
    return judged.unionByName(skipped)


def with_model_outcomes(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Complete ``site_outcomes`` with the model's answers: row_id, status, label, report."""
    answers = outcomes.select(F.col("row_id").alias("__rid"), F.col("status").alias("__st"), F.col("report").alias("__response"))
    j = rows.join(answers, (rows["row_id"] == answers["__rid"]) & rows["status"].isNull(), "left")
    kept = F.col("status").isNotNull() | F.col("__st").isNull() | (F.col("__st") == "deferred")
    return j.select(
        "row_id", F.coalesce("status", "__st", F.lit("not_attempted")).alias("status"),
        F.when(kept, F.col("label")).when(F.col("__st") == "model_error", F.lit(config.ERROR_LABEL))
        .otherwise(TX.parse_label("__response")).alias("label"),
        F.when(kept, F.col("report")).otherwise(F.col("__response")).alias("report"))


def resolve_outcome(pending: DataFrame, fetched: DataFrame, documents: DataFrame,
                    outcomes: DataFrame, backend_configured: bool = True,
                    cfg: EnrichConfig = config.DEFAULT_ENRICH) -> DataFrame:
    """Final status, label and report of each pending row, by the first matching rule."""
    return with_model_outcomes(site_outcomes(pending, fetched, documents, backend_configured, cfg), outcomes)
