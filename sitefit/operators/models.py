"""Recorded model calls: fallback outcome, quota stop, label parsing and ladder usage.

``model_attempts`` may log the same attempt twice. The per-row outcome only uses min / max /
max_by aggregates, which repeated copies cannot change, so it needs no separate
deduplication shuffle; counts that copies would inflate deduplicate on ``attempt_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T


def attempt_flags(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns({
        "__success": F.col("response").isNotNull(),
        "__quota": F.col("error").isNotNull() & T.is_quota_error("error"),
    })


def infer_with_fallback(attempts: DataFrame,
                        all_failed_prefix: str = config.DEFAULT_ENRICH.all_failed_prefix
                        ) -> DataFrame:
    """Per (run_id, row_id): the first success wins, a quota error first defers, else the last error."""
    flagged = attempt_flags(attempts)
    per_row = flagged.groupBy("run_id", "row_id").agg(
        F.min(F.when(F.col("__success"), F.struct("model_rank", "response"))).alias("__ok"),
        F.min(F.when(F.col("__quota"), F.col("model_rank"))).alias("__quota_rank"),
        F.max_by("error", "model_rank").alias("__last_error"),
    )
    ok_rank = F.col("__ok.model_rank")
    is_ok = ok_rank.isNotNull() & (F.col("__quota_rank").isNull() | (ok_rank < F.col("__quota_rank")))
    deferred = ~is_ok & F.col("__quota_rank").isNotNull()
    status = F.when(is_ok, "ok").when(deferred, "deferred").otherwise("model_error")
    report = (
        F.when(is_ok, F.col("__ok.response"))
        .when(deferred, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit(all_failed_prefix), F.col("__last_error")))
    )
    return per_row.select(
        "run_id", "row_id", status.alias("status"),
        F.when(is_ok, ok_rank).cast("int").alias("model_rank"), report.alias("report"),
    )


def quota_cutoff(attempts: DataFrame) -> DataFrame:
    """Per run the first row with a quota error; rows before it keep their results."""
    flagged = attempt_flags(attempts)
    rows = flagged.groupBy("run_id", "row_id").agg(F.max("__quota").alias("__q"))
    cuts = rows.where("__q").groupBy(F.col("run_id").alias("__run")).agg(
        F.min("row_id").alias("cut_row_id")
    )
    joined = rows.join(cuts, rows["run_id"] == cuts["__run"], "left")
    kept = F.col("cut_row_id").isNull() | (F.col("row_id") < F.col("cut_row_id"))
    return joined.select("run_id", "row_id", kept.alias("kept"), "cut_row_id")


def parse_attempt_labels(attempts: DataFrame) -> DataFrame:
    """Label of each distinct attempt with a response."""
    answered = attempts.where(F.col("response").isNotNull()).dropDuplicates(["attempt_id"])
    return answered.select(
        "attempt_id", T.parse_label("response").alias("label"),
        T.label_defaulted("response").alias("defaulted"),
    )


def model_usage_summary(attempts: DataFrame, ladder: DataFrame) -> DataFrame:
    """Attempts, successes, quota errors, other errors and rows served per ladder rank."""
    flagged = attempt_flags(attempts.dropDuplicates(["attempt_id"]))
    usage = flagged.groupBy("model_rank").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("__success").alias("successes"),
        F.count_if("__quota").alias("quota_errors"),
        F.count_if(~F.col("__success") & ~F.col("__quota") & F.col("error").isNotNull())
        .alias("other_errors"),
        F.countDistinct("row_id").alias("rows"),
    )
    names = ladder.select(F.col("model_rank").alias("__rank"), "model")
    return usage.join(names, usage["model_rank"] == names["__rank"], "left").select(
        "model_rank", "model", "attempts", "successes", "quota_errors", "other_errors", "rows"
    )
