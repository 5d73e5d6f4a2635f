"""Facts from the model's free-text reports: score, strengths, gaps and verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefit.functions import text as T

#: Titles of a report's sections, as the prompt asks for them.
TITLES = ("Score de Compatibilidade", "Pontos Fortes", "Gaps", "Veredito", "Classificação Final")
BULLET = rf"^[{T.WHITESPACE_CLASS}]*[*\-][{T.WHITESPACE_CLASS}]"
AROUND_VERDICT = rf"^[*{T.WHITESPACE_CLASS}]+|[*{T.WHITESPACE_CLASS}]+\z"


def title_of(line: Column) -> Column:
    """The title of the section that a line opens, or an empty string."""
    found = F.when(line.rlike(BULLET) | ~line.contains(":"), "")
    for title in TITLES:
        found = found.when(line.rlike(rf"(?iu)^\P{{L}}*{title}"), title)
    return found.otherwise("")


def section(title: str) -> Column:
    """``first`` (what follows the title's colon) and ``lines`` (up to the next title)."""
    at = F.array_position("titles", title).cast("int")
    after = F.slice("titles", at + 1, F.size("titles"))
    until = F.array_position(F.transform(after, lambda x: x != ""), True).cast("int")
    length = F.when(until > 0, until - 1).otherwise(F.size("titles"))
    return F.when(at > 0, F.struct(
        F.regexp_replace(F.get("lines", at - 1), "^[^:]*:", "").alias("first"),
        F.slice("lines", at + 1, length).alias("lines")))


def section_text(name: str) -> Column:
    return F.array_join(F.concat(F.array(f"{name}.first"), f"{name}.lines"), "\n")


def section_items(name: str) -> Column:
    items = F.filter(f"{name}.lines", lambda x: x.rlike(BULLET))
    return F.coalesce(F.transform(items, lambda x: T.strip(F.regexp_replace(x, BULLET, ""))),
                      F.array().cast("array<string>"))


def report_facts(master: DataFrame) -> DataFrame:
    """One row per report. A missing section gives null or an empty list; scores over 100 are null."""
    lines = master.where("report IS NOT NULL").select("row_id", F.split("report", "\n").alias("lines"))
    parts = lines.withColumn("titles", F.transform("lines", title_of)).select(
        "row_id", section(TITLES[0]).alias("score"), section(TITLES[1]).alias("strengths"),
        section(TITLES[2]).alias("gaps"), section(TITLES[3]).alias("verdict"))
    score = F.regexp_extract(section_text("score"), "([0-9]+)%", 1).try_cast("int")
    return parts.select(
        "row_id", F.when(score <= 100, score).alias("score"),
        section_items("strengths").alias("strengths"), section_items("gaps").alias("gaps"),
        F.nullif(F.regexp_replace(section_text("verdict"), AROUND_VERDICT, ""), F.lit("")).alias("verdict"))
