"""Explorer jobs: the filtered listing, facet options, KPIs, names and detail records.

Selections are parameters; with the defaults every label (null included) is selected and no
topic or organization filter applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitefit.operators import explore as E
from sitefit.plans.roster import master
from sitefit.plans.sql_text import high_fit_sql, pending_sql, strip_sql


def filter_labels(spark: SparkSession, root: str, labels=None) -> DataFrame:
    """Rows whose label is selected (null selectable)."""
    return E.filter_labels(master(spark, root), labels)


FILTER_LABELS_SQL = "SELECT row_id, label FROM master_entries"


def filter_topics(spark: SparkSession, root: str, topics=None) -> DataFrame:
    """Rows whose raw topics contain a selected topic."""
    return E.filter_topics(master(spark, root), topics)


FILTER_TOPICS_SQL = "SELECT row_id, topics FROM master_entries"


def filter_organizations(spark: SparkSession, root: str, orgs=None) -> DataFrame:
    """Rows whose stripped organization is selected."""
    return E.filter_organizations(master(spark, root), orgs)


FILTER_ORGANIZATIONS_SQL = "SELECT row_id, organization FROM master_entries"


def explore_roster(spark: SparkSession, root: str, labels=None, topics=None,
                   orgs=None) -> DataFrame:
    """The filtered listing."""
    return E.explore_roster(master(spark, root), labels, topics, orgs)


EXPLORE_ROSTER_SQL = (
    "SELECT row_id, name, organization, label, topics, url, report FROM master_entries"
)


def label_facet(spark: SparkSession, root: str) -> DataFrame:
    """Label options in business order."""
    return E.label_facet(master(spark, root))


LABEL_FACET_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY
         CASE label WHEN 'Fit Muito Alto' THEN 1 WHEN 'Fit Alto' THEN 2 WHEN 'Fit Baixo' THEN 3
                    WHEN 'Fit Muito Baixo' THEN 4 WHEN 'Erro' THEN 5 WHEN 'N/A' THEN 6 END
         NULLS LAST, first_row) AS INTEGER) AS position
FROM (SELECT label, min(row_id) AS first_row FROM master_entries GROUP BY label)
"""


def topic_facet(spark: SparkSession, root: str) -> DataFrame:
    """Topic options, sorted."""
    return E.topic_facet(master(spark, root))


TOPIC_FACET_SQL = f"""
SELECT topic, CAST(row_number() OVER (ORDER BY topic COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT {strip_sql('tok')} AS topic
      FROM (SELECT unnest(string_split(topics, ',')) AS tok
            FROM master_entries WHERE topics IS NOT NULL))
"""


def topic_label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per topic token and stored label."""
    return E.topic_label_matrix(master(spark, root))


TOPIC_LABEL_MATRIX_SQL = f"""
SELECT topic, label, count(*) AS n_rows
FROM (SELECT DISTINCT rn, label, {strip_sql('tok')} AS topic
      FROM (SELECT rn, label, unnest(string_split(topics, ',')) AS tok
            FROM (SELECT row_number() OVER () AS rn, label, topics
                  FROM master_entries WHERE topics IS NOT NULL)))
GROUP BY topic, label
"""


def organization_facet(spark: SparkSession, root: str) -> DataFrame:
    """Organization options, sorted."""
    return E.organization_facet(master(spark, root))


ORGANIZATION_FACET_SQL = f"""
SELECT organization,
       CAST(row_number() OVER (ORDER BY organization COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT {strip_sql('organization')} AS organization
      FROM master_entries WHERE organization IS NOT NULL)
"""


def fit_metrics(spark: SparkSession, root: str, labels=None, topics=None,
                orgs=None) -> DataFrame:
    """Explorer KPIs on the filtered rows."""
    return E.fit_metrics(master(spark, root), labels, topics, orgs)


FIT_METRICS_SQL = f"""
SELECT count(*) AS total, CAST(count_if({high_fit_sql()}) AS BIGINT) AS high_fit,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(NOT {pending_sql()}) / count(*) END
         AS analysed_pct
FROM master_entries
"""


def fit_metrics_by_organization(spark: SparkSession, root: str) -> DataFrame:
    """Explorer KPIs per organization."""
    return E.fit_metrics_by_organization(master(spark, root))


FIT_METRICS_BY_ORGANIZATION_SQL = f"""
SELECT organization, total, high_fit, pending,
       100.0 * (total - pending) / total AS analysed_pct
FROM (SELECT {strip_sql('organization')} AS organization, count(*) AS total,
             CAST(count_if({high_fit_sql()}) AS BIGINT) AS high_fit,
             CAST(count_if({pending_sql()}) AS BIGINT) AS pending
      FROM master_entries GROUP BY 1)
"""


def distinct_names(spark: SparkSession, root: str, labels=None, topics=None,
                   orgs=None) -> DataFrame:
    """Names offered for the detail view."""
    return E.distinct_names(master(spark, root), labels, topics, orgs)


DISTINCT_NAMES_SQL = """
SELECT name, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS position
FROM (SELECT name, min(row_id) AS first_row FROM master_entries
      WHERE name IS NOT NULL GROUP BY name)
"""


def detail_lookup(spark: SparkSession, root: str, names=None, labels=None, topics=None,
                  orgs=None) -> DataFrame:
    """The detail record of each selected name (every name by default)."""
    return E.detail_lookup(master(spark, root), names, labels, topics, orgs)


DETAIL_LOOKUP_SQL = """
SELECT name, row_id, label, topics, url, report FROM master_entries
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1
"""
