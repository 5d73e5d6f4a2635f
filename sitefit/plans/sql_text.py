"""SQL spellings of the roster text rules, for the DuckDB reference queries.

They reuse the regular expressions of ``sitefit.functions.text`` (valid in RE2 as well as
Java regex), so the reference SQL and the Spark expressions apply the same rules.
"""

from __future__ import annotations

from sitefit import config
from sitefit.functions.text import STRIP_PATTERN, TRAILING_SLASHES


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '{STRIP_PATTERN}', '', 'g')"


def url_key_sql(x: str) -> str:
    return f"regexp_replace({strip_sql(x)}, '{TRAILING_SLASHES}', '')"


def pending_sql(x: str = "label") -> str:
    return (
        f"({x} IS NULL OR {x} = 'N/A' OR lower({strip_sql(x)}) IN "
        f"({sql_list(config.PENDING_TOKENS)}))"
    )


def crawlable_sql(x: str = "url") -> str:
    return f"coalesce(contains({x}, 'http'), false)"


def legacy_sql(x: str = "label") -> str:
    return f"coalesce(lower({strip_sql(x)}) IN ({sql_list(config.LEGACY_GRADES)}), false)"


def high_fit_sql(x: str = "label") -> str:
    return f"coalesce({x} IN ({sql_list(config.HIGH_FIT_LABELS)}), false)"


def parse_label_sql(x: str) -> str:
    cases = " ".join(
        f"WHEN contains(lower({x}), '{phrase}') THEN '{label}'"
        for phrase, label in config.LABEL_PHRASES
    )
    return f"(CASE {cases} ELSE '{config.DEFAULT_LABEL}' END)"


def defaulted_sql(x: str) -> str:
    hits = " OR ".join(f"contains(lower({x}), '{p}')" for p, _ in config.LABEL_PHRASES)
    return f"(NOT ({hits}))"


def quota_sql(x: str = "error") -> str:
    hits = " OR ".join(f"contains(lower({x}), '{m}')" for m in config.QUOTA_MARKERS)
    return f"coalesce({hits}, false)"
