"""Default parameters: word lists, label spellings, thresholds and text formats.

Operators take these as arguments, so a deployment can change any of them without
touching operator code. The values below are the ones the roster workflow uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Labels the model assigns, from the best fit to the worst.
FIT_LABELS: tuple[str, ...] = ("Fit Muito Alto", "Fit Alto", "Fit Baixo", "Fit Muito Baixo")

# Labels counted as a high fit in the explorer KPIs.
HIGH_FIT_LABELS: tuple[str, ...] = ("Fit Muito Alto", "Fit Alto")

# Order in which the explorer lists known labels; other values follow.
LABEL_DISPLAY_ORDER: tuple[str, ...] = (
    "Fit Muito Alto", "Fit Alto", "Fit Baixo", "Fit Muito Baixo", "Erro", "N/A",
)

# Label written when a page could not be fetched or every model call failed.
ERROR_LABEL = "Erro"

# Label written when a document is not sent to the model.
GATED_LABEL = "N/A"

# Stripped, lower-cased label values that mean "not analysed yet" (besides null and exact 'N/A').
PENDING_TOKENS: tuple[str, ...] = ("", "nan", "none", "erro")

# Manual grades from old spreadsheets, compared stripped and lower-cased.
LEGACY_GRADES: tuple[str, ...] = (
    "high", "very high", "veryhigh", "low", "very low", "verylow", "medium", "fit medium",
)

# Response phrases searched in this priority order, with the label each gives.
LABEL_PHRASES: tuple[tuple[str, str], ...] = (
    ("fit muito alto", "Fit Muito Alto"),
    ("fit alto", "Fit Alto"),
    ("fit muito baixo", "Fit Muito Baixo"),
    ("fit baixo", "Fit Baixo"),
)
DEFAULT_LABEL = "Fit Baixo"

# Cell values read as null from CSV files (exact, untrimmed).
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Master columns, in table order.
MASTER_COLUMNS: tuple[str, ...] = (
    "row_id", "name", "organization", "topics", "url", "email", "label", "report", "source_file",
)
# The seven roster columns carried by delivered CSV files.
ROSTER_COLUMNS: tuple[str, ...] = (
    "name", "organization", "topics", "url", "email", "label", "report",
)

# Stripped, lower-cased CSV header -> master column.
HEADER_ALIASES: dict[str, str] = {
    "nome": "name",
    "professor": "name",
    "university": "organization",
    "universidade": "organization",
    "area": "topics",
    "website": "url",
    "email": "email",
    "fit": "label",
    "analise_llm": "report",
    "justificativa": "report",
}

# Error substrings (lower-cased) that mean the model quota is exhausted.
QUOTA_MARKERS: tuple[str, ...] = ("429", "quota", "resource exhausted")


@dataclass(frozen=True)
class LinkRules:
    """Rules that pick the sub-pages worth following from a home page."""

    keywords: tuple[str, ...] = (
        "research", "publication", "project", "lab", "group", "pesquisa", "projeto",
    )
    blocked_domains: tuple[str, ...] = (
        "linkedin.com", "twitter.com", "x.com", "facebook.com", "instagram.com",
        "youtube.com", "google.com", "researchgate.net",
    )
    blocked_extensions: tuple[str, ...] = (".pdf", ".doc", ".docx", ".zip", ".png", ".jpg")
    stop_terms: tuple[str, ...] = ("home", "contact", "email", "login", "sign in", "back")
    min_anchor_chars: int = 3


@dataclass(frozen=True)
class CrawlConfig:
    """Page-size thresholds and document caps of the one-hop crawl."""

    short_below: int = 1000          # clean text shorter than this: short page
    long_above: int = 5000           # clean text longer than this: long page, no links followed
    k_short: int = 3                 # sub-pages followed on a short page
    k_normal: int = 2                # sub-pages followed on a normal page
    min_subpage_chars: int = 201     # a sub-page needs at least this much clean text
    long_doc_cap: int = 15000        # document cap for long pages
    doc_cap: int = 25000             # document cap otherwise
    home_header: str = "--- CONTEÚDO DA HOME PAGE ({url}) ---\n"
    extra_header: str = "\n--- CONTEÚDO EXTRA ({anchor}) ---\nLink: {target}\n"
    rules: LinkRules = field(default_factory=LinkRules)


@dataclass(frozen=True)
class EnrichConfig:
    """Gate, prompt and fallback settings of the enrichment step."""

    min_document_chars: int = 50
    prompt_chars: int = 8000
    no_backend_report: str = "Erro: API Key não configurada"
    thin_report: str = "Conteúdo insuficiente para análise."
    fetch_error_report: str = "Erro ao acessar site"
    all_failed_prefix: str = "Erro na análise (Todos modelos falharam): "
    unreadable_prefix: str = "Erro na análise: "
    profile_id: int = 1


DEFAULT_CRAWL = CrawlConfig()
DEFAULT_ENRICH = EnrichConfig()
