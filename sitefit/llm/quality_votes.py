"""Quality filtering by weak supervision.

Each rule votes good, votes bad or abstains on a document. How far each rule can be trusted is
not set by hand: expectation-maximisation estimates, from how the rules agree over the whole
corpus, how often each votes either way on good and on bad documents. A document stays if its
posterior probability of being good is high enough, so one odd statistic alone rejects nothing.

Documents only differ to the model by their votes, and there are at most 3^rules vote patterns,
so the estimation runs on a bounded table of pattern counts that covers every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefit.llm.statistics import document_statistics, ratios
from sitefit.sources.tables import materialize, new_work_dir

ABSTAIN, GOOD, BAD = 0, 1, 2


@dataclass(frozen=True)
class Rule:
    """Votes bad outside ``usual``, good inside ``typical`` (if given) and abstains otherwise."""

    statistic: str
    usual: tuple[float, float]
    typical: tuple[float, float] | None = None


#: Rules for one kind of damage only vote bad; rules on general form vote either way.
RULES = (
    Rule("word_length", (2.5, 9.5), (4.0, 6.3)),
    Rule("symbols", (0.0, 0.1)),
    Rule("dup_lines", (0.0, 0.3)),
    Rule("repeats", (0.0, 0.15)),
    Rule("variety", (2.0, math.inf)),
    Rule("letter_words", (0.8, 1.0)),
    Rule("capitals", (0.0, 0.3)),
    Rule("common_words", (0.04, 1.0), (0.08, 0.6)),
    Rule("ended_lines", (0.3, 1.0), (0.95, 1.0)),
)


def vote(rule: Rule, value: Column) -> Column:
    """The rule's vote on a statistic's value."""
    votes = F.when(~value.between(*rule.usual), BAD)
    if rule.typical:
        votes = votes.when(value.between(*rule.typical), GOOD)
    return votes.otherwise(ABSTAIN)


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and log P(vote | good) - log P(vote | bad) per rule and vote."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a document with these votes is good."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for v, (abstain, good, bad) in zip(votes, self.weights):
            score += F.when(v == GOOD, good).when(v == BAD, bad).otherwise(abstain)
        return 1 / (1 + F.exp(-score))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> VoteModel:
    """Estimate the model from distinct vote patterns (one row each) and their counts.

    It starts from rules that are right more often than wrong, which fixes what "good" means.
    Without any document the starting point is the model.
    """
    shown = np.stack([patterns == v for v in (ABSTAIN, GOOD, BAD)], axis=2).astype(float)
    rules = patterns.shape[1]
    prior = 0.8
    likely = np.tile([[[0.2, 0.7, 0.1]], [[0.3, 0.3, 0.4]]], (1, rules, 1))
    total = max(counts.sum(), 1)
    for _ in range(steps if len(counts) else 0):
        log = np.einsum("prv,crv->pc", shown, np.log(likely)) + np.log([prior, 1 - prior])
        share = np.exp(log - log.max(axis=1, keepdims=True))
        share *= (counts / share.sum(axis=1))[:, None]
        likely = np.einsum("pc,prv->crv", share, shown) + 1e-5 * total
        likely /= likely.sum(axis=2, keepdims=True)
        before, prior = prior, float(np.clip(share[:, 0].sum() / total, 0.01, 0.99))
        if abs(prior - before) < 1e-9:
            break
    weights = np.log(likely[0]) - np.log(likely[1])
    return VoteModel(prior, tuple(tuple(map(float, w)) for w in weights))


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                  min_posterior: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, posterior quality and verdict of every document.

    Documents under ``min_words`` words, or with more than ``max_repeat_percent`` percent of
    their words in repeated five-word windows, fail outright (``base_failed``); null and empty
    texts are among them. The rules judge the rest. Equal texts get equal verdicts; repeated
    rows are judged each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    counted = materialize(document_statistics(docs, id_col, text_col), new_work_dir(spark, "quality"))
    values = ratios()
    votes = [vote(r, values[r.statistic]) for r in RULES]
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    names = [f"vote_{r.statistic}" for r in RULES]
    seen = (counted.where("n_words > 0").select(*(v.alias(n) for v, n in zip(votes, names)))
            .groupBy(*names).count().collect())
    model = fit_votes(np.array([r[:-1] for r in seen], int).reshape(-1, len(RULES)),
                      np.array([r[-1] for r in seen], float))
    return (counted.withColumn("base_failed", failed)
            .withColumn("posterior", model.posterior(votes))
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= min_posterior)))
