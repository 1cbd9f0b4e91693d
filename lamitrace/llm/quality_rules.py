"""Quality filtering by weak supervision.

Simple rules vote for or against a text or abstain. Nobody labels anything:
expectation-maximisation over the vote patterns of all documents estimates how
each rule behaves on good and on bad text, and a document is judged by the
posterior probability of being good instead of by having to pass every rule.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import stored
from lamitrace.llm.text_stats import text_stats


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column) -> Column:
    """-1 against, 1 for, 0 abstains."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes over the counts of text_stats, by rule name."""
    symbols, repeats = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    adjacent, distinct = _share("n_adjacent_repeats", "n_words"), _share("n_distinct_words", "n_words")
    upper = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    length, dup_lines = _share("word_chars", "n_words"), _share("n_dup_lines", "n_lines")
    exclaims, ended = _share("n_exclaims", "n_words"), _share("n_ended_lines", "n_lines")
    return {
        "symbols": _vote(symbols > 0.2, symbols < 0.02),
        "repeated_passages": _vote(repeats > 0.3, repeats < 0.05),
        "stuttering": _vote(adjacent > 0.2, adjacent < 0.05),
        "vocabulary": _vote((F.col("n_words") >= 50) & (distinct < 0.2), distinct > 0.4),
        "capitals": _vote(upper > 0.5, upper < 0.2),
        "word_length": _vote((length < 2) | (length > 15), length.between(3, 10)),
        "repeated_lines": _vote(dup_lines > 0.5, (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0)),
        "exclamations": _vote(exclaims > 0.3, exclaims < 0.05),
        "line_ends": _vote(ended < 0.2, ended > 0.8),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300, own: float = 0.95, wrong: float = 0.01) -> np.ndarray:
    """Probability that texts of each vote pattern are good, by expectation-maximisation.

    patterns holds one row of votes per distinct pattern, counts how many texts have
    it. Bad text comes in kinds that break different rules, so beside the good texts
    there is one kind of bad text per rule: its rule votes against at least `own` of
    it, and how all other rules vote on it is estimated. A rule votes against at most
    `wrong` of the good texts. Pseudo-counts keep every chance above zero.
    """
    n, m = patterns.shape
    onehot = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    against = onehot[:, :, 0]
    broken = against.sum(axis=1, keepdims=True)
    kinds = np.hstack([np.where(broken > 0, 0.1, 0.95), np.where(broken > 0, 0.9 * against / np.maximum(broken, 1), 0.05 / m)])
    lean = np.full((m + 1, m, 3), 0.1)
    lean[0, :, 2] = 1
    rule = np.arange(m)
    for _ in range(rounds):
        weight = kinds * counts[:, None]
        share = (weight.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * (m + 1))
        chances = np.einsum("pk,pjv->kjv", weight, onehot) + lean
        chances /= chances.sum(axis=2, keepdims=True)
        claimed = chances[rule + 1, rule]
        low = claimed[:, 0] < own
        claimed[low, 1:] *= (1 - own) / claimed[low, 1:].sum(axis=1, keepdims=True)
        claimed[low, 0] = own
        chances[rule + 1, rule] = claimed
        chances[0, :, 0] = np.minimum(chances[0, :, 0], wrong)
        odds = np.log(share) + np.einsum("pjv,kjv->pk", onehot, np.log(chances))
        now = np.exp(odds - odds.max(axis=1, keepdims=True))
        now /= now.sum(axis=1, keepdims=True)
        done = n == 0 or np.abs(now - kinds).max() < 1e-6
        kinds = now
        if done:
            break
    return kinds[:, 0]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5,
                  min_words: int = 20, max_repeat_pct: int = 30) -> DataFrame:
    """Per document its counts, base_failed, the votes' posterior good_probability, and kept.

    base_failed: fewer than min_words words, or more than max_repeat_pct per cent of
    them in repeated windows. kept: not base_failed and the posterior reaches the
    threshold. Null and empty texts have no words, so they fail; repeated rows are
    judged each; an empty table gives no rows; other columns are not read.
    """
    votes = rules()
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    judged = stored(text_stats(docs, id_col, text_col).withColumns(votes).withColumn("base_failed", base_failed), "votes")
    # At most 3 ** len(votes) patterns come back, however many documents there are.
    rows = judged.groupBy(*votes).count().collect()
    patterns = np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(votes))
    good = fit_votes(patterns, np.array([r[-1] for r in rows], dtype=float))
    verdicts = docs.sparkSession.createDataFrame(
        [(*map(int, p), float(g)) for p, g in zip(patterns, good)],
        ", ".join(f"{name} int" for name in votes) + ", good_probability double")
    return (judged.join(F.broadcast(verdicts), list(votes))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold)))
