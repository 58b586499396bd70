"""Quality filtering with weak supervision: a label model combines the votes of noisy labelling rules.

No labelled data is required, and documents do not have to pass every rule. Rules are assumed to be conditionally
independent, each with its own accuracy when it does not abstain. Expectation-maximisation estimates the accuracies
from the agreement between rules (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.llm.documents import select_texts
from chartsift.llm.text_statistics import text_statistics
from chartsift.storage.scratch import checkpoint_to_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_VOTE_PATTERNS = 250_000

# The prior is the initial estimate. Its pseudo-count keeps estimates stable on small tables.
_PRIOR_PROBABILITY = 0.8
_PRIOR_DOCUMENTS = 10
# Clamp accuracies so that a rule is never inverted or weighted enough to outvote all the others.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.999


class VotingRule(NamedTuple):
    """A labelling rule defined by SQL predicates on ``text_statistics`` columns. Abstains if neither matches."""

    name: str
    bad: str
    good: str | None = None

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good or "false"), GOOD)
            .otherwise(ABSTAIN)
        )


STANDARD_RULES = (
    VotingRule("symbols", bad="n_symbols > 0.15 * n_words"),
    VotingRule("capitals", bad="n_capitals > 0.3 * word_chars"),
    VotingRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    VotingRule("digits", bad="n_digits > 0.3 * word_chars"),
    VotingRule("non_letters", bad="n_non_letters - n_digits > 0.1 * word_chars"),
    VotingRule("stutters", bad="n_stutters > 0.15 * n_words"),
    VotingRule("vocabulary", bad="n_distinct_words < pow(n_words, 0.8)"),
    VotingRule("repeated_passages", bad="n_repeat_words > 0.3 * n_words"),
    VotingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    VotingRule(
        "word_length", bad="word_chars not between 3 * n_words and 12 * n_words"
    ),
    VotingRule(
        "running_prose",
        bad="n_plain_words - n_stutters < 0.65 * n_words",
        good="n_plain_words - n_stutters > 0.8 * n_words",
    ),
    VotingRule(
        "function_words",
        bad="n_short_words not between 0.1 * n_words and 0.7 * n_words",
        good="n_short_words between 0.25 * n_words and 0.45 * n_words and n_words > 0",
    ),
    VotingRule(
        "sentences",
        bad="n_words > 100 * (n_stops + 1) or n_words < 3 * n_stops",
        good="n_stops >= 3 and n_words between 6 * n_stops and 40 * n_stops",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log odds that a document is good given its votes, as a float or a Column expression."""
        return sum(
            (votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)),
            _logit(self.good_share),
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[VotingRule] = STANDARD_RULES,
    *,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Score the quality of each document and return the scores with the fitted label model.

    The output has ``doc_id``, the ``text_statistics`` columns, ``votes``, ``quality`` and ``kept``. ``quality``
    is the posterior probability that the document is good, and ``kept`` is true if it is at least
    ``min_probability``. Text is scanned once, using only built-in expressions. The model is fitted on the vote
    pattern counts of all documents that contain words; the number of patterns is bounded by the rules.

    Null texts and texts with no words get zero counts and quality 0, and are not kept. Rows with null or duplicate
    ids are preserved. Rows with identical statistics count once in the fit, so a large group of duplicates cannot
    bias it. Other columns are ignored, and empty input gives empty output.
    """
    if (
        not rules
        or math.prod(3 if rule.good else 2 for rule in rules) > MAX_VOTE_PATTERNS
    ):
        raise ValueError(
            f"give at least one rule, and no more than can vote in {MAX_VOTE_PATTERNS} ways"
        )
    stats_df = select_texts(docs).select(
        "doc_id", F.inline(F.array(text_statistics(F.col("text"))))
    )
    votes_df = checkpoint_to_parquet(stats_df, "text-statistics").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )

    has_words = F.col("n_words") > 0
    pattern_counts = (
        votes_df.filter(has_words)
        .drop("doc_id")
        .distinct()
        .groupBy("votes")
        .count()
        .collect()
    )
    model = fit_label_model(sorted(pattern_counts), len(rules))
    quality = F.when(
        has_words, 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
    ).otherwise(0.0)
    return (
        votes_df.withColumns(
            {"quality": quality, "kept": has_words & (quality >= min_probability)}
        ),
        model,
    )


def fit_label_model(
    patterns: Sequence[tuple[Sequence[int], int]], rule_count: int, max_iter: int = 200
) -> LabelModel:
    """Fit a label model to (votes, document count) pairs by expectation-maximisation, stopping at convergence."""

    def smoothed_rate(successes: float, trials: float) -> float:
        return (successes + _PRIOR_PROBABILITY * _PRIOR_DOCUMENTS) / (
            trials + _PRIOR_DOCUMENTS
        )

    doc_count = sum(count for _, count in patterns)
    vote_counts = [
        sum(count for votes, count in patterns if votes[i] != ABSTAIN)
        for i in range(rule_count)
    ]
    model = LabelModel(_PRIOR_PROBABILITY, (_PRIOR_PROBABILITY,) * rule_count)
    for _ in range(max_iter):
        n_good, n_correct = 0.0, [0.0] * rule_count
        for votes, count in patterns:
            p_good = 1 / (1 + math.exp(-model.log_odds(votes)))
            n_good += count * p_good
            for i, vote in enumerate(votes):
                n_correct[i] += (
                    count * {GOOD: p_good, ABSTAIN: 0, BAD: 1 - p_good}[vote]
                )
        accuracies = (
            min(max(p, _LEAST_ACCURACY), _MOST_ACCURACY)
            for p in map(smoothed_rate, n_correct, vote_counts)
        )
        previous = model
        model = LabelModel(smoothed_rate(n_good, doc_count), tuple(accuracies))
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *model.accuracies),
            )
            < 1e-7
        ):
            break
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
