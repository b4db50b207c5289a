"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains. No labels are needed:
expectation-maximisation estimates each rule's accuracy from how the rules agree across the corpus
(Dawid and Skene, 1979). A document is then classified by its posterior probability of being good,
so a single unreliable rule is not enough to reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, greatest, lit, when

from firstlight.llm.batches import Columns, map_texts
from firstlight.llm.corpus import read_corpus, select_texts
from firstlight.llm.structure import COUNTS, compute_structure_counts
from firstlight.llm.words import Words
from firstlight.session import staged

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Label model priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 10.0


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on the ratio of two ``COUNTS`` columns.

    The rule votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad``
    threshold. It abstains between the two, or when the denominator is below ``needs``.
    """

    name: str
    numerator: str
    denominator: str
    good: float
    bad: float
    needs: int = 5

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        ratio = col(self.numerator) / greatest(self.denominator, lit(1))
        scaled_ratio = (ratio - self.good) / (self.bad - self.good)
        return (
            when(col(self.denominator) < self.needs, ABSTAIN)
            .when(scaled_ratio <= 0, GOOD)
            .when(scaled_ratio >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.03, bad=0.1),
    Rule("plain_words", "n_plain_words", "n_words", good=0.8, bad=0.65),
    Rule("letterless_words", "n_letterless_words", "n_words", good=0.1, bad=0.2),
    Rule("capitals", "n_capital_words", "n_words", good=0.1, bad=0.3),
    Rule("exclamations", "n_exclamations", "n_words", good=0.05, bad=0.2),
    Rule("word_length", "word_chars", "n_words", good=9, bad=12),
    Rule("repeated_phrases", "n_repeat_words", "n_words", good=0.1, bad=0.3),
    Rule("echoes", "n_echo_words", "n_words", good=0.05, bad=0.2, needs=10),
    Rule("dominant_word", "top_word_count", "n_words", good=0.15, bad=0.3, needs=20),
    Rule("vocabulary", "n_distinct_words", "n_words", good=0.3, bad=0.1, needs=20),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4, needs=3),
    Rule("finished_lines", "n_finished_lines", "n_lines", good=0.7, bad=0.2, needs=3),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and the log-likelihood ratios of good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior_logit, good_llr, bad_llr = self.log_odds()
        evidence = (
            when(votes[i] == GOOD, good).when(votes[i] == BAD, bad).otherwise(0.0)
            for i, (good, bad) in enumerate(
                zip(good_llr.tolist(), bad_llr.tolist(), strict=True)
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior_logit))))


def fit_label_model(
    patterns: np.ndarray, doc_counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Run expectation-maximisation on vote ``patterns``, weighted by ``doc_counts``.

    Stops when no posterior changes by more than ``tolerance``. Abstentions carry no evidence, and
    rules are constrained to be no worse than chance, which prevents label switching.
    """
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    voted = voted_good | voted_bad

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    n_good = n_bad = np.zeros(len(patterns))
    previous = np.full(len(patterns), np.inf)
    while True:
        good_accuracy = estimate_rate(
            n_good @ voted_good, n_good @ voted, _PRIOR_ACCURACY_ON_GOOD
        )
        bad_accuracy = estimate_rate(
            n_bad @ voted_bad, n_bad @ voted, _PRIOR_ACCURACY_ON_BAD
        )
        share = estimate_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE
        )
        model = LabelModel(
            float(share), good_accuracy, np.maximum(bad_accuracy, 1 - good_accuracy)
        )

        prior_logit, good_llr, bad_llr = model.log_odds()
        posterior = 1 / (
            1 + np.exp(-(prior_logit + voted_good @ good_llr + voted_bad @ bad_llr))
        )
        if np.abs(posterior - previous).max(initial=0) <= tolerance:
            return model
        n_good = doc_counts * posterior
        n_bad = doc_counts * (1 - posterior)
        previous = posterior


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Score every document and return the results with the fitted label model.

    The output columns are ``doc_id``, the ``COUNTS``, ``votes``, the posterior ``quality`` and
    ``accepted``, which is true when ``quality >= threshold``. The model is fitted to document
    counts per vote pattern, so at most ``3 ** MAX_RULES`` rows are collected regardless of corpus
    size.

    For null and empty texts all counts are zero and every rule abstains, so their quality equals
    the fraction of good documents in the corpus. Long texts are not truncated. Duplicate rows and
    rows with null ids are all used for fitting and scored. Empty input returns an empty result and
    the prior model. Other columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    schema = ", ".join(f"{name} BIGINT" for name in ("doc_id", *COUNTS))
    counts = map_texts(select_texts(documents), _compute_structure_counts, schema)
    with_votes = staged(
        counts.withColumn("votes", array(*(rule.vote() for rule in rules)))
    )

    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    model = fit_label_model(patterns, np.array([count for _, count in pattern_counts]))

    scored = with_votes.withColumn("quality", model.posterior(col("votes")))
    return scored.withColumn("accepted", col("quality") >= threshold), model


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the length, repetition and label model filters."""
    scored, _ = evaluate_quality(read_corpus(spark, data_dir))
    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (too_short | repetitive).alias("base_failed"),
        (~(too_short | repetitive) & col("accepted")).alias("kept"),
        "quality",
    )


def _compute_structure_counts(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    counts = compute_structure_counts(batch["text"], words, *words.dictionary())
    return {"doc_id": batch["doc_id"], **counts}
