"""Estimate rule accuracies from agreement between rules alone (Dawid and Skene, 1979).

Each document has a latent class, good or junk. Non-abstaining votes are conditionally independent
given the class, and each rule has one accuracy per class. Expectation-maximisation estimates these
accuracies from document counts per vote pattern, so its cost does not grow with the corpus.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Priors and their strength as a pseudo-count of documents. Each rule targets one kind of junk,
# so it is expected to miss much of the rest.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_JUNK = 0.4
PRIOR_DOCUMENTS = 20

MAX_ITERATIONS = 500
TOLERANCE = 1e-7

Votes = Sequence[int]


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_junk: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio that a rule's vote adds to the log odds."""
        good_accuracy = self.accuracy_on_good[rule_index]
        junk_accuracy = self.accuracy_on_junk[rule_index]
        likelihood_ratios = {
            GOOD: good_accuracy / (1 - junk_accuracy),
            ABSTAIN: 1,
            JUNK: (1 - good_accuracy) / junk_accuracy,
        }
        return math.log(likelihood_ratios[vote])

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document is good given `votes`."""
        log_odds = self.prior_log_odds + sum(
            map(self.evidence, range(len(votes)), votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def fit_label_model(counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the maximum a posteriori model from document counts per vote pattern."""
    model = _maximisation_step([], n_rules)
    patterns = sorted(counts)
    previous_posteriors = [math.inf] * len(counts)
    for _ in range(MAX_ITERATIONS):
        posteriors = [model.probability(votes) for votes in patterns]
        if math.dist(posteriors, previous_posteriors) < TOLERANCE:
            break
        expected_counts = [
            (votes, counts[votes] * posterior, counts[votes] * (1 - posterior))
            for votes, posterior in zip(patterns, posteriors, strict=True)
        ]
        model, previous_posteriors = (
            _maximisation_step(expected_counts, n_rules),
            posteriors,
        )
    return model


def _maximisation_step(
    expected_counts: list[tuple[Votes, float, float]], n_rules: int
) -> LabelModel:
    """Estimate the model parameters from the expected good and junk counts per vote pattern."""
    good_accuracies, junk_accuracies = [], []
    for rule_index in range(n_rules):
        good_counts, junk_counts = (
            dict.fromkeys((GOOD, ABSTAIN, JUNK), 0.0) for _ in range(2)
        )
        for votes, n_good, n_junk in expected_counts:
            good_counts[votes[rule_index]] += n_good
            junk_counts[votes[rule_index]] += n_junk
        good_accuracies.append(
            _smoothed_proportion(
                good_counts[GOOD], good_counts[JUNK], PRIOR_ACCURACY_ON_GOOD
            )
        )
        # Constrain each rule to be no worse than chance, which also prevents label switching.
        junk_accuracies.append(
            max(
                _smoothed_proportion(
                    junk_counts[JUNK], junk_counts[GOOD], PRIOR_ACCURACY_ON_JUNK
                ),
                1 - good_accuracies[-1],
            )
        )
    n_good = sum(row[1] for row in expected_counts)
    n_junk = sum(row[2] for row in expected_counts)
    return LabelModel(
        _smoothed_proportion(n_good, n_junk, PRIOR_GOOD_SHARE),
        tuple(good_accuracies),
        tuple(junk_accuracies),
    )


def _smoothed_proportion(n_successes: float, n_failures: float, prior: float) -> float:
    return (n_successes + PRIOR_DOCUMENTS * prior) / (
        n_successes + n_failures + PRIOR_DOCUMENTS
    )
