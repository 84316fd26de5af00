"""Heuristic text quality labellers and a label model that estimates their accuracy without ground truth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from loginrisk.llm.text_measures import TextMetrics

# Votes are aggregated by bitmask. This limit ensures that all possible bitmasks fit in a single process's memory.
MAX_LABELLERS = 20


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes good or bad, as set by ``good``, when ``fires`` is true and abstains otherwise."""

    name: str
    good: bool
    fires: Callable[[TextMetrics], np.ndarray]


def standard_labellers() -> list[Labeller]:
    """Return the default labellers. They overlap intentionally, as accuracy is estimated from their agreement."""
    return [
        Labeller("many_symbols", False, lambda m: m.symbols >= 0.05),
        Labeller("much_punctuation", False, lambda m: m.punctuation >= 0.3),
        Labeller("mostly_digits", False, lambda m: m.digits >= 0.5),
        Labeller("many_non_words", False, lambda m: m.non_words >= 0.2),
        Labeller("shouting", False, lambda m: m.capitals >= 0.4),
        Labeller("exclaiming", False, lambda m: m.exclamations >= 0.3),
        Labeller("one_word_dominates", False, lambda m: m.commonest_word >= 0.2),
        Labeller("poor_vocabulary", False, lambda m: m.missing_vocabulary >= 0.3),
        Labeller("stuttering", False, lambda m: m.stutter >= 0.2),
        Labeller("repeated_phrases", False, lambda m: m.repeated_phrases >= 0.4),
        Labeller("repeated_lines", False, lambda m: m.repeated_lines >= 0.4),
        Labeller("no_sentences", False, lambda m: m.run_on >= 0.5),
        Labeller(
            "prose",
            True,
            lambda m: (m.run_on < 0.4)
            & (m.non_words < 0.15)
            & (m.repeated_phrases < 0.4),
        ),
        Labeller(
            "varied_words",
            True,
            lambda m: (m.missing_vocabulary < 0.1)
            & (m.commonest_word < 0.15)
            & (m.punctuation + m.digits < 0.4),
        ),
        Labeller(
            "calm_typography",
            True,
            lambda m: (m.symbols < 0.05)
            & (m.capitals < 0.2)
            & (m.repeated_lines < 0.3)
            & (m.run_on < 0.5),
        ),
    ]


def compute_vote_bitmasks(
    labellers: Sequence[Labeller], metrics: TextMetrics
) -> np.ndarray:
    """Return a bitmask per text, with one bit set for each labeller that fires."""
    return sum(
        labeller.fires(metrics).astype(np.int64) << bit
        for bit, labeller in enumerate(labellers)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeller's firing rates on good and bad texts (Dawid and Skene, 1979)."""

    votes_good: np.ndarray
    good_share: float
    rate_if_good: np.ndarray
    rate_if_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes_good: Sequence[bool], bitmasks: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the number of texts with each vote bitmask."""
        votes_good = np.array(votes_good)
        prior_rate_if_good = np.where(votes_good, 0.8, 0.02)
        prior_rate_if_bad = np.where(votes_good, 0.1, 0.3)
        model = cls(votes_good, 0.5, prior_rate_if_good, prior_rate_if_bad)
        fired = _unpack_votes(bitmasks, len(votes_good))
        posteriors = model.posteriors(bitmasks)
        for _ in range(500):
            good_counts = counts * posteriors
            bad_counts = counts * (1 - posteriors)
            # Smooth towards the priors with a pseudo-count of two, so that no rate reaches 0 or 1.
            model = cls(
                votes_good,
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ fired + 2 * prior_rate_if_good)
                / (good_counts.sum() + 2),
                (bad_counts @ fired + 2 * prior_rate_if_bad) / (bad_counts.sum() + 2),
            )
            prev_posteriors = posteriors
            posteriors = model.posteriors(bitmasks)
            if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote bitmask.

        Texts with no negative votes get probability 1. This prevents label switching and keeps a corpus with no
        low-quality texts from being forced into two classes.
        """
        fired = _unpack_votes(bitmasks, len(self.votes_good))
        fired_log_ratio = np.log(self.rate_if_good / self.rate_if_bad)
        abstained_log_ratio = np.log((1 - self.rate_if_good) / (1 - self.rate_if_bad))
        log_odds = np.log(self.good_share / (1 - self.good_share)) + np.where(
            fired, fired_log_ratio, abstained_log_ratio
        ).sum(axis=1)
        return np.where(fired[:, ~self.votes_good].any(axis=1), sigmoid(log_odds), 1.0)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller when it does not abstain."""
        p_fired_and_good = self.good_share * self.rate_if_good
        p_fired_and_bad = (1 - self.good_share) * self.rate_if_bad
        return np.where(self.votes_good, p_fired_and_good, p_fired_and_bad) / (
            p_fired_and_good + p_fired_and_bad
        )


def _unpack_votes(bitmasks: np.ndarray, num_labellers: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(num_labellers) & 1).astype(bool)
