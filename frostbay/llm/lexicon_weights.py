"""Select and weight lexicon entries using non-negative logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from frostbay.llm.lexicon import STEM_WILDCARD
from frostbay.llm.ragged import RaggedArray

# Standard deviation of the Gaussian weight prior, and the trial weights used to score candidates.
_WEIGHT_SCALE = 10.0
_TRIAL_WEIGHTS = (0.5, 1, 2, 4, 8, 16)
_WEIGHT_PRUNING_THRESHOLD = 0.05
_MAX_STEP = 1.0
_MAX_PASSES = 200
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingData:
    """Per-example `toxic` labels, plus each entry's matching `examples` and match `rates`."""

    toxic: np.ndarray
    examples: RaggedArray
    rates: RaggedArray


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_weights(
    entries: Sequence[str], data: TrainingData
) -> tuple[dict[str, float], float]:
    """Fit the model and return the weights of the selected entries and the bias.

    Uses forward selection. Each round adds the entry with the highest gain if it exceeds the noise
    threshold, and any others that exceed twice the threshold. Among a stem and the entries it
    covers, only the best is selected.
    """
    model = _LogisticModel(data)
    min_gain = np.log1p(min(len(entries), len(data.toxic)))
    selected = []
    while True:
        model.refit(selected)
        gains, n_selected = model.gains(), len(selected)
        for candidate in np.argsort(-gains, kind="stable"):
            if gains[candidate] <= min_gain * (1 if len(selected) == n_selected else 2):
                break
            if not any(
                _entries_overlap(entries[candidate], entries[other])
                for other in selected
            ):
                selected.append(candidate)
        if len(selected) == n_selected:
            retained = [
                i for i in selected if model.weights[i] > _WEIGHT_PRUNING_THRESHOLD
            ]
            return {entries[i]: float(model.weights[i]) for i in retained}, model.bias


def _entries_overlap(left: str, right: str) -> bool:
    def covers(stem: str, entry: str) -> bool:
        return stem.endswith(STEM_WILDCARD) and entry.startswith(stem[:-1])

    return left == right or covers(left, right) or covers(right, left)


class _LogisticModel:
    def __init__(self, data: TrainingData) -> None:
        self._evidence = data
        self._columns = list(zip(data.examples, data.rates))
        self._log_odds = np.zeros(len(data.toxic))
        self.weights = np.zeros(len(self._columns))
        self.bias = 0.0

    def gains(self) -> np.ndarray:
        """Estimate the loss reduction from adding each entry on its own."""
        examples = self._evidence.examples
        rates = self._evidence.rates.values
        signs = np.where(self._evidence.toxic, -1, 1)[examples.values]
        log_odds = self._log_odds[examples.values]
        entry_ids = examples.owners

        def loss(weight: float) -> np.ndarray:
            losses = np.logaddexp(0, signs * (log_odds + weight * rates))
            return (
                np.bincount(entry_ids, losses, len(examples))
                + (weight / _WEIGHT_SCALE) ** 2 / 2
            )

        return loss(0) - np.min([loss(weight) for weight in _TRIAL_WEIGHTS], axis=0)

    def refit(self, selected: Sequence[int]) -> None:
        """Run coordinate descent with damped Newton steps. The model is usable after every step."""
        for _ in range(_MAX_PASSES):
            steps = [self._improve_bias(), *map(self._improve_weight, selected)]
            if np.abs(steps).max() < _CONVERGENCE_TOLERANCE:
                return

    def _improve_bias(self) -> float:
        """Update the bias. One pseudo-example per class, with no matches, keeps it finite."""
        probs = logistic(np.append(self._log_odds, [self.bias] * 2))
        step = _clipped_newton_step(
            self._evidence.toxic.sum() + 1 - probs.sum(), probs @ (1 - probs)
        )
        self.bias += step
        self._log_odds += step
        return step

    def _improve_weight(self, entry_index: int) -> float:
        (examples, rates), weight = (
            self._columns[entry_index],
            self.weights[entry_index],
        )
        probs = logistic(self._log_odds[examples])
        l2_penalty = _WEIGHT_SCALE**-2
        gradient = (
            rates @ (self._evidence.toxic[examples] - probs) - l2_penalty * weight
        )
        step = max(
            _clipped_newton_step(
                gradient, rates**2 @ (probs * (1 - probs)) + l2_penalty
            ),
            -weight,
        )
        self.weights[entry_index] += step
        self._log_odds[examples] += step * rates
        return step


def _clipped_newton_step(gradient: float, hessian: float) -> float:
    return float(max(-_MAX_STEP, min(gradient / hessian, _MAX_STEP)))
