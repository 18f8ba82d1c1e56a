"""Train a linear classifier on positive and unlabelled (PU) examples with the non-negative risk of Kiryo et al. (2017).

An unlabelled example is positive with probability `prior`. The loss on the negatives is therefore the
loss on all unlabelled examples minus `prior` times the loss on the positives, with both treated as
negatives:

    risk = prior * loss(positives, +1) + max(0, loss(unlabelled, -1) - prior * loss(positives, -1))

A classifier that overfits its positives drives this difference below zero, which is impossible for a
true loss. The estimate is clipped at zero, and training then takes a gradient ascent step on that term.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.word_features import Presence

INITIAL_STEP_SIZE = 0.2
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow. This is also the loss for a negative example's margin."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class PURisk:
    """The non-negative PU risk of a linear model whose `parameters` are one weight per feature followed by the bias."""

    positives: Presence
    unlabelled: Presence
    prior: float

    def parts(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class risk and the unclipped negative-class risk, and the gradient of each."""
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            _mean_score_and_gradient(examples, parameters)
            for examples in (self.positives, self.unlabelled)
        )
        risks = (
            self.prior * (1 - positive_score),
            unlabelled_score - self.prior * positive_score,
        )
        return np.array(risks), np.array(
            [-self.prior * positive_grad, unlabelled_grad - self.prior * positive_grad]
        )

    def minimiser(
        self, n_features: int, l1_strength: float, n_steps: int
    ) -> np.ndarray:
        """Return the parameters after `n_steps` of Adam, with the step size decaying linearly to zero.

        Weights are constrained to be non-negative. The L1 penalty is `l1_strength` times the sampling
        error of the positive-class risk.
        """
        penalty = np.append(
            np.full(
                n_features, l1_strength * self.prior / np.sqrt(self.positives.n_rows)
            ),
            0,
        )
        parameters = np.append(
            np.zeros(n_features), np.log(self.prior / (1 - self.prior))
        )
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for step in range(1, n_steps + 1):
            (_, negative_risk), gradients = self.parts(parameters)
            gradient = (
                gradients.sum(axis=0) if negative_risk >= 0 else -gradients[1]
            ) + penalty
            first_moment += (
                (gradient - first_moment) * (1 - MEAN_DECAY) / (1 - MEAN_DECAY**step)
            )
            second_moment += (
                (gradient**2 - second_moment)
                * (1 - SQUARE_DECAY)
                / (1 - SQUARE_DECAY**step)
            )
            parameters -= (
                INITIAL_STEP_SIZE
                * (1 - step / n_steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-12)
            )
            parameters[:-1] = np.maximum(parameters[:-1], 0)
        return parameters


def _mean_score_and_gradient(
    examples: Presence, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(examples.row_sums(parameters) + parameters[-1])
    margin_grads = scores * (1 - scores) / len(scores)
    return scores.mean(), np.append(
        examples.column_sums(margin_grads, len(parameters) - 1), margin_grads.sum()
    )
