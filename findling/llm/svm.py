"""Linear support vector machines for small training sets, with one-vs-one multiclass voting."""

import itertools

import numpy as np

_TOLERANCE = 0.01


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to +1/-1 labels and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008). The dual is strictly convex, so the solver always converges.
    Class weights are balanced, so both classes contribute equally to the loss regardless of size.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    diag_penalty = (class_sizes / (cost * len(labels))).tolist()
    hessian_diag = (np.einsum("ij,ij->i", features, features) + diag_penalty).tolist()
    labels, duals, weights = (
        labels.tolist(),
        [0.0] * len(labels),
        np.zeros(features.shape[1], np.float32),
    )
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > _TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * float(features[row] @ weights)
                - 1
                + diag_penalty[row] * duals[row]
            )
            if gradient < 0 or duals[row] > 0:
                step = max(-duals[row], -gradient / hessian_diag[row])
                duals[row] += step
                weights += step * labels[row] * features[row]
                max_gradient = max(max_gradient, abs(gradient))
    return weights


def predict_one_vs_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and that class's minimum margin.

    ``margins`` has one column per class pair, in lexicographic order. The class with the most votes is chosen.
    Ties are broken by the largest minimum margin, then by the lowest class index.
    """
    votes = np.zeros((len(margins), n_classes))
    min_margins = np.full((len(margins), n_classes), np.inf)
    for margin, (first, second) in zip(
        margins.T, itertools.combinations(range(n_classes), 2)
    ):
        for class_index, class_margin in ((first, margin), (second, -margin)):
            votes[:, class_index] += class_margin > 0
            min_margins[:, class_index] = np.minimum(
                min_margins[:, class_index], class_margin
            )
    predictions = np.argmax(votes + np.tanh(min_margins) / 4, axis=1)
    return predictions, min_margins[np.arange(len(margins)), predictions]
