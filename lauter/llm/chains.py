"""Classifier chains of sparse logistic models (Read et al., ECML 2009), fitted on a sample in memory."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lauter.llm.arrays import prefix_sums

MAX_TERMS = 1024
# Minimum likelihood-ratio (G-test) statistic for a term to be selected as a feature; 10.8 corresponds to p = 0.001.
MIN_EVIDENCE = 10.8
L1_PENALTY, L2_PENALTY = 0.1, 0.1
NUM_SWEEPS = 30


@dataclass(frozen=True)
class TermOccurrences:
    """Sparse binary document-term matrix with ``n_texts`` rows, stored as distinct ``(texts[i], terms[i])`` pairs."""

    texts: np.ndarray
    terms: np.ndarray
    n_texts: int


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, with weights for sorted ``terms`` and preceding categories' probabilities."""

    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(
        self, occurrences: TermOccurrences, previous_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the probability of this category for each text."""
        in_vocabulary = np.isin(occurrences.terms, self.terms)
        weights = self.term_weights[
            np.searchsorted(self.terms, occurrences.terms[in_vocabulary])
        ]
        term_scores = np.bincount(
            occurrences.texts[in_vocabulary], weights, occurrences.n_texts
        )
        return _sigmoid(self.bias + term_scores + previous_probs @ self.earlier_weights)


def predict_chain_probabilities(
    classifiers: Sequence[CategoryClassifier], occurrences: TermOccurrences
) -> np.ndarray:
    """Return a text-by-category probability matrix, predicting each column from the terms and preceding columns."""
    probabilities = np.empty((occurrences.n_texts, len(classifiers)))
    for i, classifier in enumerate(classifiers):
        probabilities[:, i] = classifier.probabilities(
            occurrences, probabilities[:, :i]
        )
    return probabilities


def fit_chain(
    occurrences: TermOccurrences, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[CategoryClassifier], np.ndarray]:
    """Fit one classifier per column of ``labels`` (NaN is unlabelled); also return their out-of-fold probabilities.

    Each classifier is trained on the out-of-fold probabilities of the preceding ones, which match the accuracy of
    its inputs at inference time. In-sample probabilities would make it overweight those inputs.
    """
    index = _InvertedIndex(occurrences)
    classifiers = []
    oof_probs = np.empty(labels.shape)
    for i, truth in enumerate(labels.T):
        previous_probs = oof_probs[:, :i]
        is_labelled = ~np.isnan(truth)
        for fold in np.unique(folds):
            _, logits = _fit_classifier(
                index, previous_probs, truth == 1, is_labelled & (folds != fold)
            )
            oof_probs[folds == fold, i] = _sigmoid(logits[folds == fold])
        classifiers.append(
            _fit_classifier(index, previous_probs, truth == 1, is_labelled)[0]
        )
    return classifiers, oof_probs


def best_threshold(probabilities: np.ndarray, truth: np.ndarray) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, choosing the middle candidate on ties."""
    candidates = _sigmoid(np.linspace(-5, 5, 41))
    error_counts = np.array(
        [np.sum(truth == (probabilities <= threshold)) for threshold in candidates]
    )
    best = candidates[error_counts == error_counts.min()]
    return float(best[len(best) // 2])


class _InvertedIndex:
    """Posting lists for the terms that occur in more than one text."""

    def __init__(self, occurrences: TermOccurrences) -> None:
        pairs = np.sort(occurrences.terms.astype(np.int64) << 32 | occurrences.texts)
        terms, counts = np.unique((pairs >> 32).astype(np.int32), return_counts=True)
        self.texts = pairs[np.repeat(counts > 1, counts)].astype(np.int32)
        self.terms = terms[counts > 1]
        self.offsets = prefix_sums(counts[counts > 1])

    def count(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each term's document frequency among the texts selected by ``text_mask``."""
        return np.diff(prefix_sums(text_mask[self.texts])[self.offsets])

    def texts_with(self, term_index: int) -> np.ndarray:
        """Return the posting list of the term at ``term_index``."""
        return self.texts[self.offsets[term_index] : self.offsets[term_index + 1]]


def _select_discriminative_terms(
    index: _InvertedIndex, positive_mask: np.ndarray, negative_mask: np.ndarray
) -> np.ndarray:
    """Return the indices of the terms most significantly overrepresented in positive texts, best first."""
    doc_freqs = np.array([index.count(positive_mask), index.count(negative_mask)])
    observed = (
        np.array(
            [doc_freqs, [[positive_mask.sum()], [negative_mask.sum()]] - doc_freqs]
        )
        + 1e-9
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    g_scores = (
        2
        * (observed * np.log(observed / expected)).sum(axis=(0, 1))
        * (observed[0, 0] > expected[0, 0])
    )
    significant = np.flatnonzero(g_scores >= MIN_EVIDENCE)
    return significant[np.argsort(-g_scores[significant], kind="stable")[:MAX_TERMS]]


def _fit_classifier(
    index: _InvertedIndex,
    previous_probs: np.ndarray,
    truth: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent; also return its logits for all texts.

    Term weights are constrained to be non-negative, so no amount of harmless text can hide a toxic passage.
    """
    selected = _select_discriminative_terms(
        index, train_mask & truth, train_mask & ~truth
    )
    dense_features = np.column_stack([np.ones(len(truth)), previous_probs])
    term_weights, dense_weights, logits = (
        np.zeros(len(selected)),
        np.zeros(dense_features.shape[1]),
        np.zeros(len(truth)),
    )
    postings = [index.texts_with(term_index) for term_index in selected]
    train_postings = [texts[train_mask[texts]] for texts in postings]
    train_indices = np.flatnonzero(train_mask)

    def newton_step(
        texts: np.ndarray, values: np.ndarray | float, penalty_gradient: float
    ) -> float:
        predicted = _sigmoid(logits[texts])
        gradient = ((predicted - truth[texts]) * values).sum() + penalty_gradient
        hessian = (predicted * (1 - predicted) * values**2).sum() + L2_PENALTY
        return min(1.0, max(-1.0, -gradient / hessian))

    for _ in range(NUM_SWEEPS):
        for i, values in enumerate(dense_features.T):
            step = newton_step(
                train_indices, values[train_indices], L2_PENALTY * dense_weights[i]
            )
            dense_weights[i] += step
            logits += step * values
        for i, weight in enumerate(term_weights):
            if step := max(
                -weight,
                newton_step(train_postings[i], 1.0, L1_PENALTY + L2_PENALTY * weight),
            ):
                term_weights[i] += step
                logits[postings[i]] += step

    active = np.flatnonzero(term_weights)
    active = active[np.argsort(selected[active])]
    return (
        CategoryClassifier(
            index.terms[selected[active]],
            term_weights[active],
            dense_weights[1:],
            float(dense_weights[0]),
        ),
        logits,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
