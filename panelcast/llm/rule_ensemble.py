"""A quality classifier built from a sparse weighted sum of interpretable rules (RuleFit).

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every root-to-node path in a set of
shallow boosted trees is a candidate rule, and a logistic regression with a lasso penalty selects a few of them. The
model is fitted on a bounded sample of text statistics and scores the corpus as one native column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from panelcast.llm.lasso import fit_lasso_logistic, sigmoid
from panelcast.llm.sampling import MAX_EXAMPLES, sample_labelled_features
from panelcast.llm.text_stats import (
    FEATURES,
    Condition,
    all_of,
    format_conditions,
    compute_text_stats,
)

KEEP_THRESHOLD = 0.7

Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for rule generation and selection.

    Attributes:
        max_examples: Maximum number of labelled documents in the training sample.
        trees, depth, rate, min_leaf: Number of boosted trees, maximum depth, learning rate and minimum leaf size.
            ``depth`` is also the maximum rule length.
        tree_share: Fraction of examples and features subsampled for each tree, which diversifies the rules.
        penalty: Lasso penalty on the mean log loss. Higher values select fewer rules.
    """

    max_examples: int = MAX_EXAMPLES
    trees: int = 60
    depth: int = 3
    rate: float = 0.5
    min_leaf: int = 2
    tree_share: float = 0.6
    penalty: float = 5e-4
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model. The log odds of good quality are ``intercept`` plus the weights of all matching rules.

    A row's score depends only on its text, not on its id. Null text is scored as an empty string.
    """

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self) -> Column:
        """Return a column expression for the probability of good quality, given the text statistics columns."""
        terms = (
            when(all_of(rule), weight).otherwise(0.0) for rule, weight in self.rules
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for each document."""
        return compute_text_stats(docs, "doc_id").select(
            "row.doc_id", self.probability().alias("score")
        )

    def keep(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``. Preserves the columns and does not shuffle."""
        return (
            compute_text_stats(docs, "*")
            .filter(self.probability() >= threshold)
            .select("row.*")
        )

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {format_conditions(rule)}" for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings = EnsembleSettings()
) -> RuleEnsemble:
    """Fit the ensemble to ``labels``, which has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    examples = (
        sample_labelled_features(docs, labels, settings.max_examples)
        .select("good", *FEATURES)
        .toArrow()
    )
    features = np.column_stack(
        [examples[name].to_numpy().astype(float) for name in FEATURES]
    )
    return fit_from_features(
        features, examples["good"].to_numpy().astype(float), settings
    )


def fit_from_features(
    features: np.ndarray, labels: np.ndarray, settings: EnsembleSettings
) -> RuleEnsemble:
    """Fit the ensemble to a matrix with one row of ``FEATURES`` per example.

    Unless both classes are present, the model has no rules and returns a constant score: 0.12 if there are only
    negative examples, otherwise 0.88, so that the filter keeps documents when it has no evidence against them.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(2.0 if labels.all() else -2.0, ())
    # Deduplicate rules that split the examples identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(_tree_paths(features, labels, settings), key=len):
        matches = _matches_rule(features, rule)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design_matrix = np.array(
        [_matches_rule(features, rule) for rule in rules], bool
    ).reshape(len(rules), len(labels))
    intercept, weights = fit_lasso_logistic(design_matrix, labels, settings.penalty)
    selected = [
        (rules[i], float(weights[i]))
        for i in np.argsort(-np.abs(weights), kind="stable")
        if weights[i]
    ]
    return RuleEnsemble(intercept, tuple(selected))


def _matches_rule(features: np.ndarray, rule: Rule) -> np.ndarray:
    return np.all(
        [
            (features[:, FEATURES.index(c.feature)] > c.threshold) == c.above
            for c in rule
        ],
        axis=0,
    )


def _tree_paths(
    features: np.ndarray, labels: np.ndarray, settings: EnsembleSettings
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the log loss and yield the path to each non-root node."""
    rng = np.random.default_rng(settings.seed)
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(settings.trees):
        residuals = labels - sigmoid(log_odds)
        columns = rng.permutation(len(FEATURES))[
            : max(1, round(settings.tree_share * len(FEATURES)))
        ]
        stack = [((), np.flatnonzero(rng.random(len(labels)) < settings.tree_share))]
        while stack:
            path, rows = stack.pop()
            can_split = len(path) < settings.depth
            split = can_split and _best_split(
                features[np.ix_(rows, columns)], residuals[rows], settings.min_leaf
            )
            if split:
                column, threshold = columns[split[0]], split[1]
                for above in (False, True):
                    child_path = (*path, Condition(FEATURES[column], above, threshold))
                    stack.append(
                        (
                            child_path,
                            rows[(features[rows, column] > threshold) == above],
                        )
                    )
                    yield child_path
            elif path:
                log_odds[_matches_rule(features, path)] += (
                    settings.rate * residuals[rows].mean()
                )


def _best_split(
    values: np.ndarray, residuals: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the column and threshold that most reduce the residual variance.

    Returns ``None`` if the node is too small, contains a single class, or has no split with a positive gain.
    """
    n = len(residuals)
    if n < 2 * min_leaf or np.ptp(np.sign(residuals)) == 0:
        return None
    order = np.argsort(values, axis=0, kind="stable")
    sorted_values = np.take_along_axis(values, order, axis=0)
    n_left = np.arange(1, n)[:, None]
    gains = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1] ** 2 / (
        n_left * (n - n_left)
    )
    gains *= (sorted_values[:-1] < sorted_values[1:]) & (
        np.minimum(n_left, n - n_left) >= min_leaf
    )
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (int(column), float(sorted_values[row : row + 2, column].mean()))
        if gains.max() > 0
        else None
    )
