"""Interpretable quality rules: an ordered list of threshold conjunctions, learned by sequential covering.

Each rule is grown on two thirds of the examples by information gain and pruned on the remaining third, as in
Cohen, "Fast Effective Rule Induction" (1995). The examples it covers are removed and the next rule is learned
from the rest. Counts are computed with Spark aggregations, and the list is evaluated as a single ``CASE WHEN``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    posexplode,
    when,
)

from panelcast.llm.sampling import MAX_EXAMPLES, hash_uniform, sample_labelled_features
from panelcast.llm.text_stats import (
    FEATURES,
    Condition,
    all_of,
    format_conditions,
    compute_text_stats,
)
from panelcast.workspace import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROW_SET_FRACTION = 2 / 3
# Resolution of the log-scale histograms. Candidate thresholds lie between bins, which bounds the rows collected per step.
BINS_PER_DOUBLING = 32

Rule = tuple[Condition, ...]

logger = logging.getLogger(__name__)


def fails_base_filter() -> Column:
    """Flag documents that are too short or mostly repeated words. Applied before the learned rules."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A document is kept if it passes the base filter and matches no rule.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts fail the base filter.
    """

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return the description of the first rule matching a row's text statistics, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(all_of(rule), format_conditions(rule))
        return case_expr

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text statistics, ``base_failed``, ``rejected_by`` (the matching rule, if any) and ``kept``."""
        return (
            self._with_verdicts(compute_text_stats(docs, "doc_id"))
            .select("row.doc_id", "*")
            .drop("row")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that pass. Preserves the schema and requires no shuffle."""
        return (
            self._with_verdicts(compute_text_stats(docs, "*"))
            .filter("kept")
            .select("row.*")
        )

    def _with_verdicts(self, text_stats: DataFrame) -> DataFrame:
        return (
            text_stats.withColumn("base_failed", fails_base_filter())
            .withColumn("rejected_by", when(~col("base_failed"), self.first_match()))
            .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
        )


def fit_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules from the documents that pass the base filter. The list is empty if there are no bad examples.

    Args:
        labels: ``doc_id`` and ``quality``, which is 0 for a document to reject and 1 for one to keep.
        max_examples: Maximum number of labelled documents to sample for training.
        max_rules, max_conditions: Limits that keep the list and each rule readable. Reaching either logs a warning.
        min_support, min_precision: Training stops at the first rule that covers fewer than ``min_support`` bad
            examples or whose precision is below ``min_precision``.
    """
    remaining = checkpointed(
        sample_labelled_features(docs, labels, max_examples)
        .filter(~fails_base_filter())
        .select(
            "good",
            (hash_uniform("doc_id", lit("grow")) < GROW_SET_FRACTION).alias("growing"),
            *FEATURES,
        )
    )
    rules: list[Rule] = []
    while len(rules) < max_rules and (
        unpruned_rule := _grow_rule(remaining.filter("growing"), max_conditions)
    ):
        rule, n_bad, n_covered = _prune_rule(remaining, unpruned_rule)
        if n_bad < max(min_support, min_precision * n_covered):
            break
        rules.append(rule)
        remaining = remaining.filter(~all_of(rule))
    if len(rules) == max_rules or max_conditions in map(len, rules):
        logger.warning(
            "learning reached its bound of %d rules or of %d conditions",
            max_rules,
            max_conditions,
        )
    return DecisionList(tuple(rules))


class _Refinement(NamedTuple):
    """A candidate condition to add to a rule, ranked by information gain, then by the margin around its threshold."""

    gain: float
    margin: float
    condition: Condition
    is_pure: bool


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    """Greedily add conditions until the rule covers only bad examples or no condition has positive gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        best = max(
            _candidate_refinements(_compute_histograms(examples.filter(all_of(rule)))),
            default=None,
        )
        if best is None or best.gain <= 0:
            break
        rule += (best.condition,)
        if best.is_pure:
            break
    return rule


def _compute_histograms(examples: DataFrame) -> list[Row]:
    """Collect the min and max value and the total and bad example counts, sorted by feature and bin."""
    values = examples.select(
        "good", posexplode(array(*FEATURES)).alias("feature", "value")
    )
    bins = values.groupBy("feature", floor(log2("value") * BINS_PER_DOUBLING)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("n"),
        count_if(~col("good")).alias("n_bad"),
    )
    return sorted(bins.select("feature", "low", "high", "n", "n_bad").collect())


def _candidate_refinements(histograms: Sequence[Row]) -> Iterator[_Refinement]:
    for feature, group in groupby(histograms, lambda row: row.feature):
        bins = list(group)
        total = sum(row.n for row in bins)
        total_bad = sum(row.n_bad for row in bins)
        n_below = n_bad_below = 0
        for lower, upper in pairwise(bins):
            n_below = n_below + lower.n
            n_bad_below = n_bad_below + lower.n_bad
            for above, n, n_bad in (
                (False, n_below, n_bad_below),
                (True, total - n_below, total_bad - n_bad_below),
            ):
                if n_bad:
                    gain = n_bad * math.log2((n_bad * total) / (n * total_bad))
                    condition = Condition(
                        FEATURES[feature], above, (lower.high + upper.low) / 2
                    )
                    yield _Refinement(
                        gain, 1 - lower.high / upper.low, condition, n_bad == n
                    )


def _prune_rule(examples: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Return the most accurate rule prefix on the pruning set, breaking ties on all examples, then by shortest length.

    Also returns the number of bad examples and the total number of examples that the prefix covers.
    """
    prefix_matches = array(
        *(all_of(rule[: last_index + 1]) for last_index in range(len(rule)))
    )
    example_score = when(col("good"), -1).otherwise(1)
    prefix_stats = (
        examples.select(
            "good", "growing", posexplode(prefix_matches).alias("last", "covered")
        )
        .filter("covered")
        .groupBy("last")
        .agg(
            F.sum(when(col("growing"), 0).otherwise(example_score)).alias(
                "pruning_merit"
            ),
            F.sum(example_score).alias("merit"),
            count_if(~col("good")).alias("n_bad"),
            count("*").alias("n"),
        )
    )
    best = max(
        prefix_stats.collect(),
        key=lambda row: (row.pruning_merit, row.merit, -row.last),
    )
    return rule[: best.last + 1], best.n_bad, best.n
