"""Learn a decision list of threshold rules by sequential covering, using Spark aggregates over all examples.

Each rule is grown on two thirds of the examples by adding the condition with the highest FOIL gain, and
pruned on the remaining third (Fürnkranz and Widmer, "Incremental reduced error pruning", 1994). The
examples it covers are then removed, and the next rule is learned from the rest. Only histograms,
whose size is independent of the number of examples, are collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lagline.session import cached

# Features are non-negative; values up to this one all fall into the lowest bin.
_MIN_BIN_VALUE = 1e-6


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self) -> Column:
        return reduce(
            operator.and_,
            (condition.holds() for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    split_key: Column,
    *,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn rules that match the examples whose `target` is true. Rows with a null feature or target are dropped.

    A hash of `split_key` assigns each example to the growing or the pruning set. Learning stops at the first
    rule with fewer than `min_support` true positives, a precision below `min_precision`, or a precision of
    at most 0.5 on the pruning set. Ties in gain are broken by the wider gap between feature values.
    """
    in_pruning_set = F.pmod(F.xxhash64(split_key), F.lit(3)) == 0
    rules: list[Rule] = []
    with cached(
        examples.select(
            *feature_cols, target.alias("_target"), in_pruning_set.alias("_prune")
        ).dropna()
    ) as labelled:
        while len(rules) < max_rules:
            uncovered = labelled.filter(first_match(rules).isNull())
            grown_rule = _grow_rule(
                uncovered.filter(~F.col("_prune")), feature_cols, max_conditions
            )
            rule = (
                _prune_rule(uncovered, grown_rule, min_support, min_precision)
                if grown_rule.conditions
                else None
            )
            if rule is None:
                break
            rules.append(rule)
    return rules


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule(())
    while len(rule.conditions) < max_conditions:
        histograms = groupby(
            _compute_histograms(examples.filter(rule.holds()), feature_cols),
            operator.itemgetter("statistic"),
        )
        candidates = [
            candidate
            for i, bins in histograms
            for candidate in _candidate_conditions(feature_cols[i], list(bins))
        ]
        if not candidates:
            break
        _, condition, false_positives = max(candidates, key=operator.itemgetter(0))
        rule = Rule((*rule.conditions, condition))
        if not false_positives:
            break
    return rule


def _compute_histograms(examples: DataFrame, feature_cols: Sequence[str]) -> list[Row]:
    """Count both classes per feature and bin. Values are rounded up to two significant digits: `digits * 10**power`."""
    values = F.array(
        *(
            F.greatest(F.col(name).cast("double"), F.lit(_MIN_BIN_VALUE))
            for name in feature_cols
        )
    )
    power = F.ceil(F.log10("value")) - 2
    digits = F.ceil(F.col("value") / F.pow(10.0, power))
    return sorted(
        examples.select("_target", F.posexplode(values).alias("statistic", "value"))
        .groupBy("statistic", power.alias("power"), digits.alias("digits"))
        .agg(
            F.count_if("_target").alias("right"),
            F.count_if(~F.col("_target")).alias("wrong"),
        )
        .collect()
    )


def _candidate_conditions(
    feature_col: str, bins: list[Row]
) -> Iterator[tuple[tuple[float, float], Condition, int]]:
    """Yield ((gain, gap), condition, remaining false positives) for each condition that improves precision."""
    total_pos = sum(row.right for row in bins)
    total_neg = sum(row.wrong for row in bins)
    pos_below = neg_below = 0
    for lower, upper in pairwise(bins):
        pos_below = pos_below + lower.right
        neg_below = neg_below + lower.wrong
        low = lower.digits * 10.0**lower.power
        high = (upper.digits - 1) * 10.0**upper.power
        threshold = float(f"{(low + high) / 2:.3g}")
        sides = (
            (False, pos_below, neg_below),
            (True, total_pos - pos_below, total_neg - neg_below),
        )
        for above, n_pos, n_neg in sides:
            if n_pos * total_neg > n_neg * total_pos:
                gain = n_pos * math.log2(
                    n_pos / (n_pos + n_neg) * (total_pos + total_neg) / total_pos
                )
                yield (gain, high / low), Condition(
                    feature_col, above, threshold
                ), n_neg


def _prune_rule(
    examples: DataFrame, grown_rule: Rule, min_support: int, min_precision: float
) -> Rule | None:
    """Return the shortest rule prefix that has the best pruning-set precision and meets the thresholds, or None.

    Precisions within one standard error of the best are treated as equal.
    """
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    target = F.col("_target")
    in_pruning_set = F.col("_prune")
    subsets = (in_pruning_set & target, in_pruning_set, target, F.lit(True))
    counts = examples.agg(
        *(
            F.array(*(F.count_if(rule.holds() & subset) for subset in subsets))
            for rule in prefixes
        )
    ).first()
    precisions = [
        (holdout_pos + 1) / (holdout_covered + 2)
        for holdout_pos, holdout_covered, _, _ in counts
    ]
    best = max(precisions)
    std_error = math.sqrt(best * (1 - best) / (counts[precisions.index(best)][1] + 2))
    for rule, precision, (_, _, n_pos, n_covered) in zip(prefixes, precisions, counts):
        if (
            precision >= best - std_error
            and precision > 0.5
            and n_pos >= max(min_support, min_precision * n_covered)
        ):
            return rule
    return None
