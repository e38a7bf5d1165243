"""Decision lists learned by sequential covering with reduced-error pruning (Fuernkranz and Widmer 1994).

Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining third. The
examples it covers are then removed. The result is a plain ``CASE`` expression that is easy to read and edit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MIN_PRECISION = 0.7
MIN_SUPPORT = 2


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if ``above`` is set, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules, each a conjunction of conditions. Rows that match no rule are accepted."""

    rules: Sequence[Sequence[Condition]]

    def first_match(self) -> Column:
        """Return a column with the text of the first rule that each row matches, or null if none matches."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def _coverage_mask(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.all(
        [condition.holds(examples[condition.statistic]) for condition in rule], axis=0
    )


def _find_best_splits(
    statistic: str, examples: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield ``(information gain, normalized margin, condition)`` for the best split in each direction."""
    values, value_indices = np.unique(examples[statistic], return_inverse=True)
    if len(values) < 2:
        return
    is_bad = examples["bad"]
    cum_rows = np.bincount(value_indices).cumsum()[:-1]
    cum_bad = np.bincount(value_indices, is_bad).cumsum()[:-1]
    for above, n_covered, n_bad in (
        (False, cum_rows, cum_bad),
        (True, len(is_bad) - cum_rows, is_bad.sum() - cum_bad),
    ):
        gains = n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = values[gains.argmax() :][:2]
        yield gains.max(), (high - low) / np.ptp(values), Condition(
            statistic, above, float((low + high) / 2)
        )


def _grow_rule(statistics: Sequence[str], examples: np.ndarray) -> list[Condition]:
    rule = []
    while examples["bad"].any() and not examples["bad"].all():
        gain, _, condition = max(
            (
                split
                for name in statistics
                for split in _find_best_splits(name, examples)
            ),
            default=(0, 0, None),
        )
        if gain <= 0 or (covered := _coverage_mask([condition], examples)).all():
            break
        rule.append(condition)
        examples = examples[covered]
    return rule


def _prune_rule(rule: list[Condition], examples: np.ndarray) -> list[Condition]:
    """Return the rule prefix with the highest accuracy on the holdout examples, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: np.where(examples["bad"], 1, -1)[
            _coverage_mask(prefix, examples)
        ].sum(),
    )


def _meets_min_precision(
    rule: list[Condition], examples: np.ndarray, min_precision: float
) -> bool:
    is_bad = examples["bad"][_coverage_mask(rule, examples)]
    return is_bad.sum() >= min_precision * len(is_bad)


def learn_decision_list(
    statistics: Sequence[str],
    rows: Sequence[tuple],
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn a decision list from rows of the named statistics followed by a boolean label (true for bad examples).

    Training stops at the first rule that covers fewer than ``MIN_SUPPORT`` examples, or whose precision is below
    ``min_precision`` on either all remaining examples or the holdout set. Ties in gain go to the split with the
    wider margin. The result is independent of row order. No rules are learned unless both classes are present.
    """
    examples = np.sort(
        np.array(rows, [*((name, float) for name in statistics), ("bad", bool)])
    )
    examples = np.random.default_rng(0).permutation(examples)
    rules = []
    while True:
        holdout_indices = np.argsort(examples["bad"], kind="stable")[2::3]
        if not (rule := _grow_rule(statistics, np.delete(examples, holdout_indices))):
            break
        rule = _prune_rule(rule, examples[holdout_indices])
        covered = _coverage_mask(rule, examples)
        eval_sets = (examples, examples[holdout_indices])
        if covered.sum() < MIN_SUPPORT or not all(
            _meets_min_precision(rule, eval_set, min_precision)
            for eval_set in eval_sets
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
    return DecisionList(rules)
