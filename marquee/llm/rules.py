"""Learned decision lists: readable threshold rules that reject poor texts.

Sequential covering: a rule is grown condition by condition on two thirds of the
labelled rows, cut back on the other third, and kept if it is right more often
than not there. The rows it covers are then set aside and the next rule is grown.
The list becomes one ordered conditional expression, evaluated inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.statistics import COUNTS, labelled_statistics, share, shares

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.cut if self.above else values <= self.cut

    def expression(self) -> Column:
        value = share(self.feature)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return reduce(and_, [c.holds(rows) for c in rule], np.ones(len(rows), dtype=bool))


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, cuts: int) -> Condition | None:
    """The condition that gains most information about bad rows, weighted by those it keeps."""
    before, best, found = np.log2(bad.mean()), 1e-9, None
    for feature in rows.columns:
        values = rows[feature].to_numpy()
        for cut in np.unique(np.quantile(values, np.linspace(0, 1, cuts), method="lower")):
            high = values > cut
            for above, chosen in ((True, high), (False, ~high)):
                n = (bad & chosen).sum()
                gain = n * (np.log2(n / chosen.sum()) - before) if n else 0
                if gain > best:
                    best, found = gain, Condition(feature, above, float(cut))
    return found


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
                cuts: int = 40) -> list[list[Condition]]:
    """Rules that cover ``bad`` rows, in the order they were learned; none without bad rows."""
    rules, growing = [], np.random.default_rng(0).random(len(rows)) < 2 / 3
    left = np.ones(len(rows), dtype=bool)
    while len(rules) < max_rules and (left & growing & bad).any():
        grow, rule = left & growing, []
        while len(rule) < max_conditions and not bad[grow].all():
            condition = _best_condition(rows[grow], bad[grow], cuts)
            if condition is None:
                break
            rule.append(condition)
            grow = grow & condition.holds(rows)
        if not rule:
            break
        check = left & ~growing

        def worth(conditions: list[Condition]) -> float:
            hit = check & _covered(conditions, rows)
            return (bad[hit].sum() - (~bad[hit]).sum()) / max(1, hit.sum())

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)
        if worth(rule) <= 0:
            break
        rules.append(rule)
        left &= ~_covered(rule, rows)
    return rules


def train_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> list[list[Condition]]:
    """Rules for label 0, from about ``max_rows`` of the labelled ``docs``."""
    rows = labelled_statistics(docs, labels, label, max_rows)
    return learn_rules(shares(rows[COUNTS]), rows["label"].to_numpy() == 0)


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """The first rule that rejects a row, as text; null if none does. Reads the statistics columns."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(reduce(and_, [c.expression() for c in rule]),
                         F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict
