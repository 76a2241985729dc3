"""Random and time-based train/validation splits with exact sizes.

Random splits compute a seeded hash per row and find the hash values at the split boundaries. Rows are then assigned
by comparison with constants, which needs no shuffle and is deterministic across storage orders and task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_date, when

from tablecast.functions.numeric import seeded_hash
from tablecast.operators.quantiles import values_at_ranks
from tablecast.operators.series import WHOLE_SERIES_FRAME, Panel
from tablecast.runtime import SEED

TEST_FRACTION = Fraction(1, 5)
FOLDS = 5

SplitSizes = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def random_split(
    df: DataFrame,
    key: str,
    label: str | None = None,
    test_fraction: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign exactly ``ceil(test_fraction * n)`` rows to 'test' and the rest to 'train'. ``key`` must be unique.

    If an integer ``label`` column is given, the split is stratified by class using the largest remainder method.
    """

    def get_split_sizes(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(class_counts.values())
        test_size = math.ceil(Fraction(str(test_fraction)) * total)
        test_counts = {
            group: test_size * size // total for group, size in class_counts.items()
        }
        by_remainder = sorted(
            class_counts,
            key=lambda group: (-(test_size * class_counts[group] % total), group),
        )
        for group in by_remainder[: test_size - sum(test_counts.values())]:
            test_counts[group] += 1
        return {
            group: [test_count, class_counts[group] - test_count]
            for group, test_count in test_counts.items()
        }

    split_id = _assign_splits(
        df, seeded_hash(key, seed, "split"), label, get_split_sizes
    )
    return when(split_id == 1, "test").when(split_id == 2, "train")


def stratified_folds(
    df: DataFrame, key: str, label: str, folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign each row a 1-based fold number. Fold sizes differ by at most one, overall and within each class."""

    def get_fold_sizes(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        offset, fold_sizes = 0, {}
        for group, size in sorted(class_counts.items()):
            fold_sizes[group] = [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
            offset += size
        return fold_sizes

    return _assign_splits(df, seeded_hash(key, seed, "folds"), label, get_fold_sizes)


def _assign_splits(
    df: DataFrame, row_hash: Column, label: str | None, size_fn: SplitSizes
) -> Column:
    """Return a 1-based split number, ordering each class by ``row_hash`` and taking split sizes from ``size_fn``."""
    group = col(label) if label else lit(0)
    boundary_ranks = {}

    def select_boundary_ranks(counts: Mapping[int, int]) -> list[tuple[int, int]]:
        boundary_ranks.update(
            {
                class_id: list(accumulate(sizes[:-1]))
                for class_id, sizes in size_fn(counts).items()
            }
        )
        return [
            (class_id, rank)
            for class_id, ranks in boundary_ranks.items()
            for rank in ranks
            if rank
        ]

    boundary_hashes = values_at_ranks(
        df.select(group.alias("group"), row_hash.alias("value")), select_boundary_ranks
    )
    split_id = lit(None).cast("int")
    for class_id, ranks in boundary_ranks.items():
        above_boundary = (
            (row_hash > boundary_hashes[class_id, rank]).cast("int") if rank else 1
            for rank in ranks
        )
        split_id = when(group == class_id, sum(above_boundary, lit(1))).otherwise(
            split_id
        )
    return split_id


def series_holdout(panel: Panel, test_fraction: Fraction = TEST_FRACTION) -> Column:
    """Assign the first ``floor((1 - test_fraction) * n)`` rows of each series to 'train' and the rest to 'holdout'."""
    train_frac = 1 - test_fraction
    row_num = f"bigint(row_number() {panel.over()})"
    size = f"count(*) {panel.over(WHOLE_SERIES_FRAME)}"
    return expr(
        f"IF({row_num} * {train_frac.denominator} <= {size} * {train_frac.numerator}, 'train', 'holdout')"
    )


def series_folds(panel: Panel, folds: int = FOLDS) -> Column:
    """Assign each row a validation fold for expanding-window cross-validation within its series.

    The last ``folds`` blocks of ``n div (folds + 1)`` rows are numbered from 1, and each fold trains on all preceding
    rows. Rows before the first fold get 0. Series too short for one row per fold get null.
    """
    size = f"count(*) {panel.over(WHOLE_SERIES_FRAME)}"
    remaining_rows = f"({size} - row_number() {panel.over()})"
    fold = f"greatest({folds} - {remaining_rows} div ({size} div {folds + 1}), 0)"
    return expr(f"int(IF({size} > {folds}, {fold}, NULL))")


@dataclass(frozen=True)
class DateSplitter:
    """Split a panel at cutoff dates shared by all series.

    Shared cutoffs prevent look-ahead leakage across series. The distinct dates are stored as days since the Unix
    epoch, so the list grows with the time span rather than the row count.
    """

    date: str
    days: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, date: str) -> Self:
        return cls(
            date,
            sorted(day for (day,) in df.select(unix_date(date)).distinct().collect()),
        )

    def training_part(self, test_fraction: Fraction = TEST_FRACTION) -> Self:
        """Return a splitter over the earliest ``floor((1 - test_fraction) * D)`` of the D dates."""
        return replace(
            self, days=self.days[: math.floor((1 - test_fraction) * len(self.days))]
        )

    def covers(self) -> Column:
        """Return a predicate matching rows dated on or before this splitter's last date."""
        return unix_date(self.date) <= self.days[-1] if self.days else lit(False)

    def has_folds(self, folds: int = FOLDS) -> bool:
        return len(self.days) > folds

    def fold(self, folds: int = FOLDS) -> Column:
        """Assign folds like :func:`series_folds`, but over the shared dates instead of each series' rows."""
        if not self.has_folds(folds):
            return lit(None).cast("int")
        fold_size = len(self.days) // (folds + 1)
        start_days = (
            self.days[-folds_from_end * fold_size]
            for folds_from_end in range(1, folds + 1)
        )
        return sum(
            (unix_date(self.date) >= start_day).cast("int") for start_day in start_days
        )
