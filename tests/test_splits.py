import math

import pandas as pd
import pytest

from tablecast.operators.series import Panel
from tablecast.operators.splits import (
    DateSplitter,
    random_split,
    series_folds,
    stratified_folds,
)
from tablecast.plans.exams.regression import exam_random_split
from tablecast.plans.loans.sampling import loan_stratified_folds, loan_stratified_split
from tablecast.plans.loans.sql import LOAN_CLASS_WEIGHTS_SQL
from tests.support import query_duckdb_pandas, friday, collect_sorted_rows


def make_labeled_df(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return spark.range(len(labels)).selectExpr(
        "id", f"array({', '.join(map(str, labels))})[id] AS label"
    )


@pytest.mark.parametrize(
    ("class_sizes", "test_rows"),
    [
        ((1,), [1]),
        ((15,), [3]),
        ((5, 5), [1, 1]),
        ((2, 2), [1, 0]),
        ((1, 20), [0, 5]),
        ((7, 11, 13), [2, 2, 3]),
    ],
)
def test_stratified_split_allocates_rows_by_largest_remainder(
    spark, class_sizes, test_rows
):
    df = make_labeled_df(spark, *class_sizes)
    test_labels = [
        row.label
        for row in df.where(random_split(df, "id", "label") == "test").collect()
    ]
    assert [test_labels.count(label) for label in range(len(class_sizes))] == test_rows


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        split = random_split(df, "id", "label", seed=seed)
        fold = stratified_folds(df, "id", "label", seed=seed)
        return collect_sorted_rows(df.select("id", split, fold))

    df = make_labeled_df(spark, 61, 240)
    assert (
        collect_assignments(df, 42)
        == collect_assignments(df.repartition(5), 42)
        != collect_assignments(df, 43)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_loan_split_and_folds_have_exact_sizes(run, request, folder):
    data_dir = request.getfixturevalue(folder)
    labeled_loans = query_duckdb_pandas(data_dir, LOAN_CLASS_WEIGHTS_SQL)
    split = run(loan_stratified_split, data_dir)
    folds = run(loan_stratified_folds, data_dir)
    for result in (split, folds):
        assert sorted(zip(result.loan_id, result.label)) == sorted(
            zip(labeled_loans.loan_id, labeled_loans.label)
        )

    test = split[split.split == "test"]
    assert (
        len(test)
        == math.ceil(len(split) / 5)
        == len(split) - (split.split == "train").sum()
    )
    assert abs(test.label.sum() - len(test) * split.label.mean()) <= 0.5
    fold_sizes = pd.crosstab(folds.fold, folds.label).assign(
        both=lambda counts: counts.sum(axis=1)
    )
    assert list(fold_sizes.index) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max() - fold_sizes.min()).max() <= 1


def test_exam_split_is_not_biased_by_id(run, medium_dir):
    result = run(exam_random_split, medium_dir)
    test = result[result.split == "test"]
    assert len(test) == math.ceil(len(result) / 5)
    assert (test.result_id <= result.result_id.median()).mean() == pytest.approx(
        0.5, abs=0.05
    )


def test_time_series_folds_are_assigned_chronologically(frame):
    df = frame(
        "series INT, day DATE, y DOUBLE", [(0, friday(week), 0) for week in range(20)]
    )
    folds = df.select(
        "day",
        series_folds(Panel(("series",), "day", "y")),
        DateSplitter.of(df, "day").fold(),
    )
    expected = [0] * 5 + [fold for fold in range(1, 6) for _ in range(3)]
    assert [row[1:] for row in collect_sorted_rows(folds)] == list(
        zip(expected, expected)
    )
