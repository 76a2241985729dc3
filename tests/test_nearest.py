import re

import numpy as np
import pandas as pd
import pytest
from tablecast.plans.loans.applications import LOAN_FEATURES, load_applications
from tablecast.plans.loans.sampling import (
    balance_classes,
    loan_minority_neighbors,
    loan_minority_neighbors_approx,
    loan_smote_rows,
)
from tablecast.plans.loans.sql import (
    LOAN_CLASS_WEIGHTS_SQL,
    LOAN_FEATURE_VECTORS_SQL,
    LOAN_IMPUTATION_SQL,
    LOAN_MINORITY_NEIGHBORS_SQL,
)
from tablecast.sources.store import StoredTable
from tests import odd_tables
from tests.support import assert_matches_sql, query_duckdb_pandas, write_tables

NUMERIC_DIMENSIONS = 3


def generate_points(num_points: int, seed: int = 0) -> np.ndarray:
    """Generate points with three numeric features (skewed, discrete and constant) and two categorical features.

    A third of the rows are duplicates of the first point.
    """
    rng = np.random.default_rng(seed)
    numeric_features = (
        rng.lognormal(size=num_points).round(1),
        rng.integers(4, size=num_points) / 3,
        np.ones(num_points),
    )
    points = np.column_stack(
        [
            *numeric_features,
            rng.integers(2, size=num_points),
            rng.geometric(0.5, size=num_points),
        ]
    )
    points[::3] = points[0]
    return points


def brute_force_neighbors(points: np.ndarray, k: int) -> pd.DataFrame:
    rows = []
    for point_id, point in enumerate(points):
        numeric_diffs, category_diffs = np.hsplit(points - point, [NUMERIC_DIMENSIONS])
        distances = (
            np.sqrt(
                (numeric_diffs**2).sum(axis=1) + 2 * (category_diffs != 0).sum(axis=1)
            )
            .round(9)
            .tolist()
        )
        candidates = sorted(
            (distance, neighbor_id)
            for neighbor_id, distance in enumerate(distances)
            if neighbor_id != point_id
        )
        rows += [
            (point_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(candidates[:k], start=1)
        ]
    return pd.DataFrame(rows, columns=["id", "rank", "neighbor_id", "distance"])


def test_approximate_neighbor_recall_across_many_cells(run, large_dir):
    exact_df = run(loan_minority_neighbors, large_dir)
    approx_df = run(loan_minority_neighbors_approx, large_dir)
    assert len(approx_df) == len(exact_df)
    assert (
        approx_df.distance
        <= approx_df.loan_id.map(exact_df.groupby("loan_id").distance.max()) + 1e-6
    ).mean() >= 0.9


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_smote_interpolates_between_exact_neighbors_and_balances_classes(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    smote_df = (
        balance_classes(load_applications(spark, data_dir), str(tmp_path))
        .toPandas()
        .sort_values("sample_no")
    )
    class_counts = query_duckdb_pandas(
        data_dir, LOAN_CLASS_WEIGHTS_SQL
    ).label.value_counts()
    neighbors_df = query_duckdb_pandas(data_dir, LOAN_MINORITY_NEIGHBORS_SQL)
    assert list(smote_df.sample_no) == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )
    assert set(smote_df.label) == {class_counts.idxmin()}
    assert set(zip(smote_df.parent_id, smote_df.neighbor_id)) <= set(
        zip(neighbors_df.loan_id, neighbors_df.neighbor_id)
    )
    assert smote_df.gap.between(0, 1, inclusive="left").all()
    assert smote_df.parent_id.nunique() > class_counts.min() / 2

    def interpolate(df: pd.DataFrame) -> np.ndarray:
        parents, neighbors = (
            df.loc[ids].fillna(0).to_numpy()
            for ids in (smote_df.parent_id, smote_df.neighbor_id)
        )
        return parents + smote_df[["gap"]].to_numpy() * (neighbors - parents)

    numeric_cols = list(LOAN_FEATURES.numeric)
    imputed_df = query_duckdb_pandas(data_dir, LOAN_IMPUTATION_SQL).set_index("loan_id")
    np.testing.assert_allclose(
        smote_df[numeric_cols], interpolate(imputed_df[numeric_cols])
    )

    balanced_rows = (
        StoredTable(spark, f"{tmp_path}/balanced").read().orderBy("sample_no").collect()
    )
    features_df = query_duckdb_pandas(data_dir, LOAN_FEATURE_VECTORS_SQL)
    vectors_df = features_df.pivot(
        index="loan_id", columns="position", values="feature_value"
    )
    assert 2 * sum(row.label for row in balanced_rows) == len(balanced_rows)
    synthetic_vectors = [
        row.features.toArray() for row in balanced_rows if row.sample_no
    ]
    np.testing.assert_allclose(synthetic_vectors, interpolate(vectors_df), atol=1e-9)


def test_oversampling_is_independent_of_row_order(run, odd_dir, tmp_path):
    reordered_dir = write_tables(
        tmp_path, loan_applications=reversed(odd_tables.ROWS["loan_applications"])
    )
    original_df, reordered_df = (
        run(loan_smote_rows, data_dir).set_index("sample_no")
        for data_dir in (odd_dir, reordered_dir)
    )
    pd.testing.assert_frame_equal(original_df.sort_index(), reordered_df.sort_index())


def test_all_null_categorical_column_does_not_affect_distance(spark, tmp_path):
    rows = [(*row[:8], None, *row[9:]) for row in odd_tables.ROWS["loan_applications"]]
    data_dir = write_tables(tmp_path, loan_applications=rows)
    assert_matches_sql(
        loan_minority_neighbors(spark, data_dir), data_dir, LOAN_MINORITY_NEIGHBORS_SQL
    )


def test_single_minority_row_is_not_oversampled(run, tmp_path):
    rows = [
        (loan_id, *[None] * 11, "Approved" if loan_id else "Not Approved")
        for loan_id in range(5)
    ]
    assert run(loan_smote_rows, write_tables(tmp_path, loan_applications=rows)).empty
