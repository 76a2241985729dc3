import math
import random

import numpy as np
import pytest

from tablecast.errors import InputError, MissingColumnError
from tablecast.plans.loans.applications import read_applications, run_label_coding
from tablecast.plans.loans.sql import LOAN_CLASS_WEIGHTS_SQL, LOAN_FEATURE_VECTORS_SQL
from tablecast.sources.catalog import LOAN_APPLICATIONS
from tablecast.streaming.loans import stream_loan_scoring
from tests.support import query_duckdb_pandas, read_published, collect_sorted_rows


def reference_logistic_probabilities(data_dir: str):
    """Return probabilities from the exact minimiser of weighted log loss plus half the coefficients' squared L2 norm."""
    features_df = query_duckdb_pandas(data_dir, LOAN_FEATURE_VECTORS_SQL)
    design_matrix = (
        features_df.pivot(index="loan_id", columns="position", values="feature_value")
        .fillna(0)
        .assign(intercept=1)
    )
    labeled_df = query_duckdb_pandas(data_dir, LOAN_CLASS_WEIGHTS_SQL)
    x = design_matrix.loc[labeled_df.loan_id].to_numpy()
    y = labeled_df.label.to_numpy()
    weights = labeled_df.weight.to_numpy()
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty, gradient
        )
    return 1 / (1 + np.exp(-design_matrix @ coefficients))


@pytest.fixture
def other_layout(tmp_path) -> str:
    # Synthetic loan applications.
    rng = random.Random(6)
    lines = [
        f"LP{index:03d},{rng.randrange(900)}, {rng.choice('AB')}, {'Rejected' if index % 3 else 'Approved'}"
        for index in range(30)
    ]
    (tmp_path / "loans.csv").write_text(
        "\n".join(["Loan_ID, score,split, outcome", *lines, lines[0]])
    )
    return str(tmp_path / "loans.csv")


@pytest.mark.parametrize(
    ("decisions", "approved_label"), [(None, 0), (("Approved", "Rejected"), 1)]
)
def test_reads_custom_schema_and_target_column(
    spark, other_layout, decisions, approved_label
):
    applications_df, feature_cols = read_applications(
        spark, other_layout, "outcome", decisions
    )
    assert feature_cols == ((" score",), ("split_input",))
    expected = [
        (index, 1 - approved_label if index % 3 else approved_label)
        for index in range(30)
    ]
    assert collect_sorted_rows(applications_df.select("loan_id", "label")) == expected


def test_rejects_missing_or_non_binary_target(spark, other_layout):
    with pytest.raises(MissingColumnError, match="loan_status"):
        read_applications(spark, other_layout, "loan_status", None)
    with pytest.raises(InputError, match="name the two"):
        read_applications(spark, other_layout, "score", None)


def test_label_legend_maps_codes_for_columns_without_vocabulary(
    spark, small_dir, tmp_path
):
    encoded_df = run_label_coding(
        spark, LOAN_APPLICATIONS.path_in(small_dir), str(tmp_path)
    ).toPandas()
    legend_df = read_published(spark, tmp_path, "label_legend")
    assert set(legend_df.column_name) == {"education", "loan_purpose"}
    education_df = legend_df[legend_df.column_name == "education"]
    assert set(education_df.label) == {"graduate", "not graduate", "postgraduate"}
    assert (
        dict(zip(education_df.code, education_df.occurrences))
        == encoded_df.education_code.value_counts().to_dict()
    )
