"""Load loan applications and encode their labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecast.errors import InputError, MissingColumnError
from tablecast.functions.sqltext import quoted
from tablecast.functions.text import encode_binary_label, normalize_label
from tablecast.operators.columns import (
    ID_COLUMNS,
    FeatureColumns,
    infer_feature_columns,
)
from tablecast.operators.encoding import TargetEncoder, check_vocabularies
from tablecast.operators.ordering import add_row_numbers
from tablecast.runtime import materialize, new_temp_dir
from tablecast.sources.catalog import LOAN_APPLICATIONS
from tablecast.sources.readers import scan
from tablecast.sources.store import publish

log = logging.getLogger(__name__)

LOAN_ID = "loan_id"
TARGET = "loan_status"
# Normalized statuses that map to labels 1 and 0; any other status is treated as pending.
DECISIONS = ("approved", "not approved")

LOAN_FEATURES = FeatureColumns(
    numeric=(
        "dependents",
        "annual_income",
        "loan_amount",
        "loan_term",
        "credit_score",
        "asset_value",
        "debt_ratio",
    ),
    categorical=("education", "self_employed", "has_cosigner", "loan_purpose"),
)
TARGET_CANDIDATES = (
    TARGET,
    "self_employed",
    "has_cosigner",
    "education",
    "loan_purpose",
)
_RESERVED_COLUMNS = (LOAN_ID, "label", "split", "fold")


def with_label(
    df: DataFrame, target: str = TARGET, class_names: tuple[str, str] = DECISIONS
) -> DataFrame:
    """Replace the target column with a binary ``label`` column (1, 0 or null)."""
    label = encode_binary_label(
        normalize_label("label"), *(name.strip().lower() for name in class_names)
    )
    return df.withColumnRenamed(target, "label").withColumn("label", label)


def filter_labeled(applications: DataFrame) -> DataFrame:
    """Return the applications with a non-null label."""
    return applications.filter("label IS NOT NULL")


def _load_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return LOAN_APPLICATIONS.without_copies(LOAN_APPLICATIONS.load(spark, data_dir))


def load_applications(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated applications with their ID, label and the given feature columns (all by default)."""
    df = with_label(LOAN_APPLICATIONS.load(spark, data_dir))
    return (df.select(LOAN_ID, "label", *columns) if columns else df).distinct()


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct ``(loan_id, label)`` pairs of labeled applications."""
    return (
        filter_labeled(with_label(LOAN_APPLICATIONS.load(spark, data_dir)))
        .select(LOAN_ID, "label")
        .distinct()
    )


def read_applications(
    spark: SparkSession, path: str, target: str, class_names: tuple[str, str] | None
) -> tuple[DataFrame, FeatureColumns]:
    """Read applications with any schema, add ``loan_id`` and ``label``, and infer the feature columns.

    Input matching the standard schema uses its declared types; types are inferred for any other CSV. If
    ``class_names`` is None, :class:`TargetEncoder` infers the label encoding from the target's values.
    """
    headers = scan(spark, path).columns
    matches = [header for header in headers if header.strip() == target.strip()]
    if not matches:
        raise MissingColumnError(
            f"{path} has no target column {target!r}; it has {headers}"
        )
    header_to_column = {
        header: name for name, header in LOAN_APPLICATIONS.match(headers).items()
    }
    if len(header_to_column) == len(headers) == len(LOAN_APPLICATIONS.columns):
        df, target = (
            LOAN_APPLICATIONS.read(spark, path).distinct(),
            header_to_column[matches[0]],
        )
    else:
        df, target = _assign_loan_ids(
            scan(spark, path, infer_types=True)
        ), _escape_reserved_name(matches[0])
    encoded_df = (
        with_label(df, target, class_names)
        if class_names
        else _with_inferred_label(df, target)
    )
    return materialize(encoded_df), infer_feature_columns(df, exclude=[target])


def _escape_reserved_name(header: str) -> str:
    """Append ``_input`` to a header that collides with a column added by the jobs."""
    return f"{header}_input" if header.lower() in _RESERVED_COLUMNS else header


def _assign_loan_ids(df: DataFrame) -> DataFrame:
    """Replace any ID columns with a unique ``loan_id``. Rows are deduplicated only if the input has an ID column."""
    id_cols = [name for name in df.columns if name in ID_COLUMNS]
    numbered_df = add_row_numbers(
        df.distinct() if id_cols else df,
        [*id_cols, *map(quoted, df.columns)],
        "_number",
    )
    data_cols = [
        col(quoted(name)).alias(_escape_reserved_name(name))
        for name in df.columns
        if name not in id_cols
    ]
    return numbered_df.select(col("_number").alias(LOAN_ID), *data_cols)


def _with_inferred_label(df: DataFrame, target: str) -> DataFrame:
    encoder = TargetEncoder.fit(df, [target], order=LOAN_ID)
    if target not in encoder.known:
        if encoder.fallback.widths[target] > 2:
            raise InputError(
                f"{target!r} has {encoder.fallback.widths[target]} labels; name the two that are decisions"
            )
        label_mapping = dict(enumerate(encoder.fallback.inline[target]))
        log.warning(
            "%r fits no known vocabulary and is coded %s", target, label_mapping
        )
    return encoder.encode(df).withColumnRenamed(target, "label")


def label_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each text column against the binary label vocabularies and count out-of-vocabulary values."""
    return check_vocabularies(_load_distinct(spark, data_dir), TARGET_CANDIDATES)


def run_label_coding(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Label-encode the text columns and publish a ``label_legend`` mapping for those with no known vocabulary."""
    df = materialize(
        LOAN_APPLICATIONS.read(spark, path)
        .select(LOAN_ID, *TARGET_CANDIDATES)
        .distinct()
    )
    encoder = TargetEncoder.fit(df, TARGET_CANDIDATES, order=LOAN_ID)
    publish(
        encoder.fallback.codes.withColumnRenamed("category", "label"),
        f"{output_dir}/label_legend",
    )
    return encoder.encode(df).selectExpr(
        LOAN_ID, *(f"{name} AS {name}_code" for name in TARGET_CANDIDATES)
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text column as 1/0 if it matches a known vocabulary, otherwise by order of first appearance."""
    return run_label_coding(
        spark, LOAN_APPLICATIONS.path_in(data_dir), new_temp_dir(spark, "labels")
    )
