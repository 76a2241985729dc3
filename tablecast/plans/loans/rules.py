"""Rule-based and single-feature baselines for the trained loan approval classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablecast.functions.numeric import is_finite
from tablecast.operators.evaluation import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from tablecast.operators.roc import RocSteps
from tablecast.plans.loans.applications import (
    LOAN_FEATURES,
    filter_labeled,
    load_applications,
)

CREDIT_SCORE_CUT_OFF = 600


def _apply_credit_rule(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    df = filter_labeled(
        load_applications(spark, data_dir, "credit_score", *columns)
    ).filter("credit_score IS NOT NULL")
    return df.withColumn(
        "predicted", expr(f"int(credit_score >= {CREDIT_SCORE_CUT_OFF})")
    )


def credit_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the credit score rule for each loan purpose."""
    predictions = _apply_credit_rule(spark, data_dir, "loan_purpose").fillna(
        {"loan_purpose": ""}
    )
    return confusion_matrix(
        confusion_counts(predictions, ["loan_purpose"]), ["loan_purpose"]
    )


def credit_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1 for the credit score rule, plus accuracy and averages."""
    return classification_report(confusion_counts(_apply_credit_rule(spark, data_dir)))


def loan_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the credit score discounted by the debt ratio."""
    df = filter_labeled(
        load_applications(spark, data_dir, "credit_score", "debt_ratio")
    )
    scored_df = df.filter(
        is_finite("credit_score") & is_finite("debt_ratio")
    ).selectExpr(
        "'discounted' AS rule", "label", "credit_score * (1 - debt_ratio) AS score"
    )
    return RocSteps(scored_df, "rule", ["discounted"]).points().drop("rule")


def loan_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric feature."""
    features = LOAN_FEATURES.numeric
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    scored_df = filter_labeled(
        load_applications(spark, data_dir, *features)
    ).selectExpr("label", f"stack({len(features)}, {stack_args}) AS (feature, score)")
    return RocSteps(
        scored_df.filter(is_finite("score")), "feature", list(features)
    ).areas()
