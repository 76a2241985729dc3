"""Streaming inference of approval probabilities for loan applications."""

from pyspark.sql import DataFrame, SparkSession

from tablecast.errors import MissingClassError
from tablecast.operators.classifiers import Classifiers
from tablecast.plans.loans.applications import LOAN_ID, load_applications, with_label
from tablecast.plans.loans.models import fit_scoring_model
from tablecast.runtime import materialize, create_local_dataframe, new_temp_dir
from tablecast.sources.catalog import LOAN_APPLICATIONS
from tablecast.sources.store import list_current_dirs, publish_with
from tablecast.streaming.runner import replay, run_available


def load_or_train_model(applications: DataFrame, output_dir: str) -> Classifiers:
    """Load the scoring model from ``output_dir``, training it only on the first run so that restarts reuse it."""
    spark = applications.sparkSession
    path = f"{output_dir}/model"
    if not list_current_dirs(spark, path):
        publish_with(spark, path, fit_scoring_model(materialize(applications)).save)
    return Classifiers.load(spark, list_current_dirs(spark, path)[0])


def follow_loan_scores(
    applications: DataFrame, model: Classifiers, output_dir: str
) -> DataFrame:
    """Append one row to ``scores`` for each pending application, deduplicating repeated deliveries."""
    pending = LOAN_APPLICATIONS.without_copies(
        with_label(applications).filter("label IS NULL")
    )
    scores = model.score(pending, [LOAN_ID]).drop("model")
    run_available(
        scores.writeStream.format("parquet").option("path", f"{output_dir}/scores"),
        output_dir,
    )
    return applications.sparkSession.read.schema(scores.schema).parquet(
        f"{output_dir}/scores"
    )


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and score all pending applications. The result is empty unless the training data has both classes."""
    output_dir = new_temp_dir(spark, "loan-scoring")
    try:
        model = load_or_train_model(load_applications(spark, data_dir), output_dir)
    except MissingClassError:
        return create_local_dataframe(
            spark, [], "loan_id BIGINT, probability DOUBLE, predicted INT"
        )
    return follow_loan_scores(
        replay(spark, LOAN_APPLICATIONS, data_dir), model, output_dir
    )
