"""Command line for the end-to-end jobs: ``python -m tablecast <job> --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecast.errors import InputError
from tablecast.operators.boosting import PATIENCE, ROUND_LIMIT, EarlyStopping
from tablecast.operators.columns import profile_columns
from tablecast.operators.recommend import NUM_RECOMMENDATIONS
from tablecast.operators.recursion import HORIZON
from tablecast.plans.exams.regression import run_regression_report
from tablecast.plans.loading import run_csv_load
from tablecast.plans.loans.applications import TARGET, with_label
from tablecast.plans.loans.models import run_model_comparison
from tablecast.plans.movies.neighbors import run_neighbor_refresh
from tablecast.plans.movies.recommendations import (
    recommend_to_user,
    run_recommendations,
)
from tablecast.plans.sales import (
    corrections,
    exchange,
    features,
    horizons,
    own_columns,
    per_series,
    pooled,
    validation,
)
from tablecast.plans.sales.panel import SalesPaths
from tablecast.runtime import build_session
from tablecast.sources import catalog
from tablecast.sources.readers import Table, scan
from tablecast.sources.store import NUM_BUCKETS
from tablecast.streaming.exams import follow_exam_line
from tablecast.streaming.loans import follow_loan_scores, load_or_train_model
from tablecast.streaming.movies import follow_user_profiles
from tablecast.streaming.runner import read_stream
from tablecast.streaming.sales import (
    follow_forecast_errors,
    follow_latest_reports,
    follow_series_state,
)

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame]

PREVIEW_ROWS = 20

OPTIONS = {
    "input": {"required": True, "help": "input table, headed CSV or Parquet"},
    "output": {"required": True, "help": "folder for the results"},
    "history": {"required": True, "help": "weekly sales by store and department"},
    "covariates": {"required": True, "help": "weekly covariates by store"},
    "stores": {"required": True, "help": "store types and sizes"},
    "requests": {"required": True, "help": "the weeks to predict"},
    "reports": {"required": True, "help": "corrections and late sales reports"},
    "ratings": {"required": True, "help": "movie ratings by user"},
    "movies": {"required": True, "help": "movie titles"},
    "arrivals": {"required": True, "help": "folder in which new Parquet files arrive"},
    "files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one streaming batch",
    },
    "buckets": {
        "type": int,
        "default": NUM_BUCKETS,
        "help": "parts of the stored rows; fixed by the first run",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "mark-missing": {
        "action": "store_true",
        "help": "tell the model which features are missing",
    },
    "rounds": {"type": int, "default": pooled.GLOBAL_ROUNDS, "help": "number of trees"},
    "round-limit": {
        "type": int,
        "default": ROUND_LIMIT,
        "help": "most trees of a backtested model",
    },
    "patience": {
        "type": int,
        "default": PATIENCE,
        "help": "trees without gain after which boosting stops",
    },
    "horizon": {"type": int, "default": HORIZON, "help": "weeks to forecast"},
    "series": {
        "type": int,
        "nargs": 2,
        "metavar": ("STORE", "DEPT"),
        "help": "the series, instead of the longest",
    },
    "target": {"default": TARGET, "help": "column that holds the decision"},
    "decisions": {
        "nargs": 2,
        "metavar": ("YES", "NO"),
        "help": "the two labels, instead of inferring them",
    },
    "length": {
        "type": int,
        "default": NUM_RECOMMENDATIONS,
        "help": "most recommendations per user",
    },
    "slack": {
        "type": float,
        "default": 0.0,
        "help": "tolerance of the neighbour search; 0 is exact",
    },
    "user": {"type": int, "required": True, "help": "the user to serve"},
}

_SALES_OPTIONS = ("history", "covariates", "stores", "output")
_EARLY_STOPPING_OPTIONS = ("round-limit", "patience")
_STREAM_OPTIONS = ("arrivals", "files-per-batch", "output")

JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def register_job(*options: str) -> Callable[[Job], Job]:
    """Offer a function as the sub-command of its name, taking the given :data:`OPTIONS`."""

    def register(function: Job) -> Job:
        JOBS[function.__name__.replace("_", "-")] = function, options
        return function

    return register


def _get_sales_paths(options: Options) -> SalesPaths:
    return SalesPaths(
        options.history,
        options.covariates,
        options.stores,
        getattr(options, "requests", None),
    )


def _get_early_stopping(options: Options) -> EarlyStopping:
    return EarlyStopping(options.round_limit, options.patience)


def _read_input_stream(
    spark: SparkSession, table: Table, options: Options
) -> DataFrame:
    return read_stream(spark, table, options.arrivals, options.files_per_batch)


@register_job("input")
def profile(spark: SparkSession, options: Options) -> DataFrame:
    """Show the shape, column types and missing values of any table."""
    return profile_columns(scan(spark, options.input, infer_types=True), options.input)


@register_job("input", "output", "multi-line")
def load_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Load any headed CSV export into a typed table, inferring the types."""
    return run_csv_load(spark, options.input, options.output, options.multi_line)


@register_job("input", "output")
def sales_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the new files of a folder of raw sales CSV exports, quarantining invalid lines."""
    return exchange.run_sales_load(spark, options.input, options.output)


@register_job(*_SALES_OPTIONS, "requests")
def sales_validate(spark: SparkSession, options: Options) -> DataFrame:
    """Count and list the rows that break what forecasting assumes."""
    return validation.run_input_validation(
        spark, _get_sales_paths(options), options.output
    )


@register_job("history", "reports", "output")
def sales_correct(spark: SparkSession, options: Options) -> DataFrame:
    """Merge reports into the stored history and refresh its lag features."""
    return corrections.run_corrections(
        spark, options.history, options.reports, options.output
    )


@register_job(*_SALES_OPTIONS, "requests")
def sales_features(spark: SparkSession, options: Options) -> DataFrame:
    """Write the standardized training table."""
    return features.run_training_table(spark, _get_sales_paths(options), options.output)


@register_job(*_SALES_OPTIONS, "requests", "rounds")
def sales_forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Train one model over all series and write a CSV with a prediction for every requested week."""
    return pooled.run_global_forecast(
        spark, _get_sales_paths(options), options.output, options.rounds
    )


@register_job(*_SALES_OPTIONS, "requests", "rounds", "mark-missing")
def sales_forecast_own(spark: SparkSession, options: Options) -> DataFrame:
    """As sales-forecast, but training on whichever numeric and boolean columns the inputs have."""
    paths = _get_sales_paths(options)
    return own_columns.run_own_columns_forecast(
        spark, paths, options.output, options.rounds, options.mark_missing
    )


@register_job(*_SALES_OPTIONS, "horizon", "rounds")
def sales_horizons(spark: SparkSession, options: Options) -> DataFrame:
    """Test the recursive, direct and naive forecasts week by week on the latest dates."""
    return horizons.run_horizon_backtest(
        spark,
        _get_sales_paths(options),
        options.output,
        options.horizon,
        options.rounds,
    )


@register_job(*_SALES_OPTIONS, *_EARLY_STOPPING_OPTIONS)
def sales_backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Backtest both boosted models over all series."""
    return pooled.run_backtest(
        spark, _get_sales_paths(options), options.output, _get_early_stopping(options)
    )


@register_job(*_SALES_OPTIONS, *_EARLY_STOPPING_OPTIONS)
def sales_holdout(spark: SparkSession, options: Options) -> DataFrame:
    """Choose a boosted model by backtest and report its errors on the latest dates."""
    return pooled.run_holdout_report(
        spark, _get_sales_paths(options), options.output, _get_early_stopping(options)
    )


@register_job(*_SALES_OPTIONS, *_EARLY_STOPPING_OPTIONS, "horizon")
def sales_extend(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast the next weeks of every series with the model that wins the backtest."""
    return pooled.run_recursive_forecast(
        spark,
        _get_sales_paths(options),
        options.output,
        options.horizon,
        _get_early_stopping(options),
    )


@register_job(*_SALES_OPTIONS, *_EARLY_STOPPING_OPTIONS, "horizon", "series")
def sales_study(spark: SparkSession, options: Options) -> DataFrame:
    """Decompose, backtest, test and forecast one series."""
    paths = _get_sales_paths(options)
    stopping = _get_early_stopping(options)
    return per_series.run_series_study(
        spark, paths, options.output, options.series, options.horizon, stopping
    )


@register_job(*_SALES_OPTIONS, *_EARLY_STOPPING_OPTIONS, "horizon")
def sales_per_series(spark: SparkSession, options: Options) -> DataFrame:
    """Choose, test and apply a separate model for every series."""
    return per_series.run_series_models(
        spark,
        _get_sales_paths(options),
        options.output,
        options.horizon,
        _get_early_stopping(options),
    )


@register_job("input", "output", "target", "decisions")
def loan_models(spark: SparkSession, options: Options) -> DataFrame:
    """Compare logistic regression and a decision tree, each with oversampling and with class weights."""
    return run_model_comparison(
        spark, options.input, options.output, options.target, options.decisions
    )


@register_job("ratings", "movies", "output", "length", "slack")
def recommend(spark: SparkSession, options: Options) -> DataFrame:
    """Write movie recommendations for every user."""
    return run_recommendations(
        spark,
        options.ratings,
        options.movies,
        options.output,
        options.length,
        options.slack,
    )


@register_job("ratings", "movies", "user", "length")
def recommend_user(spark: SparkSession, options: Options) -> DataFrame:
    """Show the recommendations for one user."""
    return recommend_to_user(
        spark, options.ratings, options.movies, options.user, options.length
    ).orderBy("rank")


@register_job("ratings", "output")
def refresh_neighbors(spark: SparkSession, options: Options) -> DataFrame:
    """Add ratings to the stored table of similar users, and show the places that changed."""
    return run_neighbor_refresh(spark, options.ratings, options.output)


@register_job("input", "output")
def exam_report(spark: SparkSession, options: Options) -> DataFrame:
    """Compare the linear and quadratic models of exam score on study hours."""
    return run_regression_report(spark, options.input, options.output)


@register_job(*_STREAM_OPTIONS, "stores")
def follow_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the table of latest sales reports up to date with the files that have arrived."""
    reports = _read_input_stream(spark, catalog.SALES_REPORTS, options)
    return follow_latest_reports(
        reports, catalog.STORES.read(spark, options.stores), options.output
    )


@register_job(*_STREAM_OPTIONS)
def follow_series(spark: SparkSession, options: Options) -> DataFrame:
    """Bring each series' next-week features up to date with the sales that have arrived."""
    return follow_series_state(
        _read_input_stream(spark, catalog.SALES_HISTORY, options), options.output
    )


@register_job(*_STREAM_OPTIONS, "history", "buckets")
def follow_errors(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the weekly errors of the same-week-last-year forecast up to date with the reports that have arrived."""
    reports = _read_input_stream(spark, catalog.SALES_REPORTS, options)
    history = catalog.SALES_HISTORY.read(spark, options.history)
    return follow_forecast_errors(reports, history, options.output, options.buckets)


@register_job(*_STREAM_OPTIONS, "buckets")
def follow_ratings(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the user profiles up to date with the ratings that have arrived."""
    return follow_user_profiles(
        _read_input_stream(spark, catalog.MOVIE_RATINGS, options),
        options.output,
        options.buckets,
    )


@register_job(*_STREAM_OPTIONS, "input")
def follow_loans(spark: SparkSession, options: Options) -> DataFrame:
    """Score the pending applications that have arrived; the first run trains the model on the input."""
    table = catalog.LOAN_APPLICATIONS
    model = load_or_train_model(
        with_label(table.read(spark, options.input)).distinct(), options.output
    )
    return follow_loan_scores(
        _read_input_stream(spark, table, options), model, options.output
    )


@register_job(*_STREAM_OPTIONS)
def follow_exams(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the line of exam score on study hours up to date with the results that have arrived."""
    return follow_exam_line(
        _read_input_stream(spark, catalog.EXAM_RESULTS, options), options.output
    )


def parse_args(arguments: Sequence[str] | None = None) -> Options:
    """The options of a command line; their ``run`` is the chosen job."""
    parser = argparse.ArgumentParser(
        prog="tablecast", description="Run one job and show the start of its result."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, (function, options) in JOBS.items():
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(run=function)
        for option in options:
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    options = parse_args(arguments)
    spark = build_session(dict(setting.split("=", 1) for setting in options.conf))
    try:
        options.run(spark, options).show(PREVIEW_ROWS, truncate=60)
    except InputError as error:
        raise SystemExit(f"tablecast: {error}") from error
