"""Input table definitions."""

from tablecast.sources.readers import Table

# Maps column names to the headers used in sales CSV exports.
_SALES_HEADERS = {
    "store_id": "Store",
    "dept_id": "Dept",
    "week_date": "Date",
    "store_type": "Type",
    "store_size": "Size",
}
_SALES_KEY = {"store_id": "BIGINT", "dept_id": "BIGINT", "week_date": "DATE"}

SALES_HISTORY = Table(
    "sales_history",
    {**_SALES_KEY, "weekly_sales": "DOUBLE", "is_holiday": "BOOLEAN"},
    key=tuple(_SALES_KEY),
    aliases=_SALES_HEADERS,
)

FORECAST_REQUESTS = Table(
    "forecast_requests",
    {**_SALES_KEY, "is_holiday": "BOOLEAN"},
    key=tuple(_SALES_KEY),
    aliases=_SALES_HEADERS,
)

STORE_FEATURES = Table(
    "store_features",
    {
        "store_id": "BIGINT",
        "week_date": "DATE",
        "temperature": "DOUBLE",
        "fuel_price": "DOUBLE",
        "markdown1": "DOUBLE",
        "markdown2": "DOUBLE",
        "markdown3": "DOUBLE",
        "markdown4": "DOUBLE",
        "markdown5": "DOUBLE",
        "cpi": "DOUBLE",
        "unemployment": "DOUBLE",
        "is_holiday": "BOOLEAN",
    },
    key=("store_id", "week_date"),
    aliases=_SALES_HEADERS,
)

STORES = Table(
    "stores",
    {"store_id": "BIGINT", "store_type": "STRING", "store_size": "INT"},
    key=("store_id",),
    aliases=_SALES_HEADERS,
)

SALES_REPORTS = Table(
    "sales_reports",
    {"report_id": "BIGINT", **SALES_HISTORY.columns, "reported_at": "TIMESTAMP_NTZ"},
    key=("report_id",),
    aliases=_SALES_HEADERS,
)

SALES_CSV_FILES = Table(
    "sales_csv_files",
    {"file_id": "BIGINT", "file_name": "STRING", "csv_text": "STRING"},
    key=("file_id",),
)

LOAN_APPLICATIONS = Table(
    "loan_applications",
    {
        "loan_id": "BIGINT",
        "dependents": "INT",
        "annual_income": "BIGINT",
        "loan_amount": "BIGINT",
        "loan_term": "INT",
        "credit_score": "INT",
        "asset_value": "BIGINT",
        "debt_ratio": "DOUBLE",
        "education": "STRING",
        "self_employed": "STRING",
        "has_cosigner": "STRING",
        "loan_purpose": "STRING",
        "loan_status": "STRING",
    },
    key=("loan_id",),
)

MOVIE_RATINGS = Table(
    "movie_ratings",
    {
        "user_id": "BIGINT",
        "movie_id": "BIGINT",
        "rating": "DOUBLE",
        "rated_at": "TIMESTAMP_NTZ",
    },
    aliases={"rated_at": "timestamp"},
    optional=("rated_at",),
)

MOVIES = Table("movies", {"movie_id": "BIGINT", "title": "STRING"}, key=("movie_id",))

EXAM_RESULTS = Table(
    "exam_results",
    {"result_id": "BIGINT", "study_hours": "DOUBLE", "exam_scores": "INT"},
    key=("result_id",),
    optional=("result_id",),
)
