from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import DateTimeException

from tablecast.errors import InputError, MissingColumnError
from tablecast.operators.columns import infer_feature_columns
from tablecast.sources import catalog, store
from tablecast.sources.readers import NULL_VALUES, read_csv, scan
from tablecast.sources.store import (
    DELETED,
    BucketSpec,
    StoredTable,
    list_current_dirs,
    publish,
    publish_with,
)
from tests.support import collect_sorted_rows


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_reads_csv_with_cr_line_endings_and_export_headers(spark, tmp_path):
    path = write(
        tmp_path / "stores.csv", ',Store, Type,Size\r0,1,"A, ""big""",151\r1,2,,NA'
    )
    assert collect_sorted_rows(catalog.STORES.read(spark, path)) == [
        (1, 'A, "big"', 151),
        (2, None, None),
    ]


def test_reads_csv_directory_with_declared_schema(spark, tmp_path):
    write(
        tmp_path / "in" / "a.csv",
        "Date,Store,Dept,IsHoliday,Weekly_Sales\r\n2010-02-05,1,2,TRUE,24.5\r\n",
    )
    history = catalog.SALES_HISTORY.read(spark, str(tmp_path / "in"))
    assert collect_sorted_rows(history) == [(1, 2, date(2010, 2, 5), 24.5, True)]


def test_parses_timestamps_from_strings_and_epoch_seconds(spark, tmp_path):
    path = write(
        tmp_path / "ratings.csv",
        "userId,movieId,rating,timestamp\n1,2,4,86401\n1,3,5,2020-05-06 07:08:09\n",
    )
    timestamps = [
        row[-1] for row in collect_sorted_rows(catalog.MOVIE_RATINGS.read(spark, path))
    ]
    assert timestamps == [datetime(1970, 1, 2, 0, 0, 1), datetime(2020, 5, 6, 7, 8, 9)]


def test_missing_column_error_includes_column_name(spark, tmp_path, small_dir):
    with pytest.raises(MissingColumnError, match="store_size"):
        catalog.STORES.read(spark, write(tmp_path / "stores.csv", "Store,Type\n1,A\n"))
    with pytest.raises(MissingColumnError, match="weekly_sales"):
        catalog.SALES_HISTORY.read(spark, catalog.FORECAST_REQUESTS.path_in(small_dir))


def test_malformed_date_raises(spark, tmp_path):
    # The malformed row is synthetic test data.
    path = write(
        tmp_path / "requests.csv", "Store,Dept,Date,IsHoliday\n1,1,week 3,false\n"
    )
    with pytest.raises(DateTimeException):
        catalog.FORECAST_REQUESTS.read(spark, path).collect()


def test_inferred_schema_determines_numeric_and_categorical_features(spark, tmp_path):
    text = ",Loan_ID,ID, income,flag,town,Unnamed: 0,y\n0,1,5,NA,TRUE,x,0,1\n1,2,6,2.5,FALSE,,1,0\n"
    path = write(tmp_path / "any.csv", text)
    assert infer_feature_columns(
        scan(spark, path, infer_types=True), exclude=["y"]
    ) == (("ID", " income"), ("flag", "town"))


def test_null_markers_are_parsed_as_null(spark, tmp_path):
    lines = [
        "whole,part,text",
        "1,2,none",
        "-3,1e3, NA",
        *(",".join([marker] * 3) for marker in NULL_VALUES),
    ]
    path = write(tmp_path / "gaps.csv", "\n".join(lines))
    expected = [(None, None, None)] * len(NULL_VALUES) + [
        (-3, 1000.0, " NA"),
        (1, 2.0, "none"),
    ]
    explicit_schema_df = read_csv(spark, path, "whole LONG, part DOUBLE, text STRING")
    for df in (read_csv(spark, path, infer_types=True), explicit_schema_df):
        assert [data_type for _, data_type in df.dtypes] == [
            "bigint",
            "double",
            "string",
        ]
        assert collect_sorted_rows(df) == expected


def test_publish_overwrites_output_only_on_successful_write(spark, tmp_path):
    path = str(tmp_path / "out")
    publish(spark.range(5), path)

    def simulate_interrupted_write(output_dir: str) -> None:
        Path(output_dir).mkdir()
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish_with(spark, path, simulate_interrupted_write)
    assert StoredTable(spark, path).read().count() == 5
    publish(spark.range(2), path)
    assert collect_sorted_rows(StoredTable(spark, path).read()) == [(0,), (1,)]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", 2)
    table = StoredTable(spark, str(tmp_path))
    for i in range(4):
        table.append(spark.range(i, i + 1))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    dir_names = [
        Path(directory).name for directory in list_current_dirs(spark, str(tmp_path))
    ]
    assert (
        len(dir_names) == 2 and (tmp_path / "_CURRENT").read_text().split() == dir_names
    )


def test_read_prunes_buckets_and_rejects_mismatched_bucket_count(spark, tmp_path):
    bucket_spec = BucketSpec(["id"], 4)
    table = StoredTable(spark, str(tmp_path), ["id"], bucket_spec)
    table.upsert(spark.range(0))
    table.upsert(spark.range(40))
    assert collect_sorted_rows(table.read([1, 2])) == collect_sorted_rows(
        spark.range(40).filter(bucket_spec.number().isin(1, 2))
    )
    with pytest.raises(InputError, match="not written in 5 buckets"):
        StoredTable(spark, str(tmp_path), ["id"], BucketSpec(["id"], 5)).read([1])


@pytest.mark.parametrize("buckets", [None, BucketSpec(["key"], 3)])
def test_upserts_replace_and_delete_by_key_across_compactions(
    spark, frame, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", 3)
    table, expected = StoredTable(spark, str(tmp_path), ["key"], buckets), {}
    batches = [
        {1: "a", 2: "b", 3: None},
        {2: "c", 4: "d"},
        {1: None, 4: None},
        {1: "e"},
        {1: "e"},
        {2: None, 5: "f"},
    ]
    for batch in batches:
        rows = [(key, value, value is None) for key, value in batch.items()]
        table.upsert(frame(f"key INT, value STRING, {DELETED} BOOLEAN", rows))
        expected |= batch
        assert collect_sorted_rows(table.read()) == sorted(
            item for item in expected.items() if item[1]
        )
    assert len(list_current_dirs(spark, str(tmp_path))) == 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()
