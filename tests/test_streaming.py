"""The streaming jobs when rows arrive out of order, and the job fails in the middle of a batch and is restarted."""

import random
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from tablecast.sources import catalog, store
from tablecast.streaming import sql
from tablecast.streaming.exams import follow_exam_line, stream_exam_regression
from tablecast.streaming.loans import stream_loan_scoring
from tablecast.streaming.movies import follow_user_profiles
from tablecast.streaming.runner import run_foreach_batch, read_stream, replay
from tablecast.streaming.sales import (
    follow_forecast_errors,
    follow_latest_reports,
    follow_series_state,
)
from tests import odd_tables
from tests.support import assert_matches_sql, read_published, write_table, write_tables

JOBS = {
    follow_exam_line: (catalog.EXAM_RESULTS, (), sql.STREAM_EXAM_REGRESSION_SQL),
    follow_user_profiles: (catalog.MOVIE_RATINGS, (), sql.STREAM_USER_PROFILES_SQL),
    follow_series_state: (catalog.SALES_HISTORY, (), sql.STREAM_SERIES_STATE_SQL),
    follow_latest_reports: (
        catalog.SALES_REPORTS,
        (catalog.STORES,),
        sql.STREAM_LATEST_REPORTS_SQL,
    ),
    follow_forecast_errors: (
        catalog.SALES_REPORTS,
        (catalog.SALES_HISTORY,),
        sql.STREAM_WEEKLY_FORECAST_ERRORS_SQL,
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds a file of rows to the arrivals, and returns the stream of all of them."""
    numbers = count()

    def add(table, rows):
        write_table(
            tmp_path / "arrivals" / f"{next(numbers)}.parquet", table.name, rows
        )
        return read_stream(spark, table, str(tmp_path / "arrivals"), files_per_batch=1)

    return add


def shuffle_and_split(table) -> tuple[list, list]:
    rows = odd_tables.ROWS[table.name]
    rows = random.Random(8).sample(rows, len(rows))
    return rows[::2], rows[1::2]


@pytest.mark.parametrize("follow", JOBS, ids=lambda follow: follow.__name__)
def test_a_restart_loses_and_doubles_nothing(
    spark, odd_dir, tmp_path, deliver, monkeypatch, follow
):
    table, static_tables, statement = JOBS[follow]
    arguments = (
        *(static.load(spark, odd_dir) for static in static_tables),
        str(tmp_path),
    )
    first, second = shuffle_and_split(table)
    follow(deliver(table, first), *arguments)

    def fail_after_marking(session, location, mark=store.create_empty_file):
        mark(session, location)
        if location.startswith(str(tmp_path)):
            raise OSError("stopped after the batch's first write")

    stream = deliver(table, second)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "create_empty_file", fail_after_marking)
        follow(stream, *arguments)
    assert_matches_sql(follow(stream, *arguments), odd_dir, statement)
    if follow is follow_latest_reports:
        assert sorted(read_published(spark, tmp_path, "quarantine").report_id) == [
            11,
            12,
        ]


def test_state_is_kept_in_rocksdb_with_change_logs(tmp_path, deliver):
    follow_series_state(
        deliver(catalog.SALES_HISTORY, odd_tables.ROWS["sales_history"][:9]),
        str(tmp_path),
    )
    assert any(tmp_path.glob("progress/state/**/*.changelog")) and not any(
        tmp_path.glob("progress/state/**/*.delta")
    )


@pytest.mark.parametrize(
    "follow",
    [follow_user_profiles, follow_forecast_errors],
    ids=lambda follow: follow.__name__,
)
def test_a_batch_of_one_key_reads_only_its_own_bucket(
    spark, odd_dir, tmp_path, deliver, monkeypatch, follow
):
    table, static_tables, _ = JOBS[follow]
    arguments = (
        *(static.load(spark, odd_dir) for static in static_tables),
        str(tmp_path),
    )
    follow(deliver(table, odd_tables.ROWS[table.name]), *arguments)
    buckets_read = set()

    def recording_read(stored, *buckets, read=store.StoredTable.read):
        rows = read(stored, *buckets)
        buckets_read.update(
            name.split("/")[-2] for name in rows.inputFiles() if stored.buckets
        )
        return rows

    monkeypatch.setattr(store.StoredTable, "read", recording_read)
    follow(deliver(table, odd_tables.ROWS[table.name][:1]), *arguments)
    assert (
        len(buckets_read)
        == 1
        < len({folder.name for folder in tmp_path.glob("*/*/bucket_*")})
    )


def test_a_week_disappears_when_its_only_amount_is_withdrawn(
    spark, odd_dir, tmp_path, deliver
):
    amount, withdrawal = (
        report for report in odd_tables.ROWS["sales_reports"] if report[0] in (6, 7)
    )
    history = catalog.SALES_HISTORY.load(spark, odd_dir)
    for report, weeks in ((amount, 1), (withdrawal, 0), (amount, 0)):
        assert (
            follow_forecast_errors(
                deliver(catalog.SALES_REPORTS, [report]), history, str(tmp_path)
            ).count()
            == weeks
        )


@pytest.mark.parametrize("distinct_hours", [1, 3])
def test_the_line_through_equal_scores(spark, tmp_path, distinct_hours):
    data_dir = write_tables(
        tmp_path,
        exam_results=[
            (index, 0.7 + index % distinct_hours, 61) for index in range(146)
        ],
    )
    assert_matches_sql(
        stream_exam_regression(spark, data_dir),
        data_dir,
        sql.STREAM_EXAM_REGRESSION_SQL,
    )


def test_a_replay_delivers_every_row_in_several_batches(spark, odd_dir, tmp_path):
    sizes = []
    stream = replay(spark, catalog.EXAM_RESULTS, odd_dir)
    run_foreach_batch(
        stream, str(tmp_path), "append", lambda batch: sizes.append(batch.count())
    )
    assert len(sizes) == 3 and sum(sizes) == len(odd_tables.ROWS["exam_results"])


def assert_equals_batch_scores(scores, batch) -> None:
    scores = scores.sort_values("loan_id")
    pending = batch[batch.label.isna()].sort_values("loan_id")
    assert list(scores.loan_id) == list(pending.loan_id)
    np.testing.assert_allclose(scores.probability, pending.probability, atol=1e-9)
