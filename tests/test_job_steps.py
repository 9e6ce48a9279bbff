"""Tests for the queries issued by the metering jobs, plus cases with hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

import keyfan
from keyfan.jobs import lookups, planning, pushdown, reports, scans, sync, tables
from tests.databases import ConnectionRecorder
from tests.odd_tables import write_tables
from tests.results import bag, get_query_plan, fetch_sql_rows


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def log(monkeypatch, tmp_path):
    recorder = ConnectionRecorder(tmp_path / "log")
    monkeypatch.setattr(
        tables,
        "embedded_database",
        lambda *args: recorder.wrap(keyfan.embedded_database(*args)),
    )
    return recorder


@pytest.mark.parametrize(
    "job, keys, batch_size, cuts",
    [
        (scans.readings_by_site, "group_a FROM readings", 1, False),
        (scans.measurement_records, "group_a FROM readings", 1, False),
        (scans.readings_by_channel, "group_a, group_b FROM readings", 1, False),
        (
            scans.assigned_readings,
            "group_a, group_b FROM readings WHERE group_a NOTNULL AND group_b NOTNULL",
            5,
            False,
        ),
        (scans.meters_by_site, "site_code FROM meters", 4, False),
        (scans.readings_by_meter, "meter_id FROM readings", 1000, True),
        (
            scans.readings_by_month,
            "date_trunc('month', taken_at) FROM readings",
            1,
            False,
        ),
        (scans.edge_keys_by_bucket, "flag, id % 16 FROM edge_keys", 1, False),
        (reports.revenue_by_priority, "o_orderpriority FROM orders", 1, False),
        (
            pushdown.labelled_readings,
            f"district, channel FROM ({pushdown.LABELLED_READINGS_SQL})",
            5,
            True,
        ),
        (
            pushdown.readings_with_meters,
            f"model FROM ({pushdown.READINGS_WITH_METERS_SQL})",
            1,
            False,
        ),
        (pushdown.daily_site_totals, "group_a FROM readings", 4, None),
        (
            pushdown.newest_readings,
            f"group_a FROM ({pushdown.LATEST_READING_PER_METER_SQL})",
            4,
            None,
        ),
        (pushdown.note_lengths, "group_a, group_b FROM readings", 25, True),
        (
            pushdown.unusual_readings,
            f"group_a FROM ({pushdown.UNUSUAL_READINGS_SQL})",
            2,
            None,
        ),
        (pushdown.site_totals, "group_a FROM readings", 1, False),
        (pushdown.control_totals, "meter_id FROM readings", 100, False),
        (pushdown.distinct_readings, "group_a FROM readings", 4, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_fetches_keys_with_expected_batch_size(
    spark, folder, log, job, keys, batch_size, cuts
):
    job(spark, folder).collect()
    fetches = [sql for sql, _ in log.fetches() if " AS cut" not in sql]
    n_extra_ranges = sum(" >= ?" in sql for sql in fetches)
    assert len(fetches) - n_extra_ranges == math.ceil(
        len(fetch_sql_rows(folder, f"SELECT DISTINCT {keys}")) / batch_size
    )
    assert cuts in (None, n_extra_ranges > 0)


def test_monthly_fetches_push_down_timestamp_bounds(spark, folder, log):
    scans.readings_by_month(spark, folder).collect()
    february_params = (
        202402,
        datetime(2024, 2, 1),
        datetime(2024, 2, 29, 23, 59, 59, 999999),
    )
    assert february_params in [params for _, params in log.fetches()]
    assert all(
        "taken_at BETWEEN" in sql or "taken_at IS NULL" in sql
        for sql, _ in log.fetches()
    )


def test_channel_discovery_uses_multiple_queries(spark, folder, log):
    planning.channels_in_use(spark, folder).collect()
    assert sum("DISTINCT" in sql for sql, _ in log.statements()) == 4


def test_request_id_is_passed_as_bind_parameter(spark, folder, log):
    matched_ids = {
        row.request_id for row in lookups.readings_in_windows(spark, folder).collect()
    }
    assert matched_ids and matched_ids <= {
        request_id for _, params in log.statements() for request_id in params[-1]
    }


def test_measurements_are_mapped_in_the_jvm(spark, folder):
    assert (
        get_query_plan(scans.measurement_records(spark, folder)).count("MapInArrow")
        == 1
    )


def test_sync_does_not_query_database_for_previous_extract(spark, folder, log):
    sync.synchronise_meters(spark, folder)
    assert not any("meters_copy" in sql for sql, _ in log.statements())


@pytest.mark.parametrize("batch_size", [5, 100])
def test_custom_select_does_not_split_keys_across_fetches(spark, folder, batch_size):
    select = "DISTINCT 0::BIGINT AS id, site_code, district, group_b AS channel, 0::FLOAT AS value"
    result_df = pushdown.labelled_readings(
        spark, folder, select=select, batch_size=batch_size
    )
    expected = fetch_sql_rows(
        folder,
        f"SELECT DISTINCT site_code, channel FROM ({pushdown.LABELLED_READINGS_SQL})",
    )
    assert bag(result_df.select("site_code", "channel")) == bag(expected)


@pytest.mark.parametrize(
    "job, sql",
    [
        (pushdown.meter_inventory, pushdown.METER_INVENTORY_SQL),
        (pushdown.readings_with_meters, pushdown.READINGS_WITH_METERS_SQL),
        (pushdown.daily_site_totals, pushdown.DAILY_SITE_TOTALS_SQL),
    ],
    ids=["inventory", "join", "totals"],
)
def test_pushdown_results_match_spark_sql(spark, folder, job, sql):
    for table in ("readings", "meters"):
        tables.read_parquet_table(spark, folder, table).createOrReplaceTempView(table)
    assert bag(job(spark, folder)) == bag(spark.sql(sql))


def test_trends_are_numerically_stable_for_close_timestamps(spark, tmp_path):
    def make_series(site, start, step, values):
        return [
            (0, site, 0, value, 1, start + i * step, None, None)
            for i, value in enumerate(values)
        ]

    steep_rows = make_series(
        "steep",
        datetime(2024, 12, 1),
        timedelta(seconds=7),
        [0.0, 2500.0, 5000.25, 7500.0, 10000.0],
    )
    far_future_rows = make_series(
        "far", datetime(9000, 1, 1), timedelta(microseconds=1), [1.0, 2.0, 3.0]
    )
    folder = write_tables(tmp_path, {"readings": steep_rows + far_future_rows})
    far_future_trend, steep_trend = sorted(
        reports.channel_trends(spark, folder).collect()
    )
    assert (steep_trend.slope, steep_trend.rmse) == pytest.approx(
        (2500 / 7 * 86_400, 0.1), rel=1e-9
    )
    assert (far_future_trend.slope, far_future_trend.rmse) == pytest.approx(
        (86_400e6, 0), abs=1e-6, rel=1e-9
    )
