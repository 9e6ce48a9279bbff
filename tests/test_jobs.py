"""Tests for every metering job against sample, edge-case and empty tables."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from keyfan.jobs import (
    audits,
    exports,
    lookups,
    planning,
    pushdown,
    records,
    reports,
    scans,
    streams,
    sync,
)
from keyfan.jobs.tables import CONFIG_PATH_KEY
from tests.odd_tables import SCHEMAS, make_edge_case_rows, write_tables
from tests.results import assert_matches_sql, bag, fetch_sql_rows

JOBS_WITH_SQL = {
    audits.meter_changes: audits.METER_CHANGES_SQL,
    audits.orphaned_readings: audits.ORPHANED_READINGS_SQL,
    audits.reconcile_sites: audits.SITE_RECONCILIATION_SQL,
    audits.stale_sites: audits.STALE_SITES_SQL,
    exports.backfill_readings: exports.READINGS_WITH_RUN_SQL,
    exports.export_all_tables: exports.COLUMN_REPORT_SQL,
    exports.snapshot_readings: scans.ALL_READINGS_SQL,
    lookups.enriched_requests: lookups.ENRICHED_REQUESTS_SQL,
    lookups.latest_readings: lookups.LATEST_READINGS_SQL,
    lookups.meter_ancestors: lookups.METER_ANCESTORS_SQL,
    lookups.readings_in_windows: lookups.READINGS_IN_WINDOWS_SQL,
    lookups.readings_of_active_sites: lookups.ACTIVE_SITE_READINGS_SQL,
    lookups.readings_of_requested_channels: lookups.REQUESTED_CHANNELS_SQL,
    lookups.readings_per_request: lookups.REQUESTED_READINGS_SQL,
    lookups.window_totals: lookups.WINDOW_TOTALS_SQL,
    planning.channels_in_use: planning.CHANNELS_IN_USE_SQL,
    planning.hot_channels: planning.HOT_CHANNELS_SQL,
    planning.reading_id_batches: planning.READING_ID_BATCHES_SQL,
    planning.split_key_profile: planning.SPLIT_KEY_PROFILE_SQL,
    pushdown.control_totals: pushdown.CONTROL_TOTALS_SQL,
    pushdown.daily_site_totals: pushdown.DAILY_SITE_TOTALS_SQL,
    pushdown.distinct_readings: pushdown.DISTINCT_READINGS_SQL,
    pushdown.labelled_readings: pushdown.LABELLED_READINGS_SQL,
    pushdown.meter_hierarchy: pushdown.METER_HIERARCHY_SQL,
    pushdown.meter_inventory: pushdown.METER_INVENTORY_SQL,
    pushdown.newest_readings: pushdown.LATEST_READING_PER_METER_SQL,
    pushdown.note_lengths: pushdown.NOTE_LENGTHS_SQL,
    pushdown.ranked_readings: pushdown.RANKED_READINGS_SQL,
    pushdown.readings_with_meters: pushdown.READINGS_WITH_METERS_SQL,
    pushdown.site_totals: pushdown.SITE_TOTALS_SQL,
    pushdown.unusual_readings: pushdown.UNUSUAL_READINGS_SQL,
    records.billing_meters: records.BILLING_METERS_SQL,
    records.load_typed_inspections: records.TYPED_INSPECTIONS_SQL,
    reports.channel_trends: reports.CHANNEL_TRENDS_SQL,
    reports.monthly_site_charges: reports.MONTHLY_SITE_CHARGES_SQL,
    reports.revenue_by_priority: reports.REVENUE_BY_PRIORITY_SQL,
    scans.assigned_readings: scans.ASSIGNED_READINGS_SQL,
    scans.check_reading_count: scans.READING_COUNTS_SQL,
    scans.edge_keys_by_bucket: scans.EDGE_KEYS_WITH_BUCKET_SQL,
    scans.edge_keys_by_each_type: scans.EDGE_KEYS_PER_TYPE_SQL,
    scans.inspections_within_connection_limit: scans.ALL_INSPECTIONS_SQL,
    scans.measurement_records: scans.MEASUREMENTS_SQL,
    scans.meters_by_serial_range: scans.ALL_METERS_SQL,
    scans.meters_by_site: scans.ALL_METERS_SQL,
    scans.readings_by_channel: scans.READING_VALUES_SQL,
    scans.readings_by_meter: scans.METER_READINGS_SQL,
    scans.readings_by_month: scans.READINGS_WITH_MONTH_SQL,
    scans.readings_by_site: scans.ALL_READINGS_SQL,
    streams.answer_reading_requests: streams.ANSWERED_REQUESTS_SQL,
    streams.catalog_channels: streams.CHANNEL_CATALOG_SQL,
    streams.follow_meter_changes: streams.CDC_METERS_SQL,
    streams.mirror_readings: scans.ALL_READINGS_SQL,
    streams.readings_of_cataloged_channels: scans.READING_VALUES_SQL,
    sync.purge_deleted_meters: sync.SURVIVING_METERS_SQL,
    sync.refresh_changed_sites: sync.REFRESHED_SITES_SQL,
    sync.synchronise_meters: sync.SYNCHRONISED_METERS_SQL,
    sync.upsert_recent_meters: sync.UPSERTED_METERS_SQL,
}
JOBS_WITH_OUTPUT = [job for job in JOBS_WITH_SQL if "output" in job.__annotations__]

FLOAT_AGGREGATE_COLUMNS = (
    "sum_value",
    "mean_value",
    "charge",
    "slope",
    "intercept",
    "rmse",
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, tmp_path_factory):
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return odd_dir if request.param == "odd" else str(data_root / "sf0.001")


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), data_dir, JOBS_WITH_SQL[job], FLOAT_AGGREGATE_COLUMNS
    )


@pytest.mark.parametrize("job", JOBS_WITH_OUTPUT)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, JOBS_WITH_SQL[job])


def test_overriding_keys_and_batch_size_preserves_results(spark, odd_dir):
    result_df = pushdown.labelled_readings(
        spark, odd_dir, keys=["meter_id"], batch_size=3
    )
    assert_matches_sql(result_df, odd_dir, pushdown.LABELLED_READINGS_SQL)


@pytest.fixture
def use_source(configure, tmp_path):
    def configure_source(**settings):
        (tmp_path / "config.json").write_text(json.dumps({"source": settings}))
        configure(CONFIG_PATH_KEY, str(tmp_path / "config.json"))

    return configure_source


def test_job_reads_configured_jdbc_source_instead_of_files(spark, derby, use_source):
    use_source(
        url=derby.load(
            "orders",
            SCHEMAS["orders"],
            [(1, 0.125, "a"), (2, 1.0, "a"), (3, None, None)],
        ).url
    )
    assert bag(reports.revenue_by_priority(spark, "nowhere")) == bag(
        [("a", 2, 113), (None, 1, None)]
    )
    with pytest.raises(ValueError, match="DB-API module"):
        scans.inspections_within_connection_limit(spark, "nowhere")


def test_job_connects_through_configured_dbapi_module(spark, odd_dir, use_source):
    use_source(
        module="duckdb",
        session_sql=[
            f"CREATE VIEW inspections AS FROM '{odd_dir}/inspections.parquet'"
        ],
    )
    assert_matches_sql(
        scans.inspections_within_connection_limit(spark, "nowhere"),
        odd_dir,
        scans.ALL_INSPECTIONS_SQL,
    )


def test_partitions_are_balanced_overall_and_per_site(spark, data_dir):
    rows = scans.readings_in_even_partitions(spark, data_dir).collect()
    assert bag(row[:3] for row in rows) == bag(
        fetch_sql_rows(data_dir, "SELECT id, group_a, value FROM readings")
    )
    for partition_id, size in Counter(row.slice for row in rows).items():
        assert partition_id in range(32) and size <= len(rows) / 32 + 4
    site_sizes = Counter(row.group_a for row in rows)
    for (site, _), size in Counter((row.group_a, row.slice) for row in rows).items():
        assert size <= site_sizes[site] / 16 + 15


def test_sample_includes_all_readings_of_sampled_meters(spark, data_dir):
    rows = scans.readings_of_sampled_meters(spark, data_dir).collect()
    readings = fetch_sql_rows(
        data_dir,
        "SELECT id, meter_id, group_a, value, taken_at FROM readings WHERE meter_id NOTNULL",
    )
    sampled_ids = {row.meter_id for row in rows}
    n_meters = len({row[1] for row in readings})
    assert bag(rows) == bag(row for row in readings if row[1] in sampled_ids)
    assert abs(len(sampled_ids) - n_meters / 10) <= 1 + 1.5 * math.sqrt(n_meters)


def test_each_meter_channel_pair_is_in_exactly_one_batch(spark, data_dir):
    rows = planning.meter_channel_batches(spark, data_dir).collect()
    assert bag(row[:2] for row in rows) == bag(
        fetch_sql_rows(data_dir, "SELECT DISTINCT meter_id, group_b FROM readings")
    )
    sizes = Counter(row.batch_id for row in rows)
    assert len(sizes) == math.ceil(len(rows) / 100)
    assert sum(size != 100 for size in sizes.values()) <= 1
    assert all(
        (row.batch_size, row.n_batches) == (sizes[row.batch_id], len(sizes))
        for row in rows
    )


def test_estimated_key_counts_are_within_tolerance(spark, data_dir):
    rows = planning.estimated_key_counts(spark, data_dir).collect()
    assert len(rows) == 5
    for row in rows:
        keys = fetch_sql_rows(data_dir, f"SELECT {row.candidate} FROM readings")
        assert (row.n_rows, row.est_fetches) == (
            len(keys),
            math.ceil(row.est_keys / 100),
        )
        assert row.est_keys == pytest.approx(len(set(keys)), rel=0.02)


def test_site_ranges_are_balanced_and_do_not_overlap(spark, data_dir):
    ranges = planning.site_range_stats(spark, data_dir).collect()
    readings = fetch_sql_rows(data_dir, "SELECT group_a, id FROM readings ORDER BY id")
    assert sum(row.n_rows for row in ranges) == len(readings)
    for site in {site for site, _ in readings}:
        ids = [
            reading_id for reading_site, reading_id in readings if reading_site == site
        ]
        target_size = len(ids) / math.ceil(len(ids) / math.ceil(len(readings) / 50))
        max_rows_per_id = max(Counter(ids).values())
        for range_no, row in enumerate(
            sorted(row for row in ranges if row.group_a == site), start=1
        ):
            ids_in_range = ids[: row.n_rows]
            ids = ids[row.n_rows :]
            assert (row.range_no, row.first_id, row.last_id) == (
                range_no,
                ids_in_range[0],
                ids_in_range[-1],
            )
            assert row.last_id not in ids
            assert abs(row.n_rows - target_size) <= 2 * max_rows_per_id
        assert ids == []


def test_meter_batches_are_balanced_by_row_count(spark, data_dir):
    rows = planning.balanced_meter_batches(spark, data_dir).collect()
    rows_per_meter = dict(
        fetch_sql_rows(
            data_dir, "SELECT meter_id, count(*) FROM readings GROUP BY meter_id"
        )
    )
    assert bag(row[:2] for row in rows) == bag(rows_per_meter.items())
    for row in rows:
        assert row.batch_id in range(32)
        assert row.batch_rows == sum(
            other.n_rows for other in rows if other.batch_id == row.batch_id
        )
        assert row.batch_rows <= sum(rows_per_meter.values()) / 32 + max(
            rows_per_meter.values()
        )


def test_resumed_export_matches_source(spark, data_dir):
    rows = exports.export_readings_in_two_runs(spark, data_dir).collect()
    summary_sql = "SELECT group_a, count(*), count(DISTINCT id), min(id), max(id) FROM readings GROUP BY group_a"
    assert bag(row[:5] for row in rows) == bag(fetch_sql_rows(data_dir, summary_sql))
    assert {row.run_no for row in rows} == ({1, 2} if rows else set())


def test_each_delivered_notice_is_in_exactly_one_batch(spark, data_dir):
    batches = streams.batch_change_notices(spark, data_dir).collect()
    notices = fetch_sql_rows(
        data_dir, "SELECT site_code, notice_id FROM change_notices"
    )
    assert bag(
        (batch.site_code, notice_id)
        for batch in batches
        for notice_id in batch.notice_ids
    ) == bag(notices)
    assert bag(batch[:3] for batch in batches) == bag(
        (site, start // 20, min(20, size - start))
        for site, size in Counter(site for site, _ in notices).items()
        for start in range(0, size, 20)
    )


def test_latest_reading_breaks_ties_by_id_then_value(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    readings = [
        (reading_id, "a", 0, value, 1, noon, noon, None)
        for reading_id, value in [(1, 9.0), (2, None), (2, -1.0)]
    ]
    folder = write_tables(
        tmp_path,
        {
            "readings": readings,
            "lookup_requests": [(7, None, "a", 0, None, noon, noon)],
        },
    )
    assert bag(lookups.latest_readings(spark, folder)) == bag([(7, 2, -1.0, noon)])


@pytest.mark.parametrize("blank", range(1, 6))
def test_lookups_handle_all_null_request_column(spark, tmp_path, blank):
    noon = datetime(2024, 5, 1, 12)
    request = [7, 1, "a", 0, datetime(2024, 1, 1), datetime(2025, 1, 1), noon]
    request[blank] = None
    folder = write_tables(
        tmp_path,
        {
            "readings": [(1, "a", 0, 1.0, 1, noon, noon, None)],
            "lookup_requests": [request],
        },
    )
    for job in (lookups.latest_readings, lookups.window_totals):
        assert_matches_sql(job(spark, folder), folder, JOBS_WITH_SQL[job])


def test_each_inspection_is_mapped_to_a_record(spark, data_dir):
    inspections = fetch_sql_rows(
        data_dir,
        "SELECT inspection_id, tags, detail FROM inspections ORDER BY inspection_id",
    )
    mapped_rows = records.inspection_records(spark, data_dir).collect()
    assert sorted(mapped_rows) == [*map(records.inspection_record, inspections)]


@pytest.mark.parametrize(
    "tags, expected",
    [(None, None), (" , ", []), (" a ,,A,a,\tb c", ["a", "A", "a", "\tb c"])],
)
def test_tags_are_split_and_trimmed_of_spaces(tags, expected):
    assert records.inspection_record((1, tags, None)) == (1, expected, None, None)


# Synthetic detail JSON; most cases are deliberately invalid.
@pytest.mark.parametrize(
    "detail, crew, checks",
    [
        (
            '{"crew": {"code": "a", "size": -2147483648, "x": 1}, "checks": []}',
            ("a", -(2**31)),
            [],
        ),
        ('{"crew": {"code": 7, "size": "7"}, "checks": {}}', (None, None), None),
        (
            '{"crew": [], "checks": [1, null, {}, {"name": "", "score": 0}]}',
            None,
            [None, None, (None, None), ("", 0)],
        ),
        (
            '{"checks": [{"score": true}, {"score": 1.0}, {"score": 2147483648}]}',
            None,
            [(None, None)] * 3,
        ),
        ('{"crew": 1, "crew": {"size": 1, "size": 2}}', (None, 2), None),
        ('{"crew": {"code": "\\ud800", "size": 1}}', (None, 1), None),
        pytest.param(
            '{"crew": {"code": "a", "size": ' + "9" * 5000 + "}}",
            ("a", None),
            None,
            id="long number",
        ),
        pytest.param("[" * 100_000, None, None, id="deep nesting"),
        ('{"crew": {"size": NaN}}', None, None),
        ('{"crew": {"size": 1}} x', None, None),
        ('{"crew": {"size": 1}', None, None),
        ("[]", None, None),
        ("", None, None),
    ],
)
def test_invalid_detail_field_does_not_affect_other_fields(detail, crew, checks):
    assert records.inspection_record((1, None, detail)) == (1, None, crew, checks)
