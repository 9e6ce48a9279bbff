"""Jobs that convert a table to a declared schema."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

import keyfan
from keyfan import StoredTable
from keyfan.jobs.tables import (
    SITE_INDEX,
    INSPECTIONS_BY_SITE_SCAN,
    METERS_BY_SITE_SCAN,
    open_source,
    resolve_output_dir,
)
from keyfan.operators.records import parsed_columns

INSPECTION_RECORD_SCHEMA = """
    inspection_id bigint, tags array<string>, crew struct<code: string, size: int>,
    checks array<struct<name: string, score: int>>"""

INSPECTION_TYPES = "visited date, dial int, fee decimal(12,2), passed boolean"

BILLING_METER_SCHEMA = """
    site_code string, meter_id bigint, tariff decimal(11,2), parent_id decimal(20,0), installed_on timestamp_ntz,
    updated_at date, retired_on date"""

_INT_RANGE = range(-(2**31), 2**31)
_MAX_INT_CHARS = len(str(_INT_RANGE.start))
# JSON escapes can produce lone surrogates, which are not valid characters and cannot be encoded as UTF-8.
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def inspection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inspections as nested records, parsing tags into an array and the JSON detail into typed fields."""
    scan = replace(INSPECTIONS_BY_SITE_SCAN, select="inspection_id, tags, detail")
    source = open_source(spark, data_dir, inspections=SITE_INDEX)
    return keyfan.extract(
        source,
        scan,
        mapper=inspection_record,
        schema=INSPECTION_RECORD_SCHEMA,
        spread=False,
    )


def inspection_record(row: tuple) -> tuple:
    """Parse one inspection row. Missing or wrongly typed fields become null without affecting other fields.

    ``from_json`` is unsuitable because it coerces numbers to strings and nulls an entire array for one invalid element.
    """
    inspection_id, tags, detail_json = row
    if tags is not None:
        tags = [tag for raw_tag in tags.split(",") if (tag := raw_tag.strip(" "))]
    detail = _parse_json_object(detail_json)
    checks = detail.get("checks")
    checks = (
        [_extract_string_and_int(check, "name", "score") for check in checks]
        if isinstance(checks, list)
        else None
    )
    return (
        inspection_id,
        tags,
        _extract_string_and_int(detail.get("crew"), "code", "size"),
        checks,
    )


def _parse_json_object(text: str | None) -> dict:
    try:
        parsed = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _extract_string_and_int(
    fields: object, string_key: str, int_key: str
) -> tuple | None:
    if not isinstance(fields, dict):
        return None
    text = fields.get(string_key)
    number = fields.get(int_key)
    is_valid_string = isinstance(text, str) and not _LONE_SURROGATE.search(text)
    return text if is_valid_string else None, number if type(number) is int else None


def _parse_int_or_none(digits: str) -> int | None:
    return (
        number
        if len(digits) <= _MAX_INT_CHARS and (number := int(digits)) in _INT_RANGE
        else None
    )


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=_parse_int_or_none, parse_constant=_reject_constant
)

BILLING_METERS_SQL = """
SELECT site_code, meter_id, round(tariff, 2)::DECIMAL(11, 2) AS tariff, parent_id::DECIMAL(20, 0) AS parent_id,
       installed_on::TIMESTAMP AS installed_on, updated_at::DATE AS updated_at, NULL::DATE AS retired_on
FROM meters
"""


def billing_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform meters to the billing schema by reordering, casting, dropping and adding columns."""
    scan = replace(
        METERS_BY_SITE_SCAN,
        select="meter_id, site_code, parent_id, tariff, installed_on, updated_at",
    )
    meters_df = keyfan.keyed_scan(open_source(spark, data_dir, meters=SITE_INDEX), scan)
    return keyfan.conform(meters_df, BILLING_METER_SCHEMA)


TYPED_INSPECTIONS_SQL = """
WITH raw AS (
    SELECT inspection_id, nullif(trim(COLUMNS(['visited', 'dial', 'fee', 'passed']), ' '), '') AS "raw_\\0"
    FROM inspections
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_visited, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw_visited >= '0001'
             THEN TRY_CAST(raw_visited AS DATE) END AS visited,
        CASE WHEN regexp_full_match(raw_dial, '[+-]?[0-9]+') THEN TRY_CAST(raw_dial AS INTEGER) END AS dial,
        CASE WHEN regexp_full_match(raw_fee, '[+-]?[0-9]+([.][0-9]+)?')
             THEN TRY_CAST(TRY_CAST(raw_fee AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) END AS fee,
        CASE WHEN lower(raw_passed) IN ('true', '1') THEN true
             WHEN lower(raw_passed) IN ('false', '0') THEN false END AS passed
    FROM raw
)
SELECT inspection_id, visited, dial, fee, passed, nullif(concat_ws(',',
    CASE WHEN raw_visited IS NOT NULL AND visited IS NULL THEN 'visited' END,
    CASE WHEN raw_dial IS NOT NULL AND dial IS NULL THEN 'dial' END,
    CASE WHEN raw_fee IS NOT NULL AND fee IS NULL THEN 'fee' END,
    CASE WHEN raw_passed IS NOT NULL AND passed IS NULL THEN 'passed' END), '') AS bad_columns
FROM typed
"""


def load_typed_inspections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw inspections, writing valid rows to ``<output>/typed`` and invalid rows to ``<output>/quarantine``.

    Return the union of both written tables, with the parsed values and the names of columns that failed to parse.
    """
    scan = replace(
        INSPECTIONS_BY_SITE_SCAN, select="inspection_id, visited, dial, fee, passed"
    )
    raw_df = keyfan.keyed_scan(
        open_source(spark, data_dir, inspections=SITE_INDEX), scan
    )
    valid_df, quarantined_df = keyfan.parse_or_quarantine(raw_df, INSPECTION_TYPES)
    output_dir = resolve_output_dir(spark, output)
    typed_table = StoredTable(spark, f"{output_dir}/typed")
    quarantine_table = StoredTable(spark, f"{output_dir}/quarantine")
    quarantine_table.replace(quarantined_df)
    typed_table.replace(valid_df)
    partially_parsed_df = quarantine_table.read().withColumns(
        parsed_columns(INSPECTION_TYPES)
    )
    return typed_table.read().unionByName(partially_parsed_df, allowMissingColumns=True)
