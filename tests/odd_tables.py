"""A small synthetic metering database with extreme, duplicate, null and malformed values for edge case tests."""

import random
from datetime import date, datetime
from decimal import Decimal

from tests.databases import EDGE_CASE_LABELS, write_parquet

METER_SCHEMA = """
    meter_id bigint, serial string, site_code string, parent_id bigint, model string, tariff decimal(12,4),
    installed_on date, updated_at timestamp_ntz"""

SCHEMAS = {
    "readings": """
        id bigint, group_a string, group_b int, value float, meter_id bigint, taken_at timestamp_ntz,
        stored_at timestamp_ntz, note string""",
    "sites": "site_code string, site_name string, district string, shard string, active boolean",
    "meters": METER_SCHEMA,
    "meters_copy": METER_SCHEMA,
    "meter_versions": f"version_id bigint, {METER_SCHEMA}, valid_from timestamp_ntz, deleted boolean",
    "edge_keys": """
        id bigint, s string, n int, d decimal(12,2), f float, dt date, ts timestamp_ntz, flag boolean, big bigint,
        dbl double, bin binary""",
    "inspections": """
        inspection_id bigint, site_code string, meter_id bigint, visited string, dial string, fee string,
        passed string, tags string, detail string""",
    "lookup_requests": """
        request_id bigint, meter_id bigint, group_a string, group_b int, from_at timestamp_ntz, to_at timestamp_ntz,
        sent_at timestamp_ntz""",
    "change_notices": """
        notice_id bigint, meter_id bigint, site_code string, kind string, changed_at timestamp_ntz,
        sent_at timestamp_ntz""",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderpriority string",
}

IDS = [-(2**63), -17, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(1, 15)]
METER_IDS = [*IDS, None, 404]
TEXTS = [*EDGE_CASE_LABELS, "a\0b", "a\nb", "é", "É", "49", "0049"]
SITES = TEXTS + ["a"] * 10
CHANNELS = [None, 0, 0, 0, 7, -(2**31), 2**31 - 1]
VALUES = [None, 0.0, -1.5, 0.1, 3.25, 9999.99]
FLAGS = [None, True, True, False]
DATES = [None, date(1, 1, 1), date(1582, 10, 10), date(2024, 2, 29), date(9999, 12, 31)]
TIMES = [
    None,
    datetime(1500, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
]
TARIFFS = [None, Decimal("0.0050"), Decimal("-1.2350"), Decimal("99999999.9999")]


def write_tables(data_dir, rows_by_table):
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in SCHEMAS.items():
        write_parquet(
            data_dir / f"{table}.parquet", schema, rows_by_table.get(table, [])
        )
    return str(data_dir)


def make_edge_case_rows():
    rng = random.Random(11)

    def generate_rows(keys, *column_choices):
        return [(key, *map(rng.choice, column_choices)) for key in keys]

    def add_duplicates(rows):
        return rows + rows[::5]

    meter_choices = (TEXTS, SITES, METER_IDS, [None, "", "m"], TARIFFS, DATES, TIMES)
    meters = generate_rows(IDS, *meter_choices)
    amounts = [None, Decimal("0.00"), Decimal("-9999999999.99")]
    doubles = [None, 0.3, 0.30000000000000004, 5e-324]
    blobs = [None, b"", b"\0", b"\xff"]
    inspection_choices = (
        [None, " 2024-02-29", "2023-02-29", "0000-01-01"],
        ["", "+7", "2147483648"],
        [None, "-2.675", "9999999999.995", "1,5"],
        [" ", "TRUE", "0", "yes"],
        [None, " a,,b "],
        [None, "{", '{"crew": {"size": 2}}'],
    )
    notes = [None, "", "🔧é" * 9000]
    prices = [None, float("nan"), float("-inf"), 1e17, 9e16, 0.125, -0.625, 19.99]
    return {
        "readings": add_duplicates(
            generate_rows(
                IDS * 12, SITES, CHANNELS, VALUES, METER_IDS, TIMES, TIMES, notes
            )
        ),
        "sites": generate_rows(
            [text for text in TEXTS[:-3] if text is not None],
            TEXTS,
            [None, "", "east"],
            TEXTS[2:7],
            FLAGS,
        ),
        "meters": meters,
        "meters_copy": add_duplicates(
            meters[::2] + generate_rows([*IDS[::3], 404], *meter_choices)
        ),
        "edge_keys": add_duplicates(
            generate_rows(
                IDS * 3,
                TEXTS,
                CHANNELS,
                amounts,
                VALUES,
                DATES,
                TIMES,
                FLAGS,
                METER_IDS,
                doubles,
                blobs,
            )
        ),
        "inspections": generate_rows(range(60), SITES, METER_IDS, *inspection_choices),
        "lookup_requests": add_duplicates(
            generate_rows(
                range(80), METER_IDS, SITES, CHANNELS, TIMES, TIMES, TIMES[1:]
            )
        ),
        "change_notices": add_duplicates(
            generate_rows(
                range(14),
                [*IDS, 404],
                SITES,
                ["update", "delete"],
                TIMES[1:],
                TIMES[1:],
            )
        ),
        "orders": generate_rows(range(90), prices, SITES),
        "meter_versions": [
            (version_id, *meter, datetime(2024, month, day), deleted)
            for version_id, meter, month, day, deleted in generate_rows(
                range(90),
                meters + generate_rows(IDS, *meter_choices),
                [9, 10, 11, 12],
                [1, 15],
                [False, False, True],
            )
        ],
    }
