"""Command-line interface for running the scans defined in a configuration file."""

from __future__ import annotations

import argparse
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

import keyfan
from keyfan import Scan, Source, source_from


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON lines and return the exit code."""
    options = _build_parser().parse_args(argv)
    config = json.loads(options.config.read_text())
    scans = {
        name: Scan(**{"table": name, **settings})
        for name, settings in config["tables"].items()
    }
    source = source_from(
        SparkSession.builder.appName("keyfan").getOrCreate(), config["source"]
    )
    return options.run(source, scans, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyfan", description=keyfan.__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, handler in {
        "profile": _run_profile,
        "check": _run_check,
        "export": _run_export,
    }.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.add_argument(
            "config", type=Path, help="a JSON file with a source and its tables"
        )
        subparser.set_defaults(run=handler)
    subparsers.choices["export"].add_argument(
        "output", help="the folder that gets one folder per table"
    )
    return parser


def _run_profile(
    source: Source, scans: Mapping[str, Scan], _: argparse.Namespace
) -> int:
    """show how each table's keys would split it"""
    for name, scan in scans.items():
        print(
            json.dumps(
                {
                    "table_name": name,
                    **keyfan.profile_keys(source, [scan]).first().asDict(),
                }
            )
        )
    return 0


def _run_check(source: Source, scans: Mapping[str, Scan], _: argparse.Namespace) -> int:
    """read each table and fail unless all its rows arrive"""
    exit_code = 0
    for name, scan in scans.items():
        counts = keyfan.count_check(source, scan).first()
        print(json.dumps({"table_name": name, **counts.asDict()}))
        if not counts.complete:
            exit_code = 1
    return exit_code


def _run_export(
    source: Source, scans: Mapping[str, Scan], options: argparse.Namespace
) -> int:
    """copy each table to Parquet files and report one line per column"""
    for row in keyfan.describe_tables(
        keyfan.export_tables(source, scans, options.output)
    ).collect():
        print(json.dumps(row.asDict()))
    return 0
