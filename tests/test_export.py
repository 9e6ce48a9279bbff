"""Tests for snapshot, resumable and multi-table exports, and for the CLI."""

import json

import pytest

import keyfan
from keyfan import Scan
from keyfan.cli import main
from tests.databases import ITEMS, fail_on
from tests.results import bag

SCAN_BY_ID = Scan("items", ["id"], batch_size=10)


def test_snapshot_is_replaced_only_on_success(duck, open_table):
    scan = Scan("items", ["label"])
    keyfan.export_snapshot(duck.with_items().source(), scan, open_table())
    with pytest.raises(Exception, match="went away"):
        keyfan.export_snapshot(
            duck.with_items(ITEMS[:9]).source(fail_on("O'B")), scan, open_table()
        )
    assert bag(open_table().read()) == bag(ITEMS)
    keyfan.export_snapshot(duck.source(), scan, open_table())
    assert bag(open_table().read()) == bag(ITEMS[:9])


def test_export_resumes_after_max_batches(any_database, open_table):
    source = any_database.with_items().source()
    scan = any_database.declare(SCAN_BY_ID)
    assert not keyfan.resume_export(source, scan, open_table(), max_batches=3).complete
    assert keyfan.resume_export(source, scan, open_table()).complete
    assert bag(open_table().read()) == bag(
        (*row, 1 if row[0] < 30 else 2) for row in ITEMS
    )


def test_export_resumes_from_last_commit_after_failure(duck, open_table):
    with pytest.raises(Exception, match="went away"):
        keyfan.resume_export(
            duck.with_items().source(fail_on(55)),
            SCAN_BY_ID,
            open_table(),
            batches_per_commit=2,
        )
    assert bag(open_table().read()) == bag((*row, 1) for row in ITEMS if row[0] < 40)

    keyfan.resume_export(duck.source(), SCAN_BY_ID, open_table())
    assert sorted(
        value for _, params in duck.log.statements() for value in params
    ) == list(range(40, 70))
    assert bag(open_table().read().drop("run_no")) == bag(ITEMS)

    assert keyfan.resume_export(duck.source(), SCAN_BY_ID, open_table()).n_runs == 2
    assert duck.log.events() == []


def test_resume_export_rejects_different_scan(duck, open_table):
    keyfan.plan_export(duck.with_items().source(), SCAN_BY_ID, open_table())
    with pytest.raises(ValueError, match="other than"):
        keyfan.resume_export(duck.source(), SCAN_BY_ID.narrowed("id > 3"), open_table())


def test_exports_and_describes_multiple_tables(duck, tmp_path):
    source = (
        duck.load("full_one", "K string, v binary", [("", b""), (None, b"")])
        .load("bare", "k int", [])
        .source()
    )
    tables = keyfan.export_tables(
        source,
        {"Full": Scan("full_one", ["K"]), "bare": Scan("bare", ["k"])},
        str(tmp_path),
    )
    expected = [("full", "k", 1, 2, 1), ("full", "v", 2, 2, 0), ("bare", "k", 1, 0, 0)]
    assert bag(keyfan.describe_tables(tables)) == bag(expected)


@pytest.mark.parametrize(
    "last, message",
    [
        ({"other": Scan("absent", ["id"])}, "absent"),
        ({"other": Scan("items", ["absent"])}, "absent"),
        ({"../other": SCAN_BY_ID}, "folder"),
        ({"ITEMS": SCAN_BY_ID}, "case"),
    ],
)
def test_all_tables_are_validated_before_fetching(duck, tmp_path, last, message):
    with pytest.raises(Exception, match=message):
        keyfan.export_tables(
            duck.with_items().source(),
            {"items": SCAN_BY_ID, **last},
            str(tmp_path / "out"),
        )
    assert duck.log.statements() == []


@pytest.fixture
def run_command(spark, tmp_path, capsys):
    def run(command, config, *args):
        (tmp_path / "config.json").write_text(json.dumps(config))
        exit_code = main([command, str(tmp_path / "config.json"), *args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_cli_profile_check_and_export(spark, derby, run_command, tmp_path, monkeypatch):
    monkeypatch.setenv("DATABASE_URL", derby.with_items().url)
    config = {
        "source": {"url": "${DATABASE_URL}"},
        "tables": {"items": {"keys": ["channel"], "batch_size": 3}},
    }
    exit_code, (profile,) = run_command("profile", config)
    assert (exit_code, profile["n_keys"], profile["n_fetches"]) == (0, 4, 2)
    assert run_command("check", config)[0] == 0
    exit_code, report = run_command("export", config, str(tmp_path / "out"))
    assert (exit_code, [line["column_name"] for line in report]) == (
        0,
        ["id", "label", "channel", "amount"],
    )
    assert bag(
        keyfan.StoredTable(spark, str(tmp_path / "out" / "items")).read()
    ) == bag(ITEMS)


def test_cli_check_exits_nonzero_on_count_mismatch(sqlite, run_command):
    settings = sqlite.load("codes", "code string", [("007",)]).settings()
    config = {
        "source": {"module": settings.module, "arguments": settings.arguments},
        "tables": {
            "codes": {
                "keys": ["code"],
                "schema": "code string",
                "key_types": {"code": "int"},
            }
        },
    }
    exit_code, (counts,) = run_command("check", config)
    assert (exit_code, counts["complete"]) == (1, False)
