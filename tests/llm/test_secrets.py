"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from collections import Counter
from dataclasses import replace

from keyfan.llm import scan_history
from keyfan.llm.secrets import BASE_RULES, FORMAT_RULES
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def plain_findings(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_brute_force(spark, open_table):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "Secret'",
        ": ",
        "=",
        '"',
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "😀",
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token: token: madeupvalue",
        "toKen=madeupvalue",
        "é passwd=madeup " * 20_000,
    ]
    scanned_df = scan_history(
        create_documents_df(spark, enumerate(texts)), open_table(), BASE_RULES
    )
    result = dict(scanned_df.select("doc_id", "findings").collect())
    assert result == dict(enumerate(map(plain_findings, texts)))
    assert {span.kind for spans in result.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_credential_formats(spark, open_table):
    secrets = {
        "private_key": "TUFERVVQ" * 8,
        "web_token": "eyJtYWRl.eyJ1cA.c2ln",
        "prefixed_token": "ghp_" + "madeup" * 6,
        "url_password": "made-up",
    }
    text = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END é {} {} db://me:{}@example.org".format(
        *secrets.values()
    )
    (row,) = scan_history(
        create_documents_df(spark, [(1, text)]), open_table(), FORMAT_RULES
    ).collect()
    assert {span.kind: text[span.start : span.end] for span in row.findings} == secrets


def test_incremental_scan_processes_only_new_blobs_and_changed_rules(spark, open_table):
    def scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, commit int, text string"
        )
        return {
            row[:2]: len(row.findings)
            for row in scan_history(versions_df, open_table(), rules).collect()
        }

    def count_scanned_blob_rule_pairs():
        return sum(len(entry.rule_versions) for entry in open_table().read().collect())

    history = [
        ("a.env", 1, "token=madeup"),
        ("copy.env", 1, "token=madeup"),
        ("a.env", 2, "removed"),
    ]
    assert scan(history, BASE_RULES) == {
        ("a.env", 1): 1,
        ("copy.env", 1): 1,
        ("a.env", 2): 0,
    }
    assert count_scanned_blob_rule_pairs() == 2 * 3

    history += [("moved.env", 3, "token=madeup"), ("b.env", 3, "secret: madeupagain")]
    assert sum(scan(history, BASE_RULES).values()) == 4
    assert count_scanned_blob_rule_pairs() == 3 * 3

    stricter_rules = [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    assert sum(scan(history, stricter_rules).values()) == 1
    assert sum(scan(history, BASE_RULES).values()) == 4
    assert count_scanned_blob_rule_pairs() == 3 * 4


def test_ledger_caches_value_and_whole_match_spans_separately(spark, open_table):
    # The credential is a fake test value.
    versions_df = create_documents_df(spark, [(1, "token=madeup")])
    value_only_rule = replace(BASE_RULES[0], whole_match=False)
    assert scan_history(
        versions_df, open_table(), [value_only_rule]
    ).first().findings == [("assign", 6, 12)]
    assert scan_history(versions_df, open_table(), BASE_RULES).first().findings == [
        ("assign", 0, 12)
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, open_table):
    rows = [*make_edge_case_rows(), *[(None, "token=madeup", None)] * 2]
    result = scan_history(
        add_extra_columns(create_documents_df(spark, rows), "blob", "findings"),
        open_table(),
    ).collect()
    expected = Counter((doc_id, *plain_findings(text)) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, *row.findings) for row in result) == expected
    assert_extra_columns_preserved(result)


def test_empty_input(spark, open_table):
    assert scan_history(create_documents_df(spark, []), open_table()).collect() == []
