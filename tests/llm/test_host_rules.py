import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from keyfan.llm import apply_host_rules, host_of
from keyfan.llm.host_rules import fit_beta_prior
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_counts_match_brute_force_including_edge_cases(spark):
    rng = random.Random(1)
    noisy_rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n", "😀\r"], k=n % 60)))
        for n in range(100, 400)
    ]
    boundary_row = (99, f"a b c d e {generate_text(1, 40)} a b c d e")
    rows = [*make_edge_case_rows(), *noisy_rows, boundary_row, (98, "again " * 50_000)]
    result = apply_host_rules(
        add_extra_columns(create_documents_df(spark, rows), "n_words", "kept")
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(row[:2] for row in rows)
    assert all(
        [row[name] for name in COUNT_COLUMNS] == reference_counts(row.text)
        for row in result
    )
    assert not any(row.kept and row.base_failed for row in result)
    assert not reference_counts(boundary_row[1])[-1]
    assert_extra_columns_preserved(result)


def test_smoothed_failure_rate_rejects_large_failing_host_but_keeps_small_one(spark):
    host_counts = {
        "spam": (20, 80),
        "unlucky": (1, 2),
        None: (1, 30),
        **{f"fine{n}": (19, 1) for n in range(40)},
    }
    rows = [
        (0, text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [generate_text(1, 20)] * n_good + ["buy"] * n_bad
    ]
    result = (
        apply_host_rules(create_documents_df(spark, rows), carry=["source"])
        .filter("not base_failed")
        .collect()
    )
    rows_by_host = {row.source: row for row in result}
    assert [host for host, row in rows_by_host.items() if not row.kept] == ["spam"]
    assert rows_by_host["spam"].host_docs == 100
    assert 0.75 < rows_by_host["spam"].host_failure_rate < 0.8
    assert 0.1 < rows_by_host["unlucky"].host_failure_rate < 0.5
    assert rows_by_host[None].host_failure_rate is None


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(2)
    host_params = [(rng.randint(1, 40), rng.betavariate(2, 8)) for _ in range(4000)]
    host_counts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in host_params
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_counts, "docs long, failures long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_extracts_host_from_url(spark):
    hosts_by_url = {
        "https://WWW.Example.org:8/a?b": "example.org",
        "http://m.com/": "m.com",
        "not a url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in hosts_by_url], "url string")
    assert dict(urls_df.select("url", host_of(col("url"))).collect()) == hosts_by_url


def test_handles_empty_input(spark):
    assert apply_host_rules(create_documents_df(spark, [])).collect() == []
