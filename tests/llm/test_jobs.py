import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from keyfan.cluster import stage_to_parquet
from keyfan.jobs.tables import read_parquet_table
from keyfan.llm import jobs
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
    words,
)
from tests.llm.test_host_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_secrets import plain_findings
from tests.llm.test_sharding import (
    assert_shards_balanced_and_contiguous,
    collect_in_shard_order,
)
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_parquet_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def leaking(spark, folder, texts):
    items = [
        row.text for row in read_parquet_table(spark, folder, "benchmark").collect()
    ]
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_deduplicates_long_lines_across_documents_without_data_loss(
    spark, folder, texts
):
    rows = jobs.deduplicated_lines(spark, folder).collect()
    doc_frequencies = Counter(
        line for row in rows for line in set(row.text.split("\n")) if line
    )
    assert all(
        count == 1 for line, count in doc_frequencies.items() if len(words(line)) >= 8
    )
    assert set(doc_frequencies) == {
        line for text in texts.values() for line in text.split("\n") if line
    }


def test_source_mix_meets_targets_within_tolerance(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    sampled_sizes = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size == 2 * len(words(texts[row.doc_id]))
        sampled_sizes[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        total == pytest.approx(target, rel=0.01)
        for (_, target), total in sampled_sizes.items()
    )


def test_host_rule_counts_match_reference(spark, folder, texts):
    rows = collect_by_doc_id(jobs.host_filter_results(spark, folder))
    assert all(
        [rows[doc_id][name] for name in COUNT_COLUMNS] == reference_counts(text)
        for doc_id, text in texts.items()
    )
    assert all(row.kept != row.base_failed for row in rows.values())


def test_histogram_counts_every_document(spark, folder, texts):
    rows = jobs.token_length_histogram(spark, folder).collect()
    assert sum(row.n_docs for row in rows) == len(texts)
    assert max(rows).truncated_tokens == sum(row.n_docs * row.n_tokens for row in rows)


def test_fingerprints_are_hex_encoded(spark, folder, texts):
    rows = collect_by_doc_id(jobs.near_duplicates(spark, folder))
    assert all(
        rows[doc_id].fingerprint == f"{reference_fingerprint(text):016x}"
        for doc_id, text in texts.items()
    )


def test_manifest_lists_size_and_checksum_of_every_document(spark, folder, texts):
    rows = collect_in_shard_order(jobs.shard_manifest(spark, folder))
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert_shards_balanced_and_contiguous(rows, 24)


def test_flags_exactly_the_contaminated_documents(spark, folder, leaking):
    assert leaking
    assert (
        set(
            collect_by_doc_id(
                jobs.benchmark_contamination(spark, folder).filter("contaminated")
            )
        )
        == leaking
    )


def test_secret_spans_and_digests_match_reference(spark, folder, texts):
    rows = collect_by_doc_id(jobs.secret_findings(spark, folder))
    for doc_id, text in texts.items():
        spans = ",".join("{}:{}:{}".format(*span) for span in plain_findings(text))
        assert (rows[doc_id].spans, rows[doc_id].base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert rows[doc_id].n_assign == spans.count("assign")


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The credentials are fake test values.
    spans_by_text = {
        "😀 PassWord: 'madeup'": "assign:2:19",
        f'token = "{"0a" * 12}"': "assign:0:33,hex:9:33",
        f"api_key=AKIA{'EXAMPLE0' * 2} secret=madeup": "assign:0:28,access:8:28,assign:29:42",
        "password = short": "",
    }
    create_documents_df(spark, enumerate(spans_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        jobs.secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert rows == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out_fold"),
    [(jobs.quality_scores, "quality", 4, 2), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_held_out_accuracy(spark, data_root, job, label, folds, held_out_fold):
    folder = str(data_root / "sf0.01")
    rows = (
        job(spark, folder)
        .join(read_parquet_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out_fold)
        for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_pipeline_applies_every_stage(spark, folder, texts, leaking):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [
        *read_parquet_table(spark, folder, "documents").columns,
        "shard",
        "slot",
    ]
    rows = collect_in_shard_order(result)
    copy_counts = Counter(row.doc_id for row in rows)
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert not set(copy_counts) & set(
        collect_by_doc_id(
            read_parquet_table(spark, folder, "labels").filter("quality = 0")
        )
    )
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    assert not set(copy_counts) & leaking
    assert set(copy_counts.values()) == {1, 2}
    assert_shards_balanced_and_contiguous(rows, 24)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, name, apply
):
    docs = add_extra_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "score",
        "size",
        "contaminated",
    )
    result = stage_to_parquet(apply(spark, docs, folder))
    assert result.columns == docs.columns + (
        ["shard", "slot"] if name == "sharding" else []
    )
    rows = result.collect()
    assert all(
        row[:3] in make_edge_case_rows()
        and row.score == row.size == row.contaminated == "extra"
        for row in rows
    )
    assert_extra_columns_preserved(rows)
    assert apply(spark, create_documents_df(spark, []), folder).collect() == []
