"""Check that results are unaffected by task retries or by the partitioning and join strategies used at scale."""

from collections import Counter

import pytest
from pyspark import TaskContext

from keyfan import StoredTable, llm
from keyfan.cluster import new_staging_path
from tests.llm.corpus import create_documents_df, generate_text

# The password is a fake test value.
ROWS = [
    (
        n,
        f"{generate_text(n % 11, 30)}\n{generate_text(n % 4, 30)} password=x{n % 4}abcdef",
        "aab"[n % 3],
    )
    for n in range(60)
]

OPERATORS = {
    "lines": llm.remove_shared_blocks,
    "near duplicates": llm.drop_near_duplicates,
    "hosts": llm.apply_host_rules,
    "mixing": lambda docs: llm.select_blocks(
        docs, llm.Mixture({"a": 1, "b": 1}, budget=1.2, shards=4)
    ),
    "whole documents": lambda docs: llm.mix_documents(
        docs, llm.Mixture({"a": 1, "b": 1}, budget=1.2, shards=4)
    ),
    "sharding": lambda docs: llm.interleave_into_shards(docs, 4),
    "secrets": lambda docs: llm.scan_history(docs, create_ledger(docs.sparkSession)),
}


def create_ledger(spark):
    return StoredTable(spark, new_staging_path(spark, "ledger"))


def inject_first_attempt_failure(docs, marker_file):
    """Pass rows through unchanged, but fail a task's first attempt after it emits the row with ``doc_id`` 0."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and 0 in batch["doc_id"].to_pylist()
            ):
                marker_file.touch()
                raise ConnectionError("the executor is gone")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_stable_across_task_retries_and_partitioning(
    spark, configure, tmp_path, name
):
    expected = Counter(
        map(repr, OPERATORS[name](create_documents_df(spark, ROWS)).collect())
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "3")
    result = OPERATORS[name](
        inject_first_attempt_failure(
            create_documents_df(spark, ROWS[::-1]), tmp_path / "failed"
        )
    )
    assert Counter(map(repr, result.collect())) == expected
    assert (tmp_path / "failed").exists()
