"""Check how often each operator shuffles document text when no data derived from the corpus can be broadcast."""

import re

import pytest

from keyfan import llm
from keyfan.cluster import stage_to_parquet
from tests.llm.corpus import create_documents_df, generate_text


def count_text_shuffles(df):
    """Count the shuffles in the query plan that include the text, either as a column or in an aggregation buffer."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(
        bool(re.search(r"\b(text|valueSet)#", columns)) for columns in exchange_inputs
    )


@pytest.fixture
def docs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return stage_to_parquet(
        create_documents_df(
            spark,
            [
                (doc_id, generate_text(doc_id % 9, 30), "abc"[doc_id % 3])
                for doc_id in range(12)
            ],
        )
    )


def test_drop_near_duplicates_shuffles_text_once(docs):
    assert count_text_shuffles(llm.drop_near_duplicates(docs)) == 1


def test_remove_shared_blocks_shuffles_text_once(docs):
    assert count_text_shuffles(llm.remove_shared_blocks(docs)) == 1


def test_mix_documents_shuffles_text_once(docs):
    assert (
        count_text_shuffles(llm.mix_documents(docs, llm.Mixture({"a": 2, "b": 1}))) == 1
    )


def test_select_blocks_does_not_shuffle_pruned_text_column(docs):
    assert (
        count_text_shuffles(
            llm.select_blocks(docs, llm.Mixture({"a": 2, "b": 1})).drop("text")
        )
        == 0
    )


def test_sharding_shuffles_text_once(docs):
    sharded_df = llm.interleave_into_shards(docs, 4)
    assert count_text_shuffles(sharded_df) == 1
    assert count_text_shuffles(sharded_df.drop("text")) == 0


def test_decontamination_does_not_shuffle_text(spark, docs):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(1, 30))], "item_id bigint, text string"
    )
    assert (
        count_text_shuffles(llm.drop_contaminated(docs, llm.Benchmark(benchmark_df)))
        == 0
    )


def test_host_rules_shuffle_text_only_when_included_in_output(docs):
    assert count_text_shuffles(llm.apply_host_rules(docs, carry=["doc_id"])) == 0
    assert count_text_shuffles(llm.apply_host_rules(docs)) == 1
