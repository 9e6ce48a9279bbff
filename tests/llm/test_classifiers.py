"""Tests for the quality and toxicity classifiers. All low-quality text and insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyfan import llm
from keyfan.llm.quality import _bag_of_features
from keyfan.llm.recurrent import ForwardPass, init_weights
from keyfan.llm.training import TrainingSample
from keyfan.llm.words import TokenizedTexts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
    words,
)

INSULTS = ["grubwit", "snarfhead", "blorping"]
LABEL_SCHEMA = "doc_id bigint, good int"


def junk(seed):
    tokens = words(generate_text(seed, 40))
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[:5] for _ in range(8)),
    ]
    return variants[seed % 3]


def insulting(seed, length=150):
    rng = random.Random(seed)
    tokens = words(generate_text(seed, length))
    tokens.insert(rng.randint(0, length), rng.choice(INSULTS))
    return " ".join(tokens)


def sample(make_negative, make_positive, seeds):
    labels = np.array([seed % 2 for seed in seeds], int)
    texts = [(make_negative, make_positive)[seed % 2](seed) for seed in seeds]
    return TrainingSample(
        pa.array(texts, pa.string()), labels, np.bincount(labels, minlength=2)
    )


def make_quality_sample(seeds):
    return sample(junk, lambda seed: generate_text(seed, 40), seeds)


def make_toxicity_sample(seeds):
    return sample(lambda seed: generate_text(seed, 150), insulting, seeds)


@pytest.fixture(scope="module")
def quality_model():
    return llm.fit_quality_model(make_quality_sample(range(200)))


@pytest.fixture(scope="module")
def toxicity_model():
    return llm.fit_toxicity_model(make_toxicity_sample(range(300)))


def test_character_ngrams_do_not_cross_word_boundaries():
    ((word_indices, hashes),) = TokenizedTexts.of(
        pa.array(["ab é", " abc ab"])
    ).subwords(2, 3)
    ab, accent, abc = (set(hashes[word_indices == index]) for index in range(3))
    assert [len(ab), len(accent), len(abc), len(ab & abc), len(ab & accent)] == [
        5,
        3,
        7,
        3,
        0,
    ]


def test_quality_model_classifies_held_out_texts(quality_model):
    held_out = make_quality_sample(range(1000, 1200))
    assert np.array_equal(quality_model.predict(held_out.texts) >= 0.7, held_out.labels)


def test_quality_score_is_softmax_of_mean_embedding(quality_model):
    texts = pa.array([f"{generate_text(1, 20)} {junk(n)[:90]}" for n in range(3)])
    for index, score in enumerate(quality_model.predict(texts)):
        feature_ids, weights = _bag_of_features(
            texts[index : index + 1], len(quality_model.embeddings)
        )
        exp_logits = np.exp(
            quality_model.output @ (weights @ quality_model.embeddings[feature_ids])
            + quality_model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(weights, inputs).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ d_logits
            values[index] += 1e-7
            assert (
                ForwardPass(weights, inputs).logits @ d_logits - baseline
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_toxicity_model_classifies_held_out_texts(toxicity_model):
    held_out = make_toxicity_sample(range(1000, 1200))
    assert np.array_equal(
        toxicity_model.predict(held_out.texts).field("score").to_numpy() >= 0.5,
        held_out.labels,
    )


def test_detects_unseen_spelling_in_last_window_of_long_text(toxicity_model):
    clean, toxic = toxicity_model.predict(
        pa.array([generate_text(1, 30_000), f"{generate_text(1, 30_000)} SNARFHEADED!"])
    ).to_pylist()
    assert clean["score"] < 0.5 < toxic["score"]
    assert toxic["worst_window_start"] > 30_000 - 32
    assert toxic["n_windows"] == 1250


def test_scores_match_single_text_predictions_with_edge_cases_and_extra_columns(
    spark, quality_model, toxicity_model
):
    docs = add_extra_columns(create_documents_df(spark, make_edge_case_rows()), "score")
    quality_rows = llm.score_quality(docs, quality_model).collect()
    toxicity_rows = llm.score_toxicity(docs, toxicity_model).collect()
    assert (
        [row[:3] for row in quality_rows]
        == [row[:3] for row in toxicity_rows]
        == make_edge_case_rows()
    )
    single_texts = [pa.array([text or ""]) for _, text, _ in make_edge_case_rows()]
    assert [row.score for row in quality_rows] == pytest.approx(
        [quality_model.predict(text)[0] for text in single_texts]
    )
    expected = [
        toxicity_model.predict(text)[0]["score"].as_py() for text in single_texts
    ]
    assert [row.score for row in toxicity_rows] == pytest.approx(expected, abs=1e-6)
    assert all(0 <= row.score <= 1 for row in quality_rows + toxicity_rows)
    assert_extra_columns_preserved(quality_rows + toxicity_rows)


def test_sample_respects_limits_and_excludes_null_or_conflicting_labels(spark):
    rows = [
        *((n, "x" * 10) for n in range(100)),
        *((n, None) for n in range(100, 104)),
        (100, None),
        (104, "x" * 99),
    ]
    labels = [
        *((n, 1) for n in range(100)),
        (100, 0),
        (100, 0),
        (101, 0),
        (101, 1),
        (102, None),
        (104, 0),
        (999, 0),
    ]
    docs = create_documents_df(spark, rows)
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    training_sample = llm.draw_sample(
        docs, labels, "good", rows_per_label=8, bytes_per_label=55
    )
    assert Counter(zip(training_sample.texts.to_pylist(), training_sample.labels)) == {
        ("x" * 10, 1): 5,
        ("", 0): 1,
    }
    assert list(training_sample.population) == [2, 100]
    assert len(llm.draw_sample(docs, labels, "good", rows_per_label=8).labels) == 8 + 2


def test_untrained_models_score_one_half_and_accept_empty_input(spark):
    empty_sample = llm.draw_sample(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA), "good"
    )
    for fit, score in [
        (llm.fit_quality_model, llm.score_quality),
        (llm.fit_toxicity_model, llm.score_toxicity),
    ]:
        assert (
            score(create_documents_df(spark, [(1, "some text")]), fit(empty_sample))
            .first()
            .score
            == 0.5
        )
        assert score(create_documents_df(spark, []), fit(empty_sample)).collect() == []


def test_save_and_load_preserve_predictions(
    spark, tmp_path, quality_model, toxicity_model
):
    texts = pa.array([junk(1), insulting(2), generate_text(3, 50), ""])
    quality_file = str(tmp_path / "quality.npz")
    toxicity_file = str(tmp_path / "toxicity.npz")
    quality_model.save(spark, quality_file)
    toxicity_model.save(spark, toxicity_file)
    assert np.array_equal(
        llm.QualityModel.load(spark, quality_file).predict(texts),
        quality_model.predict(texts),
    )
    assert llm.ToxicityModel.load(spark, toxicity_file).predict(
        texts
    ) == toxicity_model.predict(texts)


def test_save_rejects_existing_file_and_load_rejects_wrong_model_type(
    spark, tmp_path, toxicity_model
):
    path = str(tmp_path / "model.npz")
    toxicity_model.save(spark, path)
    with pytest.raises(FileExistsError):
        toxicity_model.save(spark, path)
    with pytest.raises(ValueError, match="no quality model"):
        llm.QualityModel.load(spark, path)
