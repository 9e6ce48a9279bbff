import base64
import math
import os
from fractions import Fraction

import pytest
import sentencepiece
import tokenizers

from keyfan.llm import Tokenizer, length_histogram, length_quantiles, truncation_report
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)

BYTE_RANKS = b"".join(
    b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256)
)
ONE_TOKEN_PER_BYTE = Tokenizer(".tiktoken", BYTE_RANKS)
TEXTS = [
    "",
    "It's  a\n\n test 123 <|endoftext|> é😀  ",
    generate_text(1, 200),
    "a" + " \n" * 30_000 + " b",
]


def get_tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def test_histogram_quantiles_and_truncation_match_brute_force_including_edge_cases(
    spark,
):
    rows = [*make_edge_case_rows(), *((n, "x" * (n * n % 3001)) for n in range(88))]
    lengths = sorted(len((row[1] or "").encode()) for row in rows)
    histogram = length_histogram(
        add_extra_columns(create_documents_df(spark, rows), "n_tokens"),
        ONE_TOKEN_PER_BYTE,
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_bin(size):
        tail_lengths = [length for length in lengths if length >= size]
        cumulative_share = sum(length <= size for length in lengths) / len(lengths)
        return (
            size,
            lengths.count(size),
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            cumulative_share,
            count_retained_tokens(size),
        )

    assert sorted(histogram.collect()) == [
        build_expected_bin(size) for size in sorted(set(lengths))
    ]

    probabilities = [0, 0.07, 0.5, 0.99, 1]
    expected_quantiles = {
        p: lengths[max(0, math.ceil(Fraction(str(p)) * len(lengths)) - 1)]
        for p in probabilities
    }
    assert (
        dict(length_quantiles(histogram, probabilities).collect()) == expected_quantiles
    )

    limits = [0, 1, 1024, 2048, 200_000, 10**10]
    expected_report = [
        (
            n,
            sum(length > n for length in lengths),
            sum(lengths) - count_retained_tokens(n),
            count_retained_tokens(n),
        )
        for n in limits
    ]
    assert sorted(truncation_report(histogram, limits).collect()) == expected_report


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_counts_match_huggingface_for_both_vocabulary_formats(spark, name):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in TEXTS
    ]
    assert (
        list(map(Tokenizer.load(spark, get_tokenizer_path(name)).count, TEXTS))
        == expected
    )


def test_token_counts_match_sentencepiece(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    expected = list(
        map(len, sentencepiece.SentencePieceProcessor(model_file=path).encode(TEXTS))
    )
    assert list(map(Tokenizer.load(spark, path).count, TEXTS)) == expected


def test_counts_tokens_in_long_whitespace_runs():
    assert (
        ONE_TOKEN_PER_BYTE.count(" " * 2_000_000 + "x" + "\n" * 2_000_000) == 4_000_001
    )


def test_empty_input(spark):
    assert (
        length_histogram(create_documents_df(spark, []), ONE_TOKEN_PER_BYTE).collect()
        == []
    )
