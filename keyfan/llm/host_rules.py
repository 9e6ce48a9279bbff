"""Document quality rules and host-level filtering with empirical Bayes. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from keyfan.arguments import require_fraction
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column, columns
from keyfan.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    row_hash,
    salt_column,
    temp_column_names,
    text_or_empty,
    split_words,
)

# Characters that are far more common in markup and spam than in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5

# Bounds on the prior strength, as a document pseudo-count, regardless of the variance between hosts.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class Rules:
    """Quality thresholds. A document below ``min_words`` or above ``max_repeat_percent`` is rejected outright.

    High symbol and duplicate line ratios also occur in valid tables and poems, so those two rules only count towards
    the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def __post_init__(self):
        require_fraction("max_host_failure_rate", self.max_host_failure_rate)


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Rules = Rules(),
    *,
    carry: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Compute quality metrics on each full text and reject hosts whose documents fail the rules too often.

    Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a small host isn't rejected over a
    few bad pages, while a large host stays close to its observed rate. ``host`` is a column name or an expression such
    as :func:`host_of`.

    Returns every row with the ``carry`` columns (all by default) and the following, which replace any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank) and ``n_dup_lines`` (repeats of earlier lines)
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once
    - ``base_failed``: too short or too repetitive; ``rule_failed``: ``base_failed`` or above another threshold
    - ``host_docs``, the smoothed ``host_failure_rate``, and ``kept``: neither ``base_failed`` nor from a rejected host

    Null text is treated as empty and fails as too short. Rows with a null host are unrelated, so they get a null rate
    and are evaluated individually. Values equal to a threshold pass, duplicate rows are counted separately, and empty
    input produces empty output. The rows are staged with their metrics so that each text is read once: omit the text
    column from ``carry`` unless it is needed.
    """
    host_key_col, stats_col = temp_column_names(docs, "site", "record")
    host = column(host) if isinstance(host, str) else host
    df = docs.withColumn(
        host_key_col,
        struct(host.alias("host"), salt_column(docs, row_hash(docs)).alias("salt")),
    )
    df = df.withColumn(
        stats_col, explode(array(compute_text_metrics(text_or_empty(text_column))))
    )
    df = stage_to_parquet(
        df.select(
            *columns(docs.columns if carry is None else carry), host_key_col, stats_col
        )
    )
    df = df.withColumns(
        {name: col(stats_col)[name] for name in df.schema[stats_col].dataType.names}
    ).drop(stats_col)

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    base_failed = (col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", rules.max_symbol_percent, "word_chars"
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_dup_line_percent, "n_lines"
    )
    df = df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )

    host_stats = _salted_host_stats(
        df.select(col(host_key_col).alias("site"), "rule_failed")
    ).toDF(host_key_col, stats_col)
    rate = col(stats_col)["rate"]
    host_rejected = coalesce(rate > rules.max_host_failure_rate, lit(False))
    output_cols = {
        "host_docs": col(stats_col)["docs"],
        "host_failure_rate": rate,
        "kept": ~(base_failed | host_rejected),
    }
    return (
        df.join(host_stats, host_key_col, "left")
        .withColumns(output_cols)
        .drop(host_key_col, stats_col)
    )


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL, without a ``www.`` or ``m.`` prefix. Returns null if there is no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.+\..)|\.$", ""
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the rules. The cost is linear in the text length, apart from one sort."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(lines, lambda lines: build_metrics(words, lines)),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``docs`` and ``failures`` counts and return its mean and strength (alpha + beta).

    Uses the method of moments on the variance of the hosts' failure rates, corrected for sampling variance.
    """
    rate = col("failures") / col("docs")
    mean, variance, sampling_noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("docs"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, _MAX_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(_MIN_STRENGTH, 1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1)


def _salted_host_stats(df: DataFrame) -> DataFrame:
    """Return each host's document count and smoothed failure rate, replicated per salt to avoid a skewed join."""
    stats_df = df.filter(col("site.host").isNotNull()).groupBy("site")
    stats_df = stats_df.agg(
        F.count("*").alias("docs"), count_if("rule_failed").alias("failures")
    )
    host_window = Window.partitionBy("site.host")
    stats_df = stage_to_parquet(
        stats_df.withColumns(
            {name: F.sum(name).over(host_window) for name in ("docs", "failures")}
        )
    )
    mean, strength = fit_beta_prior(
        stats_df.select("site.host", "docs", "failures").distinct()
    )
    smoothed_rate = (col("failures") + mean * strength) / (col("docs") + strength)
    return stats_df.select("site", struct("docs", smoothed_rate.alias("rate")))


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    return transform(
        start_words, lambda _, i: xxhash64(F.slice(words, i + 1, _WINDOW_WORDS))
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(windows, i - 1)["hash"], get(windows, i + 1)["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(sort_array(windows), find_duplicate_starts),
            count_covered_words,
        )
    )
