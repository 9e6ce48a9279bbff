"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, count, mix and shard it."""

from keyfan.llm.decontamination import Benchmark, drop_contaminated, flag_contamination
from keyfan.llm.host_rules import Rules, apply_host_rules, host_of
from keyfan.llm.line_dedup import remove_shared_blocks
from keyfan.llm.mixing import Mixture, apportion, mix_documents, select_blocks
from keyfan.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from keyfan.llm.secrets import SecretRule, scan_history
from keyfan.llm.sharding import interleave_into_shards, write_shards
from keyfan.llm.simhash import drop_near_duplicates, near_duplicate_groups
from keyfan.llm.token_counts import (
    Tokenizer,
    length_histogram,
    length_quantiles,
    token_count,
    truncation_report,
)
from keyfan.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from keyfan.llm.training import draw_sample

__all__ = [
    "Benchmark",
    "Mixture",
    "QualityModel",
    "Rules",
    "SecretRule",
    "Tokenizer",
    "ToxicityModel",
    "ToxicitySettings",
    "apply_host_rules",
    "apportion",
    "draw_sample",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "fit_quality_model",
    "fit_toxicity_model",
    "flag_contamination",
    "host_of",
    "interleave_into_shards",
    "length_histogram",
    "length_quantiles",
    "mix_documents",
    "near_duplicate_groups",
    "remove_shared_blocks",
    "scan_history",
    "score_quality",
    "score_toxicity",
    "select_blocks",
    "token_count",
    "truncation_report",
    "write_shards",
]
