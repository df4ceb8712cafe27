"""Temperature sampling: flatten the source distribution and sample each source to a token budget."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.llm.frames import (
    ROW_COLUMN,
    add_cumulative_offsets,
    unpack_row,
    pack_row,
    extract_words,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.settings import SEED
from tenurescope.sources.scratch import materialize

_ADDED_COLUMNS = (
    "n_tokens",
    "exponent",
    "weight",
    "budget",
    "epoch",
    "block",
    "token_offset",
    "progress",
)


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the data mixture.

    `entropy` is the minimum normalised entropy of the source weights, from 0 (unconstrained) to 1
    (uniform). `flattening` sets a target relative to the corpus: the minimum fraction of the gap
    between the corpus entropy and the uniform entropy to close. `max_repeats` caps the number of
    epochs per source and takes precedence over both.
    `budget` is the mixture size as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_repeats: float = 2.0
    budget: float = 1.0
    block_tokens: int = 65_536
    seed: int = SEED
    flattening: float = 0.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 <= self.flattening <= 1):
            raise ValueError("The entropy and the flattening must lie between 0 and 1.")
        if not 0 < self.budget <= self.max_repeats:
            raise ValueError(
                "The budget must be positive and reachable within max_repeats."
            )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Sample documents into a mixture, returning one row each time a document is sampled.

    Each `source` gets a `weight`, its token share raised to `exponent` and normalised, and a
    `budget`, that fraction of the mixture's tokens. Its documents are hashed into blocks, which
    are reshuffled every `epoch`. A document is sampled if its `token_offset` in the resulting
    stream is below the budget, so the budget is exceeded by less than one document, however long.
    Sorting by `progress`, `source` and `token_offset` interleaves blocks from different sources.

    Token counts come from `tokens`, defaulting to the word count of `text`. Rows with no tokens,
    such as null and empty texts, are never sampled, and empty input gives empty output. A null
    `source` is treated as a separate source. Duplicate rows and rows with a null `doc_id` are
    sampled like any other. Rows with the same ID and token count share a block unless they differ
    in the `ties` tie-breaker columns. If those match too and the budget ends among them, which of
    them are sampled is nondeterministic. Other columns pass through unless an output column has
    the same name.
    """
    token_count = (F.size(extract_words("text")) if tokens is None else tokens).cast(
        "long"
    )
    # Emit the token count through explode so that the filter does not recompute it.
    counted_df = docs.select(
        pack_row(),
        "doc_id",
        "source",
        F.explode(F.array(token_count)).alias("n_tokens"),
    ).filter(F.col("n_tokens") > 0)
    sample_key = F.xxhash64(
        F.lit(config.seed),
        "doc_id",
        "n_tokens",
        *[F.col(ROW_COLUMN)[name] for name in ties],
    )
    keyed_df = counted_df.withColumns(
        {"source": F.struct("source"), "draw": sample_key}
    )
    doc_sizes_df = materialize(keyed_df.select("source", "draw", "n_tokens"))
    budgets_df = materialize(_compute_source_budgets(doc_sizes_df, config))

    def assign_blocks(df: DataFrame) -> DataFrame:
        return lookup_join(df, budgets_df, "source").withColumn(
            "block", F.pmod("draw", "blocks")
        )

    block_window = Window.partitionBy("source", "block").orderBy("draw", "doc_id")
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_df = (
        assign_blocks(keyed_df)
        .withColumn("in_block", cumulative_tokens - F.col("n_tokens"))
        .join(
            _shuffled_block_offsets(assign_blocks(doc_sizes_df), config.seed),
            ["source", "block"],
        )
        .withColumn("token_offset", F.col("block_offset") + F.col("in_block"))
        .filter(F.col("token_offset") < F.col("budget"))
        .withColumn("progress", F.col("block_offset") / F.col("budget"))
    )
    return unpack_row(sampled_df, *_ADDED_COLUMNS)


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> float:
    """Find the sampling exponent in [0, 1], given `source_counts[i]` sources of `sizes[i]` tokens.

    Entropy and repetition both decrease as the exponent increases. The exponent is lowered from 1
    until the entropy target is met or the smallest source would exceed `max_repeats`.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )

    corpus_entropy = compute_entropy(1)
    max_entropy = math.log(source_counts.sum())
    target = max(
        config.entropy * max_entropy,
        corpus_entropy + config.flattening * (max_entropy - corpus_entropy),
    )

    def is_below_target_entropy(exponent: float) -> bool:
        return compute_entropy(exponent) < target - 1e-12

    def is_within_repeat_limit(exponent: float) -> bool:
        repeats = (
            config.budget * (source_counts @ sizes) * compute_weights(exponent) / sizes
        )
        return repeats.max() <= config.max_repeats

    return max(_bisect(is_below_target_entropy), _bisect(is_within_repeat_limit))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_budgets(
    doc_sizes_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's token count, weight, budget and number of blocks."""
    totals_df = doc_sizes_df.groupBy("source").agg(F.sum("n_tokens").alias("supply"))
    # Group sources by size to bound the collect: n tokens give fewer than sqrt(2n) distinct sizes.
    histogram = sorted(totals_df.groupBy("supply").count().collect()) or [(1, 1)]
    source_sizes, source_counts = np.array(histogram, float).T
    exponent = solve_exponent(source_sizes, source_counts, config)
    weight = F.pow("supply", exponent) / float(source_counts @ source_sizes**exponent)
    budget = F.round(weight * config.budget * float(source_counts @ source_sizes))
    return totals_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget, F.col("supply") * config.max_repeats).cast(
                "long"
            ),
            "blocks": F.ceil(F.col("supply") / config.block_tokens),
        }
    )


def _shuffled_block_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Compute each block's per-epoch offset in its source's stream, keeping those within budget."""
    blocks_df = doc_sizes_df.groupBy("source", "block", "supply", "budget").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    epochs = F.sequence(F.lit(0), F.expr("budget div supply").cast("int"))
    block_epochs_df = blocks_df.withColumn("epoch", F.explode(epochs)).withColumn(
        "draw", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    return (
        add_cumulative_offsets(
            block_epochs_df,
            ["source", "epoch"],
            ["draw", "block"],
            F.col("n_tokens"),
            "start",
        )
        .withColumn("block_offset", F.col("epoch") * F.col("supply") + F.col("start"))
        .filter(F.col("block_offset") < F.col("budget"))
        .select("source", "block", "epoch", "block_offset")
    )
