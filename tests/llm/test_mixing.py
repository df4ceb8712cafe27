"""Tests for temperature mixing: the exponent, token budgets and sampling order."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurescope.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from tenurescope.llm.queries import read_table, temperature_mix
from tests.llm.corpora import documents, add_conflicting_columns
from tests.support import configured, collect_sorted_rows, collect_tuples

SIZES = np.array([100.0, 1000.0, 10_000.0])
SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def compute_expected_weights(config):
    raw_weights = SIZES ** solve_exponent(SIZES, np.ones(3), config)
    return raw_weights / raw_weights.sum()


def test_exponent_is_lowered_only_until_target_entropy_is_reached():
    weights = compute_expected_weights(MixtureConfig(entropy=0.9, max_repeats=1000))
    assert -(weights * np.log(weights)).sum() / math.log(3) == pytest.approx(0.9)
    assert compute_expected_weights(MixtureConfig(entropy=0.1)) == pytest.approx(
        SIZES / SIZES.sum()
    )
    assert compute_expected_weights(
        MixtureConfig(entropy=1, max_repeats=1000)
    ) == pytest.approx(1 / 3, abs=1e-5)


def test_max_repeats_takes_precedence_over_target_entropy():
    weights = compute_expected_weights(
        MixtureConfig(entropy=1, max_repeats=4, budget=2)
    )
    assert (2 * SIZES.sum() * weights / SIZES).max() == pytest.approx(4)
    with pytest.raises(ValueError, match="reachable"):
        MixtureConfig(max_repeats=2, budget=3)


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    sources = ["web"] * 900 + ["news"] * 120 + [None] * 60
    rows = [
        (doc_id, source, rng.randrange(1, 60)) for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows, "doc_id long, source string, length long")


def test_each_source_is_sampled_in_permuted_blocks_up_to_its_budget(uneven):
    config = MixtureConfig(entropy=0.99, max_repeats=3.5, block_tokens=200)
    sampled_rows = (
        mix_sources(uneven, config, F.col("length")).orderBy("token_offset").collect()
    )
    source_tokens = dict(collect_tuples(uneven.groupBy("source").sum("length")))
    raw_weights = {
        source: n_tokens ** sampled_rows[0].exponent
        for source, n_tokens in source_tokens.items()
    }
    for source, n_tokens in source_tokens.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        weight = raw_weights[source] / sum(raw_weights.values())
        assert source_rows[0].budget == pytest.approx(
            weight * sum(source_tokens.values()), abs=1
        )
        end_offsets = np.cumsum([row.n_tokens for row in source_rows])
        assert [row.token_offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert end_offsets[-2] < source_rows[0].budget <= end_offsets[-1]
        assert all(row.epoch == row.token_offset // n_tokens for row in source_rows)
        assert len({(row.epoch, row.doc_id) for row in source_rows}) == len(source_rows)
        epoch_blocks = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(epoch_blocks) == len(set(epoch_blocks))
        block_orders = [
            tuple(block for _, block in group)
            for _, group in groupby(epoch_blocks, lambda pair: pair[0])
        ]
        assert (
            len(set(block_orders))
            == len(block_orders)
            == {"web": 1, "news": 3, None: 4}[source]
        )


def test_temperature_mix_flattens_near_uniform_corpus_and_preserves_size(spark, sample):
    def entropy(sizes):
        shares = np.array(list(sizes)) / sum(sizes)
        return -shares @ np.log(shares)

    source_tokens = Counter()
    sampled_tokens = Counter()
    max_doc_tokens = Counter()
    for doc in read_table(spark, sample(0.01), "documents").collect():
        source_tokens[doc.source] += len(doc.text.split())
        max_doc_tokens[doc.source] = max(
            max_doc_tokens[doc.source], len(doc.text.split())
        )
    sampled_rows = temperature_mix(spark, sample(0.01)).collect()
    for row in sampled_rows:
        sampled_tokens[row.source] += row.n_tokens

    input_entropy = entropy(source_tokens.values())
    max_entropy = math.log(len(source_tokens))
    weights_by_exponent = {
        i / 1000: [size ** (i / 1000) for size in source_tokens.values()]
        for i in range(1001)
    }
    exponent = max(
        candidate
        for candidate, weights in weights_by_exponent.items()
        if entropy(weights) >= (input_entropy + 3 * max_entropy) / 4
    )
    assert 0 < exponent < 1 and sampled_rows[0].exponent == pytest.approx(
        exponent, abs=0.001
    )
    raw_weights = {
        source: size ** sampled_rows[0].exponent
        for source, size in source_tokens.items()
    }
    for source, raw_weight in raw_weights.items():
        budget = round(source_tokens.total() * raw_weight / sum(raw_weights.values()))
        assert budget <= sampled_tokens[source] < budget + max_doc_tokens[source]
    assert entropy(sampled_tokens.values()) > (input_entropy + max_entropy) / 2


def test_mix_depends_on_seed_but_not_on_partitioning(spark, uneven):
    def collect_mix(df, seed):
        return collect_sorted_rows(
            mix_sources(df, MixtureConfig(block_tokens=200, seed=seed), F.col("length"))
        )

    baseline = collect_mix(uneven, 1)
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_mix(uneven.repartition(5), 1) == baseline != collect_mix(uneven, 2)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "b", " "),
        (None, None, "x"),
        *[(3, None, "y " * 200_000)] * 2,
    ]
    mixed_df = mix_sources(
        add_conflicting_columns(documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    )
    expected = [(None, 1, 1.0, "mine"), *[(3, 200_000, 1.0, "mine")] * 2]
    assert (
        collect_sorted_rows(mixed_df.select("doc_id", "n_tokens", "weight", "draw"))
        == expected
    )
    assert (
        collect_tuples(mix_sources(documents(spark, [], SOURCE_DOCUMENTS_SCHEMA))) == []
    )
