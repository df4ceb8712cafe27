"""Tests for routing packed records to their groups across one or more shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from tenurescope.llm.parcels import PACKET_SCHEMA, ShuffleRouter
from tenurescope.llm.tallies import aggregate_counts
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("fan_out", "spans"), [(64, [1]), (8, [8, 1]), (4, [16, 4, 1])]
)
def test_routes_each_record_to_its_group_exactly_once(spark, fan_out, spans):
    router = ShuffleRouter(groups=50, fields=2, fan_out=fan_out)
    values = np.arange(4000)
    packet_tables = [
        router.pack(chunk**2 % 50, chunk) for chunk in np.split(values, 20)
    ]
    assert router.spans == spans and max(map(len, packet_tables)) <= fan_out

    def unpack_group(key, packets):
        _, values = router.unpack(packets).astype(np.int64)
        return pa.table({"group": pa.repeat(key[0], len(values)), "value": values})

    grouped = router.deliver(
        spark.createDataFrame(pa.concat_tables(packet_tables), PACKET_SCHEMA)
    )
    actual = collect_sorted_rows(
        grouped.applyInArrow(unpack_group, "group long, value long")
    )
    assert actual == sorted((value**2 % 50, value) for value in range(4000))


def test_packet_count_is_bounded_when_groups_far_outnumber_records():
    router = ShuffleRouter(groups=20_000_000, fields=1)
    groups = np.random.default_rng(1).integers(0, router.groups, 500_000)
    packets = router.pack(groups)
    assert len(packets) <= router.fan_out
    assert np.array_equal(np.sort(router.unpack(packets)[0]), np.sort(groups))
    assert router.unpack(router.pack(groups[:0])).shape == (1, 0)


def test_aggregate_counts_is_exact_across_multiple_shuffles(spark):
    def emit_counts(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield ids % 3 << 40, ids << 30

    def build_result_table(keys, totals):
        return pa.table({"key": keys.view(np.int64) >> 40, "total": totals >> 30})

    totals_df = aggregate_counts(
        spark.range(3000),
        emit_counts,
        3000,
        build_result_table,
        "key long, total long",
        fan_out=2,
    )
    assert collect_sorted_rows(totals_df) == [
        (key, sum(range(key, 3000, 3))) for key in range(3)
    ]
