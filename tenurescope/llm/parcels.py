"""Shuffle small numeric records to numbered groups, packing many records into each row.

Per-row overhead is several times the cost of a record. But when there are more groups than records
in a task, packing by group leaves just one record per row. So each task writes to at most `fan_out`
ranges of groups, and a further shuffle repacks each range into narrower ones. With the default
fan-out, one extra shuffle supports a million groups, and two support a billion.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tenurescope.llm.words import run_starts

PACKET_SCHEMA = "address long, records binary"
FAN_OUT = 1024

# Takes in-flight records and the number of groups in their range, and returns those to forward.
RelayFn = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of `fields` 32-bit values to `groups` groups. The first is the group id."""

    groups: int
    fields: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if not 2 <= self.fan_out <= 2**16:
            raise ValueError("The fan-out must lie between 2 and 65,536.")

    @property
    def spans(self) -> list[int]:
        """The number of groups per address in each shuffle stage. The last is always 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.groups:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(self, *fields: np.ndarray) -> pa.Table:
        """Pack a task's records into at most `fan_out` rows of `PACKET_SCHEMA`."""
        return _pack_records(
            np.stack([field.astype(np.uint32) for field in fields]), self.spans[0]
        )

    def deliver(
        self, packets: DataFrame, relay: RelayFn = lambda records, _: records
    ) -> GroupedData:
        """Shuffle packets and group them by `address`, the group id of all their records.

        At each repacking stage, `relay` may drop records that would otherwise skew one group.
        """
        for span in self.spans[:-1]:
            packets = self._repack(packets, span, relay)
        return packets.groupBy("address")

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Unpack packets into one array per field."""
        payloads = [b"", *packets["records"].to_pylist()]
        return np.hstack(
            [
                np.frombuffer(payload, "u4").reshape(self.fields, -1)
                for payload in payloads
            ]
        )

    def _repack(self, packets: DataFrame, span: int, relay: RelayFn) -> DataFrame:
        def repack(table: pa.Table) -> pa.Table:
            return _pack_records(relay(self.unpack(table), span), span // self.fan_out)

        # Salt each range across as many tasks as it has groups, so each gets about one group's load.
        salted = packets.withColumn("share", F.pmod(F.xxhash64("records"), F.lit(span)))
        return salted.groupBy("address", "share").applyInArrow(repack, PACKET_SCHEMA)


def _pack_records(records: np.ndarray, span: int) -> pa.Table:
    # Addresses are consecutive, so their low 16 bits are unique, and 16-bit keys sort fastest.
    records = records.take(
        (records[0] // span).astype(np.uint16).argsort(kind="stable"), axis=1
    )
    addresses = (records[0] // span).astype(np.int64)
    starts = run_starts(addresses)
    payloads = [chunk.tobytes() for chunk in np.split(records, starts, axis=1)[1:]]
    return pa.table(
        {"address": addresses[starts], "records": pa.array(payloads, pa.binary())}
    )
