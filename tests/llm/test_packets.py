"""Tests for batching and routing entries in packets, and for lossless text chunking."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.long_texts import chunk_texts
from tallyworks.llm.packets import Packets, group_by_target


@pytest.mark.parametrize("fan_out", [3, 16])
def test_delivers_each_entry_exactly_once_with_all_fields(spark, fan_out):
    packets = Packets(11, {"key": np.int64, "sender": np.int32}, fan_out)

    def send(group):
        sender_id = group["place"][0].as_py()
        keys = np.arange(50)
        return packets.pack(
            sender_id, target=keys * sender_id % 11, key=keys, sender=sender_id
        )

    def receive(group):
        fields = {name: packets.unpack(group, name) for name in packets.fields}
        return pa.table(
            {**fields, "place": pa.repeat(group["place"][0], len(fields["key"]))}
        )

    senders = group_by_target(spark.range(11).selectExpr("int(id) AS place"), 11)
    delivered = packets.deliver(senders.applyInArrow(send, packets.schema))
    rows = delivered.applyInArrow(
        receive, "key bigint, sender int, place int"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (k, s, k * s % 11) for k in range(50) for s in range(11)
    ]


@pytest.mark.parametrize("places", [100, 10_000, 12_000_000])
def test_pack_respects_fan_out_and_stores_sender_once_per_packet(places):
    packets = Packets(places, {"key": np.uint32, "sender": np.int32}, fan_out=100)
    targets = np.random.default_rng(1).integers(places, size=50_000)
    packed = packets.pack(42, target=targets, key=np.arange(50_000), sender=42)
    assert len(packed) <= 100
    assert set(packed["sender"].to_pylist()) == {np.int32(42).tobytes()}
    assert (
        packets.unpack(packed, "target") == targets[packets.unpack(packed, "key")]
    ).all()


@given(st.lists(st.none() | st.text("aé日 \n\t\xa0", max_size=30)), st.integers(1, 9))
def test_chunking_is_lossless_and_respects_word_boundaries(texts, chunk_bytes):
    chunks, offsets = chunk_texts(
        pa.array(["unused", *texts])[1:], part_bytes=chunk_bytes
    )
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        text_chunks = chunks[start:end].to_pylist()
        assert text_chunks and "".join(text_chunks) == (text or "")
        assert all(chunk[0] in " \n\t" for chunk in text_chunks[1:])
        assert not any(
            set(chunk.encode()[chunk_bytes:]) & set(b" \n\t") for chunk in text_chunks
        )
