"""Tests for the shared operator helpers: session config isolation, lossless packing and hash factorization."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from seekframe.llm.batches import store
from seekframe.llm.filter_audit import compute_filter_signals
from seekframe.llm.parcels import PacketFormat
from seekframe.llm.ragged import factorize_hashes
from tests.llm.corpora import documents

HASHES = st.integers(0, 2**64 - 1)


def test_operators_and_concurrent_stores_preserve_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda num_rows: store(session.range(num_rows)),
                [1, 500_000, 10, 50_000] * 2,
            )
        )
    compute_filter_signals(documents(session, ["text"])).collect()
    assert session.conf.getAll == original_conf


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            HASHES,
            st.integers(-1, 300),
        )
    )
)
def test_packet_round_trip_preserves_record_order_within_groups(rows):
    packet_format = PacketFormat(
        [("to", "i4"), ("signed", "i8"), ("hash", "u8"), ("small", "i4")],
        ["to", "signed", "hash"],
        4,
    )
    records = np.array(rows, packet_format.fields)
    unpacked = packet_format.unpack(
        packet_format.pack({name: records[name] for name in records.dtype.names})[
            "parcel"
        ]
    )
    columns = (column.tolist() for column in unpacked.values())
    assert list(zip(*columns, strict=True)) == sorted(rows, key=lambda row: row[0])


@given(st.lists(HASHES | st.integers(0, 5)))
def test_factorize_hashes_uses_all_64_bits(hashes):
    codes, _ = factorize_hashes(np.array(hashes, np.uint64))
    assert codes.tolist() == [sorted(set(hashes)).index(value) for value in hashes]
