"""Unit tests for the array operations that run inside tasks. No Spark session is needed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import (
    ascii_lower,
    shingle_set,
    connected_components,
    split_words,
)
from tillroll.llm.arrays import (
    RaggedArray,
    apply_blockwise,
    stable_argsort,
    mix,
    row_hashes,
)
from tillroll.llm.components import local_components
from tillroll.llm.hash_arrays import HashArrays
from tillroll.llm.overlaps import overlap_counts
from tillroll.llm.parcels import (
    MAX_FAN_OUT,
    ShuffleRoute,
    decode_messages,
    serialize_columns,
    deserialize_columns,
)
from tillroll.llm.words import shingle_sets, word_hashes

property_settings = settings(max_examples=150)
texts = st.lists(st.none() | st.text("aAbé\x00 \n\x0b ", max_size=40), max_size=8)


@property_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(sample):
    hashes = word_hashes(
        RaggedArray.of_bytes(pa.array(["skipped", *sample], pa.string())[1:])
    )
    words = [word for text in sample for word in split_words(ascii_lower(text))]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in sample]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@property_settings
@given(texts, st.integers(1, 5))
def test_overlap_counts_match_shingle_set_intersections(sample, width):
    hashed = shingle_sets(
        word_hashes(RaggedArray.of_bytes(pa.array([*sample, "a"], pa.string()))), width
    )
    sets = [shingle_set(text, width) for text in [*sample, "a"]]
    assert overlap_counts(hashed, hashed).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]


def test_overlap_counts_sum_dense_and_sparse_columns():
    incidence = np.random.default_rng(0).random((300, 4000)) < np.geomspace(
        0.002, 0.9, 4000
    )
    left, right = (
        RaggedArray.of_sizes(part.nonzero()[1], part.sum(1))
        for part in (incidence[:170], incidence[170:])
    )
    assert np.array_equal(
        overlap_counts(left, right), incidence[:170].astype(float) @ incidence[170:].T
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_follow_edges_transitively(edges):
    adjacency = {
        node: {a + b - node for a, b in edges if node in (a, b)} for node in range(30)
    }
    labels = local_components(*np.array(edges, np.int64).reshape(-1, 2).T, 30)
    assert dict(enumerate(labels)) == connected_components(adjacency)


@property_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_column_serialization_round_trips(values):
    columns = [
        np.array(values, np.int64).astype(dtype)
        for dtype in (np.int64, np.uint64, np.int32, np.uint8, bool)
    ]
    columns.append(np.zeros(5, np.int64))
    *numeric_columns, binary_column = deserialize_columns(
        serialize_columns([*columns, pa.array([b"", b"\x00\xff", b"ab"])])
    )
    assert [(col.dtype, col.tolist()) for col in numeric_columns] == [
        (col.dtype, col.tolist()) for col in columns
    ]
    assert binary_column.to_pylist() == [b"", b"\x00\xff", b"ab"]


def test_shuffle_route_preserves_order_within_address():
    messages = ShuffleRoute.to(1000).send(
        0, np.array([700, 2, 700, 2]), np.array([1, 2, 3, 4])
    )
    assert messages["address"].to_pylist() == [2, 700]
    assert decode_messages(messages)[0].tolist() == [2, 4, 1, 3]


def test_shuffle_route_limits_fan_out_with_many_addresses():
    route = ShuffleRoute.to(12_000_000)
    addresses = np.arange(0, 12_000_000, 100)
    assert len(route.strides) == 3
    assert len(route.send(77, addresses, addresses)) <= MAX_FAN_OUT


def test_hash_arrays_lookup_matches_only_stored_keys(tmp_path):
    arrays = HashArrays(f"file:{tmp_path}", "map", n_shards=5, n_columns=2)
    keys = np.arange(40_000)
    hashes = mix(keys)
    stored_mask = (keys % 2 == 0) & (arrays.shard_of(mix(keys)) != 3)
    for shard in range(5):
        shard_mask = stored_mask & (arrays.shard_of(hashes) == shard)
        arrays.write(
            shard,
            hashes[shard_mask],
            [keys[shard_mask] % 7 + 1, keys[shard_mask] << 30],
        )
    assert np.array_equal(
        arrays.lookup(hashes), np.array([keys % 7 + 1, keys << 30]) * stored_mask
    )


def test_hash_arrays_lookup_handles_mixed_shard_sizes(tmp_path):
    arrays = HashArrays(f"file:{tmp_path}", "map", n_shards=6, n_columns=1, key_bits=64)
    hashes = mix(np.arange(30_000))
    counts = np.zeros(30_000, np.int64)
    for shard, size in enumerate((0, 1, 33, 0, 700, 4000)):
        indices = np.flatnonzero(arrays.shard_of(hashes) == shard)[:size]
        counts[indices] = (indices << 9 * shard) + 1
        arrays.write(shard, hashes[indices], [counts[indices]])
    assert np.array_equal(arrays.lookup(hashes), [counts])
    assert arrays.lookup(hashes[:0]).shape == (1, 0)


def test_hash_arrays_lookup_deduplicates_hashes(tmp_path, monkeypatch):
    arrays = HashArrays(f"file:{tmp_path}", "map", n_shards=3, n_columns=1)
    stored_keys = np.arange(100)
    lookup_keys = np.arange(50_000) % 200
    for shard in range(3):
        shard_keys = stored_keys[arrays.shard_of(mix(stored_keys)) == shard]
        arrays.write(shard, mix(shard_keys), [shard_keys + 1])
    batch_sizes = []
    original_split = HashArrays._split

    def counting_split(self, keys, slot_bits):
        batch_sizes.append(len(keys))
        return original_split(self, keys, slot_bits)

    monkeypatch.setattr(HashArrays, "_split", counting_split)
    assert np.array_equal(
        arrays.lookup(mix(lookup_keys)), [(lookup_keys + 1) * (lookup_keys < 100)]
    )
    assert sum(batch_sizes) == 200


@property_settings
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_stable_argsort_sorts_keys_differing_only_in_low_bits(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_apply_blockwise_matches_whole_column_result():
    for values in map(np.arange, (0, 1, 1 << 14, 50_001)):
        result = apply_blockwise(row_hashes, values, values % 7)
        assert result.dtype == np.uint64
        assert np.array_equal(result, row_hashes(values, values % 7))
