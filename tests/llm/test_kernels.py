"""Tests for executor-side array kernels, using plain Python as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import ragged
from ledgerfold.llm.attention import GatedAttention
from ledgerfold.llm.elias_fano import EliasFano
from ledgerfold.llm.impact_index import ImpactIndex
from ledgerfold.llm.memo import WordCache
from ledgerfold.llm.minhash import (
    Banding,
    one_permutation_signatures,
    permutation_signatures,
)
from ledgerfold.llm.tasks import in_pieces
from ledgerfold.llm.token_counts import count_merges
from ledgerfold.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, shingles

deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(
    st.lists(
        st.text("aAbé \n\t\x00", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
        max_size=6,
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    words = Words(pa.array(texts, pa.string()))
    hashes, offsets = words.shingle_sets(words.offsets[:-1], words.counts, 3)
    hash_sets = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_chunking_yields_each_row_exactly_once():
    texts = ["x" * 5000, None, "", *["y" * 100] * 30]
    chunks = list(in_pieces([pa.record_batch({"text": texts})], 1000))
    assert (
        len(chunks) > 5
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )


@deterministic_settings
@given(st.lists(st.lists(st.text("abc", max_size=3))), st.sampled_from([0, 60, 10**6]))
def test_word_cache_matches_uncached_results(calls, max_bytes):
    cache = WordCache(pc.ascii_upper, max_bytes)
    for words in calls:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


@deterministic_settings
@given(
    st.text("abc", max_size=30),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
)
def test_heap_bpe_merge_count_matches_naive_scan(text, ranks):
    symbols = list(text)
    while candidates := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert len(text) - count_merges(text, ranks) == len(symbols)


@deterministic_settings
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), min_size=1),
    st.sampled_from([1, 90]),
)
def test_elias_fano_round_trip(base_values, repeats):
    values = sorted(base_values * repeats)
    restored = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert restored.select(0, len(values)).tolist() == values
    assert [restored[i] for i in range(0, len(values), 64)] == values[
        ::64
    ] and restored[len(values) - 1] == values[-1]


def test_elias_fano_size_is_near_optimal():
    offsets = ragged.lengths_to_offsets(
        np.random.default_rng(0).integers(1, 2000, 50_000)
    )
    serialized = EliasFano.encode(offsets).to_bytes()
    assert (
        8 * len(serialized) / len(offsets) < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    assert (
        EliasFano.from_bytes(serialized).select(255, 1025).tolist()
        == offsets[255:1025].tolist()
    )
    with pytest.raises(ValueError):
        EliasFano.from_bytes(serialized[:-1])
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("sign", [one_permutation_signatures, permutation_signatures])
@pytest.mark.parametrize("union", [10, 60, 1000])
def test_minhash_match_rate_estimates_jaccard_similarity(sign, union):
    hashes = np.random.default_rng(union).integers(0, 2**64, (400, union), np.uint64)
    size = union * 9 // 10
    offsets = size * np.arange(len(hashes) + 1)
    matches = sign(hashes[:, :size].ravel(), offsets, 155) == sign(
        hashes[:, -size:].ravel(), offsets, 155
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    band_matches = matches.reshape(len(hashes), 31, 5).all(axis=2)
    assert (
        band_matches.mean() == pytest.approx(0.8**5, abs=0.02)
        and band_matches.any(axis=1).all()
    )


@pytest.mark.parametrize(
    ("percent", "miss_rate", "max_bands"),
    [(80, 5e-6, 32), (80, 0.01, 12), (30, 0.01, 4)],
)
def test_tuned_banding_meets_recall_target(percent, miss_rate, max_bands):
    assert (
        Banding.tuned(percent, miss_rate, max_bands).miss_rate(percent / 100)
        <= miss_rate
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(5, seed=0)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)
    instances = 3 * rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores = network.forward(instances, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(instances, offsets, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        ), name


@deterministic_settings
@given(
    st.integers(0, 99),
    st.sampled_from([1, 3, 300]),
    st.sampled_from([0, 1, 7]),
    st.sampled_from([0, 2, 2**29]),
)
def test_impact_index_matches_brute_force_search(seed, num_rows, num_dims, max_abs):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_rows, num_dims)
    )
    ids = np.arange(num_rows)[::-1]
    actual = sorted(ImpactIndex(ids, vectors).search(ids[:20], vectors[:20], 3))
    expected = [
        (ids[query], vec_id, -neg_score)
        for query in range(min(num_rows, 20))
        for neg_score, vec_id in sorted(
            pair
            for pair in zip(-vectors @ vectors[query], ids)
            if pair[1] != ids[query]
        )[:3]
    ]
    assert actual == sorted(expected)


def test_impact_index_skips_low_impact_segments_and_rescores_few_rows():
    vectors = np.random.default_rng(0).normal(0, 32, (3000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(3000), vectors)
    magnitudes = [abs(segment.impact) for segment in index.segments]
    assert magnitudes == sorted(magnitudes, reverse=True)
    for _, candidates, segments_read in index.possible_members(
        np.arange(30), vectors[:30], 5
    ):
        assert len(candidates) <= 80 and segments_read < len(index.segments)
