"""Vectorised memoisation over arrays of words, computing one result per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every call scans the whole cache, so text chunks need to be about this large to amortise the cost.
MEMO_PIECE_BYTES = 6 * 2**20


class WordCache:
    """A cache of size ``max_bytes`` for ``compute``, which maps an array of words to an array of results.

    Lookups use exact matching. When the cache is full, all words not used in the latest call are evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.Table | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        cached = (
            self._computed(unique_words[:0]) if self._known is None else self._known
        )

        positions = pc.index_in(cached["word"], unique_words)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(unique_words)) == 0)
        computed = self._computed(unique_words.take(misses))
        results = pa.concat_tables([cached.filter(positions.is_valid()), computed])
        self._known = (
            pa.concat_tables([cached, computed])
            if cached.nbytes + computed.nbytes <= self._max_bytes
            else results
        )

        result_indices = np.empty(len(unique_words), np.int32)
        result_indices[np.concatenate([hits, misses])] = np.arange(len(unique_words))
        return (
            results["result"]
            .combine_chunks()
            .take(result_indices[encoded.indices.to_numpy()])
        )

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "result": self._compute(words)})
