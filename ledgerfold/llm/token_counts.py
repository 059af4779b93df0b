"""Count BPE tokens without materializing them, as the number of initial symbols minus the number of merges."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm import ragged
from ledgerfold.llm.memo import MEMO_PIECE_BYTES, WordCache
from ledgerfold.llm.tasks import map_text_column, once_per_worker

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_PIECES_PROBED = 2000


def with_token_counts(
    docs_df: DataFrame, model_path: str, split_pattern: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of BPE tokens in each row's full ``text``.

    The model must be a SentencePiece BPE model with byte fallback or, if ``split_pattern`` is given, a byte-level
    ``.tiktoken`` rank file. ``split_pattern`` is the pre-tokenization regex and must have no capturing groups.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null and empty texts have
    0 tokens. Every row is counted regardless of its id, without a shuffle. Unsupported models raise ``ValueError``.
    """
    spark = docs_df.sparkSession
    model_bytes = Path(model_path).read_bytes()
    build_counter = (
        _PieceCounter
        if split_pattern is None
        else partial(_ByteCounter, split_pattern=split_pattern)
    )
    build_counter(model_bytes).check()
    get_counter = once_per_worker(spark, build_counter, model_bytes)
    return docs_df.withColumn(
        "n_tokens",
        map_text_column(
            spark, lambda texts: get_counter().count(texts), "bigint", MEMO_PIECE_BYTES
        ),
    )


def count_merges(text: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges applied to ``text``, merging the lowest-ranked pair first and the leftmost on ties.

    Symbols start as single characters in a doubly linked list indexed by start offset. Candidate merges are kept in a
    min-heap, and entries invalidated by an earlier merge are skipped when popped.
    """
    length, get_rank = len(text), ranks.get
    next_pos = [*range(1, length + 1), -1]
    prev_pos = list(range(-1, length))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        n_merges += 1
        prev_start = prev_pos[left]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := get_rank(text[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, left, end))
        if next_end >= 0 and (rank := get_rank(text[left:next_end])) is not None:
            heapq.heappush(heap, (rank, left, end, next_end))
    return n_merges


class _PieceCounter:
    """Token counter that uses a SentencePiece model's normalizer and merge ranks.

    A merge cannot span two bytes that are never adjacent in any vocabulary piece. Texts are split at all such
    boundaries into roughly word-sized chunks, and the token count is computed once per distinct chunk.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        reserved_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_byte,
        )
        self._ranks = {
            self._model.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): -self._model.get_score(piece_id)
            for piece_id in range(self._model.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._alphabet = frozenset(piece for piece in self._ranks if len(piece) == 1)
        can_cut = np.ones((256, 256), bool)
        can_cut[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ranks), np.uint8
        )
        can_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._can_cut = can_cut.ravel()
        self._count_stretches = WordCache(
            lambda uncached: pa.array(
                map(self._count_stretch, uncached.to_pylist()), pa.int32()
            )
        )

    def check(self) -> None:
        """Validate that the model tokenizes using only BPE merges and byte fallback."""
        pieces = list(self._ranks)[:_PIECES_PROBED]
        samples = ["".join(pieces), " ".join(reversed(pieces)), "\U0010fffd\U0010fffc"]
        counts_match = self.count(pa.array(samples)).tolist() == [
            len(self._model.encode(sample)) for sample in samples
        ]
        if not counts_match or not self._alphabet.issuperset("".join(self._ranks)):
            raise ValueError(
                "only BPE models with byte fallback and without user-defined symbols can be counted"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        text_starts = ragged.lengths_to_offsets(
            np.array([len(text) for text in normalized], np.int64)
        )
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        counts = self._count_stretches(ragged.as_blobs(data, boundaries)).to_numpy()
        return ragged.segment_sums(
            counts.astype(np.int64), np.searchsorted(boundaries, text_starts)
        )

    def _count_stretch(self, chunk_bytes: bytes) -> int:
        chunk = chunk_bytes.decode()
        n_symbols = len(chunk)
        if not self._alphabet.issuperset(chunk):
            # Out-of-vocabulary characters fall back to byte tokens, which never merge.
            n_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in chunk
            )
        return n_symbols - count_merges(chunk, self._ranks)


class _ByteCounter:
    """Token counter for a byte-level BPE rank file. Bytes are decoded as Latin-1 so each initial symbol is one byte."""

    def __init__(self, rank_file: bytes, split_pattern: str) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        self._pattern = regex.compile(split_pattern)
        self._count_words = WordCache(
            lambda uncached: pa.array(
                map(self._count_word, uncached.to_pylist()), pa.int32()
            )
        )

    def check(self) -> None:
        """Validate that the pattern has no capturing groups and that the vocabulary covers every byte."""
        if self._pattern.groups:
            raise ValueError("split_pattern must have no capturing groups")
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError("a rank file must have a token for every byte")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        word_arrays = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in texts.to_pylist()
        ]
        counts = self._count_words(pa.concat_arrays(word_arrays)).to_numpy()
        return ragged.segment_sums(
            counts.astype(np.int64),
            ragged.lengths_to_offsets(np.array([len(words) for words in word_arrays])),
        )

    def _count_word(self, word: str) -> int:
        symbols = word.encode().decode("latin-1")
        # An in-vocabulary word is a single token, even if no sequence of merges produces it.
        return (
            1
            if symbols in self._ranks
            else len(symbols) - count_merges(symbols, self._ranks)
        )
