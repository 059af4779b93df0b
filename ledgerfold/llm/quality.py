"""A quality classifier trained on document labels with attention-based multiple instance learning.

Each document is a bag of passages that cover its full text. Passage features are derived from character classes, word
lengths, repetition and hashed words. ``GatedAttention`` encodes and pools the passages, then scores the result. Scores
depend only on the text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerfold.llm import ragged
from ledgerfold.llm.attention import GatedAttention, ForwardOutput
from ledgerfold.llm.corpus import SampleLimit, select_id_and_text, training_sample
from ledgerfold.llm.tasks import Columns, map_texts, map_text_column
from ledgerfold.llm.words import Words
from ledgerfold.sources.scratch import scratch_scope

DEFAULT_SAMPLE = SampleLimit(rows=20_000, text_bytes=48 * 2**20)

# Character classes to count. Two extra classes cover all other ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_WORD_LENGTH_BINS = 16
_N_REPEAT_AND_SIZE_FEATURES = 4
_WORD_BUCKETS = 256
_N_FEATURES = (
    _N_CHAR_CLASSES + _WORD_LENGTH_BINS + _N_REPEAT_AND_SIZE_FEATURES + _WORD_BUCKETS
)
# Added to each feature's standard deviation before scaling. Word buckets are numerous and noisy, so they are damped more.
_DAMPING = np.repeat([16.0, 128.0], [_N_FEATURES - _WORD_BUCKETS, _WORD_BUCKETS])


class Passages:
    """Texts split evenly into passages of at most ``max_words`` words. A text with no words yields one passage.

    Attributes:
        offsets: Index of each text's first passage, followed by the total passage count.
        first_words: Index of each passage's first word within its text.
        n_words: Word count of each passage.
        features: One uint8 row per passage. Each value is the square root of a proportion, scaled to 0-255.
    """

    def __init__(self, texts: pa.Array, max_words: int) -> None:
        words = Words(texts)
        n_passages = np.maximum(-(-words.counts // max_words), 1)
        self.offsets = ragged.lengths_to_offsets(n_passages)
        text_indices = ragged.parent_indices(self.offsets)
        self.first_words = (
            ragged.concat_ranges(0, n_passages)
            * words.counts[text_indices]
            // n_passages[text_indices]
        )
        word_bounds = np.append(
            words.offsets[text_indices] + self.first_words, len(words.starts)
        )
        self.n_words = np.diff(word_bounds)
        byte_bounds = np.append(words.starts, 0)[word_bounds]
        byte_bounds[self.offsets] = words.text_starts

        hashes = words.hashes()
        proportions = [
            _normalized_histograms(
                np.frombuffer(words.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8),
                _N_CHAR_CLASSES,
                byte_bounds,
            ),
            _normalized_histograms(
                np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
                word_bounds,
            ),
            *(
                _normalized_histograms(flags, 2, word_bounds)[:, 1]
                for flags in _repetition_flags(words, hashes, word_bounds)
            ),
            self.n_words / max_words,
            _normalized_histograms(
                (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, word_bounds
            ),
        ]
        self.features = np.rint(255 * np.sqrt(np.column_stack(proportions))).astype(
            np.uint8
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the passage length and feature scaling used during training."""

    network: GatedAttention
    passage_words: int
    centre: np.ndarray
    spread: np.ndarray

    def instances(self, features: np.ndarray) -> np.ndarray:
        """Standardize rows of ``Passages.features`` into network inputs."""
        return (features - self.centre) / self.spread

    def pool(self, passages: Passages) -> ForwardOutput:
        """Run a forward pass to get each passage's attention weight and each text's score."""
        return self.network.forward(self.instances(passages.features), passages.offsets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is high quality."""
        return self.pool(Passages(texts, self.passage_words)).scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample: SampleLimit = DEFAULT_SAMPLE,
    passage_words: int = 64,
    steps: int = 1200,
) -> QualityModel:
    """Fit a model to the ``label_col`` column of ``labels``, where 1 is high quality and 0 is low quality.

    ``sample`` limits the labelled training documents. Passage features are extracted on the executors and collected
    without the texts. With no labels, the model scores every document 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        passages = Passages(batch["text"], passage_words)
        features = ragged.as_blobs(
            passages.features.ravel(), passages.offsets * _N_FEATURES
        )
        return [batch["doc_id"], batch["label"], features]

    with scratch_scope(docs.sparkSession):
        training_docs = training_sample(docs, labels, label_col, sample)
        bags = (
            map_texts(
                training_docs,
                extract_features,
                "doc_id BIGINT, label DOUBLE, features BINARY",
            )
            .toArrow()
            .sort_by("doc_id")
        )
    network = GatedAttention.untrained(_N_FEATURES, sample.seed)
    if not len(bags):
        return QualityModel(network, passage_words, np.zeros(_N_FEATURES), _DAMPING)

    features = np.frombuffer(b"".join(bags["features"].to_pylist()), np.uint8).reshape(
        -1, _N_FEATURES
    )
    offsets = ragged.lengths_to_offsets(
        pc.binary_length(bags["features"]).to_numpy() // _N_FEATURES
    )
    feature_std = np.array([column.std() for column in features.T])
    model = QualityModel(
        network, passage_words, features.mean(axis=0), feature_std + _DAMPING
    )
    is_positive = bags["label"].to_numpy() > 0
    network.train(
        lambda indices: model.instances(features[indices]),
        offsets,
        is_positive,
        steps,
        sample.seed,
    )
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] without a shuffle. A null or empty text is scored as one empty passage."""
    return docs.withColumn(
        "score", map_text_column(docs.sparkSession, model.scores, "double")
    )


def passage_attention(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each passage's ``doc_id``, ``first_word``, ``n_words`` and ``attention``, which sums to 1 per input row."""

    def compute_attention(batch: pa.RecordBatch) -> Columns:
        passages = Passages(batch["text"], model.passage_words)
        doc_ids = batch["doc_id"].take(ragged.parent_indices(passages.offsets))
        return [
            doc_ids,
            passages.first_words,
            passages.n_words,
            model.pool(passages).attention,
        ]

    return map_texts(
        select_id_and_text(docs),
        compute_attention,
        "doc_id BIGINT, first_word BIGINT, n_words BIGINT, attention DOUBLE",
    )


def _normalized_histograms(
    bin_ids: np.ndarray, n_bins: int, bounds: np.ndarray
) -> np.ndarray:
    """Return a normalized histogram for each segment of ``bin_ids`` delimited by ``bounds``."""
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += bin_ids
    return (
        np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(-1, n_bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _repetition_flags(
    words: Words, hashes: np.ndarray, word_bounds: np.ndarray
) -> list[np.ndarray]:
    """Return three per-word masks: consecutive repeats, repeats within a passage and repeated trigrams within a text."""
    text_indices = ragged.parent_indices(words.offsets)
    positions = np.arange(len(hashes))
    passage_word_keys = hashes + ragged.parent_indices(word_bounds).view(np.uint64)
    trigram_keys = words.run_hashes(
        positions, np.minimum(words.offsets[text_indices + 1] - positions, 3)
    ) + text_indices.view(np.uint64)
    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[ragged.run_starts(hashes, words.offsets)] = False
    return [
        repeats_previous,
        _is_duplicate(passage_word_keys),
        _is_duplicate(trigram_keys),
    ]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order of first occurrence, so a value is new exactly when the running max increases.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
