"""Ordinal toxicity classification using cumulative-link regression on sparse word features (McCullagh, 1980).

A text's score is the sum of its word and stem weights. All grades share one weight vector and differ only in their
thresholds: ``P(grade > grades[k]) = sigmoid(score - threshold[k])``.

Each word or stem has two binary features, one for presence and one for repetition. Weights are non-negative, so
padding abusive text with benign text cannot lower its score. An adaptive L1 penalty (Zou, 2006) drives almost all
weights to zero, so long benign texts do not accumulate high scores either.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    sha2,
    tanh,
    when,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.corpus import SampleLimit, training_sample
from ledgerfold.llm.descent import Adam, sigmoid
from ledgerfold.llm.tasks import Columns, map_texts, map_text_column
from ledgerfold.llm.words import ALPHANUMERIC, Words
from ledgerfold.sources.scratch import materialize, scratch_scope

DEFAULT_SAMPLE = SampleLimit(rows=100_000, text_bytes=256 * 2**20)
_STEM_BYTES = (4, 6, 8)
_MAX_GRADES = 100
_MIN_PENALTY = 0.02
_STEPS = 400
# Larger batches pre-aggregate more counts before the shuffle.
_COUNTING_PIECE_BYTES = 2**22
# Approximate number of nonzero entries per matrix block. Training runs block by block to keep temporary arrays small.
_BLOCK_ENTRIES = 2**20


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression model of toxicity severity.

    Attributes:
        grades: Grades seen in training, in ascending order.
        thresholds: Ascending scores at which the probability of reaching each successive grade is 0.5.
        features: Hashes of the words and stems with a nonzero weight.
        weights: The weight of each feature.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the score of each full text, or 0 for null or empty texts."""
        indices, offsets = _feature_indices(texts, self.features)
        return ragged.segment_sums(self.weights[indices], offsets)

    def columns(self, spark: SparkSession) -> dict[str, Column]:
        """Build the column expressions added by ``with_severity``."""
        score = map_text_column(spark, self.scores, "double")
        tail_probs = [
            0.5 + 0.5 * tanh(0.5 * (score - threshold))
            for threshold in self.thresholds.tolist()
        ]
        severity = grade = lit(self.grades[0].item())
        for prob, lower, higher in zip(
            tail_probs, self.grades.tolist(), self.grades[1:].tolist()
        ):
            severity = severity + prob * (higher - lower)
            grade = when(prob >= 0.5, higher).otherwise(grade)
        probs = [
            at_least - above
            for at_least, above in zip([lit(1.0), *tail_probs], [*tail_probs, lit(0.0)])
        ]
        return {
            "severity": severity,
            "grade": grade.cast("int"),
            "grade_probabilities": array(*probs),
        }


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    sample: SampleLimit = DEFAULT_SAMPLE,
    max_features: int = 20_000,
    penalty_scale: float = 8.0,
) -> SeverityModel:
    """Fit a severity model to ``grade_col`` of ``labels``, which may hold up to 100 distinct integers.

    Labelled documents are sampled up to the ``sample`` limit, deduplicated by text and grade, and weighted by their
    duplicate count. Spark counts all features and selects the ``max_features`` most strongly associated with high
    grades. Only each row's selected feature indices are collected to the driver. These take two bytes each by
    default, at most roughly the size of the sampled text. A feature's penalty rises steeply when its log-likelihood
    ratio falls below ``penalty_scale``, because in a large vocabulary some words correlate with high grades by chance.
    With a single grade the model always predicts that grade, and with no labels it predicts 0.
    """
    with scratch_scope(docs.sparkSession):
        labelled = training_sample(docs, labels, grade_col, sample)
        docs_per_grade = dict(labelled.groupBy("label").count().take(_MAX_GRADES + 1))
        if len(docs_per_grade) > _MAX_GRADES:
            raise ValueError(f"{grade_col} has more than {_MAX_GRADES} grades")
        if len(docs_per_grade) < 2:
            return SeverityModel(
                np.array([*docs_per_grade] or [0.0]),
                np.empty(0),
                np.empty(0, np.int64),
                np.empty(0),
            )
        deduplicated = _deduplicate_with_counts(labelled)
        texts = labelled.join(broadcast(deduplicated.drop("label")), "doc_id")
        texts_per_grade = dict(deduplicated.groupBy("label").count().collect())
        features, log_likelihood_ratios = _select_features(
            texts, docs_per_grade, texts_per_grade, max_features
        )
        index_dtype = np.min_scalar_type(len(features))

        def encode_features(batch: pa.RecordBatch) -> Columns:
            indices, offsets = _feature_indices(batch["text"], features)
            return [
                batch["doc_id"],
                ragged.as_blobs(indices.astype(index_dtype), offsets),
            ]

        encoded = materialize(
            map_texts(texts, encode_features, "doc_id BIGINT, present BINARY")
        )
        matrix = _SparseBinaryMatrix(
            encoded.orderBy("doc_id").toLocalIterator(), len(features), index_dtype
        )
        label_table = deduplicated.toArrow().sort_by("doc_id")
    grades, levels = np.unique(label_table["label"].to_numpy(), return_inverse=True)
    penalties = _MIN_PENALTY + (penalty_scale / log_likelihood_ratios) ** 2
    weights, thresholds = _fit_cumulative_link(
        matrix, levels, label_table["copies"].to_numpy(), penalties
    )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the median grade) and ``grade_probabilities`` to every row.

    Null or empty texts get the model's minimum severity. No shuffle is required.
    """
    return docs.withColumns(model.columns(docs.sparkSession))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose expected severity is below ``threshold``, without adding columns."""
    return docs.filter(model.columns(docs.sparkSession)["severity"] < threshold)


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes, with offsets. The lowest bit flags a repeated term."""
    words = Words(texts, ALPHANUMERIC)
    hashes_by_type = [
        words.hashes(),
        *(words.hashes(length) + length for length in _STEM_BYTES),
    ]
    mask = ((words.ends - words.starts)[:, None] >= np.array([0, *_STEM_BYTES])).ravel()
    hashes = np.column_stack(hashes_by_type).ravel().view(np.int64) | 1
    if vocabulary is not None:
        mask &= pc.is_in(hashes, pa.array(vocabulary | 1)).to_numpy(
            zero_copy_only=False
        )
    positions = np.flatnonzero(mask)
    offsets = np.searchsorted(positions, len(hashes_by_type) * words.offsets)
    features = ragged.segment_sort(hashes[positions], offsets)
    features[ragged.run_starts(features, offsets)] -= 1
    unique_positions = ragged.run_starts(features, offsets)
    return features[unique_positions], np.searchsorted(unique_positions, offsets)


def _feature_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``features`` present in each text, with per-text offsets."""
    hashes, offsets = _extract_features(texts, features)
    indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(indices >= 0)
    return indices[matches], np.searchsorted(matches, offsets)


def _deduplicate_with_counts(labelled: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` and row count (``copies``) per text and ``label``, without shuffling the text."""
    groups = labelled.groupBy(sha2("text", 256).alias("digest"), "label")
    return materialize(
        groups.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).drop(
            "digest"
        )
    )


def _select_features(
    texts: DataFrame,
    docs_per_grade: dict[float, int],
    texts_per_grade: dict[float, int],
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most predictive of exceeding any grade threshold, and their log-likelihood ratios (LLRs).

    Ranking uses deduplicated counts, so the words of one long, heavily duplicated text cannot dominate the selection.
    """

    def count_features(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = _extract_features(batch["text"])
        row_indices = ragged.parent_indices(offsets)
        pairs = pa.table(
            {
                "feature": hashes,
                **{name: batch[name].take(row_indices) for name in ("label", "copies")},
            }
        )
        totals = pairs.group_by(["feature", "label"], use_threads=False).aggregate(
            [("copies", "sum"), ([], "count_all")]
        )
        return [
            totals[name].combine_chunks()
            for name in ("feature", "label", "copies_sum", "count_all")
        ]

    def llr_above(grade: float, count_col: str, totals: dict[float, int]) -> Column:
        base_rate = sum(
            count for label, count in totals.items() if label > grade
        ) / sum(totals.values())
        rate = F.sum(when(col("label") > grade, col(count_col))) / F.sum(count_col)
        complement_term = when(
            rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
        ).otherwise(0)
        return when(
            rate > base_rate,
            F.sum(count_col) * (rate * log(rate / base_rate) + complement_term),
        )

    def max_llr(count_col: str, totals: dict[float, int]) -> Column:
        return greatest(
            lit(0.0),
            *(llr_above(grade, count_col, totals) for grade in sorted(totals)[:-1]),
        )

    counts = map_texts(
        texts,
        count_features,
        "feature BIGINT, label DOUBLE, docs BIGINT, texts BIGINT",
        _COUNTING_PIECE_BYTES,
    )
    scored = counts.groupBy("feature").agg(
        max_llr("docs", docs_per_grade).alias("evidence"),
        max_llr("texts", texts_per_grade).alias("clarity"),
        F.sum("docs").alias("docs"),
    )
    selected = (
        scored.filter("docs > 1 AND evidence > 1")
        .orderBy(desc("clarity"), "feature")
        .take(max_features)
    )
    return np.array([row.feature for row in selected], np.int64), np.array(
        [row.evidence for row in selected]
    )


class _SparseBinaryMatrix:
    """A binary matrix stored as row blocks in compressed sparse column (CSC) format, with block-local row indices."""

    def __init__(
        self, rows: Iterable[Row], num_cols: int, index_dtype: np.dtype
    ) -> None:
        """Build from rows whose ``present`` field holds nonzero column indices, packed as ``index_dtype`` bytes."""
        self._height, self._width = 0, num_cols
        self._blocks: list[tuple[slice, np.ndarray, np.ndarray]] = []
        pending, num_entries = [], 0
        for row in rows:
            pending.append(np.frombuffer(row.present, index_dtype))
            num_entries += len(pending[-1])
            if num_entries >= _BLOCK_ENTRIES or len(pending) == np.iinfo(np.uint16).max:
                self._append(pending)
                pending, num_entries = [], 0
        if pending:
            self._append(pending)

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ weights``, skipping columns with zero weight."""
        active_cols = np.flatnonzero(weights)
        totals = np.zeros(self._height)
        for rows, row_indices, offsets in self._blocks:
            lengths = offsets[active_cols + 1] - offsets[active_cols]
            active_rows = row_indices[
                ragged.concat_ranges(offsets[active_cols], lengths)
            ]
            totals[rows] = np.bincount(
                active_rows,
                np.repeat(weights[active_cols], lengths),
                rows.stop - rows.start,
            )
        return totals

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute ``matrix.T @ values``."""
        totals = np.zeros(self._width)
        for rows, row_indices, offsets in self._blocks:
            totals += ragged.segment_sums(values[rows].take(row_indices), offsets)
        return totals

    def _append(self, rows: list[np.ndarray]) -> None:
        columns = np.concatenate(rows)
        row_indices = np.repeat(
            np.arange(len(rows), dtype=np.uint16), [len(row) for row in rows]
        )
        offsets = ragged.lengths_to_offsets(np.bincount(columns, minlength=self._width))
        start, self._height = self._height, self._height + len(rows)
        self._blocks.append(
            (
                slice(start, self._height),
                row_indices[np.argsort(columns, kind="stable")],
                offsets,
            )
        )


def _fit_cumulative_link(
    matrix: _SparseBinaryMatrix,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and thresholds, given each row's zero-based ordinal level and sample weight."""
    cdf = np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(len(penalties))
    min_gaps = 1e-3 * np.arange(len(thresholds))
    optimiser = Adam(
        {"weights": weights, "thresholds": thresholds}, rate=0.3, steps=_STEPS
    )
    for _ in range(_STEPS):
        scores = matrix.row_sums(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # A row's likelihood is sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
        p_above, p_below = sigmoid(scores - cutpoints[levels + 1]), sigmoid(
            cutpoints[levels] - scores
        )
        gap_grad = 1 / np.expm1(np.diff(cutpoints))[levels]
        upper_grad, lower_grad = (
            np.bincount(levels, sample_weights * (p + gap_grad))
            for p in (p_above, p_below)
        )
        optimiser.step(
            {
                "weights": matrix.column_sums(sample_weights * (p_above - p_below))
                + penalties,
                "thresholds": lower_grad[1:] - upper_grad[:-1],
            }
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    return weights, thresholds
