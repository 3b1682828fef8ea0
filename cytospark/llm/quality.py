"""Score document quality line by line with a linear-chain conditional random field (CRF).

The CRF classifies each line as good or bad from its own features and those of adjacent lines. The
document score is the mean probability of "good", weighted by line length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import from_matrix, to_matrix
from cytospark.execution.threads import serial_algebra
from cytospark.llm import ragged
from cytospark.llm.crf import ChainModel
from cytospark.llm.documents import prepare_for_text_processing, select_texts
from cytospark.llm.training import sample_labelled_documents, apply_text_udf

SAMPLED_PASSAGE_LINES = 32
# Training chains cycle through these lengths so that the CRF is also calibrated for short texts.
TRAINING_CHAIN_LINES = (1, 1, 2, 4, 8, 16)
# Smoothing terms added to the denominators of per-line ratios, which are noisy for short lines.
_PRIOR_BYTES = 40
_PRIOR_WORDS = 6
_SENTENCE_PUNCTUATION = b".,;:'\"?-()"
_SENTENCE_TERMINATORS = (".", "?", '"')


class _LineFeatures(NamedTuple):
    """Per-line features and byte lengths for a batch of texts, and the line count of each text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A CRF with the means and standard deviations used to standardise its line features."""

    means: np.ndarray
    deviations: np.ndarray
    field: ChainModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 6000,
        max_lines: int = 50_000,
    ) -> "QualityModel":
        """Fit the model on ``labels`` (``doc_id``, ``label``; 1 is good).

        Uses at most ``max_lines`` lines from at most ``max_documents`` documents, downsampling long
        documents first. Lines inherit their document's label. Documents are concatenated in random
        order so that the CRF sees transitions between good and bad lines. Without usable labels,
        the model scores every line as good.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            lines = _extract_line_features(texts)
            return ragged.to_list_array(
                ragged.counts_to_offsets(lines.counts), from_matrix(lines.features)
            )

        documents = sample_labelled_documents(docs, labels, max_documents).select(
            F.xxhash64("text", "label").alias("order"),
            "label",
            apply_text_udf(extract_features, "array<array<double>>").alias("lines"),
        )
        lines = documents.select(
            "order", "label", F.size("lines").alias("size"), F.posexplode("lines")
        )
        sampling_key = F.pmod(
            F.xxhash64("order", F.floor(F.col("pos") / SAMPLED_PASSAGE_LINES)), 1 << 20
        )
        sample = (
            lines.orderBy(sampling_key * F.col("size"), "order", "pos")
            .limit(max_lines)
            .toArrow()
        )
        if not len(sample):
            return cls(np.zeros(1), np.ones(1), None)

        sample = sample.sort_by([("order", "ascending"), ("pos", "ascending")])
        features = to_matrix(sample["col"])
        means = features.mean(axis=0)
        deviations = features.std(axis=0) + 0.01
        chain_ids = ragged.counts_to_row_indices(
            np.resize(TRAINING_CHAIN_LINES, len(sample))
        )
        chain_lengths = np.bincount(chain_ids[: len(sample)])
        scaled = (features - means) / deviations
        inputs = np.column_stack(
            [
                np.ones(len(scaled)),
                *(scaled[indices] for indices in _neighbour_indices(chain_lengths)),
            ]
        )
        with serial_algebra():
            crf = ChainModel.fit(inputs, sample["label"].to_numpy(), chain_lengths)
        return cls(means, deviations, crf)

    def score(self) -> Column:
        """Return the quality score of ``text``, from 0 to 1, or 0 if all its lines are empty."""

        def score_documents(texts: pa.Array) -> pa.Array:
            lines = _extract_line_features(texts)
            offsets = ragged.counts_to_offsets(lines.counts)
            weighted_sums = ragged.row_sums(
                self._marginals(lines) * lines.lengths, offsets, np.float64
            )
            return pa.array(
                weighted_sums / np.maximum(ragged.row_sums(lines.lengths, offsets), 1)
            )

        return apply_text_udf(score_documents, "double")

    def line_scores(self) -> Column:
        """Return the probability that each line of ``text`` is good."""

        def score_lines(texts: pa.Array) -> pa.Array:
            lines = _extract_line_features(texts)
            return ragged.to_list_array(
                ragged.counts_to_offsets(lines.counts), self._marginals(lines)
            )

        return apply_text_udf(score_lines, "array<double>")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row, regardless of id. Null/empty texts score 0."""
        return select_texts(docs).select("doc_id", self.score().alias("score"))

    def drop_poor(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score at least ``threshold``, regardless of id."""
        return prepare_for_text_processing(docs).filter(self.score() >= threshold)

    def _marginals(self, lines: _LineFeatures) -> np.ndarray:
        if self.field is None:
            return np.ones(len(lines.lengths))
        # Apply the weights before gathering neighbours to avoid three copies of the features.
        weights = self.field.weights[1:].reshape(3, -1) / self.deviations
        partial_scores = weights @ lines.features.T - (weights @ self.means)[:, None]
        emission_scores = sum(
            scores[indices]
            for scores, indices in zip(partial_scores, _neighbour_indices(lines.counts))
        )
        return self.field.marginals(
            self.field.weights[0] + emission_scores, lines.counts
        )


def _neighbour_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current, previous and next index of each line, clamped at chain boundaries."""
    indices = np.arange(counts.sum())
    positions = ragged.concat_ranges(0, counts)
    return (
        indices,
        indices - (positions > 0),
        indices + (positions + 1 < np.repeat(counts, counts)),
    )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    counts = pc.list_value_length(split_texts).to_numpy().astype(np.int64)
    data, offsets = ragged.to_utf8_buffers(lines)
    lengths = np.diff(offsets)
    word_features, line_hashes = _word_features(data, offsets)

    text_indices = ragged.counts_to_row_indices(counts)
    order = np.lexsort((line_hashes, text_indices))
    is_duplicate = np.empty(len(lines), dtype=bool)
    is_duplicate[order] = ~ragged.change_mask(text_indices[order], line_hashes[order])
    terminator_masks = [
        pc.ends_with(lines, terminator).to_numpy(zero_copy_only=False)
        for terminator in _SENTENCE_TERMINATORS
    ]
    columns = [
        np.log1p(np.minimum(lengths, 2000)),
        np.logical_or.reduce(terminator_masks),
        is_duplicate & (lengths > 0),
        *_character_features(data, offsets),
        *word_features,
    ]
    return _LineFeatures(np.column_stack(columns), lengths, counts)


def _character_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return per-line uppercase, digit, punctuation and symbol ratios, and their square roots."""
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_punctuation = np.logical_or.reduce(
        [data == char for char in _SENTENCE_PUNCTUATION]
    )
    is_symbol = (data < 0x80) & ~(
        is_upper | is_lower | is_digit | is_punctuation | ragged.is_space(data)
    )
    ratios = [
        np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        / (np.diff(offsets) + _PRIOR_BYTES)
        for mask in (is_upper, is_digit, is_punctuation, is_symbol)
    ]
    return [*ratios, *map(np.sqrt, ratios)]


def _word_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each line's word length and repetition features, and its bag-of-words hash."""
    starts, ends, counts = ragged.find_runs(~ragged.is_space(data), offsets)
    hashes = ragged.hash_spans(data, starts, ends)
    line_indices = ragged.counts_to_row_indices(counts)
    word_offsets = ragged.counts_to_offsets(counts)
    line_word_keys = np.sort(
        (line_indices << 32) | (hashes >> np.uint64(32)).view(np.int64)
    )
    per_word_features = (
        np.minimum(ends - starts, 30),
        ends - starts == 1,
        ends - starts <= 3,
        ~ragged.change_mask(hashes, line_indices),
        ~ragged.change_mask(line_word_keys),
    )
    means = [
        ragged.row_sums(feature, word_offsets) / (counts + _PRIOR_WORDS)
        for feature in per_word_features
    ]
    return [*means, 1 / (1 + counts)], ragged.row_sums(hashes, word_offsets, np.uint64)
