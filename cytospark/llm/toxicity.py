"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a latent vector, and each pair of terms in a text adds the dot product of
their vectors to the score. This captures interactions, such as an insult occurring with a group name.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import from_matrix, splitmix64, to_matrix
from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.execution.threads import serial_algebra
from cytospark.llm import ragged
from cytospark.llm.documents import select_texts
from cytospark.llm.training import sample_labelled_documents, apply_text_udf

HASH_BITS = 23
STEM_BYTES = (4, 5, 6, 7, 8)
TYPICAL_DOC_WORDS = 200
_MAX_TERM_WEIGHT = 127

MAX_INPUT_SCALE = 3.0
TRAINING_STEPS = 500
BATCH_ROWS = 256
LEARNING_RATE = 0.2
# Penalties apply per training set, not per row, so regularisation weakens as the set grows.
WEIGHT_L1_PENALTY = 0.15
FACTOR_L2_PENALTY = 1.0


class FactorizationMachine(NamedTuple):
    """Log-odds ``bias + sum(weight[i] x[i]) + sum(factors[i] . factors[j] x[i] x[j], i < j)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, in time linear in the feature count."""
        self_interactions = np.square(features) @ np.square(self.factors).sum(axis=1)
        interactions = (
            np.square(features @ self.factors).sum(axis=1) - self_interactions
        ) / 2
        return (
            1 + np.tanh((self.bias + features @ self.weights + interactions) / 2)
        ) / 2

    def gradient(
        self, features: np.ndarray, labels: np.ndarray
    ) -> "FactorizationMachine":
        """Return the gradient of the mean log loss."""
        errors = (self.probabilities(features) - labels) / len(labels)
        factor_grad = features.T @ (errors[:, None] * (features @ self.factors))
        factor_grad -= (errors @ np.square(features))[:, None] * self.factors
        return FactorizationMachine(
            errors.sum(keepdims=True), errors @ features, factor_grad
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a hashed vocabulary, per-term feature scales and a factorization machine.

    A term is a lower-cased word or its first four to eight bytes, which covers inflections.
    """

    terms: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 16_000,
        max_terms: int = 2048,
        rank: int = 4,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on at most ``max_documents`` documents from ``labels`` (``doc_id``, ``label``).

        Spark counts the sample's terms and selects the top ``max_terms``, favouring those associated
        with the label or frequent enough to form interactions. One byte per sampled document and
        selected term is collected to the driver. Without valid labels every text scores 0.5.
        """
        sample, metrics = materialise_with_metrics(
            sample_labelled_documents(docs, labels, max_documents),
            rows=F.count("*"),
            share=F.avg("label"),
        )
        terms, scales = _select_informative_terms(
            sample, metrics["rows"], metrics["share"] or 0.0, max_terms
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            return from_matrix(_compute_term_weights(texts, terms))

        sort_key = F.xxhash64("text", "label")
        features = apply_text_udf(extract_features, "array<tinyint>")
        training_df = sample.select(
            sort_key.alias("order"), "label", features.alias("inputs")
        )
        table = training_df.orderBy("order").limit(max_documents).toArrow()
        term_weights = to_matrix(table["inputs"])
        targets = table["label"].to_numpy()
        with serial_algebra():
            return cls(terms, scales, _train(term_weights, scales, targets, rank, seed))

    def score(self) -> Column:
        """Return a column with the probability that the row's full ``text`` is toxic."""

        def predict(texts: pa.Array) -> pa.Array:
            features = _compute_term_weights(texts, self.terms) * self.scales.astype(
                np.float64
            )
            return pa.array(self.machine.probabilities(features))

        return apply_text_udf(predict, "double")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row, including null and duplicate ids.

        A null or empty text has no terms, so its score depends only on the bias.
        """
        return select_texts(docs).select("doc_id", self.score().alias("score"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence, and the word count of each text."""
    data, offsets = ragged.to_utf8_buffers(pc.utf8_lower(texts))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    starts, ends, word_counts = ragged.find_runs(is_letter | is_digit, offsets)
    prefixes = ragged.sliding_uint64(data)[starts]
    lengths = ends - starts
    row_indices = [ragged.counts_to_row_indices(word_counts)]
    hashes = [splitmix64(ragged.hash_spans(data, starts, ends))]
    for stem_length in STEM_BYTES:
        longer_words = np.flatnonzero(lengths > stem_length)
        row_indices.append(row_indices[0][longer_words])
        hashes.append(
            splitmix64(prefixes[longer_words] & ragged.LOW_BYTE_MASKS[stem_length])
        )
    terms = np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)
    return np.concatenate(row_indices), terms.view(np.int64), word_counts


def _distinct_terms(texts: pa.Array) -> pa.Array:
    row_indices, terms, _ = _hash_terms(texts)
    packed_keys = np.sort((row_indices << HASH_BITS) | terms)
    packed_keys = packed_keys[ragged.change_mask(packed_keys)]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << HASH_BITS)
    return ragged.to_list_array(
        offsets, (packed_keys % (1 << HASH_BITS)).astype(np.int32)
    )


def _compute_term_weights(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Return the quantised weight of each ``vocabulary`` term in each text.

    As in BM25, term frequency saturates and is normalised by document length.
    """
    row_indices, terms, word_counts = _hash_terms(texts)
    in_vocabulary = np.zeros(1 << HASH_BITS, dtype=bool)
    in_vocabulary[vocabulary] = True
    matches = np.flatnonzero(in_vocabulary[terms])
    flat_indices = row_indices[matches] * len(vocabulary) + np.searchsorted(
        vocabulary, terms[matches]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    saturated_tf = counts / (
        counts
        + 0.5
        + word_counts[flat_indices // max(len(vocabulary), 1)] / TYPICAL_DOC_WORDS
    )
    term_weights = np.zeros((len(texts), len(vocabulary)), dtype=np.int8)
    term_weights.flat[flat_indices] = np.ceil(_MAX_TERM_WEIGHT * saturated_tf)
    return term_weights


def _select_informative_terms(
    sample: DataFrame, num_rows: int, toxic_rate: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms, sorted, and feature scales that grow with label association.

    A small scale requires a large, heavily penalised weight, which prevents overfitting to rare terms.
    """
    doc_terms = sample.select(
        "label", apply_text_udf(_distinct_terms, "array<int>").alias("terms")
    )
    term_counts = (
        doc_terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter("texts > 1")
    )
    variance = F.col("texts") * (1 - F.col("texts") / (num_rows + 1))
    association = F.pow(F.col("toxic") - toxic_rate * F.col("texts"), 2) / variance
    top_terms = (
        term_counts.select(
            "term", (association + 4 * variance / (num_rows + 1)).alias("merit")
        )
        .orderBy(F.desc("merit"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    term_scores = top_terms["merit"].to_numpy()
    scales = (
        np.sqrt(term_scores / term_scores.max(initial=0))
        * MAX_INPUT_SCALE
        / _MAX_TERM_WEIGHT
    )
    return top_terms["term"].to_numpy(), scales.astype(np.float32)


def _train(
    term_weights: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Train with minibatch Adam (Kingma and Ba, 2015), L1 on the weights and L2 on the factors."""
    rng = np.random.default_rng(seed)
    num_rows = len(labels)
    labels = labels.astype(np.float32)
    model = FactorizationMachine(
        np.log([(labels.sum() + 1) / (num_rows - labels.sum() + 1)], dtype=np.float32),
        np.zeros(len(scales), np.float32),
        rng.normal(0, 0.05, (len(scales), rank)).astype(np.float32),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1 if num_rows else 0):
        batch = rng.choice(num_rows, min(num_rows, BATCH_ROWS), replace=False)
        gradient = model.gradient(term_weights[batch] * scales, labels[batch])
        gradient.weights[:] += WEIGHT_L1_PENALTY / num_rows * np.sign(model.weights)
        gradient.factors[:] += FACTOR_L2_PENALTY / num_rows * model.factors
        lr = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        # Factors use a lower learning rate because every pair of them contributes to the score.
        for param, grad, m, v, lr_scale in zip(
            model, gradient, first_moments, second_moments, (1, 1, 0.1)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (np.square(grad) - v)
            param -= lr_scale * lr * m / (np.sqrt(v) + 1e-4)
    return model
