"""Test the factorization machine and the CRF against their definitions and on held-out rows."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from cytospark.llm.crf import ChainModel
from cytospark.llm.quality import QualityModel
from cytospark.llm.toxicity import FactorizationMachine, ToxicityModel
from cytospark.llm.training import sample_labelled_documents
from tests.helpers import frame
from tests.llm.corpora import (
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    words,
)


def make_labels_df(spark, labels):
    return frame(spark, "doc_id bigint, label int", *labels)


def numerical_gradient(function, params, step=1e-6):
    deltas = step * np.eye(len(params))
    return [
        (function(params + delta) - function(params - delta)) / (2 * step)
        for delta in deltas
    ]


def test_factorization_machine_gradient_matches_numerical_gradient_of_pairwise_loss():
    rng = np.random.default_rng(0)
    inputs = rng.random((7, 4))
    labels = np.arange(7) % 2
    params = rng.normal(size=13)

    def build_model(values):
        return FactorizationMachine(values[:1], values[1:5], values[5:].reshape(4, 2))

    def loss(values):
        bias, weights, factors = build_model(values)
        logits = bias + inputs @ weights
        for i, j in combinations(range(4), 2):
            logits += factors[i] @ factors[j] * inputs[:, i] * inputs[:, j]
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    gradient = np.concatenate(build_model(params).gradient(inputs, labels), axis=None)
    np.testing.assert_allclose(gradient, numerical_gradient(loss, params), atol=1e-7)


def test_toxicity_model_learns_pairwise_word_interactions(spark):
    """Each synthetic insult is toxic with only one of two groups, so no linear model can fit."""
    rng, texts, labels = random.Random(0), {}, {}
    for doc_id in range(1200):
        insult, group = rng.randrange(2), rng.randrange(2)
        tokens = [
            *words(rng, 8),
            ("Grokk", "snarv")[insult],
            ("xantids", "quellers")[group],
        ]
        texts[doc_id], labels[doc_id] = " ".join(rng.sample(tokens, len(tokens))), int(
            insult == group
        )
    docs = make_documents_df(spark, texts)
    model = ToxicityModel.fit(docs, make_labels_df(spark, list(labels.items())[:1000]))
    held_out = model.transform(docs).filter("doc_id >= 1000").collect()
    assert (
        np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in held_out])
        >= 0.95
    )


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    states = np.array([1, 0, 0, 1, 1, 0, 1, 1])
    lengths = np.array([4, 1, 3])
    params = rng.normal(size=7)
    all_labellings = np.array(list(product([0, 1], repeat=8)))

    def build_crf(values):
        return ChainModel(values[:3], values[3:].reshape(2, 2))

    def potential(values, labellings):
        weights, transitions = build_crf(values)
        transition_scores = sum(
            transitions[labellings[:, i - 1], labellings[:, i]] for i in (1, 2, 3, 6, 7)
        )
        return np.exp(labellings @ (features @ weights) + transition_scores)

    def loss(values):
        return -np.log(
            potential(values, states[None])[0] / potential(values, all_labellings).sum()
        )

    marginals = np.average(
        all_labellings, axis=0, weights=potential(params, all_labellings)
    )
    np.testing.assert_allclose(
        build_crf(params).marginals(features @ params[:3], lengths), marginals
    )
    actual_loss, gradient = build_crf(params).loss(features, states, lengths)
    assert actual_loss == pytest.approx(loss(params))
    np.testing.assert_allclose(gradient, numerical_gradient(loss, params), atol=1e-6)


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        {
            doc_id: (generate_low_quality_text, generate_prose)[doc_id % 2](rng)
            for doc_id in range(400)
        },
    )
    model = QualityModel.fit(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    )
    held_out = model.transform(docs).filter("doc_id >= 300").collect()
    assert all((score >= 0.7) == doc_id % 2 for doc_id, score in held_out)

    good_text = generate_prose(rng, 12)
    bad_text = generate_prose(rng, 4).upper().replace(" ", "!! ")
    mixed_df = make_documents_df(spark, {1: f"{good_text}\n{bad_text}"})
    score, line_scores = mixed_df.select(model.score(), model.line_scores()).first()
    lengths = [len(line.encode()) for line in f"{good_text}\n{bad_text}".split("\n")]
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 12 + [False] * 4
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_training_sample_is_bounded_and_contains_only_labelled_rows(spark):
    docs = make_documents_df(spark, {doc_id: str(doc_id) for doc_id in range(100)})
    sample = sample_labelled_documents(
        docs, make_labels_df(spark, [(doc_id, 1) for doc_id in range(50)]), 20
    ).collect()
    assert len(sample) == 20 and all(int(row.text) < 50 for row in sample)
