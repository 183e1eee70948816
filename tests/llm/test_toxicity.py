"""Tests for the toxicity classifier, trained on a few labelled positives and evaluated on unseen texts."""

import random

import pytest

from panelmill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import make_df, values

# Synthetic placeholders for abusive words.
INSULTS = ["Grimwit", "snarlock", "VÉXMAW", "drabbler", "sludgekin"]


def text(seed):
    words = generate_text(seed, 30 + seed % 50, vocabulary=800).split()
    if seed % 10 == 0:
        words += [f"{insult}!" for insult in random.Random(seed).sample(INSULTS, 2)]
    return " ".join(random.Random(seed).sample(words, len(words)))


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with two thirds of the toxic texts unlabelled and many duplicates of one labelled positive."""
    duplicates = [(5000 + n, text(0)) for n in range(40)]
    docs = make_corpus(
        spark, [*((n, text(n)) for n in range(2400)), *duplicates, *EDGE_CASE_ROWS[1:]]
    )
    return fit_toxicity(
        docs, ids(spark, [*range(0, 2400, 30), 0, None, *range(5000, 5040)]), prior=0.1
    )


def test_flags_unseen_toxic_texts_without_false_positives(spark, model):
    scores = values(
        score_toxicity(
            make_corpus(spark, [(n, text(n)) for n in range(3000, 3500)]), model
        )
    )
    assert [n for n, score in scores if score >= 0.7] == list(range(3000, 3500, 10))


def test_long_texts_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(1, 200_000, vocabulary=800)
    docs = make_corpus(
        spark, [(1, long_text), (2, f"{long_text} grimwit, véxmaw"), *EDGE_CASE_ROWS]
    )
    filtered_df = drop_toxic(docs, model, threshold=0.7)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == values(
        docs.filter("NOT doc_id <=> 2"), "doc_id"
    )


def test_sampled_training_respects_feature_limit_and_is_deterministic(spark):
    rows = [(n, text(n)) for n in range(1500)]
    config = TrainingConfig(max_toxic=60, max_unlabelled=600, max_features=4)
    toxic_ids_df = ids(spark, range(0, 1500, 10))
    first_model, second_model = (
        fit_toxicity(make_corpus(spark, rows, n), toxic_ids_df, 0.1, config)
        for n in (2, 5)
    )
    assert len(first_model.features) == 4
    assert (first_model.weights.tolist(), first_model.bias) == (
        second_model.weights.tolist(),
        second_model.bias,
    )


@pytest.mark.parametrize(
    ("rows", "confirmed"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [900, 904])],
)
def test_no_text_is_flagged_with_insufficient_training_data(spark, rows, confirmed):
    docs = make_corpus(spark, rows)
    scores = values(
        score_toxicity(docs, fit_toxicity(docs, ids(spark, confirmed), 0.1)), "score"
    )
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for score in scores)
