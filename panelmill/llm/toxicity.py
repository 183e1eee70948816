"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no texts labelled as non-toxic.

The negative-class risk is estimated as the risk on unlabelled texts minus the prior-weighted contribution of toxic
texts. Overfitting can drive this estimate below zero, in which case training switches to gradient ascent on it
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Spark draws bounded samples and selects the words and stems that are more frequent in toxic texts. A linear classifier
is fitted on these features with numpy, and scores all texts in one pass without a shuffle. Weights are non-negative
and features are binary, so surrounding a toxic passage with benign text cannot lower its score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import (
    byte_chunks,
    find_words,
    lengths_to_offsets,
    splitmix64,
    build_translation_table,
    text_chunks,
)
from panelmill.llm.documents import doc_id
from panelmill.llm.tables import Scratch
from panelmill.llm.text import WHITE_SPACE, text_or_empty
from panelmill.llm.workers import limit_arrow_batch_size

STEM_BYTES = 4
MIN_TOXIC_TEXTS = 3
# Minimum log-likelihood ratio of a feature, against the null hypothesis of equal frequency in both samples.
MIN_EVIDENCE = 5.0
# Minimum fraction of the texts containing a feature that are toxic, as estimated from the class prior.
MIN_PRECISION = 0.4

_WORD_NORMALIZATION = build_translation_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class TrainingConfig:
    """Gradient descent hyperparameters, plus sample and feature limits that bound the data fitted on the driver.
    ``sparsity`` is the L1 penalty per unit of weight, measured in misclassified toxic examples. ``dropout`` is the
    fraction of features masked at each step, which helps the model detect short texts with few features.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 2_000
    steps: int = 400
    learning_rate: float = 0.1
    sparsity: float = 0.05
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over hashed words and stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1. Null and empty texts score the same as texts with no known features."""

        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            texts = batch.fill_null("")
            logits = np.full(len(batch), self.bias)
            for row_slice in byte_chunks(texts):
                logits[row_slice] += self._evidence(texts[row_slice])
            return pa.array(_sigmoid(logits))

        return toxicity(text)

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        features, offsets = _extract_features(texts)
        feature_indices = (
            pc.index_in(features, pa.array(self.features)).fill_null(-1).to_numpy()
        )
        match_positions = np.flatnonzero(feature_indices >= 0)
        text_indices = np.searchsorted(offsets, match_positions, "right") - 1
        packed_pairs = np.unique(text_indices << 32 | feature_indices[match_positions])
        return np.bincount(
            packed_pairs >> 32, self.weights[packed_pairs & (2**32 - 1)], len(texts)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row. Rows are scored independently, so duplicates and null ids are kept."""
    return limit_arrow_batch_size(docs).select(
        doc_id(), model.score(text_or_empty()).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(model.score(text_or_empty()) < threshold)


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with the documents listed in ``toxic_ids`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in ``docs``. Sampling is by ``doc_id``, so null ids are excluded and
    duplicate ids yield one example. Near-duplicate texts count once. If there are no toxic examples, every text
    scores near 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    with Scratch(limit_arrow_batch_size(docs).sparkSession, "toxicity") as scratch:
        examples = scratch.table(
            _build_training_examples(docs, toxic_ids, config), "examples"
        )
        deduped_ids = scratch.table(
            examples.groupBy("toxic", "family").agg(F.min("doc_id").alias("doc_id")),
            "firsts",
        )
        examples = examples.join(
            F.broadcast(deduped_ids), ["toxic", "doc_id"], "left_semi"
        )
        n_toxic, n_unlabelled = deduped_ids.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not (n_toxic and n_unlabelled and prior):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias=-10.0)
        top_features = _select_features(examples, n_toxic, n_unlabelled, prior).limit(
            config.max_features
        )
        features = np.sort(top_features.toArrow()["feature"].to_numpy())
        known_features = F.array_intersect(
            "features", F.lit(features).cast("array<bigint>")
        ).alias("features")
        sample = examples.select("toxic", "family", known_features).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("family", "ascending")])
    feature_lists = sample["features"].combine_chunks()
    coo_indices = feature_lists.value_parent_indices().to_numpy(), np.searchsorted(
        features, feature_lists.flatten().to_numpy()
    )
    return ToxicityModel(
        features,
        *_minimise_risk(
            *coo_indices, len(features), sample["toxic"].to_numpy(), prior, config
        ),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved hashes of each lowercased word and its stem, and the offsets delimiting each text."""
    words = find_words(pc.utf8_lower(texts), _WORD_NORMALIZATION)
    return (
        np.stack((words.hashes(), ~words.hashes(STEM_BYTES)), axis=1)
        .view(np.int64)
        .ravel(),
        2 * words.offsets,
    )


def _build_training_examples(
    docs: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample toxic and unlabelled texts, each with its distinct ``features`` and near-duplicate key (``family``)."""

    def sample_ids(df: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        ids = df.select(doc_id()).dropna().distinct()
        sampled_ids = ids.orderBy(
            F.xxhash64(F.lit(config.seed), F.lit(is_toxic), "doc_id"), "doc_id"
        ).limit(size)
        return sampled_ids.withColumn("toxic", F.lit(is_toxic))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features, offsets = _extract_features(chunk["text"])
            features_by_text = np.split(features, offsets[1:-1])
            distinct = [np.unique(hashes) for hashes in features_by_text]
            feature_lists = pa.ListArray.from_arrays(
                lengths_to_offsets([len(hashes) for hashes in distinct]),
                np.concatenate(distinct),
            )
            min_hashes = np.array(
                [_min_hash(hashes[::2].view(np.uint64)) for hashes in features_by_text],
                np.uint64,
            ).view(np.int64)
            columns = {
                "toxic": chunk["toxic"],
                "doc_id": chunk["doc_id"],
                "family": min_hashes,
                "features": feature_lists,
            }
            yield pa.RecordBatch.from_pydict(columns)

    sampled_ids = sample_ids(toxic_ids, config.max_toxic, True).unionByName(
        sample_ids(docs, config.max_unlabelled, False)
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    deduped_texts = texts.groupBy("toxic", "doc_id").agg(F.max("text").alias("text"))
    return deduped_texts.mapInArrow(
        featurize_batches,
        "toxic boolean, doc_id bigint, family bigint, features array<bigint>",
    )


def _min_hash(word_hashes: np.ndarray) -> np.uint64:
    """Return the MinHash of the word trigrams, which near-duplicate texts usually share."""
    return splitmix64(
        word_hashes + 3 * np.roll(word_hashes, 1) + 5 * np.roll(word_hashes, 2)
    ).min(initial=2**64 - 1)


def _select_features(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> DataFrame:
    """Return the features predictive of toxicity, ordered by descending log-likelihood ratio."""
    occurrences = examples.select("toxic", F.explode("features").alias("feature"))
    counts = occurrences.groupBy("feature").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("all")
    )
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("all") - F.col("toxic")
    pooled_rate = F.col("all") / (n_toxic + n_unlabelled)

    def log_likelihood_ratio(doc_count: Column, sample_size: int) -> Column:
        cells = ((doc_count, pooled_rate), (sample_size - doc_count, 1 - pooled_rate))
        return sum(
            F.zeroifnull(observed * F.log(F.try_divide(observed / sample_size, rate)))
            for observed, rate in cells
        )

    llr = log_likelihood_ratio(toxic_count, n_toxic) + log_likelihood_ratio(
        unlabelled_count, n_unlabelled
    )
    is_precise = (
        prior * toxic_count / n_toxic >= MIN_PRECISION * unlabelled_count / n_unlabelled
    )
    is_significant = (
        (toxic_count >= MIN_TOXIC_TEXTS)
        & (toxic_count / n_toxic > pooled_rate)
        & (llr >= MIN_EVIDENCE)
    )
    return (
        counts.filter(is_significant & is_precise)
        .orderBy(llr.desc(), "feature")
        .select("feature")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise_risk(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    n_features: int,
    is_toxic: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to a binary COO matrix, using Adam to minimise the non-negative risk with sigmoid loss."""
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    l1_penalty = np.append(
        np.full(n_features, config.sparsity * prior / is_toxic.sum()), 0
    )
    parameters = np.append(np.ones(n_features), -2.0)
    first_moment, second_moment = np.zeros((2, n_features + 1))
    rng = np.random.default_rng(config.seed)
    for step in range(1, config.steps + 1):
        keep_mask = rng.random(len(row_indices)) >= config.dropout
        scores = _sigmoid(
            np.bincount(row_indices, parameters[col_indices] * keep_mask, len(is_toxic))
            + parameters[-1]
        )
        negative_risk = negative_weights @ scores
        logit_grads = (
            scores
            * (1 - scores)
            * (
                negative_weights - positive_weights
                if negative_risk >= 0
                else -negative_weights
            )
        )
        gradient = (
            np.append(
                np.bincount(
                    col_indices, logit_grads[row_indices] * keep_mask, n_features
                ),
                logit_grads.sum(),
            )
            + l1_penalty
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
