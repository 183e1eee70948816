"""Language-model scoring: bits per byte from online context mixing, with a word-unigram baseline.

Spark counts every context in the training texts, and the number of shards scales with the corpus. One of
``TUNING_FOLDS`` folds is counted last. The mixer is first tuned on each batch of that fold, so the weights are learned
from predictions on unseen text, and the per-batch weights are averaged. During scoring, the weights continue to adapt
independently for each text.

The baseline vocabulary is unbounded. The most frequent words, which include all the hot keys, are broadcast, and the
rest are looked up with a join. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm import context_mixer as mixer
from panelmill.llm.arrays import (
    count_sorted,
    find_words,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    text_chunks,
)
from panelmill.llm.context_counts import HELD_OUT, LEARNED, TUNING, ContextCounts
from panelmill.llm.documents import doc_id
from panelmill.llm.tables import Scratch, most_frequent, materialize_table
from panelmill.llm.tallies import aggregate_counters
from panelmill.llm.text import text_or_empty
from panelmill.llm.workers import map_batches, release_worker_memory, group_text_batches

TUNING_FOLDS = 16
MAX_BROADCAST_WORDS = 2**19
# Bytes of text per batch when counting words.
WORD_BATCH_BYTES = 2**24
# Fixed-point scale factor for summing weights as integers.
WEIGHT_STEPS = 2**12

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_bytes bigint, bits double, n_words bigint, n_frequent bigint, "
    "frequent_log_counts double, rare_words array<bigint>, copies bigint"
)


class _Unigrams(NamedTuple):
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int


def score_texts(
    docs: DataFrame, held_out: Column, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row.

    A text is tokenised into its words, with ASCII letters lower-cased, plus an end-of-text token. The output columns
    are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training
    tokens), ``base_score`` (unigram model with add-one smoothing), and the mixer's ``score`` and ``bits_per_byte``.
    Both scores are log10 probabilities of the whole text.

    A null or empty text has only the end-of-text token. Rows where ``held_out`` is null are used for training. Every
    duplicate row is counted, and identical texts get identical scores. Without training data, each byte costs 8 bits.
    """
    texts = docs.select(
        doc_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    train_texts = texts.where("NOT held_out").select("text")
    in_tuning_fold = F.pmod(F.xxhash64("text"), F.lit(TUNING_FOLDS)) == 0
    role = (
        F.when(F.col("held_out"), HELD_OUT)
        .when(in_tuning_fold, TUNING)
        .otherwise(LEARNED)
    )
    with Scratch(docs.sparkSession, "lm-scoring") as scratch:
        unigrams = _count_unigrams(train_texts, scratch)
        frequent_words = most_frequent(unigrams.counts, broadcast_words).toArrow()
        words_by_frequency = frequent_words.sort_by([("count", "descending")])[
            "word"
        ].to_numpy()
        context_counts = ContextCounts(
            texts.withColumn("role", role), scratch, words_by_frequency
        )
        scored = _score_rows(
            docs.sparkSession,
            context_counts,
            tune_mixer(context_counts),
            frequent_words,
        )
        release_worker_memory(docs.sparkSession)
        scored = scored.withColumn("row_no", F.monotonically_increasing_id())
        return materialize_table(
            _with_baseline(scratch.table(scored, "scored"), unigrams), "lm-scores"
        )


def tune_mixer(context_counts: ContextCounts) -> mixer.MixerModel:
    """Tune the mixer per batch, average the weights by batch size in kilobytes, and refine costs from all outcomes."""
    initial_weights, costs = mixer.untuned_model()
    n_weights = initial_weights.size
    n_outcomes = costs.size

    def tune_batch(
        batch: pa.RecordBatch,
        predictions: np.ndarray,
        indices: list[mixer.PredictionIndex],
    ) -> pa.Table:
        weights = initial_weights.copy()
        outcomes = np.zeros(n_outcomes, np.int64)
        mixer.tune(batch["text"], predictions, indices, weights, outcomes)
        kilobytes = math.ceil(outcomes.sum() / 8000)
        deltas = np.rint(WEIGHT_STEPS * (weights - initial_weights)).astype(np.int64)
        return pa.table(
            {
                "learned": [
                    np.concatenate(([kilobytes], kilobytes * deltas.ravel(), outcomes))
                ]
            }
        )

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            update.values.to_numpy() for batch in batches for update in batch["learned"]
        )

    updates = context_counts.map_lots(tune_batch, "learned array<bigint>", unseen=True)
    (kilobytes,), deltas, outcomes = np.split(
        aggregate_counters(updates, sum_updates, 1 + n_weights + n_outcomes),
        [1, 1 + n_weights],
    )
    weights = initial_weights + deltas.reshape(initial_weights.shape) / (
        WEIGHT_STEPS * max(kilobytes, 1)
    )
    return mixer.MixerModel(weights.astype(np.float32), mixer.refined_costs(outcomes))


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_words = [], []
    for chunk in text_chunks([batch]):
        words = find_words(chunk["text"])
        hashes.append(words.hashes().view(np.int64))
        n_words.append(np.diff(words.offsets))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(n_words))


def _count_unigrams(texts: DataFrame, scratch: Scratch) -> _Unigrams:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, group_text_batches(batches, WORD_BATCH_BYTES)
        ):
            yield pa.record_batch(
                list(count_sorted(np.sort(_word_hashes(batch)[0]))), ["word", "count"]
            )

    partial_counts = map_batches(texts, count_words, "word bigint, count bigint")
    counts = scratch.table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    n_end_tokens = texts.count()
    return _Unigrams(
        counts,
        (n_words or 0) + n_end_tokens,
        n_distinct + bool(n_end_tokens),
        n_end_tokens,
    )


def _score_rows(
    spark: SparkSession,
    context_counts: ContextCounts,
    model: mixer.MixerModel,
    frequent_words: pa.Table,
) -> DataFrame:
    """Compute each row's code length in bits, sum of log10(count + 1) over ``frequent_words``, and rare word list."""
    lookup = pd.Index(frequent_words["word"].to_numpy()), np.append(
        np.log10(frequent_words["count"].to_numpy() + 1.0), 0
    )
    broadcast_model = spark.sparkContext.broadcast((tuple(model), *lookup))

    def score_batch(
        batch: pa.RecordBatch,
        predictions: np.ndarray,
        indices: list[mixer.PredictionIndex],
    ) -> pa.Table:
        model_arrays, vocab, log_counts = broadcast_model.value
        encoded_texts = batch["text"]
        words, offsets = _word_hashes(batch)
        vocab_ids = vocab.get_indexer(words)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": pc.binary_length(encoded_texts).cast(pa.int64()),
            "bits": mixer.code_lengths(
                mixer.MixerModel(*model_arrays), encoded_texts, predictions, indices
            ),
            "n_words": np.diff(offsets),
            "n_frequent": run_sums(vocab_ids >= 0, offsets),
            "frequent_log_counts": np.bincount(
                offsets_to_run_ids(offsets), log_counts[vocab_ids], len(batch)
            ).astype(float),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(run_sums(vocab_ids < 0, offsets)),
                words[vocab_ids < 0],
            ),
        }
        return pa.table(columns | {"copies": batch["copies"]})

    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        context_counts.map_lots(score_batch, _SCORE_SCHEMA)
        .withColumn("copies", copy_number)
        .drop("copies")
    )


def _with_baseline(scored: DataFrame, unigrams: _Unigrams) -> DataFrame:
    # Use a sort-merge join so that AQE can handle skew from words that are frequent only in held-out texts.
    matched_words = scored.select("row_no", F.explode("rare_words").alias("word")).join(
        unigrams.counts.hint("merge"), "word"
    )
    rare_stats = matched_words.groupBy("row_no").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    n_tokens = F.col("n_words") + 1
    n_known = F.col("n_frequent") + F.zeroifnull("n_rare") + int(unigrams.n_ends > 0)
    log_counts = (
        F.col("frequent_log_counts")
        + F.zeroifnull("logs")
        + math.log10(unigrams.n_ends + 1)
    )
    return scored.join(rare_stats, "row_no", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - n_tokens * math.log10(unigrams.n_tokens + unigrams.n_distinct + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
