"""Tests for the unigram baseline against a Python reference, and for the mixer as an adaptive probability model."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelmill.llm import context_mixer as mixer
from panelmill.llm.arrays import find_words
from panelmill.llm.context_counts import (
    HELD_OUT,
    LEARNED,
    TUNING,
    ContextCounts,
    _pack_predictions,
    _unpack_predictions,
)
from panelmill.llm.context_runs import TextRuns, get_context_hashes, predict_runs
from panelmill.llm.lm_scoring import TUNING_FOLDS, score_texts, tune_mixer
from panelmill.llm.tables import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    lowered,
    generate_text,
    split_into_words,
)
from tests.support import stage_metrics, values

TRAINING_ROWS = [(n, generate_text(n, 300, vocabulary=400)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    role = F.when(
        F.pmod(F.xxhash64("text"), F.lit(TUNING_FOLDS)) == 0, TUNING
    ).otherwise(LEARNED)
    with Scratch(spark, "tuning") as scratch:
        return tune_mixer(
            ContextCounts(
                make_corpus(spark, TRAINING_ROWS).select(
                    "doc_id", "text", role.alias("role")
                ),
                scratch,
            )
        )


def compute_code_lengths(model, encoded_texts, training_rows=TRAINING_ROWS):
    """Compute reference code lengths from unsharded, in-memory counts of all ``training_rows``."""
    training_events, training_counts = mixer.count_events(
        mixer.normalise_texts(pa.array([text for _, text in training_rows]))
    )
    query_events, _ = mixer.count_events(encoded_texts)
    events = np.union1d(training_events, query_events)
    counts = np.zeros(len(events), np.int64)
    counts[np.searchsorted(events, training_events)] = training_counts
    return mixer.code_lengths(
        model,
        encoded_texts,
        mixer.predict(events, counts)[np.searchsorted(events, query_events)],
    )


def score_texts_in_bits(model, *texts):
    return compute_code_lengths(model, mixer.normalise_texts(pa.array(texts)))


def test_unseen_contexts_give_uniform_predictions_despite_many_training_contexts(
    spark, monkeypatch
):
    # Synthetic random letters and digits produce many contexts, none shared between the two kinds of text.
    monkeypatch.setattr(
        mixer,
        "refined_costs",
        lambda outcomes, original=mixer.refined_costs: original(0 * outcomes),
    )
    letter_rows = [
        (n, "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz   ", k=5000)))
        for n in range(200)
    ]
    digit_row = (-1, "".join(random.Random(1).choices("0123456789", k=20_000)))
    scores_df = score_texts(
        make_corpus(spark, [*letter_rows, digit_row]), F.col("doc_id") < 0
    )
    assert values(scores_df.filter("held_out"), "bits_per_byte") == [
        pytest.approx(8, abs=0.005)
    ]


def test_sharded_and_unsharded_counts_give_same_scores(spark, model, monkeypatch):
    monkeypatch.setattr("panelmill.llm.context_counts.LOT_BYTES", 20_000)
    monkeypatch.setattr("panelmill.llm.lm_scoring.tune_mixer", lambda counts: model)
    rows = sorted(TRAINING_ROWS[:60] + TRAINING_ROWS[:9] * 2)
    expected = compute_code_lengths(
        model, mixer.normalise_texts(pa.array([text for _, text in rows])), rows[15:]
    )
    scores_df = score_texts(make_corpus(spark, rows), F.col("doc_id") < 5)
    assert [
        score for _, score in values(scores_df, "doc_id", "score")
    ] == pytest.approx(-math.log10(2) * expected)


def test_shuffle_bytes_per_stage_are_bounded_relative_to_input_size(spark, monkeypatch):
    monkeypatch.setattr("panelmill.llm.context_counts.LOT_BYTES", 70_000)
    rows = [(n, generate_text(n, 1000)) for n in range(200)]
    with stage_metrics(spark) as stages, Scratch(spark, "counting") as scratch:
        ContextCounts(
            make_corpus(spark, rows).select(
                "doc_id", "text", F.lit(LEARNED).alias("role")
            ),
            scratch,
        )
    assert max(stage.shuffled_bytes for stage in stages) < 3 * sum(
        len(text) for _, text in rows
    )


def test_scratch_storage_has_low_overhead_relative_to_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("panelmill.llm.context_counts.LOT_BYTES", 200_000)
    monkeypatch.setattr(
        "panelmill.llm.tables.scratch_folder",
        lambda spark, label: str(tmp_path / label),
    )
    rows = [(n, generate_text(n, 1000)) for n in range(200)]
    with Scratch(spark, "counting") as scratch:
        ContextCounts(
            make_corpus(spark, rows).select(
                "doc_id", "text", F.lit(LEARNED).alias("role")
            ),
            scratch,
        )
        stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < 1.25 * sum(len(text) for _, text in rows)


def test_scoring_shuffles_only_batches_and_their_predictions(spark, monkeypatch):
    rows = [(n, generate_text(n, 1000)[:3000]) for n in range(120)]
    n_batches = 12
    monkeypatch.setattr(
        "panelmill.llm.context_counts.LOT_BYTES", 10 * (3000 + mixer.BLOCK_BYTES)
    )
    role = F.when(F.col("doc_id") < 20, HELD_OUT).otherwise(LEARNED).alias("role")
    with Scratch(spark, "counting") as scratch:
        counts = ContextCounts(
            make_corpus(spark, rows).select("doc_id", "text", role), scratch
        )
        with stage_metrics(spark) as stages:
            result_df = counts.map_lots(
                lambda batch, *predictions: pa.table({"doc_id": batch["doc_id"]}),
                "doc_id bigint",
            )
        assert values(result_df, "doc_id") == list(range(120))
    assert (
        sum(stage.shuffled_rows for stage in stages)
        == n_batches + n_batches * n_batches
    )


def test_packed_predictions_round_trip_and_average_under_two_bytes():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        generate_text(n, 1000) for n in range(50)
    ]
    text_runs = TextRuns(mixer.normalise_texts(pa.array(texts)), np.zeros(0, np.uint64))
    [predictions] = predict_runs(
        [text_runs.runs], text_runs.runs, text_runs.counts(np.arange(len(texts)) % 3)
    )
    messages = [
        _pack_predictions(chunk) for chunk in np.split(predictions, [1, 250, 15_000])
    ]
    assert np.array_equal(_unpack_predictions(messages), predictions)
    assert sum(map(len, messages)) < 2 * len(predictions)


@pytest.mark.parametrize("hot", ["", "a ab \0"])
def test_run_predictions_match_per_event_predictions_for_any_run_length(
    model, monkeypatch, hot
):
    # Synthetic random bytes: words share prefixes, contain null bytes and exceed the run or segment length.
    monkeypatch.setattr(mixer, "SEGMENT_BYTES", 301)
    rows = [
        (n, "".join(random.Random(n).choices("a" * n + "b\0é ", k=25 * n)))
        for n in range(40)
    ]
    encoded_texts = mixer.normalise_texts(pa.array([text for _, text in rows]))
    hot_words = find_words(pa.array([hot])).hashes()
    training_runs = TextRuns(encoded_texts[:30], hot_words)
    query_runs = TextRuns(encoded_texts, hot_words)
    [predictions] = predict_runs(
        [query_runs.runs],
        training_runs.runs,
        training_runs.counts(np.repeat([3, 1], 15)),
    )
    actual = mixer.code_lengths(
        model, encoded_texts, predictions, query_runs.event_places()
    )
    assert (
        actual.tolist()
        == compute_code_lengths(
            model, encoded_texts, rows[:30] + rows[:15] * 2
        ).tolist()
    )


def test_words_following_hot_word_are_spread_across_contexts():
    encoded_texts = mixer.normalise_texts(
        pa.array([" the ".join(generate_text(1, 20_000, vocabulary=100_000).split())])
    )
    runs = TextRuns(encoded_texts, find_words(pa.array(["the"])).hashes()).runs
    assert max(Counter(get_context_hashes(runs).tolist()).values()) < 500


def test_unigram_baseline_is_exact_with_partially_broadcast_vocabulary(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 8 * n, 20 * n + 1).title()) for n in range(40)),
        (50, generate_text(1, 120_000)),
    ]
    held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    tokenized_rows = [
        (doc_id, [*split_into_words(lowered(text)), " "]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_rows
        if not held_out[doc_id]
        for token in tokens
    )

    def compute_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )

    actual = values(
        score_texts(
            make_corpus(spark, rows), F.col("doc_id") % 5 == 0, broadcast_words=100
        )
    )
    for row, expected in zip(
        actual,
        sort_rows(compute_expected_row(*row) for row in tokenized_rows),
        strict=True,
    ):
        assert row[:6] == (*expected[:5], pytest.approx(expected[5]))
        assert -math.inf < row[6] < 0 < row[7]


def test_held_out_texts_are_excluded_from_training(spark):
    scores_df = score_texts(
        make_corpus(spark, [(1, "Three  short words\n"), (2, None)]),
        held_out=F.lit(True),
    )
    eight_bits = pytest.approx(8, abs=1e-4)
    assert (
        values(scores_df, "n_known", "base_score", "bits_per_byte")
        == [(0, 0, eight_bits)] * 2
    )
    assert values(scores_df, "score") == pytest.approx(
        [-18 * math.log10(256), -math.log10(256)]
    )


def test_code_length_is_near_entropy_for_unseen_text_and_much_higher_when_scrambled(
    model,
):
    unseen_text = generate_text(999, 2000, vocabulary=400)
    original_bits, scrambled_bits = score_texts_in_bits(
        model,
        unseen_text,
        "".join(random.Random(1).sample(unseen_text, len(unseen_text))),
    )
    assert 1 < original_bits / (2000 * math.log2(400)) < 1.1
    assert scrambled_bits > 3 * original_bits


def test_next_byte_probabilities_sum_to_one(model):
    prefix = generate_text(7, 100, vocabulary=400).encode()
    prefix_bits, *extended_bits = compute_code_lengths(
        model, pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    )
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_weights_adapt_within_but_not_across_texts(model, monkeypatch):
    out_of_domain_text = generate_text(5, 3000, vocabulary=100_000)
    [standalone_bits] = score_texts_in_bits(model, out_of_domain_text)
    assert score_texts_in_bits(
        model,
        "short",
        out_of_domain_text,
        out_of_domain_text.upper(),
        out_of_domain_text * 30,
    )[1:3] == pytest.approx([standalone_bits, standalone_bits])
    monkeypatch.setattr(mixer, "LEARNING_RATE", 0)
    assert standalone_bits < 0.9 * score_texts_in_bits(model, out_of_domain_text)[0]


def test_empty_input_returns_no_rows(spark):
    assert values(score_texts(make_corpus(spark, []), F.lit(False))) == []


def test_shards_store_counts_without_run_hashes_or_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "panelmill.llm.tables.scratch_folder",
        lambda spark, label: str(tmp_path / label),
    )
    rows = [(n, generate_text(n, 1000)) for n in range(200)]
    with Scratch(spark, "counting") as scratch:
        ContextCounts(
            make_corpus(spark, rows).select(
                "doc_id", "text", F.lit(LEARNED).alias("role")
            ),
            scratch,
        )
        stored_bytes = sum(
            file.stat().st_size for file in tmp_path.rglob("*-shards/*.parquet")
        )
    runs = TextRuns(
        mixer.normalise_texts(pa.array([text for _, text in rows])),
        np.zeros(0, np.uint64),
    ).runs
    assert 0 < stored_bytes < 2 * len(get_context_hashes(runs))


def test_counting_task_processes_multiple_batches(spark, monkeypatch):
    n_batches = 4 * spark.sparkContext.defaultParallelism
    rows = [(n, generate_text(n, 400)[:1000]) for n in range(20 * n_batches)]
    monkeypatch.setattr(
        "panelmill.llm.context_counts.LOT_BYTES", 20 * (1000 + mixer.BLOCK_BYTES)
    )
    with stage_metrics(spark) as stages, Scratch(spark, "counting") as scratch:
        ContextCounts(
            make_corpus(spark, rows).select(
                "doc_id", "text", F.lit(LEARNED).alias("role")
            ),
            scratch,
        )
    [shuffle_stage] = [
        stage for stage in stages if stage.shuffled_rows == n_batches * n_batches
    ]
    assert shuffle_stage.most_rows_read_by_a_task >= 4


def test_each_bit_is_predicted_from_counts_of_bytes_with_same_prefix():
    rng = np.random.default_rng(1)
    events = np.unique(
        rng.geometric(0.05, 2000) << 8 | rng.integers(0, 256, 2000)
    ).astype(np.uint64)
    counts = rng.integers(0, 10 ** rng.integers(1, 11, len(events)))
    for event, (odds, confidence) in zip(
        events, mixer.predict(events, counts).tolist(), strict=True
    ):
        prefix_counts = np.array(
            [
                counts[events >> shift == event >> shift].sum()
                for shift in range(8, -1, -1)
            ]
        )
        ratios = (prefix_counts[1:] + mixer.PSEUDO_COUNT) / (
            prefix_counts[:-1] - prefix_counts[1:] + mixer.PSEUDO_COUNT
        )
        expected = np.clip(mixer.ODDS_STEPS * np.log(ratios), -127, 127)
        assert np.frombuffer(odds.to_bytes(8, "little"), np.int8) == pytest.approx(
            expected, abs=0.5001
        )
        assert confidence == min(
            int(math.log2(1 + prefix_counts[0])), mixer.CONFIDENCE_LEVELS - 1
        )


def test_counts_for_text_exceeding_batch_size_match_its_segments():
    segment = generate_text(1, 100_000, vocabulary=50).encode()[: mixer.SEGMENT_BYTES]
    no_hot_words = np.zeros(0, np.uint64)
    single_segment, multi_segment = (
        TextRuns(pa.array([segment * n]), no_hot_words) for n in (1, 65)
    )
    assert np.array_equal(single_segment.runs, multi_segment.runs)
    assert np.array_equal(
        single_segment.counts(np.array([65])), multi_segment.counts(np.array([1]))
    )
