"""Tests that sequence packing preserves every document, leaves no gaps and groups related documents."""

import math
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from panelmill.execution import materialize
from panelmill.llm.bm25 import (
    B,
    K1,
    TERM_BITS,
    WEIGHT_STEPS,
    InvertedIndex,
    corpus_statistics,
    build_postings,
    build_queries,
)
from panelmill.llm.packing import PackingConfig, _WindowPacker, pack_documents
from panelmill.llm.retrieval import CorpusIndex
from panelmill.llm.workers import map_batches
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import values


def group_by_sequence(pieces_df):
    sequences = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece[:2]):
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def generate_topic_text(topic, seed):
    return " ".join(
        word + "xyzwvuts"[topic]
        for word in generate_text(seed, 12, vocabulary=25).split()
    )


def test_each_token_is_packed_once_and_only_last_sequence_per_shard_is_short(
    spark, tokenizer_path
):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    config = PackingConfig(64, shard_bytes=40_000, shard_docs=50)
    varied_length_rows = [(n, generate_text(n, n)) for n in range(120)]
    boundary_rows = [
        (200, "a " * 62),
        (201, "a " * 63),
        (202, "a " * 64),
        (203, "a " * 127),
        (204, generate_text(0, 30_000)),
    ]
    rows = [*EDGE_CASE_ROWS, *varied_length_rows, *boundary_rows]
    sequences = group_by_sequence(
        pack_documents(make_corpus(spark, rows), tokenizer_path, config)
    )

    actual, expected = Counter(), Counter()
    for pieces in sequences:
        assert [piece.offset for piece in pieces] == np.cumsum(
            [0, *(piece.length for piece in pieces)]
        )[:-1].tolist()
        for piece in pieces:
            ids = np.frombuffer(piece.ids, "<u4").tolist()
            assert len(ids) == piece.length > 0
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token)
                for token in enumerate(ids, piece.start)
            )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    lengths = [sum(piece.length for piece in pieces) for pieces in sequences]
    shards = {pieces[0].sequence_id >> 32 for pieces in sequences}
    assert max(lengths) == 64 and 1 < len(shards) >= sum(
        length < 64 for length in lengths
    )


def test_packing_groups_by_topic_separates_duplicates_and_is_deterministic(
    spark, tokenizer_path
):
    rows = [(n, generate_topic_text(n % 8, n)) for n in range(320)] * 2
    packed_df, rerun_df = (
        pack_documents(
            make_corpus(spark, rows, n), tokenizer_path, PackingConfig(window=128)
        )
        for n in (2, 5)
    )
    neighbours = [
        (a.doc_id, b.doc_id)
        for pieces in group_by_sequence(packed_df)
        for a, b in zip(pieces, pieces[1:])
    ]
    assert np.mean([a % 8 == b % 8 for a, b in neighbours]) > 0.9
    assert sum(a == b for a, b in neighbours) <= 1
    assert values(packed_df) == values(rerun_df)


@pytest.mark.parametrize("shard_docs", [4096, 3])
def test_seed_finds_best_match_by_low_weight_terms_across_shards(
    spark, tokenizer_path, shard_docs
):
    # Synthetic terms. Each pair shares 60 low-weight terms; a text's 32 highest-weight terms occur twice and match four other texts.
    def make_text(n):
        high_weight_stems = [
            f"h{min(n, (n + step) % 12)}x{max(n, (n + step) % 12)}"
            for step in (-4, -2, 2, 4)
        ]
        return " ".join(
            [f"l{n // 2}x{k}" for k in range(60)]
            + [f"{stem}x{k}" for stem in high_weight_stems for k in range(8)] * 2
        )

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    rows = [
        (
            n,
            make_text(n)
            + " a"
            * (999 - len(tokenizer.encode(make_text(n), add_special_tokens=False))),
        )
        for n in range(12)
    ]
    packed_df = pack_documents(
        make_corpus(spark, rows),
        tokenizer_path,
        PackingConfig(window=2000, shard_docs=shard_docs),
    )
    doc_id_groups = sorted(
        sorted(piece.doc_id for piece in pieces)
        for pieces in group_by_sequence(packed_df)
    )
    assert doc_id_groups == [[n, n + 1] for n in range(0, 12, 2)]


def test_selects_best_unused_neighbour_across_shards_even_when_candidate_lists_are_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr("panelmill.llm.packing.MIN_DEPTH", 4)
    monkeypatch.setattr("panelmill.llm.packing.MIN_CHAIN_WINDOWS", 2)
    rng = np.random.default_rng(1)
    parts = np.arange(600)
    weights = rng.integers(1, 50, (600, 300)) * (
        rng.random((600, 300)) < 1 / np.arange(2, 302)
    )
    postings = [
        (row << TERM_BITS | np.arange(300))[row > 0].astype(np.uint32).tobytes()
        for row in weights
    ]
    postings_df = spark.createDataFrame(
        pa.table({"part": parts, "postings": postings})
    ).repartition(3)
    remaining_tokens = rng.integers(1, 50, 600)
    scores = (weights > 0) @ weights.T
    packer = _WindowPacker(remaining_tokens.copy(), contents=parts, window=100)
    packer.fill(
        CorpusIndex(postings_df, np.array(list(map(len, postings))), 60, 2**20),
        one_chain=False,
    )

    seeds = {}
    for sequence, offset, part, _, length in np.reshape(packer.pieces, (-1, 5)):
        seed = seeds.setdefault(sequence, part)
        assert (
            offset == 0
            or part == np.where(remaining_tokens > 0, scores[seed], -1).argmax()
        )
        remaining_tokens[part] -= length
    assert not remaining_tokens.any()


def build_shared_terms_index(spark, n_parts, n_terms, n_shards):
    """Build an index in which all parts share the same terms and term weights increase with the part ID."""
    postings = [
        (part + 1 << TERM_BITS | np.arange(n_terms)).astype(np.uint32).tobytes()
        for part in range(n_parts)
    ]
    postings_df = spark.createDataFrame(
        pa.table({"part": np.arange(n_parts), "postings": postings})
    )
    sizes = np.full(n_parts, 4 * n_terms)
    return CorpusIndex(
        materialize(postings_df.repartition(n_shards)),
        sizes,
        n_parts // n_shards,
        2**23,
    )


def test_search_driver_memory_is_proportional_to_seed_postings_size(spark):
    index = build_shared_terms_index(spark, n_parts=60, n_terms=20_000, n_shards=3)
    seeds = list(range(50))
    tracemalloc.start()
    try:
        results = index.search(seeds, np.arange(60) >= 10, depth=2, at_most=50)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [hits.tolist() for hits in results] == [[59, 58]] * 50
    assert peak < 4 * (50 * 20_000 * 4)


def test_shard_search_memory_is_proportional_to_postings_size():
    rng = np.random.default_rng(1)
    offsets = 500 * np.arange(1001)
    postings = (1 << TERM_BITS | rng.integers(0, 20_000, offsets[-1])).astype(np.uint32)
    tracemalloc.start()
    try:
        assert (
            sum(
                map(
                    len,
                    InvertedIndex(postings, offsets).scores(
                        build_queries(postings, offsets)
                    ),
                )
            )
            == 1000
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 7 * postings.nbytes


def test_packing_releases_jvm_heap_allocated_by_earlier_steps(spark, tokenizer_path):
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    heap_sizes = []
    spark.range(1, numPartitions=1).selectExpr(
        "octet_length(space(int(id + 1500000000)))"
    ).collect()
    heap_size_before = runtime.totalMemory()

    def spy_corpus_statistics(docs):
        heap_sizes.append(runtime.totalMemory())
        return corpus_statistics(docs)

    with patch("panelmill.llm.packing.corpus_statistics", spy_corpus_statistics):
        pack_documents(make_corpus(spark, [(1, "a")]), tokenizer_path)
    assert heap_sizes[0] < heap_size_before


def test_postings_are_stored_once_during_search_and_deleted_afterwards(
    spark, tokenizer_path, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "panelmill.llm.tables.scratch_folder",
        lambda spark, label: str(tmp_path / label),
    )
    rows = [(n, generate_text(n, 100)) for n in range(90)]
    counts_during_search = []

    def count_stored_postings():
        tables = (
            pq.ParquetFile(file).read(["postings"])
            for file in tmp_path.rglob("*.parquet")
        )
        return sum(
            bool(postings)
            for table in tables
            for postings in table["postings"].to_pylist()
        )

    def spy_corpus_index(*args):
        counts_during_search.append(count_stored_postings())
        return CorpusIndex(*args)

    monkeypatch.setattr("panelmill.llm.packing.CorpusIndex", spy_corpus_index)
    packed_df = pack_documents(
        make_corpus(spark, rows),
        tokenizer_path,
        PackingConfig(window=8192, shard_docs=20),
    )
    assert (counts_during_search, count_stored_postings()) == ([90], 0)
    assert set(values(packed_df, "doc_id")) == set(range(90))


def test_search_sends_one_hit_list_per_core_regardless_of_shard_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    index = build_shared_terms_index(
        spark, n_parts=1000, n_terms=3, n_shards=3 * n_cores
    )
    partition_counts = []

    def spy_map_batches(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    with patch("panelmill.llm.retrieval.map_batches", spy_map_batches):
        [hits] = index.search([0], np.arange(1000) > 0, depth=5, at_most=1)
    assert hits.tolist() == [999, 998, 997, 996, 995] and partition_counts == [n_cores]


def test_multi_shard_corpus_is_not_indexed_on_driver(spark):
    index = build_shared_terms_index(spark, n_parts=60, n_terms=20_000, n_shards=3)
    tracemalloc.start()
    try:
        [hits] = index.search([0], np.arange(60) >= 40, depth=2, at_most=1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits.tolist() == [59, 58] and peak < 20 * 20_000 * 4


def test_search_releases_unused_driver_heap(spark):
    index = build_shared_terms_index(spark, n_parts=60, n_terms=3, n_shards=3)
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    spark.range(1, numPartitions=1).selectExpr(
        "octet_length(space(int(id + 1500000000)))"
    ).collect()
    heap_size_before = runtime.totalMemory()
    index.search([0], np.arange(60) > 0, depth=2, at_most=1)
    assert runtime.totalMemory() < heap_size_before


def test_duplicates_are_scored_once_and_returned_in_rank_order(spark):
    rng = np.random.default_rng(1)
    original_ids = np.arange(300) % 30
    weights = (rng.integers(1, 4, (30, 20)) * (rng.random((30, 20)) < 0.3))[
        original_ids
    ]
    postings = [
        (row << TERM_BITS | np.arange(20))[row > 0].astype(np.uint32).tobytes()
        for row in weights
    ]
    postings_df = spark.createDataFrame(
        pa.table({"part": np.arange(300), "postings": postings}).sort_by("postings")
    )
    sizes = np.array(list(map(len, postings)))
    unused_mask = rng.random(300) < 0.7
    scores = (weights[:60] > 0) @ weights.T * unused_mask
    expected = [
        [part for part in np.argsort(-row, kind="stable")[:5] if row[part]]
        for row in scores
    ]
    with patch.object(
        InvertedIndex, "scores", autospec=True, side_effect=InvertedIndex.scores
    ) as spy_scores:
        single_shard_results = CorpusIndex(postings_df, sizes, 300, 2**20).search(
            list(range(60)), unused_mask, depth=5, at_most=60
        )
    multi_shard_results = CorpusIndex(
        postings_df.coalesce(2), sizes, 7, 2**20
    ).search(list(range(60)), unused_mask, 5, 60)
    assert (
        [hits.tolist() for hits in single_shard_results]
        == [hits.tolist() for hits in multi_shard_results]
        == expected
    )
    assert next(InvertedIndex.scores(*spy_scores.call_args.args)).shape == (30, 30)


def test_scores_too_large_for_single_precision_are_exact():
    postings = (1023 << TERM_BITS | np.arange(20_001)).astype(np.uint32), np.array(
        [0, 20_001]
    )
    assert next(InvertedIndex(*postings).scores(build_queries(*postings))).tolist() == [
        [1023 * 20_001]
    ]


def test_heavily_duplicated_row_is_packed_in_bounded_batches(spark, tokenizer_path):
    docs = spark.range(25_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    positions = values(
        pack_documents(
            docs, tokenizer_path, PackingConfig(window=100, shard_docs=1000)
        ),
        "sequence_id",
        "offset",
    )
    assert (
        len(set(positions)) == 25_000
        and len({sequence for sequence, _ in positions}) == 250
    )


def test_index_scores_match_bm25_formula(spark):
    texts = [generate_text(n, 5 + n, vocabulary=150) for n in range(40)]
    statistics = corpus_statistics(make_corpus(spark, enumerate(texts)))
    postings = build_postings(pa.array(texts), statistics)
    scores = (
        next(InvertedIndex(*postings).scores(build_queries(*postings)))[3]
        / WEIGHT_STEPS
    )
    tokenized_docs = [text.split() for text in texts]

    def compute_bm25_weight(term, doc):
        doc_freq = sum(term in other for other in tokenized_docs)
        term_freq = doc.count(term)
        length_norm = K1 * (
            1 - B + B * len(doc) / np.mean(list(map(len, tokenized_docs)))
        )
        return (
            (doc_freq > 1)
            * math.log((40 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm)
        )

    assert scores == pytest.approx(
        [
            sum(compute_bm25_weight(term, doc) for term in set(tokenized_docs[3]))
            for doc in tokenized_docs
        ],
        rel=0.07,
    )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert values(pack_documents(make_corpus(spark, []), tokenizer_path)) == []
