"""BM25 over hashed words: corpus statistics, document postings and a per-shard inverted index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelmill.llm.arrays import (
    binary_array,
    count_sorted,
    find_words,
    lengths_to_offsets,
    offsets_to_run_ids,
    text_bytes,
    text_chunks,
)
from panelmill.llm.tallies import aggregate_counters

K1, B = 1.2, 0.75
# A posting is a uint32 with the BM25 weight (in units of 1/16) in the high bits and the term in the low bits, so
# postings sort by weight.
TERM_BITS = 22
TERM_MASK = 2**TERM_BITS - 1
WEIGHT_BITS = 32 - TERM_BITS
WEIGHT_STEPS, MAX_WEIGHT = 16, 2**WEIGHT_BITS - 1
QUERIES_PER_BLOCK = 128
# Approximate per-weight speedup of dense matrix multiplication over posting list traversal.
DENSE_SPEEDUP = 150

# A posting list entry packs the document index above the weight. During sorting, the term occupies the highest bits.
_ENTRY_BITS = 64 - TERM_BITS


class CorpusStatistics(NamedTuple):
    """Corpus totals and the document frequency of each term."""

    n_docs: int
    n_words: int
    n_bytes: int
    frequencies: np.ndarray


def corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute corpus statistics over all rows of ``texts``. The ``text`` column must not contain nulls."""
    n_totals = 3

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(n_totals + 2**TERM_BITS, np.int64)
        for chunk in text_chunks(batches):
            _, terms, _, lengths = _term_counts(chunk["text"])
            counters[:n_totals] += (
                len(chunk),
                lengths.sum(),
                len(text_bytes(chunk["text"])[0]),
            )
            np.add.at(counters, n_totals + terms, 1)
        return counters

    totals, frequencies = np.split(
        aggregate_counters(
            texts.select("text"), count_partition, n_totals + 2**TERM_BITS
        ),
        [n_totals],
    )
    return CorpusStatistics(*totals.tolist(), frequencies.astype(np.float32))


def _term_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term and count of each distinct (text, term) pair, and each text's length in words."""
    words = find_words(texts)
    terms = (words.hashes() >> np.uint64(64 - TERM_BITS)).view(np.int64)
    pairs, counts = count_sorted(
        np.sort(offsets_to_run_ids(words.offsets) << TERM_BITS | terms)
    )
    return pairs >> TERM_BITS, pairs & TERM_MASK, counts, np.diff(words.offsets)


def build_postings(
    texts: pa.Array, corpus: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings of ``texts`` and their per-text offsets. Drops terms that cannot contribute to a score:
    those in only one document, and those in at least half the corpus, whose IDF is not positive.
    """
    doc_indices, terms, term_freqs, doc_lengths = _term_counts(texts)
    doc_freqs = corpus.frequencies[terms]
    idf = np.log(np.maximum((corpus.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5), 1))
    length_norm = K1 * (
        1 - B + B * doc_lengths * (corpus.n_docs / max(corpus.n_words, 1))
    )
    weights = np.minimum(
        WEIGHT_STEPS
        * (K1 + 1)
        * idf
        * term_freqs
        / (term_freqs + length_norm[doc_indices]),
        MAX_WEIGHT,
    )
    scoring_indices = np.flatnonzero((doc_freqs > 1) & (weights >= 1))
    postings = weights[scoring_indices].astype(np.uint32) << TERM_BITS | terms[
        scoring_indices
    ].astype(np.uint32)
    return postings, np.searchsorted(
        doc_indices[scoring_indices], np.arange(len(texts) + 1)
    )


class Queries(NamedTuple):
    """A batch of queries. ``places`` holds indices into the distinct ``terms``, split per query by ``offsets``."""

    terms: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def build_queries(postings: np.ndarray, offsets: np.ndarray) -> Queries:
    terms = count_sorted(np.sort(postings & TERM_MASK))[0]
    return Queries(
        terms, np.searchsorted(terms, postings & TERM_MASK).astype(np.int32), offsets
    )


class InvertedIndex:
    """Per-term posting lists for the documents in one shard."""

    def __init__(self, postings: np.ndarray, offsets: np.ndarray) -> None:
        self._n_docs = len(offsets) - 1
        lengths = np.diff(offsets)
        # Integer sums in float32 are exact up to 2 ** 24.
        self_scores = np.add.reduceat(
            postings >> TERM_BITS, offsets[:-1][lengths > 0], dtype=np.int64
        )
        self._score_type = (
            np.float32 if self_scores.max(initial=0) < 2**24 else np.float64
        )
        self._entry_type = (
            np.uint32 if self._n_docs << WEIGHT_BITS <= 2**32 else np.int64
        )

        entries = postings.astype(np.uint64)
        entries <<= _ENTRY_BITS
        entries |= np.repeat(
            np.arange(self._n_docs, dtype=np.uint64) << WEIGHT_BITS, lengths
        )
        entries |= postings >> TERM_BITS
        entries.sort()
        terms, list_sizes = count_sorted(entries >> _ENTRY_BITS)
        entries &= 2**_ENTRY_BITS - 1
        # Append a sentinel term with an empty posting list, so every lookup stays in bounds.
        self._terms = np.append(terms.astype(np.uint32), np.uint32(TERM_MASK + 1))
        self._sizes = np.append(list_sizes, 0)
        self._lists = binary_array(
            entries.astype(self._entry_type), lengths_to_offsets(self._sizes)
        )

    def scores(self, queries: Queries) -> Iterator[np.ndarray]:
        """Yield query-by-document BM25 score matrices of up to ``QUERIES_PER_BLOCK`` rows, using all query terms."""
        n_queries = len(queries.offsets) - 1
        n_docs = self._n_docs
        list_ids = np.searchsorted(self._terms, queries.terms)
        list_sizes = self._sizes[list_ids] * (self._terms[list_ids] == queries.terms)
        is_dense = (
            DENSE_SPEEDUP * (np.bincount(queries.places) - 1) * list_sizes
            > n_queries * n_docs
        )
        dense_rows = np.cumsum(is_dense) - 1
        entries = self._entries(list_ids[is_dense])
        dense_weights = np.zeros((is_dense.sum(), n_docs), self._score_type)
        dense_weights[
            np.repeat(dense_rows[is_dense], list_sizes[is_dense]),
            entries >> WEIGHT_BITS,
        ] = (
            entries & MAX_WEIGHT
        )
        is_sparse = ~is_dense & (list_sizes > 0)

        for start in range(0, n_queries, QUERIES_PER_BLOCK):
            offsets = queries.offsets[start : start + QUERIES_PER_BLOCK + 1]
            query_ids = offsets_to_run_ids(offsets)
            term_indices = queries.places[offsets[0] : offsets[-1]]
            dense_indices = np.flatnonzero(is_dense[term_indices])
            sparse_indices = np.flatnonzero(is_sparse[term_indices])
            query_matrix = np.zeros(
                (len(offsets) - 1, len(dense_weights)), self._score_type
            )
            query_matrix[
                query_ids[dense_indices], dense_rows[term_indices[dense_indices]]
            ] = 1
            scores = query_matrix @ dense_weights
            entries = self._entries(list_ids[term_indices[sparse_indices]])
            bounds = lengths_to_offsets(list_sizes[term_indices[sparse_indices]])[
                np.searchsorted(sparse_indices, offsets - offsets[0])
            ].tolist()
            for query_scores, query_entries in zip(
                scores, np.split(entries, bounds[1:-1])
            ):
                np.add.at(
                    query_scores,
                    (query_entries >> WEIGHT_BITS).astype(np.intp),
                    (query_entries & MAX_WEIGHT).astype(query_scores.dtype),
                )
            yield scores

    def _entries(self, list_ids: np.ndarray) -> np.ndarray:
        """Concatenate the posting lists at ``list_ids``, copying each as a contiguous block."""
        return text_bytes(self._lists.take(list_ids))[0].view(self._entry_type)
