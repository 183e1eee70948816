"""Exact BM25 search over all shards of a corpus, for a batch of seeds at a time."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelmill.llm.arrays import lengths_to_offsets, concat_ranges, text_bytes
from panelmill.llm.bm25 import InvertedIndex, Queries, build_queries
from panelmill.llm.tables import collect_as_arrow
from panelmill.llm.workers import Batches, map_batches, release_application_memory

# Duplicates use no index space, but each can be a hit, so cap a shard's parts at this multiple of ``shard_docs``.
MAX_PARTS_PER_DOC = 4

_HIT_SCHEMA = "block bigint, n_seeds bigint, hits binary"


class CorpusIndex:
    """Search index over a table of ``part`` and ``postings``. ``sizes`` holds postings bytes by zero-based part id.

    Parts without postings may be omitted. Duplicate postings that are colocated in the table are scored once.
    """

    def __init__(
        self, table: DataFrame, sizes: np.ndarray, shard_docs: int, shard_bytes: int
    ) -> None:
        self._table = table
        self._sizes = sizes
        self._limits = (shard_docs, shard_bytes)
        self._only_shard: _Shard | None = None

    def search(
        self, seeds: list[int], unused_mask: np.ndarray, depth: int, at_most: int
    ) -> list[np.ndarray]:
        """Return the top ``depth`` unused parts that share a term with each seed, ranked by score and then part id.

        Only the first ``at_most`` seeds are searched, or fewer if they exceed ``shard_bytes``; duplicates share a query.
        The search runs on the executors, unless the table fits in one shard, which is then cached on the driver.
        """
        shard_docs, shard_bytes = self._limits
        if (
            not self._only_shard
            and np.count_nonzero(self._sizes) <= shard_docs
            and self._sizes.sum() <= shard_bytes
        ):
            self._only_shard = _Shard(
                _dictionary_encode_postings(self._fetch("octet_length(postings) > 0"))
            )
        seeds = seeds[
            : max(
                1, np.searchsorted(np.cumsum(self._sizes[seeds[:at_most]]), shard_bytes)
            )
        ]
        seed_postings = pc.dictionary_encode(self._postings_of(seeds))
        if self._only_shard:
            blocks = self._only_shard.hits(
                build_queries(*_decode_postings(seed_postings)), unused_mask, depth
            )
        else:
            blocks = self._hits(*_decode_postings(seed_postings), unused_mask, depth)
        ranked_parts = [
            (~hits[hits >= 2**32]).astype(np.uint32)
            for block in blocks
            for hits in np.sort(block)[:, ::-1]
        ]
        return [
            ranked_parts[query_idx] for query_idx in seed_postings.indices.to_pylist()
        ]

    def _postings_of(self, parts: list[int]) -> pa.Array:
        rows = (
            self._only_shard.rows
            if self._only_shard
            else self._fetch(f"part IN ({', '.join(map(str, parts))})")
        )
        return (
            rows["postings"]
            .take(pc.index_in(pa.array(parts), rows["part"]))
            .cast(pa.binary())
            .fill_null(b"")
        )

    def _fetch(self, condition: str) -> pa.RecordBatch:
        rows = self._table.filter(condition).toArrow()
        return pa.record_batch(
            [column.combine_chunks() for column in rows.columns], rows.column_names
        )

    def _hits(
        self,
        postings: np.ndarray,
        offsets: np.ndarray,
        unused_mask: np.ndarray,
        depth: int,
    ) -> Iterator[np.ndarray]:
        """Search on the executors. Tasks build the queries, which need several times the memory of the seed ``postings``."""
        release_application_memory(self._table.sparkSession)
        inputs_bc = self._table.sparkSession.sparkContext.broadcast(
            ((postings, offsets), np.packbits(unused_mask))
        )
        limits = self._limits

        def search_shards(batches: Batches) -> Batches:
            queries = build_queries(*inputs_bc.value[0])
            is_candidate = np.unpackbits(inputs_bc.value[1]).view(bool)
            top_hits = []
            for shard in _shards(
                (
                    batch.filter(is_candidate[batch["part"].to_numpy()])
                    for batch in batches
                ),
                *limits,
            ):
                top_hits = list(shard.hits(queries, is_candidate, depth, top_hits))
                del shard
            yield from (
                _serialize_hits(*indexed_block) for indexed_block in enumerate(top_hits)
            )

        def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_hits = []
            for batch in batches:
                top_hits = [
                    _top_k_hits(
                        np.hstack([*top_hits, *_deserialize_hits(batch)]), depth
                    )
                ]
            yield _serialize_hits(batch["block"][0].as_py(), *top_hits)

        # Each task emits its top hits once, regardless of how many shards it searches.
        table = self._table.coalesce(
            self._table.sparkSession.sparkContext.defaultParallelism
        )
        merged = collect_as_arrow(
            map_batches(table, search_shards, _HIT_SCHEMA)
            .groupBy("block")
            .applyInArrow(merge_hits, _HIT_SCHEMA)
        )
        inputs_bc.destroy()
        return _deserialize_hits(merged.sort_by("block"))


class _Shard:
    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self._index = InvertedIndex(*_decode_postings(rows["postings"]))

    def hits(
        self,
        queries: Queries,
        unused_mask: np.ndarray,
        depth: int,
        prior_hits: Sequence[np.ndarray] = (),
    ) -> Iterator[np.ndarray]:
        """Yield the top hits for each query block, merging this shard's hits with ``prior_hits`` from other shards.

        A hit packs the score (high 32 bits) and the complemented part id (low 32 bits), so larger is better; 0 is no hit.
        Only scores that meet a query's current top-k threshold are ranked.
        """
        parts = self.rows["part"].to_numpy()
        columns = self.rows["postings"].indices.to_numpy()
        parts, columns = parts[unused_mask[parts]], columns[unused_mask[parts]]
        part_counts = np.bincount(
            columns, minlength=len(self.rows["postings"].dictionary)
        )
        parts = parts[np.lexsort((parts, columns))]
        offsets = lengths_to_offsets(part_counts)
        exhausted_cols = np.flatnonzero(part_counts == 0)
        for block, scores in enumerate(self._index.scores(queries)):
            scores[:, exhausted_cols] = 0
            top_hits = (
                prior_hits[block]
                if prior_hits
                else np.zeros((len(scores), 0), np.uint64)
            )
            thresholds = (
                top_hits.min(axis=1) >> 32
                if top_hits.shape[1] == depth
                else _kth_best_score(scores, depth)
            )
            flat_idx = np.flatnonzero(
                scores >= np.maximum(thresholds, 1).astype(scores.dtype)[:, None]
            )
            query_idx, col_idx = np.divmod(flat_idx, len(part_counts))
            repeats = np.minimum(part_counts[col_idx], depth)
            flat_idx = np.repeat(flat_idx, repeats)
            query_idx = np.repeat(query_idx, repeats)
            part_idx = concat_ranges(offsets[col_idx], repeats)
            hit_counts = np.bincount(query_idx, minlength=len(scores))
            shard_hits = np.zeros((len(scores), hit_counts.max(initial=1)), np.uint64)
            hits = scores.take(flat_idx).astype(np.uint64) << 32 | ~parts[
                part_idx
            ].astype(np.uint32)
            shard_hits[query_idx, concat_ranges(0, hit_counts)] = hits
            yield _top_k_hits(np.hstack([top_hits, shard_hits]), depth)


def _shards(batches: Batches, shard_docs: int, shard_bytes: int) -> Iterator[_Shard]:
    buffered, n_docs, n_bytes = [], 0, 0
    slices = (
        batch.slice(start, shard_docs)
        for batch in batches
        for start in range(0, len(batch), shard_docs)
    )
    for rows in map(_dictionary_encode_postings, slices):
        slice_docs = max(
            len(rows["postings"].dictionary), len(rows) / MAX_PARTS_PER_DOC
        )
        if buffered and (
            n_docs + slice_docs > shard_docs or n_bytes + rows.nbytes > shard_bytes
        ):
            shard_rows = pa.concat_batches(buffered)
            buffered = []
            n_docs = 0
            n_bytes = 0
            yield _Shard(shard_rows)
        buffered.append(rows)
        n_docs = n_docs + slice_docs
        n_bytes = n_bytes + rows.nbytes
    if buffered:
        yield _Shard(pa.concat_batches(buffered))


def _dictionary_encode_postings(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": rows["part"], "postings": pc.dictionary_encode(rows["postings"])}
    )


def _decode_postings(encoded: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(encoded.dictionary)
    return data.view(np.uint32), offsets // 4


def _top_k_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    return (
        np.partition(hits, -depth)[:, -depth:].copy() if hits.shape[1] > depth else hits
    )


def _kth_best_score(scores: np.ndarray, depth: int) -> np.ndarray:
    return (
        np.partition(scores, -depth)[:, -depth]
        if scores.shape[1] > depth
        else np.zeros(len(scores))
    )


def _serialize_hits(block: int, hits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"block": block, "n_seeds": len(hits), "hits": hits.tobytes()}]
    )


def _deserialize_hits(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row["hits"], np.uint64).reshape(row["n_seeds"], -1)
        for row in rows.to_pylist()
    )
