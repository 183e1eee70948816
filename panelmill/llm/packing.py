"""Pack documents into training sequences using lexical retrieval.

All terms of a seed document are used to query every index shard, and its top unused neighbours across the corpus fill
the context window in rank order. The document that overflows is split, and its remainder seeds the next window in the
chain. Queries from many chains are batched into a single pass over the index. See Staniszewski et al., "Structured
packing in LLM training improves long context utilization" (2023).

Texts are tokenised once, in the tasks that read them. Executors run the searches, while the driver assigns neighbours
to windows and holds only a few numbers per document. Every seed is scored against all unused documents, so the cost is
quadratic.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import with_join_hint
from panelmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from panelmill.llm.bm25 import CorpusStatistics, corpus_statistics, build_postings
from panelmill.llm.documents import doc_id, document_key
from panelmill.llm.retrieval import CorpusIndex
from panelmill.llm.tables import Scratch, SlicedTable
from panelmill.llm.text import text_or_empty
from panelmill.llm.tokenization import (
    MAX_BATCH_BYTES,
    EncodedTexts,
    Encoder,
    TokenizerFile,
)
from panelmill.llm.workers import (
    map_batches,
    release_heaps,
    release_memory,
    group_text_batches,
)
from panelmill.session import session_defaults

# Total neighbours returned per search across all seeds. A seed that exhausts its results is queried again.
HITS_PER_SEARCH = 2**19
MIN_DEPTH = 128
MIN_CHAIN_WINDOWS = 8
# Move postings into the index one slice at a time, so that at most one slice is duplicated on disk.
POSTING_SLICES = 3
_IDS_SLICE = POSTING_SLICES
_SCAN_PARTS = 1024
# Stop Spark from converting driver-side Arrow tables to local relations, which keep one object per row in the plan.
_ARROW_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "0"}

_PART_SCHEMA = "draw bigint, doc_id bigint, doc_tokens bigint, start bigint, n_ids bigint, ids binary, postings binary"
_PIECE_SCHEMA = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packing. ``window`` is the sequence length in tokens and ``end_id`` is the end-of-document
    token. Index shards are planned to hold at most ``shard_bytes`` of text and ``shard_docs`` documents.
    """

    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 2**23
    shard_docs: int = 4096

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.shard_docs) < 1 or self.end_id < 0:
            raise ValueError("sizes must be positive, and end_id must not be negative")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    The output columns are ``sequence_id``, the ``offset`` in that sequence, ``doc_id``, the piece's ``start`` and
    ``length`` within the document's ``doc_tokens``, and its token ``ids`` as little-endian 32-bit integers.

    Every input token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0. A null
    or empty text has only the end token. Each full window of a long text becomes its own sequence, and the remainder
    is packed. Duplicate rows and rows without an id are all packed; duplicates share a sequence only when no other
    candidates remain. At most one sequence is shorter than the window.
    """
    texts = docs.select(
        doc_id(),
        F.xxhash64(document_key()).alias("draw"),
        text_or_empty().alias("text"),
    )
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    release_heaps(docs.sparkSession)
    corpus_stats = corpus_statistics(texts)
    n_shards = math.ceil(
        max(
            corpus_stats.n_bytes / config.shard_bytes,
            corpus_stats.n_docs / config.shard_docs,
            1,
        )
    )
    # The statistics have a fixed size of 16 MiB.
    broadcast_stats = docs.sparkSession.sparkContext.broadcast(tuple(corpus_stats))
    del corpus_stats
    release_memory()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(lambda: Encoder(tokenizer_file))
        for chunks in group_text_batches(batches, MAX_BATCH_BYTES):
            id_dtype = (
                np.uint16
                if max(get_encoder().n_ids - 1, config.end_id) < 2**16
                else np.uint32
            )
            for chunk, encoded in zip(
                chunks, get_encoder().encode_chunks(chunk["text"] for chunk in chunks)
            ):
                yield _split_documents(
                    chunk,
                    encoded,
                    id_dtype,
                    CorpusStatistics(*broadcast_stats.value),
                    config,
                )

    parts = map_batches(texts, tokenize_and_split, _PART_SCHEMA).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    table = SlicedTable(_assign_slices(parts, min(n_shards, POSTING_SLICES)), "parts")
    bytes_per_id = (F.octet_length("ids") / F.col("n_ids")).cast("int")
    pieces = (
        table.read(_IDS_SLICE)
        .join(_plan_packing(table, n_shards, config), "row_no")
        .select(
            "sequence_id",
            "offset",
            "doc_id",
            (F.col("start") + F.col("skipped")).alias("start"),
            "length",
            "doc_tokens",
            F.substring(
                "ids",
                F.col("skipped") * bytes_per_id + 1,
                F.col("length") * bytes_per_id,
            ).alias("ids"),
        )
    )
    partitioned = pieces.repartitionById(
        n_shards, F.shiftright("sequence_id", 32).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("sequence_id", "offset"),
        _widen_ids,
        _PIECE_SCHEMA,
    )


def _split_documents(
    docs: pa.RecordBatch,
    encoded: EncodedTexts,
    id_dtype: type,
    corpus_stats: CorpusStatistics,
    config: PackingConfig,
) -> pa.RecordBatch:
    """Split each document into full windows and a final part that holds the document's postings."""
    lengths = encoded.lengths()
    ids = np.insert(encoded.ids().astype(id_dtype), np.cumsum(lengths), config.end_id)
    n_parts = lengths // config.window + 1
    doc_indices = np.repeat(np.arange(len(docs)), n_parts)
    starts = concat_ranges(0, n_parts) * config.window
    doc_tokens = lengths[doc_indices] + 1
    n_ids = np.minimum(doc_tokens - starts, config.window)

    postings, offsets = build_postings(docs["text"], corpus_stats)
    columns = {
        "draw": docs["draw"].take(doc_indices),
        "doc_id": docs["doc_id"].take(doc_indices),
        "doc_tokens": doc_tokens,
        "start": starts,
        "n_ids": n_ids,
        "ids": binary_array(ids, lengths_to_offsets(n_ids)),
        "postings": binary_array(
            postings, np.append(offsets[doc_indices], offsets[-1])
        ),
    }
    return pa.RecordBatch.from_pydict(columns)


def _assign_slices(parts: DataFrame, n_slices: int) -> DataFrame:
    """Split each part into a row of token ids and a row of postings, if any. Identical postings share a slice."""

    def make_slice_row(slice_id: Column, ids: Column, postings: Column) -> Column:
        return F.struct(
            slice_id.alias("slice"), ids.alias("ids"), postings.alias("postings")
        )

    null_binary = F.lit(None).cast("binary")
    postings_bytes = F.octet_length("postings").alias("postings_bytes")
    ids_row = make_slice_row(F.lit(_IDS_SLICE), F.col("ids"), null_binary)
    postings_row = make_slice_row(
        F.pmod(F.hash("postings"), F.lit(n_slices)), null_binary, F.col("postings")
    )
    exploded = parts.select(
        *parts.drop("ids", "postings").columns,
        postings_bytes,
        F.inline(F.array(ids_row, postings_row)),
    )
    return exploded.filter("ids IS NOT NULL OR postings_bytes > 0")


def _widen_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_bytes = text_bytes(batch["ids"])[0]
        offsets = lengths_to_offsets(batch["length"].to_numpy())
        ids = id_bytes.view(f"u{len(id_bytes) // offsets[-1]}").astype("<u4")
        yield batch.drop_columns("ids").append_column("ids", binary_array(ids, offsets))


def _plan_packing(
    table: SlicedTable, n_shards: int, config: PackingConfig
) -> DataFrame:
    """Build the packing plan, with one row per piece: the part's ``row_no``, ``sequence_id``, ``offset``, ``skipped``
    (the token offset within the part) and ``length``."""
    parts = table.read(_IDS_SLICE)

    def to_dataframe(columns: dict[str, np.ndarray]) -> DataFrame:
        with session_defaults(parts.sparkSession, _ARROW_RELATION_CONF):
            return with_join_hint(
                parts.sparkSession.createDataFrame(pa.table(columns)),
                len(columns["row_no"]),
            )

    row_nos, lengths, content_hashes, postings_bytes = _collect_shuffled_parts(parts)
    release_memory()
    with Scratch(parts.sparkSession, "packing") as scratch:
        part_lookup = to_dataframe({"row_no": row_nos, "part": np.arange(len(row_nos))})
        postings = _extract_postings(table, part_lookup, n_shards, scratch)
        packer = _WindowPacker(lengths, content_hashes, config.window)
        packer.fill(
            CorpusIndex(
                postings, postings_bytes, config.shard_docs, config.shard_bytes
            ),
            one_chain=n_shards == 1,
        )
    sequence, offset, part, skipped, length = np.asarray(packer.pieces).reshape(-1, 5).T
    assignments = {
        "row_no": row_nos[part],
        "sequence_id": _sequence_ids(np.asarray(packer.chains), n_shards)[sequence],
    }
    return to_dataframe(
        assignments | {"offset": offset, "skipped": skipped, "length": length}
    )


def _extract_postings(
    table: SlicedTable, part_lookup: DataFrame, n_shards: int, scratch: Scratch
) -> DataFrame:
    """Move the postings out of ``table`` and return ``part`` and ``postings`` rows, with duplicates co-located."""
    slices = []
    n_slices = min(n_shards, POSTING_SLICES)
    sort_keys = (F.xxhash64("postings"), "part")
    for slice_id in range(n_slices):
        postings = (
            table.read(slice_id).join(part_lookup, "row_no").select("part", "postings")
        )
        partitioned = postings.repartitionByRange(
            math.ceil(n_shards / n_slices), *sort_keys
        )
        slices.append(
            scratch.table(partitioned.sortWithinPartitions(*sort_keys), "postings")
        )
        table.remove(slice_id)
        release_heaps(part_lookup.sparkSession)
    return reduce(DataFrame.unionByName, slices)


def _collect_shuffled_parts(parts: DataFrame) -> list[np.ndarray]:
    """Collect each part's ``row_no``, token count, content hash and postings size in bytes, in shuffled order."""
    metadata_cols = (
        "row_no",
        F.col("n_ids").cast("int"),
        F.xxhash64("ids"),
        "postings_bytes",
    )
    metadata = parts.select("draw", "start", *metadata_cols).toArrow()
    order = np.lexsort((metadata["start"].to_numpy(), metadata["draw"].to_numpy()))
    return [column.to_numpy()[order] for column in metadata.columns[2:]]


def _sequence_ids(chains: np.ndarray, n_shards: int) -> np.ndarray:
    """Build sequence ids with the shard in the high 32 bits and the index within the shard in the low 32 bits.
    Sequences in the same chain get consecutive ids."""
    shards = chains % n_shards
    ids = shards << 32
    ids[np.lexsort((chains, shards))] += concat_ranges(0, np.bincount(shards))
    return ids


@dataclass
class _Window:
    sequence: int
    seed: int
    size: int
    filled: int = 0
    contents: set[int] = field(default_factory=set)


class _WindowPacker:
    """Packs parts into the minimum number of windows.

    ``pieces`` stores five integers per piece in placement order: sequence, offset, part, token offset within the part,
    and length. ``chains`` stores the chain id of each sequence.
    """

    def __init__(self, lengths: np.ndarray, contents: np.ndarray, window: int) -> None:
        self.pieces, self.chains = array("q"), array("q")
        self._lengths = lengths
        self._contents = contents
        self._window = window
        self._left = lengths.copy()
        self._unused = np.ones(len(lengths), bool)
        self._room_to_open = int(lengths.sum())
        self._first_unused = 0
        self._waiting: deque[_Window] = deque()

    def fill(self, index: CorpusIndex, one_chain: bool) -> None:
        for part in np.flatnonzero(self._lengths == self._window).tolist():
            self._open(part, len(self.chains))
        n_chains = (
            1
            if one_chain
            else max(1, self._room_to_open // (MIN_CHAIN_WINDOWS * self._window))
        )
        top_k = MIN_DEPTH
        while True:
            while self._room_to_open and len(self._waiting) < min(
                n_chains, HITS_PER_SEARCH // top_k
            ):
                self._open(next(self._any_unused(set())), len(self.chains))
            if not self._waiting:
                return
            results = index.search(
                [window.seed for window in self._waiting],
                self._unused,
                top_k,
                HITS_PER_SEARCH // top_k,
            )
            fill_rate = np.mean(
                [
                    self._extend(self._waiting.popleft(), hits, len(hits) < top_k)
                    for hits in results
                ]
            )
            if fill_rate < 0.5:
                top_k = min(2 * top_k, HITS_PER_SEARCH)
            elif fill_rate > 0.9:
                top_k = max(top_k // 2, MIN_DEPTH)

    def _open(self, seed: int, chain_id: int) -> None:
        window = _Window(len(self.chains), seed, min(self._window, self._room_to_open))
        self.chains.append(chain_id)
        self._room_to_open -= window.size
        self._place(window, seed)
        if window.filled < window.size:
            self._waiting.append(window)

    def _extend(
        self, window: _Window, neighbours: np.ndarray, search_exhausted: bool
    ) -> bool:
        """Add candidates to the window and return whether it is full, requeueing it if not. The remainder of a split
        part stays unused if no new window can be opened for it."""
        for part in self._candidates(window, neighbours, search_exhausted):
            self._place(window, part)
            if window.filled == window.size:
                if self._unused[part] and self._room_to_open:
                    self._open(part, self.chains[window.sequence])
                return True
        self._waiting.append(window)
        return False

    def _candidates(
        self, window: _Window, neighbours: np.ndarray, search_exhausted: bool
    ) -> Iterator[int]:
        """Yield unused neighbours. If the search is exhausted, fall back to unrelated parts and then to duplicates."""
        yield from self._new_to(window.contents, neighbours)
        if search_exhausted:
            yield from self._any_unused(window.contents)
            yield from self._any_unused(set())

    def _any_unused(self, contents: set[int]) -> Iterator[int]:
        while not self._unused[self._first_unused]:
            self._first_unused += 1
        for start in range(self._first_unused, len(self._unused), _SCAN_PARTS):
            is_new_content = np.isin(
                self._contents[start : start + _SCAN_PARTS], list(contents), invert=True
            )
            yield from self._new_to(contents, start + np.flatnonzero(is_new_content))

    def _new_to(self, contents: set[int], parts: np.ndarray) -> Iterator[int]:
        return (
            part
            for part in parts[self._unused[parts]].tolist()
            if self._contents[part] not in contents
        )

    def _place(self, window: _Window, part: int) -> None:
        remaining = int(self._left[part])
        length = min(remaining, window.size - window.filled)
        self.pieces.extend(
            (
                window.sequence,
                window.filled,
                part,
                self._lengths[part] - remaining,
                length,
            )
        )
        self._left[part], self._unused[part] = remaining - length, remaining > length
        window.filled += length
        window.contents.add(self._contents[part])
