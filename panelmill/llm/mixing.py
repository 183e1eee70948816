"""Sample and mix data sources according to target weights.

Each epoch (one pass over a source) shuffles the documents into blocks by hash. A source's target size determines its
exact block quota: all full epochs, plus as many blocks of the next epoch as fit, with the last block trimmed at a
document boundary. A splitting tree distributes the quotas across shards as disjoint block ranges, and each shard
shuffles its rows locally. No source is ever sorted or collected in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import with_join_hint
from panelmill.llm.documents import doc_id, document_key
from panelmill.llm.splitting_tree import assign_blocks_to_shards
from panelmill.llm.tables import materialize_table
from panelmill.llm.text import text_or_empty, word_count

# Limit the size of the sources table, since it goes through a single-partition window and is broadcast.
MAX_SOURCES = 10_000
BLOCKS_PER_STRETCH = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are in words.

    ``weights`` maps sources to weights, and unlisted sources get 0. A sequence of weights is assigned round-robin to
    the sources in code point order, nulls last. The total budget, ``scale`` times the corpus size, is allocated by
    weight. Each target is capped at ``max_epochs`` times the source size, and any excess is redistributed by weight to
    the other sources, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 1.0
    shard_words: int = 8_000_000
    block_docs: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0:
            raise ValueError("a recipe needs weights, and none may be negative")
        if min(self.scale, self.max_epochs, self.shard_words, self.block_docs) <= 0:
            raise ValueError(
                "scale, max_epochs, shard_words and block_docs must be positive"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, with ``epoch`` and ``shard``, one partition per shard.

    ``docs`` must have a ``source`` column; null is treated as its own source. Documents are never split, and each
    source's word count is within half a document of its target. A text without words has size 0 and is sampled with
    its block, but a source without words contributes no rows. Duplicate rows (same id and text) all count and are
    sampled equally often. The result depends on the seed, not on the input partitioning.
    """
    return _build_mix(docs, _plan_sources(_sizes(docs, config), config), config)


def _build_mix(docs: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _source_column(), _sampling_key(config)
    )
    mixed = _sample_blocks(_join_source_plan(keyed_docs, sources), sources, config)
    output_row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("shard", F.col("shard"))
    )
    return mixed.select(output_row.alias("row")).select("row.*")


def audit_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how :func:`mix_sources` samples each row by building the mix and counting its words.

    The output columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled,
    including repeats), ``source``, and ``shards`` (the shard of each sampled copy).
    """
    sizes = _sizes(docs, config)
    sources = _plan_sources(sizes, config)
    n_words = word_count(text_or_empty()).alias("words")
    mixed = materialize_table(
        _build_mix(docs, sources, config).select(
            _source_column(), _sampling_key(config), "epoch", "shard", n_words
        ),
        "mixed-sizes",
    )
    # Duplicate rows are sampled identically, so deduplicate to one row per document and epoch.
    join_key = F.struct("source", "draw")
    sample_stats = mixed.distinct().groupBy(join_key.alias("document"))
    sample_stats = sample_stats.agg(
        F.sum("words").alias("taken"), F.collect_list("shard").alias("shards")
    )
    shards = F.coalesce(F.sort_array("shards"), F.array())
    sampled_words = F.zeroifnull("taken").alias("taken")
    audit = (
        _join_source_plan(sizes, sources)
        .withColumn("document", join_key)
        .join(sample_stats, "document", "left")
    )
    return audit.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        shards.alias("shards"),
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), document_key()).alias("draw")


def _epoch_block(epoch_col: str) -> Column:
    return F.pmod(F.xxhash64("draw", epoch_col), F.col("epoch_blocks"))


def _sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize_table(
        docs.select(row_no, doc_id(), _source_column(), _sampling_key(config), size),
        "sizes",
    )


def _join_source_plan(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    return df.join(source_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _plan_sources(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, block ``quota``, and the sampling keys ``left_out`` of its last block."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.block_docs).alias("epoch_blocks"),
    )
    totals = materialize_table(totals, "source-sizes")
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    full_epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast(
        "int"
    )
    remainder = F.col("target") - full_epochs * F.col("source_size")
    sources = _allocate_targets(totals, config).withColumns(
        {"full_epochs": full_epochs, "remainder": remainder}
    )
    sources = materialize_table(sources, "source-targets")

    partial_epoch = _join_source_plan(
        sizes, sources.filter("remainder > 0")
    ).withColumn("block", _epoch_block("full_epochs"))
    cutoffs = _trim_cutoff_blocks(
        partial_epoch.join(
            F.broadcast(_find_cutoff_blocks(partial_epoch)), ["source_no", "block"]
        )
    )
    quota = F.col("full_epochs") * F.col("epoch_blocks") + F.coalesce(
        F.col("block") + 1, F.lit(0)
    )
    plan = sources.join(F.broadcast(cutoffs), "source_no", "left")
    plan = plan.withColumns(
        {"quota": quota, "left_out": F.coalesce("left_out", F.array())}
    )
    return materialize_table(plan.drop("block"), "source-quotas")


def _allocate_targets(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target sizes by water-filling. Sources reach their caps in order of cap / weight. Assuming the first k
    are capped gives a candidate level (words per unit of weight) for the rest, and the true level is the maximum.
    """
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    indexed_sources = totals.withColumn(
        "source_no", F.row_number().over(name_window) - 1
    )
    weight = _source_weight(config.weights)
    cap = F.col("source_size") * float(config.max_epochs)
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_no")
    capped_words = F.coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(global_window) * float(config.scale)
    levels = indexed_sources.withColumn(
        "level", F.try_divide(budget - capped_words, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return levels.withColumn("target", F.least(cap, level * weight)).drop("level")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def _find_cutoff_blocks(partial_epoch: DataFrame) -> DataFrame:
    """Find the ``block`` that exhausts each source's remainder and the word budget (``room``) left for that block.

    The search finds the block range first and then the block within it, so no window spans all blocks of a source.
    """
    df = partial_epoch.withColumn(
        "stretch", F.floor(F.col("block") / BLOCKS_PER_STRETCH)
    )
    cutoff_ranges = _first_overflow(
        df.withColumnRenamed("remainder", "room"), "stretch"
    )
    return _first_overflow(
        df.join(F.broadcast(cutoff_ranges), ["source_no", "stretch"]), "block"
    )


def _first_overflow(df: DataFrame, group_col: str) -> DataFrame:
    totals = df.groupBy("source_no", "room", group_col).agg(F.sum("size").alias("size"))
    running_totals = totals.withColumn(
        "through",
        F.sum("size").over(Window.partitionBy("source_no").orderBy(group_col)),
    )
    cutoff = F.struct(
        group_col, (F.col("room") - F.col("through") + F.col("size")).alias("room")
    )
    cutoffs = (
        running_totals.filter("through >= room")
        .groupBy("source_no")
        .agg(F.min(cutoff).alias("place"))
    )
    return cutoffs.select("source_no", "place.*")


def _trim_cutoff_blocks(cutoff_blocks: DataFrame) -> DataFrame:
    """Return the sampling keys to exclude (``left_out``) from each source's last ``block``.

    Documents that fit the remaining budget are selected greedily in key order. The smallest skipped document is then
    added if it brings the total closer to the target.
    """
    doc_sizes = cutoff_blocks.groupBy("source_no", "block", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    sorted_docs = F.sort_array(F.collect_list(F.struct("draw", "size")))

    def make_state(budget: Column, skipped: Column) -> Column:
        return F.struct(budget.alias("room"), skipped.alias("skipped"))

    def update_state(acc: Column, doc: Column) -> Column:
        size = doc["size"]
        skipped = F.array_append(
            acc["skipped"], F.struct(size.alias("size"), doc["draw"].alias("draw"))
        )
        selected_state = make_state(acc["room"] - size, acc["skipped"])
        return F.when(size <= acc["room"], selected_state).otherwise(
            make_state(acc["room"], skipped)
        )

    def get_excluded_keys(acc: Column) -> Column:
        skipped_by_size = F.sort_array(acc["skipped"])
        return F.filter(
            skipped_by_size,
            lambda doc, index: (index > 0) | (doc["size"] >= 2 * acc["room"]),
        )["draw"]

    initial_state = make_state(
        F.col("room"), F.array().cast("array<struct<size:bigint,draw:bigint>>")
    )
    blocks = doc_sizes.groupBy("source_no", "block", "room").agg(
        sorted_docs.alias("documents")
    )
    return blocks.select(
        "source_no",
        "block",
        F.aggregate("documents", initial_state, update_state, get_excluded_keys).alias(
            "left_out"
        ),
    )


def _sample_blocks(df: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row once per ``epoch`` that samples it, partitioned by ``shard`` and shuffled within each shard."""
    target_words, n_blocks = (
        total or 0 for total in sources.agg(F.sum("target"), F.sum("quota")).first()
    )
    n_shards = max(1, math.ceil(round(target_words) / config.shard_words))
    shard_assignments = assign_blocks_to_shards(sources, n_shards, config.seed)

    epoch_rows = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
    epoch_rows = epoch_rows.withColumn(
        "block", F.col("epoch") * F.col("epoch_blocks") + _epoch_block("epoch")
    )
    selected_in_last_block = (F.col("block") == F.col("quota") - 1) & ~F.array_contains(
        "left_out", F.col("draw")
    )
    sampled = epoch_rows.filter(
        (F.col("block") < F.col("quota") - 1) | selected_in_last_block
    )
    sharded = sampled.join(
        with_join_hint(shard_assignments, n_blocks), ["source_no", "block"]
    )
    return sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.xxhash64("shard", "draw", "epoch")
    )
