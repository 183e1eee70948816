"""Assign exact quotas of blocks to shards using a tree of multivariate hypergeometric draws.

The root holds every source's quota and all shards. Each node samples a proportional share of its blocks without
replacement for half of its shards, and assigns the rest to the other half. The leaves are distributed as if all blocks
had been shuffled and split evenly, but each step needs only one count per source. See Sanders et al., "Efficient
parallel random sampling" (2018). Randomness is hash-based, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.text import let

LEVELS_PER_STAGE = 7


def assign_blocks_to_shards(
    quotas_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return ``source_no``, ``block`` and ``shard`` for blocks 0 to ``quota`` - 1 of each row in ``quotas_df``.

    Block counts differ by at most one between shards. ``quotas_df`` must be small enough to aggregate into one row.
    """
    run = F.struct(
        "source_no",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").cast("long").alias("blocks"),
    )
    root_df = quotas_df.filter("quota > 0").agg(
        F.sort_array(F.collect_list(run)).alias("runs")
    )
    nodes_df = root_df.select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("shards"), "runs"
    )
    children = F.inline(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(children).filter("shards > 0")
        if level % LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                2**LEVELS_PER_STAGE * level // LEVELS_PER_STAGE, "shard"
            )
    blocks = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    return nodes_df.select("shard", F.inline("runs")).select(
        "source_no", blocks.alias("block"), "shard"
    )


def hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items among ``draws`` items drawn without replacement from ``n_good + n_bad``.

    Uses the Gumbel-max trick: a single pass selects the outcome with the largest log probability plus Gumbel noise.
    Tails whose probability is negligible at double precision, by Hoeffding's bound, are skipped.
    """
    mean = F.floor(draws.cast("double") * n_good / F.greatest(n_good + n_bad, F.lit(1)))
    radius = F.ceil(F.sqrt(F.least(n_good, n_bad, draws)) * 5) + 1
    outcomes = F.sequence(
        F.greatest(F.lit(0), draws - n_bad, mean - radius),
        F.least(n_good, draws, mean + radius),
    )

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.cast("long").alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        best = F.greatest(
            acc["best"], make_candidate(acc["log_weight"] - F.log(-F.log(uniform)), k)
        )
        pmf_ratio = (n_good - k) / (k + 1) * ((draws - k) / (n_bad - draws + k + 1))
        return make_state(acc["log_weight"] + F.log(pmf_ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), F.lit(0))
    )
    return F.aggregate(outcomes, initial_state, update_state)["best"]["outcome"]


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number drawn from each category in turn, against all later ones. ``counts`` must sum to ``population``."""

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("draws"), drawn.alias("drawn")
        )

    def update_state(acc: Column, count: Column) -> Column:
        remaining = acc["pool"] - count
        n_drawn = hypergeometric(
            count, remaining, acc["draws"], F.xxhash64(seed, F.size(acc["drawn"]))
        )
        return let(
            n_drawn,
            lambda n: make_state(
                remaining, acc["draws"] - n, F.array_append(acc["drawn"], n)
            ),
        )

    return F.aggregate(
        counts,
        make_state(population, draws, F.array().cast("array<bigint>")),
        update_state,
    )["drawn"]


def _split_node(seed: int) -> Column:
    """Split a node into two children. A node holds ``shards`` shards starting at ``shard`` and one block range per source."""
    shard = F.col("shard")
    n_shards = F.col("shards")
    runs = F.col("runs")
    n_left_shards = F.shiftright(n_shards, 1)
    n_blocks = F.aggregate(
        runs["blocks"], F.lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    n_left_blocks = F.call_function("div", n_blocks * n_left_shards, n_shards)
    drawn = _multivariate_hypergeometric(
        runs["blocks"],
        n_blocks,
        n_left_blocks,
        F.xxhash64(F.lit(seed), shard, n_shards),
    )

    def make_node(
        first_shard: Column, shard_count: Column, node_runs: Column
    ) -> Column:
        non_empty_runs = F.filter(node_runs, lambda run: run["blocks"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("shards"),
            non_empty_runs.alias("runs"),
        )

    def take_blocks(run: Column, n: Column) -> Column:
        return run.withField("blocks", n)

    def skip_blocks(run: Column, n: Column) -> Column:
        return run.withField("first", run["first"] + n).withField(
            "blocks", run["blocks"] - n
        )

    def make_children(left_counts: Column) -> Column:
        left_runs = F.zip_with(runs, left_counts, take_blocks)
        right_runs = F.zip_with(runs, left_counts, skip_blocks)
        return F.array(
            make_node(shard, n_left_shards, left_runs),
            make_node(shard + n_left_shards, n_shards - n_left_shards, right_runs),
        )

    return let(drawn, make_children)
