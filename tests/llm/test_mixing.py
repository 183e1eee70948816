"""Tests for source mixing targets, sampled word counts and the splitting tree's distribution."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelmill.llm.mixing import MixConfig, audit_mix, mix_sources
from panelmill.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    uses_only_efficient_operators,
    split_into_words,
    written_plans,
)
from tests.support import make_df, get_physical_plan, values

RECIPE = MixConfig((3, 1, 2), scale=1.5, max_epochs=2, shard_words=30_000, block_docs=4)
SOURCES = ["hot"] * 6 + ["Zebra", "apple", "äpfel", "mid", "mid", "small", None]
ROWS = [
    *(
        (n, "word " * random.Random(n).randrange(200), SOURCES[n % len(SOURCES)])
        for n in range(800)
    ),
    *((*row, None) for row in EDGE_CASE_ROWS),
    (1000, None, "wordless"),
    (1001, "long " * 100_000, "hot"),
]


def allocate_by_water_filling(sizes, config):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[n % len(config.weights)]
        for n, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (config.scale * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source
            for source in uncapped
            if level * uncapped[source] > config.max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= {source: config.max_epochs * sizes[source] for source in over_cap}


def test_sources_meet_capped_targets_within_half_a_document(spark, monkeypatch):
    monkeypatch.setattr("panelmill.llm.mixing.BLOCKS_PER_STRETCH", 5)
    with written_plans() as plans:
        audit_df = audit_mix(make_corpus(spark, ROWS), RECIPE)
    assert uses_only_efficient_operators([*plans, get_physical_plan(audit_df)])
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in ROWS:
        sizes[source] += len(split_into_words(text))
    for row in audit_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(ROWS)
    for source, target in allocate_by_water_filling(sizes, RECIPE).items():
        rows = rows_by_source[source]
        epochs = target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.taken in (math.floor(epochs) * row.size, math.ceil(epochs) * row.size)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_matches_audit_regardless_of_input_partitioning(spark, as_if_large):
    docs = make_corpus(spark, ROWS, partitions=5)
    mixed_df = mix_sources(docs, RECIPE)
    expected_df = audit_mix(
        make_corpus(spark, ROWS[::-1], partitions=2), RECIPE
    ).select("doc_id", F.explode("shards"))
    assignments = values(mixed_df.select("doc_id", "shard", F.spark_partition_id()))
    assert [row[:2] for row in assignments] == values(expected_df)
    assert (
        len({row[1:] for row in assignments})
        == len({shard for _, shard, _ in assignments})
        > 5
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]


def test_audit_counts_words_after_shuffle_and_sort(spark):
    with written_plans() as plans:
        audit_df = audit_mix(
            make_corpus(spark, EDGE_CASE_ROWS),
            MixConfig([1], scale=2, max_epochs=2, shard_words=40),
        )
    assert any(
        re.search(
            r"regexp_extract_all.*Sort \[xxhash64\(shard.*Exchange", plan, re.DOTALL
        )
        for plan in plans
    )
    assert values(audit_df, "doc_id", "taken") == sort_rows(
        (n, 2 * len(split_into_words(text))) for n, text in EDGE_CASE_ROWS
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    rows = [
        (n, "ten words " * 5, source)
        for n, source in enumerate(["a", "b", "c", None] * 10)
    ]
    mixed_df = mix_sources(
        make_corpus(spark, rows),
        MixConfig({"a": 1, None: 100}, scale=1.0, max_epochs=3),
    )
    assert Counter(values(mixed_df, "source")) == {"a": 10, None: 30}


def test_splitting_tree_assigns_each_block_once_and_balances_shards(spark):
    quotas = {0: 3000, 1: 0, 2: 1, 3: 1500}
    assignments = values(
        assign_blocks_to_shards(
            make_df(spark, "source_no int, quota bigint", quotas.items()),
            n_shards=150,
            seed=3,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    assert set(Counter(shard for *_, shard in assignments).values()) == {30, 31}
    blocks_per_shard = Counter(
        shard for source, _, shard in assignments if source == 0
    ).values()
    variance = sum((count - 20) ** 2 for count in blocks_per_shard) / 150
    assert variance == pytest.approx(30 * 2 / 3 * 1 / 3, rel=0.35)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(n_good, n_bad, n_draws, n_samples):
        params = (F.lit(param).cast("long") for param in (n_good, n_bad, n_draws))
        return values(
            spark.range(n_samples).select(
                hypergeometric(*params, F.col("id")).alias("k")
            ),
            "k",
        )

    frequencies = Counter(draw_samples(7, 5, 8, n_samples=20_000))
    for k in range(9):
        assert frequencies[k] / 20_000 == pytest.approx(
            math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8), abs=0.012
        )
    deviations = [
        k - 250_000 for k in draw_samples(10**6, 10**6, 500_000, n_samples=200)
    ]
    assert math.sqrt(sum(d * d for d in deviations) / 200) == pytest.approx(
        math.sqrt(500_000 / 4 * 0.75), rel=0.2
    )


def test_empty_input_returns_no_rows(spark):
    assert values(audit_mix(make_corpus(spark, []), RECIPE)) == []
