"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from panelmill.llm import jaccard
from panelmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    id_order,
    sort_rows,
    lowered,
    generate_text,
    split_into_words,
)
from tests.support import values


def shingles(text, n):
    words = split_into_words(lowered(text))
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, min(len(words), 1)))
    )


def find_similar_pairs(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    similarities = (
        (a, b, Fraction(n, len(sets[a]) + len(sets[b]) - n))
        for a, b, n in overlaps
        if n
    )
    return [pair for pair in similarities if pair[2] >= Fraction(str(threshold))]


def compute_expected_classes(rows, config):
    sets = [shingles(text, config.shingle_words) for _, text in rows]
    classes = [{n} for n in range(len(rows))]
    for a, b, _ in find_similar_pairs(sets, config.threshold):
        merged = classes[a] | classes[b]
        for n in merged:
            classes[n] = merged
    min_ids = (min((rows[n][0] for n in members), key=id_order) for members in classes)
    return sort_rows(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    )


def generate_near_duplicates():
    """Generate variants above and below the threshold, edit chains, shared boilerplate and small-vocabulary texts."""
    rng, texts = random.Random(4), []
    for cluster in range(8):
        words = original = generate_text(cluster, 30 + 15 * cluster).split()
        for _ in range(20):
            words = list(words if cluster % 2 else original)
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = [
                    f"edit{rng.randrange(3)}"
                ]
            texts.append(" ".join(words))
    texts += [
        f"{generate_text(50, 40)} {generate_text(100 + n, n % 15)}" for n in range(40)
    ]
    texts += [generate_text(n, n % 12, vocabulary=2).upper() for n in range(80)]
    texts += [generate_text(60, n) for n in (7, 8)] + [
        generate_text(61, n) for n in (78, 104)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_classes_match_brute_force(spark):
    long_text = generate_text(70, 100_000)
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (1000, long_text),
        (1001, long_text[:-70_000]),
        (None, "A text without\nan id"),
    ]
    assert values(
        near_duplicate_classes(make_corpus(spark, rows))
    ) == compute_expected_classes(rows, SimilarityConfig())


def test_classes_match_brute_force_with_custom_config_and_repeated_leaders(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr("panelmill.llm.shingles.RANKED_SHINGLES", 50)
    config = SimilarityConfig(shingle_words=3, threshold=0.8)
    assert values(
        near_duplicate_classes(make_corpus(spark, generate_near_duplicates()), config)
    ) == compute_expected_classes(generate_near_duplicates(), config)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    representatives = {}
    membership = [
        (n, representatives.setdefault(shingle_set, n))
        for n, text in generate_near_duplicates()
        if (shingle_set := shingles(text, 5))
    ]
    ids = list(representatives.values())
    expected = [
        (ids[a], ids[b], pytest.approx(float(similarity)))
        for a, b, similarity in find_similar_pairs(list(representatives), 0.75)
    ]
    assert list(
        map(values, similar_pairs(make_corpus(spark, generate_near_duplicates())))
    ) == [expected, membership]


def test_text_sharing_tokens_only_with_collapsed_group_pairs_with_its_members(
    spark, monkeypatch
):
    monkeypatch.setattr("panelmill.llm.shingles.RANKED_SHINGLES", 0)
    long_words = [word * 3 for word in generate_text(62, 12).split()]
    prefixes = [long_words, long_words, ["longest" * 20, *long_words]]
    rows = [
        (n, " ".join([*prefix, *"abcdefghijklm", str(n)]))
        for n, prefix in enumerate(prefixes)
    ]
    assert values(similar_pairs(make_corpus(spark, rows))[0]) == [
        (0, 1, 21 / 23),
        (0, 2, 21 / 24),
        (1, 2, 21 / 24),
    ]


def test_large_cluster_deduplicates_to_one_row_with_linear_comparison_count(
    spark, monkeypatch
):
    words = generate_text(1, 200).split()
    pair_counts = []
    original_verify = jaccard._PrefixJoin.verify
    cluster_rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(1, 801)
    ]

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", count_and_verify)
    docs_df = make_corpus(
        spark, [*cluster_rows, cluster_rows[0], (1000, None), (1001, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(deduped_df, "doc_id") == [
        1,
        1000,
        1001,
    ]
    assert sum(pair_counts) < 3 * len(cluster_rows)


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_classes(make_corpus(spark, []))) == []
