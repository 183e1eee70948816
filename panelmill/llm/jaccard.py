"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

Any two sets that meet the similarity threshold share a prefix token. Documents with the same prefix and size get the
same filter results, so they are collapsed into one group. Group pairs are filtered by size and by the position of the
shared token, then expanded into member pairs and verified on their full sets. See Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins" (2012). Documents with identical sets are treated as a single member throughout.

Clustering does not need every edge of the similarity graph. Each group is first compared with one leader from its token
buckets, which connects a cluster of near duplicates in linear work. After that, only candidate pairs that are still in
different clusters are compared, so the result is the same as for an all-pairs comparison.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import with_join_hint
from panelmill.llm.documents import filter_kept_documents, keyed_texts
from panelmill.llm.shingles import (
    common_shingles,
    count_shared_shingles,
    compute_signatures,
)
from panelmill.llm.tables import Scratch, hot_keys, join_salted, materialize_table
from panelmill.operators.components import connected_components

# Leader rounds repeat while the pairs per posting exceed this limit and each round cuts them by at least MIN_FILTER_GAIN.
PAIRS_PER_POSTING = 200
MIN_FILTER_GAIN = 0.3
# Large buckets are split into bands by log(set size), with up to MAX_BANDS bands per log unit.
SETS_PER_BAND, MAX_BANDS = 16, 128

_FILTER_COLUMNS = ("size", "position", "shareable")


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle. A null text, or one
    without words, has an empty set and matches nothing. Shingles are compared by length and a 56-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) for every input row.

    An unmatched document gets its own id. ``component_id`` is null only if all ids in the cluster are null. Duplicate
    input rows are preserved.
    """
    columns = F.col("size").alias("n_shingles"), F.col("first.doc_id").alias(
        "component_id"
    )
    return _cluster_documents(docs, similarity).select("doc.doc_id", *columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row for the first document in each cluster, preserving all columns."""
    return filter_kept_documents(
        docs,
        _cluster_documents(docs, similarity).withColumn(
            "kept", F.col("doc") == F.col("first")
        ),
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the mapping from documents to sets.

    Each set is represented by its first document. Edges have ``doc_id``, a later ``other_id`` and ``jaccard``. The
    mapping has ``doc_id`` and ``representative_id`` for each row with words. A cluster of n near duplicates has about
    n^2/2 edges, so prefer :func:`near_duplicate_classes` unless you need the edges themselves.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        join = _PrefixJoin(docs, similarity, scratch)
        members = join.members.withColumn("component", F.col("set"))
        edges = join.verify(
            join.open_pairs(members, *join.open_buckets(members, attempt=0))
        )
        endpoints = (
            F.least("doc", "other_doc")["doc_id"],
            F.greatest("doc", "other_doc")["doc_id"],
        )
        edges = edges.select(*endpoints, "jaccard").toDF(
            "doc_id", "other_id", "jaccard"
        )
        membership = join.documents(join.sets.withColumnRenamed("doc", "first")).filter(
            "size > 0"
        )
        membership = membership.select(
            "doc.doc_id", F.col("first.doc_id").alias("representative_id")
        )
        return materialize_table(edges, "links"), materialize_table(
            membership, "membership"
        )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc``, ``size`` and the cluster's ``first`` document for every input row."""
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        join = _PrefixJoin(docs, similarity, scratch)
        provisional = join.members.withColumn("component", F.col("group"))
        intra_group_pairs = join.members.filter("set <> group").select(
            "set", F.col("group").alias("other")
        )
        pairs = join.leader_pairs(
            provisional, *join.open_buckets(provisional, attempt=0)
        ).unionByName(intra_group_pairs)
        members = join.merge(join.members.withColumn("component", F.col("set")), pairs)

        max_cost, previous_cost = PAIRS_PER_POSTING * join.postings.count(), math.inf
        for attempt in count(1):
            entries, buckets = join.open_buckets(members, attempt)
            cost = (
                buckets.agg(
                    F.sum(F.col("count") * F.col("outsiders").cast("double"))
                ).first()[0]
                or 0
            )
            if cost <= max_cost or cost > (1 - MIN_FILTER_GAIN) * previous_cost:
                break
            members, previous_cost = (
                join.merge(members, join.leader_pairs(members, entries, buckets)),
                cost,
            )
        members = join.merge(members, join.open_pairs(members, entries, buckets))

        clusters = members.groupBy("component").agg(
            F.min("doc").alias("first"), F.count("*").alias("count")
        )
        clusters = scratch.table(clusters, "classes")
        clustered = join_salted(
            members,
            clusters,
            hot_keys(clusters, "component"),
            "set",
            at_most=join.n_members,
        )
        sets = join.sets.join(
            with_join_hint(clustered.select("set", "first"), join.n_members),
            "set",
            "left",
        )
        return materialize_table(
            join.documents(sets.withColumn("first", F.coalesce("first", "doc"))),
            "near-duplicate-classes",
        )


class _PrefixJoin:
    """Intermediate tables and steps of a prefix-filtering join.

    - ``sets``: one row per distinct non-empty ``set``, with its ``digest``, ``size``, ``group``, first ``doc`` and
      ``copies``. Sets and groups are identified by their first row id, so a group shares the id of its first set.
    - ``postings``: each ``token`` in a group's prefix that may occur in another set, with its ``position``.
    - ``members``: the sets whose group has postings. ``shareable`` counts their postings plus all tokens after the
      prefix. The steps expect members to have a ``component`` column holding their current cluster assignment.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        self._texts = texts = keyed_texts(docs)
        common = common_shingles(texts, similarity.shingle_words, scratch)
        signatures = compute_signatures(
            texts, common, similarity.shingle_words, similarity.ratio
        )
        self._signed = scratch.table(
            signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
        )

        non_empty = self._signed.filter("size > 0")
        has_multiple_sets = F.min(F.xxhash64("digest")) < F.max(F.xxhash64("digest"))
        groups = non_empty.groupBy("prefix_digest")
        groups = groups.agg(
            F.min("row").alias("group"),
            F.count("*").alias("count"),
            has_multiple_sets.alias("several"),
        )
        groups = scratch.table(groups.filter("count > 1"), "groups")
        self._hot_groups = hot_keys(groups.filter("several"), "group")
        grouped = join_salted(
            non_empty,
            groups,
            hot_keys(groups, "prefix_digest"),
            "row",
            "left",
            groups.count(),
        )
        grouped = grouped.withColumn("group", F.coalesce("group", "row"))

        sets = grouped.groupBy("digest", "size", "group")
        sets = sets.agg(
            F.min("row").alias("set"),
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
        )
        self.sets = scratch.table(sets, "sets")
        self.postings = scratch.table(
            self._shared_postings(grouped.filter("row = group")), "postings"
        )
        members = join_salted(
            self.sets, self.postings.groupBy("group").count(), self._hot_groups, "set"
        )
        ratio = similarity.ratio
        suffix_length = F.expr(
            f"(size * {ratio.numerator} - 1) div {ratio.denominator}"
        )
        members = members.withColumn("shareable", F.col("count") + suffix_length)
        self.members = scratch.table(members.drop("digest", "count"), "members")
        self.n_members = self.members.count()

    @staticmethod
    def _shared_postings(groups: DataFrame) -> DataFrame:
        postings = groups.select(
            "several", "group", F.posexplode("prefix").alias("position", "token")
        )
        # Keep common tokens without counting them, so hot keys do not skew the window partitions.
        is_common = F.col("token") >= 0
        token_window = Window.partitionBy("token", F.when(is_common, F.col("group")))
        counted = postings.withColumn("groups", F.count("*").over(token_window))
        return counted.filter(
            is_common | F.col("several") | (F.col("groups") > 1)
        ).select("token", "group", "position")

    def documents(self, sets: DataFrame) -> DataFrame:
        """Return each row's ``doc``, ``size`` and its set's ``first`` document, which is ``doc`` for an empty set."""
        signatures = self._signed.select("doc", "size", "digest")
        hot_digests = hot_keys(self.sets, "digest", "copies")
        joined = join_salted(
            signatures, sets.select("digest", "first"), hot_digests, "doc", "left"
        )
        return joined.select("doc", "size", F.coalesce("first", "doc").alias("first"))

    def open_buckets(
        self, members: DataFrame, attempt: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the postings per group and component, and the token buckets that span multiple components.

        Each bucket has a ``count`` of sets, its ``largest`` component, the number of sets outside that component
        (``outsiders``) and a ``leader``. Attempt 0 picks the most likely original as leader: the set with the most
        copies and fewest rare shingles. Later attempts pick one pseudo-randomly.
        """
        subgroups = members.groupBy("group", "size", "shareable", "component")
        subgroups = subgroups.agg(
            F.min("set").alias("set"),
            F.count("*").alias("sets"),
            F.sum("copies").alias("copies"),
        )
        entries = self.postings.join(with_join_hint(subgroups, self.n_members), "group")
        initial_priority = F.struct(
            "copies", (F.col("size") - 2 * F.col("position")).alias("centrality")
        )
        priority = F.xxhash64(F.lit(attempt), "set") if attempt else initial_priority
        leader = F.struct(
            priority.alias("priority"), "set", "component", *_FILTER_COLUMNS
        )
        component_stats = entries.groupBy("token", "component").agg(
            F.sum("sets").alias("sets"), F.max(leader).alias("leader")
        )
        buckets = component_stats.groupBy("token").agg(
            F.sum("sets").alias("count"),
            F.max(F.struct("sets", "component"))["component"].alias("largest"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            F.max("leader").alias("leader"),
        )
        buckets = self._scratch.table(buckets.filter("outsiders > 0"), "buckets")
        bands = F.least(
            F.floor(F.col("count") / SETS_PER_BAND), F.lit(MAX_BANDS)
        ).alias("bands")
        bucket_metadata = buckets.select(
            "token",
            "largest",
            bands,
            F.col("leader").dropFields("priority").alias("leader"),
        )
        entries = entries.select("token", "group", "component", *_FILTER_COLUMNS)
        return (
            join_salted(entries, bucket_metadata, hot_keys(buckets, "token"), "group"),
            buckets,
        )

    def leader_pairs(
        self, members: DataFrame, entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Pair each member with the leader from another component that its group may match in the most buckets."""
        candidates = entries.filter(
            (F.col("component") != F.col("leader.component")) & self._may_link("leader")
        )
        votes = candidates.groupBy(
            "group", "component", F.col("leader.set").alias("other")
        ).count()
        top_leaders = votes.groupBy("group", "component").agg(
            F.max(F.struct("count", "other"))["other"].alias("other")
        )
        return self._expand(members, top_leaders).select("set", "other")

    def open_pairs(
        self, members: DataFrame, entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Return all cross-component member pairs whose groups pass the filters in at least one bucket.

        Every pair has a member outside the bucket's largest component, which avoids a self-join of that component.
        That member is compared only with the size bands allowed by its token position.
        """
        entries = self._scratch.table(entries.drop("leader"), "entries")
        size = F.col("size")
        ratio = self._similarity.ratio

        def get_band(set_size: Column) -> Column:
            return F.floor(F.log(set_size) * F.col("bands"))

        min_size = size * float(ratio)
        max_size = (size - F.col("position")) * float(1 + 1 / ratio) - size
        probe_band = F.explode(
            F.sequence(
                get_band(F.greatest(F.floor(min_size), F.lit(1))),
                get_band(F.ceil(max_size)),
            )
        ).alias("reach")
        other = F.struct("group", "component", *_FILTER_COLUMNS).alias("other")
        probes = entries.filter("component <> largest").select(
            "token", other, probe_band
        )
        candidates = join_salted(
            entries, probes, hot_keys(buckets, "token"), "group"
        ).filter(get_band(size) == F.col("reach"))
        is_canonical_order = (F.col("component") == F.col("largest")) | (
            F.col("component") < F.col("other.component")
        )
        endpoints = F.struct("group", "component"), F.struct(
            "other.group", "other.component"
        )
        group_pairs = (
            candidates.filter(is_canonical_order & self._may_link("other"))
            .select(F.least(*endpoints), F.greatest(*endpoints))
            .distinct()
        )
        group_pairs = group_pairs.toDF("one", "other").select("one.*", "other")
        half_expanded = self._expand(members, group_pairs).select(
            "other.*", F.col("set").alias("other")
        )
        return self._expand(members, half_expanded).select("set", "other")

    def _may_link(self, other: str) -> Column:
        """Check whether both upper bounds on the overlap allow a pair to meet the threshold.

        If this is the first token two sets share, their overlap is at most the tokens remaining in each. In addition,
        the set whose prefix ends first can overlap only on its ``shareable`` tokens, which prunes most pairs that merely
        quote the same passage.
        """
        size = F.col("size")
        other_size = F.col(f"{other}.size")
        remaining_tokens = size - F.col("position"), other_size - F.col(
            f"{other}.position"
        )
        max_overlap = F.least(
            *remaining_tokens, F.greatest("shareable", f"{other}.shareable")
        )
        return self._similarity.reached_by(max_overlap, size, other_size)

    def _expand(self, members: DataFrame, subgroups: DataFrame) -> DataFrame:
        """Expand each row of ``subgroups`` to one row per ``set`` in its ``group`` and ``component``."""
        sets = members.select("set", "group", F.col("component").alias("own"))
        return join_salted(sets, subgroups, self._hot_groups, "set").filter(
            "own = component"
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the (``set``, ``other``) pairs that meet the threshold, with their documents and ``jaccard`` score."""
        pairs = self._scratch.table(pairs, "pairs")
        pair_counts = (
            pairs.select(F.explode(F.array("set", "other")).alias("set"))
            .groupBy("set")
            .count()
        )
        candidates = self._scratch.table(
            pair_counts.join(with_join_hint(self.members, self.n_members), "set"),
            "wanted-texts",
        )
        candidate_texts = self._texts.join(
            with_join_hint(candidates.select("doc", "set", "size"), candidates.count()),
            "doc",
        )
        texts = self._scratch.table(
            candidate_texts.select("set", "doc", "size", "text").dropDuplicates(
                ["set"]
            ),
            "texts",
        )

        other_texts = texts.toDF("other", "other_doc", "other_size", "other_text")
        hot_sets = hot_keys(candidates, "set")
        text_pairs = join_salted(
            join_salted(pairs, other_texts, hot_sets.toDF("other", "salts"), "set"),
            texts,
            hot_sets,
            "other",
        )
        overlap_expr = count_shared_shingles(
            F.col("text"), F.col("other_text"), self._similarity.shingle_words
        )
        overlap = F.col("shared")
        size = F.col("size")
        other_size = F.col("other_size")
        edges = text_pairs.withColumn("shared", overlap_expr).filter(
            self._similarity.reached_by(overlap, size, other_size)
        )
        jaccard = overlap / (size + other_size - overlap)
        return edges.select(
            "set", "other", "doc", "other_doc", jaccard.alias("jaccard")
        )

    def merge(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` and return ``members`` with the components of matching pairs merged."""
        edges = self._scratch.table(self.verify(pairs).select("set", "other"), "links")
        if edges.isEmpty():
            return members
        components = connected_components(
            edges.union(members.select("set", "component"))
        ).toDF("set", "joined")
        merged = members.join(with_join_hint(components, self.n_members), "set", "left")
        merged = merged.withColumn("component", F.coalesce("joined", "component"))
        return self._scratch.table(merged.drop("joined"), "members")
