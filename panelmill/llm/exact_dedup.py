"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only hashes are shuffled for the full corpus. Documents with a duplicate hash are read a second time and grouped by
content, so partial aggregation lets each task shuffle just one copy of each distinct text.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import with_join_hint
from panelmill.llm.documents import filter_kept_documents, keyed_texts
from panelmill.llm.tables import Scratch, hot_keys, join_salted, materialize_table

TextFunction = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]


def content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared byte for byte after applying ``normalise``. Null and empty texts form one group. ``keep`` selects
    whether the smallest or largest id is retained; a document with a null id is retained only if all ids in its group
    are null. Rows with the same id and text all count towards ``group_size`` and get the same result.
    """
    return _flag_duplicates(docs, normalise, keep).select(
        "doc.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return exactly one row per :func:`exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, normalise, keep))


def _flag_duplicates(
    docs: DataFrame, normalise: TextFunction | None, keep: KeepPolicy
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    canonical_doc = (
        F.min("doc")
        if keep == "smallest"
        else F.max_by("doc", F.struct("doc.doc_id", "doc.text_hash"))
    )
    texts = keyed_texts(docs)

    def hash_texts(df: DataFrame) -> DataFrame:
        contents = df.select(
            "doc",
            (normalise(F.col("text")) if normalise else F.col("text")).alias("content"),
        )
        return contents.withColumns(
            {
                "hash": content_hash(F.col("content")),
                "text_sha256": F.sha2("content", 256),
            }
        )

    def group_by_content(df: DataFrame) -> DataFrame:
        return df.groupBy("hash", "content").agg(
            canonical_doc.alias("keeper"), F.count("*").alias("group_size")
        )

    fingerprints = materialize_table(hash_texts(texts).drop("content"), "fingerprints")
    with Scratch(docs.sparkSession, "exact-dedup") as scratch:
        duplicate_hashes = scratch.table(
            fingerprints.groupBy("hash").count().filter("count > 1"), "repeated"
        )
        candidates = join_salted(
            fingerprints,
            duplicate_hashes.select("hash"),
            hot_keys(duplicate_hashes, "hash"),
            "doc",
            "left_semi",
        )
        n_candidates = duplicate_hashes.agg(F.sum("count")).first()[0] or 0
        members = hash_texts(
            texts.join(
                with_join_hint(candidates.select("doc"), n_candidates),
                "doc",
                "left_semi",
            )
        )
        groups = group_by_content(members).groupBy("hash")
        groups = groups.agg(
            F.min("keeper").alias("keeper"),
            F.sum("group_size").alias("group_size"),
            (F.count("*") > 1).alias("mixed"),
        )
        groups = materialize_table(groups, "copy-groups")

    results = join_salted(
        fingerprints, groups, hot_keys(groups, "hash", "group_size"), "doc", "left"
    )
    collisions = groups.filter("mixed").select("hash")
    if n_collisions := collisions.count():
        colliding_docs = hash_texts(texts).join(
            with_join_hint(collisions, n_collisions), "hash", "left_semi"
        )
        resolved = colliding_docs.join(
            group_by_content(colliding_docs).hint("merge"), ["hash", "content"]
        )
        results = results.filter("mixed IS NOT TRUE").unionByName(
            resolved, allowMissingColumns=True
        )
    singleton_defaults = {
        "keeper": F.coalesce("keeper", "doc"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return results.withColumns(singleton_defaults).withColumn(
        "kept", F.col("doc") == F.col("keeper")
    )
