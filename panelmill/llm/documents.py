"""Helpers to read a corpus, build document keys for narrow tables, and apply keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.execution import with_join_hint
from panelmill.llm.tables import materialize_table
from panelmill.llm.text import text_or_empty
from panelmill.sources.inputs import read_input


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build the non-null join key ``doc``, equal only for rows with the same id and text. Sorts by id, nulls last."""
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"), doc_id(), text_hash
    ).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a non-null ``text`` column."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's id hashes to ``fold`` out of ``n_folds`` deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document. ``decisions`` must hold ``doc`` and ``kept`` for every row of ``docs``.

    Only dropped or duplicated document keys are joined to the texts, which avoids shuffling the texts when there are
    few such keys.
    """
    excluded_keys = (
        decisions.groupBy("doc", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    excluded_keys = materialize_table(excluded_keys.drop("count"), "dropped-documents")
    n_excluded, n_duplicated = excluded_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    rows = keyed_rows(docs)
    kept_rows = rows.join(with_join_hint(excluded_keys, n_excluded), "doc", "left_anti")
    if n_duplicated:
        duplicates = rows.join(
            with_join_hint(excluded_keys.filter("kept"), n_duplicated),
            "doc",
            "left_semi",
        )
        kept_rows = kept_rows.unionByName(
            duplicates.groupBy("doc").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return kept_rows.select("row.*")
