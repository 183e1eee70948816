"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "doc row count hash size salt shard block draw line words kept score set removed_lines a.b".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "Ünïcödé İ ΟΔΟΣ 日本語 😀 no break line é \x00 <|endoftext|> it's"),
    (904, "the very same row, given twice"),
    (904, "the very same row, given twice"),
    (905, "one id with a first text"),
    (905, "one id with a second text"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "word"),
    (2**63 - 1, "x" * 5000),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, None)[:3] for row in rows],
    )
    return docs_df.repartition(partitions).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5000, line_words: int | None = None
) -> str:
    rng = random.Random(seed)
    words = [make_synthetic_word(rng.randrange(vocabulary)) for _ in range(n_words)]
    step = line_words or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_synthetic_word(number: int) -> str:
    syllables = "ba de fi go ku la me ni po ru".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def lowered(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sorted like :func:`tests.support.values`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def uses_only_efficient_operators(plans: Iterable[str]) -> bool:
    return not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
