"""Count tokens without a shuffle, using an Arrow UDF that encodes batches of equal byte size and returns only lengths."""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.documents import doc_id
from panelmill.llm.text import text_or_empty
from panelmill.llm.tokenization import MAX_BATCH_BYTES, Encoder, TokenizerFile
from panelmill.llm.workers import limit_arrow_batch_size, group_text_batches


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Both counts are 0 for null or empty text. Rows are counted independently, so duplicates and null ids are preserved.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_tokens = token_count(text_or_empty(), tokenizer_path)
    return limit_arrow_batch_size(docs_df).select(
        doc_id(), n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def token_count(
    text: Column, tokenizer_path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> Column:
    """Count the tokens in the full ``text``, without adding BOS, EOS or padding tokens.

    Long texts are split at safe boundaries before encoding. A text with no safe boundary is encoded whole.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_encoder = cache(lambda: Encoder(tokenizer_file))
        for chunks in group_text_batches(
            (pa.record_batch({"text": texts.fill_null("")}) for texts in batches),
            batch_bytes,
        ):
            for encoded in get_encoder().encode_chunks(
                chunk["text"] for chunk in chunks
            ):
                yield pa.array(encoded.lengths())

    return lengths(text)
