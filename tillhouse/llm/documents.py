"""Document keys, and helpers for looking up a subset of documents without shuffling the full corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillhouse.operators.bloom import might_contain

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def compute_doc_key(prefix: str = "") -> Column:
    """Build a join key from the document id and text hash. It is null-safe, as structs treat null fields as equal."""
    doc_id = col(f"{prefix}doc_id").cast("long")
    return struct(
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty(f"{prefix}text")).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.select(compute_doc_key().alias("doc"), text_or_empty().alias("text"))


def stored_doc_key() -> Column:
    """Rebuild the document key from existing ``doc_id`` and ``text_hash`` columns."""
    return struct("doc_id", "text_hash")


def pack_columns(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest all columns in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(compute_doc_key().alias("doc"), struct("*").alias("row"))


def unpack_columns(packed_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Reverse :func:`pack_columns`. ``extra_columns`` replace columns of the same name, or are appended."""
    names = packed_df.schema["row"].dataType.names
    columns = [
        extra_columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *columns, *(column.alias(name) for name, column in extra_columns.items())
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str = "doc"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    The Bloom filter is sized by the row count of ``keys_df``, which should be materialized. The first result holds
    every match plus a few false positives, so an exact join must follow. That join then shuffles only those rows.
    """
    may_match = might_contain(keys_df.select(key), col(key), keys_df.count())
    return df.where(may_match), df.where(~may_match)
