"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.scratch import materialize

# In Java regexes, whitespace is the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_text(column: str = "text") -> Column:
    """Make a column safe to decode in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row, nested in a `row` struct to avoid column name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def filter_by_id(
    docs: DataFrame, key_filter: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Filter `docs` by id using `KeySet.restrict` or `KeySet.exclude`, leaving the columns unchanged."""
    return key_filter(pack_rows(docs, "doc_id"), "doc_id").select("row.*")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with few rows per key.

    The aggregate is materialized first so that Spark knows its size and can split skewed join
    partitions that are too small to be salted.
    """
    return salted_lookup_join(df, materialize(agg_df, "summary"), on, how)
