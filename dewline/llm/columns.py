"""Column expressions shared by the corpus operators.

A documents table has `doc_id` and `text` columns. Null text is treated as empty. Where order
matters, documents are sorted by ascending id with nulls last, and ties are broken by a hash of
the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_text() -> Column:
    """Cast the text to binary so it can be passed to Python even if it is not valid UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def doc_key() -> Column:
    """Build the document's join and sort key. Rows with the same id and text share a key."""
    key = F.struct(F.col("doc_id").isNull(), doc_id(), F.xxhash64(text_or_empty()))
    # Match the type of a key read back from Parquet so that neither side of a join needs a cast.
    return key.cast("struct<unnumbered: boolean, doc_id: long, text_hash: long>").alias(
        "key"
    )


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return each row's `key` and the row itself, nested to avoid column name collisions.

    Spark does not prune the packed row, so two joins on `key` share one shuffle of the texts.
    """
    return docs.select(doc_key(), F.array(F.struct("*")).alias("packed"))


def packed_row() -> Column:
    """Return the row packed by `pack_with_key` as a struct."""
    return F.element_at("packed", 1)


def unpack_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Select only the fields of `struct_col`, as top-level columns."""
    return df.select(struct_col.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return an array of the integers 0 to `count` - 1, or an empty array if `count` is below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at `positions` from the array `items` in linear time."""
    return let(
        items,
        lambda array: F.transform(
            F.array_except(indices(F.size(array)), positions), lambda i: array[i]
        ),
    )
