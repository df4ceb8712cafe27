"""DataFrame and column helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
_LOWERCASE_TERM_PATTERN = r"[0-9a-z\x80-\x{10FFFF}]+"

ROW_COLUMN = "row"

# By default, Parquet buffers 100 rows, however large, before checking their size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


def extract_words(text: Column | str) -> Column:
    """Split text into words without normalising them. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms, preserving their order."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_LOWERCASE_TERM_PATTERN), 0)


def text_or_empty() -> Column:
    """Cast the `text` column to string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def write_large_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write multi-megabyte rows to a new folder, using small row groups to limit task memory."""
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pack_row() -> Column:
    """Pack all columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias(ROW_COLUMN)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the `pack_row` struct and append `extra_cols`, replacing fields of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    field_names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *[F.col(ROW_COLUMN)[name].alias(name) for name in field_names], *extra_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, schema: str) -> Column:
    """Encode nested lists and dicts as a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_cumulative_offsets(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative `weight` of the preceding rows in each group.

    The first `order_by` column must be a 64-bit hash. Its leading bits range-partition each group
    into even slices, so even a skewed group is spread across all tasks and rows are shuffled once.
    The result does not depend on the number of slices.
    """
    slice_bits = (4 * get_shuffle_partitions(df)).bit_length()
    partition_keys = {
        "_group": F.struct(*by),
        "_slice": F.shiftright(order_by[0], 64 - slice_bits),
    }
    sliced = df.withColumns(partition_keys)

    def sum_preceding(value: Column, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    slice_totals = sliced.groupBy(*partition_keys).agg(F.sum(weight).alias("_total"))
    slice_offset = sum_preceding(
        F.col("_total"), Window.partitionBy("_group").orderBy("_slice")
    )
    local_offset = sum_preceding(
        weight, Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        sliced.join(
            slice_totals.select(*partition_keys, slice_offset.alias("_carry")),
            list(partition_keys),
        )
        .withColumn(output_col, F.col("_carry") + local_offset)
        .drop(*partition_keys, "_carry")
    )
