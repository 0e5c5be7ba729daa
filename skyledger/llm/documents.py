"""Helpers for reading documents and joining results to them without column name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOCUMENT_KEY_DDL = f"document {_KEY_TYPE}"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a join key that only exact duplicates share, even when IDs are null or repeated.

    Spark compares struct fields null-safely. The cast matches the type the key has when read back
    from a table, so a join with such a table can reuse an existing partitioning.
    """
    return struct("doc_id", xxhash64("text")).cast(_KEY_TYPE)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the `document` key and `text` of each row."""
    return documents.select(document_key().alias("document"), col("text").alias("text"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def prevent_pushdown(expensive_col: Column) -> Column:
    """Block predicate pushdown past a column, which would make Spark evaluate it again."""
    return explode(array(expensive_col))


def serialize_other_columns(*excluded: str) -> Column:
    """Serialize all columns except `excluded` to one string, regardless of name or type."""
    return struct("*").dropFields(*excluded).cast("string")


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `document` key, to `documents`."""
    key_col = unique_column_name(documents, "key")
    result_col = unique_column_name(documents, "found")
    value_cols = [name for name in results.columns if name != "document"]
    packed = results.select(
        col("document").alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return with_struct_fields(joined, col(result_col)).drop(key_col, result_col)


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge the `start`-`end` word ranges of each `document` into a sorted array of disjoint spans.

    Ends are exclusive. The size of a document's array is bounded by the length of its text.
    """
    distinct_spans = collect_set(struct("start", "end"))
    sorted_bounds = spans.groupBy("document").agg(
        sort_array(distinct_spans["start"]).alias("starts"),
        sort_array(distinct_spans["end"]).alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs where a start exceeds the prior end.
    starts = expr("filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1))")
    ends = expr(
        "filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1))"
    )
    return sorted_bounds.select(
        "document", arrays_zip(starts, ends).cast(SPANS_TYPE).alias(output_col)
    )


def count_span_words(spans_col: str) -> Column:
    """Count the words covered by an array of disjoint spans."""
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
