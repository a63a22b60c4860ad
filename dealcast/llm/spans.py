"""Helpers for document spans: zero-based, half-open ranges from `start` to `end`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from dealcast.llm.documents import DOCUMENT_KEY


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `ranges` into a sorted `spans` array per document."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(*(col(name).cast("int").alias(name) for name in ("start", "end")))
    return (
        ranges.select(
            *DOCUMENT_KEY, "start", "end", (col("start") > max_prev_end).alias("opens")
        )
        .withColumn("span_no", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def coalesce_spans(spans: str) -> Column:
    """Replace null `spans` from an outer join with an empty array."""
    return coalesce(spans, array())


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def with_byte_reader(
    data: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Evaluate `build_expr(read)`, where `read(start, end)` returns that byte range of `data`.

    Spark copies a binary column whenever an expression references it. Binding it to a lambda
    variable copies it only once, so a long text with many spans still takes linear time.
    """

    def apply_with_reader(bound_data: Column) -> Column:
        return build_expr(lambda start, end: bound_data.substr(start + 1, end - start))

    return transform(array(data), apply_with_reader)[0]


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each byte span of binary `data` with `replacement`. `spans` must be merged."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = with_byte_reader(
        data, lambda read: zip_with(starts, ends, read).cast("array<string>")
    )
    return array_join(gaps, replacement).cast("binary")
