"""Shared helpers for building document keys and attaching operator results to input rows.

A document table has an integer `doc_id` and a `text`. These rules apply to every operator:

- Rows with the same id and text count as one document, and all receive the same result.
- Rows that share only an id are different documents, ordered by a hash of their text.
- Null ids sort last.
- Other columns are never read. If an operator returns its input rows, those columns pass through,
  and a result column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, xxhash64

from dealcast.operators.keyed import broadcast_if_small
from dealcast.runtime import materialize, repartition_for_parallelism

DOCUMENT_KEY = ["place", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def key_columns() -> list[Column]:
    """Return the two non-null `DOCUMENT_KEY` columns used to identify and sort documents."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("place"),
        xxhash64(doc_id, "text").alias("digest"),
    ]


def compact_key_columns(docs: DataFrame) -> list[Column]:
    """Return `key_columns` optimized for shuffling many rows per document.

    Triggers a Spark job to check for duplicate ids. If ids are unique, the digest is unnecessary
    and is replaced with a constant, which compresses to almost nothing.
    """
    id_key, digest = key_columns()
    if docs.groupBy(id_key).count().filter("count > 1").isEmpty():
        digest = lit(0).cast("long").alias("digest")
    return [id_key, digest]


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    Each batch has several copies outside the executor heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition `df` so that a Python UDF uses all cores."""
    limit_arrow_batches(df.sparkSession)
    return repartition_for_parallelism(df)


def wrap_rows(df: DataFrame, *helper_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions with `helper_columns`."""
    return df.select(struct("*").alias("row"), *helper_columns)


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows`. Each of `results` replaces the column of the same name or is appended."""
    names = wrapped_df.schema["row"].dataType.names
    columns = [results.pop(name.lower(), col("row")[name]) for name in names]
    # Rename after the select: an alias inside it could shadow a helper column used by a result.
    return wrapped_df.select(*columns, *results.values()).toDF(*names, *results)


def materialize_join_side(df: DataFrame, array_column: str | None = None) -> DataFrame:
    """Materialize a numeric table and broadcast it if small, to avoid shuffling the texts.

    `array_column` names its only variable-length column, an array of numbers or small structs.
    """
    materialized_df = materialize(df)
    row_weight = 1 + size(array_column) if array_column else lit(1)
    return broadcast_if_small(
        materialized_df,
        _ROW_BYTES * (materialized_df.agg(F.sum(row_weight)).first()[0] or 0),
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the documents whose `DOCUMENT_KEY` is in `excluded_docs`."""
    return unwrap_rows(
        wrap_rows(docs, *key_columns()).join(
            materialize_join_side(excluded_docs.select(DOCUMENT_KEY)),
            DOCUMENT_KEY,
            "anti",
        )
    )
