"""Document keys, and helpers for joining per-document results back to the input rows.

A document has a composite key of ``doc_id`` and a hash of ``text``. Rows that match on both are the
same document, while rows that share only an id are distinct. Keys sort by id, with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from jamcast.operators.joins import broadcast_if_small
from jamcast.storage.scratch import MeasuredFrame

KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build the composite document key from the ``doc_id`` and ``text`` columns."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text").alias("text_hash")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash
    ).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and ``text`` of each row."""
    return docs.select(document_key(), "text")


def join_texts(docs: DataFrame, keys: MeasuredFrame) -> DataFrame:
    """Join the document ``text`` onto ``keys``, which must be unique by ``key``."""
    return (
        select_keyed_texts(docs)
        .join(broadcast_if_small(keys), "key")
        .dropDuplicates(["key"])
    )


def join_results(docs: DataFrame, results: MeasuredFrame) -> DataFrame:
    """Left join the documents to ``results`` on ``key``.

    The input columns are nested in a ``row`` struct to avoid column name collisions.
    """
    return docs.select(struct("*").alias("row"), document_key()).join(
        broadcast_if_small(results), "key", "left"
    )


def flatten_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, overwriting fields with the same name."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            fields
            | {name: column.alias(name) for name, column in extra_columns.items()}
        ).values()
    )
