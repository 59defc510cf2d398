"""Input contract for corpus operators: rows with an integer ``doc_id`` and a ``text`` column.

These rules apply to all operators:

- Null text is treated as an empty string. Text is never truncated.
- IDs may be duplicated or null. Rows with the same ID and text are duplicates of one document;
  rows that differ in either are distinct documents. Null IDs sort last when breaking ties.
- Other columns are never accidentally read or overwritten, regardless of their names. Operators
  that pass them through do so in a ``document`` struct containing the original input row.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.operators.joins import find_hot_keys, salted_join

DOC_KEY_TYPE = "struct<id: bigint, content: bigint>"

_NARROW_ROWS_PER_FILE = 100_000


def with_doc_key(docs: DataFrame, **derived: Column) -> DataFrame:
    """Select ``doc_id``, ``text``, ``doc_key``, ``document`` and the ``derived`` columns.

    ``doc_key`` is a non-null join key for matching results to their input rows. It contains the
    ``id`` and a ``content`` hash of the text and the derived columns.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content_hash = F.xxhash64(text, *derived.values())
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct(doc_id, content_hash).cast(DOC_KEY_TYPE).alias("doc_key"),
        F.struct("*").alias("document"),
        *(column.alias(name) for name, column in derived.items()),
    )


def join_results(
    keyed_docs: DataFrame, results: DataFrame, *columns: Column
) -> DataFrame:
    """Left join documents to ``results``, keeping ``doc_id``, ``document`` and ``columns``.

    Expects at most one result per ``doc_key``; unmatched rows get nulls. Skewed IDs, including
    null, are salted.
    """
    id_key = F.struct(F.col("doc_key.id")).alias("own_id")
    hot_keys = find_hot_keys(
        keyed_docs.select(F.struct("doc_id").alias("own_id")), ["own_id"]
    )
    left_df = keyed_docs.select("doc_key", "doc_id", "document", *columns)
    if not hot_keys:
        return left_df.join(results, "doc_key", "left")
    right_df = results.select("*", id_key).withColumnRenamed("doc_key", "result_key")
    same_document = F.col("doc_key") == F.col("result_key")
    return salted_join(
        left_df.select("*", id_key),
        right_df,
        ["own_id"],
        "left",
        hot_keys,
        same_document,
    )


def apply_clean_text(results: DataFrame) -> DataFrame:
    """Restore the input rows from an operator's results, replacing ``text`` with ``clean_text``.

    ``n_chars`` is recomputed if present. Rows whose text did not change are returned unmodified.
    """
    document = F.col("document")
    clean_text = F.col("clean_text")
    doc_schema = results.schema["document"].dataType
    updated = document.withField("text", clean_text)
    if "n_chars" in doc_schema.names:
        updated = updated.withField(
            "n_chars", F.length(clean_text).cast(doc_schema["n_chars"].dataType)
        )
    text_changed = clean_text != document["text"]
    return results.select(
        F.inline(F.array(F.when(text_changed, updated).otherwise(document)))
    )


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame to a partition count sized for at most ``max_rows`` rows."""
    return df.coalesce(max_rows // _NARROW_ROWS_PER_FILE + 1)
