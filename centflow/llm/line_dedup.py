"""Incremental line deduplication across documents, using sorted runs of line hashes.

Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters. A normalized line
of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
only in the first document, ordered by earliest batch and then by largest id.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centflow.llm.documents import DOC_KEY_TYPE, with_doc_key, join_results
from centflow.llm.expressions import (
    WHITESPACE_CHARS,
    ascii_lower,
    split_lines,
    remove_lines,
)
from centflow.llm.sorted_runs import SortedRuns
from centflow.sources.scratch import new_scratch_folder, scratch_scope, stage

_RUN_SCHEMA = f"line_hash binary, doc_key {DOC_KEY_TYPE}, line_nos array<int>, batch int, place int"


class LineIndex:
    """Inverted index from each line to the first ``min_documents`` documents that contain it.

    The index is stored under ``path``. Reopen it with the same thresholds to add more batches.
    Adding a batch twice does not affect results, so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 20,
        min_documents: int = 3,
        runs_per_level: int = 3,
    ):
        self._min_chars = min_chars
        self._min_documents = min_documents
        self.runs = SortedRuns(
            spark, path, _RUN_SCHEMA, "line_hash", self._merged, runs_per_level
        )

    def holders(self, docs: DataFrame) -> DataFrame:
        """Build postings for ``add``: one per document and line of at least ``min_chars``."""
        lines = with_doc_key(docs).select(
            "doc_key", F.inline(self._long_lines(F.col("text")))
        )
        line_hash = F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
        return lines.groupBy(line_hash, "doc_key").agg(
            F.collect_set("line_no").alias("line_nos")
        )

    def unsettled(self, postings: DataFrame) -> DataFrame:
        """Return a batch's first postings per line, skipping lines a run has at the threshold."""
        batch = self._first_holders(
            postings.withColumn("batch", F.lit(self.runs.batches))
        )
        return self.runs.anti_join(batch, F.col("place") == self._min_documents)

    def add(self, postings: DataFrame) -> None:
        """Index the next batch. Postings excluded by the anti join are dropped permanently."""
        self.runs.add(self.unsettled(postings))

    def trim(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from documents that have already been indexed.

        A line of at least ``min_chars`` is kept only if the index retains it for that document.
        Returns ``doc_id``, ``n_lines``, ``n_dropped``, ``clean_text`` and ``document`` per row.
        """
        doc_count = F.max("place").over(Window.partitionBy("line_hash"))
        retained_lines = (
            self.runs.read()
            .withColumn("holder_count", doc_count)
            .filter(f"place = 1 OR holder_count < {self._min_documents}")
            .groupBy("doc_key")
            .agg(F.flatten(F.collect_list("line_nos")).alias("granted"))
        )
        rows = join_results(with_doc_key(docs), retained_lines)
        text = F.coalesce("document.text", F.lit(""))
        long_line_nos = self._long_lines(text)["line_no"]
        dropped_line_nos = F.array_except(
            long_line_nos, F.coalesce("granted", F.array())
        )
        return rows.withColumn("dropped", dropped_line_nos).select(
            "doc_id",
            F.size(split_lines(text)).cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
            remove_lines(text, F.col("dropped")).alias("clean_text"),
            "document",
        )

    def _long_lines(self, text: Column) -> Column:
        def trim_line(line: Column, line_no: Column) -> Column:
            trimmed = F.btrim(line, F.lit(WHITESPACE_CHARS))
            return F.struct(line_no.alias("line_no"), trimmed.alias("line"))

        lines = F.transform(split_lines(text), trim_line)
        return F.filter(lines, lambda x: F.length(x["line"]) >= self._min_chars)

    def _first_holders(self, postings: DataFrame) -> DataFrame:
        """Keep the first ``min_documents`` postings for each line.

        Spark also applies this limit before the shuffle, so even a line in every document is cheap.
        """
        rank_window = Window.partitionBy("line_hash").orderBy(
            "batch", F.desc("doc_key")
        )
        ranked = postings.withColumn("place", F.row_number().over(rank_window))
        return ranked.filter(F.col("place") <= self._min_documents)

    def _merged(self, postings: DataFrame) -> DataFrame:
        min_batch = F.min("batch").over(Window.partitionBy("line_hash", "doc_key"))
        deduped = (
            postings.withColumn("earliest", min_batch)
            .filter("batch = earliest")
            .drop("earliest")
        )
        return self._first_holders(deduped)


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate shared lines across a corpus, keeping each in the document with the largest id.

    The corpus is added to a new ``LineIndex`` in ``batches`` descending id ranges; the batch count
    does not affect the result. The output schema matches ``LineIndex.trim``. The document that
    retains a line keeps all its occurrences. Null or empty text is treated as one empty line, which
    is kept. Duplicate rows count as one document and get the same result.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, new_scratch_folder(spark, "lines").path, min_chars, min_documents
    )
    with scratch_scope():
        postings = stage(index.holders(docs)).rows
        for batch_filter in _descending_range_filters(
            postings, F.col("doc_key.id"), batches
        ):
            index.add(postings.filter(batch_filter))
    return index.trim(docs)


def _descending_range_filters(
    df: DataFrame, value: Column, num_ranges: int
) -> Iterator[Column]:
    """Yield predicates that split rows into roughly equal ranges, descending with nulls last."""
    percentiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = df.agg(F.percentile_approx(value, percentiles)).first()[0] or []
    bounds = sorted(set(quantiles[:-1]), reverse=True)
    for upper, lower in pairwise([None, *bounds, None]):
        within_upper = F.lit(True) if upper is None else value <= upper
        yield (
            within_upper | value.isNull()
            if lower is None
            else within_upper & (value > lower)
        )
