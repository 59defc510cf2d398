"""Run each corpus operator with production settings on a folder containing ``documents.parquet``.

The queries return reports with counts and digests instead of full texts and token ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.llm import personal_data, secret_scan
from centflow.llm.exact_dedup import find_exact_duplicates
from centflow.llm.license_scan import scan_licenses
from centflow.llm.line_dedup import dedup_lines
from centflow.llm.mixing import assign_cyclic_weights, plan_mix
from centflow.llm.near_dedup import find_near_duplicates
from centflow.llm.packing import pack_documents, with_checksums
from centflow.llm.quality_classifier import train
from centflow.llm.quality_rules import assess_quality
from centflow.llm.spans import Detector, format_spans
from centflow.llm.tokenizing import get_vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, which has ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and ``kept`` flag."""
    return assess_quality(read_documents(spark, folder)).drop("clean_text", "document")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license mention positions, labels and highest notice similarity."""
    base_labels = F.sort_array(F.array_distinct("mentions.label"))
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        F.concat_ws(",", base_labels).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_documents(
        read_documents(spark, folder), get_vocabulary_path(VOCABULARY)
    )
    return with_checksums(pieces).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, folder)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's score by a classifier of ``labels.parquet``, with a third held out."""
    docs = read_documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scored = train(docs, labels.selectExpr("doc_id", "quality AS label")).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    deduplicated = dedup_lines(read_documents(spark, folder))
    kept_sha256 = F.sha2("clean_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans of personal data and of terms that could re-identify it."""
    sanitised = personal_data.sanitise(read_documents(spark, folder))
    all_spans = F.concat(
        "entities", F.transform("terms", lambda span: span.dropFields("replacement"))
    )
    return _build_span_report(
        sanitised, personal_data.DETECTORS, F.col("entities"), all_spans
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans of known secret patterns and random-looking tokens."""
    scanned = secret_scan.scan_secrets(read_documents(spark, folder))
    detector_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return _build_span_report(
        scanned, secret_scan.DETECTORS, detector_spans, F.col("spans")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = find_near_duplicates(read_documents(spark, folder))
    return grouped.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _build_span_report(
    rows: DataFrame,
    detectors: Sequence[Detector],
    detector_spans: Column,
    all_spans: Column,
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(detector_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return rows.select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in detectors
        ),
        F.sha2(format_spans(detector_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )
