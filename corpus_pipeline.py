"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns, including any extra ones. Empty input produces empty
output. See ``centflow.llm.documents`` for the other shared conventions.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from centflow.llm.documents import apply_clean_text
from centflow.llm.exact_dedup import drop_exact_duplicates
from centflow.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from centflow.llm.near_dedup import drop_near_duplicates
from centflow.llm.packing import pack_documents, with_checksums
from centflow.llm.quality_rules import assess_quality
from centflow.llm.queries import EPOCHS, SOURCE_WEIGHTS, VOCABULARY, read_documents
from centflow.llm.tokenizing import get_vocabulary_path
from centflow.session import build_session
from centflow.sources.scratch import new_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, and strip boilerplate from the rest."""
    return apply_clean_text(assess_quality(docs).filter("kept"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Copies share the same id."""
    return apply_mix(
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each chunk's position and token ids."""
    return with_checksums(pack_documents(docs, get_vocabulary_path(VOCABULARY)))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = new_scratch_folder(spark, name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Pack the documents of a folder into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
