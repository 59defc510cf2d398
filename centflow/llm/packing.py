"""Hierarchical packing of documents into training sequences of several context sizes."""

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key
from centflow.llm.expressions import bind
from centflow.llm.tier_packing import fill_windows, group_into_steps
from centflow.llm.tokenizing import ID_BYTES, tokenize
from centflow.operators.joins import find_hot_keys
from centflow.session import get_shuffle_partitions

# Approximate per-row memory overhead in a task, in equivalent bytes of text.
_ROW_OVERHEAD_BYTES = 128
_CHUNK_COLUMNS = ("doc_id", "start", "doc_tokens", "ids")
_PLACEMENT_COLUMNS = ("chunk", "skip", "length", "sequence", "offset", "window", "step")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    eos_id: int = 0,
    step_tokens: int = 8192,
    shard_bytes: int = 8 << 20,
    num_layers: int = 2,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and pack every token into exactly one sequence.

    Documents are split into chunks no longer than the largest tier. One shuffle hash-partitions the
    chunks into shards of about ``shard_bytes`` of text, so no source, document or set of duplicates
    can cause skew. Within a shard, duplicate rows are assigned round-robin to ``num_layers`` layers,
    so up to that many copies never repeat tokens within a step. ``tier_packing`` fills each layer's
    windows, at most one of which is padded. A shard without duplicates uses a single layer.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids`` encoded as in ``tokenize``, its ``offset`` in ``sequence_id``, and
    that sequence's ``window`` size and ``step_id``. Sequence and step ids are unique but not
    consecutive.

    Null or empty text yields only the EOS token. Duplicate rows are all packed under the same id.
    Chunks of equal length are processed in id order.
    """
    if num_layers < 1:
        raise ValueError("a shard needs at least one layer")
    tiers = sorted(set(tiers))
    rows = with_doc_key(docs).select("doc_id", "text")
    total_bytes = (
        rows.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_shards = total_bytes // shard_bytes + 1
    tokenized = tokenize(_salt_hot_ids(rows), tokenizer_path, eos_id)
    chunks = tokenized.select(
        "doc_id", "salt", F.inline(_split_into_chunks(F.col("ids"), tiers[-1]))
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "salt", "start", "ids"), F.lit(num_shards)
    ).cast("int")
    sharded = chunks.withColumn("shard", shard).drop("salt")

    def pack_shard(shard_chunks: pa.Table) -> pa.Table:
        return _place_chunks(shard_chunks, tiers, step_tokens, num_layers)

    placement_ddl = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    num_partitions = min(num_shards, get_shuffle_partitions(docs.sparkSession))
    by_shard = sharded.repartitionById(num_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        pack_shard, f"{sharded.schema.toDDL()}, {placement_ddl}"
    ).selectExpr(
        "doc_id",
        "start + skip AS start",
        "length",
        "doc_tokens",
        "shiftleft(bigint(shard), 32) + sequence AS sequence_id",
        "offset",
        "window",
        "shiftleft(bigint(shard), 32) + step AS step_id",
        f"substring(ids, int({ID_BYTES} * skip + 1), int({ID_BYTES} * length)) AS ids",
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify each segment."""
    key_cols = ("doc_id", "start", "length")
    return segments.select(
        *key_cols, F.crc32("ids").alias("ids_crc32"), *segments.drop(*key_cols).columns
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row per training sequence.

    Returns ``step_id``, ``sequence_id``, ``window``, the segment ``lengths`` for the attention
    mask, and ``ids`` padded to the window size with token id 0.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, (ID_BYTES * F.col("window")).cast("int"), F.lit(b"\0")
    )
    sequences = segments.groupBy("step_id", "sequence_id", "window").agg(
        sorted_segments
    )
    return sequences.withColumns(
        {"lengths": F.col("pieces.length"), "ids": padded}
    ).drop("pieces")


def _salt_hot_ids(df: DataFrame) -> DataFrame:
    """Add a ``salt`` column that spreads rows with a hot ``doc_id`` across shards."""
    hot_keys = find_hot_keys(df, ["doc_id"])
    if not hot_keys:
        return df.withColumn("salt", F.lit(0))
    # Sort so that salts are deterministic across task retries.
    salt = F.when(hot_keys.include(["doc_id"]), F.monotonically_increasing_id())
    return df.sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn(
        "salt", salt
    )


def _split_into_chunks(ids: Column, max_tokens: int) -> Column:
    """Split token ids into (``doc_tokens``, ``start``, ``ids``) chunks of up to ``max_tokens``."""

    def build_chunks(token_ids: Column) -> Column:
        num_tokens = (F.length(token_ids) / ID_BYTES).cast("int")
        return F.transform(
            F.sequence(F.lit(0), num_tokens - 1, F.lit(max_tokens)),
            lambda start: F.struct(
                num_tokens.cast("long").alias("doc_tokens"),
                start.cast("long").alias("start"),
                F.substring(
                    token_ids, ID_BYTES * start + 1, F.lit(ID_BYTES * max_tokens)
                ).alias("ids"),
            ),
        )

    return bind(ids, build_chunks)


def _assign_layers(chunks: pa.Table, num_layers: int) -> list[list[int]]:
    """Return row indices per layer, assigning duplicates round-robin. ``chunks`` must be sorted."""
    rows = enumerate(zip(*(chunks[name] for name in _CHUNK_COLUMNS)))
    rows_by_layer: list[list[int]] = [[] for _ in range(num_layers)]
    for _, duplicates in groupby(rows, key=lambda indexed_row: indexed_row[1]):
        for occurrence, (row_index, _) in enumerate(duplicates):
            rows_by_layer[occurrence % num_layers].append(row_index)
    return rows_by_layer


def _place_chunks(
    chunks: pa.Table, tiers: Sequence[int], step_tokens: int, num_layers: int
) -> pa.Table:
    """Pack a shard's chunks, returning one row per segment with ``_PLACEMENT_COLUMNS`` appended."""
    chunks = chunks.sort_by([(name, "ascending") for name in _CHUNK_COLUMNS])
    lengths = pc.binary_length(chunks["ids"]).to_numpy() // ID_BYTES
    steps = (
        (rows, group)
        for rows in _assign_layers(chunks, num_layers)
        for group in group_into_steps(
            fill_windows(lengths[rows].tolist(), tiers), step_tokens
        )
    )
    windows = (
        (step, rows, window)
        for step, (rows, group) in enumerate(steps)
        for window in group
    )
    segments = []
    for sequence, (step, rows, window) in enumerate(windows):
        offset = 0
        for length, chunk, chunk_offset in window.stretches:
            segments.append(
                (rows[chunk], chunk_offset, length, sequence, offset, window.size, step)
            )
            offset += length
    columns = dict(zip(_PLACEMENT_COLUMNS, map(pa.array, zip(*segments))))
    packed = chunks.take(columns["chunk"])
    for name, values in columns.items():
        packed = packed.append_column(name, values)
    return packed
