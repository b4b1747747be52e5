"""Token ids of a corpus in bit-packed files.

Every id takes the least number of bits that holds the vocabulary. A file set
is a Parquet folder in which a row is one *block*: whole documents, back to
back, with the offset of each. Any document, or any slice of one, is found by
arithmetic and unpacked by numpy without touching the rest. Parquet keeps the
blocks readable from every store Spark knows, commits them as one, and skips
blocks by their range of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tokens import encoder

BLOCK_SCHEMA = """shard int, first_id long, last_id long, start long, n_tokens long, width int,
                  doc_ids array<long>, offsets array<long>, bits binary"""
DOCUMENT_SCHEMA = "doc_id long, shard int, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as little-endian integers of ``width`` bits without gaps."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :width], bitorder="little").tobytes()


def unpack(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block, reading only their bytes."""
    first, last = start * width // 8, -(-stop * width // 8)
    part = np.frombuffer(bits, np.uint8, last - first, first)
    octets = np.zeros((stop - start, 4), np.uint8)
    if width % 8 == 0:
        octets[:, : width // 8] = part.reshape(-1, width // 8)
        return octets.view("<u4").ravel()
    skip = start * width % 8
    flat = np.unpackbits(part, bitorder="little")[skip : skip + (stop - start) * width]
    packed = np.packbits(flat.reshape(-1, width), axis=1, bitorder="little")
    octets[:, : packed.shape[1]] = packed
    return octets.view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, block_tokens: int = 1 << 18) -> None:
    """Encodes the ``text`` of every row and writes all ids to ``path``, in ascending order of ``doc_id``.

    ``end_id`` follows each document. A null text counts as empty, so it has
    the end id alone. A null doc_id comes first. Rows that share a doc_id stay
    separate documents, in the order of their texts. A block is closed once it
    holds ``block_tokens`` ids; a longer document has a block of its own size.
    Other columns are ignored. An empty table gives files without blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        width = max(encode.size - 1, end_id).bit_length()
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids, parts, offsets, size = [], [], [0], 0

        def block() -> pa.RecordBatch:
            known = [x for x in doc_ids if x is not None]
            row = [shard, min(known, default=None), max(known, default=None), start, size, width, doc_ids, offsets[:-1], pack(np.concatenate(parts), width)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_BLOCK, strict=True)], schema=_ARROW_BLOCK)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for key, ids in zip(keys, encode.encode(texts), strict=True):
                doc_ids.append(key)
                parts += [ids, np.array([end_id], np.uint32)]
                size += len(ids) + 1
                offsets.append(size)
                if size >= block_tokens:
                    yield block()
                    start += size
                    doc_ids, parts, offsets, size = [], [], [0], 0
        if doc_ids:
            yield block()

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


_ARROW_BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("bits", pa.binary()),
    ]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it. ``ids`` holds unsigned
    32-bit little-endian integers, as ``numpy.frombuffer`` reads them.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each file written, so a single task can add them up.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = [*row["offsets"], row["n_tokens"]]
                ids = unpack(row["bits"], row["width"], 0, row["n_tokens"])
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["shard"]] * len(row["doc_ids"]), pa.int32()),
                    pa.array([row["start"] + x for x in bounds[:-1]], pa.int64()),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shard", "start", "n_tokens", "ids"])

    return (
        blocks.mapInArrow(documents, DOCUMENT_SCHEMA)
        .join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
    )


def read_slice(spark: SparkSession, path: str, doc_id: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document, from the one block that holds it."""
    block = spark.read.schema(BLOCK_SCHEMA).parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    row = block.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).first()
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    first = row.offsets[at]
    end = row.offsets[at + 1] if at + 1 < len(row.offsets) else row.n_tokens
    return unpack(row.bits, row.width, first + start, min(first + stop, end))
