"""Packs documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions. The
Hilbert curve through these gives every document one key, so that documents
with close keys have similar words. Documents are sorted by it over the whole
corpus and cut into full sequences in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.staging import stored
from panelspark.llm.token_files import pack, unpack
from panelspark.llm.tokens import encoder

#: Size of the hashed vectors, dimensions of the curve and bits of each: the key has 40 bits.
BUCKETS, DIMENSIONS, BITS = 1024, 4, 10
#: Range of the projected values that is divided into 2**BITS steps.
REACH = 4.0

#: Documents whose ids a task holds at once.
DOCUMENTS = 1000

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer points, one in each row, with ``bits`` bits a coordinate."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of the cells, from the largest down
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """The curve's key for each array of token ids; one without ids has that of the origin."""
    directions = np.random.default_rng(20_04).standard_normal((BUCKETS, DIMENSIONS))
    places = np.zeros((len(documents), DIMENSIONS))
    for place, ids in zip(places, documents, strict=True):
        if len(ids):
            weights = np.sqrt(np.bincount(ids.astype(np.int64) * 2_654_435_761 % (1 << 32) * BUCKETS >> 32, minlength=BUCKETS))
            place[:] = weights @ directions / np.linalg.norm(weights)
    steps = np.clip((places + REACH) * ((1 << BITS) / (2 * REACH)), 0, (1 << BITS) - 1)
    return hilbert_keys(steps.astype(np.int64), BITS)


def cut_sequences(documents: Iterator[tuple[int, np.ndarray]], length: int) -> Iterator[tuple]:
    """Pieces that fill sequences of ``length`` ids: document, its own start and size, sequence, offset and ids.

    The last, unfilled sequence is cut into ones whose lengths are powers of two, so nothing is padded.
    """
    sequence, filled, last = 0, 0, []
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            part = ids[start : start + length - filled]
            last.append((doc_id, start, len(ids), part))
            start, filled = start + len(part), filled + len(part)
            if filled == length:
                yield from _placed(last, sequence, length)
                sequence, filled, last = sequence + 1, 0, []
    while filled:
        size = 1 << (filled.bit_length() - 1)
        held, now, later = 0, [], []
        for doc_id, start, total, part in last:
            own, rest = part[: max(0, size - held)], part[max(0, size - held) :]
            held += len(own)
            if len(own):
                now.append((doc_id, start, total, own))
            if len(rest):
                later.append((doc_id, start + len(own), total, rest))
        yield from _placed(now, sequence, size)
        sequence, filled, last = sequence + 1, filled - size, later


def _placed(parts: list[tuple], sequence: int, length: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, total, ids in parts:
        yield doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()
        offset += len(ids)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` ids.

    A document is the ids of its ``text``, then ``end_id``; a null text counts
    as empty. Every id lies in one piece. ``sequence_id`` and ``offset`` say
    where a piece goes; ``start``, ``length`` and ``doc_tokens`` say which part
    of its document it is; ``ids`` holds unsigned 32-bit little-endian
    integers. Rows that share a doc_id are packed each on its own. Other
    columns are ignored. An empty table has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        width = max(encode.size - 1, end_id).bit_length()
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, len(b), DOCUMENTS)):
            ids = [np.append(x, np.uint32(end_id)) for x in encode.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve_keys(ids)), pa.array([len(x) for x in ids], pa.int64()), pa.array([width] * len(ids), pa.int32()), pa.array([pack(x, width) for x in ids], pa.binary())],
                names=["doc_id", "curve", "n_tokens", "width", "bits"],
            )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all texts are encoded, and the worker may still hold the tables for it
        first = TaskContext.get().partitionId() << 40
        rows, size = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*rows, strict=True))
            columns[4] = [first + x for x in columns[4]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        documents = (
            (doc_id, unpack(bits, width, 0, n))
            for b in batches
            for doc_id, n, width, bits in zip(*(b.column(c).to_pylist() for c in ("doc_id", "n_tokens", "width", "bits")), strict=True)
        )
        for row in cut_sequences(documents, length):
            rows.append(row)
            size += row[2]
            if size >= 1 << 20:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, curve long, n_tokens long, width int, bits binary")
    # doc_id after the key: many equal documents needn't end in one task.
    along = stored(ids, "encoded").repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "bits")
    return along.mapInArrow(pieces, PIECE_SCHEMA)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids, in order, as 32-bit little-endian integers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's ids
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda x, p: F.concat(x, p["ids"])).alias("ids"))
