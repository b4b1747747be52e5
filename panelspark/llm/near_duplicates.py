"""Near-duplicate documents by SimHash, through a Gray-order hierarchical index.

Fingerprints are filed below *upper nodes*, each of which stands for the bits
that its members share: the 64 bits form eight octets, and for every choice of
octets that may differ, equal values of the others make a node. Two
fingerprints within the wanted distance meet in at least one node. Below it,
members are sorted by Gray rank, which keeps close ones together, and cut into
runs. A run also has a pattern of the bits its members share. Two runs are
compared only if their patterns don't already differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.components import connected
from panelspark.llm.simhash import fingerprint
from panelspark.llm.staging import stored

#: Fingerprints in a run of the index.
RUN = 16
#: Code pairs that are compared at once.
AT_ONCE = 1 << 14


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words, or of all words if there are fewer."""
    split = (text or "").encode("utf-8", "replace").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    joined, n = b" ".join(split), max(1, len(split) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1)
    starts = np.append(0, ends[:-1])[:n].tolist()
    ends = (ends[min(words, len(split)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)), np.uint64, n)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint of every row; a text without words, or a null one, has fingerprint 0."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(shingle_hashes(t.as_py(), words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """The place of a code in Gray order: each bit is the parity of the bits from the top down to it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _upper_nodes(code: Column, distance: int) -> Column:
    """The nodes of a code: one for every choice of ``distance`` octets that may differ."""
    nodes = []
    for free in combinations(range(8), distance):
        mask = sum(0xFF << 8 * octet for octet in range(8) if octet not in free)
        shared = code.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))
        nodes.append(F.xxhash64(F.lit(len(nodes)), shared))
    return F.array(*nodes)


def close_pairs(node: np.ndarray, code: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of codes of one node that differ in at most ``distance`` bits; codes come sorted by node and Gray rank."""
    new = np.append(True, node[1:] != node[:-1])
    within = np.arange(len(node)) - np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))
    first = np.flatnonzero(within % RUN == 0)
    size = np.diff(np.append(first, len(node)))
    varied = np.bitwise_or.reduceat(code ^ np.repeat(code[first], size), first)
    pattern, fixed, of = code[first], ~varied, node[first]
    inner = np.arange(RUN)
    for lag in range(len(first)):
        a = np.flatnonzero(of[: len(of) - lag] == of[lag:])
        if not len(a):
            break  # nodes are contiguous, so no runs further apart share one
        b = a + lag
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & fixed[a] & fixed[b]) <= distance
        a, b = a[near], b[near]
        for i in range(0, len(a), AT_ONCE):
            x, y = a[i : i + AT_ONCE, None], b[i : i + AT_ONCE, None]
            left, right = np.minimum(first[x] + inner, len(code) - 1), np.minimum(first[y] + inner, len(code) - 1)
            close = np.bitwise_count(code[left][:, :, None] ^ code[right][:, None, :]) <= distance
            close &= (inner < size[x])[:, :, None] & (inner < size[y])[:, None, :]
            pair, p, q = np.nonzero(close)
            yield left[pair, p], right[pair, q]


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of a and b; ``parent`` leads each place to the least of its group."""
    while True:
        x, y = parent[a], parent[b]
        differ = x != y
        if not differ.any():
            return parent
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def _links(distance: int):
    """For mapInArrow over (node, code, vertex), sorted by node and Gray rank: links that connect what is close in each node."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3

        def linked(node: np.ndarray, code: np.ndarray, vertex: np.ndarray) -> pa.RecordBatch:
            same = node[1:] == node[:-1]
            several = np.append(same, False) | np.append(False, same)
            node, code, vertex = node[several], code[several].view(np.uint64), vertex[several]
            group = np.arange(len(node))
            if len(node):
                for a, b in close_pairs(node, code, distance):
                    group = _joined(group, a, b)
            moved = group != np.arange(len(group))
            return pa.RecordBatch.from_arrays([pa.array(vertex[moved]), pa.array(vertex[group[moved]])], names=["a", "b"])

        for batch in batches:
            # A node that the batch may cut in two waits for the next one.
            columns = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns, strict=True)]
            whole = int(np.argmax(columns[0] == columns[0][-1])) if len(columns[0]) else 0
            kept = [c[whole:] for c in columns]
            if whole:
                yield linked(*(c[:whole] for c in columns))
        if len(kept[0]):
            yield linked(*kept)

    return each


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Every row's fingerprint and component: doc_id, fingerprint and component_id.

    Fingerprints of shingles of ``words`` words link if they differ in at most
    ``distance`` bits. ``component_id`` is the least doc_id that is reachable
    over such links. Texts that are null, empty or white space have fingerprint
    0 and are linked like any other. Equal texts need no links of their own:
    only distinct fingerprints are indexed. Rows that share a doc_id count as
    one document. A row with a null doc_id gets the component of its
    fingerprint. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    # The least doc_id stands for all documents with a fingerprint.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("vertex")), "distinct-fingerprints")
    filed = distinct.where("vertex is not null").select(F.explode(_upper_nodes(F.col("fingerprint"), distance)).alias("node"), F.col("fingerprint").alias("code"), "vertex")
    links = filed.repartition("node").sortWithinPartitions("node", gray_rank(F.col("code"))).mapInArrow(_links(distance), "a long, b long")
    # One document may have two fingerprints if rows share its id; the vertex then joins them.
    roots = connected(links).withColumnRenamed("vertex", "v")
    component = F.coalesce("root", "vertex").alias("component_id")
    found = stored(distinct.join(roots, F.col("vertex") == F.col("v"), "left").select("fingerprint", component), "components")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
