"""Exact search for the greatest inner products, in a forest of M-trees.

Every tree holds a few thousand vectors. Its nodes are balls: a *router*, which
is one of the vectors, a covering radius, and the distance to the router of the
node above. For a query q, no vector x below a router r scores more than
``q.r + |q| * radius``, and the stored distance to the parent gives such a
bound for a node or a vector before any product with it is computed. Nodes are
visited in the order of their bounds until none can still reach the k best.

Trees hold neighbours, so vectors that form clusters leave most trees unread.
Vectors spread evenly over many dimensions leave none: every ball then reaches
every query, and the search compares nearly all pairs of queries and vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.staging import stored

TREE_SCHEMA = "size int, cell int, part long, ids binary, points binary, distances binary, nodes binary"
BLOCK_SCHEMA = "size int, cell int, query_ids binary, queries binary, least binary"

#: A node: its router's place, its range of vectors, its range of child nodes (none: a leaf), radius, distance to the parent's router.
NODE = np.dtype([("router", "<i4"), ("start", "<i4"), ("stop", "<i4"), ("child", "<i4"), ("children", "<i4"), ("radius", "<f8"), ("up", "<f8")])


def grow_tree(points: np.ndarray, page: int = 256, fan_out: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors, their distances to the leaf's router, and the nodes, of which the first is the root."""
    order, distances = np.arange(len(points)), np.zeros(len(points))
    nodes = np.zeros(1, NODE)
    nodes[0] = (0, 0, len(points), 0, 0, 0, 0)
    at = 0
    while at < len(nodes):
        start, stop, router = int(nodes[at]["start"]), int(nodes[at]["stop"]), points[nodes[at]["router"]]
        own = order[start:stop]
        far = np.linalg.norm(points[own] - router, axis=1)
        nodes[at]["radius"] = far.max(initial=0)
        distances[start:stop] = far
        if stop - start > page:
            heads = own[np.linspace(0, len(own) - 1, fan_out).astype(int)]
            apart = np.stack([np.linalg.norm(points[own] - points[h], axis=1) for h in heads])
            nearest = apart.argmin(0)
            if (nearest == nearest[0]).all():  # equal vectors: any even cut will do
                nearest = np.arange(len(own)) * fan_out // len(own)
            ranked = np.argsort(nearest, kind="stable")
            order[start:stop] = own[ranked]
            cuts = start + np.searchsorted(nearest[ranked], np.arange(fan_out + 1))
            below = [(heads[i], a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            nodes[at]["child"], nodes[at]["children"] = len(nodes), len(below)
            new = np.zeros(len(below), NODE)
            for row, (head, a, b) in zip(new, below, strict=True):
                row["router"], row["start"], row["stop"] = head, a, b
                row["up"] = np.linalg.norm(points[head] - router)
            nodes = np.concatenate([nodes, new])
        at += 1
    place = np.empty(len(points), np.int32)
    place[order] = np.arange(len(points))
    nodes["router"] = place[nodes["router"]]
    return order, distances, nodes


def best_first(query: np.ndarray, own_id: int, k: int, ids: np.ndarray, points: np.ndarray, distances: np.ndarray, nodes: np.ndarray, least: float = -np.inf) -> list[tuple[float, int]]:
    """The k greatest (score, -id) of one tree that score ``least`` or more, without the query's own row."""
    norm = float(np.linalg.norm(query)) * (1 + 1e-12)  # rounding must not cut a bound short
    root = float(points[nodes["router"][0]] @ query)
    waiting = [(-(root + norm * nodes["radius"][0]), 0, root)]
    best: list[tuple[float, int]] = []
    while waiting and -waiting[0][0] + 1e-6 >= least:
        _, at, score = heapq.heappop(waiting)
        _, start, stop, child, children, _, _ = nodes[at]
        if children:
            below = nodes[child : child + children]
            bound = score + norm * (below["up"] + below["radius"]) + 1e-6
            near = np.flatnonzero(bound >= least)
            scores = points[below["router"][near]] @ query
            for i, s, b in zip(near.tolist(), scores.tolist(), (scores + norm * below["radius"][near]).tolist(), strict=True):
                heapq.heappush(waiting, (-b, int(child) + i, s))
            continue
        near = start + np.flatnonzero(score + norm * distances[start:stop] + 1e-6 >= least)
        scores = points[near] @ query
        kept = np.flatnonzero((scores >= least) & (ids[near] != own_id))
        if len(kept):
            best = heapq.nlargest(k, best + list(zip(scores[kept].tolist(), (-ids[near[kept]]).tolist(), strict=True)))
            if len(best) == k:
                least = max(least, best[-1][0])
    return best


def _nearest(points: np.ndarray, routers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each point's nearest router, and the distance to it."""
    chunks = [points[i : i + 2048] for i in range(0, len(points), 2048)]
    place = np.concatenate([((routers**2).sum(1) - 2 * (c @ routers.T)).argmin(1) for c in chunks])
    return place, np.linalg.norm(points - routers[place], axis=1)


def in_reach(queries: np.ndarray, least: np.ndarray, routers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Which balls (columns) may hold a vector that scores ``least`` for a query (rows); a negative radius marks an empty one."""
    scores, reach = queries @ routers.T, np.linalg.norm(queries, axis=1)[:, None] * radii.clip(0)
    slack = 1e-6 + 1e-12 * (np.abs(scores) + reach)  # rounding must not cut a bound short
    return (scores + reach + slack >= least[:, None]) & (radii >= 0)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int, per_tree: int = 1024, per_block: int = 512, page: int = 256, most_cells: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; scores are exact while they are below 2**53. Ties go to the
    smaller vec_id. A query is compared with all vectors of its length but
    those of its own vec_id, and has fewer rows if there are fewer. Of rows that
    share a vec_id one counts. Rows with a null vec_id, vector or component, or
    with one that isn't finite, take no part. Other columns are ignored.

    At most ``most_cells`` vectors, drawn by the hash of their ids, are the top
    routers; each vector belongs to the cell of the nearest one, and a cell has
    as many trees as it needs. A query first searches its own cell. What it
    finds there tells which other cells can still matter.
    """
    vectors, queries = (_usable(x).dropDuplicates(["vec_id"]) for x in (vectors, queries))
    vectors = stored(vectors, "vectors")
    n_cells = min(most_cells, max(1, -(-vectors.count() // per_tree)))
    n_blocks = max(1, -(-queries.count() // per_block))
    drawn: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_cells).collect():
        drawn.setdefault(len(row.vector), []).append(row.vector)
    routers = {size: np.unique(np.array(rows), axis=0) for size, rows in drawn.items()}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                # A length that no router has makes one cell.
                cell, far = _nearest(np.stack(rows["vector"].to_numpy()), routers[size]) if size in routers else (0, 0.0)
                yield rows.assign(size=size, cell=cell, far=far)

    placed = "vec_id long, vector array<double>, size int, cell int, far double"
    cell = ["size", "cell"]
    members = stored(vectors.mapInPandas(place, placed), "members")
    cells = members.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / per_tree).alias("parts"), F.max("far").alias("radius"))
    cells = stored(cells, "cells")
    radii = {size: np.full(len(r), -1.0) for size, r in routers.items()}
    for row in cells.where(F.col("size").isin(list(routers))).collect():  # no more than there are routers
        radii[row["size"]][row["cell"]] = row["radius"]

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = np.stack(rows["vector"].to_numpy()).astype("<f8")
        order, distances, nodes = grow_tree(points, page)
        ids = rows["vec_id"].to_numpy("<i8")[order]
        held = [*rows[["size", "cell", "part"]].iloc[0], ids.tobytes(), points[order].tobytes(), distances.tobytes(), nodes.tobytes()]
        return pd.DataFrame([held], columns=["size", "cell", "part", "ids", "points", "distances", "nodes"])

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"].to_numpy()).astype("<f8")
        held = [*rows[cell].iloc[0], rows["vec_id"].to_numpy("<i8").tobytes(), points.tobytes(), rows["least"].to_numpy("<f8").tobytes()]
        return pd.DataFrame([held], columns=[*cell, "query_ids", "queries", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k best scores of each query in the trees before: what is below them needs no visit.
        reached: dict[int, list[float]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if len(reached) > 1 << 18:
                    reached.clear()
                size = row["size"]
                held = [np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["points"], "<f8").reshape(-1, size), np.frombuffer(row["distances"]), np.frombuffer(row["nodes"], NODE)]
                asked = [np.frombuffer(row["query_ids"], "<i8").tolist(), np.frombuffer(row["queries"], "<f8").reshape(-1, size), np.frombuffer(row["least"], "<f8").tolist()]
                found = []
                for own, query, least in zip(*asked, strict=True):
                    before = reached.get(own, [])
                    best = best_first(query, own, k, *held, least=max(least, before[-1]) if len(before) == k else least)
                    reached[own] = heapq.nlargest(k, before + [s for s, _ in best])
                    found += [(own, -i, int(s)) for s, i in best]
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with every other cell that may hold a vector scoring ``least``."""
        for frame in frames:
            for size, rows in frame[frame["size"].isin(list(routers))].groupby("size"):
                points = np.stack(rows["vector"].to_numpy())
                may = in_reach(points, rows["least"].to_numpy(), routers[size], radii[size])
                may[np.arange(len(rows)), rows["cell"]] = False
                for i in range(0, len(rows), 64):
                    query, to = np.nonzero(may[i : i + 64])
                    yield rows.iloc[i + query].assign(cell=to)

    def searched(asked: DataFrame) -> DataFrame:
        """The best of each query in the trees of the cells it is sent to."""
        blocks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).groupBy(*cell, "block").applyInPandas(block, BLOCK_SCHEMA)
        to = blocks.join(cells, cell).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts", "radius")
        found = trees.join(to, [*cell, "part"]).mapInArrow(search, "query_id long, vec_id long, score long")
        return best_of(found)

    def best_of(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    trees = stored(members.join(cells, cell).select("vec_id", "vector", *cell, part).groupBy(*cell, "part").applyInPandas(tree, TREE_SCHEMA), "trees")
    asked = stored(queries.mapInPandas(place, placed).drop("far").withColumn("least", F.lit(float("-inf"))), "queries")
    home = stored(searched(asked), "home")
    least = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("reached"))
    further = asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("reached", "least")).select(*asked.columns)
    away = searched(further.mapInPandas(others, asked.schema))
    return best_of(home.drop("rank").unionByName(away.drop("rank")))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
