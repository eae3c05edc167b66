"""Approximate nearest neighbours by cosine with a robust-pruned graph per shard.

Every vector of a shard is a node.  Greedy searches from a fixed start
propose neighbours for a node; pruning drops a proposal that is much closer to
a neighbour already chosen than to the node itself, which leaves short and long
edges in diverse directions.  A beam search over the finished graph of every
shard answers the queries.  Searches run for many nodes at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .support import stored


class PrunedGraph:
    """A directed graph over unit vectors with at most ``degree`` edges a node."""

    def __init__(self, vectors: np.ndarray, degree: int = 24, beam: int = 40, relax: float = 1.2, edges: np.ndarray | None = None):
        self.vectors, self.degree, self.beam, self.relax = vectors, degree, beam, relax
        n = len(vectors)
        self.start = int(np.argmax(vectors @ vectors.mean(0))) if n else 0
        if edges is not None:
            self.edges = edges
            return
        random = np.random.default_rng(11)
        self.edges = np.full((n, degree * 3 // 2), -1, np.int32)  # room for links back before a node is pruned
        if n > 1:
            self.edges[:, : degree // 2] = random.integers(0, n, (n, degree // 2))
            for slack in (1.0, relax):
                order = random.permutation(n)
                for part in np.array_split(order, max(1, n // 1000)):
                    self.improve(part, slack)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest nodes reached for each query, closest first, and their cosines (-inf where there are fewer)."""
        m, n = len(queries), len(self.vectors)
        found = np.full((m, beam), -1, np.int32)
        close = np.full((m, beam), -np.inf, np.float32)
        found[:, 0], close[:, 0] = self.start, queries @ self.vectors[self.start]
        open_ = np.zeros((m, beam), bool)
        open_[:, 0] = True
        seen = np.zeros((m, n), bool)
        seen[:, self.start] = True
        rows = np.arange(m)
        while len(rows):
            at = open_[rows].argmax(1)
            open_[rows, at] = False
            near = self.edges[found[rows, at]]
            fresh = (near >= 0) & ~seen[rows[:, None], near]
            r, c = np.nonzero(fresh)
            seen[rows[r], near[r, c]] = True
            cosine = np.full(near.shape, -np.inf, np.float32)
            cosine[r, c] = np.einsum("ij,ij->i", queries[rows[r]], self.vectors[near[r, c]])
            near = np.where(fresh, near, -1)
            # A node listed twice among the edges must enter once.
            order = np.argsort(near, axis=1, kind="stable")
            near, cosine = np.take_along_axis(near, order, 1), np.take_along_axis(cosine, order, 1)
            cosine[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
            every = np.concatenate([close[rows], cosine], 1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            close[rows] = np.take_along_axis(every, best, 1)
            found[rows] = np.take_along_axis(np.concatenate([found[rows], near], 1), best, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], np.isfinite(cosine)], 1), best, 1)
            rows = rows[open_[rows].any(1)]
        return found, close

    def improve(self, nodes: np.ndarray, slack: float) -> None:
        """Choose new neighbours for ``nodes`` and link them back."""
        found, _ = self.search(self.vectors[nodes], self.beam)
        self.edges[nodes] = self.prune(nodes, np.concatenate([found, self.edges[nodes]], 1), slack)
        source, target = np.repeat(nodes, self.edges.shape[1]), self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        new = ~(self.edges[target] == source[:, None]).any(1)
        order = np.argsort(target[new], kind="stable")
        source, target = source[new][order], target[new][order]
        ends, first, many = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, many)
        held = (self.edges[ends] >= 0).sum(1)
        place = rank + np.repeat(held, many)
        fits = place < self.edges.shape[1]
        full = np.flatnonzero(held + many > self.edges.shape[1])
        back = np.full((len(ends), int(many[full].max(initial=0))), -1, np.int32)
        own = np.isin(np.repeat(np.arange(len(ends)), many), full)
        back[np.repeat(np.arange(len(ends)), many)[own], rank[own]] = source[own]
        self.edges[target[fits], place[fits]] = source[fits]
        for part in np.array_split(full, len(full) // 1000 + 1):
            if len(part):
                nodes = ends[part]
                self.edges[nodes] = self.prune(nodes, np.concatenate([self.edges[nodes], back[part, : 2 * self.degree]], 1), slack)

    def prune(self, nodes: np.ndarray, proposals: np.ndarray, slack: float) -> np.ndarray:
        """Up to ``degree`` diverse neighbours of each node out of its proposals (-1 for none)."""
        proposals = np.sort(proposals, axis=1)
        proposals[:, 1:][proposals[:, 1:] == proposals[:, :-1]] = -1
        proposals[proposals == nodes[:, None]] = -1
        points = self.vectors[proposals]
        distance = 2 - 2 * np.einsum("ij,ikj->ik", self.vectors[nodes], points)
        distance[proposals < 0] = np.inf
        order = np.argsort(distance, axis=1)
        proposals, distance = np.take_along_axis(proposals, order, 1), np.take_along_axis(distance, order, 1)
        points = np.take_along_axis(points, order[:, :, None], 1)
        between = 2 - 2 * points @ points.transpose(0, 2, 1)
        chosen, rows = np.full((len(nodes), self.edges.shape[1]), -1, np.int32), np.arange(len(nodes))
        alive = np.isfinite(distance)
        for place in range(self.degree):
            at = alive.argmax(1)
            some = alive[rows, at]
            if not some.any():
                break
            chosen[some, place] = proposals[rows[some], at[some]]
            alive &= slack * slack * between[rows, at] > distance
            alive[rows, at] = False
        return chosen


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors that have a direction."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    shard_vectors: int = 16_000,
    block_queries: int = 4_000,
    beam: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows found for each row that meets ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is an SQL condition on ``vec_id``.  ``score`` is the cosine in
    double precision; ties go to the smaller id.  Vectors that are NULL, zero or
    hold NULL or non-finite components take no part, nor do those of another
    length than the query's.  Equal vectors are one node that stands for its
    smallest ids, so copies cost nothing and none of the nearest is missed.
    """
    usable = stored(_usable(vectors, id_col, vector_col), "vectors")

    def smallest(batches):
        """The k + 1 smallest ids of each distinct vector of a task."""
        ids: dict[tuple, list[int]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = ids.setdefault(np.array(vector).tobytes(), [])
                own.append(vec_id)
                if len(own) > 50 * (k + 1):
                    own[:] = sorted(set(own))[: k + 1]
        rows = [(i, key) for key, own in ids.items() for i in sorted(set(own))[: k + 1]]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["vec_id", "vector"])

    first = usable.mapInArrow(smallest, "vec_id long, vector binary").groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"))
    nodes = stored(first, "distinct-vectors")
    size = nodes.count()
    shards = max(1, -(-size // shard_vectors))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard")

    def build(table: pa.Table) -> pa.Table:
        """One graph for each length of vector in a shard."""
        parts = []
        lengths = pa.compute.binary_length(table["vector"]).to_numpy()
        for length in np.unique(lengths):
            own = table.take(np.flatnonzero(lengths == length))
            graph = PrunedGraph(_unit(own["vector"]))
            edges = pa.array([e.tobytes() for e in graph.edges], pa.binary())
            node = pa.array(np.arange(len(own)), pa.int32())
            parts.append(own.select(["shard", "vector", "ids"]).append_column("node", node).append_column("edges", edges))
        return pa.concat_tables(parts)

    graph_schema = "shard long, vector binary, ids array<long>, node int, edges binary"
    graphs = stored(nodes.select(shard, "vector", "ids").groupBy("shard").applyInArrow(build, graph_schema), "vector-graphs")
    queries = usable.where(is_query)
    blocks = max(1, -(-queries.count() // block_queries))

    def pack(batches):
        for batch in batches:
            packed = [np.array(v).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["query_id", "vector"])

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = queries.mapInArrow(pack, "query_id long, vector binary").select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), every(shards).alias("shard"))
    held = graphs.withColumn("block", every(blocks))

    def find(graph: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        sizes, lengths = (pa.compute.binary_length(t["vector"]).to_numpy() for t in (graph, asked))
        for length in np.intersect1d(sizes, lengths):
            own = graph.take(np.flatnonzero(sizes == length)).sort_by("node")
            some = asked.take(np.flatnonzero(lengths == length))
            units, ids = _unit(own["vector"]), own["ids"].to_pylist()
            edges = np.frombuffer(b"".join(own["edges"].to_pylist()), np.int32).reshape(len(own), -1)
            wanted, exact = _unit(some["vector"]), _doubles(own["vector"])
            found, _ = PrunedGraph(units, edges=edges).search(wanted, beam)
            for query_id, query, near in zip(some["query_id"].to_pylist(), _doubles(some["vector"]), found):
                near = near[near >= 0]
                cosine = exact[near] @ query / (np.sqrt((exact[near] ** 2).sum(1)) * np.sqrt(query @ query))
                rows = [(-c, i) for node, c in zip(near.tolist(), cosine.tolist()) for i in ids[node] if i != query_id]
                out += [(query_id, i, -c) for c, i in sorted(rows)[:k]]
        columns = zip(*out) if out else ((), (), ())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        find, "query_id long, vec_id long, score double"
    )
    # Each shard returns at most k rows a query.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"
    )


def _doubles(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    vectors = _doubles(column)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
