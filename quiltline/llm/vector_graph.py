"""Approximate nearest neighbours over robust-pruned directed graphs.

Vectors are dealt at random to shards of bounded size. Each shard gets a graph:
a greedy search for a vector from the shard's centre proposes neighbours, and
relaxed distance pruning keeps diverse ones, so few edges per vector lead
anywhere; nodes that none lead to are linked at the end. Queries are put into
blocks of bounded size, each block runs a beam search in every shard, and the best
of all shards are its result. Graphs and blocks are stored as one row each, so they
meet without being shuffled.

Equal vectors are one node of a graph that carries their smallest ids, so large
groups of copies neither fill a shard nor push other vectors out of a beam.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltline.session import new_run_dir

SHARD, QUERIES = 8192, 8192
EDGES, BEAM, RELAXED = 24, 48, 1.2
BATCH, STEP = 512, 4


class Graph:
    """Directed graph over unit vectors; rows of ``edges`` are padded with -1."""

    def __init__(self, units: np.ndarray, edges: np.ndarray | None = None):
        self.units = units.astype(np.float32)
        self.edges = edges if edges is not None else np.full((len(units), EDGES), -1, np.int32)
        centre = self.units.mean(0)
        self.start = int((self.units @ centre).argmax())

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Greedy beam search, many queries at once: the nodes nearest to each
        query (padded with -1) and their distances, nearest first."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.units) + 1), bool)
        seen[:, [self.start, -1]] = True
        nodes = np.full((n, beam), -1, np.int32)
        far = np.full((n, beam), np.inf, np.float32)
        nodes[:, 0], far[:, 0] = self.start, 1 - queries @ self.units[self.start]
        done = nodes < 0
        while not done.all():
            open_far = np.where(done, np.inf, far)
            pick = np.argpartition(open_far, STEP, axis=1)[:, :STEP]
            chosen = np.where(done[rows, pick], -1, nodes[rows, pick])
            done[rows, pick] = True
            found = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(n, -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            distance = 1 - np.einsum("nkd,nd->nk", self.units[found], queries)
            distance[found < 0] = np.inf
            nodes, far = np.concatenate([nodes, found], 1), np.concatenate([far, distance], 1)
            done = np.concatenate([done, found < 0], 1)
            best = np.argpartition(far, beam, axis=1)[:, :beam]
            nodes, far, done = nodes[rows, best], far[rows, best], done[rows, best]
        order = np.argsort(far, axis=1)
        return nodes[rows, order], far[rows, order]

    def prune(self, points: np.ndarray, candidates: np.ndarray) -> None:
        """Choose the edges of points among candidates (padded with -1): the
        nearest is kept, and those that are nearer to it than to the point by
        the relaxation factor go; and so on with what is left."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == points[:, None]] = -1
        vectors = self.units[candidates]
        far = 1 - np.einsum("nkd,nd->nk", vectors, self.units[points])
        left = np.where(candidates < 0, np.inf, far)
        rows = np.arange(len(points))
        edges = np.full((len(points), EDGES), -1, np.int32)
        for k in range(EDGES):
            nearest = left.argmin(1)
            some = np.isfinite(left[rows, nearest])
            if not some.any():
                break
            edges[some, k] = candidates[rows, nearest][some]
            between = 1 - np.einsum("nkd,nd->nk", vectors, vectors[rows, nearest])
            left[RELAXED * between <= far] = np.inf
            left[rows, nearest] = np.inf
        self.edges[points] = edges

    def build(self, seed: int = 5) -> "Graph":
        """Insert all vectors in random order, in batches that double up to
        ``BATCH``, twice: the second time over the finished graph."""
        order = np.random.default_rng(seed).permutation(len(self.units)).astype(np.int32)
        for _ in range(2):
            at, size = 0, 8
            while at < len(order):
                points = order[at:at + size]
                near, _ = self.search(self.units[points])
                self.prune(points, np.concatenate([near, self.edges[points]], 1))
                self.add_back(points)
                at, size = at + size, min(2 * size, BATCH)
        self.connect()
        return self

    def connect(self) -> None:
        """Link the nodes that can't be reached from the start: each from the
        nearest node that can, one more per node and turn, until all are."""
        reached = np.zeros(len(self.units), bool)
        found = np.array([self.start])
        while True:
            while len(found):
                reached[found] = True
                found = np.unique(self.edges[found])
                found = found[found >= 0]
                found = found[~reached[found]]
            left, known = np.flatnonzero(~reached), np.flatnonzero(reached)
            if not len(left):
                return
            hosts = np.concatenate([known[(self.units[left[at:at + BATCH]] @ self.units[known].T).argmax(1)]
                                    for at in range(0, len(left), BATCH)])
            hosts, first = np.unique(hosts, return_index=True)
            more = np.full((len(self.units), 1), -1, np.int32)
            more[hosts, 0] = found = left[first]
            self.edges = np.concatenate([self.edges, more], 1)

    def add_back(self, points: np.ndarray) -> None:
        """Give the new neighbours of points an edge back, and prune theirs."""
        edges = self.edges[points]
        to, back = edges[edges >= 0], np.repeat(points, (edges >= 0).sum(1))
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        touched, first, counts = np.unique(to, return_index=True, return_counts=True)
        for at in range(0, len(touched), BATCH):
            own, begin, n = touched[at:at + BATCH], first[at:at + BATCH], counts[at:at + BATCH]
            place = np.arange(n.max())
            more = np.where(place < n[:, None], back[np.minimum(begin[:, None] + place, len(back) - 1)], -1)
            self.prune(own, np.concatenate([self.edges[own], more], 1))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, embedding)`` without null, empty and zero vectors and those
    that hold null or non-finite components."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return (vectors.select(F.col(id_col).alias("vec_id"), x.alias("embedding"))
            .filter(x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0)))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines in double precision between rows of ``a`` and rows of ``b``'s
    second axis."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a[:, None] * b).sum(2) / (np.sqrt((a * a).sum(1))[:, None] * np.sqrt((b * b).sum(2)))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def build_index(vectors: DataFrame, copies: int, path: str) -> DataFrame:
    """Write the graphs of all distinct vectors to ``path`` and return them, one
    row per shard: vectors and edges as bytes, and the ``copies`` smallest ids of
    each vector. Only vectors of one length share a shard."""
    spark = vectors.sparkSession
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    (vectors.withColumn("_place", place).filter(F.col("_place") <= copies)
     .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
     .write.parquet(f"{path}/vectors"))
    distinct = spark.read.parquet(f"{path}/vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ids", key=lambda ids: ids.str[0], ignore_index=True)
        x = np.stack(part["embedding"]).astype(np.float64)
        edges = Graph(unit(x)).build().edges
        return pd.DataFrame({"length": [x.shape[1]], "ids": [[list(i) for i in part["ids"]]],
                             "vectors": [x.tobytes()], "edges": [edges.astype(np.int32).tobytes()]})

    (distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
     .repartition(shards, "shard").groupBy(F.size("embedding"), "shard")
     .applyInPandas(link, "length int, ids array<array<bigint>>, vectors binary, edges binary")
     .write.parquet(f"{path}/graphs"))
    return spark.read.parquet(f"{path}/graphs")


def query_blocks(queries: DataFrame, path: str) -> DataFrame:
    """Write the queries in blocks of about ``QUERIES`` to ``path``, a row each."""
    blocks = max(1, math.ceil(queries.count() / QUERIES))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part["embedding"]).astype(np.float64)
        return pd.DataFrame({"asked_length": [x.shape[1]], "asked_ids": [part["vec_id"].tolist()], "asked": [x.tobytes()]})

    (queries.groupBy(F.size("embedding"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
     .applyInPandas(join, "asked_length int, asked_ids array<bigint>, asked binary").write.parquet(f"{path}/queries"))
    return queries.sparkSession.read.parquet(f"{path}/queries")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = 96,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine:
    ``(query_id, rank, vec_id, score)``, nearest first, ties to the smaller id.

    A query never finds the row with its own id. Vectors that are null, empty,
    zero or hold null or non-finite components take no part on either side; without
    vectors or queries the result is empty. In a shard of at most ``beam`` vectors
    a query meets them all. Scores are exact, in double precision on the vectors
    as given.
    """
    path = new_run_dir(vectors.sparkSession, "vector-graph")
    index = build_index(usable_vectors(vectors, id_col, vector_col), k + 1, path)
    asked = query_blocks(usable_vectors(queries, id_col, vector_col), path)

    def search(batches):
        for pair in (row for batch in batches for row in batch.itertuples()):
            if pair.length != pair.asked_length:
                continue
            x = np.frombuffer(pair.vectors).reshape(-1, pair.length)
            graph = Graph(unit(x), np.frombuffer(pair.edges, np.int32).reshape(len(x), -1))
            every, found = np.frombuffer(pair.asked).reshape(-1, pair.length), []
            for at in range(0, len(every), BATCH):
                q = every[at:at + BATCH]
                nodes, _ = graph.search(unit(q).astype(np.float32), beam)
                scores = np.where(nodes < 0, -np.inf, cosine(q, x[nodes]))
                order = np.argsort(-scores, axis=1, kind="stable")[:, :4 * (k + 1)]
                for query, near, score in zip(pair.asked_ids[at:at + BATCH], np.take_along_axis(nodes, order, 1),
                                              np.take_along_axis(scores, order, 1)):
                    hits = sorted((-s, i) for s, node in zip(score, near) if node >= 0 for i in pair.ids[node] if i != query)
                    found += [(query, i, -s) for s, i in hits[:k]]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (index.crossJoin(asked).mapInPandas(search, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
