"""Approximate nearest neighbours with one navigable small-world graph per shard.

Distinct vectors are dealt into clusters of similar direction, and each cluster
into one or more shards of about equal size. Each shard gets a hierarchical
graph, kept as one row per node: its vector and its neighbours in every layer
as one flat array. A query walks the graphs of the clusters nearest to it, and
the best results of all shards are merged.

How many clusters a query visits is measured: a sample of the queries is
compared with all vectors, and the clusters that hold nearly all of their true
neighbours are enough. Vectors that form groups, as those of texts and images
do, need few clusters however many there are; vectors without any order need all.

Nearness is the inner product. Graphs are built over vectors lengthened by one
component that gives all of them the same norm, so that the largest inner
product is also the smallest distance. Building and searching move many
vectors through a graph in lockstep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberscope.llm.tables import read_table, write_and_reread

SHARD_VECTORS = 8_000  # distinct vectors in a shard, about
QUERIES_TOGETHER = 20_000  # queries that one task takes through one shard, about
LINKS = 16  # neighbours of a node in the upper layers; twice as many in the lowest
BEAM = 96  # nodes that a search keeps in view; building keeps half as many
BLOCK = 256  # vectors that move in lockstep
CLUSTERS = 1_024  # clusters at most; larger ones take several shards each
SAMPLED = 32  # vectors per cluster from which the clusters' centres are fitted, about
TRIALS = 256  # queries that are compared with all vectors to see how many clusters are enough, about
WITHIN_REACH = 0.99  # share of true neighbours that the visited clusters must hold


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``a`` (n, d) with its own rows of ``b`` (n, m, d)."""
    return np.matmul(b, a[:, :, None])[:, :, 0]


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores per row, largest first."""
    if scores.shape[1] > k:
        part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        return np.take_along_axis(part, np.argsort(-np.take_along_axis(scores, part, 1), axis=1, kind="stable"), 1)
    return np.argsort(-scores, axis=1, kind="stable")


class SmallWorldGraph:
    """Layers of neighbour arrays over ``vectors`` of equal norm.

    Nodes are numbered so that layer ``l`` holds the first ``sizes[l]`` of them.
    """

    def __init__(self, vectors: np.ndarray, links: int = LINKS, layers: list[np.ndarray] | None = None,
                 beam: int = BEAM):
        self.vectors, self.links, self.beam = vectors, links, beam
        n = len(vectors)
        depth = max(0, int(math.log(max(n, 1), links)) - 1) if layers is None else len(layers) - 1
        self.sizes = [max(1, n // links ** level) for level in range(depth + 1)] if layers is None else [
            int((layer >= 0).any(axis=1).sum()) for layer in layers]
        self.layers = layers
        if layers is None:
            self.layers = [np.full((n, links * (1 if level else 2)), -1, dtype=np.int32) for level in range(depth + 1)]
            for level in range(depth, -1, -1):
                self._build(level)

    def _build(self, level: int) -> None:
        size, at = self.sizes[level], 0
        while at < size:
            new = np.arange(at, min(size, at + min(BLOCK, max(32, at // 4))))
            vectors = self.vectors[new]
            inside = vectors @ vectors.T
            np.fill_diagonal(inside, -np.inf)
            found = [(np.broadcast_to(new, inside.shape), inside)]
            if at:
                entry = self._descend(vectors, level)
                entry = np.where(entry < at, entry, 0)
                found.append(self._walk(vectors, entry, self.layers[level], at, self.beam // 2))
            nodes, scores = (np.concatenate(x, axis=1) for x in zip(*found))
            best = _top(scores, self.beam // 2)
            nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
            width = self.layers[level].shape[1]
            chosen = self._spread(nodes, scores, width // 2)
            self.layers[level][new, :chosen.shape[1]] = chosen
            self._link_back(level, new, chosen)
            at = new[-1] + 1

    def _spread(self, nodes: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` of each row's nodes (nearest first) that lie in different directions, then the nearest others."""
        vectors = self.vectors[np.maximum(nodes, 0)]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        real = (nodes >= 0) & np.isfinite(scores)
        chosen = np.zeros(nodes.shape, dtype=bool)
        for i in range(nodes.shape[1]):
            hidden = (chosen & (between[:, i] > scores[:, i:i + 1])).any(axis=1)
            chosen[:, i] = real[:, i] & ~hidden & (chosen.sum(axis=1) < keep)
        order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(real, order, 1), np.take_along_axis(nodes, order, 1), -1)

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        layer = self.layers[level]
        width = layer.shape[1]
        to, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
        source, to = source[to >= 0], to[to >= 0]
        score = np.einsum("ij,ij->i", self.vectors[to], self.vectors[source])
        order = np.lexsort((-score, to))
        to, source = to[order], source[order]
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        incoming = np.full((len(targets), width), -1, dtype=np.int64)
        near = place < width
        incoming[np.repeat(np.arange(len(targets)), count)[near], place[near]] = source[near]
        incoming[(incoming[:, :, None] == layer[targets][:, None, :]).any(axis=2)] = -1
        nodes = np.concatenate([layer[targets], incoming], axis=1)
        scores = np.where(nodes >= 0, _products(self.vectors[targets], self.vectors[np.maximum(nodes, 0)]), -np.inf)
        best = np.argsort(-scores, axis=1, kind="stable")
        nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
        full = (nodes >= 0).sum(axis=1) > width
        layer[targets[~full]] = nodes[~full, :width]
        if full.any():
            layer[targets[full]] = self._spread(nodes[full], scores[full], width)

    def _descend(self, queries: np.ndarray, to_level: int) -> np.ndarray:
        """For each query a near node from which to start in ``to_level``."""
        entry = np.zeros(len(queries), dtype=np.int64)
        for level in range(len(self.layers) - 1, to_level, -1):
            entry = self._walk(queries, entry, self.layers[level], self.sizes[level], 4)[0][:, 0]
        return entry

    def _walk(self, queries: np.ndarray, entry: np.ndarray, layer: np.ndarray, size: int,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes met on the way from ``entry``, nearest first; -1 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        seen = np.full((len(queries), size), -1, dtype=np.int16)
        seen[rows[:, 0], entry] = 0
        nodes = np.full((len(queries), beam), -1, dtype=np.int64)
        scores = np.full(nodes.shape, -np.inf, dtype=queries.dtype)
        open_ = np.zeros(nodes.shape, dtype=bool)
        nodes[:, 0], open_[:, 0] = entry, True
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry])
        step = min(4, beam)
        active = np.arange(len(queries))
        while len(active):
            row = np.arange(len(active))[:, None]
            # Nodes are sorted by score, so the first open ones are the nearest.
            front = np.argsort(~open_[active], axis=1, kind="stable")[:, :step]
            going = open_[active[:, None], front]
            open_[active[:, None], front] = False
            near = np.where(going[:, :, None], layer[np.maximum(nodes[active[:, None], front], 0)], -1).reshape(len(active), -1)
            known = (near < 0) | (seen[active[:, None], near] >= 0)
            place = np.broadcast_to(np.arange(near.shape[1], dtype=np.int16), near.shape)
            at, column = np.nonzero(~known)
            seen[active[at], near[at, column]] = place[at, column]
            fresh = ~known
            fresh[at, column] = seen[active[at], near[at, column]] == column  # one of equal nodes stays
            at, column = np.nonzero(fresh)
            found = np.full(near.shape, -np.inf, dtype=queries.dtype)
            found[at, column] = np.einsum("ij,ij->i", queries[active[at]], self.vectors[near[at, column]])
            all_scores = np.concatenate([scores[active], found], axis=1)
            best = _top(all_scores, beam)
            scores[active] = all_scores[row, best]
            nodes[active] = np.where(np.isfinite(scores[active]), np.concatenate([nodes[active], near], axis=1)[row, best], -1)
            open_[active] = np.concatenate([open_[active], fresh], axis=1)[row, best]
            active = active[open_[active].any(axis=1)]
        return nodes, scores

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """At least ``k`` near nodes per query (-1 where there are fewer), in blocks of queries."""
        beam = max(self.beam, k)
        return np.concatenate([
            self._walk(part, self._descend(part, 0), self.layers[0], len(self.vectors), beam)[0]
            for part in (queries[i:i + BLOCK] for i in range(0, len(queries), BLOCK))])


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one other than zero."""
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame, key: str, vector: str, copies: int) -> DataFrame:
    """``(vector, ids)``: each usable vector once, with the smallest ``copies`` ids that have it.

    Copies have equal scores, and ties go to smaller ids, so no other id can
    be among the ``copies`` nearest of any query.
    """
    rows = vectors.filter(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    first = Window.partitionBy("vector").orderBy("id")
    return (rows.distinct().withColumn("place", F.row_number().over(first)).filter(F.col("place") <= copies)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Each row at length one; no component overflows on the way."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _nearest_centre(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([(directions[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(directions), 4096)])


def fit_centres(vectors: DataFrame, total: int, clusters: int, turns: int = 10) -> np.ndarray:
    """Directions of ``clusters`` cluster centres, fitted on about ``SAMPLED`` of the ``total`` vectors per cluster."""
    largest = F.array_max(F.transform("vector", F.abs))
    sample = vectors.filter(F.pmod(F.xxhash64("vector"), F.lit(max(total, 1))) < max(1_000, SAMPLED * clusters)).select(
        F.transform("vector", lambda x: (x / largest).cast("float")).alias("vector")).orderBy("vector").toArrow()
    if not len(sample):
        return np.zeros((1, 1), dtype=np.float32)
    points = _directions(_matrix(sample["vector"]))
    centres = points[np.random.default_rng(3).permutation(len(points))[:clusters]]
    for _ in range(turns):
        nearest = _nearest_centre(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-6, sums / np.maximum(length, 1e-6), centres)
    return centres


def deal_into_shards(vectors: DataFrame, centres: np.ndarray, shard_vectors: int) -> DataFrame:
    """``vectors`` with their ``cluster``, and a ``shard`` that holds about ``shard_vectors`` of one cluster."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster = _nearest_centre(_directions(_matrix(batch.column("vector"))), centres)
                yield batch.append_column("cluster", pa.array(cluster, pa.int32()))

    dealt = write_and_reread(vectors.mapInArrow(assign, "vector array<double>, ids array<bigint>, cluster int"), "clusters")
    sizes = {row["cluster"]: row["count"] for row in dealt.groupBy("cluster").count().collect()}
    parts = [max(1, round(sizes.get(c, 0) / shard_vectors)) for c in range(len(centres))]
    first = np.cumsum([0, *parts[:-1]]).tolist()
    # A large cluster is dealt by hash over shards of its own, so that none outgrows a task.
    of_cluster = lambda numbers: F.get(F.lit(numbers).cast("array<int>"), F.col("cluster"))
    return dealt.withColumn("shard", (of_cluster(first) + F.pmod(F.xxhash64("vector"), of_cluster(parts))).cast("int"))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", copies: int = 21,
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per distinct vector: cluster, shard, node, ids, vector and its neighbours in every layer.

    The first node of each shard also has the centre of its cluster.

    Vectors that are null, zero or hold a null or non-finite component are
    left out, as are rows without an id. All vectors need the same length.
    """
    rows = write_and_reread(distinct_vectors(vectors, key, vector, copies), "vectors")
    total = rows.count()
    centres = fit_centres(rows, total, min(CLUSTERS, max(1, math.ceil(total / shard_vectors))))
    rows = deal_into_shards(rows, centres, shard_vectors)

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(len(table)).permutation(len(table))
        table = table.take(pa.array(order))
        points = _matrix(table["vector"])
        points = points / np.abs(points).max()  # as large values would overflow when squared
        norms = (points ** 2).sum(axis=1)
        longer = np.sqrt(np.maximum(norms.max() - norms, 0))
        graph = SmallWorldGraph(np.column_stack([points, longer]).astype(np.float32))
        links = np.concatenate(graph.layers, axis=1)
        ends = np.arange(len(links) + 1, dtype=np.int32) * links.shape[1]
        centre = [centres[table["cluster"][0].as_py()].tolist()] + [None] * (len(table) - 1)
        return pa.table({"cluster": table["cluster"], "centre": pa.array(centre, pa.list_(pa.float32())),
                         "shard": table["shard"], "node": pa.array(np.arange(len(table)), pa.int32()),
                         "ids": table["ids"], "vector": table["vector"],
                         "copies": pa.array(np.full(len(table), copies), pa.int32()),
                         "neighbours": pa.ListArray.from_arrays(ends, links.ravel())})

    return rows.groupBy("shard").applyInArrow(
        build, "cluster int, centre array<float>, shard int, node int, ids array<bigint>, vector array<double>, "
               "copies int, neighbours array<int>")


def _graph(table: pa.Table) -> tuple[pa.Table, SmallWorldGraph]:
    table = table.sort_by("node")
    links = _matrix(table["neighbours"])
    cuts = [0, 2 * LINKS, *range(3 * LINKS, links.shape[1] + 1, LINKS)]
    points = _matrix(table["vector"])
    layers = [np.ascontiguousarray(links[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    graph = SmallWorldGraph((points / np.abs(points).max()).astype(np.float32), layers=layers)
    graph.sizes = [max(1, len(points) // LINKS ** level) for level in range(len(layers))]
    return table, graph


class Clusters(NamedTuple):
    """The clusters of an index that hold vectors: their numbers in rising order, centres and shards."""

    numbers: np.ndarray
    centres: np.ndarray
    shards: list[list[int]]


def read_clusters(index: DataFrame) -> Clusters:
    """One row per shard reaches the driver."""
    shards: dict[int, list[int]] = {}
    centres = {}
    for row in index.filter("node = 0").select("cluster", "shard", "centre").orderBy("cluster", "shard").collect():
        shards.setdefault(row["cluster"], []).append(row["shard"])
        centres[row["cluster"]] = row["centre"]
    return Clusters(np.array(list(shards), dtype=np.int64), np.array(list(centres.values()), dtype=np.float32), list(shards.values()))


def clusters_to_visit(index: DataFrame, queries: DataFrame, clusters: Clusters, k: int,
                      share: float = WITHIN_REACH) -> int:
    """How many of its nearest clusters a query must visit to meet ``share`` of its true ``k`` nearest vectors.

    Measured on about ``TRIALS`` of the ``queries`` (query_id, query), each compared with every vector.
    """
    if len(clusters.numbers) < 2:
        return len(clusters.numbers)
    trials = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(max(queries.count(), 1))) < TRIALS).orderBy("query_id").toArrow()
    if not len(trials):
        return len(clusters.numbers)
    own, wanted = trials["query_id"].to_numpy(), _directions(_matrix(trials["query"]))
    places = np.argsort(np.argsort(-(wanted @ clusters.centres.T), axis=1, kind="stable"), axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, place = np.full((len(own), k), -np.inf), np.zeros((len(own), k), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            found = wanted @ _matrix(batch.column("vector")).T
            ids = batch.column("ids")
            row, ids = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy()), ids.flatten().to_numpy()
            itself = np.isin(ids, own)
            found[np.searchsorted(own, ids[itself]), row[itself]] = -np.inf
            scores = np.concatenate([scores, found], axis=1)
            place = np.concatenate([place, places[:, np.searchsorted(clusters.numbers, batch.column("cluster").to_numpy())]], axis=1)
            best = _top(scores, k)
            scores, place = np.take_along_axis(scores, best, 1), np.take_along_axis(place, best, 1)
        trial, column = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(trial, pa.int32()), pa.array(scores[trial, column]),
                                          pa.array(place[trial, column], pa.int32())], names=["trial", "score", "place"])

    best = Window.partitionBy("trial").orderBy(F.desc("score"), "place")
    found = (index.select("cluster", "ids", "vector").mapInArrow(nearest, "trial int, score double, place int")
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                  .groupBy("place").count().collect())
    counts = np.zeros(len(clusters.numbers))
    for row in found:
        counts[row["place"]] = row["count"]
    return int(np.searchsorted(np.cumsum(counts), share * counts.sum())) + 1 if found else len(counts)


def send_to_shards(queries: DataFrame, clusters: Clusters, visits: int) -> DataFrame:
    """``queries`` with the ``shards`` of the ``visits`` clusters nearest to each."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and visits:
                near = _top(_directions(_matrix(batch.column("query"))) @ clusters.centres.T, visits)
                visited = [[shard for cluster in row for shard in clusters.shards[cluster]] for row in near.tolist()]
                yield batch.append_column("shards", pa.array(visited, pa.list_(pa.int32())))

    return queries.mapInArrow(send, "query_id bigint, query array<double>, shards array<int>")


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                 vector: str = "embedding", queries_together: int = QUERIES_TOGETHER) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query, without the query's own id.

    Equal scores go to the smaller id. Unusable query vectors have no result;
    repeated queries have one. ``k`` must be below the ``copies`` that the index
    was built with, as further copies of a vector would be missing.
    """
    fewest = index.agg(F.min("copies")).first()[0]
    if fewest is not None and k >= fewest:
        raise ValueError(f"k = {k} needs an index built with copies > {k}")
    asked = write_and_reread(queries.filter(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("query_id"), F.col(vector).cast("array<double>").alias("query"))
        .dropDuplicates(["query_id"]), "queries")
    clusters = read_clusters(index)
    visits = clusters_to_visit(index, asked, clusters, k)
    asked = write_and_reread(send_to_shards(asked, clusters, visits), "sent-queries")
    asked = asked.select("query_id", "query", F.explode("shards").alias("shard"))
    # A group is one shard with one part of the queries that visit it.
    parts = write_and_reread(asked.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / queries_together).cast("int").alias("parts")), "query-parts")
    asked = asked.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("query_id"), "parts").cast("int")).drop("parts")
    copies = index.drop("cluster", "centre").join(parts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def search(nodes: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {name: [np.zeros(0, dtype=t)] for name, t in (("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"))}
        if len(nodes) and len(wanted):
            nodes, graph = _graph(nodes)
            asked, vectors = _matrix(wanted["query"]), _matrix(nodes["vector"])
            scale = np.abs(asked).max(axis=1, keepdims=True)
            found = graph.search((asked / scale).astype(np.float32), k + 1)
            at, column = np.nonzero(found >= 0)
            node = found[at, column]
            score = np.einsum("ij,ij->i", asked[at], vectors[node])
            ids = nodes["ids"].combine_chunks()
            counts = ids.value_lengths().to_numpy(zero_copy_only=False)
            starts, many = (np.cumsum(counts) - counts)[node], counts[node]
            ends = np.cumsum(many)
            flat = np.arange(ends[-1]) + np.repeat(starts - (ends - many), many)
            vec_id = ids.flatten().to_numpy(zero_copy_only=False)[flat]
            query_id = np.repeat(wanted["query_id"].to_numpy()[at], many)
            score = np.repeat(score, many)
            other = query_id != vec_id
            query_id, vec_id, score = query_id[other], vec_id[other], score[other]
            order = np.lexsort((vec_id, -score, query_id))
            query_id, vec_id, score = query_id[order], vec_id[order], score[order]
            place = np.arange(len(order)) - np.searchsorted(query_id, query_id)
            for name, values in (("query_id", query_id), ("vec_id", vec_id), ("score", score)):
                out[name].append(values[place < k])
        return pa.table({name: np.concatenate(values) for name, values in out.items()})

    found = copies.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A repeated id with two vectors counts with the nearer one.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = write_and_reread(build_index(vectors), "vector-index")
    return search_index(index, vectors.filter(F.col("vec_id") % 20 == 0))
