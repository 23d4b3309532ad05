"""Exact top-k search by inner product, best first through trees of metric nodes (M-trees)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

#: Vectors of a leaf page, children of an inner node.
PAGE, FANOUT = 512, 16
#: Vectors of a tree, and queries that are answered from one.
TREE_ROWS, QUERY_ROWS = 8192, 16384
#: Regions that the vectors are dealt into, at most. Every task holds their pivots; large regions have several trees.
REGIONS = 256
#: Inner products computed at once.
CELLS = 1 << 21


class MetricTree:
    """Nodes with a centre, a covering radius and the distance from their parent's centre.

    Vectors get one more coordinate that makes them equally long, and queries get 0 there. Then
    a larger inner product is a smaller distance, and the triangle inequality bounds it.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(norms.max())
        self.points = np.concatenate([vectors, np.sqrt(self.reach - norms)[:, None]], axis=1)
        self.ids = ids
        self.centres: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self._grow(np.arange(len(ids)), self.points[0], np.linalg.norm(self.points - self.points[0], axis=1))

    def _grow(self, rows: np.ndarray, centre: np.ndarray, far: np.ndarray) -> int:
        """Add a node over ``rows``, whose distances from ``centre`` are ``far``."""
        number, node = len(self.nodes), {"radius": float(far.max())}
        self.nodes.append(node)
        if len(rows) <= PAGE or node["radius"] == 0:
            order = np.argsort(far)
            node |= {"rows": rows[order], "far": far[order]}
            return number
        points = self.points[rows]
        fanout = min(FANOUT, -(-len(rows) // PAGE))  # so that pages get full
        order = np.argsort(far, kind="stable")
        pivots = np.unique(points[order[np.linspace(0, len(rows) - 1, fanout).astype(int)]], axis=0)
        squares = (points**2).sum(axis=1)[:, None]
        nearest = (squares + (pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
        # pivots with few rows would make many small pages: their rows go to the other pivots
        pivots = pivots[np.bincount(nearest, minlength=len(pivots)) >= PAGE // 2]
        if len(pivots) > 1:
            nearest = (squares + (pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
            groups = [(i, np.flatnonzero(nearest == i)) for i in range(len(pivots))]
        else:  # nothing tells these rows apart but their distance from the centre
            groups = list(enumerate(np.array_split(order, 2)))
            pivots = np.stack([points[g[len(g) // 2]] for _, g in groups])
        exact = lambda i, g: np.linalg.norm(points[g] - pivots[i], axis=1)
        node["children"] = np.array([self._grow(rows[g], pivots[i], exact(i, g)) for i, g in groups])
        node["centres"] = pivots[[i for i, _ in groups]]
        node["apart"] = np.linalg.norm(node["centres"] - centre, axis=1)
        node["radii"] = np.array([self.nodes[c]["radius"] for c in node["children"]])
        return number

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors for each query but its own id.

        Vectors below a query's ``floor`` don't count. Ties go to smaller ids; a score of -inf means that no vector is left. Each query visits
        nodes best first, by its own bounds. Queries whose next node is the same share the read.
        """
        norms = np.einsum("ij,ij->i", queries, queries)
        floor = np.full(len(own), -math.inf) if floor is None else floor
        asked = _Answers(
            queries, own, norms, 1e-6 * (1 + np.sqrt(norms + self.reach)), floor,
            np.sqrt(np.maximum(0, norms + self.reach - 2 * floor)),
            np.full((len(own), k), np.iinfo(np.int64).max), np.full((len(own), k), -math.inf),
        )
        bound = np.full((len(own), len(self.nodes)), math.inf)  # the least distance of anything in a queued node
        away = np.zeros_like(bound)  # distances to the nodes' centres
        bound[:, 0], away[:, 0] = 0, _distances(queries, norms, self.points[:1])[:, 0]
        while True:
            following = bound.argmin(axis=1)
            least = bound[np.arange(len(own)), following]
            active = np.flatnonzero((least <= asked.limit + asked.slack) & (least < math.inf))
            if not len(active):
                return asked.ids, asked.scores
            active = active[np.argsort(following[active], kind="stable")]
            for group in np.split(active, np.flatnonzero(np.diff(following[active])) + 1):
                number = following[group[0]]
                node = self.nodes[number]
                for start in range(0, len(group), step := max(1, CELLS // len(node.get("rows", [0])))):
                    some = group[start : start + step]
                    if "rows" in node:
                        self._read_page(node, asked, some, away[some, number])
                        continue
                    edge = (asked.limit + asked.slack)[some, None]
                    near = np.abs(away[some, number, None] - node["apart"]) - node["radii"] <= edge
                    children = np.flatnonzero(near.any(axis=0))
                    apart = _distances(queries[some], norms[some], node["centres"][children])
                    lowest = np.maximum(bound[some, number, None], apart - node["radii"][children])
                    cells = np.ix_(some, node["children"][children])
                    away[cells], bound[cells] = apart, np.where(near[:, children], lowest, math.inf)
                bound[group, number] = math.inf

    def _read_page(self, node: dict, asked: _Answers, some: np.ndarray, away: np.ndarray) -> None:
        """Merge a page's vectors into the answers of the queries ``some``, ``away`` from its centre."""
        k, edge = asked.ids.shape[1], asked.limit[some] + asked.slack[some]
        # |distance to the centre - stored distance| bounds each vector without computing it
        low, high = np.searchsorted(node["far"], [(away - edge).min(), (away + edge).max()])
        rows = node["rows"][low:high]
        found = asked.queries[some] @ self.points[rows, :-1].T
        found[asked.own[some, None] == self.ids[rows]] = -math.inf
        least = asked.scores[some, -1]
        first = np.flatnonzero(np.isinf(least))
        if len(rows) > k and len(first):
            least[first] = np.partition(found[first], -k, axis=1)[:, -k]
        least = np.maximum(least, asked.floor[some])
        at, row = np.nonzero((found >= least[:, None]) & (found > -math.inf))
        if not len(at):
            return
        better = np.unique(at)
        queries = some[better]
        at_all = np.concatenate([np.repeat(better, k), at])
        ids = np.concatenate([asked.ids[queries].ravel(), self.ids[rows[row]]])
        scores = np.concatenate([asked.scores[queries].ravel(), found[at, row]])
        order = np.lexsort((ids, -scores, at_all))
        starts = np.searchsorted(at_all[order], better)
        best = order[starts[:, None] + np.arange(k)]
        asked.ids[queries], asked.scores[queries] = ids[best], scores[best]
        asked.limit[queries] = np.sqrt(np.maximum(
            0, asked.norms[queries] + self.reach - 2 * np.maximum(scores[best[:, -1]], asked.floor[queries])
        ))


@dataclass
class _Answers:
    """Queries, the least score that counts, the distance beyond which nothing is better, and the best found so far."""

    queries: np.ndarray
    own: np.ndarray
    norms: np.ndarray
    slack: np.ndarray
    floor: np.ndarray
    limit: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _distances(queries: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances of queries, whose added coordinate is 0, from centres."""
    squares = norms[:, None] + (centres**2).sum(axis=1) - 2 * queries @ centres[:, :-1].T
    return np.sqrt(np.maximum(0, squares))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def _answer(k: int):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [np.zeros(0, np.int64)] * 3
        if points.num_rows and queries.num_rows:
            tree = MetricTree(_matrix(points.column("vector").combine_chunks()), points.column("id").to_numpy())
            own = queries.column("id").to_numpy()
            ids, scores = tree.search(_matrix(queries.column("vector").combine_chunks()), own, k, queries.column("floor").to_numpy())
            real = scores > -math.inf
            parts = np.repeat(own, real.sum(axis=1)), ids[real], scores[real].astype(np.int64)
        return pa.table({n: pa.array(p) for n, p in zip(("query_id", "id", "score"), parts)})

    return run


#: For each vector length, the numbers of its regions and their pivots. Vectors of other lengths are in region 0.
Pivots = dict[int, tuple[np.ndarray, np.ndarray]]


def _with_regions(batch: pa.RecordBatch, rows: np.ndarray, regions: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows, pa.int64()))
    return pa.RecordBatch.from_arrays(
        [*taken.columns, pa.array(regions, pa.int32()), pa.array(far, pa.float64())], [*batch.schema.names, "region", "far"]
    )


def _same_length(batch: pa.RecordBatch, pivots: Pivots) -> Iterator[tuple]:
    """For each vector length in a batch: its rows, their vectors, and the numbers and pivots of its regions, if any."""
    vectors = batch.column("vector")
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for width in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == width)
        yield rows, _matrix(vectors.take(pa.array(rows))), *pivots.get(width, (None, None))


def _nearest_region(pivots: Pivots):
    """Add each point's region, that of the nearest pivot, and its distance from the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, far = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            for rows, vectors, numbers, centres in _same_length(batch, pivots):
                if numbers is not None:
                    nearest = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
                    region[rows], far[rows] = numbers[nearest], np.linalg.norm(vectors - centres[nearest], axis=1)
            yield _with_regions(batch, np.arange(batch.num_rows), region, far)

    return run


def worth_a_visit(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Which regions (columns) may hold a vector whose product with a query (rows) reaches the query's ``floor``.

    A vector within a radius of the centre adds at most the query's length times the radius to the centre's product.
    """
    gain = np.linalg.norm(queries, axis=1)[:, None] * radii
    return queries @ centres.T + gain + 1e-6 * (1 + gain) >= floor[:, None]


def _regions_to_visit(pivots: Pivots, radii: np.ndarray, first: bool):
    """A row for each region that a query visits: the most promising one at first, later all others within its bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floor = batch.column("floor").to_numpy(zero_copy_only=False)
            for rows, vectors, numbers, centres in _same_length(batch, pivots):
                if numbers is None:
                    query, region = (np.arange(len(rows) if first else 0), np.zeros(len(rows) if first else 0, int))
                else:
                    best = (vectors @ centres.T).argmax(axis=1)  # exact, so the same both times
                    if first:
                        query, region = np.arange(len(rows)), numbers[best]
                    else:
                        visit = worth_a_visit(vectors, centres, radii[numbers], floor[rows])
                        visit[np.arange(len(rows)), best] = False
                        query, place = np.nonzero(visit)
                        region = numbers[place]
                for start in range(0, len(query), 10_000):
                    part = slice(start, start + 10_000)
                    yield _with_regions(batch, rows[query[part]], region[part], np.zeros(len(query[part])))

    return run


def top_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``points`` with the highest inner product with each row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of integers). Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``; ties go to the smaller id, and a query never finds its own id.
    Only vectors of the same length are compared. Null ids or vectors, and vectors with null
    elements or none, take no part. Inner products are exact below 2^53.

    Points are dealt into regions around at most ``REGIONS`` pivots, and each region into trees of
    about ``TREE_ROWS``. A query first searches its most promising region. The score of the last of
    its ``k`` answers there rules out other regions by their radius, and vectors in those that are left.
    """
    spark = points.sparkSession
    whole = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    points, queries = (
        d.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(whole)
        for d in (points, queries)
    )
    wanted = min(REGIONS, math.ceil(points.count() / TREE_ROWS))
    drawn = {tuple(r["vector"]) for r in points.orderBy(F.xxhash64("id", F.lit(2)), "vector").limit(wanted).collect()}
    pivots: Pivots = {}
    for number, vector in enumerate(sorted(drawn), 1):
        numbers, centres = pivots.get(len(vector), (np.zeros(0, int), np.zeros((0, len(vector)))))
        pivots[len(vector)] = np.append(numbers, number), np.vstack([centres, vector])
    dealt = points.mapInArrow(_nearest_region(pivots), "id long, vector array<long>, region int, far double")
    radii, trees = np.zeros(len(drawn) + 1), [1] * (len(drawn) + 1)
    for row in dealt.groupBy("region").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect():
        radii[row["region"]], trees[row["region"]] = row["far"], math.ceil(row["n"] / TREE_ROWS)

    groups = math.ceil(queries.count() / QUERY_ROWS) or 1
    here_trees = F.get(F.lit(trees), F.col("region"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - F.lit(1)))
    deal = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), n).cast("int")
    width, keys = F.size("vector").alias("width"), ["width", "region", "tree", "part"]
    here = dealt.select("id", "vector", width, "region", deal(here_trees).alias("tree"), every(F.lit(groups)).alias("part"))

    def search(asked: DataFrame, first: bool) -> DataFrame:
        visits = asked.mapInArrow(_regions_to_visit(pivots, radii, first), "id long, vector array<long>, floor double, region int, far double")
        visits = visits.select("id", "vector", "floor", width, "region", deal(F.lit(groups)).alias("part"), every(here_trees).alias("tree"))
        return here.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(_answer(k), "query_id long, id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda answers: answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    path = new_run_dir(spark, "nearest_answers")
    ranked(search(queries.withColumn("floor", F.lit(-math.inf)), True)).drop("rank").write.parquet(path)
    found = spark.read.schema("query_id long, id long, score long").parquet(path)
    last = found.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor")
    )
    asked = queries.join(last, "id", "left").select("id", "vector", F.coalesce("floor", F.lit(-math.inf)).alias("floor"))
    return ranked(found.unionByName(search(asked, False))).select("query_id", "rank", "id", "score")
