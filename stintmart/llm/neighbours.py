"""Approximate nearest neighbours by a graph that improves itself.

In each round the vectors meet in groups, and every vector keeps the nearest it
has met. Groups gather around the middles of neighbourhoods drawn from the graph
so far, other ones each time. Rounds end when hardly a link changes. A query then
walks the finished graph, as neighbours of neighbours are likely neighbours.

Vectors are compared by inner product. For the graph they get one more
coordinate that makes them equally long, so that a large inner product and a
small distance are the same thing.

Groups have a bounded size, and a vector joins one group a round, however many
there are. On the walk, queries go to the vectors they visit, not the other way
round, as there are fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.llm import texts, vectors
from stintmart.sources import tables

_LINKS = "part long, nodes array<long>, others array<long>, scores array<float>"
_POOL = "part long, node long, others array<long>, scores array<float>, open array<boolean>, x binary"
_POOL_NAMES = [c.split()[0] for c in _POOL.split(", ")]
_PART = 8192


class Lists:
    """Entries of list columns side by side, each with the row it belongs to."""

    def __init__(self, table: pa.Table | pa.RecordBatch, *names: str):
        first = table.column(names[0])
        first = first.combine_chunks() if isinstance(first, pa.ChunkedArray) else first
        lengths = first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.values = [self._flat(table.column(n)) for n in names]

    @staticmethod
    def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False)


def _best(node: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` nearest different others of each node, nearest first; a link that was there before stays old."""
    order = np.lexsort((fresh, other, node))
    node, other, score, fresh = node[order], other[order], score[order], fresh[order]
    new = np.r_[True, (node[1:] != node[:-1]) | (other[1:] != other[:-1])][:len(node)]
    node, other, score, fresh = node[new], other[new], score[new], fresh[new]
    order = np.lexsort((-score, node))
    node = node[order]
    kept = np.arange(len(node)) - np.searchsorted(node, node) < most
    order = order[kept]
    return node[kept], other[order], score[order], fresh[order]


def _as_rows(node: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Sorted entries as one row per node with a list per value."""
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]][:len(node)])
    offsets = pa.array(np.r_[first, len(node)].astype(np.int32))
    return node[first], [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as packed 32-bit numbers."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1)


def prepare(rows: DataFrame) -> DataFrame:
    """Number the usable rows of ``rows(vec_id, embedding)`` and write them with their equally long, packed vectors."""
    square = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    rows = vectors.usable(rows.select("vec_id", "embedding")).where(F.exists("embedding", lambda v: v != 0))
    longest = float(np.sqrt(rows.agg(F.max(square)).first()[0] or 1.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors.matrix(batch.column(2)) / longest
            x = np.c_[x, np.sqrt(np.clip(1 - (x * x).sum(1), 0, None))].astype(np.float32) if len(x) else np.empty((0, 1), np.float32)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([v.tobytes() for v in x], pa.binary()), pa.array(x[:, -1])], names=[*batch.schema.names, "x", "added"])

    numbered = rows.select(F.monotonically_increasing_id().alias("node"), "vec_id", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema)
    return texts.stage(numbered.mapInArrow(run, f"{kinds}, x binary, added float"), "vectors")


def _part(node: str | Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(parts))


def _centres(graph: DataFrame, count: int, turn: int, near: int = 16) -> np.ndarray:
    """The middles of ``count`` neighbourhoods of the graph, drawn anew each ``turn``; at first, of single vectors."""
    drawn = graph.orderBy(F.xxhash64("node", F.lit(turn)), "node").limit(count)
    others = F.array().cast("array<long>")
    if "others" in graph.columns:
        others = F.slice(F.coalesce("others", others), 1, near)
    members = drawn.select(F.col("node").alias("centre"), F.explode(F.concat(F.array("node"), others)).alias("node"))
    rows = graph.select("node", "x").join(F.broadcast(members), "node").orderBy("centre", "node").select("centre", "x").collect()
    x = np.frombuffer(b"".join(bytes(r.x) for r in rows), np.float32).reshape(len(rows), -1)
    first = np.flatnonzero(np.r_[True, np.diff([r.centre for r in rows]) != 0])
    middles = np.add.reduceat(x, first)
    return middles / np.maximum(np.linalg.norm(middles, axis=1), 1e-9)[:, None]


def _dealt(rows: DataFrame, centres: np.ndarray, turn: int) -> DataFrame:
    """``rows(node, x, ...)`` with the ``cell`` and ``share`` that name each vector's group: the nearest centre's.

    Where more than two parts' worth gather around a centre, they are dealt out to several groups by chance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_matrix(batch.column("x")) @ centres.T).argmax(1) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=[*batch.schema.names, "cell"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(run, f"{kinds}, cell int")
    sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    shares = F.array(*[F.lit(-(-sizes.get(c, 0) // (2 * _PART)) or 1) for c in range(len(centres))])
    return placed.withColumn("share", F.pmod(F.xxhash64("node", F.lit(turn)), F.get(shares, F.col("cell"))).cast("int"))


def _met(graph: DataFrame, parts: int, degree: int, turn: int) -> DataFrame:
    """New links from comparing all vectors of each group; only those nearer than a vector's last neighbour."""

    def run(table: pa.Table) -> pa.Table:
        x, worst, found = _matrix(table.column("x")), table.column("worst").to_numpy(), []
        k = min(degree, len(x) - 1)
        for start in range(0, len(x), 512):
            score = x[start:start + 512] @ x.T
            score[np.arange(len(score)), np.arange(start, start + len(score))] = -np.inf
            near = np.argpartition(score, -k, axis=1)[:, -k:] if k else np.empty((len(score), 0), int)
            value = np.take_along_axis(score, near, 1)
            a, b = np.nonzero(value > worst[start:start + 512, None])
            found.append((a + start, near[a, b], value[a, b]))
        links = map(np.concatenate, zip(*found))
        return pa.Table.from_batches([_by_part(table.column("node").to_numpy(), table.column("part").to_numpy(), *links)])

    worst = F.lit(-np.inf)
    if "others" in graph.columns:
        worst = F.coalesce(F.when(F.size("others") >= degree, F.try_element_at("scores", F.lit(-1))), worst)
    rows = graph.select("node", "x", worst.cast("float").alias("worst"), _part("node", parts).alias("part"))
    return _dealt(rows, _centres(graph, parts, turn), turn).groupBy("cell", "share").applyInArrow(run, _LINKS)


def _by_part(ids: np.ndarray, part: np.ndarray, node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """Links between rows of ``ids``, one list for each part whose nodes they are for."""
    order = np.argsort(part[node], kind="stable")
    to, lists = _as_rows(part[node][order], ids[node[order]], ids[other[order]], score[order].astype(np.float32))
    return pa.RecordBatch.from_arrays([pa.array(to), *lists], names=["part", "nodes", "others", "scores"])


def _merged(points: DataFrame, links: DataFrame, parts: int, degree: int) -> DataFrame:
    """(node, x, others, scores, fresh): every vector with the best of its links, written."""
    names = ["node", "x", "others", "scores", "fresh"]

    def run(table: pa.Table) -> pa.Table:
        own, new = table.filter(table.column("x").is_valid()), Lists(table.filter(table.column("x").is_null()), "nodes", "others", "scores")
        ids, old = own.column("node").to_numpy(), Lists(own, "others", "scores")
        node, other, score, fresh = _best(*map(np.concatenate, zip((ids[old.row], *old.values), new.values)),
                                          np.arange(len(old.row) + len(new.row)) >= len(old.row), degree)
        rows, lists = _as_rows(node, other, score, fresh)
        at = pc.index_in(own.column("node"), pa.array(rows))  # none for a vector without neighbours
        return pa.table([own.column("node"), own.column("x"), *[x.take(at.combine_chunks()) for x in lists]], names=names)

    rows = points.select(_part("node", parts).alias("part"), *[c for c in names[:4] if c in points.columns])
    return texts.stage(rows.unionByName(links, allowMissingColumns=True).groupBy("part").applyInArrow(
        run, "node long, x binary, others array<long>, scores array<float>, fresh array<boolean>"), "graph")


def neighbour_graph(points: DataFrame, degree: int = 48, settled: float = 0.05) -> DataFrame:
    """(node, x, others, scores, fresh) from ``prepare``'s rows: about ``degree`` nearest neighbours of each, nearest first.

    Rounds end when less than a share ``settled`` of the links is new.
    """
    count = points.count()
    if not count:
        kinds = {"others": "long", "scores": "float", "fresh": "boolean"}
        return points.select("node", "x", *[F.array().cast(f"array<{kind}>").alias(name) for name, kind in kinds.items()])
    parts = -(-count // _PART)
    graph, turn = points, 0
    while True:
        graph = _merged(graph, _met(graph, parts, degree, turn), parts, degree)
        total, new = graph.agg(F.sum(F.size("others")), F.sum(F.size(F.filter("fresh", lambda f: f)))).first()
        if parts == 1 or not total or new <= settled * total:
            return graph
        turn += 1


def _starts(rows: DataFrame, points: DataFrame, count: int, width: int) -> DataFrame:
    """``rows(part, node, others, x)`` with places to start from: own neighbours and the best of the ``count`` longest vectors."""
    longest = points.orderBy("added", "node").limit(count).select("node", "x").collect()
    ids, far = np.array([r.node for r in longest]), [bytes(r.x) for r in longest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = np.frombuffer(b"".join(far), np.float32).reshape(len(far), -1)[:, :-1]
        for batch in batches:
            score = _matrix(batch.column("x"))[:, :-1] @ x.T if batch.num_rows else np.empty((0, len(ids)))
            best = ids[np.argsort(-score, axis=1)[:, :width]]
            others = [np.union1d(np.array((own or [])[:width], np.int64), more) for own, more in zip(batch.column("others").to_pylist(), best)]
            yield pa.RecordBatch.from_arrays([
                batch.column("part"), batch.column("node"), pa.array([o.astype(np.int64) for o in others], pa.list_(pa.int64())), batch.column("x")],
                names=["part", "node", "others", "x"])

    return rows.select("part", "node", "others", "x").mapInArrow(run, "part long, node long, others array<long>, x binary")


def _visits(pool: DataFrame, lists: DataFrame, shelves: int) -> DataFrame:
    """(shelf, part, node, x, others): the vectors of each shelf that a query's ``lists`` name and its ``pool`` row does not."""

    def run(table: pa.Table) -> pa.Table:
        own = table.filter(table.column("x").is_valid()).sort_by("node")
        queries, known, new = own.column("node").to_numpy(), Lists(own, "others"), table.filter(table.column("x").is_null())
        named = Lists(new, "others")
        query = np.r_[known.row, np.searchsorted(queries, new.column("node").to_numpy()[named.row])]
        other, is_new = np.r_[known.values[0], named.values[0]], np.arange(len(query)) >= len(known.row)
        order = np.lexsort((is_new, other, query))
        query, other, is_new = query[order], other[order], is_new[order]
        kept = np.r_[True, (query[1:] != query[:-1]) | (other[1:] != other[:-1])][:len(query)] & is_new & (other != queries[query])
        query, other = query[kept], other[kept]
        order = np.argsort(query * shelves + other % shelves, kind="stable")
        place, (others,) = _as_rows((query * shelves + other % shelves)[order], other[order])
        own = own.take(pa.array(place // shelves))
        return pa.table([pa.array(place % shelves), own.column("part"), own.column("node"), own.column("x"), others],
                        names=["shelf", "part", "node", "x", "others"])

    return pool.select("part", "node", "x", "others").unionByName(lists, allowMissingColumns=True).groupBy("part").applyInArrow(
        run, "shelf long, part long, node long, x binary, others array<long>")


def _scored(visits: DataFrame, graph: DataFrame, shelves: int, width: int) -> DataFrame:
    """(part, node, others, scores): the ``width`` nearest vectors of each visit."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("node")
        entries, ids = Lists(left, "others"), right.column("node").to_numpy()
        row, other, at = entries.row, entries.values[0], np.searchsorted(ids, entries.values[0])
        score = np.empty(len(row), np.float32)
        if len(row):
            q, x = _matrix(left.column("x"))[:, :-1], _matrix(right.column("x"))[:, :-1]
            for a in range(0, len(row), 1 << 16):
                score[a:a + (1 << 16)] = np.einsum("ij,ij->i", q[row[a:a + (1 << 16)]], x[at[a:a + (1 << 16)]])
        row, other, score, _ = _best(row, other, score, np.ones(len(row), bool), width)
        rows, lists = _as_rows(row, other, score)
        left = left.take(pa.array(rows))
        return pa.table([left.column("part"), left.column("node"), *lists], names=["part", "node", "others", "scores"])

    return visits.groupBy("shelf").cogroup(graph.select(F.pmod("node", F.lit(shelves)).alias("shelf"), "node", "x").groupBy("shelf")).applyInArrow(
        run, "part long, node long, others array<long>, scores array<float>")


def _walk(graph: DataFrame, points: DataFrame, queries: DataFrame, width: int, starts: int = 1000) -> DataFrame:
    """(node, others): the ``width`` nearest found for each query node of ``queries(node)``.

    Each step visits the neighbours of all nodes on a query's list that have
    not been followed yet; the walk ends when a step finds nothing nearer.
    Vectors stand on shelves; a query goes once to each shelf where it visits any.
    """
    parts, shelves = max(1, -(-queries.count() // 256)), max(8, -(-points.count() // (4 * _PART)))
    own = graph.join(queries, "node", "left_semi").withColumn("part", _part("node", parts))

    def run(table: pa.Table) -> pa.Table:
        own, new = table.filter(table.column("x").is_valid()).sort_by("node"), table.filter(table.column("x").is_null())
        queries, known, found = own.column("node").to_numpy(), Lists(own, "others", "scores"), Lists(new, "others", "scores")
        query = np.r_[known.row, np.searchsorted(queries, new.column("node").to_numpy()[found.row])]
        best = _best(query, *map(np.concatenate, zip(known.values, found.values)), np.arange(len(query)) >= len(known.row), width)
        rows, lists = _as_rows(*best)
        own = own.take(pa.array(rows))
        return pa.table([own.column("part"), own.column("node"), *lists, own.column("x")], names=_POOL_NAMES)

    begun = texts.stage(_starts(own, points, starts, width // 2), "starts")
    none = {"others": F.array().cast("array<long>"), "scores": F.array().cast("array<float>")}
    pool, lists = begun.withColumns(none), begun.drop("x")
    while True:
        found = _scored(_visits(pool, lists, shelves), graph, shelves, width)
        pool = texts.stage(pool.select("part", "node", "x", "others", "scores").unionByName(found, allowMissingColumns=True).groupBy(
            "part").applyInArrow(run, _POOL), "walk")
        ahead = pool.select("part", F.col("node").alias("query"), F.explode(F.filter(
            F.arrays_zip("others", "open"), lambda s: s["open"])).alias("s")).select("part", "query", F.col("s.others").alias("node"))
        if ahead.isEmpty():
            return pool.select("node", "others")
        lists = ahead.join(graph.select("node", "others"), "node").select("part", F.col("query").alias("node"), "others")


def nearest(rows: DataFrame, is_query: Column, count: int = 20, degree: int = 48) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` largest inner products found for each row that ``is_query`` picks.

    Every row of ``rows(vec_id, embedding)`` is indexed; a query's own row is no
    candidate. Scores are those of the original vectors, in double precision;
    ties go to the smaller vec_id. The search is approximate: ``degree`` and
    the length of a query's list, twice the larger of ``count`` and ``degree``, trade time for recall.

    Vectors that are NULL, empty, zero, of an unusual length or hold NULL or
    non-finite entries take no part. Rows that repeat are candidates of their
    own. A single row has no neighbours, an empty table gives no rows.
    """
    points = prepare(rows)
    graph = neighbour_graph(points, max(degree, count))
    queries = points.where(is_query).select("node")
    found = _walk(graph, points, queries, 2 * max(count, degree)).select(F.col("node").alias("query"), F.explode("others").alias("node"))
    product = F.aggregate(F.zip_with("q", "embedding", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, v: s + v)
    scored = found.join(points.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("q")), "query").join(
        points.select("node", "vec_id", "embedding"), "node").select("query", "query_id", "vec_id", product.alias("score"), "node")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "node")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(tables.read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
