"""Top-k search of many queries over vectors that are split into shards.

1. Equal vectors are one vector with several ids, of which only the smallest can ever be among the best.
2. Vectors that lie near each other share a region: a bounded sample is halved along its widest component, again and
   again, and every vector follows the same cuts. Regions are split into shards by a hash.
3. Every query first searches the shard it lies in. The k-th score found there goes with it, and it visits only the
   regions whose box could hold a vector as good.

Shards and blocks of queries have a fixed size, so a task's memory does not grow with the data. The number of regions
is bounded, and so is the size of all their boxes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.session import stored

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
#: Regions at most, and vectors sampled for each to fit the cuts between them.
REGIONS = 512
SAMPLE_VECTORS = 32

#: (vectors, queries, each query's own vector or -1, least scores, k) -> (query positions, vector positions, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: How vectors are changed before they are compared.
Scale = Callable[[np.ndarray], np.ndarray]


def usable_vectors(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null vectors, null or non-finite components."""
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    some = "true" if allow_zero else "exists(embedding, x -> x != 0)"
    return whole.where("vec_id is not null").where(finite).where(some)


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Every different ``embedding`` with its ``k + 1`` smallest ``ids``; its other copies can't be among the best k.

    Spark applies the limit of the window before it shuffles, so a vector with very many copies reaches no task in bulk.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (vectors.withColumn("place", place).where(F.col("place") <= k + 1)
            .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))


class Regions:
    """A tree of cuts that deals the vectors of one length to regions."""

    def __init__(self, sample: np.ndarray, regions: int):
        self.count = 0
        self.root = self._cut(sample, regions)

    def _cut(self, sample: np.ndarray, regions: int):
        if regions > 1 and len(sample) > 1:
            widest = int((sample.max(axis=0) - sample.min(axis=0)).argmax())
            value = float(np.median(sample[:, widest]))
            low = sample[:, widest] < value
            if low.any():
                return (widest, value, self._cut(sample[low], (regions + 1) // 2), self._cut(sample[~low], regions // 2))
        self.count += 1
        return self.count - 1

    def deal(self, vectors: np.ndarray) -> np.ndarray:
        found, waiting = np.zeros(len(vectors), dtype=np.int32), [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, tuple):
                low = vectors[rows, node[0]] < node[1]
                waiting += [(node[2], rows[low]), (node[3], rows[~low])]
            else:
                found[rows] = node
        return found


def _fit_regions(held: DataFrame, scale: Scale, shard_vectors: int) -> dict[int, Regions]:
    """Regions for every length of vectors, fitted on a repeatable sample of bounded size."""
    fitted = {}
    for dim, total in held.groupBy(F.size("embedding")).count().collect():
        regions = min(REGIONS, -(-total // shard_vectors))
        rare = F.pmod(F.xxhash64("embedding", F.lit(9)), F.lit(total)) < regions * SAMPLE_VECTORS
        rows = held.where(F.size("embedding") == dim).where(rare).select("embedding").collect() if regions > 1 else []
        fitted[dim] = Regions(scale(np.array([r.embedding for r in rows], dtype=float).reshape(-1, dim)), regions)
    return fitted


def _boxes(held: DataFrame, scale: Scale) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every length of vectors: its regions, and the smallest and largest value of each component in them."""
    schema = "dim int, region int, low array<double>, high array<double>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (_box(rows.assign(low=rows["embedding"], high=rows["embedding"]), scale)
                        for _, rows in batch.groupby(["dim", "region"]))

    found = (held.select("dim", "region", "embedding").mapInPandas(partial, schema).groupBy("dim", "region")
             .applyInPandas(lambda rows: _box(rows, lambda x: x), schema).toPandas())
    return {dim: (rows["region"].to_numpy(), np.stack(rows["low"].to_list()), np.stack(rows["high"].to_list()))
            for dim, rows in found.groupby("dim")}


def _box(rows: pd.DataFrame, scale: Scale) -> pd.DataFrame:
    low, high = scale(np.stack(rows["low"].to_list())).min(axis=0), scale(np.stack(rows["high"].to_list())).max(axis=0)
    return pd.DataFrame({"dim": rows["dim"].iloc[:1], "region": rows["region"].iloc[:1], "low": [low], "high": [high]})


def search_shards(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str,
                  scale: Scale = lambda x: x, shard_vectors: int = SHARD_VECTORS,
                  block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``scale`` is applied to all vectors before they are compared. Ties go to the smaller ``vec_id``. A query never finds
    itself, nor vectors of another length. A repeated row changes nothing; a ``vec_id`` with several vectors is found,
    and asks, by the best of them.
    """
    held = stored(distinct_vectors(vectors, k))
    regions = _fit_regions(held, scale, shard_vectors)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["dim"] = batch["embedding"].map(len).astype("int32")
            yield from (rows.assign(region=regions[dim].deal(scale(np.stack(rows["embedding"].to_list()))))
                        for dim, rows in batch.groupby("dim"))

    held = stored(held.mapInPandas(deal, "embedding array<double>, ids array<long>, dim int, region int"))
    shards = held.groupBy("dim", "region").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    shard = F.pmod(F.xxhash64("embedding"), F.col("shards"))
    held = held.join(shards, ["dim", "region"]).withColumn("shard", shard)
    queries = stored(vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
                     .mapInPandas(deal, "query_id long, embedding array<double>, dim int, region int")
                     .join(shards, ["dim", "region"]).withColumn("shard", shard))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        own, others = frame[frame["ids"].isna()], frame[frame["ids"].notna()]
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        ids, query_ids = others["ids"].to_numpy(), own["query_id"].to_numpy(dtype=np.int64)
        # A vector that the query alone holds is no candidate for it.
        single = {int(x[0]): place for place, x in enumerate(ids) if len(x) == 1}
        alone = np.array([single.get(q, -1) for q in query_ids.tolist()])
        q, v, scores = search(scale(np.stack(others["embedding"].to_list())), scale(np.stack(own["embedding"].to_list())),
                              alone, own["least"].fillna(-np.inf).to_numpy(dtype=float), k)
        return pd.DataFrame({"query_id": query_ids[q], "ids": ids[v], "score": scores})

    place = ["dim", "region", "shard"]

    def wave(asked: DataFrame) -> DataFrame:
        """The best ids of the shards that ``asked`` names, which are searched in blocks of queries."""
        blocks = asked.groupBy(*place).agg(F.ceil(F.count("*") / block_queries).alias("blocks"))
        asked = (asked.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")))
                 .withColumn("ids", F.lit(None).cast("array<long>")))
        searched = (held.join(blocks, place).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
                    .withColumn("query_id", F.lit(None).cast("long")).withColumn("least", F.lit(None).cast("double")))
        columns = [*place, "block", "query_id", "embedding", "least", "ids"]
        found = (asked.select(columns).unionByName(searched.select(columns)).groupBy(*place, "block")
                 .applyInPandas(run, f"query_id long, ids array<long>, score {score_type}"))
        return found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = stored(best(wave(queries.withColumn("least", F.lit(None).cast("double")))))
    boxes = _boxes(held, scale)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every query once for each region that may hold a vector with the least score or a better one."""
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                numbers, low, high = boxes[dim]
                asked = scale(np.stack(rows["embedding"].to_list()))
                bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
                # Rounding grows with the products that are added up.
                bounds += 1e-12 * dim * (np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)).T)
                query, region = np.nonzero(bounds >= rows["least"].fillna(-np.inf).to_numpy(dtype=float)[:, None])
                yield rows.iloc[query].assign(region=numbers[region])

    known = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    home = F.struct("region", "shard").alias("home")
    roaming = (queries.join(known, "query_id", "left").select("query_id", "embedding", "dim", "region", "least", home)
               .mapInPandas(visit, "query_id long, embedding array<double>, dim int, region int, least double, "
                                   "home struct<region: int, shard: long>")
               .join(shards, ["dim", "region"]).withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
               .where((F.col("region") != F.col("home.region")) | (F.col("shard") != F.col("home.shard"))))
    return best(found.drop("rank").unionByName(wave(stored(roaming))))


class Best:
    """The best k vectors so far for each of several queries, by score, then smaller position."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.rows = np.full((queries, k), np.iinfo(np.int64).max)
        self.least = least

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Score below which a vector can't be among the best."""
        return np.maximum(self.scores[queries, -1], self.least[queries])

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Add the ``scores`` (queries x rows) of vectors; minus infinity leaves one out."""
        useful = scores.max(axis=1) >= self.bound(queries)
        queries, scores = queries[useful], scores[useful]
        if not len(queries):
            return
        scores = np.hstack([self.scores[queries], scores])
        rows = np.hstack([self.rows[queries], np.broadcast_to(rows, (len(queries), len(rows)))])
        order = np.lexsort((rows, -scores), axis=1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.rows[queries] = np.take_along_axis(rows, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, places = np.nonzero((self.scores > -np.inf) & (self.scores >= self.least[:, None]))
        return queries, self.rows[queries, places], self.scores[queries, places]
