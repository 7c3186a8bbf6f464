"""Exact Jaccard join of documents on their word shingles, down to classes of linked documents.

1. Equal shingle sets are one set from here on, so copies cost nothing further.
2. All sets list their shingles in one order. Linked sets differ in so few that some neighbours in that order are
   neighbours in both lists, near their beginning. Sets that share such a run form a family, and links never
   leave a family.
3. A prefix tree joins the sets of each family. Large families are joined in blocks, first each block
   with itself and one other; then only sets outside the family's main class meet all blocks.

Texts that only have a passage in common seldom share a run: its shingles lie scattered among all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm.prefix_tree import Links, link_sets
from scanflow.llm.shingles import mix, run_hashes, set_key, shingle_sets
from scanflow.operators.components import connected_components
from scanflow.operators.joins import join_spread
from scanflow.session import stored, text_batches

#: Shingles of one block of a large family, and of the small families that share a task.
BLOCK_SHINGLES = 600_000
#: Longest run of neighbouring shingles by which sets are dealt to families.
RUN = 3
#: Texts whose runs are compared before any row leaves their task.
LOCAL_TEXTS = 1000


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of its shingle set and the set's key (null for an empty set)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys = [], []
            for shingles in shingle_sets(batch["text"].fillna("").tolist(), words):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield pd.DataFrame({"n_shingles": sizes, "set_key": pd.array(keys, dtype="Int64"),
                                "doc_id": batch["doc_id"].to_numpy()})

    return docs.select("doc_id", "text").mapInPandas(count, "n_shingles long, set_key long, doc_id long")


def common_run(percent: int) -> tuple[int, int]:
    """Length of the runs to compare, and the size from which two linked sets are sure to share one.

    With ``d`` shingles in one set only, the common ones number at least ``percent * d / (100 - percent)`` and fall into
    at most ``d + 1`` runs. A run of ``length`` is missing only if they number ``(length - 1) * (d + 1)`` or less.
    """
    if percent >= 100:
        return 1, 0
    length, least = min(RUN, -(-percent // (100 - percent))), 0
    differing = 1
    while -(-percent * differing // (100 - percent)) <= (length - 1) * (differing + 1):
        least = max(least, differing + (length - 1) * (differing + 1) + 1)
        differing += 1
    return length, least


def leading_runs(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the runs in the leading part of a sorted set; two linked sets have at least one in common.

    The first common run lies behind at most ``length * n * (100 - percent) / 100`` shingles of a set of ``n``. Sets so
    small that runs may be missing list single shingles, which need a shorter part.
    """
    n, (length, least) = len(shingles), common_run(percent)
    runs = [run_hashes(shingles[:length * n * (100 - percent) // 100 + length], length)] if n >= least else []
    if least and n * percent < 100 * least:
        runs.append(run_hashes(shingles[:n * (100 - percent) // 100 + 1], 1))
    return np.concatenate(runs)


def family_edges(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (``src``, ``dst``) between keys of sets that share a leading run.

    Sets that share a run within one task are tied there, and only one of them goes on, so a run that very many sets
    share reaches no task in bulk. Copies have one key and are tied to nothing.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), LOCAL_TEXTS):
                texts = batch["text"].iloc[start:start + LOCAL_TEXTS].fillna("").tolist()
                found = [shingles for shingles in shingle_sets(texts, words) if len(shingles)]
                if not found:
                    continue
                runs = [leading_runs(shingles, percent) for shingles in found]
                keys = np.repeat(np.array([set_key(shingles) for shingles in found]), list(map(len, runs)))
                runs, first, member = np.unique(np.concatenate(runs), return_index=True, return_inverse=True)
                ties = np.unique(np.stack([keys, keys[first[member]]], axis=1), axis=0)
                ties = ties[ties[:, 0] != ties[:, 1]]
                order = np.argsort(first)
                yield pd.DataFrame({"run": np.concatenate([runs[order], mix(ties[:, 0].view(np.uint64))]).view(np.int64),
                                    "src": np.concatenate([keys[first[order]], ties[:, 0]]),
                                    "dst": np.concatenate([keys[first[order]], ties[:, 1]])})

    rows = docs.select("text").mapInPandas(spread, "run long, src long, dst long")
    # Ties carry their other end; the rest get the smallest key that holds the same run.
    smallest = F.expr("min(if(src = dst, src, null)) over (partition by run)")
    return (rows.select("src", F.when(F.col("src") == F.col("dst"), smallest).otherwise(F.col("dst")).alias("dst"))
            .where("src != dst").distinct())


def _join_groups(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each group of ``members`` (doc_id, set_key, family, bin, asks) as edges.

    Only sets with ``asks`` are compared with the others of their family and bin.
    """
    def join(frame: pd.DataFrame) -> pd.DataFrame:
        sources, roots = [], []
        frame = frame.sort_values("set_key", kind="stable")
        sets = np.empty(len(frame), dtype=object)
        sets[:] = list(shingle_sets(frame["text"].tolist(), words))
        frame = frame[["set_key", "asks", "family"]]
        keys, asks = frame["set_key"].to_numpy(), frame["asks"].to_numpy()
        for at in frame.groupby("family").indices.values():
            links = link_sets(list(sets[at]), percent, Links(len(at)), np.flatnonzero(asks[at]))
            moved = np.flatnonzero(links.root != np.arange(len(at)))
            sources.append(keys[at][moved])
            roots.append(keys[at][links.root[moved]])
        return pd.DataFrame({"src": np.concatenate(sources), "dst": np.concatenate(roots)})

    return (members.hint("merge").join(docs.select("doc_id", "text"), "doc_id")
            .groupBy("bin").applyInPandas(join, "src long, dst long"))


def link_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Classes of documents linked by similar shingle sets, over whole texts.

    Two documents link when their sets of distinct ``words``-word shingles share at least ``percent``
    hundredths of their union. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable by links. A document without words (or text) has no shingles and stays alone.
    Shingles and sets are told apart by 64-bit hashes. ``doc_id`` must be unique and not null.

    Tables of ids compress so well that Spark takes them for small and would broadcast them through its driver, whatever
    their number of rows. Hence the merge joins.
    """
    with text_batches(docs.sparkSession):
        sizes = stored(shingle_counts(docs, words))
        edges = stored(family_edges(docs, words, percent))
    sets = stored(sizes.where("set_key is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")))
    families = connected_components(edges)
    families = families.withColumnsRenamed({"node": "set_key", "component": "family"})
    copies, sets = sets, stored(sets.drop("copies").join(families.hint("merge"), "set_key"))
    totals = sets.groupBy("family").agg(F.sum("n").alias("shingles"), F.count("*").alias("members"))
    shingles, members = sets.agg(F.sum("n"), F.count("*")).first()
    bins = 1 + (shingles or 0) // BLOCK_SHINGLES
    placed = (join_spread(sets, totals, "family", "members", by="set_key", total=members, merge=True)
              .withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")))
    small = placed.where("blocks = 1").withColumn("bin", F.pmod(F.xxhash64("family"), F.lit(bins)))
    # Block 0 of a large family meets every block, and so gives most sets a way to the main class.
    large = placed.where("blocks > 1")
    first = large.withColumn("with", F.explode(F.expr("if(block = 0, sequence(0, blocks - 1), array(block))")))
    first = first.withColumn("bin", F.xxhash64("family", "with"))
    columns = ["doc_id", "set_key", "family", "bin", F.lit(True).alias("asks")]
    edges = stored(_join_groups(small.select(*columns).unionByName(first.select(*columns)), docs, words, percent))

    if not large.isEmpty():
        labels = connected_components(edges).withColumnRenamed("node", "set_key")
        labelled = large.join(labels.hint("merge"), "set_key", "left").withColumn("label", F.coalesce("component", "set_key"))
        main = (labelled.groupBy("family", "label").agg(F.count("*").alias("n"))
                .groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main")))
        labelled = stored(labelled.join(main, "family"))
        rest = labelled.where("label != main")
        asking = rest.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("askers"))
        rest = rest.join(asking, "family").withColumn("asker", F.pmod(F.xxhash64("set_key", F.lit(1)), "askers"))
        pairs = (rest.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("asks", F.lit(True))
                 .unionByName(labelled.join(asking, "family")
                              .withColumn("asker", F.explode(F.expr("sequence(0L, askers - 1L)")))
                              .withColumn("other", F.col("block")).withColumn("asks", F.lit(False))))
        pairs = (pairs.groupBy("doc_id", "set_key", "family", F.xxhash64("family", "asker", "other").alias("bin"))
                 .agg(F.max("asks").alias("asks")))
        edges = edges.unionByName(stored(_join_groups(pairs, docs, words, percent)))

    classes = connected_components(edges).withColumnsRenamed({"node": "set_key", "component": "class"})
    placed = stored(copies.join(classes.hint("merge"), "set_key", "left").withColumn("class", F.coalesce("class", "set_key")))
    smallest = placed.groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    placed = join_spread(placed.drop("doc_id"), smallest, "class", "members", by="set_key", total=placed.count(), merge=True)
    # Documents without words have no set, and stay alone.
    return (join_spread(sizes, placed.select("set_key", "component_id", "copies"), "set_key", "copies", by="doc_id",
                        total=sizes.count(), how="left", merge=True)
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
