"""Exact search for the vectors with the largest inner products, by vector-approximation files.

Vectors and queries are laid out in tiles of bounded size. Each tile keeps its
vectors twice: exactly, and as one small cell number for each component. A scan
of the cells bounds every score from above; exact vectors are then read in order
of their bounds until no bound left reaches the kth best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells for each component.
CELLS = 256
#: ``query`` is a hash of the query's vector, as a vec_id may stand for several.
FOUND = "query_id long, query long, vec_id long, score long"


class CellFile:
    """Vectors with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only the first k + 1 can be in a result (one may be the query itself).
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by_vector = np.argsort(same, kind="stable")
        first = np.searchsorted(same[by_vector], same[by_vector])
        keep = np.sort(by_vector[np.arange(len(same)) - first <= k])
        self.ids, self.vectors = ids[keep], vectors[keep]
        low, high = self.vectors.min(axis=0).astype(np.float64), self.vectors.max(axis=0).astype(np.float64)
        self.width = np.maximum((high - low) / CELLS, 1e-9)
        self.low = low
        self.cells = np.minimum((self.vectors - low) / self.width, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a number that the score can't exceed: the score of the cell's middle and half its width."""
        queries = queries.astype(np.float64)
        middle = (queries * self.width) @ self.cells.T.astype(np.float64)
        slack = np.abs(queries) @ self.width / 2 + queries @ (self.low + self.width / 2)
        # Rounding errors of the sums stay far below this share of their largest terms.
        return middle + slack[:, None] + 1 + 1e-9 * (np.abs(queries) @ np.maximum(np.abs(self.low), np.abs(self.low + CELLS * self.width)))[:, None]

    def best(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own."""
        order = np.argsort(-bound, kind="stable")
        own = np.flatnonzero(self.ids == query_id)
        own = own[(self.vectors[own] == query).all(axis=1)][:1]
        order = order[~np.isin(order, own)]
        scores, read, step = np.zeros(0, dtype=np.int64), 0, 4 * k
        while read < len(order) and (len(scores) < k or bound[order[read]] >= np.partition(scores, -k)[-k]):
            scores = np.concatenate((scores, self.vectors[order[read : read + step]] @ query))
            read += step
            step *= 2
        ids = self.ids[order[: len(scores)]]
        top = np.lexsort((ids, -scores))[:k]
        return ids[top], scores[top]


def best_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vectors_per_tile: int = 8192, queries_per_tile: int = 4096
) -> DataFrame:
    """The k vectors with the largest inner product for each query, without the query itself.

    Both tables have vec_id and ``vector`` (array of bigint); equal scores are
    ranked by smaller vec_id. Rows with a null in either column or inside the
    vector, or with an empty vector, take no part, and only vectors of the query's length do. Rows with
    the same vec_id are candidates of their own, and so is another row with the
    query's vec_id. Queries that share a vec_id have their answers one after the
    other under that id, and equal ones count once. Other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score; a query with fewer than k
    candidates gets them all, one without any has no row.
    """
    sound = "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors = vectors.where(sound).select("vec_id", "vector", F.size("vector").alias("length"))
    queries = queries.where(sound).select("vec_id", "vector", F.size("vector").alias("length")).dropDuplicates(["vec_id", "vector"])
    tiles = max(1, -(-vectors.count() // vectors_per_tile))
    query_tiles = max(1, -(-queries.count() // queries_per_tile))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    laid = vectors.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles))).withColumn("query_tile", numbers(query_tiles))
    asked = queries.withColumn("query", F.xxhash64("vector")).withColumn("query_tile", F.pmod(F.xxhash64("vec_id"), F.lit(query_tiles))).withColumn("tile", numbers(tiles))

    def search(of: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        rows = [np.zeros((0, 4), dtype=np.int64)]
        if len(of) and len(ask):
            file = CellFile(of["vec_id"].to_numpy(), np.stack(of["vector"].to_list()).astype(np.int64), k)
            ids, hashes, wanted = ask["vec_id"].to_numpy(), ask["query"].to_numpy(), np.stack(ask["vector"].to_list()).astype(np.int64)
            for at in range(0, len(ids), 256):
                part = slice(at, at + 256)
                for query_id, name, query, bound in zip(ids[part], hashes[part], wanted[part], file.bounds(wanted[part]), strict=True):
                    found, scores = file.best(query_id, query, bound, k)
                    rows.append(np.column_stack((np.full(len(found), query_id), np.full(len(found), name), found, scores)))
        return pd.DataFrame(np.concatenate(rows), columns=["query_id", "query", "vec_id", "score"])

    keys = ["tile", "query_tile", "length"]
    found = laid.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND)
    # Every tile gives its k best, and Spark ranks within each task before it shuffles.
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
