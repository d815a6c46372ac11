"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and small enough to go to every task; every row is then
filed under the leaf that it descends to. A query walks the tree best bin first: a priority queue
holds the branches not taken, and the most promising one is opened next. How many leaves it opens
is calibrated, by widening until queries of the sample find enough of their true neighbours.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep
from cohortlens.llm.vectors import best, matrix, ranked, usable

SAMPLE_ROWS = 16_384                              # rows that the tree is fitted on, about
LEAF_ROWS, BRANCHES, ROUNDS = 128, 8, 8
TRIALS, RECALL = 256, 0.97                        # queries for calibration and what they must find
CELL_ROWS = 4_096


class Tree:
    """Centres of all nodes; ``children[i]`` is empty for a leaf."""

    def __init__(self, sample: np.ndarray):
        self.children: list[list[int]] = [[]]
        centres = [sample.mean(0)]
        rng, todo = np.random.default_rng(11), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= LEAF_ROWS:
                continue
            means = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(ROUNDS):
                near = self._nearest(rows, means)
                means = np.stack([rows[near == j].mean(0) if (near == j).any() else means[j] for j in range(len(means))])
            parts = [rows[near == j] for j in range(len(means))]
            if max(map(len, parts)) == len(rows):
                continue                          # nothing but equal vectors
            for part in parts:
                if len(part):
                    self.children[node].append(len(centres))
                    self.children.append([])
                    todo.append((len(centres), part))
                    centres.append(part.mean(0))
        self.centres = np.stack(centres)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmax(rows @ centres.T - (centres * centres).sum(1) / 2, axis=1)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        leaf, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not self.children[node]:
                leaf[at] = node
            elif len(at):
                near = self._nearest(rows[at], self.centres[self.children[node]])
                todo += [(child, at[near == j]) for j, child in enumerate(self.children[node])]
        return leaf

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that ``query`` opens, best bin first."""
        promise = -(self.centres @ query)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (promise[child], child))
        return found

    def calibrate(self, sample: np.ndarray, k: int) -> int:
        """The fewest leaf visits with which sample queries find ``RECALL`` of their ``k`` nearest."""
        leaves = sum(not c for c in self.children)
        home, steps = self.leaf_of(sample), []
        for i in range(0, len(sample), max(1, len(sample) // TRIALS)):
            scores = sample @ sample[i]
            scores[i] = -np.inf
            step = {leaf: n + 1 for n, leaf in enumerate(self.visits(sample[i], leaves))}
            steps += [step[leaf] for leaf in home[np.argsort(-scores)[:min(k, len(sample) - 1)]]]
        return int(np.quantile(steps, RECALL, method="higher")) if steps else leaves


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, about the ``k`` other rows with the
    largest inner product: ``query_id, rank, vec_id, score``, where the score is exact.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. Vectors that are NULL, zero or
    hold NULL or non-finite components take no part. An id is returned once,
    however often its row repeats. Ties go to the smaller ``vec_id``; with no more than ``k`` candidates all are returned; an empty table gives no rows."""
    rows = usable(vectors, zero=False)
    total = rows.count()
    share = int(min(1.0, SAMPLE_ROWS / max(total, 1)) * (1 << 31))
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 31)) < share).toArrow()
    if drawn.num_rows <= k:
        drawn = rows.limit(SAMPLE_ROWS).toArrow()
    sample, sample_ids = matrix(drawn.column(1)), drawn.column(0).to_numpy()
    if not len(sample):
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").where("false")
    tree = Tree(sample)
    most = tree.calibrate(sample, k)

    def file(batches):
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])
    filed = keep(rows.mapInArrow(file, "vec_id long, vector array<double>, leaf long"), "leaves")

    def ask(batches):
        for batch in batches:
            leaves, floors, known, scores = [], [], [], []
            for query_id, query in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                leaves.append(tree.visits(query, most))
                # The sample is part of the table: its best rows are results already, and only rows
                # that score as much as the k-th of them can still displace any.
                products = sample @ query
                products[sample_ids == query_id] = -np.inf
                top = best(products, sample_ids, k)
                top = top[sample_ids[top] != query_id]
                known.append(sample_ids[top])
                scores.append((sample[top] * query).sum(1))
                floors.append(products[top[-1]] - 1e-9 if len(top) == k else -np.inf)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaves, pa.list_(pa.int64())), pa.array(floors, pa.float64()),
                 pa.array(known, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))],
                ["vec_id", "vector", "leaves", "floor", "known", "scores"])
    asking = keep(rows.where(F.col("vec_id") % every == 0).mapInArrow(
        ask, "vec_id long, vector array<double>, leaves array<long>, floor double, known array<long>, scores array<double>"), "queries")
    sampled = (asking.select(F.col("vec_id").alias("query_id"), F.explode(F.arrays_zip("known", "scores")).alias("hit"))
               .select("query_id", F.col("hit.known").alias("vec_id"), F.col("hit.scores").alias("score")))
    queries = asking.select("vec_id", "vector", "floor", F.explode("leaves").alias("leaf"))

    # A leaf with many rows or queries is cut into cells of bounded size.
    parts = keep(filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
                 .select("leaf", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("row_parts")), "leaf-sizes")
    groups = -(-total // (every * CELL_ROWS)) or 1
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    every_part = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    there = (filed.join(parts, "leaf").withColumn("a", own(F.col("row_parts")))
             .withColumn("b", every_part(F.lit(groups))).withColumn("floor", F.lit(None).cast("double")))
    asked = (queries.join(parts, "leaf").withColumn("a", every_part(F.col("row_parts")))
             .withColumn("b", own(F.lit(groups))))
    columns = ["leaf", "a", "b", "vec_id", "vector", "floor"]

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell.column("floor").is_valid().to_numpy()
        x, ids, floor = matrix(cell.column("vector")), cell.column("vec_id").to_numpy(), cell.column("floor").to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        here, here_ids = x[~asks], ids[~asks]
        for query, query_id, least in zip(x[asks], ids[asks], floor[asks]):
            at = np.flatnonzero((here @ query >= least) & (here_ids != query_id))
            scores = (here[at] * query).sum(1)    # the same sum for equal vectors in any cell
            top = best(scores, here_ids[at], k)
            found.append((np.full(len(top), query_id), here_ids[at[top]], scores[top]))
        query_id, vec_id, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = (there.select(columns).unionByName(asked.select(columns)).groupBy("leaf", "a", "b")
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    return ranked(found.unionByName(sampled).dropDuplicates(["query_id", "vec_id"]), k)
