"""Exact nearest vectors by inner product, found by selection on score histograms.

Every pass scores all candidates against a block of queries and counts the scores of each query in
equal bins. The counts of all tasks together show which bin holds the k-th highest score; the next pass splits that
bin, until it is one score wide. A last pass takes what lies above that score and fills up with the
smallest ids among its ties. So tasks exchange counts, never scores or candidate lists.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.sources.store import cut_lineage, new_scratch_dir
from sessionbars.sources.tables import spread

#: Components are compared as floor(SCALE * x).
SCALE = 1024
BINS = 2048
#: A block of queries is what the driver and each task hold at once.
BLOCK_QUERIES = 2048
BLOCK_BYTES = 1 << 24
#: Scores that a task computes at once.
TILE = 1 << 21
RESULT = "query_id long, rank int, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the components as whole numbers; rows with a null or non-finite part are left out."""
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end in zeros."""
    flat, size = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (size == width).all():
        return flat.reshape(-1, width)
    out, row = np.zeros((len(size), width), dtype=np.int64), np.repeat(np.arange(len(size)), size)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


class Queries:
    """A block of queries, sorted by id, and where the search for each one's k-th score stands.

    The k-th highest score lies from `low` to below `high`, in one of BINS bins of `width` scores; `above` scores are higher.
    """

    def __init__(self, ids: np.ndarray, v: np.ndarray, bound: np.ndarray, k: int):
        self.ids, self.v, self.k = ids, v, k
        self.low = -bound
        self.high = bound + 1
        self.width = (2 * bound) // BINS + 1
        self.above = np.zeros(len(ids), dtype=np.int64)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Candidate ids and their scores by query; a query's own row scores lower than all bins."""
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), _matrix(batch.column(1), self.v.shape[1])
            largest = float(np.abs(found).max(initial=0)) * float(np.abs(self.v).max(initial=0)) * max(1, self.v.shape[1])
            kind = np.float64 if largest < 2**53 else np.int64  # floating point is exact up to here, and much faster
            right, step = self.v.T.astype(kind), max(1, TILE // len(self.ids))
            for k in range(0, len(ids), step):
                part = ids[k:k + step]
                scores = (found[k:k + step].astype(kind) @ right).astype(np.int64)
                place = np.minimum(np.searchsorted(self.ids, part), len(self.ids) - 1)
                own = np.flatnonzero(self.ids[place] == part)
                scores[own, place[own]] = np.iinfo(np.int64).min
                yield part, scores

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many candidates of a task fall into each bin, from the highest bin to the one with the task's own k-th.

        The k-th score of all candidates can't be lower than that of some, so the counts below don't matter.
        """
        counts, least = np.zeros((len(self.ids), BINS), dtype=np.int64), self.low.copy()
        for _, scores in self.scores(batches):
            row, query = np.nonzero((scores >= least) & (scores < self.high))
            place = (scores[row, query] - self.low[query]) // self.width[query]
            counts += np.bincount(query * BINS + place, minlength=counts.size).reshape(counts.shape)
            from_top = counts[:, ::-1].cumsum(axis=1)
            needed = self.k - self.above
            reached = np.where(from_top[:, -1] >= needed, BINS - 1 - (from_top >= needed[:, None]).argmax(axis=1), 0)
            least = self.low + reached * self.width
        counts[np.arange(BINS) < ((least - self.low) // self.width)[:, None]] = 0
        query, place = np.nonzero(counts)
        yield pa.record_batch({"query": query, "bin": place, "n": counts[query, place]})

    def narrow(self, counts: DataFrame) -> None:
        """Go on inside the bin that holds the k-th score; with fewer candidates than k, at the lowest one."""
        needed = counts.sparkSession.createDataFrame(list(enumerate((self.k - self.above).tolist())), "query long, needed long")
        total = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        found = total.withColumn("higher", higher).join(needed, "query").where("higher < needed")
        at = found.groupBy("query").agg(F.min("bin").alias("bin"), F.max("higher").alias("higher")).toPandas()
        query = at["query"].to_numpy()
        self.low[query] += at["bin"].to_numpy() * self.width[query]
        self.above[query] += at["higher"].to_numpy()
        self.high = self.low + self.width
        self.width = (self.width - 1) // BINS + 1

    def take(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's best k of the candidates that reach the k-th score."""
        best = np.empty((3, 0), dtype=np.int64)
        for ids, scores in self.scores(batches):
            row, query = np.nonzero(scores >= self.low)
            best = np.hstack([best, [query, -scores[row, query], ids[row]]])
            best = best[:, np.lexsort(best[::-1])]
            first = np.searchsorted(best[0], best[0])
            best = best[:, np.arange(best.shape[1]) - first < self.k]
        yield pa.record_batch({"query_id": self.ids[best[0]], "vec_id": best[2], "score": -best[1]})


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to the smaller vec_id.

    Both frames have vec_id and embedding; other columns don't matter. Components count as floor(1024 * x), and scores must fit into
    64 bits. A candidate with the query's own vec_id is left out. Rows with a null id or vector, or with a null or non-finite component,
    take no part; missing components of shorter vectors count as zero. Of repeated query ids the smallest vector is used; repeated
    candidates each count. With fewer than k candidates all are returned; without queries or candidates the result is empty.
    """
    spark = candidates.sparkSession
    rows = cut_lineage(spread(whole_vectors(candidates)))
    asked = cut_lineage(whole_vectors(queries).groupBy("vec_id").agg(F.min("v").alias("v")))
    size = asked.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    longest = rows.agg(F.max(norm)).first()[0]
    if not size[0] or longest is None:
        return spark.createDataFrame([], RESULT)
    width = max(1, size[1])
    blocks = -(-size[0] // max(1, min(BLOCK_QUERIES, BLOCK_BYTES // (8 * width))))
    found = new_scratch_dir(spark, "nearest")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        v = _matrix(part.column("v").chunk(0), width)
        bound = np.ceil(np.minimum(np.sqrt((v.astype(float) ** 2).sum(axis=1)) * longest * (1 + 1e-9) + 1, 2.0**61)).astype(np.int64)
        search = Queries(part.column("vec_id").to_numpy(), v, bound, k)
        is_located = False
        while not is_located:
            is_located = bool((search.width == 1).all())
            search.narrow(rows.mapInArrow(search.count, "query long, bin long, n long"))
        rows.mapInArrow(search.take, "query_id long, vec_id long, score long").write.parquet(os.path.join(found, f"block={block}"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    everything = spark.read.schema("query_id long, vec_id long, score long").parquet(found)
    return everything.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all vectors for each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))
