"""Groups of near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.columns import free_name
from sessionbars.llm.components import connected_components
from sessionbars.llm.text import mix, shingle_set
from sessionbars.sources.store import cut_lineage

#: 30 bands of 5 slots, out of a prime number of slots. Two sets at a similarity of 0.8 share
#: no band once in 150,000 pairs.
SLOTS, BANDS, BAND_ROWS = 151, 30, 5
#: Documents of a bucket that are compared in one piece; larger buckets are split into pairs of blocks.
BLOCK = 1024

_SALTS = mix(np.arange(1, SLOTS + 2, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit hashes.

    Every element visits all slots in an order of its own and leaves the value `rank + u` in
    each, u in [0, 1) drawn anew; a slot keeps its lowest value. The ranks of an element are a
    permutation (affine, modulo a prime), so slots are negatively correlated and the estimate
    varies less than with independent hashes. All elements take their next rank together: once
    every slot holds a value below the next rank, no later visit can lower it.
    """
    best = np.full(SLOTS, np.inf)
    slot = (mix(shingles) % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(shingles ^ _SALTS[-1]) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        draw = mix(shingles + _SALTS[rank])
        np.minimum.at(best, slot, rank + (draw >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        if best.max() < rank + 1:
            break
        slot = (slot + step) % SLOTS
    return best


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of the signature."""
    rows = signature(shingles)[:BANDS * BAND_ROWS].view(np.uint64).reshape(BANDS, BAND_ROWS)
    key = _SALTS[:BANDS].copy()
    for k in range(BAND_ROWS):
        key = mix(key ^ rows[:, k])
    return key.view(np.int64)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for cell in batch.column(1):
                found = shingle_set(cell.as_py(), shingle_words)
                sizes.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                keys.append(band_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_key", "bands"])
    return run


def _packed_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                packed = [shingle_set(cell.as_py(), shingle_words).tobytes() for cell in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())],
                                                 names=["member", "packed"])
    return run


def linked_members(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of one bucket as all pairs of at least `percent` similarity would."""
    size, n = np.array([len(s) for s in sets]), len(sets)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), size), seen > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32 if size.max() < 2**24 else np.float64)
    columns = int(shared.sum())
    width = max(1, min(columns, 4_000_000 // n))
    for start in range(0, columns, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, width), dtype=common.dtype)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    alike = 100 * common.astype(np.float64) >= percent * (size[:, None] + size[None, :] - common.astype(np.float64))
    np.fill_diagonal(alike, True)
    root = np.arange(n)
    while True:
        lower = np.where(alike, root[None, :], n).min(axis=1)
        if (lower == root).all():
            return [(ids[k], ids[r]) for k, r in enumerate(root) if k != r]
        root = lower


def _bucket_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []

        def close():
            found = linked_members(ids, sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                              names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            for row, key in enumerate(keys):
                if key != now:
                    if len(ids) > 1:
                        yield close()
                    now, ids, sets = key, [], []
                ids.append(batch.column(3)[row].as_py())
                sets.append(np.frombuffer(batch.column(4)[row].as_py(), dtype=np.uint64))
        yield close()
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per input row: id, n_shingles (size of the set of `shingle_words`-word runs;
    a shorter text is one run), component_id (smallest id reachable over such links) and kept
    (true for that smallest id). Texts that are null or hold no word have no shingles and stand
    alone. Rows with a null id stand alone too: component_id is null and kept is true. Ids must be
    integral and unique; rows that repeat an id get the same component. Other columns are ignored.

    Equal sets become one class first, so exact copies cost one row each. Class representatives
    meet in the buckets of 30 signature bands; buckets with the same members are checked once,
    on full sets, and only the links that span a bucket's components leave the task. Buckets of
    more than 1,024 classes are compared as pairs of blocks, which no task holds more than two of.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("raw"))
    sketches = texts.mapInArrow(_sketches(shingle_words),
                                "id long, n_shingles long, set_key binary, bands array<long>").transform(cut_lineage)
    full = sketches.where("set_key is not null and id is not null")
    classes = full.groupBy("set_key").agg(F.min("id").alias("rep"))
    members = (full.join(classes.select(F.col("rep").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
               .select(F.explode("bands").alias("bucket"), F.col("id").alias("member")))
    mark = F.xxhash64("member")
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(mark).alias("x"), F.sum(F.shiftrightunsigned(mark, 32)).alias("s"))
               .where("n > 1").groupBy("n", "x", "s").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.hash("member"), F.col("blocks"))
    placed = (members.join(buckets, "bucket")
              .select("bucket", "member", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("bucket", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "member")
              .transform(cut_lineage))
    # The ids grow with the corpus, so they are merged at every size and never sent to all tasks.
    sets = (texts.join(placed.select(F.col("member").alias("id")).distinct().hint("merge"), "id", "left_semi")
            .mapInArrow(_packed_sets(shingle_words), "member long, packed binary"))
    links = (placed.join(sets, "member").select("bucket", "lo", "hi", "member", "packed")
             .repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")
             .mapInArrow(_bucket_links(percent), "a long, b long"))
    labels = connected_components(links)
    grouped = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return (sketches.join(grouped, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Documents without words and rows with a null id all stay. All columns are returned.
    """
    name = free_name(docs, "dropped_id")
    dropped = (near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
               .where("not kept").select(F.col(id_col).alias(name)).distinct())
    return docs.join(dropped, F.col(id_col).cast("long") == F.col(name), "left_anti")


def documents_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
