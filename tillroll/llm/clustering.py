"""K-means over integer vectors that recomputes distances only where a centre may have changed.

A vector stays with its centre as long as the gap between its nearest and its
second-nearest centre is larger than what the centres have moved since.  Every
cluster keeps its vectors in a heap ordered by that gap.  When centres move, the
cluster's drift grows by the largest possible loss, and only the vectors at the top
of the heap whose gap is used up are taken out and compared with all centres again.

Vectors are held in blocks of some thousand rows, one heap per block and cluster, so
a task needs memory for one block, and a centre is a sum over blocks.  All vectors and
centres are integers: results do not depend on the order of additions.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
BLOCK_ROWS = 8192
# Distances between vectors of 64 components up to this size are exact in double precision.
LARGEST = 1 << 22
# Rounding of square roots: a gap must exceed the drift by more than this to count.
MARGIN = 1e-6

BLOCKS = "ids binary, points binary, heaps array<binary>, counts array<bigint>, sums array<bigint>"
PLACES = "id long, cluster int, distance long"


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """``(id, point)`` of the vectors with exactly ``dimensions`` components, all finite;
    each component x becomes floor(scale * x)."""
    number = F.col(vector_column).cast("array<double>")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    kept = vectors.where((F.size(number) == dimensions) & finite)
    return kept.select(F.col(id_column).cast("bigint").alias("id"), F.transform(number, lambda x: F.floor(x * scale)).alias("point"))


def first_centres(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors with the smallest SHA-256 of ``seed:id``, in that order; all vectors if
    there are fewer.  A repeated id is ordered by its vector."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    return [r.point for r in points.orderBy(order, "point").select("point").limit(clusters).collect()]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * points @ centres.T + (centres * centres).sum(1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, of equally near ones the first, and its gap to the next."""
    squared = _distances(points, centres)
    nearest = squared.argmin(1)
    rows = np.arange(len(points))
    own = np.sqrt(squared[rows, nearest])
    squared[rows, nearest] = np.inf
    return nearest, np.sqrt(squared.min(1)) - own


def _block(ids: np.ndarray, points: np.ndarray, heaps: list[list], counts: np.ndarray, sums: np.ndarray) -> dict:
    packed = [np.array(h, dtype="f8,i4").tobytes() for h in heaps]
    return {"ids": ids.tobytes(), "points": points.astype("<i4").tobytes(), "heaps": packed,
            "counts": counts.tolist(), "sums": sums.ravel().tolist()}


def _rows(blocks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(blocks, schema=schema)


def _schema() -> pa.Schema:
    return pa.schema({"ids": pa.binary(), "points": pa.binary(), "heaps": pa.list_(pa.binary()),
                      "counts": pa.list_(pa.int64()), "sums": pa.list_(pa.int64())})


def _first_blocks(centres: np.ndarray):
    """Blocks of vectors, each assigned to its nearest centre."""
    clusters, dimensions = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = part.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
                whole = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
                if np.abs(whole).max() >= LARGEST:
                    raise ValueError(f"vector components must be below {LARGEST} after scaling")
                points = whole.astype("f8")
                nearest, gaps = _nearest(points, centres)
                heaps = [[] for _ in range(clusters)]
                for place, (cluster, gap) in enumerate(zip(nearest.tolist(), gaps.tolist())):
                    heaps[cluster].append((gap, place))
                for heap in heaps:
                    heapq.heapify(heap)
                sums = np.zeros((clusters, dimensions), "i8")
                np.add.at(sums, nearest, whole)
                yield _rows([_block(ids, points, heaps, np.bincount(nearest, minlength=clusters), sums)], _schema())

    return run


def _opened(row: dict, dimensions: int) -> tuple[np.ndarray, np.ndarray, list[list]]:
    points = np.frombuffer(row["points"], "<i4").reshape(-1, dimensions).astype("f8")
    return np.frombuffer(row["ids"], "i8"), points, [np.frombuffer(h, "f8,i4").tolist() for h in row["heaps"]]


def _rescanned(points: np.ndarray, heaps: list[list], centres: np.ndarray, drift: list[float]) -> tuple[np.ndarray, ...]:
    """Take out the vectors whose gap is used up and put each on its nearest centre's heap.
    Returns their places, old and new clusters."""
    due, old = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster] + MARGIN:
            due.append(heapq.heappop(heap)[1])
            old.append(cluster)
    places = np.array(due, "i8")
    if not due:
        return places, places, places
    new, gaps = _nearest(points[places], centres)
    for place, cluster, gap in zip(due, new.tolist(), gaps.tolist()):
        heapq.heappush(heaps[cluster], (gap + drift[cluster], place))
    return places, np.array(old, "i8"), new


def _next_blocks(centres: np.ndarray, drift: list[float]):
    """The blocks after the centres have moved."""
    clusters, dimensions = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, points, heaps = _opened(row, dimensions)
                places, old, new = _rescanned(points, heaps, centres, drift)
                counts, sums = np.array(row["counts"]), np.array(row["sums"]).reshape(clusters, dimensions)
                moved = old != new
                shifted = points[places[moved]].astype("i8")
                np.subtract.at(sums, old[moved], shifted)
                np.add.at(sums, new[moved], shifted)
                counts = counts - np.bincount(old, minlength=clusters) + np.bincount(new, minlength=clusters)
                yield _rows([_block(ids, points, heaps, counts, sums)], _schema())

    return run


def _placed(centres: np.ndarray, drift: list[float]):
    """Every vector's final cluster and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, points, heaps = _opened(row, centres.shape[1])
                _rescanned(points, heaps, centres, drift)
                cluster = np.empty(len(ids), "i4")
                for number, heap in enumerate(heaps):
                    cluster[[place for _, place in heap]] = number
                away = points - centres[cluster]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster), pa.array((away * away).sum(1).astype("i8"))],
                                                 names=["id", "cluster", "distance"])

    return run


def _moved(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down per component; an empty cluster's centre stays."""
    clusters, dimensions = centres.shape
    parts = blocks.select(F.posexplode("counts").alias("cluster", "n"), "sums").select(
        "cluster", "n", F.slice("sums", F.col("cluster") * dimensions + 1, F.lit(dimensions)).alias("s"))
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("s", F.lit(i))) for i in range(dimensions)]).alias("s"))
    new = centres.copy()
    for r in totals.collect():  # one row per cluster
        if r.n:
            new[r.cluster] = [total // r.n for total in r.s]
    return new


def _drifted(drift: list[float], old: np.ndarray, new: np.ndarray) -> list[float]:
    """A gap loses at most its own centre's step and the largest step of another."""
    steps = np.sqrt(((new - old) ** 2).sum(1))
    return [d + steps[j] + np.delete(steps, j).max(initial=0.0) for j, d in enumerate(drift)]


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` of every usable vector, and the final centres.

    Vectors that are missing, of another length, or hold a missing or infinite
    component are left out.  Repeated rows count each time.  Of equally near centres
    the one with the smaller number wins.  Without usable vectors both results are
    empty.  Each round's blocks are stored in the shared work folder, so a lost
    executor costs part of one round only.
    """
    spark = vectors.sparkSession
    points = integer_vectors(vectors, id_column, vector_column, dimensions, scale)
    centres = np.array(first_centres(points, clusters, seed), "f8")
    if not len(centres):
        return spark.createDataFrame([], PLACES), []
    drift = [0.0] * len(centres)

    def stored(frame: DataFrame) -> DataFrame:
        folder = new_work_dir(spark, "clusters")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    blocks = stored(points.mapInArrow(_first_blocks(centres), BLOCKS))
    for turn in range(rounds):
        new = _moved(blocks, centres)
        drift, centres = _drifted(drift, centres, new), new
        if turn + 1 < rounds:
            blocks = stored(blocks.mapInArrow(_next_blocks(centres, drift), BLOCKS))
    return stored(blocks.mapInArrow(_placed(centres, drift), PLACES)), centres.astype("i8").tolist()


def cluster_report(vectors: DataFrame) -> DataFrame:
    """One row per usable vector: its cluster, squared distance, the distances summed over
    its cluster and over all vectors, and a digest of its centre."""
    placed, centres = clustered(vectors)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres)]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    per_cluster = inertia.join(named, "cluster").crossJoin(total)  # one row per cluster
    return placed.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
