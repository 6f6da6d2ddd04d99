"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found with bit masks. For each position within a part the
codebook's coordinates are sorted, and every rank carries the mask of the entries up to
it. The entries within a radius of a coordinate are then the difference of two masks, and
those within it at every position the intersection of all. The nearest of these is the
nearest of all if it lies within the radius; otherwise the radius is widened.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored
from .text import ship_package

#: Components are counted in steps of 1/1024, up to this many in either direction.
STEPS, MOST_STEPS = 1024, 1 << 20
#: Part vectors searched at once.
BLOCK = 4096
#: Share of the entries up to which candidates are measured one by one.
FEW = 0.05


class EntrySearch:
    """Exact nearest entries (squared Euclidean distance, ties to the lower index) among integer vectors."""

    def __init__(self, entries: np.ndarray):
        size, width = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        own = np.zeros((size, -(-size // 64)), np.uint64)
        own[np.arange(size), np.arange(size) // 64] = np.uint64(1) << (np.arange(size) % 64).astype(np.uint64)
        self.up_to = np.zeros((width, size + 1, own.shape[1]), np.uint64)
        self.up_to[:, 1:] = np.bitwise_or.accumulate(own[order.T], axis=1)
        # Most entries have another one within this distance; part vectors lie about as close to theirs.
        apart = [np.partition(((entries - e) ** 2).sum(1), min(1, size - 1))[min(1, size - 1)] for e in entries]
        self.radius = int(np.sqrt(np.quantile(apart, 0.95))) + 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part and entry whether they differ by at most the part's radius at every position."""
        masks = None
        for column, ranks, up_to in zip(parts.T, self.sorted, self.up_to):
            inside = up_to[np.searchsorted(ranks, column + radius, "right")] ^ up_to[np.searchsorted(ranks, column - radius, "left")]
            masks = inside if masks is None else masks & inside
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, count=len(self.entries), bitorder="little")
        return bits.view(bool)

    def measured(self, parts: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Squared distances to the candidates, and infinity to other entries."""
        distances = np.full(candidates.shape, np.inf)
        if np.count_nonzero(candidates) < FEW * candidates.size:
            rows, entries = np.nonzero(candidates)
            distances[rows, entries] = ((parts[rows] - self.entries[entries]) ** 2).sum(1)
        else:
            # Most entries are candidates, as in data without clusters: one matrix product is quicker, and as exact.
            x, e = parts.astype(np.float64), self.entries.astype(np.float64)
            products = (x ** 2).sum(1)[:, None] - 2 * (x @ e.T) + (e ** 2).sum(1)
            np.copyto(distances, products, where=candidates)
        return distances

    def _block(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest, least = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        radius, at = np.full(len(parts), self.radius, np.int64), np.arange(len(parts))
        while len(at):
            distances = self.measured(parts[at], self.within(parts[at], radius[at]))
            best = distances.argmin(1)
            distance = distances[np.arange(len(at)), best]
            # An entry outside the masks is further away than the radius.
            sure = distance <= radius[at].astype(np.float64) ** 2
            nearest[at[sure]], least[at[sure]] = best[sure], distance[sure]
            # Anything nearer than an entry found lies within its distance.
            wider = np.where(np.isfinite(distance), np.sqrt(np.where(np.isfinite(distance), distance, 0)) + 1, radius[at] * 2)
            radius[at], at = wider, at[~sure]
        return nearest, least

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part vector the index of its nearest entry and the squared distance."""
        found = [self._block(parts[at:at + BLOCK]) for at in range(0, len(parts), BLOCK)]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def in_steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """Lists of doubles of one length as integers, by vector, part and position; missing last positions are 0."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, parts)
    with np.errstate(over="ignore"):
        steps = np.clip(np.floor(rows * STEPS), -MOST_STEPS, MOST_STEPS).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, -steps.shape[1] % parts))).reshape(len(vectors), parts, -1)


@dataclass
class Codebooks:
    """``entries`` has the integer components by part, entry and position; ``length`` is that of the vectors."""

    entries: np.ndarray
    length: int

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, a column per part."""
        found = [EntrySearch(entries).nearest(vectors[:, part]) for part, entries in enumerate(self.entries)]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def codes_of(self, vector: Column) -> Column:
        """The struct ``code, error`` of each vector: two hex digits per part, and the summed squared distances."""
        ship_package()

        def run(vectors: pa.Array) -> pa.Array:
            numbers, distances = self.assign(in_steps(vectors, len(self.entries)))
            codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
            return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(distances.sum(1), pa.int64())], names=["code", "error"])

        return F.arrow_udf(run, returnType="code string, error long")(vector)

    def improved(self, vectors: DataFrame) -> Codebooks:
        """Each entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
        parts, size, width = self.entries.shape
        ship_package()

        def sums(batches):
            total, count = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
            for batch in batches:
                steps = in_steps(batch.column(0), parts)
                at = (self.assign(steps)[0] + np.arange(parts) * size).ravel()
                np.add.at(total, at, steps.reshape(-1, width))
                count += np.bincount(at, minlength=parts * size)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"entry": pa.array(used, pa.int64()), "n": pa.array(count[used], pa.int64()),
                                              "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

        # One row per entry and task is shuffled, one per entry reaches the driver.
        means = (vectors.select("vector").mapInArrow(sums, "entry long, n long, total array<long>").groupBy("entry")
                 .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]))
        entries = self.entries.reshape(-1, width).copy()
        for entry, n, *total in means.collect():
            entries[entry] = [x // n for x in total]
        return Codebooks(entries.reshape(self.entries.shape), self.length)


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.withColumn("vector", F.col(vector_col).cast("array<double>")).where((F.size("vector") > 0) & F.forall("vector", finite))


def fit_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Codebooks of ``parts`` parts, from the ``size`` (256 at most) smallest ids and improved over all vectors.

    None without a vector that ``encode_vectors`` keeps.
    """
    kept = _usable(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col)), vector_col)
    first = kept.orderBy("vec_id", "vector").limit(1).select("vector").collect()
    if not first:
        return None
    length = len(first[0][0])
    kept = kept.where(F.size("vector") == length)
    start = [row[0] for row in kept.orderBy("vec_id", "vector").limit(size).select("vector").collect()]
    books = Codebooks(in_steps(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2), length)
    for _ in range(rounds):
        books = books.improved(kept)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per usable vector: ``vec_id, code, error, label_error``.

    Left out are vectors that are null or empty, hold null or non-finite components, or
    have another length than those the codebooks were fitted on. Components beyond 1024
    in size count as that. If the length isn't a multiple of the number of parts, vectors
    are filled up with zeros. ``label_error`` sums ``error`` over the vectors of a label; rows
    without one count as one label.
    """
    rows = _usable(vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col)), vector_col)
    if books is None:
        return rows.limit(0).select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"))
    coded = stored(rows.where(F.size("vector") == books.length).select("vec_id", "label", books.codes_of(F.col("vector")).alias("found"))
                   .select("vec_id", "label", "found.*"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error")
