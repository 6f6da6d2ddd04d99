"""Near copies: groups of documents that share most of their word shingles.

Signatures are circulant: one permutation spreads a document's shingles, a
second one, shifted by one place for each coordinate, gives all minima. Equal
bands of coordinates propose pairs, which full shingle sets confirm.

Documents with equal sets count as one from the start. Members of a band are
first compared with the one whose shingles are most common among the others,
then, where a band's members are still in different components, with more and
more of them, until every two are in one component, compared or ruled out.

A pair is ruled out when it can't reach the similarity: two texts that have no
rare shingle in common share at most what either has left without its rare ones.
Pairs that do have one are found through it. So texts that share a passage and
differ in the rest, and distant members of a large group, are compared with few
others, and no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, stored
from .text import batches, text_function

SHINGLE = 5
#: 28 bands of 5 coordinates miss a pair at a similarity of 0.8 once in 60,000 times.
BANDS, ROWS = 28, 5
#: Hubs of a band in the second round; the first has one, each later one 32 times as many.
HUBS = 32
#: A shingle of at most so many texts is rare.
RARE = 16

_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_BYTE = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(size - 1, 0), _ODD)]), dtype=np.uint64)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and the number of words of each text."""
    encoded = [text.encode().translate(_LOWER) for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    sizes = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]])) - starts
    ends = np.cumsum([len(x) + 1 for x in encoded])
    words = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), words
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.concatenate([np.zeros(starts[0], int), np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    longest = int(sizes.max())
    factors = np.append(_powers(longest), np.zeros(1, np.uint64))
    valued = np.where(space, np.uint64(0), _BYTE[data] * factors[np.minimum(place, longest)])
    return _mixed(np.add.reduceat(valued, starts) + sizes.astype(np.uint64)), words


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    Words are what white space (space, tab to carriage return) separates, with
    A to Z in lower case. Fewer than ``size`` words are one shingle, none give an
    empty set.
    """
    hashes, counts = _word_hashes([text or "" for text in texts])
    out, at = [], 0
    for n in counts.tolist():
        words, at = hashes[at:at + n], at + n
        width = min(n, size)
        if not n:
            out.append(words)
            continue
        shingles = np.full(n - width + 1, np.uint64(width))
        for i in range(width):
            shingles = _mixed(shingles * _ODD + words[i:n - width + 1 + i])
        out.append(np.unique(shingles))
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: the circulant minima of its coordinates and its number."""
    spread = (_mixed(shingles * np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    for part in np.array_split(spread, -(-len(spread) // 2048)):
        x = part[None, :] + shifts  # the second permutation, shifted circularly
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _ODD + column)
    return keys.view(np.int64)


def _signed(texts, size):
    for batch in batches(texts, 1 << 19):
        for shingles in shingle_sets(batch, size):
            empty = not len(shingles)
            yield (len(shingles), None if empty else hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                   None if empty else band_keys(shingles))


def _confirm(percent: int):
    """Whether 100 * intersection >= ``percent`` * union, for shingle sets side by side."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def one(a: np.ndarray, b: np.ndarray) -> bool:
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= percent * (len(a) + len(b) - common)
        return pa.array([one(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)], pa.bool_())

    return F.arrow_udf(similar, returnType="boolean")


def _rare_shingles(shingles: DataFrame, most: int) -> DataFrame:
    """The ids (``docs``) of each shingle that at most ``most`` of the texts have.

    Ids are first reduced to two for each of 64 slots, so that frequent shingles
    gather no long lists. Where three share a slot, the shingle isn't told as rare.
    """
    if most == 1:
        return shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("one")).where("n = 1").select(F.array("one").alias("docs"))
    slots = shingles.groupBy("shingle", F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("slot")).agg(
        F.count("*").alias("n"), F.array(F.min("doc_id"), F.max("doc_id")).alias("ends"))
    return (slots.groupBy("shingle").agg(F.sum("n").alias("n"), F.max("n").alias("fullest"), F.collect_list("ends").alias("ends"))
            .where(F.col("n").between(1, most) & (F.col("fullest") <= 2)).select(F.array_distinct(F.flatten("ends")).alias("docs")))


def _bounds(members: DataFrame, sets: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """For each member ``doc_id, side, size, common, reach``.

    ``common`` is the number of shingles that aren't rare. No set larger than
    ``reach`` is similar without a rare shingle in common. Ids with several texts
    count all their shingles as common.
    """
    own = rare.select(F.explode("docs").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = sets.groupBy("doc_id").agg(F.min("size").alias("size"), F.max("size").alias("largest"), F.count("*").alias("texts"))
    common = F.col("largest") - F.when(F.col("texts") == 1, F.coalesce("own", F.lit(0))).otherwise(0)
    return (members.select("doc_id", "side").distinct().join(sizes, "doc_id").join(own, "doc_id", "left")
            .select("doc_id", "side", "size", common.alias("common"))
            .withColumn("reach", F.floor(((100 + percent) * F.col("common") - percent * F.col("size")) / percent)))


def _rare_pairs(rare: DataFrame, bounds: DataFrame, percent: int) -> DataFrame:
    """Pairs on different sides with rare shingles in common, enough of them to be similar."""
    pairs = (rare.where(F.size("docs") > 1).select("docs", F.explode("docs").alias("a")).select("a", F.explode("docs").alias("b"))
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared")))
    for end in "ab":
        pairs = pairs.join(bounds.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("side", "size", "common")]), end)
    intersection = F.col("shared") + F.least("a_common", "b_common")
    return pairs.where((F.col("a_side") != F.col("b_side")) & ((100 + percent) * intersection >= percent * (F.col("a_size") + F.col("b_size")))).select("a", "b")


def _candidates(members: DataFrame, bounds: DataFrame, percent: int, hubs: int) -> DataFrame:
    """Members of bands that may be similar to one on another side, with the ``hub`` flag of those to compare with."""
    able = members.select("doc_id", "band").join(bounds.where(100 * F.col("reach") >= percent * F.col("size")), "doc_id")
    spans = (able.groupBy("band").agg(
        F.count("*").alias("n"), F.min("side").alias("low"), F.max("side").alias("high"), F.min("size").alias("smallest"),
        F.max("reach").alias("widest"), F.max_by("doc_id", F.col("common") / F.col("size")).alias("middle")).where("low <> high"))
    further = F.pmod(F.xxhash64("doc_id", F.lit(hubs)), F.greatest(F.lit(1), F.floor(F.col("n") / hubs))) == 0 if hubs > 1 else F.lit(False)
    return (able.join(spans, "band").where("reach >= smallest AND size <= widest")
            .select("doc_id", "band", "side", "size", "reach", ((F.col("doc_id") == F.col("middle")) | further).alias("hub")))


def _pairs(members: DataFrame) -> DataFrame:
    """Each member of a band with the band's hubs on another side that it may be similar to, once per pair."""
    hubs = members.where("hub").select("band", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "side", "size", "reach")])
    return (members.join(hubs, "band").where("side <> other_side AND size <= other_reach AND other_size <= reach")
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def near_copies(docs: DataFrame, size: int = SHINGLE, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``size``-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest id
    reachable over links, ``kept`` marks the row with that id. Texts without words
    (null too) are linked with nothing. Rows that repeat an id share its
    component and are all marked. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = text_function({"n_shingles": "long", "set_key": "binary", "bands": "array<long>"}, lambda t: _signed(t, size))
    signed = stored(rows.select("doc_id", signed(F.col("text")).alias("s")).select("doc_id", "s.*"), "signatures")
    sets = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key", "bands").agg(F.min("doc_id").alias("doc_id"))
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(bands.join(crowded, "band").withColumn("side", F.col("doc_id")), "bands")

    to_set = text_function({"s": "array<long>"}, lambda texts: ((s.view(np.int64),) for b in batches(texts, 1 << 19) for s in shingle_sets(b, size)))
    involved = stored(rows.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                      .select("doc_id", to_set(F.col("text"))["s"].alias("shingles")).withColumn("size", F.size("shingles")), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = involved.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
        right = involved.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
        return pairs.join(left, "a").join(right, "b").where(_confirm(percent)(F.col("left"), F.col("right"))).select("a", "b")

    links, components, hubs = None, None, 1
    while not members.isEmpty():
        shingles = involved.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
        rare = stored(_rare_shingles(shingles, 1 if hubs == 1 else RARE), "rare")
        bounds = stored(_bounds(members, involved, rare, percent), "bounds")
        candidates = stored(_candidates(members, bounds, percent, hubs), "candidates")
        pairs = _pairs(candidates)
        if hubs > 1:
            pairs = pairs.union(_rare_pairs(rare, bounds, percent)).distinct()
        found = stored(confirmed(pairs), "links")
        if components is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
        sided = (candidates.where("NOT hub").select("doc_id", "band").join(components, "doc_id", "left")
                 .select("doc_id", "band", F.coalesce("component_id", "doc_id").alias("side")))
        apart = sided.groupBy("band").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low <> high")
        members, hubs = stored(sided.join(apart.select("band"), "band"), "bands"), HUBS * hubs

    groups = sets.select("set_key", F.col("doc_id").alias("component_id"))
    if components is not None:
        groups = sets.join(components, "doc_id", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))
