"""Document fingerprints: short digests whose difference follows that of the texts.

Hashed byte triplets are counted in buckets. Each bucket is encoded by the
quartile its count falls in, next to the text's length on a log scale. Two
digests are compared by a difference score between 0 and ``WORST``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ship_package

BUCKETS = 256
#: Odd factors that spread the bytes of a triplet; one row for each choice of three bytes out of four neighbours.
PLACES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
FACTORS = np.array([40503, 30011, 52361], np.uint16)
#: All buckets three quartiles apart; lengths may add as much as one bucket in eight.
WORST = 3 * BUCKETS + BUCKETS // 8
FIRST_ID = -(2 ** 63)


def fingerprint(data: bytes) -> str:
    """Lowercase hex: one byte of length, then two bits for each bucket. Texts under four bytes count no triplets."""
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    counts = np.zeros(BUCKETS, np.int64)
    for i, places in enumerate(PLACES):
        a, b, c = (values[p:len(values) - 3 + p] for p in places) if len(values) > 3 else [values[:0]] * 3
        mixed = a * FACTORS[0] + b * FACTORS[1] + c * FACTORS[2] + np.uint16(i * 9973)
        counts += np.bincount((mixed ^ (mixed >> 8)) & 255, minlength=BUCKETS)
    ranked = np.sort(counts)
    codes = (counts[:, None] > ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]).sum(1).astype(np.uint8)
    size = min(255, round(8 * np.log2(len(data) + 1)))
    packed = codes[0::4] << 6 | codes[1::4] << 4 | codes[2::4] << 2 | codes[3::4]
    return f"{size:02x}{packed.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints down to 0 for the worst difference."""
    unpack = lambda digest: (np.frombuffer(bytes.fromhex(digest), np.uint8)[1:, None] >> np.array([6, 4, 2, 0]) & 3).astype(int)
    length = min(abs(int(a[:2], 16) - int(b[:2], 16)), BUCKETS // 8)
    return 1 - (int(np.abs(unpack(a) - unpack(b)).sum()) + length) / WORST


def with_next_text(docs: DataFrame, parts: int, id_col: str, text_col: str) -> DataFrame:
    """Rows ``part, guard, key, text`` from which each document's successor can be read in one pass.

    Ids are cut into ``parts`` ranges at values that occur, so the driver sees
    those only. The first row of each range also goes to the range before it,
    as a guard behind its last row; the first of all goes behind the last.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_ID)).alias("key"), F.col(id_col).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.percentile_approx("key", shares, 10_000).alias("cuts"), F.min("key").alias("least")).first()
    starts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if not starts:
        return rows.select(F.lit(0).alias("part"), F.lit(False).alias("guard"), "*")
    cuts = F.array(*[F.lit(x) for x in starts])
    part = F.size(F.filter(cuts, lambda x: x <= F.col("key"))) - 1
    at_start = F.array_contains(cuts, F.col("key"))
    before = F.pmod(F.col("part") - 1, F.lit(len(starts)))
    own, guard = (F.struct(p.alias("part"), F.lit(g).alias("guard")) for p, g in ((F.col("part"), False), (before, True)))
    return (rows.withColumn("part", part)
            .select(F.explode(F.when(at_start, F.array(own, guard)).otherwise(F.array(own))).alias("to"), "key", "doc_id", "text")
            .select("to.part", "to.guard", "key", "doc_id", "text"))


RESULT = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
          "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def _compared(batches):
    """Rows in order of part, guard and key to one result per row that isn't a guard."""
    held = None
    for batch in batches:
        out = []
        for part, guard, doc_id, text in zip(*(batch.column(x).to_pylist() for x in ("part", "guard", "doc_id", "text"))):
            own = fingerprint(text.encode())
            if held and held[0] == part:
                _, before, old_id, old, old_print = held
                if not before:
                    half = len(old) // 2
                    edited = (old[:len(old) - half] + text[:half]).encode()
                    edited_print = fingerprint(edited)
                    out.append((old_id, len(old), hashlib.sha256(edited).hexdigest(), old_print, edited_print,
                                likeness(old_print, edited_print), likeness(old_print, own)))
            held = part, guard, doc_id, text, own
        columns = list(zip(*out)) or [()] * len(RESULT)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, RESULT.values())], names=list(RESULT))


def compare_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """One row per input row: its fingerprint, and how like it an edited text and the next document are.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. The edited text has the last half replaced by the
    first characters of the next document in order of id, then text; the last is
    followed by the first, and a single document by itself. Null texts count as
    empty and null ids come first. Equal texts have equal fingerprints.
    """
    ship_package()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_text(docs, parts or min(4 * partitions, 4000), id_col, text_col)
    ordered = rows.repartition(partitions, "part").sortWithinPartitions("part", "guard", "key", "text")
    return ordered.select("part", "guard", "doc_id", "text").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")
