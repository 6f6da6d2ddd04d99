"""Repeated passages: bytes of a document that an earlier one has in a stretch of ``SIZE`` bytes.

Every window of ``SIZE`` bytes has a key, the least hash among the short grams
inside it, so equal windows have equal keys wherever they stand. Neighbouring
windows mostly share a key and travel as one stretch of text.

1. Documents are dealt into blocks. Each block tells how many of its documents
   have a key; only stretches whose key occurs in several documents go on.
2. Stretches with one key meet in a run-length index, which finds the first
   document of each window. Keys of very many documents would crowd one index,
   so their windows are dealt out one by one, each by its own content.
3. Each block marks the windows that have an earlier first document.

Blocks combine equal stretches before they send them, and all they exchange is
packed in arrays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .text import ship_package

SIZE, GRAM = 50, 20
#: Windows in one stretch at most.
STRETCH = 32
FIRST_ID = -(2 ** 63)
_BYTE = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64)
_ODD = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _hashed(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of ``width`` values from each place on, by doubling."""
    done, out, power = 0, None, 1
    part, part_power = values, _ODD
    while True:
        if width >> done & 1:
            if out is None:
                out, taken = part, 1 << done
            else:
                size = len(values) - taken - (1 << done) + 1
                out = out[:size] * np.uint64(part_power) + part[taken:taken + size]
                taken += 1 << done
        done += 1
        if width >> done == 0:
            return out
        half = 1 << done - 1
        part = part[:-half] * np.uint64(part_power) + part[half:]
        part_power = part_power * part_power % 2 ** 64


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: for each stretch its text, its first byte there, its number of windows and its key."""
    out, group, chars = [], [], 0
    for i, text in enumerate(texts):
        if len(text) >= SIZE:
            group.append(i)
            chars += len(text)
        if group and (chars > 1 << 18 or i == len(texts) - 1):
            out.append(_stretches([texts[j] for j in group], np.array(group)))
            group, chars = [], 0
    return tuple(map(np.concatenate, zip(*out))) if out else (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))


def _stretches(texts: list[bytes], numbers: np.ndarray) -> tuple:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    keys = _least(_mixed(_hashed(_BYTE[data], GRAM)), SIZE - GRAM + 1)
    inside = np.ones(len(data), bool)
    for end in ends:
        inside[end - SIZE + 1:end] = False
    at = np.flatnonzero(inside[:len(keys)])
    changes = np.concatenate([[True], (np.diff(at) != 1) | (keys[at[1:]] != keys[at[:-1]])])
    begun = np.flatnonzero(changes)
    place = np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))
    begun = np.flatnonzero(place % STRETCH == 0)
    starts = at[begun]
    text = np.searchsorted(ends, starts, "right")
    return numbers[text], starts - (ends - sizes)[text], np.diff(np.append(begun, len(at))), keys[starts]


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform over stretches of text.

    Texts are sorted with all their suffixes. Where the transform changes, a new
    run starts, and only there the match with the suffix before is measured.
    Within a run it follows: one less than that of the place before in the text.
    """

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts])
        self.ends = np.repeat(np.cumsum(sizes), sizes)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        data, place = np.frombuffer(b"".join(texts), np.uint8), np.arange(len(self.ends))
        rank, width, longest = np.cumsum(np.bincount(data, minlength=256) > 0)[data], 1, int(sizes.max())
        self.levels = [(1, rank)]
        while width < longest:
            # As many ranks, one behind the other, as fit into 63 bits; zero is beyond a text's end.
            bits = int(rank.max()).bit_length()
            times = 63 // bits
            joined = rank << bits * (times - 1)
            for i in range(1, min(times, -(-longest // width))):
                behind = rank[i * width:] << bits * (times - 1 - i)
                behind[self.ends[:len(behind)] - place[:len(behind)] <= i * width] = 0
                joined[:len(behind)] |= behind
            rank = np.unique(joined, return_inverse=True)[1] + 1
            width *= times
            self.levels.append((width, rank))
        bits = len(data).bit_length()
        self.order = np.sort(rank << bits | place) & (1 << bits) - 1  # equal suffixes in the order of their places
        first = np.concatenate([[True], self.text[1:] != self.text[:-1]])
        transform = np.where(first, -place - 1, np.roll(data, 1))[self.order]  # each text has an end mark of its own
        self.run_starts = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share."""
        most = np.minimum(self.ends[a] - a, self.ends[b] - b)
        shared, above = np.zeros(len(a), np.int64), int(most.max(initial=0)) + 1
        for width, rank in reversed(self.levels):
            open_ = np.arange(len(a))
            for _ in range(-(-above // width)):
                open_ = open_[shared[open_] < most[open_]]
                open_ = open_[rank[a[open_] + shared[open_]] == rank[b[open_] + shared[open_]]]
                shared[open_] += width
            above = width - 1
        return np.minimum(shared, most)

    def matches(self) -> np.ndarray:
        """In sorted order, how many bytes each suffix shares with the one before."""
        size = len(self.order)
        sampled, shared = np.full(size, -1), np.zeros(size, np.int64)
        at = self.run_starts[1:]
        sampled[self.order[self.run_starts]] = self.order[self.run_starts]
        shared[self.order[at]] = self._common(self.order[at], self.order[at - 1])
        sample = np.maximum.accumulate(sampled)
        return (shared[sample] - (np.arange(size) - sample))[self.order]

    def firsts(self, owners: np.ndarray) -> np.ndarray:
        """For each byte, the least owner of a text that has the same ``SIZE`` bytes."""
        groups = np.flatnonzero(np.concatenate([[True], self.matches()[1:] < SIZE]))
        least = np.minimum.reduceat(owners[self.text[self.order]], groups)
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.repeat(least, np.diff(np.append(groups, len(self.order))))
        return out


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, type=t) for c, t in zip(columns, schema.values())], names=list(schema))


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    bucket = (_mixed(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    return list(zip(numbers.tolist(), np.split(order, starts[1:])))


KEYS = {"block": pa.int64(), "bucket": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
KNOWN = {"block": pa.int64(), "keys": pa.binary(), "crowded": pa.binary()}
SENT = {"block": pa.int64(), "bucket": pa.int64(), "numbers": pa.binary(), "owners": pa.binary(), "keys": pa.binary(),
        "sizes": pa.binary(), "texts": pa.binary()}
FOUND = {"block": pa.int64(), "numbers": pa.binary(), "sizes": pa.binary(), "windows": pa.binary(), "firsts": pa.binary()}


def _ddl(schema: dict) -> str:
    return ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in schema.items())


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _texts(docs: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a block in an order that doesn't depend on how its rows arrived."""
    rows = sorted(zip(docs.column("key").to_pylist(), docs.column("text").to_pylist()))
    return np.array([r[0] for r in rows], np.int64), [r[1] for r in rows]


def _count_keys(docs: pa.Table, buckets: int) -> pa.Table:
    ids, texts = _texts(docs)
    text, _, _, keys = stretches(texts)
    order = np.lexsort((ids[text], keys))
    keys, owners = keys[order], ids[text][order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    other = np.cumsum(new | np.concatenate([[True], owners[1:] != owners[:-1]])[:len(keys)])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(other[starts], other[-1:] + 1)).astype(np.uint32)
    block = docs.column("block")[0].as_py()
    return _batch(KEYS, [(block, bucket, keys[starts][i].tobytes(), counts[i].tobytes())
                         for bucket, i in _by_bucket(keys[starts], buckets)])


def _several(rows: pa.Table, crowded: int) -> pa.Table:
    """The keys that several documents have, back to the blocks that have them."""
    keys, counts = _joined(rows, "keys", np.uint64), _joined(rows, "counts", np.uint32)
    block = np.repeat(rows.column("block").to_numpy(), [len(x) // 8 for x in rows.column("keys").to_pylist()])
    which = np.unique(keys, return_inverse=True)[1]
    total = np.bincount(which, counts)[which]
    at = np.flatnonzero(total > 1)
    at = at[np.argsort(block[at], kind="stable")]
    numbers, starts = np.unique(block[at], return_index=True)
    return _batch(KNOWN, [(int(b), keys[i].tobytes(), (total[i] > crowded).tobytes())
                          for b, i in zip(numbers, np.split(at, starts[1:]))])


def _candidates(texts: list[bytes], known: pa.Table) -> tuple:
    """The stretches with a key that other documents have; those with a crowded key are cut into single windows."""
    text, start, windows, keys = stretches(texts)
    several, crowded = _joined(known, "keys", np.uint64), _joined(known, "crowded", bool)
    order = np.argsort(several)
    several, crowded = several[order], crowded[order]
    if not len(several):
        return text[:0], start[:0], windows[:0], keys[:0]
    at = np.minimum(np.searchsorted(several, keys), len(several) - 1)
    mine = several[at] == keys
    text, start, windows, keys, single = text[mine], start[mine], windows[mine], keys[mine], crowded[at][mine]
    times = np.where(single, windows, 1)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, start, single = np.repeat(text, times), np.repeat(start, times) + step, np.repeat(single, times)
    windows, keys = np.where(single, 1, np.repeat(windows, times)), np.repeat(keys, times)
    for i in np.flatnonzero(single):
        window = texts[text[i]][start[i]:start[i] + SIZE]
        keys[i] = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little")
    return text, start, windows, keys


def _distinct(ids: np.ndarray, texts: list[bytes], found: tuple) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """A block's different stretches, each with its least owner and key, and which of them each candidate is."""
    text, start, windows, keys = found
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(texts[t][s:s + w + SIZE - 1], len(numbers))
                         for t, s, w in zip(text.tolist(), start.tolist(), windows.tolist())), np.int64, len(text))
    owners = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(owners, which, ids[text])
    own_keys = np.zeros(len(numbers), np.uint64)
    own_keys[which] = keys
    return list(numbers), owners, own_keys, which


def _send(docs: pa.Table, known: pa.Table, buckets: int) -> pa.Table:
    if not len(docs) or not len(known):
        return _batch(SENT, [])
    ids, texts = _texts(docs)
    sent, owners, keys, _ = _distinct(ids, texts, _candidates(texts, known))
    block, sizes = docs.column("block")[0].as_py(), np.array([len(s) for s in sent], np.int32)
    return _batch(SENT, [(block, bucket, i.astype(np.int32).tobytes(), owners[i].tobytes(), keys[i].tobytes(),
                          sizes[i].tobytes(), b"".join(sent[j] for j in i.tolist())) for bucket, i in _by_bucket(keys, buckets)])


def _answer(rows: pa.Table) -> pa.Table:
    """The first owner of each window, in runs of windows with the same one."""
    owners, keys, sizes = _joined(rows, "owners", np.int64), _joined(rows, "keys", np.uint64), _joined(rows, "sizes", np.int32)
    data, ends = b"".join(rows.column("texts").to_pylist()), np.cumsum(sizes, dtype=np.int64)
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(data[e - s:e], len(numbers)) for e, s in zip(ends.tolist(), sizes.tolist())),
                        np.int64, len(sizes))
    least = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owners)
    # Only keys with different stretches need the index.
    own_keys = np.zeros(len(numbers), np.uint64)
    own_keys[which] = keys
    _, key, kinds = np.unique(own_keys, return_inverse=True, return_counts=True)
    texts, indexed = list(numbers), np.flatnonzero(kinds[key] > 1)
    alone = np.flatnonzero(kinds[key] == 1)
    runs = [(alone, np.array([len(texts[i]) for i in alone.tolist()], np.int64) - SIZE + 1, least[alone])]
    for part in _portions(indexed[np.argsort(key[indexed], kind="stable")], key, texts):
        index = RunLengthIndex([texts[i] for i in part.tolist()])
        whole = np.flatnonzero(index.ends - np.arange(len(index.ends)) >= SIZE)
        text, firsts = index.text[whole], index.firsts(least[part])[whole]
        starts = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (firsts[1:] != firsts[:-1])]))
        runs.append((part[text[starts]], np.diff(np.append(starts, len(text))), firsts[starts]))
    text, windows, firsts = map(np.concatenate, zip(*runs))
    order = np.argsort(text, kind="stable")
    windows, firsts, sizes = windows[order].astype(np.int32), firsts[order], np.bincount(text, minlength=len(texts))
    begun, out, at = np.cumsum(sizes) - sizes, [], 0
    for block, mine in zip(rows.column("block").to_pylist(), rows.column("numbers").to_pylist()):
        here = which[at:at + len(mine) // 4]
        chosen = _ranges(begun[here], sizes[here])
        out.append((block, mine, sizes[here].astype(np.int32).tobytes(), windows[chosen].tobytes(), firsts[chosen].tobytes()))
        at += len(here)
    return _batch(FOUND, out)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _portions(order: np.ndarray, key: np.ndarray, texts: list[bytes], size: int = 1 << 21):
    """Stretches in lists of about ``size`` bytes that don't divide a key."""
    begun = total = 0
    for i, number in enumerate(order.tolist()):
        if total > size and key[number] != key[order[i - 1]]:
            yield order[begun:i]
            begun, total = i, 0
        total += len(texts[number])
    if begun < len(order):
        yield order[begun:]


RESULT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
          "kept_sha256": pa.string(), "removed": pa.string()}


def _earlier(ids: np.ndarray, found: tuple, which: np.ndarray, answers: pa.Table) -> tuple[list[int], list[int], list[int]]:
    """Text, start and end of each maximal run of bytes in windows that an earlier document has."""
    numbers, sizes = _joined(answers, "numbers", np.int32), _joined(answers, "sizes", np.int32).astype(np.int64)
    windows, firsts = _joined(answers, "windows", np.int32).astype(np.int64), _joined(answers, "firsts", np.int64)
    begun, runs = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    begun[numbers], runs[numbers] = np.cumsum(sizes) - sizes, sizes
    # Where each run starts in its stretch.
    skipped = np.cumsum(windows) - windows
    skipped -= np.repeat(skipped[np.cumsum(sizes) - sizes], sizes)
    chosen, times = _ranges(begun[which], runs[which]), runs[which]
    text, start = np.repeat(found[0], times), np.repeat(found[1], times) + skipped[chosen]
    earlier = firsts[chosen] < ids[text]
    text, start, end = text[earlier], start[earlier], (start + windows[chosen])[earlier] + SIZE - 1
    if not len(text):
        return [], [], []
    # Candidates stand in the order of the texts, and so do their ends.
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] > end[:-1])]))
    return text[new].tolist(), start[new].tolist(), end[np.append(new[1:], len(text)) - 1].tolist()


def _remove(docs: pa.Table, told: pa.Table) -> pa.Table:
    if not len(docs):
        return _batch(RESULT, [])
    ids, texts = _texts(docs)
    null = {FIRST_ID} if docs.column("doc_id").null_count else set()
    known = told.filter(pa.compute.is_valid(told.column("crowded")))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    if len(known):
        found = _candidates(texts, known)
        which = _distinct(ids, texts, found)[3]
        for text, start, end in zip(*_earlier(ids, found, which, told.filter(pa.compute.is_valid(told.column("firsts"))))):
            spans[text].append((start, end))
    out = []
    for doc_id, text, own in zip(ids.tolist(), texts, spans):
        digest, done = hashlib.sha256(), 0
        for start, end in own:
            digest.update(text[done:start])
            done = end
        digest.update(text[done:])
        out.append((None if doc_id in null else doc_id, len(text), sum(b - a for a, b in own), len(own), digest.hexdigest(),
                    ",".join(f"{a}:{b}" for a, b in own)))
    return _batch(RESULT, out)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4 << 20,
                   crowded: int = 5000) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``.

    A byte is removed when a stretch of 50 bytes around it also starts in a
    document with a smaller id; stretches are judged on the input, as UTF-8.
    ``removed`` lists the maximal runs as ``start:end``, joined by commas, and
    ``kept_sha256`` is over the bytes between. Null texts count as empty, rows
    that repeat an id don't count as earlier, and null ids come before all.
    ``crowded`` is the number of documents from which a key's windows are dealt
    out one by one; it doesn't change results.
    """
    ship_package()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(FIRST_ID))).withColumn(
        "block", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(blocks)))
    counted = rows.groupBy("block").applyInArrow(lambda docs: _count_keys(docs, blocks), _ddl(KEYS))
    known = stored(counted.groupBy("bucket").applyInArrow(lambda rows: _several(rows, crowded), _ddl(KNOWN)), "keys")
    sent = rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(lambda docs, known: _send(docs, known, blocks), _ddl(SENT))
    answers = sent.groupBy("bucket").applyInArrow(_answer, _ddl(FOUND))
    told = known.unionByName(answers, allowMissingColumns=True)
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed string")
