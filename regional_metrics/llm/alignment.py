"""Which tokens of two tokenizers cover the same text, and how usual each link is in a corpus.

Places where a token of both ends cut a text into groups. They are found by galloping:
the shorter list of ends drives an exponential, then binary search into the longer one,
and the ranks of common ends give each group's range of tokens.

Texts are cut into units that no token of either tokenizer crosses, and what is known of
a unit is remembered. The counts of links go back to chunks of documents, not to each document:
a chunk holds few different links for its size.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .components import stored
from .pieces import LATIN, SPACE, piece_codec
from .text import ship_package
from .token_counts import byte_letters

#: Units, each with the white space before it: Latin letters, signs, or all up to the next space or line feed.
UNIT = re.compile(rf"\s*[{LATIN}]+(?![^\W\d_])|\s*[^\w\s]*[^\w\s'](?=[{LATIN} \n]|$)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: A worker remembers units of about so many characters, some 40 bytes each.
CHARS_KEPT = 4_000_000
#: How a byte-level vocabulary cuts words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A link's key is the first tokenizer's id times this, plus the second's id.
FIRST = 1 << 20
#: In groups of fewer pairs, counting equal ids first isn't worth it.
FEW = 64


def gallop(ends: list[int], value: int, start: int) -> int:
    """The first index from ``start`` whose end isn't below ``value``."""
    step, low = 1, start
    while start + step < len(ends) and ends[start + step] < value:
        low, step = start + step, 2 * step
    return bisect_left(ends, value, low, min(start + step + 1, len(ends)))


def aligned_groups(first_ends: list[int], second_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Token ranges ``(a, a_end, b, b_end)`` between common ends of two ascending lists with the same last end."""
    swapped = len(first_ends) > len(second_ends)
    short, long = (second_ends, first_ends) if swapped else (first_ends, second_ends)
    at, done_short, done_long = 0, 0, 0
    for rank, end in enumerate(short, 1):
        if long[at] < end:
            # The next end is often the one.
            at += 1
            if long[at] < end:
                at = gallop(long, end, at)
        if long[at] == end:
            yield (done_long, at + 1, done_short, rank) if swapped else (done_short, rank, done_long, at + 1)
            done_short, done_long = rank, at + 1


class Aligned(NamedTuple):
    """Of some texts: numbers of tokens and groups, groups as ids with their digest, and how often each has which link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups_sha256: list[str]
    groups: list[str | None]
    links: pa.ListArray
    times: pa.ListArray


def byte_vocabulary(file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary whose tokens are numbered in the order of their merges; special strings are plain text."""
    with open(file, encoding="utf-8") as f:
        described = json.load(f)
    before, vocabulary, letters = described["pre_tokenizer"] or {}, described["model"]["vocab"], byte_letters()
    made = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in described["model"]["merges"]]
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or described["normalizer"] or made != sorted(made):
        raise ValueError(f"{file} isn't a plain byte-level vocabulary in merge order")
    special = {token["content"] for token in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligns a byte-level vocabulary with a merge-type piece model that puts a space in front of texts."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first = byte_vocabulary(byte_file)
        codec = piece_codec(piece_file)
        self.second, library = codec.checker, codec.library
        pieces = [library.id_to_piece(i).replace(SPACE, " ") for i in range(library.get_piece_size())]
        if any(re.search(r"\S[ \n]", piece) for piece in pieces):
            raise ValueError(f"{piece_file} has pieces across words")
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)]
        self.second_sizes = [len(token) for token in self.second_bytes]
        self.first_sizes = [len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)]
        if max(len(self.first_sizes), len(pieces)) > FIRST:
            raise ValueError(f"vocabularies of more than {FIRST} tokens have no link keys")
        self.forget()

    def forget(self) -> None:
        """Start without known units."""
        #: Each unit's number; a new one gets the next.
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.chars = 0
        #: By number: the groups as ids; tokens of both vocabularies and groups, three numbers each.
        self.groups: list[str] = []
        self.counts = array("q")
        #: The links of all units in a row, how often each counts, and where each unit's links end.
        self.links, self.times, self.ends = array("q"), array("q"), array("q", [0])

    def learn(self) -> None:
        """Align the units that have a number only."""
        new = list(islice(self.known, len(self.groups), None))
        self.chars += sum(map(len, new))
        for start in range(0, len(new), 4096):
            some = new[start:start + 4096]
            for unit, ids in zip(some, self.second.encode(some, num_threads=1)):
                self.align_unit(unit, self.first.encode_ordinary(unit), ids)

    def align_unit(self, unit: str, a: list[int], b: list[int]) -> None:
        """Note a unit's groups and links: none where the tokens' bytes aren't those of the unit."""
        groups: list[str] = []
        # The byte-level tokens always give a text back.
        if b"".join([self.second_bytes[i] for i in b]) == unit.encode():
            first_ends, second_ends = (list(accumulate([sizes[i] for i in ids])) for sizes, ids in ((self.first_sizes, a), (self.second_sizes, b)))
            for a0, a1, b0, b1 in aligned_groups(first_ends, second_ends):
                if a1 - a0 == b1 - b0 == 1:
                    i, j = a[a0], b[b0]
                    groups.append(f"{i}|{j}")
                    self.links.append(i * FIRST + j)
                    self.times.append(1)
                    continue
                firsts, seconds = a[a0:a1], b[b0:b1]
                groups.append(f"{','.join(map(str, firsts))}|{','.join(map(str, seconds))}")
                if len(firsts) * len(seconds) < FEW:
                    self.links.extend([i * FIRST + j for i in firsts for j in seconds])
                    self.times.extend([1] * (len(firsts) * len(seconds)))
                else:
                    others = Counter(seconds).items()
                    for i, n in Counter(firsts).items():
                        self.links.extend([i * FIRST + j for j, _ in others])
                        self.times.extend([n * m for _, m in others])
        self.groups.append(";".join(groups))
        self.counts.extend((len(a), len(b), len(groups)))
        self.ends.append(len(self.links))

    def align(self, texts: list[str | None], with_groups: bool = True) -> Aligned:
        """The texts, each with a space in front, aligned by their units.

        Null and empty texts, and those that the tokens don't give back, have nothing.
        """
        if self.chars > CHARS_KEPT:
            self.forget()
        nothing = np.zeros(0, np.int64)
        places = [np.fromiter(map(self.known.__getitem__, UNIT.findall(f" {text}")), np.int64) if text else nothing for text in texts]
        self.learn()
        n_units, n_texts = max(len(self.groups), 1), len(texts)
        counts = np.array(self.counts).reshape(-1, 3)
        lost = counts[:, 2] == 0
        if lost.any():
            places = [nothing if lost[units].any() else units for units in places]
        groups, digests = [], []
        for units in places:
            joined = ";".join([self.groups[i] for i in units.tolist()])
            digests.append(hashlib.sha256(joined.encode()).hexdigest() if joined else "")
            groups.append(joined if with_groups else None)

        # Every unit once per text, then every link once per text.
        at = np.repeat(np.arange(n_texts), [len(units) for units in places])
        at, repeats = np.unique(at * n_units + np.concatenate([nothing, *places]), return_counts=True)
        at, unit = np.divmod(at, n_units)
        n_a, n_b, n_groups = (np.bincount(at, repeats * counts[unit, i], n_texts).astype(np.int64) for i in range(3))
        ends = np.array(self.ends)
        sizes = ends[unit + 1] - ends[unit]
        link = np.arange(sizes.sum()) + np.repeat(ends[unit + 1] - np.cumsum(sizes), sizes)
        keys = np.repeat(at, sizes) * FIRST ** 2 + np.array(self.links, np.int64)[link]
        times = np.repeat(repeats, sizes) * np.array(self.times, np.int64)[link]
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[starts], np.add.reduceat(times[order], starts) if len(starts) else nothing
        at, links = np.divmod(keys, FIRST ** 2)
        bounds = pa.array(np.searchsorted(at, np.arange(n_texts + 1)), pa.int32())
        n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[bounds.to_numpy()])
        return Aligned(n_a, n_b, n_groups, n_links, digests, groups, *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (links, times)))


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner per worker process, so its memory of units outlives a task."""
    return Aligner(byte_file, piece_file)


def _aligned(docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool, chunk_bytes: int) -> DataFrame:
    """What is known of each ``doc_id, text`` alone, its links and how often it has each, and its chunk."""
    kind = docs.schema["doc_id"].dataType
    fields = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "groups": pa.string(),
              "links": pa.list_(pa.int64()), "times": pa.list_(pa.int64()), "chunk": pa.int64()}

    def run(batches):
        chunk, filled, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []

        def aligned_chunk():
            columns = aligner(byte_file, piece_file).align(texts, with_groups)
            return pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(kind)), *(pa.array(c, t) for c, t in zip(columns, fields.values())),
                                               pa.array(np.full(len(ids), chunk))], names=["doc_id", *fields])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(text.as_py())
                # Empty texts take room too.
                filled += len(texts[-1] or "") + 64
                if filled >= chunk_bytes:
                    yield aligned_chunk()
                    chunk, filled, ids, texts = chunk + 1, 0, [], []
        if ids:
            yield aligned_chunk()

    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
    return docs.mapInArrow(run, ", ".join([f"doc_id {kind.simpleString()}", *(f"{name} {names[t]}" for name, t in fields.items())]))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_groups: bool = True, chunk_bytes: int = 4 << 20) -> DataFrame:
    """One row per input row: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` and ``groups``.

    A is the byte-level vocabulary, applied to a space and the text; B is the piece model,
    which adds that space itself. A token of A and one of B are linked if they are in one
    group, and a link's count is the number of rows that have it. ``n_best`` counts the links
    than which none of their A token has a higher count, ``count_sum`` sums the counts of all.
    ``groups``, left out unless ``with_groups``, has the ids as ``a1,a2|b1;a3|b2,b3``, and ``groups_sha256``
    is its digest. Null and empty texts, and those that the tokens don't give back, have zeros and empty strings. Both
    files must be readable on every worker.

    Documents are handled in chunks of about ``chunk_bytes`` characters, a longer document in one of its own.
    """
    ship_package()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(_aligned(texts, byte_file, piece_file, with_groups, chunk_bytes), "aligned")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_docs")).withColumn("a", F.shiftright("link", 20))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    judged = counts.join(most, "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    back = rows.select(F.col("chunk").alias("of_chunk"), F.explode("links").alias("link")).distinct().join(judged, "link")

    def describe(rows: pa.Table, judged: pa.Table) -> pa.Table:
        order = np.argsort(judged["link"].to_numpy())
        links, times = (np.concatenate([x.flatten().to_numpy() for x in rows[name].chunks]) for name in ("links", "times"))
        at = order[np.searchsorted(judged["link"].to_numpy(), links, sorter=order)]
        ends = np.cumsum(pc.list_value_length(rows["links"]).to_numpy(), dtype=np.int64)
        per_row = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0).astype(np.int64))
        best, sums = (per_row(times * judged[name].to_numpy()[at]) for name in ("best", "n_docs"))
        return rows.drop_columns(["links", "times", "chunk"]).append_column("n_best", best).append_column("count_sum", sums)

    alone = [f for f in rows.schema.fields if f.name not in ("links", "times", "chunk")]
    fields = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in alone), "n_best long", "count_sum long"])
    found = rows.groupBy("chunk").cogroup(back.groupBy("of_chunk")).applyInArrow(describe, fields)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *["groups"] * with_groups)
