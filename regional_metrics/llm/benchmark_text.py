"""Test questions and answers inside documents, found with one Aho-Corasick automaton.

A document is contaminated where it has ten consecutive words of an item. Any ten
words of an item hold one of its five-word pieces that start at every fifth word, so
the automaton is built from those pieces, which keeps it ten times smaller than one
of all windows. It scans the normalised text once; around each piece found, the ten-word
windows are looked up, and the words of those that an item has are mapped back to
their places in the original text.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_left
from functools import reduce
from itertools import accumulate

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored
from .text import text_function

#: Words of a window, and of the pieces that the automaton looks for.
WINDOW, PIECE = 10, 5
#: Longer items are cut after this many windows, so that no row grows with them.
CUT_AFTER = 1000
#: A word: ASCII digits, letters and everything beyond ASCII.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: For each byte its lower-case form, or a space if it belongs to no word.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class ItemFinder:
    """Looks for the windows of ``items``, pairs of an id and normalised words joined by spaces.

    Words are handled as UTF-8 bytes, one letter of the automaton each.
    """

    def __init__(self, items: list[tuple[str | None, str]]):
        self.automaton = ahocorasick.Automaton()
        self.windows: dict[bytes, set[str]] = {}
        pieces: dict[bytes, int] = {}
        for item, text in items:
            words = text.encode().split(b" ")
            size = min(WINDOW, len(words))
            for at in range(len(words) - size + 1):
                owners = self.windows.setdefault(b" ".join(words[at:at + size]), set())
                if item is not None:
                    owners.add(item)
            # An item of fewer words than a window is looked for as a whole.
            size, step = (PIECE, PIECE) if size == WINDOW else (size, 1)
            for at in range(0, len(words) - size + 1, step):
                piece = b" ".join(words[at:at + size])
                pieces[piece] = size
        for piece, size in pieces.items():
            self.automaton.add_word(f" {piece.decode('latin-1')} ", size)
        self.automaton.make_automaton()

    def find(self, data: bytes | None) -> tuple[int, list[int], list[int], list[int], list[str]]:
        """Number of words, then positions, starts and ends of those hit, and the ids of the items."""
        words = (data or b"").translate(NORMAL).split()
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        found = list(self.automaton.iter(line)) if self.windows else []
        if not found:
            return len(words), [], [], [], []
        ends = list(accumulate(len(word) + 1 for word in words))
        looked_up, hit, matched = set(), set(), set()
        for end, size in found:
            last = bisect_left(ends, end)
            first = last - size + 1
            around = range(max(0, last - WINDOW + 1), min(first, len(words) - WINDOW) + 1) if size == PIECE else ()
            for start, length in [(first, size), *((start, WINDOW) for start in around)]:
                if (start, length) not in looked_up:
                    looked_up.add((start, length))
                    window = b" ".join(words[start:start + length])
                    if window in self.windows:
                        hit.update(range(start, start + length))
                        matched.add(window)
        places = sorted(hit)
        spans = [m.span() for m in WORD.finditer(data.decode())] if places else []
        return (len(words), places, [spans[i][0] for i in places], [spans[i][1] for i in places],
                sorted(set().union(*map(self.windows.__getitem__, matched))))


#: One finder per worker process, so that it outlives a task.
FINDERS: dict[str, ItemFinder] = {}


def _finder(name: str, items: list[tuple[str | None, str]]) -> ItemFinder:
    if name not in FINDERS:
        FINDERS.clear()
        FINDERS[name] = ItemFinder(items)
    return FINDERS[name]


FIELDS = {"n_words": "long", "word": "array<long>", "start": "array<long>", "end": "array<long>", "item_ids": "array<string>"}


def _scan(docs: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
    name = uuid.uuid4().hex
    find = text_function(FIELDS, lambda texts: map(_finder(name, items).find, texts))
    found = docs.withColumn("_found", find(F.col("_text").cast("binary"))).drop("_text")
    hits = F.arrays_zip("_found.word", "_found.start", "_found.end").cast("array<struct<word:long,start:long,end:long>>")
    return found.select("*", "_found.n_words", hits.alias("hits"), "_found.item_ids").drop("_found")


def _normal_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(ITEM_WORD), F.lit(0))


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        automaton_chars: int = 2_000_000) -> DataFrame:
    """One row per input row: ``doc_id, n_words, hits, item_ids``.

    A-Z are lower-cased; words are runs of digits, letters and signs beyond ASCII. A
    word is hit if it stands in ten consecutive words that an item has too, or in the
    whole of an item with fewer words. ``hits`` lists the words hit with their position
    and their place in the original text (code points, end exclusive), ``item_ids`` the
    items found, as sorted strings. Questions and answers may be rows of one id. Items
    without an id mark words but aren't listed; those without words are never found.
    Null and empty texts have no words.

    The items are built into one automaton of up to ``automaton_chars`` characters (about
    80 bytes of memory each). Larger sets are dealt into several, and each scans all documents.
    """
    words = _normal_words(F.col(item_text_col))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)), F.lit(CUT_AFTER))
    segment = F.array_join(F.slice("words", F.col("at") + 1, CUT_AFTER + WINDOW - 1), " ")
    segments = (items.select(F.col(item_id_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
                .select("item", "words", F.explode(starts).alias("at")).select("item", segment.alias("segment")).distinct())
    parts = math.ceil((segments.agg(F.sum(F.length("segment"))).first()[0] or 1) / automaton_chars)
    dealt = [[tuple(row) for row in segments.where(F.pmod(F.xxhash64("item", "segment"), F.lit(parts)) == part).collect()]
             for part in range(parts)]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    if parts == 1:
        return _scan(texts, dealt[0])
    # Numbered and stored, as ids may repeat.
    rows = stored(texts.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    first, *others = [_scan(rows, part) for part in dealt]
    every = reduce(DataFrame.union, [other.where(F.size("hits") > 0) for other in others], first)
    gathered = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return every.groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                     gathered("hits"), gathered("item_ids")).drop("_row")
