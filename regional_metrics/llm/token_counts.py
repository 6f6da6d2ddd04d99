"""Token counts of a byte-level merge vocabulary without building the tokens.

A deterministic transducer reads a word's bytes and annotates each transition
with the change in the number of tokens. It is compiled from the vocabulary as
far as texts need it: the last token of a prefix is the longest vocabulary entry
that ends there and can follow the last token of the shorter prefix.

A long text is cut into chunks. Each chunk becomes a map from the state before it
to the state behind it, the state being the word left open. Maps compose in any
grouping, so neighbouring chunks are joined pairwise until one map is left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import Memo, text_function

#: The split pattern of byte-level vocabularies; white space as in Unicode's property.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: A word always starts at a single space between two other characters.
CUT = regex.compile(r"(?<=\P{White_Space})(?= \P{White_Space})")
#: White space of two or more characters, generously read.
SPACES = re.compile(r"(\s{2,})")
CHUNK = 1 << 16
NEVER = float("inf")
BYTES = [bytes([b]) for b in range(256)]
#: How many units of text and how many states a worker remembers.
UNITS_KEPT = 500_000
STATES_KEPT = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountTransducer:
    """Reads a word's bytes and says how many tokens it has.

    A state lists the openings of vocabulary entries that the prefix ends with,
    each with the last token before it and the number of tokens there relative to
    now. It doesn't depend on the length of the word. States are numbered as they
    are met; state 0 is the start of a word.
    """

    def __init__(self, vocabulary: set[bytes], merges: dict[tuple[bytes, bytes], int]):
        self.vocabulary, self.merges = vocabulary, merges
        self.openings = {entry[:i] for entry in vocabulary for i in range(1, len(entry))}
        self.edges = Memo(lambda key: self._edge(*key), STATES_KEPT)
        self.fits = Memo(self._fits, STATES_KEPT)
        self.start()

    def start(self) -> None:
        self.states: list[tuple] = [((b"", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts at one end (0: left, -1: right) as the token is merged from
        its bytes, each with the rank of the merge that takes it in."""
        parts, edge = [token[i:i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if at == (0 if side == 0 else len(parts) - 2):
                edge.append((parts[side], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*edge, (token, NEVER)]

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before the parts there grow."""
        left, right = iter(self.edges[pair[0], -1]), iter(self.edges[pair[1], 0])
        (a, a_grows), (b, b_grows) = next(left), next(right)
        while True:
            across = self.merges.get((a, b), NEVER)
            if across < a_grows and across <= b_grows:
                return False
            if a_grows == b_grows == NEVER:
                return True
            if a_grows <= b_grows:
                a, a_grows = next(left)
            else:
                b, b_grows = next(right)

    def step(self, number: int, byte: int) -> tuple[int, int]:
        """Compile the transition of a state on a byte: next state, change in the number of tokens."""
        grown = [(opening + BYTES[byte], last, count) for opening, last, count in self.states[number]]
        for token, last, count in grown:
            if token in self.vocabulary and (last is None or self.fits[last, token]):
                break
        else:
            raise ValueError(f"the vocabulary lacks byte {byte}")
        change = count + 1
        state = (*[(opening, last, count - change) for opening, last, count in grown if opening in self.openings],
                 (b"", token, 0))
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
        self.steps[number << 8 | byte] = following, change
        return following, change

    def count(self, word: str) -> int:
        if len(self.states) > STATES_KEPT:
            self.start()
        state = total = 0
        for byte in word.encode():
            state, change = self.steps.get(state << 8 | byte) or self.step(state, byte)
            total += change
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the word left open before it.

    With ``count`` None the chunk has no sure word start and only lengthens the
    open word by ``head``. Otherwise ``head`` ends the open word, ``count`` tokens
    follow, and ``tail`` is left open.
    """

    head: str
    count: int | None = None
    tail: str = ""

    def then(self, other: ChunkMap, tokens: Callable[[str], int]) -> ChunkMap:
        if self.count is None:
            return ChunkMap(self.head + other.head, other.count, other.tail)
        if other.count is None:
            return ChunkMap(self.head, self.count, self.tail + other.head)
        return ChunkMap(self.head, self.count + tokens(self.tail + other.head) + other.count, other.tail)


class TokenCounter:
    """Token counts as the library gives them for a byte-level BPE file, special strings in a text counting as one."""

    def __init__(self, file: str, chunk: int = CHUNK):
        with open(file, encoding="utf-8") as f:
            described = json.load(f)
        model, letters = described["model"], byte_letters()
        if model["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel" or described["normalizer"]:
            raise ValueError(f"{file} isn't a plain byte-level BPE vocabulary")
        special = {x["content"] for x in described["added_tokens"]}
        entry = lambda letters_: bytes(letters[c] for c in letters_)
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        self.transducer = CountTransducer({entry(x) for x in model["vocab"] if x not in special},
                                          {(entry(a), entry(b)): i for i, (a, b) in enumerate(pairs)})
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.chunk = chunk
        self.units = Memo(lambda unit: sum(map(self.transducer.count, WORDS.findall(unit))), UNITS_KEPT)
        self.after_space = Memo(lambda unit: self.units.compute(f" {unit}"), UNITS_KEPT)

    def tokens(self, text: str) -> int:
        """Of a text that starts and ends with a word. Counts are kept by unit, the
        text between two single spaces; longer white space stays inside a unit."""
        total, unit = 0, ""
        for i, part in enumerate(SPACES.split(text)):
            if i % 2:
                unit += part
                continue
            first, *rest = part.split(" ")
            unit += first
            if rest:
                total += self.units[unit]
                unit = f" {rest.pop()}"
                total += sum(map(self.after_space.__getitem__, rest))
        return total + self.units[unit]

    def chunk_map(self, text: str, start: int) -> ChunkMap:
        end = min(start + self.chunk, len(text))
        first = CUT.search(text, start, end)
        if not first:
            return ChunkMap(text[start:end])
        last = end
        while not CUT.match(text, last):
            last -= 1
        return ChunkMap(text[start:first.start()], self.tokens(text[first.start():last]), text[last:end])

    def plain(self, text: str) -> int:
        if len(text) <= self.chunk:
            return self.tokens(text)
        maps = [self.chunk_map(text, start) for start in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [a.then(b, self.tokens) for a, b in zip(maps[::2], maps[1::2])] + maps[len(maps) & ~1:]
        whole = maps[0]
        return self.tokens(whole.head) + (whole.count or 0) + self.tokens(whole.tail)

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "")
        return sum(map(self.plain, parts)) + len(parts) - 1


@lru_cache(maxsize=4)
def token_counter(file: str) -> TokenCounter:
    """One counter per worker process and file, so its memory of words outlives a task."""
    return TokenCounter(file)


def token_count(text: Column, file: str) -> Column:
    """Tokens of each text; ``file`` must be readable on every worker. Null and empty texts have none."""
    return text_function({"n": "long"}, lambda texts: ((token_counter(file).count(t),) for t in texts))(text)["n"]


def count_tokens(docs: DataFrame, file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens)."""
    counted = docs.select(F.col(id_col).alias("doc_id"),
                          F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"),
                          token_count(F.col(text_col), file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
