"""Encoding and decoding with a merge-type piece model, on Arrow batches.

Every adjacent pair of symbols that forms a piece waits in an agenda ordered by
score, then position; the best is merged until none is left. Pieces never reach
across words, line feeds or from letters to signs, so a text is encoded unit by unit and
units are remembered. The units that are new in an Arrow batch are checked
against the sentencepiece library in one call; where they differ, the library's
ids are taken and the row says so.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache
from itertools import chain

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from .text import batches, text_function

#: Stands for a space inside pieces.
SPACE = "▁"
#: How many units a worker remembers.
UNITS_KEPT = 500_000
#: Units: a line feed, Latin letters or other signs with the spaces before them, or spaces alone.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
UNIT = re.compile(rf"\n| *[{LATIN}]+| *[^{LATIN} \n]+| +")


class PieceCodec:
    """Ids of texts for a merge-type model without begin or end ids.

    Only models with an unchanged text (identity normalisation, all white space
    kept, a space put in front) and byte fallback are read.
    """

    def __init__(self, file: str):
        described = model_format.ModelProto()
        with open(file, "rb") as f:
            described.ParseFromString(f.read())
        norm, kinds = described.normalizer_spec, model_format.ModelProto.SentencePiece
        if (described.trainer_spec.model_type != model_format.TrainerSpec.BPE or norm.name != "identity"
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not described.trainer_spec.byte_fallback):
            raise ValueError(f"{file} isn't a merge-type model over unchanged text with byte fallback")
        pieces = [(x.piece, x.score, i, x.type) for i, x in enumerate(described.pieces)]
        self.pieces = {text: (-score, i) for text, score, i, kind in pieces if kind == kinds.NORMAL}
        self.bytes = {int(text[3:5], 16): i for text, _, i, kind in pieces if kind == kinds.BYTE}
        if any("".join(UNIT.findall(text.replace(SPACE, " "))[:1]) != text.replace(SPACE, " ") for text in self.pieces):
            raise ValueError(f"{file} has pieces across words, lines or between letters and signs")
        self.library = sentencepiece.SentencePieceProcessor(model_file=file)
        # Units inside a text have no space in front of their own.
        norm.add_dummy_prefix = False
        self.checker = sentencepiece.SentencePieceProcessor(model_proto=described.SerializeToString())
        self.known: dict[str, tuple[int, ...]] = {}
        self.corrected: set[str] = set()
        self.names = [str(i) for i in range(len(described.pieces))]

    def merge(self, unit: str) -> tuple[int, ...]:
        """The ids of one unit, by the agenda of adjacent pairs."""
        symbols, find = list(unit.replace(" ", SPACE)), self.pieces.get
        size = len(symbols)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(found[0], i, i + 1, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if (found := find(pair))]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if following[left] != right or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = merged, ""
            after = following[left] = following[right]
            if after < size:
                before[after] = left
                if found := find(pair := merged + symbols[after]):
                    heapq.heappush(agenda, (found[0], left, after, pair))
            if (first := before[left]) >= 0 and (found := find(pair := symbols[first] + merged)):
                heapq.heappush(agenda, (found[0], first, left, pair))
        return tuple(i for symbol in symbols if symbol for i in
                     ([self.pieces[symbol][1]] if symbol in self.pieces else [self.bytes[b] for b in symbol.encode()]))

    def learn(self, units: set[str]) -> None:
        """Encode new units and check them against the library."""
        new = list(units)
        for unit, theirs in zip(new, self.checker.encode(new, num_threads=1)):
            own = self.merge(unit)
            self.known[unit] = own
            if own != tuple(theirs):
                self.known[unit] = tuple(theirs)
                self.corrected.add(unit)

    def encode(self, texts: list[str]) -> list[tuple[list[int], bool]]:
        """For each text its ids, and whether own and library's ids agree."""
        cut = [UNIT.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > UNITS_KEPT:
            self.known.clear()
        if new := set().union(*cut) - self.known.keys():
            self.learn(new)
        return [(list(chain.from_iterable(map(self.known.__getitem__, units))),
                 not self.corrected or self.corrected.isdisjoint(units)) for units in cut]


@lru_cache(maxsize=4)
def piece_codec(file: str) -> PieceCodec:
    """One codec per worker process and file, so its memory of units outlives a task."""
    return PieceCodec(file)


def encode_pieces(docs: DataFrame, file: str, id_col: str = "doc_id", text_col: str = "text",
                  with_ids: bool = True) -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256, agrees`` and ``ids``.

    ``ids`` (decimal, joined by commas) is left out unless ``with_ids``. The
    digests are over that string and over the text decoded from the ids, in
    UTF-8. Null and empty texts have no ids. ``agrees`` is false where the
    library corrected an id. ``file`` must be readable on every worker.
    """

    def rows(texts):
        codec = piece_codec(file)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches(texts):
            for ids, agrees in codec.encode(batch):
                joined = ",".join(map(codec.names.__getitem__, ids))
                yield (len(ids), digest(joined), digest(codec.library.decode(ids) if ids else ""),
                       agrees, joined if with_ids else None)

    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string", "agrees": "boolean", "ids": "string"}
    coded = docs.select(F.col(id_col).alias("doc_id"), text_function(fields, rows)(F.col(text_col)).alias("coded"))
    return coded.select("doc_id", *[f"coded.{name}" for name in fields if with_ids or name != "ids"])
