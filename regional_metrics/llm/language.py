"""Language labels from character models.

For each language an interpolated Kneser-Ney model gives the cost of a
character after those before it in its word. The models of all languages share
sorted arrays of n-gram hashes, with one column per language. The language with
the lowest cost per character wins; texts that cost clearly more than held-back
texts of the known languages are rejected.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import batches, text_function

WORD = re.compile(r"[^\W\d_]+")
ORDER = 4
DISCOUNT = 0.75
#: Probability of a character that no model knows.
UNKNOWN = 1e-4
#: How sharply costs per character turn into the score.
SHARPNESS = 12.0
#: How many words a worker remembers.
WORDS_KEPT = 500_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Code points of the words between two marks: the start of each word, each
    code point's place in its word, and the hashes of the 0-, 1-, 2-... grams that end there."""
    codes = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate([np.zeros(1, np.uint64), hashes[-1][:-1]])
        hashes.append((codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) + before * STEP)
    return starts, place, hashes


def _table(grams: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple:
    """Discounted shares of n-grams, and what their contexts leave to shorter ones."""
    keys, first, which = np.unique(grams, return_index=True, return_inverse=True)
    count = np.bincount(which, counts)
    context_keys, of = np.unique(contexts[first], return_inverse=True)
    total, kinds = np.bincount(of, count), np.bincount(of)
    return keys, np.maximum(count - DISCOUNT, 0) / total[of], context_keys, DISCOUNT * kinds / total


def _one_language(words: list[str], counts: np.ndarray) -> list[tuple]:
    _, place, hashes = _grams(words)
    weight = np.repeat(counts, [len(w) + 2 for w in words]).astype(float)
    tables = []
    for n in range(1, ORDER + 1):
        whole = (place >= n - 1) & (place > 0)
        if n == ORDER:
            tables.append(_table(hashes[n][whole], np.roll(hashes[n - 1], 1)[whole], weight[whole]))
            continue
        # Shorter n-grams count the different characters before them; at a word's start there is none.
        longer = np.flatnonzero(place >= max(n, 1))
        longer = longer[np.unique(hashes[n + 1][longer], return_index=True)[1]]
        at_start = np.flatnonzero((place == n - 1) & (place > 0))
        rows = np.concatenate([longer, at_start])
        counted = np.concatenate([np.ones(len(longer)), weight[at_start]])
        tables.append(_table(hashes[n][rows], np.roll(hashes[n - 1], 1)[rows], counted))
    return tables


def _merge(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys), len(tables)), missing, np.float32)
    for i, (k, v) in enumerate(tables):
        values[np.searchsorted(keys, k), i] = v
    return keys, values


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where((table[0][at] == keys)[:, None], table[1][at], np.float32(missing))


@dataclass
class LanguageModel:
    """``costs_most`` is the highest cost per character, in nats, at which a text is still accepted."""

    languages: list[str]
    shares: list[tuple[np.ndarray, np.ndarray]]
    left: list[tuple[np.ndarray, np.ndarray]]
    costs_most: float = float("inf")
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @staticmethod
    def fit(counts: dict[str, dict[str, int]]) -> LanguageModel:
        """``counts`` has, for each language, how often each word occurs."""
        languages = sorted(lang for lang, words in counts.items() if words)
        if not languages:
            return LanguageModel([], [], [])
        fitted = [_one_language(list(counts[x]), np.array(list(counts[x].values()))) for x in languages]
        return LanguageModel(languages, [_merge([t[n][:2] for t in fitted], 0.0) for n in range(ORDER)],
                             [_merge([t[n][2:] for t in fitted], 1.0) for n in range(ORDER)])

    def word_costs(self, words: list[str]) -> np.ndarray:
        """A row per word: its cost in each language."""
        starts, place, hashes = _grams(words)
        chance = np.full((len(place), len(self.languages)), UNKNOWN, np.float32)
        for n in range(1, ORDER + 1):
            at = np.flatnonzero((place >= n - 1) & (place > 0))
            chance[at] = (_look_up(self.shares[n - 1], hashes[n][at], 0.0)
                          + _look_up(self.left[n - 1], hashes[n - 1][at - 1], 1.0) * chance[at])
        cost = -np.log(np.maximum(chance, 1e-9))
        cost[starts] = 0
        return np.add.reduceat(cost, starts)


class Scorer:
    """Scores texts and remembers the costs of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.costs = np.zeros((0, len(model.languages) + 1), np.float32)

    def learn(self, words: set[str]) -> None:
        if len(self.rows) > WORDS_KEPT:
            self.rows, self.costs = {}, self.costs[:0]
        new = [w for w in words if w not in self.rows]
        for part in (new[i:i + 20_000] for i in range(0, len(new), 20_000)):
            sizes = np.array([[len(w) + 1] for w in part], np.float32)
            filled = len(self.rows)
            if filled + len(part) > len(self.costs):
                self.costs = np.concatenate([self.costs, np.zeros((len(self.costs) + len(part), self.costs.shape[1]), np.float32)])
            self.costs[filled:filled + len(part)] = np.hstack([self.model.word_costs(part), sizes])
            self.rows.update(zip(part, range(filled, filled + len(part))))

    def score(self, texts: list[str]) -> list[tuple[str, float, float, bool]]:
        if not self.model.languages:
            return [("und", 0.0, None, False)] * len(texts)
        cut = [WORD.findall(text.lower()) for text in texts]
        self.learn(set().union(*cut))
        out = []
        for text, words in zip(texts, cut):
            if not any(map(str.isalpha, text)):
                out.append(("und", 0.0, None, False))
                continue
            *cost, size = self.costs[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0, np.float64)
            cost = np.array(cost) / size
            best = int(cost.argmin())
            out.append((self.model.languages[best], float(1 / np.exp(SHARPNESS * (cost[best] - cost)).sum()),
                        float(cost[best]), bool(cost[best] <= self.model.costs_most)))
        return out


#: One scorer per worker process, so its memory of words outlives a task.
SCORERS: dict[str, Scorer] = {}


def _scorer(model: LanguageModel) -> Scorer:
    if model.name not in SCORERS:
        SCORERS.clear()
        SCORERS[model.name] = Scorer(model)
    return SCORERS[model.name]


FIELDS = {"lang_pred": "string", "score": "double", "cost": "double", "accepted": "boolean"}


def language_of(model: LanguageModel):
    """A function from a text column to the struct ``lang_pred, score, cost, accepted``."""
    return text_function(FIELDS, lambda texts: (row for batch in batches(texts) for row in _scorer(model).score(batch)))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = 300, held_back: int = 100, accept: float = 0.95,
                  slack: float = 0.9) -> LanguageModel:
    """Fit on at most ``docs_per_language`` whole texts of each language.

    The sample is drawn by a hash of the id. ``held_back`` further texts of each
    language set the cost at which texts are rejected: ``slack`` nats per
    character above the ``accept`` quantile of theirs, which a few odd or wrongly
    labelled texts don't move. Rows without a label or
    text are left out; without any other the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (rows.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
             .where(F.col("nth") <= docs_per_language + held_back))
    # Bounded by the two parameters times the number of languages.
    sample = rows.join(F.broadcast(drawn), ["doc_id", "lang"])
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counted = (sample.where(F.col("nth") <= docs_per_language).select("lang", words.alias("word"))
               .groupBy("lang", "word").count().collect())
    counts: dict[str, dict[str, int]] = {}
    for lang, word, n in sorted(map(tuple, counted)):
        counts.setdefault(lang, {})[word] = n
    model = LanguageModel.fit(counts)
    others = sample.where(F.col("nth") > docs_per_language).select(language_of(model)(F.col("text"))["cost"].alias("cost"))
    most = others.agg(F.percentile("cost", F.lit(accept))).first()[0]
    if most is not None:
        model.costs_most, model.name = most + slack, uuid.uuid4().hex
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score, cost, accepted``.

    ``score`` (0 to 1) compares the best language with the others. Texts that
    are null or without a letter get ``und``, score 0 and are not accepted.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), language_of(model)(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.*")
