"""Benchmark passages, vector codes and token alignment against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regional_metrics.llm import jobs
from regional_metrics.llm.alignment import Aligner, align_tokenizers, aligned_groups
from regional_metrics.llm.benchmark_text import find_benchmark_text
from regional_metrics.llm.vector_codes import EntrySearch, encode_vectors, fit_codebooks

WORDS = "the of river stone cloud amber and table window green".split()
TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.BYTE_VOCABULARY, jobs.PIECE_MODEL)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_hits(docs, items):
    """Every window of every item at every place of every document."""
    normal = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", normal(t))]
    windows = defaultdict(set)
    for item, text in items:
        own = [w for w, _, _ in words(text)]
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at:at + 10])].add(item)
    out = Counter()
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(w for w, _, _ in own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= owners
        out[doc, len(own), tuple((i, *own[i][1:]) for i in sorted(hit)), tuple(sorted(str(i) for i in found if i is not None))] += 1
    return out


@pytest.mark.parametrize("automaton_chars", [2_000_000, 300])
def test_benchmark_text_matches_all_windows(spark, automaton_chars):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice([w, w.title(), w.upper(), "été", "7"]) + rng.choice([" ", ", ", "\n", "-", " _ "]) for w in rng.choices(WORDS, k=n))
    items = [(i, text(n)) for i, n in enumerate([12, 30, 10, 11, 9, 5, 5, 4, 14, 25])]
    items += [(1, text(15)), (1, items[0][1]), (20, None), (21, ""), (22, "., -"), (None, text(13)), (23, items[1][1])]
    part = lambda item: " ".join(re.split(r"[ \n]+", item[1] or "")[rng.randint(0, 4):][:rng.randint(5, 25)])
    docs = [(i, f"{text(rng.randint(0, 9))} {part(rng.choice(items))} {text(rng.randint(0, 9))} {part(rng.choice(items))}") for i in range(150)]
    docs += [(200, None), (201, ""), (202, "one"), (3, docs[0][1]), (None, docs[1][1]), (203, docs[2][1] * 300)]
    # The further columns have names that are also used inside.
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, hits string, word int").repartition(3)
    found = find_benchmark_text(table, spark.createDataFrame(items, "item_id long, text string"), automaton_chars=automaton_chars).collect()
    want = plain_hits(docs, items)
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["hits"])), tuple(r["item_ids"])) for r in found) == want
    assert 50 < sum(bool(hits) for _, _, hits, _ in want) < 150


def test_long_items_are_found_everywhere(spark):
    long = [f"w{i}" for i in range(2500)]
    docs = [(i, " ".join(long[i:i + 10])) for i in range(0, 2491)]
    table, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(long))], "item_id long, text string")
    assert find_benchmark_text(table, items).where(F.size("hits") == 10).count() == len(docs)


def test_benchmark_text_without_rows(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_text(docs, none).collect()] == [(1, 2, [], [])]
    assert find_benchmark_text(docs.limit(0), none).collect() == []


def plain_codes(rows, parts=4, size=256, rounds=4):
    kept = sorted((i, label, np.floor(np.array(v, float) * 1024).astype(int)) for i, label, v in rows
                  if v and None not in v and np.isfinite(np.array(v, float)).all())
    cut = np.stack([v for _, _, v in kept]).reshape(len(kept), parts, -1)
    books = cut[:size].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        near, error = distances.argmin(2), distances.min(2).sum(1)
        for part in range(0 if last else parts):
            for entry in set(near[:, part]):
                own = cut[near[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    by_label = Counter()
    for (_, label, _), e in zip(kept, error):
        by_label[label] += int(e)
    rows = [(i, bytes(codes.tolist()).hex(), int(e), by_label[label]) for (i, label, _), codes, e in zip(kept, near, error)]
    return rows, sha(",".join(map(str, books.ravel().tolist())))


@pytest.mark.parametrize("count, spread", [(700, 0.02), (700, 2.0), (40, 0.3)])
def test_vector_codes_match_plain_rounds(spark, count, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 16))
    rows = [(int(i), int(i % 5) if i % 7 else None, (middles[i % 12] + spread * rng.normal(size=16)).astype(np.float32).tolist()) for i in rng.permutation(count)]
    rows += [(10_000 + i, 1, rows[i][2]) for i in range(30)]
    rows += [(-1, 2, None), (-2, 2, [None] + [0.0] * 15), (-3, 2, [float("nan")] * 16), (-4, None, [float("-inf")] + [0.0] * 15), (-5, 1, [])]
    schema = "vec_id long, label int, embedding array<float>, code string, error int, vector int"
    table = spark.createDataFrame([(*row, "x", 1, 1) for row in rows], schema).repartition(5)
    books = fit_codebooks(table)
    want, digest = plain_codes(rows)
    assert sorted(map(tuple, encode_vectors(table, books).collect())) == want and books.digest() == digest


def test_vectors_of_odd_lengths_and_sizes(spark):
    table = spark.createDataFrame([(1, 1, [0.5] * 6), (2, 1, [1e30] + [0.0] * 5), (3, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    found = encode_vectors(table, fit_codebooks(table)).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, "00000000", 0), (2, "01010100", 0)]
    assert fit_codebooks(table.limit(0)) is None and encode_vectors(table, None).collect() == []


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(1)
    for _ in range(100):
        size, width, spread = rng.integers(1, 257), rng.integers(1, 20), rng.choice([3, 50, 1000])
        entries, parts = rng.integers(-spread, spread, (size, width)), rng.integers(-5 * spread, spread, (60, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        index, least = EntrySearch(entries).nearest(parts)
        assert (index == distances.argmin(1)).all() and (least == distances.min(1)).all()


def test_groups_end_where_both_lists_do():
    rng = random.Random(2)
    for _ in range(500):
        last = rng.randint(1, 60)
        a, b = (sorted({*rng.choices(range(1, last + 1), k=rng.randint(0, 50)), last}) for _ in range(2))
        bounds = [(0, 0), *((a.index(x) + 1, b.index(x) + 1) for x in sorted({*a} & {*b}))]
        assert list(aligned_groups(a, b)) == [(i, k, j, m) for (i, j), (k, m) in zip(bounds, bounds[1:])]


def plain_alignment(texts):
    """By the libraries over whole texts, with every pair of tokens in a group."""
    aligner = Aligner(*TOKENIZERS)
    first, library = Tokenizer.from_file(TOKENIZERS[0]), SentencePieceProcessor(model_file=TOKENIZERS[1])
    first.encode_special_tokens = True
    rows, documents = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = library.encode(text) if text else []
        parts = aligner.first.decode_tokens_bytes(a), [aligner.second_bytes[i] for i in b]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            a, b, parts = [], [], ([], [])
        ends = [list(np.cumsum([len(x) for x in p], dtype=int)) for p in parts]
        common = sorted({*ends[0]} & {*ends[1]})
        groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
                  for low, high in zip([0, *common], common)]
        links = [(i, j) for x, y in groups for i in x for j in y]
        documents.update(set(links))
        rows.append((a, b, groups, links))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), len(groups), len(links), sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)) for a, b, groups, links in rows]


def test_alignment_matches_the_libraries(spark):
    rng = random.Random(9)
    parts = ["a", "the", "ing", "Erblest", "'s", " ", " ", "  ", "\n", "\t", "é", "中文", "🙂", "\x1c", "\x85", "\xa0", "12", "²", "<|endoftext|>", "<s>", "<0x41>", "--", ".", "́", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]
    texts += [None, "", " ", "\n", "a ▁ b", "x" * 5000, "the river " * 3000, texts[0], texts[0], "中" * 300]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk int, link string").repartition(3)
    found = {r["doc_id"]: r for r in align_tokenizers(docs, *TOKENIZERS, chunk_bytes=2000).collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(plain_alignment(texts)):
        assert tuple(found[i])[1:7] + (found[i]["groups"],) == want, texts[i]
        assert found[i]["groups_sha256"] == (sha(want[6]) if want[6] else "")
    assert align_tokenizers(docs.limit(0), *TOKENIZERS).collect() == []
    assert [tuple(r)[1:] for r in align_tokenizers(docs.where("text is null"), *TOKENIZERS).collect()] == [(0, 0, 0, 0, 0, 0, "", "")]
