"""The text operators against plain versions of what they promise, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regional_metrics.llm import chat, jobs, language, packing
from regional_metrics.llm.exact_copies import exact_copies
from regional_metrics.llm.fingerprints import compare_fingerprints, fingerprint, likeness
from regional_metrics.llm.near_copies import near_copies
from regional_metrics.llm.personal_data import luhn, masked, personal_spans
from regional_metrics.llm.pieces import PieceCodec, encode_pieces
from regional_metrics.llm.repeats import remove_repeats
from regional_metrics.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, hub string, band string, part int, label string"
WORDS = "the of river stone cloud amber and table window green paper under lamp road seven quiet field".split()


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def prose(seed: int, words: int) -> str:
    """Made-up text for these tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed", "er"]) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: copies, near copies, shared passages, nulls, empty and very long texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 30)
    changed = [base.split() for _ in range(6)]
    for i, words in enumerate(changed):
        words[i * 17] = f"changed{i}"
    texts = [base, base.replace(" ", "\n"), base + "  ", None, "", " \t\n", "word", "one two three", "ONE two\x0bthree",
             *[" ".join(w) for w in changed], f"{prose(3, 40)} {passage}", f"{passage} {prose(4, 50)}",
             f"{prose(5, 9)} {passage} {prose(6, 9)} {passage}", passage[:49], passage[:50], prose(7, 20_000),
             "é中文 🙂 ́ ² " * 9, "a" * 400, "<|endoftext|> ▁ <s>\x00", "  two   spaces \n\n "]
    return [*enumerate(texts), (3, None), (6, "word"), (2 ** 40, prose(8, 60)), (-5, passage)]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that the operators also use inside.
    rows = [(i, text, "x", "y", 1, "z") for i, text in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_copies_keep_the_longest(docs, empty):
    groups = defaultdict(list)
    for i, text in odd_texts():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = exact_copies(docs).collect()
    assert len(found) == len(odd_texts())
    want = {(i, sha(content)): (min(group)[1], len(group)) for content, group in groups.items() for _, i in group}
    for row in found:
        assert (row["keep_id"], row["group_size"]) == want[row["doc_id"], row["text_sha256"]]
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
    assert exact_copies(empty).collect() == []


def plain_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_match_all_pairs(spark, docs, empty):
    want = plain_components(odd_texts(), 4, 80)
    found = near_copies(docs, size=4).collect()
    assert len(found) == len(odd_texts())
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert near_copies(empty).collect() == []


def test_near_copies_in_a_large_group(spark):
    """A chain of small changes joins copies that aren't similar themselves."""
    words, rows = prose(11, 100).split(), []
    for i in range(150):
        words[(i * 7) % 100] = f"new{i}"
        rows.append((500 - i, " ".join(words)))
    rows += [(1000 + i, prose(11, 50) + " " + prose(50 + i, 30)) for i in range(60)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_components(rows, 4, 80)


def test_near_copies_at_the_edge_of_a_group(spark):
    """Copies with few to many changes: some are similar to one another only, or to a few others, or to none."""
    base, rng, rows = prose(13, 150).split(), random.Random(13), []
    for i in range(200):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 12)):
            words[at] = rng.choice(["", f"other{i}", "same"])
        rows.append((i, " ".join(words)))
        if i % 20 == 0:
            rows.append((1000 + i, " ".join(words[:-1])))
    want = plain_components(rows, 4, 80)
    assert 1 < len({label for _, label in want.values()}) < 200
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == want


def test_near_copies_among_many_that_differ(spark):
    """Pairs are found although 80 pairs share a long passage, and with it their bands, without being similar."""
    shared, rows = prose(12, 200), []
    for i in range(80):
        own = prose(200 + i, 30)
        rows += [(i * 37 % 80, f"{shared} {own}"), (100 + i * 53 % 80, f"{shared} {own} end{i}")]
    want = plain_components(rows, 4, 80)
    assert len({label for _, label in want.values()}) == 80
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == want


def plain_repeats(rows, size=50):
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            first.setdefault(data[at:at + size], i)
    out = set()
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            if first[data[at:at + size]] < i:
                gone[at:at + size] = b"\1" * size
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.add((i, len(data), sum(gone), spans, sha(bytes(b for b, x in zip(data, gone) if not x))))
    return out


def test_repeats_match_all_windows(spark, docs, empty):
    rows = [(i, t) for i, t in odd_texts()]
    found = remove_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:5] for r in found} == plain_repeats(rows)
    assert remove_repeats(empty).collect() == []


def test_repeats_of_one_passage_in_many_documents(spark):
    """More different surroundings than one index takes."""
    line = prose(21, 12)
    rows = [(i, f"{prose(1000 + i, 4)} {line} {prose(2000 + i, i % 5)}") for i in range(400)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), crowded=50)
    assert {tuple(r)[:5] for r in found.collect()} == plain_repeats(rows)


def test_token_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_VOCABULARY)
    library, rng = Tokenizer.from_file(file), random.Random(5)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    want = {(i, len((t or "").encode()), size(t), size(t) > 512) for i, t in odd_texts()}
    assert {tuple(r) for r in count_tokens(docs, file).collect()} == want
    assert count_tokens(empty, file).collect() == []
    counter = TokenCounter(file)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "中", "🙂", "\x1c", "\x85", "\xa0", "1", "²", "<|endoftext|>", "--", "́"]
    for _ in range(1500):
        text, counter.chunk = "".join(rng.choices(parts, k=rng.randint(0, 25))), rng.choice([1, 2, 7, 100])
        assert counter.count(text) == size(text), text


def test_pieces_match_the_library_and_round_trip(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    codec, rng = PieceCodec(file), random.Random(6)
    for row in encode_pieces(docs, file).collect():
        ids = [int(x) for x in row["ids"].split(",") if x]
        assert row["agrees"] and row["n_tokens"] == len(ids) and row["ids_sha256"] == sha(row["ids"])
        texts = [t or "" for i, t in odd_texts() if i == row["doc_id"]]
        assert ids in [codec.library.encode(t) for t in texts]
        assert row["decoded_sha256"] in [sha(t.replace("▁", " ")) for t in texts]
    assert encode_pieces(empty, file).collect() == []
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "中", "🙂", "▁", "<s>", "<0x0A>", "\x00", ".", "²", "́", "aaaa"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert codec.encode([text]) == [(codec.library.encode(text), True)], text


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), m.end(), n, kind) for n, (kind, rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m)]
    return [(a, b, kind) for a, b, _, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def test_personal_data_matches_its_rules(spark, empty):
    rng = random.Random(8)
    # Made-up numbers and addresses; 4111 1111 1111 1111 is a published test number.
    parts = ["a", "x.y", "@", "ex-a.com", ".", "..", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "-", " ",
             "(", ")", "+", "é", "0", "999", "%", "account", "4111111111111111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)] + [None, "a" * 9999 + "@b.c" + "1" * 9999]
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        want = plain_spans(text)
        assert row["base_sha256"] == sha(",".join(f"{k}:{a}:{b}" for a, b, k in want)), text
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(x[2] == k for x in want) for k in ("email", "ip", "card", "phone")]
        assert {f"{k}:{a}:{b}" for a, b, k in want} <= set(row["spans"].split(",")) | {""}
    assert personal_spans(empty).collect() == []


def test_masking():
    # Made-up addresses and numbers.
    assert masked("mail a.b@example.com or +49 30 1234567!") == "mail <EMAIL> or <PHONE>!"
    assert masked("IBAN: DE12 3456 7890 12 and ftp://me:pw@host.example/x") == "IBAN: <ACCOUNT> and <LOGIN>/x"
    assert masked("nothing here, 12 apples") == "nothing here, 12 apples"
    assert masked(None) is None


def test_chats_round_trip(spark):
    # Made-up turns, some of which look like the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "", None, "\\", "####", "</turn>\n### User: hi", "<", r"\\<\/turn>", "$1 é🙂"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(9)
            for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][c % 2:])]
    rows += [(100, 0, None, "a"), (100, 1, "to:ol\\", "b"), (100, 1, "to:ol\\", "b"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r["conv_id"]: r for r in chat.chat_digests(turns).collect()}
    chats = {r["conv_id"]: r for r in chat.format_chats(turns).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        got = found[conv]
        assert got["n_turns"] == len(own) and got["valid"] == (conv is not None and conv < 100)
        assert got["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got["loss_chars"], got["loss_sha256"]) == (len(learned), sha(learned))
        assert got["formatted_chars"] == len(chats[conv]["formatted"])
        assert chats[conv]["formatted"].count("</turn>\n") == len(own) == chats[conv]["formatted"].count("### ")
    assert chat.chat_digests(turns.limit(0)).collect() == []


def test_fingerprints_follow_the_next_document(docs, empty):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    rows.sort(key=lambda r: (r[0], r[1]))
    want = []
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        a, b, c = (fingerprint(x.encode()) for x in (text, edited, following))
        want.append((i, len(text), sha(edited), a, b, likeness(a, b), likeness(a, c)))
    for parts in (1, 7):
        assert sorted(map(tuple, compare_fingerprints(docs, parts=parts).collect())) == sorted(want)
    assert compare_fingerprints(empty).collect() == []


def test_fingerprints_tell_edits_from_other_texts():
    texts = [prose(i, 300) for i in range(40)]
    edited = [likeness(fingerprint(a.encode()), fingerprint((a[:-200] + b[:200]).encode())) for a, b in zip(texts, texts[1:])]
    other = [likeness(fingerprint(a.encode()), fingerprint(b.encode())) for a, b in zip(texts, texts[1:])]
    assert min(edited) > max(other)


def test_packing_bounds_are_optimal():
    import itertools

    import numpy as np
    rng = random.Random(4)
    for _ in range(50):
        steps = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        counts = [rng.randint(1, 9) for _ in steps]
        buckets = rng.randint(1, 5)
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= s) for s, n in zip(steps, counts))
        best = min(cost((*cut, steps[-1])) for k in range(min(buckets, len(steps))) for cut in itertools.combinations(steps[:-1], k))
        found = packing.best_bounds(np.array(steps, float), np.array(counts), buckets)
        assert len(found) <= buckets and cost(found) == best


def test_packing_places_every_row(docs, empty):
    sized = docs.withColumn("n", F.length("text"))
    budget, batches, found = 3000, defaultdict(list), packing.pack(sized, "n", 3000, "doc_id", buckets=4).collect()
    assert len(found) == len(odd_texts())
    for row in found:
        assert (row["n"] or 0) <= row["bucket_length"]
        batches[row["batch_id"]].append(row)
    for rows in batches.values():
        assert len(rows) == 1 or len(rows) * rows[0]["bucket_length"] <= budget
        assert sorted(r["place"] for r in rows) == list(range(len(rows)))
        assert len({r["bucket_length"] for r in rows}) == 1
    assert packing.pack(empty.withColumn("n", F.length("text")), "n", 10, "doc_id").collect() == []


def test_languages_on_held_out_documents(spark, docs, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows) and sum(not r["accepted"] for r in rows) <= 0.01 * len(rows)
    model = language.fit_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    found = language.identify_languages(docs, model).collect()
    none = {i for i, t in odd_texts() if not any(map(str.isalpha, t or ""))}
    assert len(found) == len(odd_texts()) and all((r["lang_pred"] == "und") == (r["doc_id"] in none) for r in found)
    nothing = language.fit_languages(empty.withColumn("lang", F.lit("x")))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_odd_labelled_texts_do_not_open_the_limit(spark):
    """A language that the model never saw is rejected although a few labelled texts are garbled."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    # Garbled on purpose: every 40th text gets other letters.
    garbled = F.translate(F.lower("text"), "etaoinshrdlu", "xqzjkvwpybgf")
    labelled = docs.where("lang <> 'de'").withColumn("text", F.when(F.crc32(F.col("doc_id").cast("string")) % 40 == 0, garbled).otherwise(F.col("text")))
    model = language.fit_languages(labelled, docs_per_language=50, held_back=45)
    found = docs.select("lang", language.language_of(model)(F.col("text"))["accepted"].alias("accepted"))
    share = {r["german"]: r["share"] for r in found.groupBy((F.col("lang") == "de").alias("german")).agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[True] <= 0.02 and share[False] >= 0.98
