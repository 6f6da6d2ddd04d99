"""Personal data in texts: spans of e-mail and network addresses, card and phone numbers, logins and accounts.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, schemes and words that announce an account. From each anchor a small
parser for its kind expands to the boundaries of the span and validates it.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import text_function

#: Kinds found by their form alone, then kinds that need a cue; spans are listed in this order.
FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "login", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: User and password in front of a host.
USERINFO = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
#: What may stand between a cue and its number, and the number: two letters at most, then six digits or more.
NUMBERED = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[:=]? ?((?:[A-Z]{2})?[0-9](?:[ -]?[0-9]){5,33})(?![0-9A-Za-z])")
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "0123456789":
        automaton.add_word(sign, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    automaton.add_word("://", ("scheme", 3))
    for cue in CUES:
        for form in (cue, cue.title(), cue.upper()):
            automaton.add_word(form, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every span in code points, by start, then kind.

    Spans of a kind don't overlap. A candidate that fails its check is passed
    over as a whole.
    """
    spans, run_end, free = [], 0, dict.fromkeys(KINDS, 0)

    def settle(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= free["ip"] and (found := QUAD.match(text, at)):
                parts = (part.lstrip("0") for part in found[0].split("."))
                settle("ip", at, found.end(), all(len(x) < 4 and int(x or 0) <= 255 for x in parts))
            if at >= free["card"] and (found := GROUPED.match(text, at)):
                digits = found[0].replace(" ", "").replace("-", "")
                settle("card", at, found.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "plus":
            if at >= free["phone"] and (found := DIALLED.match(text, at)):
                settle("phone", at, found.end(), 10 <= sum(map(str.isdigit, found[0])) <= 15)
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                settle("email", start, found.end(), True)
        elif anchor == "scheme":
            start = at
            while start > free["login"] and text[start - 1].isalpha():
                start -= 1
            if start < at and (found := USERINFO.match(text, at)):
                settle("login", start, found.end(), True)
        elif at >= free["account"] and not text[at - 1:at].isalnum() and (found := NUMBERED.match(text, last + 1)):
            settle("account", found.start(1), found.end(1), True)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _described(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists all spans as ``kind:start:end`` in code points, joined by
    commas; ``base_sha256`` is the digest of those found by their form alone.
    Null texts count as empty.
    """
    names = [f"n_{kind}" for kind in FORMS]

    def rows(texts):
        for text in texts:
            spans = find_spans(text or "")
            base = [span for span in spans if span[2] in FORMS]
            counts = [sum(span[2] == kind for span in base) for kind in FORMS]
            yield (*counts, hashlib.sha256(_described(base).encode()).hexdigest(), _described(spans))

    fields = dict.fromkeys(names, "long") | {"base_sha256": "string", "spans": "string"}
    found = docs.select(F.col(id_col).alias("doc_id"), text_function(fields, rows)(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.*")


def masked(text: str | None) -> str | None:
    """The text with each stretch of spans replaced by the kind of its first, in angle brackets."""
    spans = find_spans(text or "")
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(text: Column) -> Column:
    """Each text with its personal data masked; null stays null."""
    return text_function({"text": "string"}, lambda texts: ((masked(t),) for t in texts))(text)["text"]
