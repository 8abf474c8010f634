"""Personal data in whole texts, found by growing spans around anchors.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the ``://``
of a scheme, and words that introduce an account number. A local parser for each
kind of anchor then finds the span's bounds and validates it. Spans of one kind
never overlap; where a parser rejects what it matched, the search goes on behind.

Kinds:

- ``email``: a mailbox at a domain of two labels or more;
- ``ip``: four numbers of up to 255;
- ``card``: 12 to 19 digits, single spaces or hyphens between them, that pass the Luhn check;
- ``phone``: a plus sign and 9 to 15 digits;
- ``login``: a URL's scheme, user and password up to the ``@``;
- ``account``: an identifier of six digits or more behind a word such as ``IBAN`` or ``account no.``
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
#: Words that introduce the number of an account, a document or a person.
ACCOUNT_CUES = (
    "iban", "account", "acct", "passport", "ssn", "social security", "tax id", "customer id", "member id",
    "konto", "kontonummer", "compte", "cuenta",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@")
_ACCOUNT = re.compile(r"(?: ?(?:number|nummer|no\.|nr\.|id))?(?: ?[:=#] ?| )([A-Za-z0-9]+(?:[ -][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*)")


@cache
def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(word, (kind, len(word)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.capitalize(), cue.title(), cue.upper()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) << (i & 1)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_personal_data(text: str | None) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` by start, then in the order of ``KINDS``.

    Positions count code points; ``end`` is exclusive. A null text has none.
    """
    spans: list[tuple[int, int, str]] = []
    if not text:
        return spans
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    for last, (anchor, length) in anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in m[0].split(".")):
                        spans.append((at, m.end(), "ip"))
                    free["ip"] = m.end()
                else:
                    free["ip"] = _NUMBER.match(text, at).end()
            if at >= free["card"]:
                m = _CARD.match(text, at)
                free["card"] = m.end() if m else at + 1
                if m and 12 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
                    spans.append((at, m.end(), "card"))
        elif anchor == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                spans.append((start, m.end(), "email"))
                free["email"] = m.end()
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                if 9 <= len(digits_of(m[0])) <= 15:
                    spans.append((at, m.end(), "phone"))
        elif anchor == "login":
            start = at
            while start > free["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _LOGIN.match(text, last + 1)):
                spans.append((start, m.end(), "login"))
                free["login"] = m.end()
        elif at >= free["account"] and not text[at - 1 : at].isalnum():
            m = _ACCOUNT.match(text, last + 1)
            if m and len(digits_of(m[1])) >= 6:
                spans.append((m.start(1), m.end(1), "account"))
                free["account"] = m.end(1)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def redacted(text: str | None) -> str | None:
    """The text with a tag such as ``<email>`` for each span; overlapping spans get one tag."""
    parts, at = [], 0
    for start, end, kind in find_personal_data(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if at else text


def _described(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), how much personal data it holds and where.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans of the
    base kinds, and ``base_sha256`` is the hash of their list. ``spans`` lists
    all spans as ``kind:start:end``, joined by commas. A null text has none.
    Rows that repeat a doc_id are all answered; other columns are ignored.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_personal_data(text)
            base = [span for span in spans if span[2] in BASE_KINDS]
            kinds = [span[2] for span in base]
            rows.append((
                *map(kinds.count, BASE_KINDS), hashlib.sha256(_described(base).encode()).hexdigest(), _described(spans)
            ))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", describe("text").alias("found")).select("doc_id", "found.*")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by a tag.

    ``n_chars`` follows the new text where the table has it; other columns stay.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    out = docs.withColumn("text", redact("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    return personal_data(tables.read(spark, tables_dir, "documents"))
