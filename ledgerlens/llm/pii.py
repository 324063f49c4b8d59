"""Find personal data, also where it is disguised, at exact positions in the source text.

Detection runs twice.  The plain pass finds identifiers as they stand.  The
second pass first rewrites the text with small transducers (look-alike letters
and digits, invisible characters, spelled digits, and "at"/"dot" written out).
Each rewrite records which source characters it replaced, so a span found in
the rewritten text maps back to the characters that a reader sees.

Kinds: ``email``, ``ip`` (four parts of at most 255), ``card`` (12 to 19 digits
with a valid check digit) and ``phone`` (a plus sign and 9 to 15 digits).
A null or empty text has no spans.  Repeated rows each get their own result.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _valid_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they stand: leftmost, non-overlapping within each kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and _valid_card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


# Letters of other scripts that look like Latin ones.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX", strict=True))
# Signs that stand for "@", ".", "-" and "+".
_LOOKALIKES |= {"＠": "@", "﹫": "@", "．": ".", "。": ".", "｡": ".", "․": ".", "﹒": ".", "‐": "-", "‑": "-", "‒": "-",
                "–": "-", "−": "-", "－": "-", "﹣": "-", "＋": "+", "﹢": "+", " ": " ", " ": " ", " ": " "}
_INVISIBLE = "­​‌‍⁠﻿"


class _Fold(dict):
    """One character to one character; decided once for each character met."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = _LOOKALIKES.get(char, char)
        if plain == char and code > 127:
            digit, wide = unicodedata.decimal(char, None), unicodedata.normalize("NFKC", char)
            plain = str(digit) if digit is not None else wide if len(wide) == 1 and wide.isascii() else char
        self[code] = ord(plain)
        return self[code]


_FOLD = _Fold()

# Digits as they are spelled in English, French, German and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
_DOT_WORD = r"dot|point|punkt|punto"
_SPELLED = re.compile(rf"(?i)(?<![^\W_])(?:(?:plus)[ -]+(?=(?:{_WORD}|[0-9])(?![^\W\d_])))?"
                      rf"(?:{_WORD})(?:(?:[ -]+|[ ]*,[ ]*|[ ]+(?:{_DOT_WORD})[ ]+|\.)(?:{_WORD}|[0-9]+)(?![^\W_]))+(?![^\W_])")
_SPELLED_PART = re.compile(rf"(?i)plus[ -]+|{_WORD}|(?:[ ]+(?:{_DOT_WORD})[ ]+)|[0-9]+|[ ,-]+|\.")
# One spelled digit behind written ones; after a space it must end the phrase, as "one of us" does not.
_LAST_SPELLED = re.compile(rf"(?i)[0-9](?:(?:\.|[ ]+(?:{_DOT_WORD})[ ]+|[ ]*\[\.\][ ]*)({_WORD})(?![^\W_])|[ -]({_WORD})(?=[ ]*(?:[^\w ]|$)))")
_PLUS = re.compile(r"(?i)(?<![^\W_])plus[ ]+(?=[0-9])")
_DOTTED_DIGITS = re.compile(rf"(?i)(?<=[0-9])[ ]*[\[({{<]?[ ]*(?:{_DOT_WORD})[ ]*[\])}}>]?[ ]*(?=[0-9])|(?<=[0-9])[ ]*[\[({{]\.[\])}}][ ]*(?=[0-9])")

_OPEN, _SHUT = r"[ ]*[\[({<_][ ]*", r"[ ]*[\])}>_][ ]*"
_AT_SIGN = rf"(?:{_OPEN}(?:at|arobase|arroba|ät|@){_SHUT}|[ ]*(?:&\#64;|&commat;|%40)[ ]*|[ ]+@[ ]*|@[ ]+)"
_AT_WORD = r"(?:[ ]+(?:at|arobase|arroba|ät)[ ]+)"
_DOT_SIGN = rf"(?:{_OPEN}(?:{_DOT_WORD}|\.){_SHUT}|[ ]*&\#46;[ ]*|[ ]+(?:{_DOT_WORD})[ ]+|[ ]+\.[ ]*(?=[a-z]))"
_NAME = r"[A-Za-z0-9%+-]++"
_JOIN_WORD = r"[ ]+(?:underscore|dash|hyphen)[ ]+"
# A written-out "at" counts if the domain is disguised as well or the name has a dot between letters, as few words do; a
# bracketed or spaced sign counts by itself.  The name's further parts to the left are found by _EARLIER_PART, so that a
# long row of parts without a sign isn't searched from each of them.
_ADDRESS = re.compile(
    rf"(?i)(?<![A-Za-z0-9%+-]){_NAME}(?:(?:\.|_|{_DOT_SIGN}|{_JOIN_WORD}){_NAME}){{0,6}}?"
    rf"(?:{_AT_SIGN}{_NAME}(?:(?:\.|{_DOT_SIGN}){_NAME})+"
    rf"|@{_NAME}(?:\.{_NAME})*{_DOT_SIGN}{_NAME}(?:(?:\.|{_DOT_SIGN}){_NAME})*"
    rf"|{_AT_WORD}{_NAME}(?:\.{_NAME})*{_DOT_SIGN}{_NAME}(?:(?:\.|{_DOT_SIGN}){_NAME})*)"
    rf"|(?<![\w.%+-])(?=[\w%+-]*[^\W\d_]\.[^\W\d_])[\w.%+-]++{_AT_WORD}{_NAME}(?:\.{_NAME})+")
_EARLIER_PART = re.compile(rf"(?i)(?<![A-Za-z0-9%+-]){_NAME}(?:\.|_|{_DOT_SIGN}|{_JOIN_WORD})\Z")
_ADDRESS_PART = re.compile(rf"(?i)({_AT_SIGN}|{_AT_WORD}|@)|({_DOT_SIGN})|({_JOIN_WORD})")
_HINT = re.compile(r"(?i)[@\])}>_ ](?:dot|point|punkt|punto)[\])}>_ ]|[ \[({<_](?:at|arobase|arroba|ät)[\])}>_]"
                   r"|[\[({<_][ ]*(?:dot|point|punkt|punto|at|arobase|arroba|ät|[.@])[ ]*[\])}>_]"
                   r"|[ (\[{<]@|@[ )\]}>]|&#(?:64|46);|&commat;|%40|@[^ \n]+[ ]\."
                   r"|[ ](?:at|arobase|arroba|ät)[ ][^ \n]+\.[a-z]")

Edit = tuple[int, int, str]


def _invisible_edits(text: str) -> Iterator[Edit]:
    for m in re.finditer(f"[{_INVISIBLE}]+", text):
        yield *m.span(), ""


def _earlier_part(text: str, start: int, least: int) -> int | None:
    """Where the part of a name begins that ends, with its sign, at ``start``; looks back further while a word goes on."""
    reach = 64
    while True:
        first = max(least, start - reach)
        found = _EARLIER_PART.search(text, first, start)
        if first == least or (found and found.start() > first) or (not found and reach > 64):
            return found.start() if found else None
        reach *= 4


def _address_edits(text: str) -> Iterator[Edit]:
    if _HINT.search(text):
        done = 0
        for m in _ADDRESS.finditer(text):
            start = m.start()
            while start > done and (part := _earlier_part(text, start, done)) is not None:
                start = part
            done = m.end()
            for part in _ADDRESS_PART.finditer(text, start, done):
                yield *part.span(), "@" if part[1] else "." if part[2] else "_" if "under" in part[3].lower() else "-"


# Letters that are taken for digits, where the rest of the word is digits.
_DIGIT_LETTERS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_MIXED_DIGITS = re.compile(r"(?<![^\W_])(?:[0-9]+[OoIl]|[OoIl]+[0-9])[0-9OoIl]*(?![^\W_])|(?<=[0-9OoIl]\.)[OoIl](?=\.[0-9OoIl])|(?<=[0-9]\.)[OoIl](?![\w])")


def _letter_edits(text: str) -> Iterator[Edit]:
    for m in _MIXED_DIGITS.finditer(text):
        for i in range(*m.span()):
            if text[i] in _DIGIT_LETTERS:
                yield i, i + 1, _DIGIT_LETTERS[text[i]]


def _digit_edits(text: str) -> Iterator[Edit]:
    for m in _SPELLED.finditer(text):
        for part in _SPELLED_PART.finditer(text, *m.span()):
            word = part[0].lower()
            if word[0] in "0123456789.":
                continue
            if word.startswith("plus"):
                yield *part.span(), "+"
            elif word in _DIGIT_WORDS:
                yield *part.span(), _DIGIT_WORDS[word]
            else:
                yield *part.span(), "." if word.strip(" ,-") else ""


def _last_digit_edits(text: str) -> Iterator[Edit]:
    for m in _LAST_SPELLED.finditer(text):
        yield *m.span(m.lastindex), _DIGIT_WORDS.get(m[m.lastindex].lower(), m[m.lastindex])


def _sign_edits(text: str) -> Iterator[Edit]:
    edits = [(*m.span(), "+") for m in _PLUS.finditer(text)] + [(*m.span(), ".") for m in _DOTTED_DIGITS.finditer(text)]
    yield from sorted(edits)


class Rewritten:
    """A text after edits, able to say which source characters a stretch of it came from."""

    def __init__(self, text: str):
        self.text = text
        self._maps: list[tuple[list[int], list[Edit]]] = []

    def apply(self, edits: Iterator[Edit]) -> None:
        pieces, starts, done, last, length = [], [], [], 0, 0
        for start, end, new in edits:
            if start < last or self.text[start:end] == new:
                continue
            pieces += [self.text[last:start], new]
            length += start - last
            starts.append(length)
            done.append((start, end, new))
            length, last = length + len(new), end
        if done:
            self.text = "".join([*pieces, self.text[last:]])
            self._maps.append((starts, done))

    @property
    def changed(self) -> bool:
        return bool(self._maps)

    def source(self, start: int, end: int) -> tuple[int, int]:
        for starts, edits in reversed(self._maps):
            start, end = self._back(starts, edits, start)[0], self._back(starts, edits, end - 1)[1]
        return start, end

    @staticmethod
    def _back(starts: list[int], edits: list[Edit], at: int) -> tuple[int, int]:
        """The source stretch of one rewritten character."""
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at, at + 1
        start, end, new = edits[i]
        if at < starts[i] + len(new):
            return start, end
        kept = end + at - starts[i] - len(new)
        return kept, kept + 1


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after the disguises are undone, at their source positions."""
    out = Rewritten(text if text.isascii() else text.translate(_FOLD))
    if not text.isascii():
        out.apply(_invisible_edits(out.text))
    out.apply(_letter_edits(out.text))
    low = out.text.lower()
    if any(w in low for w in _DIGIT_WORDS):
        out.apply(_digit_edits(out.text))
        out.apply(_last_digit_edits(out.text))
    if "plus" in low or any(w in low for w in _DOT_WORD.split("|")) or ".]" in low or ".)" in low:
        out.apply(_sign_edits(out.text))
    out.apply(_address_edits(out.text))
    if not out.changed and (text.isascii() or out.text == text):
        return []
    return [(kind, *out.source(start, end)) for kind, start, end in plain_spans(out.text)]


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans, and the disguised ones that no plain span of their kind holds already; both in text order."""
    if not text:
        return [], []
    plain = sorted(plain_spans(text), key=lambda s: (s[1], KINDS.index(s[0])))
    held = {kind: [s for s in plain if s[0] == kind] for kind in KINDS}
    more = []
    for kind, start, end in sorted(set(disguised_spans(text)), key=lambda s: (s[1], KINDS.index(s[0]))):
        i = bisect_right(held[kind], start, key=lambda s: s[1]) - 1
        if i < 0 or held[kind][i][2] < end:
            more.append((kind, start, end))
    return plain, more


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())])


@F.udf(returnType=T.ArrayType(SPAN), useArrow=True)
def personal_spans(text: str | None):
    plain, more = find_spans(text)
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in more], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_report(docs: DataFrame) -> DataFrame:
    """Per document: plain matches by kind, a digest of their positions, and the list of all spans."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "n_disguised", "base_sha256", "spans"]
    kinds = [pa.int64()] * 6 + [pa.string()] * 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain, more = find_spans(text.as_py())
                counts = [sum(s[0] == k for s in plain) for k in KINDS]
                rows.append((doc_id, *counts, len(more), hashlib.sha256(listed(plain).encode()).hexdigest(), listed(plain + more)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_disguised long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


@F.udf(returnType=T.StringType(), useArrow=True)
def _masked(text: str | None) -> str | None:
    plain, more = find_spans(text)
    if not plain and not more:
        return text
    out, at = [], 0
    for kind, start, end in sorted(plain + more, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span with ``<kind>`` and bring ``n_chars`` up to date; all other columns and all rows stay."""
    out = docs.withColumn("text", _masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
