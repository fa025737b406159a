"""Personal data in texts, plain or disguised, as spans of the original characters.

Email and IP addresses, card numbers and phone numbers are searched twice: in the text
as it stands, and in a normalised copy. The copy is made by transducers. One replaces
look-alike characters one for one. The other rewrites invisible characters, ``[at]`` and
``dot`` disguises and numbers spelled in words, and notes where every rewritten piece came
from, so that what is found in the copy can be marked in the original.

A plain ``at`` counts only before a disguised domain (``ann at site dot org``), and digits
spelled in words only three or more at a time, so that ordinary prose stays as it is.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

# Every pattern starts at a character that its own repetition can't reach again, so long runs are read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[Span]:
    """``start, kind, end`` of all identifiers written openly; ``kind`` is a place in ``KINDS``."""
    free = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at:
            yield start, 0, m.end()
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.start(), 3, m.end()


class _LookAlikes(dict):
    """Character codes to the ASCII character they look like; a code is worked out when it is first met."""

    # Cyrillic and Greek letters, dashes and dots, each above the ASCII character it looks like.
    alike = dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ‐‑‒–—−。·•",
                     "ABEKMHOPCTYXSIJaeopcyxsijdhqwABEZHIKMNOPTYXovp------...", strict=True))

    def __missing__(self, code: int) -> str:
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        same = unicodedata.normalize("NFKC", char)
        self[code] = self.alike.get(char) or (str(digit) if digit is not None else same if len(same) == 1 and same.isascii() else char)
        return self[code]


_LOOKS = _LookAlikes()

# The digits from zero to nine in English, German, French and Spanish.
DIGIT_WORDS = {w: str(n) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for n, w in enumerate(words.split())} | {"oh": "0"}
# "At" and "dot" in the same languages.
AT_WORDS = ("at", "ät", "arroba", "arobase")
DOT_WORDS = ("dot", "punkt", "point", "punto")

_GAP = r"[\s,-]{1,3}"
_DIGIT = rf"(?:{'|'.join(sorted(DIGIT_WORDS, key=len, reverse=True))})\b"
_AT, _DOT_WORD = "|".join(AT_WORDS), "|".join(DOT_WORDS)
_DOT = rf"(?:[\[({{<]\s{{0,2}}(?:{_DOT_WORD}|\.)\s{{0,2}}[\])}}>]|\b(?:{_DOT_WORD})\b|(?<=\s)\.(?=\s))"
_LABEL = r"[a-z0-9-]{1,63}"
_DISGUISE = re.compile(
    r"(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)"
    rf"|(?P<digits>\b(?:plus\s{{1,3}})?{_DIGIT}(?:{_GAP}(?:{_DOT}\s{{1,3}})?{_DIGIT}){{2,}})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]))"
    rf"|(?P<at>[\[({{<]\s{{0,2}}(?:{_AT}|@)\s{{0,2}}[\])}}>]|(?<=\s)@(?=\s)"
    rf"|\b(?:{_AT})\b(?=\s{{1,3}}{_LABEL}(?:\s{{0,3}}{_DOT}\s{{0,3}}{_LABEL})))"
    rf"|(?P<dot>{_DOT})")
_IN_DIGITS = re.compile(rf"(?P<plus>plus)|(?P<digit>{_DIGIT})|(?P<dot>{_DOT})")
_LETTER_DIGITS = re.compile(r"(?<=[0-9])[oil]{1,4}(?=[0-9])")
_AS_DIGITS = str.maketrans("oil", "011")
_SIGN = {"hidden": "", "plus": "+", "at": "@", "dot": "."}

# What every disguise has: a sign of its own, or a word that joins numbers or names, or a row of digit words.
_SIGNS = re.compile(rf"[\u00ad\u200b-\u200d\u2060\ufeff]|[\[({{<]\s{{0,2}}(?:{_AT}|{_DOT_WORD}|[.@])\s{{0,2}}[\])}}>]|\s[.@]\s")
_PLUS = re.compile(r"plus\s{1,3}[0-9]")
_WORD = re.compile(r"\w+")


def _may_hide(text: str) -> bool:
    """False only for texts in which ``_DISGUISE`` finds nothing that could belong to an identifier."""
    words = _WORD.findall(text)
    return (b"\1\1\1" in bytes(map(DIGIT_WORDS.__contains__, words)) or not {*DOT_WORDS}.isdisjoint(words)
            or _SIGNS.search(text) is not None or _PLUS.search(text) is not None)


def _lower(text: str) -> str:
    """Lower case without changing the number of characters."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int]]] | None:
    """The normalised text in lower case and its pieces ``(start in it, start, end in the original)``; None if nothing is disguised.

    Characters of a piece as long as its original stand for one character each; any
    other piece stands for all of its original.
    """
    low = _lower(text)
    looks = low if text.isascii() else _lower(text.translate(_LOOKS))
    looks = _LETTER_DIGITS.sub(lambda m: m[0].translate(_AS_DIGITS), looks)
    if not _may_hide(looks):
        return None if looks == low else (looks, [(0, 0, len(looks))])
    out, pieces, length, done = [], [], 0, 0

    def add(new: str, start: int, end: int) -> None:
        nonlocal length
        if new:
            out.append(new)
            pieces.append((length, start, end))
            length += len(new)

    for m in _DISGUISE.finditer(looks):
        joins = m.lastgroup in ("at", "dot")
        before = looks[done:m.start()].rstrip() if joins else looks[done:m.start()]
        add(before, done, done + len(before))
        if m.lastgroup == "digits":
            for part in _IN_DIGITS.finditer(looks, m.start(), m.end()):
                add(DIGIT_WORDS[part[0]] if part.lastgroup == "digit" else _SIGN[part.lastgroup], part.start(), part.end())
        else:
            add(_SIGN[m.lastgroup], m.start(), m.end())
        done = m.end()
        while joins and done < len(looks) and looks[done].isspace():
            done += 1
    add(looks[done:], done, len(looks))
    return "".join(out), pieces


def disguised_spans(text: str, plain: list[Span]) -> Iterator[Span]:
    """Identifiers found only in the normalised text, as spans of ``text``; none overlaps a ``plain`` one of its kind."""
    found = undisguised(text)
    if not found:
        return
    clear, pieces = found
    starts = [p[0] for p in pieces]

    def source(at: int) -> tuple[int, int]:
        k = bisect_right(starts, at) - 1
        begin, start, end = pieces[k]
        size = (starts[k + 1] if k + 1 < len(starts) else len(clear)) - begin
        return (start + at - begin, start + at - begin + 1) if size == end - start else (start, end)

    for begin, kind, end in plain_spans(clear):
        start, stop = source(begin)[0], source(end - 1)[1]
        real = kind or re.search(r"\.[a-z]{2,}\Z", clear[begin:end])
        if real and not any(k == kind and s < stop and start < e for s, k, e in plain):
            yield start, kind, stop


def personal_data(text: Column) -> Column:
    """All identifiers in a text as an array of ``start, end, kind, disguised``, by start and kind.

    ``start`` and ``end`` count characters from 0, the end not included. Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<start:bigint,end:bigint,kind:string,disguised:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for value in texts:
            value = value or ""
            plain = list(plain_spans(value))
            spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(value, plain)]
            found.append([{"start": s, "end": e, "kind": KINDS[k], "disguised": d} for s, k, e, d in sorted(spans)])
        return pd.Series(found)

    return find(text)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: openly written identifiers by kind, a checksum of their places, and the places of all, disguised ones too."""
    found = read_table(spark, base_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    return found.select(
        "doc_id", *[_count(plain, k) for k in KINDS], F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
