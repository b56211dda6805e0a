"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format, so a value has the same
pseudonym in every document, two values never share one, and check digits and
calendars stay valid. Without the key a pseudonym doesn't lead back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
_DIGIT, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

EMAIL = re.compile(r"(?<![\w.+-])([A-Za-z0-9][\w.+-]*)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", re.A)
#: Values with digits, most specific first.
FORMATS = {
    "iban": r"[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "day": r"\d{4}-\d\d-\d\d(?![\w-])|\d\d[./]\d\d[./]\d{4}(?!\w)",
    "ssn": r"\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?![\w-])",
}
NUMBERS = re.compile(rf"(?<![\w.])(?:{'|'.join(f'(?P<{kind}>{form})' for kind, form in FORMATS.items())})", re.A)
#: For each format those after it, to try where a value of it turns out not to be valid.
_LATER = {kind: [(k, re.compile(FORMATS[k], re.A)) for k in list(FORMATS)[i + 1 :]] for i, kind in enumerate(FORMATS)}


@lru_cache(maxsize=100_000)
def permute(value: int, size: int, key: bytes) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size - 1``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = blake2b(right.to_bytes(width, "big"), key=key, digest_size=min(width + 8, 64), salt=bytes([i]), person=str(size)[:16].encode())
            left, right = right, left ^ int.from_bytes(digest.digest(), "big") & mask
        value = left << half | right
        if value < size:  # else walk on along the cycle
            return value


def _symbols(text: str, key: bytes) -> str:
    """Permute the ASCII letters and digits of ``text``, each within its kind; the rest stays."""
    value, size, places = 0, 1, []
    for i, c in enumerate(text):
        kind = next((k for k in (_DIGIT, _LOWER, _UPPER) if c in k), None)
        if kind:
            places.append((i, kind))
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value, out = permute(value, size, key), list(text)
    for i, kind in reversed(places):
        value, digit = divmod(value, len(kind))
        out[i] = kind[digit]
    return "".join(out)


def _digits_into(text: str, digits: str) -> str:
    """``text`` with its digits replaced, one by one."""
    own = iter(digits)
    return "".join(next(own) if c in _DIGIT else c for c in text)


def luhn(digits: str) -> int:
    """What the digits of a card number sum up to, modulo 10; 0 for a valid one."""
    double = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn(digits) or len(set(digits)) == 1:
        return None
    body = _symbols(digits[:-1], key)
    return _digits_into(text, body + str(-luhn(body + "0") % 10))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _symbols(plain[4:], key)
    out = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return "".join(c if c == " " else next(out) for c in text)


def _ip(text: str, key: bytes) -> str | None:
    """Addresses stay addresses with as many digits in each part."""
    kinds = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
    parts = [(int(p), *kinds[len(p)]) for p in text.split(".")]
    if any(not low <= v < low + n for v, low, n in parts):
        return None
    value, size = 0, 1
    for v, low, n in parts:
        value, size = value * n + v - low, size * n
    value, out = permute(value, size, key), []
    for _, low, n in reversed(parts):
        value, v = divmod(value, n)
        out.insert(0, str(low + v))
    return ".".join(out)


def _day(text: str, key: bytes) -> str | None:
    a, b, c = map(int, re.split(r"\D", text))
    iso = text[4] == "-"
    month_first = not iso and text[2] == "/"
    year, month, day = (a, b, c) if iso else (c, a, b) if month_first else (c, b, a)
    try:
        at = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < DAYS:
        return None
    new = date.fromordinal(FIRST_DAY + permute(at, DAYS, key))
    return new.strftime("%Y-%m-%d" if iso else f"%m{text[2]}%d{text[5]}%Y" if month_first else f"%d{text[2]}%m{text[5]}%Y")


def _ssn(text: str, key: bytes) -> str | None:
    """Area 001 to 899 but not 666, group and serial not zero, before and after."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _phone(text: str, key: bytes) -> str | None:
    """All but the country code."""
    code = re.match(r"\+\d{1,3}(?=\D)", text)
    at = code.end() if code else 0
    return text[:at] + _symbols(text[at:], key) if 7 <= sum(c in _DIGIT for c in text) <= 15 else None


_KINDS = {"card": _card, "iban": _iban, "ip": _ip, "day": _day, "ssn": _ssn, "phone": _phone}


def _ends(kind: str, match: re.Match) -> list[int]:
    """Where a value may end: the last parts of a card number or an IBAN may be the next words.

    Ends that leave the 16 digits of most cards come first, then the longest.
    """
    start, end = match.span()
    if kind not in ("card", "iban"):
        return [end]
    ends = [end, *(i for i in range(end - 1, start, -1) if match.string[i] in " -")]
    if kind == "card":
        ends.sort(key=lambda i: sum(c in _DIGIT for c in match.string[start:i]) != 16)
    return ends


def _replacement(match: re.Match, key: bytes) -> tuple[int, str, str] | None:
    """End, kind and pseudonym of the first format with a valid value where ``match`` starts."""
    text, start = match.string, match.start()
    later = ((kind, form.match(text, start)) for kind, form in _LATER[match.lastgroup])
    for kind, found in chain([(match.lastgroup, match)], later):
        for end in _ends(kind, found) if found else ():
            new = _KINDS[kind](text[start:end], key)
            if new is not None:
                return end, kind, new
    return None


def pseudonyms(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with pseudonyms, and the kind, start and end of each in it."""
    found = []
    if "@" in text:
        found = [(m.start(), m.end(), "email", _symbols(m[1], key) + m[0][len(m[1]) :]) for m in EMAIL.finditer(text)]
    taken = [(a, b) for a, b, *_ in found]
    at = passed = 0
    while m := NUMBERS.search(text, at):
        start, at = m.start(), m.start() + 1
        if valid := _replacement(m, key):
            at, kind, new = valid
            while passed < len(taken) and taken[passed][1] <= start:
                passed += 1
            if passed == len(taken) or at <= taken[passed][0]:
                found.append((start, at, kind, new))
    parts, spans, at = [], [], 0
    for a, b, kind, new in sorted(found):
        parts += [text[at:a], new]
        spans.append((kind, a, b))
        at = b
    return "".join([*parts, text[at:]]), spans


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(``doc_id``, ``text``, ``n_replaced``, ``replaced``) for every document.

    Replaces e-mail addresses (the part before the @), card numbers and IBANs
    with valid check digits, IP addresses, calendar dates from 1900 to 2099,
    social security and telephone numbers. Each keeps its length and
    punctuation, so ``replaced`` (``kind``, ``start``, ``stop`` in characters)
    holds for the old and the new text. The rest of a text stays as it is, and
    so do numbers that fail validation. A null text stays null. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. ``key`` decides the
    pseudonyms; use one key for all texts that are to stay linked.
    """
    secret = blake2b(key.encode()).digest()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, []) if t is None else pseudonyms(t, secret) for t in batch["text"].to_pylist()]
            replaced = [[{"kind": k, "start": a, "stop": b} for k, a, b in r[1]] for r in rows]
            columns = [batch["doc_id"], pa.array([r[0] for r in rows], pa.string()), pa.array([len(r[1]) for r in rows], pa.int32()), pa.array(replaced, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_replaced", "replaced"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(replace, "doc_id long, text string, n_replaced int, replaced array<struct<kind: string, start: int, stop: int>>")


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all its columns, and in ``text`` the pseudonyms of :func:`pseudonymise`."""
    secret = blake2b(key.encode()).digest()
    docs = docs.withColumn("text", F.col("text").cast("string"))
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else pseudonyms(t, secret)[0] for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
