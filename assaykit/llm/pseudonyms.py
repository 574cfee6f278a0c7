"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, dates and addresses are replaced by others of the same form: a Feistel network with a secret key
permutes all values of a form, so a pseudonym can be reversed with the key only, different values stay different, and
equal values get equal pseudonyms in every document. A card number stays a valid card number, a date a date.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from ipaddress import IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaykit.llm.corpus import read_table

#: The session setting that holds the secret key.
KEY_SETTING = "spark.assaykit.pseudonymKey"
_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``; each ``kind`` and size has its own.

    A number is a pair (left, right) that rounds change in turn. The pairs are slightly more than the numbers, so one
    that falls outside is permuted again.
    """
    width = isqrt(size - 1) + 1
    height = -(-size // width)
    n_bytes = (width.bit_length() + 7) // 8 + 8

    def mix(turn: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        digest = blake2b(data, key=key, digest_size=min(64, n_bytes)).digest()
        return int.from_bytes(digest, "big")

    while True:
        left, right = divmod(value, width)
        for turn in range(0, _ROUNDS, 2):
            left = (left + mix(turn, right)) % height
            right = (right + mix(turn + 1, left)) % width
        value = left * width + right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str) -> str:
    """Digits become digits and ASCII letters letters of the same case; all else stays. At most 24 at a time."""
    sets = {**dict.fromkeys("0123456789", "0123456789")}
    for alphabet in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        sets |= dict.fromkeys(alphabet, alphabet)
    places = [k for k, c in enumerate(text) if c in sets]
    found = list(text)
    for first in range(0, len(places), 24):
        part = places[first : first + 24]
        value, size = 0, 1
        for k in part:
            value, size = value * len(sets[text[k]]) + sets[text[k]].index(text[k]), size * len(sets[text[k]])
        value = permute(value, size, key, f"{kind}{first}")
        for k in reversed(part):
            value, at = divmod(value, len(sets[text[k]]))
            found[k] = sets[text[k]][at]
    return "".join(found)


def _in_form(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` followed by it pass the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or not 13 <= len(digits) <= 19:
        return None
    # The first digit names the kind of card.
    inner = f"{permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key, 'card'):0{len(digits) - 2}d}"
    return _in_form(text, digits[0] + inner + luhn_digit(digits[0] + inner))


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    # The leading digits hold the country.
    n = len(digits) - 3
    return _in_form(text, digits[:3] + f"{permute(int(digits[3:]), 10**n, key, 'phone'):0{n}d}")


def _social(text: str, key: bytes) -> str | None:
    def valid(number: int) -> bool:
        area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(text.replace("-", ""))
    if not valid(number):
        return None
    while not valid(number := permute(number, 10**9, key, "social")):
        pass
    return _in_form(text, f"{number:09d}")


def _iban(text: str, key: bytes) -> str | None:
    def rest(country: str, account: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if rest(country, account, plain[2:4]) != 1:
        return None
    account = _characters(account, key, "iban")
    new = iter(f"{country}{98 - rest(country, account, '00'):02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str | None:
    try:
        return str(IPv4Address(permute(int(IPv4Address(text)), 1 << 32, key, "ip")))
    except ValueError:
        return None


def _date(text: str, key: bytes) -> str | None:
    numbers = re.split(r"\D", text)
    year_first = len(numbers[0]) == 4
    year, month, day = map(int, numbers if year_first else reversed(numbers))
    swapped = month > 12
    try:
        ordinal = date(year, *((day, month) if swapped else (month, day))).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal <= _LAST_DAY:
        return None
    late = date.fromordinal(ordinal).day > 12
    while True:
        ordinal = _FIRST_DAY + permute(ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date")
        new = date.fromordinal(ordinal)
        # Days up to 12 and later ones are permuted apart. So a date whose day can't be a month gets one pseudonym in
        # either notation, and none reads as another date with the day in the month's place.
        if (new.day > 12) == late:
            break
    middle, last = (new.day, new.month) if swapped else (new.month, new.day)
    parts = (f"{new.year:04d}", f"{middle:02d}", f"{last:02d}")
    return _in_form(re.sub(r"\d+", lambda m: "00" if len(m[0]) < 3 else m[0], text), "".join(parts if year_first else reversed(parts)))


def _email(text: str, key: bytes) -> str | None:
    name, domain = text.rsplit("@", 1)
    return f"{_characters(name, key, 'email')}@{domain}"


def _secret(text: str, key: bytes) -> str | None:
    label, value = re.fullmatch(r"(AKIA|.*[\s\"'=:])(\w+)", text, re.DOTALL).groups()
    return label + _characters(value, key, "secret")


#: Kind: how it looks in a text, and its pseudonym, or None if the text fails validation. The first match counts.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b", _email),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9]{12,}\b", _secret),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (r"(?<![\w.-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w-]|\.\d)", _date),
    "address": (r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)", _address),
    "social": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    "card": (r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}\b|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])", _phone),
}
_HINT = re.compile(r"[0-9@]|passw|token|secret|api_?key")


def _pattern() -> re.Pattern:
    """All kinds in one pattern; references to groups become names, which don't move."""
    parts = []
    for name, (look, _) in KINDS.items():
        named = re.sub(r"\(\[-/\.\]\)", lambda m, n=iter("pq"): f"(?P<{next(n)}>[-/.])", look)
        parts.append(f"(?P<{name}>{named.replace(r'\1', '(?P=p)').replace(r'\2', '(?P=q)')})")
    return re.compile("|".join(parts))


_ANY = _pattern()
_LOOKS = {name: re.compile(look) for name, (look, _) in KINDS.items()}


def _replacement(text: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """The kind, end and pseudonym of the personal data that begins at ``start``, or None if nothing there is valid.

    A look may take in a short neighbour, such as the expiry date after a card number. So if the longest match fails
    its check, those that end at an earlier separator are tried, and then the other kinds.
    """
    for kind, look in _LOOKS.items():
        match = look.match(text, start)
        ends = [match.end(), *(k for k in range(match.end() - 1, start, -1) if not text[k].isalnum())] if match else []
        for end in ends:
            if look.fullmatch(text, start, end) and (new := KINDS[kind][1](text[start:end], key)) is not None:
                return kind, end, new
    return None


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its personal data replaced, and the kind of each replacement. Keys may have any length."""
    if len(key) > 64:
        key = blake2b(key).digest()
    if not _HINT.search(text):
        return text, []
    kinds, parts, done, at = [], [], 0, 0
    while match := _ANY.search(text, at):
        start = match.start()
        if found := _replacement(text, start, key):
            kind, at, new = found
            kinds.append(kind)
            parts += text[done:start], new
            done = at
        else:
            # Only what begins here was judged; the next group of characters may begin something valid.
            at = next((k for k in range(start + 1, match.end()) if not text[k].isalnum()), match.end())
    return "".join(parts) + text[done:], kinds


def pseudonymise(documents: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the ``text`` with pseudonyms, ``n_replaced`` and the distinct ``kinds``.

    A null text stays null and has no replacements, text without personal data stays as it is. Other columns are
    ignored. Numbers that fail their check, such as a card number with a wrong last digit, are left alone.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, []) if (t := text.as_py()) is None else pseudonymised(t, key) for text in batch["text"]]
            texts, counts = pa.array([t for t, _ in found], pa.string()), pa.array([len(k) for _, k in found], pa.int32())
            kinds = pa.array([sorted(set(k)) for _, k in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts, counts, kinds], names=["doc_id", "text", "n_replaced", "kinds"])

    rows = documents.select(documents[id_col].cast("long").alias("doc_id"), documents[text_col].cast("string").alias("text"))
    return rows.mapInArrow(replace, "doc_id long, text string, n_replaced int, kinds array<string>")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key of ``spark.assaykit.pseudonymKey`` (a trial key if it isn't set)."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms under the public trial key can be reversed", stacklevel=2)
        key = "trial key, not secret"
    return pseudonymise(read_table(spark, data_dir, "documents"), key.encode())
