"""Keyed pseudonyms for personal data that keep its format, by Feistel permutations."""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.columns import free_name

ROUNDS = 8
#: Characters that one permutation covers; longer values take several, so that the work grows with the length only.
BLOCK = 256
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049


class Permutation:
    """A keyed permutation of range(size) without fixed points.

    A value is hidden by a Feistel network over two digits of base ceil(sqrt(size)), walked until it
    is in range; the next number in turn is taken and the way gone back. This joins all values
    to one cycle, so no value is its own pseudonym.
    """

    def __init__(self, key: bytes, kind: str, size: int):
        self.key, self.kind, self.size = key, f"{kind}/{size}/".encode(), size
        self.base = math.isqrt(size - 1) + 1 if size > 1 else 1
        self.keyed = hashlib.shake_256(b"%d/" % len(key) + key + self.kind)

    def _mask(self, turn: int, half: int) -> int:
        """A number below base; 128 bits more than it has are drawn, which makes all values equally likely."""
        drawn = self.keyed.copy()
        drawn.update(b"%d/%d" % (turn, half))
        return int.from_bytes(drawn.digest(self.base.bit_length() // 8 + 17)) % self.base

    def _forth(self, x: int) -> int:
        while True:
            left, right = divmod(x, self.base)
            for turn in range(ROUNDS):
                left, right = right, (left + self._mask(turn, right)) % self.base
            x = left * self.base + right
            if x < self.size:
                return x

    def _back(self, x: int) -> int:
        while True:
            left, right = divmod(x, self.base)
            for turn in reversed(range(ROUNDS)):
                left, right = (right - self._mask(turn, left)) % self.base, left
            x = left * self.base + right
            if x < self.size:
                return x

    def __call__(self, x: int) -> int:
        return self._back((self._forth(x) + 1) % self.size)


def _luhn_rest(digits: str) -> int:
    """The check digit that makes the digits before it a valid card number."""
    doubled = (int(d) * (2 if k % 2 == 0 else 1) for k, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _digits(key: bytes, kind: str, digits: str) -> str:
    return f"{Permutation(key, kind, 10 ** len(digits))(int(digits)):0{len(digits)}d}" if digits else ""


def _refill(found: str, digits: str) -> str:
    """The new digits in the places of the old ones."""
    left = iter(digits)
    return re.sub("[0-9]", lambda _: next(left), found)


def card(key: bytes, found: str) -> str | None:
    """13 to 19 digits with a right check digit, which the pseudonym has too."""
    digits = re.sub("[^0-9]", "", found)
    if not 13 <= len(digits) <= 19 or int(digits[-1]) != _luhn_rest(digits[:-1]) or len(set(digits)) == 1:
        return None
    new = _digits(key, "card", digits[:-1])
    return _refill(found, new + str(_luhn_rest(new)))


def phone(key: bytes, found: str) -> str | None:
    """8 to 15 digits; the country code, if there is one, stays."""
    code = re.match(r"\+[0-9]{1,3}(?=[ .(-])", found)
    head, rest = (found[:code.end()], found[code.end():]) if code else ("", found)
    digits = re.sub("[^0-9]", "", rest)
    return head + _refill(rest, _digits(key, "phone", digits)) if 7 <= len(digits) <= 15 else None


def address(key: bytes, found: str) -> str | None:
    """An IPv4 address: four numbers up to 255."""
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, Permutation(key, "ip", 2**32)(int.from_bytes(bytes(parts))).to_bytes(4)))


@lru_cache(maxsize=1)
def _late_days() -> list[int]:
    """The days after the 12th of their month: written month first, they can't be taken for day first."""
    return [n for n in range(_DAYS) if datetime.date.fromordinal(n + _FIRST_DAY).day > 12]


def day(key: bytes, found: str) -> str | None:
    """A date of the years 1900 to 2099, written year first, day first or month first.

    What may be either of the last two is taken for day first. Dates that are month first for certain
    stay so, which keeps the pseudonyms of all dates apart.
    """
    parts = re.findall("[0-9]+", found)
    year_first = len(parts[0]) == 4
    month_first = not year_first and int(parts[1]) > 12
    year, month, of_month = parts if year_first else (parts[2], parts[0], parts[1]) if month_first else parts[::-1]
    try:
        number = datetime.date(int(year), int(month), int(of_month)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < _DAYS:
        return None
    if month_first:
        late = _late_days()
        new = datetime.date.fromordinal(late[Permutation(key, "late day", len(late))(bisect_left(late, number))] + _FIRST_DAY)
        return _refill(found, f"{new:%m%d}{new.year}")
    new = datetime.date.fromordinal(Permutation(key, "day", _DAYS)(number) + _FIRST_DAY)
    return _refill(found, new.strftime("%Y%m%d") if year_first else f"{new:%d%m}{new.year}")


def _iban_rest(country: str, account: str) -> str:
    """The two check digits of an account number: with them, the whole leaves 1 when divided by 97."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def iban(key: bytes, found: str) -> str | None:
    """An international bank account number with right check digits, which the pseudonym has too; its country stays."""
    plain = found.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 11 <= len(account) <= 30 or plain[2:4] != _iban_rest(country, account):
        return None
    new = _block(key, "iban" + country, account)
    left = iter(country + _iban_rest(country, new) + new)
    return re.sub("[^ ]", lambda _: next(left), found)


def characters(key: bytes, found: str) -> str:
    """Letters and digits become others of their kind and case; all else stays.

    The permutation of each block depends on all blocks before it, so different values stay different.
    """
    out, before = [], hashlib.blake2b()
    for at in range(0, len(found), BLOCK):
        part = found[at:at + BLOCK]
        out.append(_block(key, before.hexdigest() if at else "", part))
        before.update(part.encode())
    return "".join(out)


def _block(key: bytes, before: str, found: str) -> str:
    kinds = [(48, 10) if "0" <= c <= "9" else (97, 26) if "a" <= c <= "z" else (65, 26) if "A" <= c <= "Z" else None for c in found]
    number, size = 0, 1
    for c, kind in zip(found, kinds, strict=True):
        if kind:
            number, size = number * kind[1] + ord(c) - kind[0], size * kind[1]
    if size == 1:
        return found
    new, out = Permutation(key, "text" + before + "".join("-" if k is None else chr(k[0]) for k in kinds), size)(number), list(found)
    for k in range(len(found) - 1, -1, -1):
        if kinds[k]:
            new, digit = divmod(new, kinds[k][1])
            out[k] = chr(kinds[k][0] + digit)
    return "".join(out)


#: What is looked for, in this order at each place of a text. Group 1 of e-mail addresses and secrets is replaced, all else whole.
_KINDS = {
    "secret": r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?P<secret>[A-Za-z0-9+/_-]{16,})",
    "email": r"(?<![\w.+-])(?P<email>[A-Za-z0-9_.+-]{1,64})@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "iban": r"(?<!\w)(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    "ip": r"(?<![\w.])(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![\w]|\.[0-9])",
    "day": r"(?<![\w./-])(?P<day>[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?![\w]|[./-][0-9])",
    "card": r"(?<![\w.])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![\w]|\.[0-9])",
    "phone": r"(?<![\w.])(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
             r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w]|\.[0-9])",
}
_RULES = {"secret": characters, "email": characters, "iban": iban, "ip": address, "day": day, "card": card, "phone": phone}
_MARK = re.compile("[0-9@=:]")
_PHONE = re.compile(_KINDS["phone"])


def _pattern() -> re.Pattern:
    return re.compile("|".join(_KINDS.values()))


@lru_cache(maxsize=100_000)
def pseudonym(key: bytes, kind: str, found: str) -> str | None:
    """The replacement of a value, or None if it isn't valid for its kind."""
    return _RULES[kind](key, found)


def _readings(text: str, found: re.Match) -> Iterator[tuple[str, int]]:
    """Kind and end of what may start at a match, best first.

    Digits that are no card number as a whole may be one with other numbers after it, such as its
    expiry date, or a phone number with others after it. An account number may have words in capitals after it.
    """
    kind = found.lastgroup
    yield kind, found.end(kind)
    if kind in ("card", "iban"):
        start = found.start(kind)
        yield from ((kind, start + gap.start()) for gap in reversed([*re.finditer("[ -]", found[kind])]))
        if kind == "card" and (phone := _PHONE.match(text, start)):
            yield "phone", phone.end()


def replace_personal_data(text: str | None, key: bytes, pattern: re.Pattern) -> tuple[str | None, int]:
    """A text with pseudonyms, and how many there are."""
    if not text or not _MARK.search(text):
        return text, 0
    out, at, count, start = [], 0, 0, 0
    while found := pattern.search(text, start):
        begin = found.start(found.lastgroup)
        for kind, end in _readings(text, found):
            replace = pseudonym if end - begin <= BLOCK else pseudonym.__wrapped__
            new = replace(key, kind, text[begin:end])
            if new is not None:
                out += [text[at:begin], new]
                at = start = end
                count += 1
                break
        else:
            start = begin + 1
            while start < len(text) and text[start].isdigit():
                start += 1
    return "".join([*out, text[at:]]), count


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str | None = "n_replaced") -> DataFrame:
    """Replace personal data in every text by pseudonyms of the same format.

    Covers card and international bank account numbers with valid check digits, phone numbers, IPv4 addresses, dates, the local
    part of e-mail addresses and the values of secrets such as `token = "..."`. Under one key
    equal values get equal pseudonyms in every document, different values different ones, and no
    value keeps its form. The text around them doesn't change.

    Returns all columns of docs with the new text, and count_col, the number of values replaced, unless it
    is None. A column of docs with this name is replaced.
    Null and empty texts stay as they are, with a count of 0.
    """
    @F.pandas_udf("text string, n int")
    def replace(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pattern = _pattern()
        for texts in parts:
            yield pd.DataFrame([replace_personal_data(t, key, pattern) for t in texts], columns=["text", "n"])

    whole = free_name(docs, "pseudonymised")
    done = docs.withColumn(whole, replace(F.col(text_col).cast("string")))
    kept = [c for c in docs.columns if count_col is None or c.lower() != count_col.lower()]
    count = [] if count_col is None else [F.col(f"{whole}.n").alias(count_col)]
    return done.select(*[F.col(f"{whole}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept], *count)


def documents_pseudonymised(spark: SparkSession, sf_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """Text of every document with pseudonyms in place of personal data. Give a secret key for real use."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pseudonymise(docs.select("doc_id", "text"), key)
