"""Text rules for vendor CSV cells: trimming, number grammar and timestamp formats."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space (tabs, Unicode spaces,
# line and paragraph separators, and the ASCII separators 0x1c-0x1f).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Decimal number: optional sign, digits with optional fraction or a leading-point
# fraction, optional exponent. No thousands separators, no nan / inf words.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Local time formats: date as Y-m-d, m/d/Y or Ymd, white space, then H:M or H:M:S.
# Month, day, hour, minute and second may be unpadded except in the Ymd form.
_HMS = r"\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?$"
YMD_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _HMS
MDY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _HMS
YMD_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})" + _HMS

# Largest epoch second whose UTC year is 9999.
MAX_EPOCH_SECONDS = 253402300799


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.trim(c, F.lit(WHITESPACE))


def strip_all(cells: Column) -> Column:
    """The same for each text of an array."""
    return F.transform(cells, strip_ws)


def strip_each(cells: list[Column]) -> list[Column]:
    """The same for several texts of a row.

    Searching the long list of characters is slow, so it is left to rows with more than printable ASCII in them.
    """
    is_plain = F.concat_ws("", *cells).rlike("^[ -~]*$")
    others = strip_all(F.array(*cells))
    return [F.when(is_plain, F.trim(c)).otherwise(others[i]) for i, c in enumerate(cells)]


def is_blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def finite(value: Column) -> Column:
    """The number, or NULL if it is too large for a DOUBLE."""
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_numbers(trimmed: Column) -> Column:
    """For each text of an array a finite DOUBLE if it matches the decimal grammar, else NULL.

    Two steps, so that each text is matched and converted once.
    """
    return F.transform(F.transform(trimmed, lambda t: F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))), finite)


def parse_each(trimmed: list[Column]) -> list[Column]:
    """The same for several texts of a row, but too large numbers are infinite (see `finite`).

    Of the texts made of digits, signs, points and exponents alone, just those that match the grammar convert. So one
    look at the whole row spares most rows a match for each text.
    """
    is_simple = F.concat_ws("", *trimmed).rlike("^[-+.0-9eE]*$")
    others = parse_numbers(F.array(*trimmed))
    return [F.when(is_simple, t.try_cast("double")).otherwise(others[i]) for i, t in enumerate(trimmed)]


def parse_number(trimmed: Column) -> Column:
    """The same for one text."""
    return parse_numbers(F.array(trimmed))[0]


def parse_count(trimmed: Column) -> Column:
    """A count: the decimal grammar truncated toward zero (10.9 -> 10, -0.5 -> 0), else NULL."""
    return parse_number(trimmed).try_cast("bigint")


def local_time(t: Column) -> Column:
    """TIMESTAMP_NTZ of a date as Y-m-d, m/d/Y or Ymd with H:M[:S] after it, NULL if it is another text or no such time.

    Each text is brought into the one form that Spark converts; years start at 1.
    """
    rest = r"\s+(.*)$"
    iso = (F.when(t.rlike(YMD_DASH), F.regexp_replace(t, r"\s+", " "))
           .when(t.rlike(MDY_SLASH), F.regexp_replace(t, "^(.*)/(.*)/(.*?)" + rest, "$3-$1-$2 $4"))
           .when(t.rlike(YMD_COMPACT), F.regexp_replace(t, "^(....)(..)(..)" + rest, "$1-$2-$3 $4")))
    return F.when(~t.startswith("0000") & ~t.contains("/0000"), iso.try_cast("timestamp_ntz"))


# Legacy tz database names that the JVM does not list, and zones it does list with the same clock.
LEGACY_ZONES = {"EST": "Etc/GMT+5", "MST": "Etc/GMT+7", "HST": "Etc/GMT+10", "ROC": "Asia/Taipei",
                "GMT+0": "Etc/GMT", "GMT-0": "Etc/GMT"}


def valid_zone_names(spark: SparkSession) -> list[str]:
    """IANA zone names usable for conversion: the tz database names that the JVM knows, and `LEGACY_ZONES`.

    Names are case-sensitive and exact. Pseudo-zones such as 'localtime' are not accepted.
    """
    jvm = spark._jvm
    known = set(jvm.java.lang.String.join("\n", jvm.java.time.ZoneId.getAvailableZoneIds()).split("\n"))
    names = (set(zoneinfo.available_timezones()) - {"localtime", "Factory"}) & known
    return sorted(names | set(LEGACY_ZONES))


def conversion_zone(name: Column) -> Column:
    """The zone name to convert with: the name itself, or the equivalent of a legacy one."""
    pairs = [F.lit(part) for pair in LEGACY_ZONES.items() for part in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), name), name)


def in_name_list(c: Column, names: list[str]) -> Column:
    """Exact membership of a text column in a fixed list of names (one literal, folded once)."""
    return F.array_contains(F.split(F.lit("\n".join(names)), "\n"), c)
