"""Pseudonyms for personal numbers and dates, in the same format and reversible by key.

A value that passes its format's checks is turned into its rank among all valid values,
permuted by a keyed Feistel network over exactly that many ranks, and written back in the
original format: a card number keeps a right check digit, a date stays a date, separators
stay in place. The same value has the same pseudonym in every document, and two values never
share one. All of it is column expressions.

E-mail addresses have no bounded format to permute in; they get a keyed hash instead.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_YEAR_FIRST = r"[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
_YEAR_LAST = r"[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}"
DATE = rf"(?<![0-9./-])(?:{_YEAR_FIRST}|{_YEAR_LAST})(?![0-9]|[./-][0-9])"
SOCIAL = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
#: Any ten digits after +1 or with an area code in parentheses; else area and exchange codes start with 2 to 9.
_AREA = r"(?:\+1[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)|(?:1[ .-]?)?\([0-9]{3}\) ?)[0-9]{3}"
PHONE = rf"(?<![0-9])(?:{_AREA}|(?:1[ .-]?)?[2-9][0-9]{{2}}[ .-]?[2-9][0-9]{{2}})[ .-]?[0-9]{{4}}(?![0-9])"
_FOURS = r"(?<![0-9])(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:[ -][0-9]{4}){3}"
#: A card in groups of four and a last short group, which belongs to the card or follows it.
LONG_CARD = _FOURS + r"[ -][0-9]{1,4}(?![0-9]|[ ./-][0-9])"
CARD = rf"{_FOURS}(?![0-9])|(?<![0-9])3[0-9]{{3}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}(?![0-9])|(?<![0-9])[0-9]{{13,19}}(?![0-9])"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, ADDRESS, DATE, SOCIAL, LONG_CARD, CARD, PHONE))
#: Cards in unusual groups are looked for last, as the pattern also takes in numbers that stand beside others.
LOOSE_CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"

_FIRST_DAY, _DAYS = "1900-01-01", 73_049  # to 2099-12-31; 17 * 4297


def feistel(left: Column, right: Column, left_size: int | Column, right_size: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below (left_size, right_size): each round adds a keyed
    hash of one half to the other, modulo that half's size."""

    def hashed(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(f"{key}|{kind}"), i.cast("string"), half.cast("string")).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")

    sizes = [s if isinstance(s, Column) else F.lit(s).cast("bigint") for s in (left_size, right_size)]

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(((a + hashed(i, b)) % sizes[0]).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + hashed(i, a)) % sizes[1]).alias("b"))
        )

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    between = F.split(value, "[0-9]", -1)
    return F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.length(digits)), F.split(digits, ""), lambda a, b: F.concat(a, b)), ""), F.element_at(between, -1))


def _weighted_sum(digits: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts double, less
    nine if that has two places."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last one is computed anew."""

    def permuted(digits: Column) -> Column:
        size = F.length(digits) - 1
        low = F.floor(size / 2).cast("int")
        halves = F.substr(digits, F.lit(1), low), F.substr(digits, low + 1, size - low)
        ranges = [F.rpad(F.lit("1"), n + 1, "0").cast("bigint") for n in (low, size - low)]
        return F.transform(
            F.array(feistel(*halves, *ranges, key, "card")), lambda p: F.concat(_padded(p["a"], low), _padded(p["b"], size - low))
        )[0]

    def checked(payload: Column) -> Column:
        rest = _weighted_sum(F.concat(payload, F.lit("0"))) % 10
        return F.concat(payload, ((10 - rest) % 10).cast("string"))

    digits = _digits(value)
    new = F.transform(F.transform(F.array(digits), permuted), checked)[0]
    return F.when(_weighted_sum(digits) % 10 == 0, _refill(value, new))


def _long_card(value: Column, key: str) -> Column:
    """The first four groups if they are a card, else the last four, else all digits."""
    first = F.concat(_card(F.substring(value, 1, 19), key), F.substr(value, F.lit(20)))
    last = F.when(F.length(value) == 24, F.concat(F.substring(value, 1, 5), _card(F.substr(value, F.lit(6)), key)))
    return F.coalesce(first, last, F.when(F.length(value) < 24, _card(value, key)))


def _phone(value: Column, key: str) -> Column:
    """Area and exchange codes that start with 2 to 9 keep doing so, and others keep starting
    with 0 or 1; a leading country code stays."""
    digits = _digits(value)
    country, own = F.substr(digits, F.lit(1), F.length(digits) - 10), F.substr(digits, F.length(digits) - 9, F.lit(10))
    left, right = F.substring(own, 1, 3).cast("bigint"), F.substring(own, 4, 7).cast("bigint")
    (low, left_size), (base, right_size) = (
        (F.when(part < 2 * unit, 0).otherwise(2 * unit).cast("bigint"), F.when(part < 2 * unit, 2 * unit).otherwise(8 * unit).cast("bigint"))
        for part, unit in ((left, 100), (right, 1_000_000))
    )
    new = F.transform(
        F.array(feistel(left - low, right - base, left_size, right_size, key, "phone")),
        lambda p: F.concat(_padded(p["a"] + low, 3), _padded(p["b"] + base, 7)),
    )[0]
    return _refill(value, F.concat(country, new))


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 except 666, groups and serials from 1."""
    area, group, serial = (F.split(value, "-")[i].cast("bigint") for i in range(3))
    rank = area - F.when(area < 666, 1).otherwise(2)
    new = feistel(rank, (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social")
    text = F.transform(
        F.array(new),
        lambda p: F.concat_ws(
            "-", _padded(p["a"] + F.when(p["a"] < 665, 1).otherwise(2), 3), _padded(F.floor(p["b"] / 9999) + 1, 2), _padded(p["b"] % 9999 + 1, 4)
        ),
    )[0]
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), text)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    a, b, c, d = (parts[i].cast("bigint") for i in range(4))
    new = feistel(a * 256 + b, c * 256 + d, 1 << 16, 1 << 16, key, "address")
    text = F.transform(
        F.array(new),
        lambda p: F.concat_ws(".", *((x % 256).cast("string") if low else F.floor(x / 256).cast("string") for x in (p["a"], p["b"]) for low in (0, 1))),
    )[0]
    return F.when(F.greatest(a, b, c, d) < 256, text)


def _date(value: Column, key: str) -> Column:
    """Days of 1900 to 2099, written as found: year first, or last after day and month with dots,
    or last after month and day with slashes. A date with slashes that can only have its day first
    becomes another such date, so that it shares its pseudonym with no date of the usual order."""
    first_day = F.lit(_FIRST_DAY).cast("date")

    def read(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), first_day)
        return F.when(day.between(0, _DAYS - 1), F.struct(day.cast("bigint").alias("day"), F.lit(form).alias("form")))

    def moved(day: Column) -> Column:
        new = feistel(F.floor(day / 4297), day % 4297, 17, 4297, key, "date")
        return F.transform(F.array(new), lambda p: p["a"] * 4297 + p["b"])[0]

    def on(day: Column) -> Column:
        return F.date_add(first_day, day.cast("int"))

    def written(found: Column) -> Column:
        # Two of five days are among the first twelve of a month: 64 moves always get past them.
        ambiguous = found["form"] == "d/M/yyyy"
        new = F.aggregate(
            F.sequence(F.lit(1), F.when(ambiguous, 64).otherwise(1)),
            moved(found["day"]),
            lambda day, _: F.when(ambiguous & (F.dayofmonth(on(day)) <= 12), moved(day)).otherwise(day),
        )
        form = F.when(F.length(value) == 10, F.regexp_replace(found["form"], "([Md])", "$1$1")).otherwise(found["form"])
        return F.call_function("date_format", on(new), form)

    found = (
        F.when(value.rlike("^[0-9]{4}-"), read("yyyy-M-d"))
        .when(value.rlike("^[0-9]{4}/"), read("yyyy/M/d"))
        .when(F.contains(value, F.lit(".")), read("d.M.yyyy"))
        .otherwise(F.coalesce(read("M/d/yyyy"), read("d/M/yyyy")))
    )
    return F.transform(F.array(found), written)[0]


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)).cast("binary"), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@example.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it fails its format's checks."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    found = (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SOCIAL), _social(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(LONG_CARD), _long_card(value, key))
        .otherwise(_card(value, key))
    )
    return F.coalesce(found, value)


def _replaced(text: Column, pattern: str, found: Callable[[Column], Column], between: Callable[[Column], Column]) -> Column:
    """The text with ``found`` applied to what the pattern matches and ``between`` to the rest."""
    new = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)
    rest = F.transform(F.split(text, pattern, -1), between)
    return F.array_join(F.zip_with(rest, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def pseudonymised(text: Column | str, key: str) -> Column:
    """The text with every card, phone and social security number, network address, date and
    e-mail address replaced by its pseudonym. NULL stays NULL."""
    text = F.col(text) if isinstance(text, str) else text

    def cards(rest: Column) -> Column:
        found = _replaced(rest, LOOSE_CARD, lambda v: F.coalesce(_card(v, key), v), lambda between: between)
        return F.when(rest.rlike(LOOSE_CARD), found).otherwise(rest)

    joined = _replaced(text, ANY, lambda v: pseudonym(v, key), cards)
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymise(documents: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in the column ``text``; everything else is unchanged.

    Without a ``key`` a random one is drawn: values are then linked within this result only,
    and nobody can reverse it. Pass a secret key to link several results.
    """
    return documents.withColumn(text, pseudonymised(text, key or secrets.token_hex(16)))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table with pseudonyms, and the lengths of the new texts."""
    documents = pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"))
    return documents.withColumn("n_chars", F.char_length("text").cast("bigint"))
