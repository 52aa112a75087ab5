"""Replace personal data by keyed pseudonyms of the same format.

Numbers and dates are permuted within their format by a Feistel network, so equal values
get equal pseudonyms in all documents and different values different ones. All expressions
are Spark SQL, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcube.llm.blocks import pack

ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-]|\.\d)"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+])\+\d{8,15}(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
PERSONAL = "|".join((EMAIL, DATE, ADDRESS, SOCIAL, PHONE, CARD))
# Dates of 73,000 days from this one are permuted among themselves.
FIRST_DAY, DAY_PARTS = "1900-01-01", (250, 292)


def digest(key: str, *parts: Column) -> Column:
    """A keyed hash of the parts, as a number below 2**60."""
    text = F.concat_ws("|", F.lit(key), *parts, F.lit(key))
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def permute(key: str, kind: str, high: Column, low: Column, highs: Column, lows: Column) -> Column:
    """Permute the pairs ``(high, low)`` below ``(highs, lows)``; gives a struct ``x``, ``y``."""
    start = F.struct(high.alias("x"), low.alias("y"), highs.alias("xs"), lows.alias("ys"))

    def turn(s: Column, i: Column) -> Column:
        moved = F.pmod(s.x + F.pmod(digest(key, F.lit(kind), s.xs.cast("string"), i.cast("string"), s.y.cast("string")), s.xs), s.xs)
        return F.struct(s.y.alias("x"), moved.alias("y"), s.ys.alias("xs"), s.xs.alias("ys"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def using(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute the digit strings of each length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(key, kind, F.left(digits, half).cast("long"), F.right(digits, rest).cast("long"), power(half), power(rest))
    return using(pair, lambda s: F.concat(F.lpad(s.x.cast("string"), half, "0"), F.lpad(s.y.cast("string"), rest, "0")))


def refill(old: Column, digits: Column) -> Column:
    """``old`` with its digits replaced in turn and everything else in place."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        used = s.used + is_digit.cast("int")
        return F.struct(F.concat(s.text, F.when(is_digit, F.substring(digits, used, F.lit(1))).otherwise(c)).alias("text"), used.alias("used"))

    return F.aggregate(F.split(old, ""), start, put, lambda s: s.text)


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of digits to which a check digit is still to be added."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add)


def check_digit(payload: Column) -> Column:
    return F.pmod(-luhn_sum(payload), F.lit(10)).cast("string")


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one match of ``PERSONAL``; a number or date that is not valid stays."""

    def email(v: Column) -> Column:
        name = F.lpad((digest(key, F.lit("name"), F.lower(v)) % 10**12).cast("string"), 12, "0")
        host = F.lpad((digest(key, F.lit("host"), F.lower(F.substring_index(v, "@", -1))) % 10**8).cast("string"), 8, "0")
        return F.concat(F.lit("user"), name, F.lit("@host"), host, F.lit(".example"))

    def card(v: Column) -> Column:
        def replace(digits: Column) -> Column:
            payload = F.left(digits, F.length(digits) - 1)
            fresh = using(permute_digits(key, "card", payload), lambda p: refill(v, F.concat(p, check_digit(p))))
            return F.when(check_digit(payload) == F.right(digits, F.lit(1)), fresh).otherwise(v)

        return using(digits_of(v), replace)

    def address(v: Column) -> Column:
        def replace(o: Column) -> Column:
            part = lambda i: F.get(o, F.lit(i)).cast("long")
            size = F.lit(65536).cast("long")
            pair = permute(key, "address", part(0) * 256 + part(1), part(2) * 256 + part(3), size, size)
            text = using(pair, lambda s: F.concat_ws(".", *[F.floor(h / 256).cast("string") if top else (h % 256).cast("string") for h in (s.x, s.y) for top in (True, False)]))
            return F.when(F.forall(o, lambda x: x.cast("int") < 256), text).otherwise(v)

        return using(F.split(v, r"\."), replace)

    def date(v: Column) -> Column:
        form = F.when(v.contains("-"), "yyyy-MM-dd").when(v.contains("/"), "MM/dd/yyyy").otherwise("dd.MM.yyyy")
        iso = F.when(v.contains("-"), v).when(v.contains("/"), F.concat_ws("-", F.right(v, F.lit(4)), F.left(v, F.lit(2)), F.substring(v, 4, 2)))
        iso = iso.otherwise(F.concat_ws("-", F.right(v, F.lit(4)), F.substring(v, 4, 2), F.left(v, F.lit(2))))

        def replace(day: Column) -> Column:
            highs, lows = (F.lit(n).cast("long") for n in DAY_PARTS)
            pair = permute(key, "date", F.floor(day / DAY_PARTS[1]), (day % DAY_PARTS[1]).cast("long"), highs, lows)
            moved = using(pair, lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), (s.x * DAY_PARTS[1] + s.y).cast("int")))
            iso_form, us_form, eu_form = (F.date_format(moved, f) for f in ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy"))
            fresh = F.when(form == "yyyy-MM-dd", iso_form).when(form == "MM/dd/yyyy", us_form).otherwise(eu_form)
            return F.when(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), fresh).otherwise(v)

        return using(F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")), replace)

    def social(v: Column) -> Column:
        # Numbers are permuted among the valid ones: areas 001 to 899 but 666, groups from 01, serials from 0001.
        valid = ~v.rlike("^(000|666|9)|-00-|-0000$")
        area, group, serial = (F.substring(digits_of(v), at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
        high = (area - 1 - (area > 666).cast("long")) * 99 + group - 1
        pair = permute(key, "social", high, serial - 1, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"))

        def number(s: Column) -> Column:
            place = F.floor(s.x / 99)
            parts = ((place + 1 + (place >= 665).cast("long"), 3), (s.x % 99 + 1, 2), (s.y + 1, 4))
            return refill(v, F.concat(*[F.lpad(part.cast("string"), n, "0") for part, n in parts]))

        return F.when(valid, using(pair, number)).otherwise(v)

    def phone(v: Column) -> Column:
        def replace(digits: Column) -> Column:
            size = F.length(digits)
            kept = F.greatest(size - 10, F.lit(0))
            return refill(v, F.concat(F.left(digits, kept), permute_digits(key, "phone", F.right(digits, size - kept))))

        return using(digits_of(v), replace)

    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), email(value))
        .when(whole(DATE), date(value))
        .when(whole(ADDRESS), address(value))
        .when(whole(SOCIAL), social(value))
        .when(whole(PHONE), phone(value))
        .otherwise(card(value))
    )


def pseudonymize(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.text`` and ``found.n_replaced``.

    Replaces e-mail addresses, phone numbers, payment card numbers with a valid check digit,
    US social security numbers, IPv4 addresses and dates from 1900 to 2099. Numbers and dates keep
    their format; an e-mail address becomes one of a reserved domain. Whoever holds ``key``
    can link or undo the numbers, so it must be kept secret. A null text stays null.
    """
    out = pack(docs).withColumn("text", F.col(f"doc.{text}"))
    out = out.withColumn("old", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))))
    out = out.withColumn("new", F.transform("old", lambda value: pseudonym(key, value)))
    between = F.split("text", PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("old", "new", lambda a, b: a != b), lambda x: x))
    some = F.coalesce(F.size("old") > 0, F.lit(False))
    return out.select(
        "doc",
        F.struct(
            F.when(some, joined).otherwise(F.col("text")).alias("text"),
            F.when(some, changed).otherwise(0).cast("long").alias("n_replaced"),
        ).alias("found"),
    )
