"""Personal data replaced by format-preserving pseudonyms.

Numbers, network addresses and dates are permuted within their own format by a
keyed Feistel network: a card number becomes another number of as many digits
with the same check-sum remainder, a date another valid date. The permutation
depends on the key and the value alone, so equal values stay equal across all
documents, different ones stay different, and only the key's owner can undo it.
Names of accounts in e-mail addresses, and secrets such as passwords and access
tokens, have no fixed domain to permute; their letters and digits are replaced
by a keyed hash of the value, each by one of its own kind.

All of it is built from SQL functions and runs in one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.sources.tables import load

#: Used when the caller names no key. Anyone who knows a key can undo its pseudonyms.
DEMO_KEY = "demonstration key"
ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: North American layouts with and without country code, then other countries' numbers of 8 to 15 digits.
PHONE = "|".join([
    r"\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\d.-])(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\d-])",
    r"\+[2-9]\d{0,2}(?:\.\d{1,4}){3,6}(?!\d)",
    r"\+[2-9](?:(?! (?:\d{4}-\d\d-|\d+[.:/]\d))[ /-]?\(?\d\)?){7,14}(?!\d)",
])
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
GROUPED = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
#: Day, month and year in either order, or the year first with slashes.
NUMERIC_DATE = r"(?<![\d./-])(?:\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}|\d{4}/\d{1,2}/\d{1,2})(?![/-]?\d|\.\d)"
#: All eight groups, or fewer around a double colon; program code such as a::b is none.
ADDRESS_6 = (
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f:]*\d|(?:[A-Fa-f]+:+){2})(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::"
    r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:]|\.\d)"
)
#: An account number: country, check digits, then groups of four or no groups at all.
IBAN = (
    r"\b[A-Z]{2}\d{2}(?=(?: ?[A-Z]){0,4}(?: ?\d){4})"
    r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)\b"
)
#: A card number in groups; four years in a row are none.
CARD = r"(?<![\d-])(?!19|20)(?:\d{4}(?:(?: \d{4}){3}(?: \d{1,3})?|(?:-\d{4}){3}(?:-\d{1,3})?)|\d{4}(?: \d{6} |-\d{6}-)\d{4,5})(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: A card number without groups, by the first digits and the length that the card networks use.
NUMBER = (
    r"(?<!\d)(?:4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)\d{12}"
    r"|3[47]\d{13}|3(?:0[0-5]|[68]\d)\d{11}|6(?:011|4[4-9]\d|5\d\d)\d{12})(?!\d)"
)
SECRET = r"(?<![A-Za-z])(?i:password|passwd|token|secret|api_?key) ?[=:] ?\"?[A-Za-z0-9]{8,}|\bAKIA[0-9A-Z]{16}\b"
ANY = "|".join([SECRET, EMAIL, ADDRESS_6, IBAN, PHONE, CARD, GROUPED, DATE, NUMERIC_DATE, ADDRESS, NUMBER])

#: Dates from this day on for 400 years, which is 189 * 773 days.
FIRST_DAY = "1801-01-01"
DAY_SIDES = (189, 773)


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(x: Column, y: Column, sides: tuple[Column, Column], tweak: Column, key: str) -> Column:
    """Keyed permutation of the pairs (x, y) with 0 <= x < sides[0] and 0 <= y < sides[1]."""

    def shifted(value: Column, other: Column, side: Column, turn: Column) -> Column:
        drawn = F.conv(F.substring(_keyed(key, tweak, turn, other), 1, 15), 16, 10).cast("long")
        return F.pmod(value + drawn, side)

    def turn(s: Column, r: Column) -> Column:
        odd = r % 2 == 1
        return F.struct(
            F.when(odd, shifted(s["x"], s["y"], sides[0], r)).otherwise(s["x"]).alias("x"),
            F.when(odd, s["y"]).otherwise(shifted(s["y"], s["x"], sides[1], r)).alias("y"),
        )

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _power_of_ten(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; for 2 to 36 digits."""
    size = F.length(digits)
    left = (size / 2).cast("int")
    pair = feistel(
        F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size),
        (_power_of_ten(left), _power_of_ten(size - left)), size, key,
    )
    return _let(pair, lambda p: F.concat(F.lpad(p["x"], left, F.lit("0")), F.lpad(p["y"], size - left, F.lit("0"))))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string modulo ten: zero for a valid card number."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(places, F.lit(0), add) % 10


def _number(value: Column, key: str) -> Column:
    body = permuted_digits(F.substring(value, F.lit(1), F.length(value) - 1), key)
    return _let(body, lambda b: F.concat(b, F.pmod(check_sum(value) - check_sum(F.concat(b, F.lit("0"))), F.lit(10))))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its last digits replaced by ``digits``, its other characters kept."""
    tail = F.length(F.regexp_replace(value, r"\D", "")) - F.length(digits)

    def at(i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"\D", ""))
        own = F.substring(value, i, F.lit(1))
        return F.when(own.rlike(r"\d") & (before > tail), F.substring(digits, before - tail, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")


def _grouped(value: Column, key: str, last: int) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    new = permuted_digits(F.substring(digits, F.length(digits) - last + 1, F.lit(last)), key)
    return _let(new, lambda d: _refilled(value, d))


def _international(value: Column, key: str) -> Column:
    """A phone number with its country code kept."""
    new = permuted_digits(F.regexp_replace(F.regexp_replace(value, r"\D", ""), COUNTRY, ""), key)
    return _let(new, lambda d: _refilled(value, d))


def _card(value: Column, key: str) -> Column:
    return _let(_number(F.regexp_replace(value, r"\D", ""), key), lambda d: _refilled(value, d))


def _iban(value: Column, key: str) -> Column:
    """Other digits in the same places, with the same remainder modulo 97; letters name country and bank."""

    def remainder(iban: Column) -> Column:
        turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

        def add(total: Column, char: Column) -> Column:
            worth = F.conv(char, 36, 10).cast("int")
            return (total * F.when(worth > 9, 100).otherwise(10) + worth) % 97

        return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add)

    plain = F.regexp_replace(value, " ", "")
    digits = permuted_digits(F.substring(F.regexp_replace(plain, r"\D", ""), F.lit(3), F.length(plain)), key)

    def checked(d: Column) -> Column:
        check = F.pmod(remainder(plain) - remainder(_refilled(plain, F.concat(F.lit("00"), d))), F.lit(97))
        # Check digits run from 02 to 98.
        both = F.lpad(F.when(check < 2, check + 97).otherwise(check).cast("string"), 2, "0")
        return _let(F.concat(both, d), lambda new: _refilled(value, new))

    return _let(digits, checked)


def _address_6(value: Column, key: str) -> Column:
    """Another address in full length; its first group, which tells the kind of address, is kept."""
    sides = F.split(F.lower(value), "::", -1)
    head, tail = (
        F.filter(F.split(F.coalesce(F.get(sides, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)
    )
    groups = F.concat(head, F.array_repeat(F.lit("0"), 8 - F.size(head) - F.size(tail)), tail)
    side = F.lit(1 << 56)

    def new(full: Column) -> Column:
        x, y = (F.conv(F.substring(full, at, 14), 16, 10).cast("long") for at in (5, 19))
        return _let(feistel(x, y, (side, side), F.lit("address 6"), key), lambda p: F.regexp_replace(
            F.concat(F.substring(full, 1, 4), *[F.lower(F.lpad(F.hex(p[s]), 14, "0")) for s in ("x", "y")]),
            "(.{4})(?!$)", "$1:",
        ))

    full = F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")
    return F.when(F.size(groups) == 8, _let(full, new)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    side = F.lit(65536)
    pair = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (side, side), F.lit("address"), key)
    new = _let(pair, lambda p: F.concat_ws(
        ".", *[x.cast("string") for s in ("x", "y") for x in (F.shiftright(p[s], 8), p[s] % 256)]
    ))
    return F.when(F.forall(part, lambda p: p <= 255), new).otherwise(value)


def _day(text: Column, layout: str) -> Column:
    return F.datediff(F.try_to_date(text, layout), F.lit(FIRST_DAY).cast("date"))


def _on(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day)


def _permuted_day(day: Column, key: str) -> Column:
    a, b = DAY_SIDES
    pair = feistel((day / b).cast("int"), day % b, (F.lit(a), F.lit(b)), F.lit("date"), key)
    return _let(pair, lambda p: (p["x"] * b + p["y"]).cast("int"))


def _new_day(day: Column, key: str) -> Column:
    """Another day, on a day of the month over 12 just if the old one is.

    A date such as 13/01/1980 can be read in one way only, and so must its pseudonym.
    The same rule for every layout keeps equal dates linked across layouts.
    """

    def late(d: Column) -> Column:
        return F.dayofmonth(_on(d)) > 12

    # Permuting again until the rule holds is a permutation of the days that keep it.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), _permuted_day(day, key),
        lambda d, _: F.when(late(d) == late(day), d).otherwise(_permuted_day(d, key)),
    )


def _date(value: Column, key: str) -> Column:
    day = _day(value, "yyyy-MM-dd")
    new = F.date_format(_on(_new_day(day, key)), "yyyy-MM-dd")
    return F.when(day.between(0, DAY_SIDES[0] * DAY_SIDES[1] - 1), new).otherwise(value)


def _numeric_date(value: Column, key: str) -> Column:
    """A date with dots is read day first, any other month first, or the other way round where only that is a date."""
    mark, plain = F.regexp_extract(value, "[./-]", 0), F.translate(value, "./", "--")

    def written(day: Column, layout: str) -> Column:
        padded = layout.replace("d", "dd").replace("M", "MM")
        text = F.when(F.length(value) == 10, F.date_format(_on(day), padded)).otherwise(F.date_format(_on(day), layout))
        return F.replace(text, F.lit("-"), mark)

    def read(layout: str, other: str) -> Column:
        day, swapped = _day(plain, layout), _day(plain, other)
        last = DAY_SIDES[0] * DAY_SIDES[1] - 1
        return (
            F.when(day.between(0, last), _let(_new_day(day, key), lambda d: written(d, layout)))
            .when(day.isNull() & swapped.between(0, last), _let(_new_day(swapped, key), lambda d: written(d, other)))
            .otherwise(value)
        )

    days_first, months_first = "d-M-yyyy", "M-d-yyyy"
    return (
        F.when(value.rlike(r"^\d{4}"), read("yyyy-M-d", "yyyy-M-d"))
        .when(mark == ".", read(days_first, months_first)).otherwise(read(months_first, days_first))
    )


def _masked(value: Column, key: str) -> Column:
    """Every letter and digit replaced by one of its kind, drawn from the keyed hash of the value."""
    hashes = F.concat(_keyed(key, F.lit("a"), value), _keyed(key, F.lit("b"), value))

    def mask(h: Column) -> Column:
        def at(i: Column) -> Column:
            own = F.substring(value, i, F.lit(1))
            drawn = F.conv(F.substring(h, (i * 2 - 1) % 124, F.lit(4)), 16, 10).cast("int")
            return (
                F.when(own.rlike("[0-9]"), (drawn % 10).cast("string"))
                .when(own.rlike("[a-z]"), F.char(drawn % 26 + 97))
                .when(own.rlike("[A-Z]"), F.char(drawn % 26 + 65))
                .otherwise(own)
            )

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")

    return _let(hashes, mask)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``."""
    label = F.regexp_extract(value, r"^(?:(?i:[a-z_]+) ?[=:] ?\"?|AKIA)", 0)
    secret = F.concat(label, _masked(F.substring(value, F.length(label) + 1, F.length(value)), key))
    email = F.concat(_masked(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    kinds = [
        ("@", email), ("^[0-9A-Fa-f]*:[0-9A-Fa-f:]+$", _address_6(value, key)), ("[=:]|^AKIA", secret),
        (r"^\+", _international(value, key)), ("^[A-Z]", _iban(value, key)), (r"^\d{3}-\d\d-", _grouped(value, key, 9)),
        (r"^\(|^(?:1[ .-])?\d{3}([.-])\d{3}\1\d{4}$", _grouped(value, key, 10)),
        (r"^\d{4}-\d\d-\d\d$", _date(value, key)), (r"^\d+\.\d+\.\d+\.", _address(value, key)),
        (r"[./]|^\d\d?-", _numeric_date(value, key)), ("[ -]", _card(value, key)),
    ]
    found = reduce(lambda c, kind: c.when(value.rlike(kind[0]), kind[1]), kinds[1:], F.when(value.rlike(kinds[0][0]), kinds[0][1]))
    return found.otherwise(_number(value, key))


def pseudonymise(docs: DataFrame, key: str = DEMO_KEY) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced`` counting the matches.

    All other columns are kept as they are; ``n_chars`` stays right because a
    pseudonym of a number, date or secret is as long as its value, and is counted
    anew where a network address changed its length. Null and empty texts, and
    impossible dates and addresses, are left alone. Repeated rows are treated alike.
    """
    text = F.col("text")
    found = F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", found.alias("found"))
    hit = F.size("found") > 0
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, F.transform("found", lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    rows = rows.withColumn("new", F.when(hit, F.array_join(pieces, "")).otherwise(text))
    changed = {"text": F.col("new"), "replaced": F.when(hit, F.size("found")).otherwise(0)}
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(hit, length).otherwise(F.col("doc.n_chars"))
    names = dict.fromkeys([*docs.columns, "replaced"])
    return rows.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in names])


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(load(spark, sf_dir, "documents"))
