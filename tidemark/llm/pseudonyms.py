"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A value that passes its format's validation (card check digit, octet range,
calendar) is permuted among all values of that format by a Feistel network
whose round function is a keyed SHA-256.  The permutation is one-to-one and
depends on the key alone, so equal values stay equal across documents.
E-mail names, which have no numeric format, get keyed letters instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.tidemark.pseudonym.key"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?!-?[0-9])"
DAY_DATE = r"(?<![0-9/.])[0-9]{2}[/.][0-9]{2}[/.][0-9]{4}(?![/.]?[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"
PHONE = r"(?:(?<![0-9])|(?<=\+1))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
_OTHERS = "|".join((ADDRESS, ISO_DATE, DAY_DATE, SOCIAL, PHONE))
# All numbers in a row, up to one that begins another value; cards are looked for inside.
CARD = rf"(?<![0-9])[0-9](?:(?:[ -](?!{_OTHERS}))?[0-9]){{12,}}+"
ANY = "|".join((EMAIL, _OTHERS, CARD))

FIRST_DAY, DAYS = "1900-01-01", (292, 250)
ROUNDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(number: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the numbers below ``high`` * ``low``."""
    def mixed(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), high, low, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (s["a"] + mixed(i, s["b"])) % high).otherwise(s["a"]).alias("a"),
                        F.when(even, s["b"]).otherwise((s["b"] + mixed(i, s["a"])) % low).alias("b"))
    start = F.struct(F.floor(number / low).cast("long").alias("a"), (number % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the digit strings of one length, up to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    def whole(halves: Column) -> Column:
        return F.concat(F.lpad(halves["a"].cast("string"), half, "0"),
                        F.lpad(halves["b"].cast("string"), size - half, "0"))

    def mixed(i: Column, part: Column, modulus: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), size, i, part), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % modulus

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (s["a"] + mixed(i, s["b"], power(half))) % power(half)).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise((s["b"] + mixed(i, s["a"], power(size - half))) % power(size - half))
            .alias("b"))
    start = F.struct(digits.substr(F.lit(1), half).cast("long").alias("a"),
                     digits.substr(half + 1, size - half).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, whole)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Check sum of a digit string; ``doubled`` is the parity, from the right, of doubled digits."""
    parts = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
                        lambda d, i: _let(d.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1),
                                          lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b)


def _lay_out(match: Column, digits: Column) -> Column:
    """Put new digits where the old ones stood, keeping the separators."""
    return F.array_join(F.zip_with(F.split(match, "[0-9]", -1), F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)),
                                   lambda gap, d: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(d, F.lit("")))), "")


def _card(match: Column, key: str) -> Column:
    """The pseudonym of a card number with its separators; null when it is none."""
    def with_check(body: Column) -> Column:
        return F.concat(body, ((10 - _luhn_sum(body, 0) % 10) % 10).cast("string"))

    def changed(digits: Column) -> Column:
        body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
        valid = F.length(digits).between(13, 19) & (_luhn_sum(digits, 1) % 10 == 0)
        return F.when(valid, _lay_out(match, _let(body, with_check)))
    return _let(F.regexp_replace(match, "[^0-9]", ""), changed)


def _cards(match: Column, key: str) -> Column:
    """Replace a row of numbers that is one card, or else the cards among its numbers.

    Cards have no groups of one or two digits, so such numbers stand beside a
    card, not in it.  Of several cards that begin at one number, the shortest counts.
    """
    def search(numbers: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            def card(n: Column) -> Column:
                part = F.array_join(F.slice(numbers, i + 1, n), "")
                return F.struct(n.alias("n"), F.when(
                    (i + n <= F.size(numbers)) & ~part.rlike("(?<![0-9])[0-9]{1,2}(?![0-9])"), _card(part, key)).alias("new"))
            first = F.get(F.filter(F.transform(F.sequence(F.lit(1), F.lit(6)), card), lambda c: c["new"].isNotNull()), F.lit(0))
            return F.when(i < s["next"], s).otherwise(_let(first, lambda c: F.struct(
                F.concat(s["text"], F.coalesce(c["new"], F.get(numbers, i))).alias("text"),
                (i + F.coalesce(c["n"], F.lit(1))).alias("next"))))
        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(numbers) - 1), start, step, lambda s: s["text"])
    return F.coalesce(_card(match, key), _let(F.regexp_extract_all(match, F.lit("[ -]?[0-9]+"), F.lit(0)), search))


def _address(match: Column, key: str) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.expr("0L"), lambda a, x: a * 256 + x)
    side = F.lit(65536).cast("long")
    text = _let(permute(number, side, side, key, "address"), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.array_max(octets) < 256, text).otherwise(match)


def _date(match: Column, key: str, *patterns: str) -> Column:
    """The pseudonym of a date in the first of ``patterns`` that it is valid in."""
    high, low = (F.lit(x).cast("long") for x in DAYS)
    first = F.to_date(F.lit(FIRST_DAY))

    def moved(pattern: str) -> Column:
        def move(day: Column) -> Column:
            number = F.datediff(day, first).cast("long")
            new = F.date_format(F.date_add(first, permute(number, high, low, key, "date").cast("int")), pattern)
            return F.when(number.between(0, DAYS[0] * DAYS[1] - 1), new)
        return _let(F.try_to_timestamp(match, F.lit(pattern)).cast("date"), move)
    return F.coalesce(*[moved(pattern) for pattern in patterns], match)


def _email(match: Column, key: str) -> Column:
    name = F.substring_index(match, "@", 1)
    letters = F.translate(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(match)), 256),
                          "0123456789", "ghijklmnop")
    return F.concat(F.substring(letters, 1, 12), F.lit("@example."), F.when(
        F.length(name) > 0, F.substring_index(match, ".", -1)))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``, or the match itself when it fails its validation."""
    def numeric(digits: Column) -> Column:
        def only(pattern: str) -> Column:
            return match.rlike(f"^(?:{pattern})$")
        return (F.when(only(ADDRESS), _address(match, key))
                .when(only(ISO_DATE), _date(match, key, "yyyy-MM-dd"))
                .when(only(DAY_DATE), F.when(match.contains("/"), _date(match, key, "dd/MM/yyyy", "MM/dd/yyyy"))
                      .otherwise(_date(match, key, "dd.MM.yyyy")))
                .when(F.length(digits) < 13, _lay_out(match, permute_digits(digits, key, "number")))
                .otherwise(_cards(match, key)))
    return F.when(match.contains("@"), _email(match, key)).otherwise(
        _let(F.regexp_replace(match, "[^0-9]", ""), numeric))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal values in ``column`` and count them in ``n_pseudonyms``.

    Recognised are e-mail addresses, IPv4 addresses, dates from 1900 to 2099
    (year first, day first, or with slashes also month first), ten-digit phone numbers, social security
    numbers and payment cards.  Null stays null with a count of 0; all other
    text and columns stay as they are, and rows are never dropped.
    """
    text = F.col(column)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))

    pairs = F.zip_with(F.split(text, ANY, -1), found, lambda gap, m: F.struct(
        gap.alias("gap"), F.coalesce(m, F.lit("")).alias("old"),
        F.when(m.isNull(), F.lit("")).otherwise(pseudonym(m, key)).alias("new")))
    work = docs.withColumn("__pairs", F.when(text.rlike(ANY), pairs))
    changed = F.size(F.filter("__pairs", lambda p: p["old"] != p["new"]))
    joined = F.array_join(F.transform("__pairs", lambda p: F.concat(p["gap"], p["new"])), "")
    return (work.withColumn(column, F.when(F.col("__pairs").isNull(), text).otherwise(joined))
            .withColumn("n_pseudonyms", F.when(F.col("__pairs").isNull(), 0).otherwise(changed)).drop("__pairs"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values.

    The key comes from the session setting ``spark.tidemark.pseudonym.key``.
    Without it a fixed key is used, which links values but protects none.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymize(docs, spark.conf.get(KEY_SETTING, "unprotected"))
