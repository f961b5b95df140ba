"""Pseudonyms for personal data in texts, in the format of the original.

Card, phone, social security and IP numbers, e-mail names and dates are
replaced by a keyed permutation of all values of their format (a Feistel
network), so the same value gets the same pseudonym in every document, two
values never get the same one, and a valid card number or date stays valid.
All of it is built from column expressions; nothing is shuffled.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
PHONE = (
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}[ .-]\d{2,4}[ .-]\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<!\w)\+(?:\d[ .()-]{0,2}){7,14}\d(?!\w|[.-]\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])"
)
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
PERSONAL = "|".join((EMAIL, DATE, SOCIAL, PHONE, ADDRESS, CARD))

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Dates in the 73,000 days from FIRST_DAY on, until 2099, are permuted among themselves.
DAYS_HIGH, DAYS_LOW = 250, 292


def keyed(key: str, *parts: Column) -> Column:
    """128 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(key)), 512)


def feistel(left: Column, right: Column, shift: Callable[[Column, Column], Column], text: Callable[[Column], Column], key: str) -> Column:
    """Struct (l, r) after all rounds; each round shifts one half by a keyed hash of the other."""

    def step(state: Column, k: Column) -> Column:
        left, right = state["l"], state["r"]
        even = k % 2 == 0
        return F.struct(
            F.when(even, shift(left, keyed(key, k.cast("string"), text(right)))).otherwise(left).alias("l"),
            F.when(even, right).otherwise(shift(right, keyed(key, k.cast("string"), text(left)))).alias("r"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), step)


def number_at(digest: Column, place: Column | int) -> Column:
    """A number below 65,536 from the digest's four digits at ``place`` (0 to 31)."""
    return F.conv(F.substring(digest, F.lit(1) + F.lit(4) * place, F.lit(4)), 16, 10).cast("int")


def shift_letters(half: Column, digest: Column) -> Column:
    """Moves digits, small and capital letters within their kind; other characters stay."""

    def one(c: Column, by: Column) -> Column:
        moved = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
        return (
            F.when(c.between("0", "9"), moved(48, 10)).when(c.between("a", "z"), moved(97, 26))
            .when(c.between("A", "Z"), moved(65, 26)).otherwise(c)
        )

    # Variables of transform are computed once, not again for every letter.
    numbers = lambda d: F.transform(F.sequence(F.lit(0), F.lit(31)), lambda place: number_at(d, place))
    each = lambda by: F.transform(half, lambda c, i: one(c, F.get(by, i % 32)))
    return F.get(F.transform(F.transform(F.array(digest), numbers), each), F.lit(0))


def permute_text(value: Column, key: str) -> Column:
    """A value of the same length with digits and letters in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    chars = lambda x: F.filter(F.split(x, ""), lambda c: c != "")
    out = feistel(
        chars(F.substring(value, F.lit(1), half)), chars(F.substring(value, half + 1, F.length(value))),
        shift_letters, lambda h: F.array_join(h, ""), key,
    )
    return F.concat(F.array_join(out["l"], ""), F.array_join(out["r"], ""))


def permute_pair(high: Column, low: Column, highs: int, lows: int, key: str) -> Column:
    """Permutes the numbers high * lows + low, for high < highs and low < lows; the result is that number."""
    size = {"l": highs, "r": lows}
    wide = highs * lows
    drawn = lambda digest: F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    state = F.struct(high.cast("long").alias("l"), low.cast("long").alias("r"))

    def step(s: Column, k: Column) -> Column:
        by = lambda other: drawn(keyed(key, k.cast("string"), other.cast("string"))) % wide
        return F.when(k % 2 == 0, F.struct(((s["l"] + by(s["r"])) % size["l"]).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), ((s["r"] + by(s["l"])) % size["r"]).alias("r"))
        )

    out = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, step)
    return out["l"] * lows + out["r"]


def luhn_sum(digits: Column) -> Column:
    """Sum of digits by Luhn's rule; a card number is valid if it divides by ten."""
    each = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
        lambda c, i: c.cast("int") * (i % 2 + 1) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0),
    )
    return F.aggregate(each, F.lit(0), lambda s, x: s + x)


def spaced_like(value: Column, digits: Column) -> Column:
    """Digits of a card number with the separators of ``value``."""

    def blocks(*sizes: int) -> Column:
        parts, at = [], 0
        for k, size in enumerate(sizes):
            parts += [F.substring(value, at + k, 1)] * (k > 0) + [F.substring(digits, at + 1, size)]
            at += size
        return F.concat(*parts)

    return F.when(F.length(value) == F.length(digits), digits).when(F.length(digits) == 16, blocks(4, 4, 4, 4)).otherwise(blocks(4, 6, 5))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; a number that fails its check stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")

    name = F.substring_index(value, "@", 1)
    email = F.concat(permute_text(name, f"{key}/email"), F.substring(value, F.length(name) + 1, F.length(value)))

    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date"))
    new_day = permute_pair(F.floor(day / DAYS_LOW), day % DAYS_LOW, DAYS_HIGH, DAYS_LOW, f"{key}/date")
    date = F.when(day.between(0, DAYS_HIGH * DAYS_LOW - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), new_day.cast("int")).cast("string")).otherwise(value)

    part = lambda k: F.get(F.split(value, r"\."), F.lit(k)).cast("long")
    number = permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), 1 << 16, 1 << 16, f"{key}/address")
    address = F.concat_ws(".", *(F.shiftright(number, 8 * k).bitwiseAND(255).cast("string") for k in (3, 2, 1, 0)))

    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, permute_text(F.substring(value, F.length(country) + 1, F.length(value)), f"{key}/phone"))

    plain = digits(value)
    payload = permute_text(F.substring(plain, F.lit(1), F.length(plain) - 1), f"{key}/card")
    check = (F.lit(10) - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
    card = F.when(luhn_sum(plain) % 10 == 0, spaced_like(value, F.concat(payload, check.cast("string")))).otherwise(value)

    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(whole(r"\d{4}-\d{2}-\d{2}"), date)
        .when(whole(r"\d{3}-\d{2}-\d{4}"), permute_text(value, f"{key}/social"))
        .when(whole(r"[+(].*|\d{3}-\d{3}-\d{4}"), phone)
        .when(whole(r"\d+\.\d+\.\d+\.\d+"), address)
        .otherwise(card)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by pseudonyms under ``key``.

    All columns and their order are kept; a clash of names is impossible. Null and
    empty texts stay. Invalid card numbers and dates, and dates outside 1900 to
    2099, stay. Repeated rows get the same text. Whoever has the key can undo the
    replacement, so keep it apart from the texts.
    """
    rows = docs.select(F.struct("*").alias("row"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("found"))
    between = F.split("row.text", PERSONAL, -1)
    new = F.concat(F.transform("found", lambda v: pseudonym(v, key)), F.array(F.lit("")))
    text = F.when(F.size("found") > 0, F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    Without a ``key`` a new one is drawn and forgotten: pseudonyms then agree within this
    result only, and nobody can undo them.
    """
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key or secrets.token_hex(32))
