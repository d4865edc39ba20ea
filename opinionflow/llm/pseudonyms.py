"""Format-preserving pseudonyms for personal data.

Card numbers, bank accounts (IBAN), phone numbers, social security numbers, IP addresses and dates
are found by pattern and validated. Each is a number in a range given by its format, and a keyed Feistel
network permutes that range: the pseudonym looks like the value, different values never share
one, and equal values have equal pseudonyms in all documents, however they are punctuated.
E-mail addresses, which have no such range, get a keyed digest as their name.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, text_or_empty

#: Key of the registered job. Pass a secret one where pseudonyms must not be traced back.
DEFAULT_KEY = "pseudonyms"
#: Rounds of the Feistel network; an even number, so that the halves end where they began.
ROUNDS = 10
#: Dates in the 2**17 days from here on (to November 2158) are permuted among themselves, as are those
#: of each such period before and after.
FIRST_DAY = "1800-01-01"
DAY_HALVES = (1 << 8, 1 << 9)
LAST_DAY = "9999-12-31"

#: A date's pseudonym is the first in its cycle on the same side of the 12th; all but one in 10**21 cycles get there in so many steps.
DAY_STEPS = 100
#: A ninth of all numbers of nine digits are no social security numbers; none in 10**20 cycles needs more steps.
SOCIAL_STEPS = 20
#: Digits that are permuted together at most, the last ones of a longer number.
MOST_DIGITS = 18
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

EMAIL = (r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?:[\p{L}\p{M}\p{N}-]{1,63}\.){1,8}"
         r"(?:[A-Za-z]{2,24}|(?![A-Za-z])[\p{L}\p{M}]{2,24})")
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
NUMERIC_DATE = r"(?<![\d./])\d{2}(?<mark>[./])\d{2}\k<mark>\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
LONG_ADDRESS = (r"(?<![\p{L}\p{N}:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
         r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)")
ANY = "|".join([EMAIL, ACCOUNT, LONG_ADDRESS, ISO_DATE, NUMERIC_DATE, SOCIAL, ADDRESS, CARD, PHONE])


def permuted(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """``value``, from 0 to ``high * low - 1``, moved within this range by a keyed permutation."""
    # Decimals divide exactly what doubles don't.
    above = ((value - F.pmod(value, low)).cast("decimal(20,0)") / low.cast("decimal(20,0)")).cast("long")
    start = F.struct(above.alias("a"), F.pmod(value, low).cast("long").alias("b"),
                     high.cast("long").alias("a_size"), low.cast("long").alias("b_size"))

    def step(halves: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, halves["a_size"], halves["b"]), 256)
        noise = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        moved = F.pmod(halves["a"] + F.pmod(noise, halves["a_size"]), halves["a_size"])
        return F.struct(halves["b"].alias("a"), moved.alias("b"),
                        halves["b_size"].alias("a_size"), halves["a_size"].alias("b_size"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda end: end["a"] * end["b_size"] + end["b"])


def _ten_to(power: Column) -> Column:
    return F.rpad(F.lit("1"), power + 1, F.lit("0")).cast("long")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    moved = permuted(digits.cast("long"), _ten_to(half), _ten_to(n - half), key, kind)
    return F.lpad(moved.cast("string"), n, "0")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own."""

    def placed(char: Column, at: Column) -> Column:
        number = F.length(_digits(F.substr(value, F.lit(1), at + 1)))
        return F.when(char.between("0", "9"), F.substr(digits, number, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), placed), "")


def _card(value: Column, key: str) -> Column:
    """All digits but the check digit are permuted, and that is computed anew."""
    digits = _digits(value)
    body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    return F.when(F.call_function("luhn_check", digits), _in_place(value, F.concat(body, F.get(check, F.lit(0)).cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted, or those after the country code if there are fewer: a number of ten
    digits is the same with and without its country code."""
    digits = _digits(value)
    country = F.length(_digits(F.regexp_extract(F.concat(F.lit("+"), digits), COUNTRY_CODE, 0)))
    code = F.greatest(F.length(digits) - 10, F.when(value.startswith("+"), country).otherwise(0))
    moved = _permuted_digits(F.substr(digits, code + 1), key, "phone")
    return _in_place(value, F.concat(F.substr(digits, F.lit(1), code), moved))


def _social(value: Column, key: str) -> Column:
    """Permuted again until the number is one that can be given out."""

    def step(digits: Column) -> Column:
        return _permuted_digits(digits, key, "social")

    valid = r"^(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}$"
    moved = F.aggregate(F.sequence(F.lit(2), F.lit(SOCIAL_STEPS)), step(_digits(value)),
                        lambda digits, _: F.when(digits.rlike(valid), digits).otherwise(step(digits)))
    return _in_place(value, moved)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, read with its first four characters last and letters as 10 to 35."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def joined(total: Column, char: Column) -> Column:
        return F.when(char.between("0", "9"), (total * 10 + char.try_cast("int")) % 97).otherwise((total * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), joined)


def _account(value: Column, key: str) -> Column:
    """The digits after country and check number are permuted, and the check number is computed anew."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = _digits(F.substr(plain, F.lit(5)))
    still = F.greatest(F.length(digits) - MOST_DIGITS, F.lit(0))
    moved = F.concat(F.substr(digits, F.lit(1), still), _permuted_digits(F.substr(digits, still + 1), key, "account"))
    unchecked = _in_place(plain, F.concat(F.lit("00"), moved))
    check = F.lpad((98 - _remainder(unchecked)).cast("string"), 2, "0")
    return F.when((_remainder(plain) == 1) & (F.length(digits) > 1), _in_place(value, F.concat(check, moved)))


def _long_address(value: Column, key: str) -> Column:
    """All eight groups, written in full; three parts of the address are permuted, each by itself."""
    sides = F.transform(F.split(value, "::"), lambda side: F.filter(F.split(side, ":"), lambda group: group != ""))
    left, right = F.get(sides, F.lit(0)), F.coalesce(F.get(sides, F.lit(1)), F.array().cast("array<string>"))
    missing = 8 - F.size(left) - F.size(right)
    groups = F.transform(F.concat(left, F.array_repeat(F.lit("0"), missing), right), lambda group: F.conv(group, 16, 10).cast("long"))

    def part(first: int, n: int) -> Column:
        number = F.aggregate(F.slice(groups, first, n), F.lit(0).cast("long"), lambda total, group: total * 65536 + group)
        half = F.lit(1 << 8 * n)
        return F.lpad(F.lower(F.hex(permuted(number, half, half, key, f"groups {first}"))), 4 * n, "0")

    whole = F.concat(part(1, 3), part(4, 3), part(7, 2))
    return F.when(missing >= F.when(value.contains("::"), 1).otherwise(0), F.regexp_replace(whole, "(.{4})(?=.)", "$1:"))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    half = F.lit(1 << 16)
    moved = permuted(number, half, half, key, "address")
    bytes_of = F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda k: F.pmod(
        F.floor(moved / F.pow(F.lit(2.0), k)).cast("long"), F.lit(256)).cast("string"))
    return F.when(F.array_max(parts) < 256, F.array_join(bytes_of, "."))


def _date(value: Column, form: str, key: str) -> Column:
    """Days after the 12th stay after it, and others before: a date that can only be read month first
    keeps that property, so its pseudonym is never that of a date written day first."""
    first = F.lit(FIRST_DAY).cast("date")
    days = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first).cast("long")
    high, low = DAY_HALVES
    day = F.pmod(days, F.lit(high * low))
    period = days - day

    def date(number: Column) -> Column:
        return F.date_add(first, (period + number).cast("int"))

    def step(number: Column) -> Column:
        return permuted(number, F.lit(high), F.lit(low), key, "date")

    def walked(start: Column) -> Column:
        late = F.dayofmonth(date(start)) > 12
        return F.aggregate(F.sequence(F.lit(2), F.lit(DAY_STEPS)), step(start), lambda number, _: F.when(
            ((F.dayofmonth(date(number)) > 12) == late) & date(number).between("0001-01-01", LAST_DAY), number).otherwise(step(number)))

    moved = F.transform(F.array(day), walked)  # so that the date is read once
    return F.date_format(date(F.get(moved, F.lit(0))), form)


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value)), 256)
    letters = F.translate(F.substring(digest, 1, 16), "0123456789", "ghijklmnop")
    return F.concat(letters, F.lit("@example.org"))


def pseudonym(value: Column, key: str = DEFAULT_KEY) -> Column:
    """The pseudonym of a value found by ``ANY``; null if it turns out not to be valid."""
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key))
            .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)))
            .when(value.rlike(r"^\d{2}[.]\d{2}[.]\d{4}$"), _date(value, "dd.MM.yyyy", key))
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _social(value, key))
            .when(value.rlike("^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"), _account(value, key))
            .when(value.contains(":"), _long_address(value, key))
            .when(value.rlike(r"^\d{1,3}([.]\d{1,3}){3}$"), _address(value, key))
            .when(value.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymised(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and with ``n_replaced``, how many there are.

    ``docs`` needs ``text``; its other columns stay as they are, save one called ``n_replaced``,
    which is replaced. Values that fail validation stay, as do null and empty texts. Repeated rows
    get the same pseudonyms; an empty table gives no rows.
    """
    text = text_or_empty()
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    names = [c for c in docs.columns if c != "n_replaced"]
    rows = (docs.select(F.struct(*[docs[c] for c in names]).alias("doc"), "text", found.alias("found"))
            .withColumn("new", F.transform("found", lambda value: pseudonym(value, key))))
    kept = F.zip_with("new", "found", lambda new, old: F.coalesce(new, old))
    pieces = F.zip_with(F.split("text", ANY, -1), kept,
                        lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    changed = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return rows.select(*[changed.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names],
                       F.coalesce(F.size(F.array_compact("new")), F.lit(0)).cast("long").alias("n_replaced"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' texts with pseudonyms for all personal data."""
    return pseudonymised(landed(spark, tables_dir, "documents").select("doc_id", "text"))
