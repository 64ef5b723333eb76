"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A pseudonym is a keyed permutation of all values of its format (a Feistel network), so a
value gets the same pseudonym in every document, different values get different ones, and
whoever has the key can undo it:

* e-mail addresses: letters and digits before the ``@`` change within their kind,
* phone numbers: all digits after the country code or the leading zero, so that both forms
  of a number get the same pseudonym; national ones of 3, 3 and 4 digits: all digits,
* card and account numbers of 13 to 19 digits, cards also in groups: all digits; a valid
  check digit stays valid,
* international bank account numbers with valid check digits, also in groups: all but the
  country, to valid ones,
* social security numbers: all digits,
* IPv4 addresses, and dates from 1900 to 2099-10-03: to others that are valid too,
* credentials of 32 or more hexadecimal digits in quotes.

Spaces, hyphens and the like between digits stay in place and don't change the pseudonym.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import table_path

ROUNDS = 8
#: Session setting that holds the secret key.
KEY_SETTING = "spark.sensorlake.pseudonymKey"

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+(?=@[A-Za-z0-9-]{1,63}\.[A-Za-z])"
#: Country codes; none begins with another.
COUNTRY = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[0578][0-9]|9[679][0-9])"
TEN_DIGITS = r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9]|[ .-][0-9]{1,3}(?![0-9]))"
PHONE = (
    rf"(?=[(0-9])(?<=\+{COUNTRY}[ .-]?)(?:{TEN_DIGITS}|\(?[0-9](?:[ ().-]{{0,2}}[0-9]){{5,11}}(?![0-9]))"
    r"|(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9]|[.-][0-9])"
    r"|(?<=(?<![0-9.+-])\(?0)[1-9][0-9]{1,3}\)?[ -](?:[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{5,8})(?![0-9]|[ .-][0-9])"
)
ACCOUNT = (
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
)
#: Cards in groups begin with 3 to 6 or 22 to 27, unlike rows of years.
GROUPED = "|".join(
    f"(?:[3-6][0-9]|2[2-7])[0-9]{{2}}{gap}(?:[0-9]{{4}}{gap}[0-9]{{4}}{gap}[0-9]{{4}}|[0-9]{{6}}{gap}[0-9]{{4,5}})" for gap in " -"
)
CARD = rf"(?<![0-9.])(?:[0-9]{{13,19}}|{GROUPED})(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9]|[./-][0-9])"
CREDENTIAL = r"(?<=[\"'])[0-9a-fA-F]{32,}+(?=[\"'])"
PERSONAL = "|".join((EMAIL, ACCOUNT, PHONE, CARD, SOCIAL, ADDRESS, DATE, CREDENTIAL))

DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy"]
FIRST_DAY = "1900-01-01"
#: Dates are day numbers below the product of these.
DAYS = (256, 285)
#: Dates with the month first are told from others by days from 13 on; these are numbered by month since 1900 and day.
LATE_DAYS, LATE_DATES = 19, (240, 190)


def _noise(key: Column, number: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, number.cast("string"), value.cast("string")), 256)


def _part(noise: Column, first: Column | int, digits: int) -> Column:
    return F.conv(F.substring(noise, first, digits) if isinstance(first, int) else F.substr(noise, first, F.lit(digits)), 16, 10).cast("long")


def _moved(char: Column, by: Column, letters: Column) -> Column:
    """A digit or ASCII letter moved ``by`` places within its kind; other characters stay."""
    code = F.ascii(char)

    def within(first: str, size: Column) -> Column:
        return F.char(F.pmod(code - ord(first) + by, size) + ord(first))

    return (
        F.when(char.between("0", "9"), within("0", F.lit(10)))
        .when(char.between("a", "z"), within("a", letters))
        .when(char.between("A", "Z"), within("A", letters))
        .otherwise(char)
    )


def permuted_text(value: Column, key: Column, letters: Column | None = None) -> Column:
    """A keyed permutation of strings that keeps length and the kind of every character.

    ``letters`` is how many letters of the alphabet are in use, from A.
    """
    letters = F.lit(26) if letters is None else letters

    def turn(halves: Column, number: Column) -> Column:
        noise = _noise(key, number, halves["right"])
        chars = F.split(halves["left"], "")
        moved = F.transform(chars, lambda c, i: _moved(c, _part(noise, 2 * (i % 32) + 1, 2), letters))
        return F.struct(halves["right"].alias("left"), F.array_join(moved, "").alias("right"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("left"), F.substr(value, half + 1).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda h: F.concat(h["left"], h["right"]))


def permuted_number(value: Column, key: Column, high: int, low: int) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low`` - 1."""

    def turn(state: Column, number: Column) -> Column:
        moved = F.pmod(state["left"] + _part(_noise(key, number, state["right"]), 1, 12), state["left_size"])
        return F.struct(
            state["right"].alias("left"), moved.alias("right"), state["right_size"].alias("left_size"), state["left_size"].alias("right_size")
        )

    start = F.struct(
        F.floor(value / low).cast("long").alias("left"),
        F.pmod(value, F.lit(low)).cast("long").alias("right"),
        F.lit(high).cast("long").alias("left_size"),
        F.lit(low).cast("long").alias("right_size"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["left"] * low + s["right"])


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` followed by it pass the Luhn test."""
    digits = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(c == "", 0).otherwise((F.ascii(c) - 48) * (2 - i % 2)))
    total = F.aggregate(digits, F.lit(0), lambda s, d: s + F.floor(d / 10).cast("int") + d % 10)
    return F.pmod(-total, F.lit(10))


def _card(value: Column, key: Column) -> Column:
    body, last = F.substr(value, F.lit(1), F.length(value) - 1), F.right(value, F.lit(1)).cast("int")
    fresh = permuted_text(body, key)
    return F.concat(fresh, F.pmod(last - _check_digit(body) + _check_digit(fresh), F.lit(10)).cast("string"))


def _address(value: Column, key: Column) -> Column:
    bytes_ = F.transform(F.split(value, r"\."), lambda b: b.cast("long"))
    number = F.aggregate(bytes_, F.lit(0).cast("long"), lambda n, b: n * 256 + b)
    fresh = permuted_number(number, key, 1 << 16, 1 << 16)
    dotted = F.transform(F.array(*(F.lit(256**i) for i in (3, 2, 1, 0))), lambda unit: F.pmod(F.floor(fresh / unit), F.lit(256)).cast("string"))
    return F.when(F.exists(bytes_, lambda b: b > 255), value).otherwise(F.array_join(dotted, "."))


def _date(value: Column, key: Column) -> Column:
    changed = value
    for form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        fresh = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, key, *DAYS).cast("int"))
        changed = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(fresh, form)).otherwise(changed)
    return F.when(value.rlike("^(0[1-9]|1[0-2])/(1[3-9]|2[0-9]|3[01])/"), _month_first(value, key)).otherwise(changed)


def _month_first(value: Column, key: Column) -> Column:
    """A date like 12/31/1999: another one that can't be read with the day first either."""
    year, month, day = (F.substring(value, *at).cast("int") for at in ((7, 4), (1, 2), (4, 2)))

    def first_of_month(number: Column) -> Column:
        return F.add_months(F.lit(FIRST_DAY).cast("date"), F.floor(number / LATE_DAYS).cast("int"))

    def exists(number: Column) -> Column:
        return F.pmod(number, F.lit(LATE_DAYS)) + 13 <= F.dayofmonth(F.last_day(first_of_month(number)))

    def turn(state: Column, _: Column) -> Column:
        # Permuting again until the day exists stays a permutation; one in 30 doesn't.
        again = F.struct(permuted_number(state["number"], key, *LATE_DATES).alias("number"))
        fresh = F.transform(F.array(again), lambda s: F.struct(s["number"].alias("number"), exists(s["number"]).alias("done")))[0]
        return F.when(state["done"], state).otherwise(fresh)

    number = (((year - 1900) * 12 + month - 1) * LATE_DAYS + day - 13).cast("long")
    start = F.struct(number.alias("number"), F.lit(False).alias("done"))
    fresh = F.aggregate(F.sequence(F.lit(1), F.lit(16)), start, turn, lambda s: s["number"])
    shown = F.transform(F.array(fresh), lambda n: F.date_format(F.date_add(first_of_month(n), (F.pmod(n, F.lit(LATE_DAYS)) + 12).cast("int")), "MM/dd/yyyy"))[0]
    return F.when(year.between(1900, 2099) & (day > 12) & F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull(), shown).otherwise(value)


def _filled(value: Column, fresh: Column, gap: str) -> Column:
    """The characters of ``fresh`` in place of those of ``value`` that aren't a ``gap``."""

    def fill(fresh: Column) -> Column:
        def sign(char: Column, i: Column) -> Column:
            place = F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), gap, ""))
            return F.when(char.rlike(gap), char).otherwise(F.substr(fresh, place, F.lit(1)))

        return F.array_join(F.transform(F.split(value, ""), sign), "")

    return F.transform(F.array(fresh), fill)[0]


def _rest_97(account: Column) -> Column:
    """Rest by 97 of the number that stands for an account: its first four characters last, letters as 10 to 35."""
    chars = F.split(F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4))), "")
    return F.aggregate(chars, F.lit(0), lambda n, c: F.when(c <= "9", n * 10 + F.ascii(c) - 48).otherwise(n * 100 + F.ascii(c) - 55) % 97)


def _account(value: Column, key: Column) -> Column:
    plain = F.regexp_replace(value, " ", "")
    country, fresh = F.substr(plain, F.lit(1), F.lit(2)), permuted_text(F.substr(plain, F.lit(5)), key)
    checked = F.transform(F.array(fresh), lambda f: F.concat(country, F.lpad((98 - _rest_97(F.concat(country, F.lit("00"), f))).cast("string"), 2, "0"), f))[0]
    return F.when(_rest_97(plain) == 1, _filled(value, checked, " ")).otherwise(value)


def _grouped(value: Column, key: Column) -> Column:
    """A number with signs between its digits: the digits change as if they stood alone."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    fresh = F.when(F.length(digits) > 12, _card(digits, key)).otherwise(permuted_text(digits, key))
    return _filled(value, fresh, "[^0-9]")


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one personal value, by its format."""
    return (
        F.when(value.rlike("^[0-9]{13,19}$"), _card(value, key))
        .when(value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,}$"), _account(value, key))
        .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), _address(value, key))
        .when(value.rlike(r"^[0-9]{2,4}[./-][0-9]{2}[./-][0-9]{2,4}$") & ~value.rlike("^[0-9]{3}-"), _date(value, key))
        .when(value.rlike(r"^[(0-9][0-9]*[ ().-][0-9 ().-]*[0-9]$"), _grouped(value, key))
        .otherwise(permuted_text(value, key, F.when(value.rlike("^[0-9a-fA-F]{32,}$"), 6).otherwise(26)))
    )


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """All rows of ``documents`` with pseudonyms in ``text``, and how many values changed as ``n_pseudonyms``.

    Texts without personal values stay as they are, null included; other columns too (one
    named ``n_pseudonyms`` is replaced).
    """
    columns = [c for c in documents.columns if c != "n_pseudonyms"]
    text = F.col("text").cast("string")
    rows = documents.select(F.struct(*columns).alias("document"), text.alias("text"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)).alias("found"))
    rows = rows.withColumn("fresh", F.transform("found", lambda value: pseudonym(value, F.lit(key))))
    # The pieces between the values, each followed by its pseudonym; the last has none.
    joined = F.zip_with(F.split("text", PERSONAL, -1), F.col("fresh"), lambda piece, name: F.concat(piece, F.coalesce(name, F.lit(""))))
    changed = F.when(F.size("found") > 0, F.array_join(joined, "")).otherwise(F.col("text"))
    altered = F.filter(F.zip_with("found", "fresh", lambda value, name: value != name), lambda differs: differs)
    counted = F.coalesce(F.array_size(altered), F.lit(0)).cast("long")
    return rows.select(*(changed.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in columns), counted.alias("n_pseudonyms"))


def pseudonymized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with its personal values replaced.

    Without a key in the session's settings, a random one is made for this result alone:
    values stay linked within it, and nobody can undo its pseudonyms.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_pseudonyms(documents.select("doc_id", "text"), spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
