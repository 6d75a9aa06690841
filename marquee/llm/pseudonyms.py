"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass their checks are permuted by a keyed Feistel network
over exactly the values of their format.  So a card number becomes another valid
card number, and equal values get equal pseudonyms in all documents.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

KEY_SETTING = "spark.marquee.pseudonyms.key"
ROUNDS = 8
#: Days in 400 years, after which the calendar repeats, as a product.
DAYS = (27, 5411)
FIRST_DAY = "1800-01-01"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
SOCIAL = r"\d{3}-\d\d-\d{4}"
#: A digit or two, then four pairs, as in +33 1 23 45 67 89 and 06 12 34 56 78.
PAIRS = r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d|0\d)(?:[ .-]\d\d){4}"
PHONE = PAIRS + r"|(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}"
CARD = r"\d(?:[ -]?\d){12,18}"
#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in ACCOUNT_LENGTHS.items())
#: A date may be followed by a time, as in 2024-02-29T10:00.
FOUND = rf"{EMAIL}|(?<![\w.+-])(?:(?:{DATE})(?=T\d\d)|(?:{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD}|{ACCOUNT})(?![\w-]|\.\d))"
#: The first format in which a date is valid counts.
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.\d\d\.\d{4}$": "dd.MM.yyyy", r"^\d\d/": "MM/dd/yyyy", r"^\d\d/\d\d/": "dd/MM/yyyy"}


def keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that only the key's holder can work out."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(high: Column, low: Column, sizes: tuple[Column, Column], key: str) -> tuple[Column, Column]:
    """Permute the pairs of a number below sizes[0] and one below sizes[1]."""

    def turn(state: Column, i: Column) -> Column:
        first = F.pmod(state["a"] + keyed(key, i, F.lit("a"), sizes[0], state["b"]), sizes[0])
        # The second half needs the new first half, so each round turns one of them.
        second = F.pmod(state["b"] + keyed(key, i, F.lit("b"), sizes[1], state["a"]), sizes[1])
        return F.struct(
            F.when(i % 2 == 0, first).otherwise(state["a"]).alias("a"), F.when(i % 2 == 1, second).otherwise(state["b"]).alias("b")
        )

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return end["a"], end["b"]


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    return F.call_function("luhn_check", digits)


def remainder_97(text: Column) -> Column:
    """The remainder by 97 of digits and capital letters, A being 10 and Z 35."""

    def add(state: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.when(digit, state * 10 + F.ascii(char) - 48).otherwise(state * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), lambda s, c: F.when(c == "", s).otherwise(add(s, c)).cast("int"))


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    a, b = permuted(F.left(digits, half), F.right(digits, rest), (_power(half), _power(rest)), key)
    return F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), rest, "0"))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        taken = F.when(is_digit, F.substring(state["left"], 1, 1)).otherwise(char)
        left = F.when(is_digit, F.substr(state["left"], F.lit(2))).otherwise(state["left"])
        return F.struct(F.concat(state["done"], taken).alias("done"), left.alias("left"))

    start = F.struct(F.lit("").alias("done"), digits.alias("left"))
    return F.aggregate(F.split(value, ""), start, put)["done"]


def _other_social(digits: Column, key: str) -> Column:
    """Another valid social security number.

    Its three parts are counted without the values that no number has: areas 000,
    666 and 900 or more, group 00 and serial number 0000.
    """
    area, group, serial = (F.substring(digits, *at).cast("long") for at in ((1, 3), (4, 2), (6, 4)))
    area = F.when(area > 666, area - 2).otherwise(area - 1)
    high, low = permuted(area * 99 + group - 1, serial - 1, (F.lit(898 * 99), F.lit(9999)), key)
    area = F.floor(high / 99) + 1
    area = F.when(area >= 666, area + 1).otherwise(area)
    parts = ((area, 3), (high % 99 + 1, 2), (low + 1, 4))
    return F.concat(*(F.lpad(part.cast("string"), width, "0") for part, width in parts))


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same kind; a value that fails its checks stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    name = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))

    octets = F.transform(F.split(value, r"\."), lambda o: o.try_cast("long"))
    high, low = (F.get(octets, F.lit(i)) * 256 + F.get(octets, F.lit(i + 1)) for i in (0, 2))
    high, low = permuted(high, low, (F.lit(1 << 16), F.lit(1 << 16)), key)
    address = F.concat_ws(".", *((F.floor(x / 256) if i == 0 else x % 256).cast("string") for x in (high, low) for i in (0, 1)))

    found = F.when(value.contains("@"), name)
    found = found.when(value.rlike(f"^(?:{ADDRESS})$") & F.forall(octets, lambda o: o < 256), address)
    for shape, form in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        a, b = permuted(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key)
        other = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (a * DAYS[1] + b).cast("int")), form)
        found = found.when(value.rlike(shape) & (n == 8) & day.between(0, DAYS[0] * DAYS[1] - 1), other)
    body = permuted_digits(F.left(digits, n - 1), key)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: luhn(F.concat(body, d.cast("string"))))
    card = F.concat(body, F.get(check, F.lit(0)).cast("string"))
    found = found.when(value.rlike(f"^(?:{CARD})$") & luhn(digits), _with_digits(value, card))
    social = value.rlike(f"^{SOCIAL}$") & ~value.rlike("^(?:000|666|9)|-00-|-0000$")
    found = found.when(social, _with_digits(value, _other_social(digits, key)))
    phone = F.concat(F.left(digits, n - 7), permuted_digits(F.right(digits, F.lit(7)), key))
    found = found.when(value.rlike(f"^(?:{PHONE})$") & n.between(10, 15), _with_digits(value, phone))
    compact = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.left(compact, F.lit(2)), F.substr(compact, F.lit(5))
    other = permuted_digits(F.substr(digits, F.lit(3)), key)
    check = 98 - remainder_97(F.concat(_with_digits(account, other), country, F.lit("00")))
    valid = value.rlike(f"^(?:{ACCOUNT})$") & (n > 3) & (remainder_97(F.concat(account, F.left(compact, F.lit(4)))) == 1)
    found = found.when(valid, _with_digits(value, F.concat(F.lpad(check.cast("string"), 2, "0"), other)))
    return F.coalesce(found, value)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms made with ``key``.

    Covers e-mail addresses, network addresses, dates from 1800 to 2199, card
    numbers with a right check digit, US social security numbers, phone numbers and
    international bank account numbers with right check digits.  A date with slashes
    is read day first where month first is invalid.  Everything else in a text stays as it is, and so do null and empty
    texts.  Adds ``n_replaced``, the number of values replaced, 0 for a null
    text.  Rows are handled one by one, so repeated rows get equal results.
    """
    values = F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))
    between = F.split("text", FOUND, -1)
    others = F.transform(values, lambda v: pseudonym(v, key))
    mixed = F.array_join(F.zip_with(between, others, lambda b, o: F.concat(b, F.coalesce(o, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(values.alias("v"), others.alias("o")), lambda x: x["v"] != x["o"]))
    held = F.col("text").rlike(FOUND)
    found = documents.withColumn("_found", F.when(held, F.struct(mixed.alias("text"), changed.alias("n"))))
    return found.withColumns(
        {"text": F.coalesce("_found.text", "text"), "n_replaced": F.coalesce("_found.n", F.lit(0)).cast("long")}
    ).drop("_found")


def pseudonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with pseudonyms for personal data.

    The key is the session's setting ``spark.marquee.pseudonyms.key``.  Without it
    each run makes a key of its own, which nobody keeps: values are then linked
    within the result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)
