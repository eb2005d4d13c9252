"""Pseudonyms for personal data in documents.

Card, phone and social-security numbers, network addresses and dates are
validated and then permuted inside their own format by a keyed Feistel
network: a card number becomes another valid card number, a date another date.
The permutation depends on the key and the value alone, so equal values stay
equal across documents and two different values never meet. Mail addresses and
credentials have no such small domain; a keyed digest replaces them.

Everything is SQL functions over one row, so texts are neither shuffled nor
sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bind
from tidemark.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MONTH, DAY, YEAR = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])", r"(?:19|20)\d\d"
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": r"(?<![A-Za-z])(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
    r"(?=[^\s\"',;]{0,99}\d)[^\s\"',;]{8,}",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])",
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "date": rf"(?<![\d/.-])(?:{YEAR}-{MONTH}-{DAY}|{DAY}/{MONTH}/{YEAR}|{DAY}\.{MONTH}\.{YEAR})(?![\d/-]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w(])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\d-])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
}
# Numbers in a row, up to the next personal data of another kind. Cards are
# looked for inside, as other numbers may stand beside them.
NUMBER = r"\d{1,19}+(?!\d|\.\d)"
OTHERS = "|".join(PATTERNS[name] for name in ("mail", "address", "date", "phone", "social"))
PATTERNS["card"] = rf"(?<![\d.])(?=[2-6](?:[ -]?\d){{12}}){NUMBER}(?:[ -](?!{OTHERS}){NUMBER})*+"
# A card in a usual grouping with an issuer's first digits, and any other.
ISSUER = r"(?:2[2-7]|3[04-9]|4\d|5[0-8]|6\d)"
USUAL_CARD = rf"^{ISSUER}(?:\d{{11,17}}|\d\d([ -])(?:\d{{4}}\1\d{{4}}\1\d{{4}}|\d{{6}}\1\d{{4,5}}))(?!\d)"
OTHER_CARD = r"^[2-6](?:[ -]?\d){12,18}(?!\d)"
CARD_CHARS = 2 * 19
ANY = "|".join(PATTERNS.values())
# Every pattern needs one of these, so one quick scan settles most texts.
HINT = "[0-9@]"

# For trying things out. Pseudonyms made with a key that others know can be undone.
DEFAULT_KEY = "change-me"

ROUNDS = 8
# Dates from 1900-01-01 are permuted among the 250 * 292 days that follow.
FIRST_DAY, DATE_HIGH, DATE_LOW = "1900-01-01", 250, 292


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, domain: Column) -> Column:
    """A keyed permutation of the pairs below (high_size, low_size), as struct
    (high, low): each round adds a digest of one half to the other."""

    def digest(half: Column, i: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), domain, i, half)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        h, lo = pair["high"], pair["low"]
        return F.when(
            i % 2 == 0, F.struct(((h + digest(lo, i)) % high_size).alias("high"), lo.alias("low"))
        ).otherwise(F.struct(h.alias("high"), ((lo + digest(h, i)) % low_size).alias("low")))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_social(found: Column, key: str) -> Column:
    """Another social-security number: areas 001 to 899 without 666, groups
    from 01 and serial numbers from 0001."""

    def of(part: Column) -> Column:
        area, group, serial = (part[i].cast("int") for i in range(3))
        return feistel(
            area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1,
            F.lit(898), F.lit(99 * 9999), key, F.lit("social"),
        )

    def written(pair: Column) -> Column:
        area = pair["high"] + F.when(pair["high"] >= 665, 2).otherwise(1)
        numbers = (area, 3), (F.floor(pair["low"] / 9999) + 1, 2), (pair["low"] % 9999 + 1, 4)
        return F.concat_ws("-", *[F.lpad(n.cast("string"), width, "0") for n, width in numbers])

    return bind(bind(F.split(found, "-"), of), written)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another digit string of the same length (up to 18 digits)."""

    def of(d: Column) -> Column:
        n = F.length(d)
        left = F.floor(n / 2).cast("int")
        high, low = F.substr(d, F.lit(1), left), F.substr(d, left + 1)
        size = lambda width: F.pow(F.lit(10), width).cast("long")
        pair = feistel(high, low, size(left), size(n - left), key, n)
        return bind(pair, lambda p: F.concat(F.lpad(p["high"], left, "0"), F.lpad(p["low"], n - left, "0")))

    return bind(digits, of)


def refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""

    def step(acc: Column, i: Column) -> Column:
        c = F.substr(template, i, F.lit(1))
        digit = c.between("0", "9")
        return F.struct(
            F.concat(acc["text"], F.when(digit, F.substr(digits, acc["next"], F.lit(1))).otherwise(c)).alias("text"),
            (acc["next"] + digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(template)), start, step)["text"]


def luhn_sum(digits: Column) -> Column:
    """The card checksum; a valid number's is divisible by ten."""

    def term(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(d > 9, d - 9).otherwise(d)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, term), F.lit(0), lambda total, d: total + d)


def is_card(found: Column) -> Column:
    """Whether the digits of ``found``, if any, have a valid checksum."""
    digits = F.regexp_replace(found, r"\D", "")
    return F.when(found == "", False).otherwise(bind(digits, luhn_sum) % 10 == 0)


def card_pseudonym(card: Column, key: str) -> Column:
    """Another valid card number in the same grouping. The first two digits,
    which tell the kind of card, stay."""

    def of(digits: Column) -> Column:
        permuted = permuted_digits(F.substr(digits, F.lit(3), F.length(digits) - 3), key)
        body = F.concat(F.substr(digits, F.lit(1), F.lit(2)), permuted)
        new = bind(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return bind(new, lambda n: refilled(card, n))

    return bind(F.regexp_replace(card, r"\D", ""), of)


def cards_replaced(numbers: Column, key: str) -> Column:
    """``numbers`` in a row with pseudonyms for the valid cards among them.

    Usual groupings are tried from every number. Other ones are tried from the
    first number and then from where the last try ended, as every try has a
    chance of one in ten to take plain numbers for a card.
    """

    def step(acc: Column, i: Column) -> Column:
        rest = F.substr(numbers, i, F.lit(CARD_CHARS))
        other = F.when(i >= acc["tried"], F.regexp_extract(rest, OTHER_CARD, 0)).otherwise("")

        def walked(tries: Column) -> Column:
            def told(cards: Column) -> Column:
                card = F.get(cards, F.lit(0))
                new = F.coalesce(card_pseudonym(card, key), F.substr(numbers, i, F.lit(1)))
                return F.struct(
                    F.concat(acc["text"], new).alias("text"),
                    (i + F.coalesce(F.length(card), F.lit(1))).alias("next"),
                    F.greatest(acc["tried"], i + F.length(F.coalesce(card, tries[1]))).alias("tried"),
                )

            return bind(F.filter(tries, is_card), told)

        # Cards begin where a number does.
        begins = F.substr(F.concat(F.lit(" "), numbers), i, F.lit(2)).rlike("^[ -][2-6]")
        plain = F.struct(
            F.concat(acc["text"], F.substr(numbers, i, F.lit(1))).alias("text"), (i + 1).alias("next"), acc["tried"].alias("tried")
        )
        tries = F.array(F.regexp_extract(rest, USUAL_CARD, 0), other)
        return F.when(i < acc["next"], acc).when(begins, bind(tries, walked)).otherwise(plain)

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), F.lit(1).alias("tried"))
    return F.aggregate(F.sequence(F.lit(1), F.length(numbers)), start, step)["text"]


def phone_pseudonym(found: Column, key: str) -> Column:
    """Another number with the same country code and punctuation."""
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(found, F.length(country) + 1)
    return F.concat(country, bind(rest, lambda r: refilled(r, permuted_digits(F.regexp_replace(r, r"\D", ""), key))))


def address_pseudonym(found: Column, key: str) -> Column:
    octet = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    pair = bind(octet, lambda o: feistel(
        o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), key, F.lit("address")
    ))
    return bind(pair, lambda p: F.concat_ws(".", *[
        x.cast("string") for half in (p["high"], p["low"]) for x in (F.floor(half / 256), half % 256)
    ]))


def date_pseudonym(found: Column, key: str) -> Column:
    """Another day in the same notation; days that do not exist stay."""
    form = F.when(found.contains("/"), "dd/MM/yyyy").when(found.contains("."), "dd.MM.yyyy").otherwise("yyyy-MM-dd")
    day = F.to_date(F.try_to_timestamp(found, form))

    def of(n: Column) -> Column:
        pair = feistel(
            F.floor(n / DATE_LOW), n % DATE_LOW, F.lit(DATE_HIGH), F.lit(DATE_LOW), key, F.lit("date")
        )
        new = bind(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["high"] * DATE_LOW + p["low"]).cast("int")))
        return F.when(n.between(0, DATE_HIGH * DATE_LOW - 1), F.call_function("date_format", new, form)).otherwise(found)

    return F.coalesce(bind(F.date_diff(day, F.lit(FIRST_DAY).cast("date")), of), found)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``ANY``."""
    digest = lambda value, n: F.substring(F.sha2(F.concat(F.lit(key), value), 256), 1, n)
    kind = lambda name: found.rlike("^(?:" + PATTERNS[name] + ")$")
    label = F.regexp_extract(found, r"^[A-Za-z_-]+[\"']?\s*[=:]\s*[\"']?", 0)
    secret = F.substr(found, F.length(label) + 1)
    return (
        F.when(kind("mail"), F.concat(F.lit("user-"), digest(F.lower(found), 16), F.lit("@example.invalid")))
        .when(kind("access_key"), F.concat(F.substring(found, 1, 4), F.upper(digest(found, 16))))
        .when(kind("secret"), F.concat(label, digest(secret, 32)))
        .when(kind("address"), address_pseudonym(found, key))
        .when(kind("date"), date_pseudonym(found, key))
        .when(kind("phone"), phone_pseudonym(found, key))
        .when(kind("social"), permuted_social(found, key))
        .otherwise(cards_replaced(found, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with the personal data in ``text`` replaced.

    All columns and rows stay. A null text stays null; a text without personal
    data stays as it is. ``key`` decides the pseudonyms: keep it secret, and use
    the same one for corpora whose values should stay linked.
    """
    t = F.col(text)

    def replace(found: Column) -> Column:
        pieces = F.split(t, ANY, -1)
        new = F.transform(found, lambda x: pseudonym(x, key))
        return bind(pieces, lambda p: F.concat(
            p[0], F.array_join(F.zip_with(new, F.slice(p, 2, F.size(found)), lambda a, b: F.concat(a, b)), "")
        ))

    found = F.regexp_extract_all(t, F.lit(ANY), F.lit(0))
    return docs.withColumn(text, F.when(t.rlike(HINT) & t.rlike(ANY), bind(found, replace)).otherwise(t))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, data_dir, "documents", "doc_id", "text"), key)
