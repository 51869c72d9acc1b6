"""Replace personal data by pseudonyms of the same format.

Numbers, dates, addresses and secrets are found by pattern and validated. Each is
split in two halves that a keyed Feistel network permutes within the format: a
card number becomes another valid card number, a date another date. Equal values
get equal pseudonyms, so documents about one person stay linked, and only the
holder of the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table

ROUNDS = 8
#: Session setting with the secret key.
KEY_SETTING = "spark.oratio.pseudonymKey"

_DAY = "|".join(rf"\d{{4}}{c}\d{{1,2}}{c}\d{{1,2}}|\d{{1,2}}{c}\d{{1,2}}{c}{year}" for c, year in (("-", r"\d{4}"), ("/", r"(?:\d{4}|\d{2})"), (r"\.", r"(?:\d{4}|\d{2})")))
#: The months in English, German, French and Spanish.
MONTHS = """
january february march april may june july august september october november december
januar februar märz april mai juni juli august september oktober november dezember
janvier février mars avril mai juin juillet août septembre octobre novembre décembre
enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()
_MONTH = f"(?i:{'|'.join(sorted(set(MONTHS), key=lambda m: (-len(m), m)))})"
_NAMED_DAY = rf"\d{{1,2}}(?:\.|st|nd|rd|th)? (?:de |of )?{_MONTH}(?:,| de)? \d{{4}}|{_MONTH} \d{{1,2}}(?:st|nd|rd|th)?,? \d{{4}}"
_HEX = "[0-9a-fA-F]{1,4}"
#: Two-digit years up to this one belong to the present century.
LAST_SHORT_YEAR = 29
#: Domains that many share or that name nobody; others may hold a name and are replaced too.
OPEN_DOMAINS = """
example.com example.net example.org gmail.com googlemail.com outlook.com hotmail.com live.com yahoo.com icloud.com aol.com
gmx.de gmx.net web.de t-online.de orange.fr free.fr laposte.net proton.me protonmail.com
""".split()
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is looked for, first match first. Every pattern takes bounded time from any position.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "address6": rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "access": r"(?<!\w)(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})(?!\w)",
    "named_date": rf"(?<![\w.-])(?:{_NAMED_DAY})(?!\w)",
    "plain_phone": r"(?<![\w.,-])[2-9]\d{9}(?![\w-]|[.,]\d)(?![ -]\d{4})",
    "phone": r"(?<!\w)\+?\d{0,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w-])\d{3}[-.]\d{3}[-.]\d{4}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": rf"(?<![\w-])(?<!\d[./])(?:{_DAY})(?![\w-]|[./]\d)",
    "secret": r"(?i:(?<=(?:token|secret|password|key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?))[0-9a-fA-F]{24,128}(?![\w-])",
}
_GROUP = r"\d{1,19}+(?!\w|-[^\W\d])"
#: A whole row of numbers, in which cards are then looked for; it ends before anything else that is looked for.
PATTERNS["cards"] = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{'|'.join(PATTERNS.values())}){_GROUP})*+"
ANY = "|".join(PATTERNS.values())
#: Days from the first of January 1900 among which dates are permuted, to the middle of 2079.
FIRST_DAY, DAYS = "1900-01-01", 65536
#: Days after the twelfth are permuted until another such day comes, and so are the others. A date with the month first
#: then stays one, in whatever format its day is written. More than these tries are never needed.
TRIES = 40
#: Symbols permuted together; longer values are permuted part by part.
PART = 18


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, tweak: Column, key: str) -> Column:
    """Both halves after ``ROUNDS`` rounds: in turn, one half is shifted by a keyed hash of the other."""

    def shift(half: Column, number: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, number, half), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def one_round(halves: Column, number: Column) -> Column:
        odd = number % 2 == 1
        new_left = F.when(odd, F.pmod(halves["left"] + shift(halves["right"], number, left_size), left_size)).otherwise(halves["left"])
        new_right = F.when(odd, halves["right"]).otherwise(F.pmod(halves["right"] + shift(halves["left"], number, right_size), right_size))
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _permute_symbols(symbols: Column, base: int, kind: str, key: str) -> Column:
    """A string of digits in ``base`` replaced by another of the same length."""

    def power(n: Column) -> Column:
        return F.pow(F.lit(float(base)), n).cast("long")

    def part(at: Column) -> Column:
        text = F.substr(symbols, at, F.lit(PART))
        half = F.floor(F.length(text) / 2)
        rest = F.length(text) - half

        def value(written: Column) -> Column:
            return F.coalesce(F.conv(written, base, 10).cast("long"), F.lit(0))

        left = F.when(half > 0, value(F.substr(text, F.lit(1), half.cast("int")))).otherwise(F.lit(0))
        right = value(F.substr(text, (half + 1).cast("int"), rest.cast("int")))
        halves = _permute(left, right, power(half), power(rest), F.concat(F.lit(kind), F.length(text), at), key)
        written = F.transform(
            F.array(halves),
            lambda h: F.concat(
                F.when(half > 0, F.lpad(F.lower(F.conv(h["left"].cast("string"), 10, base)), half.cast("int"), F.lit("0"))).otherwise(F.lit("")),
                F.lpad(F.lower(F.conv(h["right"].cast("string"), 10, base)), rest.cast("int"), F.lit("0")),
            ),
        )
        return F.element_at(written, 1)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(symbols), F.lit(1)), F.lit(PART)), part), "")


def _check_digit(body: Column) -> Column:
    """The last digit that makes ``body`` and it pass the checksum of card numbers."""
    digits = F.split(F.reverse(body), "")

    def added(digit: Column, k: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(k % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    return F.pmod(-F.aggregate(F.transform(digits, added), F.lit(0), lambda a, x: a + x), F.lit(10)).cast("string")


def _written_like(old: Column, symbols: Column, kept: str) -> Column:
    """``old`` with its characters outside ``kept`` replaced by ``symbols`` in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, char: Column) -> Column:
        stays = char.rlike(kept)
        return F.struct(
            F.concat(done["text"], F.when(stays, char).otherwise(F.substr(symbols, done["next"], F.lit(1)))).alias("text"),
            (done["next"] + F.when(stays, 0).otherwise(1)).alias("next"),
        )

    return F.aggregate(F.split(old, ""), start, step, lambda done: done["text"])


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)))


def _parted_at_cards(row: Column) -> Column:
    """A row of numbers cut so that every card number in it is a part of its own.

    Numbers written as cards usually are (in one piece, or in groups of 4-4-4-4, 4-6-5 or 4-6-4 digits)
    come before others that pass the checksum; of these the longest counts.
    """

    def cut(numbers: Column) -> Column:
        def joined(at: Column, n: Column) -> Column:
            return F.array_join(F.slice(numbers, at, n), "")

        def valid(at: Column, n: Column) -> Column:
            return _is_card(F.regexp_replace(joined(at, n), "[ -]", ""))

        def usual(at: Column) -> Column:
            one, three, four = F.lit(1), F.lit(3), F.lit(4)
            return (
                F.when(valid(at, one), one)
                .when(joined(at, four).rlike(r"^[ -]?\d{4}(?:[ -]\d{4}){3}$") & valid(at, four), four)
                .when(joined(at, three).rlike(r"^[ -]?\d{4}[ -]\d{6}[ -]\d{4,5}$") & valid(at, three), three)
                .otherwise(0)
            )

        def parts(usuals: Column) -> Column:
            def longest(at: Column) -> Column:
                most = F.least(F.lit(19), F.size(numbers) - at + 1)
                free = F.filter(F.sequence(most, F.lit(1), F.lit(-1)), lambda n: valid(at, n) & ~F.exists(F.slice(usuals, at, n), lambda u: u > 0))
                return F.coalesce(F.get(free, F.lit(0)), F.lit(1))

            def step(done: Column, at: Column) -> Column:
                size = F.when(F.get(usuals, at - 1) > 0, F.get(usuals, at - 1)).otherwise(longest(at))
                added = _with(size, lambda n: F.struct(F.concat(done["parts"], F.array(joined(at, n))).alias("parts"), (at + n).alias("next")))
                return F.when(at < done["next"], done).otherwise(added)

            start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("next"))
            return F.aggregate(F.sequence(F.lit(1), F.size(numbers)), start, step, lambda done: done["parts"])

        return _with(F.transform(F.sequence(F.lit(1), F.size(numbers)), usual), parts)

    return _with(F.regexp_extract_all(row, F.lit(r"[ -]?\d+"), F.lit(0)), cut)


def _new_day(date: Column, key: str) -> Column:
    """The pseudonym of a day, or NULL if it lies outside the permuted range."""
    first_day = F.lit(FIRST_DAY).cast("date")

    def permuted(day: Column) -> Column:
        halves = _permute(F.floor(day / 256), day % 256, F.lit(DAYS // 256), F.lit(256), F.lit("date"), key)
        return _with(halves, lambda h: (h["left"] * 256 + h["right"]).cast("int"))

    def late(day: Column) -> Column:
        return F.day(F.date_add(first_day, day)) > 12

    def replaced(day: Column) -> Column:
        clear = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), permuted(day), lambda d, _: F.when(late(d) != late(day), permuted(d)).otherwise(d))
        return F.when(day.between(0, DAYS - 1), F.date_add(first_day, clear))

    return _with(F.datediff(date, first_day), replaced)


def _read_date(year: Column, month: Column, day: Column) -> Column:
    century = F.when(F.length(year) == 4, F.lit("")).when(year.cast("int") <= LAST_SHORT_YEAR, F.lit("20")).otherwise(F.lit("19"))
    return F.try_to_date(F.concat_ws("-", F.concat(century, year), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")


def _date(value: Column, key: str) -> Column:
    """The pseudonym of a date, written like it, or the date itself if no such day exists or lies in the permuted range.

    Where the year comes last, the day is taken to come before the month if that gives a date, else after it.
    """

    def write(new: Column, order: Column) -> Column:
        short, sign = value.rlike(r"(?<!\d)\d(?!\d)"), F.regexp_extract(value, "[-/.]", 0)
        year = F.when(value.rlike(r"\d{4}"), F.date_format(new, "yyyy")).otherwise(F.date_format(new, "yy"))
        month, day = (F.when(short, F.date_format(new, c)).otherwise(F.date_format(new, c + c)) for c in "Md")
        return (
            F.when(order == "year", F.concat(year, sign, month, sign, day))
            .when(order == "day", F.concat(day, sign, month, sign, year))
            .otherwise(F.concat(month, sign, day, sign, year))
        )

    parts = F.split(value, "[-/.]")
    day_led = _read_date(parts[2], parts[1], parts[0])
    order = F.when(F.length(parts[0]) == 4, "year").when(day_led.isNotNull(), "day").otherwise("month")
    date = F.when(F.length(parts[0]) == 4, _read_date(parts[0], parts[1], parts[2])).otherwise(F.coalesce(day_led, _read_date(parts[2], parts[0], parts[1])))
    new = F.struct(_new_day(date, key).alias("date"), order.alias("order"))
    return _with(new, lambda n: F.when(n["date"].isNotNull(), write(n["date"], n["order"])).otherwise(value))


def _named_date(value: Column, key: str) -> Column:
    """As :func:`_date` for a date whose month is written out; its name stays in the same language."""
    name = F.regexp_extract(value, _MONTH, 0)
    place = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name)).cast("int") - 1
    day, year = F.regexp_extract(value, r"(?<!\d)\d{1,2}(?!\d)", 0), F.regexp_extract(value, r"\d{4}", 0)

    def write(new: Column) -> Column:
        month = F.get(F.array(*[F.lit(m) for m in MONTHS]), (F.floor(place / 12) * 12 + F.month(new) - 1).cast("int"))
        month = F.when(F.left(name, F.lit(1)) == F.upper(F.left(name, F.lit(1))), F.initcap(month)).otherwise(month)
        numbers = F.regexp_replace(F.regexp_replace(value, F.lit(r"\d{4}"), F.date_format(new, "yyyy")), F.lit(r"(?<!\d)\d{1,2}(?!\d)"), F.date_format(new, "d"))
        return F.when(new.isNull(), value).otherwise(F.regexp_replace(numbers, F.lit(_MONTH), month))

    return _with(_new_day(_read_date(year, (place % 12 + 1).cast("string"), day), key), write)


def _rest_of_97(written: Column) -> Column:
    """What is left of an account number, letters read as 10 to 35, when it is divided by 97."""

    def step(left: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (left * 10 + code - 48) % 97).otherwise((left * 100 + code - 55) % 97)

    return F.aggregate(F.split(written, ""), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """Another valid account number of the same country, bank code letters and length, if this one is valid."""
    head, tail = F.left(value, F.lit(2)), F.substr(value, F.lit(5))
    digits = F.regexp_replace(tail, "[^0-9]", "")

    def whole(new_tail: Column) -> Column:
        check = F.lit(98) - _rest_of_97(F.concat(F.replace(new_tail, F.lit(" "), F.lit("")), head, F.lit("00")))
        return F.concat(head, F.lpad(check.cast("string"), 2, "0"), new_tail)

    new = _with(_with(_permute_symbols(digits, 10, "account", key), lambda s: _written_like(tail, s, "[^0-9]")), whole)
    valid = _rest_of_97(F.concat(F.replace(tail, F.lit(" "), F.lit("")), F.left(value, F.lit(4)))) == 1
    return F.when(valid, new).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``, or the match itself where it fails its check.

    Card numbers must pass their checksum and keep it; other numbers beside them stay. Dates must exist and lie within the permuted
    range. An e-mail address keeps its domain only if that is one of ``OPEN_DOMAINS`` or belongs to it.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    numbers = _with(_permute_symbols(digits, 10, "number", key), lambda s: _written_like(value, s, "[^0-9]"))

    def card(part: Column) -> Column:
        own = F.regexp_replace(part, "[^0-9]", "")
        body = F.substr(own, F.lit(1), F.length(own) - 1)
        new = _with(_permute_symbols(body, 10, "card", key), lambda s: _written_like(part, F.concat(s, _check_digit(s)), "[^0-9]"))
        return F.when(_is_card(own), new).otherwise(part)

    cards = F.array_join(F.transform(_parted_at_cards(value), card), "")

    def letters(text: Column, kind: str) -> Column:
        own = F.lower(F.regexp_replace(text, "[^A-Za-z0-9]", ""))
        return _with(_permute_symbols(own, 36, kind, key), lambda s: _written_like(text, s, "[^A-Za-z0-9]"))

    domain = F.substring_index(value, "@", -1)
    own_domain = F.regexp_extract(domain, r"^(.*)(\.[^.]*)$", 1)
    is_open = F.lower(domain).rlike(rf"(?:^|\.)(?:{'|'.join(OPEN_DOMAINS).replace('.', '[.]')})$")
    new_domain = F.when(is_open, domain).otherwise(F.concat(letters(F.lower(own_domain), "domain"), F.regexp_extract(domain, r"\.[^.]*$", 0)))
    email = F.concat(letters(F.substring_index(value, "@", 1), "email"), F.lit("@"), new_domain)
    prefix = F.left(value, F.lit(4))
    access = F.concat(prefix, F.when(prefix.startswith("gh"), letters(F.substr(value, F.lit(5)), "access")).otherwise(F.upper(letters(F.substr(value, F.lit(5)), "access"))))
    address6 = _with(_permute_symbols(F.lower(F.replace(value, F.lit(":"), F.lit(""))), 16, "address6", key), lambda s: _written_like(value, s, ":"))
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    size = F.lit(65536)
    address = _with(
        _permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, F.lit("address"), key),
        lambda h: F.concat_ws(".", *[F.shiftright(h[half], bits) % 256 for half in ("left", "right") for bits in (8, 0)]),
    )
    secret = _permute_symbols(F.lower(value), 16, "secret", key)
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), address)
        .when(value.rlike(f"^(?:{_DAY})$"), _date(value, key))
        .when(value.rlike(f"^(?:{_NAMED_DAY})$"), _named_date(value, key))
        .when(value.rlike("^(?:AKIA|ASIA|gh[pousr]_)"), access)
        .when(value.rlike("^[A-Z]{2}"), _account(value, key))
        .when(value.contains(":"), address6)
        .when(value.rlike("^[0-9a-fA-F]{24,}$"), secret)
        .when(value.rlike(r"^\d+(?:[ -]\d+)*$") & ~value.rlike(r"^(?:\d{3}-(?:\d{2}|\d{3})-\d{4}|\d{10})$"), cards)
        .otherwise(numbers)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``_replaced``: how many values were replaced.

    Null texts stay null, and texts without such data stay as they are. The order and number of rows
    don't change. Whole texts are searched.
    """
    has_any = F.col("text").rlike("[0-9]|@")
    found = docs.withColumn("_found", F.when(has_any, F.regexp_extract_all("text", F.lit(f"(?:{ANY})"), F.lit(0))))
    found = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    between = F.split("text", f"(?:{ANY})", -1)
    text = F.when(F.size("_found") > 0, F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(F.col("text"))
    changed = F.zip_with("_found", "_new", lambda a, b: (a != b).cast("int"))
    replaced = F.coalesce(F.aggregate(changed, F.lit(0), lambda a, x: a + x), F.lit(0))
    return found.withColumn("_replaced", replaced).withColumn("text", text).drop("_found", "_new")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, under the session's key; fails if none is set."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise RuntimeError(f"{KEY_SETTING} is not set; without a secret key anyone could undo the pseudonyms")
    return pseudonymize(read_table(spark, folder, "documents"), key).withColumnRenamed("_replaced", "n_replaced")
