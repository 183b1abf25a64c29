"""Replaces personal data in texts by keyed pseudonyms of the same format.

Card, phone, social-security and account numbers, e-mail addresses, IP addresses and
dates are looked for by pattern and validated.  A Feistel network then permutes each
value within its format: equal values get equal pseudonyms in every document, so they
stay linked, and different values never get the same one.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import free_name

KEY_CONF = "spark.fraudscope.pseudonymKey"
#: Rounds of the Feistel network; an even number, so that both halves change equally often.
ROUNDS = 8
#: Candidates of a text that are gone through before their results are put together.
RUN_LENGTH = 200

#: Candidate patterns by kind.  Where several fit at a place, the first one counts.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "date": r"(?<![\d.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-[0-3]\d|[0-3]\d([./])(?:0[1-9]|1[0-2])\1(?:19|20)\d\d)(?![\d-]|[./]\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)",
}

#: Digits of card numbers by the ranges and lengths that card networks use.
CARD_NETWORKS = (
    r"^(?:4(?:\d{12}|\d{15}|\d{18})|3[47]\d{13}|3[0689]\d{12,17}|(?:2[2-7]|35|5\d|6\d|8[12]|97)\d{14,17}|(?:5[06-9]|6\d)\d{11,13})$"
)
#: Length of account numbers by country.
IBAN_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 "
    "GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 "
    "MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 "
    "TN24 TR26 UA29 VA22 VG24 XK20"
)

#: Ranges of code points within which a character keeps its class: first one and how many.
CHARACTER_CLASSES = [
    (ord("0"), 10),
    (ord("A"), 26),
    (ord("a"), 26),
    (ord("À"), 23),
    (ord("Ø"), 7),
    (ord("ß"), 24),
    (ord("ø"), 8),
]


def _keyed(key: Column, turn: Column, *known: Column) -> Column:
    """A keyed digest of 128 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", key, turn.cast("string"), *known), 512)


def _number(digest: Column, at: Column | int, digits: int = 8) -> Column:
    return F.conv(F.substr(digest, F.lit(at) + 1, F.lit(digits)), 16, 10).cast("long")


def _shifted(text: Column, digest: Column) -> Column:
    """Moves each character within its class by what its place in the digest says."""

    def move(char: Column, at: Column) -> Column:
        code = F.ascii(char)
        by = _number(digest, F.pmod(at, F.lit(30)) * 4)
        moved = char
        for first, size in CHARACTER_CLASSES:
            moved = F.when(code.between(first, first + size - 1), F.char(F.pmod(code - first + by, F.lit(size)) + first)).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _feistel(left: Column, right: Column, turn) -> Column:
    """Runs the rounds; ``turn(changed, other, round)`` gives a half's new value."""

    def step(halves: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 0, F.struct(turn(halves["l"], halves["r"], i).alias("l"), halves["r"].alias("r"))
        ).otherwise(F.struct(halves["l"].alias("l"), turn(halves["r"], halves["l"], i).alias("r")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("l"), right.alias("r")), step)


def permute_text(text: Column, key: Column) -> Column:
    """A permutation of all strings with the same classes of characters at the same places."""
    half = (F.length(text) / 2).cast("int")
    halves = _feistel(
        F.substr(text, F.lit(1), half),
        F.substr(text, half + 1, F.length(text)),
        lambda changed, other, i: _shifted(changed, _keyed(key, i, other)),
    )
    return F.transform(F.array(halves), lambda h: F.concat(h["l"], h["r"]))[0]


def permute_number(number: Column, left_size: int, right_size: int, key: Column) -> Column:
    """A permutation of 0 up to left_size * right_size - 1."""

    def turn(changed: Column, other: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, F.lit(left_size)).otherwise(F.lit(right_size))
        return F.pmod(changed + _number(_keyed(key, i, other.cast("string")), 0), size.cast("long"))

    whole = number.cast("long")
    halves = _feistel(F.floor(whole / right_size).cast("long"), F.pmod(whole, F.lit(right_size).cast("long")), turn)
    return F.transform(F.array(halves), lambda h: h["l"] * right_size + h["r"])[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: Column) -> Column:
    """Permutes all digits but the last, which then makes the number pass the Luhn check again."""
    body = permute_text(F.substr(value, F.lit(1), F.length(value) - 1), key)
    return F.transform(
        F.array(body),
        lambda b: F.concat(b, F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(_digits(b), d)))[0]),
    )[0]


def _ip(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.")
    number = sum((parts[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)), parts[0].cast("long") * 256**3)
    octets = F.transform(
        F.array(permute_number(number, 2**16, 2**16, key)),
        lambda n: F.concat_ws(".", *(F.pmod(F.shiftright(n, 8 * (3 - i)), F.lit(256)).cast("string") for i in range(4))),
    )
    return octets[0]


def _as_date(value: Column) -> Column:
    """The date, or null if the calendar has no such day."""
    german = F.regexp_replace(value, r"^(\d\d)[./](\d\d)[./](\d{4})$", "$3-$2-$1")
    return F.try_to_date(german, "yyyy-MM-dd")


def _date(value: Column, key: Column) -> Column:
    """Permutes the days of the value's century, whose number has two factors of middling size."""
    day = _as_date(value)

    def within(first: str, left_size: int, right_size: int) -> Column:
        start = F.lit(first).cast("date")
        return F.date_add(start, permute_number(F.datediff(day, start), left_size, right_size, key).cast("int"))

    moved = F.when(F.year(day) < 2000, within("1900-01-01", 92, 397)).otherwise(within("2000-01-01", 75, 487))
    style = F.when(value.contains("."), F.date_format(moved, "dd.MM.yyyy")).when(value.contains("/"), F.date_format(moved, "dd/MM/yyyy"))
    return style.otherwise(F.date_format(moved, "yyyy-MM-dd"))


def _iban_valid(value: Column) -> Column:
    """Whether the remainder of the rearranged number by 97 is 1."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5), F.length(plain)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _after(value: Column, fixed: str, key: Column) -> Column:
    """Keeps what the pattern ``fixed`` takes from the start, such as a country code."""
    start = F.regexp_extract(value, fixed, 0)
    return F.concat(start, permute_text(F.substr(value, F.length(start) + 1, F.length(value)), key))


def _is(kind: str, value: Column) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _forms(value: Column, least: int) -> Column:
    """The value and its beginnings that end before a separator, longest first."""
    sizes = F.when(F.length(value) >= least, F.sequence(F.length(value), F.lit(least), F.lit(-1)))
    ends = F.filter(sizes, lambda n: F.substr(value, n + 1, F.lit(1)).isin("", " ", "-", ".", "/"))
    return F.transform(ends, lambda n: F.substr(value, F.lit(1), n))


def _first(forms: Column, fits) -> Column:
    return F.get(F.filter(forms, fits), F.lit(0))


def _network_card(value: Column) -> Column:
    """The longest form that is a number of a card network; null if none is."""
    return _first(_forms(value, 13), lambda form: _is("card", form) & _digits(form).rlike(CARD_NETWORKS) & _luhn(form))


def _iban_form(value: Column) -> Column:
    """The valid form of the length usual in its country, or else the longest valid one."""

    def usual(form: Column) -> Column:
        return F.lit(IBAN_LENGTHS).contains(F.concat(F.substr(form, F.lit(1), F.lit(2)), F.length(F.replace(form, F.lit(" "))).cast("string")))

    valid = F.filter(_forms(value, 12), lambda form: _is("iban", form) & _iban_valid(form))
    return _let(valid, lambda forms: F.coalesce(_first(forms, usual), F.get(forms, F.lit(0))))


def _phone_form(value: Column) -> Column:
    """The longest form with 8 to 15 digits, but rather one that leaves a value behind it whole."""

    def before_another(form: Column) -> Column:
        rest = F.substr(value, F.length(form) + 2, F.length(value))
        other = rest.rlike(f"^(?:{PATTERNS['date']}|{PATTERNS['ssn']}|{PATTERNS['ip']})") | _network_card(F.regexp_extract(rest, r"^\d(?:[ -]?\d){12,18}", 0)).isNotNull()
        return (F.substr(value, F.length(form) + 1, F.lit(1)) == " ") & other

    valid = F.filter(_forms(value, 8), lambda form: F.length(_digits(form)).between(8, 15) & _is("phone", form))
    return _let(valid, lambda forms: F.when(F.size(forms) > 1, F.coalesce(_first(forms, before_another), forms[0])).otherwise(F.get(forms, F.lit(0))))


def _accepted(value: Column) -> Column:
    """Sizes of the valid value that a candidate begins with, 0 if there is none.

    ``any`` is for a candidate that stands by itself.  ``strict`` is for one within a run of
    digits that gave no value so far: there, many beginnings are tried, and a check digit
    alone would be right too often by chance.
    """
    strict = (
        F.when(_is("email", value) | _is("ip", value), value)
        .when(_is("date", value), F.when(_as_date(value).isNotNull(), value))
        .when(value.rlike("^[A-Z]"), _iban_form(value))
        .when(_is("ssn", value), value)
        .when(value.rlike(r"^[+(]"), _phone_form(value))
        .otherwise(_network_card(value))
    )
    whole_card = F.when(_is("card", value) & ~_is("date", value) & ~_is("ssn", value) & _luhn(value), value)
    size = lambda form: F.coalesce(F.length(form), F.lit(0))
    return _let(strict, lambda form: F.struct(size(F.coalesce(form, whole_card)).alias("any"), size(form).alias("strict")))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one valid value."""
    return (
        F.when(_is("email", value), F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(_is("ip", value), _ip(value, key))
        .when(_is("date", value), _date(value, key))
        .when(_is("iban", value), _after(value, "^.{4}", key))
        .when(_is("ssn", value), permute_text(value, key))
        .when(_is("phone", value), _after(value, r"^(?:\+\d{1,3}(?!\d))?", key))
        .when(_is("card", value), _card(value, key))
    )


def _chosen(candidates: Column) -> Column:
    """For each candidate, in order, the size of the value accepted there and how much of its text accepted values cover.

    Accepted values don't overlap: a candidate that begins within one is passed over.
    """

    def step(state: Column, one: Column) -> Column:
        size = F.length(one["text"])
        taken = F.when(state["left"] > 0, F.lit(0)).when(state["tried"] > 0, one["accepted"]["strict"]).otherwise(one["accepted"]["any"])

        def after(n: Column) -> Column:
            open_ = F.greatest(n, state["left"])
            tried = F.when(open_ > 0, state["tried"]).otherwise(F.greatest(state["tried"], F.length(one["value"])))
            return F.struct(
                F.concat(state["chosen"], F.array(F.struct(n.alias("size"), F.least(open_, size).alias("covered")))).alias("chosen"),
                F.greatest(open_ - size, F.lit(0)).alias("left"),
                F.greatest(tried - size, F.lit(0)).alias("tried"),
            )

        return _let(taken, after)

    # Each step copies the choices so far, so they are gathered by run: a text with many
    # candidates would take time by their square otherwise.
    none = F.array().cast("array<struct<size:int,covered:int>>")

    def next_run(state: Column, run: Column) -> Column:
        start = F.struct(none.alias("chosen"), state["left"].alias("left"), state["tried"].alias("tried"))
        return _let(
            F.aggregate(run, start, step),
            lambda done: F.struct(F.concat(state["runs"], F.array(done["chosen"])).alias("runs"), done["left"].alias("left"), done["tried"].alias("tried")),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(candidates), F.lit(1)), F.lit(RUN_LENGTH))
    runs = F.transform(starts, lambda first: F.slice(candidates, first, F.lit(RUN_LENGTH)))
    start = F.struct(F.array().cast("array<array<struct<size:int,covered:int>>>").alias("runs"), F.lit(0).alias("left"), F.lit(0).alias("tried"))
    return F.aggregate(runs, start, next_run, lambda state: F.flatten(state["runs"]))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``, and n_replaced, the number of values replaced.

    Where more digits or capitals follow a value, its end is found by validation, and the
    search goes on behind it.

    Whoever knows the key can link values to their pseudonyms, so keep it secret.  Other
    columns stay as they are, except that a column n_replaced would be replaced.  A null
    text stays null with nothing replaced, and a text without valid values is unchanged.
    """
    # What follows a phone number is needed to tell where it ends.  A card number in the usual
    # groups may have any number of digits behind it.
    patterns = PATTERNS | {
        "phone": rf"(?:{PATTERNS['phone']})(?:[ ./-]?\d){{0,24}}",
        "card": rf"{PATTERNS['card']}|(?<![\w.-])[2-6]\d{{3}}(?:-\d{{4}}){{3}}(?=-\d)",
    }
    anything = "|".join(f"(?:{pattern})" for pattern in patterns.values()).replace(r"\1", r"[./]")
    # Matches are empty, so that candidates may overlap; only e-mail addresses are passed as a whole.
    place = f"(?=({anything}))(?:{PATTERNS['email']})?"
    secret = F.lit(key)
    found, parts, chosen = (free_name(documents, name) for name in ("found", "parts", "chosen"))
    # Most texts have no candidate, and the costly expressions are for the others alone.
    values = F.when(F.col("text").rlike(r"[@\d]"), F.regexp_extract_all("text", F.lit(place), F.lit(1)))
    rows = documents.withColumn(found, F.coalesce(values, F.array().cast("array<string>")))
    # An empty match at the very start would not split the text, so a line break goes before it.
    rows = rows.withColumn(parts, F.when(F.size(found) > 0, F.split(F.concat(F.lit("\n"), "text"), place)))

    def candidate(value: Column, behind: Column) -> Column:
        text = F.when(value.contains("@"), F.concat(value, behind)).otherwise(behind)
        return F.struct(value.alias("value"), text.alias("text"), _accepted(value).alias("accepted"))

    rows = rows.withColumn(found, F.zip_with(found, F.slice(parts, 2, F.size(found)), candidate))
    rows = rows.withColumn(chosen, _chosen(F.col(found)))

    def replaced(one: Column, choice: Column) -> Column:
        value = F.substr(one["value"], F.lit(1), choice["size"])
        rest = F.substr(one["text"], choice["covered"] + 1, F.length(one["text"]))
        return F.when(choice["size"] > 0, F.concat(pseudonym(value, secret), rest)).otherwise(rest)

    joined = F.concat(F.substr(F.col(parts)[0], F.lit(2)), F.array_join(F.zip_with(found, chosen, replaced), ""))
    changed = F.coalesce(F.size(F.filter(chosen, lambda choice: choice["size"] > 0)), F.lit(0))
    return (
        rows.withColumn("n_replaced", F.when(F.col(parts).isNull(), F.lit(0)).otherwise(changed))
        .withColumn("text", F.when(F.col("n_replaced") > 0, joined).otherwise(F.col("text")))
        .drop(found, parts, chosen)
    )


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.fraudscope.pseudonymKey``.

    If it is unset, a random one is drawn for the session, and later sessions give other pseudonyms.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return key


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymise(documents, session_key(spark)).select("doc_id", "text", "n_replaced")
