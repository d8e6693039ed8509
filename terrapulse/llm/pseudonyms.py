"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's checks are replaced by others of
the same format, chosen by a keyed Feistel permutation. Equal values get equal
pseudonyms in every document, however they are spaced; different values get
different ones. Everything is a Column expression within a document's row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may be personal data; each match is checked before it is replaced.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![/-]?\d)"
PHONE = r"(?<!\w)(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)"
ID_NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Cards in one piece or in the groups they are printed in; other digits may stand beside them.
PRINTED_CARD = (
    r"(?<!\d)(?<!(?:^|\D)-)(?:\d{13,19}|\d{6}[ -]\d{13}"
    rf"|\d{{4}}[ -](?:\d{{4}}[ -]\d{{4}}[ -]\d{{4}}(?:[ -](?!{PHONE}|{ID_NUMBER})\d{{3}}(?!\d))?"
    r"|\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{4}[ -]\d{5}|\d{3}[ -]\d{3}[ -]\d{3}))(?!\d)"
)
#: Cards spaced in any other way, if no further digits and no other format are in the row of digits.
SPACED_CARD = (
    r"(?<![\d-])(?<!\d )(?=\d(?:[ -]?\d){12,18}(?![ -]?\d))"
    rf"(?!(?:\d+[ -])+(?:{ADDRESS}|{DATE}|{PHONE}|{ID_NUMBER}|{PRINTED_CARD}))\d(?:[ -]?\d){{12,18}}"
)
CARD = f"{PRINTED_CARD}|{SPACED_CARD}"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|\b(?i:password|passwd|token|secret|api_?key)\b\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}"
PERSONAL = "|".join((SECRET, EMAIL, ADDRESS, DATE, PHONE, ID_NUMBER, CARD))

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: to 2099-12-31


def feistel(left: Column, right: Column, sides: tuple, key: str, rounds: int = 8) -> tuple[Column, Column]:
    """A keyed permutation of all pairs below ``sides`` (ints or Columns).

    In turn, each half is shifted by a digest of the other. ``rounds`` is even."""
    a, b = (F.lit(x).cast("long") if isinstance(x, int) else x for x in sides)

    def digest(turn: Column, value: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), turn.cast("string"), value.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")

    def turn(pair: Column, n: Column) -> Column:
        return F.when(n % 2 == 1, F.struct(F.pmod(pair["l"] + F.pmod(digest(n, pair["r"]), a), a).alias("l"), pair["r"].alias("r"))).otherwise(
            F.struct(pair["l"].alias("l"), F.pmod(pair["r"] + F.pmod(digest(n, pair["l"]), b), b).alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, turn)
    return done["l"], done["r"]


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _dressed(signs: Column, original: Column, kept: str = "0-9") -> Column:
    """``signs`` written over the characters of ``original`` in ``kept``."""
    def at(i: Column) -> Column:
        here = F.substr(original, i, F.lit(1))
        nth = F.length(F.regexp_replace(F.substr(original, F.lit(1), i), f"[^{kept}]", ""))
        return F.when(here.rlike(f"[{kept}]"), F.substr(signs, nth, F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(original)), at), "")


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a digit string; 0 modulo 10 if it is valid."""
    def weighed(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * (1 + (F.length(digits) - at) % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(
        places, F.lit(0), lambda total, i: total + weighed(F.substr(digits, i, F.lit(1)), i)
    )


def card_pseudonym(text: Column, key: str) -> Column:
    """Card numbers that pass the Luhn check: the first digit stays, the check
    digit follows from the rest. Three digits after four groups of four are a
    security code, which stays, if the card is valid without them."""
    def changed(d: Column) -> Column:
        n = F.length(d) - 2
        low = F.floor(n / 2).cast("int")
        high = n - low
        a, b = feistel(
            F.substr(d, F.lit(2), high), F.substr(d, high + 2, low),
            (F.pow(F.lit(10), high).cast("long"), F.pow(F.lit(10), low).cast("long")), f"{key}:card",
        )
        body = F.concat(F.substr(d, F.lit(1), F.lit(1)), F.lpad(a.cast("string"), high, "0"), F.lpad(b.cast("string"), low, "0"))
        return _with(body, lambda x: F.concat(x, F.pmod(-luhn_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))

    def valid(card: Column) -> Column:
        return luhn_sum(_digits(card)) % 10 == 0

    def replaced(card: Column) -> Column:
        return _with(_digits(card), lambda d: _dressed(_with(d, changed), card))

    groups = F.substring(text, 1, 19)
    coded = text.rlike(r"^(?:\d{4}[ -]){4}\d{3}$") & valid(groups)
    return F.when(coded, F.concat(replaced(groups), F.substring(text, 20, 4))).when(valid(text), replaced(text)).otherwise(text)


def phone_pseudonym(text: Column, key: str) -> Column:
    """North American numbers: area codes and exchanges from 200 stay so."""
    def changed(d: Column) -> Column:
        code = F.substr(d, F.lit(1), F.length(d) - 10)
        area, rest = F.substring(d, -10, 3).cast("long") - 200, F.substring(d, -7, 7).cast("long") - 2_000_000
        a, b = feistel(area, rest, (800, 8_000_000), f"{key}:phone")
        return F.when((area >= 0) & (rest >= 0), F.concat(code, (a + 200).cast("string"), (b + 2_000_000).cast("string"))).otherwise(d)

    return _with(_digits(text), lambda d: _dressed(_with(d, changed), text))


def id_pseudonym(text: Column, key: str) -> Column:
    """Nine-digit identity numbers, 3-2-4."""
    d = _digits(text)
    a, b = feistel(F.substring(d, 1, 5), F.substring(d, 6, 4), (100_000, 10_000), f"{key}:id")
    return _dressed(F.concat(F.lpad(a.cast("string"), 5, "0"), F.lpad(b.cast("string"), 4, "0")), text)


def address_pseudonym(text: Column, key: str) -> Column:
    """IPv4 addresses with four parts up to 255."""
    part = F.transform(F.split(text, r"\."), lambda x: x.cast("long"))
    a, b = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), f"{key}:address")
    valid = F.forall(part, lambda x: x < 256)
    return F.when(valid, F.concat_ws(".", F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)).otherwise(text)


def date_pseudonym(text: Column, key: str) -> Column:
    """Real days from 1900 to 2099, year first or day first; month first if
    the text is no day otherwise.

    Days after the twelfth are permuted among themselves. So what was month
    first can't be read day first afterwards, and a day gets the same
    pseudonym in every notation."""
    start = F.lit(FIRST_DAY).cast("date")

    def part(at: int, n: int = 2) -> Column:
        return F.substring(text, at, n)

    def permuted(n: Column) -> Column:
        a, b = feistel(F.floor(n / DAYS[1]), F.pmod(n, F.lit(DAYS[1])), DAYS, f"{key}:date")
        return a * DAYS[1] + b

    def late(n: Column) -> Column:
        return F.dayofmonth(F.date_add(start, n.cast("int"))) > 12

    def changed(n: Column) -> Column:
        # Two or three steps on average; a hundred don't suffice once in 10^20 times.
        steps = F.sequence(F.lit(1), F.lit(100))
        return F.aggregate(steps, permuted(n), lambda new, _: F.when(late(new) != late(n), permuted(new)).otherwise(new))

    iso, sign = text.rlike("^[0-9]{4}-"), part(3, 1)
    usual = F.try_to_date(F.when(iso, text).otherwise(F.concat_ws("-", part(7, 4), part(4), part(1))), "yyyy-MM-dd")
    month_first = F.try_to_date(F.concat_ws("-", part(7, 4), part(1), part(4)), "yyyy-MM-dd")
    number = F.datediff(F.when(usual.isNull() & ~iso, month_first).otherwise(usual), start).cast("long")

    def shown(new: Column) -> Column:
        year, month, day = (F.date_format(F.date_add(start, new.cast("int")), x) for x in ("yyyy", "MM", "dd"))
        return F.when(iso, F.concat_ws("-", year, month, day)).when(usual.isNull(), F.concat(month, sign, day, sign, year)).otherwise(
            F.concat(day, sign, month, sign, year)
        )

    real = number.between(0, DAYS[0] * DAYS[1] - 1)
    return F.when(real, _with(_with(number, changed), shown)).otherwise(text)


def email_pseudonym(text: Column, key: str) -> Column:
    """The letters and digits before the @, case ignored, are permuted as a
    number in base 36; those of over 24 signs get a digest instead."""
    def changed(signs: Column) -> Column:
        low = F.floor(F.length(signs) / 2).cast("int")
        high = F.length(signs) - low
        sides = [F.conv(F.concat(F.lit("1"), F.repeat(F.lit("0"), n)), 36, 10).cast("long") for n in (high, low)]
        number = [F.conv(F.concat(F.lit("0"), x), 36, 10) for x in (F.substr(signs, F.lit(1), high), F.substr(signs, high + 1, low))]
        a, b = feistel(*number, sides, f"{key}:email")
        short = F.concat(*(F.lpad(F.lower(F.conv(x.cast("string"), 10, 36)), n, "0") for x, n in ((a, high), (b, low))))
        short = F.when(low > 0, short).otherwise(F.substr(short, F.lit(1), high))
        digest = F.substr(F.sha2(F.concat(F.lit(f"{key}:email:"), signs), 256), F.lit(1), F.length(signs))
        return F.when(F.length(signs) <= 24, short).otherwise(digest)

    name = F.lower(F.substring_index(text, "@", 1))
    signs = F.regexp_replace(name, "[^a-z0-9]", "")
    return F.concat(_dressed(_with(signs, changed), name, "a-z0-9"), F.lit("@"), F.substring_index(text, "@", -1))


def secret_pseudonym(text: Column, key: str) -> Column:
    """Passwords and access keys can't be won back: a digest of the same
    length stands in."""
    named = r"^(?:AKIA|[A-Za-z_]+\s*[=:]\s*[\"']?)"
    lead = F.regexp_extract(text, named, 0)

    def digest(value: Column) -> Column:
        signs = F.sha2(F.concat(F.lit(f"{key}:secret:"), value), 256)
        return F.substr(F.repeat(signs, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))

    new = _with(F.regexp_replace(text, named, ""), digest)
    return F.concat(lead, F.when(lead == "AKIA", F.upper(new)).otherwise(new))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; itself if it isn't valid."""
    kinds = (
        (SECRET, secret_pseudonym), (EMAIL, email_pseudonym), (ADDRESS, address_pseudonym), (DATE, date_pseudonym),
        (PHONE, phone_pseudonym), (ID_NUMBER, id_pseudonym), (CARD, card_pseudonym),
    )
    out = match
    for pattern, make in reversed(kinds):
        out = F.when(match.rlike(f"^(?:{pattern})$"), make(match, key)).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text_col`` replaced.

    Covers e-mail names, IPv4 addresses, dates, payment cards, North American
    phone numbers, 3-2-4 identity numbers, and passwords and access keys after
    their names. Texts without any come back unchanged, nulls as null; rows
    and other columns stay as they are. Whoever has ``key`` can undo all but
    digests, so keep it secret.
    """
    text = F.col(f"`{text_col}`")
    matches = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    new = F.transform(matches, lambda m: pseudonym(m, key))
    whole = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@=:]") & text.rlike(PERSONAL), whole).otherwise(text))
