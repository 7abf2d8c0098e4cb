"""Replace personal data in texts by format-preserving pseudonyms.

Card numbers, bank accounts (IBAN), social security numbers, phone numbers, IP
addresses, dates, mail addresses and access tokens are found by shape and checked
(cards and accounts by their check digits, dates by the calendar).  A keyed Feistel network then permutes each within its own
format: equal values get equal pseudonyms in every document, different values
different ones, and a pseudonym passes the check its value passed.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting with the secret key; the same key gives the same pseudonyms.
KEY_SETTING = "spark.tidemesh.pseudonymKey"

#: Rounds of the network; even, so that both halves end where they began.
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAIL = r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.)+[A-Za-z]{2,24}"
_TOKEN = (
    r"(?:[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Pp]assword|PASSWORD|[Aa]pi[_-]?[Kk]ey|API_KEY)"
    r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?[A-Za-z0-9_+/-]{16,}+"
)
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_DATE = (
    r"(?:\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?!\d)"
)
# Area 001 to 899 but 666, group 01 to 99, serial number 0001 to 9999.
_SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
_ACCOUNT = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
_PHONE = (
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{2,4} \d{3,4} \d{3,4})(?!\d)"
)
_CARD = (
    r"(?:\d{13,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})"
    r"(?![A-Za-z0-9])"
)
#: Everything that may be personal; each value begins where no letter or digit precedes.
PERSONAL = (
    rf"(?<![A-Za-z0-9._%+-])(?=[A-Za-z0-9._%+-]){_MAIL}"
    rf"|(?=[\d+(])(?<![A-Za-z0-9])(?:(?<!\d\.){_ADDRESS}|{_DATE}|{_SOCIAL}|{_CARD}|{_PHONE})"
    rf"|(?=[A-Z])(?<![A-Za-z0-9]){_ACCOUNT}"
    rf"|(?=[TtSsPpAa])(?<![A-Za-z0-9]){_TOKEN}"
)

# Dates from 1900 to 2099: 73,049 days are 17 x 4,297, the sizes of the two halves.
_FIRST_DAY, _DAY_HALVES = "1900-01-01", (17, 4297)
# 898 areas with 99 groups each, and the serial numbers of a group.
_SOCIAL_HALVES = (898 * 99, 9999)


def _digest(key: str, kind: str, round_: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), round_.cast("string"), half.cast("string")), 512)


def _number_from(digest: Column, start: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("bigint")


def permute_number(value: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Keyed permutation of the integers from 0 up to the product of both sizes."""
    upper, lower = sizes
    start = F.struct(
        F.floor(value / lower).cast("bigint").alias("left"), F.pmod(value, F.lit(lower)).cast("bigint").alias("right")
    )

    def turn(halves: Column, round_: Column) -> Column:
        size = F.when(round_ % 2 == 1, F.lit(upper)).otherwise(F.lit(lower))
        added = _number_from(_digest(key, kind, round_, halves["right"]), 1, 15)
        return F.struct(
            halves["right"].alias("left"), F.pmod(halves["left"] + added, size).cast("bigint").alias("right")
        )

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, turn, lambda halves: halves["left"] * lower + halves["right"])


def permute_text(value: Column, key: str, kind: str, letters: Column | int = 26) -> Column:
    """Keyed permutation of the texts of one form.

    Digits stay digits, small and capital letters stay what they are (within the
    first ``letters`` of the alphabet), every other character stays as it is.
    """

    def shifted(half: Column, other: Column, round_: Column) -> Column:
        def character(c: Column, place: Column) -> Column:
            step = _number_from(_digest(key, kind, round_, other), place % 32 * 4 + 1, 4)

            def within(first: str, size: Column | int) -> Column:
                return F.char((F.ascii(c) - ord(first) + step) % size + ord(first))

            return (
                F.when(c.between("0", "9"), within("0", 10))
                .when(c.between("a", "z"), within("a", letters))
                .when(c.between("A", "Z"), within("A", letters))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(half, ""), character), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substring(value, F.lit(1), middle).alias("left"),
        F.substring(value, middle + 1, F.length(value)).alias("right"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda halves, round_: F.struct(
            halves["right"].alias("left"), shifted(halves["left"], halves["right"], round_).alias("right")
        ),
        lambda halves: F.concat(halves["left"], halves["right"]),
    )


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def with_digits(form: Column, digits: Column) -> Column:
    """The form with its digits replaced, in order, by the given ones."""

    def character(c: Column, place: Column) -> Column:
        rank = F.length(digits_of(F.substring(form, F.lit(1), place + 1)))
        return F.when(c.between("0", "9"), F.substring(digits, rank, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(form, ""), character), "")


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that completes a number."""

    def worth(c: Column, place: Column) -> Column:
        digit = F.greatest(F.ascii(c) - 48, F.lit(0))
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), worth), F.lit(0), lambda s, x: s + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = digits_of(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    # The permuted payload is bound to a name, since its check digit needs it again.
    renewed = F.transform(F.array(permute_text(payload, key, "card")), lambda p: F.concat(p, check_digit(p)))[0]
    return F.when(F.right(digits, F.lit(1)) == check_digit(payload), with_digits(value, renewed)).otherwise(value)


def account_remainder(number: Column) -> Column:
    """Remainder by 97 of an account number, whose letters count as 10 to 35."""

    def append(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.split(number, ""), F.lit(0), append)


def _account(value: Column, key: str) -> Column:
    number = F.replace(value, F.lit(" "))
    country, own = F.substring(number, 1, 2), F.substring(number, F.lit(5), F.length(number))

    def completed(new: Column) -> Column:
        check = 98 - account_remainder(F.concat(new, country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)

    renewed = F.transform(F.array(permute_text(own, key, "account")), completed)[0]
    grouped = F.when(value.contains(" "), F.regexp_replace(renewed, "(.{4})(?=.)", "$1 ")).otherwise(renewed)
    valid = account_remainder(F.concat(own, F.substring(number, 1, 4))) == 1
    return F.when(valid, grouped).otherwise(value)


def _social(value: Column, key: str) -> Column:
    area, group, serial = [F.substring(value, at, width).cast("bigint") for at, width in ((1, 3), (5, 2), (8, 4))]
    place = area - F.when(area > 666, 2).otherwise(1)
    number = (place * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        new = F.floor(n / (99 * 9999))
        parts = (new + F.when(new >= 665, 2).otherwise(1), 3), (F.floor(n / 9999) % 99 + 1, 2), (n % 9999 + 1, 4)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), width, "0") for part, width in parts])

    return F.transform(F.array(permute_number(number, _SOCIAL_HALVES, key, "social")), written)[0]


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, with_digits(rest, permute_text(digits_of(rest), key, "phone")))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(
        F.split(value, r"\."), F.lit(0).cast("bigint"), lambda s, octet: s * 256 + octet.cast("bigint")
    )
    octets = F.transform(
        F.array(permute_number(number, (65536, 65536), key, "address")),
        lambda n: F.concat_ws(".", *[F.shiftright(n, 8 * k).bitwiseAND(255).cast("string") for k in (3, 2, 1, 0)]),
    )
    return octets[0]


def _date(value: Column, key: str) -> Column:
    sign = F.regexp_extract(value, r"\D", 0)
    part = F.split(value, r"\D")
    forms = {  # places of year, month and day
        "year": (0, 1, 2),
        "day": (2, 1, 0),
        "month": (2, 0, 1),
    }
    day = {name: F.concat_ws("-", *[part[k] for k in places]).try_cast("date") for name, places in forms.items()}

    def renewed(name: str) -> Column:
        since = F.date_diff(day[name], F.lit(_FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(since, _DAY_HALVES, key, "date").cast("int"))
        first, second, third = (forms[name].index(place) for place in range(3))
        return F.transform(
            F.array(F.split(new.cast("string"), "-")),
            lambda ymd: F.concat(ymd[first], sign, ymd[second], sign, ymd[third]),
        )[0]

    def known(name: str) -> Column:
        return F.year(day[name]).between(1900, 2099)

    year_first = value.rlike(r"^\d{4}")
    new = (
        F.when(year_first & known("year"), renewed("year"))
        .when(~year_first & known("day"), renewed("day"))
        .when(~year_first & known("month"), renewed("month"))
    )
    # A day or month of one digit shows that the form has no leading zeros.
    short = value.rlike(r"(?<!\d)\d(?!\d)")
    return F.coalesce(F.when(short, F.regexp_replace(new, r"(?<!\d)0", "")).otherwise(new), value)


def _mail(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_text(name, key, "mail"), F.substring(value, F.length(name) + 1, F.length(value)))


def _token(value: Column, key: str) -> Column:
    token = F.regexp_extract(value, r"[A-Za-z0-9_+/-]+$", 0)
    letters = F.when(token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)
    before = F.substring(value, F.lit(1), F.length(value) - F.length(token))
    return F.concat(before, permute_text(token, key, "token", letters))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value found by ``PERSONAL``; values that fail their check stay."""
    return (
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike(f"^{_ACCOUNT}$"), _account(value, key))
        .when(value.rlike("^[A-Za-z]"), _token(value, key))
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{_DATE}$"), _date(value, key))
        .when(value.rlike(f"^{_SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{_CARD}$"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``, and ``replaced``, their number.

    All other columns stay.  Null texts stay null with 0 replaced; texts without
    personal data stay as they are.  Equal rows give equal results.  Slashed
    dates are read day first and, where the calendar has no such day, month
    first.  Of phone and account numbers the country code stays, of mail addresses
    the domain.  The key stands in the query plan, so plans and event logs of the
    job are as secret as the key.
    """
    text = F.col("text")
    # One array per step, so that each is worked out once and no column can clash.
    found = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))),
        lambda old: F.struct(
            F.when(F.size(old) == 0, F.array(text)).otherwise(F.split(text, PERSONAL, -1)).alias("between"),
            old.alias("old"),
            F.transform(old, lambda v: pseudonym(v, key)).alias("new"),
        ),
    )
    result = F.transform(
        found,
        lambda p: F.struct(
            F.array_join(
                F.flatten(
                    F.zip_with(p["between"], p["new"], lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))
                ),
                "",
            ).alias("text"),
            F.size(F.filter(F.zip_with(p["old"], p["new"], lambda a, b: a != b), lambda x: x)).alias("replaced"),
        ),
    )[0]
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "replaced")])
    return docs.select(others.alias("others"), F.when(text.isNotNull(), result).alias("result")).select(
        "others.*", F.col("result.text").alias("text"), F.coalesce("result.replaced", F.lit(0)).alias("replaced")
    )


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table under pseudonyms: doc_id, text, replaced.

    The key is the session's ``spark.tidemesh.pseudonymKey``; without one, each
    run draws its own, and values stay linked within the run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return with_pseudonyms(docs.select("doc_id", "text"), key)
