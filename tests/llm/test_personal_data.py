"""Pseudonyms keep formats, checks and links; the sample data are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from tidemesh.llm import pseudonyms

CARD, MAIL, PHONE, ADDRESS = "4111 1111 1111 1111", "jo.Doe7@mail.example.com", "+1 (212) 555-0147", "10.0.203.7"
TOKEN = 'token = "0123456789abcdef0123456789abcdef"'


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def form(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def renewed(spark):
    def run(texts, key="k"):
        docs = spark.createDataFrame(
            [(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id bigint, text string, replaced string, result string"
        )
        rows = pseudonyms.with_pseudonyms(docs, key).orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == list(range(len(texts)))
        return [(r.text, r.replaced) for r in rows]

    return run


def test_formats_and_checks_are_kept(renewed):
    values = [CARD, "5500005555555559", MAIL, PHONE, "212-555-0147", TOKEN]
    for old, (new, replaced) in zip(values, renewed(values), strict=True):
        assert new != old and replaced == 1 and form(new) == form(old)
        assert luhn(new) or old not in values[:2]
    (address, _), = renewed([ADDRESS])
    assert address != ADDRESS and all(0 <= int(part) <= 255 for part in address.split("."))
    dates = {"2024-02-29": "%Y-%m-%d", "1999/12/31": "%Y/%m/%d", "31.01.1980": "%d.%m.%Y", "12/25/2001": "%m/%d/%Y"}
    for (old, pattern), (new, _) in zip(dates.items(), renewed(list(dates)), strict=True):
        assert new != old and 1900 <= dt.datetime.strptime(new, pattern).year <= 2099


def test_equal_values_stay_linked_across_documents_and_layouts(renewed):
    (a, n), (b, _), (c, _), (d, _) = renewed(
        [f"{MAIL}, {CARD}.", f"see {CARD.replace(' ', '')} and {MAIL}", "call +1 (212) 555-0147", "(212) 555-0147!"]
    )
    assert n == 2 and a.split(", ")[0] == b.split(" and ")[1]
    assert re.sub(r"\D", "", a.split(", ")[1]) == re.sub(r"\D", "", b.split(" and ")[0])
    assert c.endswith(d.rstrip("!"))
    assert renewed([CARD], "another key")[0] != renewed([CARD])[0]


def test_other_texts_stay(renewed):
    texts = [
        None, "", " \n", "4111 1111 1111 1112", "2023-02-30", "1.2.3", "1.2.3.4.5", "300.1.1.1", "room 12, 1000 words",
        "a@b", "$& \\1 ### ü", "x" * 200_000, "1850-01-01", "deadbeef" * 5,
    ]
    assert renewed(texts) == [(t, 0) for t in texts]


def test_values_at_both_ends_and_side_by_side(renewed):
    (text, replaced), = renewed([f"{ADDRESS} {ADDRESS}\n{CARD} 5500005555555559 12 {MAIL}"])
    first, second = text.split("\n")[0].split(" ")
    assert replaced == 5 and first == second and " 12 " in text


def remainder(account):
    number = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97


def test_accounts_keep_country_layout_and_check(renewed):
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    got = renewed(accounts)
    for old, (new, replaced) in zip(accounts, got, strict=True):
        assert new != old and replaced == 1 and form(new) == form(old) and new[:2] == old[:2]
        assert remainder(new) == 1
    assert got[0][0] == got[1][0].replace(" ", "")
    assert renewed(["DE88370400440532013000"]) == [("DE88370400440532013000", 0)]


def test_social_security_numbers_stay_valid_and_distinct(renewed):
    parts = itertools.product((1, 123, 665, 667, 899), (1, 99), (1, 9999))
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area, group, serial in parts]
    got = [new for new, _ in renewed(numbers)]
    assert len(set(got)) == len(numbers) and not set(got) & set(numbers)
    for new in got:
        assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new)
    invalid = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567", "123-45-0000"]
    assert renewed(invalid) == [(n, 0) for n in invalid]


def test_dates_without_leading_zeros_and_national_phones(renewed):
    (short, _), (padded, _), (dotted, _), (phone, _) = renewed(["7/3/2021", "07/03/2021", "7.3.2021", "020 7946 0958"])
    assert short == "/".join(str(int(part)) for part in padded.split("/")) != "7/3/2021"
    assert dotted.split(".") == short.split("/")
    assert form(phone) == "999 9999 9999" and phone != "020 7946 0958"


def test_number_permutation_loses_nothing(spark):
    new = pseudonyms.permute_number(F.col("id"), (17, 43), "k", "test")
    assert sorted(r[0] for r in spark.range(17 * 43).select(new).collect()) == list(range(17 * 43))


def test_text_permutation_loses_nothing(spark):
    new = pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "test")
    assert {r[0] for r in spark.range(1000).select(new).collect()} == {f"{k:03}" for k in range(1000)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pseudonyms.with_pseudonyms(docs, "k").count() == 0
