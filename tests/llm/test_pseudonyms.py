"""Tests for pseudonymization. All PII and keys in this module are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from martwright.llm.feistel import FeistelCipher
from martwright.llm.pseudonyms import pseudonymize, replace_values
from martwright.llm.queries import pseudonymized_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_prose,
    table,
)

KEY = b"test key"
VALUES = {
    "Ann.Lee7@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "card",
    "123-45-6789": "ssn",
    "192.0.2.17": "ip_address",
    "1999-12-31": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
    "+1 (212) 555-0187": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymise(text: str, key: bytes = KEY) -> str:
    return replace_values(text, FeistelCipher(key))[0]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    permuted = [FeistelCipher(KEY).permute(value, size, "any") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(value, size, "any")
        for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), VALUES.items())
def test_pseudonymization_preserves_format_and_is_reversible(value, kind):
    def get_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))

    text, spans = replace_values(f"é {value}.", FeistelCipher(KEY))
    assert spans == [(kind, 2, 2 + len(value))]
    assert value not in text and get_format_mask(text) == get_format_mask(f"é {value}.")
    assert text != pseudonymise(f"é {value}.", b"other key")
    assert replace_values(text, FeistelCipher(KEY, inverse=True)) == (
        f"é {value}.",
        spans,
    )


def test_pseudonyms_preserve_validity_of_original_values():
    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(extract_digits(number)[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    assert passes_luhn(pseudonymise("4111 1111 1111 1111")) and not passes_luhn(
        pseudonymise("4111111111111112")
    )
    iban = pseudonymise("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(pseudonymise("255.0.10.199"))
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(400)]
    assert len(
        {date.fromisoformat(pseudonymise(day.isoformat())) for day in days}
    ) == len(days)


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonymise("4111-1111-1111-1111")) == pseudonymise(
        "4111111111111111"
    )
    assert extract_digits(pseudonymise("+1 (212) 555-0187")) == "1" + extract_digits(
        pseudonymise("212.555.0187")
    )
    assert pseudonymise("Ann.Lee@example.com").lower() == pseudonymise(
        "ann.lee@example.com"
    )
    assert datetime.strptime(
        pseudonymise("31.12.1999"), "%d.%m.%Y"
    ) == datetime.fromisoformat(pseudonymise("1999-12-31T00:00"))


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-30",
        "1.2.3.456",
        "1.2.3.4.5",
        "000-12-3456",
        "GB00WEST12345698",
        "1700000000001",
        "2019 2020 2021 2022",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_values(text, FeistelCipher(KEY)) == (text, [])


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("since 2020 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 2020"),
        ("", "BE68 5390 0754 7034", " RENT 2020 12"),
        ("AB12 ", "4111 1111 1111 1111", " 07"),
        ("2019 2020 2021 ", "1999-12-31", ""),
    ],
)
def test_detects_pii_adjacent_to_invalid_candidates(before, value, after):
    assert (
        pseudonymise(before + value + after)
        == before + pseudonymise(value) + after
        != before + value + after
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(1, 50_000)} 192.0.2.17"
    result = collect_sorted_by_id(
        pseudonymize(corpus(spark, [*EDGE_CASE_TEXTS, long_text]), KEY)
    )
    assert [(row.text, row.spans) for row in result[:-1]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert result[-1].spans == [("ip_address", len(long_text) - 10, len(long_text))]
    duplicates = pseudonymize(
        table(spark, [(doc_id, "192.0.2.17", None, None) for doc_id in (1, 1, None)]),
        KEY,
    )
    assert [row.text for row in duplicates.collect()] == [result[-1].text[-10:]] * 3
    assert pseudonymize(corpus(spark, []), KEY).isEmpty()


def test_replaces_only_pii_in_sample(spark, sample_folder, sample_texts):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b",
        re.IGNORECASE,
    )
    for row in pseudonymized_documents(spark, sample_folder).collect():
        before = pii_regex.findall(sample_texts[row.doc_id])
        after = pii_regex.findall(row.text)
        assert len(before) == len(after) and not set(before) & set(after)
        assert pii_regex.sub("", row.text) == pii_regex.sub(
            "", sample_texts[row.doc_id]
        )
