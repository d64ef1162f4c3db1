"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is encrypted with a keyed permutation over all valid values of its kind. Card
numbers and dates therefore remain valid, equal values get the same pseudonym across documents, distinct values never
collide, and the mapping can be reversed with the key. No lookup table or shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from martwright.llm.feistel import FeistelCipher

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def pseudonymize(docs: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Replace PII with format-preserving pseudonyms, or apply the inverse permutations if ``undo`` is set.

    Returns one row per input row: ``doc_id``, the new ``text`` and the replaced ``spans`` (``kind``, ``start``,
    ``end``), where ``kind`` is a key of ``FORMATS``. Lengths and separators are preserved, so the zero-based code point
    offsets apply to both input and output. Null and empty texts are returned unchanged with no spans. Ids are passed
    through and may be null or duplicated.

    When valid matches overlap, the leftmost takes precedence, then the first in ``FORMATS``, then the longest. A value
    is therefore detected even if only a space separates it from other digits. However, its pseudonym and those digits
    may happen to form a valid value together, which ``undo`` cannot disambiguate.
    """
    if not key:
        raise ValueError("The key must not be empty")
    cipher = FeistelCipher(sha256(key).digest(), undo)

    @arrow_udf(f"text string, spans {SPANS_SCHEMA}")
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = [
            replace_values(_decode_text(text), cipher) if text.is_valid else (None, [])
            for text in texts
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})
        )

    # Every format contains a digit or an at sign, so avoid serializing other texts to the Python workers.
    result = pseudonymize_batch(when(col("text").rlike("[0-9@]"), col("text")))
    with_replacements = docs.select("doc_id", "text", result.alias("new"))
    return with_replacements.select(
        "doc_id", coalesce("new.text", "text").alias("text"), "new.spans"
    )


def replace_values(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, end) span of each replacement."""
    parts, spans, last_end, position = [], [], 0, 0
    while candidate := ANY_FORMAT_PATTERN.search(text, position):
        start = candidate.start()
        for kind, end in _iter_candidate_matches(text, start):
            _, pseudonymize_value = FORMATS[kind]
            if pseudonym := pseudonymize_value(text[start:end], cipher):
                parts += [text[last_end:start], pseudonym]
                spans.append((kind, start, end))
                last_end = position = end
                break
        else:
            position = start + len(candidate[0].partition(" ")[0])
    return "".join([*parts, text[last_end:]]), spans


def _iter_candidate_matches(text: str, start: int) -> Iterator[tuple[str, int]]:
    """Yield (kind, end) for each match at ``start``, including shorter ones without trailing space-separated groups."""
    for kind, pattern in FORMAT_PATTERNS.items():
        limit = len(text)
        while limit > start and (match := pattern.match(text, start, limit)):
            yield kind, match.end()
            limit = text.rfind(" ", start, match.end())


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, domain = value.split("@")
    return f"{_restore_formatting(_permute_symbols(_extract_symbols(local_part), cipher, f'email/{domain.lower()}'), local_part)}@{domain}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    symbols = _extract_symbols(value)
    country, account = symbols[:2], symbols[4:]
    if symbols[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_symbols(account, cipher, f"iban/{country}")
    return _restore_formatting(
        country + _iban_check_digits(country, account) + account, value
    )


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving its Luhn remainder.

    Sixteen consecutive digits that fail the Luhn check may be a mistyped card number, so they are also replaced. Their
    pseudonym still fails the check.
    """
    digits = _extract_symbols(value)
    remainder = _luhn_remainder(digits)
    if remainder and not re.fullmatch(r"[0-9]{16}", value):
        return None
    payload = _permute_symbols(digits[:-1], cipher, "card")
    return _restore_formatting(
        f"{payload}{(remainder - _luhn_remainder(payload + '0')) % 10}", value
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an SSN by cycle walking until the result is a valid SSN."""
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}").fullmatch
    if not is_valid_ssn(digits := _extract_symbols(value)):
        return None
    while True:
        if is_valid_ssn(digits := _permute_symbols(digits, cipher, "ssn")):
            return _restore_formatting(digits, value)


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving any country code prefix: one digit for zones 1 and 7, otherwise two."""
    digits = _extract_symbols(value)
    prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
    return _restore_formatting(
        digits[:prefix_length]
        + _permute_symbols(digits[prefix_length:], cipher, "phone"),
        value,
    )


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets, alphabets = zip(
        *((int(part), OCTETS_BY_LENGTH[len(part)]) for part in value.split("."))
    )
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date, preserving its format.

    Slash-separated dates that end in the year are parsed month-first unless the first field exceeds 12. In that case
    they are parsed day-first, and the pseudonym is also unambiguously day-first.
    """
    separator = value[4] if value[:4].isdigit() else value[2]
    field_order = (
        "Ymd"
        if value[:4].isdigit()
        else "mdY" if separator == "/" and value[:2] <= "12" else "dmY"
    )
    parts = dict(zip(field_order, map(int, value.split(separator))))
    try:
        candidate = date(parts["Y"], parts["m"], parts["d"])
    except ValueError:
        return None
    while candidate.toordinal() in DATE_ORDINALS:
        candidate = date.fromordinal(
            *cipher.permute_symbols([candidate.toordinal()], [DATE_ORDINALS], "date")
        )
        if (field_order, separator) != ("dmY", "/") or candidate.day > 12:
            return candidate.strftime(
                separator.join(f"%{field}" for field in field_order)
            )
    return None


# Maps each PII kind to its regex and its pseudonymization function, which returns None if validation fails.
FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"[\w.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _pseudonymize_iban,
    ),
    "card": (
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _pseudonymize_card,
    ),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "ip_address": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ip_address,
    ),
    "date": (
        "|".join(
            r"(?a:\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4})".replace("-", separator)
            for separator in ("-", "/", r"\.")
        ),
        _pseudonymize_date,
    ),
    "phone": (
        r"(?a:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\d){7,14})",
        _pseudonymize_phone,
    ),
}
BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?:{})(?![0-9]|(?!T[0-9])[A-Za-z])"
FORMAT_PATTERNS = {
    kind: re.compile(BOUNDARY_TEMPLATE.format(pattern))
    for kind, (pattern, _) in FORMATS.items()
}
ANY_FORMAT_PATTERN = re.compile(
    BOUNDARY_TEMPLATE.format("|".join(pattern for pattern, _ in FORMATS.values()))
)


def _decode_text(text: pa.StringScalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _extract_symbols(value: str) -> str:
    """Normalize a value to its lowercase ASCII letters and digits, so that formatting does not affect its identity."""
    return re.sub("[^A-Za-z0-9]", "", value).lower()


def _permute_symbols(symbols: str, cipher: FeistelCipher, tweak: str) -> str:
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    return "".join(cipher.permute_symbols(symbols, alphabets, tweak))


def _restore_formatting(symbols: Iterable[str], template: str) -> str:
    """Apply the separators and letter case of ``template`` to ``symbols``."""
    symbol_iter = iter(symbols)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(symbol_iter).upper() if match[0].isupper() else next(symbol_iter)
        ),
        template,
    )


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
