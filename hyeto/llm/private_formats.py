"""PII formats: how each is detected, validated, encoded as numeric symbols and decoded to text."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    day,
    floor,
    format_string,
    get,
    length,
    lit,
    month,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    year,
)

from hyeto.llm.feistel import let, make_symbol

# A match must not be part of a longer word or dotted number.
START_BOUNDARY = r"(?<![\p{L}\p{N}])(?!(?<=\d\.)\d)"
_END_BOUNDARY = r"(?![\p{L}\p{N}]|\.\d)"

# Characters are substituted within their own alphabet, so hexadecimal secrets stay hexadecimal.
_DIGITS = (string.digits,)
_NAME_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)
_SECRET_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)

# The 73,049 days from 1900 to 2099 are encoded as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}"
_SECRET_KEYWORD_PATTERN = (
    "(?i:token|secret|password|(?:api|access|secret|private)[_-]?key)"
)
_SECRET_PREFIX_PATTERN = rf"""(?:{_SECRET_KEYWORD_PATTERN}["']? ?[:=] ?["']?|Bearer )"""


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern with its encoder and decoder.

    ``read`` returns a match's symbols, or null if it is invalid. ``write`` renders new symbol
    values in the format of the match. Formats of the same ``kind`` share a permutation, so a
    value is pseudonymised consistently however it is formatted.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _find_alphabet(character: Column, alphabets: Sequence[str]) -> Column:
    lower = F.lower(character)
    return get(
        F.filter(lit(list(alphabets)), lambda alphabet: alphabet.contains(lower)), 0
    )


def _read_characters(text: Column, alphabets: Sequence[str]) -> Column:
    def to_symbol(character: Column) -> Column:
        return let(
            _find_alphabet(character, alphabets),
            lambda alphabet: make_symbol(
                position(F.lower(character), alphabet) - 1, length(alphabet)
            ),
        )

    return F.filter(
        transform(split(text, ""), to_symbol),
        lambda symbol: symbol["radix"].isNotNull(),
    )


def _write_characters(text: Column, values: Column, alphabets: Sequence[str]) -> Column:
    """Replace letters and digits according to ``values``, preserving case and separators."""

    def append_character(acc: Column, character: Column) -> Column:
        def next_state(alphabet: Column) -> Column:
            replacement = substring(alphabet, get(values, acc["used"]) + 1, 1)
            cased = when(character == F.lower(character), replacement).otherwise(
                upper(replacement)
            )
            return struct(
                concat(acc["text"], coalesce(cased, character)).alias("text"),
                (acc["used"] + alphabet.isNotNull().cast("int")).alias("used"),
            )

        return let(_find_alphabet(character, alphabets), next_state)

    initial_state = struct(lit("").alias("text"), lit(0).alias("used"))
    return aggregate(split(text, ""), initial_state, append_character)["text"]


def _make_character_format(
    kind: str, pattern: str, parts_pattern: str, alphabets: Sequence[str]
) -> PiiFormat:
    """Build a format that permutes only the second of the three groups in ``parts_pattern``."""

    def write(match: Column, values: Column) -> Column:
        prefix, body, suffix = (
            regexp_extract(match, parts_pattern, group) for group in (1, 2, 3)
        )
        return concat(prefix, _write_characters(body, values, alphabets), suffix)

    def read(match: Column) -> Column:
        return _read_characters(regexp_extract(match, parts_pattern, 2), alphabets)

    return PiiFormat(kind, pattern, read, write)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<int>")


def _to_symbols(values: Column, radix: int) -> Column:
    return transform(values, lambda value: make_symbol(value, radix))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = 2 * digit - 9 * (digit > 4).cast("int")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return (
        aggregate(
            transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _read_card(match: Column) -> Column:
    """Encode a valid card number, excluding the leading network digit and the check digit."""
    digits = _extract_numbers(match)
    account_digits = F.slice(digits, 2, size(digits) - 2)
    return when(_luhn_remainder(digits) == 0, _to_symbols(account_digits, 10))


def _write_card(match: Column, values: Column) -> Column:
    payload = concat(F.slice(_extract_numbers(match), 1, 1), values)
    check_digit = (10 - _luhn_remainder(array_append(payload, 0))) % 10
    return let(
        array_append(payload, check_digit),
        lambda digits: _write_characters(match, digits, _DIGITS),
    )


def _iban_check_digits(match: Column) -> Column:
    """Compute the expected check digits of an IBAN (ISO 7064, modulo 97)."""
    compact = replace(match, lit(" "))
    rotated = concat(substring(compact, 5, 34), substring(compact, 1, 2), lit("00"))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return 98 - aggregate(split(rotated, ""), lit(0), update_remainder)


def _read_iban(match: Column) -> Column:
    is_valid = substring(match, 3, 2).cast("int") == _iban_check_digits(match)
    return when(is_valid, _to_symbols(F.slice(_extract_numbers(match), 3, 34), 10))


def _write_iban(match: Column, values: Column) -> Column:
    return let(
        _write_characters(match, concat(lit([0, 0]), values), _DIGITS),
        lambda iban: overlay(iban, format_string("%02d", _iban_check_digits(iban)), 3),
    )


def _read_social_security(match: Column) -> Column:
    """Encode a valid SSN: area 1-899 (except 666), group 1-99 and serial 1-9999."""
    area, group, serial = (_extract_numbers(match, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - 1 - (area > 666).cast("int")
    symbols = array(
        make_symbol(area_index, 898),
        make_symbol(group - 1, 99),
        make_symbol(serial - 1, 9999),
    )
    return when(is_valid, symbols)


def _write_social_security(_match: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _make_date_format(pattern: str, field_order: str, template: str) -> PiiFormat:
    """Build a date format whose ``template`` renders year, month and day in ``field_order``."""
    high_radix, low_radix = _DAY_RADICES

    def read(match: Column) -> Column:
        parts = split(match, r"\D")
        parsed_date = concat_ws(
            "-", *(parts[field_order.index(field)] for field in "ymd")
        ).try_cast("date")
        return let(
            date_diff(parsed_date, lit(_FIRST_DAY)),
            lambda days: when(
                days.between(0, high_radix * low_radix - 1),
                array(
                    make_symbol(floor(days / low_radix), high_radix),
                    make_symbol(days % low_radix, low_radix),
                ),
            ),
        )

    def write(_match: Column, values: Column) -> Column:
        new_date = date_add(lit(_FIRST_DAY), values[0] * low_radix + values[1])
        parts = {"y": year(new_date), "m": month(new_date), "d": day(new_date)}
        return format_string(template, *(parts[field] for field in field_order))

    return PiiFormat("date", pattern, read, write)


PII_FORMATS = (
    _make_character_format(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        r"^()(.*)(\.[A-Za-z]+)$",
        _NAME_ALPHABETS,
    ),
    _make_character_format(
        "secret",
        _SECRET_PREFIX_PATTERN + r"(?=[A-Za-z_/+-]{0,255}\d)[\w/+-]{16,256}",
        rf"^({_SECRET_PREFIX_PATTERN})(.*)()$",
        _SECRET_ALPHABETS,
    ),
    # Require four characters and a digit in the first group to exclude times and scopes like a::b.
    _make_character_format(
        "ipv6_address",
        rf"(?=\p{{XDigit}}{{4}}:)(?=[a-fA-F]{{0,3}}\d){_HEX_GROUP}"
        rf"(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})"
        + _END_BOUNDARY,
        "^(....)(.*)()$",
        _SECRET_ALPHABETS,
    ),
    # Exactly six hex pairs. The hyphenated form must contain a letter to exclude timestamps.
    _make_character_format(
        "hardware_address",
        rf"{_HEX_PAIR}(?=:|[\d-]{{0,14}}[a-fA-F])(?:[:-]{_HEX_PAIR}){{5}}"
        rf"(?<!\b{_HEX_PAIR}[:-].{{17}})(?![:-]{_HEX_PAIR}\b)" + _END_BOUNDARY,
        "^()(.*)()$",
        _SECRET_ALPHABETS,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        + _END_BOUNDARY,
        _read_iban,
        _write_iban,
    ),
    PiiFormat(
        "card",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _END_BOUNDARY,
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}" + _END_BOUNDARY,
        lambda match: _to_symbols(_extract_numbers(match, r"\d+"), 256),
        lambda _match, values: array_join(values.cast("array<string>"), "."),
    ),
    _make_character_format(
        "phone",
        r"(?:\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?|(?:\+1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]|(?:\d{3}[.-]){2})"
        r"\d{4}" + _END_BOUNDARY,
        r"^(\+1|)(.*)()$",
        _DIGITS,
    ),
    _make_character_format(
        "international_phone",
        r"\+[2-9](?:[ -]?\d){7,14}" + _END_BOUNDARY,
        r"^(...)(.*)()$",
        _DIGITS,
    ),
    PiiFormat(
        "social_security",
        r"\d{3}-\d\d-\d{4}" + _END_BOUNDARY,
        _read_social_security,
        _write_social_security,
    ),
    _make_date_format(
        rf"\d{{4}}-\d\d-\d\d(?:(?=T\d)|{_END_BOUNDARY})", "ymd", "%04d-%02d-%02d"
    ),
    _make_date_format(r"\d\d\.\d\d\.\d{4}" + _END_BOUNDARY, "dmy", "%02d.%02d.%04d"),
    _make_date_format(
        r"(?:0\d|1[0-2])/\d\d/\d{4}" + _END_BOUNDARY, "mdy", "%02d/%02d/%04d"
    ),
    _make_date_format(r"\d\d/\d\d/\d{4}" + _END_BOUNDARY, "dmy", "%02d/%02d/%04d"),
)
