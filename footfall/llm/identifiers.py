"""PII types and their detection, validation and format-preserving pseudonymisation.

Every pseudonym has the same length as the original and is a valid value of the same type.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    substr,
    substring,
    when,
    zip_with,
)

from footfall.llm.dates import DATE_PATTERN, date_pseudonym
from footfall.llm.feistel import FeistelCipher, let

_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymisation rules for one type of PII.

    Attributes:
        shape: Regex matching a value. All quantifiers are bounded, so a search takes linear time.
        pseudonym: Returns the pseudonym for a value, or null if the value fails validation.
        before: Lookbehind assertion applied in addition to the leading word boundary.
        after: Lookahead assertion applied in addition to the trailing word boundary.
        glued: Regex for a suffix that may directly follow a value despite starting with a letter.
    """

    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    before: str = ""
    after: str = ""
    glued: str = ""

    @property
    def in_context(self) -> str:
        """The value regex with its lookarounds and trailing word boundary."""
        end_boundary = rf"(?:(?={self.glued})|{_WORD_END})" if self.glued else _WORD_END
        return f"{self.before}(?:{self.shape}){self.after}{end_boundary}"


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str) -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = split(text, pattern)
    pairs = zip_with(
        parts, replacements.cast("array<string>"), lambda a, b: concat_ws("", a, b)
    )
    return array_join(pairs, "")


def _permute_within_ranges(
    numbers: Column,
    get_range: Callable[[Column, Column], Column],
    cipher: FeistelCipher,
    tweak: str,
) -> Column:
    """Permute numbers, keeping each in the [start, size] range from ``get_range(number, index)``."""

    def permute(numbers: Column, ranges: Column) -> Column:
        digits = zip_with(
            numbers, ranges, lambda number, value_range: number - value_range[0]
        )
        permuted = cipher.permute(
            digits, F.transform(ranges, lambda value_range: value_range[1]), tweak
        )
        return zip_with(
            permuted, ranges, lambda digit, value_range: digit + value_range[0]
        )

    return let(
        numbers,
        lambda values: let(
            F.transform(values, get_range), lambda ranges: permute(values, ranges)
        ),
    )


def _find_containing_range(number: Column, *ranges: range) -> Column:
    """Return the first range that contains ``number``, as [start, size]."""
    candidates = (
        when(number.between(r[0], r[-1]), lit([r[0], len(r)])) for r in ranges
    )
    return coalesce(*candidates)


def _permute_characters(
    text: Column, cipher: FeistelCipher, tweak: str, letters: int = 26
) -> Column:
    """Permute ASCII digits, uppercase and lowercase letters within their class, preserving the rest."""
    sizes = {"0": 10, "A": letters, "a": letters}
    ranges = [range(ord(first), ord(first) + size) for first, size in sizes.items()]
    codes = F.transform(
        _extract_matches(text, r"\p{Alnum}"), lambda char: F.ascii(char)
    )
    permuted = _permute_within_ranges(
        codes, lambda code, _: _find_containing_range(code, *ranges), cipher, tweak
    )
    return replace_matches(
        text, r"\p{Alnum}", F.transform(permuted, lambda code: F.char(code))
    )


def _transform_middle_group(
    value: Column, pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the second of the pattern's three capture groups."""
    prefix, middle, suffix = (
        regexp_extract(value, f"^{pattern}$", group) for group in (1, 2, 3)
    )
    return concat(prefix, let(middle, transform), suffix)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email, preserving the top-level domain. Input case only affects output case."""
    return _transform_middle_group(
        value,
        r"()(.*)(\.\w+)",
        lambda address: _permute_characters(address, cipher, "email"),
    )


def _pseudonymise_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a credential, preserving its label or issuer prefix."""
    pattern = r"([^=:]*[=:]|AKIA|ASIA|gh._)(.*)()"
    return _transform_middle_group(
        value, pattern, lambda secret: _permute_characters(secret, cipher, "secret")
    )


def _luhn_check_digit(payload: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reverse(payload),
        lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(-aggregate(terms, lit(0), lambda acc, term: acc + term), lit(10))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the check digit."""

    def pseudonymise(digits: Column) -> Column:
        n_payload = F.size(digits) - 1
        radices = array_repeat(lit(10), n_payload - 1)
        account = cipher.permute(F.slice(digits, 2, n_payload - 1), radices, "card")
        payload = array_prepend(account, digits[0])
        new_digits = let(
            payload, lambda values: array_append(values, _luhn_check_digit(values))
        )
        is_valid = _luhn_check_digit(F.slice(digits, 1, n_payload)) == digits[n_payload]
        return when(is_valid, replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value, r"\d"), pseudonymise)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing both check digits."""

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        country = substring(value, 1, 2)
        remainder = aggregate(
            _extract_matches(concat(account, country, lit("00")), r"\w"),
            lit(0),
            update_mod97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    account = substr(value, lit(5))
    pseudonym = let(_permute_characters(account, cipher, "iban"), build_iban)
    return when(build_iban(account) == value, pseudonym)


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    ranges = range(10), range(10, 100), range(100, 256)
    octets = _extract_numbers(value, r"\d+")
    permuted = _permute_within_ranges(
        octets, lambda octet, _: _find_containing_range(octet, *ranges), cipher, "ip"
    )
    return when(array_max(octets) <= 255, replace_matches(value, r"\d+", permuted))


def _pseudonymise_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv6 address, preserving the first group, which marks it as global or local."""
    n_groups, n_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in (r"\w+", "::")
    )
    pseudonym = _transform_middle_group(
        value,
        r"(\w+)(.*)()",
        lambda suffix: _permute_characters(suffix, cipher, "ipv6", letters=6),
    )
    return when(n_double_colons == (n_groups < 8).cast("int"), pseudonym)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN. All parts must be nonzero, and the area must not be 666 or above 899."""

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    def pseudonymise(parts: Column) -> Column:
        area = parts[0]
        digits = array(area - 1 - (area > 666).cast("int"), parts[1] - 1, parts[2] - 1)
        permuted = cipher.permute(digits, lit([898, 99, 9999]), "ssn")
        return when(
            (array_min(parts) > 0) & (area != 666) & (area < 900),
            let(permuted, format_ssn),
        )

    return let(_extract_numbers(value, r"\d+"), pseudonymise)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number. The country code is preserved and does not affect the other digits.

    The first and fourth digits stay within 0-1 or 2-9, as North American numbers require.
    """

    def get_range(digit: Column, index: Column) -> Column:
        leading_range = _find_containing_range(digit, range(2), range(2, 10))
        return when(index.isin(0, 3), leading_range).otherwise(lit([0, 10]))

    def pseudonymise(national_number: Column) -> Column:
        permuted = _permute_within_ranges(
            _extract_numbers(national_number, r"\d"), get_range, cipher, "phone"
        )
        return replace_matches(national_number, r"\d", permuted)

    pseudonym = _transform_middle_group(
        value, r"(\+?1|\+7|\+\d{3}(?=\D)|\+\d\d|)(.*)()", pseudonymise
    )
    return when(regexp_count(value, lit(r"\d")).between(8, 15), pseudonym)


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
# Keywords that precede a credential value.
_CREDENTIAL_LABELS = "password|passwd|secret|token|api_key|api-key|apikey"

# If two patterns match at the same position, the earlier entry takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d][\p{L}\w.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "credential": PiiType(
        r"(?:AKIA|ASIA)[A-Z\d]{16}|gh[pousr]_\p{Alnum}{36}"
        rf"""|(?i:{_CREDENTIAL_LABELS})(?:=|["']? ?[=:] ?["']| ?[=:] (?=\S{{0,64}}\d))[\w+/~-]{{6,512}}""",
        _pseudonymise_credential,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": PiiType(
        r"\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6](?:\d{12,18}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
        before=r"(?<!\d\.)",
    ),
    "ip_address": PiiType(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _pseudonymise_ipv4,
        before=r"(?<!\d\.)",
        after=r"(?!\.\d)",
    ),
    "ipv6_address": PiiType(
        r"(?:[23]\p{XDigit}|[fF][c-eC-E])\p{XDigit}{2}(?:::?\p{XDigit}{1,4}){1,7}",
        _pseudonymise_ipv6,
        before=r"(?<!\p{XDigit}{4}:)",
        after=r"(?!::?\p{XDigit})",
    ),
    "social_security": PiiType(
        r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn, before=r"(?<!\d-)", after=r"(?!-\d)"
    ),
    "date": PiiType(DATE_PATTERN, date_pseudonym, glued=r"T\d\d:"),
    "phone": PiiType(
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|[2-9]\d\d[ .-]\d{3}[.-])\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ .-]?\d){5,12}",
        _pseudonymise_phone,
    ),
}

PII_PATTERN = "{}(?:{})".format(
    _WORD_START, "|".join(pii_type.in_context for pii_type in PII_TYPES.values())
)
# Every PII value matches this prefilter, while most prose does not.
PII_PREFILTER_PATTERN = r"[\d@=:_]|A[KS]IA"
