"""PII detection and redaction using built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
raise or lower their score. Patterns use possessive quantifiers and match only at the start of a
character run, so they need linear time and constant stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import sanitize_text, with_struct_fields
from gridsheaf.llm.spans import Rule, find_spans, replace_spans

SUPPORT, OPPOSITION = 0.3, 0.2

# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}
_IBAN_FORMS = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OCTET = r"(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)?)"
_CARD_WORDS = (
    "card|visa|mastercard|amex|credit|debit|expiry|cvv|karte|kreditkarte|carte|tarjeta"
)
_PHONE_WORDS = "phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono"
_SERIAL_WORDS = "order|invoice|isbn|imei|serial|tracking|part|sku"


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, "123456789", "246813579")
        )

    return (
        _digit_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN, with or without spaces, passes the mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    return (
        F.aggregate(
            F.split(F.translate(rotated, " ", ""), ""), F.lit(0), update_remainder
        )
        == 1
    )


def _digit_sum(digits: Column) -> Column:
    return F.aggregate(digits, F.lit(0), lambda total, digit: total + digit.cast("int"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


def _is_routing_number(value: Column) -> Column:
    weights = F.lit([3, 7, 1])
    weighted = F.transform(
        F.split(value, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
    )
    return _digit_sum(weighted) % 10 == 0


@dataclass(frozen=True)
class Recogniser:
    """Detector for one PII type. See :class:`spans.Rule` for ``clue`` and ``supplementary``.

    A valid match scores ``confidence``, plus ``SUPPORT`` if its context has a ``supporting``
    keyword, minus ``OPPOSITION`` if it has an ``opposing`` one. Keywords are separated by ``|``.
    """

    kind: str
    pattern: str
    confidence: float
    supporting: str
    opposing: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    clue: str = r"\d"
    supplementary: bool = False

    def rule(self, min_score: float) -> Rule:
        """Build a rule that accepts valid matches scoring at least ``min_score``."""

        def score_match(match: Column) -> Column:
            def context_contains(keywords: str) -> Column:
                context = F.concat_ws(" ", match.before, match.after)
                return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

            adjustment = SUPPORT * context_contains(
                self.supporting
            ) - OPPOSITION * context_contains(self.opposing)
            score = F.least(F.round(self.confidence + adjustment, 6), F.lit(1.0))
            return F.when(self.is_valid(match.value) & (score >= min_score), score)

        return Rule(self.kind, self.pattern, score_match, self.clue, self.supplementary)


# Valid matches from these recognisers score at least 0.5 regardless of context.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)++",
        confidence=0.9,
        supporting="mail|email|contact|write|courriel|correo",
        opposing="git|ssh|scp",
        clue="@",
    ),
    Recogniser(
        "ip",
        r"(?<!\d)\d++\.\d++\.\d++\.\d++",
        confidence=0.7,
        supporting="ip|address|host|server|client|login",
        opposing="version|release|build|section|chapter",
        is_valid=_is_ipv4_address,
    ),
    Recogniser(
        "card", r"\d(?:[ -]?\d){11,}+", 0.8, _CARD_WORDS, _SERIAL_WORDS, _is_card
    ),
    Recogniser(
        "phone", r"\+\d[ ().\d-]+\d", 0.7, _PHONE_WORDS, _SERIAL_WORDS, _is_phone
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        rf"(?=[A-Z][A-Z]\d)(?<![A-Za-z\d])(?:{_IBAN_FORMS})(?![A-Za-z\d])",
        confidence=0.9,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
        opposing=_SERIAL_WORDS,
        is_valid=passes_mod_97,
        supplementary=True,
    ),
    # Catch card numbers that the main card pattern merges with an adjacent number.
    Recogniser(
        "listed_card",
        r"(?<!\d)(?<!\d\.)\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3})(?!\d)",
        confidence=0.6,
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
        is_valid=_is_card,
        supplementary=True,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\d-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!-?\d)",
        confidence=0.5,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
        supplementary=True,
    ),
    Recogniser(
        "ssn",
        r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
        confidence=0.4,
        supporting="ssn|social security|taxpayer",
        opposing=_SERIAL_WORDS,
        is_valid=_is_social_security_number,
        supplementary=True,
    ),
    Recogniser(
        "routing",
        r"(?<!\d)\d{9}(?!\d)",
        confidence=0.3,
        supporting="routing|aba|rtn",
        opposing=_SERIAL_WORDS,
        is_valid=_is_routing_number,
        supplementary=True,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace ``spans`` with each PII match's ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start offset, then by recogniser order; spans of different kinds may
    overlap. A match that fails validation is dropped without retrying its substrings. Null or
    empty text yields no spans, and long text is not truncated. All rows are preserved, including
    duplicates. Empty input returns an empty DataFrame.
    """
    spans = _find_pii_spans(text_column, recognisers, min_score)
    return with_struct_fields(docs, F.struct(spans.alias("spans")), spans="spans")


def redact_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``<EMAIL>``.

    Nested spans are redacted as part of the enclosing span. Text without matches, including null
    or empty text, is unchanged. All rows and all other columns are preserved.
    """
    redacted = replace_spans(
        F.col(text_column),
        _find_pii_spans(text_column, recognisers, min_score),
        lambda span: F.concat(F.lit("<"), F.upper(span.kind), F.lit(">")),
    )
    return with_struct_fields(docs, F.struct(redacted.alias("text")), text=text_column)


def _find_pii_spans(
    text_column: str, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    return find_spans(
        sanitize_text(text_column),
        [recogniser.rule(min_score) for recogniser in recognisers],
    )
