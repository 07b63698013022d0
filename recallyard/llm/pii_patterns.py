"""Finding spans that may be personal data, and describing them, with built-in functions only.

The patterns use possessive quantifiers and look-behinds, so that the time stays linear and the
stack flat on runs of letters or digits of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from recallyard.llm.expressions import exclusive_scan, bind_once

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_MATCHES_SCHEMA = (
    "array<struct<start: int, kind: int, value: string, before: string, after: string>>"
)
_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a non-empty string of digits has a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _is_card(value: Column) -> Column:
    return _digit_count_validator(12, 19)(value) & passes_luhn(extract_digits(value))


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})(?:\.|$)){4}$")


@dataclass(frozen=True)
class PatternRecognizer:
    """Finds the leftmost non-overlapping regex matches that pass an optional validator.

    `hint` is a much cheaper prefilter pattern that every match must contain.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    hint: str = "[0-9]"

    def matches(self, text: Column) -> Column:
        """Return each match with its start offset in code points and its surrounding context."""

        def build_matches(values: Column, gaps: Column) -> Column:
            strides = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(
                exclusive_scan(strides, add),
                lambda offset, i: struct(
                    (offset + length(gaps[i])).alias("start"),
                    lit(PII_KINDS.index(self.kind)).alias("kind"),
                    values[i].alias("value"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        def build_if_nonempty(values: Column) -> Column:
            spans = bind_once(
                split(text, self.pattern), lambda gaps: build_matches(values, gaps)
            )
            return when(size(values) > 0, spans).otherwise(
                array().cast(_MATCHES_SCHEMA)
            )

        spans = bind_once(
            regexp_extract_all(text, lit(self.pattern), 0), build_if_nonempty
        )
        return (
            F.filter(spans, lambda match: self.check(match["value"]))
            if self.check
            else spans
        )


# Formats strict enough that a match counts as PII regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PatternRecognizer("ip", r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++", _is_ip),
    PatternRecognizer("card", r"\d(?:[ -]?\d)++", _is_card),
    PatternRecognizer("phone", r"\+\d[ ().\d-]+\d", _digit_count_validator(9, 15)),
)

# Loose formats, which overlap one another and produce many false positives.
CANDIDATE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
        r"| at [\w-]++(?: dot [\w-]++)++)",
        hint=r"at[\])]| dot ",
    ),
    PatternRecognizer(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)", hint=":"
    ),
    PatternRecognizer(
        "card", r"\d(?<!\d\d)\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)"
    ),
    PatternRecognizer(
        "phone",
        r"[(\d](?<![\w+].)\d{1,4}\)?(?:[ ./-]?\d{2,4}){1,4}(?!\w)",
        _digit_count_validator(7, 12),
    ),
    PatternRecognizer(
        "national_id", r"\d(?<![\w-].)\d{2}[ -]?\d{2}[ -]?\d{4}(?![\w-])"
    ),
    PatternRecognizer(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    PatternRecognizer(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{16,}+"
    ),
)

# Context cues for each PII kind, in PII_KINDS order, followed by cues for non-PII values.
_PII_CUE_PATTERNS = (
    "mail|contact|write",
    r"\bip|host|address",
    "card|visa|amex|karte|carte|tarjeta",
    r"call|\btel\b|phone|telefon|teléfono|mobile|fax",
    r"\bssn|social security|\btax\b|passport",
    "iban|account|konto",
    "token|passw|secret|key|bearer|credential",
)
_NON_PII_CUE_PATTERN = (
    r"\b(order|invoice|tracking|serial|isbn|part|sku|commit|checksum|sha\d*|md5|hash|build|ticket)"
    r"\b( (number|no|code|id))?\W*$"
)
_UNIT_PATTERN = r"^ ?(%|(km|kg|bytes|eur|usd|people|views)\b)"
_DATE_PATTERN = (
    r"^((19|20)\d\d([./-]\d\d[./-]\d\d|-(19|20)\d\d)|\d\d[./-]\d\d[./-](19|20)\d\d)$"
)


def find_all_matches(
    text: Column, recognizers: tuple[PatternRecognizer, ...]
) -> Column:
    """Return the matches of all recognizers, skipping those whose hint is not in the text."""
    groups = []
    for hint in dict.fromkeys(r.hint for r in recognizers):
        matches = concat(*[r.matches(text) for r in recognizers if r.hint == hint])
        groups.append(
            when(text.rlike(hint), matches).otherwise(array().cast(_MATCHES_SCHEMA))
        )
    return concat(*groups)


def extract_match_features(match: Column) -> Column:
    """Encode a match's kind, format and context as a numeric feature vector."""
    value = match["value"]
    before = lower(match["before"])
    after = lower(match["after"])

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    kind_features = [match["kind"] == index for index in range(len(PII_KINDS))]
    format_features = [
        length(value),
        *map(
            count_matches, ("[0-9]", "[A-Z]", "[G-Zg-z]", "-", r"\.", " ", ":", "[_/]")
        ),
        length(regexp_extract(value, "^[0-9A-Za-z]*", 0)),
        count_matches("[0-9][A-Za-z]|[a-z][A-Z0-9]") / length(value),
        value.startswith("0"),
        value.contains("("),
        value.rlike(_DATE_PATTERN),
    ]
    context_features = [
        array(*[before.rlike(cue) for cue in _PII_CUE_PATTERNS])[match["kind"]],
        before.rlike(_NON_PII_CUE_PATTERN),
        before.rlike(r"[=:]\W*$"),
        after.rlike(_UNIT_PATTERN),
    ]
    return array(
        *[c.cast("double") for c in kind_features + format_features + context_features]
    )
