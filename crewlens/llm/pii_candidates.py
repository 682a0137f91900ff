"""Candidate span generation and feature extraction for the PII classifier."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    when,
)

from crewlens.llm.expressions import let, make_struct, prefix_scan

CONTEXT_CHARS = 32

# Context keywords: positive and negative PII cues that precede a value, and units that follow it.
PERSONAL_CUES = "phone tel call mobile fax card visa ssn iban account password passwd secret token key login"
IMPERSONAL_CUES = (
    "order invoice tracking serial isbn sku part ticket ref version build commit sha checksum"
    " total price population timestamp"
)
UNITS = "usd eur dollars euros km kg bytes people units ms"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10
    return _has_digits(13, 19)(value) & (checksum == 0)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


class CandidateGenerator(NamedTuple):
    """A regex whose valid matches are candidates. It runs only on texts that match `trigger`."""

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on any text.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(9, 15)),
)
# These are tuned for recall: they overlap each other and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"at[\])]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"\d\d\d\d", r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{3,6}){2,3})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"\d\d",
        r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?)?"
        r"\d{2,12}+(?:([ ./-])\d{2,8}+(?:\1\d{2,8}+){0,3})?(?!\w)",
        _has_digits(7, 15),
    ),
    CandidateGenerator(
        "national_id", r"-\d\d-", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"\d\d",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"\d|[A-Z][A-Z]",
        r"(?<![\w-])(?=[\w-]{16})(?![A-Z]?[a-z_-]++(?!\w))[\w-]++",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=: "'])(?<=[=:] ?["']?)[^\s"'=:/][^\s"']{5,}+"""
    ),
)
BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
KINDS = tuple(
    dict.fromkeys(generator.kind for generator in BASE_GENERATORS + LOOSE_GENERATORS)
)


def find_base_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of every span identified as PII by format alone."""
    return transform(_find_matches(text, BASE_GENERATORS), lambda match: match["span"])


def find_candidates(text: Column) -> Column:
    """Return the `span` and `features` array of each loose match."""
    return transform(
        _find_matches(text, LOOSE_GENERATORS),
        lambda match: make_struct(
            span=match["span"], features=_extract_features(match)
        ),
    )


def _find_matches(text: Column, generators: tuple[CandidateGenerator, ...]) -> Column:
    """Return valid matches with their code point offsets and surrounding context.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them.
    """

    def run_generator(generator: CandidateGenerator) -> Column:
        is_valid = generator.is_valid or (lambda _: lit(True))

        def with_gaps(values: Column) -> Column:
            matches = make_struct(
                kind=lit(generator.kind),
                values=values,
                valid=transform(values, is_valid),
                gaps=split(text, generator.pattern),
            )
            return when(size(values) > 0, matches)

        values = regexp_extract_all(text, lit(generator.pattern), 0)
        return when(text.rlike(generator.trigger), let(values, with_gaps))

    def locate_valid_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_match_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: make_struct(
                    span=make_struct(
                        kind=matches["kind"],
                        start=ends[i + 1] - length(value),
                        end=ends[i + 1],
                    ),
                    value=value,
                    before=right(gaps[i], lit(CONTEXT_CHARS)),
                    after=left(gaps[i + 1], lit(CONTEXT_CHARS)),
                ),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return F.filter(
            let(prefix_scan(lengths), build_match_structs),
            lambda _, i: matches["valid"][i],
        )

    return flatten(
        transform(
            array_compact(array(*map(run_generator, generators))), locate_valid_matches
        )
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(
            rf"(?i)(?<![a-z])(?:{cues.replace(' ', '|')})\W+(?:\w+\W+)?$"
        )

    kind_features = [match["span"]["kind"] == kind for kind in KINDS]
    format_features = [
        length(value),
        *map(count_matches, (r"\d", "[a-z]", "[A-Z]", "[ -]", r"\.", ":")),
        value.rlike(r"^[+(0]"),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(r"^(?:19|20)\d\d\D|^\d\d\D\d\d\D(?:19|20)\d\d$"),
        value.rlike(r"\d{3}\D+\d{3}\D\d{4}$"),
        _is_card_number(value),
    ]
    context_features = [
        has_preceding_cue(PERSONAL_CUES),
        has_preceding_cue(IMPERSONAL_CUES),
        before.rlike(r"""[=:] ?["']?$"""),
        after.rlike(rf"(?i)^ ?(?:{UNITS.replace(' ', '|')})\b"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in kind_features + format_features + context_features
        )
    )
