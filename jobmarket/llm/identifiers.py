"""Finding e-mail addresses, IP addresses, card and phone numbers with built-in functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.arrays import let, running_sum


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, from_right: Column) -> Column:
        value = digit.cast("int") * (from_right % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    passes_luhn = (
        F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0
    )
    return F.when(F.length(_extract_digits(match)).between(12, 19), passes_luhn)


class Detector(NamedTuple):
    """A pattern, a test of its matches, and the form in which equal identifiers are equal."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The look-behinds and possessive repeats change no match. Without them a long run of letters would
# cost the square of its length, and a long run of digits would overflow the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
        F.lower,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lambda match: match,
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
)
KINDS = [detector.kind for detector in DETECTORS]


def find_identifiers(text: Column) -> Column:
    """The spans of valid identifiers, by start and then by kind; none for null.

    Each kind takes its leftmost matches that do not overlap, and one that fails its test is not
    tried again in part. ``entity`` is a hash that is the same wherever an identifier recurs.
    """

    def spans_of(order: int, detector: Detector) -> Column:
        valid = F.filter(
            find_matches(text, detector.pattern),
            lambda at: detector.is_valid(at["match"]),
        )
        return F.transform(
            valid,
            lambda at: F.struct(
                at["start"].alias("start"),
                F.lit(order).alias("order"),
                F.lit(detector.kind).alias("kind"),
                at["end"].alias("end"),
                F.xxhash64(F.lit(detector.kind), detector.canonical(at["match"])).alias(
                    "entity"
                ),
            ),
        )

    found = F.sort_array(
        F.concat(*(spans_of(*entry) for entry in enumerate(DETECTORS)))
    )
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array())


def find_matches(text: Column, pattern: str) -> Column:
    """Every ``match`` of a pattern with its ``start`` and ``end``, in two passes over the text."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            found,
            running_sum(steps),
            lambda match, end: F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(found) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)
