"""Pattern-based detection of personally identifiable information (PII)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.llm.spans import find_spans, sort_spans, let


@dataclass(frozen=True)
class Identifier:
    """A PII entity type, defined by a Java regex and an optional match validator, ``accept``."""

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: fill_null(octet.try_cast("int") <= 255, False)
    )


def _is_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            value = digits.substr(-pos_from_right, F.lit(1)).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + F.when(value > 9, value - 9).otherwise(value)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), passes_luhn)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Possessive quantifiers avoid stack overflows in Java's regex engine. Anchoring at a run boundary
# or the end of the previous match keeps matching linear. Neither changes what is matched.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Identifier("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Identifier("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Identifier("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def find_identifiers(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Match each identifier independently and return spans sorted by start, then listed order."""
    spans = (
        find_spans(text, entity.kind, entity.pattern, entity.accept)
        for entity in identifiers
    )
    return sort_spans(F.concat(*spans), [entity.kind for entity in identifiers])
