"""Detect PII in text: email addresses, IP addresses, card numbers, phone numbers and names from a supplied list."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from doordrop.functions.sql import Sql, literal, struct
from doordrop.llm.text import let, find_match_spans, array_sum


class IdentifierType(NamedTuple):
    """Detection rules for one type of identifier.

    ``clue`` is a cheap prefilter regex; texts that don't match it are skipped. ``identity`` normalizes
    ``hit.value`` to its canonical form, and ``check`` is a predicate that validates that form.
    """

    name: str
    clue: str
    pattern: str
    identity: Sql = "lower(hit.value)"
    check: Sql = "true"


_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"
_LUHN_TERMS = """transform(regexp_extract_all(reverse(identity), '.', 0),
    (digit, at) -> IF(at % 2 = 0, int(digit), 2 * int(digit) - IF(digit > '4', 9, 0)))"""

# Lookbehinds and possessive quantifiers keep matching in linear time and constant stack depth on very long inputs.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierType(
        "ip",
        clue="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(identity, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
    ),
    IdentifierType(
        "card",
        clue="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        identity=_DIGITS,
        check=f"length(identity) >= 12 AND length(identity) <= 19 AND {array_sum(_LUHN_TERMS, 'term', 'term')} % 10 = 0",
    ),
    IdentifierType(
        "phone",
        clue="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        identity=_DIGITS,
        check="length(identity) >= 9 AND length(identity) <= 15",
    ),
)


def build_name_identifier_type(names: Sequence[str]) -> IdentifierType:
    """Build a ``name`` identifier type that matches a short list of names as whole words, case-insensitively."""
    alternation = (
        "|".join(
            re.escape(name)
            for name in sorted(filter(None, names), key=len, reverse=True)
        )
        or "(?!)"
    )
    return IdentifierType(
        "name",
        clue="",
        pattern=rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])",
    )


def find_identifiers(
    text: Sql, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Sql:
    """Find identifiers in non-null text, sorted by ``start`` and then ``kind_no`` (the index in ``identifier_types``).

    Each match also has ``end``, ``kind`` and ``identity`` fields. Matches are leftmost and non-overlapping per type.
    A match that fails validation is dropped, and its substrings are not retried.
    """
    exprs_by_prefilter: dict[str, list[Sql]] = {}
    for index, id_type in enumerate(identifier_types):
        valid_matches = f"filter({find_match_spans(text, id_type.pattern)}, hit -> {let('identity', id_type.identity, id_type.check)})"
        match_struct = struct(
            start="hit.start",
            kind_no=str(index),
            end="hit.end",
            kind=literal(id_type.name),
            identity=id_type.identity,
        )
        exprs_by_prefilter.setdefault(id_type.clue, []).append(
            f"transform({valid_matches}, hit -> {match_struct})"
        )
    search_exprs = (
        f"IF({text} RLIKE {literal(prefilter)}, concat({', '.join(exprs)}), array())"
        for prefilter, exprs in exprs_by_prefilter.items()
    )
    return f"sort_array(concat({', '.join(search_exprs)}))"
