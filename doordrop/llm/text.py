"""Spark SQL expression builders for text: word splitting, match spans, excerpts and replacements.

Offsets are zero-based code point indices, and end offsets are exclusive. Every expression runs in
subquadratic time in the length of the text.
"""

from doordrop.functions.sql import Sql, literal, struct


def all_matches(text: Sql, pattern: str) -> Sql:
    """Return all non-overlapping matches of a Java regex, scanning left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def words(text: Sql) -> Sql:
    """Split ``text`` into words on ASCII whitespace."""
    return all_matches(text, r"\S+")


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_sum(items: Sql, element_name: str, term: Sql, zero: Sql = "0L") -> Sql:
    """Sum ``term`` over an array, binding each element to ``element_name``."""
    return (
        f"aggregate({items}, {zero}, (subtotal, {element_name}) -> subtotal + {term})"
    )


def prefix_scan(values: Sql, combine: str = "{} + {}") -> Sql:
    """Compute the cumulative sum or maximum of non-negative values. Each pass doubles the stride."""
    previous = "coalesce(get(so_far, place - shiftleft(1, doubling)), 0)"
    scan_step = f"transform(so_far, (own, place) -> {combine.format('own', previous)})"
    passes = "sequence(0, int(log2(size(amounts) + 1)))"
    return let(
        "amounts",
        values,
        f"aggregate({passes}, amounts, (so_far, doubling) -> {scan_step})",
    )


def find_match_spans(text: Sql, pattern: str) -> Sql:
    """Return the ``start``, ``end`` and ``value`` of every match. ``pattern`` must not match the empty string."""
    end_deltas = "transform(found, (hit, at) -> length(gaps[at]) + length(hit))"
    end_offsets = prefix_scan(
        let("gaps", f"split({text}, {literal(pattern)})", end_deltas)
    )
    span = struct(start="ends[at] - length(hit)", end="ends[at]", value="hit")
    spans = let("ends", end_offsets, f"transform(found, (hit, at) -> {span})")
    return let(
        "found", all_matches(text, pattern), f"IF(size(found) = 0, array(), {spans})"
    )


def with_excerpts(text: Sql, body: Sql) -> Sql:
    """Bind ``text`` as the source for :func:`excerpt` expressions within ``body``.

    ``substring`` scans a string from the start on every call. A fixed-width encoding allows random access instead.
    """
    return let("code_points", f"encode({text}, 'UTF-32')", body)


def excerpt(start: Sql, end: Sql) -> Sql:
    """Slice the text bound by the enclosing :func:`with_excerpts`. The result is empty if ``end <= start``."""
    byte_slice = f"substring(code_points, 4 * ({start}) + 1, 4 * greatest(({end}) - ({start}), 0))"
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def replace_spans(text: Sql, spans: Sql, replacement: Sql) -> Sql:
    """Replace each of ``spans`` in ``text`` with ``replacement``, an expression that can reference ``span``.

    Spans must be sorted by start and may overlap. A span fully covered by earlier spans is skipped.
    """
    covered_end = "coalesce(get(reach, at - 1), 0)"
    segment = f"concat({excerpt(covered_end, 'span.start')}, IF(span.end > {covered_end}, {replacement}, ''))"
    suffix = excerpt("element_at(reach, -1)", f"length({text})")
    replaced = (
        f"concat(array_join(transform({spans}, (span, at) -> {segment}), ''), {suffix})"
    )
    running_max_ends = prefix_scan(
        f"transform({spans}, span -> span.end)", "greatest({}, {})"
    )
    return f"IF(size({spans}) = 0, {text}, {let('reach', running_max_ends, with_excerpts(text, replaced))})"
