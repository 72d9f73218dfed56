"""Redact personal data and the terms that could indirectly disclose it.

Every direct identifier is a protected entity. A term's disclosure score is its pointwise mutual information
with the entity divided by the entity's information content (Sánchez and Batet, "C-sanitized:
A Privacy Model for Document Redaction and Sanitization", 2016). A score of 1 means that the term fully
identifies the entity. Both quantities are estimated from co-occurrence across the whole corpus.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import (
    Sql,
    with_columns,
    with_column_no_pushdown,
    literal,
    is_in_null_safe,
    struct,
    aggregate_by,
)
from doordrop.llm.frames import attach, isolate_columns
from doordrop.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, find_identifiers
from doordrop.llm.text import (
    all_matches,
    let,
    find_match_spans,
    replace_spans,
    prefix_scan,
)
from doordrop.operators.groups import prefilter_by_key_hash
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize

TERM, REMOVED = "term", "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_INPUTS = {"text": "coalesce(text, '')", "document": "xxhash64(doc_id, text)"}
# Order-independent hash of the set of distinct texts that contain a term or entity.
_DOC_SET_HASH = "xxhash64(count(*), bit_xor(version), bit_xor(xxhash64(version)))"
_COMMON_TERMS, _MAX_COMMON_LENGTH = 200_000, 30


class Disclosures(NamedTuple):
    """The disclosing terms of a corpus, and its most frequent safe terms.

    ``terms`` has each lower-case ``term`` whose ``disclosure`` exceeds the threshold, its ``replacement``, and its
    document count (``holders``). ``common`` has a bounded number of the most frequent remaining terms. These account
    for nearly all tokens, so filtering them out first avoids shuffling the corpus in the join with ``terms``.
    """

    terms: DataFrame
    common: DataFrame


def find_disclosing_terms(
    documents: DataFrame,
    identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
    broader_terms: Mapping[str, str] = MappingProxyType({}),
    max_disclosure: float = 0.95,
    min_documents: int = 2,
) -> Disclosures:
    """Find the terms whose disclosure score for any identifier exceeds ``max_disclosure``.

    A term must co-occur with an identifier, anywhere in the same document, in at least ``min_documents``
    documents. Texts are deduplicated before scoring, so a heavily duplicated text neither inflates the scores of
    its ordinary words nor dilutes the score of a name. Tokens inside an identifier aren't terms. With
    ``min_documents=1``, a name that appears only once alongside an identifier is also flagged, as is every other
    word unique to that text. Long texts with many identifiers are counted in full, split across several tasks.

    A term is replaced by its generalisation if that is itself safe, and otherwise by ``[REMOVED]``. Numbers of four
    or more digits are masked after the first two; other terms are looked up in the small ``broader_terms`` mapping.
    """
    versions = materialize(
        _build_distinct_texts(documents, identifier_types, broader_terms)
    )
    occurrences = versions.selectExpr("copies", "explode(terms) AS term")
    frequencies = aggregate_by(
        occurrences, ["term"], term_texts="count(*)", holders="sum(copies)"
    )
    frequencies = materialize(frequencies.filter(f"holders >= {min_documents}"))

    information_content = f"ln({versions.count()} / entity_texts)"
    # A term in more texts than this can't exceed the threshold, even if it occurs in every text with the entity.
    max_term_texts = f"entity_texts * exp({literal(1.0 - max_disclosure)} * {information_content}) + 1"
    entities = materialize(
        with_columns(
            _find_frequent_entities(versions, min_documents), ceiling=max_term_texts
        )
    )
    cooccurrences = _count_cooccurrences(versions, entities, frequencies, min_documents)
    score = f"try_divide({information_content} + ln(together / term_texts), {information_content})"
    max_scores = aggregate_by(
        cooccurrences, ["term"], disclosure=f"max({score})", holders="max(holders)"
    )
    terms = materialize(
        max_scores.filter(f"disclosure > {literal(float(max_disclosure))}")
    )

    unsafe_terms = terms.selectExpr("term AS broader", "true AS unsafe")
    generalised = attach(
        with_columns(terms, broader=_generalise_term("term", broader_terms)),
        unsafe_terms,
        "broader",
        spread_by="term",
    )
    replacement = f"IF(unsafe, {literal(REMOVED)}, broader) AS replacement"
    safe_terms = frequencies.filter(f"length(term) <= {_MAX_COMMON_LENGTH}").join(
        terms, "term", "anti"
    )
    return Disclosures(
        materialize(
            generalised.selectExpr("term", "disclosure", replacement, "holders")
        ),
        safe_terms.orderBy(F.desc("holders"), "term")
        .limit(_COMMON_TERMS)
        .select("term"),
    )


def sanitise(
    documents: DataFrame,
    disclosures: Disclosures,
    identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Add the ``spans`` of personal data found in each row's ``text``, and the resulting ``sanitised_text``.

    A span has a ``kind``, ``start``, ``end`` and ``replacement``. Spans cover direct identifiers and, with kind
    ``term``, every occurrence outside them of a term from :func:`find_disclosing_terms`. They are ordered by start
    and then by kind, and identifiers of different kinds may overlap.

    Null and empty texts have no spans and are unchanged. Long texts are not truncated. Duplicate rows get the
    same result regardless of their ids. Existing columns with these two names are overwritten and all others pass
    through. Empty input gives empty output.
    """
    rows, restore = isolate_columns(documents, missing="text IS NULL", **_INPUTS)
    occurrences = rows.selectExpr(
        "document", f"posexplode({all_matches('text', _TERM_PATTERN)}) AS (place, term)"
    )
    candidates = prefilter_by_key_hash(
        with_columns(occurrences, term="lower(term)"), "term", disclosures.terms
    )
    rare_terms = candidates.join(F.broadcast(disclosures.common), "term", "anti")
    matched_terms = attach(
        rare_terms,
        disclosures.terms,
        "term",
        "inner",
        spread_by="document",
        rows_per_key="holders",
    )
    hits = aggregate_by(
        matched_terms, ["document"], hits="collect_set(struct(place, replacement))"
    )
    rows = attach(rows, materialize(hits), "document")

    identifier_span = struct(
        start="one.start",
        kind_no="one.kind_no",
        end="one.end",
        kind="one.kind",
        replacement="concat('[', upper(one.kind), ']')",
    )
    term_span = struct(
        start="places[one.place].start",
        kind_no=str(len(identifier_types)),
        end="places[one.place].end",
        kind=literal(TERM),
        replacement="one.replacement",
    )
    term_spans = let(
        "places",
        find_match_spans("text", _TERM_PATTERN),
        f"transform(hits, one -> {term_span})",
    )
    sorted_spans = f"""sort_array(concat(
        transform({find_identifiers("text", identifier_types)}, one -> {identifier_span}), IF(hits IS NULL, array(), {term_spans})))"""
    filtered_spans = let(
        "reach",
        prefix_scan("transform(ordered, one -> one.end)", "greatest({}, {})"),
        f"filter(ordered, (one, at) -> one.kind != {literal(TERM)} OR one.end > coalesce(get(reach, at - 1), 0))",
    )
    output_span = struct(
        kind="one.kind", start="one.start", end="one.end", replacement="one.replacement"
    )
    return restore(
        with_column_no_pushdown(
            rows,
            "spans",
            f"transform({let('ordered', sorted_spans, filtered_spans)}, one -> {output_span})",
        ),
        spans="spans",
        sanitised_text=f"IF(missing, NULL, {replace_spans('text', 'spans', 'span.replacement')})",
    )


def _build_distinct_texts(
    documents: DataFrame,
    identifier_types: Sequence[IdentifierType],
    broader_terms: Mapping[str, str],
) -> DataFrame:
    """Return one row per distinct text: its hash (``version``), row count (``copies``), ``entities`` and ``terms``."""
    texts, _ = isolate_columns(documents, text=_INPUTS["text"])
    text_without_identifiers = replace_spans("text", "identifiers", "' '")
    tokenised = with_column_no_pushdown(
        texts, "identifiers", find_identifiers("text", identifier_types)
    ).selectExpr(
        "xxhash64(text) AS version",
        "array_distinct(transform(identifiers, one -> xxhash64(one.kind, one.identity))) AS entities",
        # A single string takes far fewer shuffle bytes than an array of short strings.
        f"array_join(array_distinct({all_matches(f'lower({text_without_identifiers})', _TERM_PATTERN)}), ' ') AS terms",
    )
    versions = aggregate_by(
        tokenised,
        ["version"],
        copies="count(*)",
        entities="first(entities)",
        terms="first(terms)",
    )
    return with_columns(
        versions,
        terms=_with_generalisations(
            "array_remove(split(terms, ' '), '')", broader_terms
        ),
    )


def _find_frequent_entities(versions: DataFrame, min_texts: int) -> DataFrame:
    """Return each ``entity`` found in at least ``min_texts`` texts, with its text count and ``footprint`` hash.

    Entities that occur in exactly the same texts have identical co-occurrences, so only one representative is kept.
    """
    mentions = versions.selectExpr("version", "explode(entities) AS entity")
    entities = aggregate_by(
        mentions, ["entity"], entity_texts="count(*)", footprint=_DOC_SET_HASH
    )
    frequent_entities = entities.filter(f"entity_texts >= {min_texts}")
    return aggregate_by(
        frequent_entities, ["footprint", "entity_texts"], entity="min(entity)"
    )


def _count_cooccurrences(
    versions: DataFrame, entities: DataFrame, frequencies: DataFrame, min_texts: int
) -> DataFrame:
    """Count the texts (``together``) that each term shares with its most strongly associated entities.

    Only terms within some entity's frequency ``ceiling`` are considered. A term that occurs in exactly the same
    texts as an entity already has the maximum score, so it skips the pairwise join. The remaining terms are reduced
    to one representative per ``footprint``, and the join is salted to spread texts with many pairs across tasks.
    """
    all_mentions = versions.selectExpr("version", "explode(entities) AS entity")
    mentions = materialize(
        attach(
            all_mentions,
            entities.drop("footprint"),
            "entity",
            "inner",
            "version",
            "entity_texts",
        )
    )
    candidates = materialize(
        _find_candidate_terms(
            versions, mentions, frequencies.filter(f"term_texts >= {min_texts}")
        )
    )
    terms = aggregate_by(
        candidates,
        ["term", "term_texts", "holders"],
        shared="count(*)",
        footprint=_DOC_SET_HASH,
    )
    terms_with_entities = attach(
        terms.filter(f"shared >= {min_texts}"), entities, "footprint", spread_by="term"
    )
    terms = materialize(
        with_columns(
            terms_with_entities, is_settled="entity_texts <=> term_texts"
        ).drop("entity", "ceiling")
    )

    unmatched_terms = terms.filter("NOT is_settled").drop("entity_texts")
    representatives = materialize(
        aggregate_by(
            unmatched_terms, ["footprint"], term="min(term)", fewest="min(term_texts)"
        )
    )
    occurrences = attach(
        candidates.select("version", "term"),
        representatives,
        "term",
        "inner",
        "version",
        "fewest",
    )
    pairs = SaltedJoin("version", occurrences, mentions)(
        occurrences, mentions, "term"
    ).filter("fewest <= ceiling")
    counts = aggregate_by(
        pairs, ["footprint", "entity", "entity_texts"], together="count(*)"
    )
    max_counts = aggregate_by(
        counts.filter(f"together >= {min_texts}"),
        ["footprint", "entity_texts"],
        most="max(together)",
    )
    counts_by_footprint = materialize(
        aggregate_by(
            max_counts, ["footprint"], ties="collect_list(struct(entity_texts, most))"
        )
    )
    partial_matches = attach(
        unmatched_terms, counts_by_footprint, "footprint", "inner", spread_by="term"
    )
    term_columns = ("term", "term_texts", "holders")
    exact_matches = terms.filter("is_settled").selectExpr(
        *term_columns, "entity_texts", "entity_texts AS together"
    )
    return exact_matches.union(
        partial_matches.selectExpr(*term_columns, "inline(ties)")
    )


def _find_candidate_terms(
    versions: DataFrame, mentions: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the terms in each text that are rare enough to disclose one of its entities."""
    frequency_limits = materialize(
        aggregate_by(mentions, ["version"], highest="max(ceiling)")
    )
    max_frequency = frequency_limits.selectExpr("coalesce(max(highest), 0D)").first()[0]
    rare_terms = frequencies.filter(F.col("term_texts") <= max_frequency)
    texts = attach(
        prefilter_by_key_hash(versions, "version", frequency_limits),
        frequency_limits,
        "version",
        "inner",
    )
    occurrences = prefilter_by_key_hash(
        texts.selectExpr("version", "highest", "explode(terms) AS term"),
        "term",
        rare_terms,
    )
    return attach(
        occurrences, rare_terms, "term", "inner", "version", "term_texts"
    ).filter("term_texts <= highest")


def _generalise_term(term: Sql, broader_terms: Mapping[str, str]) -> Sql:
    """Build an expression for the term's generalisation, falling back to the term itself."""
    masked_number = f"IF({term} RLIKE '^[0-9]{{4,}}$', rpad(left({term}, 2), length({term}), 'x'), {term})"
    return (
        f"coalesce({literal(dict(broader_terms))}[{term}], {masked_number})"
        if broader_terms
        else masked_number
    )


def _with_generalisations(terms: Sql, broader_terms: Mapping[str, str]) -> Sql:
    """Build an expression for the distinct union of ``terms`` and their generalisations."""
    generalisable_terms = (
        f"filter(own, term -> term < ':' OR {is_in_null_safe('term', broader_terms)})"
    )
    generalisations = f"transform({generalisable_terms}, term -> {_generalise_term('term', broader_terms)})"
    return let("own", terms, f"array_union(own, {generalisations})")
