"""Find and redact credentials in text.

High-recall patterns extract candidates: complete assigned values of any length, long unbroken tokens and
private-key blocks. Most are words, hashes, identifiers or placeholders. A random forest trained on labelled
findings separates these from secrets using length, character transitions, dictionary coverage, path and
neighbouring words. Scanning is a single projection over the texts, with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import (
    Sql,
    with_column_no_pushdown,
    literal,
    struct,
    aggregate_by,
)
from doordrop.llm.forest import Forest, fit_forest
from doordrop.llm.frames import bounded_sample, isolate_columns
from doordrop.llm.text import (
    all_matches,
    excerpt,
    let,
    find_match_spans,
    replace_spans,
    prefix_scan,
    with_excerpts,
)

REDACTED = "[SECRET]"

_KEY_MARKER = r"-{{4,5}} ?{} [A-Z0-9 ]{{0,30}}PRIVATE KEY(?: BLOCK)? ?-{{4,5}}"
# Match through the END marker or, for a truncated block, through its header and base64 lines.
_KEY_BLOCK = (
    rf"{_KEY_MARKER.format('BEGIN')}(?:(?:[^-]++|-(?!-{{3,4}} ?(?:BEGIN|END) ))*+{_KEY_MARKER.format('END')}"
    r"|(?:(?:\s|\\[nr])++(?:[A-Z][\w-]*+: [^\n\\]*+|[\w+/=]{16,}+|[\w+/]*+=++))*+)"
)
# The operator between a name and its value, and the "://user:" between a URL's scheme and password.
_ASSIGNMENT = r"(?>:=|=>|(?<!=)=++|:(?!//))[ \t]*+"
_URL_USER = r"://[^\s:/@]*+:"
_VALUE_PREFIX = rf"""^(?:{_URL_USER}|{_ASSIGNMENT}["'`]?)"""
# Each pattern is matched separately because a quoted value may contain nested candidates.
_CANDIDATE_PATTERNS = (
    # A complete quoted value, and an unquoted value up to whitespace or the next assignment in a list.
    _ASSIGNMENT
    + "(?:"
    + "|".join(rf"{quote}(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'`")
    + ")",
    rf"""{_URL_USER}[^\s/"'`]+(?=@[\w\[-])|{_ASSIGNMENT}(?:[^\s"'`,;&]++|[,;&](?![\w.-]++=|[\s"'`]|\z))++""",
    # A private-key block, or any long unbroken token.
    rf"{_KEY_BLOCK}|(?<![\w+/-])[\w+/-]{{16,}}+(?:\.[\w-]{{10,}}+)*+(?:={{1,2}}+(?![^\s,;]))?",
)

# Known provider key prefixes, and keywords that indicate the type of a value or file.
_ISSUER_PREFIX = "^(-----BEGIN|---- BEGIN|AIza|AKIA|ASIA|eyJ|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-)"
_CREDENTIAL_WORDS = r"auth|bearer|credential|key|pass(w|phrase|\b)|pwd|secret|token"
_DIGEST_WORDS = (
    r"checksum|commit|digest|etag|hash|(?<![a-z])id\b|md5|revision|sha\d|uuid|version"
)
_PLACEHOLDER_WORDS = (
    r"changeme|dummy|example|placeholder|redacted|sample|xxxx|your|^[$<\[{*]"
)
_SETTINGS_PATHS = (
    r"\.env|\.ini|\.pem|\.properties|\.ya?ml|config|credential|secret|settings"
)
_SAMPLE_PATHS = r"\.lock|\.md|docs?/|example|fixture|sample|test"
_MIN_WORD, _MAX_WORD = 4, 12
_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_PRECEDING_CONTEXT = excerpt(
    f"greatest(one.lead_start - {_CHARS_BEFORE}, 0)", "one.start"
)
_FINDING = struct(
    value="one.value",
    before=f"right(regexp_replace({_PRECEDING_CONTEXT}, {literal(r'[ \t]+')}, ' '), {_CHARS_BEFORE})",
    after=excerpt("one.end", f"one.end + {_CHARS_AFTER}"),
    path="path",
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    dictionary: tuple[str, ...]
    forest: Forest


def build_dictionary(documents: DataFrame, size: int = 3000) -> list[str]:
    """Return the top ``size`` words of 4 to 12 lower-case ASCII letters, ranked by document frequency."""
    words = all_matches("text", f"(?<![a-z])[a-z]{{{_MIN_WORD},{_MAX_WORD}}}+(?![a-z])")
    counts = aggregate_by(
        documents.selectExpr(f"explode(array_distinct({words})) AS word"),
        ["word"],
        texts="count(*)",
    )
    return [
        row.word
        for row in counts.orderBy(F.desc("texts"), "word").limit(size).collect()
    ]


def list_findings(documents: DataFrame, path: Sql = "source") -> DataFrame:
    """Return one finding per candidate, with its ``doc_id``, for manual labelling. Null texts produce no rows."""
    rows, _ = _with_candidates(documents, path, doc_id="doc_id")
    findings = with_excerpts("text", f"transform(candidates, one -> {_FINDING})")
    return rows.filter("size(candidates) > 0").selectExpr(
        "doc_id", f"inline({findings})"
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretModel:
    """Train the secret classifier on at most ``max_findings`` labelled findings.

    A finding has a candidate ``value``, the context ``before`` and ``after`` it, its file ``path``, and an
    ``is_secret`` label. Rows without a label or value are ignored, and other nulls become empty strings. With no
    training data, the model classifies every candidate as a secret.
    """
    finding_struct = struct(
        **{
            name: f"coalesce({name}, '')"
            for name in ("value", "before", "after", "path")
        }
    )
    labelled = findings.filter("is_secret IS NOT NULL AND value != ''").selectExpr(
        f"{finding_struct} AS finding", "double(is_secret) AS label"
    )
    features = _build_features(dictionary)
    examples = with_column_no_pushdown(
        bounded_sample(labelled, "finding", max_findings),
        "features",
        struct(**features),
    )
    forest = fit_forest(
        examples.select("label", "features.*"), list(features), n_trees, max_depth, seed
    )
    return SecretModel(tuple(dictionary), forest)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Sql = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets`` and the ``redacted_text`` to each row.

    Each secret has a ``start``, an ``end`` and a ``score`` (the fraction of trees that voted for it) of at least
    ``min_score``. Secrets nested inside another are omitted. ``path`` is the column holding the text's source
    path; null is treated as an empty path.

    Null and empty texts have no candidates and are unchanged. Rows are scanned independently and without
    truncation, so duplicates get the same result. Existing columns with these three names are overwritten and all
    others pass through. Empty input gives empty output.
    """
    rows, restore = _with_candidates(documents, path)
    features = let("finding", _FINDING, struct(**_build_features(model.dictionary)))
    score = let("features", features, model.forest.vote_share("features"))
    scored_span = struct(start="one.start", end="one.end", score=score)
    scored_candidates = with_excerpts(
        "text", f"transform(candidates, one -> {scored_span})"
    )
    running_max_end = prefix_scan(
        "transform(likely, one -> one.end)", "greatest({}, {})"
    )
    outermost_spans = let(
        "reach",
        running_max_end,
        "filter(likely, (one, at) -> one.end > coalesce(get(reach, at - 1), 0))",
    )
    secret_spans = let(
        "likely",
        f"filter({scored_candidates}, one -> one.score >= {literal(float(min_score))})",
        outermost_spans,
    )
    secrets = f"IF(size(candidates) = 0, array(), {secret_spans})"
    return restore(
        with_column_no_pushdown(rows, "secrets", secrets),
        n_candidates="bigint(size(candidates))",
        secrets="secrets",
        redacted_text=replace_spans("text", "secrets", literal(REDACTED)),
    )


def _with_candidates(
    documents: DataFrame, path: Sql, **inputs: Sql
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    rows, restore = isolate_columns(
        documents, text="text", path=f"coalesce(string({path}), '')", **inputs
    )
    matches = ", ".join(
        find_match_spans("coalesce(text, '')", pattern)
        for pattern in _CANDIDATE_PATTERNS
    )
    # The field order sorts candidates by start offset, then by descending length.
    candidate = struct(
        start="match.end - length(bare)",
        order="-match.end",
        lead_start="match.start",
        end="match.end",
        value="bare",
    )
    trimmed_candidate = let(
        "bare", f"regexp_replace(match.value, {literal(_VALUE_PREFIX)}, '')", candidate
    )
    is_first_occurrence = "at = 0 OR one.start != proposed[at - 1].start OR one.end != proposed[at - 1].end"
    sorted_candidates = (
        f"sort_array(transform(concat({matches}), match -> {trimmed_candidate}))"
    )
    distinct_candidates = let(
        "proposed",
        sorted_candidates,
        f"filter(proposed, (one, at) -> {is_first_occurrence})",
    )
    return with_column_no_pushdown(rows, "candidates", distinct_candidates), restore


def _build_features(dictionary: Sequence[str]) -> dict[str, Sql]:
    """Return the model's features as SQL expressions over a struct named ``finding``."""

    def match_rate(pattern: str) -> Sql:
        return (
            f"regexp_count(finding.value, {literal(pattern)}) / length(finding.value)"
        )

    def has_match(text: Sql, pattern: str) -> Sql:
        return f"double({text} RLIKE {literal(pattern)})"

    context_before = f"right(finding.before, {_CHARS_BEFORE})"
    context = f"concat({context_before}, ' ', left(finding.after, {_CHARS_AFTER}))"
    return {
        "length": "double(length(finding.value))",
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "hex_digits": match_rate("[0-9A-Fa-f]"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_changes": match_rate(r"\p{Alnum}(?=\P{Alnum})"),
        "consonant_vowel_changes": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "spaces": match_rate(" "),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": _dictionary_coverage("finding.value", dictionary),
        "issuer_prefix": has_match("finding.value", _ISSUER_PREFIX),
        "placeholder": has_match("finding.value", f"(?i){_PLACEHOLDER_WORDS}"),
        "settings_path": has_match("finding.path", f"(?i){_SETTINGS_PATHS}"),
        "sample_path": has_match("finding.path", f"(?i){_SAMPLE_PATHS}"),
        "assigned": has_match(context_before, r"""[=:]>? ?["'`]?\z"""),
        "named_as_credential": has_match(
            context_before,
            rf"(?i)({_CREDENTIAL_WORDS})\w{{0,4}}(\W+is)?\W{{1,6}}\z|://[^\s:/]*:\z",
        ),
        "credential_nearby": has_match(context, f"(?i){_CREDENTIAL_WORDS}"),
        "digest_nearby": has_match(context, f"(?i){_DIGEST_WORDS}"),
    }


def _dictionary_coverage(value: Sql, dictionary: Sequence[str]) -> Sql:
    """Build an expression for the fraction of a value's characters covered by dictionary words."""
    substrings = f"regexp_extract_all(lower({value}), '(?s)(?=(.{{1,{_MAX_WORD}}}))')"
    is_dictionary_word = (
        f"left(letters, width) IN ({', '.join(map(literal, ['', *dictionary]))})"
    )
    match_lengths = f"transform(sequence({_MIN_WORD}, {_MAX_WORD}), width -> IF({is_dictionary_word}, least(width, length(letters)), 0))"
    running_max_end = prefix_scan(
        f"transform({substrings}, (letters, at) -> at + array_max({match_lengths}))",
        "greatest({}, {})",
    )
    return f"size(filter({running_max_end}, (covered_to, at) -> covered_to > at)) / length({value})"
