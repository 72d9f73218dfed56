"""Jobs that apply the corpus operators to the tables in a data directory.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``labels``: ``doc_id``, ``quality`` (0 or 1), ``toxic`` (0 or 1), for a subset of the documents
* ``pages``: ``page_id``, ``url``, ``html``
* ``embeddings``: ``vec_id``, ``embedding``, ``label``
* ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import Sql, with_columns, with_column_no_pushdown, literal
from doordrop.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from doordrop.llm.digests import digest_lists, digest_parts
from doordrop.llm.divergence import audit_sources
from doordrop.llm.embedding_dedup import find_near_duplicate_vectors
from doordrop.llm.frames import read_table, read_texts
from doordrop.llm.identifiers import IDENTIFIER_TYPES
from doordrop.llm.mixing import (
    DIMENSIONS,
    Mixture,
    fit_mixture,
    sample_mixture,
    compute_tempered_targets,
)
from doordrop.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from doordrop.llm.prefix_trie import build_prefix_trie
from doordrop.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from doordrop.llm.quality_rules import apply_quality_rules, fit_log_ratios
from doordrop.llm.sanitising import TERM, find_disclosing_terms, sanitise
from doordrop.llm.secret_scan import build_dictionary, fit_secret_model, scan_secrets
from doordrop.llm.simhash import near_duplicates
from doordrop.llm.site_templates import extract_main_text
from doordrop.llm.starter_findings import CODE_WORDS, generate_starter_findings
from doordrop.llm.topics import with_topics
from doordrop.llm.turns import digest_turns
from doordrop.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    compute_host_reputation,
    extract_path,
)
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

_IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels for evaluation."""
    statistics = compute_document_statistics(read_texts(spark, data_dir, "documents"))
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(f"NOT {_IS_HOLDOUT}")
    )
    return score_quality(statistics, model).selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {literal(MIN_QUALITY_SCORE)}) AS predicted",
        "ridge_score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    return near_duplicates(read_texts(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credentials detected in each document, along with its redacted text."""
    return with_secret_scan(read_texts(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "redacted_text",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus's tokens, upweighting small sources, languages and topics.

    Topics are learned from the texts. Each row also reports whether raking ``converged`` and the largest
    deviation from a target share (``miss``).
    """
    profiles = build_token_profiles(
        with_topics(read_texts(spark, data_dir, "documents"))
    )
    mixture = fit_tempered_mixture(profiles)
    return with_columns(
        sample_mixture(profiles, mixture),
        converged=literal(mixture.converged),
        miss=literal(mixture.miss),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into as few training sequences as possible, splitting only long ones."""
    return build_packing_plan(read_texts(spark, data_dir, "documents"), tokenizer_file)


def write_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents as in ``pack_documents`` and return the token ids of each training sequence."""
    return assemble_sequences(
        build_packed_chunks(read_texts(spark, data_dir, "documents"), tokenizer_file)
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document, without including the values in the output.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the direct identifier spans, which don't
    depend on the rest of the corpus.
    """

    def format_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents = read_texts(spark, data_dir, "documents")
    return sanitise(documents, find_disclosing_terms(documents)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in IDENTIFIER_TYPES
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind != {literal(TERM)})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the length, diversity and trust rules."""
    documents = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return with_quality_verdicts(documents, data_dir).drop("text", "lang")


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors within each label by cosine similarity and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation from labelled pages.

    A page inherits the label of the document whose id ends its path, as in ``/en/482.html``. It counts as
    bad if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = f"try_cast(regexp_extract({extract_path('url')}, {literal(r'/([0-9]++)(\.\w+|/)?$')}) AS bigint)"
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(1 - int(quality), int(toxic)) = 1 AS bad"
    )
    keyed_pages = pages.selectExpr("page_id", "url", f"{doc_id} AS doc_id")
    page_labels = SaltedJoin("doc_id", keyed_pages)(keyed_pages, labels, "page_id")
    return filter_urls(
        pages, compute_host_reputation(pages, page_labels), URL_RULES
    ).drop("url")


def map_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which conversations share a prefix of turns, and how much text prefix sharing would save."""
    return summarize_trie(digest_turns(read_table(spark, data_dir, "conversations")))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure word distribution divergence between sources per language, and list each source's distinctive words."""
    return audit_sources(read_texts(spark, data_dir, "documents"))


def summarize_trie(turns: DataFrame) -> DataFrame:
    """Return the trie nodes for hashed turns, each with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns)
    node_keys = ["conv_id", "depth"]
    digests = digest_lists(materialize(trie.endings), node_keys, "member")
    return trie.nodes.join(digests, node_keys, "left").selectExpr(
        *trie.nodes.columns, "coalesce(member_sha256, sha2('', 256)) AS ends_sha256"
    )


def summarize_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return sizes and digests of each conversation's turns and loss text, derived only from the formatted text."""
    parsed = with_column_no_pushdown(formatted, "parsed", template.read_turns("text"))
    parts = with_columns(
        with_column_no_pushdown(
            parsed, "loss", extract_loss_text("text", "loss_spans")
        ),
        n_turns="size(parsed)",
        turns=r"array_join(transform(parsed, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
        loss_chars="length(loss)",
        formatted_chars="length(text)",
    )
    digests = digest_parts(
        parts,
        ["conv_id"],
        ["turns", "loss"],
        ["n_turns", "loss_chars", "formatted_chars"],
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def with_quality_verdicts(documents: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules, using documents with ``quality`` 1 in the ``labels`` table as the trusted set."""
    trusted = read_table(documents.sparkSession, data_dir, "labels").filter(
        "int(quality) = 1"
    )
    return apply_quality_rules(documents, fit_log_ratios(documents, trusted))


def with_secret_scan(documents: DataFrame) -> DataFrame:
    """Scan for secrets using a dictionary built from the documents and a forest trained on the starter findings."""
    dictionary = sorted({*build_dictionary(documents), *CODE_WORDS})
    model = fit_secret_model(
        generate_starter_findings(documents.sparkSession, dictionary), dictionary
    )
    return scan_secrets(documents, model)


def build_token_profiles(documents: DataFrame) -> DataFrame:
    """Materialize each document's id, source, language, topic and token count."""
    return materialize(documents.select("doc_id", *DIMENSIONS, "n_tokens"))


def fit_tempered_mixture(profiles: DataFrame) -> Mixture:
    """Fit a mixture that samples half of the tokens at temperature-scaled target shares."""
    return fit_mixture(profiles, compute_tempered_targets(profiles))


def build_packed_chunks(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each chunk with its token ``ids``, their checksum, and its position in a sequence.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_chunks(_build_chunks(documents, tokenizer_file))


def build_packing_plan(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack as in :func:`build_packed_chunks`, but drop the token ids to avoid storing or shuffling them."""
    return pack_chunks(_build_chunks(documents, tokenizer_file).drop("ids"))


def _build_chunks(documents: DataFrame, tokenizer_file: str | None) -> DataFrame:
    chunks = tokenize_and_chunk(
        documents, tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return with_columns(chunks, ids_crc32="crc32(ids)")
