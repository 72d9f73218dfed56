"""Test the transducer against sorted lists, and the audit against Python and SQL references. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doordrop.definitions import definition
from doordrop.llm.divergence import audit_sources
from doordrop.llm.jobs import compare_sources
from doordrop.llm.transducer import UNKNOWN, Transducer, build_transducer
from tests.helpers import SMALL_TASK_SETTINGS, assert_same_rows, session_with_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TERMS = st.sets(
    st.lists(st.sampled_from(b"\x00?@ab\x7f\x80\xff"), min_size=1, max_size=5).map(
        bytes
    ),
    max_size=40,
)


@settings(database=None, deadline=None, max_examples=300)
@given(TERMS, TERMS)
def test_transducer_maps_terms_to_ordinals_and_is_minimal(vocab, other_terms):
    terms = sorted(vocab)
    queries = sorted(vocab | other_terms, key=len)
    transducer = Transducer.from_bytes(build_transducer(terms).to_bytes())
    offsets = np.cumsum([0, *map(len, queries)])
    ordinals = transducer.ordinals(
        np.frombuffer(b"".join(queries), np.uint8), offsets[:-1], offsets[1:]
    )
    assert list(ordinals) == [
        terms.index(term) if term in vocab else UNKNOWN for term in queries
    ]

    prefixes = {
        b"",
        *(term[:length] for term in terms for length in range(len(term) + 1)),
    }
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.is_final) == len(suffix_sets)


def test_rejects_unsorted_terms():
    with pytest.raises(ValueError, match="ascending"):
        build_transducer([b"b", b"a"])


def reference_divergence(
    corpus: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in corpus:
        terms = [
            term.lower()
            for term in re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
        ]
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    results = []
    for lang, sources in term_freqs.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        distributions = {}
        for source, counts in [
            *sources.items(),
            (None, sum(sources.values(), Counter())),
        ]:
            total = sum(counts[term] + 5 for term in vocab)
            distributions[source] = {
                term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab
            }
        overall = distributions.pop(None)
        for source, dist in distributions.items():
            others = (other for other in distributions if other != source)
            pairs = sorted(
                (
                    -sum(abs(dist[t] - distributions[other][t]) for t in vocab),
                    other.encode(),
                )
                for other in others
            )
            distinctive = sorted(
                (overall[t] - dist[t], t)
                for t in vocab
                if sources[source][t] and dist[t] > overall[t]
            )
            for part, items in (("pair", pairs), ("term", distinctive[:top_terms])):
                results += [
                    (lang, source, part, item.decode(), -neg_score, i + 1)
                    for i, (neg_score, item) in enumerate(items)
                ]
    return sorted(results)


@pytest.mark.parametrize("in_pieces", [False, True], ids=["ordinary", "oversized"])
def test_audit_matches_python_reference(spark, monkeypatch, in_pieces):
    if in_pieces:
        for name, size in {"SOURCES_PER_BLOCK": 2, "TERMS_PER_BLOCK": 64}.items():
            monkeypatch.setattr(f"doordrop.llm.divergence.{name}", size)
        monkeypatch.setattr("doordrop.llm.vocabulary.SHARD_BYTES", 300)
        monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    sources = ["web", "web", "web", "books", "Éire", "\N{ROCKET}", "\uffee", "", None]
    corpus = [
        (
            random_text(rng, 80).title(),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for _ in range(99)
    ]
    corpus += [(text, "en", "odd") for text in EDGE_CASE_TEXTS] * 3
    corpus += [("Zeta_\uffee@\N{ROCKET}[ÄÖ`äö{a1b", "de", "ties")] * 4
    corpus += [
        (None, "en", "silent"),
        ("too rare", "xx", "one"),
        ("12 34", "xx", "two"),
        ("alone", "yy", "one"),
    ]
    texts, langs, doc_sources = map(list, zip(*corpus))
    input_df = documents(
        session_with_settings(spark, SMALL_TASK_SETTINGS if in_pieces else {}),
        texts,
        lang=langs,
        source=doc_sources,
    )
    assert sorted(
        audit_sources(input_df, min_documents=3, top_terms=6).collect()
    ) == reference_divergence(corpus, 3, 6)


def test_handles_empty_table_and_empty_vocabulary(spark):
    assert audit_sources(documents(spark, [])).isEmpty()
    assert sorted(
        audit_sources(documents(spark, ["a", None], source=["x", "y"])).collect()
    ) == [
        ("en", "x", "pair", "y", 0, 1),
        ("en", "y", "pair", "x", 0, 1),
    ]


def test_job_matches_sql_definition(spark, larger_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{larger_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(definition("source_divergence")).to_arrow_table()
    assert expected.num_rows > 3_000
    assert_same_rows(compare_sources(spark, larger_dir), expected)
