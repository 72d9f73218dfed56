"""Tests for PII detection against reference regexes, and disclosure on known co-occurrences. All PII is synthetic."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from doordrop.llm import sanitising
from doordrop.llm.identifiers import IDENTIFIER_TYPES, build_name_identifier_type
from doordrop.llm.jobs import find_personal_data
from doordrop.llm.sanitising import find_disclosing_terms, sanitise
from tests.helpers import column, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, physical_plan, random_text


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [span for _, _, span in matches]


def test_identifier_spans_match_reference_detectors(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"+@.- ()a09\N{GRINNING FACE}",
        "a@b.c",
        "1.2.3.",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-99",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]
    texts += ["é 10.0.0.1, " * 20_000, "1 " * 200_000, "a@b" + ".c" * 50_000]
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")
    for row, text in zip(
        rows(find_personal_data(spark, tmp_path), "doc_id"), texts, strict=True
    ):
        expected = reference_spans(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_DETECTORS
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_disclosing_terms_are_generalised_or_redacted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    pii_texts = [
        f"{random_text(rng, 1)} {'de ' * n}Quillon plays theorbo at 90417, kim@example.org"
        for n in range(12)
    ]
    clean = [
        f"{random_text(rng, 40)} plays lute at 90{n:03} write to" for n in range(300)
    ]
    texts = [
        *pii_texts,
        "Ask QUILLON about the theorbo in 90417.",
        *clean,
        "write to Ada Example at 10.0.0.1 once",
    ]
    identifier_types = (*IDENTIFIER_TYPES, build_name_identifier_type(["ada example"]))
    corpus = documents(spark, texts)
    disclosures = find_disclosing_terms(
        corpus,
        identifier_types,
        broader_terms={"theorbo": "lute", "quillon": "nickname"},
    )

    expected_disclosure = math.log(len(texts) * 12 / (12 * 13)) / math.log(
        len(texts) / 12
    )
    assert {
        row.term: row.disclosure for row in disclosures.terms.collect()
    } == pytest.approx(
        dict.fromkeys(("quillon", "nickname", "theorbo", "90417"), expected_disclosure)
    )
    assert ("plays",) in disclosures.common.collect()
    sanitised_df = sanitise(corpus, disclosures, identifier_types)
    actual = column(sanitised_df, "sanitised_text", "doc_id")
    assert actual[0].endswith(" [REMOVED] plays lute at 90xxx, [EMAIL]")
    assert actual[12:] == [
        "Ask [REMOVED] about the lute in 90xxx.",
        *clean,
        "write to [NAME] at [IP] once",
    ]
    assert not re.findall("Python|Arrow", physical_plan(sanitised_df))


def test_redacts_name_far_from_its_identifier(spark):
    # The name and email address are synthetic.
    filler = "and so on " * 200
    letters = [
        f"Quillon {filler * (n % 2)} letter {n} kim@example.org" for n in range(10)
    ]
    corpus = documents(
        spark, [*letters, *(f"and so on letter {n}" for n in range(300))]
    )
    disclosures = find_disclosing_terms(corpus)
    assert {row.term: row.disclosure for row in disclosures.terms.collect()} == {
        "quillon": pytest.approx(1)
    }
    actual = column(sanitise(corpus, disclosures), "sanitised_text", "doc_id")
    assert actual[:10] == [
        f"[REMOVED] {filler * (n % 2)} letter {n} [EMAIL]" for n in range(10)
    ]


@pytest.mark.parametrize("max_disclosure", [0.6, 0.95])
def test_disclosure_scores_match_brute_force_on_deduplicated_texts(
    spark, max_disclosure
):
    # The words and email addresses are synthetic. Local parts of the addresses also occur as standalone terms.
    rng, items_by_text = random.Random(0), {}
    for _ in range(300):
        person_ids = rng.sample(range(80), rng.randrange(3))
        terms = [f"w{n}" for n in person_ids if rng.random() < 0.8] + [
            f"w{rng.randrange(2000)}" for _ in range(20)
        ]
        entities = [
            f"w{n}@{host}.example"
            for n in person_ids
            for host in ("home", "work")[: 1 + n % 2]
        ]
        items_by_text[" ".join(terms + entities)] = {*terms, *entities}
    postings = {
        item: {text for text in items_by_text if item in items_by_text[text]}
        for item in set().union(*items_by_text.values())
    }
    expected = {}
    for entity in (item for item in postings if "@" in item):
        for term in (item for item in postings if "@" not in item):
            if (cooccurrences := len(postings[entity] & postings[term])) >= 2:
                score = 1 + math.log(cooccurrences / len(postings[term])) / math.log(
                    len(items_by_text) / len(postings[entity])
                )
                if score > expected.get(term, max_disclosure):
                    expected[term] = score

    corpus = documents(
        spark, [*items_by_text, *rng.choices(list(items_by_text), k=200)]
    )
    actual = find_disclosing_terms(
        corpus, max_disclosure=max_disclosure
    ).terms.collect()
    assert expected and {row.term: row.disclosure for row in actual} == pytest.approx(
        expected
    )


def test_identifier_dense_logs_do_not_cause_join_explosion(spark, monkeypatch):
    # The log lines, name and addresses are synthetic.
    rng = random.Random(0)
    join_row_counts = []
    original_join = sanitising.SaltedJoin
    lines = [f"login user{n} from 10.0.{n // 250}.{n % 250}" for n in range(4000)]
    logs = ["\n".join(rng.sample(lines, 1000)) for _ in range(16)]
    texts = [
        "Belmira Oxtoby has a cold, write to bo@example.org",
        "she has a cold, login from home to write",
        *logs,
    ]
    monkeypatch.setattr(
        sanitising,
        "SaltedJoin",
        lambda *args: join_row_counts.append(args[1].count()) or original_join(*args),
    )
    corpus = documents(spark, texts)
    actual = column(
        sanitise(corpus, find_disclosing_terms(corpus, min_documents=1)),
        "sanitised_text",
        "doc_id",
    )
    assert actual[:2] == ["[REMOVED] [REMOVED] has a cold, write to [EMAIL]", texts[1]]
    assert (
        set(actual[2:]) == {"\n".join(["login [REMOVED] from [IP]"] * 1000)}
        and join_row_counts[0] < 50
    )


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    overlapping = "\ufeffmail 10.0.0.1@a.bc or +4111 1111 1111 1111.0.0.1 now"
    corpus = documents(
        spark,
        [*EDGE_CASE_TEXTS, overlapping, overlapping],
        doc_id=[None, *range(1, 8), 7],
    )
    for df in (corpus.limit(0), corpus):
        actual = sanitise(df, find_disclosing_terms(df)).collect()
        assert len(actual) == df.count()
    assert {row.text: row.sanitised_text for row in actual} == {
        text: text for text in EDGE_CASE_TEXTS
    } | {overlapping: "\ufeffmail [EMAIL] or +[CARD].0.0.1 now"}
    assert {row.hits for row in actual} == {"mine"}
