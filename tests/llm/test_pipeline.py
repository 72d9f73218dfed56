"""End-to-end tests of the pipeline stages on a synthetic corpus with known cases. The credential is fake."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from doordrop.llm.jobs import TOKENIZER_FILE
from doordrop.llm.packing import assemble_sequences
from doordrop.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, random_text

SECRET = "9f2c4e7a1b8d3056c7e9a2f41d6b80c35e7f19ab"


def write_labels(data_dir, positive_ids) -> None:
    labels = {
        "doc_id": pa.array(positive_ids, pa.int64()),
        "quality": pa.array([1] * len(positive_ids), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")


def decode_documents(chunks) -> dict[int | None, str]:
    """Reconstruct each document's text from the token ids of its chunks."""
    ids_by_doc = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.piece):
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return {
        doc_id: tokenizer.decode([token for token in ids if token])
        for doc_id, ids in ids_by_doc.items()
    }


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [random_text(rng, 200) for _ in range(200)]
    clean[7] += f' token = "{SECRET}"'
    noisy = [random_text(rng, 200).replace(" ", "$$ ") for _ in range(20)]
    texts = [*clean, *noisy, *EDGE_CASE_TEXTS, clean[3].replace(" ", "\n"), clean[5]]
    ids = [*range(len(texts) - 1), 5]
    sources = rng.choices(["web", "web", "books", None], k=len(texts))
    write_labels(tmp_path, range(100))

    docs = documents(spark, texts, doc_id=ids, source=sources)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    assert [row.doc_id for row in outputs["quality_rules"]] == sorted(
        [*range(200), 5, len(texts) - 2]
    )
    assert [row.text for row in outputs["near_duplicates"]] == clean
    redacted = [text.replace(SECRET, "[SECRET]") for text in clean]
    assert [(row.text, row.n_chars) for row in outputs["secrets"]] == [
        (text, len(text)) for text in redacted
    ]
    assert 75 < len(outputs["mixing"]) < 125 and set(outputs["mixing"]) <= set(
        outputs["secrets"]
    )
    assert decode_documents(outputs["packing"]) == {
        row.doc_id: row.text for row in outputs["mixing"]
    }


def test_downstream_stages_handle_edge_case_rows_independently(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *[f'token = "{SECRET}"'] * 2, "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 7, 7, None]
    docs = materialize(
        documents(
            spark, texts, doc_id=ids, lang=[None, "en"] * 5, source=["web", None] * 5
        )
    )
    stages = dict(corpus_pipeline.STAGES[1:])
    outputs = {
        name: stage(spark, docs, str(tmp_path)) for name, stage in stages.items()
    }
    assert all(outputs[name].dtypes == docs.dtypes for name in list(stages)[:-1])

    assert Counter(
        row.doc_id for row in outputs["near_duplicates"].collect()
    ) == Counter([0, 3, 4, 5, 6, 7, None])
    redacted = outputs["secrets"].collect()
    assert Counter(row.text for row in redacted) == Counter(
        text and text.replace(SECRET, "[SECRET]") for text in texts
    )
    sampled_counts = Counter(outputs["mixing"].collect())
    assert all(
        count == Counter(docs.collect())[row] for row, count in sampled_counts.items()
    )
    chunks = outputs["packing"].collect()
    assert decode_documents(chunks) == {
        doc_id: (text or "") * ids.count(doc_id) for doc_id, text in zip(ids, texts)
    }
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(outputs["packing"]).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in chunks
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    write_labels(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_duplicates", "mixing", "packing"]
)
def test_stage_does_not_rescan_materialized_tables_for_size(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        "doordrop.llm.frames._size_in_bytes",
        lambda df: pytest.fail("A table was read again."),
    )
    rng = random.Random(0)
    write_labels(tmp_path, range(20))
    docs = documents(spark, [random_text(rng, 200) for _ in range(20)])
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()


def test_mixing_stage_does_not_collect_texts_to_driver(spark, sample_dir, monkeypatch):
    docs = documents(spark, ["red green", "red blue", "oak elm", "oak ash"])
    collected_columns = []
    to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_columns.append(df.columns) or to_arrow(df),
    )
    assert corpus_pipeline.keep_mixture(spark, docs, sample_dir).columns == docs.columns
    assert collected_columns and not any(
        {"version", "buckets", "text"} & set(columns) for columns in collected_columns
    )
