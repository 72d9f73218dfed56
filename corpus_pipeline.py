"""Convert raw documents into packed training sequences in five stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, regardless of column names. Every stage processes texts without truncation and
returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py <data folder> <new folder>`` writes one row per training sequence.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doordrop.llm import jobs
from doordrop.llm.frames import read_texts, isolate_columns
from doordrop.llm.mixing import sample_mixture
from doordrop.llm.packing import assemble_sequences
from doordrop.llm.simhash import drop_near_duplicates
from doordrop.llm.topics import with_topics
from doordrop.sources.scratch import clears_scratch, scratch_folder, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, as are texts with tied scores.
    Nulls in other columns have no effect.
    """
    isolated_df, restore = isolate_columns(
        docs, doc_id="doc_id", text="text", lang="lang"
    )
    return restore(jobs.with_quality_verdicts(isolated_df, sf_dir).filter("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest ID in each group of near-duplicates.

    Null and empty texts count as duplicates of each other. Duplicate rows are reduced to one, but all rows with a
    null ID are kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in each text with a placeholder and recompute ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Rows are processed independently, so duplicates
    are redacted identically and no tie-breaking is needed.
    """
    isolated_df, restore = isolate_columns(docs, text="text", source="source")
    scanned_df = jobs.with_secret_scan(isolated_df)
    return restore(
        scanned_df, text="redacted_text", n_chars="bigint(length(redacted_text))"
    )


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of sources, languages and learned topics.

    A null source or language is its own category, and a null text has no tokens. Rows with the same ID share a
    random draw. Rows with the same source, language and topic have the same sampling probability.
    """
    isolated_df, restore = isolate_columns(
        docs, **{name: name for name in ("doc_id", "text", "source", "lang")}
    )
    tagged_df = with_topics(isolated_df)
    mixture = jobs.fit_tempered_mixture(jobs.build_token_profiles(tagged_df))
    return restore(sample_mixture(tagged_df, mixture).filter("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences and return one row per chunk.

    Each chunk has its token ``ids`` as little-endian 32-bit integers, a ``sequence_id`` and an ``offset`` within
    that sequence. A null or empty text yields only the end token. Duplicate rows are packed once per occurrence,
    and chunks of equal length are ordered by a hash of their document ID.
    """
    return jobs.build_packed_chunks(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("secrets", redact_secrets),
    ("mixing", keep_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared scratch directory and deleted once the next one is written.
    """
    docs = read_texts(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark).new_temporary(name)
        docs = _write_stage(spark, stage, docs, sf_dir, (stage_dir / "rows").path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


@clears_scratch
def _write_stage(
    spark: SparkSession,
    stage: Callable[..., DataFrame],
    docs: DataFrame,
    sf_dir: str,
    path: str,
) -> DataFrame:
    return write_table(stage(spark, docs, sf_dir), path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("result", help="new Parquet folder for the training sequences")
    args = parser.parse_args()
    pieces = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data_dir
    )
    assemble_sequences(pieces).write.parquet(args.result)
