"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\ufeffÉcole\N{NO-BREAK SPACE}İstanbul \N{GRINNING FACE} a\x00b \x1c\x85\u2028",
    "a a a a",
    "x" * 200_000,
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "words",
    "m",
    "Kept",
    "node",
    "id",
    "content",
    "spans",
    "secrets",
    "hits",
    "document",
    "path",
    "site",
    "verdict",
    "topic",
    "sampled",
    "length",
    "offset",
    "score",
    "bucket",
    "_carried_0",
    "odd.`name",
)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of ``texts`` with IDs starting at 0 and extra columns to expose name collisions."""
    num_docs = len(texts)
    defaults = {
        "doc_id": range(num_docs),
        "lang": ["en"] * num_docs,
        "source": ["web"] * num_docs,
    }
    lengths = [text and len(text) or None for text in texts]
    table = pa.table(
        defaults | {"text": texts, "n_chars": lengths} | columns, DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words with a Zipf-like frequency distribution, as in natural text."""
    word_ids = (int(400 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def reference_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for index in components[dst]:
                components[index] = components[src]
    return [min(ids[index] for index in component) for component in components]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
