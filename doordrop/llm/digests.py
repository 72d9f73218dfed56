"""SHA-256 digests of texts that may be too long for one row."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from doordrop.functions.sql import with_columns, aggregate_by
from doordrop.operators.groups import GroupStrategy, apply_by_group_size

VALUES_PER_PART = 50_000


def digest_parts(
    parts: DataFrame,
    keys: Sequence[str],
    texts: Sequence[str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with the ``sums`` totals and a ``<text>_sha256`` digest for each column in ``texts``.

    A key's rows are hashed in ``part`` order, and ``n_parts`` holds its row count. Single-part texts are hashed
    without a shuffle. SHA-256 can't be parallelized, so multipart texts are streamed through one incremental hash
    without loading all parts into memory at once.
    """
    digests = (f"sha2({name}, 256) AS {name}_sha256" for name in texts)
    single_df = parts.where("n_parts = 1").selectExpr(
        *keys, *(f"bigint({name}) AS {name}" for name in sums), *digests
    )
    multipart_df = (
        parts.where("n_parts > 1")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part")
    )
    digest_fn = partial(
        _digest_batches,
        keys=keys,
        texts=texts,
        sums=sums,
        schema=to_arrow_schema(single_df.schema),
    )
    return single_df.union(
        multipart_df.select(*keys, *sums, *texts).mapInArrow(
            digest_fn, single_df.schema
        )
    )


def digest_lists(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``<column>_sha256`` per key by hashing its distinct values, sorted ascending and comma-separated."""

    def build_parts(group_df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        ranked_df = with_columns(
            strategy.with_rank(group_df, "place", [column]),
            part=f"(place - 1) DIV {VALUES_PER_PART} + 1",
            n_parts=f"(group_size - 1) DIV {VALUES_PER_PART} + 1",
        )
        csv = f"array_join(cast(sort_array(collect_list({column})) AS array<string>), ',')"
        return aggregate_by(
            ranked_df,
            ["list", "part", "n_parts"],
            **{column: f"concat(IF(part > 1, ',', ''), {csv})"},
        )

    parts = apply_by_group_size(
        df.selectExpr(f"struct({', '.join(keys)}) AS list", column), "list", build_parts
    )
    return digest_parts(
        parts.select("list.*", "part", "n_parts", column), keys, [column]
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    texts: Sequence[str],
    sums: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for key, parts in groupby(rows, lambda row: {name: row[name] for name in keys}):
        hashers, totals = {name: hashlib.sha256() for name in texts}, dict.fromkeys(
            sums, 0
        )
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist([key | totals | digests], schema)
