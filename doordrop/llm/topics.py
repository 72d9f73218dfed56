"""Learn topics from an unlabelled corpus using spherical k-means in a latent semantic space.

Each document is represented as a set of hashed words weighted by inverse document frequency (IDF). Its *sketch* is
its projection onto the top principal axes (Deerwester et al., 1990). Sketches are mean-centred per language,
since documents would otherwise just cluster by language. Spark aggregates only integers, so the topics are
independent of partitioning. Executors run only Spark SQL.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    with_column_no_pushdown,
    literal,
    aggregate_by,
    total,
)
from doordrop.llm.frames import isolate_columns, write_and_join
from doordrop.llm.text import let, array_sum, words
from doordrop.sources.scratch import materialize

DEFAULT_TOPIC = "general"

# Bucket ids fit in two bytes, which keeps shuffles small.
_WORD_BUCKETS = 1 << 15
_BUCKETS_PER_ROW = 1 << 9
# Fixed-point scale factor for sketches and centroids.
_UNIT = 1000
_AXIS_PASSES = 3
_SEEDINGS = 8
_SEEDING_ROUNDS = 20


def with_topics(
    documents: DataFrame, count: int = 8, rounds: int = 3, seed_texts: int = 2_000
) -> DataFrame:
    """Add ``n_tokens`` (the word count of ``text``) and ``topic`` (one of up to ``count``, starting at ``topic-1``).

    IDF weights, axes, language means, initial centroids and all k-means ``rounds`` use every document, untruncated.
    Centroids are initialized by pooling all documents by direction into at most ``seed_texts`` representatives.
    Duplicate texts and rows count once and get the same topic, so a heavily duplicated text can't dominate a cluster.
    Ties go to the lower topic number. Null texts and texts with no words get ``general``, and a null ``lang`` is
    treated as a separate language. Existing ``n_tokens`` and ``topic`` columns are overwritten, all other columns
    pass through, and empty input yields empty output.
    """
    hash_exprs = {"language": "xxhash64(lang)", "version": "xxhash64(lang, 0, text)"}
    rows, restore = isolate_columns(
        documents, doc_id="doc_id", text="text", **hash_exprs
    )
    with _persist_bags_of_words(rows) as bags:
        idf = _compute_idf(bags)
        axes = _top_singular_vectors(bags, idf, count)
        sketches = materialize(
            _centre_sketches(_compute_sketches(bags, idf, axes), len(axes))
        )
    centroids = _init_centroids(
        _pool_sketches(sketches.filter("n_tokens > 0"), len(axes), seed_texts), count
    )
    for _ in range(rounds):
        centroids = _update_centroids(sketches.filter("n_tokens > 0"), centroids)
    topic_expr = f"IF(n_tokens = 0, {literal(DEFAULT_TOPIC)}, concat('topic-', {_nearest_centroid(centroids)} + 1))"
    topics = sketches.selectExpr("version", "n_tokens", f"{topic_expr} AS topic")
    return restore(
        write_and_join(rows, topics, "version", spread_by="doc_id"),
        n_tokens="n_tokens",
        topic="topic",
    )


@contextmanager
def _persist_bags_of_words(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the hashed word ``buckets`` of each text ``version``, persisted to executor disk until the context exits.

    Unlike materializing, persisting preserves the known partitioning by ``version``, so later passes avoid a shuffle.
    """
    buckets_expr = f"array_distinct(transform(tokens, word -> smallint(pmod(hash(word), {_WORD_BUCKETS}))))"
    hashed = with_column_no_pushdown(
        rows, "tokens", words("lower(coalesce(text, ''))")
    ).selectExpr(
        "version",
        "language",
        "bigint(size(tokens)) AS n_tokens",
        f"{buckets_expr} AS buckets",
    )
    bags = hashed.dropDuplicates(["version"]).persist(StorageLevel.DISK_ONLY)
    try:
        yield bags
    finally:
        bags.unpersist()


def _compute_idf(bags: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of each bucket."""
    num_docs = bags.count()
    # Ignore words that occur in only one document, since they carry no information about similarity.
    doc_freqs = (
        bags.selectExpr("explode(buckets) AS bucket")
        .groupBy("bucket")
        .count()
        .filter("count > 1")
        .toArrow()
    )
    idf = np.zeros(_WORD_BUCKETS)
    idf[doc_freqs["bucket"].to_numpy()] = np.log(
        num_docs / doc_freqs["count"].to_numpy()
    )
    return idf


def _top_singular_vectors(bags: DataFrame, idf: np.ndarray, count: int) -> np.ndarray:
    """Compute the corpus's leading singular vectors using block Krylov iteration (Musco and Musco, 2015)."""
    if not idf.any():
        return np.zeros((1, _WORD_BUCKETS))
    block = np.random.default_rng(0).standard_normal((count, _WORD_BUCKETS)) * (idf > 0)
    basis = products = np.zeros((0, _WORD_BUCKETS))
    for _ in range(_AXIS_PASSES):
        new_basis = np.linalg.qr(np.vstack([basis, block]).T).Q.T[len(basis) :]
        block = _multiply_by_covariance(bags, idf, new_basis)
        basis = np.vstack([basis, new_basis])
        products = np.vstack([products, block])
    projected_cov = basis @ products.T
    top_eigenvectors = np.linalg.eigh(projected_cov + projected_cov.T).eigenvectors.T[
        ::-1
    ][:count]
    return _normalize_vectors(top_eigenvectors @ products, 0)


def _multiply_by_covariance(
    bags: DataFrame, idf: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """For each axis, sum the document vectors weighted by their projection onto it. Collects one row per bucket."""
    # Documents are nearly orthogonal to a trial axis, so scale it up to preserve precision in the sketches.
    sketches = _centre_sketches(_compute_sketches(bags, idf, _UNIT * axes), len(axes))
    axis_cols = [f"axis{i}" for i in range(len(axes))]
    coefficients = sketches.selectExpr(
        "version",
        *(
            f"bigint(rint(sketch[{i}] / length * {_UNIT})) AS {name}"
            for i, name in enumerate(axis_cols)
        ),
    )
    docs = bags.join(coefficients.hint("shuffle_hash"), "version")
    occurrences = docs.selectExpr(*axis_cols, "explode(buckets) AS bucket")
    sums = aggregate_by(
        occurrences, ["bucket"], **{name: f"sum({name})" for name in axis_cols}
    ).toArrow()
    products = np.zeros_like(axes)
    products[:, sums["bucket"].to_numpy()] = [
        sums[name].to_numpy() for name in axis_cols
    ]
    return products * idf / _UNIT**2


def _compute_sketches(bags: DataFrame, idf: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Materialize each document's L2 norm (``length``) and ``sketch``. Broadcasts one row per bucket."""
    weights = {"square": idf**2} | {
        f"axis{i}": idf * axis for i, axis in enumerate(axes)
    }
    quantized = {
        name: np.rint(_UNIT**2 * values).astype(np.int64)
        for name, values in weights.items()
    }
    loadings = _build_bucket_table(bags.sparkSession, quantized)
    group_keys = ["version", "language", "n_tokens"]
    occurrences = bags.selectExpr(*group_keys, "explode_outer(buckets) AS bucket").join(
        F.broadcast(loadings), "bucket", "left"
    )
    norm_expr = "sqrt(greatest(sum(square), 1))"
    sketch_expr = array(
        f"int(rint(sum(axis{i}) / {norm_expr}))" for i in range(len(axes))
    )
    return materialize(
        aggregate_by(occurrences, group_keys, length=norm_expr, sketch=sketch_expr)
    )


def _build_bucket_table(
    spark: SparkSession, weights: dict[str, np.ndarray]
) -> DataFrame:
    """Build a lookup table of ``weights`` by ``bucket``.

    The query plan stores local rows as objects, so the data is packed into a few wide rows that executors explode.
    """
    columns = {"bucket": np.arange(_WORD_BUCKETS, dtype=np.int32)} | weights
    packed = pa.table(
        {
            name: list(values.reshape(-1, _BUCKETS_PER_ROW))
            for name, values in columns.items()
        }
    )
    return spark.createDataFrame(packed).selectExpr(
        f"inline(arrays_zip({', '.join(columns)}))"
    )


def _centre_sketches(sketches: DataFrame, num_dims: int) -> DataFrame:
    mean_expr = array(
        f"int(sum(sketch[{axis}]) DIV count(*))" for axis in range(num_dims)
    )
    language_means = aggregate_by(
        sketches.filter("n_tokens > 0"), ["language"], mean=mean_expr
    )
    joined = write_and_join(sketches, language_means, "language", spread_by="version")
    return joined.selectExpr(
        "version",
        "n_tokens",
        "length",
        "zip_with(sketch, mean, (x, y) -> x - y) AS sketch",
    )


def _nearest_centroid(centroids: np.ndarray) -> Sql:
    """Return the index of the centroid with the highest cosine similarity to the row's ``sketch``."""
    dot_product = array_sum(
        "zip_with(sketch, centre, (x, y) -> x * y)", "product", "product", zero="0"
    )
    quantized = literal(np.rint(_UNIT * centroids).astype(int).tolist())
    return let(
        "near",
        f"transform({quantized}, centre -> {dot_product})",
        "int(array_position(near, array_max(near))) - 1",
    )


def _update_centroids(sketches: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration over all sketches. Collects one sum per centroid and axis."""
    assignments = with_column_no_pushdown(
        sketches, "topic", _nearest_centroid(centroids)
    ).selectExpr("topic", "posexplode(sketch) AS (axis, x)")
    sums = np.zeros_like(centroids)
    for topic, axis, axis_sum in aggregate_by(
        assignments, ["topic", "axis"], total="sum(x)"
    ).collect():
        sums[topic, axis] = axis_sum
    return _normalize_vectors(sums, centroids)


def _pool_sketches(sketches: DataFrame, num_dims: int, max_pools: int) -> np.ndarray:
    """Group sketches into at most ``max_pools`` pools using random hyperplane LSH, and return each pool's sum."""
    planes = (
        np.random.default_rng(0)
        .standard_normal((max_pools.bit_length() - 1, num_dims))
        .tolist()
    )
    projections = (
        total(f"{literal(coef)} * sketch[{axis}]" for axis, coef in enumerate(plane))
        for plane in planes
    )
    pool_id = total(
        [
            "0L",
            *(
                f"IF({projection} > 0, {1 << bit}, 0)"
                for bit, projection in enumerate(projections)
            ),
        ]
    )
    pooled = sketches.selectExpr(f"{pool_id} AS pool", "sketch")
    sums = aggregate_by(
        pooled,
        ["pool"],
        sketch=array(f"sum(sketch[{axis}])" for axis in range(num_dims)),
    ).collect()
    return np.array([sketch for _, sketch in sorted(sums)], float).reshape(-1, num_dims)


def _init_centroids(pools: np.ndarray, count: int) -> np.ndarray:
    """Return the best of several k-means++ initializations (Arthur and Vassilvitskii, 2007), each refined on the pools.

    Each pool is weighted by the L2 norm of its sum.
    """
    sums = pools[pools.any(axis=1)]
    rng = np.random.default_rng(0)
    if not len(sums):
        return np.zeros((1, pools.shape[1]))
    points = _normalize_vectors(sums, 0)
    weights = np.linalg.norm(sums, axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centroids) < count
            and (
                costs := weights * (1 - (points @ centroids.T).max(axis=1)).round(9)
            ).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, 1, p=costs / costs.sum())]
            )
        for _ in range(_SEEDING_ROUNDS):
            assignments = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)]
            centroids = _normalize_vectors(assignments.T @ sums, centroids)
        return centroids

    return max(
        (run_kmeans() for _ in range(_SEEDINGS)),
        key=lambda centroids: (sums @ centroids.T).max(axis=1).sum(),
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray | float) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > EPSILON, vectors / np.maximum(norms, EPSILON), fallback)
