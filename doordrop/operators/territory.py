"""Find reports with overlapping territories. An upload's *territory* is the set of its geocodes.

A self-join on geocode would cause a row explosion on common routes. Instead, identical
territories are deduplicated, and the rest are compared by prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). This has no false negatives: two
territories that meet the threshold must share a geocode in their prefixes (their rarest geocodes).
"""

from functools import cached_property

from pyspark.sql import DataFrame

from doordrop.functions.sql import EPSILON, Sql, with_columns, literal, aggregate_by
from doordrop.operators.components import connected_components
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.joins import SaltedJoin, join_uploads, prepare_for_skew_join
from doordrop.sources.scratch import materialize

MIN_OVERLAP = 0.5

_PAIR_COLUMNS = ["small", "small_size", "large", "large_size"]


class _Territories:
    """Deduplicated territories, each identified by the lowest ID among the uploads that share it.

    ``uploads`` has ``upload_id``, ``territory`` and ``size``. ``members`` has one row per territory
    and ``geocode``; ``rest`` counts the current and remaining geocodes in ascending frequency order.
    """

    def __init__(self, routes: DataFrame, min_overlap: float):
        self.min_overlap = float(min_overlap)
        # A pair meets the threshold when its intersection is at least this fraction of its summed sizes.
        self._share = min_overlap / (1 + min_overlap)
        upload_geocodes = materialize(
            routes.select("upload_id", "geocode")
            .filter("geocode IS NOT NULL")
            .distinct()
        )
        self.uploads = materialize(_deduplicate_territories(upload_geocodes))
        self.members = materialize(
            _order_by_geocode_frequency(
                upload_geocodes, self.uploads.filter("upload_id = territory")
            )
        )

    def similar(self) -> DataFrame:
        """Return all pairs of distinct territories (``small``, ``large``) that meet the overlap threshold."""
        return self._verified(self._by_geocode(*self._prefixes(), "small"))

    def roots(self) -> DataFrame:
        """Map each non-root ``territory`` to its ``root``, the lowest ID in its connected component.

        Enumerating pairs is quadratic when many near-duplicates share a geocode. In that case, compare
        them with a single hub territory first, then enumerate only the pairs that remain unconnected.
        """
        if self._by_geocode.has_heavy_keys:
            hub_components = connected_components(
                self._verified(self._around_hubs()).select("small", "large")
            )
            edges = (
                self._verified(self._between(hub_components))
                .select("small", "large")
                .union(hub_components)
            )
        else:
            edges = self.similar().select("small", "large")
        return connected_components(edges).withColumnRenamed("node", "territory")

    @cached_property
    def _by_geocode(self) -> SaltedJoin:
        return SaltedJoin("geocode", *self._prefixes())

    def _prefixes(self) -> tuple[DataFrame, DataFrame]:
        """Return each territory's prefix (rarest geocodes) as the smaller and as the larger side of a pair."""

        def build_prefix(side: str, min_fraction: float) -> DataFrame:
            return self.members.filter(
                _meets_min_fraction("rest", min_fraction, "size")
            ).selectExpr(
                "geocode",
                f"territory AS {side}",
                f"size AS {side}_size",
                f"rest AS {side}_rest",
            )

        return build_prefix("small", 2 * self._share), build_prefix(
            "large", self.min_overlap
        )

    def _around_hubs(self) -> DataFrame:
        small, large = self._prefixes()
        hubs = aggregate_by(
            small, ["geocode"], hub="min(struct(small_size, small, small_rest))"
        )
        return large.join(
            prepare_for_skew_join(hubs.select("geocode", "hub.*")), "geocode"
        )

    def _between(self, components: DataFrame) -> DataFrame:
        """Generate cross-component candidates, pairing components per geocode first to skip pairs within one."""
        small, large = (
            with_columns(
                prefix.join(components.toDF(side, root), side, "left"),
                **{root: f"coalesce({root}, {side})"},
            )
            for prefix, side, root in zip(
                self._prefixes(), ("small", "large"), ("small_root", "large_root")
            )
        )
        small_key = ["geocode", "small_root"]
        large_key = ["geocode", "large_root"]
        root_pairs = self._by_geocode(
            small.select(small_key).distinct(),
            large.select(large_key).distinct(),
            "small_root",
        )
        partial_pairs = materialize(
            small.join(root_pairs.filter("small_root != large_root"), small_key)
        )
        partial_pairs, large = (
            with_columns(side, met="struct(geocode, large_root)").drop(*large_key)
            for side in (partial_pairs, large)
        )
        return SaltedJoin("met", partial_pairs, large)(partial_pairs, large, "small")

    def _verified(self, prefix_matches: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the overlap threshold, with their ``shared_count``."""
        candidates = materialize(
            prefix_matches.filter(
                "small_size < large_size OR (small_size = large_size AND small < large)"
            )
            .filter(
                _meets_min_fraction(
                    "least(small_rest, large_rest)",
                    self._share,
                    "small_size + large_size",
                )
            )
            .select(_PAIR_COLUMNS)
            .distinct()
        )
        small, large = (
            self.members.selectExpr(f"territory AS {side}", "geocode")
            for side in ("small", "large")
        )
        shared_geocodes = SaltedJoin("small", small, candidates)(
            small, candidates, "geocode"
        ).join(large, ["large", "geocode"])
        shared_counts = aggregate_by(
            shared_geocodes, _PAIR_COLUMNS, shared_count="count(*)"
        )
        return shared_counts.filter(
            f"{_jaccard_similarity('small_size', 'large_size')} >= {literal(self.min_overlap)}"
        )


def _deduplicate_territories(upload_geocodes: DataFrame) -> DataFrame:
    # Fingerprint each geocode set with two independent, order-insensitive 64-bit hashes.
    digests = {
        f"digest_{seed}": f"bit_xor(xxhash64({seed}, geocode))" for seed in (1, 2)
    }
    fingerprints = aggregate_by(
        upload_geocodes, ["upload_id"], size="count(*)", **digests
    )
    canonical_ids = aggregate_by(
        fingerprints, ["size", *digests], territory="min(upload_id)"
    )
    return fingerprints.join(
        prepare_for_skew_join(canonical_ids), ["size", *digests]
    ).select("upload_id", "territory", "size")


def _order_by_geocode_frequency(
    upload_geocodes: DataFrame, canonical_uploads: DataFrame
) -> DataFrame:
    def rank_geocodes(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        members = strategy.attach(df, canonical_uploads)
        ranked = strategy.with_rank(
            members, "place", ["popularity", "xxhash64(geocode)", "geocode"]
        )
        return ranked.selectExpr(
            "territory", "size", "geocode", "size - place + 1 AS rest"
        )

    frequencies = prepare_for_skew_join(
        aggregate_by(upload_geocodes, ["geocode"], popularity="count(*)")
    )
    return apply_by_group_size(
        upload_geocodes.join(frequencies, "geocode"),
        "upload_id",
        rank_geocodes,
        sized_like=upload_geocodes,
    )


def _meets_min_fraction(count: Sql, min_fraction: float, total: Sql) -> Sql:
    return f"{count} >= ({total}) * {literal(min_fraction - EPSILON)}"


def _jaccard_similarity(size_a: Sql, size_b: Sql) -> Sql:
    return f"shared_count / ({size_a} + {size_b} - shared_count)"


def find_overlapping_uploads(
    routes: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Return all upload pairs whose geocode sets have a Jaccard similarity of at least ``min_overlap``."""
    territories = _Territories(routes, min_overlap)
    self_edges = territories.uploads.filter("upload_id != territory").selectExpr(
        "territory AS small", "territory AS large", "size AS shared_count"
    )
    edges = (
        territories.similar()
        .select("small", "large", "shared_count")
        .union(self_edges.distinct())
    )
    small, large = (
        territories.uploads.selectExpr(
            f"territory AS {side}", f"struct(upload_id, size) AS {side}_upload"
        )
        for side in ("small", "large")
    )
    partial_pairs = materialize(edges.join(small, "small"))
    pairs = SaltedJoin("large", partial_pairs, large)(
        partial_pairs, large, "small_upload"
    )
    ordered_pairs = with_columns(
        pairs.filter("small != large OR small_upload < large_upload"),
        a="least(small_upload, large_upload)",
        b="greatest(small_upload, large_upload)",
    )
    return ordered_pairs.selectExpr(
        "a.upload_id AS upload_a",
        "b.upload_id AS upload_b",
        "a.size AS count_a",
        "b.size AS count_b",
        "shared_count",
        f"{_jaccard_similarity('a.size', 'b.size')} AS overlap",
    )


def group_into_markets(
    routes: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Group uploads into connected components by territory overlap, without enumerating duplicate pairs."""
    territories = _Territories(routes, min_overlap)
    upload_groups = materialize(
        routes.select("upload_id")
        .distinct()
        .join(
            territories.uploads.join(territories.roots(), "territory", "left"),
            "upload_id",
            "left",
        )
        .selectExpr("upload_id", "coalesce(root, territory, upload_id) AS group_id")
    )
    members = territories.members.withColumnRenamed("territory", "upload_id")
    group_geocodes = join_uploads(members, upload_groups, spread_by="geocode")
    group_stats = aggregate_by(upload_groups, ["group_id"], group_size="count(*)").join(
        aggregate_by(
            group_geocodes, ["group_id"], geocode_count="count(DISTINCT geocode)"
        ),
        "group_id",
        "left",
    )
    return upload_groups.join(
        prepare_for_skew_join(group_stats), "group_id"
    ).selectExpr(
        "upload_id",
        "group_id",
        "group_size",
        "coalesce(geocode_count, 0) AS geocode_count",
    )
