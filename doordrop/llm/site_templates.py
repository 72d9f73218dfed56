"""Extract the main text of web pages by removing site template boilerplate.

The first pass hashes every element's subtree, and Spark counts the hashes per host and per site section. The
second pass removes recurring subtrees, along with elements that the markup itself identifies as boilerplate.
Parsing twice is cheaper than storing and shuffling parsed pages.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from doordrop.functions.sql import array, with_columns, literal, aggregate_by
from doordrop.llm.frames import attach
from doordrop.llm.html_blocks import Page
from doordrop.llm.url_filter import extract_path, extract_site
from doordrop.operators.groups import prefilter_by_key_hash
from doordrop.sources.scratch import materialize

_DIGEST_LIST_TYPE = pa.list_(pa.int64())
_OUTLINE_SCHEMA = pa.schema(
    [
        ("version", pa.int64()),
        ("content", _DIGEST_LIST_TYPE),
        ("layout", _DIGEST_LIST_TYPE),
        ("sections", _DIGEST_LIST_TYPE),
    ]
)
# Match a path's top-level directory, and the directory under a language prefix.
_SECTION_PATTERNS = ("^(/[^/]+)/[^/]", "(?i)^(/[a-z]{2}(?:[-_][a-z]{2,4})?/[^/]+)/[^/]")
# Chernoff bound on P(X >= holders), where X ~ Binomial(versions, rate) counts the pages containing the subtree.
_BINOMIAL_TAIL_BOUND = """IF(holders <= rate * versions, 1D, exp(holders * ln(rate * versions / holders)
    + coalesce((versions - holders) * ln(try_divide((1 - rate) * versions, versions - holders)), 0D)))"""


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_layout_fraction: float = 0.01,
    min_content_fraction: float = 0.8,
    max_broadcast_subtrees: int = 1_000_000,
    max_p_value: float = 0.001,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` from ``html``, ``n_chars`` and ``n_template_subtrees``.

    A subtree is part of the template if it appears on at least ``min_pages`` of its host's pages, and on at least
    ``min_layout_fraction`` of them. Articles quote each other, so paragraphs and anything inside an article use
    ``min_content_fraction`` instead. Duplicates and near-duplicates of an article count as one page, so neither
    they nor duplicate rows cause its content to be removed.

    The same rule applies within each section of a host, to subtrees found at ``min_pages`` or more distinct URLs
    there. A section is a declared language, a top-level directory, or a directory under a language prefix, such as
    ``/en/sport``. Pages in a small section may share a common paragraph by chance, so the probability of that,
    given the paragraph's host-wide rate, must be below ``max_p_value``.

    Template hashes are broadcast if there are at most ``max_broadcast_subtrees``. Otherwise each page is joined
    with its own hashes, which gives the same result. Neither strategy collects a whole host in one task.

    Null or empty pages give empty text, and long or deeply nested pages are parsed in full. Pages without a host
    have no template. Other columns are ignored. Empty input gives empty output.
    """
    path_prefixes = array(
        f"regexp_extract({extract_path('url')}, {literal(pattern)})"
        for pattern in _SECTION_PATTERNS
    )
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS html",
        "xxhash64(page_id, url) AS page",
        f"IF({extract_site('url')} = '', NULL, xxhash64({extract_site('url')})) AS site",
        f"transform(array_remove({path_prefixes}, ''), folder -> xxhash64({extract_site('url')}, folder)) AS folders",
    )
    outlines = materialize(
        rows.filter("site IS NOT NULL")
        .selectExpr("page", "site", "html", "folders", "xxhash64(url) AS address")
        .mapInArrow(
            _extract_outlines,
            "version long, content array<long>, layout array<long>, sections array<long>, "
            "page long, site long, address long",
        )
    )
    subtrees = with_columns(outlines, in_content="size(content)").selectExpr(
        "* EXCEPT (content, layout)",
        "posexplode(concat(content, layout)) AS (place, digest)",
    )
    host_counts = aggregate_by(
        subtrees,
        ["site", "digest"],
        holders="count(DISTINCT version)",
        is_content="bool_or(place < in_content)",
    )
    host_sizes = materialize(
        aggregate_by(outlines, ["site"], versions="count(DISTINCT version)")
    )
    recurring = attach(
        host_counts.filter(f"holders >= {min_pages}"),
        host_sizes,
        "site",
        "inner",
        "digest",
        "versions",
    )
    is_frequent = f"holders >= versions * IF(is_content, {min_content_fraction}, {min_layout_fraction})"
    recurring = materialize(
        recurring.selectExpr(
            "digest", "holders / versions AS rate", f"{is_frequent} AS on_host"
        )
    )

    # A subtree that recurs in a section also recurs on its host, so only those need recounting per section.
    section_candidates = recurring.filter("NOT on_host").select("digest", "rate")
    section_subtrees = with_columns(
        prefilter_by_key_hash(subtrees, "digest", section_candidates),
        section="explode(sections)",
    )
    section_counts = aggregate_by(
        section_subtrees,
        ["section", "digest"],
        holders="count(DISTINCT version)",
        addresses="count(DISTINCT address)",
        is_content="bool_or(place < in_content)",
    ).filter(f"least(holders, addresses) >= {min_pages}")
    section_pages = with_columns(outlines, section="explode(sections)")
    section_sizes = materialize(
        aggregate_by(section_pages, ["section"], versions="count(DISTINCT version)")
    )
    frequent_in_section = attach(
        section_counts, section_sizes, "section", "inner", "digest", "versions"
    ).filter(is_frequent)
    section_template = attach(
        frequent_in_section, section_candidates, "digest", "inner", "section"
    ).filter(f"{_BINOMIAL_TAIL_BOUND} < {max_p_value}")
    template = materialize(
        recurring.filter("on_host")
        .select("digest")
        .union(section_template.selectExpr("digest ^ section"))
    )

    if template.count() <= max_broadcast_subtrees:
        broadcast_digests = frozenset(template.toArrow()["digest"].to_pylist())
        rows = with_columns(rows, own_template="CAST(NULL AS array<long>)")
    else:
        broadcast_digests = frozenset()
        page_digests = subtrees.select("page", "digest").union(
            section_subtrees.selectExpr("page", "digest ^ section")
        )
        page_templates = aggregate_by(
            page_digests.join(template, "digest", "semi"),
            ["page"],
            own_template="collect_set(digest)",
        )
        rows = rows.join(page_templates, "page", "left")
    texts = rows.mapInArrow(
        partial(
            _extract_text_batches,
            pages.sparkSession.sparkContext.broadcast(broadcast_digests),
        ),
        "page_id long, url string, text string, n_template_subtrees long",
    )
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[Page, list[int]]]:
    """Yield each parsed page with the hashes of the sections it belongs to."""
    for html, site, prefix_hashes in zip(
        batch["html"],
        batch["site"].to_pylist(),
        batch["folders"].to_pylist(),
        strict=True,
    ):
        page = Page(html.as_py().decode(errors="replace"), site)
        yield page, [
            section
            for section in (*prefix_hashes, page.language_digest())
            if section is not None
        ]


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's subtree digests, sections and text hash (``version``)."""
    for batch in batches:
        outlines = []
        for page, sections in _parse_pages(batch):
            subtrees = page.subtrees()
            outlines.append(
                {
                    "version": page.text_digest(),
                    "content": [
                        digest for digest, is_content in subtrees.items() if is_content
                    ],
                    "layout": [
                        digest
                        for digest, is_content in subtrees.items()
                        if not is_content
                    ],
                    "sections": sections,
                }
            )
        outline_batch = pa.RecordBatch.from_pylist(outlines, _OUTLINE_SCHEMA)
        for name in ("page", "site", "address"):
            outline_batch = outline_batch.append_column(name, batch[name])
        yield outline_batch


def _extract_text_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed_counts = [], []
        for (page, sections), page_template in zip(
            _parse_pages(batch), batch["own_template"], strict=True
        ):
            digest_by_key = {
                digest ^ section: digest
                for digest in page.subtrees()
                for section in (0, *sections)
            }
            template = {
                digest_by_key[key]
                for key in shared.value.intersection(digest_by_key)
                | digest_by_key.keys() & (page_template.as_py() or ())
            }
            texts.append(page.main_text(template))
            removed_counts.append(len(template))
        text_batch = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield text_batch.append_column(
            "n_template_subtrees", pa.array(removed_counts, pa.int64())
        )
