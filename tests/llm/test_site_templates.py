"""Tests for main text extraction by markup and by site template detection. All pages, valid or not, are synthetic."""

import html
import random
import re
from collections import Counter

import pandas as pd
import pytest

from doordrop.llm.html_blocks import Page
from doordrop.llm.jobs import extract_pages
from doordrop.llm.site_templates import extract_main_text
from tests.helpers import rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("1 < 2 &amp;&#32;3 &gt; 2 &amp;lt;", "1 < 2 & 3 > 2 &lt;"),
        (
            "<P>un<b>bro</B>ken\n\t word<br>next<p>last</i></div>",
            "unbroken word next last",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>x --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><p>Body<footer>tags</footer>",
            "Title Body",
        ),
        (
            "<div>outside</div><main><h1>Title</h1><div>teaser</div><article>Body</article></main>",
            "Title Body",
        ),
        (
            '<article>Body<span class="ad">buy</span></article><div id="comments"><article>Nice</article></div>',
            "Body",
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><main>Body<button>Go</button></main></div>',
            "Body",
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href=/a/>About</a></ul><div>Body <a>link</a> on</div>',
            "Body link on",
        ),
        (
            '<div hidden>a</div><div style="display: none">b</div><div class="cookie-notice">c</div>d',
            "d",
        ),
        (
            '<h1>Title</h1><div>teaser</div><div class="entry-content">Body</div>',
            "Title Body",
        ),
        (
            '<div id="content">Body<div class="comment"><div class="content">Nice</div></div></div>',
            "Body",
        ),
        (
            '<h2 id="related-work">Work</h2><pre>x <span class="comment"># y</span></pre>',
            "Work x # y",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><svg/>d<div", "a b c d"),
    ],
)
def test_extracts_main_text_from_markup_alone(markup, text):
    assert Page(markup).main_text() == text


ARTICLE_TEXT = "The river rose all night. By dawn the lower town was cut off, and boats took the place of buses."
PARAGRAPHS = "<p>" + ARTICLE_TEXT.replace(". ", ".<p>")


@pytest.mark.parametrize(
    "markup",
    [
        f"<main><h1>Title</h1>{PARAGRAPHS}<article><h2>Also read</h2><p>A teaser of some length</article></main>",
        f"<div><h1>Title</h1>{PARAGRAPHS}</div><article>A teaser</article>",
        f'<form id="aspnetForm"><nav>Home</nav><div><h1>Title</h1>{PARAGRAPHS}</div><button>Go</button></form>',
        f'<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article><h2>Title</h2>{PARAGRAPHS}</article>'
        '<div class="sidebar"><p>About us</div></div>',
        f'<article><h1>Title</h1><section id="related-work">{PARAGRAPHS}</section><section id="related-posts">More',
        f'<article><h1>Title</h1><section id="social-history">{PARAGRAPHS}</section><section id="comments">Nice',
        f'<div><h2>Title</h2>{PARAGRAPHS}</div><div class="comment-list">{PARAGRAPHS * 9}</div>',
        f'<article><h1>Title</h1>{PARAGRAPHS}</article><div class="cookie-notice">{PARAGRAPHS * 9}</div>',
    ],
)
def test_preserves_article_text_despite_misleading_markup(markup):
    assert Page(markup).main_text() == f"Title {ARTICLE_TEXT}"


def test_near_duplicate_pages_are_not_treated_as_boilerplate(spark):
    headings = {"titled": "<h1>Title</h1>", "untitled": ""}
    pages = [
        (
            n,
            f"https://{host}.example/{n}",
            f"<article>{heading}{PARAGRAPHS}<p>Viewed {n} times</article>",
        )
        for host, heading in headings.items()
        for n in range(3)
    ]
    actual = rows(extract_main_text(spark.createDataFrame(pages, SCHEMA)), "url")
    expected = [
        f"{heading}{ARTICLE_TEXT} Viewed {n} times"
        for heading in ("Title ", "")
        for n in range(3)
    ]
    assert [row["text"] for row in actual] == expected


def test_boilerplate_removal_matches_reference_counts_without_semantic_markup(
    spark, larger_dir
):
    rng = random.Random(0)
    sample = pd.read_parquet(f"{larger_dir}/pages.parquet").html.str.extract(
        "(?s)(<h1>(.*?)</h1>.*)</article>"
    )
    pages, page_counts = [], Counter()
    for page_id, article in enumerate(sample.drop_duplicates(1)[0]):
        host = rng.choice(["big", "big", "big", "small"])
        boilerplate = [
            "Home News Sport",
            f"Offer {int(60 ** rng.random())}",
            f"Run by {host}",
        ]
        pages.append((page_id, host, article, boilerplate))
        page_counts.update((host, block) for block in boilerplate)

    def build_page(article: str, boilerplate: list[str]) -> str:
        return "".join(f"<div>{part}</div>" for part in (*boilerplate, article))

    input_rows = [
        (page_id, f"https://{host}.example/{page_id}", build_page(*parts))
        for page_id, host, *parts in pages
    ]
    expected_pages = [
        build_page(body, [block for block in blocks if page_counts[host, block] < 3])
        for _, host, body, blocks in pages
    ]
    actual = [
        row["text"]
        for row in rows(
            extract_main_text(spark.createDataFrame(input_rows, SCHEMA)), "page_id"
        )
    ]
    assert actual == [
        " ".join(html.unescape(re.sub("<.*?>", " ", page)).split())
        for page in expected_pages
    ]
    assert (
        not any("Run by" in text for text in actual)
        and 0 < sum("Offer" in text for text in actual) < len(actual) / 2
    )


def test_parses_pathological_html_without_truncation():
    assert Page("<div><b>" * 30_000 + "deep" + "</i>" * 30_000).main_text() == "deep"
    assert Page("<p>" + "word " * 500_000).main_text() == ("word " * 500_000).strip()
    assert (
        Page("&#" + "9" * 5000 + ";<a " + "x=' " * 20_001).main_text()
        == "\N{REPLACEMENT CHARACTER}"
    )


@pytest.mark.parametrize("max_broadcast_subtrees", [1000, 0])
def test_boilerplate_removal_is_scoped_to_site(spark, max_broadcast_subtrees):
    def build_body(number: int) -> str:
        return (
            f"<h1>Story {number}</h1><p>Text {number}"
            + "<p>A popular quote<div>by a poet</div>" * (number % 2)
        )

    def build_page(number: int) -> str:
        return (
            f'<div class="a{number}"><div>Welcome to the site</div></div><div>Offer {number % 4}</div>'
            f"<div>{build_body(number)}<p>Follow us for more</div>"
        )

    def strip_tags(markup: str) -> str:
        return " ".join(re.sub("<.*?>", " ", markup).split())

    cases = [
        (
            n,
            f"https://{'NEWS' if n else 'news'}.example/{n}",
            build_page(n),
            strip_tags(build_body(n)),
        )
        for n in range(20)
    ]
    cases += [
        (n, "https://news.example/copy", build_page(0), strip_tags(build_body(0)))
        for n in (*range(20, 120), 20)
    ]
    cases += [
        (120, "https://other.example/", build_page(0), strip_tags(build_page(0))),
        (121, "https://news.example/", None, ""),
    ]
    cases += [
        (122 + n, None, build_page(n), strip_tags(build_page(n))) for n in range(4)
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in cases], SCHEMA)
    )
    actual = rows(
        extract_main_text(pages, max_broadcast_subtrees=max_broadcast_subtrees),
        "page_id",
    )
    expected = [
        (n, url, main_text, len(main_text)) for n, url, _, main_text in sorted(cases)
    ]
    assert [tuple(row.values())[:4] for row in actual] == expected
    assert actual[0]["n_template_subtrees"] == 4


@pytest.mark.parametrize("max_broadcast_subtrees", [1000, 0])
def test_boilerplate_removal_is_scoped_to_section_or_language(
    spark, max_broadcast_subtrees
):
    notices = {
        ("sport/", "en"): "Bet wisely",
        ("en/money/", "en"): "No advice",
        ("", "de-AT"): "Ohne Gewähr",
    }
    cases = [(f"en/world/{n}", "en", f"World {n}", "") for n in range(20)]
    cases += [
        (f"{section}{n}", lang, f"Story {section}{n}", notice)
        for (section, lang), notice in notices.items()
        for n in range(4)
    ]
    cases += [("en/world/quote", "en", "They say<p>Bet wisely", "")]
    cases += [("blog/only", "fr", f"Un seul texte<p>Version {n}", "") for n in range(3)]
    pages = [
        (
            n,
            f"https://news.example/{path}",
            f'<html lang="{lang}"><article><p>{body}<p>{notice}</article>',
        )
        for n, (path, lang, body, notice) in enumerate(cases)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(pages, SCHEMA),
        max_broadcast_subtrees=max_broadcast_subtrees,
    )
    assert [row["text"] for row in rows(result_df, "page_id")] == [
        body.replace("<p>", " ") for _, _, body, _ in cases
    ]


def test_handles_empty_input_and_null_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert extract_main_text(
        spark.createDataFrame([(None,) * 3], SCHEMA)
    ).collect() == [(None, None, "", 0, 0)]


def test_extracts_exact_article_text_from_sample_pages(spark, larger_dir):
    pages = (
        extract_pages(spark, larger_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{larger_dir}/pages.parquet"))
    )
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "<.*?>", " ", regex=True
    )
    assert list(pages.text) == [
        " ".join(html.unescape(article).split()) for article in articles
    ]
