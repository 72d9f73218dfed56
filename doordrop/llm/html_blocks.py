"""Parse HTML into block elements and their text, tolerating malformed and deeply nested markup."""

import re
from collections import Counter
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# References this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")

# Tag names grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article body caption center dd details div dl dt fieldset figcaption figure hr html li main ol
    section summary table td th tr ul""".split()
    )
)
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
_COMMENT_WORDS = frozenset({"comment", "comments", "replies"})
# Words allowed in a compound boilerplate name. Any other word implies the section's id was derived from its heading.
_LAYOUT_WORDS = frozenset(
    "area articles bar box buttons form links list posts section stories widget wrap".split()
)
# Prefixes of modifier names that only describe the page, such as "has-sidebar".
_MODIFIER_WORDS = frozenset("category has is no tag with".split())
_MAIN_CONTENT_PATTERN = re.compile(
    "content|(article|entry|main|post|story)([-_]?(body|content|text))?"
)

_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)
# Text this many times longer than the alternative counts as main content, overriding the markup and site template.
_DOMINANCE_RATIO = 4
# Minimum length for text to count as an article even without paragraphs.
_MIN_ARTICLE_CHARS = 200


@dataclass(eq=False)
class Element:
    """A block element. Once it is closed, ``digest`` is a hash of the tags and text in its subtree.

    ``furniture`` holds the tag name and attribute keywords that mark the element as boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    region: int = _OUTSIDE
    furniture: frozenset[str] = frozenset()
    holds_prose: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    chars: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A run of text directly inside an element. ``is_link`` is true if it is mostly link text."""

    element: Element
    text: str
    is_link: bool


class Page:
    """A parsed HTML page, with its elements and text blocks in document order."""

    def __init__(self, html: str, site: int | None = None):
        self.elements = [Element("")]
        self._site = site
        self._language = ""
        self._blocks: list[TextBlock] = []
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._open_count: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked_chars = 0
        tokens = _MARKUP.split(
            _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        self._add_text(tokens[0])
        for closing_slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6)), strict=True
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._end(self._open[-1][0])
        self._end_block()

    def subtrees(self) -> dict[int, bool]:
        """Map the digest of each subtree containing text to whether it looks like content rather than layout."""
        root = self.elements[0]
        content_elements = {
            element.parent
            for element in self.elements
            if element.tag == "h1" and element.parent.chars < root.chars
        }
        for element in self.elements:
            if (
                element.parent in content_elements
                or element.region != _OUTSIDE
                or element.tag in _PROSE_TAGS
            ):
                content_elements.add(element)
        return {
            element.digest: element in content_elements
            or element.holds_headline
            or 2 * element.chars > root.chars
            for element in self.elements[1:]
            if element.chars
        }

    def main_text(self, template_digests: Container[int] = ()) -> str:
        """Extract the main text, removing boilerplate and the subtrees listed in ``template_digests``.

        Markup is only a hint. Boilerplate elements that wrap the main content are kept, and an article or main
        region is preferred unless the surrounding text is clearly the content. Link lists are treated as navigation,
        except inside an article. If template removal leaves only a short fragment with no heading, the page is
        treated as a near-duplicate of other pages and the template is ignored.
        """
        blocks = self._story(template_digests)
        if template_digests and not any(
            block.element.tag in _HEADING_TAGS for block in blocks
        ):
            fallback_blocks = self._story(())
            if (
                _non_link_length(fallback_blocks)
                > _DOMINANCE_RATIO * _non_link_length(blocks)
                and _non_link_length(blocks) < _MIN_ARTICLE_CHARS
            ):
                blocks = fallback_blocks
        return " ".join(block.text for block in blocks)

    def text_digest(self) -> int:
        """Hash the main content. Near-duplicates also match if they share the first heading and longest block."""
        blocks = self._story(())
        texts = [block.text for block in blocks]
        headings = [
            block.text for block in blocks if block.element.tag in _HEADING_TAGS
        ]
        return _digest(
            " ".join([headings[0], max(texts, key=len)] if headings else texts)
        )

    def language_digest(self) -> int | None:
        """Hash the site and declared language, or return None if the page declares no language."""
        return _digest(f"{self._site} {self._language}") if self._language else None

    def _story(self, template_digests: Container[int]) -> list[TextBlock]:
        non_template_blocks = self._without(
            lambda element: element.digest in template_digests
        )
        blocks = self._without(
            lambda element: element.digest in template_digests
            or (element.furniture and not element.holds_content)
        )
        if 2 * _non_link_length(blocks) < _non_link_length(non_template_blocks) and (
            wrappers := self._wrappers(non_template_blocks, blocks)
        ):
            blocks = self._without(
                lambda element: element.digest in template_digests
                or (
                    element.furniture
                    and not element.holds_content
                    and element not in wrappers
                )
            )
        region = next(
            (
                candidate
                for candidate in (_IN_ARTICLE, _IN_MAIN)
                if _contains_article(candidate, blocks)
            ),
            _OUTSIDE,
        )
        lacks_headline = not any(
            element.tag == "h1" and element.region == region for element, _, _ in blocks
        )
        return [
            block
            for block in blocks
            if block.element.region == region
            or (lacks_headline and block.element.tag == "h1")
            if not block.is_link
            or block.element.tag in _PROSE_TAGS
            or region == _IN_ARTICLE
        ]

    def _without(self, should_exclude: Callable[[Element], object]) -> list[TextBlock]:
        excluded = set()
        for element in self.elements[1:]:
            if element.parent in excluded or should_exclude(element):
                excluded.add(element)
        return [block for block in self._blocks if block.element not in excluded]

    def _wrappers(
        self,
        non_template_blocks: list[TextBlock],
        non_boilerplate_blocks: list[TextBlock],
    ) -> set[Element]:
        """Find elements that wrap most of the non-template text and have the headline or no competing content."""
        lengths = Counter()
        for block in non_template_blocks:
            lengths[block.element] += _non_link_length([block])
        for element in reversed(self.elements[1:]):
            lengths[element.parent] += lengths[element]
        has_other_content = any(
            element.region != _OUTSIDE or element.tag == "h1"
            for element, _, _ in non_boilerplate_blocks
        )
        return {
            element
            for element in self.elements
            if 2 * lengths[element] > lengths[self.elements[0]]
            and "hidden" not in element.furniture
            if element.holds_headline
            or not (has_other_content or element.furniture & _COMMENT_WORDS)
            if element.holds_prose or lengths[element] >= _MIN_ARTICLE_CHARS
        }

    def _add_text(self, text: str) -> None:
        self._run.append(unescape(text))
        if self._open_count["a"]:
            self._linked_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        # Classes and ids on headings and syntax-highlighted code describe the text, not its role in the layout.
        skip_markers = (
            tag in _HEADING_TAGS or self._open_count["pre"] or self._open_count["code"]
        )
        markers = (
            _extract_markers(tag, attributes)
            if attributes and not skip_markers
            else set()
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (innermost := self._open[-1][1].tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._end(innermost)
        elif tag == "br":
            self._run.append(" ")
        if tag == "html" and not self._language:
            declared_lang = dict(_ATTRIBUTE.findall(attributes.lower())).get("lang", "")
            self._language = re.split("[-_]", declared_lang.strip("\"' "))[0]
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = self._open[-1][1]
        if tag in _BLOCK_TAGS or markers - {"main"}:
            self._end_block()
            element = _create_child_element(element, tag, markers)
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_count[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
        initial_count = self._open_count[tag]
        while initial_count and self._open_count[tag] == initial_count:
            open_tag, element = self._open[-1]
            if element is not self._open[-2][1]:
                self._end_block()
                self._close(element)
            self._open.pop()
            self._open_count[open_tag] -= 1

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                element = self._open[-1][1]
                element.parts.append(text)
                element.chars += len(text)
                self._blocks.append(
                    TextBlock(element, text, 2 * self._linked_chars > len(text))
                )
            self._run, self._linked_chars = [], 0

    def _close(self, element: Element) -> None:
        element.digest = _digest(
            "\0".join([f"{self._site} {element.region} {element.tag}", *element.parts])
        )
        element.holds_content |= (
            element.holds_headline and element.region > element.parent.region
        )
        parent = element.parent
        parent.holds_headline |= element.holds_headline
        parent.holds_content |= element.holds_content
        parent.holds_prose |= element.holds_prose
        if element.chars:
            parent.parts.append(f"<{element.digest}>")
            parent.chars += element.chars


def _non_link_length(blocks: Iterable[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks if not block.is_link)


def _contains_article(region: int, blocks: list[TextBlock]) -> bool:
    """Return whether the region has the headline, or enough text relative to its surroundings to rule out a teaser."""
    region_blocks = [block for block in blocks if block.element.region == region]
    outer_blocks = [
        block
        for block in blocks
        if block.element.region < region and block.element.tag != "h1"
    ]
    if next(
        (element.region == region for element, _, _ in blocks if element.tag == "h1"),
        False,
    ):
        return True
    outer_prose_length = _non_link_length(
        block for block in outer_blocks if block.element.tag in _PROSE_TAGS
    )
    return (
        bool(region_blocks)
        and outer_prose_length <= _non_link_length(region_blocks)
        and _non_link_length(outer_blocks)
        <= _DOMINANCE_RATIO * _non_link_length(region_blocks)
    )


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_markers(tag: str, attributes: str) -> set[str]:
    """Extract boilerplate keywords from a start tag's attributes, plus ``hidden`` or ``main`` where applicable."""
    markers = set()
    for name, raw_value in _ATTRIBUTE.findall(attributes.lower()):
        value = raw_value.strip("\"'")
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            markers.add("hidden")
        elif name in ("class", "id", "role"):
            if any(map(_MAIN_CONTENT_PATTERN.fullmatch, value.split())):
                markers.add("main")
            for words in (re.split("[-_]+", token) for token in value.split()):
                is_heading_slug = (tag, name) == ("section", "id") and not all(
                    map(_is_boilerplate_word, words)
                )
                if words[0] not in _MODIFIER_WORDS and not is_heading_slug:
                    markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers


def _is_boilerplate_word(word: str) -> bool:
    return word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS or word.isdigit()


def _create_child_element(parent: Element, tag: str, markers: set[str]) -> Element:
    is_main = tag == "main" or "main" in markers
    region = max(
        parent.region,
        _IN_ARTICLE if tag == "article" else _IN_MAIN if is_main else _OUTSIDE,
    )
    boilerplate_markers = (markers - {"main"}) | (_BOILERPLATE_TAGS & {tag})
    if region == _IN_ARTICLE:
        # A header inside an article contains its headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    return Element(
        tag,
        parent,
        region,
        furniture=frozenset(() if tag in ("html", "body") else boilerplate_markers),
        holds_prose=tag in _PROSE_TAGS or tag == "article",
        holds_headline=tag == "h1",
        holds_content=tag == "main",
    )
