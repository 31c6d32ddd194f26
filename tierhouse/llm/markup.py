"""Tokenize HTML into a flat sequence of tag and text tokens with context. Tolerates malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Unterminated constructs match to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
       | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
       | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""(?i)\shidden(?:=|\s*/?$|\s+[\w-]+=)|aria-hidden=["']?true"""
    r"|display:\s*none|(?<!-)visibility:\s*hidden"
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Block-level elements, headings, void elements, and elements with optional end tags.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that indicate an article, and prefixes of modifier classes, which describe an
# element's contents or topic rather than its role.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_MIN_WRAPPER_WORDS = 50


class TokenContext(NamedTuple):
    """The context a token inherits from its enclosing elements.

    ``block`` is the nearest block-level tag. ``landmark`` is 2 inside an article, otherwise 1
    inside a main element, otherwise 0. ``furniture`` and ``link`` flag boilerplate and links.
    ``story`` is set if the innermost element has an article-like class, id or role.
    """

    block: str = "body"
    landmark: int = 0
    furniture: bool = False
    link: bool = False
    story: bool = False


class Block(NamedTuple):
    """A block-level element and the index of its parent block."""

    name: str
    attributes: str
    parent: int


class Token(NamedTuple):
    """A tag or text node. ``text`` holds the tag's equivalent whitespace or the decoded text.

    ``size`` is the word count, or 1 for a tag. Consecutive boilerplate counts as a single tag, so
    that a list of links within an article doesn't cut off a short paragraph that follows it.
    """

    tag: str
    text: str
    size: int
    setting: TokenContext
    block_no: int


def tokenize(page: str) -> tuple[list[Token], list[Block]]:
    """Return the tokens and blocks of ``page``, skipping comments, scripts and styles.

    Articles are sometimes wrapped in forms, misleadingly named containers or unclosed menus. If
    that would mark the article as boilerplate, the page is reparsed with those wrappers treated
    as plain elements.
    """
    tokens, blocks, spans = _scan_html(page, wrappers=())
    if wrappers := _find_wrappers(tokens, spans):
        tokens, blocks, _ = _scan_html(page, wrappers)
    return tokens, blocks


def render_text(tokens: list[Token]) -> str:
    """Render tokens as plain text, with one line per block and whitespace collapsed.

    Drops boilerplate and link-only blocks, but keeps linked headings.
    """
    lines = []
    for _, group in groupby(tokens, lambda token: token.text == "\n"):
        content_tokens = [token for token in group if not token.setting.furniture]
        if any(map(is_prose, content_tokens)):
            lines.append(
                " ".join("".join(token.text for token in content_tokens).split())
            )
    return "\n".join(lines)


def is_prose(token: Token) -> bool:
    """Return whether a token is non-blank text, excluding boilerplate and links outside headings."""
    is_non_heading_link = (
        token.setting.link and token.setting.block not in _HEADING_TAGS
    )
    return bool(token.size) and not (
        token.tag or token.setting.furniture or is_non_heading_link
    )


def _scan_html(
    page: str, wrappers: Container[int]
) -> tuple[list[Token], list[Block], list[range]]:
    """Parse ``page`` into tokens, blocks and the token span of each element.

    Elements in ``wrappers`` are identified by the index of their first token.
    """
    tokens, blocks, spans, cursor = [], [Block("body", "", 0)], [], 0
    open_elements = []
    contexts = [(TokenContext(), 0)]
    open_counts = Counter()

    def add_text(end: int) -> None:
        if cursor < end:
            text = page[cursor:end]
            if "&" in text:
                text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
            tokens.append(
                Token("", text.replace("\n", " "), len(text.split()), *contexts[-1])
            )

    def close_element(tag: str) -> tuple[TokenContext, int]:
        while True:
            (closed_tag, start), context = open_elements.pop(), contexts.pop()
            spans.append(range(start, len(tokens)))
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return context

    def open_element(tag: str, attributes: str) -> tuple[TokenContext, int]:
        block = contexts[-1][0].block
        if tag in _BLOCK_TAGS and (
            block == "p" or (block == tag and tag in _OPTIONAL_END_TAGS)
        ):
            close_element(block)
        parent, block_no = contexts[-1]
        if tag in _BLOCK_TAGS:
            blocks.append(Block(tag, attributes, block_no))
            block_no = len(blocks) - 1
        context = (
            _child_context(parent, tag, attributes, len(tokens) in wrappers),
            block_no,
        )
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in ("svg", "math")
        ):
            open_elements.append((tag, len(tokens)))
            contexts.append(context)
            open_counts[tag] += 1
        return context

    for match in _MARKUP_PATTERN.finditer(page):
        add_text(match.start())
        cursor = match.end()
        _, closing_slash, tag, attributes = match.groups("")
        if tag := tag.lower():
            if closing_slash:
                context = close_element(tag) if open_counts[tag] else contexts[-1]
            else:
                context = open_element(tag, attributes)
            whitespace = "\n" if tag in _BLOCK_TAGS else " " * (tag == "br")
            continues_boilerplate = (
                context[0].furniture and tokens and tokens[-1].setting.furniture
            )
            tokens.append(
                Token(tag, whitespace, 0 if continues_boilerplate else 1, *context)
            )
    add_text(len(page))
    return (
        tokens,
        blocks,
        spans + [range(start, len(tokens)) for _, start in open_elements],
    )


def _find_wrappers(tokens: list[Token], spans: list[range]) -> set[int]:
    """Return the start indices of elements with an h1 and either an article or most of the page's words.

    Returns an empty set if any h1 or landmark is already outside boilerplate.
    """
    content_contexts = (
        token.setting for token in tokens if not token.setting.furniture
    )
    if any(context.landmark or context.block == "h1" for context in content_contexts):
        return set()
    cum_titles = [0, *accumulate(token.tag == "h1" for token in tokens)]
    cum_articles = [0, *accumulate(token.tag == "article" for token in tokens)]
    cum_words = [
        0,
        *accumulate(0 if t.tag or t.setting.link else t.size for t in tokens),
    ]
    min_words = max(_MIN_WRAPPER_WORDS, cum_words[-1] / 2)

    def sum_span(prefix_sums: list[int], span: range) -> int:
        return prefix_sums[span.stop] - prefix_sums[span.start]

    spans_with_title = (span for span in spans if sum_span(cum_titles, span))
    return {
        span.start
        for span in spans_with_title
        if sum_span(cum_articles, span) or sum_span(cum_words, span) >= min_words
    }


def _extract_attribute_words(tag: str, attributes: str) -> Iterator[str]:
    """Yield the words in an element's class, id and role. A ``main`` role yields ``role=main``.

    Heading ids are usually slugs of the heading text, so they are not split into words.
    """
    for key, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes):
        for name in value.strip("\"'").split():
            if (key.lower(), name.lower()) == ("role", "main"):
                yield "role=main"
            elif key.lower() == "id" and tag in _HEADING_TAGS:
                yield name.lower()
            elif not name.lower().startswith(_MODIFIER_PREFIXES):
                variants = (
                    f"{name}-{_CAMEL_CASE_BOUNDARY_PATTERN.sub('-', name)}".lower()
                )
                yield from (
                    word.rstrip("0123456789") for word in re.split("[-_]", variants)
                )


def _child_context(
    parent: TokenContext, tag: str, attributes: str, is_wrapper: bool
) -> TokenContext:
    keywords = (
        set(_extract_attribute_words(tag, attributes))
        if attributes and tag not in ("html", "body")
        else set()
    )
    boilerplate_hints = (keywords & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    is_article_like = not keywords.isdisjoint(_ARTICLE_NAMES)
    if parent.landmark or parent.story or is_article_like:
        # An article's own header contains its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_main = tag == "main" or "role=main" in keywords
    is_flagged = (boilerplate_hints and not is_wrapper) or _HIDDEN_PATTERN.search(
        attributes
    )
    is_boilerplate = not is_main and bool(parent.furniture or is_flagged)
    landmark = 2 if tag == "article" and not is_boilerplate else int(is_main)
    return TokenContext(
        tag if tag in _BLOCK_TAGS else parent.block,
        max(parent.landmark, landmark),
        is_boilerplate,
        "href" in attributes.lower() if tag == "a" else parent.link and not landmark,
        is_article_like,
    )
