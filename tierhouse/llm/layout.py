"""Assign tokens to page regions. The region is only a feature; its weight is learned separately."""

from __future__ import annotations

from collections import Counter

from tierhouse.llm.markup import Block, Token, is_prose

INSIDE = "inside"
OUTSIDE = "outside"
CORE = "core"
NESTED = "nested"
REST = "rest"

# Layout containers, as opposed to content blocks such as paragraphs, lists and quotations.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# A container's word count is multiplied by _OPENING_BONUS if its prose continues after its h1,
# or if it is the first container with at least _OPENING_WORDS words after an h1.
_OPENING_WORDS, _OPENING_BONUS = 12, 4


def assign_regions_by_landmark(
    tokens: list[Token], blocks: list[Block]
) -> list[str] | None:
    """Label each token as inside or outside the highest-priority landmark that contains prose.

    Returns None if there is no such landmark. Teasers and comments also use ``<article>``, so if
    there are several, the one with the h1 is selected, falling back to the one with the most
    words. Siblings with identical attributes also count as inside.
    """
    prose = list(filter(is_prose, tokens))
    top_landmark = max((token.setting.landmark for token in prose), default=0)
    if top_landmark < 2 or sum(block.name == "article" for block in blocks) == 1:
        return (
            [INSIDE if t.setting.landmark == top_landmark else OUTSIDE for t in tokens]
            if top_landmark
            else None
        )
    article_by_block = [0]
    for block_no, block in enumerate(blocks[1:], 1):
        article_by_block.append(
            block_no if block.name == "article" else article_by_block[block.parent]
        )
    word_counts = Counter()
    articles_with_title = set()
    for token in (token for token in prose if token.setting.landmark == top_landmark):
        word_counts[article_by_block[token.block_no]] += token.size
        if token.setting.block == "h1":
            articles_with_title.add(article_by_block[token.block_no])
    main_article = blocks[
        max(
            word_counts,
            key=lambda article: (article in articles_with_title, word_counts[article]),
        )
    ]
    return [
        INSIDE if blocks[article_by_block[token.block_no]] == main_article else OUTSIDE
        for token in tokens
    ]


def assign_regions_by_density(tokens: list[Token], blocks: list[Block]) -> list[str]:
    """Label each token as ``CORE``, ``NESTED`` or ``REST`` using prose word counts per container.

    ``CORE`` is the highest-scoring container and, if it has a class, its siblings with the same
    tag and attributes. Containers within the core are ``NESTED``; everything else is ``REST``.
    """
    subdivided_blocks = {block.parent for block in blocks} | {
        t.block_no for t in tokens if t.tag == "br"
    }
    container_by_block = [0]
    for block_no, block in enumerate(blocks[1:], 1):
        is_plain_section = block.name == "section" and "class" not in block.attributes
        is_container = (
            block.name in _CONTAINER_TAGS
            and block_no in subdivided_blocks
            and not is_plain_section
        )
        container_by_block.append(
            block_no if is_container else container_by_block[block.parent]
        )

    word_counts = Counter({0: 0})
    opening_containers = set()
    title_container = None
    for token in filter(is_prose, tokens):
        container = container_by_block[token.block_no]
        word_counts[container] += token.size
        if token.setting.block == "h1":
            title_container = container
        elif title_container is not None and (
            container == title_container or word_counts[container] >= _OPENING_WORDS
        ):
            opening_containers.add(container)
            title_container = None
    main_container = max(
        word_counts,
        key=lambda c: word_counts[c]
        * (_OPENING_BONUS if c in opening_containers else 1),
    )

    has_class = "class" in blocks[main_container].attributes
    regions = [CORE if main_container == 0 else REST]
    for block_no, block in enumerate(blocks[1:], 1):
        if block_no == main_container or (
            has_class and block == blocks[main_container]
        ):
            regions.append(CORE)
        elif container_by_block[block_no] == block_no and regions[block.parent] == CORE:
            regions.append(NESTED)
        else:
            regions.append(regions[block.parent])
    return [regions[token.block_no] for token in tokens]
