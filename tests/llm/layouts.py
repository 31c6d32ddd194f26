"""Synthetic web pages in several layouts, with their expected main text."""

from __future__ import annotations

import random

from tests.llm.support import random_sentence, random_words

LAYOUTS = ("semantic", "named", "nameless", "table", "sections")


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML and article text of a random page.

    The article is surrounded by menus, a cookie notice, a sidebar, comments and a footer.
    """

    def render_container(name: str, content: str, element: str = "div") -> str:
        if layout == "semantic" and element != "div":
            return f"<{element}>{content}</{element}>\n"
        css_class = (
            name if layout in ("semantic", "named") else f"c{rng.randrange(1000)}"
        )
        return f'<div class="{css_class}">{content}</div>\n'

    def random_links() -> str:
        items = (
            f'<li><a href="/{word}">{word}</a></li>' for word in random_words(rng, 6)
        )
        return f"<ul>{''.join(items)}</ul>"

    def random_paragraph(max_words: int) -> str:
        return f"<p>{random_sentence(rng, rng.randint(8, max_words))}</p>"

    title, lines, blocks = random_sentence(rng, rng.randint(3, 9)), [], []
    for num_words in [
        rng.randint(30, 90),
        *rng.choices([1, 4, 20, 60, 120], k=rng.randrange(8)),
    ]:
        first, *rest = random_sentence(rng, num_words).split()
        block_template = rng.choice(
            ["<p>{}</p>"] * 5 + ["<ul><li>{}</li></ul>", "<h2>{}</h2>"]
        )
        inline_template = rng.choice(
            ["{}", "<em>{}</em>", '<a href="/x">{}</a>' if rest else "{}"]
        )
        lines.append(" ".join([first, *rest]))
        blocks.append(
            block_template.format(" ".join([inline_template.format(first), *rest]))
        )
    if layout == "sections":
        blocks = [f"<section>{block}</section>" for block in blocks]
    blocks.insert(
        rng.randint(1, len(blocks)), render_container("related", random_links())
    )
    body = (
        "".join(blocks)
        if rng.random() < 0.5
        else render_container("text", "".join(blocks))
    )
    comments = (
        render_container("comment", f"<b>Kim</b>{random_paragraph(60)}")
        for _ in range(rng.randrange(6))
    )
    main_content = render_container(
        "post", f"<h1>{title}</h1>{body}", "article"
    ) + render_container("comments", "".join(comments))
    columns = [
        render_container("column", main_content, "main"),
        render_container("sidebar", random_paragraph(40) + random_links(), "aside"),
    ]
    rng.shuffle(columns)
    if layout == "table":
        columns = [
            "<table><tr>",
            *(f"<td>{column}</td>" for column in columns),
            "</tr></table>",
        ]
    header = render_container(
        "header",
        "<h2>The Site</h2>" + render_container("menu", random_links(), "nav"),
        "header",
    )
    parts = [
        header,
        render_container("cookie-notice", random_paragraph(30)),
        *columns,
        render_container("footer", random_paragraph(20), "footer"),
    ]
    return f"<html><body>{''.join(parts)}</body></html>", "\n".join([title, *lines])
