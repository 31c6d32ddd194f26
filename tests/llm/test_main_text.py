"""The best run of tokens, and the main text of pages that are made up for the tests."""

import html
import random
import re
from collections import Counter

import pytest

from tests.llm.layouts import LAYOUTS, generate_page
from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    sample_rows,
    save_tables,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_by_landmarks,
    learn_weights,
)
from tierhouse.llm.markup import render_text, tokenize
from tierhouse.llm.queries import main_texts, read_table

pytestmark = pytest.mark.side_by_side
PAGES_SCHEMA = "page_id long, url string, html string"
FULL_PAGE = """<!doctype html><html><head><title>Site</title><style>@import "a";</style></head>
<body class="has-sidebar"><header><h1>The Site</h1><nav><a href="/">Home</a></nav></header>
<div class="x1"><p>We use cookies, and this notice has no telling name at all.</p></div>
<main><article><header><h1>A  title</h1></header><p>Fish &amp; <b>chi</b>ps
cost &#163;5.<div class="ad-slot"><p>Buy more things now</p></div><script>"<p>no</p>"</script>
<ul><li>One<li><a href="/two" title="a > b">Two</a>!<li><a href="/">Share</a></ul>
<form><label>Name</label></form><p>End.
</article><section id="comments"><article><p>A long reader comment {}</p></article></section></main>
<aside><p>Related stories</p></aside><footer>All rights reserved</footer>""".format(
    "on " * 900
)

# For each of these pages, the expected main text is only the title and the two paragraphs.
MISLEADING_PAGES = {
    "topics as classes": '<article class="post tag-social category-ads">{story}</article>',
    "a state as a class": '<article class="post comments-open">{story}</article>',
    "a wrapper's name": '<div class="content-sidebar-wrap"><article>{story}</article></div>',
    "no landmark in it": '<div class="sidebar-right"><div>{story}</div><aside>{other}</aside>',
    "a form around all": "<form><nav>{other}</nav><div>{story}</div></form>",
    "an unclosed menu": '<nav><a href="/">Home</a><article>{story}</article>',
    "an unclosed advert": '<div class="ad">{other}<article>{story}</article>',
    "an unclosed link": '<div><a href="/">Home<article>{story}</article></div>',
    "an anchor": '<article>{title}<a name="top">{first}{last}</article>',
    "a named header": '<div><div class="entry-header">{title}</div><div>{first}{last}</div></div>',
    "a post's header": '<div class="post"><header>{title}</header>{first}{last}</div>',
    "a site's header": '<header><h1>Site</h1>{other}</header><div class="post">{story}</div>',
    "comments as articles": "<article>{story}<div><article>{other}</article></div></article>",
    "long comments": '<div>{story}</div><div id="comments"><h1>Replies</h1>{other}{other}</div>',
    "teasers": "<article>{story}</article><div><article><h3>More</h3>{other}</article></div>",
    "camel case": '<article>{title}{first}<div class="adSlot">{other}</div>{last}</article>',
    "numbered ids": '<article>{story}<div ID="comment17">{other}</div></article>',
    "fallback text": "<article>{title}{first}<video>{other}</video>{last}</article>",
    "invisible text": '<article>{story}<div style="visibility: hidden">{other}</div></article>',
}


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        sums = (
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[find_max_subarray(scores)]) == max(sums)
    assert find_max_subarray([2, -3, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("a<br>b<P>c &lt;p&gt; &#10;d</P>e", "a b\nc <p> d\ne"),
        ("1 < 2 <!-- <p>no --> <3", "1 < 2 <3"),
        ("<p class=notice>no<p>yes</b></div>", "yes"),
        ("<p hidden>no</p><p title='a hidden gem'>yes<svg/> too", "yes too"),
        ("<h2 id=related-work>yes</h2><h2 id=comments>no</h2>", "yes"),
        ("yes<script>never closed", "yes"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("x" + "<a " * 100_000, "x"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(9),
)
def test_handles_malformed_html(page, text):
    assert render_text(tokenize(page)[0]) == text


def test_extracts_articles_from_sample_pages(spark, sample):
    pages = sample_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(main_texts(spark, sample), expected)


def test_weights_generalize_to_held_out_pages_without_landmarks(spark, sample):
    pages = sample_rows(sample, "pages", "page_id", "url", "html")
    weights = learn_weights(
        label_by_landmarks(
            create_df_with_conflicting_columns(spark, pages[::2], PAGES_SCHEMA)
        )
    )
    landmark_pattern = r'article>|nav>|footer>|div class="ad">'
    stripped_pages = [
        (page_id, url, re.sub(landmark_pattern, "div>", page))
        for page_id, url, page in pages[1::2]
    ]
    actual = dict(
        extract_main_text(
            create_df_with_conflicting_columns(spark, stripped_pages, PAGES_SCHEMA),
            weights,
        )
        .drop("url")
        .collect()
    )
    assert sum(
        actual[page_id] == extract_article_text(page)
        for page_id, _, page in pages[1::2]
    ) >= 0.9 * len(stripped_pages)


def test_extracts_all_layouts_when_only_one_has_semantic_tags(spark, tmp_path):
    rng = random.Random(2)
    generated_pages = [(layout, *generate_page(rng, layout)) for layout in LAYOUTS * 60]
    pages = create_df_with_conflicting_columns(
        spark,
        [
            (page_id, layout, page)
            for page_id, (layout, page, _) in enumerate(generated_pages)
        ],
        PAGES_SCHEMA,
    )
    actual = main_texts(spark, save_tables(tmp_path, pages=pages)).collect()
    exact_matches = Counter(
        row.url for row in actual if row.text == generated_pages[row.page_id][2]
    )
    assert all(exact_matches[layout] >= 54 for layout in LAYOUTS), exact_matches


def test_extracts_article_despite_misleading_markup(spark, sample):
    rng = random.Random(3)
    title, first, last, boilerplate = (
        random_sentence(rng, num_words) for num_words in (5, 60, 45, 120)
    )
    fragments = {
        "title": f"<h1>{title}</h1>",
        "first": f"<p>{first}</p>",
        "last": f"<p>{last}</p>",
    }
    fragments |= {
        "story": "".join(fragments.values()),
        "other": f"<p>{boilerplate}</p>",
    }
    rows = [
        (1, case, template.format(**fragments))
        for case, template in MISLEADING_PAGES.items()
    ]
    weights = learn_weights(label_by_landmarks(read_table(spark, sample, "pages")))
    actual = extract_main_text(
        create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA), weights
    )
    assert_same_rows(
        actual, [(1, case, f"{title}\n{first}\n{last}") for case in MISLEADING_PAGES]
    )


def test_training_labels_determine_extracted_text(spark):
    rng = random.Random(1)
    text_pairs = [
        (random_sentence(rng, 30), random_sentence(rng, 30)) for _ in range(21)
    ]
    pages = [
        f"<div><pre>{code}</pre></div><div><p>{prose}</p></div>"
        for code, prose in text_pairs
    ]
    for target_index in (0, 1):
        labelled = [
            (page, texts[target_index])
            for page, texts in zip(pages[1:], text_pairs[1:])
        ]
        weights = learn_weights(
            create_df_with_conflicting_columns(
                spark, labelled, "html string, main_text string"
            )
        )
        actual = extract_main_text(
            create_df_with_conflicting_columns(
                spark, [(1, None, pages[0])], PAGES_SCHEMA
            ),
            weights,
        )
        assert actual.first().text == text_pairs[0][target_index]


def test_removes_boilerplate_and_handles_edge_cases(spark, tmp_path):
    lines = [random_sentence(random.Random(seed), 20) for seed in range(5000)]
    cases = [
        (1, FULL_PAGE, "A title\nFish & chips cost £5.\nOne\nTwo!\nEnd."),
        (2, None, ""),
        (2, None, ""),
        (None, "", ""),
        (3, "<nav>Only a menu</nav>", ""),
        (3, "<header><h1>Only a site</h1><p>And its motto</p></header>", ""),
        (4, "No tags 😀", "No tags 😀"),
        (5, "<article><p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    pages = create_df_with_conflicting_columns(
        spark, [(page_id, None, page) for page_id, page, _ in cases], PAGES_SCHEMA
    )
    expected = [(page_id, None, text, len(text)) for page_id, _, text in cases]
    assert_same_rows(main_texts(spark, save_tables(tmp_path, pages=pages)), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert main_texts(
        spark,
        save_tables(
            tmp_path, pages=create_df_with_conflicting_columns(spark, [], PAGES_SCHEMA)
        ),
    ).isEmpty()
