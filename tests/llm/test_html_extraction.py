"""Tests for HTML main text extraction. The inline pages are synthetic and are not in the training set."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from bidlane.llm.crf import ChainModel, compute_marginals
from bidlane.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_pages,
    main_text,
)
from bidlane.llm.page_blocks import Page
from bidlane.llm.page_layouts import SyntheticPage
from bidlane.llm.queries import page_main_texts, read_corpus_table
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset
from tests.llm.corpus import prose, with_clashing_columns, words
from tests.llm.hand_labelled_pages import HAND_LABELLED_PAGES, extract_article_lines

TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = "The old bridge carried its first trucks on Monday, after two years of work that cost far more than planned."
SECOND_PARAGRAPH = "Drivers who waited at the ramp said that the detour had added an hour to every trip across the river."
NON_ARTICLE_TEXT = "I have crossed this bridge for thirty years and I never thought that they would finish it in my lifetime."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><p>{NON_ARTICLE_TEXT}</p></header><nav>{MENU_HTML}</nav><main><article><header><h1>{TITLE}</h1></header>
        <p>{FIRST_PARAGRAPH}</p><aside>{NON_ARTICLE_TEXT}</aside><div class="ad-slot">Buy tyres now.</div><p>{SECOND_PARAGRAPH}</p>
        <form><p>Get our stories by mail.</p><button>Send</button></form><footer>Filed under roads.</footer></article>
        <section id="comments"><article><p>{NON_ARTICLE_TEXT}</p></article></section></main><footer>© Daily Road</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topBar">{MENU_HTML}</div><div class="cookie-box">{NON_ARTICLE_TEXT}</div>
        <div class="post">{ARTICLE_HTML}</div><div class="comments"><div class="content"><p>{NON_ARTICLE_TEXT}</div></div></div>""",
    "unnamed": f"""<div>{MENU_HTML}</div><div>We use cookies. <a href=#>Accept</a></div><div>{ARTICLE_HTML}</div>
        <div><h3>2 comments</h3><div><b>ann</b><p>{NON_ARTICLE_TEXT}</p></div><div><b>bo</b><p>{NON_ARTICLE_TEXT}</p></div></div>
        <div>All rights reserved.</div>""",
    "table": f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><h3>More</h3>{MENU_HTML}<tr><td>© Daily Road</table></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return fit_extractor(label_pages(read_corpus_table(spark, small_data, "pages")))


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<P>a<b>b</b> \n c<BR>d<p>e</div></p>f", ["ab c d", "e", "f"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</SCRIPT >a<!-- <p>no --> < b",
            ["a < b"],
        ),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xe9;&nbsp;&am &#" + "9" * 5000,
            ["<p> &amp; ééé &am �"],
        ),
        (
            "<a title='x > y' href=z>a</a><div hidden>b</div><p style='display: none'>c<p>d<svg><g>e</svg>",
            ["a", "d"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><hr>e<p class='never closed",
            ["a", "b", "c", "d", "e"],
        ),
        ("<div>" * 30_000 + "deep" + "<a " * 30_000, ["deep"]),
    ],
    ids=["inline", "raw text", "references", "hidden", "unclosed", "deep"],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    paths = np.array([*product((0, 1), repeat=6)])
    weights = np.exp(
        [
            path @ scores + sum(transitions[pair] for pair in pairwise(path))
            for path in paths
        ]
    )
    model = ChainModel(dict(zip("abcdef", scores.tolist())), transitions.tolist())
    assert model.decode([[feature, "unseen"] for feature in "abcdef"]) == list(
        paths[weights.argmax()]
    )
    marginals, transition_counts = compute_marginals(
        np.tile(scores, 2), transitions, np.tile(np.arange(6), 2)
    )
    assert marginals == pytest.approx(np.tile(weights @ paths / weights.sum(), 2))
    assert transition_counts[0, 1] == pytest.approx(
        2 * weights @ (np.diff(paths) == 1).sum(axis=1) / weights.sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert (
        main_text(f"<title>{TITLE} - Daily Road</title>{LAYOUTS[layout]}", model)
        == f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "anchor",
    ["methods", "side-effects", "binary-search", "related-work", "social_costs"],
)
@pytest.mark.parametrize("repeats_heading", [True, False])
def test_topic_anchor_ids_are_not_treated_as_boilerplate(
    model, anchor, repeats_heading
):
    heading = (
        re.sub("[-_]", " ", anchor).capitalize() if repeats_heading else "What we found"
    )
    section_content = (
        f"{heading}</h2><p>{SECOND_PARAGRAPH}</p><p>{NON_ARTICLE_TEXT}</p>"
    )
    for section_html in (
        f'<section id="{anchor}"><h2>{section_content}</section>',
        f'<h2 id="{anchor}">{section_content}',
    ):
        source = f"<nav>{MENU_HTML}</nav><main><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{section_html}</article></main>"
        assert main_text(source, model).split("\n") == [
            TITLE,
            FIRST_PARAGRAPH,
            heading,
            SECOND_PARAGRAPH,
            NON_ARTICLE_TEXT,
        ]


def test_extraction_matches_hand_labelled_pages(model):
    actual = {
        (name, line)
        for name, source in HAND_LABELLED_PAGES.items()
        for line in main_text(source, model).split("\n")
    }
    expected = {
        (name, line)
        for name, source in HAND_LABELLED_PAGES.items()
        for line in extract_article_lines(source)
    }
    assert (expected - actual, actual - expected) == (set(), set())


def test_precision_and_recall_on_held_out_layouts(model):
    pages = [SyntheticPage(words(400, seed), seed) for seed in range(300)]
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (
            [main_text(page.html, model) for page in pages],
            [page.main_text for page in pages],
        )
    )
    assert (
        len(actual & expected) / len(actual) > 0.95
        and len(actual & expected) / len(expected) > 0.95
    )


def test_extractor_learns_main_text_from_custom_labels(spark):
    rows = [
        (
            f"<nav>{prose(5, i)}</nav><article>{prose(30, -i - 99)}</article>",
            prose(5, i),
        )
        for i in range(9)
    ]
    custom_model = fit_extractor(
        create_small_dataframe(
            spark, [*rows, (None, None)], "html string, main_text string"
        )
    )
    assert (
        main_text(
            f"<nav>only this</nav><article>{FIRST_PARAGRAPH}</article>", custom_model
        )
        == "only this"
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (4, long_page),
        (5, FIRST_PARAGRAPH),
    ]
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    article = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, article),
        (None, article),
        (4, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, FIRST_PARAGRAPH),
    ]
    assert row_multiset(
        extract_main_text(pages_df, model).select("page_id", "text")
    ) == row_multiset(expected)
    assert (
        extract_main_text(
            pages_df.limit(0), fit_extractor(label_pages(pages_df.limit(0)))
        ).collect()
        == []
    )


def test_extracts_exact_article_from_generated_pages(spark, medium_data, model):
    def extract_article(source: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_corpus_table(spark, medium_data, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert row_multiset(page_main_texts(spark, medium_data)) == row_multiset(expected)
    assert [main_text(page.html, model) for page in pages] == [
        row[2] for row in expected
    ]
