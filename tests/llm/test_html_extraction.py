"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meetmill.llm.html_extraction import extract_main_text, extract_page_text
from meetmill.llm.min_cut import find_source_partition
from tests.llm.corpora import table
from tests.support import assert_rows_equal

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields had gone under a sheet of brown water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where the old barns still stand, and waited there for two days."
READER_COMMENT = "I have lived by this river for forty years and I never saw anything like it, thanks for writing about it."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">All the news from the valley</a></ul>'

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>Since 1901</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments">{f"<article><p>{READER_COMMENT}</p></article>" * 9}</section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>{READER_COMMENT}</footer>""",
    "class names": f"""<div class="cookie-banner">{READER_COMMENT}</div><div class="with-sidebar"><div class="postBody">{BODY}
        <div class="share">Share this</div></div><div class="sideBar">{READER_COMMENT}</div></div>""",
    "no hints": f"""<div>{LINKS}</div><div>We use cookies.</div>
        <div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div></div>
        <div>{f"<div><b>Ann</b><p>{READER_COMMENT}</p></div>" * 3}</div><div>&copy; 2020 Valley News</div>""",
    "tables": f"""<table><tr><td colspan=2>Valley News<tr><td>{LINKS}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}
        <tr><td>All rights reserved</table>""",
    "one form": f'<form id="page"><div class="menu">{LINKS}</div><div>{BODY}</div></form>',
    "boilerplate inside": f"""<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<div class="ad">{READER_COMMENT}</div>
        <p>Yes.<p hidden>No.<p style="display: none">No.</p><form><label>Mail</label><button>Go</button></form></div>
        <section><p>{SECOND_PARAGRAPH}</section>{LINKS}</article>""",
    "headline outside": f"""<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>
        <div>{LINKS}</div>""",
    "divs for paragraphs": f"""<div>{LINKS}</div><div><div><h1>Flood</h1></div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div>
        <div><div>{SECOND_PARAGRAPH}</div></div></div><div>Valley News</div>""",
    "split by an advert": f"""<h1>Flood</h1><div class="x1"><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div><div class="x2">Buy now</div>
        <div class="x1"><div><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "subject in a class": f"""<main><article class="post category-legal">{BODY.replace("h1", "h2")}</article>
        <div class="comments">{f"<p>{READER_COMMENT}</p>" * 500}</div></main>""",
    "layout in a class": f'<h1>Flood</h1><div class="content has-sidebar">{BODY.partition("</h1>")[2]}</div>',
    "tag in a class": f'<h1>Flood</h1><article class="post tag-social">{BODY.partition("</h1>")[2]}</article>',
    "anchors": f"""<article><h1>Flood</h1><section id="discussion"><p>{FIRST_PARAGRAPH}</p></section>
        <h2 id="related-work">Yes.</h2><p>{SECOND_PARAGRAPH}</p></article>""",
    "section header": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <section><header><h2>Yes.</h2></header><p>{SECOND_PARAGRAPH}</p></section></article>""",
    "comments inside": f"""<article>{BODY}<ol class="commentlist"><li>{READER_COMMENT}<li>{READER_COMMENT}</ol>
        <div class="comentarios"><p>{READER_COMMENT}</p></div></article>""",
    "unmarked notices": f"<article>{BODY}<div>Advertisement</div><p>Copyright 2020 Valley News.</p></article>",
    "unmarked comments": f"<div>{BODY}</div><div>{f'<p>{READER_COMMENT} {READER_COMMENT}</p>' * 3}</div>",
    "unmarked text beside": f"<main><article>{BODY}</article><div><p>{READER_COMMENT * 9}</p></div></main>",
    "roles": f"""<div role="banner">{READER_COMMENT}</div><div role="main">{BODY}
        <div role="complementary">{READER_COMMENT}</div></div><div role="contentinfo">{READER_COMMENT}</div>""",
    "no wrapper": f"""<body><header><p>{READER_COMMENT}</p></header><nav>{LINKS}</nav>{BODY}<form><p>{READER_COMMENT}</p></form>
        <footer><p>{READER_COMMENT}</p></footer></body>""",
    "scripts": f"""<?xml?><!DOCTYPE html><HEAD><TITLE>T</TITLE><style>p{{}}</style><script src="a"/></HEAD>
        <!-- <p>no</p> -->
        <div title="a > b">{BODY}<script>x = "</p><p>no"</script><svg><text>no</text></svg><noscript>no</noscript>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_normalizes_whitespace():
    markup = (
        "<article><p> Fish &amp;\n\tchi<b>ps</b>&nbsp;&lt;b&gt; 1 < 2 &#233;&#x1F600;"
    )
    markup += ' <a href="x">here</a> &amp;lt;'
    assert extract_page_text(markup) == "Fish & chips <b> 1 < 2 é😀 here &lt;"


def test_ambiguous_block_is_classified_by_adjacent_blocks():
    link = '<p><a href="/report">The full report</a></p>'
    assert "The full report" in extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    )
    assert "The full report" not in extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><div>{link}</div></article>"
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminal_weights, edges):
    def compute_cost(labels: tuple) -> tuple:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_source_partition(terminal_weights, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <div </div> <li> <a <br> <!-- <script> <td> > = ' x &# 9".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_edge_case_pages(spark):
    expected_by_markup = {
        None: "",
        "": "",
        "plain text": "plain text",
        f"<nav>{LINKS}</nav><article></article><footer>{READER_COMMENT}</footer>": "",
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
        "<div><b>" * 20_000 + "deep" + '<a x="' * 20_000: "deep",
        f"big &#{'9' * 5000};": "big \ufffd",
    }
    rows = [(None, markup, 7) for markup in expected_by_markup] * 2
    result = extract_main_text(
        table(spark, rows, "page_id long, html string, text int")
    )
    assert_rows_equal(
        result, [(None, markup, expected_by_markup[markup]) for _, markup, _ in rows]
    )
    assert extract_main_text(table(spark, [], "html string")).collect() == []
