"""Tests for training HTML block weights. All pages are synthetic."""

import random
import re
from statistics import mean

import pytest

from meetmill.llm.html_extraction import WEIGHTS, extract_main_text, extract_page_text
from meetmill.llm.html_samples import generate_sample_pages
from meetmill.llm.html_training import fit_default_weights, train_block_weights
from tests.llm.corpora import generate_text, table
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "html string, text string"


def make_link_digest_page(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and expected text of an article with an unmarked sponsor line and short trailing links."""
    title = generate_text(rng, 4)
    intro = generate_text(rng, rng.randint(30, 80))
    links = [f"{generate_text(rng, 1)} {i}" for i in range(rng.randint(3, 8))]
    items = "".join(f'<li><a href="/{i}">{link}</a>' for i, link in enumerate(links))
    markup = f"""<nav><a href="/">Home</a></nav><article><h1>{title}</h1><p>{intro}</p>
        <p>Sponsored by {generate_text(rng, rng.randint(2, 6))}</p><ul>{items}</ul></article><footer>{generate_text(rng, 9)}</footer>"""
    return markup, "\n".join([title, intro, *links])


def test_learns_layout_misclassified_by_default_weights(spark):
    rng = random.Random(5)
    training_pages = [make_link_digest_page(rng) for _ in range(60)]
    held_out_pages = [make_link_digest_page(rng) for _ in range(30)]
    assert all(extract_page_text(markup) != text for markup, text in held_out_pages)
    weights = train_block_weights(table(spark, training_pages, LABELLED_SCHEMA))
    assert_rows_equal(
        extract_main_text(
            table(spark, held_out_pages, LABELLED_SCHEMA).select("html"), weights
        ),
        held_out_pages,
    )


def test_edge_case_rows(spark):
    markup, text = make_link_digest_page(random.Random(6))
    expected = train_block_weights(
        table(spark, [(markup, text)], LABELLED_SCHEMA), pull=0.1
    )
    padded_text = text.replace(" ", " \t").replace("\n", "\r\n\n")
    rows = [
        (markup, text, 1),
        (markup, padded_text, 1),
        (None, text, 2),
        (markup, None, 3),
        ("", "", None),
    ]
    actual = train_block_weights(
        table(spark, rows, f"{LABELLED_SCHEMA}, cell int"), pull=0.2
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_long_boilerplate_page_updates_only_observed_feature_weights(spark):
    markup = "<p>The same line again." * 20_000
    weights = train_block_weights(table(spark, [(markup, "")], LABELLED_SCHEMA))
    assert extract_page_text("<p>The same line again.", weights) == ""
    assert weights["headline"] == pytest.approx(WEIGHTS["headline"])


def test_empty_table_returns_defaults_and_requires_regularization(spark):
    assert train_block_weights(table(spark, [], LABELLED_SCHEMA)) == WEIGHTS
    with pytest.raises(ValueError, match="pull"):
        train_block_weights(table(spark, [], LABELLED_SCHEMA), pull=0)


def test_default_weights_match_fitted_weights(spark):
    assert fit_default_weights(spark) == pytest.approx(WEIGHTS, abs=0.011)


def test_default_weights_generalize_to_unseen_layouts():
    def extract_layout(markup: str) -> str:
        return "".join(re.findall("<[^>]*>", markup))

    training_layouts = {
        extract_layout(markup) for markup, _ in generate_sample_pages(3000)
    }
    held_out_pages = [
        (markup, text)
        for markup, text in generate_sample_pages(1000, seed=1)
        if extract_layout(markup) not in training_layouts
    ]
    assert (
        len(held_out_pages) > 800
        and mean(extract_page_text(markup) == text for markup, text in held_out_pages)
        > 0.93
    )
