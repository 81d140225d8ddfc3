"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A linear classifier scores each block with its log-odds of being content, which sets its source or sink capacity.
Smoothness edges penalise giving different labels to adjacent or sibling blocks, so a short line in an article is kept
and a long line in a menu is dropped. Pages are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meetmill.llm.html_blocks import Element, Page
from meetmill.llm.html_features import ElementFeatures
from meetmill.llm.min_cut import find_source_partition

# Feature coefficients for a block's log-odds of being content, fitted by html_training.fit_default_weights.
WEIGHTS = {
    "bias": -4.09,
    "in_main_container": 9.96,
    "in_content_markup": -0.37,
    "beside_content_markup": -8.56,
    "headline": 15.65,
    "paragraph": 0.32,
    "sentence": -0.49,
    "length": -0.02,
    "link_share": 0.87,
    "group_link_share": -14.83,
    "notice": -0.41,
    "label": -10.46,
    "in_landmark": -10.96,
    "in_named": -10.36,
    "in_hinted": -3.17,
    "in_page_header": -11.98,
    "in_thread": -3.11,
    "around_landmark": -2.18,
    "around_named": 0.3,
    "around_hinted": 0.97,
    "around_page_header": -1.84,
    "around_thread": 0.0,
}
ADJACENT_WEIGHT, SIBLING_WEIGHT = 0.6, 0.5

_FARTHEST, _CAPACITY_UNITS = 8, 1000


def _tree_distance(elements: list[Element], left: int, right: int) -> int:
    distance = 0
    while left != right and distance < _FARTHEST:
        left, right = min(left, right), elements[max(left, right)].parent
        distance += 1
    return distance


def _smoothness_edges(
    page: Page, element_features: ElementFeatures
) -> Iterator[tuple[int, int, int]]:
    """Yield each block's edges to the previous block (decaying with tree distance) and to its previous sibling."""
    groups = [element_features.homes[block.element] for block in page.blocks]
    last_block_by_group: dict[int, int] = {}
    for idx, group in enumerate(groups):
        if idx:
            distance = _tree_distance(page.elements, groups[idx - 1], group)
            yield idx - 1, idx, round(
                _CAPACITY_UNITS * ADJACENT_WEIGHT / (1 + distance)
            )
        if group in last_block_by_group:
            yield last_block_by_group[group], idx, round(
                _CAPACITY_UNITS * SIBLING_WEIGHT
            )
        last_block_by_group[group] = idx


def extract_page_text(
    markup: str | None, weights: Mapping[str, float] = WEIGHTS
) -> str:
    page = Page(markup or "")
    element_features = ElementFeatures(page)
    terminal_capacities = [
        round(
            _CAPACITY_UNITS
            * sum(weights[name] * value for name, value in features.items())
        )
        for features in element_features.features()
    ]
    content_mask = find_source_partition(
        terminal_capacities, _smoothness_edges(page, element_features)
    )
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, one per line in page order.

    HTML entities are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only pages yield
    an empty string; blocks tied between content and boilerplate are dropped. Duplicate rows are preserved, and an
    existing ``text`` column is overwritten. Use :mod:`meetmill.llm.html_training` to fit ``weights``.
    """

    @arrow_udf("string")
    def extract(markups: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(markup.as_py(), weights) for markup in markups],
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))
