"""Features for the block classifier: each block's text, surrounding markup and position relative to the main text.

No name or tag acts as a hard rule; each is a feature with a fitted weight. A boilerplate marker on an element that
wraps the main text is a separate feature from the same marker on an element inside or beside it.
"""

import math
import re
from collections import Counter, defaultdict

from meetmill.llm.html_blocks import Block, Element, Page

# Tags, roles and class/id keywords that suggest boilerplate or content.
_LANDMARK_TAGS = frozenset("aside button dialog footer menu nav".split())
_LANDMARK_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense banner consent disqus foot footer gdpr login masthead menu modal nav navbar navigation overlay "
    "pager popup share sharing sidebar signup toolbar topbar widget".split()
)
_BOILERPLATE_STEMS = tuple(
    "advert anuncio breadcrumb coment comment cookie kommentar newsletter paginat promo publici sponsor subscri "
    "werbung".split()
)
# Boilerplate keywords that can also name sections of an article.
_AMBIGUOUS_WORDS = frozenset(
    "alert copyright discussion legal notice recommended related replies reply respond responses search side social "
    "tags".split()
)
# Class prefixes that describe an element's state or the article's topic, e.g. "has-sidebar" or "tag-social".
_MODIFIERS = frozenset("category format has is no tag topic type with without".split())
_HEADER_WORDS = frozenset(["head", "header"])
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_POST_TAGS = frozenset("article div li section".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre ul".split()
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOTICE = re.compile(
    r"©|cookies|all rights reserved|privacy policy|advertisement|sponsored|subscribe|sign in|log in"
)
_LABEL = re.compile(
    r"©|(copyright|\(c\))\W*(c\W+)?\d{4}|\W*(advertisement|sponsored|anzeige|publici\w+)\W*$"
)
_SENTENCE_ENDS = tuple('.!?…。"”»')
_TYPICAL_LENGTH = 80
_NOTICE_LENGTH = 200
_BYLINE_LENGTH = 60

LANDMARK, NAMED, HINTED, HEADER, THREAD = MARKS = (
    "landmark",
    "named",
    "hinted",
    "page_header",
    "thread",
)
# Score multiplier for text under each marker, used when selecting the main container.
_MARK_WEIGHTS = {LANDMARK: 0.01, NAMED: 0.02, HINTED: 0.7, HEADER: 0.1, THREAD: 0.1}
# Score multipliers for a container within zero, one or more content elements, and for one with its own headline.
_IN_CONTENT, _WITH_HEADLINE = (1, 10, 40), 6


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _classify_element(element: Element) -> tuple[set[str], bool]:
    """Return the boilerplate markers for an element's tag and attributes, and whether these also suggest content."""
    tag, attributes = element.tag, element.attributes
    markers = (
        {LANDMARK}
        if tag in _LANDMARK_TAGS or attributes.get("role") in _LANDMARK_ROLES
        else set()
    )
    markers.update({"form": [NAMED], "header": [HEADER]}.get(tag, ()))
    is_content = tag in _CONTENT_TAGS
    for attribute in (
        attributes.keys() & ("class", "id", "role", "itemprop")
        if tag not in ("html", "body")
        else ()
    ):
        is_anchor = attribute == "id" and (tag == "section" or tag in _HEADING_TAGS)
        for name in attributes[attribute].split():
            words = [part.lower() for part in _NAME_PARTS.findall(name)]
            is_boilerplate = any(
                word in _BOILERPLATE_WORDS or word.startswith(_BOILERPLATE_STEMS)
                for word in words
            )
            if is_boilerplate or not _AMBIGUOUS_WORDS.isdisjoint(words):
                is_weak_signal = (
                    words[0] in _MODIFIERS
                    or is_anchor
                    and (not is_boilerplate or tag in _HEADING_TAGS)
                )
                markers.add(HINTED if is_weak_signal else NAMED)
            else:
                is_content |= not _CONTENT_WORDS.isdisjoint(words)
                markers.update(() if _HEADER_WORDS.isdisjoint(words) else [HEADER])
    return markers, is_content


class ElementFeatures:
    """Per-element features of a page, stored as lists aligned with ``page.elements``."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        # Nearest enclosing block-level element for each element, excluding paragraph-like elements and lists.
        self._containers = [0] * len(page.elements)
        for idx, element in enumerate(page.elements):
            is_container = element.box == idx and element.tag not in _PARAGRAPH_TAGS
            self._containers[idx] = (
                idx if is_container else self._containers[element.parent]
            )
        self._sum_up()
        self._mark()
        self._main = self._main_container()
        # Blocks with the same ``homes`` entry are siblings. An element marked as boilerplate starts its own group.
        self.homes = list(self._containers)
        for idx, (element, markers) in enumerate(zip(page.elements, self._marks)):
            starts_group = (
                self._containers[idx] == idx or LANDMARK in markers or NAMED in markers
            )
            self.homes[idx] = idx if starts_group else self.homes[element.parent]

    def _sum_up(self) -> None:
        """Count the characters, link characters, headings, bylines and sentences in each element's subtree."""
        self._inside = [Counter() for _ in self._elements]
        for block in self._blocks:
            is_sentence = block.text.endswith(_SENTENCE_ENDS)
            counts = self._inside[block.element]
            counts["characters"] += len(block.text)
            counts["linked"] += len(block.text) * block.link_share
            if block.tag in _HEADING_TAGS:
                is_article_h2 = (
                    block.tag == "h2"
                    and self._elements[self._containers[block.element]].tag == "article"
                )
                counts.update(
                    headings=1,
                    headlines=block.tag == "h1",
                    titles=block.tag == "h1" or is_article_h2,
                )
            elif is_sentence or len(block.text) < _BYLINE_LENGTH:
                counts["sentences" if is_sentence else "bylines"] += 1
        for idx in range(len(self._elements) - 1, 0, -1):
            self._inside[idx]["mains"] += self._elements[idx].tag == "main"
            self._inside[self._elements[idx].parent].update(self._inside[idx])

    def _thread_posts(self) -> set[int]:
        """Find likely user comments: siblings with the same tag and class that each have a byline and sentences."""
        sibling_groups = defaultdict(list)
        for idx, (element, counts) in enumerate(zip(self._elements, self._inside)):
            is_post_like = (
                0 < counts["bylines"] <= 3
                and counts["sentences"]
                and not counts["headings"]
            )
            if is_post_like and element.tag in _POST_TAGS:
                sibling_groups[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(idx)
        return {
            idx for posts in sibling_groups.values() if len(posts) > 1 for idx in posts
        }

    def _mark(self) -> None:
        """Compute each element's own markers, nesting depth in content markup and text weight."""
        posts = self._thread_posts()
        num_elements = len(self._elements)
        self._marks, self._in_content, self._kept = (
            [],
            [0] * num_elements,
            [1.0] * num_elements,
        )
        for idx, (element, counts) in enumerate(zip(self._elements, self._inside)):
            markers, is_content = _classify_element(element)
            depth = min(
                self._in_content[element.parent] + is_content, len(_IN_CONTENT) - 1
            )
            markers.update([THREAD] if idx in posts else ())
            in_content_or_section = (
                depth or self._elements[element.parent].tag == "section"
            )
            markers.difference_update(
                MARKS if counts["mains"] else [HEADER] if in_content_or_section else ()
            )
            weight = min(map(_MARK_WEIGHTS.get, markers), default=1.0)
            if (
                LANDMARK not in markers
                and HEADER not in markers
                and counts["titles"]
                and counts["sentences"]
            ):
                weight = max(weight, _MARK_WEIGHTS[HINTED])
            self._marks.append(markers)
            self._kept[idx] = min(weight, self._kept[element.parent])
            self._in_content[idx] = (
                depth if self._kept[idx] >= _MARK_WEIGHTS[HINTED] else 0
            )

    def _main_container(self) -> int:
        """Select the container with the most non-link text in or one level below it, weighted by markers and headlines.

        An enclosing article takes precedence. A paragraph or section of a longer text resolves to its parent container.
        """
        elements = self._elements
        containers = self._containers
        scores = Counter({0: 0})
        block_tags = defaultdict(list)
        for block in self._blocks:
            container = containers[block.element]
            weight = self._kept[block.element]
            score = _non_link_length(block) * weight * (4 if block.tag == "h1" else 1)
            block_tags[container] += (
                [block.tag] if weight >= self._kept[container] else []
            )
            scores[container] += score
            if container:
                scores[containers[elements[container].parent]] += score / 2

        def rank_key(idx: int) -> tuple[float, int]:
            tags = block_tags[idx]
            has_headline = (
                len(tags) > 1
                and self._inside[idx]["sentences"]
                and tags[0] == self._headline_tag
            )
            factor = _IN_CONTENT[self._in_content[idx]] * (
                _WITH_HEADLINE if has_headline else 1
            )
            return scores[idx] * factor, idx

        article = main = max(scores, key=rank_key)
        while article and elements[article].tag != "article":
            article = elements[article].parent
        parent = containers[elements[main].parent]
        is_fragment = (
            block_tags[main] == ["div"]
            or elements[main].tag == "section"
            and "h1" not in block_tags[main]
        )
        same_content_depth = self._in_content[parent] == self._in_content[main]
        is_parent_eligible = same_content_depth and elements[parent].tag not in (
            "",
            "html",
            "body",
        )
        return article or (parent if is_fragment and is_parent_eligible else main)

    @property
    def _headline_tag(self) -> str:
        return "h1" if self._inside[0]["headlines"] else "h2"

    def _surroundings(self) -> list[dict[str, float]]:
        """Return each element's context features, which the blocks inside it inherit."""
        elements = self._elements
        main = self._elements[self._main]
        main_path, idx = {0}, self._main
        while idx:
            main_path.add(idx)
            idx = elements[idx].parent
        contexts = []
        main_class = main.attributes.get("class")
        for idx, (element, markers, counts) in enumerate(
            zip(elements, self._marks, self._inside)
        ):
            own_features = {
                f"{'around' if idx in main_path else 'in'}_{marker}": 1.0
                for marker in markers
            }
            continues_main = (
                main_class
                and element.parent == main.parent
                and element.attributes.get("class") == main_class
            )
            if idx == self._main or continues_main:
                own_features["in_main_container"] = 1.0
            elif (
                counts["characters"]
                and idx not in main_path
                and (markers or element.tag in ("div", "ol", "ul"))
            ):
                own_features["group_link_share"] = (
                    counts["linked"] / counts["characters"]
                ) ** 3
            inherited = contexts[element.parent] if idx else {}
            contexts.append(inherited | own_features if own_features else inherited)
        return contexts

    def _headline(self, contexts: list[dict[str, float]]) -> int | None:
        """Return the index of the first ``h1`` block in the main container, falling back to the last one before it."""
        fallback, reached_main = None, False
        for idx, block in enumerate(self._blocks):
            in_main = "in_main_container" in contexts[block.element]
            reached_main |= in_main
            if block.tag == "h1" and self._kept[block.element] >= _MARK_WEIGHTS[HINTED]:
                if in_main:
                    return idx
                if not reached_main:
                    fallback = idx
        return fallback

    def features(self) -> list[dict[str, float]]:
        """Return a feature dict for each block. Omitted features are 0."""
        contexts = self._surroundings()
        headline = self._headline(contexts)
        has_content_markup = any(self._in_content)
        block_features = []
        for idx, block in enumerate(self._blocks):
            short_text = block.text.lower() if len(block.text) < _NOTICE_LENGTH else ""
            own_features = {
                "bias": 1,
                "in_content_markup": self._in_content[block.element] > 0,
                "beside_content_markup": has_content_markup
                and not self._in_content[block.element],
                "headline": idx == headline,
                "paragraph": block.tag in _PARAGRAPH_TAGS,
                "sentence": block.text.endswith(_SENTENCE_ENDS),
                "length": max(
                    -2.0, min(math.log(len(block.text) / _TYPICAL_LENGTH), 2.0)
                ),
                "link_share": block.link_share,
                "notice": _NOTICE.search(short_text) is not None,
                "label": _LABEL.match(short_text) is not None,
            }
            block_features.append(contexts[block.element] | own_features)
        return block_features
