"""Synthetic pages with known main text and varied layouts, used to fit the default block weights.

Each page is built from a random variant of each template. The variants cover semantic elements, class names, markup
without hints and misleading names, so that no single signal is enough to classify every page correctly.
"""

import random
import re
from collections.abc import Iterator

# $name expands to a variant of that template. [...] marks content; {w} is a few words, {s} a sentence, {S} several.
_TEMPLATES = {
    "page": [
        "$top$body$bottom",
        '<div class="page">$top$body$bottom</div>',
        '<form id="f">$top$body$bottom</form>',
        "<header><h2>{w}</h2><p>{s}</p></header><nav>$links</nav><h1>[{w}]</h1>$text$marked",
    ],
    "top": ["$header$menu$notice", "$menu$advert", "$notice$header", ""],
    "bottom": ["$footer", "$advert$footer$notice", "$signup$footer"],
    "body": [
        "$article$comments$sidebar",
        "<main>$article$comments</main>$sidebar",
        "<main>$article$remarks$remarks</main>",
        "$remarks$article$remarks",
        '<div class="$wrapper">$sidebar<div>$article$comments</div></div>',
        "<table><tr><td>$links</td><td>$article</td><td>$sidebar</td></tr></table>",
    ],
    "remarks": [
        "<div><p>{S}</p><p>{s}</p></div>",
        '<section id="related"><h3>{w}</h3><p>{S}</p></section>',
    ],
    "wrapper": [
        "row",
        "content has-sidebar",
        "with-nav",
        "sidebar-left",
        "layout no-ads",
    ],
    "article": [
        "<article><h1>[{w}]</h1>$text</article>",
        "<article><h1>[{w}]</h1>$text$comments</article>",
        '<article class="post $subject"><h2>[{w}]</h2>$text</article>',
        '<article><header><h1>[{s}]</h1></header><div class="entry-body">$text</div><footer>{w}</footer></article>',
        '<h1>[{w}]</h1><div class="story $subject">$text</div>',
        "<div><h1>[{w}]</h1><p>[{S}]</p>$text</div>",
        "<article><h1>[{w}]</h1><p>[{w}]</article>",
    ],
    "subject": [
        "category-legal",
        "tag-social",
        "tag-advertising",
        "has-comments",
        "single",
    ],
    "text": [
        "<p>[{S}]</p>$more",
        "<p>[{S}]</p>$more$intruder$more",
        "<p>[{S}]</p>$more$more<p>[{S}]</p>$intruder",
    ],
    "more": [
        "<p>[{S}]</p><p>[{s}]</p>",
        '<p>[{S} <a href="/">{w}</a> {s}]</p>',
        '<p>[{w} <a href="/">{w}</a>]</p><p>[{S}]</p>',
        "<h2>[{w}]</h2><ul><li>[{w}]<li>[{w}]<li>[{s}]</ul>",
        '<ul><li>[<a href="/">{w}</a> {w}]<li>[<a href="/">{w}</a> {s}]</ul><div>[{w} <a href="/">{w}</a> {w}]</div>',
        '<section id="$anchor"><h2>[{w}]</h2><p>[{S}]</p></section>',
        '<h2 id="$anchor">[{w}]</h2><p>[{S}]</p>',
        "<section><header><h2>[{w}]</h2></header><p>[{S}]</p></section>",
        "<blockquote>[{s}]</blockquote><pre>[{w}]</pre>",
        "<table><tr><td>[{w}]<td>[{w}]<tr><td>[{w}]<td>[{s}]</table>",
        "<div>[{s}]</div><div>[{w}]</div>",
        "<p>[{w}]<br>[{w}]</p><p>[{w} $mention]</p>",
    ],
    "anchor": [
        "discussion",
        "related-work",
        "legal-notes",
        "social-effects",
        "methods",
    ],
    "mention": [
        "bake the cookies.",
        "All rights reserved.",
        "sponsored the race.",
        "log in the book.",
    ],
    "intruder": [
        *(
            "$advert",
            "$signup",
            "$links",
            "<aside><p>{S}</p></aside>",
            '<div class="share">{w}</div>',
        ),
        *(
            '<p class="promo">{w}</p>',
            '<div class="notice"><h4>{w}</h4><p>{w}</p></div>',
            "<nav><p>{w}</p></nav>",
        ),
        *(
            "<aside><h3>{w}</h3><ul><li>{w}<li>{w}</ul></aside>",
            "<footer><p>{w}</p></footer>",
        ),
        *(
            "<div>Advertisement</div>",
            "<p>Publicidade</p>",
            "<p>© 2019 {w}. All rights reserved.</p>",
        ),
        *(
            '<section id="related"><h3>{w}</h3>$links</section>',
            '<div class="related"><h3>{w}</h3><p>{S}</p></div>',
        ),
    ],
    "comments": [
        "",
        '<section id="comments"><h2>{w}</h2>$posts</section>',
        '<ol class="commentlist"><li><p>{S}</p><li><p>{S}</p><li><p>{S}</p></ol>',
        '<div class="comentarios"><p>{S}</p><p>{S}</p><p>{S}</p><p>{S}</p></div>',
        "<div>$posts</div>",
        '<section id="discussion">$posts</section>',
    ],
    "posts": [
        "<div><b>{w}</b><p>{S}</p></div>" * 3,
        "<article><div>{w}</div><p>{S}</p><p>{s}</p></article>" * 2,
    ],
    "header": [
        "<header><h1>{w}</h1><p>{s}</p></header>",
        '<div id="header">{w}</div>',
        "<div>{w}</div>",
    ],
    "menu": [
        "<nav>$links</nav>",
        '<div class="navbar">$links</div>',
        "<div>$links</div>",
        '<p><a href="/">{w}</a>',
    ],
    "links": [
        "<ul>" + '<li><a href="/">{w}</a>' * 4 + "</ul>",
        '<div><a href="/">{w}</a> | <a href="/">{w}</a></div>',
    ],
    "notice": [
        '<div class="cookie-bar"><p>{S}</p></div>',
        "<div>{w} cookies.</div>",
        '<div role="alert">{s}</div>',
    ],
    "advert": [
        '<div class="ad">{S}</div>',
        '<div id="sponsor-1"><p>{S}</p></div>',
        '<div><a href="/">{s}</a></div>',
    ],
    "signup": [
        "<form><p>{s}</p><label>{w}</label><button>{w}</button></form>",
        '<p class="newsletter">{S}</p>',
    ],
    "sidebar": [
        *("", "<aside><h3>{w}</h3><p>{S}</p>$links</aside>"),
        *(
            '<div class="sidebar"><p>{S}</p><p>{S}</p></div>',
            "<div><h3>{w}</h3><p>{s}</p>$links</div>",
        ),
    ],
    "footer": [
        "<footer><p>{S}</p>$links</footer>",
        '<div class="site-footer">{S}</div>',
        "<div>© 2021 {w}</div>",
    ],
    "bare_page": [
        "<nav>$links</nav><article></article>$marked",
        "$marked<main></main>$marked",
    ],
    "marked": [
        "<footer><p>{S}</footer>",
        "<aside>{S}</aside>",
        '<div class="ad">{S}</div>',
        "<header>{s}</header>",
    ],
}
_SYLLABLES = "ba de fi go lu ma ne po ri sa tu ve zan tor mel".split()


def _generate_text(rng: random.Random, placeholder: str) -> str:
    def generate_words(min_words: int, max_words: int) -> str:
        num_words = rng.randint(min_words, max_words)
        return " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        ).capitalize()

    num_sentences = {"w": 0, "s": 1, "S": rng.randint(2, 6)}[placeholder]
    return " ".join(
        f"{generate_words(4, 16)}." for _ in range(num_sentences)
    ) or generate_words(2, 5)


def generate_sample_pages(num_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs. One page in ten has no main text."""
    rng = random.Random(seed)

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$(\w+)",
            lambda match: expand_template(match[1]),
            rng.choice(_TEMPLATES[name]),
        )

    for idx in range(num_pages):
        layout = expand_template("page" if idx % 10 else "bare_page")
        markup = re.sub(
            r"\{(\w)\}", lambda match: _generate_text(rng, match[1]), layout
        )
        content = (
            re.sub("<[^>]*>", "", block) for block in re.findall(r"\[(.*?)\]", markup)
        )
        yield re.sub(r"[][]", "", markup), "\n".join(content)
