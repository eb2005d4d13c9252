"""Labelled web pages to train the main-text model on.

The pages are made up: random words in the layouts that sites commonly use,
with semantic tags, with telling class names, or with neither. Elements of the
article carry the attribute ``data-main``. Pages labelled by hand in the same
way can replace or extend them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Elements that hold an article, and what surrounds it. {} takes the content.
ARTICLES = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div>{}</div>", "{}",
    '<div class="content">{}</div>', '<div id="content"><div class="post">{}</div></div>', '<div class="entry-content">{}</div>',
    '<section class="story">{}</section>', '<div class="article-body">{}</div>', '<div id="main">{}</div>',
    '<table><tr><td class="text">{}</td></tr></table>', '<div class="post-content">{}</div>', '<div role="main">{}</div>',
]
PARAGRAPHS = ["<p>{}</p>", "<p><b>{}</b></p>", "<p>{} <a href='/x'>more</a> words.</p>", "<div>{}</div>", "<blockquote>{}</blockquote>", "<p>{}"]
HEADINGS = ["<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>", "<header><h1>{}</h1></header>"]
LISTS = ["<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li><li>{}</li></ol>", "<table><tr><td>{}</td><td>{}</td></tr></table>"]
LINKS = ["<ul>{}</ul>", "<div>{}</div>", "<p>{}</p>"]
MENUS = [
    "<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="nav">{}</div>', '<div class="navbar">{}</div>',
    '<div class="breadcrumbs">{}</div>', '<header>{}</header>', '<div class="header">{}</div>', "<div>{}</div>",
    '<div class="topbar">{}</div>', '<ul class="pagination">{}</ul>', '<div class="tags">{}</div>', '<div role="navigation">{}</div>',
]
ASIDES = [
    "<aside>{}</aside>", "<header>{}</header>", '<div class="sidebar">{}</div>', '<div id="sidebar">{}</div>', '<div class="ad">{}</div>',
    '<div class="ads">{}</div>', '<div class="advert">{}</div>', '<div class="advertisement">{}</div>', '<div class="banner">{}</div>',
    '<div class="sponsored">{}</div>', '<div class="promo">{}</div>', '<div class="cookie-notice">{}</div>', '<div id="cookies">{}</div>',
    '<div class="consent">{}</div>', '<div class="notice">{}</div>', '<div class="popup modal">{}</div>', '<div class="newsletter">{}</div>',
    '<div class="related">{}</div>', '<div class="recommended">{}</div>', '<div class="widget">{}</div>', '<div class="share social">{}</div>',
    "<form>{}<button>Send</button></form>", '<form class="search"><label>{}</label></form>', '<div class="login">{}</div>',
    '<div role="complementary">{}</div>', '<div role="dialog">{}</div>', '<div role="alert">{}</div>',
]
COMMENTS = [
    '<div class="comments"><div class="comment">{}</div></div>', '<section id="comments"><article>{}</article></section>',
    '<ol class="comment-list"><li>{}</li></ol>', '<div class="replies"><div class="reply">{}</div></div>', '<div id="disqus">{}</div>',
    '<section class="comments">{}</section>', '<div class="responses">{}</div>', '<div id="reader-comments">{}</div>',
]
FOOTERS = [
    "<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="footer">{}</div>', '<div class="copyright">{}</div>',
    '<div class="legal">{}</div>', '<div class="disclaimer">{}</div>', '<div role="contentinfo">{}</div>',
]


def labelled_pages(count: int, seed: int = 1) -> Iterator[str]:
    """``count`` pages; the same ones for the same seed."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = ["".join(r.choices("abcdefghijklmnoprstuvwé", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(made).capitalize()

    def sentences() -> str:
        ending = r.choice([".", ".", ".", ".", "", " |", "***", ",", "!!"])
        return " ".join(words(1, 22) + "." for _ in range(r.choice([1, 1, 2, 4, 8])))[:-1] + ending

    def marked(element: str, *texts: str) -> str:
        return element.replace(">", ' data-main="1">', 1).format(*texts)

    def links() -> str:
        made = "".join(f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(r.randint(1, 7)))
        return r.choice(LINKS).format(made)

    def aside_text() -> str:
        text = r.choice([words(1, 12), sentences(), sentences()])
        return r.choice(["{}", "<p>{}</p>", "<p>{}</p><p>" + sentences() + "</p>", "<h3>" + words(1, 4) + "</h3><p>{}</p>"]).format(text)

    for _ in range(count):
        body = [marked(r.choice(HEADINGS), words(1, 12))] if r.random() < 0.9 else []
        for _ in range(r.randint(1, 9)):
            kind = r.random()
            if kind < 0.75:
                body.append(marked(r.choice(PARAGRAPHS[:1] * 4 + PARAGRAPHS), sentences()))
            elif kind < 0.85:
                body.append(marked(r.choice(HEADINGS[1:3]), words(1, 7)))
            elif kind < 0.92:
                body.append(marked(r.choice(LISTS), words(1, 12), words(1, 12)))
            else:
                body.append(r.choice(ASIDES).format(aside_text()))
        before = [r.choice(MENUS).format(links()) for _ in range(r.randint(0, 2))]
        before += [r.choice(ASIDES).format(aside_text()) for _ in range(r.randint(0, 2))]
        after = [r.choice(ASIDES).format(r.choice([aside_text, links])()) for _ in range(r.randint(0, 2))]
        after += [r.choice(COMMENTS).format(aside_text()) for _ in range(r.randint(0, 2))]
        after += [r.choice(FOOTERS).format(r.choice(["&copy; " + words(1, 9), aside_text()])) for _ in range(r.randint(0, 2))]
        yield "<html><body>" + "".join([*before, r.choice(ARTICLES).format("".join(body)), *after]) + "</body></html>"
