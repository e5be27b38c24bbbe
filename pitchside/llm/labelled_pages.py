"""Labelled pages to train the main-text model on.

Pages are put together from the ways in which sites commonly mark up an article
and what surrounds it. ``data-main`` carries the label: 1 for main text, 0 for the rest.
The words are random, so the model can't learn a language.
"""

from __future__ import annotations

import random

ARTICLE = ("article", "main", "div.content", "div.article", "div.post", "div.entry", "section.story", "div.body",
           "div.text", "section.main", "div", "section", "td")
MENU = ("nav", "div.nav", "div.menu", "ul.menu", "div.navigation", "ul.breadcrumbs", "div.breadcrumb", "div.pagination",
        "div.pager", "ul.tags", "div.toc", "div.navbar")
PAGE_EDGE = ("header", "footer", "div.header", "div.footer", "div.masthead", "div.copyright", "div.top", "div.bottom")
SIDE = ("aside", "div.sidebar", "div.widget", "div.related", "div.recommended", "div.teaser", "section.related")
ADVERT = ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad", "section.sponsor")
NOTICE = ("div.cookie", "div.notice", "div.consent", "div.banner", "div.alert", "div.popup", "div.modal", "dialog",
          "div.newsletter", "div.subscribe", "div.paywall", "section.notice", "div.gdpr")
FORM = ("form", "div.search", "div.login", "form.signup", "div.contact")
SHARE = ("div.share", "div.social", "ul.share", "div.follow")
COMMENTS = ("div.comments", "section.comments", "ol.comment-list", "div.comment", "div.replies", "div.discussion",
            "section.reader-comments", "div.disqus", "div.responses")


def _words(draw: random.Random, low: int, high: int, end: str = "") -> str:
    words = ["".join(draw.choices("aeioulnrstdmh", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
    return " ".join(words).capitalize() + end


def _wrap(name: str, body: str, label: int | None = None) -> str:
    tag, _, kind = name.partition(".")
    kind = f' class="{kind}"' if kind else ""
    return f"<{tag}{kind}{'' if label is None else f' data-main=\"{label}\"'}>{body}</{tag}>"


def _other(draw: random.Random, kinds: tuple[str, ...]) -> str:
    """A block of surrounding text: links, short labels or whole sentences."""
    style = draw.random()
    if kinds in (MENU, SHARE) or style < 0.2:
        body = "<ul>" + "".join(f'<li><a href="/">{_words(draw, 1, 3)}</a></li>' for _ in range(draw.randint(2, 7))) + "</ul>"
    elif kinds is FORM:
        body = f"<label>{_words(draw, 1, 4)}</label><input><button>{_words(draw, 1, 2)}</button>"
    elif style < 0.6:
        body = _words(draw, 3, 40, ".")
    else:
        body = "".join(f"<p>{_words(draw, 3, 60, '.')}</p>" for _ in range(draw.randint(1, 4)))
    if draw.random() < 0.3:
        level = draw.randint(1, 4)
        body = f"<h{level}>{_words(draw, 1, 5)}</h{level}>{body}"
    return _wrap(draw.choice(kinds), body, 0)


def _article(draw: random.Random) -> str:
    parts = [f"<h1>{_words(draw, 1, 12, draw.choice(['', '.']))}</h1>"] if draw.random() < 0.9 else []
    for _ in range(draw.randint(1, 10)):
        kind = draw.random()
        if kind < 0.75:
            link = f' <a href="/">{_words(draw, 1, 6)}</a>' if draw.random() < 0.3 else ""
            parts.append(f"<p>{_words(draw, 1, draw.choice((8, 90)))}{link}{draw.choice(('.', '.', ''))}</p>")
        elif kind < 0.85:
            parts.append(f"<h2>{_words(draw, 1, 8)}</h2>")
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{_words(draw, 2, 20)}</li>" for _ in range(3)) + "</ul>")
        else:
            parts.append(_wrap(draw.choice(("blockquote", "pre", "figcaption", "div")), _words(draw, 3, 40, ".")))
        if draw.random() < 0.2:
            parts.append(_other(draw, draw.choice((ADVERT, SHARE, SIDE, NOTICE, FORM))))
    if parts[0].startswith("<h1>") and draw.random() < 0.1:
        parts[0] = f"<header>{parts[0]}</header>"
    if draw.random() < 0.3:
        parts.append(_other(draw, COMMENTS))
    return _wrap(draw.choice(ARTICLE), "".join(parts), 1)


def labelled_pages(pages: int = 400, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    found = []
    for _ in range(pages):
        before = [_other(draw, draw.choice((MENU, PAGE_EDGE, ADVERT, NOTICE, FORM, SIDE))) for _ in range(draw.randint(0, 4))]
        after = [_other(draw, draw.choice((PAGE_EDGE, COMMENTS, SIDE, ADVERT, SHARE, MENU, NOTICE, FORM)))
                 for _ in range(draw.randint(0, 5))]
        body = "".join([*before, _article(draw), *after])
        if draw.random() < 0.5:
            body = _wrap(draw.choice(("div", "div.container", "div.wrapper", "div.page", "main", "div.main", "div.content")), body)
        found.append(f"<html><body>{body}</body></html>")
    return found
