"""Labelled pages to learn page layouts from.

Pages are put together at random from the ways in which sites mark up an
article and what surrounds it. The words are invented, as only tags, attribute
words and the shape of texts matter. ``data-label`` says for everything inside
an element whether it is main text.
"""

from __future__ import annotations

import random

ARTICLE = ["article", "main", "section class='content'", "div class='content'", "div class='post'", "div id='main-content'",
           "div class='entry-content'", "div class='article-body'", "div class='story'", "div class='post-text'",
           "div class='main'", "div id='article'", "div class='page-body'", "div class='text'", "div", "div", "div"]
# What surrounds or interrupts an article: how it is marked, and whether it consists of links, sentences or both.
AROUND = {
    "menu": (["nav", "div class='menu'", "ul class='navigation'", "div class='navbar'", "div class='breadcrumbs'",
              "div id='topmenu'", "div class='pagination'", "div class='toc'", "menu", "div role='navigation'"], "links"),
    "header": (["header", "div class='header'", "div id='masthead'", "div class='top-bar'", "header class='site-header'",
                "div role='banner'"], "both"),
    "sidebar": (["aside", "div class='sidebar'", "div class='widget'", "div class='related'", "div class='recommended'",
                 "section class='popular-posts'", "div class='trending'", "div class='read-more'", "div id='side'"], "both"),
    "advert": (["div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'", "div id='banner'",
                "div class='sponsored'", "div class='promo'", "aside class='promotion'", "section class='ad-slot'",
                "p class='ad'"], "sentences"),
    "notice": (["div class='notice'", "div class='cookie-notice'", "div id='consent'", "div class='alert'", "div class='gdpr'",
                "div class='popup'", "div class='modal'", "div class='newsletter'", "section class='subscribe'",
                "p class='notice'", "div class='disclaimer'", "div role='alert'", "div role='dialog'", "dialog",
                "div class='paywall-message'", "div class='warning'", "div hidden"], "sentences"),
    "form": (["form", "form class='search'", "div class='login'", "form class='signup'", "fieldset",
              "div class='contact-form'", "form class='comment-form'"], "sentences"),
    "share": (["div class='share'", "ul class='social'", "div class='tags'", "div class='buttons'"], "links"),
    "comments": (["section class='comments'", "div id='comments'", "ol class='comment-list'", "div class='replies'",
                  "div id='disqus'", "div class='discussion'", "ul class='reader-comments'", "section id='responses'"], "comments"),
    "footer": (["footer", "div class='footer'", "div id='bottom'", "div class='copyright'", "footer class='site-footer'",
                "div class='legal'", "div role='contentinfo'"], "both"),
}
BEFORE, INSIDE = ["menu", "header", "advert", "notice", "form", "sidebar"], ["advert", "sidebar", "notice", "form", "share"]
AFTER = ["comments", "share", "sidebar", "advert", "form", "notice", "menu", "footer"]


def _words(draw: random.Random, most: int) -> str:
    mark = draw.choice(["", "", "", "", "", "", "***", "!!", " |"])
    return " ".join("x" * draw.randint(1, 9) + mark for _ in range(draw.randint(1, most)))


def _sentence(draw: random.Random, most: int = 60) -> str:
    return _words(draw, most) + draw.choice([".", ".", ".", "?", "!", ""])


def _element(mark: str, label: str, inside: str) -> str:
    return f"<{mark} data-label='{label}'>{inside}</{mark.split()[0]}>"


def _other(draw: random.Random, kind: str) -> str:
    marks, content = AROUND[kind]
    parts = []
    for _ in range(draw.randint(1, 4)):
        link = f"<a href='#'>{_words(draw, 3)}</a>"
        if content == "comments":
            holder = draw.choice(["div class='comment'", "li class='comment'", "article class='comment'", "div", "li", "p"])
            parts.append(f"<{holder}><p>{_sentence(draw)}</p></{holder.split()[0]}>")
        elif content == "links" or content == "both" and draw.random() < 0.5:
            parts.append(draw.choice([f"<li>{link}</li>", f"<ul><li>{link}</li><li>{link}</li></ul>", f"<div>{link}</div>", link]))
        else:
            text = _sentence(draw, 25)
            parts.append(draw.choice([f"<p>{text}</p>", f"<h3>{text}</h3>", f"<div>{text}</div>", f"<label>{text}</label>", text]))
    if kind == "footer" and draw.random() < 0.6:
        parts.insert(0, f"&copy; {_words(draw, 12)}")
    return _element(draw.choice(marks), "other", "".join(parts))


def _article(draw: random.Random) -> str:
    parts = [draw.choice([f"<h1>{_words(draw, 12)}</h1>", f"<header><h1>{_sentence(draw, 12)}</h1></header>",
                          f"<h2>{_words(draw, 12)}</h2>", ""])]
    for _ in range(draw.choice([1, 2, 3, 5, 8, 14])):
        text = _sentence(draw, draw.choice([2, 10, 60, 150]))
        if draw.random() < 0.15:
            text += f" <a href='#'>{_words(draw, 4)}</a>"
        parts.append(draw.choice([f"<p>{text}</p>"] * 8 + [
            f"<p><b>{text}<br>", f"<h2>{_words(draw, 8)}</h2><p>{text}</p>", f"<h3>{_words(draw, 8)}</h3>",
            f"<ul><li>{text}</li><li>{_sentence(draw)}</li></ul>", f"<ol><li>{text}</li></ol>", f"<pre>{text}</pre>",
            f"<blockquote><p>{text}</p></blockquote>", f"<div>{text}</div>",
            f"<p class='byline'>{_words(draw, 5)}</p>", f"<figure><figcaption>{text}</figcaption></figure>",
            f"<table><tr><td>{text}</td><td>{_words(draw, 3)}</td></tr></table>", f"<section><p>{text}</p></section>",
            f"<dl><dt>{_words(draw, 3)}</dt><dd>{text}</dd></dl>"]))
        if draw.random() < 0.12:
            parts.append(_other(draw, draw.choice(INSIDE)))
    if draw.random() < 0.1:
        parts.append(_other(draw, "comments"))
    return _element(draw.choice(ARTICLE), "main", "".join(parts))


def labelled_pages(pages: int = 800, seed: int = 5) -> list[str]:
    """Random pages with labels; the same for the same arguments."""
    draw = random.Random(seed)
    out = []
    for _ in range(pages):
        before, after = (draw.sample(kinds, draw.randint(0, 4)) for kinds in (BEFORE, AFTER))
        parts = [_other(draw, k) for k in before] + [_article(draw)] + [_other(draw, k) for k in after]
        inside = "".join(parts)
        opens, closes = draw.choice([("", ""), ("<div class=wrapper>", "</div>"), ("<div id=page><div>", "</div></div>"),
                                     ("<main>", "</main>")])
        out.append(f"<html><body>{opens}{inside}{closes}</body></html>")
    return out
