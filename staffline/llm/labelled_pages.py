"""Labelled pages to train the content extractor on.

The pages are made up: common page layouts filled with invented words. ``data-main`` marks what a
region is: ``yes`` for the article, ``no`` for everything around or inside it that is not.
"""

from __future__ import annotations

import random

ARTICLES = ["<article>{}</article>", "<main>{}</main>", '<div id="content">{}</div>',
            '<div class="post-body">{}</div>', '<section class="story">{}</section>',
            '<div class="entry-content">{}</div>', "<div>{}</div>", '<div role="main">{}</div>',
            '<main><article class="post">{}</article></main>', '<div class="article-text">{}</div>']
MENUS = ["<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>',
         '<ul id="breadcrumbs">{}</ul>', '<div role="navigation">{}</div>']
HEADERS = ["<header><h1>{}</h1><nav><a>{}</a></nav></header>",
           '<header class="site-header"><h1>{}</h1></header>', '<div id="masthead"><p>{}</p></div>',
           '<div class="banner">{}</div>', "<header><p>{}</p></header>"]
FOOTERS = ['<div role="contentinfo"><p>{}</p></div>',
           "<footer>{}</footer>", '<div id="footer"><p>{}</p></div>', '<div class="copyright">{}</div>']
ASIDES = ["<aside><h3>{}</h3><p>{}</p></aside>", '<div class="sidebar"><h2>{}</h2><p>{}</p></div>',
          '<div class="related-posts"><h4>{}</h4><ul><li>{}</li></ul></div>',
          '<div class="widget"><p>{}</p><p>{}</p></div>', '<div class="share-buttons">{}<p>{}</p></div>']
NOTICES = ['<div class="cookie-notice"><p>{}</p></div>', '<div id="consent">{}</div>',
           '<div class="newsletter-signup"><p>{}</p></div>', '<div role="alert">{}</div>',
           '<div class="popup"><p>{}</p></div>']
ADVERTS = ['<div class="ad">{}</div>', '<div class="advert"><p>{}</p></div>',
           '<ins class="adsbygoogle">{}</ins>', '<div id="sponsored"><p>{}</p></div>',
           '<section class="promo"><p>{}</p></section>']
FORMS = ['<form><label>{}</label><input type="text"><button>Go</button></form>',
         '<div class="login-form"><form><p>{}</p><input></form></div>']
COMMENTS = ['<section id="comments"><h2>{}</h2><p>{}</p><p>{}</p></section>',
            '<section id="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></section>',
            '<div class="comments"><p>{}</p><p>{}</p></div>',
            '<div class="comment-area"><article class="comment"><p>{}</p></article></div>',
            '<ol class="comment-list"><li><p>{}</p><p>{}</p></li></ol>',
            '<div id="disqus_thread"><p>{}</p><p>{}</p></div>']


def mark(region: str, main: bool) -> str:
    """Label the region's outer element."""
    end = min(region.index(">"), region.index(" ") if " " in region[:region.index(">")] else 10 ** 9)
    return f'{region[:end]} data-main="{"yes" if main else "no"}"{region[end:]}'


def page(rng: random.Random) -> str:
    def prose(low: int, high: int) -> str:
        words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9)))
                 for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!"])

    def other(kinds: list[str], low: int = 1, high: int = 40) -> str:
        kind = rng.choice(kinds)
        return mark(kind.format(*(prose(low, high) for _ in range(kind.count("{}")))), False)

    def maybe(share: float, *args) -> str:
        return other(*args) if rng.random() < share else ""

    links = "".join(f'<li><a href="/{i}">{prose(1, 3)}</a></li>' for i in range(rng.randint(2, 8)))
    title = rng.choice(["<h1>{}</h1>"] * 4 + ["<header><h1>{}</h1></header>"])
    body = [title.format(prose(1, 12))] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 7)):
        body.append(rng.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "{}<br>",
                                "<blockquote><p>{}</p></blockquote>",
                                "<section><p>{}</p></section>", "<pre>{}</pre>",
                                "<table><tr><td>{}</td></tr></table>", "<figcaption>{}</figcaption>"])
                    .format(prose(1, rng.choice([3, 20, 120]))))
        body.append(maybe(0.06, ADVERTS) + maybe(0.03, FORMS) + maybe(0.03, ASIDES))
    if rng.random() < 0.15:
        body.append(other(COMMENTS))
    if rng.random() < 0.1:
        body.append(other(FOOTERS))
    bare = rng.random() < 0.15              # the text stands in the page without an element around it
    article = "".join(body) if bare else mark(rng.choice(ARTICLES).format("".join(body)), True)
    inner = [article, maybe(0.4, ASIDES), maybe(0.5, COMMENTS)]
    if rng.random() < 0.2:
        inner = inner[1:2] + inner[:1] + inner[2:]
    middle = "".join(inner)
    if rng.random() < 0.4 and not bare:
        middle = f'<div class="{rng.choice(["wrapper", "container", "row", "page"])}">{middle}</div>'
    return "".join([
        "<html>", mark("<body>", bare), maybe(0.3, NOTICES), maybe(0.5, HEADERS, 1, 8),
        mark(rng.choice(MENUS).format(links), False) if rng.random() < 0.8 else "",
        maybe(0.4, ADVERTS), middle,
        maybe(0.2, FORMS, 1, 8), maybe(0.3, NOTICES), maybe(0.8, FOOTERS), "</body></html>"])


def labelled_pages(n: int = 400, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    return [page(rng) for _ in range(n)]
