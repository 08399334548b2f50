"""Generated web pages whose main text is known, to train the extraction of main texts.

The pages vary in what real ones vary in: whether they use semantic tags or named ``div`` elements, where
menus, notices, adverts, forms and comments stand, and how long the article is. Their words are made up.
"""

from __future__ import annotations

import numpy as np

# An attribute that marks the main text (1) and what interrupts it (0).
LABEL = "data-main"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ar en is on ut".split()


def labelled_page(rng: np.random.Generator) -> str:
    """One page in a random layout."""
    pick = lambda *options: options[rng.integers(len(options))]
    maybe = lambda p, markup: markup() if rng.random() < p else ""
    word = lambda: "".join(pick(*SYLLABLES) for _ in range(rng.integers(1, 5)))
    phrase = lambda n: " ".join(word() for _ in range(n))

    def prose(most: int) -> str:
        sentences = []
        for _ in range(rng.integers(1, most + 1)):
            sentences.append(phrase(rng.integers(1, 14)).capitalize() + pick(".", ".", ", " + phrase(3) + "."))
        return " ".join(sentences)

    def named(tag: str, names: str, body: str, label: str = "") -> str:
        """The body in its semantic tag, in a ``div`` with a telling name, or both."""
        name = pick(*names.split())
        tag, attribute = pick((tag, ""), ("div", name), (tag, name), ("div", pick("site-", "page-", "") + name))
        return f'<{tag}{label}{attribute and f" {pick("class", "id")}={chr(34)}{attribute}{chr(34)}"}>{body}</{tag}>'

    links = lambda n: "".join(f'<li><a href="/{word()}">{phrase(rng.integers(1, 4))}</a></li>' for _ in range(n))
    menu = lambda: named("nav", "nav menu navbar breadcrumbs", f"<ul>{links(rng.integers(2, 9))}</ul>")
    header = lambda: named("header", "header banner", f"<h1>{phrase(2)}</h1>" + maybe(0.5, lambda: f"<p>{phrase(5)}</p>") + maybe(0.4, menu))
    footer = lambda: named("footer", "footer", pick(f"&copy; {phrase(2)} &middot; {prose(3)}", f"<p>{prose(2)}</p>", f"<ul>{links(4)}</ul><p>{phrase(4)}</p>"))
    advert = lambda: f'<div class="{pick("ad", "ads", "advert", "sponsored", "promo banner")}">{pick(prose(4), f"<p>{prose(3)}</p>")}</div>'
    notice = lambda: f'<div class="{pick("cookie-notice", "notice", "consent popup", "newsletter")}"><p>{prose(3)}</p><button>{word()}</button></div>'
    form = lambda: f'<form class="{pick("", "signup", "search")}"><label>{phrase(2)}</label><input name="q"><p>{phrase(6)}</p></form>'
    sidebar = lambda: named("aside", "sidebar related widget", f"<h3>{phrase(2)}</h3>" + pick(f"<ul>{links(5)}</ul>", f"<p>{prose(4)}</p>"))
    comment = lambda: f'<div class="{pick("comment", "reply", "")}"><b>{word()}</b><p>{prose(4)}</p></div>'

    def comments() -> str:
        tag = pick("section", "div")
        listed = "".join(comment() for _ in range(rng.integers(1, 6)))
        return f'<{tag} {pick("class", "id")}="{pick("comments", "replies", "comment-list")}"><h3>{phrase(1)}</h3>{listed}</{tag}>'

    def paragraph() -> str:
        return pick(
            f"<p>{prose(8)}</p>", f"<p>{prose(8)}</p>", f"<p>{prose(2)}</p>", f"<p>{phrase(1)}</p>", f"<p><b>{prose(5)}<br>",
            f'<p>{prose(3)} <a href="/{word()}">{phrase(2)}</a> {prose(3)}</p>', f"<h2>{phrase(3)}</h2><p>{prose(5)}</p>",
            f"<ul>{''.join(f'<li>{prose(2)}</li>' for _ in range(3))}</ul>", f"<blockquote><p>{prose(3)}</p></blockquote>",
            f"<table><tr><td>{phrase(2)}</td><td>{phrase(1)}</td></tr></table>", f"<div>{prose(5)}</div>")

    off = f' {LABEL}="0"'
    inside = [paragraph() for _ in range(rng.integers(1, 12))]
    for part in (advert, form, sidebar, comments):
        if rng.random() < 0.12:
            markup = part()
            end = min(i for i in (markup.find(" "), markup.find(">")) if i > 0)
            inside.insert(rng.integers(1, len(inside) + 1), markup[:end] + off + markup[end:])
    body = maybe(0.8, lambda: f"<h1>{phrase(rng.integers(1, 12))}</h1>") + "".join(inside)
    article = named(pick("article", "article", "main"), "article content post entry-content story post-body", body, f' {LABEL}="1"')
    article = pick(*[article] * 9, f'<div {LABEL}="1">{body}</div>')
    before = [maybe(p, part) for p, part in ((0.6, header), (0.7, menu), (0.3, notice), (0.5, advert), (0.2, form), (0.3, sidebar))]
    after = [maybe(p, part) for p, part in ((0.3, sidebar), (0.3, comments), (0.3, advert), (0.2, notice), (0.2, form), (0.8, footer))]
    wrap = pick(("", ""), ("", ""), ("<div>", "</div>"), ('<div class="container"><div>', "</div></div>"))
    return f"<!DOCTYPE html><html><head><title>{phrase(4)}</title></head><body>{wrap[0]}{''.join(before)}{article}{''.join(after)}{wrap[1]}</body></html>"
