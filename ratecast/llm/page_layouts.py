"""Made-up web pages with known main text, on which the extraction model is trained.

Pages are drawn from rules: an article, and around and inside it the parts that sites put
there, under the tags and attribute names that are common for them.
"""

from __future__ import annotations

import random

#: Common attribute names of the parts of a page, with the tags that carry them.
ARTICLE = (("article", "main", "div", "section"), ("", "", "article", "post", "content", "entry-content", "story", "main-content", "post-body", "text"))
PARTS = {
    "menu": (("nav", "ul", "div"), ("", "menu", "nav", "navbar", "breadcrumbs", "toc")),
    "header": (("header", "div"), ("header", "masthead", "site-header", "top")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "bottom")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "related", "widget", "recommended", "popular", "more")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner")),
    "notice": (("div", "section", "dialog"), ("notice", "cookie-notice", "consent", "alert", "gdpr", "popup", "disclaimer")),
    "form": (("form", "div"), ("newsletter", "subscribe", "search", "login", "signup", "form")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "replies", "discussion", "responses")),
    "share": (("div", "ul"), ("share", "social", "tags", "author-box", "pager", "meta")),
}
#: Tags that name such a part by themselves and so may go without attributes.
TELLING = {"nav", "header", "footer", "aside", "form"}


def _words(rng: random.Random, low: int, high: int) -> str:
    found = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(w + rng.choice(("", "", "", "", "", "", ",", ".")) for w in found).capitalize() + rng.choice((".", "", "."))


#: Roles that tell main text from other parts; they are taken away before training.
MAIN, OTHER = "markedmain", "markedother"


def _open(rng: random.Random, tags: tuple[str, ...], names: tuple[str, ...], mark: str = OTHER) -> tuple[str, str]:
    tag, name = rng.choice(tags), rng.choice(names)
    if tag in TELLING and rng.random() < 0.5:
        name = ""
    if not name and tag in ("div", "section", "ul", "ol", "dialog"):
        name = names[-1]
    return tag, f"<{tag}" + (f' {rng.choice(("class", "class", "id"))}="{name}"' if name else "") + f' role="{mark}">'


def _part(rng: random.Random, kind: str) -> str:
    tag, start = _open(rng, *PARTS[kind])
    item = "li" if tag in ("ul", "ol") else rng.choice(("li", "p", "div"))
    if kind in ("menu", "share"):
        body = "".join(f'<{item}><a href="/x">{_words(rng, 1, 3)}</a></{item}>' for _ in range(rng.randint(2, 9)))
        body = f"<ul>{body}</ul>" if item == "li" and tag not in ("ul", "ol") else body
    elif kind == "comments":
        body = "".join(
            f'<{item} class="comment"><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}</p></{item}>' for _ in range(rng.randint(1, 6))
        )
    elif kind == "sidebar":
        body = f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(f'<{item}><a href="/x">{_words(rng, 3, 9)}</a></{item}>' for _ in range(rng.randint(1, 7)))
    else:
        body = _words(rng, 1, 40)
        body = f"<p>{body}</p>" if rng.random() < 0.4 else body
    return f"{start}{body}</{tag}>"


def _article(rng: random.Random) -> str:
    found = [f"<h1>{_words(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((0, 1, 1, 2, 3, 5, 8, 14, 30))):
        text = _words(rng, 1, rng.choice((4, 20, 90, 200)))
        found.append(
            rng.choices(
                (f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{text[:50]}</h2>", f"<blockquote><p>{text}</p></blockquote>", f"<ul><li>{text}</li><li>{text[:40]}</li></ul>",
                 f"<pre>{text}</pre>", f"<table><tr><td>{text}</td><td>{text[:20]}</td></tr></table>", f"<div>{text}</div>", f"<figure><img><figcaption>{text[:60]}</figcaption></figure>"),
                (30, 5, 3, 2, 2, 1, 1, 2, 1),
            )[0]
        )
    return "".join(found) or _words(rng, 1, 60)


def page(rng: random.Random) -> str:
    """A page whose article has the role ``MAIN``; each other part has the role ``OTHER``."""
    inner = _article(rng)
    for kind in rng.sample(("advert", "share", "sidebar", "form", "comments", "notice"), rng.choice((0, 0, 0, 1, 2))):
        inner += _part(rng, kind)
        inner += _article(rng) if kind in ("advert", "notice") and rng.random() < 0.6 else ""
    tag, start = _open(rng, *ARTICLE, MAIN)
    main = f"{start}{inner}</{tag}>"
    above = [_part(rng, k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
    below = [_part(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "menu", "footer", "notice") if rng.random() < 0.4]
    if rng.random() < 0.15:  # the article has no element of its own
        return f'<html><body role="{MAIN}">{"".join([*above, inner, *below])}</body></html>'
    body = "".join([*above, main, *below])
    for _ in range(rng.choice((0, 0, 1, 2))):
        body = f'<div class="{rng.choice(("wrap", "container", "page", "row", "layout"))}">{body}</div>'
    return f"<html><head><title>{_words(rng, 1, 5)}</title></head><body>{body}</body></html>"
