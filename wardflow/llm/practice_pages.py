"""Practice pages whose main text is known, for fitting the main-text extractor.

Pages are put together from the parts that web pages have, in many layouts, with the tags and
class names that are common for each part. Main parts carry the attribute ``data-main``.
"""

from __future__ import annotations

import numpy as np

# Common class names and ids of each part of a page.
NAMES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topnav tabs".split(),
    "header": "header masthead site-header top logo branding hero-bar".split(),
    "footer": "footer site-footer bottom copyright legal colophon".split(),
    "sidebar": "sidebar aside widget related popular recent tags archive more-stories".split(),
    "notice": "cookie consent gdpr notice alert message popup modal banner".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo adsbygoogle banner".split(),
    "form": "form newsletter subscribe search login signup contact".split(),
    "comments": "comments comment replies respond disqus discussion reader-comments".split(),
    "main": "article content post entry story main body text post-content entry-content article-body page".split(),
}
TAGS = {"menu": ("nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "div"), "sidebar": ("aside", "div", "section"),
        "notice": ("div", "section", "aside"), "advert": ("div", "aside", "ins"), "form": ("form", "div"), "comments": ("section", "div", "ol"),
        "main": ("article", "main", "div", "section")}


def practice_page(draw: np.random.Generator) -> str:
    """One page in a layout of its own."""
    def chance(share: float) -> bool:
        return draw.random() < share

    def words(low: int, high: int) -> str:
        count = int(np.exp(draw.uniform(np.log(low), np.log(high + 1))))
        found = ["".join(draw.choice(list("etaoinshrdlu"), draw.integers(1, 10))) for _ in range(min(count, 60))]
        found = (found * (count // len(found) + 1))[:count]
        return (" ".join(found)).capitalize() + (("." if chance(0.9) else "") if count > 3 or chance(0.5) else "")

    def opened(part: str, extra: str = "") -> tuple[str, str]:
        tag = str(draw.choice(TAGS[part]))
        own = tag in ("div", "section", "ul", "ol", "ins") or chance(0.5)
        name = f' {draw.choice(["class", "id"])}="{draw.choice(NAMES[part])}"' if own else ""
        return f"<{tag}{name}{extra}>", f"</{tag}>"

    def links(count: int) -> str:
        inside = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(count)]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in inside) + "</ul>" if chance(0.7) else " ".join(inside)

    def part(kind: str) -> str:
        start, end = opened(kind)
        if kind == "menu":
            body = links(draw.integers(3, 12))
        elif kind == "header":
            body = (f"<h1>{words(1, 5)}</h1>" if chance(0.4) else f'<a href="/">{words(1, 3)}</a>') + (part("menu") if chance(0.5) else "") + (f"<p>{words(2, 10)}</p>" if chance(0.4) else "")
        elif kind == "footer":
            body = (f"<p>&copy; {words(2, 20)}</p>" if chance(0.5) else f"&copy; {words(1, 6)} &middot; {words(2, 20)}") + (links(draw.integers(2, 8)) if chance(0.5) else "")
        elif kind == "sidebar":
            body = "".join(f"<h3>{words(1, 4)}</h3>" + (links(draw.integers(2, 8)) if chance(0.7) else f"<p>{words(4, 40)}</p>") for _ in range(draw.integers(1, 4)))
        elif kind in ("notice", "advert"):
            text = words(3, 40)
            body = (f"<p>{text}</p>" if chance(0.4) else text) + (f'<a href="/x">{words(1, 3)}</a>' if chance(0.4) else "") + ("<button>OK</button>" if kind == "notice" and chance(0.6) else "")
        elif kind == "form":
            body = f"<label>{words(1, 8)}</label><input name='q'>" + (f"<p>{words(3, 15)}</p>" if chance(0.4) else "") + f"<button>{words(1, 2)}</button>"
        else:
            body = (f"<h3>{words(1, 3)}</h3>" if chance(0.7) else "") + "".join(
                f'<div class="comment">{f"<b>{words(1, 2)}</b>" if chance(0.5) else ""}<p>{words(3, 80)}</p></div>' if chance(0.7) else f"<li><p>{words(3, 60)}</p></li>"
                for _ in range(draw.integers(1, 7)))
        return start + body + end

    def paragraph() -> str:
        kind = draw.random()
        if kind < 0.08:
            return f"<h2>{words(1, 8)}</h2>"
        if kind < 0.12:
            return "<ul>" + "".join(f"<li>{words(2, 25)}</li>" for _ in range(draw.integers(2, 7))) + "</ul>"
        if kind < 0.15:
            return f"<blockquote><p>{words(5, 60)}</p></blockquote>"
        if kind < 0.17:
            return "<table>" + "".join(f"<tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr>" for _ in range(draw.integers(2, 5))) + "</table>"
        text = words(1, 250)
        if chance(0.15):
            text += f' <a href="/y">{words(1, 5)}</a> {words(1, 20)}'
        if chance(0.15):
            return f"<p><b>{text}<br>"
        return f"<p>{text}</p>" if chance(0.95) else f"<div>{text}</div>"

    def article() -> str:
        start, end = opened("main", ' data-main="1"')
        title = f"<h1>{words(1, 12)}</h1>" if chance(0.8) else ""
        if title and chance(0.15):
            title = f"<header>{title}<p>{words(2, 8)}</p></header>"
        body = [paragraph() for _ in range(int(np.exp(draw.uniform(0, np.log(30)))))]
        for kind, share in (("advert", 0.2), ("sidebar", 0.08), ("form", 0.08), ("notice", 0.05)):
            if chance(share):
                inner = part(kind)
                body.insert(int(draw.integers(0, len(body) + 1)), inner.replace(">", ' data-main="0">', 1))
        return start + title + "".join(body) + end

    before = [part(k) for k, share in (("notice", 0.2), ("header", 0.5), ("menu", 0.7), ("advert", 0.5), ("form", 0.15), ("sidebar", 0.15)) if chance(share)]
    after = [part(k) for k, share in (("comments", 0.35), ("advert", 0.25), ("sidebar", 0.35), ("form", 0.2), ("footer", 0.8), ("notice", 0.15)) if chance(share)]
    main = article()
    if chance(0.4):
        main = f'<div class="{draw.choice(["wrapper", "container", "row", "layout", "page"])}">{main}{after.pop(0) if after and chance(0.6) else ""}</div>'
    head = f"<head><title>{words(1, 8)}</title><style>p{{margin:0}}</style><script>var t='</p>';</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{''.join(before)}{main}{''.join(after)}</body></html>"
