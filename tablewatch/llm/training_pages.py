"""Made-up web pages whose article is known, to train the block labeller.

Pages vary in what wraps the article, in what surrounds and interrupts it, in which of
these parts carry telling names, and in how tidy the markup is.  All words are invented.
"""

from __future__ import annotations

from random import Random

#: Put before every text that belongs to the article.
MARK = ""

WRAPPERS = ("article",) * 8 + (
    "main", "main article", "section", "div", "div class=content", "div id=main", "div class=post", "div class=entry-content",
    "div class=article-body", "div class=story", "div class=text", "div id=content", "div role=main", "article class=post", "table tr td",
)
#: Kinds of surroundings: elements with or without names, and words that such parts often hold.
MENU = (("nav", "div class=menu", "div class=navbar", "ul class=nav", "div id=navigation", "div class=breadcrumbs", "div", "ul"), "home about contact news login search menu next previous archive")
HEADER = (("header", "div class=header", "div id=header", "div class=masthead", "div class=top-bar", "header class=site-header"), "welcome home subscribe login search site daily")
FOOTER = (("footer", "div class=footer", "div id=footer", "div class=copyright", "footer class=site-footer"), "copyright © rights reserved privacy terms imprint contact powered")
SIDEBAR = (("aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related", "section class=recommended", "aside class=more"), "related popular recent posts tags archive more follow share")
NOTICE = (("div class=notice", "div class=cookie-banner", "div id=consent", "div class=alert", "div class=newsletter", "div role=alert", "div class=popup"), "cookies accept consent subscribe newsletter privacy agree notice javascript enable")
ADVERT = (("div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=promo", "div class=banner", "div id=advertisement", "aside class=ad"), "advertisement sponsored buy now offer sale free shipping click")
FORM = (("form", "form class=search", "form id=signup", "div class=form form"), "name email password submit send search required")
COMMENTS = (("section id=comments", "div class=comments", "div id=comments", "ol class=commentlist", "div class=comment", "section class=comments", "div class=responses", "div id=disqus-thread"), "reply comments says posted agree thanks comment report wrote")
SYLLABLES = "the an er on re ti es en at ed nd or ing ou eau lle ment que ver sch ung ion ado lo ra mi ka ün é".split()
LEXICON_WORDS = 20_000
ODD_ENDS = ("***", "$$$", "!!", "%%%", " |", "###")


class _Writer:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.lexicon = ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(LEXICON_WORDS)]

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def one(self, things):
        return self.random.choice(things)

    def words(self, low: int, high: int, typical: str = "", share: float = 0.3) -> str:
        told = typical.split()
        words = self.random.choices(self.lexicon, k=self.random.randint(low, high))
        if told:
            words = [self.one(told) if self.chance(share) else word for word in words]
        if self.chance(0.1):
            end = self.one(ODD_ENDS)
            words = [word + end for word in words]
        text = " ".join(words)
        return text.upper() if self.chance(0.04) else text[:1].upper() + text[1:] + self.one((".", ".", ".", "", "!"))

    def stutter(self) -> str:
        """A text that says each of a few words many times over."""
        return " ".join(" ".join([word] * self.random.randint(1, 40)) for word in self.random.choices(self.lexicon, k=self.random.randint(1, 12)))

    def wrap(self, elements: str, inner: str) -> str:
        tags: list[str] = []
        for word in elements.split():
            if "=" in word:
                name, value = word.split("=")
                tags[-1] += f' {name}="{value}"'
            else:
                tags.append(word)
        return "".join(f"<{tag}>" for tag in tags) + inner + "".join(f"</{tag.split()[0]}>" for tag in reversed(tags))

    def links(self, typical: str) -> str:
        items = [f'<a href="/x">{self.words(1, 4, typical)}</a>' for _ in range(self.random.randint(2, 8))]
        return self.one((lambda: "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>", lambda: " ".join(items), lambda: "".join(f"<p>{item}</p>" for item in items)))()

    def around(self, kind: tuple[tuple[str, ...], str]) -> str:
        elements, typical = kind
        if kind is MENU:
            inner = self.links(typical)
        elif kind is FORM:
            inner = "".join(f"<label>{self.words(1, 2, typical)}</label><input><br>" for _ in range(self.random.randint(1, 3))) + f"<button>{self.words(1, 2, typical)}</button>"
        elif kind is COMMENTS:
            inner = f"<h3>{self.words(1, 3, typical)}</h3>" * self.chance(0.6) + "".join(
                self.one(("<p>{}</p>", "<div><b>{}</b><p>{}</p></div>", "<li><p>{}</p></li>")).replace("{}", self.words(4, 60, typical, 0.08)) for _ in range(self.random.randint(1, 5))
            )
        else:
            texts = [self.words(2, 30, typical, self.one((0.0, 0.1, 0.4))) for _ in range(self.random.randint(1, 3))]
            inner = self.one((texts[0], "".join(f"<p>{text}</p>" for text in texts), f"<h3>{texts[0]}</h3>" + self.links(typical)))
        return self.wrap(self.one(elements), inner)

    def article(self) -> str:
        parts = [f"<h1>{MARK}{self.words(2, 14)}</h1>"] if self.chance(0.8) else []
        dull = self.chance(0.12)
        for _ in range(self.random.randint(1, 13)):
            text = MARK + self.words(*self.one(((1, 4), (5, 40), (20, 120), (40, 250))))
            if dull and self.chance(0.4):
                text = MARK + self.stutter()
            elif dull and self.chance(0.2):
                parts += [f"<p>{MARK}{self.words(1, 12)}</p>"] * self.random.randint(2, 15)
            form = self.one(("<p>{}</p>",) * 8 + ("<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<pre>{}</pre>", '<p>{} <a href="/x">that</a> too.</p>'))
            parts.append(form.replace("{}", text))
            if self.chance(0.05):
                parts.append(self.around(self.one((ADVERT, NOTICE, SIDEBAR, FORM))))
        if self.chance(0.1):
            parts.append(self.around(COMMENTS))
        return self.wrap(self.one(WRAPPERS), "".join(parts))

    def page(self) -> str:
        before = [self.around(kind) for kind, share in ((NOTICE, 0.2), (HEADER, 0.4), (MENU, 0.7), (ADVERT, 0.4), (SIDEBAR, 0.15), (FORM, 0.1)) if self.chance(share)]
        after = [self.around(kind) for kind, share in ((COMMENTS, 0.3), (SIDEBAR, 0.3), (ADVERT, 0.2), (FORM, 0.15), (MENU, 0.15), (FOOTER, 0.7), (NOTICE, 0.1)) if self.chance(share)]
        middle = "".join([*before, self.article() if self.chance(0.97) else "", *after])
        return f"<html><body>{self.wrap('div class=page', middle) if self.chance(0.3) else middle}</body></html>"


def training_pages(count: int, seed: int = 1) -> list[str]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
