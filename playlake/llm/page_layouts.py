"""Synthetic training pages for the block classifier: real paragraphs in random layouts with known labels.

Crawled pages are unlabeled, and a sample covers only some layouts. Generated pages use the same texts as both article
content and boilerplate, with semantic tags, descriptive class names or neither, so the classifier has to learn from
page structure and neighbouring blocks.
"""

import html
import random
from collections.abc import Sequence

from playlake.llm.html_blocks import HINTS, Block, split_blocks

# A private-use character that marks article text until the page has been split into blocks.
_MARKER = ""
_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog", "aside"],
    "advert": ["aside"],
    "form": ["form"],
}
# Some sites wrap the whole page in a table, a form or an element named after one of its regions.
_PAGE_WRAPPERS = [
    "<div>",
    '<div class="page">',
    "<table><tr><td>",
    "<form>",
    '<div class="sidebar-layout">',
]
# Probability of inserting each kind of boilerplate at each gap between article paragraphs.
_INSERT_PROBABILITIES = {
    "advert": 0.15,
    "sidebar": 0.06,
    "form": 0.04,
    "notice": 0.04,
    "hidden": 0.02,
}
# Article subjects that resemble boilerplate class names, and the probability of adding some to an article's classes.
_SUBJECTS = "advertisement brand cookies legal popular rail social trending".split()
_SUBJECT_CHANCE = 0.15
_FALLBACK_PARAGRAPHS = [
    "This sentence stands in for the text of a crawl that has no article to lend one."
]


class PageGenerator:
    """Generates random labeled pages from `paragraphs`."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.paragraphs = [
            text.replace(_MARKER, "") for text in paragraphs
        ] or _FALLBACK_PARAGRAPHS
        self.rng = random.Random(seed)
        self.semantic = self.named = self.in_cells = 0.0

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks, with a label per block that is true for article content."""
        self.semantic, self.named = self.rng.choice(
            [(1, 0.5), (0.7, 1), (0.3, 1), (0, 1), (0, 0.7), (0, 0)]
        )
        self.in_cells = self.rng.choice([0] * 7 + [0.6])
        top = self._some(
            header=0.6, menu=0.8, notice=0.3, advert=0.4, form=0.15, hidden=0.05
        )
        sidebar = self._some(sidebar=0.3)
        after_article = self._some(
            advert=0.2, comment=0.45, sidebar=0.45, form=0.25, menu=0.15
        )
        bottom = self._some(footer=0.9, notice=0.2, hidden=0.05)
        article = self._article() if self.rng.random() < 0.96 else ""
        main = self._wrapped(
            sidebar + article + after_article,
            ["<main>", '<div id="content">', "<div>", "<section>"],
        )
        blocks = split_blocks(self._wrapped(top + main + bottom, _PAGE_WRAPPERS))
        clean_blocks = [
            block._replace(text=block.text.lstrip(_MARKER)) for block in blocks
        ]
        return clean_blocks, [block.text.startswith(_MARKER) for block in blocks]

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self.rng.randint(min_words, max_words)
        words = []
        while len(words) < n_words:
            words += self.rng.choice(self.paragraphs).split() or ["-"]
        return html.escape(" ".join(words[:n_words]))

    def _prose(self) -> str:
        if self.rng.random() < 0.5:
            return html.escape(self.rng.choice(self.paragraphs)) or "-"
        return self._words(8, 70).rstrip(".") + "."

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _times(self, low: int, high: int) -> range:
        return range(self.rng.randint(low, high))

    def _wrapped(self, inner: str, opening_tags: list[str]) -> str:
        for opening_tag in self.rng.sample(
            opening_tags, self.rng.choice([0, 0, 1, 1, 2])
        ):
            inner = (
                f"{opening_tag}{inner}</{opening_tag[1:].replace('>', ' ').split()[0]}>"
            )
        return inner

    def _element(self, kind: str, inner: str, must_tell: bool = False) -> str:
        """Wrap `inner` in an element whose `kind` is indicated by a semantic tag, a class name, both or neither."""
        # The <form> tag predates semantic HTML, so its probability doesn't depend on the page style.
        is_semantic = kind in _SEMANTIC_TAGS and self.rng.random() < (
            0.7 if kind == "form" else self.semantic
        )
        tag = self.rng.choice(
            _SEMANTIC_TAGS[kind] if is_semantic else ["div", "div", "div", "section"]
        )
        has_hint = self.rng.random() < self.named * (0.4 if is_semantic else 1) or (
            must_tell and not is_semantic
        )
        class_name = self.rng.choice(HINTS[kind].split()) if has_hint else "box"
        extra_classes = " text" if has_hint and self.rng.random() < 0.1 else ""
        if (
            kind == "content"
            and (is_semantic or has_hint)
            and self.rng.random() < _SUBJECT_CHANCE
        ):
            extra_classes = "".join(
                f" {word}"
                for word in self.rng.sample(_SUBJECTS, self.rng.randint(1, 2))
            )
        if not is_semantic and self.rng.random() < self.in_cells:
            return f'<table><tr><td class="{class_name}{extra_classes}">{inner}</td></tr></table>'
        return f'<{tag} class="{class_name}{extra_classes}">{inner}</{tag}>'

    def _some(self, must_tell: bool = False, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self.rng.random() < probability
        ]
        if self.rng.random() < 0.3:
            self.rng.shuffle(kinds)
        return "".join(
            self._element(kind, self._boilerplate(kind), must_tell or kind == "hidden")
            for kind in kinds
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in self._times(2, 8)]
        return self.rng.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>"] * 3
            + [" | ".join(links), "<br>".join(links)]
        )

    def _boilerplate(self, kind: str) -> str:
        choice = self.rng.choice
        heading = choice(
            [
                "",
                "",
                *(f"<h{level}>{self._words(1, 3)}</h{level}>" for level in (2, 3, 4)),
            ]
        )
        line = choice(["{}", "<p>{}</p>"]).format(
            self._words(2, 25) + choice(["", ".", f". {self._link(3)}"])
        )
        button = f"<button>{self._words(1, 2)}</button>"
        if kind == "menu":
            return self._links(2)
        if kind == "header":
            title = choice(
                [
                    f"<h1>{self._link(3)}</h1>",
                    f"<h1>{self._words(1, 3)}</h1>",
                    self._link(3),
                    line,
                ]
            )
            return title + choice(["", line, self._element("menu", self._links(2))])
        if kind == "footer":
            notice = choice(
                [line, f"© {self._words(3, 30)}", f"<p>© {self._words(3, 9)}"]
            )
            return choice(["", self._links(2)]) + notice
        if kind == "sidebar":
            teasers = "".join(
                f"<h4>{self._link(8)}</h4><p>{self._words(5, 30)}</p>"
                for _ in self._times(1, 3)
            )
            return heading + choice(
                [self._links(8), self._links(8), teasers, f"<p>{self._prose()}</p>"]
            )
        if kind == "form":
            return f"{heading}{choice(['', line])}<label>{self._words(1, 3)}</label>{button}"
        if kind == "comment":
            tag = choice(["div", "li", "article"])
            author = choice(["", "<b>{}</b>", "<h4>{}</h4>", "<div><a>{}</a></div>"])
            posts = (
                f"{author.format(self._words(1, 3))}<p>{self._prose()}</p>"
                for _ in self._times(1, 6)
            )
            return heading + "".join(f"<{tag}>{post}</{tag}>" for post in posts)
        return choice([line, line, f"<p>{self._prose()}</p>"]) + choice(
            ["", "", button]
        )

    def _article(self) -> str:
        choice = self.rng.choice
        paragraph_template = choice(
            ["<p>{}</p>"] * 5 + ["<p>{}", "<div>{}</div>", "{}<br>"]
        )
        insert_probabilities = choice(
            [{}, {}, {}, _INSERT_PROBABILITIES, _INSERT_PROBABILITIES]
        )
        parts = [self._some(must_tell=True, **insert_probabilities)]
        for _ in self._times(1, choice([1, 3, 8, 8, 30])):
            link = (
                f" {self._link(4)} {self._words(3, 20)}."
                if self.rng.random() < 0.15
                else ""
            )
            parts.append(paragraph_template.format(_MARKER + self._prose() + link))
            if self.rng.random() < 0.15:
                parts.append(self._other_content())
            parts.append(self._some(must_tell=True, **insert_probabilities))
        body = self._wrapped(
            "".join(parts), ["<div>", '<div class="entry-content">', "<section>"]
        )
        title = choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]).format(
            _MARKER + self._words(1, 14)
        )
        suffix = self._some(
            must_tell=True, form=0.15, footer=0.1, menu=0.1, comment=0.15
        )
        prefix = self._some(must_tell=True, menu=0.08, advert=0.05)
        return self._element(
            "content", prefix + self._wrapped(title, ["<div>", "<div>"]) + body + suffix
        )

    def _other_content(self) -> str:
        items = [_MARKER + self._words(1, 14) for _ in self._times(2, 5)]
        return self.rng.choice(
            [
                *(
                    f"<{tag}>{items[0]}</{tag}>"
                    for tag in ("h2", "h2", "h3", "h4", "pre")
                ),
                *(
                    f"<{tag}><li>{'<li>'.join(items)}</{tag}>"
                    for tag in ("ul", "ul", "ol")
                ),
                *(
                    f"<blockquote>{inner}{_MARKER}{self._prose()}</blockquote>"
                    for inner in ("", "<p>")
                ),
                f"<table><tr><th>{items[0]}<tr><td>{'<td>'.join(items)}</table>",
                f"<figure><figcaption>{items[0]}</figcaption></figure>",
                f"<dl><dt>{items[0]}<dd>{items[1]}</dl>",
            ]
        )
