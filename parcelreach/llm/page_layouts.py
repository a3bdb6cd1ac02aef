"""Labelled synthetic training pages, generated by filling random layouts with words from the corpus.

Crawled pages are unlabelled, and only some sites use markup that distinguishes the article from boilerplate. Synthetic
pages help the labeller generalize to the rest. Articles and boilerplate are sampled from the same words, which forces
the model to learn from structure and context.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from parcelreach.llm.html_blocks import CUE_KEYWORDS, Block, extract_leaf_blocks

# Sentinel prefixed to every article block and removed after block extraction.
_ARTICLE_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BOILERPLATE_PHRASES = {
    "footer": (
        "&copy; All rights reserved.",
        "Copyright &middot; Privacy &middot; Terms",
    ),
    "notice": ("We use cookies.", "By using this site you accept cookies."),
    "advert": ("Advertisement", "Sponsored:", "Buy now!"),
    "form": ("Subscribe to our newsletter", "Sign up", "Search"),
    "sidebar": ("Related", "Most read", "Read more:"),
    "comments": ("Comments", "Reply", "wrote:", "says:"),
    "extras": ("Share", "Posted by", "Tags:"),
}


def generate_synthetic_page(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their labels (True for article blocks)."""
    blocks = extract_leaf_blocks(_PageGenerator(words, Random(seed)).page())
    labels = [_ARTICLE_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_ARTICLE_MARKER, "", 1)
        block.linked = min(block.linked, len(block.text))
    return blocks, labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.random = words, rng
        # Probability that a section has a markup cue, and that the cue is a semantic tag rather than a class name.
        self.candour = rng.choice([1, 1, 0.7, 0, 0])
        self.semantic = rng.choice([0, 0.5, 1])

    def page(self) -> str:
        article = self.article() if self.chance(0.96) else ""
        main = self.some(0.15, self.menu, self.advert) + article
        main += self.some(0.3, self.extras, self.sidebar, self.advert)
        main += self.some(0.55, self.comments) + self.some(0.2, self.form)
        columns = [
            self.part("content", main, "main") if self.chance(0.4) else main,
            self.some(0.6, self.sidebar),
        ]
        self.random.shuffle(columns)
        layout = (
            "<table><tr><td>{}<td>{}</table>".format(*columns)
            if self.chance(0.1)
            else self.wrap("".join(columns))
        )
        body = (
            self.some(0.6, self.header, self.menu)
            + self.some(0.3, self.notice, self.advert)
            + layout
        )
        body += self.some(0.85, self.footer) + self.some(0.15, self.notice)
        misleading_wrapper = self.random.choice(
            ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
        )
        return f"<html><body>{misleading_wrapper.format(body) if self.chance(0.05) else self.wrap(body)}</body></html>"

    def article(self) -> str:
        tag = self.random.choice(["p", "p", "p", "p", "div", self.anonymous()])
        passage_prob = self.random.choice([0, 0.3])
        boilerplate_prob = (
            self.random.choice([0, 0, 0.05]) if self.candour == 1 or tag == "p" else 0
        )
        num_paragraphs = self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])
        inset_prob = self.random.choice([0, 0.15, 0.4])
        paragraphs = []
        for remaining in reversed(range(num_paragraphs)):
            paragraph = (
                self.passage()
                if self.chance(passage_prob)
                else _render_element(tag, self.prose())
            )
            # A wrapped final paragraph would be indistinguishable from boilerplate that has no markup cue.
            if self.chance(inset_prob) and (remaining or self.candour == 1):
                paragraph = self.inset(paragraph)
            paragraphs.append(
                paragraph
                + self.some(boilerplate_prob, self.advert, self.sidebar, self.form)
            )
        if self.chance(0.15):
            section_tag = self.random.choice(["section", self.anonymous()])
            size = self.random.randint(2, 6)
            paragraphs = [
                _render_element(section_tag, "".join(paragraphs[i : i + size]))
                for i in range(0, len(paragraphs), size)
            ]
        title = _render_element(
            self.random.choice(["h1"] * 7 + ["h2"]), _ARTICLE_MARKER + self.text(1, 14)
        ) * self.chance(0.9)
        head = title + self.some(0.25 * self.candour, self.extras)
        body = (
            self.part("content", "".join(paragraphs))
            if self.chance(0.3)
            else "".join(paragraphs)
        )
        tail = self.some(0.12, self.extras, self.sidebar) + self.some(
            0.15, self.comments
        )
        tail += self.some(0.1 * self.candour, self.footer)
        return self.part(
            "content",
            (self.part("header", head) if self.chance(0.15) else head) + body + tail,
            "article",
        )

    def inset(self, paragraph: str) -> str:
        heading = _render_element(
            self.random.choice(["h2", "h3"]), _ARTICLE_MARKER + self.text(1, 10)
        ) * self.chance(0.35)
        extra_paragraphs = "".join(
            _render_element("p", self.prose()) for _ in self.few(1, 3)
        ) * self.chance(0.25)
        return self.wrap(
            _render_element(
                self.random.choice(["section", self.anonymous()]),
                heading + paragraph + extra_paragraphs,
            )
        )

    def passage(self) -> str:
        tag = self.random.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "ul",
                "ol",
                "dl",
                "blockquote",
                "pre",
                "table",
                "figure",
            ]
        )
        item_prefix = {
            "ul": "<li>",
            "ol": "<li>",
            "dl": "<dd>",
            "table": "<tr><td>",
            "figure": "<figcaption>",
        }.get(tag)
        if item_prefix:
            return _render_element(
                tag,
                "".join(
                    item_prefix + _ARTICLE_MARKER + self.text(1, 40)
                    for _ in self.few(1, 5)
                ),
            )
        return _render_element(
            tag,
            "<p>" * (tag == "blockquote" and self.chance(0.5))
            + _ARTICLE_MARKER
            + self.text(1, 60),
        )

    def prose(self) -> str:
        inline_tag = self.random.choice(["a", "a", "b", "span"])
        if self.chance(0.25):
            return f"{_ARTICLE_MARKER}{self.text(2, 60)} {_render_element(inline_tag, self.text(1, 5))} {self.text(2, 60)}"
        text = _ARTICLE_MARKER + self.text(1 if self.chance(0.3) else 12, 150)
        return (
            _render_element(inline_tag, text)
            if inline_tag != "a" and self.chance(0.15)
            else text
        )

    def header(self) -> str:
        site_name = _render_element(
            "a" if self.chance(0.6) else "span", self.text(1, 3)
        )
        site_name = _render_element(
            self.random.choice(["div", "div", "p", "h1", "h2"]), site_name
        )
        tagline = _render_element(
            self.random.choice(["p", "div"]), self.text(2, 12)
        ) * self.chance(0.5)
        return self.part(
            "header",
            site_name + tagline + self.some(0.5, self.menu) + self.some(0.1, self.form),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def footer(self) -> str:
        return self.part(
            "footer", self.links(3) * self.chance(0.5) + self.remark("footer", 40)
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.remark("notice", 90)
            + _render_element("a", self.text(1, 2)) * self.chance(0.6),
        )

    def advert(self) -> str:
        ad_html = self.remark("advert", 40)
        return self.part(
            "advert",
            (
                _render_element("a", ad_html)
                if self.chance(0.9 - 0.6 * self.candour)
                else ad_html
            ),
        )

    def extras(self) -> str:
        return self.part(
            "extras",
            self.remark("extras", 5)
            + self.links(2) * self.chance(1 - 0.5 * self.candour),
        )

    def form(self) -> str:
        return _render_element(
            "form", f"{self.remark('form', 25)}<label>{self.text(1, 3)}<input></label>"
        )

    def sidebar(self) -> str:
        card_tag = self.random.choice(
            [self.anonymous(), self.opening("content", "article")]
        )
        teasers = (
            _render_element(
                card_tag, f"<h4><a>{self.text(2, 9)}</a></h4><p>{self.text(6, 40)}"
            )
            for _ in self.few(1, 4)
        )
        inner_html = self.random.choice(
            [
                self.links(10),
                "".join(teasers),
                f"<p>{self.text(8, 80)}</p>{self.links(6)}",
            ]
        )
        if self.chance(0.25):
            inner_html = "".join(f"<p>{self.text(8, 120)}</p>" for _ in self.few(1, 3))
        return self.part("sidebar", self.heading("sidebar") + inner_html)

    def comments(self) -> str:
        card_tag = self.random.choice(
            [
                *[self.opening("comments", "article")] * 3,
                "article",
                "li",
                self.anonymous(),
            ]
        )
        author_template = self.random.choice(
            [
                "<b>{}</b>",
                "<a>{}</a>",
                "<div><span>{}</div>",
                "<h4>{}</h4>",
                "<p>{}",
                "",
            ]
        )
        tag = self.random.choice(
            ["p", "p", self.anonymous(), self.opening("content", None)]
        )
        reply_link = "<a>Reply</a>" * self.chance(0.4)
        max_words = self.random.choice([25, 60, 160])
        text_prefix = "<p>" * (tag != "p" and self.chance(0.5))
        texts = [
            _render_element(tag, text_prefix + self.text(max_words // 8, max_words))
            for _ in self.few(1, 7)
        ]
        cards = (
            _render_element(
                card_tag,
                author_template.format(self.phrase("comments", 3)) + text + reply_link,
            )
            for text in texts
        )
        comments_html = "".join(texts if self.chance(0.35) else cards)
        return self.part(
            "comments", self.heading("comments") + self.wrap(comments_html)
        )

    def part(self, kind: str, inner_html: str, tag: str | None = None) -> str:
        return _render_element(
            self.opening(kind, tag or _SEMANTIC_TAGS.get(kind)), self.wrap(inner_html)
        )

    def opening(self, kind: str, tag: str | None) -> str:
        if not self.chance(self.candour):
            return self.anonymous()
        class_attr = f' class="{self.random.choice(CUE_KEYWORDS[kind].split())}"'
        if tag and self.chance(self.semantic):
            return tag + class_attr * (kind == "comments")
        return self.random.choice(["div", "div", "div", "section"]) + class_attr

    def links(self, words: int) -> str:
        links = [_render_element("a", self.text(1, words)) for _ in self.few(2, 7)]
        return self.random.choice(
            [
                f"<ul><li>{'<li>'.join(links)}</ul>",
                _render_element("div", " | ".join(links)),
            ]
        )

    def heading(self, kind: str) -> str:
        return _render_element(
            self.random.choice(["h2", "h3", "h4", "div"]), self.phrase(kind, 3)
        ) * self.chance(0.6)

    def remark(self, kind: str, words: int) -> str:
        template = self.random.choice(
            ["{}", "{}", "<p>{}</p>", "<p>{}</p>", "<span>{}</span>"]
        )
        return template.format(self.phrase(kind, words))

    def phrase(self, kind: str, words: int) -> str:
        return f"{self.random.choice(_BOILERPLATE_PHRASES[kind]) * self.chance(0.4)} {self.text(1 + words // 8, words)}"

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        return escape(
            " ".join(
                self.words[
                    start : start
                    + round(min_words * (max_words / min_words) ** self.random.random())
                ]
            )
        )

    def wrap(self, inner_html: str) -> str:
        return (
            self.wrap(_render_element(self.anonymous(), inner_html))
            if self.chance(0.25)
            else inner_html
        )

    def anonymous(self) -> str:
        return (
            f'div class="x{self.random.randrange(1000)}"' if self.chance(0.7) else "div"
        )

    def some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def few(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _render_element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
