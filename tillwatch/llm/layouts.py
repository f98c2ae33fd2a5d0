"""Augment the extractor's training data by rendering words as an article in a random page layout.

Crawled pages with semantic markup are the easy cases. Placing their text among menus, notices and comments, with
descriptive, random or no class names, trains the extractor to rely on structure when the markup is uninformative.
"""

import random
import re
import string
from html import escape
from itertools import cycle, islice

# Maps each page part to its semantic HTML tag and common class names.
_PARTS = {
    "wrapper": (
        "div",
        "wrapper container page layout row col site inner grid has-sidebar",
    ),
    "main": ("main", "main content primary main-content page-content"),
    "article": ("article", "article post entry story content blog-post hentry"),
    "title": ("header", "title headline entry-header article-head"),
    "body": ("div", "article-body entry-content post-text story-body prose text"),
    "header": ("header", "header masthead site-header topbar top brand head hdr"),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumbs pagination pager tags links",
    ),
    "notice": (
        "dialog",
        "cookie cookie-banner notice consent gdpr alert popup modal banner overlay",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsored promo banner ad-slot adbox",
    ),
    "sidebar": ("aside", "sidebar side aside widget rail secondary complementary"),
    "teasers": (
        "aside",
        "related recommended popular trending more-stories share social",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread reader-comments feedback",
    ),
    "comment": ("article", "comment reply comment-body response review"),
    "footer": ("footer", "footer site-footer foot bottom copyright legal colophon ftr"),
}
_MARKUP_STYLES = ("elements", "both", "names", "meaningless", "meaningless", "none")
_BLOCK_TAG = re.compile("<(?!/|a |b>|button|input|label)")
# Boilerplate phrases for the parts surrounding an article.
_PHRASES = {
    "notice": ("We use cookies.", "See our privacy policy."),
    "advert": ("Advertisement", "Sponsored:"),
    "teasers": ("Related", "Share"),
    "form": ("Subscribe to our newsletter", "Sign in"),
    "comments": ("Comments", "Leave a reply"),
    "comment": ("says:", "wrote:"),
    "footer": ("©", "All rights reserved."),
}


class SyntheticPage:
    """A randomly generated page with its `html` and ground-truth `main_text`."""

    def __init__(self, words: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = cycle(words)
        self._markup = self._random.choice(_MARKUP_STYLES)
        self._uses_phrases = self._chance(0.5)
        self._paragraph_words = self._random.choice((4, 15, 40, 40, 80))
        self._tags: dict[tuple[str, bool, bool], tuple[str, str]] = {}
        self._lines: list[str] = []
        self.html = self._page()
        self.main_text = "\n".join(self._lines)

    def _page(self) -> str:
        site_name = self._text(1, 3)
        headline = self._take(self._random.randint(1, 12))
        title = self._random.choice(
            (
                escape(headline),
                escape(headline),
                f"{escape(headline)} | {site_name}",
                site_name,
                "",
            )
        )
        article = self._some(0.97, lambda: self._article(headline))
        after_article = self._some(
            0.3, self._advert, self._teasers, self._form
        ) + self._some(0.55, self._comments)
        column = self._perhaps(
            "main",
            self._some(0.25, self._advert, self._menu, self._notice)
            + article
            + after_article,
        )
        if self._chance(0.15):
            side_builders = (
                self._sidebar,
                self._advert,
                lambda: self._links(2),
                lambda: self._prose(3, 25, "advert"),
                str,
            )
            left, right = (
                build() for build in self._random.choices(side_builders, k=2)
            )
            middle = f"<table><tr><td>{left}</td><td>{column}</td><td>{right}</td></tr></table>"
        else:
            middle = (
                self._some(0.25, self._sidebar)
                + column
                + self._some(0.45, self._sidebar)
            )
        top = self._some(0.25, self._notice) + self._some(
            0.7, lambda: self._header(site_name), self._menu
        )
        bottom = self._some(
            0.15, self._advert, self._form, self._comments
        ) + self._some(0.9, self._footer)
        body = (
            top
            + self._some(0.3, self._advert)
            + self._perhaps("wrapper", middle)
            + bottom
        )
        if self._chance(0.03):
            body = article
        elif self._chance(0.04):
            body = f"<form><input>{body}</form>"
        return f"<title>{title}</title><body>{self._perhaps('wrapper', body)}{self._some(0.15, self._notice)}</body>"

    def _article(self, headline: str) -> str:
        heading_tag = self._random.choice(
            ("h1",) * 6 + ("h2", "h2", "div", None, None, None)
        )
        header = (
            f"<{heading_tag}>{self._kept(headline)}</{heading_tag}>"
            if heading_tag
            else ""
        )
        if self._chance(0.15):
            header = self._box(
                "title", header + self._some(0.4, lambda: f"<p>{self._line(10)}</p>")
            )
        paragraph_template = self._random.choice(
            ("<p>{}</p>",) * 7 + ("<p>{}", "<div>{}</div>", "{}<br><br>")
        )
        if self._chance(0.1):
            paragraph_template = paragraph_template.replace(
                ">", f' class="{self._meaningless_name()}">', 1
            )
        sections = [
            self._section(paragraph_template)
            for _ in range(self._random.choice((1, 1, 1, 1, 2, 4)))
        ]
        if len(sections) > 1:
            tag = self._random.choice(("section", "div"))
            sections = [
                f"<{tag}>{section}</{tag}>{self._some(0.2, self._inset)}"
                for section in sections
            ]
        body = self._perhaps("body", "".join(sections), 0.3)
        boilerplate = self._some(0.15, self._inset, self._inset)
        boilerplate += self._some(
            0.1, lambda: self._footer(True), lambda: self._comments(self._chance(0.7))
        )
        if self._chance(0.07):
            return header + self._box("article", body + boilerplate)
        return self._perhaps("article", header + body + boilerplate, 0.85)

    def _section(self, paragraph_template: str) -> str:
        def render_items(tag: str, median_words: int) -> str:
            return "".join(
                f"<{tag}>{self._line(median_words)}</{tag}>"
                for _ in range(self._random.randint(2, 5))
            )

        block_builders = (
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(("h2", "h2", "h3", "h4")), self._line(4)
            ),
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(("ul", "ol")), render_items("li", 9)
            ),
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(("blockquote", "pre")), self._line(20)
            ),
            lambda: f"<blockquote><p>{self._line(20)}</p></blockquote>",
            lambda: f"<table><tr>{render_items(self._random.choice(('th', 'td')), 2)}</tr><tr>{render_items('td', 3)}</tr></table>",
            lambda: f"<figure><img><figcaption>{self._line(8)}</figcaption></figure>",
            lambda: f"<dl><dt>{self._line(2)}</dt><dd>{self._line(12)}</dd></dl>",
            self._inset,
            self._inset,
        )
        block_prob = self._random.choice((0, 0.15, 0.4))
        return "".join(
            self._some(block_prob, self._random.choice(block_builders))
            + paragraph_template.format(self._line(self._paragraph_words))
            for _ in range(self._about(4))
        )

    def _inset(self) -> str:
        builders = (
            lambda: self._advert(True),
            lambda: self._notice(True),
            self._teasers,
            self._form,
        )
        return self._random.choice(builders)()

    def _header(self, site_name: str) -> str:
        template = self._random.choice(
            (
                "<h1>{}</h1>",
                "<h1><a href=/>{}</a></h1>",
                "<div>{}</div>",
                "<a href=#>{}</a>",
            )
        )
        return self._box(
            "header",
            template.format(site_name)
            + self._some(0.4, lambda: self._prose(3, 12), self._menu),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _notice(self, force_semantic: bool = False) -> str:
        action = self._random.choice(
            ("", "<button>OK</button>", f"<a href=#>{self._text(1, 2)}</a>")
        )
        return self._box(
            "notice", self._prose(8, 40, "notice") + action, force_semantic
        )

    def _advert(self, force_semantic: bool = False) -> str:
        if self._chance(0.35):
            return self._box("advert", f"<a href=#>{self._text(3, 15, 'advert')}</a>")
        return self._box("advert", self._prose(3, 25, "advert"), force_semantic)

    def _teasers(self) -> str:
        return self._box(
            "teasers",
            self._heading("teasers") + self._links(self._random.choice((1, 9))),
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            0.4, self._teasers, self._advert, self._form, lambda: self._links(7)
        )
        paragraphs = "".join(
            f"<p>{self._text(8, 70)}</p>"
            for _ in range(self._random.randint(not widgets, 2))
        )
        return self._box("sidebar", self._heading() + paragraphs + widgets)

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 3)}</label><input><button>OK</button>"
        call_to_action = self._some(0.6, lambda: self._prose(4, 25, "form"))
        if self._chance(0.5):
            return f"<form>{call_to_action}{fields}</form>"
        return self._box("form", f"{call_to_action}<form>{fields}</form>")

    def _comments(self, force_semantic: bool = False) -> str:
        author_template = self._random.choice(
            ("", "<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>", "<p><a href=#>{}</a></p>")
        )
        reply_link = self._random.choice(("", "", "<a href=#>Reply</a>"))
        tag = self._random.choice(("p", "p", "p", "div", "blockquote"))
        texts = [
            f"{author_template.format(self._text(1, 3, 'comment'))}<{tag}>{self._text(3, 80)}</{tag}>{reply_link}"
            for _ in range(self._about(3))
        ]
        if self._chance(0.15):
            thread = f"<ol><li>{'</li><li>'.join(texts)}</li></ol>"
        else:
            thread = "".join(
                texts
                if self._chance(0.2)
                else (self._box("comment", text) for text in texts)
            )
        return self._box(
            "comments",
            self._heading("comments") + thread + self._some(0.2, self._form),
            force_semantic,
        )

    def _footer(self, force_semantic: bool = False) -> str:
        return self._box(
            "footer",
            self._some(0.4, lambda: self._links(2)) + self._prose(3, 30, "footer"),
            force_semantic,
        )

    def _heading(self, part: str | None = None) -> str:
        tag = self._random.choice(("h2", "h3", "h3", "h4", None, None))
        return f"<{tag}>{self._text(1, 4, part)}</{tag}>" if tag else ""

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=#>{self._text(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return "".join(
            map(
                self._random.choice(
                    ("{} ", "{} | ", "<p>{}</p>", "<div>{}</div>")
                ).format,
                links,
            )
        )

    def _prose(self, min_words: int, max_words: int, part: str | None = None) -> str:
        return self._random.choice(("<p>{}</p>", "{} ")).format(
            self._text(min_words, max_words, part)
        )

    def _box(self, part: str, inner_html: str, force_semantic: bool = False) -> str:
        """Wrap `inner_html` in this page's element for `part`.

        `force_semantic` guarantees a semantic tag or class name, for parts otherwise indistinguishable from the article.
        """
        is_one_line = part not in ("wrapper", "main") and not _BLOCK_TAG.search(
            inner_html
        )
        if (cache_key := (part, force_semantic, is_one_line)) not in self._tags:
            markup = (
                self._markup
                if self._chance(0.85)
                else self._random.choice(_MARKUP_STYLES)
            )
            semantic_tag, class_names = _PARTS[part]
            if force_semantic:
                markup = self._random.choice(
                    (
                        "names",
                        "names",
                        "both",
                        "both" if semantic_tag == "section" else "elements",
                    )
                )
            generic_tag = self._random.choice(
                ["div"] * 4
                + (["p", "p", "p", "center"] if is_one_line else ["section"])
            )
            tag = semantic_tag if markup in ("elements", "both") else generic_tag
            class_name = self._meaningless_name() if markup == "meaningless" else None
            if markup in ("both", "names"):
                class_name = self._random.choice(class_names.split())
            self._tags[cache_key] = (
                f'<{tag} class="{class_name}">' if class_name else f"<{tag}>"
            ), f"</{tag}>"
        return inner_html.join(self._tags[cache_key])

    def _perhaps(self, part: str, inner_html: str, probability: float = 0.5) -> str:
        return self._box(part, inner_html) if self._chance(probability) else inner_html

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _line(self, median_words: int) -> str:
        """Generate one block of article text, occasionally containing a link."""
        words = self._kept(self._take(self._about(median_words))).split(" ")
        if len(words) > 3 and self._chance(0.2):
            start = self._random.randrange(len(words) - 2)
            words[start] = "<a href=#>" + words[start]
            words[start + self._random.randrange(3)] += "</a>"
        return " ".join(words)

    def _kept(self, line: str) -> str:
        self._lines.append(line)
        return escape(line)

    def _text(self, min_words: int, max_words: int, part: str | None = None) -> str:
        phrase = (
            self._random.choice(_PHRASES[part]) + " "
            if part and self._uses_phrases
            else ""
        )
        return phrase + escape(self._take(self._random.randint(min_words, max_words)))

    def _meaningless_name(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=5))

    def _take(self, count: int) -> str:
        return " ".join(islice(self._words, count))

    def _about(self, median: int) -> int:
        return max(1, round(median * self._random.lognormvariate(0, 0.9)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
