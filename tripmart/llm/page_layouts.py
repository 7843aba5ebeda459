"""Synthetic labelled pages for training a content extractor without hand-labelled data.

Each page is randomly assembled from common web page components, so its main content is known by
construction. A site may use semantic tags, descriptive class names, both or neither. The words are
placeholders because the extractor only uses structure and text length.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.dom import LABEL_ATTRIBUTE

# Maps each page component to its semantic tag and common CSS class names.
_PARTS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination toc",
    ),
    "header": ("header", "header site-header masthead topbar banner branding logo hdr"),
    "footer": (
        "footer",
        "footer site-footer colophon copyright legal contentinfo foot ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary popular trending",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories teaser tags share social",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement ad-slot sponsor sponsored promo",
    ),
    "notice": (
        "dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal",
    ),
    "appeal": (
        "aside",
        "paywall donate membership register cta disclaimer privacy terms",
    ),
    "form": ("form", "newsletter subscribe signup search login comment-form respond"),
    "comments": (
        "section",
        "comments comment-list discussion replies responses reviews feedback",
    ),
    "comment": ("article", "comment comment-body reply response review thread"),
    "byline": ("footer", "byline meta post-meta author author-bio dateline"),
    "article": ("article", "article post entry story content main-content blog-post"),
    "body": (
        "section",
        "article-body entry-content post-content story-body text prose",
    ),
    "main": ("main", "main content primary page-content"),
}
_INTERRUPTIONS = ("advert", "notice", "appeal")
_NEUTRAL_NAMES = (
    "container wrapper wrap inner row col box block section site page item".split()
)
_INSERT_NAMES = (
    "footnote footnotes lead intro summary headline highlight quote caption".split()
)
_MISLEADING_NAMES = (
    "has-sidebar with-ads content-sidebar-wrap comments-open menu-closed".split()
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` labelled pages in an `html` column, deterministically for a given seed."""

    @F.arrow_udf("string")
    def generate_html(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [generate_page(f"{seed}:{i}") for i in page_ids.to_pylist()], pa.string()
        )

    return spark.range(num_pages).select(generate_html("id").alias("html"))


def generate_page(seed: str) -> str:
    """Generate the HTML for one labelled page."""
    return _SiteGenerator(seed).page()


class _SiteGenerator:
    def __init__(self, seed: str):
        self._chance = random.Random(seed)
        self._is_semantic, self._is_named = self._happens(0.55), self._happens(0.7)
        # Without markup hints, an article can only be identified by its length.
        self._may_be_short = (self._is_semantic or self._is_named) and self._happens(
            0.4
        )

    def page(self) -> str:
        before = self._some({self._advert: 0.2, self._menu: 0.15, self._notice: 0.1})
        after = self._some(
            {
                self._comments: 0.4,
                self._related: 0.3,
                self._advert: 0.2,
                self._form: 0.15,
            }
        )
        main_column = before + self._article() + after
        if self._happens(0.5):
            main_column = self._part("main", main_column)
        columns = [self._wrapped(main_column), self._some({self._sidebar: 0.5})]
        self._chance.shuffle(columns)
        middle = "".join(columns)
        if not self._is_semantic and self._happens(0.2):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self._is_named and self._happens(0.15):
            middle = (
                f'<div class="{self._chance.choice(_MISLEADING_NAMES)}">{middle}</div>'
            )
        top = self._some(
            {self._header: 0.6, self._menu: 0.7, self._notice: 0.3, self._advert: 0.3}
        )
        bottom = self._some({self._footer: 0.85, self._notice: 0.15, self._form: 0.1})
        nesting_prob = self._chance.choice((0.3, 0.5, 0.92))
        body = self._wrapped(top + self._wrapped(middle) + bottom, nesting_prob)
        if self._happens(0.04):
            body = f"<form>{body}</form>"
        elif self._happens(0.06):
            body = self._if_marked(
                {self._menu: 0.7, self._advert: 0.4, self._notice: 0.3}
            )
            body += self._part("article", "") * self._happens(0.5)
            body += self._if_marked({self._footer: 0.8})
        elif self._happens(0.06):
            self._may_be_short = True
            return f"<body>{self._some({self._title: 0.4})}{self._prose()}</body>"
        return (
            f"<html><head></head><body>{body}</body></html>"
            if self._happens(0.9)
            else body
        )

    def _article(self) -> str:
        title = self._some({self._title: 0.9})
        body = self._prose()
        header = title + self._if_marked({self._byline: 0.3})
        if self._is_semantic and self._happens(0.25):
            header = f"<header>{header}</header>"
        if self._happens(0.35):
            body = self._part("body", body)
        footer = self._if_marked(
            {self._byline: 0.15, self._related: 0.2, self._form: 0.1, self._menu: 0.1}
        )
        if self._is_named and self._happens(0.25):
            footer += self._comments(is_marked=True)
        if self._happens(0.1):
            return self._wrapped(
                title + self._part("article", body + footer, is_marked=True)
            )
        return self._part(
            "article", header + body + footer, is_marked=self._may_be_short
        )

    def _title(self) -> str:
        tag = "h1" if self._happens(0.85) else "h2"
        return f'<{tag} {LABEL_ATTRIBUTE}="1">{self._words(1, 14)}</{tag}>'

    def _prose(self) -> str:
        """Generate the article's content blocks, occasionally interleaved with boilerplate."""
        template = self._chance.choice(("<div{}>{}</div>", "<span{}>{}</span><br>"))
        template = "<p{}>{}</p>" if self._happens(0.8) else template
        max_words = self._chance.choice((3, 20, 200)) if self._may_be_short else 300
        blocks = []
        for i in range(
            self._amount(1, 6) if self._may_be_short else self._amount(3, 30)
        ):
            min_words = 1 if self._may_be_short or i % 3 == 0 else 45
            blocks.append(
                template.format(
                    f' {LABEL_ATTRIBUTE}="1"', self._sentences(min_words, max_words)
                )
            )
            if self._happens(0.15):
                class_name = self._chance.choice(_INSERT_NAMES) * (
                    self._is_named and self._happens(0.3)
                )
                blocks.append(
                    self._insert().replace(
                        ">", f' class="{class_name}" {LABEL_ATTRIBUTE}="1">', 1
                    )
                )
            blocks[-1] += self._if_marked(
                {
                    self._advert: 0.04,
                    self._related: 0.02,
                    self._notice: 0.03,
                    self._form: 0.01,
                }
            )
            blocks[-1] += self._some({self._unmarked_box: 0.03})
        if len(blocks) > (1 if self._is_semantic else 4) and self._happens(0.25):
            tag, min_blocks = ("section", 1) if self._is_semantic else ("div", 2)
            group_size = self._amount(min_blocks, 6)
            separators = {self._advert: 0.1, self._form: 0.1}
            groups = (
                "".join(blocks[i : i + group_size])
                for i in range(0, len(blocks), group_size)
            )
            blocks = [
                f"<{tag}>{group}</{tag}>{self._if_marked(separators)}"
                for group in groups
            ]
        return "".join(blocks)

    def _insert(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._repeat(2, 4, lambda: f'<td>{self._words(1, 6)}</td>')}</tr>"

        def render_citation() -> str:
            return f"<li><a>{self._words(2, 12)}</a></li>"

        renderers = (
            lambda: f"<h2>{self._words(1, 10)}</h2>",
            lambda: f"<h3>{self._words(1, 10)}</h3>",
            lambda: f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._sentences(1, 40)}</li>')}</ul>",
            lambda: f"<blockquote><p>{self._sentences(4, 60)}</p></blockquote>",
            lambda: f"<pre>{self._words(2, 60)}</pre>",
            lambda: f"<figure><img><figcaption>{self._words(2, 20)}</figcaption></figure>",
            lambda: f"<table>{self._repeat(1, 4, render_row)}</table>",
            lambda: f"<ol>{self._repeat(1, 5, render_citation)}</ol>",
            lambda: f"<p><a>{self._words(1, 12)}</a></p>",
            lambda: f"<div><pre>{self._words(2, 60)}</pre><button>copy</button></div>",
        )
        return self._chance.choice(renderers)()

    def _unmarked_box(self) -> str:
        """Generate boilerplate that differs from the article only by its form fields or links."""
        fields = self._some({self._remark: 0.8}) + self._fields()
        return f"<div>{self._caption()}{self._chance.choice((fields, self._links(10)))}</div>"

    def _menu(self, is_marked: bool = False) -> str:
        return self._part("menu", self._links(3), is_marked)

    def _header(self) -> str:
        template = self._chance.choice(
            ("<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<p>{}</p>")
        )
        extras = self._some({self._menu: 0.5, self._form: 0.2, self._remark: 0.3})
        return self._part("header", template.format(self._words(1, 5)) + extras)

    def _footer(self, is_marked: bool = False) -> str:
        extras = self._some({self._menu: 0.4, self._remark: 0.3})
        return self._part("footer", self._remark() + extras, is_marked)

    def _sidebar(self) -> str:
        widgets = {
            self._related: 0.7,
            self._advert: 0.3,
            self._form: 0.2,
            self._remark: 0.4,
        }
        return self._part(
            "sidebar", self._caption() + (self._some(widgets) or self._remark())
        )

    def _related(self, is_marked: bool = False) -> str:
        def render_teaser() -> str:
            tag = "article" if self._is_semantic else "div"
            return f"<{tag}><h3><a>{self._words(3, 10)}</a></h3><p>{self._words(8, 30)}</p></{tag}>"

        content = (
            self._repeat(2, 4, render_teaser)
            if self._happens(0.25)
            else self._links(10)
        )
        return self._part("related", self._caption() + content, is_marked)

    def _advert(self, is_marked: bool = False) -> str:
        return self._part("advert", self._remark(), is_marked)

    def _notice(self, is_marked: bool = False) -> str:
        button = "<button>ok</button>" * self._happens(0.5)
        kind = "appeal" if self._happens(0.3) else "notice"
        return self._part(kind, self._remark() + button, is_marked)

    def _form(self, is_marked: bool = False) -> str:
        intro = self._caption() + self._some({self._remark: 0.5})
        return self._part("form", intro + self._fields(), is_marked)

    def _fields(self) -> str:
        label = f"<label>{self._words(1, 6)}</label>" * self._happens(0.6)
        return label + "<input>" + "<button>go</button>" * self._happens(0.7)

    def _byline(self, is_marked: bool = False) -> str:
        return self._part("byline", self._remark(), is_marked)

    def _comments(self, is_marked: bool = False) -> str:
        def render_comment() -> str:
            author = author_template.format(self._words(1, 4))
            body = self._repeat(
                1, 2, lambda: body_template.format(self._sentences(3, max_words))
            )
            body = (
                body
                if is_plain
                else self._part("comment", author + body, is_marked=True)
            )
            return wrapper_template.format(body)

        author_template = self._chance.choice(
            ("<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", "")
        )
        wrapper_template = self._chance.choice(
            ("{}", "{}", "<li>{}</li>", "<blockquote>{}</blockquote>")
        )
        body_template = self._chance.choice(
            ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>")
        )
        max_words = 200 if self._is_named else 40
        is_plain = self._is_named and self._happens(0.25)
        if self._is_named and not is_plain and self._happens(0.2):
            return self._repeat(1, 6, render_comment)
        content = (
            self._caption()
            + self._repeat(1, 8, render_comment)
            + self._some({self._form: 0.3})
        )
        return self._part("comments", content, is_marked or is_plain)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>" for _ in range(self._amount(1, 8))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._happens(0.65)
            else " | ".join(links)
        )

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * self._happens(0.5)

    def _remark(self) -> str:
        template = self._chance.choice(
            ("{}", "{}", "<p>{}</p>", "<p>{} <a>more</a></p>", "<a>{}</a>")
        )
        return template.format(
            self._words(2, 90 if self._is_named or self._is_semantic else 35)
        )

    def _part(self, kind: str, content: str, is_marked: bool = False) -> str:
        """Render a page component. `is_marked` guarantees a markup hint if the site uses any."""
        semantic_tag, class_choices = _PARTS[kind]
        has_class = self._is_named and (is_marked or self._happens(0.85))
        has_tag = self._is_semantic and (
            self._happens(0.75) or (is_marked and not has_class)
        )
        if kind in _INTERRUPTIONS and (has_class or not is_marked):
            has_tag = has_tag and self._happens(0.2)
        class_prefix = f"{self._chance.getrandbits(20)}-" * self._happens(0.25)
        classes = [
            class_prefix + self._chance.choice(class_choices.split())
        ] * has_class
        classes += [self._chance.choice(_NEUTRAL_NAMES)] * self._happens(0.2)
        tag = semantic_tag if has_tag else "div"
        if (
            kind in _INTERRUPTIONS
            and has_class
            and "<p>" not in content
            and self._happens(0.3)
        ):
            tag = self._chance.choice(("p", "span", "ins"))
            return f'<hr><{tag} class="{" ".join(classes)}">{content}</{tag}><hr>'
        return (
            f'<{tag} class="{" ".join(classes)}">{self._wrapped(content, 0.1)}</{tag}>'
        )

    def _wrapped(self, content: str, prob: float = 0.4) -> str:
        while self._happens(prob):
            content = (
                f'<div class="{self._chance.choice(_NEUTRAL_NAMES)}">{content}</div>'
            )
        return content

    def _some(
        self, part_probs: dict[Callable[..., str], float], **options: bool
    ) -> str:
        """Render each component with its given probability and join them in random order."""
        sampled = [
            render(**options)
            for render, prob in part_probs.items()
            if self._happens(prob)
        ]
        self._chance.shuffle(sampled)
        return "".join(sampled)

    def _if_marked(self, part_probs: dict[Callable[..., str], float]) -> str:
        """Sample boilerplate only if the site's markup can distinguish it from article content."""
        return (
            self._some(part_probs, is_marked=True)
            if self._is_semantic or self._is_named
            else ""
        )

    def _repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._amount(min_count, max_count)))

    def _sentences(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        return f"{text} <a>{self._words(1, 6)}</a>" if self._happens(0.2) else text

    def _words(self, min_words: int, max_words: int) -> str:
        return "word " * (self._amount(min_words, max_words) - 1) + "w" * self._amount(
            1, 12
        )

    def _amount(self, low: int, high: int) -> int:
        """Sample a log-uniform integer in [low, high], so smaller values are more likely."""
        return int(low * ((high + 1) / low) ** self._chance.random())

    def _happens(self, prob: float) -> bool:
        return self._chance.random() < prob
