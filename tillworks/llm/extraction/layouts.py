"""Synthetic training pages for when no labelled data is available: filler text in randomized common layouts.

Each page section is marked by a semantic tag, by a descriptive class name, or not at all, so that the classifier
learns to use markup hints where they exist and to fall back on page structure where they do not.
"""

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu main-menu navbar site-nav breadcrumbs topbar"),
    "masthead": ("header", "header site-header masthead page-header"),
    "footer": ("footer", "footer site-footer copyright main-footer"),
    "sidebar": ("aside", "sidebar right-rail widget-area content-sidebar"),
    "notice": ("", "cookie-notice consent-banner alert notice notice-text"),
    "advert": ("", "ad ad-slot advert sponsored promo sponsored-content"),
    "related": ("aside", "related share social-links tags related-post"),
    "comments": ("", "comments comment-list responses post-comments"),
    "comment": ("article", "comment comment-body reply item"),
    "byline": ("", "byline post-meta entry-meta"),
    "main": ("main", "main content main-content page"),
    "article": ("article", "article post story entry content"),
    "heading": ("header", "entry-header title post-title"),
    "body": ("section", "article-body entry-content text"),
}


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``html`` and ``main_text``, deterministic for a given ``seed``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _PageGenerator(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*pages)), ["html", "main_text"])

    return spark.range(num_pages, numPartitions=2).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator(random.Random):
    def __init__(self, seed: str):
        super().__init__(seed)
        self.main_lines = []
        self.marking_odds = self.choice(
            [(9, 1, 0), (9, 1, 0), (5, 5, 0), (0, 1, 0), (4, 4, 2), (0, 0, 1)]
        )
        self.longest = self.choice([4, 15, 40, 80, 80, 200, 600])
        self.stops = self.choice([0, 0.1, 0.1, 0.1, 0.3])

    def page(self) -> tuple[str, str]:
        always_has_hints = self.marking_odds[-1] == 0
        main = self.maybe(0.93 if always_has_hints else 1, self.article)
        main += self.some(self.related, self.advert, self.form) + self.maybe(
            0.4, self.comments
        )
        columns = [
            self.part("main", main) if self.random() < 0.5 else main,
            self.maybe(0.5, self.sidebar),
        ]
        self.shuffle(columns)
        if self.random() < 0.1:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        header = (
            self.maybe(0.3, self.notice)
            + self.maybe(0.6, self.masthead)
            + self.maybe(0.7, self.menu)
        )
        page = (
            header
            + self.maybe(0.5, self.advert)
            + self.wrapped("".join(columns))
            + self.some(self.advert, self.form)
        )
        page += self.maybe(0.9, self.footer) + self.some(self.notice)
        template = self.choices(
            ["{}", '<form id="page">{}</form>', '<div class="has-sidebar">{}</div>'],
            [18, 1, 1],
        )[0]
        return template.format(
            self.wrapped(page if self.random() < 0.92 else main)
        ), "\n".join(self.main_lines)

    def article(self) -> str:
        heading = self.maybe(
            0.85, lambda: self.tag(self.choices(["h1", "h2"], [5, 1])[0], self.line(14))
        )
        heading += self.maybe(0.2, lambda: self.part("byline", self.words(8)))
        paragraph_tag = self.choices(["p", "div"], [7, 1])[0]
        sections = [
            self.several(7, lambda: self.passage(paragraph_tag))
            for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        body = (
            "".join(self.part("body", section) for section in sections)
            if self.random() < 0.4
            else "".join(sections)
        )
        body = (
            self.part("heading", heading) if self.random() < 0.25 else heading
        ) + self.wrapped(body)
        body += self.maybe(
            0.3, lambda: self.some(self.related, self.form, self.footer, self.comments)
        )
        return self.part("article", body) if self.random() < 0.92 else body

    def passage(self, paragraph_tag: str) -> str:
        block_factories = [
            lambda: self.tag(self.choice(["h2", "h3"]), self.line(8)),
            lambda: self.tag(
                self.choice(["ul", "ol"]),
                self.several(5, lambda: self.tag("li", self.line(25))),
            ),
            lambda: self.tag(
                "blockquote", self.tag(self.choice(["p", "i"]), self.line(60))
            ),
            lambda: self.tag(self.choice(["pre", "figcaption", "div"]), self.line(40)),
            lambda: self.tag(
                "table",
                self.several(
                    3, lambda: "<tr>" + self.several(4, lambda: "<td>" + self.line(5))
                ),
            ),
            self.advert,
            self.choice([self.related, self.form, self.notice, self.sidebar]),
        ]
        return self.maybe(0.35, self.choice(block_factories)) + self.tag(
            paragraph_tag, self.line(self.longest)
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def masthead(self) -> str:
        site_name = self.tag(
            self.choice(["h1", "div", "span"]), self.choice([self.link, self.words])(4)
        )
        return self.part(
            "masthead",
            site_name + self.maybe(0.4, self.blurb) + self.some(self.menu, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer", self.maybe(0.4, self.links) + self.several(2, self.blurb)
        )

    def sidebar(self) -> str:
        def make_widget() -> str:
            return self.wrapped(
                self.caption() + self.several(2, self.choice([self.links, self.blurb]))
            )

        return self.part("sidebar", self.several(3, make_widget))

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb() + self.choice(["", "<button>x</button>", self.link(2)]),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.choice([self.blurb, self.blurb, lambda: self.link(12)])()
        )

    def related(self) -> str:
        return self.part("related", self.caption() + self.links())

    def form(self) -> str:
        return self.tag(
            "form", self.caption() + self.blurb() + self.several(3, lambda: "<input>")
        )

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.maybe(
                0.7, lambda: self.tag(self.choice(["div", "b", "h4"]), self.words(5))
            )
            return self.part(
                "comment",
                author + self.several(2, lambda: self.tag("p", self.words(120))),
            )

        return self.part(
            "comments",
            self.caption()
            + self.several(6, self.choice([make_comment, make_comment, self.blurb])),
        )

    def part(self, section: str, inner_html: str) -> str:
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        hint_type = self.choices(["tag", "name", "none"], self.marking_odds)[0]
        if hint_type == "tag" and semantic_tag:
            return self.tag(semantic_tag, inner_html)
        tag = (
            self.choice(["div", "div", "p", "span"])
            if "<" not in inner_html and hint_type != "none"
            else "div"
        )
        return f'<{tag} class="{"c1" if hint_type == "none" else self.choice(class_names.split())}">{inner_html}</{tag}><hr>'

    def links(self) -> str:
        max_words = self.choice([2, 2, 9])
        template = self.choice(["<li>{}", "<li>{}", "{} | ", "<p>{}</p>"])
        items = template.format(self.link(max_words)) + self.several(
            5, lambda: template.format(self.link(max_words))
        )
        return self.tag("ul", items) if "li" in template else items

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def blurb(self) -> str:
        return self.choice(["<p>{}</p>", "{} "]).format(
            self.words(self.choice([12, 30, 70]))
        )

    def caption(self) -> str:
        return self.maybe(
            0.5, lambda: self.tag(self.choice(["h2", "h3"]), self.words(4))
        )

    def line(self, max_words: int) -> str:
        """Generate and record a line of main text, occasionally containing a link."""
        self.main_lines.append(self.words(max_words))
        words = self.main_lines[-1].split()
        num_link_words = self.randint(1, 3) if self.random() < 0.15 else 0
        return f'<a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}'

    def words(self, max_words: int) -> str:
        def make_word() -> str:
            letters = self.choices(string.ascii_lowercase, k=self.randint(2, 8))
            return "".join(letters) + "." * (self.random() < self.stops)

        return " ".join(
            make_word()
            for _ in range(
                self.randint(
                    1, self.choice([max_words, max_words, 1 + max_words // 10])
                )
            )
        )

    def wrapped(self, inner_html: str) -> str:
        return (
            self.wrapped(self.tag("div", inner_html))
            if self.random() < 0.25
            else inner_html
        )

    def maybe(self, probability: float, factory) -> str:
        return factory() if self.random() < probability else ""

    def some(self, *factories) -> str:
        return "".join(self.maybe(0.2, factory) for factory in factories)

    def several(self, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(1, max_count)))

    @staticmethod
    def tag(name: str, inner_html: str) -> str:
        return f"<{name}>{inner_html}</{name}>"
