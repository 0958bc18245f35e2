"""Synthetic labelled pages for training the extraction model when no labelled data is available.

Each page is an article of made-up words surrounded by typical site boilerplate. The layout is random and
uses semantic HTML5 tags, class names or no semantic markup at all.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Page component -> (candidate tags, commonly used class names).
_MARKUP = {
    "article": (
        "article article main",
        "content post entry-content article-body story main-content text",
    ),
    "frame": (
        "main div section",
        "page wrapper container row layout main content-sidebar-wrap has-menu",
    ),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu nav navbar main-menu breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget rail side"),
    "footer": ("footer", "footer site-footer post-footer legal copyright"),
    "advert": ("", "ad ads advert ad-slot sponsored promo banner"),
    "notice": ("", "cookie-banner consent notice alert popup hidden"),
    "links": ("", "related share tags related-posts social"),
    "comments": ("", "comments post-comments discussion replies"),
    "comment": ("article li div", "comment comment-body reply item"),
    "form": ("form", "newsletter search login"),
}
_PHRASES = {
    "advert": ["Advertisement", "Sponsored"],
    "notice": [
        "We use cookies.",
        "Read our privacy policy.",
        "Subscribe to our newsletter.",
    ],
    "footer": ["© 2024", "All rights reserved.", "Terms of use", "Powered by"],
    "comments": ["3 comments", "Comments", "Leave a reply"],
}
_SYLLABLES = "ba de ki lo mu na re si to vu al en ir om us".split()


def generate_example_pages(
    spark: SparkSession, count: int = 1500, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(html, text)``, each holding a page and its main text."""

    def generate_batches(batches):
        for batch in batches:
            pages = [draw_page(seed) for seed in batch["id"]]
            yield batch.assign(
                html=[html for html, _ in pages], text=[text for _, text in pages]
            ).drop(columns="id")

    return spark.range(first_seed, first_seed + count).mapInPandas(
        generate_batches, "html string, text string"
    )


def draw_page(seed: int) -> tuple[str, str]:
    """Generate the page for ``seed`` and return its HTML and main text."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, random: Random):
        self.random = random
        self.style = random.choice(["tags", "tags", "names", "names", "bare"])
        self.main_text: list[str] = []

    def html(self) -> str:
        top = self.some(0.5, self.notice, self.header, self.menu, self.advert)
        main = self.some(0.2, self.menu, self.advert) + self.article()
        main += self.some(
            0.3, self.links, self.advert, self.comments, self.form
        ) + self.some(0.15, self.teasers)
        columns = [self.maybe_framed(main), self.some(0.5, self.sidebar)]
        self.random.shuffle(columns)
        bottom = self.some(0.8, self.footer) + self.some(0.2, self.notice)
        if self.chance(0.12):
            rows = (
                [[self.words(1, 5)], columns, [f"© {self.words(1, 15)}"]]
                if self.chance(0.6)
                else [columns]
            )
            columns = [
                "<table>",
                *("<tr><td>" + "<td>".join(cells) for cells in rows),
                "</table>",
            ]
        body = self.maybe_framed(top + self.maybe_framed("".join(columns)) + bottom)
        return (
            f"<body><form><input>{body}</form>"
            if self.chance(0.04)
            else f"<body>{body}</body>"
        )

    def article(self) -> str:
        # A very short article can only be distinguished from boilerplate by its markup.
        self.brief = self.style != "bare" and self.chance(0.3)
        headline = (
            self.content(self.random.choice(["h1"] * 5 + ["h2"]), 1, 10)
            if self.chance(0.9)
            else ""
        )
        if self.chance(0.2):
            headline = f"<header>{headline}{self.content('p', 2, 20) if self.chance(0.4) else ''}</header>"
        body = self.passages(
            self.random.randint(0, 3) if self.brief else self.random.randint(3, 12)
        )
        if self.chance(0.25):
            body = (
                f"<div>{body}</div>" if self.chance(0.5) else self.part("article", body)
            )
        body += self.some(
            0.2,
            self.links,
            self.form,
            *([] if self.style == "bare" else [self.comments, self.footer]),
        )
        return (
            headline + body
            if not self.brief and self.chance(0.12)
            else self.part("article", headline + body)
        )

    def passages(self, count: int, nested: bool = False) -> str:
        paragraph_tag = self.random.choice(["p"] * 8 + ["div", ""])
        generator_weights = {
            lambda: self.content(paragraph_tag, 1, 12 if self.brief else 110): 14,
            lambda: self.content(paragraph_tag, 1, 4): 2,
            lambda: self.content(self.random.choice(["h2", "h3"]), 1, 6): 2,
            lambda: self.content(self.random.choice(["blockquote", "pre"]), 3, 40): 1,
            lambda: f"<blockquote>{self.content('p', 3, 40)}</blockquote>": 0.5,
            lambda: f"<figure><img>{self.content('figcaption', 2, 12)}</figure>": 0.5,
            lambda: f"<ul>{self.several(lambda: self.content('li', 1, 14))}</ul>": 1.5,
            lambda: f"<table>{self.several(self.table_row)}</table>": 0.5,
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["section", "div"]), self.passages(3, True)
            ): 1
            - nested,
            self.insert: 1.2,
        }
        generators = self.random.choices(
            list(generator_weights), list(generator_weights.values()), k=count
        )
        lead_paragraph = "" if self.brief else self.content(paragraph_tag, 30, 110)
        return lead_paragraph + "".join(generate() for generate in generators)

    def table_row(self) -> str:
        return f"<tr>{self.content('td', 1, 3)}{self.content('td', 1, 8)}</tr>"

    def insert(self) -> str:
        markup_generators = (
            []
            if self.style == "bare"
            else [self.advert, self.advert, self.notice, self.sidebar]
        )
        return self.random.choice([self.links, self.form, *markup_generators])()

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        if self.chance(0.04):
            words.append(
                self.random.choice(
                    [phrase for phrases in _PHRASES.values() for phrase in phrases]
                )
            )
        self.main_text.append(" ".join(words))
        if self.chance(0.2 if len(words) > 3 else 0.02):
            num_link_words = self.random.randint(1, max(1, min(6, len(words) // 2)))
            words[:num_link_words] = [
                f"<a href=/>{' '.join(words[:num_link_words])}</a>"
            ]
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br><br>"
        )

    def header(self) -> str:
        title = self.random.choice(
            ["<h1><a href=/>{}</a></h1>", "<a href=/>{}</a>", "<div>{}</div>", "{}"]
        )
        if self.style != "bare" and self.chance(0.3):
            title = "<h1>{}</h1>"
        title = title.format(self.words(1, 3 if self.style == "bare" else 12))
        return self.part(
            "header", title + self.some(0.4, self.blurb, self.menu, self.form)
        )

    def menu(self) -> str:
        return self.part("menu", self.link_list(2))

    def links(self) -> str:
        return self.part("links", self.some(0.6, self.caption) + self.link_list(9))

    def sidebar(self) -> str:
        widgets = self.some(
            0.5,
            self.caption,
            lambda: self.blurb(70),
            self.links,
            self.advert,
            self.form,
        )
        return self.part("sidebar", widgets)

    def advert(self) -> str:
        template = self.random.choice(["{}", "{}", "<p>{}</p>", "<a href=/>{}</a>"])
        return self.part("advert", template.format(self.phrase("advert", 30)))

    def notice(self) -> str:
        template = self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>", "{} <a href=/>more</a>"]
        )
        text = self.phrase("notice", 40)
        if self.style != "bare" and self.chance(0.2):
            return f'<p class="{self.name(self.random.choice(["notice", "advert", "footer", "form"]))}">{text}</p>'
        return self.part("notice", template.format(text))

    def footer(self) -> str:
        line = self.random.choice(["{}", "<p>{}</p>"]).format(self.phrase("footer", 40))
        return self.part("footer", self.some(0.4, self.menu) + line)

    def form(self) -> str:
        controls = self.random.choice(
            ["<label>Name<input></label>", "<input>", "<textarea></textarea>"]
        )
        fields = self.some(0.5, self.caption, self.blurb) + controls
        return (
            f"<form>{fields}</form>"
            if self.style == "bare"
            else self.part("form", fields)
        )

    def comments(self) -> str:
        author = self.random.choice(
            [
                "<div><a href=/>{}</a> says:</div>",
                "<p><b>{}</b> wrote:</p>",
                "<h4>{}</h4>",
                "",
            ]
        )
        reply = "<a href=/>Reply</a>" if self.chance(0.5) else ""
        max_words = 40 if self.style == "bare" else 120

        def build_comment() -> str:
            return self.part(
                "comment",
                f"{author.format(self.words(1, 2))}<p>{self.words(3, max_words)}</p>{reply}",
            )

        if self.style == "names" and self.chance(0.2):
            return self.several(
                lambda: f'<div class="comment">{self.blurb(max_words)}</div>'
            )
        if self.chance(0.25):
            tag = self.random.choice(["article", "div"])
            body = self.several(
                lambda: f"<{tag}>{author.format(self.words(1, 2))}{self.blurb(max_words)}</{tag}>"
            )
            return f"<section><h2>{self.random.choice(_PHRASES['comments'])}</h2>{body}</section>"
        title = self.some(0.7, lambda: f"<h3>{self.phrase('comments', 2)}</h3>")
        body = self.several(
            build_comment
            if self.style == "bare" or self.chance(0.6)
            else lambda: self.blurb(max_words)
        )
        return self.part("comments", title + body + self.some(0.3, self.form))

    def teasers(self) -> str:
        tag = "article" if self.style == "tags" else "div"
        cards = self.several(
            lambda: f"<{tag}><h3><a href=/>{self.words(3, 8)}</a></h3>{self.blurb(30)}</{tag}>"
        )
        cards = self.some(0.7, self.caption) + cards
        return (
            self.part("links", cards)
            if self.chance(0.4)
            else f"<section>{cards}</section>"
        )

    def link_list(self, max_words: int) -> str:
        item, wrapper = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 2
            + [("{} | ", "{}"), ("<p>{}</p>", "{}")]
        )
        return wrapper.format(
            self.several(
                lambda: item.format(f"<a href=/>{self.words(1, max_words)}</a>"), 7
            )
        )

    def caption(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def blurb(self, max_words: int = 15) -> str:
        return f"<p>{self.words(3, min(max_words, 25) if self.style == 'bare' else max_words)}</p>"

    def phrase(self, component: str, max_words: int) -> str:
        prefix = (
            self.random.choice(_PHRASES[component])
            if self.chance(0.8 if self.style == "bare" else 0.4)
            else ""
        )
        return f"{prefix} {self.words(1, min(max_words, 15) if self.style == 'bare' else max_words)}"

    def maybe_framed(self, inner_html: str) -> str:
        return self.part("frame", inner_html) if self.chance(0.4) else inner_html

    def part(self, component: str, inner_html: str) -> str:
        if self.style == "bare":
            return f'<div class="x{self.random.randrange(100)}">{inner_html}</div>'
        if (tags := _MARKUP[component][0].split()) and self.chance(
            0.85 if self.style == "tags" else 0.1
        ):
            tag = self.random.choice(tags)
            class_name = self.name(component) if self.chance(0.3) else ""
        else:
            tag = self.random.choice(["div", "div", "div", "section"])
            class_name = self.name(component)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def name(self, component: str) -> str:
        return self.random.choice(_MARKUP[component][1].split())

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(
            "".join(self.random.choices(_SYLLABLES, k=3)) for _ in range(count)
        )

    def some(self, probability: float, *generators) -> str:
        return "".join(
            generate() for generate in generators if self.chance(probability)
        )

    def several(self, generate, max_count: int = 5) -> str:
        return "".join(generate() for _ in range(self.random.randint(1, max_count)))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
