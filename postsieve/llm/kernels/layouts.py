"""Generate synthetic HTML pages with known main text, using common website layouts.

Words are numbered placeholders, because the extractor relies on structure and text length rather than meaning.
Main-text words are prefixed with M_, or with an asterisk when a heading has to match its id.
"""

import random
from itertools import count

# Maps each page component to its semantic HTML tag and the class or id names that non-semantic sites use for it.
_PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "container inner layout layout-sidebar-left page row site site-content wrap wrapper",
    ),
    "main": (
        "main",
        "center col-8 content content-area left main main-content primary",
    ),
    "article": (
        "article",
        "article articleBody blog-post content entry main-text news page-content post story",
    ),
    "body": (
        "div",
        "article-body body entry-content inner post-content rich-text story-body text",
    ),
    "lead": ("header", "article-head entry-header headline intro post-header title"),
    "section": ("section", "block chapter paragraph part section text"),
    "header": (
        "header",
        "banner hd head header masthead page-header site-header top topbar",
    ),
    "menu": (
        "nav",
        "breadcrumbs main-menu main-nav menu nav navbar navigation pagination top-links",
    ),
    "footer": (
        "footer",
        "bottom colophon copyright foot footer footer-content legal page-footer site-footer",
    ),
    "sidebar": (
        "aside",
        "aside popular rail related-posts right-sidebar side sidebar sidebar-content widget",
    ),
    "advert": (
        "div",
        "ad ad-slot ad-text ads advert advertisement banner promo sponsor sponsored-content",
    ),
    "notice": (
        "div",
        "alert consent cookie-banner cookie-notice disclaimer modal-content newsletter notice popup",
    ),
    "extras": (
        "div",
        "byline entry-meta post-meta post-tags related share share-bar social",
    ),
    "comments": (
        "section",
        "comment-list comments comments-area discussion post-comments replies responses",
    ),
    "comment": (
        "article",
        "comment comment-body comment-content item message post reply",
    ),
}
_PARAGRAPH_TEMPLATES = ["<p>{}</p>"] * 12 + [
    "<div>{}</div>",
    '<div class="c">{}</div>',
    "{}<br><br>",
    "<div><p>{}</p></div>",
]
_PARAGRAPH_TEMPLATES += [
    '<div class="c"><p>{}</p></div>',
    '<div class="c"><div><p>{}</p></div></div>',
]
# Section topics whose ids (slugs of their headings) contain a word that also names a page component.
_TOPICS = "advertising cookie-dough discussion feedback-loops head-office legal-status related-fields side-effects"
# These components have no dedicated HTML element, so even semantic sites give them a class or id.
_COMPONENTS_REQUIRING_NAME = {
    "wrapper",
    "body",
    "advert",
    "notice",
    "extras",
    "comments",
}


def generate_page(seed):
    """Return (html, main text) for a randomly generated page."""
    generator = _PageGenerator(random.Random(seed))
    html = generator.compose()
    words = html.replace("<", " ").replace(">", " ").split()
    return html, " ".join(word for word in words if word.startswith(("M_", "*")))


class _PageGenerator:
    def __init__(self, rng):
        self._chance, self._numbers = rng, count()
        self._styles = rng.choice(
            [["semantic"]] * 3
            + [["named"]] * 2
            + [["bare"], ["semantic", "named", "bare"]]
        )

    def compose(self):
        if self._sometimes(0.06):
            return self._flat_page()
        if self._sometimes(0.06):
            return self._page_of_cells()
        has_article = self._sometimes(0.96) or "bare" in self._styles
        article = self._article() if has_article else ""
        column = self._any(self._menu, self._advert, odds=0.15) + article
        column += self._any(
            self._extras, self._advert, self._sidebar, odds=0.2
        ) + self._any(self._comments, self._form)
        columns = [self._part("main", column) if self._sometimes(0.55) else column]
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            columns.insert(self._chance.choice([0, len(columns)]), self._sidebar())
        top = self._any(self._notice, odds=0.25) + self._any(
            self._header, self._menu, odds=0.65
        )
        bottom = self._any(self._footer, odds=0.85) + self._any(self._notice, odds=0.2)
        middle = (
            self._table([columns])
            if self._sometimes(0.08)
            else self._wrapped("".join(columns))
        )
        page = self._wrapped(top + self._any(self._advert) + middle + bottom)
        return (
            f"<form><input>{page}</form>"
            if has_article and self._sometimes(0.03)
            else page
        )

    def _flat_page(self):
        """Generate a page of consecutive paragraphs with no enclosing containers."""
        top = self._any(
            lambda: f"<p>{self._links()}</p>",
            lambda: f"<h1>{self._words(1, 14, 'M')}</h1>",
            odds=0.6,
        )
        links = self._several(self._link, 1, 4)
        return (
            top
            + self._blocks()
            + f"<p>{links * self._sometimes(0.5)}© {self._words(2, 15)}"
            * self._sometimes(0.6)
        )

    def _page_of_cells(self):
        """Generate a table-based page with text placed directly in the cells."""
        self._styles = ["bare"]
        make_article = self._chance.choice(
            [
                self._article,
                lambda: self._several(lambda: f"{self._sentences()}<br>", 2, 20),
            ]
        )
        middle = [
            self._any(self._links, odds=0.7),
            make_article(),
            self._any(self._links, lambda: self._blurb(3, 30)),
        ]
        return self._table(
            [
                [f"{self._words(1, 8)} {self._any(self._links)}"],
                middle,
                [self._small_print()],
            ]
        )

    def _table(self, rows):
        return (
            "<table>"
            + "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows)
            + "</table>"
        )

    def _small_print(self):
        return self._any(self._links) + self._blurb(2, 50).replace(
            "x_", "© x_", self._sometimes(0.6)
        )

    def _sometimes(self, odds):
        return self._chance.random() < odds

    def _between(self, low, high):
        """Sample an integer from a log-uniform distribution."""
        return int(low * ((high + 1) / low) ** self._chance.random())

    def _any(self, *factories, odds=0.35):
        return "".join(factory() for factory in factories if self._sometimes(odds))

    def _several(self, factory, low, high):
        return "".join(factory() for _ in range(self._between(low, high)))

    def _words(self, low, high, prefix="x"):
        number = next(self._numbers)
        return " ".join([f"{prefix}_{number}"] * self._between(low, high))

    def _link(self, max_words=3, prefix="x"):
        return f'<a href="#">{self._words(1, max_words, prefix)}</a> '

    def _look(self, component, styles=None):
        """Return the start and end tags for a page component."""
        style, (tag, names) = (
            self._chance.choice(styles or self._styles),
            _PAGE_COMPONENTS[component],
        )
        attribute = f' {self._chance.choice(["class"] * 3 + ["id"])}="{self._chance.choice(names.split())}"'
        if style == "bare":
            return (
                self._chance.choice(["<div>", f'<div class="c{next(self._numbers)}">']),
                "</div>",
            )
        if style == "named":
            return f"<div{attribute}>", "</div>"
        return (
            f"<{tag}{attribute * (component in _COMPONENTS_REQUIRING_NAME or self._sometimes(0.3))}>",
            f"</{tag}>",
        )

    def _part(self, component, inner, styles=None):
        start, end = self._look(component, styles)
        has_blocks = "<" in inner.replace("<a ", "").replace("</a>", "")
        if (
            end == "</div>"
            and not has_blocks
            and ("©" in inner or "named" in self._styles)
            and self._sometimes(0.25)
        ):
            start, end = start.replace("<div", "<p"), "</p>"
        return start + inner + end

    def _wrapped(self, inner):
        while self._sometimes(0.35):
            inner = self._part("wrapper", inner)
        return inner

    def _blurb(self, low, high):
        if self._sometimes(0.5):
            return self._words(low, high) + " " + self._any(self._link)
        return self._several(
            lambda: f"<p>{self._words(low, high)} {self._any(self._link)}</p>", 1, 3
        )

    def _links(self, max_words=3):
        if self._sometimes(0.7):
            return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 1, 9)}</ul>"
        return self._several(
            lambda: self._link(max_words) + self._chance.choice(["", "| "]), 2, 8
        )

    def _heading(self, prefix="x"):
        level = self._chance.randint(2, 4)
        return f"<h{level}>{self._words(1, 9, prefix)}</h{level}>"

    def _topic(self, body=None):
        """Generate an article heading, or a section if `body` is given, with a topic slug as its id."""
        slug = self._chance.choice(_TOPICS.split())
        level = self._chance.randint(2, 4)
        words = (
            f"*{slug.replace('-', ' *')}{next(self._numbers)}"
            if self._sometimes(0.7)
            else self._words(1, 6, "M")
        )
        if body is None:
            return f'<h{level} id="{slug}">{words}</h{level}>'
        return f'<section id="{slug}">{f"<h{level}>{words}</h{level}>" * self._sometimes(0.8)}{body}</section>'

    def _headed(self, slugs, body):
        """Generate a boilerplate section that, like an article section, uses its heading's slug as its id."""
        slug = self._chance.choice(slugs.split())
        return f'<section id="{slug}"><h2>{slug.replace("-", " ")}</h2>{body}</section>'

    def _menu(self):
        return self._part("menu", self._links())

    def _header(self):
        site_name = self._chance.choice(["<h1>{}</h1>", "<div>{}</div>", "{} "])
        site_name = site_name.format(
            self._link() if self._sometimes(0.6) else self._words(1, 5)
        )
        return self._part(
            "header",
            site_name + self._any(lambda: self._blurb(3, 20), self._menu, self._form),
        )

    def _footer(self):
        return self._part("footer", self._wrapped(self._small_print()))

    def _sidebar(self, styles=None):
        def make_widget():
            make_content = self._chance.choice(
                [lambda: self._links(10), lambda: self._blurb(8, 90), self._advert]
            )
            return self._wrapped(self._any(self._heading, odds=0.6) + make_content())

        if self._sometimes(0.08):
            return self._headed("links popular-this-week related tags", self._links(10))
        return self._part("sidebar", self._several(make_widget, 1, 3), styles)

    def _advert(self, styles=None):
        return self._part("advert", self._blurb(1, 40), styles)

    def _notice(self, styles=None):
        return self._part(
            "notice",
            self._blurb(6, 70) + "<button>x</button>" * self._sometimes(0.5),
            styles,
        )

    def _extras(self, styles=None):
        return self._part(
            "extras",
            self._links(8) if self._sometimes(0.6) else self._blurb(2, 8),
            styles,
        )

    def _form(self):
        return f"<form>{self._any(self._heading, lambda: self._blurb(2, 30), odds=0.5)}<input><button>x</button></form>"

    def _comments(self, styles=None):
        start, end = (
            ("<li>", "</li>") if self._sometimes(0.2) else self._look("comment", styles)
        )
        start, end = ("", "") if styles and self._sometimes(0.2) else (start, end)
        has_author = self._sometimes(0.75)
        has_reply = self._sometimes(0.4)
        is_plain = self._sometimes(0.2)

        def make_comment():
            body = (
                self._words(3, 150)
                if is_plain
                else self._several(lambda: f"<p>{self._words(3, 150)}</p>", 1, 2)
            )
            return (
                start
                + f"<div>{self._words(1, 5)}</div>" * has_author
                + body
                + f" {self._link(1)}" * has_reply
                + end
            )

        thread = self._several(make_comment, 1, 10)
        thread = f"<ol>{thread}</ol>" if start == "<li>" else thread
        if self._sometimes(0.15):
            return self._headed(
                "comments discussion replies" if start else "comments replies", thread
            )
        return self._part(
            "comments",
            self._any(self._heading, odds=0.6) + thread + self._any(self._form),
            styles,
        )

    def _sentences(self):
        words = (
            self._words(1, 12, "M")
            if self._sometimes(0.15)
            else self._words(12, 250, "M")
        )
        return f"{words} {self._link(6, 'M')}" if self._sometimes(0.2) else words

    def _block(self, template):
        def make_items(tag):
            return self._several(
                lambda: f"<{tag}>{self._words(1, 20, 'M')}</{tag}>", 2, 5
            )

        if self._sometimes(0.72):
            return template.format(self._sentences())
        hinted_styles = ["semantic", "named"]
        factories = [
            *[lambda: self._heading("M")] * 3,
            self._topic,
            lambda: self._topic(
                self._several(lambda: template.format(self._sentences()), 1, 4)
            ),
            *[lambda: f"<p>{self._link(25, 'M')}</p>"] * 2,
            lambda: f"<ul>{make_items('li')}</ul>",
            lambda: f"<table><tr>{make_items('td')}</tr><tr>{make_items('td')}</tr></table>",
            lambda: f"<blockquote>{template.format(self._sentences())}</blockquote>",
            lambda: f"<pre>{self._sentences()}</pre>",
            lambda: f"<figure><img><figcaption>{self._words(2, 20, 'M')}</figcaption></figure>",
            *[
                lambda: self._chance.choice(
                    [self._advert, self._notice, self._extras, self._sidebar]
                )(hinted_styles)
            ]
            * 2,
        ]
        return self._chance.choice(factories)()

    def _blocks(self):
        template = self._chance.choice(_PARAGRAPH_TEMPLATES)

        def make_blocks(max_blocks):
            return template.format(self._sentences()) + "".join(
                self._block(template) for _ in range(self._between(1, max_blocks) - 1)
            )

        if self._sometimes(0.85):
            return make_blocks(25)
        tags = self._look("section")
        return self._several(
            lambda: (
                self._any(lambda: self._heading("M"), odds=0.6) + make_blocks(5)
            ).join(tags),
            2,
            5,
        )

    def _article(self):
        hinted_styles = ["semantic", "named"]
        lead = self._chance.choice(
            [f"<h1>{self._words(1, 14, 'M')}</h1>"] * 6 + [self._heading("M"), ""]
        )
        lead += self._any(lambda: self._extras(hinted_styles), odds=0.2)
        lead = self._part("lead", lead) if self._sometimes(0.15) else lead
        body = (
            self._part("body", self._blocks())
            if self._sometimes(0.25)
            else self._blocks()
        )
        trailing_factories = [
            lambda: self._extras(hinted_styles),
            *[lambda: self._comments(hinted_styles)] * 2,
            self._form,
        ]
        body += self._any(
            *trailing_factories,
            lambda: self._part("footer", self._blurb(2, 20), hinted_styles),
            odds=0.08,
        )
        if self._sometimes(0.08):
            return lead + body
        if self._sometimes(0.05):
            tags = self._look("body", ["named"])
            return (
                (lead + self._blocks()).join(tags)
                + self._advert(hinted_styles)
                + body.join(tags)
            )
        return (
            lead + self._part("article", body)
            if self._sometimes(0.08)
            else self._part("article", lead + body)
        )
