"""Lenient parsing of possibly malformed HTML into flattened trees of block elements with text runs as leaves."""

import re
from collections import defaultdict
from html import unescape

import numpy as np

# Node kinds and their block-level tags. All other elements are inline.
TAGS_BY_KIND = {
    "text": "",
    "paragraph": "blockquote caption dd dt figcaption p pre summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li",
    "list": "dl figure hgroup ol ul",
    "table": "table tbody tfoot thead tr",
    "box": "center details div section td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "address footer",
    "aside": "aside dialog menu nav search",
    "form": "fieldset form",
}
# Hints about an element's purpose, and the class, id or role keywords that indicate each one.
WORDS_BY_HINT = {
    "content": "article blog body content entry hentry main markdown post prose story text",
    "header": "head header hd logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ft imprint legal",
    "aside": "aside breadcrumb breadcrumbs complementary crumbs links menu menubar nav navbar navigation pager "
    "pagination popular rail recommended related side sidebar tags teaser toc toolbar trending widget widgets",
    "notice": "ad ads adsbygoogle adslot advert advertisement advertising adverts alert banner byline consent cookie "
    "cookies dialog disclaimer gdpr login meta modal newsletter notice notification overlay paywall popup promo "
    "promoted promotion search share sharing signup skip social sponsor sponsored subscribe",
    "comments": "comment commentlist comments disqus replies reply respond",
    "reactions": "discussion feedback responses",
}
# Words that accompany a hint in an id and describe the element's position or container rather than its topic.
_LAYOUT_WORDS = set(
    "area articles bar block box col column container inner left list page panel posts right section site stories "
    "thread wrap wrapper".split()
)
# In order: void elements, raw text elements (content is not markup), elements whose text is skipped, form controls.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist label object option select svg template video".split()
)
_CONTROL_TAGS = set("button input select textarea".split())
_IGNORED_TAGS = {"html", "head", "body"}
# Optional end tags: start tag -> (open tags it implicitly closes, scope tags that prevent this if opened since).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

KIND_IDS = {kind: index for index, kind in enumerate(TAGS_BY_KIND)}
HINT_FLAGS = {hint: 1 << bit for bit, hint in enumerate(WORDS_BY_HINT)}
_TAG_TO_KIND = {
    tag: KIND_IDS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINT_FLAGS[hint]
    for hint, words in WORDS_BY_HINT.items()
    for word in words.split()
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id|role|itemprop|hidden|style", re.I)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifiers such as has-sidebar or category-social describe an element's context or topic, not its purpose.
_MODIFIER_PATTERN = re.compile(
    r"(?:\b|_)(?:category|has|no|tag|with|without)[-_]\S*", re.I
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

NODE_FIELDS = (
    "parent",
    "end",
    "depth",
    "kind",
    "hints",
    "look",
    "chars",
    "link_chars",
    "controls",
)
_END, _DEPTH, _KIND, _CONTROL_COUNT = map(
    NODE_FIELDS.index, ("end", "depth", "kind", "controls")
)


def _split_names(names):
    return [word.lower() for word in _NAME_PART_PATTERN.findall(names)]


def _parse_hints(names):
    return (
        sum(
            {
                _WORD_TO_HINT.get(word, 0)
                for word in _split_names(_MODIFIER_PATTERN.sub("", names))
            }
        )
        if names
        else 0
    )


def _parse_attributes(attributes):
    """Return an element's hint flags (from class, role and itemprop), id, first class and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return 0, "", "", False
    parsed = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = _parse_hints(
        " ".join(parsed.get(name, "") for name in ("class", "role", "itemprop"))
    )
    hidden = (
        "hidden" in parsed
        or parsed.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(parsed.get("style", ""))
    )
    return (
        hints,
        parsed.get("id", ""),
        parsed.get("class", "").partition(" ")[0],
        bool(hidden),
    )


class DomForest:
    """The nodes of multiple pages in document order, so the subtree of node i is the range from i to end[i].

    `look` is a signature shared by nodes with the same tag and first class; it is odd if they have a class. `texts`
    holds the whitespace-normalized content of each text node.

    An id often names a topic (e.g. related-work). Its hints are therefore stored separately, in `doubtful_hints`, if it
    contains words that also occur in articles, belongs to a heading, or is a slug of the element's own heading
    (`is_slug`).
    """

    def __init__(self, pages):
        self.texts = {}
        self.roots = []
        self._nodes = []
        self._looks = {}
        self._hinting_ids = {}
        for html in pages:
            self._read(html or "")
        self.columns = dict(
            zip(
                NODE_FIELDS,
                np.array(self._nodes, np.int64).reshape(-1, len(NODE_FIELDS)).T,
            )
        )
        self._weigh_ids()

    def _weigh_ids(self):
        columns = self.columns
        text_nodes = np.array([*self.texts, len(self._nodes)])
        columns["doubtful_hints"], columns["is_slug"] = np.zeros(
            (2, len(self._nodes)), np.int64
        )
        is_heading = np.isin(columns["kind"], (KIND_IDS["title"], KIND_IDS["heading"]))
        for node, element_id in self._hinting_ids.items():
            first_text = text_nodes[np.searchsorted(text_nodes, node)]
            has_heading = (
                first_text < columns["end"][node]
                and is_heading[columns["parent"][first_text]]
            )
            columns["is_slug"][node] = has_heading and _split_names(
                self.texts[first_text]
            ) == _split_names(element_id)
            is_topical = any(
                word not in _WORD_TO_HINT and word not in _LAYOUT_WORDS
                for word in _split_names(element_id)
            )
            is_topical |= _parse_hints(element_id) == HINT_FLAGS["reactions"]
            is_ambiguous = is_topical or is_heading[node] or columns["is_slug"][node]
            columns["doubtful_hints" if is_ambiguous else "hints"][
                node
            ] |= _parse_hints(element_id)

    def _read(self, html):
        root = len(self._nodes)
        self.roots.append(root)
        self._nodes.append([root, 0, 0, KIND_IDS["box"], 0, 0, 0, 0, 0])
        # Stack of open elements: (tag, node that receives its text, whether inside a link, whether text is skipped).
        self._open, self._places = [("", root, False, False)], defaultdict(lambda: [0])
        self._run, self._link_chars, pos = [], 0, int(html.startswith("\ufeff"))
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            (is_end_tag, tag, attributes), pos = match.groups(), match.end()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in _CONTROL_TAGS and not is_end_tag:
                self._nodes[self._open[-1][1]][_CONTROL_COUNT] += 1
            if tag in _VOID_TAGS:
                self._run.append(" " if tag in ("br", "hr") else "")
            elif is_end_tag:
                self._close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._add_text(html[pos:])
        self._close_from(1)
        self._end_run()
        self._nodes[root][_END] = len(self._nodes)

    def _add_text(self, text):
        _, _, in_link, skip_text = self._open[-1]
        if not skip_text:
            self._run.append(_unescape(text) if "&" in text else text)
            self._link_chars += len(text) * in_link

    def _end_run(self):
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.texts[len(self._nodes)] = text
                self._add_node(
                    KIND_IDS["text"], 0, 0, len(text), min(self._link_chars, len(text))
                )
            self._run, self._link_chars = [], 0

    def _add_node(self, kind, hints, signature, chars=0, link_chars=0):
        node, parent = len(self._nodes), self._open[-1][1]
        self._nodes.append(
            [
                parent,
                node + 1,
                self._nodes[parent][_DEPTH] + 1,
                kind,
                hints,
                signature,
                chars,
                link_chars,
                0,
            ]
        )
        return node

    def _start(self, tag, attributes):
        hints, element_id, first_class, hidden = _parse_attributes(attributes)
        if kind := _TAG_TO_KIND.get(tag):
            self._end_run()
            self._close("p")
            if tag in _IMPLIED_END_TAGS:
                close_index, scope_index = (
                    max(self._places[name][-1] for name in names)
                    for names in _IMPLIED_END_TAGS[tag]
                )
                if close_index > scope_index:
                    self._close_from(close_index)
        elif attributes.endswith("/") and tag != "a":
            return
        elif (
            hints | _parse_hints(element_id) > HINT_FLAGS["content"]
            and self._is_between_blocks()
        ):
            self._end_run()
            kind = KIND_IDS["paragraph"]
        _, node, in_link, skip_text = self._open[-1]
        skip_text = skip_text or hidden or tag in _NON_CONTENT_TAGS
        if kind and not skip_text:
            signature = self._looks.setdefault(
                (tag, first_class), 2 * len(self._looks) + 2 + bool(first_class)
            )
            node = self._add_node(kind, hints, signature)
            if _parse_hints(element_id):
                self._hinting_ids[node] = element_id
        self._places[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                node,
                in_link or (tag == "a" and "href" in attributes.lower()),
                skip_text,
            )
        )

    def _is_between_blocks(self):
        """Return whether an inline element at this position, such as an ad in a span, acts as a standalone block."""
        return self._nodes[self._open[-1][1]][_KIND] > KIND_IDS["table"] and not any(
            map(str.strip, reversed(self._run))
        )

    def _close(self, tag):
        if stack_index := self._places[tag][-1]:
            self._close_from(stack_index)
        elif tag in _TAG_TO_KIND:
            self._end_run()

    def _close_from(self, stack_index):
        while len(self._open) > stack_index:
            tag, node, _, _ = self._open[-1]
            if node != self._open[-2][1]:
                self._end_run()
                self._nodes[node][_END] = len(self._nodes)
            self._open.pop()
            self._places[tag].pop()


def _unescape(text):
    try:
        return unescape(text)
    except ValueError:
        # Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
