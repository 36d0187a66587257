"""Parse an HTML page into text blocks within scored containers. Tolerates malformed markup and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by how the parser handles them.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table th "
    "tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noframes noscript script style textarea title".split()
)
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

_TOKEN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as ``has-sidebar`` or ``tag-social`` describe related content, not the element's own role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# The parts of a class name that vary from page to page: numbers, and generated names with three digits or more.
_NUMBERED = re.compile(
    r"(?<![a-z0-9])(?:[0-9]++(?![a-z])|(?:[a-z]*+[0-9]){3}[a-z0-9]*)"
)

# Fraction of a child's weight added to its parent, so the parent only wins when the text spans several children.
_SCORE_PROPAGATION_FACTOR = 0.6
_TAG_BONUS = {"article": 2.5, "main": 1.3}
_NAME_BONUS = 1.3
_TITLE_BONUS = 1.5
_BOILERPLATE_PENALTY = 0.02


@dataclass(slots=True, eq=False)
class Container:
    """A candidate main-content element. ``step`` is its tag and classes, with numeric parts normalized."""

    parent: Container | None
    step: str
    classes: str = ""
    bonus: float = 1.0
    is_furniture: bool = False
    depth: int = 0
    suspect: bool = False
    titled: bool = False
    has_prose: bool = False
    # ``weight`` covers all text in the subtree; ``own_prose`` covers only this container's paragraphs, lists, etc.
    weight: float = 0.0
    own_prose: float = 0.0

    @property
    def score(self) -> float:
        bonus = self.bonus * (_TITLE_BONUS if self.titled and self.own_prose else 1)
        return self.weight * bonus * (_BOILERPLATE_PENALTY if self.suspect else 1)

    @property
    def is_insert(self) -> bool:
        """Whether to omit this from its parent's text: boilerplate, links, or a small non-prose div with a class."""
        is_non_prose_div = (
            self.step.startswith("div.")
            and not self.has_prose
            and self.weight < self.parent.own_prose
        )
        return self.is_furniture or self.weight < 0 or is_non_prose_div

    @property
    def path(self) -> str:
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return " ".join(reversed(steps))


class TextBlock(NamedTuple):
    container: Container
    text: str
    is_title: bool


@dataclass(slots=True)
class _OpenElement:
    tag: str
    container: Container
    muted: bool = False
    in_link: bool = False
    in_article_header: bool = False
    in_prose: bool = False


@dataclass
class Page:
    """A parsed page: its containers in document order, and each text block with its enclosing container."""

    containers: list[Container] = field(
        default_factory=lambda: [Container(None, "body")]
    )
    blocks: list[TextBlock] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> Page:
        page = _Parser(cls()).read(html)
        for container in reversed(page.containers[1:]):
            if not container.is_furniture:
                container.parent.weight += _SCORE_PROPAGATION_FACTOR * container.weight
                container.parent.has_prose |= container.has_prose
        return page

    def best(self) -> Container | None:
        """Return the highest-scoring container (the first on a tie), or None if there is only boilerplate and links."""
        candidates = (
            node
            for node in self.containers
            if node.weight > 0 and not node.is_furniture
        )
        return max(candidates, key=lambda node: node.score, default=None)

    def at(self, path: str) -> list[Container]:
        """Return the highest-scoring container at a normalized path, plus siblings with the same tag and classes.

        Siblings are not included for a ``div`` or ``td`` without classes.
        """
        steps, on_path = path.split(" "), {None}
        for node in self.containers:
            if (
                node.parent in on_path
                and node.depth < len(steps)
                and node.step == steps[node.depth]
            ):
                on_path.add(node)
        path_matches = (
            node
            for node in self.containers
            if node in on_path and node.depth == len(steps) - 1
        )
        candidates = [node for node in path_matches if not node.is_furniture]
        best = max(candidates, key=lambda node: node.score, default=None)
        if best is None or best.step in ("div", "td"):
            return [best] if best else []
        return [
            node
            for node in candidates
            if (node.parent, node.classes) == (best.parent, best.classes)
        ]

    def text_of(self, roots: list[Container]) -> str:
        """Return the text under ``roots``, one block per line, skipping descendants flagged by ``is_insert``.

        If the selection has no title, a title block immediately before it is included.
        """
        included = set(roots)
        for node in self.containers:
            if node.parent in included and not node.is_insert:
                included.add(node)
        indices = [
            index
            for index, block in enumerate(self.blocks)
            if block.container in included
        ]
        if (
            indices
            and indices[0]
            and not any(node.titled for node in included)
            and self.blocks[indices[0] - 1].is_title
        ):
            indices.insert(0, indices[0] - 1)
        return "\n".join(" ".join(self.blocks[index].text.split()) for index in indices)


class _Parser:
    def __init__(self, page: Page):
        self._page = page
        self._stack = [_OpenElement("", page.containers[0])]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def read(self, html: str) -> Page:
        position = 0
        while token := _TOKEN.search(html, position):
            self._text(html[position : token.start()])
            position = token.end()
            tag = (token[2] or "").lower()
            if token[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not token[3].endswith("/"):
                closing_tag = re.compile(rf"</{tag}[\s/>]", re.I).search(html, position)
                position = closing_tag.start() if closing_tag else len(html)
            elif tag:
                self._start(tag, token[3])
        self._text(html[position:])
        self._end_block()
        return self._page

    def _text(self, text: str) -> None:
        top = self._stack[-1]
        if text and not top.muted and not top.in_article_header:
            self._pieces.append(unescape(text))
            self._linked += len(self._pieces[-1].strip()) if top.in_link else 0

    def _end_block(self) -> None:
        if text := "".join(self._pieces).strip():
            top = self._stack[-1]
            is_title = self._n_open["h1"] > 0
            # Prose adds weight. Link-heavy blocks subtract it, and are dropped as navigation at the root level.
            container = top.container
            weight = len(text) - 1.25 * self._linked
            if weight > 0 or container.parent:
                self._page.blocks.append(
                    TextBlock(container, text, is_title and weight > 0)
                )
                container.weight += weight
                container.own_prose += weight if top.in_prose and not is_title else 0
                container.has_prose |= top.in_prose
                container.titled |= is_title
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._end_block()
        elif tag == "a":
            self._end("a")
        elif tag in _BLOCK_TAGS:
            self._end("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, _HEADING_TAGS):
                self._end(self._stack[-1].tag)
        if tag not in _UNTRACKED_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not raw_attributes.endswith("/")
        ):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            self._stack.append(self._opened(tag, attributes))
            self._n_open[tag] += 1

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        outer = self._stack[-1]
        classes = attributes.get("class", "")
        name_tokens = _extract_name_tokens(tag, attributes)
        boilerplate_hints = name_tokens & _BOILERPLATE_KEYWORDS
        # Within an article's own header, only the headings count as content.
        in_article = self._n_open["article"] > 0 or outer.container.bonus > 1
        is_article_header = (
            in_article
            and boilerplate_hints <= {"header"}
            and (tag == "header" or bool(boilerplate_hints))
        )
        skip_text = (
            outer.muted
            or _is_hidden(attributes)
            or (tag in _BOILERPLATE_TAGS and not is_article_header)
        )
        is_boilerplate = (
            bool(boilerplate_hints) or tag == "form"
        ) and not is_article_header
        in_header = (
            outer.in_article_header or is_article_header
        ) and tag not in _HEADING_TAGS
        element = _OpenElement(
            tag,
            outer.container,
            skip_text,
            outer.in_link or (tag == "a" and "href" in attributes),
            in_header,
        )
        element.in_prose = tag == "td" or (
            tag not in _CONTAINER_TAGS and (outer.in_prose or tag in _BLOCK_TAGS)
        )
        if tag not in _CONTAINER_TAGS or is_article_header:
            element.muted |= is_boilerplate
        elif not skip_text:
            # Whole pages are sometimes wrapped in a form or a misleading class, so descendants remain candidates.
            parent = outer.container
            step = ".".join(
                [tag, *sorted(set(_NUMBERED.sub("#", classes.lower()).split()))]
            )
            bonus = _TAG_BONUS.get(tag) or (
                _NAME_BONUS if name_tokens & _CONTENT_KEYWORDS else 1.0
            )
            in_boilerplate = parent.suspect or parent.is_furniture
            element.container = Container(
                parent,
                step,
                classes,
                bonus,
                is_boilerplate,
                parent.depth + 1,
                in_boilerplate,
            )
            self._page.containers.append(element.container)
        return element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif self._stack[-1].tag in _BLOCK_TAGS and tag not in _BOILERPLATE_TAGS:
            # An unmatched inline end tag does not close the enclosing block.
            self._stack[-1].in_link &= tag != "a"
            return
        if self._n_open[tag]:
            while (closed_tag := self._stack.pop().tag) != tag:
                self._n_open[closed_tag] -= 1
            self._n_open[tag] -= 1


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercase tokens in an element's class, role, itemprop and id attributes.

    Heading ids and slug-like section ids are skipped because they are often generated from the title.
    """
    skip_id = tag in _HEADING_TAGS or (
        tag == "section" and attributes.get("id", "").count("-") > 1
    )
    values = (
        attributes.get(name, "")
        for name in ("class", "role", "itemprop", *([] if skip_id else ["id"]))
    )
    return (
        {
            word.lower()
            for word in _NAME_WORD.findall(_QUALIFIER.sub("", " ".join(values)))
        }
        if attributes
        else set()
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN.search(attributes.get("style", "")) is not None
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
