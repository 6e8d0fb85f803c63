"""Extract the main text of web pages using the line-block text density distribution.

Stripping the markup yields one line per text block, with blank lines at the boundaries between layout containers.
The sliding-window sum of line lengths rises sharply where the article starts and drops to zero where it ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import chain, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from parcelshift.llm.batches import map_text_blocks

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML elements by layout role: containers, text blocks within a container, and elements without an end tag.
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section table td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote body br caption dd details dl dt fieldset figcaption figure hr li ol p pre summary th tr "
        "ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())

# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_SITE_HEADERS = (
    {"header"},
    {"site", "header"},
    {"top", "header"},
    {"topbar"},
    {"top", "bar"},
)
# Words that indicate a modifier class such as "has-sidebar", which does not make the element itself boilerplate.
_QUALIFIERS = set("and category has is layout no tag with without".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)

# Browsers flatten markup that nests deeper than this.
_MAX_DEPTH = 512
# Prefer a segment with a title unless another has this many times its text, since comments can outweigh the article.
_TITLE_BOOST = 4
# Trust semantic markup unless its result has no title and a candidate with a title is this many times as long.
_MARKUP_BOOST = 4
# A comments heading must follow this much text within this many lines. Directly after the title it is a byline.
_PROSE_CHARS, _PROSE_LINES = 80, 20
_FURNITURE, _UNMARKED, _MAIN, _ARTICLE = range(4)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    window: int = 2,
    min_density: int = 80,
) -> DataFrame:
    """Add each page's article text as ``text_column``, replacing any column of that name. Requires no shuffle.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. Null, empty and
    textless pages yield an empty string. Pages are never truncated, and duplicate rows are preserved.

    ``window`` is the sliding window size in lines, and therefore the number of blank lines that end a segment.
    ``min_density`` is the window sum, in characters, at which text counts as prose. If a page never reaches it, the
    page's maximum window sum is used instead.
    """
    return pages.withColumn(text_column, main_text(html_column, window, min_density))


def main_text(html: Column | str, window: int = 2, min_density: int = 80) -> Column:
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, window, min_density) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_text_blocks(html, lambda: extract_batch, "string")


def extract_article(html: str, window: int = 2, min_density: int = 80) -> str:
    """Extract the text of the zone that the markup most clearly identifies as the article.

    Markup can be misleading: teasers may be tagged as articles, and a form or "sidebar-wrap" may wrap the whole page.
    If the text has no title, search the other zones and such wrappers for a much longer candidate that has one.
    """
    lines, wrappers = _strip_markup(html)
    candidates = _iter_candidates(lines, window, min_density)
    article = next(candidates, [])
    if not _has_title(article):
        if wrappers:
            candidates = chain(
                candidates,
                _iter_candidates(_strip_markup(html, wrappers)[0], window, min_density),
            )
        min_weight = _MARKUP_BOOST * max(_total_weight(article), min_density)
        article = next(
            (
                other
                for other in candidates
                if _has_title(other) and _total_weight(other) >= min_weight
            ),
            article,
        )
    return "\n".join(line.text for line in article)


def _iter_candidates(
    lines: list[_Line], window: int, min_density: int
) -> Iterator[list[_Line]]:
    zones = sorted({line.zone for line in lines if line.weight}, reverse=True)
    return (_select_content_lines(lines, zone, window, min_density) for zone in zones)


def _has_title(lines: list[_Line]) -> bool:
    return any(line.is_title for line in lines)


def _total_weight(lines: list[_Line]) -> int:
    return sum(line.weight for line in lines)


def _select_content_lines(
    lines: list[_Line], zone: int, window: int, min_density: int
) -> list[_Line]:
    """Return a zone's lines from the first dense or titled segment to the last segment of its main container.

    The main container is that of the highest-scoring segment. Ties go to the first segment.
    """
    weights = np.array([line.weight * (line.zone == zone) for line in lines])
    density = np.convolve(weights, np.ones(window, int))
    boundaries = np.flatnonzero(
        np.diff(density > 0, prepend=False, append=False)
    ).tolist()
    segments = [
        slice(begin, end - window + 1)
        for begin, end in zip(boundaries[::2], boundaries[1::2])
    ]
    threshold = min(min_density, density.max())
    candidates = [
        segment
        for segment in segments
        if density[segment].max() >= threshold or _has_title(lines[segment])
    ]
    best = max(
        candidates,
        key=lambda segment: weights[segment].sum()
        * _TITLE_BOOST ** _has_title(lines[segment]),
    )
    container = lines[best.start + int(weights[best].argmax())].box

    def in_container(segment: slice) -> bool:
        return any(line.box == container for line in lines[segment])

    start = next(filter(in_container, candidates)).start
    stop = next(filter(in_container, reversed(segments))).stop
    selected_lines = (
        line
        for segment in segments
        if start <= segment.start < stop
        for line in lines[segment]
    )
    return [line for line in selected_lines if line.zone == zone]


class _Line(NamedTuple):
    """A text block. ``weight`` is its length (0 for a menu), and ``box`` is its container path in the layout."""

    text: str = ""
    weight: int = 0
    zone: int = _FURNITURE
    box: tuple | None = None
    is_title: bool = False


class _Element(NamedTuple):
    tag: str
    zone: int
    box: tuple
    box_of_own_text: tuple
    in_link: bool = False
    in_title: bool = False
    position: int = -1


def _strip_markup(
    html: str, wrappers: Collection[int] = ()
) -> tuple[list[_Line], set[int]]:
    """Return the page's lines and the positions of elements enclosing any title classified as boilerplate.

    Elements at the positions in ``wrappers`` are exempt from the form and class/id boilerplate rules.
    """
    lines: list[_Line] = []
    dropped_title_ancestors: set[int] = set()
    stack = [_Element("", _UNMARKED, (), ())]
    open_tags: Counter[str] = Counter()
    fragments: list[tuple[str, _Element]] = []

    def add_text(text: str) -> None:
        if stack[-1].zone != _FURNITURE and (fragments or text.strip()):
            fragments.append((_decode_entities(text), stack[-1]))

    def close_tag(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > max(remaining, 0):
            open_tags[stack.pop().tag] -= 1

    offset = 0
    for markup in _MARKUP.finditer(html):
        add_text(html[offset : markup.start()])
        offset = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            _flush_block(fragments, lines)
        if markup["closing"]:
            close_tag(tag)
            if tag in _HEADING_TAGS and _is_comments_heading(lines):
                lines[-1] = _Line(box=lines[-1].box)
                stack[-1] = stack[-1]._replace(zone=_FURNITURE)
        elif tag:
            if tag in _BLOCK_TAGS and tag != "br":
                close_tag("p")
            if tag in _SIBLING_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            is_self_closing = markup["attributes"][-2:] in ("/", " /", '"/', "'/")
            if (
                tag not in _VOID_TAGS
                and not is_self_closing
                and len(stack) < _MAX_DEPTH
            ):
                stack.append(
                    _open_element(
                        tag,
                        markup["attributes"],
                        stack[-1],
                        markup.start(),
                        markup.start() in wrappers,
                    )
                )
                open_tags[tag] += 1
                if tag == "h1" and stack[-1].zone == _FURNITURE:
                    dropped_title_ancestors.update(
                        element.position for element in stack
                    )
    add_text(html[offset:])
    _flush_block(fragments, lines)
    return lines, dropped_title_ancestors


def _is_comments_heading(lines: list[_Line]) -> bool:
    """Return whether the last line, a heading, starts a comment section that follows prose."""
    if not lines or not _COMMENTS_HEADING.fullmatch(lines[-1].text):
        return False
    return (
        _total_weight(
            list(
                takewhile(
                    lambda line: not line.is_title, reversed(lines[-_PROSE_LINES:])
                )
            )
        )
        >= _PROSE_CHARS
    )


def _decode_entities(text: str) -> str:
    """Decode character references, including invalid numeric references that are too long for Python to parse."""
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _open_element(
    tag: str, attribute_text: str, parent: _Element, position: int, is_wrapper: bool
) -> _Element:
    """Build the element for a start tag.

    Sibling containers count as one if they share a class, or have none and hold text directly, like paragraphs.
    """
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    container = parent.box
    text_container = parent.box if tag in _BLOCK_TAGS else parent.box_of_own_text
    if tag in _CONTAINER_TAGS and parent.zone != _ARTICLE:
        css_class = attributes.get("class", "")
        container, text_container = (*container, css_class or position), (
            *container,
            css_class or attributes.get("id", ""),
        )
    in_link = (tag == "a" and "href" in attributes) or parent.in_link
    in_title = tag == "h1" or parent.in_title
    zone = _classify_zone(tag, attributes, parent.zone, is_wrapper)
    return _Element(tag, zone, container, text_container, in_link, in_title, position)


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: int, is_wrapper: bool
) -> int:
    """What an element says about the text in it. The main element overrules a wrapper, such as a page-wide form."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_zone, _MAIN)
    if parent_zone == _FURNITURE or tag in ("html", "body"):
        return parent_zone
    is_boilerplate = (
        (tag in _BOILERPLATE_TAGS and not (is_wrapper and tag == "form"))
        or role in _BOILERPLATE_ROLES
        or (tag, parent_zone) in (("article", _ARTICLE), ("header", _UNMARKED))
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
        or (
            tag in _BLOCK_TAGS
            and tag not in _HEADING_TAGS
            and not is_wrapper
            and _has_boilerplate_name(attributes, parent_zone)
        )
    )
    return (
        _FURNITURE if is_boilerplate else _ARTICLE if tag == "article" else parent_zone
    )


def _has_boilerplate_name(attributes: dict[str, str], parent_zone: int) -> bool:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = set(
            re.split(r"[-_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        )
        if (words & _BOILERPLATE_WORDS and not words & _QUALIFIERS) or (
            parent_zone == _UNMARKED and words in _SITE_HEADERS
        ):
            return True
    return False


def _flush_block(fragments: list[tuple[str, _Element]], lines: list[_Line]) -> None:
    """Flush the buffered fragments as one line, preceded by a blank line per container boundary crossed."""
    if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
        element = fragments[0][1]
        container = element.box if element.zone == _ARTICLE else element.box_of_own_text
        if lines and not lines[-1].is_title:
            lines += [_Line()] * _tree_distance(lines[-1].box, container)
        lines.append(
            _Line(
                text,
                0 if _is_menu(fragments) else len(text),
                element.zone,
                container,
                element.in_title,
            )
        )
    fragments.clear()


def _is_menu(fragments: list[tuple[str, _Element]]) -> bool:
    """Detect a menu by link density: more than two thirds of the block's alphanumeric characters are in links.

    Inside an article element all of them must be in links, and the title is never a menu.
    """
    if not any(element.in_link for _, element in fragments):
        return False
    char_counts = Counter(
        element.in_link
        for fragment, element in fragments
        for _ in filter(str.isalnum, fragment)
    )
    if fragments[0][1].zone == _ARTICLE:
        return char_counts[False] == 0 and not fragments[0][1].in_title
    return char_counts[True] > 2 * char_counts[False]


def _tree_distance(left: tuple, right: tuple) -> int:
    common_depth = next(
        (depth for depth, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return len(left) + len(right) - 2 * common_depth
