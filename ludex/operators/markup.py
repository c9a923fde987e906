"""Single-pass HTML scanner that extracts fields from a page without building a DOM tree.

This module runs on executors and imports only the standard library.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from html import unescape
from html.entities import html5
from typing import NamedTuple

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style", "xmp", "iframe", "noembed", "noframes")
_ESCAPABLE_TEXT_TAGS = ("title", "textarea")
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_TAGS = _TABLE_SECTION_TAGS | {"table", "caption", "tr", "td", "th"}
_SCOPE_TAGS = set("applet caption marquee object table td template th".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_SPECIAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_TAGS | {"button", "select"}
_FOREIGN_TAGS = ("svg", "math")
# Implicitly closed formatting elements reopen at text or any start tag except these, but never between table cells.
_NO_FORMATTING_REOPEN_TAGS = (
    _BLOCK_TAGS
    | _TABLE_TAGS
    | {*_RAW_TEXT_TAGS, *_ESCAPABLE_TEXT_TAGS, *"base body head html link meta".split()}
)
_TABLE_CONTAINER_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
# Limits from the HTML standard: identical elements to reopen, and blocks that a formatting end tag can cross.
_MAX_EQUAL_RESUMED, _MAX_PASSED_BLOCKS = 3, 7

# Maps a tag to (open elements it closes, scope boundaries that stop the search for them).
_CLOSED_BY_START_TAG = {
    "li": ({"li"}, _SPECIAL_TAGS - {"address", "div", "p"}),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _SPECIAL_TAGS - {"address", "div", "p"})
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS, {"table"})),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SPECIAL_TAGS | _FORMATTING_TAGS)),
    **{name: ({name}, _SCOPE_TAGS) for name in ("a", "button", "option")},
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
}
_CLOSED_BY_END_TAG = {
    **{name: ({name}, _SCOPE_TAGS) for name in _SPECIAL_TAGS | _FORMATTING_TAGS},
    **{name: ({name}, {"table"}) for name in _TABLE_TAGS},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    **dict.fromkeys(("body", "html"), (set(), _SPECIAL_TAGS)),
    "p": ({"p"}, _SCOPE_TAGS | {"button"}),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TEXT_ONLY_TAGS = _RAW_TEXT_TAGS + _ESCAPABLE_TEXT_TAGS
_TEXT_ONLY_PATTERN = "(?=[{}])(?:{})".format(
    "".join(name[0] for name in _TEXT_ONLY_TAGS),
    "|".join(
        rf"{name}(?=[\s/>]){_TAG_BODY_PATTERN}>.*?(?=</{name}[\s/>]|\Z)"
        for name in _TEXT_ONLY_TAGS
    ),
)
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\Z))"
# Matches any non-text token. Text-only elements include their content; a truncated tag extends to the end of input.
_MARKUP_PATTERN = rf"<(?:/[a-z]++>|{_COMMENT_PATTERN}|{_TEXT_ONLY_PATTERN}|/?[a-z]{_TAG_BODY_PATTERN}>?|[!?/][^>]*+>?)"
_MARKUP_AND_TEXT_RE = re.compile(
    rf"(?ais)({_MARKUP_PATTERN})((?:[^<]++|<(?![a-z!?/]))*+)"
)
_TAG_RE = re.compile(rf"(?ais)<(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>(.*)")
_ATTRIBUTE_RE = re.compile(
    r"""(?a)([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ENTITY_RE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")
_LONG_CHARREF_RE = re.compile("&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")
_SELECTOR_STEP_RE = re.compile(r"([\w-]+|\*)?((?:[.#][\w-]+)*)")
_TAG_CACHE_ENTRIES = 20_000
_TAG_CACHE_LENGTH = 500
# Eager tokenization is faster, but the token list uses many times more memory than the page text.
_MAX_EAGER_TOKENIZE_LENGTH = 50_000


class Field(NamedTuple):
    """A value to extract from elements that match ``selector`` and have no ancestor matching ``outside``.

    Supports CSS tag, ``.class``, ``#id`` and descendant selectors. ``take`` is ``own_text``
    (direct child text nodes), ``leading_text`` (the first of those per element), ``all_text``
    (all descendant text nodes) or ``@name`` (an attribute).
    """

    selector: str
    take: str = "own_text"
    outside: str | None = None


class _Frame(NamedTuple):
    """Matching state inherited by an open element's children. Sets of selector steps are stored as bitmasks."""

    ready: int  # steps whose preceding steps have been matched by this element or its ancestors
    matched: int  # steps matched by this element or an ancestor
    record: list | None  # the page or row record being populated
    deep: tuple = ()  # output lists that collect all descendant text
    direct: (
        tuple
    ) = ()  # output lists that collect direct child text, including those in ``deep``


class _Tag(NamedTuple):
    name: str | None
    opens: bool = False
    implied_ends: Sequence[tuple[set, set]] = ()
    fits: int = (
        0  # bitmask of the selector steps this element matches, ignoring its ancestors
    )
    attributes: dict[str, str] | None = None
    content: str = ""  # set for text-only elements
    has_slash: bool = False  # whether the tag uses self-closing syntax (``<name/>``)


class _OpenElementStack:
    """Stack of the currently open elements and their frames, outermost first."""

    def __init__(self, root: _Frame, enter: Callable[..., _Frame]):
        self.tags = [_Tag("")]
        self.frames = [root]
        self._enter = enter
        # Positions in ``tags`` indexed by tag name, to avoid linear scans of the stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        # Formatting elements that were closed implicitly rather than by their own end tag.
        self.interrupted: list[_Tag] = []

    def push(self, tag: _Tag, frame: _Frame) -> None:
        self.depths[tag.name].append(len(self.tags))
        self.tags.append(tag)
        self.frames.append(frame)

    def resume_formatting(self) -> None:
        if self.tags[-1].name not in _TABLE_CONTAINER_TAGS:
            for tag in self.interrupted:
                self.push(tag, self._enter(self.frames[-1], tag.fits, tag.attributes))
            self.interrupted.clear()

    def end(self, targets: set, boundaries: set) -> None:
        """Close the innermost target and its descendants, unless one of ``boundaries`` is nested inside it."""
        for index in reversed(range(len(self.interrupted))):
            if self.interrupted[index].name in targets:
                del self.interrupted[index]
                return
        depth = self._innermost(targets)
        if (
            not depth
            or depth < len(self.tags) - 1
            and self._innermost(boundaries) > depth
        ):
            return
        name = self.tags[depth].name
        if (
            name in _FORMATTING_TAGS
            and self._count_blocks(inside=depth) > _MAX_PASSED_BLOCKS
        ):
            return
        closed = list(
            zip(self.tags[depth:], self.frames[depth:], self.frames[depth - 1 :])
        )
        del self.tags[depth:], self.frames[depth:]
        for tag, _, _ in closed:
            self.depths[tag.name].pop()
        pending, self.interrupted[:] = self.interrupted[:], []
        for tag, frame, parent in closed[1:]:
            if (
                tag.name in _FORMATTING_TAGS
                and self.interrupted.count(tag) < _MAX_EQUAL_RESUMED
            ):
                self.interrupted.append(tag)
            elif tag.name in _SPECIAL_TAGS and name in _FORMATTING_TAGS:
                # The block stays open, but its remaining content falls outside the closed formatting element.
                self.resume_formatting()
                is_row = frame.record is not parent.record
                self.push(
                    tag,
                    frame if is_row else self._enter(self.frames[-1], tag.fits, None),
                )
        self.interrupted[:] = (
            []
            if name in _SCOPE_TAGS or name in _TABLE_TAGS
            else self.interrupted + pending
        )

    def _innermost(self, names: set) -> int:
        return max(
            [depths[-1] for depths in map(self.depths.get, names) if depths], default=0
        )

    def _count_blocks(self, inside: int) -> int:
        return sum(
            len(depths) - bisect(depths, inside)
            for depths in map(self.depths.get, _SPECIAL_TAGS)
            if depths
        )


class PageScanner:
    """Collects the values of ``fields`` for a whole page, or for each element that matches ``rows``."""

    def __init__(self, fields: Sequence[Field], rows: str | None = None):
        self._steps, self._tags, self._fields = [], {}, []
        self._field_starts = self._field_ends = 0
        for index, field in enumerate(fields):
            if field.take not in (
                "own_text",
                "leading_text",
                "all_text",
            ) and not field.take.startswith("@"):
                raise ValueError(f"Unknown kind of value: {field.take!r}")
            (start, end), (outside_start, outside_end) = self._add(
                field.selector
            ), self._add(field.outside)
            self._field_starts |= start | outside_start
            self._field_ends |= end
            self._fields.append((index, end, outside_end, field.take))
        self._row_start, self._row_end = self._add(rows)

    def _add(self, selector: str | None) -> tuple[int, int]:
        """Register a selector's steps and return the bitmasks of its first and last steps."""
        if selector is None:
            return 0, 0
        steps = [_SELECTOR_STEP_RE.fullmatch(step) for step in selector.split()]
        if not steps or not all(steps):
            raise ValueError(f"Unsupported selector: {selector!r}")
        first_bit = len(self._steps)
        self._steps += [
            ((step[1] or "*").lower(), set(re.findall(r"[.#][\w-]+", step[2])))
            for step in steps
        ]
        return 1 << first_bit, 1 << (len(self._steps) - 1)

    def scan(self, html: str) -> list[list[list[str]]]:
        """Return one record per page or row, containing each field's values in document order."""
        records = [] if self._row_end else [[[] for _ in self._fields]]
        enter = partial(self._enter, records)
        stack = _OpenElementStack(
            _Frame(
                self._row_start or self._field_starts,
                0,
                records[0] if records else None,
            ),
            enter,
        )
        tags = stack.tags
        frames = stack.frames
        depths = stack.depths
        interrupted = stack.interrupted
        get_cached_tag = self._tags.get
        for markup, text in _tokenize(html):
            tag = get_cached_tag(markup) or self._read_tag(markup)
            (
                name,
                is_start_tag,
                implied_ends,
                step_mask,
                attributes,
                content,
                self_closing,
            ) = tag
            if is_start_tag:
                for targets, boundaries in implied_ends:
                    if interrupted or any(map(depths.get, targets)):
                        stack.end(targets, boundaries)
                if interrupted and name not in _NO_FORMATTING_REOPEN_TAGS:
                    stack.resume_formatting()
                frame = frames[-1]
                if step_mask & frame.ready or frame.direct is not frame.deep:
                    frame = enter(frame, step_mask, attributes)
                if name not in _VOID_TAGS and not (
                    self_closing
                    and (name in _FOREIGN_TAGS or any(map(depths.get, _FOREIGN_TAGS)))
                ):
                    stack.push(tag, frame)
            elif name == tags[-1].name and not interrupted:
                del tags[-1], frames[-1], depths[name][-1]
            elif name:
                stack.end(*_CLOSED_BY_END_TAG.get(name, ({name}, _SPECIAL_TAGS)))
            if text or content:
                if interrupted and not content:
                    stack.resume_formatting()
                for values in frames[-1].direct:
                    values.append(content or _decode_entities(text))
        for index, _, _, value_kind in self._fields:
            if value_kind == "leading_text":
                for record in records:
                    record[index] = [texts[0] for texts in record[index] if texts]
        return records

    def _enter(
        self,
        records: list,
        parent: _Frame,
        step_mask: int,
        attributes: dict[str, str] | None,
    ) -> _Frame:
        """Build the frame for an element matching ``step_mask``. ``attributes`` is None when re-entering an element."""
        ready, matched, record, deep_buffers, _ = parent
        if step_mask & ready & self._row_end:
            # Reset field matching for the new row. The row selector was registered last, so it has the highest bits.
            ready = (ready & ~(self._row_start - 1)) | self._field_starts
            matched = 0
            record = [[] for _ in self._fields]
            deep_buffers = ()
            records.append(record)
        new_matches, own_buffers = step_mask & ready, ()
        for index, end, outside_end, value_kind in (
            self._fields if new_matches & self._field_ends else ()
        ):
            if not new_matches & end or matched & outside_end:
                continue
            if value_kind == "own_text":
                own_buffers += (record[index],)
            elif value_kind == "all_text":
                deep_buffers += () if matched & end else (record[index],)
            elif attributes is None:
                continue
            elif value_kind == "leading_text":
                record[index].append([])
                own_buffers += (record[index][-1],)
            elif value_kind[1:] in attributes:
                record[index].append(attributes[value_kind[1:]])
        return _Frame(
            ready | (new_matches << 1),
            matched | new_matches,
            record,
            deep_buffers,
            deep_buffers + own_buffers if own_buffers else deep_buffers,
        )

    def _read_tag(self, markup: str) -> _Tag:
        tag = _Tag(None)
        if tag_match := _TAG_RE.match(markup):
            slash, name, tag_body, content = tag_match.groups()
            name = name.lower()
            steps = [
                (bit, required)
                for bit, (step_tag, required) in enumerate(self._steps)
                if step_tag == name or step_tag == "*"
            ]
            attributes = _parse_attributes(tag_body) if steps else {}
            id_and_classes = {
                f"#{attributes.get('id', '')}",
                *(
                    f".{class_name}"
                    for class_name in attributes.get("class", "").split()
                ),
            }
            step_mask = sum(
                1 << bit for bit, required in steps if required <= id_and_classes
            )
            implied_ends = (
                [_CLOSED_BY_START_TAG[name]] if name in _CLOSED_BY_START_TAG else []
            )
            implied_ends += [_CLOSED_BY_END_TAG["p"]] if name in _BLOCK_TAGS else []
            content = content if name in _RAW_TEXT_TAGS else _decode_entities(content)
            tag = _Tag(
                name,
                not slash,
                implied_ends,
                step_mask,
                attributes,
                content,
                tag_body.endswith("/"),
            )
        # Cache parsed tags, since pages from the same site repeat most of them.
        if len(self._tags) >= _TAG_CACHE_ENTRIES:
            self._tags.clear()
        if len(markup) <= _TAG_CACHE_LENGTH:
            self._tags[markup] = tag
        return tag


def _tokenize(html: str) -> Iterable[tuple[str, str]]:
    """Split a page into (markup, following text) pairs. Long pages are tokenized lazily."""
    if len(html) <= _MAX_EAGER_TOKENIZE_LENGTH:
        return _MARKUP_AND_TEXT_RE.findall(html)
    return map(re.Match.groups, _MARKUP_AND_TEXT_RE.finditer(html))


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate attribute."""
    matches = reversed(_ATTRIBUTE_RE.findall(text))
    return {
        name.lower(): _ENTITY_RE.sub(_decode_attribute_entity, "".join(value))
        for name, *value in matches
    }


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references because ``unescape`` raises on thousands of digits."""
    return unescape(_LONG_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric references and exact entity names, preserving query strings like ``?a=1&copy=2``."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )
