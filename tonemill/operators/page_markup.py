"""HTML parsing that extracts the product ID and reviews from a single product page."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# HTML attribute values that identify the product ID, review blocks and review fields.
PRODUCT_INPUT = "ASIN"
BLOCK_CLASSES = "review aok-relative"
NAME_CLASS = "a-profile-name"
DATE_CLASS = "review-date"
BODY_CLASSES = "a-expander-content reviewText review-text-content a-expander-partial-collapse-content"
TITLE_HOOK = "review-title"

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Matches any non-text token: a script or style element with its content, a tag, a comment or a declaration.
# Tokens may be truncated at the end of the input, so a match never fails once it has started.
_MARKUP = re.compile(
    rf"""<(?: (?P<raw>script|style)(?=[\s/>]) {_ATTRIBUTES} >.*?(?:</(?P=raw)\s*>|\Z)
            | (?P<tag>/?[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES}) (?P<end>/?>|\Z)
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's integer digit limit. Any code point that long is invalid.
        return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


def _attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def find_product_id(html: str | None) -> str:
    """Return the page's product ID, or an empty string if it has none. Scanning stops at the first match."""
    for token in _MARKUP.finditer(html or ""):
        if token["end"] and token["tag"].lower() == "input":
            attributes = _attributes(token["attributes"])
            if attributes.get("id") == attributes.get("name") == PRODUCT_INPUT:
                return attributes.get("value", "")
    return ""


class _ParsedPage:
    """A tokenized HTML page. Each element is a range of token positions from its start tag up to its end."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        stride = _MARKUP.groups + 1
        tags, self._attributes, terminators, self._text_after = (
            parts[i::stride] for i in range(2, stride + 1)
        )
        self.whole = range(-1, len(tags))
        self._ends = [len(tags)] * len(tags)
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parsed: dict[str, dict[str, str]] = {}

        open_elements, open_counts = [], defaultdict(int)
        for position, (tag, terminator) in enumerate(zip(tags, terminators)):
            if not terminator:
                continue
            tag = tag.lower()
            if tag[0] == "/":
                # An end tag closes the innermost matching element and any unclosed descendants.
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts[name]:
                    closed_tag, start = open_elements.pop()
                    self._ends[start] = position
                    open_counts[closed_tag] -= 1
                continue
            self._places[tag].append(position)
            if terminator == "/>" or tag in VOID_TAGS:
                self._ends[position] = position
            else:
                open_elements.append((tag, position))
                open_counts[tag] += 1

    def find(
        self, parent: range, tag: str, attribute: str = "", value: str = ""
    ) -> Iterator[range]:
        """Yield matching descendants. A single class matches by membership; multiple must equal the full class list."""
        positions = self._places[tag]
        for position in positions[
            bisect_left(positions, parent.start + 1) : bisect_left(
                positions, parent.stop
            )
        ]:
            if not attribute or self._has(self._attributes[position], attribute, value):
                yield range(position, self._ends[position])

    def _has(self, raw_attributes: str, attribute: str, value: str) -> bool:
        if raw_attributes not in self._parsed:
            self._parsed[raw_attributes] = _attributes(raw_attributes)
        actual = self._parsed[raw_attributes].get(attribute, "")
        if attribute != "class":
            return actual == value
        classes = actual.split()
        return value in classes or value == " ".join(classes)

    def text_nodes(self, element: range) -> list[str]:
        return [
            _unescape_html(text)
            for text in self._text_after[element.start : element.stop]
        ]


def _review(page: _ParsedPage, block: range) -> dict[str, str | None] | None:
    """Extract the fields of a review block. Return None if its body or title exists but contains no ``span``."""

    def get_first_text(elements: Iterator[range]) -> str | None:
        return next(
            ("".join(map(str.strip, page.text_nodes(element))) for element in elements),
            None,
        )

    body = next(page.find(block, "div", "class", BODY_CLASSES), None)
    title = next(page.find(block, "a", "data-hook", TITLE_HOOK), None)
    text = None if body is None else get_first_text(page.find(body, "span"))
    title_spans = None if title is None else list(page.find(title, "span"))
    if (body is not None and text is None) or title_spans == []:
        return None
    return {
        "customer_name": get_first_text(page.find(block, "span", "class", NAME_CLASS)),
        "review_date": get_first_text(page.find(block, "span", "class", DATE_CLASS)),
        "review_title": (
            "".join(page.text_nodes(title_spans[-1])).strip() if title_spans else None
        ),
        "review_text": text,
    }


def find_reviews(html: str | None) -> dict:
    """Return the page's ``asin``, its ``block_count`` and the ``reviews`` preceding the first malformed block."""
    page = _ParsedPage(html or "")
    blocks = list(page.find(page.whole, "li", "class", BLOCK_CLASSES))
    reviews = []
    for block in blocks:
        if (review := _review(page, block)) is None:
            break
        reviews.append(review)
    return {
        "asin": find_product_id(html),
        "block_count": len(blocks),
        "reviews": reviews,
    }
