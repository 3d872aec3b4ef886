"""Split an HTML page into text blocks and record the block range that each element spans."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element kinds inferred from markup. FURNITURE marks boilerplate such as navigation and ads.
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
INVISIBLE = "invisible"
LINK = "link"

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": _BLOCK_TAGS,
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb"
    " breadcrumbs byline comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related replies"
    " reply search share sharing side sidebar signup social sponsor sponsored subscribe teaser"
    " toolbar topbar widget".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}

_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop"}
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references are not valid code points, and the longest exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass
class Block:
    """Text between two block boundaries, with the fraction of its characters inside links."""

    text: str
    link_density: float
    tag: str


@dataclass
class Element:
    """An HTML element spanning the block indices from `start` to `end` (exclusive)."""

    tag: str
    kind: str | None
    start: int
    end: int = 0


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks in document order and its non-empty block-level elements in post-order.

    Malformed markup is handled as in a browser: unclosed elements end with their parent, and
    unmatched end tags are ignored.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_blocks = ["html"]
        self._open_tags: Counter[str] = Counter()
        self._open_kinds: Counter[str | None] = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
                self.handle_endtag(self._open_blocks[-1])
        elif tag == "br":
            if self._after_line_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_line_break = True
        if tag in _VOID_TAGS:
            return
        element = Element(tag, self._kind(tag, attrs), len(self.blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        self._open_kinds[element.kind] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open_kinds[INVISIBLE]:
            return
        self._pieces.append(data)
        self._after_line_break &= data.isspace()
        if self._open_kinds[LINK]:
            self._link_characters += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            element.end = len(self.blocks)
            if element.end > element.start:
                self.elements.append(element)
        self._open_tags[element.tag] -= 1
        self._open_kinds[element.kind] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._link_characters / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, self._open_blocks[-1]))
        self._pieces, self._link_characters, self._after_line_break = [], 0, False

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
        if tag in _INVISIBLE_TAGS:
            return INVISIBLE
        if tag in ("html", "body"):
            return None
        attr_words = set()
        for name, value in attrs:
            if (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                return INVISIBLE
            if name in _NAMING_ATTRIBUTES and value:
                matches = _NAME_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", value)
                )
                attr_words.update(word.lower().rstrip("0123456789") for word in matches)
        if attr_words & _BOILERPLATE_WORDS:
            return FURNITURE if tag in _BLOCK_TAGS else INVISIBLE
        if tag not in _BLOCK_TAGS:
            return LINK if tag == "a" and "href" in dict(attrs) else None
        if tag == "header" or attr_words & _HEADER_WORDS:
            is_article_header = (
                self._open_tags["article"] or attr_words & _ARTICLE_WORDS
            )
            return None if is_article_header else FURNITURE
        # Treat a nested <article> as a user comment on the enclosing article.
        if tag in _BOILERPLATE_TAGS or tag == "article" and self._open_tags["article"]:
            return FURNITURE
        if tag == "article" or attr_words & _ARTICLE_WORDS:
            return ARTICLE
        return MAIN if tag == "main" or attr_words & _MAIN_WORDS else None
