"""Extract the visible text of a web page as lines, each classified by its enclosing markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

# Zone codes, one character per line: marked boilerplate, unmarked text, non-prose article text, article prose.
FURNITURE, UNMARKED, ARTICLE, PROSE = "fuap"
# Internal zone codes for elements only. A form is boilerplate unless it wraps the whole page.
_INVISIBLE, _FORM = "io"

# HTML tags grouped by role.
_INVISIBLE_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
}
_INVISIBLE_TAGS |= {"template", "textarea", "title", "video"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_PROSE_TAGS = {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "p",
}
_PROSE_TAGS |= {"pre", "td", "th"}
_BLOCK_TAGS = {
    "address",
    "article",
    "body",
    "br",
    "center",
    "details",
    "div",
    "dl",
    "fieldset",
    "figure",
    "hr",
}
_BLOCK_TAGS |= {
    "main",
    "ol",
    "section",
    "summary",
    "table",
    "tr",
    "ul",
    *_BOILERPLATE_TAGS,
    *_PROSE_TAGS,
}
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Keywords that mark an element as boilerplate when they start or end its id, class or role.
_BOILERPLATE_KEYWORD = (
    "(ads?|advert|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright"
    "|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share"
    "|sidebar|site-header|social|sponsor|sponsored|subscribe)"
)
# Names such as 'has-sidebar' or 'tag-cookies' describe the content and must not match as boilerplate.
_MODIFIER_PREFIX = r"(\S*[-_])?(has|no|with|tag|category)[-_]"
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?<!\S)(?!{_MODIFIER_PREFIX})({_BOILERPLATE_KEYWORD}(?![a-z])|\S*[-_]{_BOILERPLATE_KEYWORD}(?!\S))"
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)  # a comment
        | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)  # an element whose content is not markup
        | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?  # a tag: slash, name and attributes
        | [!?/][^>]*>?  # a declaration
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numbers this large are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("id|class|role|itemprop|hidden", re.IGNORECASE)


def page_lines(html: str) -> tuple[list[str], str]:
    """Return the non-blank text blocks in order, with entities decoded and whitespace collapsed, and their zones."""
    parser = _HtmlLineParser()
    tokens = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines, "".join(parser.zones).replace(_FORM, FURNITURE)


class _HtmlLineParser:
    """Lenient parser that tracks the stack of open elements and tolerates unclosed or unmatched tags."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.zones: list[str] = []
        self._open = [("", UNMARKED)]
        self._depths: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._line_zone = FURNITURE

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
                self.close(tag)
            if tag in ("article", "h1"):
                self._leave_form()
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append((tag, _classify_zone(tag, attributes, self._open[-1][1])))
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if self._parts and tag in _BLOCK_TAGS:
            self.end_line()
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            self._depths[self._open.pop()[0]] -= 1

    def add_text(self, text: str) -> None:
        zone = self._open[-1][1]
        if text and zone != _INVISIBLE:
            self._parts.append(unescape(text))
            # Outside an article, treat link-only lines as navigation boilerplate.
            if not text.isspace() and not (
                zone == UNMARKED and self._depths["a"] and not self._depths["h1"]
            ):
                self._line_zone = zone

    def end_line(self) -> None:
        line = "".join(self._parts).strip()
        # The ASCII space is the only printable whitespace character, so most lines can skip the split.
        if "  " in line or not line.isprintable():
            line = " ".join(line.split())
        if line:
            self.lines.append(line)
            self.zones.append(self._line_zone)
        self._parts, self._line_zone = [], FURNITURE

    def _leave_form(self) -> None:
        depth = len(self._open) - 1
        while self._open[depth][1] == _FORM:
            self._open[depth] = (self._open[depth][0], UNMARKED)
            depth -= 1


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    if parent_zone == _INVISIBLE or tag in _INVISIBLE_TAGS:
        return _INVISIBLE
    in_article = parent_zone in (ARTICLE, PROSE)
    if tag in ("html", "body", "main"):
        return parent_zone if in_article else UNMARKED
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if "hidden" in values:
            return _INVISIBLE
        if _BOILERPLATE_NAME_PATTERN.search(
            " ".join(values.get(name, "") for name in ("id", "class", "role"))
        ):
            return FURNITURE if tag in _BLOCK_TAGS else _INVISIBLE
        if values.get("itemprop") == "articlebody":
            tag = "article"
    if tag == "form" and parent_zone == UNMARKED:
        return _FORM
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and in_article)
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return PROSE if in_article and tag in _PROSE_TAGS else parent_zone
