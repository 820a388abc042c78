"""Extract the main text of web pages by the distribution of text over lines.

The markup is stripped so that every block element starts a new line. Lines that are page
furniture (navigation, footers, adverts, forms, comments) are left out, and lines of nothing but links
weigh nothing. The text lengths of neighbouring lines are summed over a sliding window: where the
sum surges lies main text, which reaches on both sides until the sum dives to nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightlake.llm.batches import add_columns

# A comment, a declaration or a tag with its attributes; only in a quoted value after "=" does ">" not end the tag.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements whose content is no markup and no page text.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
# Elements that stay inside a line.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold page furniture.
FURNITURE = frozenset("nav header footer aside form button select dialog menu head".split())
# Names of page furniture in a class, id or role.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs "
    "header footer sidebar aside notice cookie cookies consent popup modal newsletter subscribe signup login social share "
    "sharing related recommended comment comments respond reply replies disqus widget pagination pager toolbar masthead "
    "complementary contentinfo search".split()
)


# Words that stand beside such a name without changing what it names, as in "related-posts" or "ad-slot".
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content desktop form global google group icon icons inner "
    "item items left link links list main media mobile outer post posts primary right row secondary section site slot "
    "stories text top unit wrap wrapper".split()
)
# Names that mark furniture outside articles whatever stands before them, but for words that tell of a page's layout.
LAST_WORDS = frozenset("nav navbar navigation breadcrumb breadcrumbs footer sidebar pagination".split())
LAYOUT_NOTES = frozenset("content has no with without".split())
# The header of one of these holds its title.
TITLED = frozenset("article entry page post section story".split())
# Elements whose id names a part of the page; on others, such as headings, ids are often made from their text.
NAMED_BY_ID = frozenset("div ul ol".split())

# Names of what follows the main text: short lines behind it are not part of the text before it.
AFTER_TEXT = re.compile(r"\b(?:comments|respond|disqus)\b", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a text is made of; others are boxes that hold texts.
TEXT_PARTS = HEADINGS | frozenset("a blockquote dd dl dt figure figcaption hgroup li ol p pre ul".split())

# Elements that end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements that end others whose end tag may be left out, and those beyond which they end nothing.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
SCOPES = frozenset("ul ol menu dl table button object".split())


@lru_cache(100_000)
def _names_furniture(name: str, in_main: bool) -> bool:
    """Whether one class token, id or role names furniture, alone or with words of the layout."""
    words = [word for word in re.split(r"[^a-z]+", name.lower()) if word]
    named = FURNITURE_NAMES.intersection(words)
    if in_main or not TITLED.isdisjoint(words):
        named -= {"header", "masthead"}
    if not named or words[0] in LAYOUT_NOTES:
        return False
    return all(word in FURNITURE_NAMES or word in LAYOUT_WORDS for word in words) or (not in_main and words[-1] in LAST_WORDS)


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and in_main):
        return True
    if "=" not in attributes and "hidden" not in attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    names = {kind.lower(): "".join(found).split() for kind, *found in _NAMES.findall(attributes)}
    classes = names.get("class", [])
    if tag in INLINE:  # a comment in highlighted program code
        classes = [name for name in classes if name != "comment"]
    ids = names.get("id", []) if tag in NAMED_BY_ID and "section" not in classes else []
    return any(_names_furniture(name, in_main) for name in (*classes, *ids, *names.get("role", [])))


class Line(NamedTuple):
    text: str
    links: bool  # nothing but links, and no heading
    part: int  # grows where something begins that follows a main text
    box: int  # the innermost element around the line that is no part of a text


def page_lines(html: str) -> list[Line]:
    """The page's lines that have text and are no furniture, in order.

    A new part begins where a marked article (``article`` or ``main``) does, and after it.
    """
    lines: list[Line] = []
    still_open: Counter = Counter()
    parts: list[str] = []
    unlinked: list[str] = []
    opened: list[tuple[str, bool, bool, int]] = []  # name, in furniture, in a marked article, box
    state = (False, False, 0)
    in_link = False
    at = part = boxes = 0

    def end_line() -> None:
        text = "" if state[0] else " ".join(unescape("".join(parts)).split())
        if text:
            heading = any(name in HEADINGS for name, *_ in opened[-2:])
            links = not heading and len(unlinked) < len(parts) and not any(map(str.isalnum, unescape("".join(unlinked))))
            lines.append(Line(text, links, part, state[2]))
        parts.clear()
        unlinked.clear()

    # Behind the last ">" there is no tag, only text and perhaps an open comment.
    last = html.rfind(">") + 1
    html = html[:last] + html[last:].partition("<!--")[0]
    while at < len(html):
        found = _MARKUP.search(html, at, max(at, last))
        parts.append(html[at : found.start() if found else len(html)])
        if not in_link:
            unlinked.append(parts[-1])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not found[1]:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag == "br":
            parts.append(" ")
            unlinked.append(" ")
            continue
        if tag == "a":
            in_link = not found[1] and "href" in found[3].lower()
        if not found[1] and opened and (tag in BLOCKS or tag in ENDS):
            ended = ENDS.get(tag, ())
            might_end = still_open["p"] or any(still_open[name] for name in ended)
            for i in range(len(opened) - 1, -1, -1) if might_end else ():
                name, *before = opened[i]
                if name in SCOPES:
                    break
                if name in ended or (name == "p" and tag in BLOCKS):
                    if parts:
                        end_line()
                    still_open.subtract(name for name, *_ in opened[i:])
                    del opened[i:]
                    state = before[0], before[1], before[2]
        furniture = not found[1] and _is_furniture(tag, found[3] or "", state[1])
        if tag in INLINE and not furniture and not (found[1] and still_open[tag]):
            continue
        end_line()
        if not found[1]:
            if furniture and AFTER_TEXT.search(found[3]):
                part += 1
            if tag not in VOID and tag != "p" and not (found[3] or "").endswith("/"):
                opened.append((tag, *state))
                still_open[tag] += 1
                boxes += 1
                marked = (state[1] or tag in ("article", "main")) and not furniture
                part += marked and not state[1]
                state = state[0] or furniture, marked, state[2] if tag in TEXT_PARTS else boxes
            elif tag == "p" and furniture:
                opened.append((tag, *state))
                still_open[tag] += 1
                state = True, False, state[2]
        elif still_open[tag]:
            while True:
                name, *before = opened.pop()
                still_open[name] -= 1
                if name == tag:
                    break
            part += state[1] and not before[1] and not state[0]
            state = before[0], before[1], before[2]
    end_line()
    return lines


def main_lines(lines: list[Line], window: int, surge: int) -> list[Line]:
    """The lines of the page's main texts.

    A main text lies where ``window`` lines sum to ``surge`` characters or more, or to the most on the page if none do.
    It takes in the lines on both sides, however short, up to ``window`` lines of nothing but links. Links
    that follow a long text in the same box, such as a list of sources, belong to it.
    """
    weights = [0 if line.links else len(line.text) for line in lines]
    texts, held = [], Counter()
    for i, line in enumerate(lines):
        held[line.box] += weights[i]
        if weights[i] or held[line.box] >= surge:
            texts.append(i)
    if not texts:
        return []
    # Runs of lines without such a gap, each with the most that a window in it holds.
    runs: list[list[int]] = []
    for i in texts:
        if not runs or i - runs[-1][1] > window or lines[i].part > lines[runs[-1][1]].part:
            runs.append([i, i, 0])
        runs[-1][1] = i
        runs[-1][2] = max(runs[-1][2], sum(weights[max(runs[-1][0], i - window + 1) : i + 1]))
    least = min(surge, max(most for *_, most in runs))
    return [line for start, end, most in runs if most >= least for line in lines[start : end + 1]]


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text: its lines in page order, joined by single spaces; empty if there is none.

    A window of ``window`` lines must hold ``surge`` characters to tell a main text from other lines, unless
    the page has no text as long as that.
    """
    return " ".join(line.text for line in main_lines(page_lines(html or ""), window, surge))


def extract_text(pages: DataFrame, *, html_col: str = "html", window: int = 3, surge: int = 80) -> DataFrame:
    """Every page with ``text``, its main text, and ``n_chars``, the length in code points.

    A null or empty page has an empty text; no row is dropped. Columns named ``text`` or ``n_chars`` are replaced.
    """

    def extract(pages: list[str | None]) -> list[list]:
        texts = [main_text(html, window, surge) for html in pages]
        return [texts, [len(text) for text in texts]]

    added = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])
    return add_columns(pages, [html_col], extract, added)
