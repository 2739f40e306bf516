"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by their path of tags from the root. Paths that hold
much text and punctuation for each block are the article; menus and notices
have short blocks and many links. The ratios are smoothed along the page, fused
into one score and held against a threshold that follows from the page itself.
The element that holds most of the text that passes is the article, whole.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
ASIDE = set("nav footer aside form button select menu dialog head".split())
#: Words in an element's class, id or role that hint at the same. They lower its score and decide nothing alone.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
#: A class that begins so tells what an element has, or what it is filed under.
QUALIFIERS = set("has no with without is not category cat tag type format".split())
#: Elements that an article's text stands in, where a page has them.
LANDMARKS = {"article", "main"}
#: Open elements that a new one of these ends, and those beyond which it ends none.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "p": ({"p"}, set())}
#: Lists and tables are judged whole, but for those that lay out a page: these elements stand in them.
LAYOUT = {"table": set("table ul ol dl div section article main p h1 h2 h3 h4 h5 h6".split())}
LAYOUT |= dict.fromkeys(("ul", "ol", "dl"), set("table div section article main h1 h2 h3 h4 h5 h6".split()))

#: A path is content when its score reaches this share of the page's mean, weighted by text.
THRESHOLD = 0.2
SMOOTHING = (1, 2, 3, 2, 1)
#: How much more a block in a landmark counts; little enough for a long text elsewhere to pass as well.
LANDMARK_WEIGHT = 2
#: What a block's score is multiplied by for each element around it whose names hint that it is none.
HINT_WEIGHT = 0.01
#: The smallest element with this share of the chosen text is the article, and so is all else that stands in it.
ARTICLE_SHARE = 0.8


@dataclass
class Element:
    name: str
    parent: int  # place in the page's elements, which are in page order
    path: int  # number of its path of tags and names
    aside: bool
    landmark: bool
    hints: int
    holder: int  # list or table around it, or -1
    layout: bool = False


@dataclass
class Block:
    element: int
    text: str
    linked: int  # characters in links


def read_page(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page and its blocks of text, but for menus, footers, forms and the like. Takes time in proportion to the page."""
    elements, found, paths = [Element("", -1, 0, False, False, 0, -1)], [], {}
    parts, stack, places = [], [0], defaultdict(list)  # places: of the open elements of each name in the stack
    linked = links = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text and not elements[stack[-1]].aside:
            found.append(Block(stack[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close_to(place: int) -> None:
        while len(stack) > place:
            places[elements[stack.pop()].name].pop()

    tag = None
    for tag in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * bool(links)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                links = not tag[2]
            continue
        close_block()
        links = 0
        if tag[2]:
            if places[name]:
                close_to(places[name][-1])
            continue
        if elements[stack[-1]].name == "p":
            close_to(len(stack) - 1)
        ended, bounds = ENDS.get(name, ((), ()))
        bound = max((places[b][-1] for b in bounds if places[b]), default=0)
        inside = [places[e][-1] for e in ended if places[e] and places[e][-1] > bound]
        if inside and name != "p":
            close_to(min(inside))
        if name in VOID:
            continue
        around = elements[stack[-1]]
        names = " ".join(filter(None, sum(NAMES.findall(tag[4]), ()))) if tag[4] else ""
        landmark = around.landmark or name in LANDMARKS
        # a landmark in a wrapper stands for itself: the wrapper's names may speak of what is beside it
        hints = 0 if name in LANDMARKS and around.name in ("div", "section") else around.hints
        hints += name not in ("html", "body") and any(_hints(n) for n in names.split())
        aside = around.aside or name in ASIDE or name == "header" and not landmark
        if around.holder >= 0 or around.name in LAYOUT:
            holder = stack[-1] if around.name in LAYOUT else around.holder
            elements[holder].layout |= name in LAYOUT[elements[holder].name]
        else:
            holder = -1
        path = paths.setdefault((around.path, name, names), len(paths) + 1)
        places[name].append(len(stack))
        stack.append(len(elements))
        elements.append(Element(name, stack[-2], path, aside, landmark, hints, holder))
    if not _unfinished(tag):
        parts.append(html[at:].split("<!--")[0])
    close_block()
    return elements, found


def _unfinished(tag: re.Match | None) -> bool:
    """Whether ``tag``, the last one, is a comment or script that the page never ends."""
    if not tag:
        return False
    if tag[1]:
        return not re.search(rf"</{tag[1]}\s*>\Z", tag[0], re.I)
    return tag[0].startswith("<!--") and not tag[0].endswith("-->")


def _hints(name: str) -> bool:
    """Whether a class, id or role names something that surrounds articles."""
    words = [w.lower() for w in WORD.findall(name)]
    return bool(words) and words[0] not in QUALIFIERS and not ASIDE_NAMES.isdisjoint(words)


def _wholes(elements: list[Element]) -> list[int]:
    """For each element the outermost list or table around it, or itself, that doesn't lay out the page; or -1."""
    found = [-1]
    for i, e in enumerate(elements[1:], 1):
        found.append(found[e.parent] if found[e.parent] >= 0 else i if e.name in LAYOUT and not e.layout else -1)
    return found


def _article(elements: list[Element], blocks: list[Block], chosen: list[bool]) -> list[bool]:
    """``chosen`` with all blocks of the article: of the smallest element that holds most of the chosen text, if it isn't the page."""
    size = [0] * len(elements)
    for b, c in zip(blocks, chosen):
        size[b.element] += len(b.text) * c
    total = sum(size)
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
    top = max(i for i, n in enumerate(size) if n >= ARTICLE_SHARE * total)  # those that hold most are nested
    if elements[top].name in ("", "html", "body"):
        return chosen
    inside = [False] * len(elements)
    for i in range(top, len(elements)):
        inside[i] = (i == top or inside[elements[i].parent]) and elements[i].hints <= elements[top].hints
    return [c or inside[b.element] and 2 * b.linked <= len(b.text) for b, c in zip(blocks, chosen)]


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    elements, page = read_page(html)
    if not page:
        return ""
    wholes = _wholes(elements)
    units = [wholes[b.element] if wholes[b.element] >= 0 else b.element for b in page]
    totals, counted = defaultdict(lambda: [0, 0, 0, 0]), set()
    for b, unit in zip(page, units):
        whole = wholes[b.element] >= 0
        for k, n in enumerate((len(b.text), len(PUNCTUATION.findall(b.text)), b.linked, not (whole and unit in counted))):
            totals[elements[unit].path][k] += n
        counted.add(unit)
    ratios = []
    for b, unit in zip(page, units):
        size, marks, _, n = totals[elements[unit].path]
        ratios.append(size / n * (1 + marks / n) * (LANDMARK_WEIGHT if elements[b.element].landmark else 1))
    scores, blocks = defaultdict(float), Counter(elements[u].path for u in units)
    for i, (b, unit) in enumerate(zip(page, units)):
        near = [(w, ratios[i + k]) for k, w in enumerate(SMOOTHING, -(len(SMOOTHING) // 2)) if 0 <= i + k < len(page)]
        path = elements[unit].path
        weight = HINT_WEIGHT ** elements[b.element].hints * (1 - totals[path][2] / totals[path][0])
        scores[path] += weight * sum(w * r for w, r in near) / sum(w for w, _ in near) / blocks[path]
    mean = sum(scores[p] * totals[p][0] for p in totals) / sum(t[0] for t in totals.values())
    chosen = [scores[elements[u].path] >= THRESHOLD * mean for u in units]
    return "\n\n".join(b.text for b, c in zip(page, _article(elements, page, chosen)) if c)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    Character references are decoded and white space inside a block becomes one
    space. Null and empty pages, and pages without an article, have an empty
    text; repeated rows are extracted each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h) for h in texts(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return chosen.mapInArrow(run, "page_id long, url string, text string, n_chars long")
