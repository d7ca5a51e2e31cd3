"""Main text of web pages: marked-up structure first, then the blocks that a host repeats on most of its pages.

Markup rules out menus, headers, footers, adverts, forms and comments. What stands
in an article or main element is the text; a page without one has all its other blocks.
Unmarked notices and adverts are still in it. They are the blocks that most pages of a host have, so these are counted
and removed. Paragraphs that only some articles share belong to each of them and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged
from eventlake.llm.url_filter import host_and_path

# A quote opens a value only behind an equals sign; parts never match in another way, so that odd pages take no longer.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
# What follows the last closed tag: text, up to a tag that the page breaks off.
_OPEN_END = re.compile(r"<[a-zA-Z!?/]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Words in class, id and role attributes that mark a block as not part of the text.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disclaimer|footer|menu|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|sponsored|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
# Whole names that mark the main element; names such as with-sidebar tell of a page's layout, not of the block.
_MAIN_NAMES = re.compile(r"(?:^|\s)(?:main|main[_-]?(?:article|body|column|content|text)|(?:article|content|page)[_-]main)(?!\S)", re.I)
_LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.I)
# Elements inside a line of text; any other tag ends a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold text to keep, or never do.
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("aside button dialog fieldset footer form head header iframe menu nav noscript object select svg template textarea title".split())
_RAW = frozenset(["script", "style"])
# Elements whose ends matter for where others end.
_HOLDERS = _MAIN | _ASIDE | frozenset(["body", "div", "section", "ul", "ol", "table"])


def blocks(html: str) -> Iterator[tuple[str, bool]]:
    """The text blocks of a page that no markup rules out, and whether each is in its main element."""
    parts: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]  # name, in the main element, ruled out
    end, at = html.rfind(">") + 1, 0
    while True:
        tag = _TAG.search(html, at, end)
        _, main, aside = open_elements[-1]
        if not aside:
            parts.append(html[at : tag.start()] if tag else html[at:end] + _OPEN_END.split(html[max(at, end) :], maxsplit=1)[0])
        name = (tag[2] or "").lower() if tag else ""
        if not tag or (name and name not in _INLINE):
            text = " ".join(unescape("".join(parts)).split())
            parts = []
            if text:
                yield text, main
        if not tag:
            return
        at = tag.end()
        if name in _RAW and not tag[1]:
            closed = re.compile(f"</{name}[^>]*>", re.I).search(html, at, end)
            at = closed.end() if closed else len(html)
        elif name in _HOLDERS and tag[1]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name in _HOLDERS and not tag[3].endswith("/"):
            names = _LAYOUT_NAMES.sub("", " ".join("".join(found) for found in _NAMES.findall(tag[3])))
            aside_here = (name in _ASIDE and not (main and name == "header")) or bool(name not in _MAIN and _ASIDE_NAMES.search(names))
            main_here = name in _MAIN or bool(not aside_here and _MAIN_NAMES.search(names))
            open_elements.append((name, main or main_here, aside or aside_here))


def page_texts(pages: DataFrame, least_pages: int = 3, least_share: float = 0.5) -> DataFrame:
    """Extract each page's main text from its whole ``html``.

    Character references are decoded, white space in a block becomes one blank, and blocks are joined by one blank in page
    order. A block goes if at least ``least_pages`` pages of the host have it, and ``least_share`` of all. Pages with an article or
    main element are compared with each other, and so are those without.

    Returns page_id, url and text for every row; null or empty pages have an empty text. Repeated rows
    and copies of an article count as one page.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marked = [], []
            for html in batch.column(2):
                found = list(blocks(html.as_py() or ""))
                inside = [text for text, is_main in found if is_main]
                texts.append(inside or [text for text, _ in found])
                marked.append(bool(inside))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.list_(pa.string())), pa.array(marked, pa.bool_())], ["page_id", "url", "blocks", "marked"])

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    parsed = columns.mapInArrow(parse, "page_id long, url string, blocks array<string>, marked boolean")
    parsed = parsed.withColumn("host", F.xxhash64(host_and_path(F.col("url"))[0], "marked"))
    # Pages are parsed twice, which costs less than to store or shuffle their texts. Written first, the
    # small table of repeated blocks has a known size, by which Spark decides whether to broadcast it.
    known = parsed.join(staged(_boilerplate(parsed, least_pages, least_share), "repeated-blocks"), "host", "left")
    own = F.filter("blocks", lambda block: ~F.array_contains("gone", F.xxhash64(block)))
    return known.select("page_id", "url", F.array_join(F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(own), " ").alias("text"))


def _boilerplate(pages: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """Hashes of the blocks that most pages of a host have: one row for each host with such blocks.

    Each of them is on a large share of the pages, so a host has only about as many as a page has blocks.
    """
    hashed = F.array_distinct(F.transform("blocks", lambda block: F.struct(F.char_length(block).alias("size"), F.xxhash64(block).alias("hash"))))
    found = pages.select("host", hashed.alias("found"))
    found = found.select("host", F.slice(F.sort_array("found", asc=False), 1, 2)["hash"].alias("longest"), F.explode("found.hash").alias("block"))
    # Copies of an article agree in their longest other block, and count once.
    beside = F.when(F.get("longest", F.lit(0)) != F.col("block"), F.get("longest", F.lit(0))).otherwise(F.get("longest", F.lit(1)))
    counts = found.groupBy("host", "block").agg(F.count_distinct(F.coalesce(beside, F.lit(0))).alias("n")).where(F.col("n") >= least_pages)
    sizes = pages.groupBy("host").agg(F.count_distinct(F.xxhash64("blocks")).alias("pages"))
    return counts.join(sizes, "host").where(F.col("n") >= least_share * F.col("pages")).groupBy("host").agg(F.collect_set("block").alias("gone"))
