"""Main text of web pages by wrapper induction over the pages of each host.

Pages of one host come from a few templates. A text's slot is the path of tags
that leads to it. A text that nearly all pages with its slot repeat belongs to
the template; slots whose text varies are content. Shares are taken over all
pages of a host and over those of each layout, so that every page counts and a
layout of few pages has a template of its own. Near copies of one article repeat
its text as well, so a text is template only if different articles stand beside
it. Parts that markup declares to be
menus, adverts, forms, comments and the like are left out beforehand.

Only hashes of texts are counted, and counts are summed before they are
shuffled, so a host may hold any share of all pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import sent_if_small, stored
from paddock.llm.words import hash_words, shingle_hashes, text_chunks

# A text is template if so many different articles, and this share of the pages with its slot, have it.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.9
# What sets a page apart is an article if it is most of the page's text or has so many words.
ARTICLE_WORDS = 50
# Templates of up to this many hosts and layouts are sent to every task; more are joined by a shuffle.
BROADCAST_TEMPLATES = 100_000

# Elements whose content is never main text.
SKIPPED_TAGS = frozenset(
    "head title nav footer aside form script style noscript template iframe object svg math canvas audio video "
    "button select option textarea input label dialog menu map".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe template".split())
# Class names, ids and roles that mark menus, notices, adverts and reader comments; only whole names count.
SKIPPED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# Elements beside the main text whose own articles are teasers or comments, if the page has an article elsewhere.
ASIDE_TAGS = frozenset("nav footer aside dialog menu".split())
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption "
    "nav footer aside form dialog menu".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds, unless one of the barriers lies between.
IMPLIED_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BARRIERS = frozenset("ul ol dl table div article section main body nav footer aside form dialog menu".split())
# Elements whose nesting and class names make up a page's layout.
LAYOUT_TAGS = frozenset("div section main article header center".split())
# Elements nested deeper than this count as siblings; their text stays.
MAX_DEPTH = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_DIGIT = re.compile("[0-9]")


class Block:
    """An element (tag and children) or, with tag ``#``, a run of text between block boundaries.

    ``skipped`` elements are left out of the tree once they end; ``aside`` ones
    even if they hold further articles. A skipped element inside a run of text
    keeps the text ``before`` it, which goes on after it.
    """

    __slots__ = ("tag", "children", "text", "skipped", "aside", "before", "names")

    def __init__(self, tag: str, text: str = "", skipped: bool = False, aside: bool = False):
        self.tag, self.children, self.text = tag, [], text
        self.skipped, self.aside, self.before, self.names = skipped, aside, None, ""


def _names(attributes: str) -> set[str]:
    """Whole class names, ids and roles of an element."""
    return {word for name, *values in _MARKS.findall(attributes) if name.lower() in ("class", "id", "role")
            for word in "".join(values).lower().split()}


def _is_skipped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _MARKS.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return True
    return not SKIPPED_NAMES.isdisjoint(_names(attributes))


def parse_blocks(page: str) -> Block:
    """The tree of a page's blocks without skipped parts; tolerant of missing end tags.

    Skipped elements end where kept ones would. One that turns out to hold an
    article or the main element isn't skipped.
    """
    root = Block("#root")
    stack, run, at = [root], [], 0
    is_open = Counter()  # tags on the stack
    lower, has_article = None, False

    def text_of(parts: list[str]) -> str:
        return " ".join(html.unescape("".join(parts)).split())

    def flush() -> None:
        if run:
            text = text_of(run)
            if text:
                stack[-1].children.append(Block("#", text))
            run.clear()

    def push(block: Block) -> None:
        stack[-1].children.append(block)
        stack.append(block)
        is_open[block.tag] += 1

    def end_from(i: int) -> None:
        while len(stack) > i:
            flush()
            block = stack.pop()
            is_open[block.tag] -= 1
            if block.skipped:
                stack[-1].children.pop()
            if block.before:
                run.extend(block.before)

    def close(tag: str, barriers: frozenset = frozenset()) -> None:
        if is_open[tag]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    end_from(i)
                    return
                if stack[i].tag in barriers:
                    return

    def keep_open_elements() -> None:
        for i, block in enumerate(stack):
            block.skipped = block.aside = False
            if block.before:
                text = text_of(block.before)
                if text:
                    stack[i - 1].children.insert(-1, Block("#", text))
                block.before = None

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            run.append(page[at:m.start()])
        at = m.end()
        closing, tag, attributes = m.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            close(tag)
            continue
        if tag in RAW_TAGS:
            flush()
            lower = lower or page.lower()
            end = lower.find(f"</{tag}", at)
            at = len(page) if end < 0 else (page.find(">", end) + 1 or len(page))
            continue
        if tag == "br":
            run.append(" ")
            continue
        is_block = tag in BLOCK_TAGS
        if is_block:
            if stack[-1].tag == "head":
                end_from(len(stack) - 1)
            close("p", BARRIERS)
        for other in IMPLIED_ENDS.get(tag, ()):
            close(other, BARRIERS)
        if is_block or tag in SKIPPED_TAGS:
            flush()
        if tag == "main" or (tag == "article" and not (has_article and any(b.aside for b in stack))):
            keep_open_elements()
            has_article = True
        if tag in VOID_TAGS:
            continue
        if _is_skipped(tag, attributes, is_open["article"] or is_open["main"]):
            if not attributes.endswith("/"):
                block = Block(tag, "", True, tag in ASIDE_TAGS or not COMMENT_NAMES.isdisjoint(_names(attributes)))
                block.before = run.copy()
                run.clear()
                push(block)
        elif len(stack) < MAX_DEPTH if is_block else is_open[tag]:
            push(Block(tag))
            if attributes and tag in LAYOUT_TAGS:
                stack[-1].names = " ".join(sorted(n for n in _names(attributes) if not _DIGIT.search(n)))
    if at < len(page):
        run.append(page[at:])
    end_from(1)
    flush()
    return root


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def page_texts(page: str) -> tuple[int, list[tuple[int, int, str]]]:
    """A page's layout, and its texts in order, each with its slot and a key of slot and text."""
    texts, looks = [], set()
    pending = [(parse_blocks(page), 0, 0)]
    while pending:
        block, slot, look = pending.pop()
        if block.tag == "#":
            texts.append((slot, _digest(f"{slot} {block.text}"), block.text))
            continue
        if block.tag not in ("#root", "html", "body"):
            slot = crc32(block.tag.encode(), slot)
        if block.tag in LAYOUT_TAGS:
            look = crc32(f"{block.tag} {block.names}/".encode(), look)
            looks.add(look)
        pending.extend((child, slot, look) for child in reversed(block.children))
    return _digest(str(sorted(looks))) | 1, texts


def _lists(rows: list[list[tuple]], **types: pa.DataType) -> pa.Array:
    """A list column of structs with the given fields."""
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    fields = [pa.array([item[i] for row in rows for item in row], kind) for i, kind in enumerate(types.values())]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, list(types)))


def _measured(rows: list[list[tuple[int, int, str]]]) -> list[list[tuple]]:
    """Slot, key, length, number of words and lowest hash of three words in a row of each text."""
    words, wording = [], []
    for _, _, data, starts in text_chunks(pa.array([text for row in rows for _, _, text in row], pa.string())):
        found = hash_words(data, starts, lower=True)
        shingles, first = shingle_hashes(found, 3)
        words += np.diff(found.first).tolist()
        wording += (np.minimum.reduceat(shingles, first[:-1]) >> np.uint64(1)).tolist()
    measures = zip(words, wording, strict=True)
    return [[(slot, key, len(text), *next(measures)) for slot, key, text in row] for row in rows]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layout and measures of the texts of every page, and a key of all its texts."""
    for batch in batches:
        layouts, rows = zip(*(page_texts(page.as_py()) for page in batch["html"]), strict=True) if len(batch["html"]) else ((), ())
        keys = [_digest(str([key for _, key, _ in texts])) for texts in rows]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array(layouts, pa.int64()), pa.array(keys, pa.int64()),
             _lists(_measured(rows), slot=pa.int64(), key=pa.int64(), chars=pa.int64(), words=pa.int64(), wording=pa.int64())],
            names=["host", "layout", "page_key", "texts"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_texts(page.as_py() or "") for page in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["host"], pa.array([layout for layout, _ in pages], pa.int64()),
             _lists([[t[1:] for t in texts] for _, texts in pages], key=pa.int64(), text=pa.string())],
            names=["page_id", "url", "host", "layout", "texts"])


def _repeated_texts(outlines: DataFrame) -> DataFrame:
    """Texts that nearly all pages with their slot repeat, as ``host``, ``scope`` and ``key``.

    The scope is a layout, or 0 for all pages of the host.
    """
    scoped = outlines.select("host", "texts", F.explode(F.array(F.lit(0).cast("long"), "layout")).alias("scope"))
    by_slot = (scoped.select("host", "scope", F.explode(F.array_distinct("texts.slot")).alias("slot"))
               .groupBy("host", "scope", "slot").agg(F.count("*").alias("with_slot")).where(F.col("with_slot") >= TEMPLATE_PAGES))
    by_text = (scoped.select("host", "scope", F.explode(F.array_distinct(F.transform(
        "texts", lambda t: F.struct(t["slot"], t["key"])))).alias("t"))
               .groupBy("host", "scope", "t.slot", "t.key").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES))
    return (by_text.join(sent_if_small(stored(by_slot), BROADCAST_TEMPLATES), ["host", "scope", "slot"])
            .where(F.col("pages") >= TEMPLATE_SHARE * F.col("with_slot")).select("host", "scope", "key"))


def _with_keys(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to each page the keys that ``texts`` has for its host (``of_host``) and layout (``of_layout``)."""
    keys = stored(texts.groupBy("host", "scope").agg(F.collect_set("key").alias("keys")))
    of_host = keys.where("scope = 0").select("host", F.col("keys").alias("of_host"))
    of_layout = keys.where("scope <> 0").select("host", F.col("scope").alias("layout"), F.col("keys").alias("of_layout"))
    none = F.array().cast("array<long>")
    return (pages.join(sent_if_small(of_host, BROADCAST_TEMPLATES), "host", "left")
            .join(sent_if_small(of_layout, BROADCAST_TEMPLATES), ["host", "layout"], "left")
            .withColumns({c: F.coalesce(c, none) for c in ("of_host", "of_layout")}))


def _is_own(text: Column) -> Column:
    return ~(F.array_contains("of_host", text["key"]) | F.array_contains("of_layout", text["key"]))


def _beside_different_articles(outlines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` texts that stand on pages of enough different articles.

    An article is what a page has besides repeated texts. It is known by its
    longest text, and by its second longest, so that an edit of one of them
    doesn't make another article. A smaller part, beside which an article may be
    among the repeated texts, must be long enough and differ in its wording
    from page to page; a time stamp, counter or edited paragraph doesn't.
    """
    total = lambda texts, field: F.aggregate(texts[field], F.lit(0).cast("long"), lambda a, b: a + b)
    held = lambda scope, keys: F.transform(F.array_intersect("texts.key", keys), lambda k: F.struct(
        scope.cast("long").alias("scope"), k.alias("key")))
    pages = _with_keys(outlines, repeated).where("size(of_host) + size(of_layout) > 0").withColumn(
        "own", F.filter("texts", _is_own))
    longest = F.sort_array(F.transform("own", lambda t: F.struct(t["chars"], t["key"])), asc=False)
    pages = pages.select(
        "host", F.concat(held(F.lit(0), "of_host"), held(F.col("layout"), "of_layout")).alias("held"),
        (2 * total(F.col("own"), "chars") > total(F.col("texts"), "chars")).alias("most"),
        total(F.col("own"), "words").alias("words"), F.array_min("own.wording").alias("wording"),
        F.get(longest, F.lit(0)).alias("first"), F.get(longest, F.lit(1)).alias("second"))
    second = F.when(4 * F.col("second.chars") >= F.col("first.chars"), F.col("second.key")).otherwise(F.col("first.key"))
    counts = (pages.where(F.col("most") | (F.col("words") >= ARTICLE_WORDS))
              .select("host", "most", "wording", F.col("first.key").alias("first"), second.alias("second"), F.explode("held").alias("t"))
              .groupBy("host", "t.scope", "t.key").agg(
                  F.count_distinct(F.when(F.col("most"), F.col("first"))).alias("by_first"),
                  F.count_distinct(F.when(F.col("most"), F.col("second"))).alias("by_second"),
                  F.count_distinct(F.when(~F.col("most"), F.col("wording"))).alias("by_wording"),
                  F.count_if(~F.col("most")).alias("smaller")))
    articles = F.least("by_first", "by_second") + F.when(
        2 * F.col("by_wording") >= F.col("smaller"), F.col("by_wording")).otherwise(0)
    return counts.where(articles >= TEMPLATE_PAGES).select("host", "scope", "key")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page; one row per input row.

    Blocks are joined by an empty line in page order; white space inside a
    block becomes one space and character references are decoded. A null or
    empty page has an empty text. Pages without a host in their address are
    read on their own. Copies and near copies of an article count once as evidence.
    Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html",
                         F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/:?#]+)", 1),
                                          F.lit(""))).alias("host"))
    outlines = stored(pages.where("host IS NOT NULL AND length(html) > 0").select("host", "html")
                      .mapInArrow(_outlines, ("host string, layout long, page_key long, "
                                      "texts array<struct<slot:long,key:long,chars:long,words:long,wording:long>>"))
                      .dropDuplicates(["host", "page_key"]))
    template = _beside_different_articles(outlines, _repeated_texts(outlines))
    contents = pages.mapInArrow(_contents, (
        "page_id long, url string, host string, layout long, texts array<struct<key:long,text:string>>"))
    own = F.filter("texts", _is_own)
    text = _with_keys(contents, template).select("page_id", "url", F.array_join(own["text"], "\n\n").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
