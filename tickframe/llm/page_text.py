"""Main text of web pages, without menus, notices and the text of each host's page template.

Pages of one host come from one template. Tokens that occur on the same pages,
equally often, belong together: a part of the page and a text in it that is
there whenever the part is are both template, and a part whose text changes is
a slot. What fills the slots is the article, except for parts whose tag or name
says that they are something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.session import written_table

# Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("body article aside div footer form header main nav section table ul ol dl fieldset figure".split())
# Elements whose text is never part of an article.
SILENT = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg math dialog menu".split())
# Words in a class, id or role that mark a part as not the article.
OUTSIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent discussion disqus footer menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# Words that may stand beside them in such a name. Any other word gives the name another meaning: "no-sidebar",
# "social-history" and "related-work" say nothing against the text.
BESIDE = frozenset(
    "area articles bar block body bottom box buttons column container footer form global header holder icons inner item items "
    "left level links list main media outer page panel post posts primary reader right secondary section signup site "
    "slot stories text thread top unit user wrap wrapper".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# What a part must hold to count as a wrapper of the article, by how strongly it looks like something else.
PLAIN, FORM, NAMED, NEVER = range(4)
SIGNS = {"h1": FORM, "article": FORM, "main": NAMED}


def _named_outside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that this part isn't the article."""
    for key, value in attrs:
        if key in ("class", "id", "role"):
            for name in (value or "").split():
                words = {word.lower() for word in _WORD.findall(name) if len(word) > 1}
                if words & OUTSIDE and words <= OUTSIDE | BESIDE:
                    return True
    return False


def _token(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class _Page(HTMLParser):
    """Splits a page into the text blocks that may belong to its article.

    ``blocks`` holds (text, place, filling): the token of the part that the
    block lies in, and that of all text directly in this part. Both are None
    within an article, a main part or the part that holds the page's h1:
    whatever stands there is the article's, also if other pages say the same.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag and number of each part that is open
        self.open_tags: Counter[str] = Counter()
        # By part, in page order; part 0 is the page.
        self.parent, self.place, self.looks, self.sign = [0], [0], [PLAIN], [PLAIN]
        self.in_article, self.own = [False], [False]
        self.found: list[tuple[str, int]] = []
        self.blocks: list[tuple[str, int | None, int | None]] = []
        self.cut_off = False  # whether the page ends within a part
        self.text: list[str] = []

    def _part(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self._part()))
        self.text.clear()

    def _show(self, sign: int, part: int) -> None:
        """Tells the parts around an article's element that they hold one; an article among comments is no sign."""
        while self.sign[part] < sign and (sign == NAMED or self.looks[part] < NAMED):
            self.sign[part] = sign
            part = self.parent[part]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        self._end_block()
        if tag == "body":
            self.handle_endtag("head")  # which may be left open
        around = self._part()
        if tag in VOID or tag not in CONTAINERS and tag not in SILENT:
            if tag in SIGNS:
                self._show(SIGNS[tag], around)
                self.own[around] |= around > 0 and self.open[-1][0] != "body"
            return
        article = tag in ("article", "main")
        if tag in SILENT or tag == "header" and not self.in_article[around]:
            looks = NEVER
        elif tag not in ("body", "main") and _named_outside(attrs):
            looks = NAMED
        else:
            looks = FORM if tag == "form" else PLAIN
        part = len(self.parent)
        self.parent.append(around)
        self.place.append(_token(str(self.place[around]), tag, dict(attrs).get("class") or ""))
        self.looks.append(looks)
        self.sign.append(PLAIN)
        self.in_article.append(article or self.in_article[around])
        self.own.append(article)
        self.open.append((tag, part))
        self.open_tags[tag] += 1
        if article:
            self._show(SIGNS[tag], part)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self._end_block()
        while self.open_tags[tag]:
            closed, _ = self.open.pop()
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self.cut_off = any(tag != "body" for tag, _ in self.open)
        out = [False] * len(self.parent)
        for part in range(1, len(out)):
            around = self.parent[part]
            out[part] = out[around] or self.looks[part] > self.sign[part]
            self.own[part] |= self.own[around]
        kept = [(text, part) for text, part in self.found if not out[part]]
        filling: dict[int, list[str]] = {}
        for text, part in kept:
            if not self.own[part]:
                filling.setdefault(part, []).append(text)
        tokens = {part: _token(str(self.place[part]), *texts) for part, texts in filling.items()}
        self.blocks = [(text, self.place[part] if part in tokens else None, tokens.get(part)) for text, part in kept]


_BLOCKS = "array<struct<text: string, place: long, filling: long>>"


def _parsed(pages: DataFrame) -> DataFrame:
    """row (a number of its own), page_id, url, host and the text blocks of each page."""
    schema = T.StructType([
        T.StructField("page_id", pages.schema["page_id"].dataType), T.StructField("url", T.StringType()),
        T.StructField("cut_off", T.BooleanType()), T.StructField("blocks", T.DataType.fromDDL(_BLOCKS))])
    kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.int64()), ("filling", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                blocks, cut_off = [], []
                for html in part.column(2).to_pylist():
                    page = _Page()
                    page.feed(html or "")
                    page.close()
                    blocks.append([dict(zip(("text", "place", "filling"), block)) for block in page.blocks])
                    cut_off.append(page.cut_off)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(cut_off), pa.array(blocks, kind)], ["page_id", "url", "cut_off", "blocks"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    return pages.select("page_id", "url", "html").mapInArrow(parse, schema).select(
        F.monotonically_increasing_id().alias("row"), "*", host.alias("host"))


def template_fillings(parsed: DataFrame) -> DataFrame:
    """(host, filling): the texts that fill a part of the host's pages wherever that part occurs.

    Part and text then occur on the same pages, so their occurrence vectors
    are equal. As a text only occurs where its part does, equal numbers of
    pages show this. Copies of a page count as one page, and what only one
    page has is no template. Pages without a host have none, and pages that
    end within a part aren't counted, as they lack the rest of the template.
    """
    said = F.xxhash64(F.col("blocks.text"))
    tokens = (parsed.where("host <> '' AND NOT cut_off").select("host", said.alias("page"), F.explode("blocks").alias("block"))
              .where("block.place IS NOT NULL").select("host", "page", "block.place", "block.filling").distinct())
    texts = tokens.groupBy("host", "place", "filling").agg(F.count("*").alias("pages"))
    parts = tokens.select("host", "page", "place").distinct().groupBy("host", "place").agg(F.count("*").alias("part_pages"))
    return texts.where("pages > 1").join(parts, ["host", "place"]).where("pages = part_pages").select("host", "filling")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``: the article of each page, blocks in page order joined by one space.

    All text outside menus, notices, reader comments and the like belongs to
    it, except for parts that say the same on all pages of a host. Nothing in
    an article or main element, or beside the page's h1, is left out for that.
    Null and empty pages, and pages without an article, give an empty text.
    Pages with equal or null ids are separate pages.
    """
    parsed = written_table(_parsed(pages), "parsed-pages")
    template = written_table(template_fillings(parsed), "template-texts")
    fillings = parsed.select("row", "host", F.explode(F.array_distinct("blocks.filling")).alias("filling"))
    # Written, so that Spark knows its size: a small one is broadcast and the texts stay where they are.
    common = written_table(fillings.join(template, ["host", "filling"], "left_semi").groupBy("row").agg(
        F.collect_list("filling").alias("common")), "page-templates")
    own = F.filter("blocks", lambda b: b["filling"].isNull() | F.col("common").isNull() | ~F.array_contains("common", b["filling"]))
    return parsed.join(common, "row", "left").select("page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), " ").alias("text"))
