"""Main text of web pages, by wrappers learned from the pages of each host.

Pages of one host come from one template. Their trees of block elements are
aligned by simple tree matching and merged into a wrapper: a node whose text is
the same on every page is template, a node whose text varies is a slot. In long
lists of siblings, all that are alike are one slot; there a text is template if
most pages have it, which Spark counts text by text. Copies of a page count once:
they meet by a hash of their text, as trees that hold hashes in place of texts.
Wrappers merge like sums, so each task then folds its own pages first.

Not every slot is content: menus and adverts vary as well. ``article`` and
``main`` hold content; ``nav``, ``footer``, ``aside``, forms, and elements whose
class or id names an advert, a notice, comments and the like do not, whatever
stands inside them. Names that content may have too, such as ``related``, only
take out text that is mostly links there. What a page marks as content stays, even
if it is the same on every page. If a page marks no content that way, its other
slots count, except those that consist mostly of links.

Elements are alike by tag and class. Ids, and classes with digits in them, often
name a single page and don't count.

Null html gives empty text, as does a page without content. A null or odd url
belongs to the host ''. Broken markup is read as browsers do: unclosed
elements end where they must. Hosts with fewer than three different pages have no
template nodes. Repeated rows are read each; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import slices
from bitext.sources.shipping import ship_by_value

BLOCKS = set(
    "html body main article section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption"
    " thead tbody tfoot tr td th blockquote pre figure figcaption address form fieldset details summary hr".split()
)
#: Elements whose text is never shown as text of the page.
SILENT = set("head title script style noscript template svg iframe object form button select textarea canvas audio video".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends the open elements named here, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
#: Class names, ids and roles of elements that surround the main text, perhaps with words around them.
_NAMED = r"(?:(?!no-|without-)[a-z0-9]+[-_]+)*(?:{})(?:[-_]+(?:[0-9]+|list|box|area|wrap|wrapper|container|section|block|bar|inner|top|left|right|bottom|links?|items?|posts?|form|widget))*"
AROUND = re.compile(
    _NAMED.format(
        r"ads?|advert\w*|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|side-?bar|widgets?|footer|comments?|disqus\w*|repl(?:y|ies)"
        r"|cookies?|consent|banner|modal|popup|overlay|newsletter|subscribe|signup|login|toolbar|pager|pagination|copyright|contentinfo|complementary"
    )
)
#: The same for names that parts of the main text have as well.
PERHAPS_AROUND = re.compile(_NAMED.format(r"notices?|share|sharing|social|related|recommend\w*|legal"))
#: The role of elements in the main text of which only blocks that aren't mostly links belong to it.
SPARSE = 2
#: Open elements beyond which further ones add no level to the tree, and siblings beyond which all of one label are one slot.
DEEP, MANY = 150, 30
VARIES = -1
#: Different pages that must agree before a text counts as template, and their least share of the host's pages.
AGREE, SHARE = 3, 0.5
#: One in how many pages must have a node for the wrapper to keep it.
RARE = 50
#: Hosts whose wrappers a task holds at a time.
HELD_HOSTS = 2000


class Page(HTMLParser):
    """The block elements of a page and the text blocks between their tags.

    An element is [label, role, children], where the role is True in content, False
    in surroundings and None where nothing tells. A text block is
    ["#", text, length of the text in links].
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root: list = ["", None, []]
        self.open: list[tuple[str, list]] = [("", self.root)]
        self.silent: list[str] = []
        self.text: list[str] = []
        self.link: int | None = None  # how many elements were open when the open link began
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.open[-1][1][2].append(["#", text, self.linked])
        self.text, self.linked = [], 0

    def end_element(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.end_block()
                del self.open[i:]
                if self.link is not None and self.link > i:
                    self.link = None
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SILENT and tag not in VOID:
            self.silent.append(tag)
        if self.silent and tag == "body":
            self.silent.clear()  # an unclosed head
        if self.silent:
            return
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        self.end_element({"p"}, {"td", "th", "table", "button"})
        if tag in ENDS:
            self.end_element(*ENDS[tag])
        if tag in VOID:
            return
        if len(self.open) > DEEP:
            self.open.append((tag, self.open[-1][1]))
            return
        given = dict(attrs)
        classes = [c for c in (given.get("class") or "").lower().split() if tag not in ("html", "body")]
        element = [".".join([tag, *(c for c in classes if not re.search(r"\d", c))]), self.role(tag, classes, given), []]
        self.open[-1][1][2].append(element)
        self.open.append((tag, element))

    def role(self, tag: str, classes: list[str], given: dict) -> bool | int | None:
        """The role of an element within those that are open."""
        outer = self.open[-1][1][1]
        if outer is False or tag in ("html", "body"):
            return outer
        names = [*classes, *((given.get(k) or "").lower() for k in ("id", "role"))]
        if tag in ("nav", "footer", "aside") or "hidden" in given or any(map(AROUND.fullmatch, names)):
            return False
        if tag in ("article", "main"):
            return True
        if any(map(PERHAPS_AROUND.fullmatch, names)):
            return SPARSE if outer else False
        if not outer and (tag == "header" or any(re.search(r"(?<![a-z])header(?![a-z])", n) for n in names)):
            return False  # the head of an article holds its title; the head of a page does not
        return outer

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
            return
        if tag == "a":
            self.link = None
        elif tag in BLOCKS:
            self.end_block()
            self.end_element({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.link is not None:
                self.linked += len(data.strip())


def wrapper(node: list) -> list:
    """A page's tree as a wrapper: [label, text, pages, children], where text
    is a hash of the node's text or VARIES."""
    if node[0] == "#":
        return ["#", zlib.crc32(node[1].encode()), 1, []]
    children = [wrapper(child) for child in node[2]]
    if len(children) > MANY:
        slots: dict[str, list] = {}
        for child in children:
            slots[child[0]] = merged(slots[child[0]], child, 0) if child[0] in slots else child
        children = list(slots.values())
    return [node[0], 0, 1, children]


def placed_texts(root: list) -> list[dict]:
    """Place and hash of every text of a page, once each, and whether it stands in a
    list that ``wrapper`` merges into slots."""
    found: dict[tuple[str, int], bool] = {}
    below = [(root, "", False)]
    while below:
        node, place, listed = below.pop()
        if node[0] == "#":
            key = place, zlib.crc32(node[1].encode())
            found[key] = listed or found.get(key, False)
        else:
            listed = listed or len(node[2]) > MANY
            below += [(child, f"{place}{node[0]}>", listed) for child in node[2]]
    return [{"place": place, "text": text, "listed": listed} for (place, text), listed in found.items()]


def page_hash(node: list) -> int:
    """A hash of all text blocks of a page, in order."""
    found, below = hashlib.blake2b(digest_size=8), [node]
    while below:
        node = below.pop()
        if node[0] == "#":
            found.update(node[1].encode() + b"\n")
        else:
            below += reversed(node[2])
    return int.from_bytes(found.digest(), "little", signed=True)


def matching(a: list, b: list) -> int:
    """How many nodes of two trees with equal roots can be paired in order."""
    if a[0] != b[0]:
        return 0
    return 1 + _table(a[3], b[3])[-1][-1]


def _table(a: list[list], b: list[list]) -> list[list[int]]:
    best = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(row[j], best[-1][j + 1], best[-1][j] + matching(x, y)))
        best.append(row)
    return best


def merged(a: list, b: list, pages: int | None = None) -> list:
    """Two wrappers with equal roots as one; unpaired children are kept in order."""
    one, two = a[3], b[3]
    if [x[0] for x in one] == [x[0] for x in two]:
        children = [merged(x, y, pages) for x, y in zip(one, two)]
    else:
        best, i, j, children = _table(one, two), len(one), len(two), []
        while i or j:
            if i and j and one[i - 1][0] == two[j - 1][0] and best[i][j] == best[i - 1][j - 1] + matching(one[i - 1], two[j - 1]):
                i, j = i - 1, j - 1
                children.append(merged(one[i], two[j], pages))
            elif i and best[i][j] == best[i - 1][j]:
                i -= 1
                children.append(one[i])
            else:
                j -= 1
                children.append(two[j])
        children.reverse()
    total = a[2] + (b[2] if pages is None else pages)
    if total >= RARE * AGREE:  # what so few pages have can't become template
        children = [c for c in children if c[2] * RARE >= total]
    return [a[0], a[1] if a[1] == b[1] else VARIES, total, children]


def fixed(tree: list) -> list[str]:
    """Place and hash of every text that most pages have and none has otherwise.
    If nothing varies, the pages are copies and tell nothing."""
    found, varies, least = [], False, max(AGREE, SHARE * tree[2])
    below = [(tree, "")]
    while below:
        (label, text, pages, children), place = below.pop()
        varies |= text == VARIES
        if label == "#" and text != VARIES and pages >= least:
            found.append(f"{place}{text}")
        below += [(c, f"{place}{label}>") for c in children]
    return found if varies else []


def main_text(html: str | None, template: set[str]) -> str:
    """The content blocks of a page, in order, one per line."""
    told: list[str] = []
    other: list[str] = []

    def walk(node: list, place: str) -> None:
        role = node[1]
        for child in node[2]:
            if child[0] != "#":
                walk(child, f"{place}{child[0]}>")
            elif role is True or role and 2 * child[2] <= len(child[1]):
                told.append(child[1])
            elif role is None and 2 * child[2] <= len(child[1]) and f"{place}{zlib.crc32(child[1].encode())}" not in template:
                other.append(child[1])

    walk(Page(html or "").root, ">")
    return "\n".join(told or other)


def host_of(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def common_in_lists(pages: DataFrame) -> DataFrame:
    """Of ``pages`` (host, texts), all different: the texts that most pages of a host
    have at a place that is in a long list on any of them: host, common."""
    texts = pages.select("host", F.inline("texts"))
    lists = texts.where("listed").select("host", "place").distinct()
    counts = texts.groupBy("host", "place", "text").agg(F.count("*").alias("having")).where(F.col("having") >= AGREE)
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = counts.join(lists, ["host", "place"], "left_semi").join(totals, "host").where(F.col("having") >= SHARE * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list(F.concat("place", F.col("text").cast("string"))).alias("common"))


def learn_templates(pages: DataFrame) -> DataFrame:
    """The template texts of every host of ``pages`` (host, html): host, template."""
    ship_by_value("bitext")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "html"):
            roots = [Page(html or "").root for html in rows.column("html").to_pylist()]
            trees = [json.dumps(wrapper(root), separators=(",", ":")) for root in roots]
            texts = pa.array(map(placed_texts, roots), pa.list_(pa.struct({"place": pa.string(), "text": pa.int64(), "listed": pa.bool_()})))
            hashes = pa.array(map(page_hash, roots), pa.int64())
            yield pa.record_batch([rows.column("host"), hashes, pa.array(trees, pa.string()), texts], names=["host", "page", "tree", "texts"])

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def passed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held, pa.string()), pa.array(map(json.dumps, held.values()), pa.string())], names=["host", "tree"])

        for rows in slices(batches, "tree"):
            for host, tree in zip(rows.column("host").to_pylist(), map(json.loads, rows.column("tree").to_pylist())):
                held[host] = merged(held[host], tree) if host in held else tree
            if len(held) > HELD_HOSTS:
                yield passed()
                held = {}
        yield passed()

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        trees = map(json.loads, rows["tree"])
        tree = next(trees)
        for other in trees:
            tree = merged(tree, other)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "tree": [json.dumps(tree)]})

    def settle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [sorted({*fixed(json.loads(t)), *(() if c is None else c)}) for t, c in zip(rows["tree"], rows["common"])]
            yield pd.DataFrame({"host": rows["host"], "template": list(map(json.dumps, found))})

    read_pages = pages.select("host", "html").mapInArrow(read, "host string, page long, tree string, texts array<struct<place: string, text: long, listed: boolean>>")
    different = tables.stored(read_pages.dropDuplicates(["host", "page"]), "page-trees")
    partial = different.select("host", "tree").mapInArrow(fold, "host string, tree string")
    # A large host has a wrapper from every task; they meet in two steps.
    some = partial.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(64))).applyInPandas(combine, "host string, tree string")
    wrappers = some.groupBy("host").applyInPandas(combine, "host string, tree string")
    return wrappers.join(common_in_lists(different), "host", "left").mapInPandas(settle, "host string, template string")


def extract(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's main ``text``; ``pages`` has a host column."""
    ship_by_value("bitext")
    others = [c for c in pages.columns if c != "html"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, set[str]] = {}
        for rows in slices(batches, "html"):
            text = []
            for html, template in zip(rows.column("html").to_pylist(), rows.column("template").to_pylist()):
                if template not in known:
                    known = {**known, template: set(json.loads(template or "[]"))} if len(known) < HELD_HOSTS else {template: set(json.loads(template or "[]"))}
                text.append(main_text(html, known[template]))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(text, pa.string())], names=[*others, "text"])

    joined = pages.join(templates, "host", "left").select(*others, "html", "template")
    return joined.mapInArrow(run, joined.select(*others, F.col("template").alias("text")).schema)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = tables.read(spark, sf_dir, "pages").select("page_id", "url", "html", host_of("url").alias("host"))
    # Read back from a file, the templates' size is known, and Spark sends them to all tasks only if it is small.
    templates = tables.stored(learn_templates(pages), "templates")
    return extract(pages, templates).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
