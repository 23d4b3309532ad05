"""Main text of web pages, without what a site's template repeats."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A subtree belongs to the template if this many pages of a host or of its section have it, and this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.3
#: Parts that the pages of each section are dealt into, so that a large host is the work of many tasks.
SALTS = 64

#: Elements whose content is never shown as text.
HIDDEN = "title|script|style|template|noscript|iframe|svg|object|canvas|select|textarea|math|audio|video"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<({HIDDEN})(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Start tags that end an open element of the same kind, and what such an element stands in.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
}
#: Elements that hold no main text, and words that say so in a class, id or role.
ASIDE = frozenset("nav footer aside form menu button dialog".split())
ASIDE_WORDS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert advertisement advertising adverts sponsor "
    "sponsored promo promotion banner cookie cookies consent notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup login share sharing social related recommended breadcrumb breadcrumbs comment comments disqus reply "
    "replies pagination pager search widget toolbar complementary contentinfo dialog form".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "parent", "aside", "parts", "hash")

    def __init__(self, tag: str, parent: Element | None, aside: bool):
        self.tag, self.parent, self.aside, self.parts, self.hash = tag, parent, aside, [], 0


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    return tag not in ("html", "body", "main") and any(
        word in ASIDE_WORDS
        for found in NAMES.findall(attributes)
        for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower())
    )


def parse(page: str) -> Element:
    """The tree of a page's elements and texts; missing end tags are put where browsers put them."""
    root = here = Element("", None, False)
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            here.parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        if token[2] or token[5]:
            up = here
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                here = up.parent
            continue
        if tag in VOID:
            here.parts.append("\n" if tag == "hr" else " ")
            if tag == "hr":
                here.parts.append(Element("hr", here, False))
            continue
        ends, within = CLOSES.get(tag, (None, None))
        if ends is None and tag in BLOCKS:
            ends, within = {"p"}, BLOCKS - {"p"}
        up = here if ends else root
        while up is not root and up.tag not in within:
            if up.tag in ends:
                here = up.parent
                if tag not in ("tr",):
                    break
            up = up.parent
        child = Element(tag, here, _is_aside(tag, token[4] or token[7] or ""))
        here.parts.append(child)
        if not (token[4] or token[7] or "").endswith("/") or tag in BLOCKS:
            here = child
    here.parts.append(page[at:])
    return root


def _walk(root: Element) -> list[Element]:
    """All elements, each after those it stands in."""
    order, at = [root], 0
    while at < len(order):
        order.extend(p for p in order[at].parts if isinstance(p, Element))
        at += 1
    return order


def hash_subtrees(root: Element) -> list[Element]:
    """Give every element a hash of its tag, texts and subtrees; return the blocks with text."""
    found = []
    for element in reversed(_walk(root)):
        parts = [p.hash.to_bytes(8) if isinstance(p, Element) else " ".join(p.split()).encode() for p in element.parts]
        content = b"\0".join([p for p in parts if p and p != bytes(8)])
        element.hash = xxhash.xxh64_intdigest(element.tag.encode() + b"\0" + content) >> 1 if content else 0
        if content and element.tag in BLOCKS:
            found.append(element)
    return found


def _keep_around_main_part(order: list[Element]) -> None:
    """Elements around the page's article or main part are no asides for their name, nor a form around it.

    If articles stand in several such elements, those in the fewest and the longest one count; the
    others are teasers or comments beside them.
    """
    found = []
    for element in order:
        if element.tag in ("article", "main") and element.hash and not element.aside:
            around, up = [], element.parent
            while up and not (up.aside and up.tag in ASIDE and up.tag != "form"):
                around += [up] if up.aside else []
                up = up.parent
            if not up:
                found.append((around, element))
    if any(around for around, _ in found):
        least = min(len(around) for around, _ in found)
        longest = max(found, key=lambda f: sum(len(p) for e in _walk(f[1]) for p in e.parts if isinstance(p, str)))
        for around in [longest[0], *(a for a, _ in found if len(a) == least)]:
            for element in around:
                element.aside = False


def main_text(root: Element, template: frozenset[int] | set[int]) -> str:
    """Blocks of the page's main text, without subtrees whose hash is in ``template``.

    What the template repeats goes first, articles included, unless the page has no other one. If the
    page then marks an article or a main part, only that counts, and paragraphs and headings in it
    stay even if other pages repeat them.
    """
    order = _walk(root)
    repeated: set[int] = set()  # elements of the template and all that they hold
    for element in order:
        if element.hash and element.hash in template or id(element.parent) in repeated:
            repeated.add(id(element))
    _keep_around_main_part(order)
    outside: set[int] = set()  # elements in one that is left out
    marked: dict[str, list[Element]] = {"article": [], "main": []}
    for element in order:
        if element.aside and element.tag != "article" or id(element.parent) in outside:
            outside.add(id(element))
        elif element.tag in marked and element.hash:
            marked[element.tag].append(element)
    tops = [a for a in marked["article"] if id(a) not in repeated] or marked["article"] or marked["main"]
    blocks, line = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    inner = bool(tops)
    stack: list = [t for t in reversed(tops or [root])]
    seen: set[int] = set()
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif id(part) not in seen:
            seen.add(id(part))
            own = part.tag == "header" and inner  # an article's own heading
            if part.aside and part not in tops and not own or (
                part.hash in template and part.hash and part not in tops and not (inner and part.tag in PROSE)
            ):
                end()
                continue
            block = part.tag in BLOCKS
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return "\n\n".join(blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, str, int]] = Counter()
        for host, section, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            counts.update({(host, section, e.hash) for e in hash_subtrees(parse(page.as_py() or ""))})
        columns = [*zip(*counts)] or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip((*columns, counts.values()), kinds)], ["host", "section", "hash", "n"]
        )


def _templates(counted: DataFrame, places: DataFrame) -> DataFrame:
    """The ``template`` of each row of ``places``: what its host's pages share, and what its section's do.

    ``counted`` has the pages ``n`` of each ``host``, ``section`` and ``hash``, in any number of rows.
    """
    keys = ["host", "section"]
    # dealt by hash once, both counts need no further exchange; a null section stands for the whole host
    counts = counted.repartition("hash").groupBy(*keys, "hash").agg(F.sum("n").alias("n")).groupBy("host", "hash").agg(
        F.sum("n").alias("n"), F.collect_list(F.when(F.col("n") >= LEAST_PAGES, F.struct("section", "n"))).alias("sections")
    ).where(F.col("n") >= LEAST_PAGES)
    whole = F.array(F.struct(F.lit(None).cast("string").alias("section"), "n"))
    often = counts.select("host", "hash", F.inline(F.concat(whole, "sections")))
    sizes = places.groupBy(*keys).agg(F.sum("pages").alias("pages")).unionByName(
        places.groupBy("host").agg(F.sum("pages").alias("pages")).withColumn("section", F.lit(None).cast("string"))
    ).select(F.col("host").alias("of"), F.col("section").alias("part"), "pages")
    shared = often.join(sizes, (F.col("host") == F.col("of")) & F.col("section").eqNullSafe(F.col("part"))).where(
        F.col("n") >= LEAST_SHARE * F.col("pages")
    ).groupBy("of", "part").agg(F.collect_list("hash").alias("hashes"))
    here = (F.col("host") == F.col("of")) & (F.col("part").isNull() | (F.col("part") == F.col("section")))
    own = [c for c in places.columns if c != "pages"]
    return places.join(shared, here).groupBy(*own).agg(F.flatten(F.collect_list("hashes")).alias("template"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Spark counts on how many pages of its host, and of its section there (the first segment of the
    path), each element subtree occurs. Subtrees on at least ``LEAST_PAGES`` pages and ``LEAST_SHARE``
    of either are template and are deleted; as a page has so many elements only, that is a short list. Menus, footers, side bars,
    adverts, notices, forms and comments go by their elements and names as well.

    Returns ``page``, a struct of all columns of ``pages``, and ``text``: blocks in page order,
    divided by an empty line, each with single spaces. It is empty for null and empty pages. Pages
    without a host in their address count as one host.
    """
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host")
    section = F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*/+([^/?#]+)", 1).alias("section")
    keys = [host, section]
    told = [F.col(f"`{c}`") for c, kind in pages.dtypes if c != html_col and "map<" not in kind]
    salt = F.pmod(F.xxhash64(*told), F.lit(SALTS)).alias("salt")
    rows = pages.select(*keys, salt, F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    field = pages.columns.index(html_col)
    counted = pages.select(*keys, F.col(f"`{html_col}`").alias("html")).mapInArrow(
        _subtrees, "host string, section string, hash long, n long"
    )
    places = pages.select(*keys, salt).groupBy("host", "section", "salt").agg(F.count(F.lit(1)).alias("pages"))
    templates = _templates(counted, places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(0).flatten()[field], batch.column(1).to_pylist()):
                root = parse(page.as_py() or "")
                hash_subtrees(root)
                texts.append(main_text(root, set(template or ())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    joined = rows.join(templates, ["host", "section", "salt"], "left").select("page", "template")
    return joined.mapInArrow(run, T.StructType().add(rows.schema["page"]).add("text", "string"))
