"""Main text of web pages, with each site's template removed.

Element subtrees are hashed, tags and text together, and counted per host by
Spark, once for each distinct text, so that copies of a page do not make it template.
A subtree that recurs on many pages of its host is template and is deleted wherever
it stands.  Menus, footers, adverts, forms and the like are left out by their
element, role or class as well, since a small site has too few pages to show what
recurs.  Nothing of that leaves out an element that holds the page's article or, for
forms, dialogs and classes where no article is marked, most of the page's text.

Inside an article, plain prose without links, forms or classes is template only if
most pages of the host repeat it: a standing phrase belongs to its story.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("head title script style noscript template iframe svg button select textarea".split())
LEFT_OUT = frozenset("nav header footer aside menu".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search alert".split())
#: Often left out, but some sites wrap the whole page in one.
WRAPPERS = frozenset(("form", "dialog"))
IN_HEAD = frozenset("head title base link meta script style noscript template".split())
CONTROLS = frozenset("a form input button select textarea".split())
TELLING = (r"(?:ads?|adverts?|advertisements?|advertising|sponsors?|sponsored|promos?|promotions?|promoted|nav|navbar|navigation|menu|sidebar|footer"
           r"|cookies?|consent|notice|banner|popup|newsletter|comments?|responses|replies|disqus|share|sharing|social|breadcrumbs?)")
PLACES = (r"(?:site|page|user|reader|visitor|main|global|primary|secondary|top|bottom|left|right|box|bar|list|links?|items?|buttons?|icons?|widget|container|wrapper|wrap"
          r"|section|area|block|slot|unit|signup|form|thread|media|\d+)")
#: Whole names: "site-footer" and "cookie-banner", but neither "no-sidebar" nor "share-price".
LEFT_OUT_CLASSES = re.compile(rf"(?<!\S)(?:{PLACES}[_-]+)*{TELLING}(?:[_-]+(?:{TELLING}|{PLACES}))*(?!\S)", re.I)
BLOCKS = frozenset("""address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li
    main ol p pre section summary table tbody td tfoot th thead tr ul header footer nav aside form""".split())
MAIN = frozenset(("article", "main"))
LEAST_PAGES = 5
LEAST_SHARE = 0.1
PROSE_SHARE = 0.5
MANY_PAGES = 2_000
COUNTED = "content long, trees array<long>"


class Subtree:
    """An element with all it holds; ``around`` and ``named_around`` link to the next ones further out."""

    __slots__ = ("hash", "tag", "silent", "article", "length", "around", "named", "named_around", "firm", "stays", "marked", "dropped", "seen")

    def __init__(self, tag: str, seed: str, above: Subtree | None):
        self.hash, self.tag, self.length = zlib.crc32(seed.encode("utf-8", "replace")), tag, 0
        self.silent = tag in NO_TEXT or bool(above and above.silent)
        self.article = tag in MAIN or bool(above and above.article)
        self.around = above
        # The innermost subtree, this one included, that its element, role or class may leave out.
        self.named = self.named_around = above.named if above else None
        self.firm = self.stays = self.marked = self.dropped = self.seen = False


class PageParser(HTMLParser):
    """Collects text blocks and the hashes of the subtrees around each.

    A block holds its pieces (text, innermost subtree around it) and starts in the
    subtree of its first piece.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[Subtree] = []
        self.tags: Counter[str] = Counter()
        self.trees: list[Subtree] = []
        self.length = 0
        self.blocks: list[list[tuple[str, Subtree | None]]] = []
        self.fresh = True
        self.feed(html)
        self.close()
        while self.open:
            self._shut()
        self._keep_main_part()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD and self.tags["head"]:
            self.handle_endtag("head")  # its end may be left out
        if tag in BLOCKS:
            self.fresh = True
            ends = {"p"} if tag != "li" else {"p", "li"}
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i].tag
                if name in ends:
                    while len(self.open) > i:
                        self._shut()
                    break
                if name in BLOCKS:
                    break
        above = self.open[-1] if self.open else None
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif above and tag in CONTROLS:
                above.marked = True
            return
        known = dict(attrs)
        tree = Subtree(tag, f"{tag} {known.get('class')}", above)
        names = [known[k] for k in ("class", "id") if known.get(k)]
        tree.marked = bool(names) or tag in CONTROLS
        # A page's header inside its article is the article's own heading.
        tree.firm = (tag in LEFT_OUT and not (tag == "header" and above and above.article)) or known.get("role") in LEFT_OUT_ROLES
        if tree.firm or (tag not in MAIN and tag not in ("html", "body") and (
                tag in WRAPPERS or known.get("role") in WRAPPERS or any(map(LEFT_OUT_CLASSES.search, names)))):
            tree.named = tree
        self.open.append(tree)
        self.trees.append(tree)
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        if self.tags[tag]:
            while self._shut() != tag:
                pass

    def _shut(self) -> str:
        tree = self.open.pop()
        self.tags[tree.tag] -= 1
        if tree.tag in BLOCKS:
            self.fresh = True
        if self.open:
            above = self.open[-1]
            above.hash = hash((above.hash, tree.hash))
            above.length += tree.length
            above.marked |= tree.marked
        return tree.tag

    def _keep_main_part(self) -> None:
        """Let those subtrees stay, whatever marks them, that hold the longest article or, without one, most of the text."""
        article = max((t for t in self.trees if t.tag in MAIN), key=lambda t: t.length, default=None)
        if article and article.length:
            around = article.named
            while around:
                around.stays, around = True, around.named_around
        else:
            kept = self.length - sum(t.length for t in self.trees if t.firm and not (t.named_around and t.named_around.firm))
            for tree in self.trees:
                tree.stays = tree.named is tree and not tree.firm and 2 * tree.length > kept

    @staticmethod
    def _kept(tree: Subtree | None) -> bool:
        named = tree and tree.named
        while named and named.stays:
            named = named.named_around
        return not named

    def handle_data(self, data: str) -> None:
        blank = data.isspace()
        if self.open and self.open[-1].tag == "head" and not blank:
            self.handle_endtag("head")
        above = self.open[-1] if self.open else None
        if above:
            above.hash = hash((above.hash, zlib.crc32(data.encode("utf-8", "replace"))))
            if above.silent:
                return
        if self.fresh:
            self.blocks.append([])
            self.fresh = False
        self.blocks[-1].append((data, above))
        if not blank:
            self.length += len(data)
            if above:
                above.length += len(data)

    def template_candidates(self) -> list[int]:
        """Hashes of subtrees that could be template: those that hold kept text."""
        for pieces in self.blocks:
            if any(not data.isspace() and self._kept(tree) for data, tree in pieces):
                tree = pieces[0][1]
                while tree and not tree.seen:
                    tree.seen, tree = True, tree.around
        return list({t.hash for t in self.trees if t.seen and t.tag in BLOCKS and t.tag not in ("html", "body")})

    def text(self, templates: frozenset[int] = frozenset(), everywhere: frozenset[int] = frozenset()) -> str:
        """Kept blocks in page order; those of articles alone if they hold most of what is kept.

        ``templates`` are hashes of recurring subtrees, ``everywhere`` those on most pages of the host.
        """
        for tree in self.trees:  # from the outside in
            recurs = tree.hash in everywhere or (tree.hash in templates and (tree.marked or not tree.article))
            tree.dropped = bool(tree.around and tree.around.dropped) or (recurs and tree.tag in BLOCKS)
        found = []
        for pieces in self.blocks:
            first = pieces[0][1]
            if not (first and first.dropped):
                found.append((" ".join("".join(data for data, tree in pieces if self._kept(tree)).split()), bool(first and first.article)))
        marked = 2 * sum(len(text) for text, article in found if article) > sum(len(text) for text, _ in found)
        return "\n".join(text for text, article in found if text and (article or not marked))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE, many_pages: int = MANY_PAGES) -> DataFrame:
    """(page_id, url, text) for every page; null or empty html gives the empty text.

    A subtree is template if it recurs on ``least_pages`` pages of its host and on
    ``least_share`` of them, or on ``many_pages`` however large the host is.  Plain prose
    of an article must be on ``PROSE_SHARE`` of them.  Pages with the same text count as one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def candidates(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            pages = [PageParser(h or "") for h in htmls]
            yield pd.DataFrame({"content": [xxhash.xxh64_intdigest(p.text().encode("utf-8", "replace")) - 2**63 for p in pages],
                                "trees": [p.template_candidates() for p in pages]})

    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([PageParser(h or "").text(*(frozenset(() if t is None else t) for t in found)) for h, *found in zip(*batch, strict=True)])

    candidates.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    extract.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    # A page's own text is counted as the subtree null, which gives the number of distinct pages.
    counted = rows.select("host", F.pandas_udf(candidates, COUNTED)("html").alias("c"))
    trees = counted.select("host", "c.content", F.explode(F.concat(F.array(F.lit(None).cast("long")), "c.trees")).alias("tree")).distinct()
    common = stored(trees.groupBy("host", "tree").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages), "page-subtrees")
    sizes = common.where("tree is null").select("host", F.col("n").alias("pages"))
    templates = stored(
        common.where("tree is not null").join(sizes, "host").where((F.col("n") >= F.col("pages") * least_share) | (F.col("n") >= many_pages))
        .groupBy("host").agg(F.collect_list("tree").alias("templates"),
                             F.collect_list(F.when(F.col("n") >= F.col("pages") * PROSE_SHARE, F.col("tree"))).alias("everywhere")), "page-templates")
    return rows.join(templates, "host", "left").select(
        "page_id", "url", F.pandas_udf(extract, "string")("html", "templates", "everywhere").alias("text"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return main_text(corpus_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
