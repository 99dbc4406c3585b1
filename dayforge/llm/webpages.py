"""Main text of web pages: by markup where a page marks its article, else by what the host repeats."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.llm.frames import measured
from dayforge.llm.words import WordHashes, mixed, run_hashes
from dayforge.session import new_work_dir

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# Elements whose contents are not text of the page.
UNREAD = frozenset("script style title noscript template iframe object svg math canvas audio video textarea select".split())
# Elements that stand alone.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end where the next of their kind begins.
SELF_ENDING = frozenset("li td th tr dd dt".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
# Elements, roles and class or id words that mark what surrounds an article.
SIDE_ELEMENTS = frozenset("nav aside footer form button dialog menu head".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal"
    " nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related replies reply respond share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Of these, words for what never holds the page's own article.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promoted recommended related replies reply respond sponsor sponsored".split()
)
# Words that may stand beside them in the name of such an element inside an article.
FRAME_WORDS = frozenset(
    "area bar block body bottom box button buttons container form frame group inline inner item items js link links list outer panel row section slot text title top unit wrap wrapper".split()
)
# How firmly an element surrounds: a form or an element named after a part of the layout may still hold the article.
FORM, LAYOUT, APART = 1, 2, 3
# What an element marks: the main part of the page, or an article.
MAIN, ARTICLE = 1, 2
_MAIN_CLASSES = frozenset("article-body article-content articlebody entry-content post-body post-content story-body".split())

PAGE_BLOCKS = "text string, blocks array<string>, is_open boolean"


def _side(name: str, rest: str, in_article: bool) -> int:
    """FORM, LAYOUT or APART for an element that marks surroundings, else 0."""
    form = FORM if name == "form" else 0
    if name in SIDE_ELEMENTS and not form or name == "header" and not in_article:
        return APART
    if not rest or rest.isspace():
        return form
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(rest)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or "display:none" in found.get("style", "").replace(" ", "").lower():
        return APART
    role = found.get("role", "").lower()
    if role in SIDE_ROLES and role != "form":
        return APART
    form = FORM if role == "form" else form
    if name in ("html", "body", "main"):
        return form
    names = re.sub(r"\b(?:has|no|with|without)[-_]\S+", "", f"{found.get('class', '')} {found.get('id', '')}".lower())
    if in_article:
        # An article's own parts may be about any of these words, so only whole names count, and none on headings.
        names = " ".join(n for n in names.split() if name not in HEADINGS and SIDE_WORDS | FRAME_WORDS >= set(re.findall("[a-z]{2,}", n)))
    words = re.split(r"[^a-z]+", names)
    if SIDE_WORDS.isdisjoint(words):
        return form
    return LAYOUT if APART_WORDS.isdisjoint(words) else APART


def _main(name: str, rest: str) -> int:
    """MAIN or ARTICLE for an element that marks the page's own text, else 0."""
    if name in ("article", "main"):
        return ARTICLE if name == "article" else MAIN
    lowered = rest.lower() if "=" in rest else ""
    if "articlebody" in lowered or any(c in lowered for c in _MAIN_CLASSES):
        return ARTICLE
    return MAIN if 'role="main"' in lowered else 0


def page_blocks(page: str | None) -> tuple[str, list[str], bool]:
    """Split a page into its article's text, its other blocks, and whether no article is marked.

    A block is text between two elements that begin a new line; its white space is joined and its
    character references are decoded. Marked surroundings inside an article are left out of its text.
    Without any marked article, the other blocks are those outside marked surroundings.

    An article may stand in a form or in an element named after a part of the layout, but not among
    comments, adverts or related items (see ``_chosen``).
    """
    page = page or ""
    blocks: list[tuple[int, int, int, str]] = []
    open_elements: list[tuple[str, int, int, int]] = []
    side = main = depth = 0
    piece: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(piece)).split())
        piece.clear()
        if text:
            blocks.append((side, main, depth, text))

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            piece.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        if name in ENDS_PARAGRAPH and not tag["close"]:
            opened = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] not in INLINE), None)
            if opened is not None and open_elements[opened][0] == "p":
                _, side, main, depth = open_elements[opened]
                del open_elements[opened:]
        if tag["close"]:
            opened = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if opened is not None:
                if open_elements[opened][1:] != (side, main, depth):
                    end_block()
                    _, side, main, depth = open_elements[opened]
                del open_elements[opened:]
        elif name in UNREAD:
            if name in ("svg", "math") and tag["rest"].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag["rest"].endswith("/"):
            new_main = _main(name, tag["rest"])
            new_side = _side(name, tag["rest"], bool(main))
            if new_main or new_side:
                end_block()
            if name in SELF_ENDING:
                opened = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] not in INLINE), None)
                if opened is not None and open_elements[opened][0] == name:
                    _, side, main, depth = open_elements[opened]
                    del open_elements[opened:]
            open_elements.append((name, side, main, depth))
            side, main = max(side, new_side), max(main, new_main)
            depth += new_side == LAYOUT
            if new_main and side < APART:
                side, depth = 0, 0 if new_main == MAIN else depth
    piece.append(page[at:])
    end_block()
    return _chosen(blocks)


def _chosen(blocks: list[tuple[int, int, int, str]]) -> tuple[str, list[str], bool]:
    """Choose the article among blocks of (side, main, depth, text); returns what ``page_blocks`` does.

    ``depth`` counts the layout elements around a block, from the innermost <main>. A sidebar may hold teasers marked as
    articles, so the articles with the fewest count. If even these stand in a layout element and
    there is more text outside, that text is the main part if it is marked so; otherwise nothing is
    certain and the page is taken as one without a marked article. Such a page is read from its form
    too if that holds most of its text.
    """
    length = lambda chosen: sum(len(b[3]) for b in chosen)
    free = [b for b in blocks if not b[0]]
    least = min((depth for _, main, depth, _ in free if main == ARTICLE), default=0)
    shallower = [b for b in free if b[2] < least]
    is_open = not any(main for _, main, _, _ in free)
    if length(shallower) > length(b for b in free if b[2] == least):
        least -= 1
        is_open = not any(main for _, main, _, _ in shallower)
    if not is_open:
        inside = [bool(not side and main and depth <= least) for side, main, depth, _ in blocks]
        return " ".join(b[3] for b, i in zip(blocks, inside) if i), [b[3] for b, i in zip(blocks, inside) if not i], False
    in_form = [b for b in blocks if b[0] == FORM and not b[1]]
    if length(in_form) > length(free):
        free = [b for b in blocks if not b[0] or b[0] == FORM and not b[1]]
    return "", [b[3] for b in free or blocks], bool(free)


class HostSuffixes:
    """Suffix array over the blocks of one host's pages, sorted by each suffix's first ``run`` words.

    Suffixes end with their block, so a block shorter than ``run`` is compared as a whole.
    """

    def __init__(self, run: int, known: WordHashes):
        self.run, self.known = run, known

    def prefixes(self, blocks: list[str]) -> list[np.ndarray]:
        """A hash of the first ``run`` words of every suffix of every block."""
        out = []
        for block in blocks:
            hashes = self.known.of(block.encode("utf-8", "surrogatepass").split())
            out.append(run_hashes(hashes, self.run) if len(hashes) > self.run else mixed(run_hashes(hashes, len(hashes)) + np.uint64(len(hashes))))
        return out

    def repeats(self, pages: list[tuple[int, list[str]]]) -> Iterator[tuple[int, int]]:
        """Yield each distinct prefix with each distinct page that has it, in suffix order."""
        found = [(p, key) for key, blocks in pages for p in self.prefixes(blocks)]
        if not found:
            return
        prefix = np.concatenate([p for p, _ in found])
        page = np.repeat(np.array([key for _, key in found], np.int64), [len(p) for p, _ in found])
        order = np.lexsort((page, prefix))
        prefix, page = prefix[order], page[order]
        new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (page[1:] != page[:-1])])
        yield from zip(prefix[new].view(np.int64).tolist(), page[new].tolist())


def main_text(pages: DataFrame, run: int = 8, least_pages: int = 3) -> DataFrame:
    """Extract the main text of every page, as ``page_id``, ``url`` and ``text``.

    Takes ``page_id``, ``url`` and ``html``. Where a page marks its article, the text is the article
    without the menus, notices, adverts, forms, comments and the like marked inside it. Where no article
    is marked, the host decides: a stretch of ``run`` words or more (or a whole shorter block) that
    recurs on ``least_pages`` pages of the host with different contents is boilerplate, and the unique
    stretches between are the text. What marked pages have outside their article counts as evidence.

    Each task sorts the suffixes of the blocks it holds, host by host, and reports every prefix once a
    page; Spark adds up the pages over all tasks, so a host may span any number of them. Pages with
    the same text count once; pages that differ in any word of it count apart. Null and empty pages, and pages without text, give an empty text. Pages with a null
    url form a host of their own. Repeated rows stay; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))

    @F.pandas_udf(PAGE_BLOCKS)
    def parsed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_blocks(t) for t in texts], columns=["text", "blocks", "is_open"])

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for name, own in batch.groupby("host"):
                rows = HostSuffixes(run, known).repeats(list(zip(own["page"], own["blocks"])))
                yield pd.DataFrame(rows, columns=["prefix", "page"]).assign(host=name)

    @F.pandas_udf("array<long>")
    def prefixes(blocks: pd.Series) -> pd.Series:
        array = HostSuffixes(run, WordHashes())
        return blocks.map(lambda own: np.concatenate([p.view(np.int64) for p in array.prefixes(own)]) if len(own) else np.empty(0, np.int64))

    @F.pandas_udf("string")
    def unique_text(blocks: pd.Series, repeated: pd.Series) -> pd.Series:
        array = HostSuffixes(run, WordHashes())
        return pd.Series([_without(own, array, run, set() if gone is None else set(gone)) for own, gone in zip(blocks, repeated)], dtype=object)

    path = f"{new_work_dir(pages.sparkSession, 'pages')}/parts"
    parts = pages.select("page_id", "url", host.alias("host"), parsed("html").alias("p")).select("page_id", "url", "host", "p.*")
    parts.select("*", F.xxhash64("text", "blocks").alias("page"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    known_parts = pages.sparkSession.read.parquet(path)
    marked = known_parts.where("not is_open").select("page_id", "url", "text")
    unmarked = known_parts.where("is_open")
    if unmarked.isEmpty():
        return marked
    hosts = measured(unmarked.select("host").distinct())
    evidence = known_parts.where("size(blocks) > 0").join(hosts, "host", "left_semi").select("host", "page", "blocks")
    counted = evidence.mapInPandas(suffixes, "prefix long, page long, host string").distinct().groupBy("host", "prefix").agg(F.count(F.lit(1)).alias("n"))
    boilerplate = counted.where(F.col("n") >= least_pages).select("host", "prefix")
    gone = (
        unmarked.select("row", "host", F.explode(F.array_distinct(prefixes("blocks"))).alias("prefix"))
        .join(boilerplate, ["host", "prefix"])
        .groupBy("row")
        .agg(F.collect_list("prefix").alias("gone"))
    )
    rest = unmarked.join(gone, "row", "left").select("page_id", "url", unique_text("blocks", "gone").alias("text"))
    return marked.unionByName(rest)


def _without(blocks: list[str], array: HostSuffixes, run: int, repeated: set[int]) -> str:
    """The blocks without the words covered by a repeated prefix."""
    kept = []
    for block, prefixes in zip(blocks, array.prefixes(blocks)):
        words = block.split()
        covered = np.zeros(len(words) + 1, np.int64)
        for at, prefix in enumerate(prefixes.view(np.int64).tolist()):
            if prefix in repeated:
                covered[at] += 1
                covered[min(at + run, len(words))] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept += [w for w, g in zip(words, gone.tolist()) if not g]
    return " ".join(kept)
