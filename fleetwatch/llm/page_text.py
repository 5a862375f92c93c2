"""Main text of web pages.

Markup tells most of a page apart: an article element holds the text; menus,
footers, adverts, forms and comments are named as such.  What markup leaves
open is decided by a suffix array of the host's text outside articles, to which
every page adds: long runs of words that recur on distinct pages are
boilerplate.  Open are all parts of pages without an article, and parts inside
articles whose names only contain a boilerplate word.

The array is built in pieces, so that a host may have any size.  A piece holds
all places of the host with the same key.  The key of a run of words is the
least hash of the shorter runs in it, so equal runs always meet in one piece.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import WordHashes, runs_of_words
from fleetwatch.llm.storage import saved
from fleetwatch.llm.url_rules import url_host

#: A run is boilerplate if it has so many words and recurs on so many pages.  The words are a power of two.
RUN_WORDS, RUN_PAGES = 8, 3
#: Words of the shorter runs that give a run its key.
KEY_WORDS = 6
#: Bits that mark the keys of a host; as many as Spark's bitmaps have.
KEY_BITS = 32_768
#: Stretches of words after which a task starts a new suffix array, once all with the same key are in.
PIECE = 20_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)(?![\w:-])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*+)(?=[^>]*+>)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-z/!?][^<>]*\Z", re.S | re.I)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
#: Elements without text of the page, which may stand inside a sentence.
_UNREAD = {"svg", "math", "select", "object", "template", "noscript"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end tags and left-out end tags do not reach beyond.
_SCOPE = ("table", "td", "th", "caption")
_TABLE_PARTS = {"caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: For a start tag, the open elements that it ends and the elements beyond which it ends none.
_IMPLIED = defaultdict(list)
for _tags, _ended, _limits in (
        ("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
         "header hgroup hr li dd dt main menu nav ol p pre search section summary table ul", ("p",), (*_SCOPE, "button")),
        ("body", ("head",), ()), ("li", ("li",), (*_SCOPE, "ul", "ol", "menu")), ("dd dt", ("dd", "dt"), (*_SCOPE, "dl")),
        ("option optgroup", ("option",), ("select",)), ("optgroup", ("optgroup",), ("select",)), ("button", ("button",), _SCOPE),
        ("td th", ("td", "th"), ("tr", "table")), ("tr", ("tr", "caption", "colgroup"), ("table",)),
        ("thead tbody tfoot", ("thead", "tbody", "tfoot", "caption", "colgroup", "tr"), ("table",)),
        ("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu ol p pre s small span "
         "strong strike sub sup table tt u ul", ("svg", "math"), ("foreignobject", "desc", "annotation-xml")),
        ("input textarea", ("select",), _SCOPE)):
    for _tag in _tags.split():
        _IMPLIED[_tag].append((_ended, _limits))
_IMPLIED = dict(_IMPLIED)
_CHROME_TAGS = {"nav", "aside", "footer", "form", "menu", "button", "dialog"}
#: Words in class, id and role names that mark a part as no article text.
_CHROME_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
                 "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social",
                 "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "comment",
                 "comments", "replies", "disqus", "related", "recommended", "pagination", "widget", "complementary",
                 "contentinfo"}


def _is_doubtful(tag: str, attributes: str) -> bool:
    """Whether a part of an article has a name that contains a boilerplate word among others."""
    return tag not in ("article", "main") and "=" in attributes and bool(_CHROME_NAMES.intersection(
        re.split(r"[^a-z]+", " ".join(_NAMED.findall(attributes)).lower())))


def _is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _CHROME_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "head", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    names = " ".join(_NAMED.findall(attributes)).lower() if "=" in attributes else ""
    if in_article:  # a name must say so as a whole: "social-share" marks buttons, "share-price" may mark a paragraph
        words = (set(re.findall("[a-z]+", name)) for name in names.split())
        return any(w and w <= _CHROME_NAMES for w in words)
    return bool(_CHROME_NAMES.intersection(re.split(r"[^a-z]+", names)))


class _OpenElements:
    """The elements open at a place of a page, with left-out end tags supplied as HTML does.

    ``articles`` are the places of open article and main elements.  Only their own end tags end those: a stray end tag
    must not cut an article short.  ``doubtful`` are those of parts with doubtful names.  ``skipping`` names the element whose text is not read.  Other elements that stand
    inside a sentence are not followed.
    """

    def __init__(self):
        self.stack, self.places, self.articles, self.doubtful, self.skipping = [], defaultdict(list), [], [], ""

    def open(self, tag: str, skipped: bool, doubtful: bool = False):
        if tag in _INLINE and not skipped and tag != self.skipping:
            return
        if tag in ("article", "main") and not skipped and not self.skipping:
            self.articles.append(len(self.stack))
        if doubtful:
            self.doubtful.append(len(self.stack))
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, skipped))
        if skipped:
            self.skipping = tag

    def _last(self, tags: tuple) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def _end(self, at: int):
        while len(self.stack) > at:
            tag, skipped = self.stack.pop()
            self.places[tag].pop()
            if skipped:
                self.skipping = ""
        for places in (self.articles, self.doubtful):
            while places and places[-1] >= at:
                places.pop()

    def _end_last(self, tags: tuple, limits: tuple):
        at = self._last(tags)
        if at >= 0 and at > self._last(limits) and (not self.articles or at > self.articles[-1] or tags[0] in ("article", "main")):
            self._end(at)

    def starts(self, tag: str):
        """End what a start tag ends."""
        for ended, limits in _IMPLIED.get(tag, ()):
            self._end_last(ended, limits)
        if tag in _HEADINGS and self.stack and self.stack[-1][0] in _HEADINGS:
            self._end(len(self.stack) - 1)

    def ends(self, tag: str):
        """End the nearest element of an end tag and all inside it; an end tag without one ends nothing."""
        self._end_last((tag,), () if tag == "table" else ("table",) if tag in _TABLE_PARTS else _SCOPE)


def parts_of_page(html: str) -> tuple[list, list]:
    """Blocks of text inside an article or main element, and blocks that markup leaves open.

    Character references are decoded and white space becomes single spaces.
    Menus, footers, adverts and the like are in neither list.  They end with
    their end tag, or where HTML ends them without one.
    """
    return _all_parts(html)[:2]


def _all_parts(html: str) -> tuple[list, list, list, str]:
    """The parts of a page, which blocks of the article are doubtful, and the text of menus, footers, adverts and the like."""
    article, loose, doubtful, text, chrome = [], [], [], [], []
    elements, at = _OpenElements(), 0

    def close_block(inside: bool, doubt: bool):
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            if inside and doubt:
                doubtful.append(len(article))
            (article if inside else loose).append(block)

    for token in _TOKEN.finditer(html):
        if not elements.skipping:
            text.append(unescape(html[at:token.start()]))
        elif elements.skipping not in _UNREAD:
            chrome.append(unescape(html[at:token.start()]))
        at, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if elements.skipping and (tag not in _INLINE or tag == elements.skipping):
            chrome.append(" ")
        ends, inside, doubt = bool(token[2]), bool(elements.articles), bool(elements.doubtful)
        if not ends:
            elements.starts(tag)
        elif tag not in ("body", "html"):  # what follows them still belongs to the open elements
            elements.ends(tag)
        if not elements.skipping:
            if tag == "br":
                text.append("\n")
            elif tag not in _INLINE and tag not in _UNREAD:
                close_block(inside, doubt)
        if not ends and tag not in _VOID and not token[4].endswith("/"):
            inside = bool(elements.articles)
            skipped = not elements.skipping and (tag in _UNREAD or _is_chrome(tag, token[4], inside))
            if skipped and tag not in _UNREAD:
                close_block(inside, bool(elements.doubtful))
            elements.open(tag, skipped, inside and not skipped and not elements.skipping and _is_doubtful(tag, token[4]))
    if not elements.skipping:
        text.append(unescape(html[at:]))
    close_block(bool(elements.articles), bool(elements.doubtful))
    return article, loose, doubtful, " ".join("".join(chrome).split())


def _covered(common: np.ndarray) -> np.ndarray:
    """Whether each word lies in a common run, from whether the run that starts at it is common."""
    edges = np.zeros(len(common) + RUN_WORDS, np.int64)
    np.add.at(edges, np.flatnonzero(common), 1)
    np.add.at(edges, np.flatnonzero(common) + RUN_WORDS, -1)
    return np.cumsum(edges)[:len(common)] > 0


def repeated_words(pages: list[list[str]], owners: list[int] | None = None) -> list[np.ndarray]:
    """For each page's words, whether they lie in a run that recurs on several pages.

    The suffixes of all pages' words are sorted by their first RUN_WORDS words
    by doubling: the order by 2n words follows from the order by n words.
    Lists of words with the same owner count as one page.
    """
    numbers, own = {}, len(pages)
    words = [np.array([numbers.setdefault(w, own + len(numbers)) for w in p] + [i], np.int64) for i, p in enumerate(pages)]
    lengths = [len(w) for w in words]
    page = np.repeat(np.unique(np.arange(own) if owners is None else owners, return_inverse=True)[1], lengths)
    rank, length, size = np.concatenate(words), 1, len(page)
    while length < RUN_WORDS:
        after = np.concatenate([rank[length:], -np.arange(1, min(length, size) + 1)])[:size]
        order = np.lexsort((after, rank))
        new = np.concatenate(([False], (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        length *= 2
    pairs = np.unique(rank * own + page) // own
    covered = _covered(np.bincount(pairs, minlength=size)[rank] >= RUN_PAGES)
    return [c[:-1] for c in np.split(covered, np.cumsum(lengths)[:-1])]


def _without(blocks: list[str], covered: np.ndarray) -> str:
    """The blocks, one to a line, without the covered words."""
    ends = np.cumsum([block.count(" ") + 1 for block in blocks])[:-1]
    kept = [" ".join(w for w, c in zip(block.split(" "), gone) if not c) for block, gone in zip(blocks, np.split(covered, ends))]
    return "\n".join(block for block in kept if block)


def _open_parts(article: list[str], loose: list[str], doubtful: list[int], chrome: str) -> list[dict]:
    """Text to compare with other pages, and the place of its first word in the page's text, -1 if it is not part of that."""
    if not article:
        parts = [(0, " ".join(loose)), (-1, chrome)]
    else:
        parts, first, last = [(-1, " ".join([*loose, chrome]))], [0, *accumulate(b.count(" ") + 1 for b in article)], None
        for i in doubtful:
            if last == i - 1:
                parts[-1] = (parts[-1][0], f"{parts[-1][1]} {article[i]}")
            else:
                parts.append((first[i], article[i]))
            last = i
    return [{"start": start, "words": words, "whole": bool(article) and start >= 0} for start, words in parts if words.count(" ") >= RUN_WORDS - 1]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page before comparison, what tells the page from copies of it, and its open parts.

    Copies of an article have the same first block, its headline.
    """
    for batch in batches:
        texts, stories, parts = [], [], []
        for html in batch.column(2).to_pylist():
            article, loose, doubtful, chrome = _all_parts((html or b"").decode("utf-8", "replace"))
            texts.append("\n".join(article or loose))
            story = article[0] if article else f"{texts[-1]}\n{chrome}"
            stories.append(int.from_bytes(blake2b(story.encode(), digest_size=7).digest(), "little"))
            parts.append(_open_parts(article, loose, doubtful, chrome))
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:2], pa.array(texts, pa.string()), pa.array(stories, pa.int64()),
            pa.array(parts, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.string()), ("whole", pa.bool_())])))],
            ["page_id", "url", "text", "_story", "_parts"])


def _stretches(words: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and end of the stretches whose runs of RUN_WORDS words have the same key; each run is in one."""
    if len(words) < RUN_WORDS:
        return (np.zeros(0, np.int64),) * 3
    short = runs_of_words(hashes.of([w.encode() for w in words]), KEY_WORDS)
    keys = sliding_window_view(short, RUN_WORDS - KEY_WORDS + 1).min(axis=1).view(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], starts, np.append(starts[1:], len(keys)) + RUN_WORDS - 1


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_host``, ``_story`` and ``_key`` of all runs in open parts."""
    hashes = WordHashes()
    for batch in batches:
        found = list({(host, story, key) for host, story, parts in zip(*(c.to_pylist() for c in batch.columns))
                      for part in parts for key in _stretches(part["words"].split(" "), hashes)[0].tolist()})
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["_host", "_story", "_key"])


_PLACES = pa.schema([("_host", pa.int64()), ("_key", pa.int64()), ("_words", pa.string()), ("_stories", pa.list_(pa.int64())),
                     ("_rows", pa.list_(pa.int64())), ("_starts", pa.list_(pa.int32()))])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with a key that the host's bitmap marks, equal ones of a batch together, and where they stand."""
    hashes = WordHashes()
    for batch in batches:
        found = defaultdict(lambda: (set(), [], []))
        for host, row, story, parts, bits in zip(*(c.to_pylist() for c in batch.columns)):
            marked = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
            for part in parts:
                words = part["words"].split(" ")
                keys, starts, ends = _stretches(words, hashes)
                for i in np.flatnonzero(marked[keys & (KEY_BITS - 1)]).tolist():
                    stories, rows, places = found[host, int(keys[i]), " ".join(words[starts[i]:ends[i]])]
                    if len(stories) < RUN_PAGES:
                        stories.add(story)
                    if part["start"] >= 0:
                        rows.append(row)
                        places.append(part["start"] + int(starts[i]))
        yield pa.RecordBatch.from_pylist([dict(zip(_PLACES.names, (*k, list(v[0]), *v[1:]))) for k, v in found.items()], _PLACES)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_row`` and the places of its repeated words, from stretches that come by host and key."""
    held, last = [], (None, None)

    def repeated():
        lists = [(words.split(" "), story) for _, _, words, stories, _, _ in held for story in stories]
        covered = iter(repeated_words(*map(list, zip(*lists))))
        rows, gone = [], []
        for *_, stories, pages, starts in held:
            places = np.flatnonzero([next(covered) for _ in stories][0])
            if len(places):
                rows += pages
                gone += [places + start for start in starts]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(gone, pa.list_(pa.int32()))], ["_row", "_gone"])

    for batch in batches:
        for place in zip(*(c.to_pylist() for c in batch.columns)):
            if held and place[:2] != last and (place[0] != last[0] or len(held) >= PIECE):
                yield repeated()
                held = []
            last = place[:2]
            held.append(place)
    if held:
        yield repeated()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages that come with the places of repeated words.

    A doubtful part of an article is left out if all of it is repeated, and else stays whole.
    """
    for batch in batches:
        texts = []
        for text, parts, gone in zip(*(c.to_pylist() for c in batch.columns[2:])):
            blocks = text.split("\n")
            covered = np.zeros(sum(block.count(" ") + 1 for block in blocks), bool)
            covered[gone] = True
            for part in parts:
                if part["whole"]:
                    words = covered[part["start"]:part["start"] + part["words"].count(" ") + 1]
                    words[:] = words.all()
            texts.append(_without(blocks, covered))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL html counts as
    empty, and a page without text gets an empty one.  Blocks stand in page
    order, one to a line.  Pages with an article or main element keep its
    blocks, except parts with a doubtful name that recur as a whole.  Of other
    pages, runs of words that recur are left out.  To recur is to stand in open
    parts, menus, footers and the like of three pages of the host, however
    large it is; copies of a page count as one.
    """
    page_id = f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"
    read = pages.select("page_id", "url", F.col("html").cast("binary")).mapInArrow(
        _read, f"{page_id}, _story long, _parts array<struct<start: int, words: string, whole: boolean>>")
    read = saved(read.withColumn("_host", F.xxhash64(url_host("url"))).withColumn("_row", F.monotonically_increasing_id()),
                 "page-parts")
    keys = read.select("_host", "_story", "_parts").mapInArrow(_keys, "_host long, _story long, _key long").groupBy(
        "_host", "_key").agg(F.count_distinct("_story").alias("stories")).where(F.col("stories") >= RUN_PAGES)
    marked = saved(keys.groupBy("_host").agg(F.bitmap_construct_agg(F.col("_key").bitwiseAND(KEY_BITS - 1)).alias("_marked")),
                   "page-keys")
    places = read.join(marked, "_host").select("_host", "_row", "_story", "_parts", "_marked").mapInArrow(
        _places, "_host long, _key long, _words string, _stories array<long>, _rows array<long>, _starts array<int>")
    gone = places.repartition("_host", "_key").sortWithinPartitions("_host", "_key").mapInArrow(
        _compared, "_row long, _gone array<int>")
    gone = saved(gone.groupBy("_row").agg(F.flatten(F.collect_list("_gone")).alias("_gone")), "page-repeats")

    cut = read.join(gone, "_row").select("page_id", "url", "text", "_parts", "_gone").mapInArrow(_cut, page_id)
    whole = read.join(gone, "_row", "left_anti").select("page_id", "url", "text")
    return whole.unionAll(cut).withColumn("n_chars", F.char_length("text").cast("long"))
