"""Main text of web pages: the best-scoring stretch between tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import first_rows, read_table

#: Weights are learned from at most so many pages that mark their own content.
SAMPLE_PAGES = 2_000
#: Elements that mark a page's content.
CONTENT = ("article", "main")
#: Elements, and words in class names, ids and roles, of what surrounds an article.
SURROUNDINGS = frozenset("aside button dialog footer form head header iframe menu nav noscript select template textarea".split())
SURROUNDING_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that names of surroundings have besides, as in ``ad-slot``. Inside an article a name with any other
#: word, as in ``related-work``, is about the article's matter.
LAYOUT_NAMES = frozenset(
    """area bar block body bottom box button buttons container content form group icons inner item items left link links
    list main outer page panel post posts right section signup site slot top unit wrap wrapper""".split()
)
BLOCKS = frozenset(
    """address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody tfoot thead title tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a head can hold; anything else begins the body.
HEAD_ELEMENTS = frozenset("base html head link meta noscript script style template title".split())
#: Without a marked article, an element with this share of a page's words counts as a wrapper around it.
NEARLY_ALL = 0.9
#: Counts as so many words of evidence, for what the names above suggest.
PRIOR_WORDS = 20
#: What a tag costs, in words: the least, and how much more if it never stands inside content.
TAG_COST, EDGE_COST = 0.01, 20.0

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Piece:
    """A tag, or a stretch of text, with the elements that are open around it.

    The first ``wrappers`` of these enclose the page's article as well.
    """

    around: tuple[str, ...]
    tag: str = ""
    text: str = ""
    breaks: bool = False
    wrappers: int = 0


def _element(name: str, rest: str) -> str:
    """An element's name, with its class, id and role if it has any: ``div.ad``."""
    named = " ".join("".join(found) for found in _NAMED.findall(rest)).lower() if "=" in rest else ""
    return f"{name}.{named}" if named else name


def pieces(html: str) -> Iterator[Piece]:
    """Tags and texts in page order, without comments, scripts and styles."""
    open_: list[str] = []
    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            if open_ and open_[-1].partition(".")[0] == "head" and not html[at : found.start()].isspace():
                open_.pop()
            yield Piece(tuple(open_), text=unescape(html[at : found.start()]))
        at = found.end()
        if not (name := (found["name"] or "").lower()):
            continue
        element = _element(name, found["rest"])
        names = [e.partition(".")[0] for e in open_]
        if found["end"]:
            if name in names:
                begun = len(names) - 1 - names[::-1].index(name)
                element = open_[begun]
                del open_[begun:]
        elif name not in HEAD_ELEMENTS and names[-1:] == ["head"]:
            open_.pop()
        elif name in BLOCKS and "p" in names:  # a paragraph ends where the next block begins
            del open_[len(names) - 1 - names[::-1].index("p") :]
        yield Piece(tuple(open_), tag=element, breaks=name in BLOCKS, text=" " if name in ("br", "td", "th") else "")
        if not found["end"] and name not in VOID and not found["rest"].endswith("/"):
            open_.append(element)
    if at < len(html):
        yield Piece(tuple(open_), text=unescape(html[at:]))


def _is_content(element: str) -> bool:
    return element.partition(".")[0] in CONTENT


def _marked_article(found: list[Piece], counts: list[int]) -> tuple[int, int] | None:
    """A piece of the page's marked article, and how many elements enclose that article.

    Comments and teasers can be articles too, so those inside elements named
    like surroundings come last, and longer ones first.
    """
    depths: dict[tuple[str, ...], int | None] = {}
    articles: list[list[int]] = []
    inside = None
    for i, p in enumerate(found):
        if inside is not None and len(p.around) <= inside:
            inside = None
        if inside is None:
            if p.around not in depths:
                depths[p.around] = next((d for d, e in enumerate(p.around) if _is_content(e)), None)
            if (inside := depths[p.around]) is None:
                continue
            articles.append([Weights().word(p.around[:inside]) > 0, 0, i, inside])
        articles[-1][1] += counts[i]
    return tuple(max(articles, key=lambda a: a[:2])[2:]) if articles else None


def _bulk(found: list[Piece], counts: list[int]) -> tuple[int, int]:
    """The piece with a page's middle word, and how many elements around it hold nearly all words of the body."""
    counts = [0 if any(e.partition(".")[0] == "head" for e in p.around[:2]) else n for p, n in zip(found, counts)]
    total = sum(counts)
    middle = next((i for i, n in enumerate(accumulate(counts)) if 2 * n >= total), 0)
    first, last, held = middle, middle + 1, counts[middle]
    for depth in range(len(found[middle].around), 0, -1):
        while first > 0 and len(found[first - 1].around) >= depth:
            first -= 1
            held += counts[first]
        while last < len(found) and len(found[last].around) >= depth:
            held += counts[last]
            last += 1
        if held >= NEARLY_ALL * total:
            return middle, depth
    return middle, 0


def read_page(html: str) -> tuple[list[Piece], list[int]]:
    """All pieces of a page, with the wrappers of its article found, and each text's number of words."""
    found = list(pieces(html))
    counts = [0 if p.tag else len(p.text.split()) for p in found]
    if found:
        article, depth = _marked_article(found, counts) or _bulk(found, counts)
        for way in (range(article, len(found)), range(article, -1, -1)):
            shared = depth
            for i in way:  # an element's own tags stand outside it, so what is shared only shrinks
                found[i].wrappers = shared = min(shared, len(found[i].around))
                if not shared:
                    break
    return found, counts


@dataclass
class Weights:
    """Words that labelled pages have inside and outside their content, by element, and the same for tags."""

    words: tuple[Counter, Counter] = field(default_factory=lambda: (Counter(), Counter()))
    tags: tuple[Counter, Counter] = field(default_factory=lambda: (Counter(), Counter()))

    def word(self, around: tuple[str, ...]) -> float:
        """The score, -1 to 1, of a word inside these elements: that of the least fitting one.

        Wrappers of the article say nothing about a word and are to be left out.
        """
        content = next((i for i, e in enumerate(around) if _is_content(e)), len(around))
        return min((self._element(e, i > content) for i, e in enumerate(around)), default=1.0)

    def _element(self, element: str, in_content: bool) -> float:
        name, _, named = element.partition(".")
        surroundings, names = SURROUNDINGS | SURROUNDING_NAMES, named.split()
        if in_content:  # an article's own header holds its title
            surroundings -= {"header"}
            names = [n for n in names if surroundings | LAYOUT_NAMES >= set(re.findall("[a-z]+", n))]
        suggests = {name, *re.findall("[a-z]+", " ".join(names))} & surroundings
        prior = -PRIOR_WORDS if suggests and name not in ("html", "body", *CONTENT) else PRIOR_WORDS
        inside, outside = self.words[1][element], self.words[0][element]
        return (inside - outside + prior) / (inside + outside + PRIOR_WORDS)

    def tag(self, element: str) -> float:
        """The score, below 0, of a tag."""
        inside, outside = self.tags[1][element], self.tags[0][element]
        return -TAG_COST - EDGE_COST * outside / (inside + outside + 1)


def learn_weights(labelled: Iterable[str]) -> Weights:
    """Weights from pages whose content is marked by an ``article`` or ``main`` element.

    Words and tags outside count against the outermost element that holds no
    content, such as the menu and not its list items, which articles have as well.
    """
    weights, by_name = Weights(), Weights()
    for html in labelled:
        found, counts = read_page(html)
        around_content = {e for p in found for i, c in enumerate(p.around) if _is_content(c) for e in p.around[: i + 1]}
        for i, (p, words) in enumerate(zip(found, counts)):
            inside = any(map(_is_content, p.around))
            if p.tag:
                if any(near.wrappers > len(p.around) for near in found[max(i - 1, 0) : i + 2]):
                    continue  # a wrapper's own tag is no edge of the article
                weights.tags[inside][p.tag] += inside or around_content.issuperset(p.around)
            elif words:
                if inside and by_name.word(p.around[p.wrappers :]) < 0:
                    continue  # a form or an advert in an article is none of its text
                if inside:
                    start = next(i for i, e in enumerate(p.around) if _is_content(e))
                    weights.words[1].update(dict.fromkeys(p.around[start:], words))
                elif outer := next((e for e in p.around if e not in around_content), None):
                    weights.words[0][outer] += words
    return weights


def main_text(html: str, weights: Weights) -> str:
    """The text of the stretch with the highest sum of scores, one line per block.

    Words score as their elements do, mostly above 0, and tags below 0. One
    scan keeps the best stretch that ends here and the best so far. Tags inside
    a marked article are no edges of it, so they cost the least. Words that
    score below 0 inside the stretch, such as an advert's, are left out.
    """
    found, counts = read_page(html or "")
    cache: dict[tuple[str, ...], float] = {}
    marked: dict[tuple[str, ...], bool] = {}
    scores = []
    for p, words in zip(found, counts):
        inside = (*p.around[p.wrappers :], p.tag) if p.tag else p.around[p.wrappers :]
        if inside not in cache:
            cache[inside] = weights.word(inside)
        if not p.tag:
            scores.append(cache[inside] * words)
        else:  # what is left out anyway, such as an advert, doesn't end the article
            if p.around not in marked:
                marked[p.around] = any(map(_is_content, p.around))
            scores.append(weights.tag(p.tag) if cache[inside] > 0 and not marked[p.around] else -TAG_COST)
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    blocks, line = [], []
    for p, score in zip(found[slice(*span)], scores[slice(*span)]):
        if p.breaks:
            blocks.append("".join(line))
            line = []
        if p.tag or score >= 0:
            line.append(p.text)
    blocks.append("".join(line))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def labelled_pages(pages: DataFrame, most: int = SAMPLE_PAGES) -> list[str]:
    """Up to ``most`` pages that mark their content, the first by a hash of their text."""
    marked = pages.where(F.rlike("html", F.lit(r"(?i)<(article|main)\b"))).select("html")
    return sorted(r["html"] for r in first_rows(marked, F.xxhash64("html"), most).toLocalIterator())


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Without ``weights`` they are learned from the pages themselves. A
    null or empty page, or one without content, has an empty text; repeated
    rows are read one by one; an empty table gives an empty result.
    """
    learned = weights or learn_weights(labelled_pages(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), learned) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages of ``root``, with its length."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
