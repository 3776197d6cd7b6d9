"""Main text of web pages, found through the templates of their sites.

Pages of a host are filled-in copies of a few templates. Containers that come from the
same template part occur equally often on each page, so they share an occurrence vector.
Grouped by vector they form equivalence classes; a class is valid if its tokens come in the
same order on every page that has them. Containers of valid classes, nested as their paths
say, make up the host's template, and what lies between them are its slots. Tags and names
label whole slots. What a single page has inside the article slot is main text, whatever its
name; only a part that recurs on the host's pages is a slot of its own and can end the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.sources.store import default_store_root

MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"

INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
CONTAINERS = frozenset("""article aside body button details dialog div fieldset figure footer form header iframe main
    menu nav noscript object section select svg table template ul ol""".split())
RAW = frozenset("script style textarea title".split())  # no markup inside
ARTICLE = frozenset("article main".split())
SURROUNDINGS = frozenset("""aside button dialog footer form header iframe menu nav noscript object select svg
    template""".split())
SURROUNDING_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored
    subscribe widget""".split())
COMMENT_NAMES = frozenset("comment comments disqus related replies".split())  # an article in these is not the page's
LAYOUT_WORDS = frozenset("""area articles bar block body bottom box button buttons col column container content form
    global group holder icons inner item items left link links list main outer page panel post posts primary right row
    secondary section signup site slot stories text thread title top unit wrap wrapper""".split())
LEAST_SHARE = 0.1  # of a host's pages that have a template container
LEAST_PAGES = 3  # that show a part of a template


def _token(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


ROOT = _token("page")


def _mark(tag: str, names: list[set[str]], outer: int) -> int:
    """1 inside an article, -1 inside what surrounds one, -2 among comments, 0 if nothing tells.

    ``names`` holds the words of each name. Names like market-share or related-work, with a
    word of their own, tell nothing."""
    def named(known: frozenset[str]) -> bool:
        return any(n & known and n <= known | LAYOUT_WORDS for n in names)

    if tag == "main":
        return 1
    if outer == -2 or tag != "body" and named(COMMENT_NAMES):
        return -2
    if tag in ARTICLE or any("main" in n and not n & SURROUNDING_NAMES for n in names):
        return 1
    heads = frozenset(["header"] if outer == 1 else [])  # an article has its own
    if tag in SURROUNDINGS - heads or tag != "body" and named(SURROUNDING_NAMES - heads):
        return -1
    return outer


def page_blocks(page: str) -> list[dict]:
    """The containers and text blocks of a page in order.

    Each has its ``token``, its ``mark`` and, for a text block, the ``text``, the token of the
    ``article`` around it, of the container in there that would ``end`` it and of the one it is
    directly ``within``. The page itself comes first, unless it is empty. Containers left open
    end with the one around them; inline tags and lone line breaks don't end a block. A tag
    that never ends is text. Time grows with the length of the page, however broken it is."""
    items: list[dict] = []
    stack = [("", ROOT, 0, None, None)]  # tag, token, mark, article, end
    opened: Counter[str] = Counter()
    words: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            _, within, mark, article, end = stack[-1]
            items.append({"token": _token(str(within), text), "mark": mark, "text": text, "article": article, "end": end,
                          "within": within})

    at, last = 0, page.rfind(">") + 1  # behind it no tag can end, so none is searched for
    while found := MARKUP.search(page, at, last):
        words.append(page[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)
        closing, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            end_block()
            if not closing:
                end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at, last)
                at = end.end() if end else len(page)
        elif tag in INLINE:
            words.append(" " if tag == "br" else "")
        else:
            end_block()
            if closing:
                ended = not opened[tag]
                while not ended:
                    inner = stack.pop()[0]
                    opened[inner] -= 1
                    ended = inner == tag
            elif tag in CONTAINERS and not rest.endswith("/"):
                names = [set(re.findall(r"[a-z]+", n)) for m in NAMES.findall(rest) for n in "".join(m).lower().split()]
                _, around, outer, article, end = stack[-1]
                token, mark = _token(str(around), tag, *sorted(set().union(*names))), _mark(tag, names, outer)
                if mark == 1:
                    article, end = article if outer == 1 else token, None
                elif mark < 0 and article is not None and end is None:
                    end = token
                stack.append((tag, token, mark, article, end))
                opened[tag] += 1
                items.append({"token": token, "mark": mark})
    words.append(page[at:].partition("<!--")[0])
    end_block()
    return [{"token": ROOT, "mark": 0}, *items] if items else []


_ITEMS = pa.list_(pa.struct([("token", pa.int64()), ("mark", pa.int8()), ("text", pa.string()),
                             ("article", pa.int64()), ("end", pa.int64()), ("within", pa.int64())]))


def _cut_pages(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([page_blocks(p.as_py() or "") for p in batch], type=_ITEMS)


def host_templates(pages: DataFrame) -> DataFrame:
    """For ``pages`` (host, page, items): each host with the containers (``slots``) and fixed
    texts (``fixed``) of its template, and all containers that recur on its pages. A text is
    fixed if the pages that have it outnumber those that have only its container. Rows with
    the same ``page`` count as one, and those without items not at all.

    Occurrence vectors are compared by a sum of hashes over the pages, so that a host's pages
    never come together. A template's tokens all occur on a good part of the pages, which
    bounds their number by the length of a page."""
    counts = pages.select("host", "page", F.explode("items").alias("item")).groupBy("host", "page", "item.token").agg(
        F.count("*").alias("n"), F.max("item.within").alias("within"))
    once = F.shiftrightunsigned(F.xxhash64("page", "n"), 32)
    tokens = counts.groupBy("host", "token").agg(
        F.sum(once).alias("vector"), F.count("*").alias("on_pages"), F.max("within").alias("within"),
    ).where(F.col("on_pages") >= LEAST_PAGES).checkpoint()
    sizes = tokens.where(F.col("token") == ROOT).select("host", F.col("on_pages").alias("n_pages"))
    containers = tokens.where("within IS NULL").join(sizes, "host").where(F.col("on_pages") >= LEAST_SHARE * F.col("n_pages"))
    # Only pages with the container that holds a text can tell whether it belongs to the template.
    around = containers.select("host", F.col("token").alias("within"), F.col("on_pages").alias("of_pages"))
    fixed = tokens.join(around, ["host", "within"]).where(2 * F.col("on_pages") - F.col("of_pages") >= LEAST_PAGES) \
                  .groupBy("host").agg(F.collect_list("token").alias("fixed"))
    classes = containers.groupBy("host", "vector").agg(F.collect_list("token").alias("members")).checkpoint()
    # The order in which a page first shows the tokens of a class must be the same everywhere.
    by_host = classes.groupBy("host").agg(F.collect_list(F.struct("vector", "members")).alias("classes")).checkpoint()
    order = F.transform("classes", lambda c: F.struct(c["vector"].alias("vector"), F.array_distinct(
        F.filter(F.col("items.token"), lambda t: F.array_contains(c["members"], t))).alias("shown")))
    seen = pages.join(by_host, "host").select("host", F.explode(order).alias("class")).where(F.size("class.shown") > 0)
    valid = seen.groupBy("host", "class.vector").agg(
        F.min(F.xxhash64("class.shown")).alias("least"), F.max(F.xxhash64("class.shown")).alias("most"))
    in_order = F.col("least") == F.col("most")
    return classes.join(valid, ["host", "vector"]).groupBy("host").agg(
        F.flatten(F.collect_list(F.when(in_order, F.col("members")))).alias("slots"),
        F.flatten(F.collect_list("members")).alias("recurring")).join(fixed, "host", "left")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page: id, url, ``text`` and ``n_chars``.

    A text block counts if it lies in an article and no menu, footer, sidebar, notice, advert,
    form or comment section of the host's template comes between. Where the template does not
    hold the article, as on hosts with few pages, the page's own containers decide. On pages
    without an article, all other slots count, but for the template's fixed texts. Character
    references are decoded, white space in a block becomes one blank, and blocks are joined by
    line feeds. NULL or empty pages give ''."""
    spark = pages.sparkSession
    folder = default_store_root(spark, "html_text")
    cut = F.arrow_udf(_cut_pages, "array<struct<token: bigint, mark: tinyint, text: string, article: bigint, end: bigint, "
                                  "within: bigint>>")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), HOST, 1)), F.lit(""))
    pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                 F.xxhash64(html_col).alias("page"), cut(F.col(html_col)).alias("items")) \
         .write.parquet(f"{folder}/pages")
    cut_pages = spark.read.parquet(f"{folder}/pages")
    host_templates(cut_pages.select("host", "page", "items")).write.parquet(f"{folder}/templates")
    filled = cut_pages.join(spark.read.parquet(f"{folder}/templates"), "host", "left")

    def listed(tokens: str, token):
        return F.coalesce(F.array_contains(tokens, token), F.lit(False))

    def mark(item):
        inside = listed("slots", item["article"]) & ~listed("recurring", item["end"])
        return F.when((item["mark"] < 0) & inside, F.lit(1)).otherwise(item["mark"])

    texts = F.filter("items", lambda i: i["text"].isNotNull())
    slot = F.transform(texts, lambda i: F.struct(i["text"].alias("text"), i["token"].alias("token"), mark(i).alias("mark")))
    placed = filled.withColumn("blocks", slot)
    article = F.filter("blocks", lambda b: b["mark"] == 1)
    other = F.filter("blocks", lambda b: (b["mark"] == 0) & ~listed("fixed", b["token"]))
    has_article = F.exists("items", lambda i: i["mark"] == 1)
    blocks = F.when(has_article, article).otherwise(other)
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    return placed.select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
