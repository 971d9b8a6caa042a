"""Main text of web pages, by a style tree merged over the pages of each site."""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S | re.I)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stay within a line of text, and elements without content.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())

# Elements, and words in class, id and role, that mark what is not the article.
ASIDE_TAGS = set("nav footer aside form menu dialog button head".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer login masthead menu modal nav navbar navigation "
                  "newsletter notice notification popup promo related search share sharing sidebar social "
                  "sponsor sponsored subscribe toolbar widget".split())
# A class with one of these tells what surrounds an element or how it is shown, as in "has-sidebar" or "nav-open".
STATE_WORDS = set("active closed enabled has layout no open opened with without".split())
MAIN_TAGS = {"article", "main"}

LEAST_IMPORTANCE = 0.5
STYLE_SHARE = 0.1  # of an element's importance, what the variety of its layout decides


@lru_cache(maxsize=4096)
def _naming_words(names: str) -> frozenset[str]:
    """Words of an element's classes, id and role that say what it is."""
    parts = [set(re.split(r"[^a-z]+", name)) for name in names.split()]
    return frozenset().union(*[p for p in parts if not p & STATE_WORDS])


def text_blocks(page: str | None) -> list[tuple[str, bool, str]]:
    """Blocks of a page in order: path of elements, whether in an article, and text.

    What lies in navigation, forms, notices, comments and the like is left out.
    """
    blocks: list[tuple[str, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, in an article, left out
    run: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        _, path, main, out = stack[-1] if stack else ("", "", False, False)
        if text and not out:
            blocks.append((path, main, text))

    at = 0
    for token in TOKEN.finditer(page or ""):
        run.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            if tag in ("br", "img"):
                run.append(" ")
            continue
        close_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY:
            if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "td", "tr", "dd", "dt"):
                stack.pop()
            _, path, main, out = stack[-1] if stack else ("", "", False, False)
            names = re.sub(r"\d+", "", " ".join(map("".join, NAMED.findall(token[4])))).lower()
            words = _naming_words(names)
            main = main or tag in MAIN_TAGS
            out = (out or tag in ASIDE_TAGS or tag not in ("html", "body") and bool(words & ASIDE_WORDS)
                   or not main and (tag == "header" or "header" in words))
            stack.append((tag, f"{path}/{tag}.{names}" if names else f"{path}/{tag}", main, out))
    run.append((page or "")[at:])
    close_block()
    return blocks


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def _tree_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each page adds to its site's tree: per node one page, its layout and its contents.

    `body` is the hash of the page's blocks, the same for copies of a page.
    """
    for batch in batches:
        rows: list[tuple[int, int, str, int]] = []
        for host, page in zip(batch["host"], batch["html"]):
            nodes: dict[str, list[str]] = {}
            blocks = text_blocks(page)
            body = _hash("\n".join(f"{path}\n{text}" for path, _, text in blocks))
            for path, main, text in blocks:
                if not main:
                    nodes.setdefault(path, []).append(text)
            for path, texts in nodes.items():
                node = _hash(f"{host}\n{path}")
                rows += [(body, node, "page", 0), (body, node, "style", min(len(texts), 64))]
                rows += [(body, node, "text", h) for h in {_hash(t) for t in texts}]
        yield pd.DataFrame(rows, columns=["body", "node", "kind", "feature"]).drop_duplicates()


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Nodes of the sites' style trees whose importance is below LEAST_IMPORTANCE.

    `pages` has host and html; copies of a page count once a site.  With m pages
    holding a node, a text found on c of them has entropy log c / log m: 0 if it is
    unique, 1 if it stands everywhere.  Importance is 1 less the mean entropy of the
    node's texts, mixed with the entropy of its layouts.  Nodes in an article are not
    judged: a heading such as "Method" belongs to the text however many pages repeat it.
    """
    counted = (pages.select("host", "html").mapInPandas(
        _tree_rows, "body long, node long, kind string, feature long").distinct()
        .groupBy("node", "kind", "feature").agg(F.count("*").alias("c")))
    # log c / log m and (c / m) log(m / c) / log m, summed without knowing m yet
    of = {k: F.col("kind") == k for k in ("page", "style", "text")}
    tree = counted.groupBy("node").agg(
        F.max(F.when(of["page"], F.col("c"))).alias("m"),
        F.avg(F.when(of["text"], F.log("c"))).alias("text_log"),
        F.sum(F.when(of["style"], F.col("c") * F.log("c"))).alias("style_log"))
    log_m = F.log("m")
    content = 1 - F.col("text_log") / log_m
    layout = 1 - F.col("style_log") / (F.col("m") * log_m)
    found = (1 - STYLE_SHARE) * content + STYLE_SHARE * layout
    return tree.where((F.col("m") > 1) & (found < LEAST_IMPORTANCE)).select("node")


def _join(blocks: list[tuple[int, str]], low: set[int]) -> str:
    """Text of the blocks outside unimportant nodes, or of all blocks if none is."""
    kept = [text for node, text in blocks if node not in low]
    return "\n".join(kept or [text for _, text in blocks])


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      most_broadcast: int = 500_000) -> DataFrame:
    """Add `text`, the page's main text, and `n_chars` to every row of `pages` in place of its html.

    Blocks are joined by line feeds; white space inside a block is one space.
    Branches outside articles that the site repeats from page to page are removed.
    If that would leave nothing of a page, they stay.  A NULL or empty page has an
    empty text; a NULL URL belongs to a site without a name.  Existing columns
    named text and n_chars are replaced.

    Up to `most_broadcast` unimportant nodes (8 bytes each) go to every task;
    more are joined to the pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col).alias("_html"), host.alias("_host"))
    low = unimportant_nodes(rows.select(F.col("_host").alias("host"), F.col("_html").alias("html")))
    few = [r["node"] for r in low.limit(most_broadcast + 1).collect()]
    if len(few) > most_broadcast:
        rows = rows.withColumn("_key", F.xxhash64("_host", "_html"))
        nodes = rows.select("_key", F.explode(F.pandas_udf(_page_nodes, "array<long>")("_host", "_html"))
                            .alias("node"))
        rows = rows.join(nodes.join(low, "node").groupBy("_key").agg(
            F.collect_set("node").alias("_low")), "_key", "left")
    else:
        rows = rows.withColumn("_low", F.lit(None).cast("array<long>"))
    everywhere = pages.sparkSession.sparkContext.broadcast(
        frozenset(few) if len(few) <= most_broadcast else frozenset())

    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, bodies, lows in batches:
            yield pd.Series([
                _join([(_hash(f"{h}\n{path}"), text) for path, _, text in text_blocks(b)],
                      everywhere.value if x is None else set(x)) for h, b, x in zip(hosts, bodies, lows)],
                dtype=object)

    text = F.pandas_udf(extract, "string")("_host", "_html", "_low")
    return rows.withColumn("text", text).select(
        *kept, "text", F.char_length("text").cast("long").alias("n_chars"))


def _page_nodes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for hosts, bodies in batches:
        yield pd.Series([list({_hash(f"{h}\n{path}") for path, _, _ in text_blocks(b)})
                         for h, b in zip(hosts, bodies)])
