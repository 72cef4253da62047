"""The main text of web pages, without what their site repeats around it.

Each page is split into blocks of text. A page that marks its article is taken at
its word. For any page, every subtree outside an article is hashed, and the different
pages of a host that hold it are counted in Spark: subtrees that recur on many of them
are the site's template and are deleted where no article is marked. Copies of a page,
or one page under several URLs, count once. Inside an article, the same is asked only of
parts whose names or kind leave open whether they belong to it, such as "share-buttons".
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

#: A subtree is template if so many different pages of its host have it, and this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.01

#: Where an element is: in no article, in the page's article, or in one that stands in a part
#: that is dropped or is named like one, which counts as text of a page without another article.
NO_ARTICLE, ARTICLE, ASIDE = range(3)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.S)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_FURNITURE = set("nav footer aside button select dialog menu head".split())
#: Never dropped for their names: these hold the whole text or are its headings.
_UNNAMED = set("html body h1 h2 h3 h4 h5 h6".split())
#: Names in class, id or role of parts of a page other than its text.
_LABELS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply search"
    " share sharing sidebar social sponsor sponsored subscribe widget".split())
#: What readers wrote: names in class or id that begin so.
_COMMENTS = re.compile(r"(comments?|disqus|respond)(?![a-z])")
#: What a page's head may hold; anything else ends it, closed or not.
_HEAD = set("base link meta noscript script style template title".split())
#: Tags that end an open one of the same kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_HOLDERS = set("article main section div ul ol dl table tr td th blockquote body".split())


def page_blocks(page: str) -> tuple[list, list]:
    """Splits a page into blocks of text.

    Returns its blocks, each with the subtrees that may be template and hold it, and the
    scopes in which subtrees are counted, the whole page first: a hash of the content, which
    tells different ones apart, and the subtrees. With an article, only its blocks are
    returned; its unclear parts are counted among different articles.
    """
    stack, parts, blocks, seen, at = [], [], [], [], 0
    # of each open element: tag, whether it is dropped, its article, its first part if it is counted,
    # the counted subtrees it is in, and whether it is in a form
    root = ("", False, NO_ARTICLE, None, (), False)
    pieces, found_article, subtrees, unclear = [], False, {}, {}

    def hashed(said: list, seed: int = 0) -> int:
        return xxhash.xxh64_intdigest("\0".join(said), seed) - (1 << 63)

    def end_block():
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            top = stack[-1] if stack else root
            if text and not top[1]:
                blocks.append((text, top[2], top[4], top[5]))
            pieces.clear()

    def close(depth: int):
        while len(stack) > depth:
            if stack[-1][0] not in _INLINE:
                end_block()
            tag, _, article, first, held, _ = stack.pop()
            if first is not None:
                inside = article == ARTICLE
                (unclear if inside else subtrees)[held[-1]] = hashed(parts[first:], seed=int(inside))

    def text(said: str):
        if said:
            pieces.append(said)
            if own := said.strip():
                parts.append(own)

    while m := _TOKEN.search(page, at):
        text(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag not in _HEAD and tag != "head":
            at_head = next((i for i, open_element in enumerate(stack) if open_element[0] == "head"), None)
            if at_head is not None:
                close(at_head)
        if tag in _RAW and not m[3].endswith("/"):
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID:
            pieces.append(" ")
            continue
        if tag in _SIBLINGS:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _SIBLINGS[tag]:
                    close(i)
                    break
                if stack[i][0] in _HOLDERS:
                    break
        top = stack[-1] if stack else root
        if tag not in _INLINE:
            end_block()
        names, words, main, comments = set(), set(), tag == "main", False
        for kind, *value in _NAMES.findall(m[3]) if m[3] else ():
            value = "".join(value).lower()
            main |= kind.lower() == "role" and "main" in value.split()
            words.update(re.split(r"[^a-z]+", value))
            comments |= any(map(_COMMENTS.match, value.split()))
            if kind.lower() != "id" or top[2] == NO_ARTICLE:  # in an article, ids are targets of links
                names.update(value.split())
        named = tag not in _UNNAMED and not _LABELS.isdisjoint(names)
        article, dropped = top[2], top[1]
        if article == NO_ARTICLE and main:
            article, dropped = ARTICLE, False
        elif article == NO_ARTICLE and tag == "article":
            article, dropped = ASIDE if dropped or named else ARTICLE, False
        else:
            dropped |= tag in _FURNITURE or tag == "header" and article == NO_ARTICLE or named or comments and tag not in _UNNAMED
            dropped |= tag == "form" and article == ARTICLE
        found_article |= article == ARTICLE
        if article != ARTICLE:
            counted = tag not in _INLINE
        else:
            counted = top[2] == ARTICLE and tag not in _INLINE and tag not in _UNNAMED and not _LABELS.isdisjoint(words)
        held = () if article == ARTICLE != top[2] else top[4]
        if counted:
            held = (*held, len(seen))
            seen.append(tag)
        parts.append(f"<{tag}")
        stack.append((tag, dropped, article, len(parts) - 1 if counted else None, held, top[5] or tag == "form"))
    text(page[at:])
    end_block()
    close(0)
    scopes = [{"content": hashed(parts), "subtrees": sorted(set(subtrees.values()))}]
    if found_article:
        blocks = [b for b in blocks if b[1] == ARTICLE]
        if unclear:
            scopes.append({"content": hashed([b[0] for b in blocks], seed=1), "subtrees": sorted(set(unclear.values()))})
    elif not all(b[3] for b in blocks):  # a form around the whole page holds its text
        blocks = [b for b in blocks if not b[3]]
    every = subtrees | unclear
    return [(b[0], [every[i] for i in b[2]]) for b in blocks], scopes


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """Extracts the main text of each page: page_id, url and text.

    Character references are decoded, white space within a block is one space, and so
    is the space between blocks. A page that is null, empty or without text outside
    the template has the empty text. Pages without a host in their URL (or a null
    URL) count as one site. Rows may repeat; other columns are not looked at.
    """
    block = pa.struct([("text", pa.string()), ("held", pa.list_(pa.int64()))])
    scope = pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64()))])

    def split(batches):
        for batch in batches:
            blocks, scopes = [], []
            for page in batch["html"]:
                found, counted = page_blocks(page.as_py() or "")
                blocks.append([{"text": t, "held": h} for t, h in found])
                scopes.append(counted)
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["page_key"], pa.array(blocks, pa.list_(block)), pa.array(scopes, pa.list_(scope))],
                ["page_id", "url", "page_key", "blocks", "scopes"])

    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                         F.xxhash64(id_column, url_column, html_column).alias("page_key"))
    kind = pages.schema["page_id"].dataType.simpleString()
    split_pages = stored(pages.mapInArrow(
        split, f"page_id {kind}, url string, page_key long, blocks array<struct<text: string, held: array<long>>>, "
        "scopes array<struct<content: long, subtrees: array<long>>>"), "blocks")
    split_pages = split_pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit("")))
    unmarked = F.exists("blocks", lambda b: F.size(b["held"]) > 0)
    different = (split_pages.select("host", F.posexplode("scopes").alias("part", "scope")).groupBy("host", "part", "scope.content")
                 .agg(F.first("scope.subtrees").alias("subtrees")))
    hosts = different.where("part = 0").groupBy("host").agg(F.count("*").alias("of"))
    template = (different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("n"))
                .where(F.col("n") >= template_pages).join(hosts, "host").where(F.col("n") >= template_share * F.col("of")).select("host", "subtree"))
    repeated = (split_pages.where(unmarked).select("page_key", "host", F.explode(F.flatten("scopes.subtrees")).alias("subtree")).distinct()
                .join(template, ["host", "subtree"]).groupBy("page_key").agg(F.collect_list("subtree").alias("repeated")))
    joined = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), " ")
    rest = (split_pages.where(unmarked).join(repeated, "page_key", "left")
            .withColumn("blocks", F.filter("blocks", lambda b: ~F.arrays_overlap(b["held"], F.coalesce("repeated", F.array().cast("array<long>"))))))
    return split_pages.where(~unmarked).select("page_id", "url", joined("blocks").alias("text")).union(
        rest.select("page_id", "url", joined("blocks").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
