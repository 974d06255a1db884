"""The main text of web pages, without what surrounds it.

All pages of a host are compared: the suffixes of their token streams, sorted, bring
long repeated substrings together; tokens that such a substring covers are boilerplate,
the unique runs between them stay.  The markup checks the outcome: a passage that some
article holds is text however often it is repeated, and menus, adverts, forms and the
like go even if they are unique.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.spread import spread

# Substrings of at least this many tokens count as long.
REPEAT_TOKENS = 8
# Length of the shorter passages by which substrings are first compared.
ANCHOR_TOKENS = 4
# Characters of HTML that are packed and compared at once, and that one task gets.
PACK_CHARS = 4_000_000
TASK_CHARS = 64_000_000

MAIN = {"article", "main"}
SURROUNDINGS = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
                "textarea", "iframe", "svg", "object", "menu", "dialog"}
# Those of them whose content is not shown as text.
UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that mark an element as surroundings.
MARK_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsored|subscribe|widget)(?=$|[\s_-])")
MARKS = re.compile(r"(?:^|[\s_-])" + MARK_WORDS, re.I)
# An article's classes also name its topics and layout (category-social, has-sidebar);
# only a name that starts with such a word (comment-body) says what the article is.
ARTICLE_MARKS = re.compile(r"(?:^|\s)" + MARK_WORDS, re.I)


class _Blocks(HTMLParser):
    """Collects ``(is_main, text)`` for each block; ``is_main`` is None for surroundings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[bool | None, str]] = []
        self.text: list[str] = []
        self.around: list[str] = []
        self.unseen = ""
        self.main: list[str] = []
        self.main_seen = False
        self.skipped, self.depth = "", 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((bool(self.main), text))
        self.text.clear()

    def end_surroundings(self) -> None:
        if text := " ".join("".join(self.around).split()):
            self.found.append((None, text))
        self.around.clear()
        self.skipped = self.unseen = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        outermost = tag in MAIN and "article" not in self.main
        marks = ARTICLE_MARKS if outermost else MARKS
        marked = any(k in ("class", "id", "role") and v and marks.search(v) for k, v in attrs)
        if outermost and not self.skipped and not self.main_seen:
            marked = False  # the page's first article or main element is its text, whatever its name
        if self.skipped:
            if tag not in MAIN or marked or self.main:
                self.depth += tag == self.skipped
                if tag not in INLINE:
                    self.around.append(" ")
                if tag in UNSEEN and not self.unseen:
                    self.unseen = tag
                return
            self.end_surroundings()  # an element before the article was never closed
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in SURROUNDINGS or tag == "header" and not self.main or marked and tag not in ("html", "body") and tag not in VOID:
            self.skipped, self.depth = tag, 1
            self.unseen = tag if tag in UNSEEN else ""
        elif tag in MAIN:
            self.main.append(tag)
            self.main_seen = True

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if tag not in INLINE:
                self.around.append(" ")
            if tag == self.unseen:
                self.unseen = ""
            if not self.depth:
                self.end_surroundings()
            return
        if tag not in INLINE:
            self.end_block()
        if tag in MAIN and self.main:
            self.main.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
        elif not self.unseen:
            self.around.append(data)


def blocks(html: str | None) -> list[tuple[bool | None, str]]:
    """The page's blocks in page order, each with what the markup says of it: True in an
    article, None in menus and other surroundings, False where it gives no sign."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    page.end_surroundings()
    return page.found


def _packed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parsed pages, some megabytes of them at a time as one compressed value."""
    for frame in frames:
        html = frame["html"].to_pylist()
        pack = np.cumsum([len(h or "") for h in html]) // PACK_CHARS
        for rows in np.split(np.arange(len(html)), np.flatnonzero(np.diff(pack)) + 1):
            found = [blocks(html[i]) for i in rows]
            article = [any(m for m, _ in b) for b in found]
            pages = pa.Table.from_batches([frame.take(pa.array(rows))]).drop_columns(["html"])
            for name, kind, values in (
                    ("article", pa.bool_(), article), ("blocks", pa.list_(pa.string()), [[t for _, t in b] for b in found]),
                    # A page with an article has its text there; what else it shows is not part of it.
                    ("own", pa.list_(pa.bool_()), [[m is a for m, _ in b] for b, a in zip(found, article)])):
                pages = pages.append_column(name, pa.array(values, kind))
            out = pa.BufferOutputStream()
            pq.write_table(pages, out, compression="zstd", compression_level=6, use_dictionary=["host"])
            yield pa.RecordBatch.from_pydict({"pages": pa.array([out.getvalue().to_pybytes()], pa.binary())})


def _unpacked(pack: pa.Table) -> pa.Table:
    return pq.read_table(pa.BufferReader(pack["pages"][0].as_py()))


def _own_texts(pages: pa.Table) -> list[str]:
    return ["\n\n".join(t for t, o in zip(b, own) if o) for b, own in zip(pages["blocks"].to_pylist(), pages["own"].to_pylist())]


def _hashes(codes: np.ndarray, hosts: np.ndarray, length: int) -> np.ndarray:
    """A number for every ``length`` neighbouring tokens and their host."""
    n = max(len(codes) - length + 1, 0)
    found = hosts[:n]
    for k in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    return found


def _suffixes(pages: pa.Table) -> tuple[pd.DataFrame, np.ndarray]:
    """Every place in the pages' token streams with numbers for the next tokens, and the page of every token.

    The anchor is the least number of the shorter passages in those tokens, so equal tokens
    have equal anchors, and neighbouring places mostly share theirs.
    """
    listed = pages["blocks"].combine_chunks()
    words = pc.split_pattern(listed.flatten(), " ")
    n_words, block_page = pc.list_value_length(words).to_numpy(), pc.list_parent_indices(listed).to_numpy()
    tokens = words.flatten().dictionary_encode()
    codes = hash_array(tokens.dictionary.to_numpy(zero_copy_only=False), categorize=False)[tokens.indices.to_numpy()]
    page = np.repeat(block_page, n_words)
    hosts = hash_array(pages["host"].to_numpy())[page]
    suffix, passages = _hashes(codes, hosts, REPEAT_TOKENS), _hashes(codes, hosts, ANCHOR_TOKENS)
    n = len(suffix)
    anchor = passages[:n]
    for k in range(1, REPEAT_TOKENS - ANCHOR_TOKENS + 1):
        anchor = np.minimum(anchor, passages[k:k + n])
    in_article = pages["own"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(bool) & pages["article"].to_numpy()[block_page]
    seen = np.concatenate([[0], np.cumsum(np.repeat(in_article, n_words))])
    found = pd.DataFrame({"at": np.arange(n), "page": page[:n], "suffix": suffix.view(np.int64), "anchor": anchor,
                          "in_article": seen[REPEAT_TOKENS:][:n] > seen[:n]})
    return found[page[:n] == page[len(page) - n:]], page


def _anchors(n_parts: int) -> Callable[[pa.Table], pa.Table]:
    def listed(pack: pa.Table) -> pa.Table:
        found, _ = _suffixes(_unpacked(pack))
        keys = np.sort(found[["page", "anchor"]].drop_duplicates()["anchor"].to_numpy() % np.uint64(n_parts << 32))
        keys = keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])[:len(keys)]]  # two pages say as much as more
        part, rest = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        return pa.table({
            "pack": pa.array([pack["pack"][0].as_py()] * len(starts), pa.int64()), "part": pa.array(part[starts], pa.int64()),
            "anchors": pa.array([rest[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rest)])], pa.binary())})
    return listed


def _on_two_pages(part: pa.Table) -> pa.Table:
    """Of each pack's anchors those that two pages or more have."""
    anchors = [np.frombuffer(a, np.uint32) for a in part["anchors"].to_pylist()]
    _, place, n = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
    again = np.split(n[place] > 1, np.cumsum([len(a) for a in anchors])[:-1])
    found = pa.array([np.unique(a[s]).tobytes() for a, s in zip(anchors, again)], pa.binary())
    return part.set_column(part.column_names.index("anchors"), "anchors", found)


def _candidates(n_parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def listed(pack: pa.Table, shared: pa.Table) -> pa.Table:
        pages = _unpacked(pack)
        found, _ = _suffixes(pages)
        keys = [np.frombuffer(a, np.uint32) + np.uint64(p << 32) for p, a in zip(shared["part"].to_pylist(), shared["anchors"].to_pylist())]
        found = found[np.isin(found["anchor"].to_numpy() % np.uint64(n_parts << 32), np.concatenate([np.zeros(0, np.uint64), *keys]))]
        copies = hash_array(np.array(_own_texts(pages), dtype=object), categorize=False).view(np.int64)
        found = (found.assign(copy=copies[found["page"]]).groupby("suffix", sort=False)
                 .agg(a=("copy", "min"), b=("copy", "max"), is_text=("in_article", "max")).reset_index())
        # In page order within each part, which packs best when shuffled.
        part = found["suffix"].to_numpy() % n_parts
        order = np.argsort(part, kind="stable")
        found, part = found.iloc[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = pa.array([*starts, len(part)], pa.int32())
        return pa.table({"pack": pa.array([pack["pack"][0].as_py()] * len(starts), pa.int64()), "part": pa.array(part[starts], pa.int64()),
                         **{name: pa.ListArray.from_arrays(ends, pa.array(found[name])) for name in ("suffix", "a", "b", "is_text")}})
    return listed


def _unique_runs(pack: pa.Table, repeated: pa.Table) -> pa.Table:
    pages = _unpacked(pack)
    texts, n_repeated = _own_texts(pages), np.zeros(len(pages), dtype=np.int64)
    if repeated.num_rows:
        found, page = _suffixes(pages)

        def covered(*lists: str) -> np.ndarray:
            suffixes = np.concatenate([repeated[name].combine_chunks().flatten().to_numpy() for name in lists])
            tokens, starts = np.zeros(len(page), dtype=bool), found["at"].to_numpy()[np.isin(found["suffix"], suffixes)]
            for k in range(REPEAT_TOKENS):
                tokens[starts + k] = True
            return tokens

        n_repeated = np.bincount(page[covered("text", "boilerplate")], minlength=len(pages))
        boilerplate = covered("boilerplate")
        # No boilerplate covers an article's text, so only pages without one can lose some.
        without = np.flatnonzero(~pages["article"].to_numpy() & (np.bincount(page[boilerplate], minlength=len(pages)) > 0))
        for i, start in zip(without, np.searchsorted(page, without)):
            kept = []
            for part, own in zip(pages["blocks"][i].as_py(), pages["own"][i].as_py()):
                tokens = part.split(" ")
                if own and (run := " ".join(t for t, c in zip(tokens, boilerplate[start:]) if not c)):
                    kept.append(run)
                start += len(tokens)
            texts[i] = "\n\n".join(kept)
    return pa.table({"page_id": pages["page_id"], "url": pages["url"], "text": pa.array(texts, pa.string()),
                     "n_repeated": pa.array(n_repeated, pa.int64())})


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_repeated)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one space,
    blocks are joined by an empty line.  A missing or empty page has the empty text.
    ``n_repeated`` counts the words on the page, menus and the like included, that stand
    in long passages which other pages of the host hold too.  Pages with the same text
    count once when repeats are sought, so copying a page does not make its text
    boilerplate.  Pages without a URL form one host.

    Most passages stand on one page only.  Short numbers for their anchors, compared
    first, tell which may stand on more, and only those are then compared exactly.
    """
    size = pages.agg(F.sum(F.length("html"))).first()[0] or 0
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*:?//([^/?#]*)", 1)), F.lit(""))
    # The packs are shuffled once; every later step finds its packs where they are.
    packs = spread(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(_packed, "pages binary")
                   .withColumn("pack", F.monotonically_increasing_id()), "pack", size=size, task_rows=TASK_CHARS)
    n_parts = 2 * max(packs.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_CHARS))
    shared = (packs.groupBy("pack").applyInArrow(_anchors(n_parts), "pack long, part long, anchors binary")
              .groupBy("part").applyInArrow(_on_two_pages, "pack long, part long, anchors binary").where(F.length("anchors") > 0))
    suffixes = packs.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(
        _candidates(n_parts), "pack long, part long, suffix array<long>, a array<long>, b array<long>, is_text array<boolean>")
    # Shuffled as lists, which takes less room than single rows.
    same = Window.partitionBy("part", "suffix")
    repeated = (spread(suffixes, "part", size=size, task_rows=TASK_CHARS)
                .select("pack", "part", F.inline(F.arrays_zip("suffix", "a", "b", "is_text")))
                .select("pack", "part", "suffix", F.min("a").over(same).alias("a"), F.max("b").over(same).alias("b"),
                        F.max("is_text").over(same).alias("is_text")).where("a <> b")
                .groupBy("pack", "part").agg(F.collect_list(F.when(F.col("is_text"), F.col("suffix"))).alias("text"),
                                             F.collect_list(F.when(~F.col("is_text"), F.col("suffix"))).alias("boilerplate")))
    ids = pages.schema["page_id"].dataType.simpleString()
    return packs.groupBy("pack").cogroup(repeated.groupBy("pack")).applyInArrow(
        _unique_runs, f"page_id {ids}, url string, text string, n_repeated long")


def main_text_report(pages: DataFrame) -> DataFrame:
    """The main text of every page with its length in code points."""
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
