"""The main text of web pages, found by removing what their site puts on every page.

Each page is parsed once. The hashes of its element subtrees are counted per host, and those that recur are the
host's template. Whatever recurs within a subtree recurs at least as often as the subtree, so it is enough to count
the innermost element around each block of text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, or_default
from starwright.llm.columns import pack, unpack, utf8
from starwright.llm.markup import page_blocks
from starwright.llm.tasks import in_python
from starwright.operators.sizing import scan_on_all_cores
from starwright.operators.skew import spread_join
from starwright.storage.scratch import materialize

BLOCKS = (
    "array<struct<text: string, subtree: bigint, path: bigint, in_article: boolean>>"
)
BLOCK = pa.struct(
    {
        "text": pa.string(),
        "subtree": pa.int64(),
        "path": pa.int64(),
        "in_article": pa.bool_(),
    }
)

# Subtrees that take turns in one place, such as the menus of a site's sections, are each on this share of its pages.
LEAST_TURN = 0.005


@dataclass(frozen=True)
class Recurrence:
    """When a subtree that is on at least so many different `pages` of a host is template.

    Either it is on `share` of the host's pages, or it takes turns with others in a place of the layout where
    `rotation` of all subtrees recur.
    """

    pages: int
    share: float
    rotation: float


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    url: ColumnOrName = "url",
    around_article: Recurrence = Recurrence(3, 0.5, 0.8),
    within_article: Recurrence = Recurrence(8, 0.9, 0.95),
    use_marks: bool = True,
) -> DataFrame:
    """Replace the column `html` by the main `text` and the number of `template_blocks` that only counting removed.

    Blocks are joined in page order by an empty line, with character references decoded and white space collapsed.
    Articles do quote one another, so more recurrence is asked within an `<article>` than around it. Counting cannot
    find comments and adverts that differ on every page, nor the template of a host with few pages; with
    `use_marks`, what the tags, roles and class names of a page declare as such goes too, and so does what lies
    outside its article or, if it marks none, outside the element that holds its headline and most of its text.

    Null or empty html gives an empty text, and pages of any length or depth are read whole. A page whose url is null
    or has no host belongs to no site. Every row is returned, but repeated rows and other pages with equal content
    count as one page, so copies of an article are no template. An empty table gives an empty result.
    """
    parse = partial(_parse, use_marks=use_marks)
    blocks = in_python(pages.sparkSession, parse, utf8(html), BLOCKS)
    parsed = pack(scan_on_all_cores(pages), host=host_of(url), blocks=blocks)
    parsed = materialize(
        parsed.withColumn("row", F.col("row").dropFields(html)), compression="zstd"
    )
    templates = materialize(
        _templates(_subtree_counts(parsed), around_article, within_article)
    )

    def stays(block: Column) -> Column:
        return block["text"].isNull() | ~or_default(
            F.array_contains("template", block["subtree"]), False
        )

    cleared = spread_join(parsed, templates, ["host"], "left").withColumn(
        "own", F.filter("blocks", stays)
    )
    # Blocks that are marked as furniture have no text, which the join skips. They stay, so as not to be counted.
    return unpack(
        cleared,
        text=F.array_join("own.text", "\n\n"),
        template_blocks=F.size("blocks") - F.size("own"),
    )


def host_of(url: ColumnOrName) -> Column:
    """The lower-case host of an absolute URL, even of one with illegal characters further on; otherwise null."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _parse(pages: pa.Array, use_marks: bool) -> pa.Array:
    texts = (html.decode(errors="replace") for html in pages.to_pylist())
    return pa.array([page_blocks(html, use_marks) for html in texts], pa.list_(BLOCK))


def _subtree_counts(parsed: DataFrame) -> DataFrame:
    """On how many `pages` of a host each subtree is, and how many different `host_pages` there are."""
    main_text = F.filter("blocks", lambda block: block["text"].isNotNull())
    outlines = parsed.filter("host IS NOT NULL").select(
        "host",
        F.xxhash64(main_text["subtree"]).alias("content"),
        F.sort_array(
            F.transform("blocks", lambda block: block.dropFields("text"))
        ).alias("outline"),
    )
    different = materialize(
        outlines.groupBy("host", "content").agg(F.min("outline").alias("outline"))
    )
    host_pages = materialize(
        different.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    once_each = F.filter(
        "outline", lambda block, place: ~block.eqNullSafe(F.get("outline", place - 1))
    )
    subtrees = different.select("host", F.inline(once_each))
    counts = subtrees.groupBy(*subtrees.columns).agg(F.count("*").alias("pages"))
    return spread_join(counts, host_pages, ["host"], probe=different)


def _templates(
    counts: DataFrame, around_article: Recurrence, within_article: Recurrence
) -> DataFrame:
    """The `template` hashes of each `host`: at most as many as its average page has subtrees, over `LEAST_TURN`."""

    def limit(name: str) -> Column:
        return F.when(F.col("in_article"), getattr(within_article, name)).otherwise(
            getattr(around_article, name)
        )

    pages = F.col("pages")
    host_pages = F.col("host_pages")
    recurs = pages >= F.greatest(limit("pages"), LEAST_TURN * host_pages)
    places = counts.groupBy("host", "path", "in_article").agg(
        (F.sum(F.when(recurs, pages)) / F.sum(pages)).alias("rotation"),
        F.collect_list(F.when(recurs, F.col("subtree"))).alias("recurring"),
        F.collect_list(
            F.when(recurs & (pages >= limit("share") * host_pages), F.col("subtree"))
        ).alias("constant"),
    )
    found = F.when(
        F.col("rotation") >= limit("rotation"), F.col("recurring")
    ).otherwise(F.col("constant"))
    return (
        places.filter(F.size(found) > 0)
        .groupBy("host")
        .agg(F.flatten(F.collect_list(found)).alias("template"))
    )
