"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens with the same vector are assumed to be
generated together and form an equivalence class. Classes that are large, frequent, consistently ordered and nested
make up the template. The remaining page content fills the template's slots, and the article is the element whose
slots contain the most prose.
"""

from collections.abc import Iterable, Iterator
from dataclasses import fields
from functools import cache, partial
from itertools import islice, starmap
from operator import attrgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger import scaling
from nightledger.llm.page_outline import TokenKind, Outline, Token, outline_of
from nightledger.llm.page_template import TemplateMember, Template
from nightledger.llm.workspace import MaterializeFn, ScratchDir, map_slices, written
from nightledger.scaling import (
    broadcast_if_small,
    disable_broadcast,
    repartition_if_needed,
)

# Minimum number of pages for a class to count as frequent, regardless of the host's total page count.
MIN_TEMPLATE_PAGES = 4
# Minimum fraction of a class's pages that must agree on token order for the class to count as ordered.
_MIN_AGREEMENT = 0.9

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_TOKEN_FIELDS = [field.name for field in fields(Token)]
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.int64(),
        "page": pa.int64(),
        "tokens": pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64()))),
        "blocks": pa.list_(pa.struct({"token": pa.int64(), "text": pa.string()})),
    }
)


def _outline_batch(pages: pa.RecordBatch) -> pa.RecordBatch:
    outlines = [outline_of(html) for html in pages["html"].to_pylist()]
    tokens = [
        list(map(attrgetter(*_TOKEN_FIELDS), outline.tokens.values()))
        for outline in outlines
    ]
    columns = [
        *pages.drop_columns("html").columns,
        tokens,
        [outline.blocks for outline in outlines],
    ]
    return pa.record_batch(columns, schema=_OUTLINE_SCHEMA)


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``tokens`` and ``blocks``. ``host`` (null if the URL has none) and ``page`` are hashes."""
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        when(host != "", xxhash64(host)).alias("host"),
        xxhash64("page_id", "url", "html").alias("page"),
        "html",
    )
    return map_slices(
        repartition_if_needed(pages, "page"),
        _outline_batch,
        from_arrow_schema(_OUTLINE_SCHEMA),
        sized_by="html",
    )


def _explode_tokens(outlines: DataFrame) -> DataFrame:
    with_host = outlines.where("host IS NOT NULL")
    return with_host.select("host", "page", posexplode("tokens")).select(
        "host", "page", "pos", "col.*"
    )


def infer_templates(
    outlines: DataFrame,
    min_pages: int = MIN_TEMPLATE_PAGES,
    keep: MaterializeFn = written,
) -> DataFrame:
    """Return ``host`` and the ``TemplateMember`` fields for each token in a large, frequent and ordered class.

    Occurrence vectors are never materialized. Each is represented by a sum of hashes, which tasks can partially
    aggregate. Nothing is collected per host, so a host can have any number of pages and layouts.
    """
    occurrences = _explode_tokens(outlines)
    token_stats = occurrences.groupBy("host", "token", "parent", "kind").agg(
        xxhash64(F.sum(xxhash64("page", "count").cast("decimal(20,0)"))).alias(
            "class_id"
        ),
        count("*").alias("support"),
        *(avg(name).alias(name) for name in ("count", "n_chars", "n_link_chars")),
    )
    with ScratchDir(outlines.sparkSession) as scratch:
        frequent = scratch.table(token_stats.where(col("support") >= min_pages))
        classes = broadcast_if_small(
            frequent.select("host", "token", "class_id"), frequent.count()
        )
        by_class_and_page = occurrences.join(classes, ["host", "token"]).groupBy(
            "host", "class_id", "page"
        )
        # An element counts as two tokens (start and end tag), so a single element makes a class large.
        token_orders = by_class_and_page.agg(
            xxhash64(sort_array(collect_set(struct("pos", "token")))["token"]).alias(
                "order"
            ),
            (
                bool_or(col("kind") != int(TokenKind.TEXT))
                | (F.min("pos") < F.max("pos"))
            ).alias("is_large"),
        )
        order_counts = (
            token_orders.where("is_large").groupBy("host", "class_id", "order").count()
        )
        agreement = order_counts.groupBy("host", "class_id").agg(
            (F.max("count") / F.sum("count")).alias("agreement")
        )
        members = frequent.join(
            agreement.where(col("agreement") >= _MIN_AGREEMENT),
            ["host", "class_id"],
            "left_semi",
        )
        return keep(members.select("host", *TemplateMember._fields))


def _structs_to_tuples(lists: pa.ListArray) -> Iterator[Iterable[tuple]]:
    """Convert each list of structs to a list of tuples. Column-wise conversion is much faster than row-wise."""
    structs = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return (
        list(islice(structs, length))
        for length in lists.value_lengths().fill_null(0).to_pylist()
    )


def _extract_batch(
    pages: pa.RecordBatch, members: Iterable[Iterable[tuple]]
) -> pa.RecordBatch:
    """Extract each page's article using only the template members that occur on that page.

    A page that contains one token of a class contains all of them, along with their ancestors. Its members therefore
    give the same nesting, static text and record markers as the host's full template.
    """
    get_template = cache(
        lambda page_members: Template(starmap(TemplateMember, page_members))
    )
    texts = []
    for tokens, blocks, page_members in zip(
        _structs_to_tuples(pages["tokens"]),
        _structs_to_tuples(pages["blocks"]),
        members,
    ):
        outline = Outline(
            {token.token: token for token in starmap(Token, tokens)}, blocks
        )
        texts.append("\n".join(get_template(frozenset(page_members)).article(outline)))
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _extract_with_broadcast(shared: Broadcast, pages: pa.RecordBatch) -> pa.RecordBatch:
    tokens = iter(pages["tokens"].flatten().field("token").to_numpy().tolist())
    members = []
    for host, n_tokens in zip(
        pages["host"].to_pylist(), pages["tokens"].value_lengths().to_pylist()
    ):
        host_members = shared.value.get(host, {})
        members.append(
            [
                host_members[token]
                for token in islice(tokens, n_tokens)
                if token in host_members
            ]
        )
    return _extract_batch(pages, members)


def _extract_with_join(pages: pa.RecordBatch) -> pa.RecordBatch:
    return _extract_batch(pages, _structs_to_tuples(pages["members"]))


def _broadcast_members(members: DataFrame) -> Broadcast:
    """Broadcast the template members as a lookup keyed by host and token."""
    by_host = {}
    for row in members.collect():
        by_host.setdefault(row.host, {})[row.token] = row[1:]
    return members.sparkSession.sparkContext.broadcast(by_host)


def _join_members(
    outlines: DataFrame, members: DataFrame, keep: MaterializeFn
) -> DataFrame:
    """Add the template ``members`` that occur on each page, so array size is bounded by the page's token count."""
    # Both sides are materialized tables, so AQE can split partitions skewed by a token that is on many pages.
    matched = (
        _explode_tokens(outlines)
        .select("host", "page", "token")
        .join(disable_broadcast(members), ["host", "token"])
    )
    by_page = matched.groupBy("host", "page").agg(
        collect_set(struct(*TemplateMember._fields)).alias("members")
    )
    return outlines.join(disable_broadcast(keep(by_page)), ["host", "page"], "left")


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_TEMPLATE_PAGES, keep: MaterializeFn = written
) -> DataFrame:
    """Extract the article from each page, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. The output excludes template text around the article, repeated records such as comments, link lists,
    hidden content, and elements whose tag, role or full name marks them as boilerplate. Template headings and labels
    inside the article are retained, as are lines that many articles happen to share.

    Pages with no host, or whose layout appears on fewer than ``min_pages`` pages, are extracted from markup alone.
    Null or empty ``html`` yields empty text, and long pages are never truncated. Ties between equally weighted
    elements are broken deterministically. Each input row yields one output row regardless of its id, so duplicates
    are preserved. Other columns are ignored, and empty input yields empty output.

    The result reads from intermediate tables that hold the page text. To clean them up, pass ``ScratchDir.table`` as
    ``keep`` and write the result inside that ``with`` block.
    """
    outlines = keep(outline_pages(pages))
    members = infer_templates(outlines, min_pages, keep)
    # Broadcast the members when they fit, to avoid shuffling the page text.
    if members.count() <= scaling.BROADCAST_ROW_LIMIT:
        extract = partial(_extract_with_broadcast, _broadcast_members(members))
    else:
        outlines = _join_members(outlines, members, keep)
        extract = _extract_with_join
    texts = map_slices(
        outlines, extract, "page_id long, url string, text string", sized_by="blocks"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
