"""Main text extraction from web pages by site template removal.

Each block element's subtree is hashed by text and by structure, and the hashes are counted per
host. Subtrees that recur on many of a host's pages are removed regardless of their markup; see
``foldwise.llm.html_layout``. Frequency cannot detect boilerplate on single-page hosts or on only a
few pages, so elements marked up as navigation, adverts and similar are removed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    when,
)

from foldwise.llm.html_layout import PageLayout
from foldwise.llm.html_tree import Page
from foldwise.llm.url_filter import extract_host
from foldwise.llm.words import text_chunks, to_utf8
from foldwise.operators.joins import attach
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import materialize, repartition_if_small


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    html = coalesce("html", lit("")).alias("text")
    page_id = col("page_id").cast("bigint")
    return repartition_if_small(pages).select(
        page_id, "url", extract_host(col("url")).alias("host"), html
    )


def _parse_pages(chunk: pa.RecordBatch, use_markup: bool) -> Iterator[Page]:
    return (
        Page(html.decode(errors="replace"), use_markup)
        for html in to_utf8(chunk["text"])
    )


def find_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.4,
    article_share: float = 0.8,
    use_markup: bool = True,
) -> DataFrame:
    """Return ``n_rows`` and the ``templates`` and ``article_templates`` hashes for each ``host``.

    A subtree is a template if it appears on at least ``min_pages`` and ``min_share`` of the host's
    pages. Article text can legitimately repeat, so inside an article the thresholds are twice
    ``min_pages`` and ``article_share``. Pages are deduplicated by text, so duplicates do not turn
    an article into a template. The share thresholds bound a host's hash lists to a small multiple
    of its average subtree count per page.
    """

    def hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            content_hashes, hash_sets = zip(
                *(page.hashes() for page in _parse_pages(chunk, use_markup))
            )
            subtrees = pa.array(map(sorted, hash_sets), pa.list_(pa.int64()))
            columns = {
                "host": chunk["host"],
                "content": content_hashes,
                "subtrees": subtrees,
            }
            yield pa.record_batch(columns)

    with_host = (
        _select_pages_with_host(pages).filter(col("host") != "").select("host", "text")
    )
    hashed = materialize(
        with_host.mapInArrow(
            hash_subtrees, "host string, content bigint, subtrees array<bigint>"
        )
    )
    host_stats = hashed.groupBy("host").agg(
        F.count("*").alias("n_rows"), count_distinct("content").alias("n_pages")
    )
    count, n_pages = col("count"), col("n_pages")
    recurring = (
        top_n_per_group(hashed, ["host", "content"], ["subtrees"], 1)
        .select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(count >= min_pages)
    )
    is_article_template = (count >= 2 * min_pages) & (count >= article_share * n_pages)
    return (
        attach(
            recurring,
            host_stats.filter(n_pages >= min_pages),
            "host",
            "n_pages",
            "subtree",
            "inner",
        )
        .filter(count >= min_share * n_pages)
        .groupBy("host", "n_rows")
        .agg(
            collect_list("subtree").alias("templates"),
            collect_list(when(is_article_template, col("subtree"))).alias(
                "article_templates"
            ),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, along with ``page_id`` and ``url``.

    ``n_template_chars`` is the number of characters removed by template matching. If
    ``use_markup`` is false, only template matching applies, and tag and label hints are ignored.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. ``templates`` defaults to ``find_site_templates`` on the same
    pages. If it is small the pages are not shuffled; otherwise they are, with hot hosts salted.

    Null or empty HTML gives empty text, long and deeply nested pages are parsed in full, and
    invalid UTF-8 bytes become U+FFFD. If articles tie as the main content, the first is chosen. A
    page without a host has no templates, so only markup rules apply. Null ids and duplicate rows
    pass through, other columns are ignored, and empty input gives empty output.
    """
    templates = (
        find_site_templates(pages, use_markup=use_markup)
        if templates is None
        else templates
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            columns = (
                chunk[name].to_pylist() for name in ("templates", "article_templates")
            )
            output = {"text": [], "n_template_chars": []}
            for page, site_hashes, article_hashes in zip(
                _parse_pages(chunk, use_markup), *columns
            ):
                layout = PageLayout(
                    page.elements, set(site_hashes or ()), set(article_hashes or ())
                )
                output["text"].append(page.text_in(layout))
                output["n_template_chars"].append(
                    sum(element.chars for element in layout.counted)
                )
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"]} | output
            )

    with_templates = attach(
        _select_pages_with_host(pages), templates, "host", "n_rows", "page_id"
    )
    schema = "page_id bigint, url string, text string, n_template_chars bigint"
    return with_templates.mapInArrow(extract_partition, schema)
