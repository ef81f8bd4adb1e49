"""Main-text extraction from web pages using wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching and merged into one wrapper, which ``reading``
applies to each page. A page with a one-line article and a long comment thread is therefore extracted the same way
as the host's other pages.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)
from xxhash import xxh64_intdigest

from dwellmark.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batches,
    split_batches,
    batches_to_rows,
    sanitize_text,
)
from dwellmark.llm.dom import parse_html
from dwellmark.llm.reading import extract_article_text
from dwellmark.llm.wrappers import Node, build_page_wrapper
from dwellmark.runtime import ScratchDir, materialize

EXTRACTED_SCHEMA = "page_id long, url string, text string"
MAX_BROADCAST_BYTES = 2**24

_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string"
# least and greatest are the min and max hash of the aggregated pages, used to check whether they are all identical.
_SHAPE_SCHEMA = (
    f"{_PARTIAL_WRAPPER_SCHEMA}, labels array<string>, least long, greatest long"
)
# A host's page shapes are first merged within this many buckets, then across buckets.
_BUCKETS_PER_HOST = 256
_MAX_TREES_IN_MEMORY = 128
_SLICE_PAGES = 2048


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return page_id, url and the article ``text`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order with a single
    space. ``wrappers`` may come from an earlier crawl; by default they are induced from ``pages``. They are broadcast
    if they fit in ``max_broadcast_bytes``. Otherwise pages are salted and each wrapper is replicated per salt value.

    Null or empty html yields empty text, and pages are never truncated by length or depth. If regions tie on amount
    of text, the first is the article. A page with a null url or an unknown host is extracted on its own, and so are
    duplicate pages, which are not evidence of a template. Duplicate rows each get a result, a null page_id stays
    null, other columns are ignored, and empty input yields empty output.
    """
    wrappers = (
        induce_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    pages = pages.select(
        col("page_id").cast("long"), _url().alias("url"), sanitize_text("html"), _host()
    )
    if (
        wrappers.agg(expr("sum(octet_length(host) + octet_length(wrapper))")).first()[0]
        or 0
    ) <= max_broadcast_bytes:
        return _extract_with_broadcast(pages, wrappers)
    return _extract_with_shuffle(pages, wrappers)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` in ``pages`` (url, html) with a JSON ``wrapper`` learned from all of its pages.

    Pages with the same shape are aggregated map-side, so no HTML is shuffled. Shapes are then merged in a fixed
    order, which makes the result independent of the input partitioning.

    A class or id that occurs only in one page and its duplicates cannot match any other page and is dropped. Wrapper
    size therefore grows with a host's number of layouts, not with its number of pages.
    """
    schema = arrow_schema(_PARTIAL_WRAPPER_SCHEMA)

    def merge_shapes(batches: Batches) -> Iterator[tuple]:
        for (host, bucket), rows in groupby(
            batches_to_rows(split_batches(batches, "wrapper")), itemgetter(0, 1)
        ):
            shapes = (
                reduce(
                    _merge_same_shape,
                    (
                        Node.from_json(tree).without(set(labels or ()))
                        for *_, tree, labels in group
                    ),
                )
                for _, group in groupby(rows, itemgetter(2))
            )
            yield host, bucket, reduce(Node.merge, shapes).to_json()

    with ScratchDir(pages.sparkSession) as scratch:
        wrappers = scratch.hold(_aggregate_shapes(pages))
        wrappers = wrappers.join(
            scratch.hold(_page_specific_labels(wrappers)), ["host", "shape"], "left"
        )
        for num_buckets in (_BUCKETS_PER_HOST, 1):
            wrappers = (
                wrappers.select(
                    "host",
                    (col("shape") % num_buckets).alias("part"),
                    "shape",
                    "wrapper",
                    "own_labels",
                )
                .repartition("host", "part")
                .sortWithinPartitions("host", "part", "shape")
                .mapInArrow(
                    lambda batches: rows_to_batches(merge_shapes(batches), schema),
                    _PARTIAL_WRAPPER_SCHEMA,
                )
                .withColumn("own_labels", lit(None).cast("array<string>"))
            )
        return materialize(wrappers.select("host", "wrapper"))


def _url() -> Column:
    return make_valid_utf8(col("url").cast("string"))


def _host() -> Column:
    hostname = regexp_extract(
        _url(), r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return nullif(lower(hostname), lit("")).alias("host")


def _aggregate_shapes(pages: DataFrame) -> DataFrame:
    """Partially aggregate pages by host and shape into rows of ``_SHAPE_SCHEMA``."""
    schema = arrow_schema(_SHAPE_SCHEMA)

    def to_row(key: tuple[str, int], total: Node, *hash_bounds: int) -> tuple:
        return (
            *key,
            total.to_json(),
            sorted({node.label for node in total.walk()}),
            *hash_bounds,
        )

    def aggregate_partition(batches: Batches) -> Iterator[tuple]:
        cache: dict[tuple[str, int], tuple[Node, int, int]] = {}
        for host, html in batches_to_rows(split_batches(batches, "html")):
            wrapper, _ = build_page_wrapper(parse_html(html))
            key, digest = (host, wrapper.shape), xxh64_intdigest(html.encode()) >> 1
            total, min_hash, max_hash = cache.pop(key, (None, digest, digest))
            cache[key] = (
                _merge_same_shape(total, wrapper) if total else wrapper,
                min(min_hash, digest),
                max(max_hash, digest),
            )
            if len(cache) > _MAX_TREES_IN_MEMORY:
                lru_key = next(iter(cache))
                yield to_row(lru_key, *cache.pop(lru_key))
        yield from (to_row(key, *entry) for key, entry in cache.items())

    pages_with_host = pages.select(_host(), sanitize_text("html")).filter(
        "host IS NOT NULL"
    )
    return pages_with_host.mapInArrow(
        lambda batches: rows_to_batches(aggregate_partition(batches), schema),
        _SHAPE_SCHEMA,
    )


def _merge_same_shape(total: Node, more: Node) -> Node:
    for node, other_node in zip(total.walk(), more.walk()):
        node.add_counts(other_node)
    return total


def _page_specific_labels(shapes: DataFrame) -> DataFrame:
    """Return, per host and shape, the labels that occur in only one distinct page of the host as ``own_labels``."""
    return (
        shapes.select(
            "host", "shape", explode("labels").alias("label"), "least", "greatest"
        )
        .groupBy("host", "label")
        .agg(
            F.min("shape").alias("shape"),
            (F.min("least") == F.max("greatest")).alias("is_own"),
        )
        .filter("is_own")
        .groupBy("host", "shape")
        .agg(collect_list("label").alias("own_labels"))
    )


def _extract_with_broadcast(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text using broadcast wrappers, so pages are not shuffled. The caller must check the wrappers' size."""
    schema = arrow_schema(EXTRACTED_SCHEMA)
    wrappers_bc = pages.sparkSession.sparkContext.broadcast(dict(wrappers.collect()))

    def extract(batches: Batches) -> Iterator[tuple]:
        get_wrapper = lru_cache(_MAX_TREES_IN_MEMORY)(
            lambda host: Node.from_json(wrappers_bc.value[host])
        )
        for page_id, url, html, host in batches_to_rows(split_batches(batches, "html")):
            yield page_id, url, extract_article_text(
                html, get_wrapper(host) if host in wrappers_bc.value else None
            )

    return pages.mapInArrow(
        lambda batches: rows_to_batches(extract(batches), schema), EXTRACTED_SCHEMA
    )


def _extract_with_shuffle(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by co-partitioning salted pages with replicated wrappers, sorting each wrapper before its pages."""
    schema = arrow_schema(EXTRACTED_SCHEMA)

    def extract(batches: Batches) -> Iterator[tuple]:
        current_host = current_wrapper = None
        for page_id, url, html, host, wrapper_json in batches_to_rows(
            split_batches(batches, "html")
        ):
            if wrapper_json:
                current_host = host
                current_wrapper = Node.from_json(wrapper_json)
            else:
                yield page_id, url, extract_article_text(
                    html, current_wrapper if host == current_host else None
                )

    slice_counts = materialize(
        pages.groupBy("host").agg(ceil(count("*") / _SLICE_PAGES).alias("slices"))
    )
    salt = xxhash64("page_id", "url")
    salted_pages = pages.join(slice_counts, "host", "left").withColumn(
        "slice", coalesce(pmod(salt, "slices"), salt)
    )
    replicas = wrappers.join(slice_counts, "host").selectExpr(
        "*", "explode(sequence(0L, slices - 1)) AS slice", "'' AS html"
    )
    return (
        salted_pages.unionByName(replicas, allowMissingColumns=True)
        .repartition("host", "slice")
        .sortWithinPartitions("host", isnull("wrapper"))
        .select(*pages.columns, "wrapper")
        .mapInArrow(
            lambda batches: rows_to_batches(extract(batches), schema), EXTRACTED_SCHEMA
        )
    )
