"""Line-level deduplication across documents. Runs entirely in the JVM.

Only line hashes are sorted, and the results are joined back as one small bitmap per affected document.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_get,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    get,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

# The checksum distinguishes rows with the same doc_id but different text.
_ROW_KEY = ("doc_id", "checksum")
_WORD_BITS = 64
_KEEP_ALL_MASK = -1
# Keys with fewer lines than this are never worth salting.
_MIN_SLICE_LINES = 256


def drop_duplicate_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove duplicate lines, as defined by ``build_keep_bitmaps``, from ``documents`` (doc_id, text, other columns).

    The remaining lines are unchanged and joined with \\n. Every row is kept, even if its text becomes empty, and
    null text stays null. Texts and lines are never truncated, and empty input yields empty output.
    """
    joined = _with_kept_lines(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )
    text = coalesce(array_join("kept_lines", "\n"), "document.text")
    return joined.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def line_dedup_report(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return each row's doc_id, n_lines, n_dropped and text after ``drop_duplicate_lines``, treating null text as empty."""
    joined = _with_kept_lines(
        documents.select("doc_id", "text"),
        build_keep_bitmaps(documents, min_length, min_documents),
    )
    text = coalesce("document.text", lit(""))
    n_lines = (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1).cast(
        "long"
    )
    return joined.select(
        "document.doc_id",
        n_lines.alias("n_lines"),
        coalesce(n_lines - array_size("kept_lines"), lit(0)).alias("n_dropped"),
        coalesce(array_join("kept_lines", "\n"), text).alias("text"),
    )


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return doc_id, checksum (of the text) and a ``keep`` bitmap for each document that has lines to drop.

    Text is split on \\n. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased; keys are
    compared by a 128-bit hash. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, its lines are dropped from all but the document with the largest doc_id.

    Bit i of 64-bit word w is set if line 64 w + i is kept. ``keep`` is that bitmap, run-length encoded: each entry
    is a count of words with all bits set (skip) followed by one literal word (bits). All later lines are kept.

    Rows with the same doc_id count as one document, but each distinct text gets its own bitmap. Rows with a null
    doc_id or text are ignored and have no lines dropped.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        lines = _salt_skewed_keys(scratch.hold(_hash_lines(documents, min_length)))
        # A line dropped within its salted slice would also be dropped globally. A second pass over the top-ranked
        # documents of each slice resolves the rest.
        is_candidate = col("is_split") & (col("place") <= max(min_documents, 1))
        first_pass = scratch.hold(
            _mark_duplicate_lines(lines, min_documents)
            .withColumn("contends", is_candidate)
            .filter("dropped OR contends")
        )
        second_pass = _mark_duplicate_lines(
            first_pass.filter("contends").withColumn("slice", lit(0)), min_documents
        )
        return materialize(
            _to_bitmaps(first_pass.unionByName(second_pass).filter("dropped"))
        )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return doc_id, checksum, position and key for each trimmed line of at least ``min_length`` code points."""
    line = col("line")
    trimmed = transform(
        split("text", "\n"), lambda raw_line: btrim(raw_line, lit(whitespace))
    )
    # lower() is much faster than translate(), but on non-ASCII text it would change more than A-Z.
    key = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", F.hash("text").alias("checksum"), "text")
        .select(*_ROW_KEY, posexplode(trimmed).alias("position", "line"))
        .filter(length(line) >= min_length)
        .select(*_ROW_KEY, "position", unhex(md5(key)).alias("key"))
    )


def _salt_skewed_keys(lines: DataFrame) -> DataFrame:
    """Salt each key that would fill more than half a partition, splitting it by doc_id into slices of that size."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_per_slice = max(lines.count() // (2 * num_partitions) + 1, _MIN_SLICE_LINES)
    skewed_keys = (
        lines.groupBy("key")
        .agg(ceil(count("*") / lines_per_slice).alias("slices"))
        .filter("slices > 1")
    )
    # Safe to broadcast: fewer than 2 * num_partitions keys can be that large.
    return lines.join(broadcast(skewed_keys), "key", "left").select(
        *lines.columns,
        isnotnull("slices").alias("is_split"),
        pmod(xxhash64("doc_id"), coalesce("slices", lit(1))).cast("int").alias("slice"),
    )


def _mark_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Rank documents by descending doc_id per key and slice, and flag all but the first if ``min_documents`` is met."""
    key_window = Window.partitionBy("key", "slice")
    return (
        lines.repartitionByRange("key", "slice")
        .sortWithinPartitions("key", "slice", desc("doc_id"), "position")
        .withColumn("place", dense_rank().over(key_window.orderBy(desc("doc_id"))))
        .withColumn(
            "dropped",
            (col("place") > 1) & (F.max("place").over(key_window) >= min_documents),
        )
    )


def _to_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    words = dropped_lines.groupBy(
        *_ROW_KEY, expr(f"int(position DIV {_WORD_BITS}) AS word")
    ).agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
    run_length_sql = """transform(words, (entry, i) -> struct(
        entry.word - if(i = 0, 0, words[i - 1].word + 1) AS skip, entry.bits AS bits))"""
    return (
        words.groupBy(*_ROW_KEY)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("words"))
        .select(*_ROW_KEY, expr(run_length_sql).alias("keep"))
    )


def _with_kept_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with its ``kept_lines``, which is null if no lines are dropped."""

    def is_kept(_line: Column, position: Column) -> Column:
        word = coalesce(
            get("words", (position / _WORD_BITS).cast("int")), lit(_KEEP_ALL_MASK)
        )
        return bit_get(word, position % _WORD_BITS) == 1

    # Decode the bitmap before the join, so that Spark does not decode it again for every line.
    decoded = expr(
        f"flatten(transform(keep, run -> array_append(array_repeat({_KEEP_ALL_MASK}L, run.skip), run.bits)))"
    )
    # Bitmaps grow with the corpus and are far larger decoded than stored, so they are never broadcast. A shuffle
    # hash join streams the documents without sorting them.
    return (
        documents.select(
            struct("*").alias("document"), "doc_id", F.hash("text").alias("checksum")
        )
        .join(
            bitmaps.select(*_ROW_KEY, decoded.alias("words")).hint("shuffle_hash"),
            list(_ROW_KEY),
            "left",
        )
        .select(
            "document",
            when(isnotnull("words"), F.filter(split("document.text", "\n"), is_kept)),
        )
        .toDF("document", "kept_lines")
    )
