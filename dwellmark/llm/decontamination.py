"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. An item's *seeds* are its contiguous and gapped word n-grams that occur in few other items. Frequency is computed
   over the benchmark alone, so the result for a document does not depend on the rest of the corpus.
2. The passages around those seeds are joined to the items with the seed as the join key, so common phrases produce no
   candidate pairs.
3. Each (passage, item) pair is scored by word-level Smith-Waterman alignment.

The corpus is scanned once and never shuffled: a bounded-size filter drops nearly all non-seed n-grams on the map side.
The benchmark itself is only used in joins, so it can be of any size.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dwellmark.llm.alignment import MATCH, align
from dwellmark.llm.arrays import run_offsets
from dwellmark.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batches,
    elements_of,
    batches_to_rows,
    select_texts,
    sanitize_text,
)
from dwellmark.llm.words import TokenizedTexts, tokenize_batches
from dwellmark.operators.merging import prepare_for_skew_join
from dwellmark.operators.ordering import first_per_group
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

# Four-word patterns: contiguous, two pairs, and every other word. N-grams also match across patterns, so seeds are
# still found when every second or third word is substituted, deleted or inserted.
_SPACED_PATTERNS = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 4, 6))
# A single seed hit is usually a coincidence. Items with at least this many seeds require two hits in a passage.
_MIN_SEEDS_FOR_TWO_HITS = 16

Patterns = Sequence[Sequence[int]]

_ITEM_SCHEMA = "item_id long, words array<long>, ngrams array<array<long>>"
_PASSAGE_SCHEMA = "doc_id long, first_char long, text string, seeds array<long>"
_MATCH_SCHEMA = (
    "doc_id long, item long, score long, similarity double, start long, end long"
)
# Filter size in bits per seed, capped at 2**28 bits (32 MB) in total.
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_EXPONENT = 28
# Size in bytes of the lookup table that gives the context radius around each seed.
_RADIUS_TABLE_SIZE = 2**22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_words: int = 8,
    sufficient_words: int = 13,
    max_item_frequency: int = 8,
) -> DataFrame:
    """Find the best match of each ``benchmark`` item (item_id, text) in each of the ``documents`` (doc_id, text).

    Returns doc_id, item_id, the alignment score, similarity (the score as a fraction of an exact copy's score) and the
    start and end character offsets of the match in the document. Ties go to the earliest match. Word comparison
    ignores case and punctuation.

    A match must reach either ``min_similarity`` or the score of ``sufficient_words`` identical words. It must also
    reach the score of ``min_words``, so shorter items only match verbatim.

    An n-gram is common if it occurs in more than ``max_item_frequency`` distinct items. Common sequences of
    ``min_words`` words, such as a shared instruction, are *boilerplate*, and the rule above applies to the item's
    remaining words. An item also matches if it reaches the score of its boilerplate plus ``min_similarity`` of the
    rest. Boilerplate alone matches only if it reaches both twice ``sufficient_words`` and ``min_similarity``, as with
    a reading passage shared by many questions.

    Texts that are null or shorter than ``seed_words`` never match, and long texts are not truncated. Rows with the
    same doc_id count as one document, and rows with a null doc_id are ignored. Duplicate items count once, items with
    identical words each get the match, and a null item_id stays null. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    spark = documents.sparkSession
    documents = select_texts(documents).filter("doc_id IS NOT NULL")
    patterns = [
        range(min_words),
        range(sufficient_words),
        range(seed_words),
        *_SPACED_PATTERNS,
    ]
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        hashed_items = scratch.hold(
            _hash_benchmark_items(benchmark, patterns).filter(
                size("words") >= seed_words
            )
        )
        distinct_items = hashed_items.drop("item_id").dropDuplicates(["item"])
        ngrams = _flag_common_ngrams(distinct_items, max_item_frequency, scratch)
        items = scratch.hold(
            _with_score_thresholds(
                distinct_items, ngrams, min_similarity, min_words, sufficient_words
            )
        )
        seeds = scratch.hold(
            ngrams.join(
                items.selectExpr(
                    "item", "size(words) AS length", "boilerplate_matches"
                ),
                "item",
            )
            .filter("NOT is_common OR boilerplate_matches AND pattern = 1")
            .select("seed", "item", "length")
            .distinct()
        )
        passages = scratch.hold(_extract_passages(documents, seeds, patterns))
        pairs = scratch.hold(_find_candidate_pairs(passages, seeds))
        candidates = pairs.join(passages.drop("seeds"), "passage").join(items, "item")
        best_matches = first_per_group(
            _align_all(candidates), ["doc_id", "item"], [desc("score"), "start", "end"]
        )
        return materialize(
            best_matches.join(hashed_items, "item").select(
                "doc_id", "item_id", *best_matches.columns[2:]
            )
        )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best match, if any, for each row of ``documents``.

    Ties are broken by the highest item_id.
    """
    best_match = max_by(
        struct("item_id", "similarity", "start", "end"),
        struct("similarity", "score", "item_id"),
    )
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        documents.select("doc_id")
        .join(match_summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(best.similarity, 0) AS similarity",
            "best.item_id",
            "best.start",
            "best.end",
        )
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` whose doc_id appears in ``matches``, keeping all columns."""
    return documents.join(
        matches, documents["doc_id"] == matches["doc_id"], "left_anti"
    )


def _hash_benchmark_items(benchmark: DataFrame, patterns: Patterns) -> DataFrame:
    """Return each distinct row's word hashes, n-gram hashes per pattern, and ``item``, a hash of all its words."""
    schema = arrow_schema(_ITEM_SCHEMA)

    def hash_items(batches: Batches) -> Iterator[tuple]:
        for chunk, words in tokenize_batches(batches):
            boundaries = words.offsets[1:-1]
            by_pattern = map(words.ngrams, patterns)
            ngrams = [
                np.split(hashes.view(np.int64), positions.searchsorted(boundaries))
                for positions, hashes in by_pattern
            ]
            yield from zip(
                chunk["item_id"].to_pylist(),
                np.split(words.hashes.view(np.int64), boundaries),
                zip(*ngrams),
            )

    distinct_rows = benchmark.select(
        col("item_id").cast("long"), sanitize_text()
    ).distinct()
    hashed_items = distinct_rows.mapInArrow(
        lambda batches: rows_to_batches(hash_items(batches), schema), _ITEM_SCHEMA
    )
    return hashed_items.withColumn("item", xxhash64("words"))


def _flag_common_ngrams(
    items: DataFrame, max_item_frequency: int, scratch: ScratchDir
) -> DataFrame:
    """Explode items into one row per n-gram: item, pattern, start, ``seed`` (its hash) and an ``is_common`` flag."""
    by_pattern = items.select("item", posexplode("ngrams").alias("pattern", "seeds"))
    ngrams = scratch.hold(
        by_pattern.select("item", "pattern", posexplode("seeds").alias("start", "seed"))
    )
    seed_flags = ngrams.groupBy("seed").agg(
        (count_distinct("item") > max_item_frequency).alias("is_common")
    )
    return ngrams.join(
        scratch.hold(seed_flags.filter("is_common")), "seed", "left"
    ).fillna(False, "is_common")


def _with_score_thresholds(
    items: DataFrame,
    ngrams: DataFrame,
    min_similarity: float,
    min_words: int,
    sufficient_words: int,
) -> DataFrame:
    """Return each item's words and non-boilerplate ``own_words``, with the minimum alignment score for each."""
    common_ngrams = ngrams.filter("is_common AND pattern = 0").groupBy("item")
    boilerplate_positions = flatten(
        collect_list(sequence("start", col("start") + min_words - 1))
    )
    own_positions = array_except(
        sequence(lit(0), size("words") - 1), coalesce("boilerplate", array())
    )

    length = size("words")
    own_length = size("own_words")
    own_threshold = least(
        length,
        greatest(
            least(own_length * min_similarity, lit(sufficient_words)), lit(min_words)
        ),
    )
    full_threshold = greatest(
        length * min_similarity,
        least(length - own_length * (1 - min_similarity), lit(2 * sufficient_words)),
    )
    return (
        items.join(
            common_ngrams.agg(boilerplate_positions.alias("boilerplate")),
            "item",
            "left",
        )
        .select(
            "item",
            "words",
            transform(own_positions, lambda position: col("words")[position]).alias(
                "own_words"
            ),
        )
        .withColumns(
            {
                "min_own_score": ceil(own_threshold * MATCH),
                "min_score": ceil(
                    when(own_length == length, own_threshold).otherwise(full_threshold)
                    * MATCH
                ),
                "boilerplate_matches": length - own_length >= full_threshold,
            }
        )
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the (passage, item) pairs that share enough seeds to be worth aligning."""
    hits = passages.select("passage", explode("seeds").alias("seed")).join(
        seeds, "seed"
    )
    seed_counts = prepare_for_skew_join(
        seeds.groupBy("item").agg(count("*").alias("n_seeds")), "item"
    )
    hit_counts = (
        hits.groupBy("passage", "item")
        .agg(count("*").alias("hits"))
        .join(seed_counts, "item")
    )
    return hit_counts.filter(f"hits > 1 OR n_seeds < {_MIN_SEEDS_FOR_TWO_HITS}").select(
        "passage", "item"
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a bounded-size, single-hash Bloom filter indexed by the upper 32 bits of each seed."""
    exponent = min(
        (max(seeds.count(), 1) * _FILTER_BITS_PER_SEED).bit_length() - 1,
        _MAX_FILTER_EXPONENT,
    )
    bit_index = f"((seed >> 32) & {2**exponent - 1})"
    masks = seeds.groupBy(expr(f"{bit_index} DIV 64 AS word")).agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS bits")
    )
    masks = masks.toArrow()
    bitset = np.zeros(2**exponent // 64, np.int64)
    bitset[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _find_candidate_seeds(
    words: TokenizedTexts, seed_filter: np.ndarray, patterns: Patterns
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word positions and hashes of the n-grams that pass the filter, sorted by position."""
    hits = []
    for positions, ngrams in map(words.ngrams, patterns):
        ngrams = ngrams.view(np.int64)
        upper_bits = ngrams >> 32
        hit_indices = np.flatnonzero(
            seed_filter[(upper_bits >> 6) & (len(seed_filter) - 1)] >> (upper_bits & 63)
            & 1
        )
        hits.append((positions[hit_indices], ngrams[hit_indices]))
    positions, ngrams = map(np.concatenate, zip(*hits))
    order = np.argsort(positions, kind="stable")
    return positions[order], ngrams[order]


def _build_radius_table(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a lookup table from a seed's low bits to log2 of its context radius in words (0 if unused).

    The radius covers the longest item containing the seed, allowing for one inserted word per item word.
    """
    by_slot = seeds.groupBy(expr(f"seed & {_RADIUS_TABLE_SIZE - 1} AS slot"))
    slot_exponents = by_slot.agg(
        ceil(log2(2 * F.max("length"))).alias("exponent")
    ).toArrow()
    table = np.zeros(_RADIUS_TABLE_SIZE, np.uint8)
    table[slot_exponents["slot"].to_numpy()] = slot_exponents["exponent"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(table)


def _spans_around_seeds(
    words: TokenizedTexts, positions: np.ndarray, seeds: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield (row, start char, end char, seeds) for spans ``radius`` words around seeds. Nearby seeds share a span."""
    text_indices = words.texts[positions]
    for low, high in pairwise(
        run_offsets(text_indices, (positions - words.offsets[text_indices]) // radius)
    ):
        row_idx = text_indices[low]
        first_word = max(positions[low] - radius, words.offsets[row_idx])
        last_word = min(positions[high - 1] + radius, words.offsets[row_idx + 1] - 1)
        text_start = words.text_starts[row_idx]
        yield row_idx, words.starts[first_word] - text_start, words.ends[
            last_word
        ] - text_start, seeds[low:high]


def _extract_passages(
    documents: DataFrame, seeds: DataFrame, patterns: Patterns
) -> DataFrame:
    """Extract the document text around each seed hit, with enough context to align the items containing that seed."""
    schema = arrow_schema(_PASSAGE_SCHEMA)
    seed_filter = _build_seed_filter(seeds)
    radius_table = _build_radius_table(seeds)

    def extract_rows(batches: Batches) -> Iterator[tuple]:
        for chunk, words in tokenize_batches(batches):
            positions, hashes = _find_candidate_seeds(
                words, seed_filter.value, patterns
            )
            rows = list(batches_to_rows([chunk]))
            exponents = radius_table.value[hashes & (_RADIUS_TABLE_SIZE - 1)]
            for exponent in np.unique(exponents[exponents > 0]).tolist():
                mask = exponents == exponent
                for row_idx, start, end, span_seeds in _spans_around_seeds(
                    words, positions[mask], hashes[mask], 2**exponent
                ):
                    doc_id, text = rows[row_idx]
                    yield doc_id, start, text[start:end], span_seeds

    passages = documents.mapInArrow(
        lambda batches: rows_to_batches(extract_rows(batches), schema), _PASSAGE_SCHEMA
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _align_all(candidates: DataFrame) -> DataFrame:
    schema = arrow_schema(_MATCH_SCHEMA)

    def score_candidates(batches: Batches) -> Iterator[tuple]:
        for chunk, words in tokenize_batches(batches):
            passages = np.split(words.hashes.view(np.int64), words.offsets[1:-1])
            flattened = map(elements_of, (chunk["words"], chunk["own_words"]))
            items, own_words = (
                np.split(hashes, offsets[1:-1]) for hashes, offsets in flattened
            )
            metadata = batches_to_rows(
                [
                    chunk.select(
                        ["doc_id", "item", "first_char", "min_score", "min_own_score"]
                    )
                ]
            )
            for row_idx, (*keys, first_char, min_score, min_own_score) in enumerate(
                metadata
            ):
                item = items[row_idx]
                passage = passages[row_idx]
                word_offset = words.offsets[row_idx]
                if len(own_words[row_idx]) < len(item) and align(
                    own_words[row_idx], passage, min_own_score
                ):
                    min_score = 1
                if alignment := align(item, passage, min_score):
                    shift = first_char - words.text_starts[row_idx]
                    span = (
                        words.starts[word_offset + alignment.start] + shift,
                        words.ends[word_offset + alignment.end - 1] + shift,
                    )
                    yield *keys, alignment.score, alignment.score / (
                        MATCH * len(item)
                    ), *span

    return candidates.mapInArrow(
        lambda batches: rows_to_batches(score_candidates(batches), schema),
        _MATCH_SCHEMA,
    )
