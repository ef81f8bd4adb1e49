import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm import decontamination
from dwellmark.llm.alignment import align
from dwellmark.llm.decontamination import (
    _extract_passages,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from dwellmark.llm.queries import contaminated_documents
from dwellmark.llm.words import TokenizedTexts, build_case_fold_table
from tests.llm.support import TextGenerator, documents, make_df, read_sample_rows
from tests.support import row_counts, rows


def make_benchmark_df(spark, records):
    return make_df(spark, records, {"item_id": pa.int64(), "text": pa.string()})


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == reference_alignment_score(
        item, passage
    )
    if alignment:
        assert (
            reference_alignment_score(item, passage[alignment.start : alignment.end])
            == alignment.score
        )
        assert align(np.array(item), np.array(passage), alignment.score) == alignment


def test_detects_exact_and_edited_copies_without_false_positives(spark):
    generator = TextGenerator(1)
    words = generator.words(60)
    short_item = generator.text(5)
    cjk_item = "这是一道没有空格的测试题目请回答"
    item = " ".join(words)
    leaks = {
        1: item,
        2: ",\n".join(words).upper(),
        3: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        4: " ".join(
            f"{word} um" if i % 3 == 2 else word for i, word in enumerate(words)
        ),
        5: " ".join(word for i, word in enumerate(words) if i % 5),
        6: " ".join(words[30:] + words[:30]),
        7: " ".join(words[20:33]),
    }
    clean_texts = [
        None,
        "",
        " ".join(words[:7]),
        " ".join(generator.sample(words, 60)),
        short_item.rpartition(" ")[0],
        "yes no",
    ]
    texts = {
        doc_id: f"É😀 {generator.text(200)} {leak} {generator.text(200)}"
        for doc_id, leak in leaks.items()
    }
    texts |= {
        8: f"{generator.text(60_000)} {item}",
        9: f"{item} and {item}",
        10: short_item,
        11: f"前言{cjk_item}。",
    }
    clean_records = [*enumerate(clean_texts, 100), (None, item)]
    corpus_df = documents(spark, [*texts.items(), (1, texts[1]), *clean_records])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "yes no"),
            (6, cjk_item),
        ],
    )

    matches_df = find_contamination(corpus_df, benchmark_df)
    by_doc_id = {row.doc_id: row for row in matches_df.collect()}
    assert row_counts(matches_df, "doc_id", "item_id") == {
        (doc_id, {10: None, 11: 6}.get(doc_id, 1)): 1 for doc_id in texts
    }
    for doc_id in (1, 8, 9):
        start = texts[doc_id].index(item)
        assert (
            by_doc_id[doc_id].similarity,
            by_doc_id[doc_id].start,
            by_doc_id[doc_id].end,
        ) == (1, start, start + len(item))
    for doc_id in (3, 4, 5, 6, 7):
        assert by_doc_id[doc_id].score == reference_alignment_score(
            words, texts[doc_id].split()
        )

    clean_df = drop_contaminated(corpus_df, matches_df)
    assert clean_df.columns == corpus_df.columns
    assert set(rows(clean_df, "doc_id", "text")) == set(clean_records)
    assert row_counts(flag_contaminated(corpus_df, matches_df), "contaminated") == {
        (True,): len(texts) + 1,
        (False,): len(clean_records),
    }


def test_detects_high_frequency_full_and_partial_leaks(spark):
    generator = TextGenerator(2)
    full_item = generator.text(30)
    excerpt = generator.text(14)
    records = [
        (doc_id, f"{generator.text(20)} {excerpt if doc_id % 2 else full_item}")
        for doc_id in range(400)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, full_item), (2, f"{excerpt} {generator.text(40)}")]
    )
    matches_df = find_contamination(documents(spark, records), benchmark_df)
    assert sorted(rows(matches_df, "doc_id", "item_id")) == [
        (doc_id, 1 + doc_id % 2) for doc_id in range(400)
    ]


def test_partial_match_depends_on_length_not_frequency(spark):
    generator = TextGenerator(6)
    items = {num_copies: generator.words(59) for num_copies in (1, 11, 12, 300)}
    leaks = [
        (num_copies, words[10:34])
        for num_copies, words in items.items()
        for _ in range(num_copies)
    ]
    excerpts = [excerpt for _, excerpt in leaks] + [items[1][40:52]] * 100
    corpus_df = documents(
        spark,
        enumerate(
            f"{generator.text(20)} {' '.join(excerpt)} {generator.text(20)}"
            for excerpt in excerpts
        ),
    )
    matches_df = find_contamination(
        corpus_df,
        make_benchmark_df(
            spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
        ),
    )
    assert sorted(rows(matches_df, "doc_id", "item_id")) == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)
    ]


def test_detects_edited_leaks_regardless_of_frequency(spark):
    generator = TextGenerator(3)
    items = {1: generator.words(60), 2: generator.words(14), 3: generator.words(40)}
    edited = {
        item_id: " ".join(
            "other" if i % 4 == 3 else word for i, word in enumerate(words)
        )
        for item_id, words in items.items()
    }
    boilerplate = generator.text(80)
    records = [
        (doc_id, f"{boilerplate} {edited[1]} {boilerplate}")
        for doc_id in range(100, 200)
    ]
    records += [
        (doc_id, f"{generator.text(30)} {edited[2]} {generator.text(30)}")
        for doc_id in range(200, 300)
    ]
    records += [
        (doc_id, f"{generator.text(30)} {generator.edited(edited[3], 1)}")
        for doc_id in range(300, 400)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    matches_df = find_contamination(documents(spark, records), benchmark_df)
    assert sorted(rows(matches_df, "doc_id", "item_id")) == [
        (doc_id, doc_id // 100) for doc_id, _ in records
    ]


def test_detects_leak_when_each_copy_has_different_edits(spark):
    generator = TextGenerator(7)
    words = generator.words(60)
    # Synthetic near-duplicates: every fourth word is replaced with a token unique to that copy.
    variants = [
        [f"w{copy_id}x{i}" if i % 4 == 3 else word for i, word in enumerate(words)]
        for copy_id in range(200)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, variants)))
    matches_df = find_contamination(
        corpus_df, make_benchmark_df(spark, [(1, " ".join(words))])
    )
    expected_score = reference_alignment_score(words, variants[0])
    assert sorted(rows(matches_df, "doc_id", "score")) == [
        (doc_id, expected_score) for doc_id in range(200)
    ]


def test_frequent_passage_matches_every_item_containing_it(spark):
    generator = TextGenerator(8)
    shared_passage = generator.text(28)
    suffix = generator.text(28)
    items = [
        (item_id, f"{shared_passage} {suffix if item_id < 11 else generator.text(28)}")
        for item_id in range(15)
    ]
    records = [
        (doc_id, f"{generator.text(20)} {shared_passage}") for doc_id in range(60)
    ]
    matches_df = find_contamination(
        documents(spark, records), make_benchmark_df(spark, items)
    )
    assert sorted(rows(matches_df, "doc_id", "item_id")) == [
        (doc_id, item_id) for doc_id, _ in records for item_id, _ in items
    ]


def test_common_phrase_does_not_explode_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_align_all = decontamination._align_all
    monkeypatch.setattr(
        decontamination,
        "_align_all",
        lambda pairs: pair_counts.append(pairs.count()) or original_align_all(pairs),
    )
    generator = TextGenerator(9, vocabulary=30_000)
    items, texts = (
        [
            f"{generator.text(9)} which of the following {generator.text(9)}"
            for _ in range(2000)
        ]
        for _ in "ab"
    )
    matches_df = find_contamination(
        documents(spark, enumerate([*texts, items[7]])),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert rows(matches_df, "doc_id", "item_id") == [(2000, 7)]
    assert pair_counts[0] < 2000


def test_flags_shared_reading_passage_but_not_shared_instruction(spark):
    generator = TextGenerator(10)
    instruction = generator.text(16)
    passage = generator.text(60)
    questions = [generator.text([2, 10, 40][i % 3]) for i in range(100)]
    items = [f"{instruction} {question}" for question in questions] + [
        f"{passage} {generator.text(8)}" for _ in range(20)
    ]
    leaks = [items[0], generator.edited(items[1], 2), questions[2], passage]
    texts = [
        f"{generator.text(30)} {excerpt} {generator.text(30)}"
        for excerpt in leaks + [instruction] * 50
    ]
    corpus_df = documents(spark, enumerate(texts))
    matches_df = find_contamination(
        corpus_df, make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(rows(matches_df, "doc_id", "item_id")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        *((3, n) for n in range(100, 120)),
    ]
    assert rows(
        flag_contaminated(corpus_df, matches_df).filter("doc_id = 3"),
        "n_items",
        "item_id",
    ) == [(20, 119)]


def test_recall_on_edited_copies_against_all_pairs_alignment(spark):
    generator = TextGenerator(11)
    edits = {
        "keep": lambda word: [word],
        "drop": lambda word: [],
        "change": lambda word: generator.words(1),
    }
    edits["insert"] = lambda word: [word, *generator.words(1)]
    items = [generator.words(generator.randint(14, 60)) for _ in range(10)]
    texts = []
    for item in items:
        edit_patterns = [
            ["keep"] * gap + [edit] for edit in list(edits)[1:] for gap in (1, 2, 3)
        ] + [["insert"]]
        edit_patterns += [
            generator.choices(list(edits), [keep_weight, 1, 1, 1], k=60)
            for keep_weight in (2, 3, 5, 9)
            for _ in range(3)
        ]
        for pattern in edit_patterns:
            edited = [
                token
                for i, word in enumerate(item)
                for token in edits[pattern[i % len(pattern)]](word)
            ]
            texts.append(generator.words(40) + edited + generator.words(40))
    expected = {
        (doc_id, item_id, alignment.score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            alignment := align(
                np.array(item), np.array(text), max(min(len(item), 26), 16)
            )
        )
    }
    input_dfs = documents(spark, enumerate(map(" ".join, texts))), make_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    matches = set(rows(find_contamination(*input_dfs), "doc_id", "item_id", "score"))
    assert matches <= expected and len(expected) > 150
    assert len(matches) >= 0.97 * len(expected)


def test_items_of_mixed_lengths_are_fully_aligned(spark):
    generator = TextGenerator(4)
    items = {1: generator.text(10), 2: generator.text(100), 3: generator.text(3000)}
    text = " ".join(f"{generator.text(500)} {item}" for item in items.values())
    matches_df = find_contamination(
        documents(spark, [(1, text)]), make_benchmark_df(spark, items.items())
    )
    assert {
        row.item_id: text[row.start : row.end] for row in matches_df.collect()
    } == items


def test_long_item_does_not_widen_passage_window_of_short_item(spark):
    generator = TextGenerator(5)
    [seed] = (
        TokenizedTexts(pa.array(["one short item"]), build_case_fold_table())
        .ngrams(range(3))[1]
        .view(np.int64)
        .tolist()
    )
    seeds_df = spark.createDataFrame(
        [(seed, 8), (seed ^ 1, 50_000)], "seed long, length int"
    )
    corpus_df = documents(
        spark, [(1, f"{generator.text(5000)} one short item {generator.text(5000)}")]
    ).select("doc_id", "text")
    [(passage,)] = rows(_extract_passages(corpus_df, seeds_df, [range(3)]), "text")
    assert "one short item" in passage and len(passage.split()) <= 40


@pytest.mark.parametrize(
    ("corpus", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, corpus, items):
    assert (
        find_contamination(
            documents(spark, corpus), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_query_flags_leaks_in_sample_data(spark, small_data):
    items = [text for (text,) in read_sample_rows(small_data, "benchmark", "text")]
    texts = dict(read_sample_rows(small_data, "documents", "doc_id", "text"))
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = dict(
        rows(contaminated_documents(spark, small_data), "doc_id", "contaminated")
    )
    assert result.keys() == texts.keys()
    assert exact_match_ids and all(result[doc_id] for doc_id in exact_match_ids)
    assert sum(result.values()) <= 0.05 * len(texts)
