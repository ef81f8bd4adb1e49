import random
from collections import Counter, defaultdict

import duckdb
import pytest

from dwellmark.llm.line_dedup import (
    drop_duplicate_lines,
    build_keep_bitmaps,
    line_dedup_report,
)
from dwellmark.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.llm.support import documents
from tests.support import row_counts, executed_plan, rows

LINE = "A line of twenty-six chars"


def reference_line_dedup(records, min_length=20, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in text.split("\n") if doc_id is not None and text is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if None in (doc_id, text)
            or canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_edge_case_corpus():
    rng = random.Random(1)
    lines = [
        LINE,
        f" \t{LINE.upper()}\r\x0b\x0c",
        f"\xa0{LINE}",
        "É" * 20,
        "é" * 20,
        "😀" * 19,
        "É" + LINE,
        "",
        "x",
    ]
    lines += [f"rarer line number {i:05}" for i in range(40)]
    records = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(1, 6))))
        for doc_id in range(-5, 45)
    ]
    long_text = "\n".join(
        LINE if i in (0, 63, 64, 700) else f"own line {i:020}" for i in range(3000)
    )
    two_doc_line = "held by only two documents, many times"
    edge_cases = [
        (-9, long_text),
        (50, None),
        (51, ""),
        (None, LINE),
        (99, f"{LINE}\n{LINE}\n"),
        (3, "another\n" + LINE),
    ]
    return [
        *records,
        *records[:3],
        *edge_cases,
        (60, f"{two_doc_line}\n{two_doc_line}"),
        (61, two_doc_line),
        (61, two_doc_line),
    ]


@pytest.mark.parametrize(("min_length", "min_documents"), [(20, 3), (0, 2)])
def test_edge_case_rows_match_reference(spark, min_length, min_documents):
    report_df = line_dedup_report(
        documents(spark, make_edge_case_corpus()), min_length, min_documents
    )
    assert row_counts(report_df) == Counter(
        reference_line_dedup(make_edge_case_corpus(), min_length, min_documents)
    )


def test_skewed_lines_are_split_and_retained_in_one_document(spark):
    repetitive_text = "\n".join(["hot in just a few documents"] * 900)
    records = [(doc_id, f"{LINE}\nown line {doc_id:020}") for doc_id in range(2000)]
    records += [(3000 + i, repetitive_text) for i in range(3)]
    records += [(4000 + i, repetitive_text.replace("few", "pair")) for i in range(2)]
    assert row_counts(line_dedup_report(documents(spark, records))) == Counter(
        reference_line_dedup(records)
    )


def test_preserves_other_columns_and_null_texts(spark):
    input_df = documents(spark, [(1, LINE), (2, f"a\n{LINE}\nb"), (3, LINE), (4, None)])
    deduplicated_df = drop_duplicate_lines(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert set(rows(deduplicated_df, "doc_id", "text", "key")) == {
        (1, "", "key"),
        (2, "a\nb", "key"),
        (3, LINE, "key"),
        (4, None, "key"),
    }


def test_bitmaps_skip_runs_of_retained_lines(spark):
    records = [(1, "\n" * 641 + LINE + "\n" * 1000), (2, LINE)]
    bitmaps_df = build_keep_bitmaps(documents(spark, records), min_documents=2)
    assert rows(bitmaps_df, "doc_id", "keep") == [(1, [{"skip": 10, "bits": ~2}])]


def test_empty_table(spark):
    assert line_dedup_report(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    result_df = deduplicated_lines(spark, small_data)
    assert row_counts(result_df) == Counter(
        connection.execute(DEDUPLICATED_LINES_SQL).fetchall()
    )
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
