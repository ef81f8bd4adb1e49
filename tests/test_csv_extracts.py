"""Tests for reading CSV extracts across input splits. All files are synthetic; some are deliberately malformed."""

import csv
import gzip
import random

import pytest

from dwellmark.jobs.flat_load import load_flat
from dwellmark.jobs.star_load import load_star
from dwellmark.runtime import ScratchDir
from dwellmark.sources import csv_files
from dwellmark.sources.csv_files import MalformedCsv, read_extract
from tests.support import LOAD_1, raw_event, rows, settings, write_csv

SMALL_BLOCKS_CONF = {"spark.sql.files.maxPartitionBytes": "700"}
WHOLE, CUT = '1,"{""slot"": 1}"', '1,"{""sl'


def read(spark, path):
    with settings(spark, SMALL_BLOCKS_CONF):
        return rows(
            read_extract(spark, str(path), LOAD_1)
            .orderBy("line_no")
            .drop("line_no", "load_ts")
        )


@pytest.mark.parametrize("breaks", [[], ["\n", "\n\n", "\r\n", "\r", "long\n" * 400]])
def test_preserves_field_values_across_split_boundaries(spark, tmp_path, breaks):
    rng = random.Random(1)
    parts = ['"', ",", '",', ',"', " ", "\\", "a", "é😀"] * 4 + breaks[:4] * 3
    records = [
        tuple("".join(rng.choices(parts, k=rng.randrange(5))) or None for _ in range(3))
        for _ in range(400)
    ]
    records.insert(200, ("x", "".join(breaks) or None, "y"))
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "b", "c"), *records])
    assert read(spark, tmp_path / "a.csv") == records


@pytest.mark.parametrize("last", ["plain", "two\nlines"])
def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(
    spark, tmp_path, last
):
    titles = ['a 5" screen', 'a 7"', *["title"] * 500]
    lines = [f"{row_id},{title}" for row_id, title in enumerate(titles)]
    (tmp_path / "a.csv").write_text("\n".join(["id,title", *lines, f'0,"{last}"']))
    assert [title for _, title in read(spark, tmp_path / "a.csv")] == [*titles, last]
    with settings(spark, SMALL_BLOCKS_CONF):
        assert (
            read_extract(spark, str(tmp_path / "a.csv"), LOAD_1).rdd.getNumPartitions()
            > 1
        )


@pytest.mark.parametrize(
    ("filler", "faults"),
    [
        (WHOLE, {4: CUT}),
        (WHOLE, {4: CUT, 5: CUT}),
        ("1,x", {4: CUT}),
        ("1,x", {4: CUT, 250: CUT}),
        ("1,x", {4: "1,Washington, DC"}),
        ("1,x", {4: "1"}),
    ],
)
def test_truncated_lines_and_extra_fields_raise_with_file_and_line_number(
    spark, tmp_path, filler, faults
):
    (tmp_path / "bad.csv").write_text(
        "\n".join(["id,metadata", *(faults.get(line, filler) for line in range(300))])
    )
    with pytest.raises(MalformedCsv, match=r"bad\.csv, line 6:"):
        read(spark, tmp_path / "bad.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_handles_line_endings_compression_and_header_edge_cases(
    spark, tmp_path, line_end
):
    header = f'id,"{"long " * 3000}",id'
    (tmp_path / "a empty.csv").write_text(" \n")
    (tmp_path / "b 100%.csv.gz").write_bytes(
        gzip.compress(line_end.join(["", header, "1,x,2", header]).encode())
    )
    assert read(spark, tmp_path) == [("1", "x"), ("id", "long " * 3000)]


@pytest.mark.parametrize("load", [load_star, load_flat])
def test_each_file_is_read_once(warehouse, tmp_path, monkeypatch, load):
    raw_dir = tmp_path / "raw"
    original_hold = ScratchDir.hold
    content_attrs = {
        "content_title": "two\nlines",
        "content_category": "news",
        "content_type": "video",
    }
    write_csv(raw_dir / "users.csv", [{"user_id": 1, "signup_at": "2026-01-01"}])
    write_csv(
        raw_dir / "contents.csv",
        [{"content_id": 10, "publish_at": "2026-01-01", **content_attrs}],
    )
    write_csv(raw_dir / "events.csv", [raw_event()])

    def hold_and_truncate_sources(scratch, df, *args):
        materialized_df = original_hold(scratch, df, *args)
        for name in (
            file.rpartition("/")[2] for file in df.inputFiles() if file.endswith(".csv")
        ):
            (raw_dir / name).write_text("")
        return materialized_df

    monkeypatch.setattr(ScratchDir, "hold", hold_and_truncate_sources)
    load(warehouse, str(raw_dir), LOAD_1)
    assert not any(file.read_text() for file in raw_dir.iterdir())
    assert rows(warehouse.read("dim_contents"), "content_title") == [("two\nlines",)]
    assert (
        warehouse.read(
            "fact_events" if load is load_star else "fact_user_events"
        ).count()
        == 1
    )


def test_multiline_record_does_not_force_reparsing_other_records(
    spark, tmp_path, monkeypatch
):
    # The multiline title contains lines that resemble a data row and the header.
    records = [(str(row_id), "title") for row_id in range(1000)]
    records.insert(500, ("x", "one\n7,seven\n\nid,title\nend"))
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "title"), *records])
    materialized_counts = []
    original_hold = ScratchDir.hold

    def hold_and_count(scratch, df, *args):
        materialized_df = original_hold(scratch, df, *args)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchDir, "hold", hold_and_count)
    assert read(spark, tmp_path / "a.csv") == records
    assert sum(materialized_counts) < 2.1 * len(records)


def test_unclosed_quote_exceeding_max_record_size_is_rejected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_MAX_RECORD_BYTES", 100)
    (tmp_path / "bad.csv").write_text(
        "\n".join(["id,title", '1,"open', *["2,x"] * 1000, '3,a 7"'])
    )
    with pytest.raises(MalformedCsv, match="line 2:"):
        read(spark, tmp_path / "bad.csv")


@pytest.mark.parametrize(
    ("load", "name"), [(load_star, "events.csv"), (load_flat, "users.csv")]
)
def test_malformed_file_fails_load_before_any_write(warehouse, tmp_path, load, name):
    raw_dir = tmp_path / "raw"
    write_csv(
        raw_dir / "users.csv",
        [{"user_id": 1, "signup_at": "2026-01-01", "region": "north"}],
    )
    write_csv(raw_dir / "contents.csv", [{"content_id": 10}])
    write_csv(raw_dir / "events.csv", [raw_event()])
    header, record = (raw_dir / name).read_text().splitlines()
    (raw_dir / name).write_text(
        "\n".join([header, ',"'.join(record.rsplit(",", 1)), record])
    )
    with pytest.raises(MalformedCsv, match=name):
        load(warehouse, str(raw_dir), LOAD_1)
    assert warehouse.snapshot().version == 0
