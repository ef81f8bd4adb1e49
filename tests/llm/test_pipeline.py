import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellmark.runtime import materialize
from tests.llm.support import CLASHING_COLUMNS, TextGenerator
from tests.support import row_counts, rows

FOOTER = "All rights reserved by a made-up publisher"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    Document IDs 0-59 are clean. Toxic documents start at 100, duplicates at 200,
    benchmark-contaminated documents at 300 and edge cases at 400.
    """
    generator = TextGenerator(1)
    benchmark_text = generator.text(40)
    texts = {doc_id: f"{generator.text(150)}\n{FOOTER}" for doc_id in range(60)}
    texts |= {
        doc_id: f"{generator.text(100)} snarq vilex snarq" for doc_id in range(100, 130)
    }
    texts |= {
        200: texts[0],
        201: texts[1].upper(),
        300: f"{generator.text(99)} {benchmark_text}",
        301: generator.edited(benchmark_text, 5),
    }
    texts |= {
        400: None,
        401: "",
        402: f"{generator.text(30_000)}\n{FOOTER}",
        None: generator.text(50),
    }
    records = [*texts.items(), (2, texts[2])]
    extra_columns = {name: name for name in CLASHING_COLUMNS}
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text or ""),
                **extra_columns,
            }
            for doc_id, text in records
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": doc_id // 100}
            for doc_id in [*range(40), *range(100, 120)]
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), path / f"{name}.parquet")
    return str(path)


def test_stages_drop_expected_documents_and_pipeline_packs_the_rest(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = [range(100, 130), [], [2, 200, 201, 401], [300, 301]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        assert row_counts(docs_df, "doc_id") - row_counts(output_df, "doc_id") == {
            (doc_id,): 1 for doc_id in dropped_ids
        }
        docs_df = output_df
    assert rows(docs_df.filter(docs_df.text.contains(FOOTER)), "doc_id") == [(402,)]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert row_counts(
        corpus_pipeline.run_pipeline(spark, folder).filter("start = 0"), "doc_id"
    ) == row_counts(docs_df, "doc_id")


def test_every_stage_handles_empty_table(spark, folder):
    empty_df = materialize(spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
