import pyarrow as pa
import pytest

from dwellmark.llm.sampling import sample_per_class
from tests.llm.support import make_df
from tests.support import row_counts, rows


def sample(spark, records, limit, partitions=3):
    input_df = make_df(
        spark, records, {"lang": pa.string(), "text": pa.string()}, partitions
    )
    return sample_per_class(input_df, "lang", "text", limit)


def test_samples_distinct_texts_up_to_limit_per_class_despite_duplicates(spark):
    records = [("varied", f"text {i}") for i in range(4000)]
    records += [("copied", f"copy {i % 3}") for i in range(3000)]
    records += [("rare", "alone"), (None, "unlabelled")]
    sampled_df = sample(spark, records, limit=5)
    assert row_counts(sampled_df, "lang") == {
        ("varied",): 5,
        ("copied",): 3,
        ("rare",): 1,
    }
    weights = dict(sampled_df.groupBy("lang").sum("weight").collect())
    assert weights == pytest.approx({"varied": 4000, "copied": 3000, "rare": 1})
    assert set(rows(sampled_df, "text")) == set(
        rows(sample(spark, reversed(records), 5, partitions=7), "text")
    )


def test_empty_table_returns_empty_sample(spark):
    assert sample(spark, [], limit=5).count() == 0
