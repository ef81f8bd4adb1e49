"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dwellmark.llm.decontamination import drop_contaminated, find_contamination
from dwellmark.llm.line_dedup import drop_duplicate_lines
from dwellmark.llm.packing import explode_pieces
from dwellmark.llm.queries import (
    read_table,
    fit_toxicity_model,
    build_training_sequences,
)
from dwellmark.llm.simhash import drop_near_duplicates
from dwellmark.llm.toxicity import drop_toxic
from dwellmark.runtime import ScratchDir


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute n_chars. All rows are kept, and null texts stay null."""
    cleaned = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest doc_id per group.

    Texts without words form a single group. Rows with null ids are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Rows with null texts or ids are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, treating null texts as empty.

    Returns one row per piece, with its position in a sequence and its token_ids.
    """
    return explode_pieces(build_training_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``STAGES`` in order on the documents table in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
    """
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for index, (_name, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        docs = scratch.replace(docs, result) if index else scratch.hold(result)
    return docs
