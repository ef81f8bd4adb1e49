"""Predefined queries that run the operators with production parameters.

Most take a Spark session and a directory containing the input tables as ``NAME.parquet``: documents (doc_id, text,
lang), labels (doc_id, toxic), benchmark (item_id, text), pages (page_id, url, html) or embeddings (vec_id, embedding,
label). When an operator's output is as large as the corpus, its query returns a digest instead.
"""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    sha2,
)

from dwellmark.llm.decontamination import find_contamination, flag_contaminated
from dwellmark.llm.html_extraction import extract_main_text
from dwellmark.llm.language_id import fit_language_id_model, identify_languages
from dwellmark.llm.language_model import score_documents
from dwellmark.llm.line_dedup import line_dedup_report
from dwellmark.llm.nn_descent import find_near_duplicate_vectors
from dwellmark.llm.packing import pack_documents, explode_pieces
from dwellmark.llm.prefix_trie import PrefixTrie
from dwellmark.llm.repeats import RepeatIndex
from dwellmark.llm.simhash import cluster_by_simhash
from dwellmark.llm.substrings import remove_repeated_substrings
from dwellmark.llm.toxicity import SeverityModel, fit_severity, grade_documents
from dwellmark.llm.vector_codes import encode_vectors, fit_codebooks
from dwellmark.runtime import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# DuckDB SQL equivalent of ``deduplicated_lines``.
DEDUPLICATED_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the location of each document piece."""
    return explode_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` with the byte-level BPE tokenizer in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        documents, os.path.join(resolved_dir, TOKENIZER_FILE), EOS_TOKEN_ID
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in a smaller doc_id."""
    return (
        RepeatIndex(read_table(spark, data_dir, "documents"))
        .remove_later_copies()
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - octet_length(kept) AS n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents, then predict each one's nearest language and flag rejected predictions."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_id_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report its best match, if any."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents,
        find_contamination(documents, read_table(spark, data_dir, "benchmark")),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest doc_id in its cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), is_training=~_in_fold(0, of=10)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and the resulting toxicity flag."""
    return grade_documents(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the labelled documents. ``toxic`` is the grade and may have any number of levels."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(read_table(spark, data_dir, "documents"), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines that occur in at least three documents."""
    report = line_dedup_report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine threshold of 0.9, its cluster, and the audited recall if available."""
    clusters = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return clusters.rows.withColumn(
        "audited_recall", lit(clusters.recall).cast("double")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = fit_codebooks(embeddings)
    codes = materialize(encode_vectors(embeddings, codebooks))
    by_label = materialize(
        codes.groupBy(col("label").alias("of_label")).agg(
            F.sum("error").alias("label_error")
        )
    )
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return codes.join(by_label, expr("label <=> of_label")).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that also occur in a smaller doc_id."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each ``PrefixTrie`` node with a digest of the members ending there. Each code point counts as a token."""
    trie = PrefixTrie(turns, conversations)
    return trie.nodes.join(trie.ending_digests(), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test membership in the holdout fold, using CRC32 of doc_id for portability. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))
