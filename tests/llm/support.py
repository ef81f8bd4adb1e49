"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    block checksum component_id document fingerprint grade host item item_id key kept_lines line node position score
    seed severity start vector weight words wrapper
""".split()


def make_df(spark, records, schema, partitions=3):
    """Build a multi-partition DataFrame from tuples, adding extra columns to expose name collisions in operators."""
    records = list(records)
    columns = {
        name: pa.array([record[i] for record in records], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in schema}
    )


def documents(spark, records, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs."""
    return make_df(
        spark, records, {"doc_id": pa.int64(), "text": pa.string()}, partitions
    )


def read_sample_rows(data_dir, table_name, *columns):
    """Read the rows of a sample table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


class TextGenerator(random.Random):
    """Generates random text from a fixed vocabulary."""

    def __init__(self, seed, vocabulary=3000, alphabet=ascii_lowercase):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(alphabet, k=self.randint(2, 8)))
            for _ in range(vocabulary)
        ]

    def words(self, num_words):
        return self.choices(self.vocabulary, k=num_words)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
