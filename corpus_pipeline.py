"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory. All but the last return a subset of
their input rows with the schema unchanged. Null texts are treated as empty throughout, so at most one such document is
packed, as a single end token. Duplicate rows are reduced to one, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from skyloom.llm import decontamination, exact_dedup, jobs, simhash, toxicity
from skyloom.sources.tables import read_table
from skyloom.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_classifier(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a new subdirectory of ``output_dir`` (by default in the shared
    directory) and read back as the input of the next stage.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
