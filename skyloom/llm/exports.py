"""Jobs that export the processed corpus from an input directory. See ``jobs`` for the reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyloom.errors import require
from skyloom.llm import (
    chat,
    decontamination,
    exact_dedup,
    jobs,
    packing,
    pii,
    sharding,
    simhash,
    toxicity,
    warc,
)
from skyloom.llm.tokens import tokenize_documents
from skyloom.sources import files
from skyloom.sources.tables import read_table
from skyloom.workspace import materialize, resolve_output_dir


def export_harmless(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    classifier_dir: str | None = None,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Return the non-toxic documents.

    If no ``classifier_dir`` from a previous run is given, train a classifier on ``labels`` and save it to ``classifier``.
    """
    if not classifier_dir:
        classifier_dir = (
            f"{resolve_output_dir(spark, output_dir, 'export_harmless')}/classifier"
        )
        toxicity.save(
            spark, jobs.train_toxicity_classifier(spark, input_dir), classifier_dir
        )
    docs = read_table(spark, input_dir, "documents")
    return toxicity.drop_toxic(docs, toxicity.load(spark, classifier_dir), threshold)


def export_deduplicated(
    spark: SparkSession,
    input_dir: str,
    *,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the documents after dropping exact duplicates and then near-duplicates."""
    distinct_docs = exact_dedup.drop_exact_duplicates(
        read_table(spark, input_dir, "documents")
    )
    return simhash.drop_near_duplicates(
        materialize(distinct_docs), max_distance=max_distance
    )


def export_decontaminated(
    spark: SparkSession, input_dir: str, *, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Return the documents that share no n-gram of ``window`` words with the benchmark."""
    benchmark = read_table(spark, input_dir, "benchmark", "item_id", "text")
    return decontamination.drop_contaminated(
        read_table(spark, input_dir, "documents"), benchmark, window
    )


def export_redacted(
    spark: SparkSession, input_dir: str, *, min_score: float = pii.MIN_SCORE
) -> DataFrame:
    """Return all documents with each PII span replaced by its type."""
    return pii.redact(read_table(spark, input_dir, "documents"), min_score=min_score)


def export_turns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation turn as segments with loss flags, plus whether it is in valid turn order."""
    return chat.format_turns(
        read_table(spark, input_dir, "conversations", "conv_id", "turn", "role", "text")
    )


def export_revisits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the not-modified revisit records in all WARC files under ``input_dir``, with the content they reference."""
    require(files.exists(spark, input_dir), f"{input_dir} does not exist")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return warc.resolve_revisits(
        warc.parse_records(warc.read_records(reader.load(input_dir)))
    )


def export_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = jobs.SHARDS,
) -> DataFrame:
    """Write the documents to a new ``shards`` directory and return each shard's row count and size in bytes."""
    path = f"{resolve_output_dir(spark, output_dir, 'export_shards')}/shards"
    require(not files.exists(spark, path), f"{path} exists already")
    docs = read_table(spark, input_dir, "documents")
    assignment = sharding.assign_shards(docs, shards)
    sharding.write_shards(docs, assignment, path)
    return assignment.groupBy("shard").agg(
        count("*").alias("n_rows"), F.sum("size").alias("size")
    )


def export_sequences(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = jobs.END_OF_DOCUMENT_ID,
    max_tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the documents as packed training sequences, with token ids and piece boundaries."""
    docs = read_table(spark, input_dir, "documents", "doc_id", "text")
    pieces = tokenize_documents(
        docs, tokenizer_file or jobs.get_default_tokenizer_path(), end_id, max_tokens
    )
    return packing.build_sequences(packing.pack_pieces(pieces, max_tokens))
