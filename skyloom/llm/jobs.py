"""Jobs that apply the operators to the tables in an input directory and return compact per-document reports.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from skyloom.errors import require
from skyloom.llm import (
    chat,
    decontamination,
    exact_dedup,
    kneser_ney,
    packing,
    pii,
    sharding,
    simhash,
    toxicity,
)
from skyloom.llm.tokens import tokenize_documents
from skyloom.sources.tables import read_table

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")

TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents", "doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)


def train_toxicity_classifier(
    spark: SparkSession, input_dir: str
) -> toxicity.Classifier:
    """Train a classifier on the labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, input_dir, "labels", "doc_id", "toxic").filter(
        ~_is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.train(_read_documents(spark, input_dir), labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and whether it was held out from training."""
    score = toxicity.toxicity(train_toxicity_classifier(spark, input_dir)).alias(
        "score"
    )
    scored = _read_documents(spark, input_dir).select(
        "doc_id", _is_held_out(TOXICITY_FOLDS), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def compute_chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations, parse the turns and the text included in the loss back from the output, and hash both."""
    conversations = chat.format_conversations(turns, template)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = conversations.withColumns(
        {
            "turns": template.parse(col("text")),
            "learned": template.unescape(array_join(loss_texts, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _digest(lines, "").alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(_read_documents(spark, input_dir))
    return clusters.withColumn(
        "fingerprint",
        lpad(lower(F.hex("fingerprint")), simhash.FINGERPRINT_BITS // 4, "0"),
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's detected PII spans, plus counts and a digest for the four most common PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return pii.find_pii(_read_documents(spark, input_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ],
        _digest(format_spans(filter_spans(*COUNTED_PII_TYPES)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        array_max("spans.score").alias("max_score"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    benchmark = read_table(spark, input_dir, "benchmark", "item_id", "text")
    return decontamination.find_contamination(
        _read_documents(spark, input_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(
    spark: SparkSession, input_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit."""
    return sharding.assign_shards(_read_documents(spark, input_dir), shards).selectExpr(
        "identity.doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under a Kneser-Ney model trained with a seventh of the corpus held out."""
    docs = _read_documents(spark, input_dir)
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = kneser_ney.train(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return kneser_ney.score(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the retained document."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, input_dir))


def get_default_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of ``TOKENIZER`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(bool(tokenizer_dir), f"set TOKENIZER_DIR to the folder of {TOKENIZER}")
    return f"{tokenizer_dir}/{TOKENIZER}"


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum of its ids from the default tokenizer."""
    pieces = tokenize_documents(
        docs,
        get_default_tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT_ID,
        packing.SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_documents(spark, input_dir), tokenizer_dir)
