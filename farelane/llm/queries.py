"""Queries that run each operator on a full dataset table and return a summary report.

The dataset directory contains ``documents.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)

from farelane.llm.bpe import BpeCodec, encode_texts, load_codec
from farelane.llm.embedding_dedup import dedupe_embeddings
from farelane.llm.jaccard_join import JaccardSettings, group_near_duplicates
from farelane.llm.line_dedup import drop_repeated_lines
from farelane.llm.mixing import (
    mix_sources,
    plan_mix,
    source_sizes,
    assign_weights_round_robin,
    word_count,
)
from farelane.llm.quality_classifier import fit_quality_model, score_quality
from farelane.llm.repetition import check_repetition
from farelane.llm.sharding import assign_shards, record_size
from farelane.llm.texts import text_bytes
from farelane.llm.toxicity import fit_toxicity_model, score_toxicity
from farelane.operators.joins import join_lookup
from farelane.sources.folders import escape_glob
from farelane.sources.workspace import materialize

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
BOILERPLATE_DOC_THRESHOLD = 10
NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the dataset directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_sql(name: str) -> str:
    """Read the reference DuckDB SQL for a query from this package."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read label column ``name`` as ``label``, excluding the 25% holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select("doc_id", col(name).alias("label"))


def plan_default_mix(sources: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus, with round-robin weights 3, 1, 2 and at most 2x upsampling."""
    return plan_mix(
        assign_weights_round_robin(sources, (3, 1, 2)), total_share=1.5, max_rate=2
    )


def load_default_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Load :data:`TOKENIZER_FILE` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_codec(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of ``token_ids`` and ``decoded``."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target under the default mix."""
    docs = read_corpus_table(spark, data_dir)
    # Use a surrogate key because doc_id may be null or duplicated.
    row_id = monotonically_increasing_id().alias("number")
    sizes_df = materialize(
        docs.select(row_id, "doc_id", "source", word_count().alias("size"))
    )
    plan_df = plan_default_mix(source_sizes(sizes_df, col("size")))
    sampled_df = (
        mix_sources(sizes_df, plan_df)
        .groupBy("number")
        .agg(F.sum("size").alias("taken"))
    )
    report_df = (
        join_lookup(sizes_df, plan_df, ["source"])
        .join(sampled_df, "number", "left")
        .fillna(0, "taken")
    )
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate"
    )


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot and text checksum, with shards balanced by byte size."""
    return assign_shards(read_corpus_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, component and ``kept`` flag at cosine similarity 0.9."""
    components_df = dedupe_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def run_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    settings = JaccardSettings(width=4, threshold=0.85)
    components_df = group_near_duplicates(read_corpus_table(spark, data_dir), settings)
    return components_df.select("doc_id", "n_shingles", "component_id")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, training on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(_prediction_columns(QUALITY_THRESHOLD))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and nearest examples, training on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "evidence"
    )


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the hashes of its token IDs and decoded text."""
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir), load_default_codec(), decode=True
    )
    return encoded_df.select("doc_id", *token_digests())


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped boilerplate lines and a hash of its cleaned text."""
    cleaned_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir), BOILERPLATE_DOC_THRESHOLD
    )
    text_hash = sha2(text_bytes(), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", text_hash.alias("kept_sha256")
    )


def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition rules."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return check_repetition(docs).drop("text", "passages")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), _is_held_out().alias("held_out"), col("score"), predicted]
