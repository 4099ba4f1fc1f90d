"""Corpus pipeline: filter toxic documents, strip boilerplate, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. It consumes
the full output of the previous stage, and all stages but the last preserve their input columns.
Null and empty texts pass every filter as long as the labels do not mark such texts as toxic, and
produce rows with no tokens. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from farelane.llm import queries
from farelane.llm.bpe import encode_texts
from farelane.llm.columns import pack_rows, unpack_rows
from farelane.llm.jaccard_join import JaccardSettings, drop_near_duplicates
from farelane.llm.line_dedup import drop_repeated_lines
from farelane.llm.mixing import mix_sources, source_sizes
from farelane.llm.toxicity import drop_toxic, fit_toxicity_model
from farelane.sources.workspace import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by nearest-neighbour vote; a no-op without labels."""
    model = fit_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, keeping all rows and updating ``n_chars``."""
    packed_df = pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    cleaned_df = drop_repeated_lines(packed_df, queries.BOILERPLATE_DOC_THRESHOLD)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return unpack_rows(cleaned_df.withColumn("row", row))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, JaccardSettings(width=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies keep the original id."""
    plan = queries.plan_default_mix(source_sizes(docs))
    return unpack_rows(
        mix_sources(pack_rows(docs, doc_id=col("doc_id"), source=col("source")), plan)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with hashes of the ids and of the decoded text."""
    encoded_df = encode_texts(docs, queries.load_default_codec(), decode=True)
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, checkpointing after each one."""
    docs = queries.read_corpus_table(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
