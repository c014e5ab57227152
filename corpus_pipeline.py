"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. The data directory provides the benchmark and
the labelled documents for the toxicity model. Every stage except the last preserves its input
columns, regardless of their names.

Null text is treated as empty, and other columns are also nullable. Empty texts, including those
emptied by line deduplication, are near duplicates of each other, so one reaches the output, with no
token ids. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import pieces
from dewline.llm.decontamination import drop_contaminated
from dewline.llm.jobs import table, toxicity_model
from dewline.llm.line_dedup import remove_duplicate_chunks
from dewline.llm.simhash import drop_near_duplicates
from dewline.llm.toxicity import drop_toxic
from dewline.sources.folders import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line chunks and recompute `n_chars`, keeping every document."""
    return remove_duplicate_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `ids`, `n_tokens` and whether the text round-trips."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
