"""Job entry points that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import lm_scoring, pieces, toxicity
from dewline.llm.decontamination import measure_contamination
from dewline.llm.embedding_dedup import find_near_duplicate_vectors
from dewline.llm.line_dedup import remove_duplicate_chunks
from dewline.llm.secret_scan import BASE_RULES, find_secrets
from dewline.llm.simhash import find_near_duplicates
from dewline.llm.suffix_dedup import remove_duplicate_substrings
from dewline.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate spans of 100+ bytes, with counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        table(spark, data_dir, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    groups = find_near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines from each document and report which lines were removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    num_removed_lines = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_chunks(docs, report="removed").withColumn(
        "n_removed_lines", num_removed_lines
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out 20% of labels."""
    scored = toxicity.score(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group at cosine similarity 0.9, and whether it is kept."""
    groups = find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return pieces.encode(table(spark, data_dir, "documents"), model_file)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    contamination = measure_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a network trained on all documents."""
    docs = table(spark, data_dir, "documents")
    return lm_scoring.score(docs, lm_scoring.train(docs))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed using `URL_RULES`, falling back to the link graph."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, excluding held-out labels."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(table(spark, data_dir, "documents"), labels)
