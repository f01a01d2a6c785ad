"""Queries that run each operator with its default settings on a full table from a data directory."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.llm import starter_labels
from stayput.llm.capture_index import CaptureIndex
from stayput.llm.decontamination import find_contamination
from stayput.llm.html_text import train_block_tree
from stayput.llm.language import train_language_model
from stayput.llm.mixing import mix_sources, word_count
from stayput.llm.quality_classifier import train_quality_classifier
from stayput.llm.quality_rules import train_line_labeller
from stayput.llm.secret_scan import PATTERN_KINDS, find_secrets
from stayput.llm.simhash import near_duplicate_groups
from stayput.llm.suffix_tree import train_suffix_tree
from stayput.llm.warc import read_records, write_archives
from stayput.session import materialized, new_scratch_path, spread

MIN_GOOD_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, repartitioning a single small file so it is processed in parallel."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return spread(df) if len(df.inputFiles()) == 1 else df


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = train_language_model(docs.filter(~held_out)).predict().alias("guess")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "guess.*"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under suffix tree and unigram models trained on 80% of the data."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_suffix_tree(docs.filter(~held_out))
    return model.score(
        docs.select("doc_id", held_out.alias("held_out"), "text"),
        keep=["doc_id", "held_out"],
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlap_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    n_items = F.size("items").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    text = train_block_tree(starter_labels.generate_labelled_pages(spark)).main_text()
    articles = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content fraction, and quality filter result."""
    quality_result = train_line_labeller(
        starter_labels.generate_labelled_lines(spark)
    ).judge()
    results_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", quality_result.alias("verdict")
    )
    return results_df.select("doc_id", "verdict.*").drop("boilerplate_lines")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    classifier = train_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_QUALITY_SCORE).cast("int")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a training mix with flattened source weights and a token budget equal to the corpus size."""
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(materialized(doc_sizes), tokens=F.col("n_tokens"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for ``PATTERN_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    scanned = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_secrets(with_names=True).alias("found")
    )
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and return the metadata of the records read back."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = new_scratch_path(spark, "archives")
    captures = write_archives(pages, f"{archive_dir}/warc", datetime.now(timezone.utc))
    matched_captures = CaptureIndex.build(captures, f"{archive_dir}/index").find(pages)
    records = read_records(matched_captures, f"{archive_dir}/warc", with_html=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
