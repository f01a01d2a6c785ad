"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayput.llm import cleaning, starter_labels
from stayput.llm.mixing import mix_sources
from stayput.llm.quality_rules import train_line_labeller
from stayput.llm.queries import read_table
from stayput.session import build_session, job_scratch, materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    return cleaning.remove_low_quality(
        docs, train_line_labeller(starter_labels.generate_labelled_lines(spark))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate documents, keeping the lowest id in each group."""
    return cleaning.remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Rows with null text are kept."""
    return cleaning.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. No documents are dropped, and those without secrets are unchanged."""
    return cleaning.with_secrets_redacted(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row each time a document is sampled, with its epoch and position. Null counts as its own source."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "sources", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="a new folder to write the mix to as Parquet")
    args, spark = parser.parse_args(), build_session()
    with job_scratch(spark):
        run(spark, args.sources).write.parquet(args.result)


if __name__ == "__main__":
    main()
