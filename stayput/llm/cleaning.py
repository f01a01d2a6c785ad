"""Filtering, deduplication and redaction for a document table (``doc_id``, ``text``). All columns are preserved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.decontamination import ContaminationRule, find_contamination
from stayput.llm.quality_rules import LineLabeller, QualityThresholds
from stayput.llm.rows import filter_by_keys
from stayput.llm.secret_scan import NoveltyRule, redact_secrets
from stayput.llm.simhash import SimHashRule, near_duplicate_groups
from stayput.session import materialized


def remove_low_quality(
    docs: DataFrame,
    labeller: LineLabeller,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; duplicate rows get the same result."""
    return docs.filter(labeller.judge(docs["text"], thresholds)["kept"])


def remove_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, ordering nulls last.

    Null and blank texts are duplicates of each other. Ties on id are broken by the text hash, and then by the
    remaining columns.
    """
    key = _row_key(docs)
    groups = near_duplicate_groups(
        docs.select(key.alias("key"), "text"), "key", rule=rule
    )
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialized(key_counts.filter("NOT stays OR count > 1"))
    unique_df = filter_by_keys(docs, key, duplicate_keys.select("key"), "left_anti")
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_df
    tied_df = filter_by_keys(docs, key, tied_keys, "left_semi").select(
        key.alias("key"), F.struct(docs["*"]).alias("row")
    )
    return unique_df.union(
        tied_df.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows. Each row is evaluated on its own text, even if ids are null or duplicated."""
    key = _row_key(docs)
    report = find_contamination(
        docs.select(key.alias("key"), "text"), benchmark, keep=["key"], rule=rule
    )
    return filter_by_keys(
        docs, key, report.filter("contaminated").select("key"), "left_anti"
    )


def with_secrets_redacted(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule()
) -> DataFrame:
    """Replace each secret with a marker, keeping all rows. If ``n_chars`` exists, update it for redacted rows."""
    redacted = redact_secrets(docs["text"], rule)
    updates = {"text": F.coalesce(redacted, docs["text"])}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted).cast(docs.schema["n_chars"].dataType), docs["n_chars"]
        )
    return docs.withColumns(updates)


def _row_key(docs: DataFrame) -> Column:
    """Build a composite key that sorts by id (nulls last) and disambiguates null or duplicate ids by text hash."""
    doc_id = docs["doc_id"]
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
