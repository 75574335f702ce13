"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
but the last preserve the input schema. Each stage's output is materialised as Parquet, so losing
an executor never triggers recomputation of earlier stages.

Every stage handles empty input, nulls in any column and texts of any length, and all but the last
pass extra columns through, regardless of name. Rows with duplicate ids are deduplicated in the
second stage. Rows with a null id are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsheaf.llm import (
    drop_exact_copies,
    drop_near_copies,
    drop_toxic,
    redact_personal_data,
)
from gridsheaf.llm.frames import read_table, repartition_if_skewed, temp_column_name
from gridsheaf.llm.queries import train_corpus_toxicity_model, pack_for_training
from gridsheaf.plans.scratch import WIDE_ROW_OPTIONS, write_scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the corpus labels and drop documents scoring >= 0.5. Keep null and empty texts."""
    return drop_toxic(
        repartition_if_skewed(docs), train_corpus_toxicity_model(spark, sf_dir)
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including null and empty texts, keeping the row with the highest id."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_copies(repartition_if_skewed(docs))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    original_col = temp_column_name()
    redacted = redact_personal_data(
        repartition_if_skewed(docs).withColumn(original_col, F.col("text"))
    )
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted = redacted.withColumn("n_chars", F.coalesce(new_length, "n_chars"))
    return redacted.drop(original_col)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows as segments of 4,096-token sequences. Treat null text as empty."""
    return pack_for_training(repartition_if_skewed(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("pii", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name, **WIDE_ROW_OPTIONS)
    return docs
