"""Predefined jobs over a corpus folder containing the documents, labels and pages Parquet tables.

Each job applies one operator to a full table. Large outputs are hashed so that runs can be
compared. Tokenizer vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsheaf.llm.byte_bpe import encode_tokens, read_ranks
from gridsheaf.llm.exact_dedup import exact_copies
from gridsheaf.llm.fingerprints import edit_groups
from gridsheaf.llm.frames import (
    read_table,
    repartition_if_skewed,
    resolve_tokenizer_path,
)
from gridsheaf.llm.html_extraction import extract_main_text
from gridsheaf.llm.near_dedup import Similarity, near_copies
from gridsheaf.llm.packing import pack_documents
from gridsheaf.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from gridsheaf.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    samples_from_corpus,
    train_randomness_model,
)
from gridsheaf.llm.spans import filter_by_kind, format_spans
from gridsheaf.llm.substring_dedup import remove_repeated_passages
from gridsheaf.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# 20% holdout split for evaluation. Labels of these documents are never used in training.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token sequences."""
    return pack_for_training(_read_documents(spark, folder)).drop("ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts for the four most common kinds."""
    spans_df = find_personal_data(_read_documents(spark, folder))
    return spans_df.select(
        "doc_id",
        *_span_report_columns([recogniser.kind for recogniser in BASE_RECOGNISERS]),
    )


def edit_distance_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by an edit distance of at most 1% of their characters."""
    return edit_groups(_read_documents(spark, folder))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy under exact deduplication, and its text hash."""
    return exact_copies(
        read_table(spark, folder, "documents"), digest_column="text_sha256"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by a word-bigram similarity of at least 0.8."""
    return near_copies(_read_documents(spark, folder), Similarity(shingle_words=2))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word windows and return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(_read_documents(spark, folder), window=35)
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        repartition_if_skewed(read_table(spark, folder, "pages"), "page_id")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    scored_df = score_toxicity(
        _read_documents(spark, folder), train_corpus_toxicity_model(spark, folder)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "array_join(transform(toxic_spans, s -> s.start || ':' || s.end), ',') AS toxic_spans",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts for the three known formats."""
    docs = _read_documents(spark, folder)
    spans_df = find_secrets(docs, train_randomness_model(samples_from_corpus(docs)))
    return spans_df.select("doc_id", *_span_report_columns(BASE_KINDS))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and of their decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return encode_tokens(
        _read_documents(spark, folder), ranks, round_trip=True
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk with its ``ids`` and their checksum."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding the holdout split."""
    labels_df = read_table(spark, folder, "labels").where(f"NOT ({HELD_OUT})")
    return train_toxicity_model(_read_documents(spark, folder), labels_df)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_skewed(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _span_report_columns(kinds: Sequence[str]) -> list[Column]:
    spans = F.col("spans")
    return [
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
