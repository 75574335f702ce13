"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF assigns each token a toxicity probability. Runs of high-probability tokens form the toxic
spans, and sums of the probabilities are calibrated into a document score. Models are trained on
bounded samples. Scoring reads every token of every document and requires no shuffle.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import sanitize_text, temp_column_name, with_kernel_columns
from gridsheaf.llm.kernels import crf
from gridsheaf.llm.kernels.arrays import bounds_from_lengths
from gridsheaf.llm.kernels.crf import Tagger
from gridsheaf.llm.kernels.superminhash import SKETCH_SCHEMA, sketch_batches
from gridsheaf.plans.joins import join_with_prefilter, materialize_lookup
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint

_PASSAGE_TOKENS = 12
_MAX_MARKERS = 50_000
# Marker thresholds: minimum toxic document count and minimum toxic-to-clean frequency ratio.
_MIN_SUPPORT = 3
_MIN_RATIO = 12
_SCORES_SCHEMA = (
    "score double, toxic_spans array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the calibration weights that map its probabilities to a document score."""

    tagger: Tagger
    scale: list[float]

    def to_json(self) -> str:
        """Serialise the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Load a model serialised by :meth:`to_json`."""
        payload = json.loads(text)
        return cls(Tagger(**payload["tagger"]), payload["scale"])


def train_tagger(
    tagged_df: DataFrame, n_passages: int = 8_000, penalty: float = 0.05
) -> Tagger:
    """Train the CRF on ``tokens`` (string arrays) and ``tags`` (boolean arrays, true if toxic).

    An optional ``marked`` array flags potentially toxic tokens. Sequences are split into 12-token
    passages in three strata: those with toxic tokens, those with only marked tokens, and the rest.
    Null token arrays yield no passages, null tokens become empty strings, and missing tags are
    treated as clean.

    Args:
        n_passages: approximate number of passages sampled per stratum for training on the driver.
            Samples are importance-weighted to represent the full dataset.
        penalty: regularisation strength.
    """
    marked_column = "marked" if "marked" in tagged_df.columns else "tags"
    width = _PASSAGE_TOKENS
    passage_expr = (
        f"struct(slice(tokens, at, {width}) AS tokens, slice(tags, at, {width}) AS tags,"
        f" array_contains(slice(marked, at, {width}), true) AS is_marked, xxhash64(salt, at) key)"
    )
    passages_df = (
        tagged_df.where("size(tokens) > 0")
        .selectExpr(
            "tokens",
            "tags",
            f"{marked_column} AS marked",
            "explode(array(hash(tokens))) AS salt",
        )
        .selectExpr(
            f"inline(transform(sequence(1, size(tokens), {width}), at -> {passage_expr}))"
        )
        .selectExpr(
            "*", "IF(array_contains(tags, true), 2, IF(is_marked, 1, 0)) AS sort"
        )
    )
    sample_df = _stratified_sample(
        checkpoint(passages_df), "sort", "key", n_passages
    ).selectExpr(
        "key",
        "sort",
        "importance",
        "transform(tokens, token -> coalesce(token, '')) AS tokens",
        "transform(tokens, (token, i) -> coalesce(get(tags, i), false)) AS tags",
    )
    table = sample_df.toArrow().sort_by([("key", "ascending"), ("sort", "ascending")])
    tokens = table["tokens"].combine_chunks()
    tags = table["tags"].combine_chunks()
    return crf.fit_tagger(
        tokens.flatten(),
        tags.flatten().to_numpy(zero_copy_only=False),
        bounds_from_lengths(tokens.value_lengths().to_numpy()),
        table["importance"].to_numpy(),
        penalty,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    n_documents: int = 10_000,
    tagger: Tagger | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on documents labelled toxic (1) or clean (0), using only their text.

    Unless a tagger from :func:`train_tagger` is provided, token labels are derived from document
    labels: a token in a toxic document is toxic if it matches a *marker*, a word or word prefix
    that is significantly overrepresented in toxic documents.

    Rows with a null id or label are skipped. Exact and near duplicates count once, as toxic if any
    of them is labelled toxic. A model trained without labels scores everything below 0.5.

    Args:
        n_documents: approximate number of documents sampled per label. Samples are read in full
            and importance-weighted to represent the full dataset.
    """
    doc_labels_df = labels_df.select(
        F.col(id_column), F.col(label_column).cast("boolean")
    ).toDF("id", "toxic")
    sampled_labels_df = checkpoint(
        _stratified_sample(doc_labels_df.dropna(), "toxic", "id", n_documents)
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sample_df = _drop_near_duplicates(
        join_with_prefilter(texts_df, sampled_labels_df, "id")
    )
    tagger = tagger or train_tagger(_tag_by_markers(sample_df))
    summary_kernel = partial(crf.summary_batches, tagger=tagger)
    summaries_df = with_kernel_columns(
        sample_df, F.col("text"), summary_kernel, "summary array<double>"
    )
    rows = sorted(summaries_df.select("summary", "toxic", "importance").collect())
    columns = (np.array([row[index] for row in rows]) for index in range(3))
    return ToxicityModel(tagger, crf.fit_calibration(*columns))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``toxic_spans`` columns.

    Each span holds the ``start`` and ``end`` code point offsets of a run of tokens with toxicity
    probability above 0.5, and their maximum probability as ``score``. Null or empty text yields no
    spans and a low score, and long text is not truncated. All rows are preserved, including
    duplicates. Empty input returns an empty DataFrame.
    """
    return _score_documents(docs, model, text_column)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, with columns unchanged."""
    score_column = temp_column_name()
    spans_column = temp_column_name()
    scored_df = _score_documents(
        docs, model, text_column, score=score_column, toxic_spans=spans_column
    )
    return scored_df.where(F.col(score_column) < threshold).drop(
        score_column, spans_column
    )


def _score_documents(
    docs: DataFrame, model: ToxicityModel, text_column: str, **aliases: str
) -> DataFrame:
    kernel = partial(crf.score_batches, tagger=model.tagger, scale=model.scale)
    return with_kernel_columns(
        docs, sanitize_text(text_column), kernel, _SCORES_SCHEMA, **aliases
    )


def _stratified_sample(
    df: DataFrame, stratum_column: str, key_column: str, n_rows: int
) -> DataFrame:
    """Sample about ``n_rows`` per stratum and add ``importance`` weights. Assumes few strata."""
    stratum_counts = df.groupBy(stratum_column).count().collect()
    importance = reduce(
        lambda acc, row: F.when(
            F.col(stratum_column) == row[0], row[1] / n_rows
        ).otherwise(acc),
        [row for row in stratum_counts if row[1] > n_rows],
        F.lit(1.0),
    )
    uniform_expr = f"shiftrightunsigned(xxhash64({key_column}), 11) / power(2, 53)"
    return df.withColumn("importance", importance).where(
        f"{uniform_expr} * importance < 1"
    )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate by LSH band so a heavily duplicated document's words don't all become markers."""
    sketch_kernel = partial(sketch_batches, n_words=3, n_bands=4, band_rows=3, seed=0)
    sketches_df = with_kernel_columns(
        sample_df, F.col("text"), sketch_kernel, SKETCH_SCHEMA
    )
    rank_expr = "struct(NOT toxic, id, monotonically_increasing_id()) AS rank"
    ranked_df = checkpoint(
        sketches_df.selectExpr("text", "toxic", "importance", "bands", rank_expr)
    )
    duplicates_df = (
        ranked_df.selectExpr("rank", "explode(bands) AS band")
        .selectExpr("rank", "min(rank) OVER (PARTITION BY band) AS best")
        .where("rank != best")
    )
    return ranked_df.join(
        materialize_lookup(duplicates_df.select("rank")), "rank", "left_anti"
    )


def _tag_by_markers(sample_df: DataFrame) -> DataFrame:
    tokens_df = with_kernel_columns(
        sample_df, F.col("text"), crf.token_batches, "tokens array<string>"
    )
    tokens_df = checkpoint(tokens_df.select("toxic", "tokens"))
    marker_kernel = partial(crf.mark_batches, markers=_select_markers(tokens_df))
    marked_df = with_kernel_columns(
        tokens_df, F.col("tokens"), marker_kernel, "marked array<boolean>"
    )
    return marked_df.selectExpr(
        "tokens", "marked", "transform(marked, m -> m AND toxic) AS tags"
    )


def _select_markers(tokens_df: DataFrame) -> list[str]:
    """Select the features that distinguish toxic documents, counting each word once per document.

    Each feature is scored by its log-likelihood ratio against the null hypothesis of equal rates
    under both labels. The score must exceed the log of the vocabulary size.
    """
    word_counts_df = (
        tokens_df.selectExpr("toxic", "explode(array_distinct(tokens)) AS word")
        .groupBy("word")
        .agg(*named(toxic="count_if(toxic)", clean="count_if(NOT toxic)"))
    )
    word_counts_df = checkpoint(word_counts_df, free_shuffles=True)
    totals = measure(
        word_counts_df, toxic="sum(toxic)", clean="sum(clean)", n_words="count(*)"
    )
    if not totals.toxic or not totals.clean:
        return []
    features_expr = ", ".join(
        f"left(word || ' ', {length})" for length in crf.FEATURE_LENGTHS
    )
    toxic_fraction = totals.toxic / (totals.toxic + totals.clean)
    log_ratio_expr = " + ".join(
        f"IF({n} = 0, 0, {n} * ln({n} / (toxic + clean) / {expected}D))"
        for n, expected in (("toxic", toxic_fraction), ("clean", 1 - toxic_fraction))
    )
    top_features_df = (
        word_counts_df.selectExpr(
            "toxic",
            "clean",
            f"explode(array_distinct(array({features_expr}))) AS feature",
        )
        .groupBy("feature")
        .agg(*named(toxic="sum(toxic)", clean="sum(clean)"))
        .where(f"toxic >= {_MIN_SUPPORT}")
        .where(f"toxic / {totals.toxic} >= {_MIN_RATIO} * clean / {totals.clean}")
        .selectExpr("feature", f"{log_ratio_expr} AS evidence")
        .where(f"evidence > {math.log(totals.n_words)}D")
        .orderBy(F.desc("evidence"), "feature")
        .limit(_MAX_MARKERS)
    )
    return [row.feature for row in top_features_df.collect()]
