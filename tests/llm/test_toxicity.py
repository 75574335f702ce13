"""Tests that CRF marginals are exact and toxicity scores generalize to unseen documents.

The toxic words used here, such as "snargle", are synthetic.
"""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridsheaf.llm import (
    drop_toxic,
    queries,
    score_toxicity,
    train_tagger,
    train_toxicity_model,
)
from gridsheaf.llm.kernels.crf import ForwardBackward
from gridsheaf.llm.toxicity import ToxicityModel
from gridsheaf.plans.projections import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support.session import get_data_folder

TOXIC_WORDS = ("snargle", "snargling", "grmbl", "xyzzy")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def rude_prose(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(rng.randint(2, 5)):
        words.insert(rng.randrange(n_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 4 else rude_prose)(n, 20 + n)) for n in range(200)]
    labels = [*((n, int(n % 4 == 0)) for n in range(202)), (0, 1), (1, None), (None, 1)]
    docs_df = documents(spark, [*rows, rows[0], (201, None), (None, "x")])
    return train_toxicity_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    emission_scores = 3 * rng.normal(size=9)
    transition_weight = 1.7
    is_sequence_start = np.isin(np.arange(9), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    transition_scores = (
        transition_weight
        * (tag_sequences[:, :-1] & tag_sequences[:, 1:])
        @ ~is_sequence_start[1:]
    )
    weights = np.exp(tag_sequences @ emission_scores + transition_scores)
    forward_backward = ForwardBackward(
        emission_scores, is_sequence_start, transition_weight
    )
    assert forward_backward.toxic_marginals == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert forward_backward.log_partition_terms.sum() == pytest.approx(
        np.log(weights.sum())
    )


def test_tagger_learns_multi_token_spans_from_token_labels(spark):
    rows = []
    for n in range(300):
        phrase = ["snargle", "face"] if n % 2 else ["kind", "face"]
        tokens = [*prose(n, 3).split(), *phrase, *prose(n + 999, 3).split()]
        rows.append((tokens, [i in (3, 4) and n % 2 == 1 for i in range(8)]))
    rows += [(None, None), ([], []), ([None, "a"], None)]
    tagger = train_tagger(
        create_local_df(spark, rows, "tokens array<string>, tags array<boolean>")
    )
    docs_df = documents(spark, [(1, "é Snargle, face! do"), (2, "a kind face do")])
    spans_by_doc = collect_by_doc_id(
        score_toxicity(docs_df, ToxicityModel(tagger, [0.0] * 5)), "toxic_spans"
    )
    assert {
        doc_id: [span[:2] for span in spans] for doc_id, spans in spans_by_doc.items()
    } == {1: [(2, 15)], 2: []}


def test_scores_unseen_documents_and_locates_toxic_spans(spark, model):
    texts = {n: (prose if n % 2 else rude_prose)(n, 150) for n in range(1000, 1100)}
    texts[2000] = f"{prose(1, 50_000)} 😀 {' an '.join(TOXIC_WORDS * 3).upper()}"
    restored_model = ToxicityModel.from_json(model.to_json())
    for row in score_toxicity(
        documents(spark, texts.items()), restored_model
    ).collect():
        assert (row.score >= 0.5) == (row.doc_id % 2 == 0)
        toxic_text = " ".join(
            row.text[span.start : span.end] for span in row.toxic_spans
        )
        assert toxic_text.split() == [
            word for word in row.text.split() if word.lower() in TOXIC_WORDS
        ]


def test_held_out_accuracy_on_sample_corpus(spark):
    folder = get_data_folder("sf0.1")
    labels_pdf = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    scored_pdf = queries.toxicity_scores(spark, folder).toPandas()
    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.93
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01


def test_drop_toxic_preserves_columns_and_clean_edge_case_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = documents(spark, [*clean_rows, *[(9, rude_prose(5, 30))] * 2])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.collect(), key=str) == sorted(
        documents(spark, clean_rows).collect(), key=str
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_model_trained_without_labels_drops_no_rows(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    docs_df = documents(spark, [(1, None), (2, rude_prose(1, 5_000))], n_parts=2)
    assert drop_toxic(docs_df, untrained_model).count() == 2
