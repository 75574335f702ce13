"""Tests secret detection by pattern matching and randomness scoring. All keys are synthetic."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridsheaf.llm import (
    find_secrets,
    queries,
    samples_from_corpus,
    train_randomness_model,
)
from gridsheaf.plans.projections import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_sample_texts,
)
from tests.support.plans import get_physical_plan
from tests.support.session import get_data_folder

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
REFERENCE_RULES = {
    "assign": (
        rf"""(?ia){SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, [(0, None), *((n, prose(n, 100)) for n in range(1, 50))]
    )
    return train_randomness_model(samples_from_corpus(corpus_df))


def detect_secret_spans(spark, model, texts):
    spans = collect_by_doc_id(
        find_secrets(documents(spark, enumerate(texts)), model), "spans"
    )
    return [spans[doc_id] for doc_id in range(len(texts))]


def test_base_secret_types_match_reference_rules_on_random_texts(spark, model):
    fragments = [
        *"==::  \"'._é😀\nſ",
        "Token",
        "secret=",
        "API_KEY",
        "apikey: ",
        "AKIA",
    ]
    fragments += ["ABCDEFG234", "deadbeef", "0123456", "xyz"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(1500)]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES]
        for spans in detect_secret_spans(spark, model, texts)
    ]
    assert actual == expected


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=32)) for n in range(200)]
    detected = [
        [s[:3] for s in spans]
        for spans in detect_secret_spans(spark, model, [f"é {k}." for k in keys])
    ]
    assert detected.count([("random", 2, 34)]) >= 190

    identifiers = [
        "getElementsByTagName",
        "maximum_number_of_retries",
        "AbstractSingletonProxyFactoryBean",
        "DEFAULT_CONNECTION_TIMEOUT_MS",
        "/usr/local/share/applications",
        "internationalization-guide-2024",
        "123456789-123456789-123",
    ]
    assert detect_secret_spans(spark, model, identifiers) == [[]] * len(identifiers)


def test_model_scores_reflect_training_labels(spark):
    rows = [
        *[("abab", True), ("aabb", False)] * 500,
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_randomness_model(
        create_local_df(spark, rows, "sample string, is_random boolean")
    )
    scores = [
        model.log_likelihood_ratio(F.lit(token)) for token in ("ababab", "aaabbb", "")
    ]
    random_score, non_random_score, empty_score = spark.range(1).select(*scores).first()
    assert non_random_score < empty_score == 0 < random_score


def test_sample_corpus_scan_has_no_python_udfs_or_false_positives(spark):
    result_df = queries.secret_spans(spark, get_data_folder("sf0.01"))
    expected = {}
    for doc_id, text in load_sample_texts("sf0.01").items():
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected[doc_id] = (
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert (
        collect_by_doc_id(
            result_df,
            *(f"n_{kind}" for kind in REFERENCE_RULES),
            "base_sha256",
            "spans",
        )
        == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    texts = [text for text in EDGE_CASE_TEXTS if "xx" not in str(text)]
    assert detect_secret_spans(spark, model, texts) == [[]] * len(texts)
    duplicate_rows = find_secrets(
        documents(spark, [(None, "f" * 200_000)] * 2), model
    ).collect()
    assert [[s[:3] for s in row.spans] for row in duplicate_rows] == [
        [("hex", 0, 200_000)]
    ] * 2
    empty_df = documents(spark, [])
    untrained_model = train_randomness_model(
        samples_from_corpus(empty_df, n_documents=0)
    )
    assert (
        set(untrained_model.log_ratios) == {0}
        and find_secrets(empty_df, untrained_model).collect() == []
    )
