"""Tests that near-duplicate groups match the connected components of an all-pairs comparison."""

import re
import string

import numpy as np
import pytest

from gridsheaf.llm import Similarity, drop_near_copies, linking, near_copies, queries
from gridsheaf.llm.kernels.arrays import bounds_from_lengths, mix64, random_bits
from gridsheaf.llm.kernels.superminhash import compute_signatures
from gridsheaf.llm.linking import connected_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    brute_force_components,
    documents,
    prose,
    replace_random_words,
    load_sample_texts,
)
from tests.support.session import NO_BROADCAST_CONF, changed_settings, get_data_folder

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n_words):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_near_dedup(texts, n_words):
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    component_ids = brute_force_components(
        shingle_sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    )
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }


def signature_without_early_stop(elements, size):
    signature = [2**64] * size
    salts = random_bits(0, size)
    for element in elements:
        slots = list(range(size))
        for rank, hash_value in enumerate(mix64(element ^ salts).tolist()):
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    bounds = bounds_from_lengths([1, 2, 7, 40, 400, 3])
    elements = random_bits(5, bounds[-1])
    expected = [
        signature_without_early_stop(part, 24)
        for part in np.split(elements, bounds[1:-1])
    ]
    assert compute_signatures(elements, bounds, 24, 0).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pool = random_bits(6, 500, 100)
    bounds = np.arange(501) * 75
    first, second = (
        compute_signatures(p.ravel(), bounds, 128, 0)
        for p in (pool[:, :75], pool[:, 25:])
    )
    estimates = (first == second).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.75 * (0.5 * 0.5 / 128)


def test_matches_brute_force_on_sample_corpus(spark):
    result_df = queries.near_duplicate_groups(spark, get_data_folder("sf0.001"))
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(load_sample_texts(), 2)


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        (Similarity(), {}),
        (Similarity(shingle_words=2, tile_bytes=40_000), NO_BROADCAST_CONF),
    ],
)
def test_matches_brute_force_on_large_clusters_chains_and_threshold_pairs(
    spark, similarity, settings
):
    n_words = similarity.shingle_words
    original = prose(1, 120)
    chain = [prose(2, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    unique_words = [f"w{i}" for i in range(99 + n_words)]
    texts = [
        *(replace_random_words(original, seed, seed % 16) for seed in range(120)),
        *chain,
        *(" ".join(unique_words[:end]) for end in (None, 79 + n_words, 62 + n_words)),
        *(f"{prose(3, 80)} {prose(seed, 15)}" for seed in range(100, 140)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É b",
        "é B",
        "é\tb ",
    ]
    texts = dict(enumerate(reversed(texts), -5))
    with changed_settings(spark, settings):
        result_df = near_copies(documents(spark, texts.items()), similarity)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, n_words)


@pytest.mark.parametrize("own_words", [[16], range(60)])
def test_documents_sharing_a_template_skip_blockwise_comparison(
    spark, monkeypatch, own_words
):
    monkeypatch.delattr(linking, "_tiles_of_blocks")
    suffix_lengths = {n: own_words[-n % len(own_words)] for n in range(1, 300)}
    texts = {
        n: prose(1, 100) + "".join(f" {n}x{i}" for i in range(suffix_lengths[n]))
        for n in suffix_lengths
    }
    result_df = near_copies(
        documents(spark, texts.items()), Similarity(tile_bytes=40_000)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 5)


def test_skewed_bucket_finds_all_matches_with_bounded_tile_size(spark):
    def link_equal_texts(texts, groups):
        assert len(texts) < 50
        return np.array(
            [groups[np.array(texts) == text].min() for text in texts.to_pylist()]
        )

    input_df = spark.range(200).selectExpr(
        "id",
        "string(id % 100) AS text",
        "0 AS n_bytes",
        "id AS digest",
        "array(7L) AS bands",
    )
    result_df = connected_groups(
        input_df, input_df.select("id", "text"), link_equal_texts, tile_bytes=40_000
    )
    assert dict(result_df.collect()) == {doc_id: doc_id % 100 for doc_id in range(200)}


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    text = prose(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [1, 3, None]


def test_empty_input_returns_no_groups(spark):
    assert near_copies(documents(spark, [])).collect() == []
