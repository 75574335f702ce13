"""Tests that fingerprints track edit distance and that groups contain only verified matches."""

import random
from collections import Counter
from itertools import combinations, groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridsheaf.llm import EditEmbedding, edit_groups, with_fingerprint
from gridsheaf.llm.kernels.edit_bounds import pairs_within_edits
from gridsheaf.llm.kernels.edit_pieces import QGramSketcher
from gridsheaf.llm.kernels.edit_walks import (
    RandomWalkSketcher,
    link_by_edits,
    within_edits,
)
from gridsheaf.llm.kernels.text import code_points
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    brute_force_components,
    documents,
    prose,
)

WALKS = RandomWalkSketcher(4, 32, 0)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        n_deleted, inserted = rng.choice([(1, ""), (0, "#"), (1, "#")])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def likeness(left_texts, right_texts):
    return (
        WALKS.fingerprints(pa.array(left_texts))
        == WALKS.fingerprints(pa.array(right_texts))
    ).mean()


def piece_buckets(texts, edit_share):
    sketcher = QGramSketcher(edit_share)
    samples = [sketcher.sample(text) for text in texts]
    doc_freqs = Counter(key for keys, _ in samples for key in set(keys))
    return [
        set(
            sketcher.buckets(
                len(text), keys, starts, np.array([doc_freqs[key] for key in keys])
            )
        )
        for text, (keys, starts) in zip(texts, samples)
    ]


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 12))
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=9), min_size=1, max_size=8))
def test_link_by_edits_matches_brute_force_components(texts):
    expected = brute_force_components(
        dict(enumerate(texts)),
        lambda a, b: edit_distance(a, b) <= max(len(a), len(b)) // 4,
    )
    actual = link_by_edits(pa.array(texts), np.arange(len(texts)), 0.25)
    assert actual.tolist() == list(expected.values())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abé", max_size=12), min_size=2, max_size=5),
    st.sampled_from([0, 20, 600]),
)
def test_vectorized_edit_distance_matches_reference(suffixes, prefix_length):
    texts = pa.array(["x" * prefix_length + suffix for suffix in suffixes])
    pairs = [
        (a, b, max_edits)
        for a, b in combinations(range(len(suffixes)), 2)
        for max_edits in range(13)
    ]
    actual = pairs_within_edits(*code_points(texts), *np.array(pairs).T)
    assert actual.tolist() == [
        edit_distance(suffixes[a], suffixes[b]) <= max_edits
        for a, b, max_edits in pairs
    ]


def test_similar_texts_avoid_all_pairs_comparison():
    # Each synthetic text reorders words of the same original, and every tenth has a near-duplicate.
    words = prose(0, 400).split()
    reorderings = (
        words[:pos] + words[pos + 8 :] + words[pos : pos + 8]
        for pos in range(0, 360, 9)
    )
    texts = [" ".join(reordering) for reordering in reorderings]
    texts += [apply_random_edits(text, 1, 12) for text in texts[::10]]
    with patch(
        "gridsheaf.llm.kernels.edit_walks.within_edits", wraps=within_edits
    ) as within_edits_spy:
        actual = link_by_edits(pa.array(texts), np.arange(len(texts)), 0.01)
    assert (
        actual.tolist() == [*range(40), 0, 10, 20, 30]
        and within_edits_spy.call_count == 5
    )


def test_random_walk_emits_each_character_in_order_about_twice():
    text = "abcdefg" * 300
    for embedding, _ in WALKS.embed(pa.array([text])):
        assert "".join(chr(symbol) for symbol, _ in groupby(embedding)) == text
        assert 1.8 < len(embedding) / len(text) < 2.2


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [*(prose(seed, seed % 50) for seed in range(70)), *EDGE_CASE_TEXTS[1:]]
    expected = [WALKS.fingerprints(pa.array([text]))[0] for text in texts]
    assert (WALKS.fingerprints(pa.array(texts)) == expected).all()


def test_similarity_decreases_with_edits_including_at_end_of_long_texts():
    texts = [prose(seed, 400) for seed in range(60)]
    scores = [
        likeness(texts, [apply_random_edits(t, i, n) for i, t in enumerate(texts)])
        for n in (0, 1, 8, 60)
    ]
    assert (
        scores[0]
        == 1
        > scores[1]
        > 0.9
        > scores[2]
        > scores[3]
        > likeness(texts, texts[::-1])
    )
    assert likeness(texts, texts[::-1]) < 0.15
    long_text = prose(1, 30_000)
    assert 0.75 < likeness([long_text], [long_text[:-20_000] + "#" * 20_000]) < 0.97


def test_edit_groups_finds_near_duplicates_without_false_positives(spark):
    originals = {seed: prose(seed, 300) for seed in range(100)}
    texts = {
        **originals,
        **{
            100 + n: apply_random_edits(text, n, 1 + n % 6)
            for n, text in originals.items()
        },
        **{200 + n: text[:-60] + "#" * 60 for n, text in originals.items()},
        **{300: None, 301: "", 302: originals[5], None: originals[6]},
    }
    actual = collect_by_doc_id(
        edit_groups(documents(spark, [*texts.items(), (301, "")])), "component_id"
    )
    assert sum(actual[100 + n] == n for n in originals) >= 95
    assert all(
        actual[100 + n] in (n, 100 + n) and actual[200 + n] == 200 + n
        for n in originals
    )
    assert [actual[doc_id] for doc_id in (300, 301, 302, None)] == [300, 300, 5, None]


def test_edit_groups_links_long_texts_exactly_up_to_edit_threshold(spark):
    # Synthetic text pairs with edit counts at and just above the threshold.
    pairs = []
    for n_chars in (2_000, 5_000, 20_000, 100_000):
        for n_edits in (n_chars // 100, n_chars // 100 + 1):
            prepend_base, insert_base, replace_base = (
                prose(len(pairs) + n, n_chars // 4)[:n_chars] for n in range(3)
            )
            filler, edited_chars = "#" * n_edits, list(replace_base)
            edited_chars[40 : 90 * n_edits : 90] = filler
            is_near_duplicate = n_edits <= n_chars // 100
            pairs += [
                (
                    prepend_base[n_edits:],
                    filler + prepend_base[n_edits:],
                    is_near_duplicate,
                ),
                (
                    insert_base[n_edits:],
                    insert_base[n_edits:1500] + filler + insert_base[1500:],
                    is_near_duplicate,
                ),
                (replace_base, "".join(edited_chars), is_near_duplicate),
            ]
    texts = [text for pair in pairs for text in pair[:2]]
    actual = collect_by_doc_id(
        edit_groups(documents(spark, enumerate(texts))), "component_id"
    )
    assert actual == {
        n: n - n % 2 if pairs[n // 2][2] else n for n in range(len(texts))
    }


@pytest.mark.parametrize("edit_share", [0.01, 0.05, 0.2, 1 / 3, 0.5, 1])
def test_near_duplicates_always_share_a_qgram_bucket(edit_share):
    rng, n_near_duplicates = random.Random(0), 0
    for seed in range(150):
        # Synthetic texts, some of them periodic, with random edits.
        full_text = rng.choice([prose(seed, 200), prose(seed, 3) * 200, "x" * 900])
        text = full_text[: rng.randint(2, int(8 / edit_share))]
        max_edits = min(int(edit_share * len(text)) + 1, len(text) - 1)
        texts = sorted(
            {
                text,
                *(
                    apply_random_edits(text, seed + n, rng.randint(1, max_edits))
                    for n in range(6)
                ),
            }
        )
        for (a, buckets_a), (b, buckets_b) in combinations(
            zip(texts, piece_buckets(texts, edit_share)), 2
        ):
            if within_edits(a, b, int(edit_share * max(len(a), len(b)))):
                n_near_duplicates += 1
                assert buckets_a & buckets_b
    assert n_near_duplicates > 300


def test_shared_boilerplate_line_produces_no_buckets():
    texts = [f"{prose(0, 20)}\n{prose(seed, 120)}" for seed in range(1, 200)]
    assert not any(piece_buckets(texts, 0.01))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    fingerprints_df = with_fingerprint(documents(spark, rows))
    query_fingerprint = WALKS.fingerprints(pa.array(["one"]))[0]
    similarity_col = EditEmbedding().likeness(
        F.col("fingerprint"), F.lit(query_fingerprint.tobytes())
    )
    actual = fingerprints_df.select("text", "fingerprint", similarity_col).collect()
    assert len(actual) == len(rows)
    for text, fingerprint, similarity in actual:
        expected = WALKS.fingerprints(pa.array([text or ""]))[0]
        assert (fingerprint, similarity) == (
            expected.tobytes(),
            (expected == query_fingerprint).mean(),
        )
    assert edit_groups(documents(spark, [])).collect() == []
