"""Tests prefix-doubling substring deduplication against a brute-force count of all windows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from gridsheaf.llm import remove_repeated_passages, repeated_passages, substring_dedup
from gridsheaf.llm.kernels.windows import ASKED, first_windows
from gridsheaf.llm.substring_dedup import level_lengths
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support.session import NO_BROADCAST_CONF, changed_settings


def reference_substring_dedup(texts, window):
    words_by_doc = {
        doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    results = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, ngram in enumerate(ngrams_by_doc[doc_id])
            if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id] = (len(words), len(removed_indices), kept_text)
    return results


def test_level_lengths_double_up_to_window_size():
    assert list(map(level_lengths, (1, 14, 35, 64))) == [
        [1],
        [14],
        [9, 18, 35],
        [8, 16, 32, 64],
    ]


@pytest.mark.parametrize(
    ("window", "group_windows", "most_parcels", "settings"),
    [
        (35, 1 << 20, 8192, {}),
        (32, 200, 8192, NO_BROADCAST_CONF),
        (1, 500, 8192, {}),
        (35, 200, 5, {}),
    ],
)
def test_removed_words_match_brute_force(
    spark, monkeypatch, window, group_windows, most_parcels, settings
):
    monkeypatch.setattr(substring_dedup, "MOST_PARCELS", most_parcels)
    rng = random.Random(window)
    shared_words = prose(1, 400).split()
    texts = [" ".join(rng.choices("ab", weights=[9, 1], k=80)) for _ in range(30)]
    for seed in range(10, 40):
        start = rng.randrange(350)
        length = rng.randint(30, 40)
        shared_passage = "\n\x0b".join(shared_words[start : start + length])
        texts.append(
            f"{prose(seed, rng.randint(0, 20))} {shared_passage}\t{prose(-seed * 7, 5)}"
        )
    source_words = prose(2, 64).split()
    repeated_text = prose(3, 36)
    texts += [
        *map(" ".join, (source_words, source_words[:16], source_words[16:40])),
        f"{repeated_text} x {repeated_text}",
    ]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, repeated_text.upper(), "a\xa0b"], -3)
    )
    with changed_settings(spark, settings):
        docs_df = documents(spark, texts.items(), n_parts=1 if window == 32 else 3)
        deduped_df = remove_repeated_passages(
            docs_df, window, group_windows=group_windows
        )
        assert collect_by_doc_id(
            deduped_df, "n_words", "n_removed", "kept_text"
        ) == reference_substring_dedup(texts, window)


def test_window_lookups_are_deduplicated_within_a_segment():
    batch = pa.record_batch({"id": range(1000), "text": [prose(1, 20)] * 1000})
    messages = pa.Table.from_batches(first_windows([batch], 9, 4, 1 << 20)).to_pylist()
    assert (
        sum(message["n_windows"] for message in messages if message["kind"] == ASKED)
        == 12
    )


def test_duplicate_rows_and_null_ids_do_not_count_as_repeated_passages(spark):
    text, shared_text = prose(1, 60), prose(2, 50)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"a b {shared_text}"),
        (3, shared_text),
    ]
    passages = collect_by_doc_id(repeated_passages(documents(spark, rows)), "passages")
    assert passages == {2: [(2, 52)], 3: [(0, 50)]}
    unchanged_rows = remove_repeated_passages(documents(spark, rows[:3])).collect()
    assert sorted(unchanged_rows, key=str) == [
        (1, [], 60, 0, text),
        (None, [], 60, 0, text),
    ]


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
