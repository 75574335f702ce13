"""Tests that radix partitioning finds the same duplicates as grouping by the full text."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from gridsheaf.llm import drop_exact_copies, exact_copies, queries
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support.session import NO_BROADCAST_CONF, changed_settings


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    return {
        n: (max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    }


@pytest.mark.parametrize(
    ("first_digit", "settings"), [(64, {}), (3, NO_BROADCAST_CONF)]
)
def test_duplicate_groups_match_grouping_by_full_text(spark, first_digit, settings):
    rng, long_text = random.Random(1), prose(1, 4_000)
    texts = ["".join(rng.choices("aé\x00", k=rng.randint(0, 5))) for _ in range(300)]
    texts += [
        "y" * length for length in (3, 3, 4, 51, 51, 63, 64, 64, 65, 1088, 1088, 1089)
    ]
    texts += [
        long_text,
        long_text,
        long_text + " ",
        long_text[:-1] + "!",
        *EDGE_CASE_TEXTS * 2,
        *[prose(2, 30)] * 200,
    ]
    texts = dict(enumerate(texts, -20))
    with changed_settings(spark, settings):
        result_df = exact_copies(
            documents(spark, texts.items()), first_digit=first_digit
        )
        assert collect_by_doc_id(
            result_df, "keep_id", "group_size", "kept"
        ) == reference_exact_dedup(texts)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (4, None),
        (4, None),
        (None, "a"),
    ]
    docs_df = documents(spark, rows)
    assert sorted(exact_copies(docs_df).collect(), key=str) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(deduplicated_df.select("doc_id", "text").collect(), key=str)
    assert actual == [(2, "a"), (3, "b"), (4, None), (None, "a")]


def test_query_returns_one_row_per_document_with_text_hash(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (None, "c")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.exact_copy_groups(spark, str(tmp_path))
    texts = {1: b"a", 2: b"b", 3: b"", None: b"c"}
    assert result_df.count() == len(texts)
    assert collect_by_doc_id(result_df, "text_sha256") == {
        n: sha256(text).hexdigest() for n, text in texts.items()
    }


def test_empty_input_has_no_duplicates(spark):
    assert exact_copies(documents(spark, [])).collect() == []
