"""Tests each pipeline stage's output and checks built-in queries against their SQL definitions.

The email address and toxic words in these documents are synthetic.
"""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridsheaf.definitions import get_query_definition
from gridsheaf.llm import queries
from gridsheaf.llm.frames import read_table
from gridsheaf.plans.scratch import write_scratch_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    prose,
    replace_random_words,
)
from tests.support.session import get_data_folder


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, prose(n, 150) + " snargle grmbl" * (n < 20)) for n in range(80)]
    rows += [
        (100, prose(30, 150)),
        (101, replace_random_words(prose(31, 150), 1, 1)),
        (102, "write a@b.org"),
    ]
    rows += [
        (103, None),
        (104, ""),
        (105, prose(105, 30_000)),
        rows[40],
        (None, "no id"),
    ]
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
    }
    columns["n_chars"] = [text and len(text) or None for _, text in rows]
    columns |= {
        name: pa.nulls(len(rows), pa.string())
        for name in ("lang", "source", *CONFLICTING_COLUMN_NAMES)
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    labels = {"doc_id": range(80), "toxic": [int(n < 20) for n in range(80)]}
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def test_each_stage_filters_or_transforms_expected_rows(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    dropped_ids = {
        "toxicity": range(20),
        "exact_dedup": [30, 103],
        "near_dedup": [101],
        "pii": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = collect_by_doc_id(docs_df, "text", "n_chars")
        output_df = write_scratch_table(stage(spark, docs_df, corpus), name)
        expected = {
            doc_id: row
            for doc_id, row in input_rows.items()
            if doc_id not in dropped_ids[name]
        }
        if name == "pii":
            expected[102] = ("write <EMAIL>", 13)
        assert (
            output_df.dtypes == docs_df.dtypes
            and collect_by_doc_id(output_df, "text", "n_chars") == expected
        )
        docs_df = output_df

    packed_df = corpus_pipeline.run(spark, corpus)
    totals = packed_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert {doc_id for doc_id, _, _ in totals} == set(expected)
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    empty_df = write_scratch_table(
        read_table(spark, corpus, "documents").limit(0), "nothing"
    )
    assert stage(spark, empty_df, corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.text_without_repeats]
)
def test_query_matches_sql_definition(spark, query):
    folder = get_data_folder("sf0.001")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(get_query_definition(query))
    result_df = query(spark, folder)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())
