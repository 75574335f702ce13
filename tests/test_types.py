"""Tests for casting report columns using a data model and inferring types from values."""

import pytest

from gridsheaf import ReportNotFound, get_typed_report
from gridsheaf.quality.values import infer_types
from gridsheaf.sources.landing import TABLE_SCHEMAS
from tests.support.compare import assert_rows_equal
from tests.support.files import make_dataframe, make_line_source, make_report_lines


@pytest.fixture
def model(spark):
    columns = [("n", "integer"), ("A.B", "number"), ("ODD", "colour")]
    return make_dataframe(
        spark, [("T", "S", *c, False) for c in columns], TABLE_SCHEMAS["model_columns"]
    )


def test_model_columns_are_cast_and_others_remain_strings(spark, model):
    rows = ['D,T,S,1,7,7,"1.5","a ""b"""', "D,T,S,1,,x, 2"]
    lines = make_report_lines(
        "I,T,S,1,N,n,A.B,ODD", *rows, "I,T,OTHER,1,n", "D,T,OTHER,1,1"
    )
    source = make_line_source(spark, {"f": lines})
    typed_df = get_typed_report(source, model, "T", "S", 1, lineage=["line_no"])
    assert typed_df.columns == ["line_no", "N", "n_2", "A.B", "ODD"]
    assert_rows_equal(
        typed_df, [(3, "7", 7, 1.5, 'a "b"'), (4, None, None, None, None)]
    )
    assert_rows_equal(get_typed_report(source, model, "T", "OTHER"), [("1",)])
    with pytest.raises(ReportNotFound, match="T/S/2"):
        get_typed_report(source, model, "T", "S", 2)


def test_column_with_few_decimal_values_is_inferred_as_integer(spark, model):
    rows = [*["D,T,S,1,1,1"] * 94, *["D,T,S,1,1,1.5"] * 5, "D,T,S,1,1.5,1.5"]
    inferred_df = infer_types(
        make_line_source(spark, {"f": make_report_lines("I,T,S,1,X,Y", *rows)}), model
    )
    expected = [("X", "integer"), ("Y", "number")]
    assert_rows_equal(inferred_df.select("column_name", "inferred_type"), expected)
