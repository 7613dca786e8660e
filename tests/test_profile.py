"""Keyed merge for every join type, and the one-row panel profile.  Rows
here are made up for the tests."""

import pytest

from issuerscope.operators import profile


@pytest.mark.parametrize("how,expected", [
    ("left", [(None, "n", 9.0), ("A", "a", 1.0), ("B", "b", None)]),
    ("inner", [(None, "n", 9.0), ("A", "a", 1.0)]),
    ("right", [(None, "n", 9.0), ("A", "a", 1.0), ("C", None, 3.0)]),
    ("outer", [(None, "n", 9.0), ("A", "a", 1.0), ("B", "b", None), ("C", None, 3.0)]),
])
def test_keyed_merge_join_types_and_null_keys(spark, how, expected):
    left = spark.createDataFrame([("A", "a"), ("B", "b"), (None, "n")], "ticker string, name string")
    right = spark.createDataFrame([("A", 1.0), ("C", 3.0), (None, 9.0)], "ticker string, price double")
    out = [tuple(r) for r in profile.keyed_merge(left, right, "ticker", how).collect()]
    assert out == expected


def test_keyed_merge_rejects_unknown_join_type(spark):
    df = spark.createDataFrame([("A",)], "ticker string")
    with pytest.raises(ValueError):
        profile.keyed_merge(df, df, "ticker", "cross")
