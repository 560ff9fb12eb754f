"""Moving masked tables to a new key. All values and keys here are made up for the test."""

import pytest

from flowmetrics.operators import privacy
from flowmetrics.plans import jobs
from tests.conftest import rows_of


def test_key_change_equals_masking_anew_and_can_be_undone(spark, scratch_dir):
    clear = spark.createDataFrame(
        [(1, "abc", "x"), (2, "abc", None), (2, "abc", None), (3, None, "x"), (4, "", "y")], "n int, vin string, brand string")
    columns = ["vin", "brand"]
    path = lambda name: f"{scratch_dir}/{name}"
    first = jobs.run_pseudonymisation(clear, columns, "k", path("a"), path("a-lookup"))
    second = jobs.run_key_change(spark, path("a"), path("a-lookup"), columns, "k2", path("b"), path("b-lookup"))
    assert second.columns == clear.columns
    assert rows_of(second) == rows_of(privacy.pseudonymise(clear, columns, "k2"))
    assert {"300b69fd66214433633fa74c344054e5", "61620957a1443c946a143cf99a7d24fa"} <= {r["vin"] for r in second.collect()}
    back = jobs.run_key_change(spark, path("b"), path("b-lookup"), columns, "k", path("c"), path("c-lookup"))
    assert rows_of(back) == rows_of(first)
    with pytest.raises(ValueError):
        jobs.run_key_change(spark, path("a"), path("a-lookup"), columns, "k2", path("a"), path("d-lookup"))


def test_masked_value_without_lookup_entry_fails(spark):
    clear = spark.createDataFrame([("abc",), ("def",)], "vin string")
    masked = privacy.pseudonymise(clear, ["vin"], "k")
    lookup = privacy.pseudonym_lookup(clear.where("vin = 'abc'"), ["vin"], "k")
    with pytest.raises(Exception, match="missing from the pseudonym lookup"):
        privacy.change_key(masked, lookup, ["vin"], "k2").collect()
