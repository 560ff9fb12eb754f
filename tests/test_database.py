import pytest

from flowmetrics.sources import database


@pytest.mark.parametrize("text", [
    "SELECT a FROM T",
    "  (SELECT a FROM T)  ",
    "(SELECT a FROM T) q",
    "(SELECT a FROM T) AS alias_1",
    "WITH x AS (SELECT 1) SELECT * FROM x",
])
def test_query_forms_become_one_subquery(text):
    sub = database.as_subquery(text)
    assert sub.startswith("(") and sub.endswith(") q")
    assert "SELECT" in sub


def test_not_a_query_fails():
    with pytest.raises(ValueError):
        database.as_subquery("DROP TABLE T")
    with pytest.raises(ValueError):
        database.as_subquery("  ")


def test_union_of_bracketed_queries_kept_whole():
    sub = database.as_subquery("(SELECT a FROM T) UNION (SELECT a FROM U)")
    assert sub == "((SELECT a FROM T) UNION (SELECT a FROM U)) q"


def test_partition_arguments_go_together(spark):
    target = database.JdbcTarget("jdbc:unused")
    with pytest.raises(ValueError):
        database.read_partitioned(spark, target, "T", column="n", lower_bound=5)


def test_sized_column_types(spark):
    df = spark.createDataFrame([("é", 1, None, ""), ("abcd", 2, None, "")],
                               "a string, n int, b string, e string")
    assert database.sized_column_types(df) == "a VARCHAR(4), b VARCHAR(1), e VARCHAR(1)"


def test_unknown_write_mode_fails(spark):
    with pytest.raises(ValueError):
        database.write_table(spark.range(1), database.JdbcTarget("jdbc:unused"), "T", mode="fails")


def test_write_modes_map_to_spark_modes(spark, monkeypatch):
    calls = []

    class FakeWriter:
        def __init__(self):
            self.options = {}

        def option(self, key, value):
            self.options[key] = value
            return self

        def jdbc(self, url, table, mode, properties):
            calls.append((table, mode, dict(self.options)))

    df = spark.range(1)
    monkeypatch.setattr(type(df), "write", property(lambda self: FakeWriter()))
    target = database.JdbcTarget("jdbc:unused", {"user": "u"})
    for mode in database.WRITE_MODES:
        database.write_table(df, target, "Kpi_Table", mode=mode)
    assert [(t, m) for t, m, _ in calls] == [
        ("Kpi_Table", "append"), ("Kpi_Table", "overwrite"), ("Kpi_Table", "errorifexists"),
        ("Kpi_Table", "overwrite")]
    assert calls[3][2]["truncate"] == "true" and "truncate" not in calls[1][2]
    assert all(c[2]["batchsize"] == "10000" for c in calls)
