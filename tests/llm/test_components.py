"""Connected components of links."""

from pyspark.sql import DataFrame

from windowtide.llm.components import connected_components


def test_rounds_have_small_plans(spark, monkeypatch):
    # Every exchange takes a thread and memory of the driver.
    exchanges, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(table: DataFrame, *args):
        plan = table._jdf.queryExecution().executedPlan().toString()
        exchanges.append(plan.count("Exchange "))
        return checkpoint(table, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 30, 30: 30}
    assert len(exchanges) > 2 and max(exchanges) <= 10
