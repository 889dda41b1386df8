from edgewise.session import materialize


def test_size_estimates_do_not_grow_from_round_to_round(spark):
    """Each round joins a table with itself; estimates that multiply would soon slow planning down."""
    table = materialize(spark.range(50))
    for _ in range(12):
        table = materialize(table.join(table.select("id").distinct(), "id"))
    assert table.count() == 50
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)).bit_length() < 30
