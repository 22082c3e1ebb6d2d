from salesmart.sources.layout import RangePartitioning


def test_partition_count_grows_with_table_size(spark):
    def count_partitions(df):
        return len(RangePartitioning().fitted(df, "id").touched(df, "id"))

    assert [
        count_partitions(spark.range(size)) for size in (2**17, 2**19, 2**21)
    ] == [4, 8, 16]


def test_later_batches_with_multiple_id_ranges_do_not_touch_initial_partitions(spark):
    def make_batch(batch_number):
        start_expr = f"id % 10 * 1000000 + {batch_number * 10_000}"
        return spark.range(100_000).selectExpr(f"{start_expr} + id DIV 10 AS id")

    partitioning = RangePartitioning().fitted(make_batch(0), "id")
    assert not set(partitioning.touched(make_batch(0), "id")) & set(
        partitioning.touched(make_batch(4), "id")
    )
