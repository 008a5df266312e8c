"""Tests for how a tree fit's stored blocks are partitioned across tasks, using synthetic blocks."""

from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from bidlane.models.trees.columns import store_blocks


def test_partition_size_stays_constant_as_block_count_grows(
    spark, configure, monkeypatch
):
    def max_blocks_per_partition(num_blocks: int) -> int:
        blocks = spark.range(num_blocks, numPartitions=4).selectExpr(
            "X'01' AS columns", "X'0000000000000000' AS labels"
        )
        partition_counts = (
            store_blocks(blocks).groupBy(spark_partition_id()).count().collect()
        )
        assert sum(count for _, count in partition_counts) == num_blocks
        return max(count for _, count in partition_counts)

    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert max_blocks_per_partition(64) == max_blocks_per_partition(32)
