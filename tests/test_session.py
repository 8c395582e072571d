"""Helpers that decide parallelism and broadcasts."""

from admitlake.functions.sizing import bounded_broadcast
from admitlake.session import materialize, spread


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_spread_deals_out_a_file_that_one_task_would_read(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "one"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        stored = spark.read.parquet(str(tmp_path / "one"))
        assert stored.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        assert max(map(len, spread(stored).rdd.glom().collect())) < 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_broadcast_needs_both_bounds(spark):
    small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k int, `v.w` string")
    assert _hinted(bounded_broadcast(small))
    assert not _hinted(bounded_broadcast(small, max_rows=5))
    assert not _hinted(bounded_broadcast(small, max_bytes=50))


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    assert sorted(tuple(r) for r in materialize(df, "check").collect()) == [(i, 2 * i) for i in range(50)]
