"""Files that arrive late or out of name order, and datasets without rows. All input is made up here."""

import os

from commerce_lake.operators.arrival import arrival_order
from commerce_lake.sources.tables import write_partitioned
from commerce_lake.streaming.feeds import read_feed

DAY = 86400


def _file(spark, folder, name, value, age_days):
    part = f"{folder}/staging-{name}"
    spark.createDataFrame([(value,)], "v int").coalesce(1).write.parquet(part)
    source = next(f"{part}/{f}" for f in os.listdir(part) if f.endswith(".parquet"))
    target = f"{folder}/feed/{name}.parquet"
    os.makedirs(f"{folder}/feed", exist_ok=True)
    os.link(source, target)
    when = 1_700_000_000 - age_days * DAY
    os.utime(target, (when, when))


def test_a_feed_takes_files_much_older_than_the_newest(spark, scratch):
    schema = spark.createDataFrame([], "v int").schema

    def ingest():
        read_feed(spark, scratch, "feed", schema).drop("_arrival").writeStream.format("parquet").option(
            "checkpointLocation", f"{scratch}/state"
        ).trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()

    _file(spark, scratch, "new", 1, 0)
    ingest()
    _file(spark, scratch, "old", 2, 30)
    ingest()
    assert {r.v for r in spark.read.parquet(f"{scratch}/out").collect()} == {1, 2}


def test_files_arrive_in_order_of_time_not_of_name(spark, scratch):
    _file(spark, scratch, "part-2", 1, 2)
    _file(spark, scratch, "part-10", 2, 1)
    rows = arrival_order(spark.read.parquet(f"{scratch}/feed")).orderBy("_arrival").collect()
    assert [r.v for r in rows] == [1, 2]


def test_a_partitioned_dataset_may_have_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "v int, year int")
    assert write_partitioned(empty, f"{scratch}/empty", ["year"]) == 0
