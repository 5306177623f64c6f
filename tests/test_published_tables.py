"""Catalog tables over stored datasets, and CSV drops with unreadable values."""

import pytest

from commerce_lake import jobs
from commerce_lake.schemas import RAW_TABLES
from commerce_lake.session import lake_root
from commerce_lake.sources import publish_table, write_partitioned
from commerce_lake.sources.tables import read_csv


def test_publishing_again_shows_new_data_and_no_old_partition(spark, scratch):
    path = f"{scratch}/it's a lake/sales"
    for rows in ([(1, "a b", 1), (2, None, 2)], [(3, "c/d", 3), (4, "a b", 4), (5, "a b", 5)]):
        df = spark.createDataFrame(rows, "v int, shop string, year int")
        write_partitioned(df, path, ["shop", "year"])
        table = publish_table(spark, "published_test", "sales", path, df.schema, ["shop", "year"])
        assert sorted(map(tuple, spark.sql(f"SELECT v, shop, year FROM {table}").collect())) == rows
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == len({r[1:] for r in rows})


def test_a_table_with_its_own_data_is_never_replaced(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS published_test")
    spark.sql("DROP TABLE IF EXISTS published_test.own")
    spark.sql(f"CREATE TABLE published_test.own (v int) USING PARQUET")
    with pytest.raises(ValueError, match="data of its own"):
        publish_table(spark, "published_test", "own", f"{scratch}/x", spark.range(1).schema)
    spark.sql("DROP TABLE published_test.own")


def test_unreadable_csv_values_are_set_aside(spark, scratch, tmp_path):
    lines = {
        # made-up rows: a currency, a fraction, a number in words, a field too many, and readable ones
        "order_payments": ["o1,1,voucher,1,5.00 BRL", "o2,1.5,boleto,1,NaN", 'o3,1,"",two, 7 ', "o4,1,boleto,1,2,9", 'o5,1,"a\n""b""",,1e2'],
        "order_headers": ["o1,c1,,2021-02-03 04:05:06,2021-02-30 00:00:00,2021,,2021-02-03"],
    }
    for name, schema in RAW_TABLES.items():
        text = "\n".join([",".join(schema.fieldNames()), *lines.get(name, [])]) + "\n"
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    audit = {r.table_name: (r.row_count, r.rejected_rows) for r in jobs.csv_ingest(spark, str(tmp_path)).collect()}
    assert audit == {name: {"order_payments": (5, 4), "order_headers": (1, 1)}.get(name, (0, 0)) for name in RAW_TABLES}
    paid = {r.order_id: r for r in read_csv(spark, f"{tmp_path}/order_payments.csv", RAW_TABLES["order_payments"]).collect()}
    assert paid["o1"].payment_value is None and paid["o1"].payment_installments == 1
    assert paid["o2"].payment_sequential is None and str(paid["o2"].payment_value) == "nan"
    assert paid["o3"].payment_type == "" and paid["o3"].payment_value == 7
    assert paid["o5"].payment_type == 'a\n"b"' and paid["o5"].payment_value == 100 and paid["o5"].payment_installments is None
    aside = {r.order_id: r for r in spark.read.parquet(f"{lake_root(spark, str(tmp_path))}/quarantine/order_payments_unreadable").collect()}
    assert aside.keys() == {"o1", "o2", "o3", "o4"} and aside["o1"].payment_value == "5.00 BRL" and aside["o4"]._malformed == "o4,1,boleto,1,2,9"
