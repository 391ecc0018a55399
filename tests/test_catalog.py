"""Catalog tables: append-only loads and database listings."""
from shoplens.sources.catalog import list_tables, save_to_database


def test_database_lists_saved_tables_only(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    df.createOrReplaceTempView("not_listed_view")
    current = spark.catalog.currentDatabase()
    listed = save_to_database(spark, "listing_test", {"a_table": df, "b_table": df},
                              f"{scratch}/db")
    spark.catalog.setCurrentDatabase(current)
    assert sorted(r["table_name"] for r in listed.collect()) == ["a_table", "b_table"]
    assert sorted(r["table_name"] for r in list_tables(spark, "listing_test").collect()) == [
        "a_table", "b_table"]
