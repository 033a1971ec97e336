"""Catalog access: external Parquet tables, overwrite-by-query, listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_external_parquet_table(spark: SparkSession, table: str, ddl_columns: str,
                                  location: str, compression: str = "snappy") -> None:
    """Create an external Parquet table at ``location`` only if it is absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet "
        f"OPTIONS (compression '{compression}') LOCATION '{location}'")


def insert_overwrite(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace a catalog table's whole content with a query result."""
    view = f"_searchlens_src_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")
