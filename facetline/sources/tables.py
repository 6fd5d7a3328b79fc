"""Access to the raw tables of one warehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from facetline.sources.schemas import RAW_SCHEMAS, ddl


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``base``.

    Declared tables are read with their declared schema; Catalyst still prunes
    columns and pushes filters into the scan.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(ddl(name))
    return reader.parquet(path)


class RawTables:
    """Lazily opened raw tables of one folder, so each job reads only what it uses."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(RAW_SCHEMAS)
