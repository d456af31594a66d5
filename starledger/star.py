"""`Star`: access to a job's star schema tables, whether passed as DataFrames or read from storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starledger.model import CALENDAR, DIMENSIONS, FACTS, PRODUCTS, Table
from starledger.operators.joins import SHORT_LIST_BYTES, lookup_join
from starledger.sources import filesystem
from starledger.sources.tables import read_table, table_path
from starledger.sources.workspace import output_folder


class Star:
    """A collection of named tables. Tables not passed as DataFrames are loaded lazily from `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder).rstrip("/")
        self._given = tables
        self._opened = dict(tables)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Star:
        return source if isinstance(source, Star) else cls(spark, source)

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = read_table(
                self.spark, self._folder_of(table.name), table
            )
        return self._opened[table.name]

    def __contains__(self, table: Table) -> bool:
        if table.name in self._given:
            return True
        return self.folder is not None and filesystem.exists(
            self.spark, table_path(self.folder, table.name)
        )

    def replace(self, **tables: DataFrame) -> Star:
        """Return a copy with the given tables replaced or added."""
        star = Star(self.spark, self.folder, **(self._given | tables))
        star._opened = self._opened | tables
        return star

    def output_folder(self, job_name: str, output: str | None) -> str:
        """Resolve the output folder for a job that writes model tables, refusing to overwrite its source."""
        folder = output_folder(self.spark, job_name, output)
        if self.folder and filesystem.qualified_path(
            self.spark, folder
        ) == filesystem.qualified_path(self.spark, self.folder):
            raise ValueError(
                f"{folder} is the job's source, so it cannot be its output"
            )
        return folder

    def as_stored(self, name: str) -> DataFrame:
        """Return any table by name, with its actual schema rather than the declared one."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.parquet(table_path(self._folder_of(name), name))

    def once(self, table: Table) -> DataFrame:
        """Deduplicate a table by key. Only for tables where rows that share a key are exact duplicates."""
        return self[table].dropDuplicates(list(table.key))

    def quarters(self) -> DataFrame:
        return self[CALENDAR].select("quarter_seq", "business_quarter").distinct()

    def label(self, df: DataFrame, *attributes: str, how: str = "inner") -> DataFrame:
        """Enrich fact rows with dimension attributes by joining on their foreign keys.

        Rows with a null or unmatched key are dropped, or get null attributes with `how="left"`.
        """
        for dimension in sorted(DIMENSIONS, key=lambda table: table is PRODUCTS):
            attribute_cols = [name for name in attributes if name in dimension.columns]
            if attribute_cols:
                df = self.join_members(
                    df,
                    dimension,
                    self[dimension].select(*dimension.key, *attribute_cols),
                    how,
                )
        return df

    def known(self, df: DataFrame, *dimensions: Table) -> DataFrame:
        """Filter to rows whose foreign keys exist in all the given dimensions."""
        for dimension in dimensions:
            df = self.join_members(
                df, dimension, self[dimension].select(*dimension.key), "left_semi"
            )
        return df

    def mark_known(self, df: DataFrame, *dimensions: Table) -> DataFrame:
        """Add an `in_<dimension>` flag per dimension: true if the row's key exists in it, otherwise null."""
        for dimension in dimensions:
            flags_df = self[dimension].select(
                *dimension.key, lit(True).alias(f"in_{dimension.name}")
            )
            df = self.join_members(df, dimension, flags_df, "left")
        return df

    @staticmethod
    def join_members(
        df: DataFrame, dimension: Table, dimension_df: DataFrame, how: str
    ) -> DataFrame:
        """Join fact rows to one dimension. The product dimension grows with the data; the others are small lookups."""
        (join_key,) = dimension.key
        if dimension is CALENDAR:
            month_col = next(fact.month for fact in FACTS if fact.month in df.columns)
            dimension_df = dimension_df.withColumnRenamed(join_key, month_col)
            join_key = month_col
        return lookup_join(
            df,
            dimension_df,
            [join_key],
            how,
            None if dimension is PRODUCTS else SHORT_LIST_BYTES,
        )

    def _folder_of(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"{name} was not passed to this Star, and it has no folder to read it from"
            )
        return self.folder


Source = str | os.PathLike | Star
