"""A month-partitioned Parquet table with atomic partition replacement.

Overwriting partitions in place is not atomic and cannot empty a partition. Instead, each change writes its months to a
new folder, then commits by adding a small pointer file that lists every month's location and the applied changes.
Until that file exists, readers and reruns see the previous version of the table. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starledger.sources import filesystem


class PartitionedTable:
    """A snapshot of the table at the time it was opened, plus any changes committed through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        pointers = filesystem.list_names(spark, f"{folder}/pointers")
        self._state = (
            json.loads(filesystem.read_text(spark, f"{folder}/pointers/{pointers[-1]}"))
            if pointers
            else {}
        )

    @classmethod
    def open_or_create(
        cls, folder: str, template_df: DataFrame, month_col: str
    ) -> PartitionedTable:
        """Open the table, or create an empty one with the schema of `template_df`, partitioned by `month_col`."""
        table = cls(template_df.sparkSession, folder)
        if not table._state:
            table._publish(
                schema=template_df.schema.toNullable().toDDL(),
                month=month_col,
                months={},
                applied=[],
            )
        return table

    @property
    def applied(self) -> list[str]:
        """The names of the committed changes, in commit order."""
        return self._state.get("applied", [])

    @property
    def locations(self) -> dict[str, str]:
        """The current folder of each month partition. Any other folder under `data/` can be deleted."""
        if not self._state:
            raise FileNotFoundError(f"{self.folder} holds no table")
        return {
            month: f"{self.folder}/{path}"
            for month, path in self._state["months"].items()
        }

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        paths = [
            path
            for month, path in self.locations.items()
            if months is None or month in months
        ]
        return self.spark.read.schema(self._state["schema"]).parquet(
            *paths, recursiveFileLookup=True
        )

    def months_of(self, rows: DataFrame) -> set[str]:
        return {month for (month,) in rows.select(self._month()).distinct().collect()}

    def replace(
        self,
        months: Collection[str],
        rows: DataFrame,
        change_name: str,
        shuffle_fn: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> None:
        """Atomically clear `months` and write `rows`. Any other month present in `rows` is also overwritten.

        Rows are shuffled by month. To do extra work in the same shuffle, pass `shuffle_fn`, which receives the rows
        and the name of their partition column, and returns the rows to write.
        """
        data_dir = f"data/{uuid.uuid4().hex}"
        rows = rows.withColumn("partition", self._month())
        shuffled_df = (
            shuffle_fn(rows, "partition")
            if shuffle_fn
            else rows.hint("rebalance", "partition")
        )
        shuffled_df.write.partitionBy("partition").parquet(
            f"{self.folder}/{data_dir}", compression="zstd"
        )
        names = filesystem.list_names(self.spark, f"{self.folder}/{data_dir}")
        new_partitions = {
            name.partition("=")[2]: f"{data_dir}/{name}"
            for name in names
            if name.startswith("partition=")
        }
        retained_partitions = {
            month: path
            for month, path in self._state["months"].items()
            if month not in months
        }
        self._publish(
            months=retained_partitions | new_partitions,
            applied=[*self.applied, change_name],
        )

    def _month(self) -> Column:
        return coalesce(col(self._state["month"]).cast("string"), lit("none"))

    def _publish(self, **updates) -> None:
        state = self._state | updates
        pointer_name = f"{len(state['applied']):010d}.json"
        filesystem.publish_text(
            self.spark, f"{self.folder}/pointers", pointer_name, json.dumps(state)
        )
        self._state = state
