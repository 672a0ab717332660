"""Filter unpartitioned tables by UTC calendar month, and store tables partitioned by month."""

from __future__ import annotations

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.errors import UnsafeLocationError
from hemline.functions.dates import utc_month
from hemline.scaling.frames import create_local_df
from hemline.sources import files
from hemline.sources.schemas import Schema

UNDATED = "undated"
_PARTITION_PREFIX = "delivery="


def delivery_month(time_column: str) -> Column:
    """Return a row's delivery: the first day of its UTC month, or 'undated' if the timestamp is null."""
    return F.coalesce(utc_month(time_column).cast("string"), F.lit(UNDATED))


def find_new_deliveries(
    df: DataFrame, time_column: str, known: Collection[str] = ()
) -> list[str]:
    """List the deliveries in an unpartitioned table, excluding ``known`` ones with a filter that can be pushed down."""
    new_df = df.filter(~_build_delivery_predicate(time_column, known))
    return sorted(
        row[0]
        for row in new_df.select(delivery_month(time_column)).distinct().collect()
    )


def filter_by_deliveries(
    df: DataFrame, time_column: str, deliveries: Collection[str]
) -> DataFrame:
    """Filter an unpartitioned table to the given deliveries."""
    return df.filter(_build_delivery_predicate(time_column, deliveries))


def _build_delivery_predicate(time_column: str, deliveries: Collection[str]) -> Column:
    """Build a never-null predicate of plain comparisons to allow pushdown. Consecutive months form one range."""
    starts = {
        datetime.date.fromisoformat(name) for name in deliveries if name != UNDATED
    }
    ends = {(start + datetime.timedelta(days=31)).replace(day=1) for start in starts}
    bounds = [
        F.lit(f"{day}T00:00:00Z").cast("timestamp") for day in sorted(starts ^ ends)
    ]
    timestamp = F.col(time_column)
    predicate = timestamp.isNull() & F.lit(UNDATED in deliveries)
    for start, end in zip(bounds[::2], bounds[1::2]):
        predicate |= timestamp.isNotNull() & (timestamp >= start) & (timestamp < end)
    return predicate


def _to_month_index(month: str) -> int:
    year, month_of_year = month.split("-")[:2]
    return 12 * int(year) + int(month_of_year)


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by monthly delivery, so reading one month scans only that partition.

    The table is append-only, and the schema's ``row_id`` identifies a row within its month. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    time_column: str

    def deliveries(self) -> list[str]:
        """List the stored deliveries, based on the partition directory names."""
        return [
            name.removeprefix(_PARTITION_PREFIX)
            for name in files.list_names(
                self.spark, self.folder, f"{_PARTITION_PREFIX}*"
            )
        ]

    def latest(self, n_months: int, last_month: str | None = None) -> list[str]:
        """List the deliveries in the window of ``n_months`` calendar months ending with ``last_month`` (YYYY-MM).

        ``last_month`` defaults to the latest stored month. Empty months count toward the window; undated rows do not.
        """
        month_indexes = {
            name: _to_month_index(name) for name in self.deliveries() if name != UNDATED
        }
        end = (
            _to_month_index(last_month)
            if last_month
            else max(month_indexes.values(), default=0)
        )
        return sorted(
            name
            for name, index in month_indexes.items()
            if end - n_months < index <= end
        )

    def read(self, deliveries: Collection[str]) -> DataFrame:
        """Read the given deliveries without listing the files in other partitions."""
        if not (partitions := sorted(set(deliveries) & set(self.deliveries()))):
            return self.schema.conform(create_local_df(self.spark, [], self.schema.ddl))
        reader = self.spark.read.schema(f"{self.schema.ddl}, delivery string").option(
            "basePath", self.folder
        )
        stored_df = reader.parquet(
            *(
                files.join(self.folder, f"{_PARTITION_PREFIX}{name}")
                for name in partitions
            )
        )
        return self.schema.conform(stored_df.filter(F.col("delivery").isin(partitions)))

    def add(self, df: DataFrame) -> None:
        """Append the rows that are not already stored. Idempotent, so replays and retries after a failure are safe.

        Output is rebalanced so the file count scales with partition size and large months are written in parallel.
        """
        if unexpected := [
            name
            for name in files.list_names(self.spark, self.folder, "[!_.]*")
            if _PARTITION_PREFIX not in name
        ]:
            raise UnsafeLocationError(
                f"{self.folder} is no archive of months: it holds {unexpected[0]}"
            )
        if self.deliveries():
            df = df.join(
                self.read(find_new_deliveries(df, self.time_column)),
                self.schema.row_id,
                "left_anti",
            )
        columns = [field.name for field in self.schema.fields]
        output_df = df.select(
            *columns, delivery_month(self.time_column).alias("delivery")
        )
        output_df.hint("rebalance", "delivery").write.partitionBy("delivery").mode(
            "append"
        ).parquet(self.folder)
