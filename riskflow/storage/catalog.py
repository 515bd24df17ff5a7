"""Register Parquet directories in the Spark catalog so that they can be queried with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskflow.sql_text import string_literal, quoted
from riskflow.storage.filesystem import Location


class Namespace:
    """A database of external tables and views, created if it does not exist. Changes never modify data files."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = Location(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {string_literal(self.location.path)}"
        )

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def ensure_table(
        self, table: str, schema: str, location: str, partitioned_by: str
    ) -> None:
        """Create a partitioned table at ``location`` if it does not exist. It is empty until partitions are added."""
        Location(self.spark, location).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema}) USING parquet "
            f"PARTITIONED BY ({quoted(partitioned_by)}) LOCATION {string_literal(location)}"
        )

    def set_view(self, view: str, query: str) -> None:
        """Create or redefine a view atomically. ``CREATE OR REPLACE`` would drop the view first."""
        self.spark.sql(
            f"{'ALTER' if self.has(view) else 'CREATE'} VIEW {self.full_name(view)} AS {query}"
        )

    def set_partitions(
        self, table: str, column: str, locations: Mapping[str, str]
    ) -> None:
        """Add and drop partitions to match ``locations``, a map of partition value to directory. No data is moved."""
        name = self.full_name(table)
        existing_values = {
            row.partition.partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }

        def format_partition_spec(value: str) -> str:
            return f"PARTITION ({quoted(column)} = {string_literal(value)})"

        if values_to_drop := existing_values - locations.keys():
            self._check_external(name)
            self.spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(map(format_partition_spec, values_to_drop))}"
            )
        if values_to_add := locations.keys() - existing_values:
            add_clauses = " ".join(
                f"{format_partition_spec(value)} LOCATION {string_literal(locations[value])}"
                for value in values_to_add
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {add_clauses}")

    def _check_external(self, name: str) -> None:
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not made by this library, and dropping any of it would delete data"
            )
