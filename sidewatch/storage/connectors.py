"""Read and write result tables in a database through any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connector:
    """A database accessed through a Spark data source. Reads and writes run on the executors.

    Example::

        Connector("mongodb", "collection", {"connection.uri": uri, "database": "safety"})

    Attributes:
        format: The data source name. Its JAR must be on the classpath.
        name_option: The option key for the table name, such as ``collection`` or ``dbtable``.
        options: Options common to all tables.
        storage_columns: Database-generated columns to drop on read.
    """

    format: str
    name_option: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    storage_columns: tuple[str, ...] = ("_id",)

    def __post_init__(self):
        if "path" in {option.lower() for option in (self.name_option, *self.options)}:
            raise ValueError(
                "Replacing a path would delete its files; use a Store for folders."
            )

    def _options(self, table_name: str) -> dict[str, str]:
        return {**self.options, self.name_option: table_name}

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Overwrite a table with the given DataFrame."""
        df.write.format(self.format).options(**self._options(table_name)).mode(
            "overwrite"
        ).save()

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table, dropping database-generated columns."""
        df = spark.read.format(self.format).options(**self._options(table_name)).load()
        return df.drop(*self.storage_columns)
