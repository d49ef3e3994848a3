"""Map the accounting system's Cyrillic and dotted table and column names to English names."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType, StructField, StructType

from depotwise.functions.identifiers import quoted_col
from depotwise.storage import Folder


class MappedColumn(NamedTuple):
    source_name: str
    name: str
    data_type: DataType


class MissingColumnsError(LookupError):
    """Raised when the source is missing columns required by its mapping."""


@dataclass(frozen=True)
class MappedTable:
    """A source table name and its column mappings."""

    source_name: str
    columns: tuple[MappedColumn, ...]

    def read(self, replica: Folder) -> DataFrame:
        """Read the table's Parquet folder under ``replica`` with the declared types."""
        uri = (replica / self.source_name).uri
        # Validate first: with an explicit schema, Spark silently fills missing columns with nulls.
        self._require(replica.spark.read.parquet(uri).columns)
        schema = StructType(
            [StructField(c.source_name, c.data_type) for c in self.columns]
        )
        return self.rename(replica.spark.read.schema(schema).parquet(uri))

    def rename(self, df: DataFrame) -> DataFrame:
        """Select, cast and rename the mapped columns of ``df``, which can come from any reader."""
        self._require(df.columns)
        return df.select(
            *(
                quoted_col(c.source_name).cast(c.data_type).alias(c.name)
                for c in self.columns
            )
        )

    def _require(self, actual_columns: list[str]) -> None:
        missing = [
            c.source_name for c in self.columns if c.source_name not in actual_columns
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.source_name} has no column {', '.join(missing)}"
            )


DEFECT_LINES = MappedTable(
    "Документ.Брак.Строки",
    (
        MappedColumn("Ссылка", "doc_id", StringType()),
        MappedColumn("КлючУникальности", "item_key", StringType()),
        MappedColumn("SN", "sn", StringType()),
        MappedColumn("Партия.Ссылка", "lot_id", StringType()),
    ),
)


def read_keyed_defect_lines(replica: Folder) -> DataFrame:
    """Read the accounting system's defect lines that have a non-null ``item_key``."""
    return DEFECT_LINES.read(replica).filter(col("item_key").isNotNull())
