"""Directory layout of the lakehouse.

ROOT/lake/raw/...          all accepted deliveries, partitioned by arrival date
ROOT/lake/silver/...       typed, deduplicated tables
ROOT/lake/gold/...         aggregates for downstream tools
ROOT/lake/quarantine/...   rejected records, with the rejection reason
ROOT/warehouse/SCHEMA/...  current-state tables
ROOT/checkpoints/...       streaming offsets and state
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.sources.schemas import Schema
from tillhouse.storage import files
from tillhouse.storage.partitioning import PartitionLayout
from tillhouse.storage.scratch import make_scratch_path
from tillhouse.storage.table import Table

# Warehouse schemas, in order: orders, alerts and gold; API tables; marts; streaming tables.
MAIN_SCHEMA = "main"
RAW_SCHEMA = "ecommerce_raw"
ANALYTICS_SCHEMA = "analytics"
LIVE_SCHEMA = "live"


@dataclass(frozen=True)
class Lakehouse:
    """A lake and a warehouse under one root, on a file system shared by all executors.

    Schema names in the Spark catalog are prefixed with `catalog_prefix`.
    """

    spark: SparkSession
    root: str
    layout: PartitionLayout = PartitionLayout()
    catalog_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Return an empty lakehouse in shared scratch storage, with a unique catalog prefix."""
        root = make_scratch_path(spark, "lakehouse")
        return cls(spark, root, catalog_prefix=f"scratch_{root[-12:]}_")

    @property
    def lake_root(self) -> str:
        """The root directory of the lake's layers."""
        return f"{self.root}/lake"

    @property
    def buffer_path(self) -> str:
        """The default directory for buffer files."""
        return self.lake_path("raw", "stream_buffer")

    def lake_path(self, layer: str, name: str) -> str:
        """Return the path of a lake table."""
        return f"{self.lake_root}/{layer}/{name}"

    def table_path(self, schema: str, name: str) -> str:
        """Return the path of a warehouse table."""
        return f"{self.root}/warehouse/{schema}/{name}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def create_schema(self, schema: str) -> None:
        """Create a warehouse schema if it does not exist."""
        files.create_folder(self.spark, f"{self.root}/warehouse/{schema}")

    def quarantine(
        self,
        name: str,
        schema: Schema,
        time: str = "arrived_at",
        key: Sequence[str] = ("seq",),
    ) -> Table:
        """Return a feed's quarantine table, which stores rejected records as is with a `reason`."""
        return Table(
            self.spark,
            self.lake_path("quarantine", name),
            {**schema, "reason": "string"},
            key=(*key, time),
            partitioning=self.layout.dated(time),
        )
