"""All-or-nothing commits for a folder: stage new files, then swap them in.

Spark's built-in overwrite deletes before it renames, so a crash in between loses data. Here, Spark
writes to a staging folder instead. The required renames are recorded in a manifest, and the next
reader or writer completes them if the commit was interrupted. Existing data is never deleted.

    TABLE.upkeep/staged/      new files awaiting commit
    TABLE.upkeep/pending/     manifests of in-progress commits
    TABLE.upkeep/log/         manifests of completed commits, until a summary refresh consumes them
    TABLE.upkeep/superseded/  the files that each commit replaced
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession

from tillhouse.storage import files

MAINTENANCE_SUFFIX = ".upkeep"


class Commit:
    """File additions and removals for a folder, tracked as (source, target) renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.name = uuid.uuid4().hex
        self.staging = f"{path}{MAINTENANCE_SUFFIX}/staged/{self.name}"
        self.coming: list[tuple[str, str]] = []
        self.going: list[tuple[str, str]] = []

    def write(self, writer: DataFrameWriter) -> None:
        """Stage the output of `writer` as Parquet files to add on commit."""
        staging_dir = f"{self.staging}/rows"
        writer.parquet(staging_dir)
        if files.exists(self.spark, self.path):
            self.add(staging_dir, self.path)
        else:
            self.coming.append((staging_dir, self.path))

    def add(self, staging_dir: str, folder: str) -> None:
        """Schedule the data files in `staging_dir` to move to `folder`, keeping relative paths."""
        names = files.list_data_files(self.spark, staging_dir)
        self.coming += [(f"{staging_dir}/{name}", f"{folder}/{name}") for name in names]

    def supersede(self, names: Iterable[str], folder: str | None = None) -> None:
        """Schedule files in the table, or in `folder` if given, to be archived on commit."""
        archive_dir = f"{self.path}{MAINTENANCE_SUFFIX}/superseded/{self.name}/{'other' if folder else 'rows'}"
        self.going += [
            (f"{folder or self.path}/{name}", f"{archive_dir}/{name}") for name in names
        ]

    def publish(self) -> None:
        """Write the manifest, which is the commit point, then apply its renames."""
        if self.coming or self.going:
            manifest = json.dumps([self.coming, self.going])
            files.write_text(
                self.spark,
                f"{self.path}{MAINTENANCE_SUFFIX}/pending/{self.name}.json",
                manifest,
            )
            finish(self.spark, self.path)
        files.remove_temp_folder(self.spark, self.staging)


@contextmanager
def committing(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield a commit and publish it if the context exits without an error."""
    finish(spark, path)
    commit = Commit(spark, path)
    yield commit
    commit.publish()


def finish(spark: SparkSession, path: str) -> None:
    """Apply the remaining renames of pending commits, adding new files before removing old ones."""
    pending_dir = f"{path}{MAINTENANCE_SUFFIX}/pending"
    for manifest in files.glob_paths(spark, pending_dir, "*.json"):
        # A reader may find the manifest missing if the writer has just completed the commit.
        for moves in json.loads(
            files.read_text(spark, f"{pending_dir}/{manifest}") or "[]"
        ):
            files.move(spark, moves)
        files.move(
            spark,
            [
                (
                    f"{pending_dir}/{manifest}",
                    f"{path}{MAINTENANCE_SUFFIX}/log/{manifest}",
                )
            ],
        )


@contextmanager
def catching_up(spark: SparkSession, path: str) -> Iterator[set[str]]:
    """Yield the partitions changed by unprocessed commits; archive their manifests on success."""
    finish(spark, path)
    log_dir = f"{path}{MAINTENANCE_SUFFIX}/log"
    manifests = files.glob_paths(spark, log_dir, "*.json")
    changed_partitions = set()
    for manifest in manifests:
        added, removed = json.loads(files.read_text(spark, f"{log_dir}/{manifest}"))
        for maintenance_path in (
            *(source for source, _ in added),
            *(target for _, target in removed),
        ):
            _, is_data, suffix = maintenance_path.partition(
                f"/{manifest.removesuffix('.json')}/rows"
            )
            if is_data:
                names = [suffix[1:]] if suffix else files.list_data_files(spark, path)
                changed_partitions.update(name.rpartition("/")[0] for name in names)
    yield changed_partitions
    files.move(
        spark,
        [
            (
                f"{log_dir}/{manifest}",
                f"{path}{MAINTENANCE_SUFFIX}/superseded/{manifest}",
            )
            for manifest in manifests
        ],
    )
