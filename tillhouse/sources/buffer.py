"""Read and restore the buffer, a folder of JSONL files the shop writes alongside its topics.

Plain files contain one envelope per line and are ordered by file name. Captured files contain one
JSON record per original line, including its sequence number, arrival time and file name, so a
replay reproduces the original ingestion. A file must be complete when it appears in the folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.sources.lines import BLOCK_COLUMNS, number_lines
from tillhouse.sources.schemas import BUFFER_LINE_SCHEMA, to_ddl, empty_frame
from tillhouse.storage import files

FILES_PER_PASS = 10

_FILE_EXTENSIONS = (".jsonl", ".json")
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class BufferFolder:
    """A buffer source. Consumed files are archived in `archive_dir`, on the same file system."""

    path: str
    captured: bool = False
    files_per_pass: int = FILES_PER_PASS
    archive_dir: str | None = None

    def __post_init__(self) -> None:
        if self.files_per_pass < 1 or f"{self.archive}/".startswith(f"{self.path}/"):
            raise ValueError(
                "need at least one file per pass, and an archive outside the buffer"
            )

    @property
    def archive(self) -> str:
        """The archive path for consumed files. Defaults to a sibling of the buffer folder."""
        return self.archive_dir or f"{self.path}_archive"

    def waiting(self, spark: SparkSession) -> list[str]:
        """List pending files in processing order, as paths relative to the buffer."""
        files.require(spark, self.path)
        return files.list_data_files(spark, self.path, _FILE_EXTENSIONS)

    def read(
        self, spark: SparkSession, names: Sequence[str], first_seq: int = 0
    ) -> DataFrame:
        """Read the given files' lines with `file_path`. Number plain lines from `first_seq`."""
        paths = [f"{self.path}/{files.escape_glob(name)}" for name in names]
        if not paths:
            return empty_frame(spark, {**BUFFER_LINE_SCHEMA, "file_path": "string"})
        if self.captured:
            reader = spark.read.schema(to_ddl(BUFFER_LINE_SCHEMA)).options(
                mode="FAILFAST", **_TIME_FORMAT
            )
            return reader.json(paths).select("*", "_metadata.file_path")
        lines = spark.read.text(paths, recursiveFileLookup=True).select(
            times.from_instant("_metadata.file_modification_time").alias("arrived_at"),
            "_metadata.file_name",
            F.col("value").alias("raw_line"),
            *BLOCK_COLUMNS,
        )
        return number_lines(lines, first_seq)


def restore_buffer(
    lines: DataFrame, path: str, files_per_pass: int = FILES_PER_PASS
) -> BufferFolder:
    """Write a table of captured lines back to a new folder of JSONL files, for replay."""
    lines.select(*BUFFER_LINE_SCHEMA).write.options(**_TIME_FORMAT).json(path)
    return BufferFolder(path, captured=True, files_per_pass=files_per_pass)
