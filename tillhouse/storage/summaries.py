"""Incrementally maintain an aggregate table from its fact table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.storage.commits import catching_up
from tillhouse.storage.table import Table


@dataclass(frozen=True)
class SummaryTable:
    """Materializes `summarise(facts)` in `table`. A fact table can have only one summary.

    Both tables are partitioned by the same periods. The fact table's commits record which
    partitions gained or lost rows, regardless of the writing job. Only those are recomputed, from
    the facts themselves, so corrected rows leave their old group and retries never double count.
    """

    facts: Table
    table: Table
    summarise: Callable[[DataFrame], DataFrame]

    def refresh(self, rebuild: bool = False) -> None:
        """Recompute changed partitions, or all partitions on the first run or with `rebuild`."""
        with catching_up(self.facts.spark, self.facts.path) as changed_partitions:
            if rebuild or not self.table.has_folders():
                self.table.replace(self.summarise(self.facts.read()))
            elif changed_partitions:
                (partition_column,) = self.table.partitioning.columns
                target_partitions = [
                    f"{partition_column}={path.partition('=')[2]}"
                    for path in changed_partitions
                ]
                aggregates = self.summarise(self.facts.read_folders(changed_partitions))
                self.table.replace_folders(aggregates, target_partitions)

    def apply(self, rows: DataFrame) -> None:
        """Upsert `rows` into the fact table and refresh the summary."""
        self.facts.upsert(rows)
        self.refresh()
