"""Read dumps of the shop's API: one folder of JSONL files per resource, one record per line."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.documents import parse_as_type, with_json_document
from tillhouse.sources.lines import BLOCK_COLUMNS, number_lines
from tillhouse.sources.schemas import LOAD, Schema
from tillhouse.storage import files

_RECORDS_PER_LOAD = 1 << 31


def read_dump(
    spark: SparkSession, path: str, schema: Schema, fetched_at: datetime
) -> DataFrame:
    """Read one load of an API resource using `schema`. Naive timestamps are treated as UTC.

    The load ID is derived from `fetched_at`, so rereading a dump produces the same load.
    Unknown fields are preserved in `extra_json` if the schema has that column. A line that is not
    a JSON object yields null fields with its raw text in `broken`, and is quarantined on ingestion.
    """
    files.require(spark, path)
    load_id = int(
        fetched_at.replace(tzinfo=fetched_at.tzinfo or timezone.utc).timestamp()
    )
    lines = number_lines(
        spark.read.text(path).select("value", *BLOCK_COLUMNS),
        first=load_id * _RECORDS_PER_LOAD,
    )
    non_blank_lines = lines.filter(F.col("value").rlike(r"\S"))
    records = with_json_document(non_blank_lines, "value", "map<string, variant>")
    extra_fields = F.map_filter("document", lambda name, _: ~name.isin(*schema))
    derived_columns = {
        "seq": F.col("seq"),
        "load_id": F.lit(load_id).cast("bigint"),
        "loaded_at": times.time_literal(fetched_at),
        "extra_json": F.when(F.size(extra_fields) > 0, F.to_json(extra_fields)),
    }

    def build_column(name: str, data_type: str) -> Column:
        if name in derived_columns:
            return derived_columns[name]
        field = F.col("document")[name]
        if data_type.startswith("struct"):
            return field.try_cast(data_type)
        return parse_as_type(field.cast("string"), data_type)

    load_columns = (derived_columns[name].alias(name) for name in LOAD)
    error_record = F.struct(
        *load_columns,
        F.col("value").alias("raw_line"),
        F.lit("malformed").alias("reason")
    )
    malformed = F.when(F.isnull("document"), error_record).alias("broken")
    return records.select(
        *(build_column(*item).alias(item[0]) for item in schema.items()), malformed
    )
