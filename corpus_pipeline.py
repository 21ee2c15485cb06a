"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the document schema. Stage outputs are materialized to shared
storage and read back, so losing an executor recomputes at most part of one stage.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.options import location
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import drop_exact_copies
from tillhouse.llm.frames import stored
from tillhouse.llm.language import keep_languages
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import build_session
from tillhouse.storage import files


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores low for every known language."""
    return keep_languages(docs, queries.language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size, emitting each row 0 to 3 times."""
    return mix_sources(docs, queries.MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and return pieces with token IDs and positions."""
    return queries.pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Run all stages, checkpointing each under `work_dir`, and return the final output directory.

    Rerunning an interrupted job resumes from the first incomplete stage. Each attempt writes to its
    own directory, which is only reused if it contains Spark's `_SUCCESS` marker. Use a new
    `work_dir` whenever the input documents or settings change.
    """
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if success_markers := files.glob_paths(spark, work_dir, f"{name}/*/_SUCCESS"):
            output_dir = f"{work_dir}/{min(success_markers).removesuffix('/_SUCCESS')}"
        else:
            output_dir = f"{work_dir}/{name}/{uuid4().hex}"
            stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(
                output_dir
            )
        docs = spark.read.parquet(output_dir)
    return output_dir


def main() -> None:
    """Run or resume the pipeline, and print the folder that holds the packed pieces."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", type=location, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "work_dir", type=location, help="a folder that all executors share"
    )
    args = parser.parse_args()
    print(run_resumable(build_session("corpus-pipeline"), args.data_dir, args.work_dir))


if __name__ == "__main__":
    main()
