"""Apply one training-data operator to a Parquet table, and write the result to a new folder."""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.options import assignment, location
from tillhouse.llm.exact_dedup import drop_exact_copies
from tillhouse.llm.language import keep_languages, train_language_model
from tillhouse.llm.line_dedup import drop_boilerplate_lines
from tillhouse.llm.mixing import MixConfig, mix_sources, mixed_stream
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.pii import redact_personal_data
from tillhouse.llm.quality import keep_good_texts
from tillhouse.llm.queries import SEQUENCE_TOKENS, page_texts
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.url_filter import ALLOW, BLOCK, filter_allowed_pages
from tillhouse.session import build_session
from tillhouse.storage import files


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. Omitted options fall back to the operator's defaults."""
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = spark or build_session("tillhouse-llm")
    if files.exists(spark, output_path):
        raise SystemExit(f"{output_path} exists; name a new folder")
    df = spark.read.parquet(input_path)
    if operator is write_shards:
        write_shards(df, output_path, **options)
    else:
        operator(df, **options).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, operator: Callable, help_text: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=SUPPRESS
        )
        subparser.add_argument("input", type=location, help="a Parquet table")
        subparser.add_argument(
            "output", type=location, help="a folder that does not exist yet"
        )
        subparser.set_defaults(operator=operator)
        return subparser.add_argument

    add_option = add_command(
        "filter-urls", _filter_urls, "keep the pages whose url the rules allow"
    )
    add_option(
        "--rules",
        type=location,
        required=True,
        help="a CSV table of host, path and verdict",
    )
    add_option(
        "--default", choices=(ALLOW, BLOCK), help="the verdict where no rule fits"
    )

    add_option = add_command(
        "extract-text", _extract_text, "turn pages into text without boilerplate"
    )
    add_option(
        "--max-ratio",
        type=float,
        help="the share of a host's pages that a line may be on",
    )
    add_option("--min-pages", type=int, help="lines on fewer pages always stay")

    add_option = add_command(
        "keep-languages", _keep_languages, "keep the texts in the wanted languages"
    )
    add_option(
        "--examples",
        type=location,
        help="text and lang to learn from; default: the input",
    )
    add_option(
        "--wanted", nargs="+", metavar="LANG", help="default: all that were learned"
    )
    add_option(
        "--min-score", type=float, help="the least probability of a text's language"
    )

    add_command(
        "drop-copies",
        drop_exact_copies,
        "keep one document of each group of equal texts",
    )

    add_option = add_command(
        "drop-near-copies", drop_near_duplicates, "keep one of each SimHash group"
    )
    add_option("--shingle-words", type=int)
    add_option(
        "--max-distance",
        type=int,
        help="the most bits in which linked fingerprints differ",
    )

    add_option = add_command(
        "keep-good", keep_good_texts, "keep the texts that the quality rules favour"
    )
    add_option(
        "--threshold", type=float, help="the least probability that a text is good"
    )

    add_command(
        "redact", redact_personal_data, "replace personal data by tags such as [EMAIL]"
    )

    add_option = add_command(
        "mix", _mix, "repeat and leave out documents to meet the sources' weights"
    )
    add_option(
        "--weights", type=assignment, nargs="+", required=True, metavar="SOURCE=WEIGHT"
    )
    add_option(
        "--budget", type=int, help="words to take; default: as many as there are"
    )
    add_option("--max-epochs", type=int, help="the most times that a document is taken")
    add_option(
        "--in-order",
        action="store_true",
        help="keep every prefix of the output in proportion",
    )
    add_option("--seed", type=int)

    add_option = add_command(
        "pack", _pack, "tokenise documents and pack them into padded sequences"
    )
    add_option(
        "--tokenizer-path", required=True, help="a local file of the tokenizers library"
    )
    add_option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_option("--pad-id", type=int, required=True)
    add_option(
        "--capacity", type=int, default=SEQUENCE_TOKENS, help="tokens in a sequence"
    )
    add_option("--seed", type=int)

    add_option = add_command(
        "shard", write_shards, "shuffle rows into shards with equal counts"
    )
    add_option("--shards", type=int, required=True)
    add_option("--seed", type=int)
    return parser


def _filter_urls(pages: DataFrame, rules: str, **options) -> DataFrame:
    return filter_allowed_pages(
        pages, pages.sparkSession.read.csv(rules, header=True), **options
    )


def _extract_text(pages: DataFrame, **options) -> DataFrame:
    """Extract page text, with the `doc_id` and `source` columns that document commands expect."""
    texts = drop_boilerplate_lines(page_texts(pages), **options)
    return texts.withColumnsRenamed({"page_id": "doc_id", "host": "source"})


def _keep_languages(
    docs: DataFrame, examples: str | None = None, **options
) -> DataFrame:
    train_df = docs.sparkSession.read.parquet(examples) if examples else docs
    return keep_languages(docs, train_language_model(train_df), **options)


def _mix(
    docs: DataFrame,
    weights: Sequence[tuple[str, str]],
    in_order: bool = False,
    **options,
) -> DataFrame:
    config = MixConfig({name: float(weight) for name, weight in weights}, **options)
    return mixed_stream(docs, config) if in_order else mix_sources(docs, config)


def _pack(docs: DataFrame, pad_id: int, capacity: int, **options) -> DataFrame:
    return assemble_sequences(
        pack_documents(docs, capacity=capacity, **options), pad_id, capacity
    )
