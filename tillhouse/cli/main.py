"""Run a job on the web shop's lakehouse."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.cli import batch, reads, streams
from tillhouse.cli.options import Arguments, Result, location
from tillhouse.quality.checks import DataQualityError
from tillhouse.session import build_session, is_local
from tillhouse.storage.files import MissingTableError
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import PERIODS, PartitionLayout
from tillhouse.streaming import runner

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if an input is missing or a strict check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or build_session(master=args.master)
    if not args.root and not is_local(spark):
        raise SystemExit("on a cluster, give --root: a folder that all executors share")
    house = Lakehouse(
        spark,
        args.root or location("lakehouse"),
        PartitionLayout(args.period, args.buckets),
    )
    try:
        _handle_result(args.handler(house, args), args)
    except (MissingTableError, DataQualityError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--root", type=location, help="the lakehouse; locally ./lakehouse"
    )
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default=PartitionLayout.period,
        help="of dated folders",
    )
    parser.add_argument(
        "--buckets", type=int, default=PartitionLayout.buckets, help="of hashed tables"
    )
    parser.add_argument("--master", help="default: the one given to spark-submit")
    parser.add_argument(
        "--rows", type=int, default=50, help="most rows to print of a result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, streams, reads):
        module.commands.declare(subparsers.add_parser)
    return parser


def _handle_result(result: Result, args: Arguments) -> None:
    if isinstance(result, runner.StreamJob):
        runner.start(result, args.every).awaitTermination()
    elif isinstance(result, dict):
        for title, df in result.items():
            print(title)
            _handle_result(df, args)
    elif args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
