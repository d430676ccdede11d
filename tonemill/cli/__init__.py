"""Command-line interface: ``python -m tonemill <command>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException, StreamingQueryException

from tonemill.cli import batch, streams
from tonemill.errors import TonemillError
from tonemill.session import build_session

logger = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonemill", description="Sentiment of product reviews on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (TonemillError, AnalysisException, StreamingQueryException) as error:
        logger.error("%s", error)
        return 1
    return 0
