"""Helpers for declaring CLI commands, and their shared options."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from tonemill.functions.text import Analyzer
from tonemill.learning.training import Recipe
from tonemill.sources.addresses import open_collection
from tonemill.sources.stores import Store
from tonemill.sources.tables import analyzer_from

Option = tuple[str, dict]


def required(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, "required": True, **kwargs}


def optional(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {
        "help": help_text + (" (default: %(default)s)" if "default" in kwargs else ""),
        **kwargs,
    }


def switch(flag: str, help_text: str) -> Option:
    return flag, {"help": help_text, "action": "store_true"}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], None]
    options: tuple[Option, ...]

    def add_to(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)


def command(*options: Option) -> Callable[[Callable], Command]:
    return lambda handler: Command(handler, options)


MODEL_OPTION = required("--model", "folder of the model's versions")
TOPIC_OPTION = required("--topic", "kafka://host:port/topic, or a folder")
RESULT_TABLE_OPTION = required(
    "--table", "the keyed result table: cassandra://host/keyspace.table, or a folder"
)
REJECTIONS_OPTION = optional(
    "--rejections",
    "where to list the files that were refused; without it, in the shared folder",
)
STOP_WORDS_OPTION = optional(
    "--stop-words", "text file with one word per line; without it, Spark's English list"
)

TRAINING_OPTIONS = (
    STOP_WORDS_OPTION,
    switch("--no-rebalance", "don't level the classes with synthetic rows"),
    switch(
        "--exact-neighbors",
        "draw synthetic rows between exact instead of approximate neighbours",
    ),
    switch(
        "--drop-unrated",
        "leave out reviews without a rating instead of counting them as Positive",
    ),
    optional("--c", "inverse strength of the penalty", type=float, default=Recipe.c),
    optional(
        "--seed",
        "seed of the split and of the synthetic rows",
        type=int,
        default=Recipe.seed,
    ),
)


def build_analyzer(spark: SparkSession, options: Namespace) -> Analyzer:
    if options.stop_words:
        return analyzer_from(spark.read.text(options.stop_words))
    return Analyzer(tuple(StopWordsRemover.loadDefaultStopWords("english")))


def build_training_config(options: Namespace) -> Recipe:
    return Recipe(
        rebalance=not options.no_rebalance,
        exact_neighbors=options.exact_neighbors,
        keep_unrated=not options.drop_unrated,
        c=options.c,
        seed=options.seed,
    )


def open_rejections_store(
    spark: SparkSession, options: Namespace, schema: str
) -> Store | None:
    return (
        open_collection(spark, options.rejections, schema)
        if options.rejections
        else None
    )
