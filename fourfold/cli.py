"""Command-line interface: each subcommand runs one job and writes to an output directory."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from fourfold.jobs import (
    activity,
    anova,
    coclustering,
    incremental,
    ingest,
    word_vectors,
)
from fourfold.operators.block_scoring import recommend
from fourfold.operators.blocks import DEFAULT_SHAPE
from fourfold.operators.classifiers import FITTERS
from fourfold.operators.coclustering import DEFAULT_ITERATIONS
from fourfold.operators.validation import IMPUTE_SCOPES
from fourfold.session import build_session
from fourfold.sources.feeds import PARSERS
from fourfold.sources.tables import stream_table, write_result
from fourfold.sources.text_files import read_lines, stream_lines
from fourfold.streaming.activity import current_tally, start_scoring
from fourfold.streaming.anova import (
    current_anova,
    current_daily_anova,
    start_anova,
    start_daily_anova,
)
from fourfold.streaming.block_means import current_block_means, start_block_means
from fourfold.streaming.word_counts import current_word_counts, start_word_counts

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame]

_VECTOR_OPTIONS = {
    field.name: (
        {"action": "store_true"}
        if field.type is bool
        else {
            "type": field.type,
            "default": field.default,
            "help": "default: %(default)s",
        }
    )
    for field in fields(word_vectors.Settings)
}
_OPTIONS = {
    "input": {
        "nargs": "+",
        "required": True,
        "help": "files, folders or glob patterns",
    },
    "inbox": {"required": True, "help": "the folder in which files arrive"},
    "output": {"required": True, "help": "the folder for this job's tables"},
    "model": {"required": True, "help": "the folder of a saved model"},
    "feed": {"choices": list(PARSERS), "required": True},
    "strict": {"action": "store_true", "help": "fail if any line is bad"},
    "user_clusters": {"type": int, "default": DEFAULT_SHAPE[0]},
    "item_clusters": {"type": int, "default": DEFAULT_SHAPE[1]},
    "iterations": {"type": int, "default": DEFAULT_ITERATIONS},
    "top": {"type": int, "default": 10, "help": "items per user"},
    "subjects": {
        "type": int,
        "nargs": "+",
        "help": "train and test on these subjects only",
    },
    "classifier": {"choices": list(FITTERS), "default": "logistic"},
    "impute_scope": {"choices": IMPUTE_SCOPES, "default": "all"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    **_VECTOR_OPTIONS,
}
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, (*options, "output")
        return handler

    return register


@_register_command("load", "feed", "input", "strict")
def _load_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a text feed into a typed table, quarantining invalid lines."""
    return ingest.load_feed(spark, args.feed, args.input, args.output, args.strict)


@_register_command("check", "feed", "input")
def _validate_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count a text feed's valid and invalid lines per file."""
    return ingest.validate_feeds(
        {args.feed: read_lines(spark, args.input)}, args.output
    )


@_register_command("anova", "input", "strict")
def _run_anova(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a one-way analysis of variance on group,value files."""
    return anova.analyse_files(spark, args.input, args.output, args.strict)


@_register_command(
    "cocluster",
    "input",
    "user_clusters",
    "item_clusters",
    "iterations",
    "seed",
    "strict",
)
def _cocluster(spark: SparkSession, args: Arguments) -> DataFrame:
    """Co-cluster the users and items in user::item::score files."""
    shape = args.user_clusters, args.item_clusters
    model = coclustering.cocluster_files(
        spark, args.input, args.output, shape, args.iterations, args.seed, args.strict
    )
    return model.blocks.to_frame(spark)


@_register_command("recommend", "input", "model", "top")
def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recommend each user's top unrated items from a co-clustering model and Parquet ratings."""
    clusters, blocks = coclustering.load_model(spark, args.model)
    recommendations = recommend(
        spark.read.parquet(*args.input), clusters, blocks, args.top
    )
    return write_result(recommendations, args.output)


@_register_command("word-vectors", "input", *_VECTOR_OPTIONS)
def _train_word_vectors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train word vectors on text files."""
    settings = word_vectors.Settings(
        **{name: getattr(args, name) for name in _VECTOR_OPTIONS}
    )
    return word_vectors.train_from_files(spark, args.input, args.output, settings)


@_register_command(
    "validate-activity", "input", "subjects", "classifier", "impute_scope", "strict"
)
def _validate_activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run leave-one-subject-out cross-validation of an activity classifier on sensor logs."""
    options = args.subjects, args.classifier, args.impute_scope, args.strict
    return activity.cross_validate_files(spark, args.input, args.output, *options)


@_register_command("select-activity-model", "input")
def _select_activity_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the classifiers on a Parquet table of readings, and save the best."""
    return activity.select_model(spark.read.parquet(*args.input), args.output)


@_register_command("predict-activity", "input", "model")
def _predict_activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a saved classifier to a Parquet table of readings."""
    return activity.predict_activities(
        spark.read.parquet(*args.input), args.model, args.output
    )


@_register_command("merge-groups", "input")
def _merge_groups(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new group,value files into stored group statistics."""
    incremental.merge_observation_files(spark, args.input, args.output)
    return incremental.read_group_stats(spark, args.output)


@_register_command("merge-cooccurrence", "input", "window")
def _merge_cooccurrence(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new text files into a stored co-occurrence matrix."""
    incremental.merge_corpus_files(spark, args.input, args.output, args.window)
    return incremental.read_cooccurrence(spark, args.output)


@_register_command("stream-anova", "inbox", "every")
def _stream_anova(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update an analysis of variance as group,value files arrive."""
    start_anova(
        stream_lines(spark, args.inbox), args.output, args.every
    ).awaitTermination()
    return current_anova(spark, args.output)


@_register_command("stream-daily-anova", "inbox", "every")
def _stream_daily_anova(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run an ANOVA per study and day as Parquet files of observations arrive."""
    observations = stream_table(spark, args.inbox, "observations")
    start_daily_anova(observations, args.output, args.every).awaitTermination()
    return current_daily_anova(spark, args.output)


@_register_command("stream-block-means", "inbox", "model", "every")
def _stream_block_means(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update co-clustering block means as Parquet files of ratings arrive."""
    clusters, _ = coclustering.load_model(spark, args.model)
    ratings = stream_table(spark, args.inbox, "ratings")
    start_block_means(ratings, args.output, clusters, args.every).awaitTermination()
    return current_block_means(spark, args.output)


@_register_command("stream-word-counts", "inbox", "every")
def _stream_word_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update word counts as text files arrive."""
    start_word_counts(
        stream_lines(spark, args.inbox), args.output, args.every
    ).awaitTermination()
    return current_word_counts(spark, args.output)


@_register_command("stream-activity", "inbox", "model", "every")
def _stream_activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify sensor logs as they arrive."""
    lines = stream_lines(spark, args.inbox)
    start_scoring(lines, args.output, args.model, args.every).awaitTermination()
    return current_tally(spark, args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fourfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"fourfold {args.command}")
    args.handler(spark, args).show()
