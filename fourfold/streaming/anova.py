"""Incremental analysis of variance (ANOVA) over a stream of observations.

State is persisted as a table of group summaries. Late data always updates its group, so the state
never expires and is better kept on shared storage than on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fourfold.operators.anova import RESULT_SCHEMA, anova_from_summaries
from fourfold.operators.merging import merge_into
from fourfold.operators.moments import (
    SUMMARY_SCHEMA,
    merge_summaries,
    partial_summaries,
)
from fourfold.sources.commits import Commit, Table
from fourfold.sources.feeds import (
    QUARANTINE,
    parse_observations,
    split_valid_and_rejected,
)
from fourfold.streaming.sink import get_commit_log, start_commit_sink

GROUPS = Table("groups", f"grp string, {SUMMARY_SCHEMA}", ("grp",))
RESULT = Table("result", f"{RESULT_SCHEMA}, bad_lines bigint")

_DAY_SECONDS = 24 * 60 * 60
_DAY = ("study_id", "obs_date")
DAILY_GROUPS = Table(
    "groups",
    f"study_id bigint, obs_date date, grp string, {SUMMARY_SCHEMA}",
    (*_DAY, "grp"),
)
DAILY_RESULTS = Table(
    "results", f"study_id bigint, obs_date date, {RESULT_SCHEMA}", _DAY
)


def start_anova(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one ANOVA over a stream of ``group,value`` lines and quarantine invalid lines."""

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        with split_valid_and_rejected(parse_observations(batch_df)) as (
            observations,
            rejected_lines,
        ):
            n_rejected = (
                commit.write(QUARANTINE, rejected_lines).agg(count("*")).scalar()
            )
            batch_summaries = partial_summaries(observations, ["grp"], "value")
            merge_into(commit, GROUPS, batch_summaries, merge_summaries)
        result = anova_from_summaries(commit.current(GROUPS))
        prev_n_rejected = zeroifnull(
            commit.log.latest(RESULT).select("bad_lines").scalar()
        )
        commit.write(
            RESULT, result.withColumn("bad_lines", prev_n_rejected + n_rejected)
        )

    return start_commit_sink(lines, output, write_batch, every)


def current_anova(spark: SparkSession, output: str) -> DataFrame:
    """Return the single-row ANOVA result as of the last committed batch."""
    commit_log = get_commit_log(spark, output)
    if commit_log.last is not None:
        return commit_log.latest(RESULT)
    return anova_from_summaries(commit_log.current(GROUPS)).selectExpr(
        "*", "0L AS bad_lines"
    )


def start_daily_anova(
    observations: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an ANOVA per ``study_id`` and UTC date, upserting only the keys in each batch."""
    measured_at = col("measured_at")
    if dict(observations.dtypes)["measured_at"] == "timestamp":
        obs_date = date_from_unix_date(
            floor(unix_seconds(measured_at) / _DAY_SECONDS).cast("int")
        )
    else:
        obs_date = measured_at.cast("date")

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_summaries = partial_summaries(
            batch_df.withColumn("obs_date", obs_date), DAILY_GROUPS.keys, "value"
        )
        updated_summaries = merge_into(
            commit, DAILY_GROUPS, batch_summaries, merge_summaries, scope=_DAY
        )
        commit.upsert(DAILY_RESULTS, anova_from_summaries(updated_summaries, _DAY))

    return start_commit_sink(observations, output, write_batch, every)


def current_daily_anova(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest ANOVA result for each ``study_id`` and ``obs_date``."""
    return get_commit_log(spark, output).current(DAILY_RESULTS)
