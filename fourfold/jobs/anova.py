"""One-way analysis of variance of ``group,value`` text files."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.execution import materialize_parquet
from fourfold.operators.anova import anova_from_summaries
from fourfold.operators.moments import summarize
from fourfold.sources.feeds import parse_observations, quarantine_bad_lines
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.tables import write_result
from fourfold.sources.text_files import Paths, fingerprint_input, read_lines


def analyse_files(
    spark: SparkSession, input_paths: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Write the ANOVA result and ``bad_lines`` count to ``<output>/result``, and return that row.

    Invalid lines are written to ``<output>/quarantine``. The input is scanned a second time only
    if there are any.
    """
    bind_folder_to_settings(
        spark, output, {"input": fingerprint_input(spark, input_paths)}
    )
    parsed = parse_observations(read_lines(spark, input_paths))
    # Aggregate invalid lines as an extra group to count them in the same pass.
    flagged = parsed.selectExpr(
        "reason IS NOT NULL AS is_bad",
        "if(reason IS NULL, grp, '') AS grp",
        "if(reason IS NULL, value, 0) AS value",
    )
    group_stats = materialize_parquet(
        summarize(flagged, ["is_bad", "grp"], "value"), "groups"
    )
    n_bad = group_stats.filter("is_bad").selectExpr("coalesce(sum(n), 0)").first()[0]
    quarantine_bad_lines(
        parsed if n_bad else parsed.limit(0), f"{output}/quarantine", strict
    )
    result = anova_from_summaries(group_stats.filter("NOT is_bad"))
    return write_result(
        result.selectExpr("*", f"{n_bad}L AS bad_lines"), f"{output}/result"
    )
