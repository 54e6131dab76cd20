"""Data-quality reports on which rows the metrics drop, double-count or misattribute, and why."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from playmix import catalog
from playmix.concurrency import run_concurrently
from playmix.functions.cleaning import PLAIN_DECIMAL, is_present, normalize_team_code
from playmix.operators.serials import count_serials
from playmix.plans.metrics import Sources
from playmix.plans.plays import PLAY_KEY, is_late, offense_plays
from playmix.sources.tables import read_table, read_tables
from playmix.workspace import materialize, new_scratch_path, write_table

KNOWN_CODES = {
    "concept": [*catalog.CONCEPT_CODES, catalog.KNEEL_CODE],
    "shell": list(catalog.SHELL_CODES),
    "rte": list(catalog.ROUTE_CODES),
    "qb_pos": list(catalog.QB_POSITION_CODES),
}


def audit_fanout(charts: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the three-table join's row count per charted game from key counts, without running the join."""
    keys = charts.select(*PLAY_KEY, lit(True).alias("charted")).union(
        plays.select(*PLAY_KEY, lit(False))
    )
    per_game = (
        keys.groupBy(*PLAY_KEY)
        .agg(
            expr("count_if(charted) AS rows"), expr("count_if(NOT charted) AS matches")
        )
        .filter("rows > 0")
        .groupBy("gid")
        .agg(
            expr("sum(rows) AS chart_rows"),
            expr("sum(IF(pid IS NULL, rows, 0)) AS null_pid_rows"),
            expr("count_if(pid IS NOT NULL AND rows > 1) AS repeated_keys"),
            expr("sum(IF(matches = 0, rows, 0)) AS unmatched_rows"),
            expr("sum(rows * greatest(matches, 1)) AS matched_rows"),
        )
    )
    game_counts = games.groupBy("gid").agg(count("*").alias("game_rows"))
    return (
        per_game.join(game_counts, "gid", "left")
        .fillna({"game_rows": 0})
        .withColumn("joined_rows", expr("matched_rows * greatest(game_rows, 1)"))
        .drop("matched_rows")
    )


def chart_checks() -> dict[str, Column]:
    """Return failure predicates for raw charted rows, keyed by reason.

    The rows must have an ``undated`` column that flags games without a season and week.
    """

    def is_invalid_time(column: str) -> Column:
        return is_present(column) & ~col(column).rlike(PLAIN_DECIMAL)

    return {
        "no_pid": col("pid").isNull(),
        "no_side": ~(is_present("off") & is_present("def")),
        "no_game": col("undated"),
        "bad_time": is_invalid_time("ttp") | is_invalid_time("ttpr"),
        "bad_flag": expr("pap NOT IN (0, 1) OR qbp NOT IN (0, 1)"),
        "bad_count": expr("pru NOT BETWEEN 0 AND 11 OR box NOT BETWEEN 0 AND 11"),
    }


def quarantine_charts(
    charts: DataFrame, games: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid rows to ``clean`` and invalid rows with their ``reasons`` to ``quarantine``; return the latter."""
    dated = games.filter("seas IS NOT NULL AND week IS NOT NULL")
    # Few games lack a date, so joining only those usually avoids shuffling the charted rows.
    undated = materialize(
        charts.select("gid").distinct().subtract(dated.select("gid")), "undated-games"
    )
    flagged = charts.join(undated.withColumn("undated", lit(True)), "gid", "left")

    checks = chart_checks()
    is_invalid = reduce(or_, checks.values()).eqNullSafe(True)
    reasons = array_compact(
        array(*(when(check, reason) for reason, check in checks.items()))
    )
    invalid_rows = flagged.filter(is_invalid).select(
        *charts.columns, reasons.alias("reasons")
    )
    quarantined, _ = run_concurrently(
        charts.sparkSession,
        lambda: write_table(invalid_rows, f"{output_dir}/quarantine"),
        lambda: write_table(
            flagged.filter(~is_invalid).select(*charts.columns), f"{output_dir}/clean"
        ),
    )
    return quarantined


def build_filter_funnel(pbp: DataFrame) -> DataFrame:
    """Count play-by-play rows per season, week and outcome: the first filter that drops the row, or 'kept'."""
    outcome = f"""
        CASE WHEN epa IS NULL OR isnan(epa) THEN 'no_epa'
             WHEN down IS NULL THEN 'no_down'
             WHEN pass IS NULL OR rush IS NULL THEN 'no_flag'
             WHEN pass = 1 AND rush = 1 THEN 'both'
             WHEN {catalog.RUN_OR_PASS} THEN 'kept'
             ELSE 'neither' END
    """
    keys = ["season", "week", "outcome"]
    return (
        count_serials(
            pbp.withColumn("outcome", expr(outcome)), [*keys, "game_id"], "play_id"
        )
        .groupBy(*keys)
        .agg(
            expr("sum(rows) AS row_count"), expr("sum(rows - serials) AS repeat_count")
        )
        .withColumn(
            "share",
            col("row_count")
            / F.sum("row_count").over(Window.partitionBy("season", "week")),
        )
    )


def count_unmapped(charts: DataFrame) -> DataFrame:
    """Count the rows and games for each raw code that is not in ``KNOWN_CODES``."""
    unmapped = {
        field: when(~col(field).isin("", *codes), col(field))
        for field, codes in KNOWN_CODES.items()
    }
    return (
        charts.withColumns(unmapped)
        .unpivot("gid", list(KNOWN_CODES), "field", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field", "raw_value")
        .agg(count("*").alias("row_count"), count_distinct("gid").alias("game_count"))
    )


def compare_sources(charts: DataFrame, games: DataFrame, pbp: DataFrame) -> DataFrame:
    """Compare each offence's weekly count of runs and passes between the charting and play-by-play sources."""
    keys = ["seas", "week", "team"]
    runs_and_passes = charts.filter(catalog.CHARTED_RUN_OR_PASS).filter(
        "off IS NOT NULL"
    )
    per_game = runs_and_passes.groupBy(
        "gid", normalize_team_code("off").alias("team")
    ).count()
    chart_counts = per_game.join(
        games.select("gid", "seas", "week").dropna().distinct(), "gid"
    )
    pbp_counts = offense_plays(pbp).groupBy(*keys).count()
    status = """
        CASE WHEN pbp_plays = 0 THEN 'charts_only'
             WHEN charted_plays = 0 THEN 'pbp_only'
             WHEN charted_plays = pbp_plays THEN 'equal'
             ELSE 'different' END
    """
    return (
        chart_counts.selectExpr(*keys, "count AS charted", "0L AS public")
        .unionByName(pbp_counts.selectExpr(*keys, "0L AS charted", "count AS public"))
        .groupBy(*keys)
        .agg(
            F.sum("charted").alias("charted_plays"), F.sum("public").alias("pbp_plays")
        )
        .withColumn("status", expr(status))
    )


def track_game_loads(schedules: DataFrame, pbp: DataFrame) -> DataFrame:
    """Return the distinct play count, late play count and ``status`` of each game that is scheduled or has plays."""
    play_counts = (
        count_serials(pbp.withColumn("late", is_late()), ["game_id", "late"], "play_id")
        .groupBy("game_id")
        .agg(
            expr("sum(serials) AS play_count"),
            expr("sum(IF(late, serials, 0)) AS late_count"),
        )
    )
    status = """
        CASE WHEN scheduled IS NULL THEN 'unscheduled'
             WHEN play_count = 0 AND home_score IS NULL AND away_score IS NULL THEN 'unplayed'
             WHEN play_count = 0 THEN 'missing'
             WHEN home_score IS NULL OR away_score IS NULL THEN 'no_result'
             WHEN late_count > 0 THEN 'late'
             ELSE 'loaded' END AS status
    """
    return (
        schedules.withColumn("scheduled", lit(True))
        .join(play_counts, "game_id", "full")
        .fillna({"play_count": 0, "late_count": 0})
        .selectExpr("game_id", "season", "week", "play_count", "late_count", status)
    )


def compare_palette(categories: DataFrame, palette: DataFrame) -> DataFrame:
    """Return the labels that appear in only one of ``categories`` and ``palette``.

    ``categories`` has one row per metric and category, with its ``plays``.
    """
    return (
        categories.filter("category IS NOT NULL")
        .join(palette, "category", "full")
        .filter("metric_type IS NULL OR color IS NULL")
        .selectExpr(
            "metric_type",
            "category",
            "IF(color IS NULL, 'no_color', 'unused') AS problem",
            "plays",
        )
        .fillna({"plays": 0})
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate and missing join keys fan out or orphan each game's charted plays before aggregation."""
    return audit_fanout(*read_tables(spark, data_dir, "charts", "plays", "games"))


def validate_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine charted rows that the metrics would drop or misattribute, and return one row per failed check."""
    charts, games = read_tables(spark, data_dir, "charts", "games")
    quarantined = quarantine_charts(
        charts, games, output_dir or new_scratch_path(spark, "validated")
    )
    return quarantined.select(*PLAY_KEY, explode("reasons").alias("reason"))


def pbp_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many play-by-play rows reach the metrics each week, and why the rest are filtered out."""
    return build_filter_funnel(read_table(spark, data_dir, "pbp"))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charting codes that map to 'Other' or to no category, to surface typos and new codes."""
    return count_unmapped(read_table(spark, data_dir, "charts"))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's weekly play counts between the dashboard's two sources."""
    return compare_sources(*read_tables(spark, data_dir, "charts", "games", "pbp"))


def game_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each game's load status, so that missing dashboard data is not mistaken for a bye week."""
    return track_game_loads(*read_tables(spark, data_dir, "schedules", "pbp"))


def palette_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored categories that have no colour, and colours that no category uses."""
    return compare_palette(
        Sources.read(spark, data_dir).categories(by=()),
        read_table(spark, data_dir, "palette"),
    )
