"""Week-over-week trends in each team's play mix.

The functions take a tally grouped by ``TEAM_WEEK_KEY``, already aggregated across opponents. A window over a team's
season therefore has one row per week, even for the guest team code, a skewed key with thousands of games per week.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from playmix.catalog import AIR_YARDS, NO_HUDDLE, RUN_VS_PASS, SHELL_COVERAGES
from playmix.functions.cleaning import is_present, week_start
from playmix.operators.classify import Metric
from playmix.operators.joins import union_all
from playmix.operators.shares import category_shares
from playmix.operators.tally import (
    Tally,
    category_plays,
    metric_name,
    total_variation_distance,
    total_plays,
    unpivot_mixes,
)
from playmix.plans.metrics import Sources, tally_pbp
from playmix.sources.tables import read_table, read_tables

TEAM_WEEK_KEY = ("seas", "team", "week")
TEAM_WEEK_NOT_NULL = "seas IS NOT NULL AND team IS NOT NULL AND week IS NOT NULL"

PROFILE_COLUMNS = {
    "air_behind": (AIR_YARDS, "Behind LOS"),
    "air_1_5": (AIR_YARDS, "1-5"),
    "air_6_10": (AIR_YARDS, "6-10"),
    "air_11_15": (AIR_YARDS, "11-15"),
    "air_16_20": (AIR_YARDS, "16-20"),
    "air_21_plus": (AIR_YARDS, "21+"),
    "designed_run": (RUN_VS_PASS, "Designed Run"),
    "dropback": (RUN_VS_PASS, "Dropback"),
    "no_huddle": (NO_HUDDLE, "Yes"),
}


def _slot_counts(tally: Tally) -> list[Column]:
    return [
        get("counts", index)
        for index in range(max(len(metric.labels) for metric in tally.metrics))
    ]


def compute_rolling_shares(weekly_tally: Tally, span: int) -> DataFrame:
    """Compute rolling shares over the last ``span`` weeks for each week played. Byes count towards the span."""
    rolling_window = (
        Window.partitionBy("team", "seas", "metric")
        .orderBy("week")
        .rangeBetween(1 - span, 0)
    )
    rolling_counts = (
        weekly_tally.mixes()
        .filter(TEAM_WEEK_NOT_NULL)
        .select(
            "metric",
            *TEAM_WEEK_KEY,
            col("counts").alias("week_counts"),
            array(
                *(
                    F.sum(count).over(rolling_window)
                    for count in _slot_counts(weekly_tally)
                )
            ).alias("counts"),
            F.sum("total").over(rolling_window).alias("total"),
            F.count("*").over(rolling_window).cast("int").alias("weeks_used"),
        )
    )
    return unpivot_mixes(rolling_counts, weekly_tally.metrics).selectExpr(
        "metric_type",
        *TEAM_WEEK_KEY,
        "category",
        "week_counts[slot] AS week_plays",
        "plays AS window_plays",
        "plays / total AS rolling_share",
        "weeks_used",
    )


def compute_mix_shifts(weekly_tally: Tally) -> DataFrame:
    """Compute the total variation distance (0 to 1) between a team's consecutive weekly mixes, skipping byes."""
    week_window = Window.partitionBy("team", "seas", "metric").orderBy("week")
    mixes = (
        weekly_tally.mixes()
        .filter(TEAM_WEEK_NOT_NULL)
        .withColumn("mix", struct("week", "counts", "total"))
    )
    with_prev = mixes.withColumn("prev", lag("mix").over(week_window)).filter(
        "prev IS NOT NULL"
    )
    return with_prev.select(
        metric_name(weekly_tally.metrics).alias("metric_type"),
        *TEAM_WEEK_KEY,
        col("prev.week").alias("prev_week"),
        total_variation_distance(col("mix"), col("prev")).alias("shift"),
    )


def build_weekly_profiles(pbp: DataFrame) -> DataFrame:
    """Build one row of ``PROFILE_COLUMNS`` per team and week. Shares are null for metrics with no plays."""
    weekly_tally = tally_pbp(
        pbp.filter("posteam IS NOT NULL"),
        [AIR_YARDS, RUN_VS_PASS, NO_HUDDLE],
        TEAM_WEEK_KEY,
    )
    share_cols = [
        try_divide(category_plays(metric, label), total_plays(metric)).alias(name)
        for name, (metric, label) in PROFILE_COLUMNS.items()
    ]
    return weekly_tally.frame.select(*TEAM_WEEK_KEY, *share_cols)


def build_matchup_previews(
    pbp: DataFrame, schedules: DataFrame, metric: Metric
) -> DataFrame:
    """For both teams in each game, compare the offence's mix with the mix its opponent faced, over prior weeks."""
    metric.require_play_by_play()
    faced_metric = replace(metric.from_other_side(), name=f"{metric.name} Faced")
    weekly_tally = tally_pbp(pbp, [metric, faced_metric]).regroup(TEAM_WEEK_KEY)
    history = weekly_tally.mixes().withColumnsRenamed(
        {"team": "subject", "week": "played_in"}
    )

    # Join each side's team to the first metric and its opponent to the second, giving one row per week played.
    unpivot_expr = "stack(2, 'home', home_team, away_team, 'away', away_team, home_team) AS (side, team, opp)"
    sides = schedules.selectExpr("game_id", "season AS seas", "week", unpivot_expr)
    lookup_keys = sides.selectExpr(
        "*", "posexplode(array(team, opp)) AS (metric, subject)"
    )
    prior_weeks = lookup_keys.join(history, ["subject", "seas", "metric"]).filter(
        "played_in < week"
    )

    def sum_by_role(plays: Column, suffix: str) -> list[Column]:
        return [
            F.sum(when(col("metric") == index, plays).otherwise(0)).alias(
                f"{role}_{suffix}"
            )
            for index, role in enumerate(("off", "def"))
        ]

    category_structs = [
        struct(lit(label).alias("category"), *sum_by_role(count, "plays"))
        for label, count in zip(metric.labels, _slot_counts(weekly_tally))
    ]
    return (
        prior_weeks.groupBy("game_id", "side", "team", "opp")
        .agg(
            array(*category_structs).alias("categories"),
            *sum_by_role(col("total"), "total"),
        )
        .select("*", inline("categories"))
        .filter("off_plays + def_plays > 0")
        .withColumns(
            {
                f"{role}_share": try_divide(f"{role}_plays", f"{role}_total")
                for role in ("off", "def")
            }
        )
        .select(
            "game_id",
            "side",
            "category",
            "team",
            "opp",
            "off_plays",
            "off_share",
            "def_plays",
            "def_share",
        )
    )


def weekly_event_shares(
    events: DataFrame, entity_col: str, time_col: str, category: str
) -> DataFrame:
    """Count events by entity, calendar week (starting Monday) and category, with each category's ``rate``."""
    valid_events = events.dropna(subset=[entity_col, time_col]).filter(
        is_present(category)
    )
    labelled = valid_events.select(
        entity_col,
        week_start(col(time_col)).alias("week_start"),
        col(category).alias("category"),
    )
    return category_shares(
        labelled, [entity_col, "week_start"], "category", count_name="event_count"
    )


def rolling_shares(
    spark: SparkSession, data_dir: str, metric: Metric = SHELL_COVERAGES, span: int = 4
) -> DataFrame:
    """Report each team's rolling shares. Defaults to defensive coverages over a four-week window."""
    (weekly_tally,) = Sources.read(spark, data_dir, [metric]).tallies(by=TEAM_WEEK_KEY)
    return compute_rolling_shares(weekly_tally, span).drop("metric_type")


def weekly_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's mix shift in every stored metric since it last played, to detect game plan changes."""
    return union_all(
        compute_mix_shifts(tally)
        for tally in Sources.read(spark, data_dir).tallies(by=TEAM_WEEK_KEY)
    )


def team_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main shares in wide format, one row per team and week, for export and modelling."""
    return build_weekly_profiles(read_table(spark, data_dir, "pbp"))


def matchup_preview(
    spark: SparkSession, data_dir: str, metric: Metric = AIR_YARDS
) -> DataFrame:
    """Compare each offence's pre-game, season-to-date mix with the mix its opponent faced. Defaults to pass depth."""
    return build_matchup_previews(
        *read_tables(spark, data_dir, "pbp", "schedules"), metric
    )


def event_weekly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's weekly shares by event type, applying the share operator to non-football data."""
    return weekly_event_shares(
        read_table(spark, data_dir, "events"), "user_id", "ts", "event_type"
    )
