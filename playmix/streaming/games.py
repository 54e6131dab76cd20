"""Play-level streams: running game totals, and charted plays joined to the play log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, shiftright

from playmix.functions.cleaning import hours_between
from playmix.operators.joins import join_null_safe
from playmix.plans.plays import PLAY_KEY, offense_plays, with_standard_team_codes
from playmix.session import LARGE_STATE_CONF, set_conf_defaults
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.tables import stream_table
from playmix.streaming.batches import BatchTable, IndexedHistory, run_batches
from playmix.workspace import new_scratch_path, write_table

# Each state row covers 2 ** 10 consecutive play ids, which bounds its size but fits a team's plays in any real game.
BLOCK_BITS = 10
BLOCK_KEY = ["seas", "week", "game_id", "team", "block"]
BLOCK_TOTALS_SCHEMA = """
    seas INT, week INT, game_id BIGINT, team STRING, block BIGINT, plays BIGINT, dropbacks BIGINT, yards BIGINT
"""

JOIN_WINDOW_HOURS = 7 * 24
PAIRS_SCHEMA = "gid BIGINT, pid BIGINT, off STRING, def STRING, type STRING, type_y STRING, dwn INT, ytg INT"


def run_game_totals_stream(
    pbp: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain play, dropback and yard totals per game and team in ``folder/totals``, and return them.

    The state is the set of plays seen, so duplicates are ignored however late they arrive. Unlike ``dropDuplicates``,
    sets are partially aggregated before the shuffle and need one state row per game and team instead of one per play.
    """
    set_conf_defaults(pbp.sparkSession, LARGE_STATE_CONF)
    totals_table = PartitionedTable(
        pbp.sparkSession, f"{folder}/totals", BLOCK_TOTALS_SCHEMA, ("seas", "week")
    )
    play_struct = expr(
        "struct(play_id, pass = 1 AS dropback, coalesce(yards_gained, 0) AS yards)"
    )
    plays_df = offense_plays(pbp).withColumn("block", shiftright("play_id", BLOCK_BITS))
    totals_df = (
        plays_df.groupBy(*BLOCK_KEY)
        .agg(collect_set(play_struct).alias("seen"))
        .selectExpr(
            *BLOCK_KEY,
            "bigint(size(seen)) AS plays",
            "bigint(size(array_remove(seen.dropback, false))) AS dropbacks",
            "aggregate(seen.yards, 0L, (total, yards) -> total + yards) AS yards",
        )
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        totals_table.upsert(write_table(updates_df, f"{folder}/last_batch"), BLOCK_KEY)

    run_batches(totals_df, upsert_batch, folder, every, output_mode="update")
    return (
        totals_table.read()
        .groupBy("game_id", "team")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("dropbacks").alias("dropbacks"),
            (F.sum("dropbacks") / F.sum("plays")).alias("pass_rate"),
            F.sum("yards").alias("yards"),
        )
    )


def run_chart_play_join_stream(
    charts: DataFrame, plays: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Join charted plays to the play log, append the matches to ``folder/pairs``, and return all matches.

    Rows match only if their event times are within ``JOIN_WINDOW_HOURS`` of each other. A match is emitted by the
    batch in which its second row arrives, even if files arrive out of order.
    """
    spark = charts.sparkSession
    history = IndexedHistory(spark, f"{folder}/seen", ["gid"])
    pairs_table = BatchTable(spark, f"{folder}/pairs")
    charted_df = with_standard_team_codes(charts).select(
        *PLAY_KEY, "off", "def", "type", "charted_at"
    )
    play_log_df = plays.selectExpr(
        *PLAY_KEY, "type AS type_y", "dwn", "ytg", "loaded_at"
    )

    def join_within_window(chart_rows: DataFrame, log_rows: DataFrame) -> DataFrame:
        left_df = chart_rows.filter("charted_at IS NOT NULL").select(
            *charted_df.columns
        )
        right_df = log_rows.filter("loaded_at IS NOT NULL").select(*play_log_df.columns)
        within_window = (
            F.abs(hours_between("loaded_at", "charted_at")) <= JOIN_WINDOW_HOURS
        )
        return (
            join_null_safe(left_df, right_df, PLAY_KEY)
            .filter(within_window)
            .drop("charted_at", "loaded_at")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history.append(batch_df, batch_id)
        previous_df = history.before(batch_id, new_df)
        pairs_table.append(
            join_within_window(new_df, new_df.unionByName(previous_df)).unionByName(
                join_within_window(previous_df, new_df)
            ),
            batch_id,
        )

    run_batches(
        charted_df.unionByName(play_log_df, allowMissingColumns=True),
        process_batch,
        folder,
        every,
    )
    return pairs_table.read(PAIRS_SCHEMA)


def stream_game_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cumulative run and pass totals per game and team, ignoring duplicate plays."""
    folder = output_dir or new_scratch_path(spark, "game-totals")
    return run_game_totals_stream(stream_table(spark, data_dir, "pbp"), folder, every)


def stream_charts_plays_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich the stream of charted plays with down and distance from the play log stream."""
    charts, plays = (
        stream_table(spark, data_dir, name) for name in ("charts", "plays")
    )
    return run_chart_play_join_stream(
        charts, plays, output_dir or new_scratch_path(spark, "pair-stream"), every
    )
