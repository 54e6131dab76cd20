"""Compare every job that has a SQL equivalent with its reference query run in DuckDB."""

import inspect
import re

import pytest

from playmix.plans import (
    builds,
    builds_sql,
    charts,
    charts_sql,
    dashboard_audits,
    dashboard_audits_sql,
    feed_audits,
    feed_audits_sql,
    feed_changes,
    feed_changes_sql,
    freshness,
    freshness_sql,
    ingest,
    ingest_sql,
    linkage,
    linkage_sql,
    metrics,
    metrics_sql,
    personnel,
    personnel_sql,
    phases,
    phases_sql,
    plays,
    plays_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    seasons,
    seasons_sql,
    tendencies,
    tendencies_sql,
    trends,
    trends_sql,
    views,
    views_sql,
)
from playmix.plans.models import conversions, conversions_sql
from playmix.plans.steps import (
    counting,
    counting_sql,
    drawing,
    drawing_sql,
    storage,
    storage_sql,
)
from playmix.sources.schemas import TABLE_SCHEMAS
from playmix.streaming import feeds, feeds_sql, games, games_sql, shares, shares_sql
from tests.helpers import assert_same_rows, run_sql

METRICS = {
    metrics.metric_run_concepts: metrics_sql.RUN_CONCEPTS,
    metrics.metric_shell_coverages: metrics_sql.SHELL_COVERAGES,
    metrics.metric_targeted_routes: metrics_sql.TARGETED_ROUTES,
    metrics.metric_time_to_pass: metrics_sql.TIME_TO_PASS,
    metrics.metric_time_to_pressure: metrics_sql.TIME_TO_PRESSURE,
    metrics.metric_play_action: metrics_sql.PLAY_ACTION,
    metrics.metric_pressure_allowed: metrics_sql.PRESSURE_ALLOWED,
    metrics.metric_pass_rushers: metrics_sql.PASS_RUSHERS,
    metrics.metric_men_in_box: metrics_sql.MEN_IN_BOX,
    metrics.metric_qb_position: metrics_sql.QB_POSITION,
    metrics.metric_air_yards: metrics_sql.AIR_YARDS,
    metrics.metric_downs: metrics_sql.DOWNS,
    metrics.metric_yards_to_go: metrics_sql.YARDS_TO_GO,
    metrics.metric_run_gap: metrics_sql.RUN_GAP,
    metrics.metric_win_probability: metrics_sql.WIN_PROBABILITY,
    metrics.metric_yards_gained: metrics_sql.YARDS_GAINED,
    metrics.metric_field_position: metrics_sql.FIELD_POSITION,
    metrics.metric_run_vs_pass: metrics_sql.RUN_VS_PASS,
    metrics.metric_dropback_result: metrics_sql.DROPBACK_RESULT,
    metrics.metric_no_huddle: metrics_sql.NO_HUDDLE,
    metrics.metric_distance_to_sticks: metrics_sql.DISTANCE_TO_STICKS,
}

JOBS = {
    ingest.ingest_charts_feed: ingest_sql.INGESTED_CHARTS,
    ingest.ingest_plays_feed: ingest_sql.INGESTED_PLAYS,
    ingest.ingest_participation_feed: ingest_sql.INGESTED_PARTICIPATION,
    ingest.ingest_games_feed: ingest_sql.INGESTED_GAMES,
    ingest.ingest_players_feed: ingest_sql.INGESTED_PLAYERS,
    feed_audits.feed_pull_report: feed_audits_sql.PULL_REPORT,
    feed_audits.feed_schema_drift: feed_audits_sql.SCHEMA_DRIFT,
    feed_audits.feed_field_profile: feed_audits_sql.FIELD_PROFILE,
    feed_changes.feed_change_log: feed_changes_sql.CHANGE_LOG,
    freshness.chart_freshness: freshness_sql.CHART_FRESHNESS,
    phases.tendency_phases: phases_sql.SEASON_PHASES,
    ingest.csv_snapshot_reload: ingest_sql.RELOADED_PLAYS,
    builds.build_metric_store: metrics_sql.STORED_SHARES,
    builds.build_store_from_feeds: builds_sql.SHARES_FROM_FEEDS,
    plays.prepare_charted_plays: plays_sql.CHARTED_PLAYS,
    plays.snap_counts: plays_sql.SNAP_COUNTS,
    views.team_scores: views_sql.TEAM_SCORES,
    views.team_view: views_sql.TEAM_VIEW,
    views.default_team_view: views_sql.OPENING_VIEW,
    views.publish_team_views: views_sql.PUBLISHED_VIEWS,
    views.category_totals: views_sql.CATEGORY_TOTALS,
    charts.chart_legend: charts_sql.LEGEND,
    charts.chart_captions: charts_sql.CAPTIONS,
    charts.chart_footers: charts_sql.FOOTERS,
    charts.chart_table: charts_sql.SEGMENTS,
    quality.join_fanout_audit: quality_sql.FANOUT_AUDIT,
    quality.validate_charts: quality_sql.FAILED_CHECKS,
    quality.pbp_filter_funnel: quality_sql.FILTER_FUNNEL,
    quality.unmapped_codes: quality_sql.UNMAPPED_CODES,
    quality.reconcile_sources: quality_sql.SOURCE_COMPARISON,
    quality.game_load_status: quality_sql.GAME_LOAD_STATUS,
    quality.palette_gaps: quality_sql.PALETTE_GAPS,
    seasons.season_shares: seasons_sql.SEASON_SHARES,
    seasons.category_leaders: seasons_sql.CATEGORY_LEADERS,
    seasons.division_rollup: seasons_sql.DIVISION_ROLLUP,
    trends.rolling_shares: trends_sql.ROLLING_SHARES,
    trends.weekly_mix_shift: trends_sql.MIX_SHIFTS,
    seasons.season_over_season: seasons_sql.SEASON_OVER_SEASON,
    metrics.defense_faced_shares: metrics_sql.FACED_SHARES,
    trends.team_profile_wide: trends_sql.WIDE_PROFILES,
    trends.event_weekly_shares: trends_sql.EVENT_SHARES,
    tendencies.shares_by_result: tendencies_sql.PASS_RATE_BY_RESULT,
    trends.matchup_preview: trends_sql.MATCHUP_PREVIEWS,
    tendencies.situational_tendencies: tendencies_sql.PASS_RATE_BY_SITUATION,
    tendencies.routes_by_coverage: tendencies_sql.ROUTES_BY_COVERAGE,
    tendencies.epa_by_category: tendencies_sql.EFFICIENCY_BY_CATEGORY,
    tendencies.play_call_sequences: tendencies_sql.CALL_TRANSITIONS,
    feeds.stream_feed_ingest: feeds_sql.RELEASED_PAGES,
    shares.stream_pbp_metrics: metrics_sql.PBP_SHARES,
    shares.stream_charted_metrics: metrics_sql.CHARTED_SHARES,
    games.stream_game_totals: games_sql.GAME_TOTALS,
    games.stream_charts_plays_join: games_sql.CHART_PLAY_PAIRS,
    shares.stream_corrected_shares: shares_sql.CORRECTED_SHARES,
    ratings.schedule_groups: ratings_sql.SCHEDULE_GROUPS,
    conversions.series_conversion_odds: conversions_sql.CONVERSION_ODDS,
    linkage.link_source_games: linkage_sql.GAME_LINKS,
    personnel.personnel_shares: personnel_sql.PERSONNEL_SHARES,
    dashboard_audits.unanswered_requests: dashboard_audits_sql.EMPTY_CHART_REQUESTS,
    dashboard_audits.repeat_impact: dashboard_audits_sql.DUPLICATE_IMPACT,
}

STEPS = {
    storage.scan_paged_json: ingest_sql.CHART_RECORDS,
    storage.scan_page_cutoff: storage_sql.PAGES_TO_READ,
    storage.scan_games_json: ingest_sql.GAME_RECORDS,
    storage.scan_entity_json: ingest_sql.PLAYER_RECORDS,
    storage.scan_pbp: storage_sql.PBP_ROWS,
    storage.scan_schedules: storage_sql.SCHEDULE_ROWS,
    storage.scan_teams: storage_sql.TEAM_ROWS,
    storage.scan_metric: metrics_sql.AIR_YARDS,
    storage.sink_csv_snapshot: storage_sql.SCHEDULE_ROWS,
    storage.sink_per_metric: metrics_sql.STORED_SHARES,
    storage.sink_combined: metrics_sql.STORED_SHARES,
    counting.project_columns: counting_sql.RENAMED_PLAYS,
    counting.normalize_team_codes: counting_sql.STANDARD_CODES,
    counting.recode_values: counting_sql.LABELLED_RUNS,
    counting.bucket_ranges: counting_sql.LABELLED_THROWS,
    counting.classify_rules: counting_sql.LABELLED_DROPBACKS,
    counting.flag_to_label: counting_sql.LABELLED_FLAGS,
    counting.tag_metric: metrics_sql.PBP_SHARES,
    counting.filter_present: counting_sql.COUNTED_RUNS,
    counting.filter_play_type: counting_sql.CHARTED_RUNS_AND_PASSES,
    counting.filter_scrimmage: counting_sql.PBP_RUNS_AND_PASSES,
    drawing.filter_team_weeks: drawing_sql.SELECTED_ROWS,
    drawing.filter_team_games: drawing_sql.REQUESTED_GAMES,
    drawing.lookup_team: drawing_sql.REQUESTED_TEAMS,
    counting.join_charts_plays: counting_sql.CHARTS_WITH_LOG,
    counting.join_games: counting_sql.CHARTS_WITH_WEEKS,
    drawing.join_team_attributes: drawing_sql.ROWS_WITH_TEAM,
    drawing.join_scores: drawing_sql.ROWS_WITH_GAMES,
    drawing.lookup_opponent_color: drawing_sql.OPPONENT_COLORS,
    drawing.lookup_category_total: drawing_sql.ROW_TOTALS,
    drawing.lookup_category_color: drawing_sql.ROW_FILLS,
    counting.category_count: counting_sql.THROW_COUNTS,
    counting.category_share: counting_sql.POOLED_THROW_SHARES,
    drawing.category_total_rate: drawing_sql.TOTAL_RATES,
    drawing.week_extent: drawing_sql.WEEK_EXTENTS,
    drawing.distinct_categories: drawing_sql.MEAN_RANKS,
    drawing.category_avg_rate: drawing_sql.ROW_MEANS,
    drawing.stack_offsets: drawing_sql.STACK_OFFSETS,
    drawing.sort_by_avg_rate: drawing_sql.ROW_RANKS,
    drawing.sort_by_total_rate: drawing_sql.TOTAL_RANKS,
    drawing.order_fixed_levels: drawing_sql.FIXED_RANKS,
    drawing.order_by_weight: drawing_sql.WEIGHT_RANKS,
    drawing.order_categories: drawing_sql.LEGEND_RANKS,
    storage.union_pages: ingest_sql.PLAY_RECORDS,
    storage.union_metrics: metrics_sql.STORED_SHARES,
    drawing.game_result: drawing_sql.RESULTS,
    drawing.score_text: drawing_sql.SCORE_TEXTS,
    drawing.percent_label: drawing_sql.PERCENT_LABELS,
    drawing.label_size: drawing_sql.LABEL_SIZES,
    drawing.result_color: drawing_sql.RESULT_COLORS,
    drawing.view_title: drawing_sql.TITLES,
    drawing.view_captions: drawing_sql.SUBTITLES,
    storage.metric_slug: storage_sql.STORAGE_NAMES,
    storage.flatten_json: ingest_sql.PARTICIPATION_RECORDS,
}

# Reference SQL for side outputs that need input tables beyond those of the job's main result.
SIDE_OUTPUTS = {charts.chart_table: charts_sql.FOOTERS}


def parametrize_jobs(jobs: dict):
    return pytest.mark.parametrize(
        ("job", "sql"), jobs.items(), ids=[job.__name__ for job in jobs]
    )


@pytest.fixture(scope="module")
def hostile_store(spark, hostile_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    builds.build_metric_store(spark, hostile_dir, store_dir)
    return store_dir


@parametrize_jobs(METRICS | JOBS | STEPS)
def test_matches_sql_on_edge_cases_using_only_referenced_tables(
    spark, hostile_dir, hostile_store, tmp_path, job, sql
):
    for name in TABLE_SCHEMAS.keys() & re.findall(
        r"(?:FROM|JOIN)\s+(\w+)", sql + SIDE_OUTPUTS.get(job, "")
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{hostile_dir}/{name}.parquet")
    options = (
        {"store_dir": hostile_store}
        if "store_dir" in inspect.signature(job).parameters
        else {}
    )
    expected = run_sql(hostile_dir, sql)
    assert expected.num_rows
    assert_same_rows(job(spark, str(tmp_path), **options), expected)


@parametrize_jobs(METRICS | JOBS)
def test_matches_sql_on_sample_data(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, sql))
