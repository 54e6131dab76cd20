"""Tests for the prediction models: held-out accuracy, no label leakage, and a score for every edge-case row."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from playmix.plans.models import coverage, forecasts, pass_calls, pressure
from playmix.plans.plays_sql import OFFENSE_PLAYS, SCRIMMAGE_PLAYS, standard_code
from playmix.sources.tables import read_table
from tests.helpers import assert_same_rows, frame, run_sql, values, write_tables

LATEST_PASSES = """
FROM charts JOIN (SELECT gid, max(seas) AS seas FROM games GROUP BY gid) USING (gid)
WHERE type = 'PASS' AND seas {} (SELECT max(seas) FROM games)
"""


def scalar(data_dir: str, sql: str):
    return run_sql(data_dir, sql)[0][0].as_py()


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir"])
def test_pass_call_model_beats_base_rate_on_held_out_season(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = pass_calls.pass_call_model(spark, data_dir).toPandas()
    base_rate = scalar(
        data_dir,
        f"SELECT avg(pass) FROM ({SCRIMMAGE_PLAYS}) WHERE seas < (SELECT max(season) FROM pbp)",
    )
    assert log_loss(scored.is_pass, scored.p_pass) <= 0.93 * log_loss(
        scored.is_pass, base_rate
    )


def test_edge_case_plays_are_scored_once_and_reloaded_model_matches(
    spark, hostile_dir, tmp_path
):
    scored = pass_calls.pass_call_model(spark, hostile_dir, str(tmp_path))
    sql = f"""
        SELECT DISTINCT game_id, play_id, off AS team, (pass = 1)::INT AS is_pass
        FROM ({SCRIMMAGE_PLAYS}) WHERE seas = 2024
    """
    assert_same_rows(scored.drop("p_pass"), run_sql(hostile_dir, sql))
    assert all(0 < probability < 1 for (probability,) in values(scored, "p_pass"))
    snaps = pass_calls.snap_situations(
        read_table(spark, hostile_dir, "pbp").where("season = 2024")
    )
    columns = ["game_id", "play_id", "p_pass"]
    assert_same_rows(
        pass_calls.PassCallModel.load(spark, str(tmp_path))
        .score(snaps)
        .select(columns),
        scored.select(columns),
    )


def test_held_out_labels_do_not_leak_into_pass_call_predictions(spark, tmp_path):
    training_plays = [
        {"season": 2023, "down": down, "pass": int(down > 2), "rush": int(down <= 2)}
        for down in (1, 2, 3, 4)
    ] * 5

    def predict_with_label(is_pass: int):
        held_out_plays = [
            {"down": down, "pass": is_pass, "rush": 1 - is_pass} for down in (1, 3)
        ]
        data_dir = write_tables(
            tmp_path / str(is_pass), pbp=training_plays + held_out_plays
        )
        return pass_calls.pass_call_model(spark, data_dir).drop("is_pass")

    assert_same_rows(predict_with_label(0), predict_with_label(1))


@pytest.mark.parametrize(
    "history", [[], [{"season": 2023}]], ids=["no history", "only passes"]
)
def test_pass_call_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, history
):
    (row,) = pass_calls.pass_call_model(
        spark, write_tables(tmp_path, pbp=[*history, {"posteam": None}])
    ).collect()
    assert 0.5 <= row.p_pass < 1


@pytest.mark.parametrize("tables", ["hostile_dir", "small_dir"])
def test_expected_pressures_are_calibrated_by_rusher_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT {standard_code("off")} AS team, CASE WHEN pru < 3 THEN 3 WHEN pru > 7 THEN 7 ELSE pru END AS rushers,
               count(*) AS plays, count(*) FILTER (qbp = 1) AS pressures
        FROM charts WHERE type = 'PASS' AND off IS NOT NULL GROUP BY ALL
    """
    result = pressure.pressure_over_expected(spark, data_dir)
    assert_same_rows(result.drop("expected_pressures"), run_sql(data_dir, sql))
    assert result.where(
        "NOT expected_pressures BETWEEN 0 AND plays OR expected_pressures IS NULL"
    ).isEmpty()
    calibration_errors = result.groupBy("rushers").agg(
        expr("abs(sum(expected_pressures - pressures)) / sum(plays) AS gap")
    )
    assert max(values(calibration_errors, "gap")) < (0.03,)


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir"])
def test_coverage_model_beats_majority_class_on_held_out_season(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labeled = (
        coverage.coverage_fill_model(spark, data_dir)
        .where(col("shell").isin(coverage.SHELLS))
        .toPandas()
    )
    majority_shell = scalar(data_dir, f"SELECT mode(shell) {LATEST_PASSES.format('<')}")
    assert (labeled.predicted_shell == labeled.shell).mean() >= (
        labeled.shell == majority_shell
    ).mean() + 0.05


def test_edge_case_passes_get_valid_shell_without_label_leakage(
    spark, hostile_dir, tmp_path
):
    predictions = coverage.coverage_fill_model(spark, hostile_dir, str(tmp_path))
    assert_same_rows(
        predictions.drop("predicted_shell"),
        run_sql(hostile_dir, f"SELECT gid, pid, shell {LATEST_PASSES.format('=')}"),
    )
    assert {shell for (shell,) in values(predictions, "predicted_shell")} <= set(
        coverage.SHELLS
    )
    unlabeled = spark.createDataFrame(
        run_sql(
            hostile_dir, f"SELECT * REPLACE ('' AS shell) {LATEST_PASSES.format('=')}"
        )
    )
    unlabeled_predictions = coverage.CoverageModel.load(spark, str(tmp_path)).predict(
        unlabeled
    )
    assert_same_rows(
        unlabeled_predictions.select("gid", "pid", "predicted_shell"),
        predictions.drop("shell"),
    )


def test_coverage_model_handles_no_prior_season(spark, tmp_path):
    (row,) = coverage.coverage_fill_model(
        spark, write_tables(tmp_path, charts=[{"def": None}], games=[{}])
    ).collect()
    assert row.predicted_shell in coverage.SHELLS


def test_forecasts_beat_base_rate_of_prior_seasons(spark, small_dir):
    result = forecasts.weekly_share_forecast(spark, small_dir).toPandas()
    base_rate = scalar(
        small_dir,
        f"SELECT avg(pass) FROM ({OFFENSE_PLAYS}) WHERE seas < (SELECT max(season) FROM pbp)",
    )
    assert (result.forecast_rate - result.actual_rate).abs().mean() <= 0.9 * (
        base_rate - result.actual_rate
    ).abs().mean()


def test_every_edge_case_team_week_gets_a_forecast(spark, hostile_dir):
    result = forecasts.weekly_share_forecast(spark, hostile_dir)
    sql = f"""
        SELECT seas, week, team, count(*) AS plays, avg((pass = 1)::INT) AS actual_rate
        FROM ({OFFENSE_PLAYS}) WHERE seas = 2024 GROUP BY ALL
    """
    assert_same_rows(result.drop("forecast_rate"), run_sql(hostile_dir, sql))
    assert all(0 <= rate <= 1 for (rate,) in values(result, "forecast_rate"))


def test_forecast_uses_only_prior_weeks(spark):
    def run_forecast(seed: int):
        calls = [
            (week, random.Random(play_index + (seed if week >= 3 else 0)).randint(0, 1))
            for week in range(1, 6)
            for play_index in range(9)
        ]
        pbp = frame(
            spark,
            "pbp",
            [
                {"week": week, "pass": is_pass, "rush": 1 - is_pass}
                for week, is_pass in calls
            ],
        )
        return values(forecasts.forecast_pass_rates(pbp, 2024), "week", "forecast_rate")

    baseline = run_forecast(100)
    perturbed = run_forecast(200)
    assert baseline[0] == (1, 0.5)
    assert baseline[:3] == perturbed[:3] and baseline[3] != perturbed[3]
