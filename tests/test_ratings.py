"""Validate ratings, team similarity and style clusters against dense linear algebra reference results."""

import numpy as np
import pandas as pd
import pytest

from playmix.plans import metrics_sql, ratings, styles
from playmix.plans.plays_sql import OFFENSE_PLAYS
from tests.helpers import assert_same_rows, run_sql, values, write_tables


def test_adjusted_pass_rates_match_ridge_regression(spark, hostile_dir):
    plays = run_sql(
        hostile_dir,
        f"SELECT seas, off, def, (pass = 1)::INT AS y FROM ({OFFENSE_PLAYS}) WHERE def IS NOT NULL",
    )
    result = (
        ratings.opponent_adjusted_pass_rate(spark, hostile_dir)
        .toPandas()
        .set_index(["seas", "team"])
    )
    for season, rows in plays.to_pandas().groupby("seas"):
        rates = result.loc[season]
        assert set(rates.index) == set(rows["off"]) | set(rows["def"])
        design = np.hstack(
            [
                rows[[side]].to_numpy() == rates.index.to_numpy()
                for side in ("off", "def")
            ]
        ).astype(float)
        effects = np.linalg.solve(
            design.T @ design + 200 * np.eye(design.shape[1]),
            design.T @ (rows.y - rows.y.mean()),
        )
        assert [*rates.off_plays, *rates.def_plays] == list(design.sum(axis=0))
        assert [*rates.adj_off_rate, *rates.adj_def_rate] == pytest.approx(
            rows.y.mean() + effects, abs=1e-9
        )


def test_side_without_plays_defaults_to_season_mean(spark, tmp_path):
    data_dir = write_tables(tmp_path, pbp=[{}, {"pass": 0, "rush": 1}])
    rates = ratings.opponent_adjusted_pass_rate(spark, data_dir)
    assert values(rates, *rates.columns) == [
        (2024, "MIN", 0, 2, 0.5, 0.5),
        (2024, "NYG", 2, 0, 0.5, 0.5),
    ]


def test_strength_ratings_satisfy_their_equations(spark, hostile_dir):
    sql = """
        SELECT season, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opp,
               unnest([home_score - away_score, away_score - home_score]) AS margin
        FROM schedules WHERE home_team <> away_team AND home_score + away_score IS NOT NULL
    """
    team_games = run_sql(hostile_dir, sql).to_pandas().groupby(["season", "team"])
    actual = {
        (row.season, row.team): row
        for row in ratings.team_strength_ratings(spark, hostile_dir).collect()
    }
    assert actual.keys() == team_games.groups.keys()
    for (season, team), games in team_games:
        row, opp_ratings = actual[season, team], [
            actual[season, opp].rating - 100 for opp in games.opp
        ]
        assert (row.game_count, row.point_diff) == (len(games), games.margin.sum())
        assert row.rating - 100 == pytest.approx(
            (row.point_diff + sum(opp_ratings)) / (len(games) + 4), abs=1e-9
        )
        assert row.opp_rating - 100 == pytest.approx(np.mean(opp_ratings), abs=1e-8)


def test_similar_teams_are_nearest_neighbors(spark, hostile_dir):
    sql = f"{metrics_sql.AIR_YARDS} UNION ALL {metrics_sql.RUN_GAP} UNION ALL {metrics_sql.RUN_VS_PASS}"
    rows = run_sql(hostile_dir, sql).to_pandas().dropna(subset="team")
    rows["share"] = rows.plays / rows.groupby(
        ["seas", "team", "metric_type"]
    ).plays.transform("sum")
    profiles = rows.pivot_table(
        "share", ["seas", "team"], "category", aggfunc="sum", fill_value=0
    )
    assert profiles.shape[1] == 15
    neighbors = styles.similar_teams(spark, hostile_dir).collect()
    assert len(neighbors) == 5 * len(profiles)
    for row in neighbors:
        others = profiles.loc[row.seas].drop(row.team)
        distances = pd.Series(
            np.linalg.norm(others - profiles.loc[(row.seas, row.team)], axis=1),
            others.index,
        )
        assert row.distance == pytest.approx(distances[row.neighbor], abs=1e-12)
        assert row.distance == pytest.approx(
            sorted(distances)[row.place - 1], abs=1e-12
        )


@pytest.mark.parametrize("tables", ["hostile_dir", "small_dir"])
def test_four_style_clusters_explain_most_variance(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT seas, team, count(*) FILTER (pass = 1) / count(*) AS pass_share,
               count(*) FILTER (no_huddle = 1) / count(*) AS hurry_share,
               count(*) FILTER (air_yards >= 16) / count(*) AS deep_share,
               count(*) FILTER (run_gap = 'end') / count(*) AS edge_share
        FROM ({OFFENSE_PLAYS}) GROUP BY ALL HAVING count(*) >= 50
    """
    clustered = styles.team_style_clusters(spark, data_dir, str(tmp_path))
    assert_same_rows(clustered.drop("style"), run_sql(data_dir, sql))
    shares = clustered.toPandas().set_index("style")[list(styles.STYLE_SHARES)]
    centroids = shares.groupby("style").mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert ((shares - centroids) ** 2).to_numpy().sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2
    cluster_summary = (
        pd.read_parquet(tmp_path / "styles").set_index("style").sort_index()
    )
    assert cluster_summary["size"].sum() == len(shares)
    assert cluster_summary[centroids.columns].to_numpy() == pytest.approx(
        centroids.to_numpy()
    )


@pytest.mark.parametrize("teams", [0, 1, 3])
def test_clustering_handles_fewer_teams_than_clusters(spark, tmp_path, teams):
    pbp = [{"posteam": str(team)} for team in range(teams) for _ in range(50)] + [
        {"posteam": "few plays"}
    ]
    assert (
        values(
            styles.team_style_clusters(spark, write_tables(tmp_path, pbp=pbp)), "style"
        )
        == [(0,)] * teams
    )
