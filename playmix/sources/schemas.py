"""Explicit table schemas. Types are never inferred, so ``shell`` stays a string even if all values are digits."""

TABLE_SCHEMAS = {
    # Public source tables.
    "pbp": """
        game_id BIGINT, play_id BIGINT, season INT, week INT, posteam STRING, defteam STRING, qtr INT, drive INT,
        down INT, ydstogo INT, yardline_100 INT, pass INT, rush INT, no_huddle INT, air_yards DOUBLE,
        run_location STRING, run_gap STRING, yards_gained INT, sack INT, interception INT, complete_pass INT,
        incomplete_pass INT, qb_scramble INT, epa DOUBLE, wp DOUBLE, kickoff_at TIMESTAMP, loaded_at TIMESTAMP
    """,
    "schedules": """
        game_id BIGINT, season INT, week INT, home_team STRING, away_team STRING, home_score INT, away_score INT,
        kickoff_at TIMESTAMP
    """,
    "teams": """
        team_abbr STRING, team_name STRING, team_color STRING, team_color2 STRING, team_color3 STRING,
        team_division STRING, team_logo_espn STRING, league STRING
    """,
    # Charting provider tables.
    "charts": """
        gid BIGINT, pid BIGINT, off STRING, def STRING, type STRING, concept STRING, shell STRING, rte STRING,
        ttp STRING, ttpr STRING, pap INT, qbp INT, pru INT, box INT, qb_pos STRING, charted_at TIMESTAMP
    """,
    "plays": """
        gid BIGINT, pid BIGINT, off STRING, def STRING, type STRING, qtr INT, dwn INT, ytg INT, note STRING,
        loaded_at TIMESTAMP
    """,
    "games": "gid BIGINT, seas INT, week INT",
    "feed_pages": """
        run_id BIGINT, league STRING, feed STRING, season INT, start BIGINT, status INT, body STRING,
        fetched_at TIMESTAMP
    """,
    # Dashboard tables.
    "palette": "category STRING, color STRING",
    "view_requests": """
        request_id BIGINT, season INT, team STRING, metric STRING, week_lo INT, week_hi INT, title STRING,
        show_logos BOOLEAN, show_scores BOOLEAN, requested_at TIMESTAMP
    """,
    # Product events; timestamps are wall-clock times without a time zone.
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}

SHARES_SCHEMA = "seas INT, team STRING, opp STRING, week INT, category STRING, plays BIGINT, rate DOUBLE, metric_type STRING"
# Sorts and merge joins compare fastest when the most selective column comes first.
SHARE_KEY = ["team", "opp", "seas", "week", "metric_type", "category"]
