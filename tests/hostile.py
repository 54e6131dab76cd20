"""Generate small random tables that satisfy only the constraints the real tables guarantee. All values are synthetic.

Teams, games and weeks have low cardinality, so edge cases are common: nulls and blanks in any column, duplicate
rows and keys, multiple opponents in a week, a team playing itself, and boundary values for every rule.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from playmix import catalog
from tests.helpers import KICKOFF, write_tables

NAN = float("nan")
TEAMS = ["NYG", "NYG", "CLE", "BAL", "OTH", "OTH", "nyg", "Ñ/É", ""]
PROVIDER_TEAMS = [*TEAMS, "CLV", "BLT", "ARZ", "HST", "clv"]
SEASONS = [2021, 2023, 2024, 2024]
WEEKS = [0, 1, 2, 3, 6, 18, 19]
FLAGS = [0, 0, 0, 1, 1, 1, 2, -1]
PLAY_TYPES = ["PASS", "PASS", "PASS", "RUSH", "RUSH", "PUNT", "pass", ""]
TIMES = [
    "0.9",
    "1",
    "1.5",
    "1.55",
    "2",
    " 2.5 ",
    "+3",
    "4",
    "10.2",
    "-1",
    "",
    "NaN",
    "2,4",
    "3s",
    ".5",
    "2.",
    "1e1",
    "2\n",
]
NOTES = [
    "",
    " ",
    "NA",
    'a "quoted", word',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#1",
    " é😀 ",
    '""',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def row(self, **choices: list) -> dict:
        """Build a row by picking a random value from each column's choices."""
        return {
            name.rstrip("_"): self.random.choice(options)
            for name, options in choices.items()
        }

    def sparse_row(self, **choices: list) -> dict:
        """Build a random row with some values replaced by null."""
        return {
            name: None if self.random.random() < 0.06 else value
            for name, value in self.row(**choices).items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def pbp(self) -> list[dict]:
        load_times = [
            KICKOFF + timedelta(hours=48, microseconds=offset)
            for offset in (-(10**9), 0, 0, 0, 1)
        ]
        rows = [
            {"game_id": game, "play_id": play * self.random.choice([1, 1, 1, 100_003])}
            | self.row(season=SEASONS, week=WEEKS, loaded_at=load_times)
            | self.sparse_row(
                posteam=TEAMS,
                defteam=TEAMS,
                qtr=[1, 2, 3, 4, 5],
                drive=[1, 2],
                down=[1, 1, 2, 2, 3, 4, 5],
                ydstogo=[0, 1, 3, 4, 6, 7, 8, 9, 10, 11, 20, 25],
                yardline_100=[1, 20, 21, 40, 41, 60, 61, 80, 81],
                pass_=FLAGS,
                rush=FLAGS,
                no_huddle=FLAGS,
                air_yards=[-2, 0, 0.5, 1, 5, 5.5, 6, 10, 11, 15, 16, 20, 20.5, 21, NAN],
                run_location=["left", "right", "middle", "Left", ""],
                run_gap=["end", "tackle", "guard", ""],
                yards_gained=[-14, -1, 0, 1, 3, 4, 8, 9, 12, 13, 19, 20],
                sack=[0, 0, 0, 1],
                interception=[0, 0, 0, 1],
                complete_pass=FLAGS,
                incomplete_pass=FLAGS,
                qb_scramble=FLAGS,
                epa=[-1.25, -0.1, 0, 0.3, 0.3, 2.5, 2.5, NAN],
                wp=[0, 0.19, 0.2, 0.4, 0.6, 0.8, 1.2, NAN],
            )
            for game in range(20)
            for play in range(-70, 180)
        ]
        return self.with_copies(rows)

    def provider_play(self) -> dict:
        return self.row(gid=range(30)) | self.sparse_row(
            pid=range(40), off=PROVIDER_TEAMS, def_=PROVIDER_TEAMS, type=PLAY_TYPES
        )

    def chart(self) -> dict:
        return self.provider_play() | self.sparse_row(
            concept=[*catalog.CONCEPT_CODES, "Kneel", "power", " ", ""],
            shell=[*catalog.SHELL_CODES, "03", "5", "2m", ""],
            rte=[*catalog.ROUTE_CODES, "13 - Fade", "9 – Go", ""],
            ttp=TIMES,
            ttpr=TIMES,
            pap=FLAGS,
            qbp=FLAGS,
            pru=[-1, 0, 3, 4, 5, 6, 7, 11, 12],
            box=[-1, 0, 5, 6, 7, 8, 9, 11, 12],
            qb_pos=["U", "S", "P", "s", " ", ""],
        )

    def logged_play(self) -> dict:
        return self.provider_play() | self.sparse_row(
            qtr=[1, 4], dwn=[1, 2, 3], ytg=[1, 10], note=NOTES
        )

    def game(self) -> dict:
        return self.row(gid=range(3, 33)) | self.sparse_row(seas=SEASONS, week=WEEKS)

    def delivered(self, row_factory, timestamp_column: str, count: int) -> list[dict]:
        timestamps = [
            KICKOFF + timedelta(days=days, microseconds=offset)
            for days in (0, 7, 40)
            for offset in (0, 1)
        ]
        return self.with_copies(
            [
                row_factory() | self.row(**{timestamp_column: timestamps})
                for _ in range(count)
            ]
        )

    def record(self, feed: str) -> dict:
        """Generate a feed record that may have missing or unknown fields."""
        if feed == "charts":
            record = self.chart() | self.random.choice(
                [{}, {"shell": 3, "ttp": 2.5, "ttpr": 3}]
            )
        elif feed == "plays":
            record = self.logged_play()
        elif feed == "games":
            record = self.game()
        elif feed == "participation":
            front = self.sparse_row(linemen=[3, 4], backers=[2, "many"])
            sides = {
                "offense": [self.sparse_row(team=TEAMS, backs=[1], ends=[2, 4]), {}],
                "defense": [self.sparse_row(team=PROVIDER_TEAMS, front=[front]), 7],
            }
            record = self.sparse_row(gid=range(30), pid=[2, 3], **sides)
        else:
            draft = self.sparse_row(
                year=[2020, 2**40], pick=[{"round": 1, "number": 9}, [1, 9]]
            )
            record = self.sparse_row(
                player_id=[1, 2**40],
                name=[{"first": "Zoë", "last": ""}],
                team=TEAMS,
                draft=[draft],
            )
        extra_fields = self.random.choice(
            [{}, {}, {}, {"motion": True}, {"Gid": {"a": {"b": {"c": {"d": [1]}}}}}]
        )
        return {
            name: value
            for name, value in (record | extra_fields).items()
            if self.random.random() > 0.04
        }

    def feed_pages(self) -> list[dict]:
        edge_case_bodies = [
            "[]",
            "[ ]\n",
            '[{"gid": 1}',
            '{"gid": 1}',
            "[1]",
            "[{}, null]",
            "[{}] and more",
            "",
            None,
        ]
        pages = []
        for run_id in range(12):
            run_metadata = {"run_id": run_id} | self.row(
                league=["A", "B", "C"], season=[2023, 2024, None]
            )
            for feed in (
                "charts",
                "plays",
                "participation",
                "games",
                "players",
                "Charts",
            ):
                for start in self.random.sample(
                    [0, 1000, 2000, 3000, 4000, 500, 1500, -1000], 7
                ):
                    valid_body = json.dumps(
                        [
                            self.record(feed)
                            for _ in range(self.random.choice([1, 2, 30]))
                        ]
                    )
                    page = self.row(
                        status=[200] * 18 + [503, None],
                        body=[valid_body] * 60 + edge_case_bodies,
                    )
                    season_override = (
                        {"season": None} if self.random.random() < 0.05 else {}
                    )
                    pages.append(
                        run_metadata
                        | {"feed": feed, "start": start}
                        | page
                        | season_override
                    )
        return self.with_copies(pages)

    def scheduled_game(self) -> dict:
        matchup = self.row(
            season=SEASONS,
            week=WEEKS,
            home_team=[*TEAMS, "X", "Y"],
            away_team=[*TEAMS, "Z"],
        )
        return matchup | self.row(
            home_score=[None, 0, 7, 21], away_score=[None, 0, 7, 21]
        )

    def request(self) -> dict:
        metrics = [metric.name for metric in catalog.STORED_METRICS] + [
            "air yards",
            "Air_Yards",
            "Distance to Sticks",
        ]
        return self.row(
            season=SEASONS,
            team=TEAMS,
            metric=metrics,
            week_lo=[-(2**31), 1, 1, 2, 3, 8, 13],
            week_hi=[2, 6, 7, 18, 18, 2**31 - 1],
            title=["", "", " ", None, "Ünïcode 100%"],
            show_logos=[True, False],
            show_scores=[True, False],
        )

    def event(self) -> dict:
        timestamps = [
            datetime(2023, 12, 31, 23, 59, 59),
            datetime(2024, 1, 1),
            datetime(2024, 3, 10, 2, 30),
        ]
        return self.sparse_row(
            ts=timestamps,
            user_id=[1, 2, 3],
            event_type=["view", "View", " view", "click", ""],
        )


def write_edge_case_tables(folder: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    team_attrs = {
        "team_color": ["#111111", None],
        "team_division": ["East", None],
        "team_logo_espn": ["a.png", None],
    }
    labels = [
        "21+",
        "1-5",
        "6",
        "7 ",
        "Yes",
        "Other",
        "Power",
        "Cover 3",
        "Go",
        "1st",
        "unused",
        "middle",
    ]
    return write_tables(
        folder,
        pbp=generator.pbp(),
        charts=generator.delivered(generator.chart, "charted_at", 1500),
        plays=generator.delivered(generator.logged_play, "loaded_at", 1000),
        games=generator.with_copies([generator.game() for _ in range(45)]),
        feed_pages=generator.feed_pages(),
        schedules=[generator.scheduled_game() for _ in range(60)],
        teams=[
            {"team_abbr": team} | generator.row(league="AB", **team_attrs)
            for team in ("NYG", "CLE", "Ñ/É", "", "ARI")
        ],
        palette=[
            {"category": label, "color": f"#0000{index:02}"}
            for index, label in enumerate(labels)
        ],
        view_requests=generator.with_copies([generator.request() for _ in range(250)]),
        events=generator.with_copies([generator.event() for _ in range(150)]),
    )
