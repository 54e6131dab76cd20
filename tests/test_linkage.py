"""Tests for record linkage: hand-computed game links, and play alignment checked against brute force."""

import itertools
import random
from datetime import timedelta

from playmix.plans import linkage
from tests.helpers import KICKOFF, values, write_tables


def test_game_is_linked_only_when_match_is_one_to_one(spark, tmp_path):
    matchups_by_gid = {
        1: [
            ("NYG", "CLV"),
            ("CLE", "NYG"),
            ("A", "B"),
            ("", "A"),
            ("", "A"),
            ("", "A"),
        ],
        2: [("B", "C"), ("B", "A")],
        3: [("A", "B")],
        4: [("OTH", "OTH")],
        5: [("A", None)],
        7: [("NYG", "CLE")],
    }
    scheduled_games = [("NYG", "CLE"), ("B", "A"), ("OTH", "OTH"), ("OTH", "OTH")]
    data_dir = write_tables(
        tmp_path,
        plays=[
            {"gid": gid, "off": offense, "def": defense}
            for gid, matchups in matchups_by_gid.items()
            for offense, defense in matchups
        ],
        games=[{}] * 6 + [{"gid": 1}, {"gid": 1, "week": 2}],
        schedules=[
            {"home_team": home, "away_team": away} for home, away in scheduled_games
        ],
    )
    links = linkage.link_source_games(spark, data_dir)
    assert values(links, *links.columns) == [
        (1, "CLE", "NYG", 1, "linked", 1),
        (2, "A", "B", 1, "ambiguous", None),
        (3, "A", "B", 1, "ambiguous", None),
        (4, "OTH", "OTH", 2, "ambiguous", None),
        (5, None, None, 0, "unmatched", None),
        (6, None, None, 0, "unmatched", None),
        (7, "CLE", "NYG", 0, "unmatched", None),
    ]


def best_pairing(
    logged_downs: dict[int, list], pbp_downs: dict[int, int | None]
) -> dict[int, int]:
    for size in reversed(range(min(len(logged_downs), len(pbp_downs)) + 1)):
        candidates = itertools.product(
            itertools.combinations(logged_downs, size),
            itertools.combinations(pbp_downs, size),
        )
        pairings = (list(zip(pids, play_ids)) for pids, play_ids in candidates)
        if valid_pairings := [
            pairs
            for pairs in pairings
            if all(pbp_downs[play_id] in logged_downs[pid] for pid, play_id in pairs)
        ]:
            return dict(min(valid_pairings))
    return {}


def test_play_alignment_prefers_longest_then_earliest_pairing(spark, tmp_path):
    rng = random.Random(1)
    down_values = [1, 2, 3, None]
    plays, pbp, expected = [], [], []
    for game_id in range(1, 150):
        logged_downs = {
            pid: rng.choices(down_values, k=rng.randint(1, 2))
            for pid in range(rng.randint(1, 7))
        }
        pbp_downs = {
            10 * play_index: rng.choice(down_values)
            for play_index in range(rng.randint(0, 7))
        }
        game_columns = {"gid": game_id, "off": "CLV", "def": "MIN"}
        plays += [
            game_columns | {"pid": pid, "dwn": down}
            for pid in [*logged_downs, None]
            for down in logged_downs.get(pid, [1])
        ]
        for play_id, down in list(pbp_downs.items()) * 2:
            epa = play_id or float("nan")
            pbp.append(
                {
                    "game_id": game_id,
                    "play_id": play_id,
                    "posteam": "CLE",
                    "down": down,
                    "epa": epa,
                }
            )
        pairing = best_pairing(logged_downs, pbp_downs)
        expected += [
            (game_id, pid, game_id, pairing.get(pid), pairing.get(pid) or None)
            for pid in logged_downs
        ]
    games = [{"week": game_id, "home_team": "CLE"} for game_id in range(1, 150)]
    data_dir = write_tables(
        tmp_path, plays=plays, pbp=pbp, games=games, schedules=games
    )
    assert (
        values(
            linkage.link_source_plays(spark, data_dir),
            "gid",
            "pid",
            "game_id",
            "play_id",
            "epa",
        )
        == expected
    )


def test_scheme_outcomes_aggregate_linked_plays_using_latest_chart(spark, tmp_path):
    rushes = [
        {"type": "RUSH", "concept": concept}
        for concept in ("Power", "Trap", "Power", "Power")
    ]
    data_dir = write_tables(
        tmp_path,
        charts=[
            *rushes,
            rushes[0] | {"pid": 2, "charted_at": KICKOFF + timedelta(days=1)},
        ],
        plays=[{"off": "NYG", "def": "MIN", "dwn": down} for down in (1, 2, 3, 4)],
        pbp=[
            {"epa": 1.5, "yards_gained": 9},
            {"down": 2, "epa": -0.5, "yards_gained": 0},
            {"down": 4, "epa": None},
        ],
        games=[{}],
        schedules=[{}],
    )
    concepts = (
        linkage.scheme_outcomes(spark, data_dir)
        .filter("metric_type = 'Run Concepts'")
        .drop("metric_type")
    )
    assert concepts.collect() == [(2024, "NYG", "Power", 2, 0.5, 0.5, 4.5)]
