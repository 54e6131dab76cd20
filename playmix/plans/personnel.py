"""Weekly shares of personnel groupings and defensive fronts, from the participation feed."""

from pyspark.sql import DataFrame, SparkSession

from playmix.operators.classify import DEFENSE, Metric
from playmix.operators.shares import weekly_shares
from playmix.operators.tally import Tally, assign_slots
from playmix.plans.ingest import with_flattened_names
from playmix.plans.metrics import GAME_SIDE, aggregate_games_by_week
from playmix.plans.plays import filter_charts_with_both_teams, with_standard_team_codes
from playmix.sources.feeds import GAMES, PARTICIPATION, read_feed, read_pages
from playmix.workspace import materialize

# Groupings are labelled by their (backs, tight ends) counts, and fronts by their (linemen, linebackers) counts.
GROUPINGS = [(1, 0), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
FRONTS = [(2, 4), (3, 3), (3, 4), (4, 2), (4, 3)]

PERSONNEL = Metric(
    "Personnel",
    keep="offense_backs IS NOT NULL AND offense_ends IS NOT NULL",
    rules={
        f"{backs}{ends}": f"offense_backs = {backs} AND offense_ends = {ends}"
        for backs, ends in GROUPINGS
    },
    default="Other",
)
DEFENSIVE_FRONT = Metric(
    "Defensive Front",
    keep="defense_front_linemen IS NOT NULL AND defense_front_backers IS NOT NULL",
    rules={
        f"{linemen}-{backers}": f"defense_front_linemen = {linemen} AND defense_front_backers = {backers}"
        for linemen, backers in FRONTS
    },
    default="Other",
    side=DEFENSE,
)


def participation_shares(participation: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ``PERSONNEL`` and ``DEFENSIVE_FRONT`` shares. Duplicates are counted, as in the charted metrics."""
    metrics = [PERSONNEL, DEFENSIVE_FRONT]
    plays = with_standard_team_codes(
        participation.withColumnsRenamed({"offense_team": "off", "defense_team": "def"})
    )
    per_game = Tally.of(
        assign_slots(filter_charts_with_both_teams(plays), metrics, GAME_SIDE),
        metrics,
        GAME_SIDE,
    )
    return weekly_shares(
        aggregate_games_by_week(per_game, games).transform(materialize, "participation")
    )


def personnel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's weekly personnel and defensive front shares, in the schema of the stored metrics."""
    pages = read_pages(spark, data_dir)
    return participation_shares(
        with_flattened_names(read_feed(pages, PARTICIPATION)), read_feed(pages, GAMES)
    )
