"""Dropback probability model based on pre-snap features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from playmix.operators.logistic import fit_logistic, log_odds, probability
from playmix.plans.plays import current_season, scrimmage_plays
from playmix.sources.files import literal
from playmix.sources.tables import read_table
from playmix.workspace import materialize, new_scratch_path, write_table

# Pre-snap state, binned into about 20,000 situations. Missing values are imputed with typical ones.
SITUATION = {
    "down": "least(greatest(down, 1), 4)",
    "distance": "least(greatest(coalesce(ydstogo, 10), 1), 20)",
    "zone": "CASE WHEN yardline_100 <= 5 THEN 0 WHEN yardline_100 <= 20 THEN 1 ELSE 2 END",
    "quarter": "least(greatest(coalesce(qtr, 2), 1), 4)",
    "outlook": "int(rint(10 * least(greatest(coalesce(wp, 0.5), 0), 1))) - 5",
    "hurry": "no_huddle <=> 1",
}
FEATURES = {
    "second_down": "down = 2",
    "third_down": "down = 3",
    "fourth_down": "down = 4",
    "distance_on_first": "IF(down = 1, distance / 10, 0)",
    "distance_later": "IF(down > 1, distance / 10, 0)",
    "very_long": "greatest(distance - 15, 0) / 10",
    "goal_line": "zone = 0",
    "red_zone": "zone = 1",
    "outlook": "outlook / 5",
    "outlook_by_quarter": "outlook * quarter / 20",
    "hurry": "hurry",
}
# Ridge (L2) penalty on a team's log-odds offset, equivalent to about 50 plays.
TEAM_RIDGE = 10


def snap_situations(pbp: DataFrame) -> DataFrame:
    """Return deduplicated scrimmage plays with both teams, the ``SITUATION`` columns and the ``is_pass`` label."""
    bin_exprs = [f"{sql} AS {name}" for name, sql in SITUATION.items()]
    plays = scrimmage_plays(pbp).selectExpr(
        "game_id", "play_id", "off", "def", "int(pass = 1) AS is_pass", *bin_exprs
    )
    return plays.distinct()


@dataclass(frozen=True)
class PassCallModel:
    """Logistic regression on situation features, with a regularized log-odds offset per offence and defence."""

    weights: dict[str, float]
    offenses: DataFrame
    defenses: DataFrame

    @classmethod
    def train(cls, snaps: DataFrame, folder: str) -> "PassCallModel":
        """Fit the model in two passes over the output of ``snap_situations`` and save it to ``folder``."""
        counts = snaps.groupBy(*SITUATION).agg(
            count("*").alias("trials"), F.sum("is_pass").alias("hits")
        )
        weights = fit_logistic(materialize(counts, "situations"), FEATURES)
        one_row = snaps.sparkSession.range(1, numPartitions=1)
        write_table(
            one_row.select(*(lit(weights[name]).alias(name) for name in weights)),
            f"{folder}/weights",
        )

        # Fit the offence offsets to the situation model's residuals in one Newton step, then the defences in another.
        predictions = snaps.withColumn("p", probability(log_odds(weights, FEATURES)))
        agg_exprs = expr("sum(is_pass - p) AS surplus"), expr(
            "sum(p * (1 - p)) AS information"
        )
        matchups = materialize(
            predictions.groupBy("off", "def").agg(*agg_exprs), "team-pairs"
        )
        offenses = write_table(_team_offsets(matchups, "off"), f"{folder}/offenses")
        residuals = matchups.join(offenses, "off").withColumn(
            "surplus", expr("surplus - information * off_offset")
        )
        return cls(
            weights,
            offenses,
            write_table(_team_offsets(residuals, "def"), f"{folder}/defenses"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PassCallModel":
        """Load the model that ``train`` saved to ``folder``."""
        tables = ("weights", "offenses", "defenses")
        weights, offenses, defenses = (
            spark.read.parquet(literal(f"{folder}/{table}")) for table in tables
        )
        return cls(weights.first().asDict(), offenses, defenses)

    def score(self, snaps: DataFrame) -> DataFrame:
        """Add ``p_pass`` to the output of ``snap_situations``. Teams not seen in training get a zero offset."""
        with_offsets = snaps.join(self.offenses, "off", "left").join(
            self.defenses, "def", "left"
        )
        logit = (
            log_odds(self.weights, FEATURES)
            + zeroifnull("off_offset")
            + zeroifnull("def_offset")
        )
        return with_offsets.select(*snaps.columns, probability(logit).alias("p_pass"))


def _team_offsets(matchups: DataFrame, side: str) -> DataFrame:
    offset = F.sum("surplus") / (F.sum("information") + TEAM_RIDGE)
    return (
        matchups.dropna(subset=side).groupBy(side).agg(offset.alias(f"{side}_offset"))
    )


def pass_call_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the dropback model on earlier seasons, save it, and score the current season's plays."""
    pbp = read_table(spark, data_dir, "pbp")
    season = current_season(pbp)
    training_snaps = materialize(
        snap_situations(pbp.filter(col("season") < season)), "snaps"
    )
    model = PassCallModel.train(
        training_snaps, output_dir or new_scratch_path(spark, "pass-call-model")
    )
    scored = model.score(snap_situations(pbp.filter(col("season") == season)))
    return scored.selectExpr("game_id", "play_id", "off AS team", "is_pass", "p_pass")
