"""Impute the defensive coverage for charted passes where it is missing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    lit,
    zip_with,
)

from playmix.catalog import CHARTED_PASS, SHELL_CODES
from playmix.functions.cleaning import normalize_team_code
from playmix.operators.joins import join_null_safe
from playmix.plans.plays import PLAY_KEY
from playmix.sources.files import literal
from playmix.sources.tables import read_tables
from playmix.workspace import new_scratch_path, write_table

SHELLS = list(SHELL_CODES)
# Pseudo-count, in plays, that smooths each feature value's coverage distribution towards the overall distribution.
PRIOR_PLAYS = 20


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions: the defending team and its front."""
    front = "concat_ws(' ', least(greatest(pru, 0), 8), least(greatest(box, 0), 9), qbp <=> 1)"
    return {"defense": normalize_team_code("def"), "front": expr(front)}


@dataclass(frozen=True)
class CoverageModel:
    """Naive Bayes coverage classifier. ``evidence`` holds ``SHELLS`` counts per feature (``clue``) and ``value``."""

    evidence: DataFrame

    @classmethod
    def train(cls, passes: DataFrame, folder: str) -> "CoverageModel":
        """Train on the charted passes with a known shell in a single scan, and save the model to ``folder``."""
        features = {**_feature_columns(), "any": lit("")}
        labelled = passes.filter(col("shell").isin(SHELLS)).withColumns(features)
        grouped = labelled.unpivot("shell", list(features), "clue", "value").groupBy(
            "clue", "value"
        )
        counts = array(*(count_if(col("shell") == shell) for shell in SHELLS))
        return cls(
            write_table(
                grouped.agg(counts.alias("counts"), F.count("*").alias("total")),
                f"{folder}/evidence",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CoverageModel":
        """Load the model that ``train`` saved to ``folder``."""
        return cls(spark.read.parquet(literal(f"{folder}/evidence")))

    def predict(self, passes: DataFrame) -> DataFrame:
        """Add ``predicted_shell``. Null or unseen feature values do not affect the prediction."""
        prior = self._overall_mix()
        # Ratio of each shell's smoothed probability given the feature value to its prior probability.
        lift = zip_with(
            "counts",
            prior,
            lambda n, prior_prob: (n / prior_prob + PRIOR_PLAYS)
            / (col("total") + PRIOR_PLAYS),
        )
        posterior = coalesce(
            zip_with("odds", "lift", lambda odds, factor: odds * factor), "odds"
        )

        scored = passes.withColumn("odds", prior)
        for feature, value in _feature_columns().items():
            lifts = self.evidence.filter(col("clue") == feature).select(
                "value", lift.alias("lift")
            )
            scored = scored.withColumn("value", value).join(lifts, "value", "left")
            scored = scored.withColumn("odds", posterior).drop("value", "lift")
        prediction = element_at(
            lit(SHELLS), expr("int(array_position(odds, array_max(odds)))")
        )
        return scored.select(*passes.columns, prediction.alias("predicted_shell"))

    def _overall_mix(self) -> Column:
        overall = self.evidence.filter("clue = 'any'").first()
        counts = overall.counts if overall else [0] * len(SHELLS)
        return lit([(count + 1) / (sum(counts) + len(SHELLS)) for count in counts])


def coverage_fill_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier seasons, save the model, and predict the latest season's coverages to impute missing values."""
    charts, games = read_tables(spark, data_dir, "charts", "games")
    seasons = games.groupBy("gid").agg(F.max("seas").alias("seas"))
    latest_season = games.agg(F.max("seas")).first()[0]
    passes = join_null_safe(charts.filter(CHARTED_PASS), seasons, ["gid"])
    model = CoverageModel.train(
        passes.filter(col("seas") < latest_season),
        output_dir or new_scratch_path(spark, "coverage-model"),
    )
    return model.predict(passes.filter(col("seas") == latest_season)).select(
        *PLAY_KEY, "shell", "predicted_shell"
    )
