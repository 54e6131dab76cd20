"""Expected pressure model based on the defensive look, independent of the blocking team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playmix.catalog import CHARTED_PASS, QB_POSITION_CODES, SHELL_CODES
from playmix.functions.cleaning import normalize_team_code
from playmix.operators.logistic import fit_logistic, log_odds, probability
from playmix.sources.tables import read_table
from playmix.workspace import materialize

# Four rushers is the reference level. One-hot encoding the other counts keeps the model calibrated for each.
FEATURES = {
    **{f"rushers_{count}": f"rushers <=> {count}" for count in (3, 5, 6, 7)},
    "rushers_unknown": "rushers IS NULL",
    "box": "box - 6",
    "play_action": "play_action",
    **{f"position_{code}": f"qb_pos <=> '{code}'" for code in QB_POSITION_CODES},
    **{f"shell_{code}": f"shell <=> '{code}'" for code in SHELL_CODES},
}


def compute_expected_pressure(charts: DataFrame) -> DataFrame:
    """Return actual and expected pressures per offence and rusher count, using a team-agnostic model."""
    # Clamp counts and set unknown codes to null, which leaves fewer than 2,000 distinct looks.
    look_cols = {
        "rushers": expr("IF(pru IS NOT NULL, least(greatest(pru, 3), 7), NULL)"),
        "box": expr("least(greatest(coalesce(box, 6), 5), 8)"),
        "play_action": expr("pap <=> 1"),
        "qb_pos": when(col("qb_pos").isin(*QB_POSITION_CODES), col("qb_pos")),
        "shell": when(col("shell").isin(*SHELL_CODES), col("shell")),
    }
    passes = (
        charts.filter(CHARTED_PASS).filter("off IS NOT NULL").withColumns(look_cols)
    )
    counts = passes.groupBy(*look_cols).agg(
        F.count("*").alias("trials"), expr("count_if(qbp = 1) AS hits")
    )
    weights = fit_logistic(materialize(counts, "looks"), FEATURES)
    return passes.groupBy(normalize_team_code("off").alias("team"), "rushers").agg(
        F.count("*").alias("plays"),
        expr("count_if(qbp = 1) AS pressures"),
        F.sum(probability(log_odds(weights, FEATURES))).alias("expected_pressures"),
    )


def pressure_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pressures each offence allowed with the number expected for the looks it faced."""
    return compute_expected_pressure(read_table(spark, data_dir, "charts"))
