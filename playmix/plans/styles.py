"""Similarity search and clustering of offences based on their season shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, least, lit

from playmix.catalog import AIR_YARDS, RUN_GAP, RUN_VS_PASS
from playmix.operators.neighbors import nearest_neighbors
from playmix.operators.tally import category_plays, total_plays
from playmix.plans.metrics import tally_pbp
from playmix.plans.plays import offense_plays
from playmix.sources.tables import read_table
from playmix.workspace import materialize, new_scratch_path, write_table

PROFILE_METRICS = (AIR_YARDS, RUN_GAP, RUN_VS_PASS)

STYLE_SHARES = {
    "pass_share": "pass = 1",
    "hurry_share": "no_huddle = 1",
    "deep_share": "air_yards >= 16",
    "edge_share": "run_gap = 'end'",
}
STYLE_MIN_PLAYS = 50


def build_share_profiles(pbp: DataFrame) -> DataFrame:
    """Build a feature ``vector`` of shares for each offence and season with plays in all ``PROFILE_METRICS``."""
    team_seasons = tally_pbp(
        pbp.filter("posteam IS NOT NULL"), PROFILE_METRICS, ("seas", "team")
    ).frame
    share_cols = [
        category_plays(metric, label) / total_plays(metric)
        for metric in PROFILE_METRICS
        for label in metric.labels
        if label is not None
    ]
    has_all_metrics = least(*map(total_plays, PROFILE_METRICS)) > 0
    return team_seasons.filter(has_all_metrics).select(
        "seas", "team", array(*share_cols).alias("vector")
    )


def style_shares(pbp: DataFrame) -> DataFrame:
    """Compute ``STYLE_SHARES`` for each offence and season with at least ``STYLE_MIN_PLAYS`` plays."""
    share_cols = [
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in STYLE_SHARES.items()
    ]
    team_seasons = (
        offense_plays(pbp)
        .groupBy("seas", "team")
        .agg(count("*").alias("plays"), *share_cols)
    )
    return team_seasons.filter(col("plays") >= STYLE_MIN_PLAYS).drop("plays")


def cluster_styles(shares: DataFrame, styles: int, seed: int) -> DataFrame:
    """Add a ``style`` cluster ID by fitting k-means on the unscaled ``STYLE_SHARES`` across all seasons."""
    shares = materialize(shares, "style-shares")
    # Spark's k-means fails with fewer than two distinct points.
    if len(shares.select(*STYLE_SHARES).distinct().take(2)) < 2:
        return shares.withColumn("style", lit(0))
    features = shares.withColumn("features", array_to_vector(array(*STYLE_SHARES)))
    return (
        KMeans(k=styles, seed=seed, predictionCol="style")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def summarize_styles(clustered: DataFrame) -> DataFrame:
    """Return each style cluster's mean shares and ``size`` (number of team seasons)."""
    mean_cols = [avg(name).alias(name) for name in STYLE_SHARES]
    return clustered.groupBy("style").agg(*mean_cols, count("*").alias("size"))


def similar_teams(
    spark: SparkSession, data_dir: str, neighbors: int = 5, slack: float = 0.0
) -> DataFrame:
    """Find each offence's nearest neighbours in the same season, across leagues. Exact unless ``slack`` is set."""
    profiles = build_share_profiles(read_table(spark, data_dir, "pbp")).toDF(
        "group", "id", "vector"
    )
    return nearest_neighbors(profiles, neighbors, slack).withColumnsRenamed(
        {"group": "seas", "id": "team"}
    )


def team_style_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    styles: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Cluster offences by playing style and write a summary of each cluster to the ``styles`` table."""
    clustered = cluster_styles(
        style_shares(read_table(spark, data_dir, "pbp")), styles, seed
    )
    write_table(
        summarize_styles(clustered),
        f"{output_dir or new_scratch_path(spark, 'styles')}/styles",
    )
    return clustered
