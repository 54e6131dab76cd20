"""Readers for the input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmix.session import SKEW_JOIN_CONF, WIDE_ROW_CONF, set_conf_defaults
from playmix.sources.files import literal
from playmix.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _prepare_session(spark, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{literal(data_dir)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.read.schema(schema).parquet().limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    _prepare_session(spark, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Effectively disable the age limit: files copied in with their original modification time must still be read.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, and this glob matches either a single file or a directory.
    return reader.parquet(f"{literal(data_dir)}/{{{name}.parquet}}")


def _prepare_session(spark: SparkSession, name: str) -> None:
    set_conf_defaults(
        spark,
        SKEW_JOIN_CONF | WIDE_ROW_CONF if name == "feed_pages" else SKEW_JOIN_CONF,
    )
