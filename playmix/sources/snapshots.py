"""CSV snapshots that round-trip losslessly and are readable by other tools.

Nulls are written as NA and empty strings as "", so the only value that does not round-trip is the string 'NA'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmix.sources.commits import Commit, OutputFolder, Seasons
from playmix.sources.files import glob, literal, validate_table_name

CSV_DIALECT = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the file size to bound the input of each read task.
ROWS_PER_FILE = 2_000_000


def write_snapshot(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    season: int | None = None,
) -> None:
    """Write ``rows`` to the snapshot ``name`` in ``folder``, overwriting the whole snapshot or a single season.

    Existing data stays in place until the write completes, and is replaced even if ``rows`` is empty. If ``season``
    is given, only that season's rows are written, and ``partition_by`` defines its subpartitions.
    """
    seasons = None
    if season is not None:
        rows = rows.filter(rows["season"] == season)
        seasons = [season]
        partition_by = list(dict.fromkeys(["season", *partition_by]))
    with OutputFolder(rows.sparkSession, folder).commit() as commit:
        stage_snapshot(commit, rows, validate_table_name(name), partition_by, seasons)


def stage_snapshot(
    commit: Commit,
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    seasons: Seasons = None,
) -> None:
    """Stage a snapshot to be published together with the other tables in ``commit``.

    Overwriting only some ``seasons`` fails if the existing partition columns differ, as mixed layouts are unreadable.
    """
    staging_path = commit.stage(table, seasons)
    if seasons is not None and _detect_partition_columns(
        commit.spark, f"{commit.root}/{table}"
    ) not in (None, list(partition_by)):
        raise ValueError(
            f"The snapshot {table} is not divided by {' and '.join(partition_by)}, so replace all of it."
        )
    rows.write.partitionBy(*partition_by).options(
        **CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(staging_path)


def read_snapshot(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a snapshot, failing on any header or value that does not match ``schema``.

    ``folder`` is the writer's output root, so an ingestion snapshot has a name such as ``snapshots/plays``.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine="true", mode="FAILFAST", enforceSchema="false"
    )
    return OutputFolder(spark, folder).read(name, reader.format("csv"))


def _detect_partition_columns(spark: SparkSession, folder: str) -> list[str] | None:
    """Infer a table's partition columns from its directory layout. Return None if it has no data files."""
    columns, pattern = [], literal(folder)
    while matches := glob(spark, f"{pattern}/{{part-*,*=*}}", at_most=1):
        column, is_partition_dir, _ = matches[0].rpartition("/")[2].partition("=")
        if not is_partition_dir:
            return columns
        columns = [*columns, column]
        pattern = f"{pattern}/*=*"
    return None
