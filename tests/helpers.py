"""Helpers for building small input tables and comparing results against SQL or each other."""

import math
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmix.sources.schemas import TABLE_SCHEMAS

KICKOFF = datetime(2024, 11, 2, 17, tzinfo=timezone.utc)

# Default column values per table, which tests can override. Unspecified columns are null.
DEFAULTS = {
    "pbp": {
        "game_id": 1,
        "season": 2024,
        "week": 1,
        "posteam": "NYG",
        "defteam": "MIN",
        "drive": 1,
        "down": 1,
        "pass": 1,
        "rush": 0,
        "epa": 0.0,
        "kickoff_at": KICKOFF,
        "loaded_at": KICKOFF,
    },
    "charts": {
        "gid": 1,
        "off": "NYG",
        "def": "MIN",
        "type": "PASS",
        "charted_at": KICKOFF,
    },
    "plays": {"gid": 1, "loaded_at": KICKOFF},
    "games": {"seas": 2024, "week": 1},
    "feed_pages": {
        "run_id": 1,
        "league": "A",
        "feed": "charts",
        "season": 2024,
        "status": 200,
        "fetched_at": KICKOFF,
    },
    "schedules": {"season": 2024, "week": 1, "home_team": "NYG", "away_team": "MIN"},
    "teams": {"team_name": "Some Team", "league": "A"},
    "view_requests": {
        "season": 2024,
        "team": "NYG",
        "metric": "Air Yards",
        "week_lo": 1,
        "week_hi": 18,
        "show_logos": True,
        "show_scores": True,
        "requested_at": KICKOFF,
    },
}
# Each table's auto-increment column as (name, start, step), used unless a test sets the value.
AUTO_INCREMENT_COLUMNS = {
    "pbp": ("play_id", 1, 1),
    "charts": ("pid", 1, 1),
    "plays": ("pid", 1, 1),
    "games": ("gid", 1, 1),
    "feed_pages": ("start", 0, 1000),
    "schedules": ("game_id", 1, 1),
    "view_requests": ("request_id", 1, 1),
    "events": ("event_id", 1, 1),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    id_column, start, step = AUTO_INCREMENT_COLUMNS.get(name, ("", 0, 0))
    records = [
        {id_column: start + step * index, **DEFAULTS.get(name, {}), **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling in default values."""
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by floating-point columns last so that rounding differences cannot misalign rows.
    names = sorted(
        actual.column_names,
        key=lambda name: (pa.types.is_floating(actual[name].type), name),
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in names])
        for table in (actual, expected)
    )
    for name in names:
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(left, right), (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def list_data_files(folder: Path) -> set[Path]:
    """Return the part files under ``folder``. Spark never reuses a name, so equal sets mean nothing was rewritten."""
    return set(folder.rglob("part-*"))


def executed_operators(df: DataFrame) -> list:
    """Run a query and return the JVM operators in its executed plan. A reused exchange appears once."""

    def walk(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            yield from walk(
                node.executedPlan()
                if class_name == "AdaptiveSparkPlanExec"
                else node.plan()
            )
            return
        yield node
        for subplans in (node.children(), node.subqueries()):
            for index in range(subplans.size()):
                yield from walk(subplans.apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: list[str]
    rows: int


def collect_exchanges(df: DataFrame) -> list[Exchange]:
    """Run a query and return its shuffle and broadcast exchanges."""
    exchanges = []
    for node in executed_operators(df):
        if metric := {
            "Exchange": "shuffleRecordsWritten",
            "BroadcastExchange": "numOutputRows",
        }.get(node.nodeName()):
            # An aggregate directly before the exchange renames its columns, so use the aggregate's input schema.
            schema_node = (
                node.child().child()
                if node.child().nodeName().endswith("Aggregate")
                else node
            )
            row_count = node.metrics().apply(metric).value()
            exchanges.append(
                Exchange(
                    node.nodeName() != "Exchange",
                    list(schema_node.schema().fieldNames()),
                    row_count,
                )
            )
    return exchanges


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the rows in all shuffle and broadcast exchanges that include ``column``."""
    return sum(
        exchange.rows
        for exchange in collect_exchanges(df)
        if column in exchange.columns
    )


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_").split(",")[0]
        for field in table.schema
    }


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
