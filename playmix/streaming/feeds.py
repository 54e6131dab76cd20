"""Streaming ingestion of feed pages that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json

from playmix.operators.running import running_total
from playmix.sources.feeds import (
    PAGE_KEY,
    PAGE_COLUMNS,
    PULL_KEY,
    explode_records,
    has_valid_offset,
    select_pages_by_key,
    page_log,
    with_pull_cutoffs,
)
from playmix.sources.tables import stream_table
from playmix.streaming.batches import BatchTable, IndexedHistory, run_batches
from playmix.workspace import materialize, new_scratch_path

RELEASED_PAGES_SCHEMA = (
    "run_id BIGINT, feed STRING, start BIGINT, records BIGINT, records_so_far BIGINT"
)
OFFSETS_PER_BLOCK = 10_000_000


def run_page_stream(
    pages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Release each page once all preceding pages have arrived and are valid, and return the released pages.

    A released page's records are appended to ``folder/records`` as JSON strings, since each feed has its own schema.
    Valid pages that are waiting on an earlier page are buffered, with their bodies, in ``folder/waiting``.
    """
    spark = pages.sparkSession
    page_history = IndexedHistory(spark, f"{folder}/landed", PULL_KEY)
    page_buffer = IndexedHistory(spark, f"{folder}/waiting", PAGE_KEY)
    released_table = BatchTable(spark, f"{folder}/released")
    records_table = BatchTable(spark, f"{folder}/records")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = page_history.append(page_log(batch_df), batch_id)
        previous_df = page_history.before(batch_id, new_df)
        page_status_df = materialize(
            with_pull_cutoffs(previous_df.unionByName(new_df).distinct()), "pulls"
        )
        offset_blocks = [expr(f"start DIV {OFFSETS_PER_BLOCK}")]
        cumulative_df = running_total(
            page_status_df.filter("kept"),
            PULL_KEY,
            offset_blocks,
            [col("start")],
            col("records"),
        )
        ready_df = cumulative_df.join(
            with_pull_cutoffs(previous_df).filter("kept").select(*PAGE_KEY),
            PAGE_KEY,
            "left_anti",
        )
        ready_df = released_table.append(
            ready_df.selectExpr(*PAGE_KEY, "records", "running AS records_so_far"),
            batch_id,
        )

        pending_df = page_status_df.filter(
            has_valid_offset()
            & expr("state = 'good' AND stop_state = 'absent' AND NOT kept")
        )
        buffered_df = page_buffer.append(
            select_pages_by_key(batch_df, pending_df), batch_id
        )
        bodies_df = batch_df.select(*PAGE_COLUMNS, "body").unionByName(
            page_buffer.before(batch_id, ready_df, buffered_df.schema)
        )
        records_table.append(
            explode_records(
                select_pages_by_key(bodies_df, ready_df),
                from_json("body", "ARRAY<STRING>"),
            ),
            batch_id,
        )

    run_batches(pages, process_batch, folder, every)
    return released_table.read(RELEASED_PAGES_SCHEMA)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest feed pages as they arrive, releasing only contiguous pages so that consumers never see a gap."""
    folder = output_dir or new_scratch_path(spark, "page-stream")
    return run_page_stream(stream_table(spark, data_dir, "feed_pages"), folder, every)
