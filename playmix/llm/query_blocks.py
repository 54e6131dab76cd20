"""Run queries against every segment of an index without shuffling their cross product.

The queries are written once to shared storage, one file per block. Each task loads a segment and reads the blocks
sequentially, so it holds only one segment and one block in memory regardless of how many there are.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from playmix.llm.task_files import open_file, publish
from playmix.llm.tasks import CogroupFunction
from playmix.sources.files import create_empty_folder
from playmix.sources.tables import empty_dataframe
from playmix.workspace import new_scratch_path


def map_index_segments(
    index: DataFrame,
    n_segments: int,
    queries: DataFrame,
    n_blocks: int,
    func: CogroupFunction,
    schema: str,
    by: str = "segment",
) -> DataFrame:
    """Split the queries into ``n_blocks`` blocks and apply ``func`` to every (index segment, query block) pair.

    Index rows are grouped into segments by the ``by`` column, and the caller must bound the segment size. Queries are
    hash-partitioned on their first column. The index is shuffled once. It is replicated only if it has fewer segments
    than the cluster has cores, in which case each replica (``lane``) processes a subset of the blocks.
    """
    spark = index.sparkSession
    block_paths = _write_query_blocks(queries, n_blocks) if n_segments else []
    if not block_paths:
        return empty_dataframe(spark, schema)
    n_lanes = min(
        len(block_paths), math.ceil(spark.sparkContext.defaultParallelism / n_segments)
    )

    def process_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = pa.Table.from_batches(batches).combine_chunks()
        for path in block_paths[segment["lane"][0].as_py() :: n_lanes]:
            with open_file(path) as file:
                block = pa.ipc.open_stream(file.read()).read_all()
            yield from func(segment, block).to_batches()

    replicated_index = index.withColumn(
        "lane", explode(sequence(lit(0), lit(n_lanes - 1)))
    )
    return replicated_index.groupBy(by, "lane").applyInArrow(process_segment, schema)


def _write_query_blocks(queries: DataFrame, n_blocks: int) -> list[str]:
    """Write each non-empty query block to an Arrow file and return the paths."""
    folder = create_empty_folder(
        queries.sparkSession, new_scratch_path(queries.sparkSession, "query-blocks")
    )

    def write_block(block: pa.Table) -> pa.Table:
        name = f"{block['block'][0]}.arrow"
        with publish(folder, name) as file, pa.ipc.new_stream(
            file, block.schema
        ) as writer:
            writer.write_table(block.combine_chunks())
        return pa.table({"path": [f"{folder}/{name}"]})

    bucketed_queries = queries.withColumn(
        "block", pmod(xxhash64(queries.columns[0]), lit(n_blocks))
    )
    return sorted(
        path
        for (path,) in bucketed_queries.groupBy("block")
        .applyInArrow(write_block, "path STRING")
        .collect()
    )
