"""Join annotations back to their documents without shuffling the texts or broadcasting either side.

Annotations are joined to the row locations and written as one small sidecar file per input file block. A task that
reads a block opens only that block's sidecar, so its cost is independent of the total number of annotations.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from playmix.llm.task_files import open_file, publish
from playmix.operators.joins import join_null_safe
from playmix.operators.selection import get_row_location
from playmix.sources.files import create_empty_folder, touch
from playmix.workspace import new_scratch_path


def join_annotations(df: DataFrame, key: Column, annotations: DataFrame) -> DataFrame:
    """Left-join annotations on ``key``, returning each row as the struct ``row`` with its ``note`` (null if unmatched).

    ``annotations`` must have the columns ``key`` and ``note``, with unique keys. The join is null-safe. Rows that are
    not read directly from files have no location and fall back to a regular join.
    """
    spark = df.sparkSession
    location = get_row_location(df)
    row = struct("*").alias("row")
    if location is None:
        return join_null_safe(
            df.select(key.alias("key"), row), annotations, ["key"], "left"
        ).drop("key")
    folder = create_empty_folder(spark, new_scratch_path(spark, "sidecars"))
    annotation_type = annotations.schema.toNullable()["note"].dataType
    empty_sidecar = pa.schema(
        {"key": pa.int64(), "note": to_arrow_type(annotation_type)}
    ).empty_table()

    def write_sidecar(block: pa.Table) -> pa.Table:
        sidecar = block.select(empty_sidecar.column_names).cast(empty_sidecar.schema)
        with publish(folder, f"{block['block'][0]}.arrow") as file, pa.ipc.new_stream(
            file, sidecar.schema
        ) as writer:
            writer.write_table(sidecar)
        return block.select(["block"])[:1]

    def read_sidecar(block_id: int) -> pa.Table:
        try:
            with open_file(f"{folder}/{block_id}.arrow") as file:
                return pa.ipc.open_stream(file.read()).read_all()
        except FileNotFoundError:
            # A block without annotations has no file. Check the marker so that an inaccessible folder fails the task.
            open_file(f"{folder}/complete").close()
            return empty_sidecar

    @arrow_udf(annotation_type)
    def look_up_annotations(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_cached_sidecar = lru_cache(maxsize=1)(read_sidecar)
        for block_ids, keys in batches:
            runs = pc.run_end_encode(block_ids)
            lookups = zip(
                map(read_cached_sidecar, runs.values.to_pylist()),
                np.split(keys.to_numpy(), runs.run_ends.to_numpy()),
            )
            matches = [
                sidecar["note"]
                .take(pc.index_in(block_keys, sidecar["key"]))
                .combine_chunks()
                for sidecar, block_keys in lookups
            ]
            yield pa.concat_arrays(matches)

    # Join on the full key. Key hashes only need to be unique among the few thousand rows of one block.
    block_annotations = join_null_safe(
        df.select(key.alias("key"), location.block.alias("block")), annotations, ["key"]
    )
    written_blocks = (
        block_annotations.withColumn("key", xxhash64("key"))
        .groupBy("block")
        .applyInArrow(write_sidecar, "block BIGINT")
    )
    written_blocks.write.format("noop").mode("append").save()
    touch(spark, f"{folder}/complete")
    return df.select(
        row, look_up_annotations(location.block, xxhash64(key)).alias("note")
    )
