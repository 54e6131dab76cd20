"""Audits of landed feed pages: download progress, schema drift and field profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    map_keys,
    min_by,
    transform,
    when,
)

from playmix.functions.json_text import STRICT_JSON_OPTIONS, STRING_MARKER, mark_strings
from playmix.operators.joins import join_null_safe, union_all
from playmix.sources.feeds import (
    PAGE_KEY,
    PAGED_FEEDS,
    PULL_KEY,
    select_pages_by_key,
    page_log,
    page_record_count,
    read_pages,
    with_pull_cutoffs,
)
from playmix.workspace import materialize

JSON_OBJECT_TYPE = "MAP<STRING, STRING>"

# Possible first characters of a marked value, by leaf type. Anything else is a number, regardless of formatting.
LEAF_KINDS = {"text": STRING_MARKER, "null": "n", "other": "tf["}


def summarize_pulls(pages: DataFrame) -> DataFrame:
    """Return one row per pull with its stop reason, page and record counts, and resume offset if incomplete."""
    single_page_done = ~col("feed").isin(*PAGED_FEEDS) & (col("stop") > 0)
    return (
        with_pull_cutoffs(page_log(pages))
        .groupBy(
            *PULL_KEY,
            "stop",
            when(single_page_done, "unpaged")
            .otherwise(col("stop_state"))
            .alias("stop_reason"),
        )
        .agg(
            expr("count_if(kept) AS pages_kept"),
            expr("sum(IF(kept, records, 0)) AS records_kept"),
            expr("count_if(NOT kept) AS pages_ignored"),
        )
        .withColumn(
            "resume_start",
            when(~col("stop_reason").isin("empty", "unpaged"), col("stop")),
        )
        .drop("stop")
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Return one row per page and top-level field added or dropped relative to the pull's first valid page."""
    keys = transform(
        from_json("body", f"ARRAY<{JSON_OBJECT_TYPE}>", STRICT_JSON_OPTIONS), map_keys
    )
    fields = array_sort(array_distinct(flatten(keys)))
    valid_pages = pages.filter(page_record_count() > 0)
    page_fields = materialize(
        valid_pages.select(*PAGE_KEY, fields.alias("fields")).distinct(), "page-fields"
    )
    baselines = page_fields.groupBy(*PULL_KEY).agg(
        F.min("start").alias("base_start"), min_by("fields", "start").alias("base")
    )
    field_diff_sql = "concat(array_except(fields, base), array_except(base, fields))"
    return (
        join_null_safe(page_fields, baselines, PULL_KEY)
        .selectExpr("*", f"explode({field_diff_sql}) AS field")
        .selectExpr(
            *PAGE_KEY,
            "field",
            "base_start",
            "IF(array_contains(fields, field), 'added', 'dropped') AS change",
        )
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count the leaf values in each feed's records by path and JSON type, at any nesting depth.

    Each iteration flattens one level. Leaf values are aggregated immediately, and identical nested objects are
    deduplicated so that the next iteration parses each only once.
    """
    valid_pages = select_pages_by_key(pages, pages.filter(page_record_count() > 0))
    records = explode(
        from_json(mark_strings(col("body")), f"ARRAY<{JSON_OBJECT_TYPE}>")
    )
    objects = valid_pages.select(
        "feed",
        lit("").alias("prefix"),
        lit(1).alias("copies"),
        records.alias("members"),
    )
    leaves_by_level = []
    while True:
        member_counts = materialize(_count_members(objects), "field-level")
        leaves_by_level.append(member_counts.filter("nested IS NULL"))
        nested = member_counts.filter("nested IS NOT NULL")
        if nested.isEmpty():
            break
        objects = nested.withColumns(
            {
                "prefix": expr("concat(path, '.')"),
                "members": from_json("nested", JSON_OBJECT_TYPE),
            }
        )
    type_conditions = {"number": ~col("initial").isin(*"".join(LEAF_KINDS.values()))}
    type_conditions |= {
        kind: col("initial").isin(*first_chars)
        for kind, first_chars in LEAF_KINDS.items()
    }
    counts = [
        F.sum(when(condition, col("copies")).otherwise(0)).alias(f"{kind}_values")
        for kind, condition in type_conditions.items()
    ]
    return union_all(leaves_by_level).groupBy("feed", "path").agg(*counts)


def _count_members(objects: DataFrame) -> DataFrame:
    """Count values by path and first JSON character (``initial``). Objects retain their JSON text in ``nested``."""
    members = objects.selectExpr(
        "feed", "prefix", "copies", "explode(members) AS (marked_key, value)"
    ).selectExpr(
        "feed",
        "concat(prefix, substr(marked_key, 2)) AS path",
        "left(coalesce(value, 'null'), 1) AS initial",
        "IF(startswith(value, '{'), value, NULL) AS nested",
        "copies",
    )
    return members.groupBy("feed", "path", "initial", "nested").agg(
        F.sum("copies").alias("copies")
    )


def feed_pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's progress, stop reason and resume offset."""
    return summarize_pulls(read_pages(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields added or dropped within a download, which a declared schema would silently ignore or leave null."""
    return detect_schema_drift(read_pages(spark, data_dir))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's flattened columns and their JSON types, as a basis for declaring its schema."""
    return profile_fields(read_pages(spark, data_dir))
