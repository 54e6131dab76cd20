"""Licence text detection by diagonal voting, as used in sequence alignment (Pearson and Lipman, 1988).

Each k-gram that a document shares with a template votes for a *diagonal*: its position in the document minus its
position in the template. An exact match puts all its votes on one diagonal, and each inserted or deleted word shifts
the remaining votes to an adjacent one. Spurious hits are scattered. Nearby diagonals are therefore merged into *bands*,
and the words around each band with enough votes are aligned with the template from every possible start position.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline_outer,
    lag,
    posexplode_outer,
    size,
    struct,
    xxhash64,
)

from playmix.functions.sql_text import sql_literal
from playmix.llm.corpus import (
    TERM_PATTERN,
    TEXT_KEY_COLUMNS,
    extract_terms,
    text_key_exprs,
)
from playmix.operators.joins import join_null_safe
from playmix.operators.selection import select_rows
from playmix.workspace import materialize

# Broadcast the templates if they total at most this many characters. Otherwise use a sort-merge join.
BROADCAST_CHARS = 2_000_000

# Bounds derived from a template's length and minimum similarity. A span's length differs from the template's by at
# most `reach` words, and each inserted or deleted word costs at most k - 1 additional votes.
MATCH_LIMIT_EXPRS = {
    "reach": "int(floor(length / min_similarity - length + 1e-9))",
    "needed": "int(ceil(length * min_similarity - 1e-9))",
    "min_votes": "needed - ({k} - 1) * (1 + length - 2 * needed + floor(needed / min_similarity + 1e-9))",
}

# All-substrings longest common subsequence of a template's `words` and a `region` (Alves, Caceres and Song, 2008).
# For each word in the region, this gives the earliest start from which that word adds a match. The DP table is filled
# by antidiagonals: their cells are independent, so each antidiagonal is a single `transform` of the previous one.
EARLIEST_STARTS_SQL = """
    aggregate(
        sequence(1, size(region) + length),
        struct(transform(words, word -> struct(0 AS across, 0 AS down)) AS cells, array_repeat(0, 0) AS bottom),
        (so_far, step) -> struct(
            transform(so_far.cells, (cell, place) -> CASE
                WHEN words[place] = get(region, step - place - 1) OR cell.across > {above}
                THEN struct({above} AS across, cell.across AS down)
                ELSE struct(cell.across AS across, {above} AS down) END) AS cells,
            concat(so_far.bottom, array(so_far.cells[length - 1].down)) AS bottom),
        filled -> slice(filled.bottom, length + 1, size(region)))
""".format(above="coalesce(get(so_far.cells, place - 1).down, step)")

# Select the most similar span from `start`, preferring the shortest on ties. The n-th match extends it to word `stop`.
BEST_SPAN_SQL = """
    array_max(transform(
        filter(sequence(start + 1, size(earliest)), stop -> earliest[stop - 1] <= start),
        (stop, n) -> struct((n + 1) / greatest(length, stop - start) AS similarity, -stop AS minus_stop)))
"""

# Spans are sorted by template and start, so spans starting within half a template length of each other are at most
# that many array positions apart.
NON_DOMINATED_SPANS_SQL = """
    filter(spans, (span, place) -> span.similarity = 1 OR NOT exists(
        transform(sequence(place - span.half, place + span.half), near -> get(spans, near)),
        rival -> (rival.template = span.template AND abs(rival.first_word - span.first_word) <= span.half
                  AND (rival.similarity, rival.first_word) > (span.similarity, span.first_word)) IS TRUE))
"""

SPAN_COLUMNS = ["first_word", "last_word", "template", "label", "similarity"]


class Template(NamedTuple):
    """A reference text for ``label``, with the minimum fraction of its words that a span must match in order."""

    label: str
    text: str
    min_similarity: float = 1.0


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template], k: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with the ``n_words`` of its ``text`` and a sorted array of its verified ``spans``.

    Each span has a zero-based ``first_word`` and ``last_word``, a ``template`` index, a ``label`` and a
    ``similarity``: the length of the longest common word subsequence divided by the length of the template or the
    span, whichever is longer. Texts are compared by their terms, ignoring case and punctuation. All exact matches are
    returned. A fuzzy match is dropped if a better one starts within half a template length of it. No span that meets
    its template's similarity threshold is missed, provided it has ``k`` consecutive words intact.

    Null or empty texts have no words and no spans. Each text is scanned independently, even if its id is null or not
    unique, and duplicate rows produce a single output row. Every template must have at least ``k`` terms.
    """
    texts = docs.select("doc_id", "text").withColumns(text_key_exprs())
    template_df = _build_template_table(docs.sparkSession, templates, k)
    join_hint = (
        "broadcast"
        if sum(len(template.text) for template in templates) <= BROADCAST_CHARS
        else "merge"
    )
    template_ngrams = _explode_ngrams(template_df.select("template", "text"), k).filter(
        f"position + {k} <= n_words"
    )
    template_ngrams = template_ngrams.selectExpr(
        "hash", "template", "position AS offset", "gram AS wanted"
    )
    hits = _explode_ngrams(texts, k).join(
        template_ngrams.hint(join_hint), "hash", "left"
    )
    # Keep each text's first k-gram even if it is unmatched, so the same pass over the texts also yields word counts.
    vote_exprs = [
        "IF(gram = wanted, template, NULL) AS template",
        "position - offset AS diagonal",
    ]
    hits = hits.selectExpr(
        *TEXT_KEY_COLUMNS, "n_words", "coalesce(position, 0) AS position", *vote_exprs
    )
    hits = materialize(hits.filter("template IS NOT NULL OR position = 0"), "hits")

    template_df = template_df.drop("text").hint(join_hint)
    bands = materialize(
        _merge_diagonals(hits.filter("template IS NOT NULL"), template_df), "bands"
    )
    # Exact-match templates skip alignment: all votes must be on one diagonal, and were already compared word for word.
    exact_span_exprs = [
        "low AS first_word",
        "low + length - 1 AS last_word",
        "1D AS similarity",
    ]
    spans = bands.filter("reach = 0").selectExpr(
        *TEXT_KEY_COLUMNS, "template", *exact_span_exprs
    )
    if not bands.filter("reach > 0").isEmpty():
        spans = spans.unionByName(
            _align_regions(
                _extract_candidate_regions(bands.filter("reach > 0"), texts),
                template_df,
            )
        )

    span_bounds = {
        name: col(name).cast("bigint") for name in ("first_word", "last_word")
    }
    spans = spans.join(template_df, "template").withColumns(
        span_bounds | {"half": expr("int(length DIV 2)")}
    )
    span_struct = struct(
        "template", "first_word", "last_word", "label", "similarity", "half"
    ).alias("span")
    combined = (
        hits.filter("position = 0")
        .select(*TEXT_KEY_COLUMNS, "n_words")
        .unionByName(spans.select(*TEXT_KEY_COLUMNS, span_struct), True)
    )
    doc_spans = combined.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.max("n_words").alias("n_words"), collect_set("span").alias("spans")
    )
    sorted_spans_sql = f"array_sort(transform({NON_DOMINATED_SPANS_SQL}, span -> struct({', '.join(f'span.{name} AS {name}' for name in SPAN_COLUMNS)})))"
    return doc_spans.withColumn("spans", array_sort("spans")).selectExpr(
        "doc_id", "n_words", f"{sorted_spans_sql} AS spans"
    )


def _explode_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Explode ``text`` into one row per ``position``, with its ``gram``, the gram's ``hash`` and ``n_words``."""
    tokenized = texts.withColumn("text", extract_terms(col("text"))).withColumn(
        "n_words", size("text").cast("bigint")
    )
    shifted = [F.slice("text", shift + 1, size("text")) for shift in range(k)]
    ngrams = tokenized.select(
        "*", posexplode_outer(arrays_zip(*shifted)).alias("position", "gram")
    )
    return ngrams.drop("text").withColumn("hash", xxhash64("gram"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build a DataFrame of templates with their ``words``, ``length`` and the ``MATCH_LIMIT_EXPRS`` columns."""
    if not templates or any(
        len(re.findall(TERM_PATTERN, template.text.lower())) < k
        for template in templates
    ):
        raise ValueError(f"A scan needs templates, each of at least {k} words.")
    rows = (
        f"({template_id}, {sql_literal(label)}, {sql_literal(text)}, {float(min_similarity)}D)"
        for template_id, (label, text, min_similarity) in enumerate(templates)
    )
    template_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS templates(template, label, text, min_similarity)"
    )
    limit_exprs = (
        f"{sql.format(k=k)} AS {name}" for name, sql in MATCH_LIMIT_EXPRS.items()
    )
    return template_df.withColumn("words", extract_terms(col("text"))).selectExpr(
        "*", "size(words) AS length", *limit_exprs
    )


def _merge_diagonals(hits: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands from ``low`` to ``high``, keeping those with enough votes for a match."""
    diagonals = hits.groupBy(*TEXT_KEY_COLUMNS, "template", "diagonal").agg(
        size(collect_set("position")).alias("votes")
    )
    diagonal_window = Window.partitionBy(*TEXT_KEY_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "reach"
    )
    banded = diagonals.join(template_df, "template").withColumn("apart", is_band_start)
    banded = banded.withColumn("band", count_if("apart").over(diagonal_window))
    band_aggs = (
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.sum("votes").alias("votes"),
    )
    bands = banded.groupBy(
        *TEXT_KEY_COLUMNS, "template", "length", "reach", "min_votes", "band"
    ).agg(*band_aggs)
    return bands.filter("votes >= min_votes")


def _extract_candidate_regions(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Split bands into bounded chunks, each a ``region`` of words at ``origin`` covering ``starts`` start positions."""
    origins = expr(
        "explode(sequence(greatest(low - reach, 0), high + reach, 2 * length))"
    )
    chunks = bands.filter("high + reach >= 0").withColumn("origin", origins)
    chunks = chunks.withColumn(
        "starts", expr("least(2 * length, high + reach + 1 - origin)")
    )
    chunk_struct = struct(
        "template", "origin", "starts", expr("starts + length + reach - 1 AS size")
    )
    chunks_by_text = chunks.groupBy(*TEXT_KEY_COLUMNS).agg(
        collect_list(chunk_struct).alias("pieces")
    )
    candidate_texts = join_null_safe(
        select_rows(texts, bands, ["doc_id"]), chunks_by_text, TEXT_KEY_COLUMNS
    )
    exploded = candidate_texts.withColumn("text", extract_terms(col("text"))).select(
        *TEXT_KEY_COLUMNS, "text", inline_outer("pieces")
    )
    return materialize(
        exploded.withColumn("region", expr("slice(text, origin + 1, size)")).drop(
            "text"
        ),
        "regions",
    )


def _align_regions(regions: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the best span from each start position of each region, if it meets the similarity threshold."""
    aligned = (
        regions.filter("size(region) > 0")
        .join(template_df, "template")
        .withColumn("earliest", expr(EARLIEST_STARTS_SQL))
    )
    best_spans_sql = f"transform(sequence(0, least(starts, size(region)) - 1), start -> {BEST_SPAN_SQL})"
    spans = aligned.selectExpr(
        "*", f"posexplode_outer({best_spans_sql}) AS (start, best)"
    )
    span_exprs = [
        "origin + start AS first_word",
        "origin - best.minus_stop - 1 AS last_word",
        "best.similarity",
    ]
    return spans.filter("best.similarity >= min_similarity").selectExpr(
        *TEXT_KEY_COLUMNS, "template", *span_exprs
    )
