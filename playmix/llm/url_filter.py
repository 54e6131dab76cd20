"""URL allowlists and blocklists, matched using a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    struct,
)

from playmix.llm.corpus import lower_ascii
from playmix.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Maximum characters of rule text per broadcast trie: about 100,000 typical rules, or 100 MB of worker memory.
MAX_TRIE_CHARS = 2_000_000

# Matches sort by precedence: the longer rule wins, and block beats allow on ties.
MATCH_TYPE = pa.struct(
    [("length", pa.int32()), ("verdict", pa.string()), ("rule", pa.string())]
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``. It is lowercased but otherwise unchanged,
    including any port or user name. A null URL, or one without ``://``, has an empty host and path. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Block wins between rules of equal length. Rows are
    evaluated independently without a shuffle, so duplicates are kept. Existing columns with these names are replaced.

    Rule lists longer than ``max_trie_chars`` characters are applied in multiple passes, each with a trie of that size.
    """
    url = coalesce("url", lit(""))
    no_match = struct(
        lit(0).alias("length"),
        lit(default).alias("verdict"),
        expr("string(NULL) AS rule"),
    )
    evaluated_df = pages.select(
        struct("*").dropFields("host", "path", "rule", "verdict").alias("row"),
        lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        no_match.alias("best"),
    )
    for chunk_index, chunk in enumerate(_chunk_rules(rules, max_trie_chars)):
        if chunk_index:
            evaluated_df = materialize(evaluated_df, "judged-urls")
        evaluated_df = evaluated_df.withColumn(
            "best", greatest("best", _longest_match(pages.sparkSession, chunk))
        )
    return evaluated_df.select("row.*", "host", "path", "best.rule", "best.verdict")


def _chunk_rules(rules: Iterable[Rule], max_chars: int) -> Iterator[list[Rule]]:
    chunk, chunk_chars = [], 0
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}: {rule}"
            )
        chunk.append(rule)
        chunk_chars += len(rule.host) + len(rule.path or "")
        if chunk_chars >= max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk


def _longest_match(spark: SparkSession, rules: list[Rule]) -> Column:
    trie = spark.sparkContext.broadcast(_build_trie(rules))

    @arrow_udf("STRUCT<length: INT, verdict: STRING, rule: STRING>")
    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_find_matching_rules(*trie.value, host, path), default=None)
                for host, path in urls
            ],
            MATCH_TYPE,
        )

    return find_best_match(col("host").cast("binary"), col("path").cast("binary"))


def _build_trie(rules: list[Rule]) -> tuple[dict, dict]:
    """Build a trie: ``edges`` maps (node id, label or segment) to a child node; ``node_rules`` holds each node's rules.

    A rule's path may end mid-segment, so a node's rules are indexed by the length and text of that segment prefix.
    """
    edges, node_rules = {}, {}
    for rule in rules:
        host = rule.host.encode().lower()
        path = (rule.path or "").encode()
        *segments, prefix = path.split(b"/")
        node = 0
        for component in [
            *reversed(host.split(b".")),
            *(segment + b"/" for segment in segments),
        ]:
            node = edges.setdefault((node, component), len(edges) + 1)
        rules_by_prefix = node_rules.setdefault(node, {}).setdefault(len(prefix), {})
        rule_text = (host + path).decode()
        rules_by_prefix[prefix] = max(
            (len(rule_text), rule.verdict, rule_text), rules_by_prefix.get(prefix, ())
        )
    return edges, node_rules


def _find_matching_rules(
    edges: dict, node_rules: dict, host: bytes, path: bytes
) -> Iterator[tuple[int, str, str]]:
    domain_node, segments = 0, path.split(b"/")
    for label in reversed(host.split(b".")):
        if (domain_node := edges.get((domain_node, label))) is None:
            return
        node = domain_node
        for segment in segments:
            for length, rules_by_prefix in node_rules.get(node, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            if (node := edges.get((node, segment + b"/"))) is None:
                break
