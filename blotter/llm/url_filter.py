"""Allow and block rules for URLs, looked up in a trie.

The trie follows the host's labels from the right (``org``, ``example``) and then the
path's segments, so one walk finds every rule that fits a URL, however many rules
there are. The longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, then host and path joined: the rules of the page filter.
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Verdict where no rule fits.
DEFAULT = "allow"


@dataclass
class Node:
    """A host label or path segment; ``rules`` maps what a last, open path segment
    must start with to (rule, verdict)."""

    children: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """Trie of (verdict, rule) pairs. If a rule is listed twice, block wins."""
    root = Node()
    for verdict, rule in sorted(rules):  # allow before block
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")) if host else ():
            node = node.children.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *segments, start = (slash + path).split("/")
        for segment in segments:
            node = node.children.setdefault(segment, Node())
        node.rules[start] = (rule, verdict)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits, or None.

    A rule fits its host, all subdomains, and every path that starts with its own.
    """
    found: list[tuple[str, str]] = []

    def walk(paths: Node) -> None:
        node: Node | None = paths
        segments = path.split("/")
        for i, segment in enumerate(segments):
            # An open segment matches by its start, and only "" where more follows.
            found.extend(r for start, r in node.rules.items() if segment.startswith(start))
            node = node.children.get(segment) if i + 1 < len(segments) else None
            if node is None:
                return

    node = trie
    if node.paths:
        walk(node.paths)
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths:
            walk(node.paths)
    return max(found, key=lambda r: (len(r[0]), r), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``rule`` is NULL and ``verdict`` the default where no rule fits, as for a
    NULL URL. The trie is as large as the caller's rule list, which has to fit into
    a task's memory.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    source = pages.select(*kept, F.col(url_col).alias("_url"))
    schema = source.drop("_url").select("*", *(F.lit("").cast("string").alias(n) for n in ("host", "path"))).schema
    schema = schema.add("rule", "string").add("verdict", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column(batch.num_columns - 1).to_pylist():
                host, path = split_url(url)
                rule, verdict = longest_rule(trie.value, host, path) or (None, DEFAULT)
                rows.append((host, path, rule, verdict))
            added = [pa.array([r[i] for r in rows], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return source.mapInArrow(run, schema)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")
