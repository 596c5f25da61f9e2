"""Allow and block lists of URLs, decided by the most specific entry.

Entries live in a trie over host labels, last label first, and then path
segments. The trie is as large as the rule list that the caller passes, and is
broadcast, so pages are judged where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlTrie:
    """Rules such as ``("block", "example.org/ads/")``: a host and the start of a path.

    A rule covers its host and all subdomains where the path starts with the
    rule's path. Of several fitting rules the one with more host labels wins,
    then the one with the longer path; a later rule replaces an equal earlier one.
    """

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self.root: dict = {}
        for verdict, rule in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule either allows or blocks, not {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *whole, start = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault("paths", {}).setdefault(segment, {})
            node.setdefault("starts", {})[start] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            best = self._path(node, path) or best
        return best

    @staticmethod
    def _path(node: dict, path: str) -> tuple[str, str] | None:
        best, segments = None, path.split("/")
        for i, segment in enumerate(segments):
            starts = node.get("starts", {})
            fitting = [start for start in starts if segment.startswith(start)]
            best = starts[max(fitting, key=len)] if fitting else best
            node = node.get("paths", {}).get(segment)
            if node is None or i == len(segments) - 1:
                break
        return best


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Judge every URL by the most specific of ``rules``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict`` (``default`` where none fits), one row per input row. A null
    URL, or one without ``://``, has an empty host and path. Other columns of
    ``pages`` are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(h, p) or (None, default)
                     for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    url = F.coalesce(pages[f"`{url_col}`"], F.lit(""))
    parts = pages.select(pages[f"`{id_col}`"].alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
