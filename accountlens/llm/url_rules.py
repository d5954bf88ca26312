"""Allow and block rules for URLs, found by a sorted sweep over reversed hosts.

Reversing a host's labels (``www.example.com`` to ``com.example.www.``) makes
"this host and all its subdomains" an interval of sorted keys, and intervals of
two rules either nest or lie apart. Each task sorts the distinct hosts of its
batch and merges them with the sorted rules, keeping a stack of the rules whose
interval is still open; what is on the stack when a host comes up are exactly
its rules. The paths below one host nest in the same way.

URLs are judged where they are read, without a shuffle, so a host that holds a
third of all URLs is no burden. The rules travel to the tasks in bounded blocks
(:data:`RULES_PER_PASS`); a larger rule set takes more passes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.session import work_dir

#: Rules sent to the tasks at once.
RULES_PER_PASS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url) -> tuple:
    """Host (A-Z in lower case) and path columns of a URL column; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def reversed_host(host: str) -> str:
    """Sorting key of a host: its labels from the last to the first, each followed by a dot."""
    return ".".join(reversed(host.split("."))) + "."


class PathRules:
    """The path rules of one host: each knows the rule that its own path continues."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.paths, self.verdicts, self.parents = [], [], []
        stack: list[int] = []
        for path, verdict in sorted(rules):
            if self.paths and self.paths[-1] == path:
                self.verdicts[-1] = verdict
                continue
            while stack and not path.startswith(self.paths[stack[-1]]):
                stack.pop()
            self.parents.append(stack[-1] if stack else -1)
            stack.append(len(self.paths))
            self.paths.append(path)
            self.verdicts.append(verdict)

    def longest(self, path: str) -> int:
        """Index of the longest rule that ``path`` starts with, or -1."""
        i = bisect_right(self.paths, path) - 1
        while i >= 0 and not path.startswith(self.paths[i]):
            i = self.parents[i]
        return i


def build_index(rules: list[tuple[str, str, str]]) -> list[tuple[str, str, PathRules]]:
    """(reversed host, host, its path rules) in key order from (host, path, verdict) rules."""
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))
    return sorted((reversed_host(h), h, PathRules(r)) for h, r in by_host.items())


def sweep(hosts: list[str], index: list[tuple[str, str, PathRules]]) -> dict[str, list[tuple[str, PathRules]]]:
    """The rules of each host: a merge of sorted hosts and rules with a stack of open intervals."""
    found, stack, r = {}, [], 0
    for key, host in sorted((reversed_host(h), h) for h in hosts):
        while r < len(index) and index[r][0] <= key:
            while stack and not index[r][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(index[r])
            r += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        found[host] = [(h, rules) for _, h, rules in stack]
    return found


def _judge(index: list[tuple[str, str, PathRules]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            best, verdicts = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
            active = sweep(list(set(hosts)), index)
            for i, (host, path) in enumerate(zip(hosts, paths)):
                for rule_host, rules in active[host]:
                    k = rules.longest(path)
                    if k >= 0:
                        text = rule_host + rules.paths[k]
                        if best[i] is None or len(text) > len(best[i]):
                            best[i], verdicts[i] = text, rules.verdicts[k]
            new = {"rule": pa.array(best, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], schema=batch.schema)
    return run


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", rules_per_pass: int = RULES_PER_PASS) -> DataFrame:
    """The verdict on every URL: that of its longest rule, or ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path. The longest
    rule, host and path together, wins. Rules with a null are ignored; of rules
    that repeat a host and path, the alphabetically last verdict counts.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path as one
    string, null if none fits) and ``verdict``, one row per input row. A null
    URL or one without ``://`` has an empty host and path and gets ``default``.
    """
    host, path = url_parts(F.col(url_col))
    out = urls.select(F.col(id_col), host.alias("host"), path.alias("path"),
                      F.lit(None).cast("string").alias("rule"), F.lit(default).cast("string").alias("verdict"))
    # A stated type for every column, as nullability differs between passes.
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    rules = (rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    passes = max(1, -(-rules.count() // rules_per_pass))
    for k in range(passes):
        # Hash blocks hold about as many rules each; the bound is what the tasks get at once.
        block = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == k) if passes > 1 else rules
        index = build_index([tuple(r) for r in block.collect()])
        out = out.mapInArrow(_judge(index), schema)
        if k < passes - 1:
            folder = f"{work_dir(urls.sparkSession, 'url_rules')}/pass={k}"
            out.write.parquet(folder)
            out = urls.sparkSession.read.parquet(folder)
    return out
