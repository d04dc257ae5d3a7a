"""URL allow and block rules by a sort-merge range join.

A host reversed label by label, each label closed by a slash, turns "this
domain and all its subdomains" into a prefix, and so into an interval of sorted
keys.  Urls are sorted by that key and merged with the sorted rules: the sweep
keeps a stack of the rules whose interval holds the current host.  Domains
nest, so the stack is the chain of enclosing domains.  Each partition sweeps
its own urls: nothing is shuffled and a popular host costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    return "".join(label + "/" for label in reversed(host.split(".")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule (host and path together, then host) wins and is
    written like ``net/``; without one, ``rule`` is null and the verdict is
    ``otherwise``.  Null urls and urls without ``://`` have an empty host and
    path, which no rule fits.  The rules are an argument, so the caller's memory
    bounds them; each task gets them once.
    """
    added = ("host", "path", "rule", "verdict")
    columns = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parsed = pages.select(F.struct(*columns).alias("page"), url_host(pages[f"`{url}`"]).alias("host"), url_path(pages[f"`{url}`"]).alias("path"))
    schema = f"page {parsed.schema['page'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    ranked = sorted((host_key(r.host), r.path, r.host + r.path, r.verdict, len(r.host)) for r in rules)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            keys = [host_key(h) for h in hosts]
            names: list[str | None] = [None] * len(hosts)
            verdicts = [otherwise] * len(hosts)
            active: list[tuple] = []
            following = 0
            for i in sorted(range(len(keys)), key=keys.__getitem__):
                key = keys[i]
                while following < len(ranked) and ranked[following][0] <= key:
                    while active and not ranked[following][0].startswith(active[-1][0]):
                        active.pop()
                    active.append(ranked[following])
                    following += 1
                while active and not key.startswith(active[-1][0]):
                    active.pop()
                fitting = [r for r in active if paths[i].startswith(r[1])]
                if fitting:
                    best = max(fitting, key=lambda r: (len(r[2]), r[4]))
                    names[i], verdicts[i] = best[2], best[3]
            yield pa.RecordBatch.from_arrays(
                [batch["page"], batch["host"], batch["path"], pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                names=["page", "host", "path", "rule", "verdict"])

    return parsed.mapInArrow(sweep, schema).select("page.*", *added)
