"""Allow and block lists for URLs as a sorted digest array.

The rules are one file: their sorted 64-bit xxhash keys, their verdicts and
their full strings.  Spark sends the file to every executor; Python workers map
it into memory, so that all workers of a machine share its pages.  For each
URL, the keys of all rule strings that could fit it are looked up with one
vectorised binary search, and stored strings confirm each key that is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import put, shared_folder, spread

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rule file: counts, keys, string ends, verdicts, path lengths, strings.

    A rule is (``host/path``, ``allow`` or ``block``).  Of a rule given more
    than once the last verdict holds.
    """
    from xxhash import xxh64_intdigest

    known = {rule: verdict == "block" for rule, verdict in rules}
    order = sorted((xxh64_intdigest(rule), rule.encode(), block) for rule, block in known.items())
    lengths = sorted({len(rule.partition("/")[1] + rule.partition("/")[2]) for rule in known})
    return b"".join((
        np.array([len(order), len(lengths)], "<u8").tobytes(),
        np.array([key for key, _, _ in order], "<u8").tobytes(),
        np.cumsum([len(rule) for _, rule, _ in order], dtype="<u8").tobytes(),
        np.array(lengths, "<u8").tobytes(),
        bytes(block for _, _, block in order),
        b"".join(rule for _, rule, _ in order),
    ))


class DigestRules:
    """A mapped rule file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count, lengths = (int(n) for n in data[:16].view("<u8"))
        at = 16 + 8 * count
        self.keys = data[16:at].view("<u8")
        self.ends = data[at : at + 8 * count].view("<u8")
        at += 8 * count
        self.lengths = data[at : at + 8 * lengths].view("<u8").tolist()
        at += 8 * lengths
        self.blocks, self.strings = data[at : at + count], data[at + count :]
        self.longest = int(np.diff(self.ends, prepend=np.uint64(0)).max(initial=0))

    def fitting(self, host: str, path: str) -> list[str]:
        """Every string that a rule for this URL could be, longest first."""
        # ends of the host that begin a label and are no longer than any rule
        begins = range(max(0, len(host) - self.longest), len(host) + 1) if host else ()
        hosts = [host[i:] for i in begins if i == 0 or host[i - 1] == "."]
        found = [h + path[:n] for h in hosts for n in self.lengths if n <= len(path)]
        return sorted(found, key=len, reverse=True)

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        from xxhash import xxh64_intdigest

        wanted, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            fitting = self.fitting(host, path)
            wanted += fitting
            owner += [i] * len(fitting)
        digests = np.fromiter(map(xxh64_intdigest, wanted), np.uint64, len(wanted))
        first = np.searchsorted(self.keys, digests, "left")
        after = np.searchsorted(self.keys, digests, "right")
        rules: list[str | None] = [None] * len(hosts)
        blocks = [False] * len(hosts)
        for k in np.flatnonzero(after > first):
            if rules[owner[k]] is not None:
                continue
            for at in range(first[k], after[k]):
                begin = int(self.ends[at - 1]) if at else 0
                if self.strings[begin : int(self.ends[at])].tobytes() == wanted[k].encode():
                    rules[owner[k]], blocks[owner[k]] = wanted[k], bool(self.blocks[at])
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": np.where(blocks, "block", "allow")})


@lru_cache(maxsize=4)
def _rules(name: str) -> DigestRules:
    return DigestRules(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's.  Without a fitting rule, ``rule`` is NULL and the
    URL, which no list names, is allowed.  NULL and URLs without ``://`` have
    an empty host and path.  Existing columns of those names are replaced.
    """
    content = digest_file(rules)
    name = f"url-rules-{hashlib.sha256(content).hexdigest()[:24]}"
    context = pages.sparkSession.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(f"{shared_folder(pages)}/{name}")
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(content))
    stream.close()
    if name not in {f.rpartition("/")[2] for f in context.listFiles}:
        context.addFile(target.toString())

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return _rules(name).judge(hosts, paths)

    column = F.col(f"`{url}`")
    return spread(put(pages, host=url_host(column), path=url_path(column)), "_judged", judge("host", "path"))
