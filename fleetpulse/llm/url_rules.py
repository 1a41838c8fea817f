"""Allow or block urls by rules on hosts and paths.

A host's labels in reverse order, each closed by a dot, form its key. The keys
of a host and all its subdomains then stand next to each other in sorted order,
so a rule covers one interval of keys, and intervals are nested or apart. Urls
and rules are dealt by key into ranges and sorted; one sweep through a range
keeps the rules that cover the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
#: Keys read per range to place the limits between ranges evenly.
KEYS_PER_RANGE = 100


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url.cast("string"), F.lit(""))
    return _lower(F.regexp_extract(known, pattern, 1)), F.regexp_extract(known, pattern, 2)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_limits(urls: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """``(key, place)`` where each range but the first begins; ``place`` parts the urls of one host.

    Drawn from a sample whose size depends on ``ranges`` alone. The limits
    only balance the work; no result depends on them.
    """
    rows = urls.count()
    if ranges < 2 or not rows:
        return []
    share = min(1.0, KEYS_PER_RANGE * ranges / rows)
    drawn = sorted(map(tuple, urls.select("key", "place").sample(share, seed=5).collect()))
    return [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []


class ActiveRules:
    """The rules that cover the current key, outermost host first."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, dict[str, tuple], list[int]]] = []

    def _move_to(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self._move_to(key)
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, {}, []))
        _, paths, lengths = self._stack[-1]
        # The same host and path twice: the alphabetically last verdict, so block wins over allow.
        paths[path] = max(paths.get(path, ()), (len(host) + len(path), len(host), host + path, verdict))
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, key: str, path: str) -> tuple[str | None, str | None]:
        """Text and verdict of the longest rule that fits a url."""
        self._move_to(key)
        found = []
        for _, paths, lengths in self._stack:
            fitting = next((paths[path[:n]] for n in lengths if n <= len(path) and path[:n] in paths), None)
            if fitting:
                found.append(fitting)
        return max(found)[2:] if found else (None, None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the urls of whole ranges, each sorted by key with rules before urls of their key."""
    active, current = ActiveRules(), None
    for batch in batches:
        ranges, keys, is_url, hosts, paths, verdicts = (
            batch.column(c).to_pylist() for c in ("range", "key", "is_url", "host", "path", "verdict")
        )
        judged, last = [], None
        for own, key, url, host, path, verdict in zip(ranges, keys, is_url, hosts, paths, verdicts, strict=True):
            if own != current:
                active, current, last = ActiveRules(), own, None
            if not url:
                active.add(key, host, path, verdict)
                last = None
                continue
            if last is None or last[0] != (key, path):
                last = (key, path), active.longest(key, path)
            judged.append(last[1])
        if judged:
            urls = batch.filter(batch.column("is_url"))
            texts, results = zip(*judged, strict=True)
            yield pa.RecordBatch.from_arrays(
                [urls.column("page_id"), urls.column("host"), urls.column("path"),
                 pa.array(texts, pa.string()), pa.array(results, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    A row of ``rules`` (``host, path, verdict``) fits its host and all
    subdomains where the url's path starts with the rule's. Of fitting rules
    the longest text wins, then the longer host, then the last verdict by
    alphabet. ``rule`` is null and the verdict is ``otherwise`` where none
    fits, as for null and unreadable urls. Rules with a null or an empty host
    are ignored; a null path is empty. Repeated rows are judged each time;
    other columns are ignored.

    Urls of one host are spread over as many ranges as they fill. A rule is
    repeated in every range that its interval touches.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    urls = urls.withColumn("place", F.xxhash64("page_id", "path"))
    limits = spark.sparkContext.broadcast(_range_limits(urls, ranges))

    def to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("key").to_pylist(), batch.column("place").to_pylist(), strict=True)
            found = pa.array(np.fromiter((bisect_right(limits.value, p) for p in pairs), np.int32, batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "range"])

    kind = pages.schema["page_id"].dataType.simpleString()
    dealt = urls.mapInArrow(to_ranges, f"page_id {kind}, host string, path string, key string, range int")

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = [key for key, _ in limits.value]
        for batch in batches:
            # All keys with this prefix lie before the prefix with its last dot raised to the next character.
            found = [
                list(range(bisect_right(limits.value, (key, -(1 << 63) - 1)), bisect_right(starts, key[:-1] + "/") + 1))
                for key in batch.column("key").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "ranges"]
            )

    known = rules.where(F.col("host") != "").select(
        _lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).withColumn("key", host_key(F.col("host")))
    spread = known.mapInArrow(touched, "host string, path string, verdict string, key string, ranges array<int>")
    events = dealt.withColumn("is_url", F.lit(True)).unionByName(
        spread.withColumn("range", F.explode("ranges")).drop("ranges").withColumn("is_url", F.lit(False)),
        allowMissingColumns=True,
    )
    judged = events.repartitionById(ranges, "range").sortWithinPartitions("range", "key", "is_url").mapInArrow(
        _sweep, f"page_id {kind}, host string, path string, rule string, verdict string"
    )
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page by the rules of ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(common.table(spark, tables_dir, "pages"), rules)
