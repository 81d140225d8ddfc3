"""Match URLs against allow and block rules using a sort-merge range join built only from DataFrame functions.

With its labels reversed, a host is a prefix of all its subdomains, and a prefix is an interval of sorted keys. URLs are
sorted together with the interval endpoints, and a sweep line maintains the stack of open intervals. The first sweep
finds the rule hosts matching a URL's host; the second finds the longest matching path prefix for each of those hosts.
Each sweep runs in parallel over range partitions, so neither a skewed host nor a large rule set ends up in one task.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    expr,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    stack,
    struct,
    substring_index,
    translate,
    xxhash64,
)

from meetmill.llm.frames import steps
from meetmill.session import PersistFn, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (host, path, verdict) rules. Prefer reading longer lists from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<host: string, path: string, verdict: string>>"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``.

    The trailing dot prevents ``examples.org`` from matching ``example.org``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lanes(points: DataFrame, prefixes: DataFrame, keep: PersistFn) -> DataFrame:
    """Build range-partitioned sweep events for points (step 0), prefix starts (1) and prefix ends (-1).

    ``lane`` is the partition id, and equal points may span several partitions. A prefix's start event is replicated
    to each later partition it overlaps, so a partition holds only its own range plus the prefixes open at its start.
    """
    key = col("key").cast("binary")
    endpoints = stack(
        lit(2), key, lit(1), concat(key, lit(_UPPER_BOUND_SENTINEL)), lit(-1)
    ).alias("key", "step")
    events = keep(
        prefixes.select("root", key.alias("prefix"), "value", endpoints)
        .unionByName(
            points.withColumns({"key": key, "step": lit(0)}), allowMissingColumns=True
        )
        .repartitionByRange("root", "key", desc("step"), xxhash64("item"))
        .withColumn("lane", spark_partition_id())
    )
    replicated_starts = (
        events.filter("step != 0")
        .groupBy("root", "prefix", "value")
        .agg(F.min("lane").alias("first_lane"), F.max("lane").alias("last_lane"))
        .filter("first_lane < last_lane")
        .withColumn("lane", expr("explode(sequence(first_lane + 1, last_lane))"))
        .selectExpr("lane", "root", "prefix AS key", "1 AS step", "value")
    )
    return events.drop("prefix").unionByName(
        keep(replicated_starts), allowMissingColumns=True
    )


def _match_prefixes(
    points: DataFrame, prefixes: DataFrame, keep: PersistFn
) -> DataFrame:
    """For each point (root, key, item), return the ``stack`` of matching prefixes (root, key, value), shortest first.

    A prefix only matches keys with the same root. Points with no matching prefix are dropped.
    """
    sweep_window = Window.partitionBy("lane").orderBy("root", "key", desc("step"))
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    events = _lanes(points, prefixes, keep)
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        events.filter("step != 0")
        .withColumn("depth", depth)
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    # The last value pushed at a level remains valid as long as the stack is at least that deep.
    levels = [
        last(
            expr(f"if(step = 1 AND depth = {level}, value, NULL)"), ignorenulls=True
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    return (
        events.withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*levels), 1, col("depth")))
        .filter("step = 0 AND depth > 0")
        .select("item", "stack")
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and add a ``value`` that is greatest for the highest-priority rule."""
    host = _ascii_lower(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    return (
        rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host, path)
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", concat("host", "path"))
        .select(
            "host",
            "path",
            struct(length("rule").alias("length"), "verdict", "rule").alias("value"),
        )
    )


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct (host, path) that matches a rule."""
    host = col("host")
    host_key_cols = [
        substring_index(host, ".", -1).alias("root"),
        _reversed_host_key(host).alias("key"),
    ]
    with steps(urls.sparkSession) as persist:
        urls, rules = persist(urls.distinct()), persist(_rank_rules(rules))
        host_matches = _match_prefixes(
            urls.select(*host_key_cols, struct("host", "path").alias("item")),
            rules.select(
                *host_key_cols, _reversed_host_key(host).alias("value")
            ).distinct(),
            persist,
        )
        path_matches = _match_prefixes(
            persist(
                host_matches.selectExpr("explode(stack) AS root", "item")
            ).withColumn("key", col("item.path")),
            rules.select(
                _reversed_host_key(host).alias("root"),
                col("path").alias("key"),
                "value",
            ),
            persist,
        )
        best_matches = path_matches.groupBy("item").agg(
            F.max(element_at("stack", -1)).alias("best")
        )
        return materialize(
            best_matches.select("item.*", "best.rule", "best.verdict"), "url-verdicts"
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` (host plus path) and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path runs from there to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. A rule (host, path, verdict) matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, and block rules
    win ties. Unmatched URLs get the ``default`` verdict. A null rule path is treated as empty; rules with a null host
    or an unknown verdict are ignored. Duplicate rows are preserved, and existing columns with any of the four output
    names are overwritten.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    joined = parsed.join(
        _resolve_rules(parsed.select("host", "path"), rules), ["host", "path"], "left"
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))
