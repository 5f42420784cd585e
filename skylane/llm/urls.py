"""Allow and block rules for URLs, found by a sorted sweep over host keys.

The labels of a host in reverse order, each followed by a full stop
(``net.example.blog.``), make the hosts below a rule's host one interval of keys.
Rules and URLs are sorted together by key. Where an interval opens or closes, the
stack of rules that are open from there on is known; each URL takes the last stack
before it and picks the longest rule whose path its own path starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(name, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(name: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Keys at which the open rules change, each with the rules open from there on (``stack``)."""
    labels = F.split("host", r"\.")
    hosts = rules.select("host").distinct()
    above = hosts.select("host", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))).alias("up", "above"))
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict")
    own = rules.groupBy(F.col("host").alias("above")).agg(F.collect_set(rule).alias("own"))
    open_at = above.join(own, "above").groupBy("host")
    within = open_at.agg(F.flatten(F.collect_list("own")).alias("inside"), F.flatten(F.collect_list(F.when(F.col("up") > 0, F.col("own")))).alias("outside"))
    key = host_key(F.col("host"))
    after = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))  # "/" follows "." in code point order
    return within.withColumn("key", key).select(
        F.explode(F.array(F.struct("key", F.col("inside").alias("stack")), F.struct(after.alias("key"), F.col("outside").alias("stack")))).alias("edge")
    ).select("edge.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    hosts below it if the URL's path starts with the rule's; the longest rule wins
    (block before allow among equal ones). URLs without a rule get ``default`` and a
    null rule, as do null URLs. The pages are dealt over ``sweeps`` sorted sweeps
    (default: the number of shuffle partitions), so a host that holds most pages is
    spread as well; each sweep reads all rules.
    """
    spark = pages.sparkSession
    sweeps = sweeps or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.pmod(F.xxhash64("page_id", "url"), F.lit(sweeps)).alias("sweep"))
    edges = _stacks(rules).select("key", "stack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"))
    both = urls.withColumn("key", host_key(F.col("host"))).unionByName(edges, allowMissingColumns=True)
    before = Window.partitionBy("sweep").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("open", F.last("stack", ignorenulls=True).over(before)).where("host IS NOT NULL")
    best = F.array_max(F.transform(F.filter("open", lambda r: F.col("path").startswith(r.path)), lambda r: F.struct(r.size, r.verdict, r.rule)))
    return found.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
