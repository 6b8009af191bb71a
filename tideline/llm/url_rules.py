"""Allow and block rules for URLs, each for a host with its subdomains and the paths that begin alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import column, materialize

# After the scheme: the host up to the path, query or fragment, then the path up to the last two.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No UTF-8 text holds this byte, so a key followed by it comes after all longer texts that begin with the key.
AFTER_ALL = b"\xff"
START, END, URL_KEY = 0, 1, 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``, and for NULL."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.regexp_extract(url, URL, 2)


def prefix_key(labels: Column, path: Column) -> Column:
    """Sort key of a host, given by its labels from the last one on, and a path. No host holds a slash, so keys are unambiguous."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: ``id, rule, verdict``, only for URLs that one fits.

    ``urls`` has a unique ``id``, ``host`` and ``path``; ``rules`` has ``host, path, verdict``, each host and path once.

    A sort-merge range join. With host labels reversed, a rule fits the keys of one interval: those that begin
    with its own. Keys of a URL are made for its host and the parent domains as deep as some rule. All are sorted and
    cut into ranges of equal size, each of which also gets the intervals that reach into it. A sweep through a range
    counts intervals opened and not yet closed. That is the height of the stack of nested rules, and
    its top is the rule that last opened at this height.
    """
    labels = F.reverse(F.split("host", r"\."))
    depths = rules.select(F.size(F.split("host", r"\.")).alias("depth")).agg(F.collect_set("depth")).scalar()  # labels of a host: few
    deep = F.array_intersect(F.sequence(F.lit(1), F.size("labels")), depths)
    keys = (urls.select("id", "path", labels.alias("labels")).select("id", "path", "labels", F.explode(deep).alias("depth"))
            .select("id", prefix_key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key")))
    # equal keys are spread by id
    ranges = materialize(keys.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()), "url-ranges")
    bounds = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    every = bounds.agg(F.collect_list(F.struct("range", "first", "last"))).scalar()  # as many as there are partitions
    spans = rules.select(F.concat("host", "path").alias("rule"), "verdict", prefix_key(labels, F.col("path")).alias("key"))
    closing = F.concat("key", F.lit(AFTER_ALL))
    reached = F.filter("ranges", lambda r: (F.col("key") <= r["last"]) & (closing >= r["first"]))
    spans = spans.withColumn("ranges", every).select("rule", "verdict", "key", F.explode(reached).alias("in"))
    top = F.struct("rule", "verdict")
    edges = spans.select(F.col("in.range").alias("range"), F.inline(F.array(
        F.struct(F.col("key").alias("key"), F.lit(START).alias("kind"), top.alias("top")),
        F.struct(closing.alias("key"), F.lit(END).alias("kind"), F.lit(None).cast("struct<rule string, verdict string>").alias("top")))))
    events = edges.withColumn("id", F.lit(None).cast("long")).unionByName(
        ranges.select("range", "key", F.lit(URL_KEY).alias("kind"), "id"), allowMissingColumns=True)
    sweep = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    height = F.sum(F.when(F.col("kind") == START, 1).when(F.col("kind") == END, -1).otherwise(0)).over(sweep)
    same_height = Window.partitionBy("range", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    fitting = (events.withColumn("height", height).withColumn("top", F.last("top", ignorenulls=True).over(same_height))
               .where((F.col("kind") == URL_KEY) & (F.col("height") > 0)))
    longest = F.max_by("top", F.struct(F.char_length("top.rule"), "top.rule"))
    return fitting.groupBy("id").agg(longest.alias("top")).select("id", "top.rule", "top.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; these replace columns of the same names.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains, where the path begins with
    the rule's. The longest one decides; of equal ones, that with the last verdict in the alphabet, so that
    ``block`` wins over ``allow``. URLs that no rule fits have no ``rule`` and get ``otherwise``. NULL URLs, and texts that
    are none, have an empty host and path. Rules without host or path are left out. Repeated rows stay.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in added]
    host, path = host_and_path(column(url_column))
    rows = materialize(pages.select(F.struct(*[column(c) for c in kept] or [F.lit(0).alias("none")]).alias("row"), host.alias("host"), path.alias("path"),
                                    F.monotonically_increasing_id().alias("id")), "urls")
    distinct = (rules.where("host is not null and path is not null").groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
                .agg(F.max("verdict").alias("verdict")))
    judged = rows.join(match_rules(rows, distinct), "id", "left")
    return judged.select(*[F.col("row").getField(c).alias(c) for c in kept], "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
