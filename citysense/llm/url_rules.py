"""URL filter: the longest matching allow or block rule of a rule list decides about each url.

A rule names a host and a path prefix; it fits the host with all its
subdomains.  Writing hosts with their labels reversed and dot-terminated
(`en.example.net` as `net.example.en.`) turns "this host and its subdomains"
into an interval of keys, and the intervals of a rule list nest.  Urls and
interval borders are sorted together; walking up the sorted keys, the last
border passed tells which nested rules are open (the stack), and the longest
one whose path prefix fits wins.

The sweep runs in many buckets at once.  Rows are dealt to buckets evenly,
whatever their host, so a host with a third of all urls fills no single task;
each bucket gets its own copy of the borders, two per rule host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.tables import PAGES, lower_ascii
from citysense.sources.tables import read_table

# (host, path prefix, verdict): the crawl's current rule list.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SWEEP_BUCKETS = 1024
NO_RULE_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _without_last(text: Column) -> Column:
    return F.substring(text, F.lit(1), F.length(text) - 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule list as a table (host, path, verdict)."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def open_rules_by_border(rules: DataFrame) -> DataFrame:
    """Borders of the rules' key intervals with the rules that are open from there on: (key, open)."""
    host = lower_ascii(F.col("host"))
    per_host = (
        rules.where(F.length("host") > 0)
        .select(host_key(host).alias("key"),
                F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                         F.col("path"), F.concat(host, F.col("path")).alias("rule"), F.col("verdict")).alias("entry"))
        .groupBy("key").agg(F.collect_set("entry").alias("own"))
    )
    # Every rule host with the rule hosts above it (its key's dot-terminated prefixes) and itself.
    labels = F.split(_without_last(F.col("key")), r"\.")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    lineage = per_host.select(F.col("key").alias("inner"), F.explode(prefixes).alias("key")).join(per_host, "key")
    stacks = lineage.groupBy("inner").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("key") != F.col("inner"), F.col("own")))).alias("outside"),
    )
    opening = stacks.select(F.col("inner").alias("key"), F.sort_array("inside", asc=False).alias("open"))
    # "/" is the character after ".", so the interval of "net." ends at "net/".
    closing = stacks.select(F.concat(_without_last(F.col("inner")), F.lit("/")).alias("key"),
                            F.sort_array("outside", asc=False).alias("open"))
    return opening.unionByName(closing)


def judge_urls(rows: DataFrame, rules: DataFrame, url: str = "url", buckets: int = SWEEP_BUCKETS) -> DataFrame:
    """`rows` with `host`, `path`, `rule` (host and path of the rule that decides, or NULL) and `verdict`.

    The longest rule (host and path together, then host) wins; without a rule the verdict is `allow`.  A NULL url
    or one without `://` has an empty host and path and no rule.  Repeated rows are judged alike and all kept; an
    empty table gives an empty result.  Input columns named like the four results are replaced.  A rule with an
    empty host fits nothing.
    """
    urls = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        F.pmod(F.monotonically_increasing_id(), F.lit(buckets)).cast("int").alias("bucket"),
    ).withColumn("key", host_key(F.col("host")))
    borders = open_rules_by_border(rules).select(
        "key", "open", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    sweep = Window.partitionBy("bucket").orderBy("key", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = (
        urls.unionByName(borders, allowMissingColumns=True)
        .withColumn("open", F.last("open", ignorenulls=True).over(sweep))
        .where(F.col("row").isNotNull())
    )
    judged = swept.withColumn("winner", F.filter("open", lambda r: F.startswith(F.col("path"), r["path"])))
    winner = F.get("winner", F.lit(0))
    named = {"host": F.col("host"), "path": F.col("path"), "rule": winner["rule"],
             "verdict": F.coalesce(winner["verdict"], F.lit(NO_RULE_VERDICT))}
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in named]
    return judged.select(*kept, *[value.alias(name) for name, value in named.items()])


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the crawl's rule list on the url of every page."""
    pages = read_table(spark, root, PAGES).select("page_id", "url")
    return judge_urls(pages, rule_table(spark, CRAWL_RULES)).drop("url")
