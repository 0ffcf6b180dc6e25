"""URL filter: judge page addresses by host and path rules.

Each address is expanded into every host suffix combined with every leading directory of its path.
The expansions meet the rules in an equi-join on a short digest prefix; the full digest confirms a
match, and the longest confirmed rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import ascii_lower, literal_rows, starts, stored
from vigia.sources.tables import read_table

#: (host, path, action): what the crawl keeps and leaves out.
CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SHORT = 8


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A rule ``(host, directory, "allow" | "block")`` fits its host and all subdomains where the path
    starts with the directory, which must end in ``/``. The longest fitting rule wins; of two equal
    rules ``block`` wins. Without a fitting rule ``rule`` is null and the verdict is ``default``.
    Null addresses and those without ``://`` have an empty host and path. Repeated rows stay, and
    columns of ``pages`` named like an added one are replaced.
    """
    if any(not path.endswith("/") for _, path, _ in rules):
        raise ValueError("a rule's path must end in '/'")
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}).drop(
        "rule", "verdict")
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = max(host.count(".") for host, _, _ in rules) + 1
    depth = max(path.count("/") for _, path, _ in rules)

    host_parts, path_parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(starts(F.least(F.size(host_parts), F.lit(labels))),
                           lambda i: F.array_join(F.slice(host_parts, -(i + 1), i + 1), "."))
    folders = F.transform(starts(F.least(F.size(path_parts) - 1, F.lit(depth))),
                          lambda i: F.concat(F.array_join(F.slice(path_parts, 1, i + 1), "/"), F.lit("/")))
    expanded = (judged.select("host", "path").distinct()
                .withColumn("suffix", F.explode(suffixes))
                .withColumn("folder", F.explode(folders))
                .withColumn("digest", F.sha2(F.concat("suffix", "folder"), 256)))

    table = literal_rows(pages.sparkSession, ("rule_host", "rule_path", "action"), rules).select(
        F.concat(ascii_lower(F.col("rule_host")), "rule_path").alias("expression"), "action")
    table = table.withColumn("full", F.sha2("expression", 256)).withColumn(
        "short", F.substring("full", 1, _SHORT))
    found = (expanded.withColumn("short", F.substring("digest", 1, _SHORT)).join(table, "short")
             .filter(F.col("digest") == F.col("full"))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("expression"), "action", "expression")).alias("best")))
    named = found.select("host", "path", F.col("best.expression").alias("rule"),
                         F.col("best.action").alias("verdict"))
    # Stored first: a join with an aggregate by its own key could not split the rows of an address with very many pages.
    out = judged.join(stored(named, "address-verdicts"), ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))
    return out.select(*judged.columns, "rule", "verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages may be used: a verdict for every page address."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).drop("url")
