"""Judge URLs by a list of rules, each for a host with all its subdomains and the start of a path.

A URL is expanded into every pair of a host suffix and a folder of its path that a rule could
name. These meet the rules in an equality join on the first digits of their digests. What
shares them is compared by its full digest, and then by the rule's whole path. Of the rules that
fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table

#: Rules as host, path and verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Hexadecimal digits of a digest on which URLs and rules are joined.
SHORT_DIGEST = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case, and the path after it.

    Both are empty for a null and for a URL without ``://``. A port or user name stays part of the host.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def _digest(host: Column, folder: Column) -> Column:
    # A host holds no slash and a folder begins with one or is empty, so no two pairs give the same text.
    return F.sha2(F.concat(host, folder), 256)


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for each different host and path of ``urls`` that a rule fits.

    ``urls`` has ``host, path``; ``rules`` has ``host, path, verdict``. Only suffixes and folders as
    deep as the deepest rule are tried, so a URL with thousands of slashes costs no more than others.
    """
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"),
        "verdict",
        _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest"),
    ).withColumn("short", F.left("rule_digest", F.lit(SHORT_DIGEST)))
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.regexp_count("path", F.lit("/")))).first()
    labels, slashes = depth[0] or 0, depth[1] or 0
    suffixes = F.expr(f"transform(sequence(greatest(1, size(_labels) - {labels - 1}), size(_labels)), i -> array_join(slice(_labels, i, size(_labels)), '.'))")
    folders = F.expr(f"transform(sequence(0, least({slashes}, size(_parts) - 1)), i -> array_join(slice(_parts, 1, i), '/') || if(i > 0, '/', ''))")
    expanded = (
        urls.select("host", "path").distinct()
        .withColumns({"_labels": F.split("host", r"\."), "_parts": F.split("path", "/")})
        .select("host", "path", suffixes.alias("_suffixes"), folders.alias("_folders"))
        .withColumn("_suffix", F.explode("_suffixes"))
        .select("host", "path", "_suffix", F.explode("_folders").alias("_folder"))
        .select("host", "path", _digest(F.col("_suffix"), F.col("_folder")).alias("digest"))
        .withColumn("short", F.left("digest", F.lit(SHORT_DIGEST)))
    )
    fitting = expanded.join(listed, "short").where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
    # The longest rule decides, and of one listed with both verdicts "block" does.
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The ``page_id, url`` of every row of ``pages`` with ``host, path, rule, verdict``.

    ``rule`` is the text of the rule that decided, or null where none fits; the verdict is then
    ``otherwise``, as it is for a null url. Repeated rows are judged one by one, other columns are
    ignored, and an empty table gives no rows. Each different host and path is looked up once,
    however many pages share it.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = parsed.join(matching_rules(parsed, rules), ["host", "path"], "left")
    return found.select("page_id", "url", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules).drop("url")
