"""Allow or block page URLs by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  Everything runs as Spark SQL
expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """``urls`` plus the ``host`` (A-Z lower-cased) and ``path`` of the column ``url``.

    Both are empty for null and for a text without ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER),
            "path": F.regexp_extract(url, PARTS, 2),
        }
    )


def matched_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule ``host/path`` fits its host and all subdomains, if the URL's path starts with
    the rule's.  The rules are part of the plan; this is meant for hand-kept lists.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"), r)):
        host, path = rule.split("/", 1)
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits & F.col("path").startswith("/" + path), value).otherwise(fitting)
    return fitting


def _features(rows: DataFrame, sizes: Sequence[int], buckets: int) -> DataFrame:
    """Adds ``features``: hashed n-grams of the host (marked at both ends) and of the path."""

    def grams(text: Column, size: int, mark: str) -> Column:
        # Each match takes one character and looks ahead for the rest, so the whole text is read once.
        found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(mark), gram))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.col("path")
    terms = F.concat(*[grams(host, n, "h") for n in sizes], *[grams(path, n, "p") for n in sizes])
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="_terms", outputCol="features")
    return hashed.transform(rows.withColumn("_terms", terms)).drop("_terms")


def train_url_model(
    labelled: DataFrame, sizes: Sequence[int], buckets: int, max_rows: int
) -> LogisticRegressionModel | None:
    """Fit on ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    Uses each URL once and at most ``max_rows`` of them, those with the least hashes.
    None if they don't hold both verdicts.
    """
    rows = labelled.where(F.col("verdict").isin("allow", "block")).select("host", "path", "verdict").distinct()
    sample = (
        rows.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict")
        .limit(max_rows)
        .withColumn("label", (F.col("verdict") == "block").cast("double"))
    )
    data = _features(sample, sizes, buckets).select("label", "features").persist()
    if data.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(data)
    data.unpersist()
    return model


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    sizes: Sequence[int] = (3, 4),
    buckets: int = 1 << 18,
    max_rows: int = 5000,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row.

    ``labelled`` has ``url`` and ``verdict``.  The rule that fits decides; without one, a
    URL is blocked if the model finds that likelier than not.  If the labels don't
    hold both verdicts there is no model: ``block_score`` is null and such URLs are allowed.
    Null and malformed URLs have an empty host and path and are judged like any other.
    Very long URLs are read whole, in time that grows with their length.
    """
    model = train_url_model(with_host_and_path(labelled), sizes, buckets, max_rows)
    rows = with_host_and_path(pages.select("page_id", "url")).withColumn("_fit", matched_rule(rules))
    if model is None:
        scored = rows.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_features(rows, sizes, buckets)).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "_fit.rule", F.coalesce("_fit.verdict", learned).alias("verdict"), "block_score"
    )
