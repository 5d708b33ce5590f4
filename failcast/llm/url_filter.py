"""Allow or block web addresses by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.  It learns
from a small table of labelled addresses.  All steps are DataFrame functions and MLlib.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled addresses that the model learns from at most.
MOST_LABELLED = 20_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def add_host_and_path(urls: DataFrame) -> DataFrame:
    """Split `url` after its first ://; the host ends at /, ? or #, the path at ? or #.  Both are empty for null or other texts."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    return urls.withColumns({"host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, CAPITALS.lower()),
                             "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule, as host and start of the path, that fits host and path; subdomains count."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        out = F.when(fits, rule).otherwise(out)
    return out


def _grams(size: int = 3) -> Column:
    """Character n-grams of host and path, with the ends marked; digits count as one sign."""
    text = F.concat(F.lit("^"), "host", F.lit(" "), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: text.substr(i, F.lit(size)))


def train_url_model(labelled: DataFrame) -> PipelineModel | str:
    """Learn from rows of host, path and verdict (allow or block); with one verdict only, that is the answer to everything.

    At most MOST_LABELLED different addresses are used, in an order that depends on the address alone.
    """
    rows = labelled.where(F.col("verdict").isin("allow", "block")).select("host", "path", "verdict").distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "verdict").limit(MOST_LABELLED)
    rows = rows.select(_grams().alias("grams"), (F.col("verdict") == "block").cast("double").alias("blocked")).cache()
    kinds = [r["blocked"] for r in rows.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        return "block" if kinds == [1.0] else "allow"
    terms = HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="terms")
    regression = LogisticRegression(featuresCol="terms", labelCol="blocked", regParam=1e-3, maxIter=30, probabilityCol="chance", rawPredictionCol="margin", predictionCol="answer")
    model = Pipeline(stages=[terms, regression]).fit(rows)
    rows.unpersist()
    return model


def judge_urls(urls: DataFrame, rules: Mapping[str, str], model: PipelineModel | str) -> DataFrame:
    """Add host, path, rule (the longest that fits, else null) and verdict: the rule's, else the model's."""
    urls = add_host_and_path(urls).withColumn("rule", fitting_rule(rules))
    if isinstance(model, str):
        answer = F.lit(model)
    else:
        urls = model.transform(urls.withColumn("grams", _grams())).drop("grams", "terms", "margin", "chance")
        answer = F.when(F.col("answer") == 1, "block").otherwise("allow")
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item))
    return urls.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.coalesce("rule", F.lit(""))), answer)).drop("answer")


def page_verdicts(spark, folder: str) -> DataFrame:
    """Allow or block each page; the model learns from the addresses that the rules decide."""
    urls = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    ruled = judge_urls(urls, RULES, "").where("rule is not null")
    return judge_urls(urls, RULES, train_url_model(ruled)).select("page_id", "host", "path", "rule", "verdict")
