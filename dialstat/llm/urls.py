"""Allows or blocks web addresses: by rules where one fits, else by a learned judgement.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with all its subdomains, as far as the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def _grams(part: str, mark: str) -> Column:
    """Runs of three to five characters, marked so that host and path don't mix."""
    text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
        for n in (3, 4, 5)
    ]
    return F.concat(*runs)


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = url_parts(F.col("url"))
    parts = urls.withColumn("__host", host).withColumn("__path", path)
    return parts.withColumn("__grams", F.array_distinct(F.concat(_grams("__host", "h"), _grams("__path", "p"))))


def train_url_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fits the model to ``url`` and ``blocked`` (0 or 1); rows with a NULL in either are left out."""
    rows = _with_grams(labelled.select("url", F.col("blocked").cast("double").alias("__label")).dropna())
    hashing = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=features, binary=True)
    regression = LogisticRegression(
        featuresCol="__features", labelCol="__label", predictionCol="__blocked", probabilityCol="__probability", rawPredictionCol="__raw", regParam=0.01
    )
    return Pipeline(stages=[hashing, regression]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[UrlRule, ...], threshold: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict``, and ``block_score``, of every page's ``url``.

    The longest rule that fits decides; ``rule`` is NULL if none does and the
    model decides, which blocks from a score of ``threshold``. Rules are configuration, a few hundred at most. A NULL url
    has an empty host and path. Repeated rows give repeated results.
    """
    host, path = F.col("__host"), F.col("__path")
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    judged = model.transform(_with_grams(pages.select("page_id", "url"))).withColumn("__chosen", chosen)
    score = F.element_at(vector_to_array(F.col("__probability")), 2)
    return judged.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        F.col("__chosen.rule").alias("rule"),
        F.coalesce(F.col("__chosen.verdict"), F.when(score >= threshold, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        score.alias("block_score"),
    )

