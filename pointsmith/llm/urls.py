"""URL filters: listed rules first, then logistic regression on character n-grams of host and path."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Hosts made up from words that are usual in the names of unwanted and of ordinary sites.
UNWANTED = """casino-royal online-casino casino-slots best-casino777 poker-win win-big-poker bet-today sports-bets
free-bet-bonus slots-free jackpot-win win-prize-now lottery-win cheap-viagra pills-online cheap-pharmacy buy-pills-cheap
diet-pills adult-video adult-cams xxx-tube free-xxx porn-hd sex-chat hot-cams-x ads-server ad-track click-ads
track-click banner-ads adserver-track popup-ads spam-links link-farm seo-spam content-farm farm-links free-money
quick-loans payday-loans free-download-crack cracked-keys replica-watches cheap-replica free-gift-cards""".split()
ORDINARY = """city-library university chemistry-notes open-museum daily-news evening-herald weather garden-tips
recipes home-cooking history-archive music-school travel-notes science-today physics-forum local-council parks
health-service hospital railway-times bookshop poetry photo-journal software-docs developers wiki community
football-club chess astronomy maps language-course teachers research-institute journal law-review economics
architecture woodwork knitting birds marine-biology mountain-guide festival theatre cinema-reviews radio
the-other-side thanks orientation stonehenge shering trent enter station nation handbook lowlands thunder
brennerei stadtwerke tierheim entretien chouette maison jardin escuela ciudad camino""".split()


class Rule(NamedTuple):
    """``host`` with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table: ``url`` and ``blocked`` (0 or 1)."""
    fronts, ends = ("www.", "m.", "blog.", ""), (".com/en/10", ".net/de/2", ".org/fr/35", ".com/es/417", ".org/")
    rows = [(f"https://{front}{name}{ends[(i + j) % len(ends)]}", label)
            for names, label in ((UNWANTED, 1.0), (ORDINARY, 0.0))
            for i, name in enumerate(names) for j, front in enumerate(fronts)]
    return spark.createDataFrame(rows, "url string, blocked double")


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match(rules: list[Rule], h: Column, p: Column) -> Column:
    """``rule`` and ``verdict`` of the longest fitting rule, both null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is tested first
        fits = ((h == r.host) | h.endswith("." + r.host)) & p.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _cut(text: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def grams(h: Column, p: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path with marked ends; a run of digits counts as one digit."""
    marked = F.array(F.concat(F.lit("<"), h, F.lit(">")), F.concat(F.lit("{"), p, F.lit("}")))
    return F.flatten(F.transform(F.transform(marked, lambda x: F.regexp_replace(F.lower(x), "[0-9]+", "0")),
                                 lambda x: F.concat(*(_cut(x, n) for n in sizes))))


def train(labelled: DataFrame, features: int = 1 << 16, penalty: float = 0.002) -> PipelineModel:
    """Logistic regression on hashed n-grams of a table with ``url`` and ``blocked``; null urls are left out."""
    rows = labelled.filter("url is not null").select(
        grams(host(F.col("url")), path(F.col("url"))).alias("_grams"), F.col("blocked").cast("double").alias("_blocked"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_blocked", predictionCol="_prediction",
                           rawPredictionCol="_raw", probabilityCol="_probability", regParam=penalty, maxIter=60),
    ]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), replacing columns so named.

    The longest fitting rule decides; without one, the model does. A null url, or
    one without ``://``, has an empty host and path, fits no rule and is judged by
    the model as such. Each row is judged alone: no shuffle.
    """
    raw = F.col(url)
    own = pages.select(*(F.col(f"`{c}`").alias(f"_in_{i}") for i, c in enumerate(pages.columns)),
                       host(raw).alias("_host"), path(raw).alias("_path"))
    h, p = F.col("_host"), F.col("_path")
    scored = model.transform(own.withColumn("_match", match(rules, h, p)).withColumn("_grams", grams(h, p)))
    learned = F.when(F.col("_prediction") == 1.0, BLOCK).otherwise(ALLOW)
    added = {"host": h, "path": p, "rule": F.col("_match.rule"),
             "verdict": F.coalesce(F.col("_match.verdict"), learned)}
    return scored.select(*(F.col(f"_in_{i}").alias(c) for i, c in enumerate(pages.columns) if c not in added),
                         *(v.alias(k) for k, v in added.items()))
