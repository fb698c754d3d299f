"""URL filters: allow and block rules, and a classifier for every other URL.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Labelled URLs: block (spam, gambling, adult, advertising, malware) or allow. Both kinds have like paths.
LABELLED_URLS = """
block https://spam-site.test/en/12
block https://spam-mail.test/de/8410?ref=x
block https://www.spam-links.test/fr/95/
block https://link-farm.test/de/88
block https://farm-of-links.test/es/301
block https://free-casino.test/en/77
block https://www.casino-online.test/de/2040
block https://casino-bonus.test/slots/play
block https://casino-royal.test/fr/19
block https://best-slots.test/jackpot
block https://poker-bets.test/en/640
block https://win-prize.test/es/55
block https://click-and-win.test/de/310
block https://you-win.test/claim
block https://cheap-pills.test/order/viagra
block https://pills-online.test/fr/7
block https://adult-videos.test/en/1
block https://www.adult-cams.test/de/712
block https://adult-x.test/es/98
block https://xxx-tube.test/en/204
block https://porn-tube.test/fr/55
block https://hot-sex.test/en/3
block https://free-money.test/de/18
block https://payday-loans.test/apply
block https://ads-server.test/en/81
block https://www.ads-click.test/de/913
block https://track-ads.test/fr/42
block https://ad-tracker.test/es/620
block https://tracking-pixel.test/en/5
block https://download-crack.test/keygen
block https://warez-torrents.test/de/9
block https://malware-drop.test/setup.exe
block https://phishing-login.test/verify
block https://seo-spam.test/en/1030
allow https://riverside-library.test/en/12
allow https://www.city-museum.test/de/8410?ref=x
allow https://weather-report.test/fr/95/
allow https://cooking-recipes.test/de/88
allow https://garden-club.test/es/301
allow https://university-press.test/en/77
allow https://www.chess-school.test/de/2040
allow https://history-podcast.test/episodes/play
allow https://mountain-huts.test/fr/19
allow https://local-news.test/sports
allow https://violin-lessons.test/en/640
allow https://bird-watching.test/es/55
allow https://open-source-forum.test/de/310
allow https://village-hall.test/events
allow https://family-doctor.test/order/appointment
allow https://used-books.test/fr/7
allow https://film-archive.test/en/1
allow https://www.railway-timetable.test/de/712
allow https://physics-notes.test/es/98
allow https://linux-manual.test/en/204
allow https://stadtwerke-nord.test/fr/55
allow https://volkshochschule.test/en/3
allow https://kinderbuch-laden.test/de/18
allow https://wanderwege.test/apply
allow https://rathaus-aktuell.test/en/81
allow https://www.handwerker-blog.test/de/913
allow https://mairie-du-lac.test/fr/42
allow https://boulangerie-martin.test/es/620
allow https://jardin-potager.test/en/5
allow https://musique-ancienne.test/download
allow https://ayuntamiento-sur.test/de/9
allow https://noticias-del-dia.test/setup
allow https://recetas-caseras.test/verify
allow https://biblioteca-central.test/en/1030
allow https://escuela-primaria.test/de/44
allow https://knitting-patterns.test/fr/271
allow https://bicycle-repair.test/es/16
allow https://parliament-records.test/en/902
allow https://www.astronomy-club.test/de/35
allow https://hospital-guide.test/fr/608
allow https://coffee-roasters.test/es/2
allow https://maps-of-europe.test/en/417
allow https://farmers-market.test/de/1200
allow https://poetry-review.test/fr/33
allow https://photo-walks.test/es/76
allow https://www.budget-office.test/en/19
allow https://court-decisions.test/de/540
allow https://swimming-pool.test/fr/8
allow https://seed-catalogue.test/es/213
allow https://python-tutorial.test/en/66
allow https://dictionary-online.test/de/27
allow https://free-lectures.test/fr/150
allow https://best-of-jazz.test/es/4
allow https://bank-holidays.test/en/31
allow https://tax-advice.test/de/72
allow https://animal-shelter.test/fr/5
"""

BUCKETS = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _rule(verdicts: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(verdicts, key=lambda r: (len(r[0]), r[0].index("/"))):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column, shortest: int = 3, longest: int = 5) -> Column:
    """Character n-grams of the host between marks, and of the path."""
    def cut(mark: str, text: Column, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    marked = {"h": F.concat(F.lit("^"), host, F.lit("$")), "p": F.concat(path, F.lit("$"))}
    parts = [cut(mark, text, n) for mark, text in marked.items() for n in range(shortest, longest + 1)]
    return F.array_distinct(F.concat(*parts))


def labelled_urls(spark: SparkSession, table: str = LABELLED_URLS) -> DataFrame:
    """The labelled table as rows of ``url`` and ``label`` (1: block)."""
    lines = spark.range(1).select(F.explode(F.split(F.lit(table.strip()), "\n")).alias("line"))
    return lines.select(F.split_part("line", F.lit(" "), F.lit(2)).alias("url"),
                        F.col("line").startswith("block").cast("double").alias("label"))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Train on rows of ``url`` and ``label``."""
    host, path = host_and_path(F.col("url"))
    grams = labelled.select(_grams(host, path).alias("_grams"), "label")
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(featuresCol="_features", probabilityCol="_chance", rawPredictionCol="_raw",
                           predictionCol="_class", regParam=0.01, standardization=False, maxIter=50),
    ]).fit(grams)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], classifier: PipelineModel,
               url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` to every row.

    ``rules`` are pairs like ``("example.com/en/", "block")``. A rule fits its
    host and all subdomains where the path starts with the rule's; the longest
    one wins. The classifier decides the rest. Columns of these names that the
    table already has are replaced. A null or malformed URL has empty parts.
    """
    new = {"host", "path", "rule", "block_chance", "verdict"}
    host, path = host_and_path(pages[f"`{url}`"].cast("string"))
    kept = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in new]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = _rule(rules, F.col("host"), F.col("path"))
    scored = classifier.transform(parts.withColumn("_grams", _grams(F.col("host"), F.col("path"))))
    chance = vector_to_array("_chance")[1]
    return (scored.withColumns({"rule": rule, "block_chance": chance})
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("block_chance") >= threshold, "block")
                                              .otherwise("allow")))
            .drop("_grams", "_features", "_raw", "_chance", "_class"))
