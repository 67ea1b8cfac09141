"""Learned models over the sales sheet and shop listings, trained and applied with Spark ML.

Training and scoring run as distributed Spark ML stages (indexers, encoders,
hashing, linear and Bayes models, k-means); nothing is collected to the driver
but fitted coefficients. Each model holds out a seeded random part of the rows
and reports on it, so its quality can be checked against a trivial baseline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.text import fold
from salescope.plans.analytics import region_mix
from salescope.plans.sheet import with_global_sales

HOLDOUT = "held_out"


def _split(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Mark a seeded random ``fraction`` of rows as held out (all rows are kept)."""
    return df.withColumn(HOLDOUT, F.rand(seed) < fraction)


def predict_release_sales(typed: DataFrame, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Predict each release's worldwide sales from platform, genre, publisher and year.

    A linear model on ``ln(1 + sales)`` with one-hot categories and the year
    (missing years take the training mean) is fitted on rows with known sales
    outside the hold-out; every release is scored. ``predicted_sales`` is in
    the sheet's units.
    """
    rows = with_global_sales(typed).withColumn("year_num", F.year("year").cast("double"))
    rows = _split(rows, holdout, seed).withColumn("label", F.log1p(F.col("global_sales").cast("double")))
    train = rows.where(~F.col(HOLDOUT) & F.col("label").isNotNull())
    mean_year = train.agg(F.avg("year_num")).first()[0] or 0.0
    rows = rows.withColumn("year_num", F.coalesce("year_num", F.lit(mean_year)))
    train = train.withColumn("year_num", F.coalesce("year_num", F.lit(mean_year)))
    cats = ["platform", "genre", "publisher"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["year_num"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(rows)
    return scored.select(
        "name",
        "platform",
        "genre",
        "publisher",
        "year",
        "global_sales",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_sales"),
        HOLDOUT,
    )


def _predict_genres(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to ``rows`` by a model that learns from ``train`` alone.

    Words (lower-cased, split on non-letters) are hashed into term counts, weighted by
    IDF and fed to a multinomial naive Bayes model.
    """
    stages = [
        StringIndexer(inputCol="genre", outputCol="_label", handleInvalid="skip"),
        RegexTokenizer(inputCol="name", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=1 << 18),
        IDF(inputCol="_counts", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_genre", modelType="multinomial", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    # Every row is scored, genre known or not, so the label indexer is left out.
    scored = PipelineModel(model.stages[1:]).transform(rows)
    names = F.array(*[F.lit(x) for x in model.stages[0].labels])
    return scored.select(*rows.columns, F.element_at(names, F.col("_genre").cast("int") + 1).alias("predicted_genre"))


def genre_from_title(titles: DataFrame, holdout: float = 0.2, seed: int = 13) -> DataFrame:
    """Predict the genre of every row with a name from the words of its title.

    ``titles`` holds ``name`` and ``genre``; the model learns from the rows with a known
    genre outside the hold-out.
    """
    rows = _split(titles.where(F.col("name").isNotNull()).select("name", "genre"), holdout, seed)
    train = rows.where(~F.col(HOLDOUT) & F.col("genre").isNotNull())
    return _predict_genres(train, rows).select("name", "genre", "predicted_genre", HOLDOUT)


def genre_from_title_accuracy(titles: DataFrame, parts: int = 5) -> DataFrame:
    """How often each genre is predicted right for titles that the model has not seen.

    Titles, without case and surrounding white space, are dealt into ``parts``; each part
    is predicted by a model that learns from the others. One row per genre: ``listings``,
    ``correct``, ``accuracy``, and the ``baseline_accuracy`` of always guessing the
    commonest genre. A missing name counts as a title without words.
    """
    known = titles.where("genre is not null").select(F.coalesce("name", F.lit("")).alias("name"), "genre")
    known = known.withColumn("part", F.pmod(F.xxhash64(fold("name")), F.lit(parts)))
    scored = [_predict_genres(known.where(F.col("part") != i), known.where(F.col("part") == i)) for i in range(parts)]
    by_genre = reduce(DataFrame.unionByName, scored).groupBy("genre").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("genre") == F.col("predicted_genre")).alias("correct")
    )
    # One row per genre, so a single ordered window is small.
    commonest = F.first("genre").over(Window.orderBy(F.desc("listings"), "genre"))
    return by_genre.select(
        "genre", "listings", "correct", (F.col("correct") / F.col("listings")).alias("accuracy"), (F.col("genre") == commonest).cast("double").alias("baseline_accuracy")
    )


def publisher_region_clusters(typed: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """Cluster publishers into ``k`` groups by the regional mix of their sales (k-means)."""
    mix = region_mix(typed, "publisher").dropna(subset=["share_na", "share_eu", "share_jp", "share_other"])
    assembled = VectorAssembler(
        inputCols=["share_na", "share_eu", "share_jp", "share_other"], outputCol="features"
    ).transform(mix)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(
        "publisher", F.col("cluster").cast("int").alias("cluster"), "share_na", "share_eu", "share_jp", "share_other"
    )
