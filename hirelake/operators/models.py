"""Learned views of stored postings with Spark MLlib: role profiles from
skill sets (k-means) and salary estimates for unsalaried postings (linear
regression). Feature building, training and scoring all run as distributed
Spark jobs; only model coefficients and the skill vocabulary (capped by
``vocab_size``) live on the driver."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import clean_skill, normalize_title
from hirelake.operators.cleaning import clean_landed_postings
from hirelake.operators.quality import PLACEHOLDER_SKILL


def posting_skill_sets(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per stored posting with its distinct cleaned skills."""
    ids = jobs.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    sk = (
        skills.where(F.col("job_id").isNotNull() & (F.col("skill") != PLACEHOLDER_SKILL))
        .select("job_id", clean_skill(F.col("skill")).alias("skill"))
        .where(F.col("skill") != "")
        .groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    )
    return ids.join(sk, "job_id", "left").select(
        "job_id", F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))


def posting_skill_clusters(jobs: DataFrame, skills: DataFrame, k: int = 8, num_features: int = 1 << 16,
                           top: int = 5, seed: int = 7) -> DataFrame:
    """Cluster postings by their skill sets and describe each cluster.

    Every skill counts: sets become binary vectors of hashed skills, so no
    vocabulary is kept, and k-means groups them. Postings without skills have
    the zero vector. Output: ``job_id, cluster, cluster_size, profile`` where
    ``profile`` lists the cluster's ``top`` most common skills (ties by skill),
    null for a cluster without any."""
    sets = posting_skill_sets(jobs, skills)
    hashed = HashingTF(inputCol="skills", outputCol="features", numFeatures=num_features, binary=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[hashed, km]).fit(sets)
    assigned = model.transform(sets).select("job_id", "skills", F.col("cluster").cast("int"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    counts = (
        assigned.select("cluster", F.explode("skills").alias("skill"))
        .groupBy("cluster", "skill").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("skill"))
    profile = (
        counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
        .groupBy("cluster")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "skill"))), lambda x: x["skill"])
             .alias("profile"))
    )
    return assigned.join(sizes, "cluster").join(profile, "cluster", "left").select(
        "job_id", "cluster", "cluster_size", "profile")


def _features(rows: DataFrame) -> DataFrame:
    """Text fields as one token list per posting: title words, the company
    and location as whole tokens, and the skills."""
    title = F.coalesce(normalize_title(F.col("title")), F.lit(""))
    return rows.select(
        "*",
        F.concat(
            F.transform(F.split(title, " "), lambda w: F.concat(F.lit("t:"), w)),
            F.array(F.concat(F.lit("c:"), F.coalesce(F.lower("company"), F.lit("")))),
            F.array(F.concat(F.lit("l:"), F.coalesce(F.lower("location"), F.lit("")))),
            F.transform("skills", lambda s: F.concat(F.lit("s:"), clean_skill(s))),
        ).alias("tokens"),
    )


# Ridge strengths tried; the largest shrinks the model to the mean salary,
# so the chosen model is never far worse than predicting the mean.
REG_GRID = [1.0, 100.0, 1e4, 1e6]


def salary_model(train: DataFrame, num_features: int = 1 << 14, seed: int = 13):
    """Fit a ridge regression of ``avg_salary`` on hashed tokens, choosing
    the ridge strength on a held-out fifth of ``train``."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
    tvs = TrainValidationSplit(estimator=Pipeline(stages=[tf, lr]), estimatorParamMaps=grid,
                               evaluator=RegressionEvaluator(metricName="rmse"), trainRatio=0.8, seed=seed)
    return tvs.fit(_features(train).withColumn("label", F.col("avg_salary").cast("double"))).bestModel


def salary_training_rows(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Stored postings (one row per id, least salary) with their skills."""
    one = (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min(F.struct("avg_salary", "title", "company", "location")).alias("_r"))
        .select("job_id", "_r.*")
    )
    return one.join(posting_skill_sets(jobs, skills), "job_id")


def unsalaried_postings(postings: DataFrame) -> DataFrame:
    """Landed ids with no usable salary on any delivery, with their latest
    delivered title, employer, location and skills."""
    clean_all = clean_landed_postings(postings, require_salary=False)
    salaried = clean_all.where(F.col("salary_min").isNotNull()).select("job_id").distinct()
    latest = (
        clean_all.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.max(F.struct("ingest_date", "page", "title", "company", "location", "skills")).alias("_r"))
        .select("job_id", "_r.title", "_r.company", "_r.location", "_r.skills")
    )
    return latest.join(salaried, "job_id", "left_anti")


def salary_regression(jobs: DataFrame, skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Estimated average salary for landed postings that carry none, from a
    model trained on stored postings: ``job_id, title, company, location,
    estimated_salary``."""
    model = salary_model(salary_training_rows(jobs, skills))
    scored = model.transform(_features(unsalaried_postings(postings)))
    return scored.select("job_id", "title", "company", "location",
                         F.col("prediction").alias("estimated_salary"))
