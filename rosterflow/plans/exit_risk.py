"""Exit risk: score people for leaving service, trained on recorded exits.

Features are per-person aggregates of appointments, ranks and awards plus
age and service length from the person extract (never the staff status or
the exits themselves). A gradient-boosted tree model from Spark ML is fitted
on people outside the held-out set and scores everyone. Feature building is
grouped aggregation on person_id; training runs distributed in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import padded_date8, valid_calendar_date
from rosterflow.plans.staffing import ENDED, SERVING

AWARD = "奖励"        # category text of an award (the other category is a sanction)
RETIREMENT = "退休"   # change reason text of a post ended by retirement
TRANSFER_OUT = "调出"  # change reason text of a post ended by a transfer out
RANK_VALID = "有效"    # status text of a rank grant in force


def _year(c) -> F.Column:
    d8 = padded_date8(c)
    return F.when(d8.isNotNull(), F.substring(d8, 1, 4).cast("int"))


def person_features(persons: DataFrame, appointments: DataFrame, ranks: DataFrame,
                    awards: DataFrame, reference_year: int) -> DataFrame:
    """One row per distinct person_id with numeric features."""
    ids = persons.select("person_id").distinct()
    birth = (persons.filter(valid_calendar_date("birth_date").isNotNull())
             .groupBy("person_id").agg(F.min(F.substring("birth_date", 1, 4).cast("int")).alias("birth_year")))
    work = persons.groupBy("person_id").agg(F.min(_year("work_start_date")).alias("work_year"))
    status = F.trim(F.col("status"))
    ap = appointments.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum((status == SERVING).cast("int")).alias("serving"),
        F.sum((status == ENDED).cast("int")).alias("ended"),
        F.sum((F.col("change_reason") == RETIREMENT).cast("int")).alias("retire_reason"),
        F.sum((F.col("change_reason") == TRANSFER_OUT).cast("int")).alias("transfer_reason"),
        F.max(_year("start_date")).alias("last_start"),
        F.max(_year("end_date")).alias("last_end"),
        F.max(F.struct(padded_date8("start_date"), status.alias("s")))["s"].alias("last_status"))
    rk = ranks.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("ranks"),
        F.sum((F.col("status") == RANK_VALID).cast("int")).alias("valid_ranks"),
        F.max(_year("approved_date")).alias("last_rank"))
    aw = awards.groupBy("person_id").agg(
        F.sum((F.col("category") == AWARD).cast("int")).alias("awards"),
        F.sum((F.col("category") != AWARD).cast("int")).alias("sanctions"))
    df = (ids.join(birth, "person_id", "left").join(work, "person_id", "left")
          .join(ap, "person_id", "left").join(rk, "person_id", "left").join(aw, "person_id", "left"))
    ref = F.lit(reference_year)
    return df.select(
        "person_id",
        F.coalesce(ref - F.col("birth_year"), F.lit(-1)).cast("double").alias("age"),
        F.coalesce(ref - F.col("work_year"), F.lit(-1)).cast("double").alias("service_years"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("posts", "serving", "ended", "retire_reason", "transfer_reason", "ranks",
                    "valid_ranks", "awards", "sanctions")],
        F.coalesce(ref - F.col("last_start"), F.lit(-1)).cast("double").alias("since_last_start"),
        F.coalesce(ref - F.col("last_end"), F.lit(-1)).cast("double").alias("since_last_end"),
        F.coalesce(ref - F.col("last_rank"), F.lit(-1)).cast("double").alias("since_last_rank"),
        (F.col("last_status") == SERVING).cast("double").alias("last_post_serving"),
    )


FEATURES = ["age", "service_years", "posts", "serving", "ended", "retire_reason", "transfer_reason",
            "ranks", "valid_ranks", "awards", "sanctions", "since_last_start", "since_last_end",
            "since_last_rank", "last_post_serving"]


def held_out(person_id) -> F.Column:
    """People kept out of training: the 17th ID character is 0, 1 or 2."""
    return F.substring(person_id, 17, 1).isin("0", "1", "2")


def exit_prediction(persons: DataFrame, appointments: DataFrame, ranks: DataFrame,
                    awards: DataFrame, exits: DataFrame, reference_year: int = 2026,
                    seed: int = 7) -> DataFrame:
    """Probability of leaving for every distinct person_id in persons."""
    feats = person_features(persons, appointments, ranks, awards, reference_year)
    labels = exits.select("person_id").distinct().withColumn("label", F.lit(1.0))
    data = (feats.join(labels, "person_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .fillna(-1.0, subset=FEATURES))
    train = data.filter(~held_out(F.col("person_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=40, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("person_id", vector_to_array("probability")[1].alias("exit_probability"))
