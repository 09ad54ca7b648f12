from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.plans.exit_risk import held_out


def test_exit_prediction_auc_on_held_out(spark, sf01):
    scores = jobs.exit_prediction(spark, sf01)
    persons = spark.read.parquet(f"{sf01}/persons.parquet").select("person_id").distinct()
    assert scores.count() == persons.count()
    assert scores.filter((F.col("exit_probability") < 0) | (F.col("exit_probability") > 1)).count() == 0
    exits = spark.read.parquet(f"{sf01}/exits.parquet").select("person_id").distinct().withColumn("label", F.lit(1.0))
    test = (scores.filter(held_out(F.col("person_id"))).join(exits, "person_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="exit_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    assert auc >= 0.75, auc
