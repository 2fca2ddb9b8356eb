import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwise.plans.models import fit_churn_model, member_churn_model, member_features
from shelfwise.sources import Tables


def test_churn_model_beats_chance_on_held_out_members(spark, sf001):
    t = Tables.load(spark, sf001)
    data = member_features(t, dt.date(2025, 6, 1), 180)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    assembler, model = fit_churn_model(train)
    scored = model.transform(assembler.transform(test))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7


def test_churn_scores_every_member(spark, sf001):
    t = Tables.load(spark, sf001)
    out = member_churn_model(t)
    assert out.count() == t.members.count()
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
