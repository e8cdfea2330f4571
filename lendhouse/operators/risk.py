"""Overdue risk: a logistic regression over loan, application, product and borrower features.

Features are built with DataFrame expressions and the model is a Spark ML
pipeline, so both training and scoring are distributed. The fitted pipeline
is saved so later runs can score new loans without training again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.columns import micros_between
from lendhouse.schemas import LOAN_CLOSED, LOAN_OVERDUE

NUMERIC = ["amount", "requestedamount", "coverage", "term_days", "interestrate", "paymentratio",
           "processingtime", "credit_score", "client_age", "applications_count"]


def loan_features(loans: DataFrame, applications: DataFrame, products: DataFrame,
                  profile: DataFrame) -> DataFrame:
    """One row per loan with numeric features (missing values as 0 plus a missing flag) and a label."""
    a = applications.select("applicationid", "clientid", "requestedamount", "processingtime", "loanproductid",
                            "paymentratio")
    df = (loans.select("loanid", "applicationid", "amount", "startdate", "enddate", "status")
          .join(a, "applicationid", "left")
          .join(products.select("loanproductid", "interestrate"), "loanproductid", "left")
          .join(profile.select("clientid", "credit_score", "client_age", "applications_count"), "clientid", "left")
          .withColumn("coverage", F.try_divide(F.col("amount"), F.col("requestedamount")))
          .withColumn("term_days", micros_between("startdate", "enddate") / F.lit(86_400_000_000)))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    label = (F.when(F.col("status") == F.lit(LOAN_OVERDUE), 1.0)
             .when(F.col("status") == F.lit(LOAN_CLOSED), 0.0))
    return df.select("loanid", *cols, *flags, label.alias("label"))


def fit(train: DataFrame) -> PipelineModel:
    inputs = NUMERIC + [f"{c}_missing" for c in NUMERIC]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)])
    return pipeline.fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of falling overdue per loan."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(features).select("loanid", vector_to_array("probability")[1].alias("risk"))


def overdue_risk(features: DataFrame, held_out: F.Column, model_path: str) -> DataFrame:
    """Trains on labelled loans outside ``held_out``, saves the model and scores every held-out loan.

    Scoring uses the saved model, as any later scoring run does; the in-memory
    model also carries its training summary, which scoring does not need.
    """
    train = features.where(~held_out & F.col("label").isNotNull())
    fit(train).save(model_path)
    return score(PipelineModel.load(model_path), features.where(held_out))
