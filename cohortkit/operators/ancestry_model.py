"""Genetic ancestry predicted from principal-component features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUPERPOPULATIONS = ("afr", "amr", "eas", "eur", "mid", "sas")


def labelled_people(predictions: DataFrame) -> DataFrame:
    """``research_id, features, label`` of people with one row and a known label (trimmed, any case)."""
    label = F.lower(F.trim("ancestry_pred"))
    rows_of_person = F.count(F.lit(1)).over(Window.partitionBy("research_id"))
    once = predictions.select("research_id", F.col("pca_features").alias("features"), label.alias("label"), rows_of_person.alias("n")).where("n = 1")
    return once.where(F.col("label").isin(*SUPERPOPULATIONS)).drop("n")


def predict_held_out(people: DataFrame, held_out: Column) -> DataFrame:
    """``research_id`` and ``predicted`` label of the held-out people, learnt from all others."""
    index = F.array_position(F.array(*map(F.lit, SUPERPOPULATIONS)), F.col("label")) - 1
    points = people.select("research_id", held_out.alias("held_out"), index.cast("double").alias("label"), array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=1e-4).fit(points.where("not held_out"))
    names = F.array(*map(F.lit, SUPERPOPULATIONS))
    return model.transform(points.where("held_out")).select("research_id", F.get(names, F.col("prediction").cast("int")).alias("predicted"))
