"""Human-readable labels and messages for scores, models and published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.common import format_fixed_point


def verdict(prediction: Column) -> Column:
    """Map a prediction to the label shown to sales staff, or null if there is no prediction."""
    positive_case = F.when(prediction == 1, "likely to purchase")
    return positive_case.when(prediction == 0, "unlikely to purchase")


def percent_text(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place, e.g. '80.1%'."""
    return F.concat(format_fixed_point(probability * 100, 1), F.lit("%"))


def format_registration_message(model_family: Column, f1_score: Column) -> Column:
    """Build the message recorded when a model is registered."""
    return F.concat(
        F.lit("Register best model: "),
        model_family,
        F.lit(", F1="),
        format_fixed_point(f1_score, 4),
    )


def format_publication_message(artifact: Column) -> Column:
    """Build the message recorded when a processed table is published."""
    return F.concat(F.lit("Upload processed "), artifact)
