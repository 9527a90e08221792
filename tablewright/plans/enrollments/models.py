"""Regression models relating GPA, exam scores and course failure, trained on historical results."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns, map_column_values
from tablewright.plans.enrollments.scores import ASSESSMENTS
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import read_table

IS_FAILURE = {"A": False, "B": False, "C": False, "D": False, "F": True}


def _with_earned_gpa(
    spark: SparkSession, data_dir: str, enrollments: DataFrame, how: str
) -> DataFrame:
    """Join valid student GPAs to the enrollments. A GPA of 0 means not yet graded and is excluded."""
    students = read_table(spark, data_dir, "student").filter("gpa > 0 AND gpa <= 4")
    return enrollments.join(
        students.select("student_id", F.col("gpa").cast("double")), "student_id", how
    )


def _least_squares(assessment: str) -> Column:
    score = F.when(F.col(assessment).between(0, 100), F.col(assessment))
    gpa = F.when(score.isNotNull(), F.col("gpa"))
    count = F.regr_count(score, gpa)
    has_variance = F.min(gpa) < F.max(gpa)
    slope = F.when(has_variance, F.regr_slope(score, gpa))
    squared_error = F.greatest(
        F.regr_syy(score, gpa) - slope * F.regr_sxy(score, gpa), F.lit(0.0)
    )
    return F.struct(
        *alias_columns(
            assessment=F.lit(assessment),
            sample_count=count,
            slope=slope,
            intercept=F.avg(score) - slope * F.avg(gpa),
            rmse=F.when(has_variance, F.sqrt(squared_error / count)),
        )
    )


def exam_score_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of score on GPA for each of the three assessments in a single pass."""
    enrollments = _with_earned_gpa(
        spark, data_dir, read_table(spark, data_dir, "enrollment"), "inner"
    )
    fits = F.array(*[_least_squares(assessment) for assessment in ASSESSMENTS.values()])
    return enrollments.agg(fits.alias("fits")).select(F.inline("fits"))


def _risk_features() -> dict[str, Column]:
    """Center and scale the features so that a missing GPA can be imputed with a neutral 0."""
    return {
        "midterm_scaled": (F.col("midterm") - 50) / 25,
        "gpa_scaled": F.zeroifnull(F.col("gpa") - 2.5),
        "gpa_missing": F.isnull("gpa").cast("double"),
    }


def fit_failure_risk(labeled_df: DataFrame) -> Column:
    """Fit a logistic regression of ``failed`` on ``midterm`` and ``gpa``, and return it as a column expression.

    Both features have low cardinality, so the input is pre-aggregated to at most about 40,000 groups.
    This makes the cost of each training iteration independent of the input size.
    """
    counts = alias_columns(attempts=F.count("*"), failures=F.count_if("failed"))
    grouped_counts = checkpoint(labeled_df.groupBy("midterm", "gpa").agg(*counts))
    attempts, failures = grouped_counts.agg(
        F.zeroifnull(F.sum("attempts")), F.zeroifnull(F.sum("failures"))
    ).first()
    if failures in (0, attempts):
        return F.lit((failures + 1) / (attempts + 2))

    features = _risk_features()
    # Laplace smoothing (one pass and one failure across all groups) keeps coefficients finite on separable data.
    smoothed_rate = (F.col("failures") / F.col("attempts") * attempts + 1) / (
        attempts + 2
    )
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        grouped_counts.select(
            "attempts", *alias_columns(label=smoothed_rate, **features)
        )
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="attempts", regParam=1e-6, tol=1e-3
    ).fit(training_df)
    log_odds = sum(
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))


def course_failure_risk(
    spark: SparkSession, data_dir: str, score_from: str = "2025-01-01"
) -> DataFrame:
    """Predict the failure probability, as of the midterm, for each enrollment dated ``score_from`` or later.

    The model is trained only on earlier enrollments, so the returned actual outcomes serve as a holdout set.
    """
    valid_enrollments = read_table(spark, data_dir, "enrollment").filter(
        F.col("midterm").between(0, 100)
    )
    labeled_df = _with_earned_gpa(
        spark, data_dir, valid_enrollments, "left"
    ).withColumn("failed", map_column_values("grade", IS_FAILURE))
    is_holdout = F.col("enroll_date") >= F.lit(score_from).cast("date")
    risk = fit_failure_risk(labeled_df.filter(~is_holdout & F.isnotnull("failed")))
    return labeled_df.filter(is_holdout).select(
        "enrollment_id", "failed", risk.alias("fail_risk")
    )
