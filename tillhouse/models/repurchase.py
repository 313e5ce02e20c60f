"""Churn and repeat purchase models.

Both models are backtested on the last ``horizon`` days of the data. They are trained on a snapshot one
horizon earlier, with features from each person's history up to that date and labels from the horizon
that follows it. This prevents data after the cutoff from leaking into predictions.
"""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
)

from tillhouse.models.quality import ModelResult, area_under_roc
from tillhouse.schemas import PERSON_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

_LOOKBACK_DAYS = (30, 90, 180, 365)

# Per-person aggregates over daily purchases; ``age`` is the number of days before the snapshot date.
_HISTORY_AGGREGATES = {
    "idle_days": "min(age)",
    "known_days": "max(age)",
    "active_days": "count(*)",
    "orders": "sum(orders)",
    "value": "sum(value)",
}

_FEATURES = {
    "recency": "ln(1 + idle_days)",
    "tenure": "ln(1 + known_days)",
    "frequency": "ln(active_days)",
    "repeated": "CAST(active_days > 1 AS DOUBLE)",
    "basket": "ln(1 + greatest(CAST(value AS DOUBLE), 0) / orders)",
    **{f"recent_{days}": f"ln(1 + orders_{days})" for days in _LOOKBACK_DAYS},
}

# Minimal regularisation to keep coefficients finite under collinearity or perfect separation.
_L2_REG_PARAM = 1e-4

# Floating-point sums depend on row order, so predictions are rounded to keep them deterministic.
_ROUNDING_DIGITS = 6


def churn_scores(purchases: DataFrame, horizon: int = 90) -> ModelResult:
    """Predict each person's probability of making no purchase in the next ``horizon`` days.

    Fits a logistic regression on recency, tenure, frequency and basket value. ``purchases`` must include ``order_value``.
    """
    histories = _build_histories(purchases, horizon).withColumn(
        "churned", col("later_orders") == 0
    )
    log_odds, training_metrics = _fit_glm(
        histories.where("is_training"), col("churned").cast("double"), "binomial"
    )
    probability = F.round(1 / (1 + exp(-log_odds)), _ROUNDING_DIGITS)
    scored = histories.where("NOT is_training").withColumn(
        "churn_probability", probability
    )
    auc, recency_auc, (predicted_rate, actual_rate) = run_concurrently(
        lambda: area_under_roc(scored, F.round("churn_probability", 4), "churned"),
        lambda: area_under_roc(scored, col("idle_days"), "churned"),
        lambda: scored.selectExpr(
            "avg(churn_probability)", "avg(CAST(churned AS INT))"
        ).first(),
    )
    return ModelResult(
        scored.selectExpr(
            PERSON_KEY, "as_of AS cutoff_date", "churn_probability", "churned"
        ),
        {
            "auc": auc,
            "recency_auc": recency_auc,
            "predicted_churn": predicted_rate,
            "actual_churn": actual_rate,
        }
        | training_metrics,
    )


def order_forecast(purchases: DataFrame, horizon: int = 180) -> ModelResult:
    """Forecast each person's purchase count for the next ``horizon`` days.

    Fits a linear regression on ln(1 + count) and reports errors on the same scale; without the log
    transform, a high-volume house account would dominate the fit. ``purchases`` must include ``order_value``.
    """
    histories = _build_histories(purchases, horizon)
    log_orders, training_metrics = _fit_glm(
        histories.where("is_training"), log1p("later_orders"), "gaussian"
    )
    expected_orders = F.round(expm1(greatest(log_orders, lit(0.0))), _ROUNDING_DIGITS)
    scored = histories.where("NOT is_training").withColumn(
        "expected_orders", expected_orders
    )
    forecasts_by_metric = {
        "error": "expected_orders",
        "zero_error": "0",
        "repeat_error": "horizon_orders",
    }
    errors = scored.selectExpr(
        *(
            f"avg(pow(ln(1 + {forecast}) - ln(1 + later_orders), 2)) AS {name}"
            for name, forecast in forecasts_by_metric.items()
        )
    )
    return ModelResult(
        scored.selectExpr(
            PERSON_KEY,
            "as_of AS cutoff_date",
            "expected_orders",
            "later_orders AS actual_orders",
        ),
        errors.first().asDict() | training_metrics,
    )


def _build_histories(purchases: DataFrame, horizon: int) -> DataFrame:
    """Build per-person features and next-horizon order counts at the cutoff and, for training, one horizon earlier."""
    daily_purchases = materialize(
        purchases.groupBy(PERSON_KEY, "purchase_date").agg(
            count("*").alias("orders"), F.sum("order_value").alias("value")
        )
    )
    snapshots = daily_purchases.withColumn(
        "latest", daily_purchases.agg(F.max("purchase_date")).scalar()
    ).selectExpr(
        "*",
        f"stack(2, false, latest - {horizon}, true, latest - {2 * horizon}) AS (is_training, as_of)",
    )
    with_age = snapshots.withColumn("age", datediff("as_of", "purchase_date")).where(
        f"age >= -{horizon}"
    )

    def sum_orders_between(min_age: int, max_age: int, name: str) -> Column:
        return F.expr(
            f"sum(IF(age BETWEEN {min_age} AND {max_age}, orders, 0)) AS {name}"
        )

    histories = with_age.groupBy(PERSON_KEY, "is_training", "as_of").agg(
        *(
            F.expr(f"{aggregate} FILTER (WHERE age >= 0) AS {name}")
            for name, aggregate in _HISTORY_AGGREGATES.items()
        ),
        *(sum_orders_between(0, days - 1, f"orders_{days}") for days in _LOOKBACK_DAYS),
        sum_orders_between(0, horizon - 1, "horizon_orders"),
        sum_orders_between(-horizon, -1, "later_orders"),
    )
    features = {name: F.expr(expr) for name, expr in _FEATURES.items()}
    return materialize(histories.where("active_days > 0").withColumns(features))


def _fit_glm(
    train_df: DataFrame, label: Column, family: str
) -> tuple[Column, dict[str, float]]:
    """Fit a GLM and return its linear predictor as a column expression, along with training metrics.

    Falls back to an intercept-only model if there are too few rows or all labels are equal. The
    fallback is logged as a warning and reported as ``is_constant``.
    """
    labelled_df = train_df.withColumn("label", label)
    num_rows, label_sum, min_label, max_label = labelled_df.selectExpr(
        "count(*)", "sum(label)", "min(label)", "max(label)"
    ).first()
    metrics = {
        "training_rows": num_rows,
        "is_constant": num_rows <= len(_FEATURES) or min_label == max_label,
    }
    if metrics["is_constant"]:
        logger.warning(
            "The %d training rows are too few or too alike to learn from; predicting a constant",
            num_rows,
        )
        label_sum = label_sum or 0.0
        odds = (label_sum + 1) / (num_rows - label_sum + 1)
        mean = label_sum / max(num_rows, 1)
        return log(lit(odds)) if family == "binomial" else lit(mean), metrics
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family=family, regParam=_L2_REG_PARAM).fit(
        features_df.select("features", "label")
    )
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(_FEATURES, model.coefficients, strict=True)
    )
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms])), metrics
