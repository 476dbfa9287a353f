"""Order reports: status transitions and cancellation risk."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    lit,
    max_by,
    struct,
    when,
)

from quayside.functions.text import is_invalid_email
from quayside.operators.history import DELETE, INSERT
from quayside.operators.joins import lookup_join
from quayside.reports.sales import Retail
from quayside.workspace import materialize

RISK_FEATURES = ("num_lines", "bad_email", "tenure_days")


def count_status_transitions(order_changes: DataFrame) -> DataFrame:
    """Count updates by old and new status, with the average order age at the time of the update.

    Before and after images are paired in one aggregation, because a self-join would fan out on redelivered rows.
    """

    def latest_for_action(action: str, *columns: Column | str) -> Column:
        return max_by(
            struct(*columns), when(col("change_action") == action, col("change_id"))
        )

    age = datediff(col("changed_at").cast("date"), "order_date").alias("age")
    updates = (
        order_changes.groupBy("order_id", "commit_version")
        .agg(
            latest_for_action(DELETE, "status").alias("old"),
            latest_for_action(INSERT, "status", age).alias("new"),
        )
        .where("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr(
            "order_id",
            "old.status AS from_status",
            "new.status AS to_status",
            "new.age",
        )
    )
    return updates.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("num_orders"),
        avg("age").alias("avg_age_days"),
    )


def predict_cancel_risk(retail: Retail, train_before: date) -> DataFrame:
    """Predict cancellation ``risk`` for orders placed on or after ``train_before``, training on earlier orders."""
    customer_features = retail.customers.select(
        "customer_id", "signup_date", is_invalid_email(col("email")).alias("bad_email")
    )
    line_counts = retail.items.groupBy("order_id").agg(count("*").alias("num_lines"))
    examples = materialize(
        lookup_join(retail.orders, customer_features, "customer_id")
        .join(line_counts, "order_id", "left")
        .selectExpr(
            "order_id",
            "order_date",
            "coalesce(num_lines, 0) AS num_lines",
            "bad_email",
            "greatest(datediff(order_date, signup_date), 0) AS tenure_days",
            "status <=> 'CANCELLED' AS was_cancelled",
        )
    )
    is_training = col("order_date") < train_before
    return (
        examples.where(~is_training)
        .drop("order_date")
        .withColumn("risk", _fit_risk_model(examples.where(is_training)))
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Orders with identical features and label are aggregated into one weighted training row.
    """
    num_cancelled, num_orders = training_df.agg(
        count_if("was_cancelled"), count("*")
    ).first()
    if num_cancelled in (0, num_orders):
        return lit(num_cancelled / max(num_orders, 1))
    weighted = training_df.groupBy(
        *RISK_FEATURES, col("was_cancelled").cast("double").alias("label")
    ).count()
    vectors = VectorAssembler(
        inputCols=list(RISK_FEATURES), outputCol="features"
    ).transform(weighted)
    model = LogisticRegression(weightCol="count").fit(vectors)
    terms = [
        col(name).cast("double") * float(weight)
        for name, weight in zip(RISK_FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
