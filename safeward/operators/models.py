"""Learned models: text classifiers for category and severity, and a model of
which pending follow-up actions are likely to be finished late.

Training and scoring are Spark ML pipelines: tokenising, hashing term
frequencies and fitting run as distributed jobs over the whole table; only
model coefficients (bounded by the feature width) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_base, stored_rows
from .joins import spread_join

#: Held-out rows for measuring accuracy: every fifth incident id.
def default_holdout(id_col: str = "incident_id") -> Column:
    return F.col(id_col) % 5 == 0


def _text_features(text_col: str, num_features: int) -> list:
    return [
        # Lower-cases before splitting, so letter case never changes a prediction.
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+",
                       toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
    ]


def train_text_classifier(df: DataFrame, text_col: str, label_col: str, labels: Sequence[str],
                          holdout: Column, out: str, id_col: str = "incident_id",
                          num_features: int = 1 << 16, reg: float = 0.01) -> DataFrame:
    """Fit on labelled non-holdout rows; predict ``out`` for every row with text.

    ``labels`` fixes the label vocabulary, so predictions are always one of
    them. Returns ``(id_col, out, in_training)``.
    """
    # Materialised once: the feature fit, the iterative training and the
    # scoring each read it, and none of them should re-run the cleaning.
    checkpoint_base(df.sparkSession)
    data = (
        df.filter(F.col(text_col).isNotNull())
        .select(id_col, text_col, label_col, holdout.alias("_holdout"))
        .checkpoint(eager=True)
    )
    label_ix = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label_col)) - 1
    train = (
        data.filter(F.col(label_col).isNotNull() & ~F.col("_holdout"))
        .withColumn("_label", label_ix.cast("double"))
    )
    model = Pipeline(stages=_text_features(text_col, num_features) + [
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg,
                           elasticNetParam=0.0, maxIter=15, family="multinomial"),
    ]).fit(train)
    scored = model.transform(data)
    names = F.array(*[F.lit(v) for v in labels])
    return scored.select(
        id_col,
        F.element_at(names, F.col("prediction").cast("int") + 1).alias(out),
        (F.col(label_col).isNotNull() & ~F.col("_holdout")).alias("in_training"),
    )


def late_risk(actions: DataFrame, incidents: DataFrame, staff: DataFrame,
              reg: float = 0.01) -> DataFrame:
    """Probability that each pending action with a due date will be finished late.

    Learns from done actions whose punctuality is known (late or on time),
    using the incident's severity and category, the assignee's department,
    how long after the incident the action was due, and how many actions the
    assignee carries. Returns ``(action_id, incident_id, staff_id, due_date,
    late_risk)`` for pending actions, riskiest first.
    """
    load = actions.groupBy("staff_id").agg(F.count("*").alias("staff_load"))
    placed = spread_join(
        actions.select("action_id", "incident_id", "staff_id", "due_date", "status", "overdue_status"),
        incidents.select("incident_id", "severity", "category", "event_ts"), "incident_id")
    placed = spread_join(placed, staff.select("staff_id", "department"), "staff_id")
    # Stored, because fitting passes over these rows many times.
    base = stored_rows(
        spread_join(placed, load, "staff_id")
        .withColumns({
            "severity": F.coalesce("severity", F.lit("unknown")),
            "category": F.coalesce("category", F.lit("unknown")),
            "department": F.coalesce("department", F.lit("unknown")),
            "lead_days": F.coalesce(
                F.datediff("due_date", F.to_date("event_ts")).cast("double"), F.lit(0.0)),
            "staff_load": F.coalesce("staff_load", F.lit(0)).cast("double"),
        }), "late-risk")
    cats = ["severity", "category", "department"]
    stages = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep") for c in cats]
    stages += [OneHotEncoder(inputCols=[f"_{c}_ix" for c in cats],
                             outputCols=[f"_{c}_oh" for c in cats], handleInvalid="keep")]
    stages += [VectorAssembler(inputCols=[f"_{c}_oh" for c in cats] + ["lead_days", "staff_load"],
                               outputCol="_features"),
               LogisticRegression(featuresCol="_features", labelCol="_late", regParam=reg,
                                  probabilityCol="_p")]
    train = base.filter(F.col("overdue_status").isin("late_completed", "on_time")
                        & (F.col("status") == "done")).withColumn(
        "_late", (F.col("overdue_status") == "late_completed").cast("double"))
    model = Pipeline(stages=stages).fit(train)
    pending = base.filter((F.col("status") == "pending") & F.col("due_date").isNotNull())
    from pyspark.ml.functions import vector_to_array
    return (
        model.transform(pending)
        .select("action_id", "incident_id", "staff_id", "due_date",
                F.round(vector_to_array("_p")[1], 6).alias("late_risk"))
        .orderBy(F.desc("late_risk"), "action_id")
    )
