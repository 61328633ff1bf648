"""Fit, save and apply models that predict a payment's fraud probability.

A model is any Spark ML transformer that adds `probability`, as a scalar or as a vector over
(legitimate, fraud). Models built here include their own preprocessing, so a saved model can be
applied directly to both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, inline, lit, struct

from payrisk.functions.numbers import holds, log1p_sql, non_negative_sql
from payrisk.operators.accounts import with_fraud_label
from payrisk.operators.rules import Rule
from payrisk.operators.scoring import score_archive
from payrisk.schemas import SCORE_FEATURES_SCHEMA
from payrisk.session import cut_lineage

# SQL expressions that derive model inputs from the six features of a score record or audit row.
STORED_FEATURE_INPUTS = {
    **{name: log1p_sql(name) for name in SCORE_FEATURES_SCHEMA.names},
    "cross_border_ratio_30d": non_negative_sql("cross_border_ratio_30d"),
}

_COLUMN_PARAMS = {"featuresCol": "model_inputs", "labelCol": "label"}
_EXAMPLES_PER_TASK = 1_000_000


def score_with_model(df: DataFrame, model: Transformer, version: str) -> DataFrame:
    """Add the model's `fraud_probability`, and `version` as the `model_version`."""
    predictions = model.transform(df)
    probability = col("probability")
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    scored = predictions.select(*df.columns, probability.alias("fraud_probability"))
    return scored.withColumn("model_version", lit(version))


def _build_sql_model(probability_sql: str) -> PipelineModel:
    statement = f"SELECT *, {probability_sql} AS probability FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def logistic_model(intercept: float, weights: Mapping[str, float]) -> PipelineModel:
    """Build a logistic model from pretrained weights, keyed by SQL expression."""
    terms = "".join(
        f" + {float(weight)}D * ({term})" for term, weight in weights.items()
    )
    return _build_sql_model(f"1 / (1 + exp(-({float(intercept)}D{terms})))")


def fit_classifier(
    labelled: DataFrame, inputs: Sequence[str], estimator: Estimator | None = None
) -> PipelineModel:
    """Fit an `is_fraud` classifier on `inputs`, SQL expressions that must yield finite numbers.

    The default estimator is a random forest, which trains all trees in the same few passes over
    the data. With fewer than two classes the model predicts the constant fraud rate.
    """
    row_count, fraud_count = labelled.agg(count("*"), count_if("is_fraud")).first()
    if fraud_count in (0, row_count):
        return _build_sql_model("1D" if fraud_count else "0D")
    input_cols = [f"input_{i}" for i in range(len(inputs))]
    inputs_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in zip(input_cols, inputs)
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {inputs_sql} FROM __THIS__")
    # Estimators sample by row position, so fix the row order to make training reproducible.
    training_df = cut_lineage(
        preprocessor.transform(labelled)
        .repartition(4 + row_count // _EXAMPLES_PER_TASK, "transaction_id")
        .sortWithinPartitions("transaction_id")
        .selectExpr(*input_cols, "double(is_fraud) AS label")
    )
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=_COLUMN_PARAMS["featuresCol"]
    )
    estimator = estimator or RandomForestClassifier(
        numTrees=20, maxDepth=7, minInstancesPerNode=5, seed=0
    )
    model = (
        estimator.copy()
        .setParams(**_COLUMN_PARAMS)
        .fit(assembler.transform(training_df))
    )
    return PipelineModel([preprocessor, assembler, model])


def save_model(model: PipelineModel, registry: str, version: str) -> None:
    """Save a model under its version. An existing version is never overwritten."""
    model.save(f"{registry}/{version}")


def load_model(registry: str, version: str) -> PipelineModel:
    """Load a model version written by `save_model`."""
    return PipelineModel.load(f"{registry}/{version}")


def learn_rule_weights(
    payments: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    penalty: float = 0.0005,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each rule's odds ratio for reported fraud by logistic regression on rule hits.

    The fit minimises the mean log loss plus `penalty` times the sum of the squared weights.
    Payments are pre-aggregated by combination of fired rules, so only one pass reads them all.
    The odds ratios are null unless both classes occur. `keep` is passed to `score_archive`.
    """
    input_cols = [f"fired_{i}" for i in range(len(rules))]
    indicators = [
        holds(rule.condition).cast("int").alias(name)
        for name, rule in zip(input_cols, rules)
    ]
    labelled = with_fraud_label(score_archive(payments, rules, keep=keep), labels)
    counts = cut_lineage(
        labelled.groupBy(*indicators, F.expr("double(is_fraud) AS label")).count()
    )

    weights = [None] * (len(rules) + 1)
    if counts.agg(F.min("label") < F.max("label")).first()[0]:
        # Spark's L2 penalty is half of `regParam` times the sum of the squared weights.
        regression = LogisticRegression(
            **_COLUMN_PARAMS,
            weightCol="count",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-9,
        )
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=_COLUMN_PARAMS["featuresCol"]
        )
        model = regression.fit(assembler.transform(counts))
        weights = [model.intercept, *map(float, model.coefficients.toArray())]

    terms = zip(
        ["INTERCEPT", *(rule.name for rule in rules)], weights, ["1", *input_cols]
    )
    term_structs = [
        struct(
            lit(term).alias("term"),
            exp(lit(weight).cast("double")).alias("odds_ratio"),
            F.expr(f"coalesce(sum(count * {indicator}), 0) AS fired_count"),
        )
        for term, weight, indicator in terms
    ]
    return counts.agg(array(*term_structs).alias("terms")).select(inline("terms"))
