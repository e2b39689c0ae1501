"""Learned fraud scoring and per-account amount anomalies, trained and applied on Spark.

``fraud_model`` fits a logistic regression (Spark ML, distributed) on
behavioural features of each transaction: its amount against the account's
earlier mean, the gap to the account's previous transaction, whether its
country differs from the account's usual one, the time of day and the coded
categories. The fixed two-of-three rule's flag is the training target, so the
model learns a smooth score from behaviour instead of three hard thresholds;
it is evaluated on a held-out share of accounts.

``amount_anomalies`` learns each account's normal spending from its history
(running mean and spread of log amounts, merchants and countries already
used) and scores each new transaction against it. The less history an account
has, the more the spending of all accounts stands in for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.history import hot_accounts, timed_history
from ledgerlake.operators.scoring import fraud_signal_count
from ledgerlake.operators.signals import with_recomputed_signals
from ledgerlake.operators.skew import hot_keys, salted_join
from ledgerlake.session import cut_lineage

CATEGORICAL = ("transaction_type", "merchant_category", "currency", "transaction_status")
NUMERIC = (
    "log_amount",
    "amount_to_average",
    "has_history",
    "log_gap_seconds",
    "has_previous",
    "away_from_home",
    "hour_sin",
    "hour_cos",
)


def fraud_features(txns: DataFrame) -> DataFrame:
    """Silver transactions with the model's numeric features and the rule's label."""
    sig = with_recomputed_signals(txns)
    hour = F.hour("transaction_timestamp") + F.minute("transaction_timestamp") / 60.0
    angle = F.coalesce(hour, F.lit(0.0)) * (2 * 3.141592653589793 / 24)
    avg = F.col("account_average").cast("double")
    gap = F.col("seconds_since_previous").cast("double")
    return sig.select(
        *txns.columns,
        F.log1p(F.col("amount").cast("double")).alias("log_amount"),
        F.coalesce(F.col("amount").cast("double") / F.when(avg > 0, avg), F.lit(1.0)).alias("amount_to_average"),
        F.when(avg.isNotNull(), 1.0).otherwise(0.0).alias("has_history"),
        F.coalesce(F.log1p(gap), F.lit(20.0)).alias("log_gap_seconds"),
        F.when(gap.isNotNull(), 1.0).otherwise(0.0).alias("has_previous"),
        F.when(F.col("recomputed_foreign"), 1.0).otherwise(0.0).alias("away_from_home"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        F.when(fraud_signal_count() >= 2, 1.0).otherwise(0.0).alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def _held_out(df: DataFrame, share: float) -> F.Column:
    """A stable split by account, so no account's history leaks across the split."""
    return F.pmod(F.xxhash64("account_id"), F.lit(1000)) < int(share * 1000)


@dataclass
class FraudModel:
    model: PipelineModel
    held_out_auc: float
    training_rows: int


def fit_fraud_model(features: DataFrame, held_out_share: float = 0.2) -> FraudModel:
    """Fit on accounts outside the held-out share; report the area under ROC on the rest."""
    train = features.where(~_held_out(features, held_out_share))
    test = features.where(_held_out(features, held_out_share))
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1.0, 0.5 / max(positives, 1e-6)).otherwise(0.5 / max(1 - positives, 1e-6))
    model = _pipeline().fit(train.withColumn("weight", weight))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test.withColumn("weight", F.lit(1.0)))
    )
    return FraudModel(model, float(auc), train.count())


def score_with_model(model: FraudModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = model.model.transform(features.withColumn("weight", F.lit(1.0)))
    score = vector_to_array("probability")[1]
    return scored.select(
        "transaction_id",
        "account_id",
        "partition_date",
        "amount",
        score.alias("fraud_score"),
        (score >= threshold).alias("model_flagged"),
        (F.col("label") == 1.0).alias("rule_flagged"),
        F.lit(model.held_out_auc).alias("held_out_auc"),
    )


def learned_fraud_scores(txns: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Train on most accounts, then score every silver transaction."""
    features = cut_lineage(fraud_features(txns))
    model = fit_fraud_model(features, held_out_share)
    return score_with_model(model, features)


def amount_anomalies(txns: DataFrame, prior_rows: float = 3.0) -> DataFrame:
    """Per transaction: how unusual its amount, merchant and country are for its account.

    ``amount_zscore`` compares log(amount) with the mean and spread of the
    account's earlier log amounts, shrunk towards those of all transactions as
    if the account had ``prior_rows`` more earlier rows of the overall kind. A
    row without a time has no earlier rows. ``new_merchant`` and
    ``new_country`` mark the account's first use of each. ``anomaly_score``
    adds the size of the z-score and the two novelty marks, which weigh more
    the more earlier rows there are for something to be new against.
    """
    columns = ["transaction_id", "account_id", "transaction_timestamp", "partition_date", "amount", "merchant_name", "location_country"]
    # The rows are shuffled, so only what is needed of them goes along.
    logged = txns.select(
        *columns, F.log1p(F.col("amount").cast("double")).alias("__log"), F.pow(F.log1p(F.col("amount").cast("double")), 2).alias("__log2")
    )
    overall = logged.agg(F.avg("__log").alias("__all_log"), F.avg("__log2").alias("__all_log2"))
    timed = logged.where(F.col("transaction_timestamp").isNotNull())
    hot = hot_accounts(txns)
    heavy_ids = F.broadcast(hot.select("account_id"))
    key = F.struct(F.col("transaction_timestamp"), F.col("transaction_id"))
    novelties = {"new_merchant": "merchant_name", "new_country": "location_country"}

    # An ordinary account fits a task: after one shuffle by account, its history and its first uses are windows.
    ordinary = timed.join(heavy_ids, "account_id", "left_anti").repartition("account_id")
    ordinary = ordinary.withColumns(
        {
            name: F.when(F.col(col).isNotNull(), key == F.min(key).over(Window.partitionBy("account_id", col)))
            for name, col in novelties.items()
        }
    )
    ordinary = timed_history(ordinary, extra=("__log", "__log2"), hot=hot.limit(0))

    # The rows of a heavy account are spread over tasks and joined with its first uses.
    of_heavy = timed.join(heavy_ids, "account_id", "left_semi")
    heavy = timed_history(of_heavy, extra=("__log", "__log2"), hot=hot)
    for name, col in novelties.items():
        firsts = of_heavy.where(F.col(col).isNotNull()).groupBy("account_id", col).agg(F.min(key).alias("__first"))
        uses = hot_keys(of_heavy, ["account_id", col])
        heavy = salted_join(heavy, firsts, ["account_id", col], "left", hot=uses)
        heavy = heavy.withColumn(name, F.when(F.col(col).isNotNull(), key == F.col("__first"))).drop("__first")

    untimed = logged.where(F.col("transaction_timestamp").isNull())
    hist = ordinary.unionByName(heavy).unionByName(untimed, allowMissingColumns=True).crossJoin(F.broadcast(overall))
    n = F.coalesce(F.col("earlier_count"), F.lit(0)).cast("double")

    def shrunk(name: str) -> F.Column:
        earlier = F.coalesce(F.col(f"earlier_sum___{name}"), F.lit(0.0))
        return (earlier + prior_rows * F.col(f"__all_{name}")) / (n + prior_rows)

    mean = shrunk("log")
    var = F.greatest(shrunk("log2") - mean * mean, F.lit(0.0))
    scored = hist.withColumn("amount_zscore", (F.col("__log") - mean) / F.sqrt(var + F.lit(0.01)))
    novelty = F.when(F.col("new_merchant"), 1.0).otherwise(0.0) + F.when(F.col("new_country"), 2.0).otherwise(0.0)
    score = F.abs(F.coalesce(F.col("amount_zscore"), F.lit(0.0))) + novelty * n / (n + prior_rows)
    return scored.select(
        "transaction_id",
        "account_id",
        "partition_date",
        "amount",
        F.col("earlier_count").alias("history_count"),
        "amount_zscore",
        "new_merchant",
        "new_country",
        score.alias("anomaly_score"),
    )
