"""A classifier that estimates the probability of injury from crash circumstances alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    quarter,
    right,
    size,
    transform,
    weekday,
    when,
)

from roadledger.datasets import (
    CRASH_ID,
    FACTOR_COLUMNS,
    STREET_COLUMNS,
    VEHICLE_TYPE_COLUMNS,
)
from roadledger.functions.numeric import parse_count
from roadledger.functions.temporal import get_day_part, parse_date, parse_time
from roadledger.functions.text import normalize_label, distinct_clean_labels
from roadledger.plans.entities import read_current_crashes
from roadledger.workspace import checkpoint

# Terms are hashed into this many features, so the model size does not grow with the number of spelling variants.
_N_FEATURES = 2**14
# L2 regularization strength. It shrinks the coefficients of rare terms, and weakens as the training set grows.
_PRIOR_WEIGHT = 3.0


def build_feature_terms() -> Column:
    """Encode a crash's time, location, contributing factors and vehicle types as an array of ``name=value`` terms."""
    scalar_features = {
        "part": get_day_part(parse_time("crash_time")),
        "weekday": weekday(parse_date("crash_date")),
        "quarter": quarter(parse_date("crash_date")),
        "borough": normalize_label("borough"),
        "streets_given": concat_ws(
            ",", *(isnotnull(normalize_label(name)) for name in STREET_COLUMNS)
        ),
        "vehicles_given": size(array_compact(array(*VEHICLE_TYPE_COLUMNS))),
    }
    return concat(
        array(
            *(
                concat_ws("=", lit(name), value)
                for name, value in scalar_features.items()
            )
        ),
        transform(
            distinct_clean_labels(FACTOR_COLUMNS),
            lambda value: concat(lit("factor="), value),
        ),
        transform(
            distinct_clean_labels(VEHICLE_TYPE_COLUMNS),
            lambda value: concat(lit("type="), value),
        ),
    )


def score_injury_risk(examples: DataFrame, train: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``any_injured`` on ``features``, and add ``injury_probability`` to the examples."""
    n_train, n_injured = train.agg(count("*"), count_if("any_injured")).first()
    if n_injured in (0, n_train):
        return examples.withColumn(
            "injury_probability", lit((n_injured + 1) / (n_train + 2))
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_WEIGHT / n_train,
        standardization=False,
        tol=1e-4,
        family="binomial",
    )
    model = estimator.fit(
        train.select("features", col("any_injured").cast("double").alias("label"))
    )
    return model.transform(examples).withColumn(
        "injury_probability", vector_to_array(col("probability"))[1]
    )


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every crash with a model trained on 80% of the crashes that have a known injury count."""
    split = (
        when(isnull("any_injured"), "unlabelled")
        .when(right(CRASH_ID, lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    crash_terms = read_current_crashes(spark, data_dir).select(
        CRASH_ID,
        (parse_count("number_of_persons_injured") > 0).alias("any_injured"),
        build_feature_terms().alias("terms"),
    )
    hasher = HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    examples = checkpoint(
        hasher.transform(crash_terms).drop("terms").withColumn("data_split", split)
    )
    scored = score_injury_risk(examples, examples.filter("data_split = 'train'"))
    return scored.select(CRASH_ID, "data_split", "any_injured", "injury_probability")
