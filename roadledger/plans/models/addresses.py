"""A geocoder trained on the addresses of geolocated crashes.

An address is split into features, such as its intersection, each street within its zip code, or just its borough. A
2D Gaussian is fitted to the coordinates of the crashes that share a feature. The prediction for an address is the mean
of the product of its features' Gaussians. Low-variance features therefore outweigh high-variance ones, and elongated
Gaussians along two streets locate their intersection even if no crash was ever recorded there.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile,
    regexp_replace,
    rint,
    struct,
    substring_index,
    to_json,
    trim,
    var_pop,
    when,
    xxhash64,
)

from roadledger.datasets import CRASH_ID, STREET_COLUMNS
from roadledger.functions.text import normalize_label, street_name
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.plans.entities import read_current_crashes, with_lat_lon
from roadledger.workspace import checkpoint, stage, run_concurrently

ADDRESS_COLUMNS = ("borough", "zip_code", *STREET_COLUMNS)

# Each entry is (feature type, address components, prior standard deviation in degrees).
_ADDRESS_FEATURES = (
    ("crossing in zip", ("crossing", "zip"), 0.0002),
    ("crossing", ("crossing",), 0.001),
    ("block in zip", ("block", "zip"), 0.002),
    ("block", ("block",), 0.005),
    ("street in zip", ("street", "zip"), 0.01),
    ("street in zip", ("other_street", "zip"), 0.01),
    ("street in borough", ("street", "area"), 0.03),
    ("street in borough", ("other_street", "area"), 0.03),
    ("street", ("street",), 0.05),
    ("street", ("other_street",), 0.05),
    ("zip", ("zip",), 0.02),
    ("borough", ("area",), 0.1),
)
# Lower bound on each Gaussian's standard deviation, about ten metres.
_MIN_SPREAD = 0.0001
# Coordinates more than this many interdecile ranges from the median are treated as invalid outliers.
_OUTLIER_THRESHOLD = 3


def explode_address_features(addresses: DataFrame) -> DataFrame:
    """Return one row per address and feature, with the feature hash in ``clue`` and its ``prior_spread``."""
    # The third street column holds house addresses: "875 ELM ROAD" maps to the block "8xx ELM ROAD".
    house_address = street_name("cross_street_name")
    components = addresses.withColumns(
        {
            "area": normalize_label("borough"),
            "zip": nullif(substring_index(trim("zip_code"), "-", 1), lit("")),
            "street": coalesce(
                street_name("on_street_name"),
                regexp_replace(house_address, r"^[0-9]+ (?=\S+ )", ""),
            ),
            "other_street": street_name("off_street_name"),
            "block": regexp_replace(
                house_address, r"^([0-9]*?)[0-9]{1,2} (?=\S+ )", "$1xx "
            ),
        }
    )
    components = components.withColumn(
        "crossing",
        expr("least(street || '&' || other_street, other_street || '&' || street)"),
    )
    features = (
        when(
            isnotnull(concat(*columns)),
            struct(xxhash64(lit(feature_type), *columns), lit(prior_std)),
        )
        for feature_type, columns, prior_std in _ADDRESS_FEATURES
    )
    return components.select(
        *addresses.columns,
        inline(array_compact(array(*features))).alias("clue", "prior_spread"),
    )


@dataclass(frozen=True)
class AddressModel:
    """Per-feature Gaussians (mean and precision matrix), with the city centre as the fallback for unseen addresses."""

    clouds: DataFrame
    centre_lat: float | None
    centre_lon: float | None

    @classmethod
    def fit(cls, crashes: DataFrame) -> "AddressModel":
        """Fit the model on rows with the address columns, ``lat`` and ``lon``."""
        # Rounding to 0.001 degrees keeps cardinality low enough for exact, and so deterministic, percentiles.
        deciles = crashes.agg(
            *(
                percentile(rint(col(axis) * 1000) / 1000, [0.1, 0.5, 0.9]).alias(axis)
                for axis in ("lat", "lon")
            )
        ).first()
        centre = []
        for axis in ("lat", "lon"):
            p10, median, p90 = deciles[axis] or (0.0, None, 0.0)
            crashes = crashes.filter(
                F.abs(col(axis) - median) <= _OUTLIER_THRESHOLD * max(p90 - p10, 0.1)
            )
            centre.append(median)

        # The prior decays quickly with sample size, because a few collinear crashes already give a street's direction.
        regularization = (
            F.pow(F.max("prior_spread") / F.pow(count("*"), 2), 2) + _MIN_SPREAD**2
        )
        moments = (
            explode_address_features(crashes)
            .groupBy("clue")
            .agg(
                avg("lat").alias("mean_lat"),
                avg("lon").alias("mean_lon"),
                (var_pop("lat") + regularization).alias("yy"),
                covar_pop("lat", "lon").alias("xy"),
                (var_pop("lon") + regularization).alias("xx"),
            )
        )
        return cls(_invert_symmetric_matrix(moments), *centre)

    def predict(self, crashes: DataFrame, spread_by: str) -> DataFrame:
        """Add ``predicted_lat`` and ``predicted_lon``, computed once per distinct address."""
        keyed = crashes.withColumn(
            "address", xxhash64(to_json(array(*ADDRESS_COLUMNS)))
        )
        features = stage(
            explode_address_features(
                keyed.select("address", *ADDRESS_COLUMNS).distinct()
            ).select("address", "clue")
        )
        hot_features, hot_addresses = run_concurrently(
            crashes.sparkSession,
            lambda: find_hot_keys(features, ["clue"]),
            lambda: find_hot_keys(keyed, ["address"]),
        )
        gaussians = salted_join(
            features, self.clouds, ["clue"], spread_by=["address"], hot=hot_features
        )
        weighted_lat, weighted_lon = _multiply_matrix_vector("mean_lat", "mean_lon")
        combined = gaussians.groupBy("address").agg(
            *(F.sum(name).alias(name) for name in ("yy", "xy", "xx")),
            F.sum(weighted_lat).alias("pull_lat"),
            F.sum(weighted_lon).alias("pull_lon"),
        )
        predictions = _invert_symmetric_matrix(combined).select(
            "address", *_multiply_matrix_vector("pull_lat", "pull_lon")
        )
        predictions = predictions.toDF("address", "predicted_lat", "predicted_lon")
        fallbacks = {"predicted_lat": self.centre_lat, "predicted_lon": self.centre_lon}
        return (
            salted_join(
                keyed,
                predictions,
                ["address"],
                "left",
                spread_by=[spread_by],
                hot=hot_addresses,
            )
            .withColumns(
                {
                    name: coalesce(name, lit(centre))
                    for name, centre in fallbacks.items()
                }
            )
            .drop("address")
        )


def _invert_symmetric_matrix(df: DataFrame) -> DataFrame:
    """Invert the symmetric 2x2 matrix stored in the columns ``yy``, ``xy`` and ``xx``."""
    cofactors = {"yy": "xx", "xy": "-xy", "xx": "yy"}
    return df.withColumns(
        {
            name: expr(f"{cofactor} / (yy * xx - xy * xy)")
            for name, cofactor in cofactors.items()
        }
    )


def _multiply_matrix_vector(lat_col: str, lon_col: str) -> tuple[Column, Column]:
    """Multiply the symmetric matrix in ``yy``, ``xy`` and ``xx`` by the vector ``(lat_col, lon_col)``."""
    return expr(f"yy * {lat_col} + xy * {lon_col}"), expr(
        f"xy * {lat_col} + xx * {lon_col}"
    )


def learned_address_geocoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict coordinates from addresses for the crashes that lack them, and for a 10% holdout set of the rest."""
    split = (
        when(isnull("lat"), "missing")
        .when(col(CRASH_ID).endswith("0"), "test")
        .otherwise("train")
    )
    crashes = with_lat_lon(read_current_crashes(spark, data_dir), check_range=True)
    crashes = checkpoint(
        crashes.select(
            CRASH_ID, split.alias("data_split"), "lat", "lon", *ADDRESS_COLUMNS
        )
    )
    model = AddressModel.fit(crashes.filter("data_split = 'train'"))
    predictions = model.predict(
        crashes.filter("data_split <> 'train'").drop("lat", "lon"), CRASH_ID
    )
    return predictions.select(CRASH_ID, "data_split", "predicted_lat", "predicted_lon")
