"""Predict the no-show probability of each booking."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    when,
    zeroifnull,
)

from wardbook.functions.dates import AGE_BANDS, age_in_years, in_age_band
from wardbook.functions.labels import COMPLETED, NO_SHOW
from wardbook.functions.times import CLOSING_TIME, OPENING_TIME, clamp_to_opening_hours
from wardbook.operators.bookings import (
    is_in_date_range,
    filter_by_status,
    with_birth_date,
)
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

# Prior strength, in bookings, for smoothing patient and doctor no-show rates toward the overall rate.
PRIOR_BOOKINGS = {"patient_id": 5, "doctor_id": 200}
REGULARIZATION = 0.005
TOLERANCE = 1e-4

_CATEGORICAL_FEATURES = ["weekday", "hour", "age_band"]
_ODDS_FEATURES = [f"{key}_odds" for key in PRIOR_BOOKINGS]


def predict_no_shows(tables: ClinicTables, cutoff: date) -> DataFrame:
    """Predict `no_show_probability` for each booking dated on or after `cutoff`.

    Trains a logistic regression on completed and no-show bookings before the cutoff. The features
    are weekday, hour, patient age band, and the patient's and doctor's no-show history. Statuses
    from the cutoff onward are never read. If the training data lacks either class, every booking
    gets the smoothed overall rate.
    """
    pre_cutoff_df = tables.appointments.where(col("appointment_date") < cutoff)
    train_df = filter_by_status(
        pre_cutoff_df, tables.statuses, COMPLETED, NO_SHOW
    ).withColumn("missed", (col("status_name") == NO_SHOW).cast("int"))
    scoring_df = tables.appointments.where(is_in_date_range(cutoff)).withColumn(
        "missed", lit(None).cast("int")
    )

    booking_count, no_show_count = train_df.agg(
        count("*"), zeroifnull(F.sum("missed"))
    ).first()
    overall_rate = (no_show_count + 1) / (booking_count + 2)
    if no_show_count in (0, booking_count):
        return scoring_df.select(
            "appointment_id", lit(overall_rate).alias("no_show_probability")
        )

    attendance_by_key = {
        key: materialize(_count_attendance(train_df, key)) for key in PRIOR_BOOKINGS
    }
    probability = _fit_logistic_regression(
        _with_features(train_df, tables, attendance_by_key, overall_rate)
    )
    return _with_features(scoring_df, tables, attendance_by_key, overall_rate).select(
        "appointment_id", probability.alias("no_show_probability")
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no feature vectors.

    Bookings with identical features are aggregated into one weighted example, so the optimizer
    iterates over a table whose size is independent of the number of bookings.
    """
    indicators = [
        *[col("weekday") == weekday for weekday in range(7)],
        *[
            col("hour") == hour
            for hour in range(OPENING_TIME // 3600, CLOSING_TIME // 3600 + 1)
        ],
        *[col("age_band") == min_age for min_age, _ in AGE_BANDS],
    ]
    features = [
        *[when(condition, 1.0).otherwise(0.0) for condition in indicators],
        *map(col, _ODDS_FEATURES),
    ]
    rounded_odds = [F.round(name, 1).alias(name) for name in _ODDS_FEATURES]
    examples_df = materialize(
        train_df.groupBy(*_CATEGORICAL_FEATURES, *rounded_odds, "missed").count()
    )
    estimator = LogisticRegression(
        labelCol="missed", weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE
    )
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector(array(*features)))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    return 1 / (1 + exp(-log_odds))


def _count_attendance(train_df: DataFrame, key: str) -> DataFrame:
    return train_df.groupBy(key).agg(
        F.sum("missed").alias("misses"), F.sum(1 - col("missed")).alias("shows")
    )


def _with_features(
    bookings_df: DataFrame,
    tables: ClinicTables,
    attendance_by_key: dict[str, DataFrame],
    overall_rate: float,
) -> DataFrame:
    for key, attendance_df in attendance_by_key.items():
        log_odds = _log_odds(PRIOR_BOOKINGS[key], overall_rate).alias(f"{key}_odds")
        bookings_df = bookings_df.join(attendance_df, key, "left").select(
            *bookings_df.columns, log_odds
        )
    age_band = coalesce(
        *[when(in_age_band(col("age"), *band), band[0]) for band in AGE_BANDS]
    )
    return (
        with_birth_date(bookings_df, tables.patients, "left")
        .withColumn("age", age_in_years("date_of_birth", "appointment_date"))
        .withColumns(
            {
                "weekday": F.weekday("appointment_date"),
                "hour": floor(clamp_to_opening_hours(col("appointment_time")) / 3600),
                "age_band": age_band,
            }
        )
    )


def _log_odds(prior_bookings: int, overall_rate: float) -> Column:
    """Return the smoothed no-show log-odds, excluding the booking's own outcome (leave-one-out)."""
    misses = zeroifnull(col("misses") - zeroifnull("missed"))
    shows = zeroifnull(col("shows") - zeroifnull(1 - col("missed")))
    return log(
        (misses + prior_bookings * overall_rate)
        / (shows + prior_bookings * (1 - overall_rate))
    )
