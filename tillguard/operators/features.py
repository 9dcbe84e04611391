"""Model features, computed the same way for datasets, messages and stored payments."""

from pyspark.sql import DataFrame

from tillguard.functions.expressions import with_columns
from tillguard.functions.parsing import as_double, finite_or_null, parse_flag
from tillguard.functions.times import event_time, utc_hour, utc_weekday
from tillguard.policy import LABELLED
from tillguard.schemas import FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

SPLIT_SEED = 42
TEST_FRACTION = 0.2
IS_TRAIN_SPLIT = "side = 'train'"
IS_TEST_SPLIT = "side = 'test'"


def clean_numerics(payments: DataFrame) -> DataFrame:
    """Cast the numeric features to double, replacing missing, unparseable and non-finite values with 0."""
    dtypes = dict(payments.dtypes)
    parsed = with_columns(
        payments, **{name: as_double(name, dtypes[name]) for name in NUMERIC_FEATURES}
    )
    return with_columns(
        parsed,
        **{name: f"coalesce({finite_or_null(name)}, 0D)" for name in NUMERIC_FEATURES},
    )


def with_features(payments: DataFrame) -> DataFrame:
    """Add ``event_time``, hour, weekday and 0/1 flags, and clean the numeric features.

    Missing or unparseable inputs default to 0 so that every payment can be scored. Categorical features
    and the label keep their nulls. The transformation is stateless, so it also runs on streams.
    """
    dtypes = dict(payments.dtypes)
    flag_exprs = {
        flag: (
            f"coalesce({flag}, 0)"
            if flag in dtypes
            else parse_flag(flag.removesuffix("_flag"))
        )
        for flag in FLAG_FEATURES
    }
    label_exprs = (
        {"is_fraud": as_double("is_fraud", dtypes["is_fraud"])}
        if "is_fraud" in dtypes
        else {}
    )
    time_expr = (
        "`timestamp`"
        if dtypes["timestamp"] == "timestamp"
        else event_time("string(`timestamp`)")
    )
    return with_columns(
        with_columns(
            clean_numerics(payments), event_time=time_expr, **flag_exprs, **label_exprs
        ),
        hour_of_day=f"coalesce({utc_hour('event_time')}, 0)",
        day_of_week=f"coalesce({utc_weekday('event_time')}, 0)",
    )


def hash_bucket_expr(num_buckets: int, seed: int = SPLIT_SEED) -> str:
    """Return a SQL expression that hashes the transaction id and seed to a bucket in ``[0, num_buckets)``."""
    return f"pmod(xxhash64(transaction_id, {seed}), {num_buckets})"


def with_train_test_split(
    payments: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each payment to ``train`` or ``test``.

    The split depends on the transaction id, not on file layout. Duplicates of a payment therefore
    land in the same split, and a later evaluation reproduces the exact test set that training held out.
    """
    num_buckets = 1_000_000
    return with_columns(
        payments,
        side=f"if({hash_bucket_expr(num_buckets, seed)} < {round(test_fraction * num_buckets)}, 'test', 'train')",
    )


def feature_rows(dataset: DataFrame) -> DataFrame:
    """Return only the id, event time, split, features and label of every payment."""
    return with_train_test_split(with_features(dataset)).selectExpr(
        "transaction_id", "event_time", "side", *FEATURES, "is_fraud"
    )


def labelled_examples(dataset: DataFrame) -> DataFrame:
    """Return the ``feature_rows`` of payments labelled 0 or 1."""
    return feature_rows(dataset).filter(LABELLED)
