"""Model registry backed by a table. The highest version is the current model.

Saving appends a row in one atomic commit, so readers see either the old model or the complete new
one, and earlier versions stay available for comparison and rollback. A model that exceeds the inline
label limit stores only the inlined labels in its row, and the full set in a table inside its commit.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillguard.errors import NoModelError
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.model import encoding
from tillguard.model.encoding import Labels, ScalerStats
from tillguard.model.logistic import LogisticModel, triage
from tillguard.operators.features import with_features
from tillguard.schemas import CATEGORICAL_FEATURES, MODELS_SCHEMA
from tillguard.sources.commits import PART, Commit
from tillguard.sources.folders import Folder
from tillguard.sources.tables import Table, single_row_df

# The leading underscore makes Spark skip this directory when reading the models table.
_LABEL_TABLE = "_attached/labels"


class Registry:
    """Save and load versioned models at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location, MODELS_SCHEMA)

    def highest_version(self) -> int | None:
        if not self._table.exists():
            return None
        return self._table.read().agg(F.max("version")).first()[0]

    def current(self) -> LogisticModel:
        """Load the model with the highest version."""
        return self._load(self._table.read().orderBy(desc("version")).limit(1))

    def model(self, version: int) -> LogisticModel:
        return self._load(self._table.read().filter(col("version") == version))

    def models(self) -> Iterator[LogisticModel]:
        """Iterate over all models in ascending version order."""
        versions = (
            self._table.read().select("version").sort("version").toLocalIterator()
        )
        return (self.model(version) for (version,) in versions)

    def in_force(self, start_micros: int, end_micros: int) -> dict[int, LogisticModel]:
        """Return the models active in a time range, keyed by release time in epoch microseconds.

        The first model released also covers all earlier times. Models inactive in the range are not loaded.
        """
        releases = (
            self._table.read()
            .groupBy(*aliased_columns(since="unix_micros(saved_at)"))
            .agg(F.max("version"))
        )
        initial_release = releases.agg(
            expr(
                f"coalesce(max(if(since <= {start_micros}L, since, NULL)), min(since))"
            )
        ).scalar()
        active = releases.filter(
            (col("since") == initial_release)
            | col("since").between(start_micros, end_micros)
        )
        return {
            released_at: self.model(version)
            for released_at, version in sorted(active.collect())
        }

    def save(self, model: LogisticModel, at_least_version: int = 1) -> LogisticModel:
        """Save ``model`` as the current model and return it with its assigned version."""
        spark = self._table.spark
        model = replace(
            model, version=max((self.highest_version() or 0) + 1, at_least_version)
        )
        values = {
            "version": model.version,
            "threshold": model.threshold,
            "intercept": model.intercept,
            "means": model.scaling.means,
            "stds": model.scaling.stds,
            "weights": model.weights,
            **{
                f"{name}_labels": labels
                for name, labels in model.labels.frequent.items()
            },
        }

        def write_model(folder: Folder) -> None:
            self._table.write(
                with_columns(
                    single_row_df(spark, MODELS_SCHEMA, values), saved_at="now()"
                ),
                folder,
            )
            if model.labels.rare_counts:
                model.labels.as_table(spark).write.parquet(
                    folder.child(_LABEL_TABLE).location
                )

        self._table.commits.publish(write_model, kind=PART, number=model.version)
        return model

    def _load(self, model_df: DataFrame) -> LogisticModel:
        """Load a model from a single-row DataFrame, collecting only enough labels to check the inline limit."""
        label_slices = {
            f"{name}_labels": f"slice({name}_labels, 1, {encoding.INLINE_LABELS + 1})"
            for name in CATEGORICAL_FEATURES
        }
        row = with_columns(model_df.drop("saved_at"), **label_slices).first()
        if row is None or row.weights is None:
            raise NoModelError(
                f"no model is saved at {self._table.location}; train one first"
            )
        labels = Labels({name: row[f"{name}_labels"] for name in CATEGORICAL_FEATURES})
        if any(
            len(values) >= encoding.INLINE_LABELS for values in labels.frequent.values()
        ):
            labels = Labels.of(self._all_labels(row.version))
        return LogisticModel(
            labels,
            ScalerStats(row.means, row.stds),
            row.weights,
            row.intercept,
            row.threshold,
            row.version,
        )

    def _all_labels(self, version: int) -> DataFrame:
        """Read a model's label table, falling back to the label arrays in its row."""
        commits = self._table.commits
        labels_folder = commits.folder(Commit(version, PART)).child(_LABEL_TABLE)
        if not commits.holds_other_files() and labels_folder.exists():
            return self._table.spark.read.parquet(labels_folder.pattern)
        stack_args = ", ".join(
            f"'{name}', array_append({name}_labels, string(NULL))"
            for name in CATEGORICAL_FEATURES
        )
        return (
            self._table.read()
            .filter(col("version") == version)
            .selectExpr(
                f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (feature, labels)"
            )
            .selectExpr("feature", "posexplode(labels) AS (category_index, category)")
        )


def score_point_in_time(messages: DataFrame, registry: Registry) -> DataFrame:
    """Score and triage each message with the model that was active at its ``received_at``.

    Messages that predate every model use the first one released. Only the models that these
    messages need are loaded, which for a micro-batch is nearly always one.
    """
    received_micros = "unix_micros(received_at)"
    time_range = messages.selectExpr(
        f"coalesce(min({received_micros}), 0)", f"coalesce(max({received_micros}), 0)"
    ).first()
    models = registry.in_force(*time_range)
    cutover_times = list(models)[1:]
    model_index = " + ".join(
        ["0", *(f"int({received_micros} >= {cutover}L)" for cutover in cutover_times)]
    )
    features = with_features(messages)
    scored = [
        model.score(features.filter(f"{model_index} = {index}"))
        for index, model in enumerate(models.values())
    ]
    return triage(reduce(DataFrame.unionByName, scored))
