"""Test training and evaluation against a NumPy reference implementation and a Spark ML pipeline."""

import logging
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

from tests.awkward_data import write_three_month_dataset
from tests.support import (
    make_amount_model,
    assert_same_rows,
    collect_dicts,
    only,
    run_sql,
    list_scratch_folders,
    run_named_sql,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.errors import MissingLabelError, NoModelError
from tillguard.functions.expressions import with_columns
from tillguard.functions.scores import fraud_class_probability
from tillguard.jobs import training
from tillguard.model import encoding
from tillguard.model.anomalies import anomaly_scores
from tillguard.model.calibration import Calibration
from tillguard.model.challenger import Forest
from tillguard.model.registry import Registry
from tillguard.model.training import fit
from tillguard.model.validation import backtest
from tillguard.operators import quality
from tillguard.operators.features import (
    labelled_examples,
    with_features,
    with_train_test_split,
)
from tillguard.plans import inputs
from tillguard.plans.models import queries
from tillguard.schemas import (
    CATEGORICAL_FEATURES,
    HEADLINE_METRICS,
    METRICS_SCHEMA,
    MODEL_INPUTS,
)
from tillguard.sources.tables import Table


class ReferenceModel:
    """Elastic-net logistic regression fitted by proximal gradient descent."""

    def __init__(self, rows, reg_param=0.03, l1_share=0.5):
        self.orders = {}
        for name in CATEGORICAL_FEATURES:
            counts = Counter(rows[name].dropna())
            self.orders[name] = [
                value
                for _, value in sorted(
                    (-count, value) for value, count in counts.items()
                )
            ]
        raw_features = self._raw(rows)
        self.means = raw_features.mean(0)
        self.stds = raw_features.std(0, ddof=1)
        self.inputs = self._design(rows)
        self.labels = rows["is_fraud"].to_numpy(float)
        penalty_mask = np.r_[0, np.ones(16)]
        self.l1 = reg_param * l1_share * penalty_mask
        self.l2 = reg_param * (1 - l1_share) * penalty_mask
        self.weights = np.zeros(17)
        for _ in range(3000):
            errors = 1 / (1 + np.exp(-self.inputs @ self.weights)) - self.labels
            updated_weights = self.weights - 0.5 * (
                self.inputs.T @ errors / len(errors) + self.l2 * self.weights
            )
            self.weights = np.sign(updated_weights) * np.maximum(
                np.abs(updated_weights) - 0.5 * self.l1, 0
            )

    def _raw(self, rows):
        indexes = {
            f"{name}_index": [
                categories.index(value) if value in categories else len(categories)
                for value in rows[name]
            ]
            for name, categories in self.orders.items()
        }
        return rows.assign(**indexes)[list(MODEL_INPUTS)].to_numpy(float)

    def _design(self, rows):
        return np.c_[
            np.ones(len(rows)),
            (self._raw(rows) - self.means) / np.where(self.stds > 0, self.stds, np.inf),
        ]

    def objective(self, weights):
        margins = self.inputs @ weights
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return loss + self.l1 @ abs(weights) + self.l2 @ weights**2 / 2

    def score(self, rows):
        return 1 / (1 + np.exp(-self._design(rows) @ self.weights))


def compute_roc_auc(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    fraud_mask = np.asarray(labels) == 1
    return 0.5 + (ranks[fraud_mask].mean() - ranks[~fraud_mask].mean()) / len(ranks)


@pytest.fixture(scope="module")
def quarter_folder(tmp_path_factory):
    """Write a three-month dataset large enough to train a model."""
    return write_three_month_dataset(tmp_path_factory.mktemp("quarter"))


@pytest.fixture(scope="module")
def dataset(spark, quarter_folder):
    return inputs.dataset(spark, quarter_folder)


@pytest.fixture(scope="module")
def labelled(dataset):
    return labelled_examples(dataset).toArrow().to_pandas()


def test_metrics_for_known_confusion_matrix(spark):
    outcomes = Counter({(0, 0): 1814, (1, 0): 1, (0, 1): 42, (1, 1): 147})
    rows = [
        {"prediction": prediction, "is_fraud": label}
        for prediction, label in outcomes.elements()
    ]
    metrics = only(quality.classification_metrics(create_stored_df(spark, rows)))
    expected = [
        147,
        1,
        1814,
        42,
        0.9785,
        0.9789,
        0.9785,
        0.9774,
        0.9932,
        0.7778,
        0.8724,
    ]
    assert list(metrics.values()) == pytest.approx(expected, abs=5e-5)


def test_scores_and_metrics_match_spark_ml_pipeline(dataset):
    labelled_df = labelled_examples(dataset)
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=list(MODEL_INPUTS[-3:]),
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(
            labelCol="is_fraud", regParam=0.03, elasticNetParam=0.5, threshold=0.35
        ),
    ]
    reference_df = Pipeline(stages=stages).fit(labelled_df).transform(labelled_df)
    scored_df = fit(labelled_df).score(
        reference_df.select(
            *labelled_df.columns, fraud_class_probability().alias("expected")
        )
    )
    assert (
        scored_df.selectExpr("max(abs(fraud_probability - expected))").first()[0] < 1e-5
    )

    metrics = only(quality.full_evaluation(scored_df, "fraud_probability"))
    for metric, spark_metric in (
        ("auc_roc", "areaUnderROC"),
        ("auc_pr", "areaUnderPR"),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="margin", labelCol="is_fraud", metricName=spark_metric
        )
        assert metrics[metric] == pytest.approx(
            evaluator.setNumBins(0).evaluate(scored_df)
        )
    for metric, spark_metric in (
        ("weighted_precision", "weightedPrecision"),
        ("weighted_f1", "f1"),
    ):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="is_fraud", metricName=spark_metric
        )
        assert metrics[metric] == pytest.approx(evaluator.evaluate(scored_df))


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_fitted_weights_minimize_the_objective(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reference = ReferenceModel(
        pd.DataFrame(run_named_sql(folder, "transaction_features")).query(
            "is_fraud in (0, 1)"
        )
    )
    weights = dict(collect_sorted_tuples(queries.fit_classifier(spark, folder)))
    fitted_weights = np.array(
        [weights.pop(term) for term in ("intercept", *MODEL_INPUTS)]
    )
    assert not weights
    assert reference.objective(fitted_weights) == pytest.approx(
        reference.objective(reference.weights), abs=1e-6
    )


def test_constant_feature_has_zero_weight(dataset):
    model = fit(
        with_columns(labelled_examples(dataset).repartition(7), ip_risk_score="0.1D")
    )
    assert (model.weights[1], model.scaling.stds[1]) == (0, 0)


def test_train_test_split_depends_only_on_transaction_id(
    spark, dataset, quarter_folder
):
    split_df = queries.train_test_split(spark, quarter_folder)
    assignments = set(collect_sorted_tuples(split_df, "transaction_id", "side"))
    assert split_df.count() == dataset.count()
    assert len(assignments) == len(dict(assignments))
    assert (
        set(
            collect_sorted_tuples(
                with_train_test_split(dataset.sample(0.3, seed=1).repartition(3)),
                "transaction_id",
                "side",
            )
        )
        <= assignments
    )
    for condition in ("true", "is_fraud = 1", "channel = 'atm'"):
        split_by_id = dict(
            collect_sorted_tuples(split_df.where(condition), "transaction_id", "side")
        )
        assert list(split_by_id.values()).count("test") / len(
            split_by_id
        ) == pytest.approx(0.2, abs=2 / math.sqrt(len(split_by_id)))


def test_training_records_runs_and_reloaded_model_reproduces_metrics(
    spark, quarter_folder, labelled, tmp_path
):
    table_path = inputs.location(quarter_folder, "training_transactions")
    csv_path = str(tmp_path / "dataset.csv")
    transactions = run_sql(quarter_folder, "FROM training_transactions")
    transactions.to_pandas(integer_object_nulls=True).to_csv(csv_path, index=False)
    models_path = str(tmp_path / "models")
    metrics_path = str(tmp_path / "metrics")
    first_run, second_run = (
        only(training.train_and_save(spark, source, models_path, metrics_path))
        for source in (table_path, csv_path)
    )

    assert second_run == pytest.approx(first_run | {"run_id": 2, "version": 2})
    assert (first_run["total_count"], first_run["fraud_count"]) == (
        len(labelled),
        labelled["is_fraud"].sum(),
    )
    train_pdf = labelled.query("side == 'train'")
    test_pdf = labelled.query("side == 'test'")
    assert (first_run["train_size"], first_run["test_size"]) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert first_run["auc_roc"] == pytest.approx(
        compute_roc_auc(
            ReferenceModel(train_pdf).score(test_pdf), test_pdf["is_fraud"]
        ),
        abs=1e-4,
    )

    evaluation = only(training.evaluate_saved(spark, table_path, models_path))
    assert evaluation["version"] == 2
    assert [evaluation[name] for name in HEADLINE_METRICS] == pytest.approx(
        [second_run[name] for name in HEADLINE_METRICS]
    )
    history_df = Table(spark, metrics_path, METRICS_SCHEMA).read().dropna()
    assert collect_sorted_tuples(history_df, "version", "accuracy") == [
        (1, first_run["accuracy"]),
        (2, second_run["accuracy"]),
    ]


def test_training_on_sample_meets_metric_thresholds_and_quarantines_unlabelled_rows(
    spark, sample_folder, tmp_path
):
    output_paths = [
        str(tmp_path / name) for name in ("models", "metrics", "unlabelled")
    ]
    run = only(
        training.train_and_save(
            spark,
            inputs.location(sample_folder, "training_transactions"),
            *output_paths,
        )
    )
    assert run["auc_roc"] > 0.85
    assert run["weighted_recall"] == run["accuracy"] > 0.92
    unlabelled = run_sql(
        sample_folder,
        "FROM training_transactions WHERE coalesce(is_fraud, -1) NOT IN (0, 1)",
    )
    assert run["unlabelled_count"] == unlabelled.num_rows > 0
    assert_same_rows(
        collect_dicts(spark.read.parquet(output_paths[-1])), unlabelled.to_pylist()
    )


def test_new_version_increments_highest_version_in_history(spark, awkward_folder):
    assert only(queries.train_and_save_model(spark, awkward_folder))["version"] == 4


def test_evaluation_computes_confusion_matrix_on_test_set(spark, awkward_folder):
    test_ids = set(
        collect_sorted_tuples(
            queries.train_test_split(spark, awkward_folder).where("side = 'test'"),
            "transaction_id",
        )
    )
    model = inputs.open_registry(spark, awkward_folder).current()
    scored_rows = collect_dicts(
        model.score(labelled_examples(inputs.dataset(spark, awkward_folder)))
    )
    outcomes = Counter(
        (row["prediction"], row["is_fraud"])
        for row in scored_rows
        if (row["transaction_id"],) in test_ids
    )
    evaluation = only(queries.evaluate_saved_model(spark, awkward_folder))
    assert (evaluation["version"], evaluation["total_count"]) == (9, len(scored_rows))
    confusion_matrix = [outcomes[pair] for pair in ((1, 1), (1, 0), (0, 0), (0, 1))]
    assert [
        evaluation[name] for name in quality.CONFUSION_CONDITIONS
    ] == confusion_matrix


def test_training_requires_both_classes_and_evaluation_requires_saved_model(
    spark, dataset, tmp_path
):
    dataset.where("is_fraud != 1").write.parquet(str(tmp_path / "legit"))
    with pytest.raises(MissingLabelError, match="0 fraudulent"):
        training.train_and_save(
            spark, f"{tmp_path}/legit", f"{tmp_path}/models", f"{tmp_path}/metrics"
        )
    for location in ("models", "legit"):
        with pytest.raises(NoModelError):
            training.evaluate_saved(
                spark, f"{tmp_path}/legit", f"{tmp_path}/{location}"
            )


@pytest.mark.parametrize(
    "query",
    [
        queries.fit_classifier,
        queries.retrain_with_review_labels,
        queries.backtest_by_month,
        queries.calibrate_scores,
        queries.unlabelled_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_model_save_load_round_trip(spark, tmp_path):
    labels = encoding.Labels(
        {"channel": ["", " 😀", 'a"\\', "null"], "ip_country": [], "kyc_tier": ["\n"]}
    )
    model = replace(
        make_amount_model(0.1 + 0.2, threshold=0.5), labels=labels, intercept=-1e-300
    )
    registry = Registry(spark, str(tmp_path))
    assert (
        registry.save(model, at_least_version=7)
        == registry.current()
        == replace(model, version=7)
    )
    assert registry.save(model).version == 8


def test_score_equal_to_threshold_is_not_flagged(spark):
    features_df = with_features(
        create_stored_df(
            spark, [{"amount_src": amount} for amount in (100, 100.001, -1e308, 1e308)]
        )
    )
    scored_rows = collect_sorted_tuples(
        make_amount_model(threshold=0.5).score(features_df),
        "record_id",
        "prediction",
        "fraud_probability",
    )
    assert [row[1] for row in scored_rows] == [0, 1, 0, 1]
    assert [row[2] for row in scored_rows[2:]] == [0, 1]


@pytest.mark.parametrize("query", [queries.scaled_features, queries.score_dataset])
def test_join_based_label_encoding_matches_reference_sql(
    spark, awkward_folder, monkeypatch, query
):
    monkeypatch.setattr(encoding, "INLINE_LABELS", 1)
    assert_same_rows(
        collect_dicts(query(spark, awkward_folder)),
        run_named_sql(awkward_folder, query.__name__),
    )


def test_high_cardinality_model_round_trips_and_scores_without_scratch_folders(
    spark, tmp_path
):
    size = 1_000_050
    categories_df = spark.range(size + 2).selectExpr(
        f"if(id < {size}, lpad(id, 7, '0'), 'web') AS channel",
        "'de' AS ip_country",
        "string(NULL) AS kyc_tier",
    )
    registry = Registry(spark, str(tmp_path))
    registry.save(
        replace(make_amount_model(), labels=encoding.fit_category_labels(categories_df))
    )
    model = registry.current()
    scratch_before = list_scratch_folders(spark)
    assert len(model.labels.frequent["channel"]) == encoding.INLINE_LABELS

    expected = {
        "web": 0,
        "0000998": 999,
        "0000999": 1000,
        "1000049": size,
        "unseen": size + 1,
        None: size + 1,
    }
    scored_df = model.score(
        with_features(create_stored_df(spark, [{"channel": name} for name in expected]))
    )
    assert (
        dict(collect_sorted_tuples(scored_df, "channel", "channel_index")) == expected
    )
    assert list_scratch_folders(spark) == scratch_before


def test_rare_label_encoding_preserves_fit_and_reloaded_scores(
    spark, dataset, tmp_path, monkeypatch
):
    labelled_df = labelled_examples(dataset)
    registry = Registry(spark, str(tmp_path))
    expected = collect_dicts(
        fit(labelled_df).score(labelled_df).select("transaction_id", "margin")
    )
    monkeypatch.setattr(encoding, "INLINE_LABELS", 2)
    registry.save(fit(labelled_df))
    assert registry.current().labels.rare_counts
    assert_same_rows(collect_dicts(registry.current().score(labelled_df)), expected)


def test_registry_loads_only_models_active_in_time_range(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    for _ in range(3):
        registry.save(make_amount_model())
    v1_start, v2_start, v3_start = registry.in_force(0, 2**62)
    expected = {
        (0, 0): [1],
        (v1_start, v2_start - 1): [1],
        (v2_start, v3_start - 1): [2],
        (v3_start - 1, v3_start): [2, 3],
    }
    assert {
        interval: [model.version for model in registry.in_force(*interval).values()]
        for interval in expected
    } == expected


def test_training_reads_the_dataset_once(spark, dataset, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        training,
        "read_dataset",
        lambda *_, **__: dataset.mapInArrow(count_rows, dataset.schema),
    )
    training.train_and_save(
        spark, "counted", f"{tmp_path}/models", f"{tmp_path}/metrics"
    )
    assert rows_read.value == dataset.count()


def test_backtest_handles_months_outside_python_date_range(spark):
    timestamps = ["0001-01-01T00:00:00+02:00"] * 2 + ["9999-12-31T23:59:59-05:00"]
    rows = [
        {"timestamp": timestamp, "is_fraud": i % 2}
        for i, timestamp in enumerate(timestamps)
    ]
    months_df = backtest(labelled_examples(create_stored_df(spark, rows))).selectExpr(
        "string(month_start)", "train_size", "test_size"
    )
    assert collect_sorted_tuples(months_df) == [("+10000-01-01", 2, 1)]


def test_tuning_marks_best_hyperparameters_and_saves_model(
    spark, dataset, labelled, tmp_path
):
    registry = Registry(spark, str(tmp_path))
    results = collect_dicts(training.tune_and_save(dataset, registry))
    assert sorted((row["penalty"], row["l1_share"]) for row in results) == [
        (penalty, l1_share) for penalty in (0.01, 0.03, 0.1) for l1_share in (0, 0.5)
    ]
    best = max(
        results, key=lambda row: (row["mean_auc_roc"], row["penalty"], row["l1_share"])
    )
    for row in results:
        reference = ReferenceModel(labelled, row["penalty"], row["l1_share"])
        assert row["mean_auc_roc"] == pytest.approx(
            compute_roc_auc(reference.score(labelled), labelled["is_fraud"]), abs=0.03
        )
        assert (row["row_count"], row["is_best"]) == (len(labelled), row is best)
        if row is best:
            assert registry.current().weights == pytest.approx(
                reference.weights[1:], abs=1e-3
            )


def test_backtest_trains_only_on_earlier_months(spark, quarter_folder, labelled):
    dated_pdf = labelled.dropna(subset="event_time")
    months = dated_pdf["event_time"].dt.strftime("%Y-%m-01")
    results = {
        str(row["month_start"]): row
        for row in collect_dicts(queries.backtest_by_month(spark, quarter_folder))
    }
    assert len(results) > 1
    assert results.keys() == {
        month
        for month in set(months)
        if dated_pdf[months < month]["is_fraud"].nunique() == 2
    }
    for month, row in results.items():
        train_pdf = dated_pdf[months < month]
        test_pdf = dated_pdf[months == month]
        scores = ReferenceModel(train_pdf).score(test_pdf)
        labels = test_pdf["is_fraud"]
        expected = (
            len(train_pdf),
            len(test_pdf),
            labels.sum(),
            compute_roc_auc(scores, labels),
            scores.mean(),
        )
        assert list(row.values())[1:] == pytest.approx(expected, abs=1e-3)


def test_retraining_includes_resolved_cases(spark, awkward_folder):
    labelled_pdf = pd.DataFrame(
        run_named_sql(awkward_folder, "transaction_features")
    ).query("is_fraud in (0, 1)")
    statuses_pdf = run_sql(
        awkward_folder,
        "SELECT record_id, prediction, case_status FROM scored_transactions",
    ).to_pandas()
    stored_pdf = (
        pd.DataFrame(run_named_sql(awkward_folder, "stored_features"))
        .merge(statuses_pdf)
        .sort_values("record_id")
    )
    stored_pdf["is_fraud"] = stored_pdf["case_status"].map(
        {"confirmed": 1.0, "false_positive": 0.0}
    )
    train_pdf = pd.concat([labelled_pdf, stored_pdf.dropna(subset="is_fraud")])
    pending_pdf = stored_pdf.query("prediction == 1 and case_status == 'pending'")

    ids, train_sizes, scores, predictions = zip(
        *collect_sorted_tuples(
            queries.retrain_with_review_labels(spark, awkward_folder)
        )
    )
    assert (list(ids), set(train_sizes)) == (
        pending_pdf["record_id"].tolist(),
        {len(train_pdf)},
    )
    assert scores == pytest.approx(
        ReferenceModel(train_pdf).score(pending_pdf), abs=1e-3
    )
    assert list(predictions) == [score > 0.35 for score in scores]


def test_challenger_auc_is_comparable_to_baseline_without_label_leakage(
    spark, dataset, labelled, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillguard"):
        scored_df = training.train_challenger(dataset, str(tmp_path / "forest"))
    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf.query("side == 'test'")
    train_pdf = scored_pdf.query("side == 'train'")
    assert len(scored_pdf) == len(labelled)
    assert (
        train_pdf[["baseline_probability", "challenger_probability"]]
        .isna()
        .all(axis=None)
    )
    baseline_auc = compute_roc_auc(
        test_pdf["baseline_probability"], test_pdf["is_fraud"]
    )
    assert (
        compute_roc_auc(test_pdf["challenger_probability"], test_pdf["is_fraud"])
        > baseline_auc - 0.03
    )
    assert "ROC areas" in caplog.text

    scores = collect_sorted_tuples(
        scored_df.where("side = 'test'"), "transaction_id", "challenger_probability"
    )
    holdout_df = labelled_examples(dataset).where("side = 'test'")
    reloaded_model = Forest.load(spark, str(tmp_path / "forest"))
    assert (
        collect_sorted_tuples(
            reloaded_model.score(holdout_df, "score"), "transaction_id", "score"
        )
        == scores
    )
    flipped_labels_df = with_columns(
        with_train_test_split(dataset),
        is_fraud="if(side = 'test', 1 - is_fraud, is_fraud)",
    ).repartition(3)
    rescored_df = training.train_challenger(flipped_labels_df, str(tmp_path / "again"))
    assert (
        collect_sorted_tuples(
            rescored_df.where("side = 'test'"),
            "transaction_id",
            "challenger_probability",
        )
        == scores
    )


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_calibration_matches_isotonic_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    valid_pdf = run_sql(
        folder, f"FROM scored_transactions WHERE {quality.VALID_PROBABILITY_AND_LABEL}"
    ).to_pandas()
    pools = []
    for score, labels in valid_pdf.groupby("fraud_probability")["is_fraud"]:
        pools.append(([score], labels.sum(), len(labels)))
        while (
            len(pools) > 1
            and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]
        ):
            pools[-2:] = [tuple(left + right for left, right in zip(*pools[-2:]))]
    fraud_rates = {
        score: fraud_count / size
        for scores, fraud_count, size in pools
        for score in scores
    }
    valid_pdf["calibrated_probability"] = valid_pdf["fraud_probability"].map(
        fraud_rates
    )
    expected = valid_pdf[["record_id", "fraud_probability", "calibrated_probability"]]
    assert_same_rows(
        collect_dicts(queries.calibrate_scores(spark, folder)),
        expected.to_dict("records"),
    )


def test_saved_calibration_applies_to_new_scores(spark, tmp_path):
    train_rows = [
        {"fraud_probability": 0.2, "is_fraud": 0},
        {"fraud_probability": 0.6, "is_fraud": 1},
    ]
    Calibration.fit(create_stored_df(spark, train_rows)).save(spark, str(tmp_path))
    new_scores_df = create_stored_df(
        spark, [{"fraud_probability": score} for score in (0.1, 0.3, 0.9, None)]
    )
    calibrated = collect_sorted_tuples(
        Calibration.load(spark, str(tmp_path)).apply(new_scores_df),
        "record_id",
        "calibrated_probability",
    )
    assert [rate for _, rate in calibrated] == [0, pytest.approx(0.25), 1, None]


def test_anomaly_scores_predict_fraud(spark, sample_folder):
    ranked_pdf = (
        queries.unlabelled_anomaly_scores(spark, sample_folder)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    allowed = run_sql(
        sample_folder,
        "SELECT record_id, is_fraud FROM scored_transactions WHERE action = 'allowed'",
    )
    assert ranked_pdf["anomaly_rank"].tolist() == list(range(1, allowed.num_rows + 1))
    assert ranked_pdf["anomaly_score"].is_monotonic_decreasing
    labelled_pdf = ranked_pdf.merge(allowed.to_pandas()).query("is_fraud in (0, 1)")
    assert (
        compute_roc_auc(labelled_pdf["anomaly_score"], labelled_pdf["is_fraud"]) > 0.8
    )


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    inliers = [
        {"ip_risk_score": step / 50, "risk_score_internal": step / 50}
        for step in range(51)
    ]
    ranked_df = anomaly_scores(
        create_stored_df(
            spark, [{"ip_risk_score": 0.1, "risk_score_internal": 0.7}, *inliers]
        )
    )
    assert collect_sorted_tuples(
        ranked_df.where("anomaly_rank = 1"), "record_id", "main_signal"
    ) == [(1, "ip_risk_score")]
