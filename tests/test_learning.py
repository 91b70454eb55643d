"""Tests for model quality on held-out data and for prediction invariants."""

from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, upper, when

from civicroles.operators import learning, topics
from civicroles.plans import models
from civicroles.queries import models as queries
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    create_df,
    job,
    index_by_key,
    make_warehouse,
    records,
    read_parquet_rows,
)


def split(predictions_df, data_dir):
    rows = list(index_by_key(predictions_df).values())
    held_out_rows = [row for row in rows if row["held_out"]]
    training_rows = [
        row for row in rows if row["label"] is not None and not row["held_out"]
    ]
    assert len(rows) == len(read_parquet_rows(data_dir, "jobs"))
    assert len(held_out_rows) / (
        len(held_out_rows) + len(training_rows)
    ) == pytest.approx(0.2, abs=0.03)
    return rows, training_rows, held_out_rows


@pytest.mark.parametrize(
    "query, column, lead",
    [
        (queries.learn_org_type, "predicted_type", 0.15),
        (queries.learn_sector, "predicted_sector", 0.45),
    ],
)
def test_classifiers_beat_majority_class_baseline(spark, data_dir, query, column, lead):
    rows, training_rows, held_out_rows = split(query(spark, data_dir), data_dir)
    accuracy = mean(row[column] == row["label"] for row in held_out_rows)
    assert (
        accuracy
        >= max(Counter(row["label"] for row in held_out_rows).values())
        / len(held_out_rows)
        + lead
    )
    assert mean(row["confidence"] for row in held_out_rows) == pytest.approx(
        accuracy, abs=0.1
    )
    assert {row[column] for row in rows} <= {row["label"] for row in training_rows}
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_salary_predictions_beat_median_baseline(spark, data_dir):
    rows, training_rows, held_out_rows = split(
        queries.learn_missing_salary(spark, data_dir), data_dir
    )
    baseline = median(row["label"] for row in training_rows)
    mae = mean(abs(row["predicted_salary"] - row["label"]) for row in held_out_rows)
    assert mae <= 0.7 * mean(abs(baseline - row["label"]) for row in held_out_rows)
    assert all(0 < row["predicted_salary"] < 1e7 for row in rows)


@pytest.mark.parametrize("name", learning.LEARNERS)
def test_saved_model_reproduces_predictions_regardless_of_text_case(
    spark, data_root, tmp_path, name
):
    learner = learning.LEARNERS[name]
    warehouse = Warehouse(spark, data_root / "sf0.001", tmp_path)
    with pytest.raises(FileNotFoundError):
        models.score(warehouse, learner)
    training_result = models.train(warehouse, learner)
    assert (
        training_result.metrics["held_out_rows"] > 0
        and training_result.metrics["converged"]
    )
    warehouse.table("jobs").replace(
        warehouse.read("jobs").withColumns(
            {column: upper(column) for column in learner.texts}
        )
    )
    assert index_by_key(models.score(warehouse, learner).rows) == index_by_key(
        training_result.rows
    )


def test_held_out_rows_are_excluded_from_training(spark):
    examples_df = learning.SECTOR_CLASSIFIER.examples(
        create_df(spark, "jobs", [job(str(n), sector="seen") for n in range(50)])
    )
    relabelled_df = examples_df.withColumn(
        "label", when(col("held_out"), "secret").otherwise("seen")
    )
    predictions = records(
        learning.SECTOR_CLASSIFIER.predict(
            learning.SECTOR_CLASSIFIER.fit(relabelled_df), relabelled_df
        )
    )
    assert any(row["held_out"] for row in predictions)
    assert {(row["predicted_sector"], row["confidence"]) for row in predictions} == {
        ("seen", 1.0)
    }


@pytest.mark.parametrize("name", learning.LEARNERS)
def test_training_without_labels_raises_value_error(spark, tmp_path, name):
    with pytest.raises(ValueError, match="needs training rows"):
        models.train(
            make_warehouse(spark, tmp_path, jobs=[job("a")]), learning.LEARNERS[name]
        )


def test_each_unknown_posting_is_assigned_one_cluster_with_correct_size(
    spark, data_dir
):
    assignments = index_by_key(queries.cluster_unknown_postings(spark, data_dir))
    active_jobs = [
        row for row in read_parquet_rows(data_dir, "jobs") if row["is_active"]
    ]
    unknown_type_ids = {
        row["id"] for row in active_jobs if row["organization_type"] == "unknown"
    }
    cluster_sizes = Counter(row["cluster_no"] for row in assignments.values())
    assert set(assignments) == unknown_type_ids
    assert all(
        row["cluster_size"] == cluster_sizes[row["cluster_no"]] and row["top_terms"]
        for row in assignments.values()
    )
    assert all(
        set(row["shared_terms"]) <= set(row["top_terms"])
        for row in assignments.values()
    )
    assert [cluster_sizes[index + 1] for index in range(len(cluster_sizes))] == sorted(
        cluster_sizes.values(), reverse=True
    )


def test_clustering_is_independent_of_row_order_and_partitioning(spark, small_dir):
    jobs_df = Warehouse(spark, small_dir).read("jobs")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    reversed_jobs_df = create_df(
        other_session, "jobs", read_parquet_rows(small_dir, "jobs")[::-1]
    )
    assert index_by_key(topics.cluster_unknowns(jobs_df)) == index_by_key(
        topics.cluster_unknowns(reversed_jobs_df)
    )


def test_clusters_recover_masked_organization_types(spark, small_dir):
    labelled_df = (
        Warehouse(spark, small_dir)
        .read("jobs")
        .filter("is_active and organization_type != 'unknown'")
    )
    true_labels = index_by_key(labelled_df, column="organization_type")
    label_counts_by_cluster = defaultdict(Counter)
    for row in records(
        topics.cluster_unknowns(
            labelled_df.withColumn("organization_type", lit("unknown"))
        )
    ):
        label_counts_by_cluster[row["cluster_no"]][true_labels[row["id"]]] += 1
    purity = sum(
        max(counts.values()) for counts in label_counts_by_cluster.values()
    ) / len(true_labels)
    assert (
        purity >= max(Counter(true_labels.values()).values()) / len(true_labels) + 0.25
    )


@pytest.mark.parametrize("count", [0, 3])
def test_postings_without_text_form_one_cluster(spark, count):
    jobs_df = create_df(
        spark, "jobs", [job(str(n), organization_type="unknown") for n in range(count)]
    )
    assignments = records(topics.cluster_unknowns(jobs_df))
    assert [(row["cluster_no"], row["cluster_size"]) for row in assignments] == [
        (1, count)
    ] * count


def test_classifier_learns_labels_from_rare_terms(spark):
    common_text = " ".join(f"common{n}" for n in range(9000))
    rows = [
        job(f"long {n}", description=common_text, sector="legal") for n in range(25)
    ]
    rows += [
        job(f"{sector} {n}", description=f"rare{sector}", sector=sector)
        for sector in "ab"
        for n in range(15)
    ]
    examples_df = learning.SECTOR_CLASSIFIER.examples(create_df(spark, "jobs", rows))
    model = learning.SECTOR_CLASSIFIER.fit(examples_df)
    held_out_rows = records(
        learning.SECTOR_CLASSIFIER.predict(model, examples_df).filter(
            "held_out and label != 'legal'"
        )
    )
    assert {(row["label"], row["predicted_sector"]) for row in held_out_rows} == {
        ("a", "a"),
        ("b", "b"),
    }


def test_small_employer_can_form_separate_cluster(spark):
    posting_counts = {"Large Staffing": 600, "Grand Logistics": 400, "Tiny Bakery": 3}
    rows = [
        job(f"{employer} {n}", organization=employer, organization_type="unknown")
        for employer in posting_counts
        for n in range(posting_counts[employer])
    ]
    clustered_df = topics.cluster_unknowns(create_df(spark, "jobs", rows), clusters=3)
    assert (
        index_by_key(
            clustered_df.select("organization", "cluster_size").distinct(),
            "organization",
            "cluster_size",
        )
        == posting_counts
    )


def test_clustering_merges_similar_employers_and_isolates_small_outlier_at_scale(spark):
    rows = [
        job(
            f"{industry} {n}",
            organization=f"Name{industry}x{n} Trade{industry} Works{industry}",
            description=f"the task{industry}",
        )
        for industry in range(500)
        for n in range(8)
    ]
    rows += [
        job(
            f"bakery {n}", organization="Tiny Bakery", description="the task1 of baking"
        )
        for n in range(2)
    ]
    clustered_df = topics.cluster_unknowns(
        create_df(spark, "jobs", rows).withColumn("organization_type", lit("unknown"))
    )
    industry_cluster_pairs = {
        (job_id.split()[0], cluster_no)
        for job_id, cluster_no in index_by_key(
            clustered_df, column="cluster_no"
        ).items()
    }
    assert (
        len(industry_cluster_pairs)
        == len({cluster_no for _, cluster_no in industry_cluster_pairs})
        == 501
    )


def test_high_dimensional_fit_bypasses_spark_solver_and_matches_its_predictions(
    spark, monkeypatch
):
    rows = [
        job(
            str(n),
            description=f"the kind{n % 3} odd{n % 7} own{n}",
            sector="abc"[n % 3 if n % 5 else 0],
        )
        for n in range(200)
    ]
    examples_df = learning.SECTOR_CLASSIFIER.examples(
        create_df(spark, "jobs", [*rows, job("no text")]).coalesce(2)
    )
    expected = index_by_key(
        learning.SECTOR_CLASSIFIER.predict(
            learning.SECTOR_CLASSIFIER.fit(examples_df), examples_df
        )
    )
    monkeypatch.setattr(learning, "hash_width", lambda *_: 2**21)
    monkeypatch.setattr(
        learning.LogisticRegression,
        "fit",
        lambda *_: pytest.fail("all weights are on the heap"),
    )
    model = learning.SECTOR_CLASSIFIER.fit(examples_df)
    actual = index_by_key(learning.SECTOR_CLASSIFIER.predict(model, examples_df))
    assert model.stages[1].weights.size < 1000
    assert (
        mean(
            row["predicted_sector"] == expected[job_id]["predicted_sector"]
            for job_id, row in actual.items()
        )
        >= 0.95
    )
    assert (
        median(
            abs(row["confidence"] - expected[job_id]["confidence"])
            for job_id, row in actual.items()
        )
        < 0.02
    )


def test_scoring_uses_sparse_weight_lookup_and_matches_spark_probabilities(
    spark, monkeypatch
):
    rows = [
        job(
            str(n),
            title=f"kind{n % 2} own{n}",
            organization_type=("state", "local")[n % 2],
        )
        for n in range(60)
    ]
    examples_df = learning.ORG_TYPE_CLASSIFIER.examples(
        create_df(spark, "jobs", [*rows, job("no text")]).coalesce(1)
    )
    spark_models = []

    def fit_and_capture(
        self, features_df, original_fit=learning.LogisticRegression.fit
    ):
        spark_models.append(original_fit(self, features_df))
        return spark_models[0]

    monkeypatch.setattr(learning.LogisticRegression, "fit", fit_and_capture)
    model = learning.ORG_TYPE_CLASSIFIER.fit(examples_df)
    spark_predictions_df = spark_models[0].transform(
        model.stages[0].transform(examples_df)
    )
    expected = {row.id: max(row.probability) for row in spark_predictions_df.collect()}
    monkeypatch.setattr(
        type(spark_models[0]),
        "transform",
        lambda *_: pytest.fail("each row walks through all weights"),
    )
    assert index_by_key(
        learning.ORG_TYPE_CLASSIFIER.predict(model, examples_df), column="confidence"
    ) == pytest.approx(expected, abs=1e-6)
