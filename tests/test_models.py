"""Tests that the models match NumPy reference implementations and detect injected anomalies."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from readloom.models.low_mapping import PREDICTORS, with_probability
from readloom.models.run_features import FEATURES
from readloom.plans import cohort
from readloom.plans.alignments import insert_size_mixture, multimapped_contig_counts
from readloom.plans.coverage import gene_copy_number_model
from readloom.sinks.outputs import Outputs
from tests.brute_force import (
    load_contig_sequences,
    group_by_keys,
    select_columns,
    stated,
)
from tests.compare import assert_same_rows, collect_rows
from tests.odd_site import (
    BASE_TIMESTAMP,
    bases,
    fasta_lines,
    generate_metric_record,
    add_line_numbers,
    metric_file_row,
    write_site,
)


@pytest.fixture(params=["odd_site", "sample_site", "large_site"])
def cohort_site(request):
    return request.getfixturevalue(request.param)


def write_metrics_site(directory, num_runs, get_overrides=lambda n: {}) -> str:
    rng = random.Random(0)
    records = [
        generate_metric_record(f"run{n}", rng) | get_overrides(n)
        for n in range(num_runs)
    ]
    return write_site(
        directory, metric_files=[metric_file_row(record) for record in records]
    )


def build_standardised_features(site) -> tuple[list[str], np.ndarray]:
    vectors = {
        record["sample_id"]: [record[name] for name in FEATURES]
        for record in stated("published_records", site)
    }
    runs = sorted(
        run
        for run, x in vectors.items()
        if None not in x and 0 <= min(x[:4]) and max(x[:4]) <= 1
    )
    matrix = np.array([vectors[run] for run in runs])
    std_devs = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), np.inf)
    return runs, (matrix - matrix.mean(axis=0)) / std_devs


def columns_by_run(df, runs) -> list[np.ndarray]:
    run_ids, *columns = zip(*sorted(df.collect()))
    assert list(run_ids) == runs
    return [np.array(column) for column in columns]


def assert_distances_match_reference(spark, site):
    runs, points = build_standardised_features(site)
    expected = ((points @ np.linalg.pinv(np.cov(points.T), 1e-10)) * points).sum(axis=1)
    distances, flags = columns_by_run(cohort.run_anomaly_distance(spark, site), runs)
    assert distances == pytest.approx(expected, rel=1e-7)
    assert (flags == (expected > 24.32)).all()


def test_mahalanobis_distances(spark, cohort_site):
    assert_distances_match_reference(spark, cohort_site)


def test_distances_with_constant_and_collinear_features(spark, tmp_path):
    def get_overrides(n):
        return {
            "duplicate_rate": 0.1,
            "insert_size_mean": 300 + n**2 / 7,
            "insert_size_sd": 30 + n**2 / 70,
        }

    assert_distances_match_reference(
        spark, write_metrics_site(tmp_path, 30, get_overrides)
    )


def test_principal_components(spark, cohort_site):
    runs, points = build_standardised_features(cohort_site)
    axes = np.linalg.svd(points, full_matrices=False).Vh[:2]
    projections = (
        points
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )
    expected = [*projections.T, (points**2).sum(axis=1) - (projections**2).sum(axis=1)]
    actual = columns_by_run(cohort.run_metric_components(spark, cohort_site), runs)
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-7)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 5:
        min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = [
            points[distances.argmin(axis=1) == n].mean(axis=0)
            for n in set(distances.argmin(axis=1))
        ]
    return distances.min(axis=1).sum()


def test_kmeans_converges_with_cost_near_best_of_ten_restarts(spark, cohort_site):
    runs, points = build_standardised_features(cohort_site)
    clusters, centroid_distances = columns_by_run(
        cohort.run_quality_clusters(spark, cohort_site), runs
    )
    assert set(clusters) == set(range(5))
    distances = (
        (points[:, None] - [points[clusters == n].mean(axis=0) for n in range(5)]) ** 2
    ).sum(axis=2)
    assert centroid_distances == pytest.approx(
        distances[np.arange(len(runs)), clusters], abs=1e-6
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert centroid_distances.sum() <= 1.05 * min(
        reference_kmeans_cost(points, seed) for seed in range(100, 110)
    )


@pytest.mark.parametrize(
    "job, least",
    [
        (cohort.run_anomaly_distance, 2),
        (cohort.run_metric_components, 3),
        (cohort.run_quality_clusters, 5),
    ],
)
def test_returns_no_rows_below_minimum_run_count(spark, tmp_path, job, least):
    assert job(spark, write_metrics_site(tmp_path / "few", least - 1)).collect() == []
    assert (
        len(job(spark, write_metrics_site(tmp_path / "enough", least)).collect())
        == least
    )


def test_isolation_forest_ranks_injected_anomalies_first(spark, tmp_path):
    anomalies = {
        7: {"duplicate_rate": 0.7, "singleton_rate": 0.2},
        8: {"mapping_rate": 0.2, "properly_paired_rate": 0.1},
        9: {"insert_size_mean": None, "insert_size_sd": None},
    }
    ranking_df = cohort.run_anomaly_ranking(
        spark, write_metrics_site(tmp_path, 600, lambda n: anomalies.get(n, {}))
    )
    rows = sorted(ranking_df.collect(), key=lambda row: row.anomaly_rank)
    assert [row.anomaly_rank for row in rows] == list(range(1, 601))
    assert all(
        1 > a.anomaly_score >= b.anomaly_score > 0 for a, b in zip(rows, rows[1:])
    )
    assert {row.sample_id for row in rows[:3]} == {f"run{n}" for n in anomalies}
    assert all(
        row.isolating_metric in anomalies[int(row.sample_id[3:])] for row in rows[:3]
    )


def test_anomaly_ranking_is_deterministic_and_includes_all_published_records(
    spark, odd_site
):
    first, second = (
        collect_rows(cohort.run_anomaly_ranking(spark, odd_site)) for _ in range(2)
    )
    assert_same_rows(first, second)
    assert_same_rows(
        select_columns(first, "sample_id"),
        select_columns(stated("published_records", odd_site), "sample_id"),
    )
    assert {row["sample_id"] for row in first if row["anomaly_rank"] <= 4} == {
        "done1",
        "done2",
        "done3",
        "done4",
    }


def test_low_mapping_model_is_no_worse_than_linear_baseline(spark, large_site, out):
    required = [*PREDICTORS, "timestamp", "mapping_rate"]
    records = [
        record
        for record in stated("published_records", large_site)
        if None not in map(record.get, required)
    ]
    records.sort(key=lambda record: record["sample_id"])
    *predictors, timestamps, rates = np.array(
        [[record[name] for name in required] for record in records]
    ).T
    design = np.column_stack([*predictors, np.ones(len(records))])
    is_low = rates < 0.9
    is_holdout = timestamps >= BASE_TIMESTAMP.timestamp()
    baseline = (
        design[is_holdout]
        @ np.linalg.lstsq(design[~is_holdout], is_low[~is_holdout])[0]
    ).clip(0, 1)

    holdout = [record for record, keep in zip(records, is_holdout) if keep]
    scored_df = cohort.predict_low_mapping(spark, large_site, out)
    labels, probabilities = columns_by_run(
        scored_df, [record["sample_id"] for record in holdout]
    )
    assert (labels == is_low[is_holdout]).all()
    assert np.mean((probabilities - labels) ** 2) <= np.mean((baseline - labels) ** 2)

    saved_model = LogisticRegressionModel.load(
        Outputs(spark, out).snapshots("models/low_mapping").current()
    )
    unmapped_run_df = spark.createDataFrame(
        [[holdout[0][name] for name in PREDICTORS]], PREDICTORS
    )
    assert with_probability(
        unmapped_run_df, saved_model
    ).first().probability == pytest.approx(probabilities[0])


def test_predictions_exclude_incomplete_records_and_ignore_holdout_labels(
    spark, tmp_path
):
    def predict(holdout_rate: float) -> dict[str, float]:
        holdout = {
            "timestamp": BASE_TIMESTAMP.timestamp(),
            "mapping_rate": holdout_rate,
        }
        overrides = {
            0: holdout,
            1: holdout | {"fastqc_fail": None},
            2: {"timestamp": None},
            3: holdout | {"mapping_rate": "low"},
        }
        site = write_metrics_site(
            tmp_path / str(holdout_rate), 60, lambda n: overrides.get(n, {})
        )
        return dict(cohort.predict_low_mapping(spark, site).drop("is_low").collect())

    low_rate_preds = predict(0.1)
    high_rate_preds = predict(0.99)
    assert low_rate_preds == pytest.approx(high_rate_preds) and all(
        0 <= p <= 1 for p in low_rate_preds.values()
    )
    assert {"run0", "run1", "run2", "run3"} & set(low_rate_preds) == {"run0"}


def test_predicts_zero_probability_without_positive_training_labels(spark, tmp_path):
    site = write_metrics_site(tmp_path, 30, lambda n: {"mapping_rate": 0.99})
    assert {
        row.probability for row in cohort.predict_low_mapping(spark, site).collect()
    } == {0.0}


def test_insert_size_mixtures(spark, site):
    cutoffs = {
        run["run_id"]: min(run["cutoff"], 7999)
        for run in stated("insert_size_stats", site)
    }
    expected = []
    pairs = (
        record
        for record in stated("parsed_alignments", site)
        if record["stands_for_pair"]
    )
    for run, run_pairs in group_by_keys(pairs, "run_id").items():
        x = np.sort(
            [
                abs(pair["tlen"])
                for pair in run_pairs
                if abs(pair["tlen"]) <= cutoffs[run]
            ]
        ).astype(float)
        if len(x) < 50 or x[0] == x[-1]:
            continue
        components = [
            (0.5, x[math.ceil(len(x) * quantile) - 1], x.std())
            for quantile in (0.25, 0.75)
        ]
        for step in range(101):
            joint = [
                w * np.exp(-(((x - m) / s) ** 2) / 2) / (s * math.sqrt(2 * math.pi))
                for w, m, s in components
            ]
            if step < 100:
                posteriors_and_means = [
                    (density / sum(joint), np.average(x, weights=density / sum(joint)))
                    for density in joint
                ]
                components = [
                    (
                        r.mean(),
                        m,
                        max(math.sqrt(np.average((x - m) ** 2, weights=r)), 1.0),
                    )
                    for r, m in posteriors_and_means
                ]
        fit_stats = map(
            float, (*components[0], *components[1][1:], np.log(sum(joint)).mean())
        )
        expected.append((run, len(x), *fit_stats))
    actual_df = insert_size_mixture(spark, site)
    assert expected
    assert_same_rows(
        collect_rows(actual_df),
        [dict(zip(actual_df.columns, row)) for row in expected],
        tolerance=1e-6,
    )


def reference_read_allocation(site, iterations) -> list[dict]:
    lengths = {contig: len(seq) for contig, seq in load_contig_sequences(site).items()}
    candidates = defaultdict(set)
    for record in stated("parsed_alignments", site):
        if (
            record["is_aligned"]
            and not record["flag"] & 0xA00
            and lengths.get(record["contig"])
        ):
            candidates[record["run_id"], record["read_name"], record["mate"]].add(
                (record["run_id"], record["contig"])
            )
    weights = defaultdict(lambda: 1.0)
    for _ in range(iterations + 1):
        counts = Counter()
        for targets in candidates.values():
            counts.update(
                {
                    key: weights[key] / sum(weights[other] for other in targets)
                    for key in targets
                }
            )
        weights = {key: count / lengths[key[1]] for key, count in counts.items()}
    raw_counts = Counter(
        (key, len(targets) > 1) for targets in candidates.values() for key in targets
    )
    columns = ("run_id", "contig", "unique_reads", "shared_reads", "estimated_reads")
    return [
        dict(zip(columns, (*key, raw_counts[key, False], raw_counts[key, True], count)))
        for key, count in counts.items()
    ]


def test_multimapped_reads_are_allocated_by_abundance(spark, site):
    assert_same_rows(
        collect_rows(multimapped_contig_counts(spark, site)),
        reference_read_allocation(site, 20),
    )


def test_copy_numbers_are_recovered_despite_systematic_coverage_bias(spark, tmp_path):
    genes = {
        "lost": (5_001, 7_000),
        "doubled": (15_001, 17_000),
        "biased": (25_001, 27_000),
        "short": (35_001, 35_020),
    }
    cnvs = {
        ("run0", 4_000, 8_000): 0,
        ("run1", 14_000, 18_000): 2,
        ("run2", 33_000, 37_000): 0,
    }
    rng, records = random.Random(0), []
    for run_idx, run in enumerate(f"run{n}" for n in range(12)):
        for pos in range(1, 59_900, 2):
            depth = (0.12 + 0.01 * run_idx) * (0.3 if 24_000 < pos < 28_000 else 1)
            factor = math.prod(
                f
                for (cnv_run, start, end), f in cnvs.items()
                if cnv_run == run and start < pos < end
            )
            if rng.random() < depth * factor:
                records.append(
                    (run, "r", 0, "c", pos, 60, "50M", None, None, 0, None, None)
                )
    site = write_site(
        tmp_path,
        genome_lines=add_line_numbers(fasta_lines({"c": bases("copies", 60_000)})),
        gene_models=[
            (n, name, "c", *span, "+") for n, (name, span) in enumerate(genes.items())
        ],
        alignments=records,
    )
    calls = gene_copy_number_model(spark, site).collect()
    cnv_calls = {
        (list(genes)[call.gene_id], call.run_id): call.copy_number
        for call in calls
        if call.verdict != "normal"
    }
    assert cnv_calls == {
        ("lost", "run0"): 0,
        ("doubled", "run1"): 4,
        ("short", "run2"): 0,
    }
    assert len(calls) == 48 and all(0.5 < call.confidence <= 1 for call in calls)


def test_calls_amplification_and_whole_scaffold_cnvs_without_affecting_other_runs(
    spark, tmp_path
):
    lengths = {"c": 40_000, "doubled": 2_000, "lost": 2_000}
    genes = {"c": (10_001, 12_000), "doubled": (501, 1_500), "lost": (501, 1_500)}
    rng, records = random.Random(0), []
    for run, (contig, length) in product(range(8), lengths.items()):
        for pos in range(1, length):
            depth_factors = {
                (0, "c"): 10 if 9_000 < pos < 13_000 else 1,
                (1, "doubled"): 2,
                (2, "lost"): 0,
            }
            if rng.random() < 0.09 * depth_factors.get((run, contig), 1):
                records.append(
                    (
                        f"run{run}",
                        "r",
                        0,
                        contig,
                        pos,
                        60,
                        "50M",
                        None,
                        None,
                        0,
                        None,
                        None,
                    )
                )
    site = write_site(
        tmp_path,
        genome_lines=add_line_numbers(
            fasta_lines({name: bases(name, length) for name, length in lengths.items()})
        ),
        gene_models=[
            (n, name, name, *span, "+") for n, (name, span) in enumerate(genes.items())
        ],
        alignments=records,
    )
    calls = gene_copy_number_model(spark, site).collect()
    cnv_calls = {
        (list(genes)[call.gene_id], call.run_id): call.copy_number
        for call in calls
        if call.verdict != "normal"
    }
    assert len(calls) == 24
    assert cnv_calls == {
        ("c", "run0"): pytest.approx(20, abs=2),
        ("doubled", "run1"): 4,
        ("lost", "run2"): 0,
    }


def test_every_measurable_gene_has_one_call_with_matching_observed_count(spark, site):
    calls = group_by_keys(
        collect_rows(gene_copy_number_model(spark, site)), "gene_id", "run_id"
    )
    for key, (reference_row,) in group_by_keys(
        stated("gene_depth_anomalies", site), "gene_id", "run_id"
    ).items():
        (call,) = calls[key]
        assert call["observed"] == reference_row["observed"] and call["expected"] > 0
        assert call["copy_number"] >= 0 and 1 / 7 <= call["confidence"] <= 1
