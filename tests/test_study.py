"""Test the end-to-end study and its report by checking their output tables."""

import re

import pytest

from halfstar.analysis.preparation import DataQualityError, assert_no_violations
from halfstar.models.tuning import LAMBDA_GRID
from halfstar.plans import study
from halfstar.plans.inputs_sql import IS_VALID_RATING
from halfstar.plans.loading_sql import BUILD_RATING_TABLE
from halfstar.plans.report import study_report_data
from halfstar.sources.store import Store
from tests import brute_force
from tests.checks import assert_same_rows, query_rows
from tests.datasets import add_parquet_file, make_single_rating_tables, write_tables


@pytest.fixture(scope="module")
def finished(spark, awkward_data, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("study")))
    study.rating_study_end_to_end(spark, awkward_data, store.folder)
    return store


@pytest.fixture(scope="module")
def sets(finished):
    return {
        name: brute_force.expand(finished.read(name).toPandas()) for name in study.SETS
    }


def test_valid_ratings_are_split_into_train_test_and_validation(finished, awkward_data):
    dev_df, train_df, test_df, validation_df = map(
        finished.read, ("development", *study.SETS)
    )
    valid_rows = query_rows(
        awkward_data, f"FROM ({BUILD_RATING_TABLE}) WHERE {IS_VALID_RATING}"
    )
    assert_same_rows(dev_df.union(validation_df).collect(), valid_rows)
    assert train_df.union(test_df).exceptAll(dev_df).isEmpty()
    assert validation_df.count() == pytest.approx(0.1 * len(valid_rows), rel=0.1)
    assert test_df.count() == pytest.approx(0.2 * dev_df.count(), rel=0.1)
    for holdout_df, fit_df in ((validation_df, dev_df), (test_df, train_df)):
        for key in ("user_id", "movie_id"):
            assert holdout_df.join(fit_df, key, "left_anti").isEmpty()


def test_results_match_brute_force_on_stored_splits(finished, sets):
    model_lams = [[], [0.0], [1.5], [1.5] * 2, [1.5] * 3, [1.5] * 4, [13.5] * 4]
    steps = [*(("test", lams) for lams in model_lams), ("validation", model_lams[-1])]
    expected = [
        (
            step,
            name,
            max(lams, default=None),
            *brute_force.score(sets["train"], sets[name], lams),
        )
        for step, (name, lams) in enumerate(steps, start=1)
    ]
    assert_same_rows(finished.read("results").drop("method").collect(), expected)


def test_best_lambda_minimizes_test_rmse(finished, sets):
    train, test = sets["train"], sets["test"]
    rmse_by_lam = {
        lam: brute_force.score(train, test, [lam] * 4)[1] for lam in LAMBDA_GRID
    }
    expected = [
        (lam, rmse, rmse == min(rmse_by_lam.values()))
        for lam, rmse in rmse_by_lam.items()
    ]
    curve_df = finished.read("lambda_curve").select("lam", "rmse", "is_best")
    assert_same_rows(curve_df.collect(), expected)


def test_study_resumes_after_failure_with_same_outputs(
    spark, awkward_data, finished, store, monkeypatch
):
    original_write = Store.write

    def fail_on_test_split(self, name, *args, **kwargs):
        if name == "test":
            raise OSError("made-up outage")
        return original_write(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Store, "write", fail_on_test_split)
        study.rating_study_end_to_end(spark, awkward_data, store.folder)
    study.rating_study_end_to_end(spark, awkward_data, store.folder)
    assert store.versions("rating_table") == store.versions("validation") == [1]
    for name in (*study.SETS, "model", "results"):
        assert_same_rows(store.read(name).collect(), finished.read(name).collect())


def test_resume_rejects_different_seed(spark, awkward_data, finished):
    with pytest.raises(ValueError, match="seed"):
        study.rating_study_end_to_end(spark, awkward_data, finished.folder, seed=2)


def test_resume_rejects_different_input_data(spark, finished, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", make_single_rating_tables())
    with pytest.raises(ValueError, match="sources"):
        study.rating_study_end_to_end(spark, data_dir, finished.folder)
    study.rating_study_end_to_end(spark, data_dir, output)
    add_parquet_file(data_dir, "rating_lines", [(2, "2::1::3.0::0")])
    for job in (study.rating_study_end_to_end, study_report_data):
        with pytest.raises(ValueError, match="fingerprint"):
            job(spark, data_dir, output)


def test_study_applies_design_and_does_not_shuffle_text(
    spark, awkward_data, store, planned
):
    design = study.StudyDesign(
        validation_fraction=0.3, test_fraction=0.4, lam=5, grid=(1, 2)
    )
    results_df = study.rating_study_end_to_end(
        spark, awkward_data, store.folder, design=design
    )
    assert [row.lam for row in sorted(results_df.collect())[-2:]] == [5, 5]
    assert sorted(row.lam for row in store.read("lambda_curve").collect()) == [1, 2]
    sizes = [store.read(name).count() for name in study.SETS]
    assert [size / sum(sizes) for size in sizes] == pytest.approx(
        [0.42, 0.28, 0.3], abs=0.03
    )
    split_plans = [plan for plan in planned if "_copies" in plan]
    assert len(split_plans) == 2
    assert not any(re.search("Exchange .*(title|genres)", plan) for plan in split_plans)


def test_data_quality_violation_raises(spark):
    with pytest.raises(DataQualityError, match="2 rows"):
        assert_no_violations(spark.range(-2, 3).toDF("movie_age"), "movie_age < 0")


def test_report_matches_study_train_split(spark, awkward_data, finished, sets):
    row_counts = dict(study_report_data(spark, awkward_data, finished.folder).collect())
    report_store = Store(spark, f"{finished.folder}/report")
    tables = {name: report_store.read(name).toPandas() for name in row_counts}
    assert row_counts == {name: len(table) for name, table in tables.items()}
    assert all(row_counts.values())
    assert finished.versions("train") == [1]

    train = sets["train"]
    for entity in ("movie", "user"):
        for metric in ("mean", "count"):
            bin_counts = tables[f"{entity}_{metric}_histogram"][f"n_{entity}s"]
            assert bin_counts.sum() == train[f"{entity}_id"].nunique()
    genre_stats = (
        tables["genre_stats"].fillna(brute_force.MISSING).drop(columns="position")
    )
    expected = train.groupby("genre")["rating"].agg(["size", "mean"])
    assert_same_rows(genre_stats.itertuples(index=False), expected.itertuples())
    assert tables["age_stats"]["n_rows"].sum() == len(train)
    assert (
        row_counts["age_trends"],
        row_counts["lambda_curve"],
        row_counts["results"],
    ) == (160, 21, 8)
