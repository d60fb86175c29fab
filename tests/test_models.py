"""Tests for the models, including evaluation on held-out data."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, signum, when

from lauter.files import materialize
from lauter.models import country
from lauter.models.brewery_type import SMOOTHING, TypeModel, with_train_test_split
from lauter.models.oddity import OddityModel
from lauter.queries import predictions
from lauter.sources.tables import load_table
from tests.helpers import to_multiset, run_sql


def test_type_predictions_beat_majority_class_baseline(on_all_tables, sample_dir):
    def check(spark, data_dir):
        actual = predictions.predict_missing_type(spark, data_dir).collect()
        _, rows = run_sql(
            data_dir,
            "SELECT ingest_seq, nullif(lower(trim(brewery_type, ' ')), ''), id FROM breweries",
        )
        assert to_multiset(row[:2] for row in actual) == to_multiset(
            row[:2] for row in rows
        )
        assert all(
            (row.label is None) == (row.data_split == "unlabelled") for row in actual
        )
        id_by_seq = {seq: id_ for seq, label, id_ in rows if label and id_ is not None}
        id_split_pairs = {
            (id_by_seq[row.ingest_seq], row.data_split)
            for row in actual
            if row.ingest_seq in id_by_seq
        }
        assert len(id_split_pairs) == len(set(id_by_seq.values()))
        train_label_counts = Counter(
            row.label for row in actual if row.data_split == "train"
        )
        assert {row.predicted_type for row in actual} <= set(train_label_counts)
        if data_dir == sample_dir:
            test_rows = [row for row in actual if row.data_split == "test"]
            assert (
                0.15
                <= len(test_rows) / (len(test_rows) + train_label_counts.total())
                <= 0.25
            )
            baseline = mean(
                row.label == train_label_counts.most_common(1)[0][0]
                for row in test_rows
            )
            assert (
                mean(row.label == row.predicted_type for row in test_rows)
                >= baseline + 0.3
            )

    on_all_tables(check)


def test_every_label_can_be_predicted(spark):
    label = concat(lit("kind"), col("id") % 70)
    constant_cols = (
        lit("x").alias(name) for name in ("country", "phone", "website_url")
    )
    name = concat_ws(" ", "id", label)
    listings_df = spark.range(1400).select(
        "id", label.alias("label"), name.alias("name"), *constant_cols
    )
    model = TypeModel.train(listings_df.where("id < 700"))
    assert model.accuracy(model.predict(listings_df.where("id >= 700")))[0] == 1


def make_named_listings(table, rows: list[tuple[str, str]]):
    constant_cols = dict.fromkeys(("country", "phone", "website_url"), lit("x"))
    return table("name string, label string", rows).withColumns(constant_cols)


def test_label_can_be_predicted_without_ranking_first_for_any_term(table):
    # Synthetic brewery names.
    rows = (
        [("red brewing co", "a")] * 100
        + [("barn brewing co", "b")] * 100
        + [("red barn brewing co", "c")] * 90
    )
    listings_df = make_named_listings(table, rows)
    assert to_multiset(
        TypeModel.train(listings_df)
        .predict(listings_df)
        .select("name", "predicted_type")
    ) == to_multiset(rows)


def test_predicted_label_has_highest_naive_bayes_score(table):
    rng = random.Random(0)
    counts_by_label = defaultdict(Counter)
    class_ids = rng.choices(
        range(80), [1 / (class_id + 3) for class_id in range(80)], k=1500
    )
    rows = [
        (
            " ".join(
                f"w{(class_id + rng.randrange(5)) % 30}"
                for _ in range(class_id % 6 + 1)
            ),
            str(class_id),
        )
        for class_id in class_ids
    ]

    def extract_terms(name: str) -> set:
        return {*name.split(), tuple(name.split()[-2:]), "any", "country", "missing"}

    for name, label in rows[:1000]:
        counts_by_label[label].update(extract_terms(name))
    smoothing_total = SMOOTHING * len(set().union(*counts_by_label.values()))

    def compute_log_score(name: str, counts: Counter) -> float:
        return log(counts["any"]) + sum(
            log((counts[term] + SMOOTHING) / (counts.total() + smoothing_total))
            for term in extract_terms(name)
        )

    model = TypeModel.train(make_named_listings(table, rows[:1000]))
    actual = model.predict(
        make_named_listings(
            table, [*rows[1000:], ("only words that it never saw", "0")]
        )
    ).collect()
    assert len(actual) == 501
    for row in actual:
        scores = {
            label: compute_log_score(row.name, counts)
            for label, counts in counts_by_label.items()
        }
        assert scores[row.predicted_type] == pytest.approx(
            max(scores.values()), abs=1e-4
        )


def test_hot_key_does_not_skew_train_test_split(spark):
    id_ = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    listings_df = spark.range(3000).select(
        id_.alias("id"), lit("micro").alias("brewery_type")
    )
    assert (
        570
        <= with_train_test_split(listings_df).where("data_split = 'test'").count()
        <= 630
    )


def test_type_predictions_ignore_label_and_id_columns(spark, sample_dir):
    listings_df = with_train_test_split(load_table(spark, sample_dir, "breweries"))
    model = TypeModel.train(listings_df.where("data_split = 'train'"))
    features_df = listings_df.drop(
        "brewery_type", "label", "id", "ingest_seq", "data_split"
    )
    output_cols = ("name", "predicted_type")
    assert to_multiset(model.predict(features_df).select(*output_cols)) == to_multiset(
        model.predict(listings_df).select(*output_cols)
    )


def test_country_predictions_are_accurate_on_latest_snapshot(on_all_tables, sample_dir):
    sql = """SELECT DISTINCT ingest_seq, snapshot_date, nullif(trim(country, ' '), '') AS label,
                    label IS NOT NULL AND snapshot_date < max(snapshot_date) OVER () FROM brewery_snapshots"""

    def check(spark, data_dir):
        actual = predictions.predict_missing_country(spark, data_dir).collect()
        rows = run_sql(data_dir, sql)[1]
        assert to_multiset(row[:3] for row in actual) == to_multiset(
            row[:3] for row in rows if not row[3]
        )
        assert {row.predicted_country for row in actual} <= {
            row[2] for row in rows if row[3]
        }
        if data_dir == sample_dir:
            assert (
                mean(row.label == row.predicted_country for row in actual if row.label)
                >= 0.9
            )

    on_all_tables(check)


def test_country_predictions_are_accurate_on_unseen_breweries(spark, sample_dir):
    records_df = country.with_label(
        load_table(spark, sample_dir, "brewery_snapshots")
    ).dropDuplicates(["ingest_seq"])
    records_df = records_df.dropna(subset=["label"])
    is_holdout = pmod(F.hash("id"), lit(5)) == 0
    predictions_df = country.predict(
        country.train(records_df.where(~is_holdout)), records_df.where(is_holdout)
    )
    assert country.accuracy(predictions_df) >= 0.85


def test_injected_anomalies_are_flagged_with_expected_reason(
    spark, sample_dir, tmp_path
):
    listings_df = load_table(spark, sample_dir, "breweries")
    OddityModel.train(listings_df, str(tmp_path))
    model = OddityModel.load(spark, str(tmp_path))
    normal_df = (
        model.score(listings_df)
        .where("score = 0 AND latitude IS NOT NULL")
        .drop("score", "reasons")
    )
    normal_df = materialize(normal_df)
    assert normal_df.count() > listings_df.count() / 2
    # Synthetic anomalies, each injected into every normal listing.
    anomalies = {
        "far_from_address": {"longitude": col("longitude") - 100 * signum("longitude")},
        "coordinates": {"latitude": lit(1234.5)},
        "phone_format": {"phone": lit("ask at the bar")},
        "brewery_type": {"brewery_type": lit("car wash")},
    }
    for reason, overrides in anomalies.items():
        flags_df = model.score(normal_df.withColumns(overrides)).select(
            col("reasons").contains(reason).cast("int")
        )
        assert flags_df.groupBy().avg().first()[0] >= 0.95, reason


def test_every_listing_is_ranked_by_anomaly_score(on_all_tables):
    def check(spark, data_dir):
        actual = predictions.suspect_record_scores(spark, data_dir).collect()
        assert to_multiset(row[:1] for row in actual) == to_multiset(
            run_sql(data_dir, "SELECT ingest_seq FROM breweries")[1]
        )
        scores = sorted((row.score for row in actual), reverse=True)
        assert all(row.suspect_rank == scores.index(row.score) + 1 for row in actual)
        assert all((row.score > 0) == bool(row.reasons) for row in actual)

    on_all_tables(check)
