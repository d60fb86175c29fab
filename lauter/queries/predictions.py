"""Model training, persistence and inference jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lauter.files import materialize
from lauter.models import country
from lauter.models.brewery_type import TypeModel, with_train_test_split
from lauter.models.oddity import OddityModel, with_anomaly_rank
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN
from lauter.queries.workspace import Workspace

log = logging.getLogger(__name__)


def predict_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brewery type for every listing using a saved model fitted on the training split only.

    About 20% of the labelled rows are held out for testing. Test accuracy is logged alongside the
    majority-class baseline.
    """
    workspace = Workspace(spark, data_dir)
    listings = with_train_test_split(workspace.table("breweries"))
    split = col("data_split")
    TypeModel.train(listings.where(split == "train")).save(workspace.path("model"))
    model = TypeModel.load(spark, workspace.path("model"))
    predictions = materialize(
        model.predict(listings).select("ingest_seq", "label", split, "predicted_type")
    )
    log.info(
        "test accuracy %s; commonest label %s",
        *model.accuracy(predictions.where(split == "test"))
    )
    return predictions


def predict_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for all records missing one and for the held-out latest snapshot.

    The saved model uses only coordinate and address features. Its accuracy on the latest snapshot is logged.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots")
    records = (
        country.with_label(raw)
        .select("ingest_seq", SNAPSHOT_DATE_COLUMN, "label", *country.FEATURE_COLUMNS)
        .distinct()
    )
    is_train = col("label").isNotNull() & (
        col(SNAPSHOT_DATE_COLUMN) < raw.agg(F.max(SNAPSHOT_DATE_COLUMN)).first()[0]
    )
    country.train(records.where(is_train)).write.parquet(workspace.path("model"))
    predictions = country.predict(
        spark.read.parquet(workspace.path("model")), records.where(~is_train)
    )
    predictions = materialize(predictions.drop(*country.FEATURE_COLUMNS))
    log.info("accuracy on the newest snapshot %s", country.accuracy(predictions))
    return predictions


def suspect_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its anomaly score, reasons and rank. Rank 1 is the most anomalous."""
    workspace = Workspace(spark, data_dir)
    listings = workspace.table("breweries")
    scored = OddityModel.train(listings, workspace.path("model")).score(listings)
    return with_anomaly_rank(
        materialize(
            scored.select("ingest_seq", "id", "name", "country", "score", "reasons")
        )
    )
