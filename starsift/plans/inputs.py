"""Input loaders and output directories shared by the predefined queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.ingestion import Folders
from starsift.ml.dataset import Dataset
from starsift.ml.variants import VARIANTS_BY_NAME
from starsift.operators.gold import bronze_to_gold
from starsift.operators.sampling import stable_split
from starsift.schemas import GOLD_COLUMNS
from starsift.sources import files
from starsift.sources.tables import read_table, repartition_small_scan
from starsift.sources.workspace import create_output_folder
from starsift.tracking.store import RunStore

TEXT_COL = "review_text"


@dataclass(frozen=True)
class Site:
    """A shared output directory for one query's layers, models and run table."""

    root: str
    folders: Folders
    store: RunStore

    @classmethod
    def new(cls, spark: SparkSession, experiment: str) -> "Site":
        """Create a new output directory whose run store logs runs under `experiment`."""
        root = create_output_folder(spark, experiment)
        return cls(
            root,
            Folders.under(root),
            RunStore(spark, files.join(root, "runs"), experiment),
        )

    def path(self, name: str) -> str:
        """Return the path of `name` under the root directory."""
        return files.join(self.root, name)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews, which use the bronze schema."""
    return read_table(spark, data_dir, "raw_reviews")


def gold(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Compute gold rows from the raw reviews on the fly."""
    return bronze_to_gold(bronze(spark, data_dir), columns)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and corrected reviews."""
    return read_table(spark, data_dir, "review_feed")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled reviews used for model training."""
    return read_table(spark, data_dir, "labelled_reviews")


def load_split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled reviews with a deterministic `split` column, repartitioned for tokenising."""
    return stable_split(repartition_small_scan(labelled(spark, data_dir)))


def load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Prepare a deterministic train/test split of the labelled reviews for model fitting."""
    return Dataset.prepare(stable_split(labelled(spark, data_dir)), TEXT_COL)


def fit_and_save_model(spark: SparkSession, data_dir: str, variant_name: str) -> str:
    """Fit a standard variant on the output of `load_dataset`, save it and return its path."""
    path = create_output_folder(spark, variant_name)
    VARIANTS_BY_NAME[variant_name].classifier.fit(load_dataset(spark, data_dir)).save(
        spark, path
    )
    return path
