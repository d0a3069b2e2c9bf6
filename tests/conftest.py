from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.ml.dataset import Dataset
from starsift.operators.sampling import stable_split
from starsift.session import build_session
from starsift.tracking.store import RunStore
from tests import dense, odd_tables
from tests.support import create_df, sample_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def collected_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected during one test."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df: DataFrame):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture
def store(spark, tmp_path) -> RunStore:
    return RunStore(spark, str(tmp_path / "runs"), "test")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return directories with sample, edge-case and empty versions of all review tables."""
    return {
        "sample": sample_dir("sf0.001"),
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd")),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="session")
def labelled(spark) -> DataFrame:
    """Return 300 labelled reviews with deterministic split assignments."""
    return stable_split(
        create_df(spark, dense.LABELLED_SCHEMA, dense.generate_reviews(300))
    )


@pytest.fixture(scope="session")
def dataset(labelled) -> Dataset:
    return Dataset.prepare(labelled, "review_text")
