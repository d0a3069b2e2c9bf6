"""Model registry that stores numbered versions of each experiment's selected model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import map_contains_key
from pyspark.sql.types import StructType

from starsift.operators.keys import salted_join
from starsift.sources.change_log import ChangeLog
from starsift.sources.workspace import materialize

_VERSION_SCHEMA = (
    "experiment string, model_version int, run_id bigint, run_name string, started_at timestamp,"
    " f1_score double, model_path string, description string, tags map<string, string>"
)
_RUN_ORDER = ("started_at", "run_id")
# Holds the rejection reason. A version with this tag stays registered but never becomes current.
REJECTED_TAG = "rejected"


def _is_rejected() -> Column:
    return map_contains_key("tags", REJECTED_TAG)
