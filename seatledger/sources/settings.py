"""Read and write the warehouse's key-value settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.schemas import SETTINGS
from seatledger.sources.tables import local_table
from seatledger.sources.warehouse import Warehouse

HOURLY_RATE = "default_burdened_rate"
SOURCE_FINGERPRINT = "source_fingerprint"


def build_setting_row(spark: SparkSession, key: str, value: object) -> DataFrame:
    return local_table(spark, [(key, str(value))], SETTINGS.ddl)


def read_setting(warehouse: Warehouse, key: str) -> str | None:
    row = warehouse.read(SETTINGS).filter(F.col("key") == key).first()
    return row["value"] if row else None


def write_setting(warehouse: Warehouse, key: str, value: object) -> None:
    warehouse.upsert(SETTINGS, build_setting_row(warehouse.spark, key, value))
