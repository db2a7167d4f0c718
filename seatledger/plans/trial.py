"""Temporary warehouses for trial loads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seatledger.schemas import Table
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space for the lifetime of the application."""
    return Warehouse(spark, Scratch(spark).folder)


def create_trial_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``folder``."""
    return create_empty_warehouse(spark).attach(folder, tables)
