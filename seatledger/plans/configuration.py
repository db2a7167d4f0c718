"""Queries on the tool registry and the task-time model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs.initialize import initialize, load_multipliers
from seatledger.jobs.running import logger
from seatledger.kpis import Kpis
from seatledger.operators.registry import is_valid_tool, apply_registry_defaults
from seatledger.plans.trial import create_empty_warehouse
from seatledger.schemas import MULTIPLIER_ENTRIES, MULTIPLIERS, TOOLS
from seatledger.sources.configuration import ConfigurationError, read_configuration
from seatledger.sources.tables import read_table


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a trial warehouse and its views, and return the tools with a ``valid`` flag.

    If validation fails, return the registry rows that would have been stored, to aid debugging.
    """
    warehouse = create_empty_warehouse(spark)
    config = read_configuration(spark, folder)
    try:
        initialize(warehouse, config)
    except ConfigurationError as error:
        logger.error("nothing was stored: %s", error)
        tools_df = apply_registry_defaults(config.registry)
    else:
        Kpis.of_warehouse(warehouse).register()
        tools_df = warehouse.read(TOOLS)
    return tools_df.withColumn("valid", is_valid_tool())


def multiplier_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the task-time multipliers into a trial warehouse and return all stored versions."""
    warehouse = create_empty_warehouse(spark)
    load_multipliers(warehouse, read_table(spark, folder, MULTIPLIER_ENTRIES))
    return warehouse.read(MULTIPLIERS)


def multiplier_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current multipliers (minutes saved per unit)."""
    return Kpis.of_folder(spark, folder).current_multipliers
