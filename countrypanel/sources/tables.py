"""Reading the raw input tables of the panel from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure

# Raw inputs of the panel, by table name.
CONFLICT = "conflict_monthly"
COVID = "covid_daily"
ALERTS = "hazard_alerts"
FORECASTS = "conflict_forecasts"
RISK_INDICATORS = "risk_indicators"
HEALTH = "health_stats"
RISK_TREND = "risk_trend"
CODEBOOK = "risk_codebook"
REGISTRY = "source_registry"
CATALOG = "catalog_responses"
COUNTRY_LOOKUP = "country_lookup"
LANDED_FILES = "landed_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table; filters and projections are pushed into the Parquet scan.

    The session is set to UTC first: every job reads its inputs here, and instants are
    parsed and bucketed into months in UTC.
    """
    configure(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.parquet(path)
