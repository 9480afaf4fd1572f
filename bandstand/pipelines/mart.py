"""The arrivals mart build: clean, model, check, and only then write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandstand.operators import quality
from bandstand.operators.sinks import write_parquet
from bandstand.plans import arrivals as A
from bandstand.schemas import AIRPORT_CSV, DEMOGRAPHICS_CSV
from bandstand.sources.files import read_delimited

MART_TABLES = ("airport_visits_fact", "airport_city_dim", "city_population_dim", "arrivals_monthly_dim")


def build_mart(arrivals: DataFrame, demographics: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The four mart tables from the raw inputs."""
    monthly = A.arrivals_monthly_dim(A.clean_arrivals(arrivals))
    cities = A.city_population_dim(A.clean_demographics(demographics))
    airport_dim = A.airport_city_dim(A.clean_airports(airports), cities)
    return {
        "airport_visits_fact": A.airport_visits_fact(monthly, airport_dim),
        "airport_city_dim": airport_dim,
        "city_population_dim": cities,
        "arrivals_monthly_dim": monthly,
    }


def mart_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Every mart table has a state in each row; the fact has no missing value."""
    checks = [quality.null_count(tables[n], "us_state", n, "us_state_not_null") for n in MART_TABLES]
    checks.append(quality.incomplete_rows(tables["airport_visits_fact"], "airport_visits_fact"))
    return quality.combine(checks)


def arrivals_mart_build(
    spark: SparkSession, arrivals_path: str, demographics_path: str, airports_path: str, output: str
) -> DataFrame:
    """Read arrivals (Parquet), demographics (';' text) and airports (',' text), build and check
    the mart, and overwrite the four tables under ``output`` only if every check passes.

    The tables are checkpointed once, so the checks and the writes use the same rows.
    Returns the fact as written.
    """
    o = output.rstrip("/")
    tables = build_mart(
        spark.read.parquet(arrivals_path),
        read_delimited(spark, demographics_path, DEMOGRAPHICS_CSV, ";"),
        read_delimited(spark, airports_path, AIRPORT_CSV, ","),
    )
    tables = {n: df.checkpoint(eager=True) for n, df in tables.items()}
    quality.raise_on_failure(mart_checks(tables))
    for name, df in tables.items():
        write_parquet(df, f"{o}/{name}")
    return spark.read.parquet(f"{o}/airport_visits_fact")
