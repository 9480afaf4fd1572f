"""Jobs of the arrivals mart over the raw ``arrivals``, ``city_demographics``,
``airport_codes`` and ``code_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandstand.operators import quality
from bandstand.operators.sinks import write_parquet
from bandstand.pipelines.mart import build_mart, mart_checks
from bandstand.plans import arrivals as A
from bandstand.plans import codes as C
from bandstand.session import work_dir
from bandstand.sources.tables import read_table


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable arrival records, renamed, with ISO arrival and departure dates."""
    return A.clean_arrivals(read_table(spark, tables_dir, "arrivals"))


def clean_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City demographics typed and renamed."""
    return A.clean_demographics(read_table(spark, tables_dir, "city_demographics"))


def clean_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open US airports with state and coordinates."""
    return A.clean_airports(read_table(spark, tables_dir, "airport_codes"))


def city_population_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension with five population-group columns."""
    return A.city_population_dim(clean_demographics(spark, tables_dir))


def airport_city_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports in a city that has demographics."""
    return A.airport_city_dim(clean_airports(spark, tables_dir), city_population_dim(spark, tables_dir))


def arrivals_monthly_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per state, mode, visa type, year and month."""
    return A.arrivals_monthly_dim(clean_arrivals(spark, tables_dir))


def airport_visits_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's arrival categories paired with its demographics-matched airports."""
    return A.airport_visits_fact(arrivals_monthly_dim(spark, tables_dir), airport_city_dim(spark, tables_dir))


def airport_visitor_ratio(spark: SparkSession, tables_dir: str, year: int = 2016, mode: int = 1,
                          airport_type: str = "large_airport") -> DataFrame:
    """Large airports ranked by state air visitors over city population.

    The monthly totals are stored first, since two steps need them, so the arrivals are read once."""
    monthly = arrivals_monthly_dim(spark, tables_dir).checkpoint()
    cities = city_population_dim(spark, tables_dir)
    fact = A.airport_visits_fact(monthly, A.airport_city_dim(clean_airports(spark, tables_dir), cities))
    return A.airport_visitor_ratio(fact, monthly, cities, year, mode, airport_type)


def top_airport_ratios(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty highest airport visitor ratios."""
    return A.top_airport_ratios(airport_visitor_ratio(spark, tables_dir), k)


def state_visitor_share(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """A year's visitors as a percentage of the state's listed-city population."""
    return A.state_visitor_share(arrivals_monthly_dim(spark, tables_dir), city_population_dim(spark, tables_dir), year)


def state_visitor_mean_age(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Mean visitor age per state of address."""
    return A.state_visitor_mean_age(clean_arrivals(spark, tables_dir), year)


def visitor_approx_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate visitor age from record year and birth year."""
    return A.visitor_approx_age(read_table(spark, tables_dir, "arrivals"))


def code_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of (list_name, code, label) from the code-list text."""
    return C.code_label_table(read_table(spark, tables_dir, "code_lines"))


def decode_entry_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port label of each cleaned arrival; an unknown port code fails the job."""
    return C.decode_entry_ports(clean_arrivals(spark, tables_dir), code_label_table(spark, tables_dir))


def decode_address_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State label of each cleaned arrival; unknown codes get the catch-all label."""
    return C.decode_address_states(clean_arrivals(spark, tables_dir), code_label_table(spark, tables_dir))


def mart_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four mart tables built from the raw tables."""
    return build_mart(
        read_table(spark, tables_dir, "arrivals"),
        read_table(spark, tables_dir, "city_demographics"),
        read_table(spark, tables_dir, "airport_codes"),
    )


def arrivals_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the mart checks; raises DataQualityError when any fails, else returns the results."""
    return quality.raise_on_failure(mart_checks(mart_tables(spark, tables_dir)))


def visa_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each cleaned arrival's visa category."""
    return A.visa_labels(clean_arrivals(spark, tables_dir), read_table(spark, tables_dir, "visa_codes"))


def daily_visitors_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors present in each state on each day, with that day's arrivals and departures."""
    return A.daily_visitors_present(clean_arrivals(spark, tables_dir))


def visitor_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, median stay and favourite state per year and country of residence."""
    return A.visitor_origins(clean_arrivals(spark, tables_dir), code_label_table(spark, tables_dir))


def entry_airport_visitors(spark: SparkSession, tables_dir: str, left_out_at: str | None = None) -> DataFrame:
    """Air visitors per airport of entry and year, compared with the population of the airport's city.

    Visitors whose port leads to no listed airport are written to ``left_out_at``, counted per port.
    """
    found, left_out = A.entry_airport_visitors(
        clean_arrivals(spark, tables_dir),
        read_table(spark, tables_dir, "port_airports"),
        clean_airports(spark, tables_dir),
        city_population_dim(spark, tables_dir),
    )
    write_parquet(left_out, left_out_at or work_dir(spark, "left-out"))
    return found
