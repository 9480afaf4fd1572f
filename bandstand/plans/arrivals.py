"""The visitor-arrivals mart: three cleaners, four mart tables and the questions asked of them.

Tables:

* ``city_population_dim``  - one row per city attribute set, five population-group columns.
* ``airport_city_dim``     - open US airports in a city that has demographics.
* ``arrivals_monthly_dim`` - visitors per state, mode, visa type, year and month.
* ``airport_visits_fact``  - each state's (mode, visa) categories paired with its airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandstand.functions import (
    approx_age,
    lenient_double,
    lenient_int,
    safe_ratio,
    sas_date,
    split_item,
    strip_pattern,
)
from bandstand.operators.lookup import bounded_broadcast

# ---------------------------------------------------------------- cleaners

# Arrival fields a usable record must have (NULL or NaN drops the record); mode 9 means
# "not reported" and is dropped too.
ARRIVAL_REQUIRED = ["i94yr", "i94mon", "i94cit", "i94res", "i94port", "i94mode", "i94addr"]


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Drop unusable records and unused fields, convert SAS day counts to ISO dates, rename."""
    keep = F.lit(True)
    for name in ARRIVAL_REQUIRED:
        keep = keep & _present(raw, name)
    keep = keep & (F.col("i94mode") != 9)
    return raw.where(keep).select(
        F.col("cicid").alias("id"),
        F.col("i94yr").alias("year"),
        F.col("i94mon").alias("month"),
        F.col("i94cit").alias("country_cit"),
        F.col("i94res").alias("country_res"),
        F.col("i94port").alias("entry_point"),
        sas_date(F.col("arrdate")).alias("date_arrival"),
        sas_date(F.col("depdate")).alias("date_depart"),
        F.col("i94mode").alias("mode_transport"),
        F.col("i94addr").alias("us_state"),
        F.col("i94bir").alias("visitor_age"),
        F.col("i94visa").alias("visa_type"),
        F.col("count").alias("col_one"),
    )


# Demographics text field -> (output name, integer?) in output order.
DEMOGRAPHICS_OUTPUT = [
    ("city", "us_city_name", None),
    ("state", "us_state_name", None),
    ("median_age", "median_age", "int"),
    ("male_population", "male_pop", "int"),
    ("female_population", "female_pop", "int"),
    ("total_population", "total_pop", "int"),
    ("number_of_veterans", "veterans_pop", "int"),
    ("foreign_born", "foreign_born_pop", "int"),
    ("average_household_size", "mean_hhold_size", "double"),
    ("state_code", "us_state", None),
    ("race", "ethno_group", None),
    ("count", "total_count", "int"),
]


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Type and rename the city demographics text; bad numbers become NULL.

    A missing input column fails here, naming the column, rather than later in a select.
    """
    missing = [src for src, _, _ in DEMOGRAPHICS_OUTPUT if src not in raw.columns]
    if missing:
        raise ValueError(f"city demographics lack column(s): {', '.join(missing)}")
    cols = []
    for src, out, typ in DEMOGRAPHICS_OUTPUT:
        c = F.col(src)
        if typ == "int":
            c = lenient_int(c)
        elif typ == "double":
            c = lenient_double(c)
        cols.append(c.alias(out))
    return raw.select(*cols)


def clean_airports(raw: DataFrame, first_item: str = "lat") -> DataFrame:
    """Open US airports with state and coordinates.

    The coordinates text holds two comma-separated numbers. The first item is stored as
    ``lat`` by default, as the source data model did (the text actually gives longitude
    first); pass ``first_item='lon'`` to store them the other way round.
    """
    a = lenient_double(split_item(F.col("coordinates"), ",", 0))
    b = lenient_double(split_item(F.col("coordinates"), ",", 1))
    lat, lon = (a, b) if first_item == "lat" else (b, a)
    return raw.where((F.col("iso_country") == "US") & (F.col("type") != "closed")).select(
        "ident",
        F.col("type").alias("airport_type"),
        F.col("name").alias("airport_name"),
        "iso_country",
        strip_pattern(F.col("iso_region"), "US-").alias("us_state"),
        F.col("municipality").alias("us_city_name"),
        "gps_code",
        "iata_code",
        "local_code",
        lat.alias("lat"),
        lon.alias("lon"),
    )


# ---------------------------------------------------------------- mart tables

CITY_ATTRIBUTES = [
    "us_state", "us_state_name", "us_city_name", "male_pop", "female_pop", "total_pop",
    "veterans_pop", "foreign_born_pop", "mean_hhold_size", "median_age",
]
# Population-group labels of the demographics data and the column each becomes.
POPULATION_GROUPS = [
    ("American Indian and Alaska Native", "american_native"),
    ("Asian", "asian"),
    ("Black or African-American", "american_black"),
    ("Hispanic or Latino", "hispanic_latino"),
    ("White", "white"),
]


def pivot_mean(df: DataFrame, keys: list[str], pivot_col: str, values: list[tuple[str, str]], measure: str) -> DataFrame:
    """One mean column per pivot value; NULL where a group has no row of that value.

    The values are given, so no job runs to discover them, and all columns come from one
    aggregation with map-side partial averages.
    """
    aggs = [F.avg(F.when(F.col(pivot_col) == F.lit(v), F.col(measure))).alias(a) for v, a in values]
    return df.groupBy(*keys).agg(*aggs)


def city_population_dim(demographics: DataFrame) -> DataFrame:
    """One row per city attribute set; group means truncated to int."""
    p = pivot_mean(demographics, CITY_ATTRIBUTES, "ethno_group", POPULATION_GROUPS, "total_count")
    return p.select(*CITY_ATTRIBUTES, *[F.col(a).cast("int").alias(a) for _, a in POPULATION_GROUPS])


AIRPORT_DIM_COLUMNS = ["ident", "airport_type", "airport_name", "us_city_name", "us_state", "local_code", "lat", "lon"]


def airport_city_dim(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Airports whose (us_state, us_city_name) has demographics; a semi join, so several
    dimension rows of one city do not multiply airports. ``ident`` is unique."""
    return airports.join(cities.select("us_state", "us_city_name"), ["us_state", "us_city_name"], "left_semi").select(
        *AIRPORT_DIM_COLUMNS
    )


MONTHLY_KEY = ["us_state", "mode_transport", "visa_type", "year", "month"]


def arrivals_monthly_dim(arrivals: DataFrame) -> DataFrame:
    """Visitors per (state, mode, visa type, year, month); codes as int, repeats counted.

    A total beyond the int range fails the job.
    """
    # try_cast: a NaN code becomes NULL (its own group) instead of failing the job
    typed = arrivals.select(
        "us_state",
        *[F.col(c).try_cast("int").alias(c) for c in MONTHLY_KEY[1:]],
        "col_one",
    )
    return typed.groupBy(*MONTHLY_KEY).agg(F.sum("col_one").cast("int").alias("total_visitors"))


FACT_COLUMNS = ["us_state", "mode_transport", "visa_type", "us_city_name", "airport_type", "airport_name"]


def airport_visits_fact(monthly: DataFrame, airports: DataFrame, max_broadcast_categories: int = 1_000_000) -> DataFrame:
    """Pair every (state, mode, visa) category with every demographics-matched airport of the state.

    Both sides are reduced to distinct rows first. The category side is bounded by states x
    modes x visa types, so after a row-count check it is broadcast: the airports are never
    shuffled by state, and a state holding most airports does not become one task.
    """
    cats = monthly.select("us_state", "mode_transport", "visa_type").where(F.col("us_state").isNotNull()).distinct()
    ports = airports.select("us_state", "us_city_name", "airport_type", "airport_name").distinct()
    cats = bounded_broadcast(cats, max_broadcast_categories)
    return ports.join(cats, "us_state").select(*FACT_COLUMNS).distinct()


# ---------------------------------------------------------------- questions

RATIO_COLUMNS = ["us_state", "us_city_name", "airport_name", "total_visitors", "total_pop", "ratio"]


def airport_visitor_ratio(
    fact: DataFrame,
    monthly: DataFrame,
    cities: DataFrame,
    year: int = 2016,
    mode: int = 1,
    airport_type: str = "large_airport",
) -> DataFrame:
    """Large airports ranked by the state's air visitors in a year over the city's population.

    Each airport is credited with its whole state's visitors, and ``ratio`` is a fraction,
    not a percentage; both follow the original analysis.
    """
    f = fact.where((F.col("mode_transport") == mode) & (F.col("airport_type") == airport_type))
    m = monthly.where((F.col("year") == year) & (F.col("mode_transport") == mode))
    per_airport = (
        f.join(m, ["us_state", "mode_transport", "visa_type"])
        .groupBy("us_state", "us_city_name", "airport_name")
        .agg(F.sum("total_visitors").cast("bigint").alias("total_visitors"))
    )
    c = cities.select("us_state", "us_city_name", "total_pop")
    return (
        per_airport.join(c, ["us_state", "us_city_name"])
        .withColumn("ratio", safe_ratio(F.col("total_visitors"), F.col("total_pop")))
        .select(*RATIO_COLUMNS)
        .orderBy(F.col("ratio").desc_nulls_last())
    )


def top_airport_ratios(ratios: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` ratio rows, with a full tie-break so the cut is deterministic."""
    return ratios.orderBy(
        F.col("ratio").desc_nulls_last(), "us_state", "us_city_name", "airport_name", "total_pop"
    ).limit(k)


def state_visitor_share(monthly: DataFrame, cities: DataFrame, year: int = 2016) -> DataFrame:
    """A year's visitors as a percentage of the summed population of the state's listed cities."""
    v = monthly.where(F.col("year") == year).groupBy("us_state").agg(
        F.sum("total_visitors").cast("bigint").alias("total_visitors")
    )
    p = cities.groupBy("us_state").agg(F.sum("total_pop").cast("bigint").alias("listed_city_pop"))
    return v.join(p, "us_state").select(
        "us_state",
        "total_visitors",
        "listed_city_pop",
        (F.lit(100.0) * safe_ratio(F.col("total_visitors"), F.col("listed_city_pop"))).alias("visitor_pct"),
    )


def state_visitor_mean_age(arrivals: DataFrame, year: int = 2016) -> DataFrame:
    """Mean age and number of a year's visitors per state of address."""
    return arrivals.where(F.col("year") == year).groupBy("us_state").agg(
        F.avg("visitor_age").alias("mean_age"), F.count(F.lit(1)).alias("visitors")
    )


def visitor_approx_age(raw: DataFrame) -> DataFrame:
    """Record year minus birth year when positive, else NULL, per raw arrival record."""
    return raw.select(F.col("cicid").alias("id"), approx_age(F.col("i94yr"), F.col("biryear")).alias("approx_age"))


def visa_labels(arrivals: DataFrame, visa_codes: DataFrame) -> DataFrame:
    """Visa category label of each arrival; a category without a code in the list gives NULL."""
    codes = visa_codes.select(F.col("code").cast("double").alias("_code"), F.col("label").alias("visa_label"))
    return arrivals.join(codes, F.col("visa_type") == F.col("_code"), "left").select("id", "visa_type", "visa_label")


def daily_visitors_present(arrivals: DataFrame) -> DataFrame:
    """Visitors present, arrived and departed per state and day; the days of both dates count as present.

    Only days on which the number changes are summed up; the days between them are filled in afterwards,
    so a stay costs three rows however long it is.
    """
    stays = arrivals.select("us_state", F.to_date("date_arrival").alias("come"), F.to_date("date_depart").alias("go")).where("go >= come")
    names = ("day", "change", "arrived", "departed")
    rows = ((F.col("come"), 1, 1, 0), (F.col("go"), 0, 0, 1), (F.date_add("go", 1), -1, 0, 0))
    moves = F.array(*[F.struct(*[(v if n == "day" else F.lit(v)).alias(n) for n, v in zip(names, row)]) for row in rows])
    days = stays.select("us_state", F.inline(moves)).groupBy("us_state", "day").agg(*(F.sum(c).alias(c) for c in ("change", "arrived", "departed")))
    order = Window.partitionBy("us_state").orderBy("day")
    days = days.withColumn("present", F.sum("change").over(order)).withColumn("next", F.lead("day").over(order)).where("present > 0")
    filled = days.withColumn("first", F.col("day")).withColumn("day", F.explode(F.sequence("day", F.date_sub("next", 1))))
    on_day = lambda c: F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(F.lit(0).cast("bigint")).alias(c)
    return filled.select("us_state", "day", "present", on_day("arrived"), on_day("departed"))


def entry_airport_visitors(
    arrivals: DataFrame, port_airports: DataFrame, airports: DataFrame, cities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Air visitors per airport of entry and year over the population of the airport's city, and who is left out.

    The second table has (``entry_point``, ``visitors``) of the arrivals whose port leads to no listed airport.
    Arrivals are read once: their totals per port and year, a few rows for each port, are stored and serve both.
    """
    air = arrivals.where(F.col("mode_transport") == 1)
    totals = air.groupBy("entry_point", F.col("year").cast("int").alias("year")).agg(F.sum("col_one").alias("visitors")).checkpoint()
    listed = airports.select("ident", "airport_type", "airport_name", "us_state", "us_city_name")
    ports = port_airports.select(F.col("port_code").alias("entry_point"), "ident").join(listed, "ident")
    population = cities.groupBy("us_state", "us_city_name").agg(F.max("total_pop").alias("total_pop"))
    entries = totals.join(ports, "entry_point").groupBy(*listed.columns, "year").agg(F.sum("visitors").cast("bigint").alias("total_visitors"))
    found = entries.join(population, ["us_state", "us_city_name"], "left").select(
        "ident", "year", "airport_type", "airport_name", "us_state", "us_city_name", "total_visitors", "total_pop",
        safe_ratio(F.col("total_visitors"), F.col("total_pop")).alias("ratio"),
    )
    left_out = totals.join(ports, "entry_point", "left_anti").groupBy("entry_point").agg(F.sum("visitors").cast("bigint").alias("visitors"))
    return found, left_out


def visitor_origins(arrivals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Per year and country of residence: visitors, median stay in days and the state that drew most.

    Stays without both dates, or that end before they begin, do not count for the median. Arrivals are first
    counted per state and length of stay, so a country with most of them is few rows when it reaches one task.
    """
    country = ["year", "country_res"]
    days = F.date_diff(F.to_date("date_depart"), F.to_date("date_arrival"))
    stays = arrivals.select(*country, "us_state", F.when(days >= 0, days).alias("days"), "col_one")
    stays = stays.groupBy(*country, "us_state", "days").agg(F.sum("col_one").alias("visitors"), F.count(F.lit(1)).alias("n"))
    total = stays.groupBy(*country).agg(F.sum("visitors").alias("visitors"), F.percentile("days", F.lit(0.5), F.col("n")).alias("median_stay"))
    states = stays.groupBy(*country, "us_state").agg(F.sum("visitors").alias("drawn"))
    top = states.groupBy(*country).agg(F.min(F.struct(-F.col("drawn"), "us_state"))["us_state"].alias("top_state"))
    names = code_labels.where(F.col("list_name") == "cntryl").groupBy("code").agg(F.min("label").alias("country_name"))
    found = total.join(top, country).withColumn("code", F.col("country_res").cast("bigint").cast("string"))
    return found.join(names, "code", "left").select(*country, "country_name", "visitors", "median_stay", "top_state")
