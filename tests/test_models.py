"""Edge cases of the arrivals mart, code lists, keyed tables and star builders."""

import os

import pytest
from pyspark.sql import functions as F
from bandstand.pipelines import mart
from bandstand.plans import arrivals as A
from bandstand.plans import keyed as K
from bandstand.plans import star
from bandstand.schemas import AIRPORT_FIELDS, DEMOGRAPHICS_FIELDS, EVENT_CSV_FIELDS
from tests.conftest import data_root

ARR = ("cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, arrdate double, "
       "i94mode double, i94addr string, depdate double, i94bir double, i94visa double, count double, biryear double")


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, ARR)


def test_clean_arrivals_drops_unusable_rows(spark):
    nan = float("nan")
    base = [2016.0, 4.0, 101.0, 101.0, "NYC", 20545.0, 1.0, "NY", 0.0, 30.0, 2.0, 1.0, 1986.0]
    rows = [[1.0, *base]]
    for i, bad in [(1, None), (2, nan), (3, None), (4, nan), (5, None), (7, 9.0), (7, None), (7, nan), (8, None)]:
        r = [float(len(rows) + 1), *base]
        r[i] = bad
        rows.append(r)
    rows.append([99.0, *base])  # a repeated record stays
    rows.append([99.0, *base])
    out = A.clean_arrivals(_arrivals(spark, [tuple(r) for r in rows])).collect()
    assert sorted(r.id for r in out) == [1.0, 99.0, 99.0]
    assert out[0].date_arrival == "2016-04-01" and out[0].date_depart is None


def test_monthly_dim_and_fact_and_ratio(spark):
    rows = [
        (1.0, 2016.0, 1.0, 1.0, 1.0, "P", 0.0, 1.0, "AA", None, 20.0, 1.0, 1.0, None),
        (2.0, 2016.0, 1.0, 1.0, 1.0, "P", 0.0, 1.0, "AA", None, 40.0, 2.0, 1.0, None),
        (3.0, 2016.0, 2.0, 1.0, 1.0, "P", 0.0, 1.0, "AA", None, None, 2.0, 1.0, None),
        (4.0, 2017.0, 1.0, 1.0, 1.0, "P", 0.0, 2.0, "BB", None, 50.0, 1.0, 1.0, None),
    ]
    arr = A.clean_arrivals(_arrivals(spark, rows))
    monthly = A.arrivals_monthly_dim(arr)
    assert sorted(map(tuple, monthly.collect())) == [
        ("AA", 1, 1, 2016, 1, 1), ("AA", 1, 2, 2016, 1, 1), ("AA", 1, 2, 2016, 2, 1), ("BB", 2, 1, 2017, 1, 1)]
    # made-up cities and airports
    demo = spark.createDataFrame(
        [("Town", "Astate", "33.8", "1", "1", "100", "1", "1", "2.5", "AA", "Asian", "10"),
         ("Town", "Astate", "33.8", "1", "1", "100", "1", "1", "2.5", "AA", "Asian", "15"),
         ("Town", "Astate", "33.8", "1", "1", "100", "1", "1", "2.5", "AA", "White", "n/a"),
         ("Zero", "Astate", "40", "1", "1", "0", "1", "1", "2.5", "AA", "Asian", "5")],
        ", ".join(f"{f} string" for f in DEMOGRAPHICS_FIELDS))
    cities = A.city_population_dim(A.clean_demographics(demo))
    town = cities.where("us_city_name = 'Town'").first()
    assert (town.median_age, town.asian, town.white, town.american_black) == (33, 12, None, None)
    ports = spark.createDataFrame(
        [("X1", "large_airport", "Big", "", "", "US", "US-AA", "Town", None, None, None, "-70.5, 40.25"),
         ("X2", "large_airport", "Big", "", "", "US", "US-AA", "Town", None, None, None, "-70.6, 40.3"),
         ("X3", "closed", "Shut", "", "", "US", "US-AA", "Town", None, None, None, "1, 2"),
         ("X4", "large_airport", "Far", "", "", "CA", "US-AA", "Town", None, None, None, "1, 2"),
         ("X5", None, "Odd", "", "", "US", "US-AA", "Town", None, None, None, "1, 2"),
         ("X6", "large_airport", "Nil", "", "", "US", "US-AA", "Zero", None, None, None, "12")],
        ", ".join(f"{f} string" for f in AIRPORT_FIELDS))
    clean = A.clean_airports(ports)
    assert sorted(r.ident for r in clean.collect()) == ["X1", "X2", "X6"]
    assert clean.where("ident = 'X6'").first().lon is None
    assert clean.where("ident = 'X1'").first().lat == -70.5
    airport_dim = A.airport_city_dim(clean, cities)
    fact = A.airport_visits_fact(monthly, airport_dim)
    # two airports named "Big" in one city give one fact row per category
    assert fact.where("airport_name = 'Big'").count() == 2
    ratio = A.airport_visitor_ratio(fact, monthly, cities).collect()
    assert [(r.airport_name, r.total_visitors, r.total_pop, r.ratio) for r in ratio] == [
        ("Big", 3, 100, 0.03), ("Nil", 3, 0, None)]
    share = A.state_visitor_share(monthly, cities).first()
    assert (share.total_visitors, share.listed_city_pop, share.visitor_pct) == (3, 100, 3.0)


def test_keyed_tables_last_write_wins_and_lookups(spark):
    def ev(f, n, artist, first, item, sess, song, user):
        d = dict.fromkeys(EVENT_CSV_FIELDS, "")
        d.update(artist=artist, firstName=first, lastName="L", itemInSession=str(item), sessionId=str(sess),
                 song=song, userId=str(user), length="1.5")
        return (f, n, *[d[k] for k in EVENT_CSV_FIELDS])

    # made-up listeners for the test
    rows = [
        ev("d1.csv", 2, "Ana", "Jo", 0, 10, "Tide", 1),
        ev("d2.csv", 2, "Ana", "Jo", 0, 10, "Tide (fixed)", 1),
        ev("d1.csv", 3, "Bo", "Kim", 1, 10, "Tide", 1),
        ev("d1.csv", 4, "", "Kim", 2, 10, "Home", 1),
        ev("d1.csv", 5, "Cy", "Kim", 0, 11, "Tide", 2),
        ev("d1.csv", 6, "Cy", "Kim", 0, 12, "Tide", 3),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, " + ", ".join(f"{f} string" for f in EVENT_CSV_FIELDS))
    by_session = K.plays_by_session(df)
    assert sorted((r.session_id, r.item_in_session, r.song_title) for r in by_session.collect()) == [
        (10, 0, "Tide (fixed)"), (10, 1, "Tide"), (11, 0, "Tide"), (12, 0, "Tide")]
    assert K.session_item_lookup(by_session, item=0).first().song_title == "Tide (fixed)"
    listeners = K.listeners_by_song(df)
    assert [tuple(r) for r in K.song_listeners(listeners).collect()] == [(1, "Kim", "L"), (2, "Kim", "L"), (3, "Kim", "L")]
    playlist = K.session_playlist(K.plays_by_user_session(df), user=1).collect()
    assert [r.item_in_session for r in playlist] == [0, 1]


def test_star_users_and_time_on_odd_rows(spark):
    events = spark.read.parquet(os.path.join(data_root(), "odd", "listen_events.parquet"))
    users = star.users_last_level(events)
    assert users.count() == users.select("user_id").distinct().count()
    t = star.time_of_plays(events)
    assert t.count() == t.select("start_time").distinct().count()
    assert t.where(F.col("weekday").isNull() | (F.col("weekday") > 6)).count() == 0
