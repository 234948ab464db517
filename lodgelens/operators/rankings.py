"""Income and guest rankings: joins of listings with calendar and reviews.

Calendar and reviews are the large fact tables.  Each is reduced to one row
per join key before it meets the listings (taken days per listing; bookings
per listing and guest), so the shuffle moves counts rather than raw rows and
a listing holding a large share of all reviews is combined map-side; the
per-guest rows that remain for such a listing are spread over many tasks by
``join_spreading_hot_keys``.
Tables that grow with the listings meet in merge joins: a calendar file is so
much smaller than its rows that the planner would send all of them to every task.
Multiplicities are kept exactly: every pair of a fact row and a listing row
with equal id counts, as the reports define.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.ranking import ranked, ranked_across_tasks
from lodgelens.functions.skew import join_spreading_hot_keys, rows_per_key
from lodgelens.operators.market import NIGHTS_PER_STAY, REVIEW_RATE
from lodgelens.operators.prepare import WITH_PREPARED

# The three markets the reports rank, matched exactly ('new york' is not one).
REPORT_CITIES = ("New York", "San Francisco", "Seattle")


def _in_cities(listings: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return listings if cities is None else listings.where(F.col("city").isin(list(cities)))


def taken_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows whose flag is exactly 'f', counted per listing id."""
    return (
        calendar.where(F.col("available") == "f")
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("taken_days"))
    )


def host_income(listings: DataFrame, calendar: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Income per (city, host_id, host_name): the listing price summed over
    every pair of a taken calendar row and a listing row of equal id."""
    days = taken_days(calendar)
    # Listing rows are reduced per (id, city, host) first, so copies of a
    # listing collapse before the join: each pair group then contributes
    # its taken days times the sum (and the count) of its rows' prices.
    rows = _in_cities(listings, cities).groupBy("id", "city", "host_id", "host_name").agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("copies"))
    pairs = rows.join(days.hint("merge"), rows.id == days.listing_id)
    return pairs.groupBy("city", "host_id", "host_name").agg(
        F.sum(F.col("price_sum") * F.col("taken_days")).alias("income"),
        F.sum(F.col("copies") * F.col("taken_days")).alias("taken_days"),
    )


def _income_order():
    return [
        F.col("income").desc_nulls_last(),
        F.col("host_id").asc_nulls_last(),
        F.col("host_name").asc_nulls_last(),
    ]


def top_hosts_by_income(
    listings: DataFrame, calendar: DataFrame, cities: Sequence[str] | None = REPORT_CITIES, k: int | None = 3
) -> DataFrame:
    """Per city, the ``k`` hosts with the highest income from taken days at
    list price; ``cities=None`` ranks every city text, ``k=None`` keeps all
    (a full ranking spread over many tasks, so a large city is not ranked
    in one place)."""
    income = host_income(listings, calendar, cities)
    if k is None:
        out = ranked_across_tasks(income, "city", _income_order())
    else:
        out = ranked(income, ["city"], _income_order(), k)
    return out.select("city", F.col("rank").cast("int"), "host_id", "host_name", "income")


def host_income_by_city(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Full income ranking of hosts within every city text."""
    return top_hosts_by_income(listings, calendar, cities=None, k=None)


def listing_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Taken days per listing id and the income they bring at list price.

    Income sums the price over every (taken calendar row, listing row) pair
    of an id, which is the taken days times the sum of the id's prices.
    """
    days = taken_days(calendar)
    prices = listings.groupBy("id").agg(F.sum("price").alias("price_sum"))
    joined = days.join(prices.hint("merge"), days.listing_id == prices.id)
    return joined.select(
        "listing_id", "taken_days", (F.col("taken_days") * F.col("price_sum")).alias("income")
    )


def _reviews_per_listing(reviews: DataFrame) -> DataFrame:
    # Review rows per listing bound the per-guest rows of a listing; counting
    # them reads one column, where counting the per-guest rows would run the
    # per-guest aggregation twice.
    return rows_per_key(reviews.select("listing_id"), "listing_id")


def guest_bookings(listings: DataFrame, reviews: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Bookings per (city, reviewer_id, reviewer_name): one per pair of a
    review row and a listing row with equal id."""
    per_guest = reviews.groupBy("listing_id", "reviewer_id", "reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    per_city = _in_cities(listings, cities).groupBy("id", "city").agg(F.count(F.lit(1)).alias("copies"))
    pairs = join_spreading_hot_keys(per_guest, per_city, "listing_id", "id", _reviews_per_listing(reviews))
    return pairs.groupBy("city", "reviewer_id", "reviewer_name").agg(
        F.sum(F.col("reviews") * F.col("copies")).alias("bookings")
    )


def _booking_order():
    return [
        F.col("bookings").desc(),
        F.col("reviewer_id").asc_nulls_last(),
        F.col("reviewer_name").asc_nulls_last(),
    ]


def top_guests_by_bookings(
    listings: DataFrame, reviews: DataFrame, cities: Sequence[str] | None = REPORT_CITIES, k: int | None = 3
) -> DataFrame:
    """Per city, the ``k`` guests with the most bookings (one per review)."""
    bookings = guest_bookings(listings, reviews, cities)
    if k is None:
        out = ranked_across_tasks(bookings, "city", _booking_order())
    else:
        out = ranked(bookings, ["city"], _booking_order(), k)
    return out.select("city", F.col("rank").cast("int"), "reviewer_id", "reviewer_name", "bookings")


def guest_bookings_by_city(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full ranking of guests by bookings within every city text."""
    return top_guests_by_bookings(listings, reviews, cities=None, k=None)


def guest_spend(
    listings: DataFrame, reviews: DataFrame, review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY
) -> DataFrame:
    """Money each guest spent: price x stay / review_rate per (review row,
    listing row) pair, summed per (reviewer_id, reviewer_name)."""
    per_guest = reviews.groupBy("listing_id", "reviewer_id", "reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    term = F.col("price") * F.lit(float(stay)) / F.lit(review_rate)
    per_listing = listings.groupBy("id").agg(F.sum(term).alias("stay_cost"))
    pairs = join_spreading_hot_keys(per_guest, per_listing, "listing_id", "id", _reviews_per_listing(reviews))
    return pairs.groupBy("reviewer_id", "reviewer_name").agg(
        F.sum(F.col("stay_cost") * F.col("reviews")).alias("spend")
    )


def top_guests_by_spend(
    listings: DataFrame, reviews: DataFrame, k: int = 1,
    review_rate: float = REVIEW_RATE, stay: int = NIGHTS_PER_STAY,
) -> DataFrame:
    """The ``k`` guests who spent the most over all cities.

    A global top-k: Spark keeps the best ``k`` rows per task and merges
    them (TakeOrderedAndProject), so no task sees all guests.
    """
    spend = guest_spend(listings, reviews, review_rate, stay)
    order = [F.col("spend").desc_nulls_last(), F.col("reviewer_id").asc_nulls_last(),
             F.col("reviewer_name").asc_nulls_last()]
    top = spend.orderBy(*order).limit(k)
    return ranked(top, [], order, None).select(
        F.col("rank").cast("int"), "reviewer_id", "reviewer_name", "spend"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.

_CITY_LIST_SQL = ", ".join(f"'{c}'" for c in REPORT_CITIES)
_HOST_INCOME_SQL = (
    ", income AS (SELECT l.city, l.host_id, l.host_name, sum(l.price) AS income "
    "FROM prepared l JOIN calendar c ON c.listing_id = l.id WHERE c.available = 'f' {where} "
    "GROUP BY l.city, l.host_id, l.host_name) "
    "SELECT city, rank, host_id, host_name, income FROM (SELECT *, row_number() OVER (PARTITION BY city "
    "ORDER BY income DESC NULLS LAST, host_id ASC NULLS LAST, host_name ASC NULLS LAST) AS rank FROM income) "
)
TOP_HOSTS_BY_INCOME_SQL = WITH_PREPARED + _HOST_INCOME_SQL.format(
    where=f"AND l.city IN ({_CITY_LIST_SQL})"
) + "WHERE rank <= 3"
HOST_INCOME_BY_CITY_SQL = WITH_PREPARED + _HOST_INCOME_SQL.format(where="")

LISTING_INCOME_SQL = WITH_PREPARED + (
    ", days AS (SELECT listing_id, count(*) AS taken_days FROM calendar WHERE available = 'f' GROUP BY listing_id), "
    "pair_income AS (SELECT c.listing_id, sum(l.price) AS income FROM calendar c JOIN prepared l "
    "ON c.listing_id = l.id WHERE c.available = 'f' GROUP BY c.listing_id) "
    "SELECT d.listing_id, d.taken_days, p.income FROM days d JOIN pair_income p ON p.listing_id = d.listing_id"
)

_BOOKINGS_SQL = (
    ", bookings AS (SELECT l.city, r.reviewer_id, r.reviewer_name, count(*) AS bookings "
    "FROM reviews r JOIN prepared l ON r.listing_id = l.id {where} "
    "GROUP BY l.city, r.reviewer_id, r.reviewer_name) "
    "SELECT city, rank, reviewer_id, reviewer_name, bookings FROM (SELECT *, row_number() OVER ("
    "PARTITION BY city ORDER BY bookings DESC, reviewer_id ASC NULLS LAST, reviewer_name ASC NULLS LAST) AS rank "
    "FROM bookings) "
)
TOP_GUESTS_BY_BOOKINGS_SQL = WITH_PREPARED + _BOOKINGS_SQL.format(
    where=f"WHERE l.city IN ({_CITY_LIST_SQL})"
) + "WHERE rank <= 3"
GUEST_BOOKINGS_BY_CITY_SQL = WITH_PREPARED + _BOOKINGS_SQL.format(where="")

TOP_GUESTS_BY_SPEND_SQL = WITH_PREPARED + (
    ", spend AS (SELECT r.reviewer_id, r.reviewer_name, sum(l.price * 3.0::DOUBLE / 0.7::DOUBLE) AS spend "
    "FROM reviews r JOIN prepared l ON r.listing_id = l.id GROUP BY r.reviewer_id, r.reviewer_name) "
    "SELECT rank, reviewer_id, reviewer_name, spend FROM (SELECT *, row_number() OVER ("
    "ORDER BY spend DESC NULLS LAST, reviewer_id ASC NULLS LAST, reviewer_name ASC NULLS LAST) AS rank "
    "FROM spend) WHERE rank <= 1"
)


def occupancy_by_city_and_day(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Demand per city and day: taken ('f') and open ('t') calendar rows of
    the city's listings, counted per (calendar row, listing row) pair as the
    income figures are, and occupancy = taken / (taken + open); other flags
    count in neither, and occupancy is null without any.

    Calendar rows are first reduced to per (listing, day) counts, so the
    shuffle carries counts rather than rows.
    """
    per_day = calendar.groupBy("listing_id", "date").agg(
        F.count_if(F.col("available") == "f").alias("taken"),
        F.count_if(F.col("available") == "t").alias("open"),
    )
    copies = listings.groupBy("id", "city").agg(F.count(F.lit(1)).alias("copies"))
    pairs = per_day.join(copies.hint("merge"), per_day.listing_id == copies.id)
    totals = pairs.groupBy("city", "date").agg(
        F.sum(F.col("taken") * F.col("copies")).alias("taken_days"),
        F.sum(F.col("open") * F.col("copies")).alias("open_days"),
    )
    return totals.select(
        "city", "date", "taken_days", "open_days",
        F.try_divide(F.col("taken_days").cast("double"), F.col("taken_days") + F.col("open_days"))
        .alias("occupancy"),
    )


def host_portfolio(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per (host_id, host_name): listing rows, distinct listing
    ids, distinct cities, mean price and income from taken days (price
    summed over every taken calendar row and listing row of equal id)."""
    days = taken_days(calendar)
    # Copies of a listing collapse into one row per (host, id, city) before
    # the join with the taken days.
    rows = listings.groupBy("host_id", "host_name", "id", "city").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("price").alias("price_sum"), F.count("price").alias("priced"))
    with_days = rows.join(days.hint("merge"), rows.id == days.listing_id, "left")
    return with_days.groupBy("host_id", "host_name").agg(
        F.sum("copies").cast("bigint").alias("listing_rows"),
        F.count_distinct("id").alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        F.sum(F.col("price_sum") * F.col("taken_days")).alias("income"),
    )


def review_activity_by_month(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Bookings (review rows paired with listing rows of equal id) per city
    and month of the review date; rows without a date form a null month."""
    per_month = reviews.groupBy("listing_id", F.date_trunc("month", "date").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"))
    copies = listings.groupBy("id", "city").agg(F.count(F.lit(1)).alias("copies"))
    pairs = per_month.join(copies.hint("merge"), per_month.listing_id == copies.id)
    return pairs.groupBy("city", "month").agg(F.sum(F.col("reviews") * F.col("copies")).alias("bookings"))


OCCUPANCY_BY_CITY_AND_DAY_SQL = WITH_PREPARED + (
    ", t AS (SELECT l.city, c.date, count(*) FILTER (WHERE c.available = 'f') AS taken_days, "
    "count(*) FILTER (WHERE c.available = 't') AS open_days FROM calendar c JOIN prepared l ON c.listing_id = l.id "
    "GROUP BY l.city, c.date) "
    "SELECT city, date, taken_days, open_days, CASE WHEN taken_days + open_days > 0 "
    "THEN taken_days::DOUBLE / (taken_days + open_days) END AS occupancy FROM t"
)
HOST_PORTFOLIO_SQL = WITH_PREPARED + (
    ", days AS (SELECT listing_id, count(*) AS taken_days FROM calendar WHERE available = 'f' GROUP BY listing_id) "
    "SELECT l.host_id, l.host_name, count(*) AS listing_rows, count(DISTINCT l.id) AS listings, "
    "count(DISTINCT l.city) AS cities, avg(l.price) AS avg_price, sum(l.price * d.taken_days) AS income "
    "FROM prepared l LEFT JOIN days d ON d.listing_id = l.id GROUP BY l.host_id, l.host_name"
)
REVIEW_ACTIVITY_BY_MONTH_SQL = WITH_PREPARED + (
    "SELECT l.city, date_trunc('month', r.date)::DATE AS month, count(*) AS bookings "
    "FROM reviews r JOIN prepared l ON r.listing_id = l.id GROUP BY l.city, date_trunc('month', r.date)::DATE"
)
