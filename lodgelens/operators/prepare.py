"""Cleaning raw listings, calendars and reviews into typed tables.

``prepare_listings`` is the start of every listing job: one typed row per raw
row, repeats kept, with numbers parsed leniently (bad text becomes null).
The other operators here are the small projections and filters the jobs
share, plus two validation reports that say how dirty an export is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgelens.functions import cleaning as C

# Typed listing columns, in output order.
PREPARED_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("name", "string"),
    ("host_id", "bigint"),
    ("host_name", "string"),
    ("host_listings_count", "double"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("zipcode", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("room_type", "string"),
    ("accommodates", "int"),
    ("minimum_nights", "int"),
    ("amenities", "string"),
    ("price", "double"),
    ("number_of_reviews", "double"),
    ("reviews_per_month", "double"),
    ("description", "string"),
]
INTEGER_COLUMNS = ("id", "host_id", "zipcode", "accommodates", "minimum_nights")
DECIMAL_COLUMNS = ("host_listings_count", "latitude", "longitude", "number_of_reviews", "reviews_per_month")
PRICE_COLUMNS = ("price",)
# Numeric listing fields covered by the cast-failure report, in report order.
VALIDATED_COLUMNS = (
    "host_id", "host_listings_count", "zipcode", "latitude", "longitude",
    "accommodates", "minimum_nights", "price", "number_of_reviews", "reviews_per_month",
)
TYPE_OF = dict(PREPARED_COLUMNS)
# How the text of each listing field is read, by the type it gets.
LISTING_CASTS = [
    ("bigint", ("id", "host_id"), C.integer_from_text),
    ("int", ("zipcode", "accommodates", "minimum_nights"), C.integer_from_text),
    ("double", DECIMAL_COLUMNS, C.decimal_from_text),
    ("double", PRICE_COLUMNS, C.price_from_text),
]


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns in source order; unknown names are ignored."""
    wanted = set(names)
    return df.select([c for c in df.columns if c in wanted])


def cast_columns(df: DataFrame, columns: Sequence[str], dtype: str, transform=None) -> DataFrame:
    """Cast many columns in one projection, optionally transforming each
    (a function from Column to Column) first; bad values become null."""
    def cast(name: str) -> Column:
        c = F.col(name) if transform is None else transform(F.col(name))
        return c.try_cast(dtype)
    return df.withColumns({name: cast(name) for name in columns})


def cleaned_value(name: str, raw: Column, raw_is_text: bool = True) -> Column:
    """The typed value of one listing field under the cleaning rules."""
    dtype = TYPE_OF[name]
    if not raw_is_text:
        return raw.cast(dtype)
    if name in INTEGER_COLUMNS:
        return C.integer_from_text(raw, dtype)
    if name in DECIMAL_COLUMNS:
        return C.decimal_from_text(raw)
    if name in PRICE_COLUMNS:
        return C.price_from_text(raw)
    return raw


def parse_price(df: DataFrame, column: str = "price") -> DataFrame:
    """Replace a price text column by its value: '$' stripped from both
    ends, commas removed, then a decimal number (else null)."""
    return df.withColumn(column, C.price_from_text(F.col(column)))


def prepare_listings(raw: DataFrame, cache: bool = False, view: str | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Typed listings from raw text listings.

    One row per input row, in any order; repeats stay.  Text columns are
    copied unchanged.  Integer fields lose a trailing fraction and must then
    be an optional sign and digits; decimal fields must be plain decimal
    numbers; prices lose '$' at both ends and every comma.  Anything else
    becomes null.  ``availability_30`` is dropped.  A column missing from
    the export becomes a null column of its type.  ``cache`` keeps the
    result for repeated use; ``view`` also exposes it to SQL under that name.
    Columns named in ``also`` are kept as they are, after the others.
    """
    out = keep_columns(raw, [*TYPE_OF, *also])
    texts = {name for name, dtype in raw.dtypes if dtype == "string"}
    for dtype, columns, transform in LISTING_CASTS:
        out = cast_columns(out, [c for c in columns if c in texts], dtype, transform)
        out = cast_columns(out, [c for c in columns if c in raw.columns and c not in texts], dtype)
    out = out.select(*[F.col(name) if name in out.columns else F.lit(None).cast(dtype).alias(name)
                       for name, dtype in PREPARED_COLUMNS], *also)
    if cache:
        out = out.cache()
    if view:
        out.createOrReplaceTempView(view)
    return out


def normalize_descriptions(listings: DataFrame, column: str = "description") -> DataFrame:
    """id and the normalised text of ``column`` for every listing row."""
    return listings.select("id", C.normalized_description(column).alias(column))


def normalize_amenities(listings: DataFrame, column: str = "amenities") -> DataFrame:
    """id and the amenity token list of ``column`` for every listing row."""
    return listings.select("id", C.amenity_tokens(column).alias(column))


def filter_calendar(calendar: DataFrame, available: str = "t", date=None) -> DataFrame:
    """Calendar rows whose flag equals ``available`` exactly ('t' open, 'f'
    taken; any other text matches neither), optionally on one date.  On a
    table partitioned by date the date filter prunes partitions."""
    cond = F.col("available") == F.lit(available)
    if date is not None:
        cond = cond & (F.col("date") == F.lit(date).cast("date"))
    return calendar.where(cond)


def reviews_as_bookings(reviews: DataFrame) -> DataFrame:
    """One booking per review row, whatever the comment says."""
    return reviews.select("listing_id", "reviewer_id", "reviewer_name", F.lit(1).alias("bookings"))


def listing_cast_failures(raw: DataFrame, columns: Sequence[str] = VALIDATED_COLUMNS) -> DataFrame:
    """Per numeric field: rows, blank values and present-but-unreadable values.

    A single aggregation pass over the raw table computes every count.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in columns:
        text = F.coalesce(F.col(name).cast(StringType()), F.lit(""))
        blank = C.strip_whitespace(text) == ""
        invalid = ~blank & cleaned_value(name, text).isNull()
        aggs.append(F.count_if(blank).alias(f"{name}__blank"))
        aggs.append(F.count_if(invalid).alias(f"{name}__invalid"))
    totals = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.col("rows").alias("rows"),
            F.col(f"{name}__blank").alias("blank"),
            F.col(f"{name}__invalid").alias("invalid"),
        )
        for name in columns
    ])
    return totals.select(F.inline(rows))


def orphan_listing_references(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, truth: DataFrame
) -> DataFrame:
    """Rows and distinct ids in calendar, reviews and truth labels whose
    listing id matches no listing.

    Each source is first reduced to one row per id (partial aggregation
    collapses hot ids before any shuffle); only those counts meet the
    listing ids in an anti join.
    """
    known = listings.select(F.col("id").alias("ref")).distinct()

    def orphans(name: str, df: DataFrame, key: str) -> DataFrame:
        refs = df.where(F.col(key).isNotNull())
        per_id = refs.groupBy(F.col(key).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        missing = per_id.join(known, "ref", "left_anti")
        return missing.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count("ref").alias("orphan_ids"),
        ).select(F.lit(name).alias("source"), "orphan_rows", "orphan_ids")

    return (
        orphans("calendar", calendar, "listing_id")
        .unionByName(orphans("reviews", reviews, "listing_id"))
        .unionByName(orphans("neighbourhood_truth", truth, "id"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.

def _sql_strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _sql_integer(x: str, dtype: str) -> str:
    t = rf"regexp_replace({_sql_strip(x)}, '\.[0-9]+$', '')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {dtype}) END"


def _sql_decimal(x: str) -> str:
    t = _sql_strip(x)
    return rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST({t} AS DOUBLE) END"


def sql_price(x: str) -> str:
    t = rf"replace(regexp_replace({_sql_strip(x)}, '^\$+|\$+$', '', 'g'), ',', '')"
    return _sql_decimal(t)


def _sql_cleaned(name: str, x: str | None = None) -> str:
    x = x or name
    dtype = TYPE_OF[name]
    if name == "id":
        return f"CAST({x} AS BIGINT)"
    if name in INTEGER_COLUMNS:
        return _sql_integer(x, "BIGINT" if dtype == "bigint" else "INTEGER")
    if name in DECIMAL_COLUMNS:
        return _sql_decimal(x)
    if name in PRICE_COLUMNS:
        return sql_price(x)
    return x


PREPARED_LISTINGS_SQL = "SELECT " + ", ".join(
    f"{_sql_cleaned(name)} AS {name}" for name, _ in PREPARED_COLUMNS
) + " FROM listings"

# A WITH clause naming the cleaned listings ``prepared``.
WITH_PREPARED = f"WITH prepared AS ({PREPARED_LISTINGS_SQL}) "

SQL_UPPER_PUNCT = C.UPPER_ASCII + C.DESCRIPTION_PUNCTUATION.replace("'", "''")
SQL_UPPER_AMENITY_PUNCT = C.UPPER_ASCII + C.AMENITY_PUNCTUATION.replace("'", "''")

NORMALIZED_DESCRIPTIONS_SQL = (
    f"SELECT id, translate(description, '{SQL_UPPER_PUNCT}', '{C.LOWER_ASCII}') AS description FROM listings"
)

NORMALIZED_AMENITIES_SQL = (
    f"SELECT id, string_split(translate(amenities, '{SQL_UPPER_AMENITY_PUNCT}', '{C.LOWER_ASCII}'), ',')"
    " AS amenities FROM listings"
)

OPEN_CALENDAR_DAYS_SQL = (
    "SELECT listing_id, date, available FROM calendar WHERE available = 't' AND date = DATE '2016-12-15'"
)

REVIEW_BOOKINGS_SQL = "SELECT listing_id, reviewer_id, reviewer_name, 1 AS bookings FROM reviews"

LISTING_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_sql_strip(name)} = '') AS blank, "
    f"count(*) FILTER (WHERE {_sql_strip(name)} <> '' AND ({_sql_cleaned(name)}) IS NULL) AS invalid "
    "FROM listings"
    for name in VALIDATED_COLUMNS
)

ORPHAN_LISTING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS source, count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_ids "
    f"FROM {src} WHERE {key} NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)"
    for src, key in (("calendar", "listing_id"), ("reviews", "listing_id"), ("neighbourhood_truth", "id"))
)


def price_changes(listings: DataFrame) -> DataFrame:
    """Listing ids whose rows carry more than one distinct price (later
    copies of a scrape): id, rows, distinct prices, lowest and highest.
    One aggregation per id, combined map-side."""
    per_id = listings.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return per_id.where(F.col("prices") > 1)


def calendar_conflicts(calendar: DataFrame) -> DataFrame:
    """(listing_id, date) pairs whose calendar rows say both open ('t') and
    taken ('f'), with the number of rows of each flag."""
    per_day = calendar.groupBy("listing_id", "date").agg(
        F.count_if(F.col("available") == "t").alias("open_rows"),
        F.count_if(F.col("available") == "f").alias("taken_rows"),
    )
    return per_day.where((F.col("open_rows") > 0) & (F.col("taken_rows") > 0))


PRICE_CHANGES_SQL = WITH_PREPARED + (
    "SELECT id, count(*) AS rows, count(DISTINCT price) AS prices, min(price) AS lowest_price, "
    "max(price) AS highest_price FROM prepared GROUP BY id HAVING count(DISTINCT price) > 1"
)
CALENDAR_CONFLICTS_SQL = (
    "SELECT listing_id, date, count(*) FILTER (WHERE available = 't') AS open_rows, "
    "count(*) FILTER (WHERE available = 'f') AS taken_rows FROM calendar GROUP BY listing_id, date "
    "HAVING count(*) FILTER (WHERE available = 't') > 0 AND count(*) FILTER (WHERE available = 'f') > 0"
)
