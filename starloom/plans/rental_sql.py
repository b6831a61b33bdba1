"""Reference SQL (DuckDB dialect) stating what the rental jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``listings_wide``, ``calendar_days``).  Tests run them
in DuckDB and compare with the Spark jobs.  Ids follow the members' order, or
the order of the export's keys in tables with a row for each listing, NULLs first.
"""

from __future__ import annotations

_TOKENS = (
    "'', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUMBER}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def _money(c: str) -> str:
    return _num(f"regexp_replace({c}, '[$,]', '', 'g')")


HOST_COLUMNS = (
    "host_id, host_url, host_name, host_since, host_location, host_about, host_response_time, "
    "host_response_rate, host_acceptance_rate, host_is_superhost, host_thumbnail_url, host_picture_url, "
    "host_neighbourhood, host_listings_count, host_total_listings_count, host_verifications, "
    "host_has_profile_pic, host_identity_verified"
)
_TEXT_HOST = {
    "host_url", "host_name", "host_since", "host_location", "host_about", "host_response_time",
    "host_thumbnail_url", "host_picture_url", "host_neighbourhood", "host_verifications",
}
_MONEY = ["price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "extra_people"]


def _host_expr(c: str) -> str:
    if c in ("host_response_rate", "host_acceptance_rate"):
        return f"{_num(f'replace({_tok(c)}, ' + chr(39) + '%' + chr(39) + ', ' + chr(39) + chr(39) + ')')} AS {c}"
    if c in ("host_is_superhost", "host_has_profile_pic", "host_identity_verified"):
        return f"CAST(CASE WHEN {c} = 't' THEN 1 ELSE 0 END AS INTEGER) AS {c}"
    if c in _TEXT_HOST:
        return f"{_tok(c)} AS {c}"
    return c


_HOST_NAMES = [c.strip() for c in HOST_COLUMNS.split(",")]

# Staged hosts: rates and flags read, missing tokens NULL.
HOSTS_STAGE_CTE = f"""hosts AS (
  SELECT {", ".join(_host_expr(c) for c in _HOST_NAMES)} FROM listings_wide
)"""

# Staged listings: money read, missing tokens NULL.
LISTINGS_STAGE_CTE = f"""listings AS (
  SELECT id, host_id, {_tok("last_scraped")} AS last_scraped, {_tok("property_type")} AS property_type,
    {_tok("room_type")} AS room_type, accommodates, bathrooms, bedrooms, beds, square_feet, latitude, longitude,
    {", ".join(f"{_money(_tok(c))} AS {c}" for c in _MONEY)}
  FROM listings_wide
)"""

STAGE_RENTAL_HOSTS_SQL = f"WITH {HOSTS_STAGE_CTE}\nSELECT * FROM hosts"
STAGE_RENTAL_LISTINGS_SQL = f"WITH {LISTINGS_STAGE_CTE}\nSELECT * FROM listings"
STAGE_RENTAL_CALENDAR_SQL = (
    "SELECT listing_id, date FROM calendar_days WHERE available IS DISTINCT FROM 't'"
)

LISTING_MONEY_PARSE_SQL = f"""SELECT id, last_scraped, {", ".join(f"{_money(c)} AS {c}" for c in _MONEY)}
FROM listings_wide"""

STAGE_RENTALS_SQL = f"""WITH {HOSTS_STAGE_CTE}, {LISTINGS_STAGE_CTE}
SELECT 'HostsStage' AS table_name, count(*) AS row_count FROM hosts
UNION ALL SELECT 'ListingStage', count(*) FROM listings
UNION ALL SELECT 'CalendarStage', count(*) FROM calendar_days WHERE available IS DISTINCT FROM 't'"""

SPLIT_LISTING_EXPORT_SQL = f"SELECT {HOST_COLUMNS} FROM listings_wide"


def _lookup(name: str, column: str, source: str) -> str:
    return (
        f"{name} AS (SELECT row_number() OVER (ORDER BY {column}) AS id, {column} "
        f"FROM (SELECT DISTINCT {column} FROM {source} WHERE {column} IS NOT NULL))"
    )


_LOOKUPS = ",\n".join(
    [
        _lookup("property_types", "property_type", "listings"),
        _lookup("room_types", "room_type", "listings"),
        _lookup("neighbourhoods", "host_neighbourhood", "hosts"),
        _lookup("response_times", "host_response_time", "hosts"),
    ]
)

_STAGED = f"{HOSTS_STAGE_CTE}, {LISTINGS_STAGE_CTE}, {_LOOKUPS}"

DIM_PROPERTY_TYPE_SQL = f"WITH {_STAGED}\nSELECT * FROM property_types"
DIM_ROOM_TYPE_SQL = f"WITH {_STAGED}\nSELECT * FROM room_types"
DIM_HOSTS_NEIGHBOURHOOD_SQL = f"WITH {_STAGED}\nSELECT * FROM neighbourhoods"
DIM_HOSTS_RESPONSE_TIME_SQL = f"WITH {_STAGED}\nSELECT * FROM response_times"

DIM_HOSTS_SINCE_SQL = """SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id,
  CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(unnest(generate_series(DATE '2008-01-01', DATE '2016-01-01', INTERVAL 1 DAY)) AS DATE) AS d)"""


def _numbered(select: str, columns: list[str], key: tuple[str, ...] = ("listing_id", "last_scraped")) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in key)
    return f"SELECT row_number() OVER (ORDER BY {order}) AS id, {', '.join(columns)} FROM ({select})"


_APT_COLS = ["property_type_id", "room_type_id", "accommodates", "bathrooms", "bedrooms", "beds", "square_feet"]
DIM_APARTMENT_SQL = f"""WITH {_STAGED}
{_numbered(
    "SELECT l.id AS listing_id, last_scraped, p.id AS property_type_id, r.id AS room_type_id, CAST(accommodates AS INTEGER) AS accommodates, "
    "CAST(trunc(bathrooms) AS INTEGER) AS bathrooms, CAST(trunc(bedrooms) AS INTEGER) AS bedrooms, "
    "CAST(trunc(beds) AS INTEGER) AS beds, square_feet FROM listings l "
    "JOIN property_types p ON l.property_type = p.property_type JOIN room_types r ON l.room_type = r.room_type",
    _APT_COLS)}"""

DIM_LOCATION_SQL = f"""WITH {LISTINGS_STAGE_CTE}
{_numbered("SELECT id AS listing_id, last_scraped, latitude, longitude FROM listings", ["latitude", "longitude"])}"""
DIM_LISTINGS_SQL = DIM_LOCATION_SQL
DIM_LISTING_PRICE_SQL = f"""WITH {LISTINGS_STAGE_CTE}
{_numbered("SELECT id AS listing_id, last_scraped, " + ", ".join(_MONEY) + " FROM listings", _MONEY)}"""

_HOST_DIM = [
    "host_name", "host_since_id", "host_response_time_id", "host_neighbourhood_id", "host_about",
    "host_response_rate", "host_acceptance_rate", "host_is_superhost", "host_has_profile_pic",
    "host_identity_verified",
]
_SINCE_DATE = (
    "CASE WHEN regexp_full_match(h.host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(h.host_since, '%Y-%m-%d') AS DATE) END"
)


def _hosts_rows(date_match: str) -> str:
    if date_match == "date":
        since = (
            f"CAST(date_diff('day', DATE '2008-01-01', {_SINCE_DATE}) + 1 AS BIGINT)"
        )
        date_join = ""
        date_filter = f"AND {_SINCE_DATE} BETWEEN DATE '2008-01-01' AND DATE '2016-01-01'"
    else:
        since = "c.id"
        date_join = (
            f"JOIN ({DIM_HOSTS_SINCE_SQL}) c ON h.host_since = "
            "CAST(c.year AS VARCHAR) || '-' || CAST(c.month AS VARCHAR) || '-' || CAST(c.day AS VARCHAR)"
        )
        date_filter = ""
    return (
        f"SELECT h.host_name, {since} AS host_since_id, rt.id AS host_response_time_id, "
        "nb.id AS host_neighbourhood_id, h.host_about, h.host_response_rate, h.host_acceptance_rate, "
        "h.host_is_superhost = 1 AS host_is_superhost, h.host_has_profile_pic = 1 AS host_has_profile_pic, "
        f"h.host_identity_verified = 1 AS host_identity_verified, h.host_id "
        f"FROM hosts h {date_join} "
        "JOIN response_times rt ON h.host_response_time = rt.host_response_time "
        "JOIN neighbourhoods nb ON h.host_neighbourhood = nb.host_neighbourhood "
        f"WHERE true {date_filter}"
    )


_HOST_KEY = ("host_id", *(c for c in _HOST_DIM if c != "host_about"), "md5(host_about)")
DIM_HOSTS_SQL = f"WITH {_STAGED}\n{_numbered(_hosts_rows('date'), _HOST_DIM, _HOST_KEY)}"
DIM_HOSTS_TEXT_DATE_MATCH_SQL = f"WITH {_STAGED}\n{_numbered(_hosts_rows('text'), _HOST_DIM, _HOST_KEY)}"
DIM_HOSTS_WITH_SOURCE_KEY_SQL = f"""WITH {_STAGED}
{_numbered(_hosts_rows('date'), ["host_id", *_HOST_DIM], _HOST_KEY)}"""

RENTAL_WAREHOUSE_SQL = f"""WITH {_STAGED}
SELECT 'DimPropertyType' AS table_name, count(*) AS row_count FROM property_types
UNION ALL SELECT 'DimRoomType', count(*) FROM room_types
UNION ALL SELECT 'DimHostsSince', 2923
UNION ALL SELECT 'DimHostsNeighbourhood', count(*) FROM neighbourhoods
UNION ALL SELECT 'DimHostsResponseTime', count(*) FROM response_times
UNION ALL SELECT 'DimApartment', count(*) FROM listings l
  JOIN property_types p ON l.property_type = p.property_type JOIN room_types r ON l.room_type = r.room_type
UNION ALL SELECT 'DimListings', count(*) FROM listings
UNION ALL SELECT 'DimLocation', count(*) FROM listings
UNION ALL SELECT 'DimListingPrice', count(*) FROM listings
UNION ALL SELECT 'DimHosts', count(*) FROM ({_hosts_rows('date')})"""

_LIMITS = {
    "property_type": 30,
    "room_type": 30,
    "host_neighbourhood": 100,
    "host_response_time": 100,
    "host_name": 130,
    "host_about": 5000,
}

RENTAL_LENGTH_VIOLATIONS_SQL = f"""WITH {HOSTS_STAGE_CTE}, {LISTINGS_STAGE_CTE},
measured AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, {n} AS max_length, count(*) FILTER (WHERE length({c}) > {n}) AS over_length_rows, "
      f"max(length({c})) AS longest FROM {'listings' if c in ('property_type', 'room_type') else 'hosts'}"
      for c, n in _LIMITS.items())}
)
SELECT column_name, CAST(max_length AS INTEGER) AS max_length, CAST(over_length_rows AS BIGINT) AS over_length_rows,
  CAST(longest AS INTEGER) AS longest FROM measured WHERE over_length_rows > 0"""

_LENGTH_TABLES = {
    "property_type": ("DimPropertyType", "property_types"),
    "room_type": ("DimRoomType", "room_types"),
    "host_neighbourhood": ("DimHostsNeighbourhood", "neighbourhoods"),
    "host_response_time": ("DimHostsResponseTime", "response_times"),
}

RENTAL_WAREHOUSE_INTEGRITY_SQL = f"""WITH {_STAGED},
dim_hosts AS ({_hosts_rows('date')}),
found AS (
  {" UNION ALL ".join(
      f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, "
      f"count(*) FILTER (WHERE length({c}) > {_LIMITS[c]}) AS bad_rows FROM {src}"
      for c, (t, src) in _LENGTH_TABLES.items())}
  UNION ALL SELECT 'DimHosts', 'host_name', 'too_long', count(*) FILTER (WHERE length(host_name) > 130) FROM dim_hosts
  UNION ALL SELECT 'DimHosts', 'host_about', 'too_long', count(*) FILTER (WHERE length(host_about) > 5000) FROM dim_hosts
)
SELECT table_name, column_name, rule, CAST(bad_rows AS BIGINT) AS bad_rows FROM found WHERE bad_rows > 0"""

LISTING_DUPLICATE_IDS_SQL = """SELECT id, count(*) AS row_count,
  count(DISTINCT listings_wide) AS distinct_versions, count(DISTINCT last_scraped) AS scrapes
FROM listings_wide GROUP BY id HAVING count(*) > 1"""

CALENDAR_DUPLICATE_DAYS_SQL = """SELECT listing_id, date, count(*) AS row_count,
  count(DISTINCT coalesce(available, chr(0))) > 1 AS conflicting
FROM calendar_days GROUP BY listing_id, date HAVING count(*) > 1"""

CALENDAR_ORPHAN_LISTINGS_SQL = """SELECT listing_id, count(*) AS calendar_rows FROM calendar_days
WHERE listing_id NOT IN (SELECT id FROM listings_wide WHERE id IS NOT NULL)
GROUP BY listing_id"""

LISTINGS_CSV_ROUND_TRIP_SQL = f"""SELECT id, host_id, {_tok("name")} AS name, {_tok("description")} AS description,
  {_tok("host_about")} AS host_about, {_tok("host_location")} AS host_location,
  {_tok("host_response_rate")} AS host_response_rate, {_tok("price")} AS price, latitude
FROM listings_wide"""

RENTAL_CALENDAR_OCCUPANCY_SQL = """SELECT listing_id, substr(date, 1, 7) AS month, count(*) AS days,
  count(*) FILTER (WHERE available IS DISTINCT FROM 't') AS unavailable_days,
  count(*) FILTER (WHERE available IS DISTINCT FROM 't') / count(*) AS unavailable_share
FROM calendar_days WHERE date IS NOT NULL GROUP BY ALL"""

HOST_PROFILES_SQL = f"""WITH {HOSTS_STAGE_CTE}
SELECT * EXCLUDE (host_url, host_acceptance_rate, host_thumbnail_url, host_picture_url) FROM hosts"""

RENTAL_REVENUE_ESTIMATE_SQL = f"""WITH latest AS (
  SELECT id, {_tok("neighbourhood_cleansed")} AS neighbourhood_cleansed, {_tok("room_type")} AS room_type,
    {_money(_tok("price"))} AS price
  FROM listings_wide QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
),
nights AS (
  SELECT DISTINCT listing_id, date FROM calendar_days WHERE available IS DISTINCT FROM 't'
  AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
)
SELECT neighbourhood_cleansed, room_type, substr(date, 1, 7) AS month, count(DISTINCT id) AS listings,
  count(*) AS nights, count(*) - count(price) AS unpriced_nights, coalesce(sum(price), 0) AS revenue
FROM nights JOIN latest ON id = listing_id GROUP BY ALL"""

# The dimension numbers amenities in text order.
LISTING_AMENITIES_SQL = """WITH latest AS (
  SELECT id, amenities FROM listings_wide QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
),
pairs AS (
  SELECT DISTINCT id, replace(e, '"', '') AS amenity
  FROM (SELECT id, unnest(regexp_extract_all(amenities[2:-2], '("[^"]*"|[^,"])+')) AS e FROM latest
    WHERE amenities LIKE '{%}')
)
SELECT id AS listing_id, dense_rank() OVER (ORDER BY amenity) AS amenity_id, amenity FROM pairs WHERE amenity <> ''"""


RENTAL_UNBOOKABLE_GAPS_SQL = f"""WITH nights AS (
  SELECT listing_id, CAST(date AS DATE) AS night, bool_and(available IS NOT DISTINCT FROM 't') AS free, max({_money("price")}) AS price
  FROM calendar_days
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY ALL
),
gaps AS (
  SELECT b.listing_id, b.night + 1 AS first_night, min(a.night) AS ending
  FROM nights b JOIN nights a ON a.listing_id = b.listing_id AND a.night > b.night AND NOT a.free
  WHERE NOT b.free GROUP BY ALL
),
latest AS (
  SELECT id, minimum_nights FROM listings_wide QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
)
SELECT g.listing_id, first_night, CAST(ending - first_night AS INTEGER) AS nights, minimum_nights, coalesce(sum(price), 0) AS lost_revenue
FROM gaps g JOIN latest ON id = g.listing_id JOIN nights n ON n.listing_id = g.listing_id AND night >= first_night AND night < ending
WHERE ending - first_night < minimum_nights
GROUP BY ALL HAVING count(*) = ending - first_night"""

LISTING_COMPARABLES_SQL = f"""WITH latest AS (
  SELECT id, {_tok("room_type")} AS room_type, accommodates, latitude, longitude, {_money(_tok("price"))} AS price
  FROM listings_wide QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
),
near AS (
  SELECT a.id, b.price FROM latest a JOIN latest b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
  WHERE b.price IS NOT NULL AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2), b.id) <= 10
)
SELECT l.id, any_value(l.price) AS price, CAST(count(n.id) AS INTEGER) AS comparables, median(n.price) AS comparable_price
FROM latest l LEFT JOIN near n ON n.id = l.id GROUP BY l.id"""
