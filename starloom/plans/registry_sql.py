"""Reference SQL (DuckDB dialect) stating what the registry jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``registrations``, ``registrations_2020``).  Tests run
them in DuckDB and compare with the Spark jobs.  Dimension ids follow the
natural-key order with NULLs first, which is how ``assign_ids`` numbers them.
"""

from __future__ import annotations

COLUMNS = (
    "PERSON, REG_ADDR_KOATUU, OPER_CODE, OPER_NAME, D_REG, DEP_CODE, DEP, BRAND, MODEL, VIN, "
    "MAKE_YEAR, COLOR, KIND, BODY, PURPOSE, FUEL, CAPACITY, OWN_WEIGHT, TOTAL_WEIGHT, N_REG_NEW"
)
_COLUMNS_2020 = COLUMNS.replace("VIN,", "NULL::VARCHAR AS VIN,")

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _fix(c: str) -> str:
    return f"replace(replace(CASE WHEN {c} = '.0' THEN '' ELSE {c} END, '''', ''), ',', '.') AS {c}"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({c} AS DOUBLE) END)"


def _whole(c: str) -> str:
    n = _num(c)
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) "
        f"WHEN {n} = floor({n}) AND {n} BETWEEN -2147483648 AND 2147483647 THEN CAST({n} AS INTEGER) END)"
    )


def _date(c: str) -> str:
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({c}, 1, 6) || '20' || substr({c}, 7, 2), '%d.%m.%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


_TYPED = {
    "D_REG": _date,
    "DEP_CODE": _whole,
    "MAKE_YEAR": _whole,
    "CAPACITY": _num,
    "OWN_WEIGHT": _num,
    "TOTAL_WEIGHT": _num,
}
_NAMES = [c.strip() for c in COLUMNS.split(",")]

# Raw rows of both yearly tables, VIN NULL for the 2020 layout.
REGISTRY_RAW_CTE = f"""raw AS (
  SELECT src_file, src_line, {COLUMNS} FROM registrations
  UNION ALL
  SELECT src_file, src_line, {_COLUMNS_2020} FROM registrations_2020
)"""

# The three text fixes on every registry cell.
REGISTRY_CLEANED_CTE = f"""cleaned AS (
  SELECT src_file, src_line, {", ".join(_fix(c) for c in _NAMES)} FROM raw
)"""

# Staged rows: capped per file, cleaned and typed.
REGISTRY_STAGED_CTES = f"""{REGISTRY_RAW_CTE},
capped AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) <= 2000000
),
cleaned AS (
  SELECT src_file, src_line, {", ".join(_fix(c) for c in _NAMES)} FROM capped
),
staged AS (
  SELECT src_file, src_line,
    {", ".join((_TYPED[c](c) + " AS " + c) if c in _TYPED else c for c in _NAMES)}
  FROM cleaned
)"""

# Staged rows without a cap.
REGISTRY_ALL_STAGED_CTES = REGISTRY_STAGED_CTES.replace(" QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) <= 2000000", "")

REGISTRY_CELL_CLEANING_SQL = f"""WITH {REGISTRY_RAW_CTE}, {REGISTRY_CLEANED_CTE}
SELECT src_file, src_line, {COLUMNS} FROM cleaned"""

REGISTRY_DATE_PARSE_SQL = f"""WITH {REGISTRY_RAW_CTE},
parsed AS (SELECT src_file, src_line, {_date("D_REG")} AS d_reg FROM raw)
SELECT src_file, src_line, d_reg, strftime(d_reg, '%Y-%m-%d') AS d_reg_text,
  CAST(day(d_reg) AS INTEGER) AS day, CAST(month(d_reg) AS INTEGER) AS month,
  CAST(year(d_reg) AS INTEGER) AS year
FROM parsed"""

REGISTRY_PARSE_QUARANTINE_SQL = f"""WITH {REGISTRY_RAW_CTE},
cells AS (
  {" UNION ALL ".join(
      f"SELECT src_file, src_line, '{c}' AS column_name, {c} AS raw_value, "
      f"replace(replace(CASE WHEN {c} = '.0' THEN '' ELSE {c} END, '''', ''), ',', '.') AS v FROM raw"
      for c in _TYPED)}
)
SELECT src_file, src_line, column_name, raw_value FROM cells
WHERE v IS NOT NULL AND v <> '' AND CASE column_name
  WHEN 'D_REG' THEN {_date("v")} IS NULL
  WHEN 'DEP_CODE' THEN {_whole("v")} IS NULL
  WHEN 'MAKE_YEAR' THEN {_whole("v")} IS NULL
  ELSE {_num("v")} IS NULL END"""

STAGE_REGISTRY_SQL = f"""WITH {REGISTRY_STAGED_CTES}
SELECT {COLUMNS} FROM staged"""

_LENGTHS = {
    "PERSON": 1,
    "REG_ADDR_KOATUU": 30,
    "OPER_CODE": 3,
    "OPER_NAME": 200,
    "DEP": 300,
    "BRAND": 300,
    "MODEL": 300,
    "VIN": 50,
    "COLOR": 50,
    "KIND": 50,
    "BODY": 50,
    "PURPOSE": 50,
    "FUEL": 50,
    "N_REG_NEW": 16,
}

REGISTRY_LENGTH_VIOLATIONS_SQL = f"""WITH {REGISTRY_STAGED_CTES},
measured AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, {n} AS max_length, "
      f"count(*) FILTER (WHERE length({c}) > {n}) AS over_length_rows, max(length({c})) AS longest "
      f"FROM staged" for c, n in _LENGTHS.items())}
)
SELECT column_name, CAST(max_length AS INTEGER) AS max_length,
  CAST(over_length_rows AS BIGINT) AS over_length_rows, CAST(longest AS INTEGER) AS longest
FROM measured WHERE over_length_rows > 0"""

REGISTRY_DUPLICATE_LINES_SQL = f"""WITH {REGISTRY_RAW_CTE},
grouped AS (
  SELECT src_file, src_line,
    min(src_line) OVER (PARTITION BY src_file, {COLUMNS}) AS first_line
  FROM raw
)
SELECT src_file, src_line, first_line FROM grouped WHERE src_line > first_line"""

REGISTRY_HEAD_PER_FILE_SQL = f"""WITH {REGISTRY_RAW_CTE}
SELECT src_file, src_line, {COLUMNS} FROM raw
QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) <= 500"""

REGISTRY_FILES_UNION_SQL = f"""WITH {REGISTRY_RAW_CTE}
SELECT src_file, src_line, {COLUMNS} FROM raw"""

# Natural keys of the ten registry dimensions, in fact-key order.
_DIMS = {
    "DimCarInfo": ("CAR_INFO_ID", ["VIN", "CAPACITY", "OWN_WEIGHT", "TOTAL_WEIGHT", "MAKE_YEAR"]),
    "DimCarBrand": ("CAR_BRAND_ID", ["BRAND", "MODEL"]),
    "DimCarColor": ("CAR_COLOR_ID", ["COLOR"]),
    "DimCarKind": ("CAR_KIND_ID", ["KIND"]),
    "DimCarBody": ("CAR_BODY_ID", ["BODY"]),
    "DimCarPurpose": ("CAR_PURPOSE_ID", ["PURPOSE"]),
    "DimCarFuel": ("CAR_FUEL_ID", ["FUEL"]),
    "DimOperation": ("OPERATION_ID", ["OPER_CODE", "OPER_NAME"]),
    "DimCustomer": ("CUSTOMER_ID", ["PERSON", "REG_ADDR_KOATUU"]),
    "DimDepartment": ("DEP_ID", ["DEP_CODE", "DEP"]),
}


def _dim_cte(table: str) -> str:
    cols = _DIMS[table][1]
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (
        f"{table} AS (SELECT row_number() OVER (ORDER BY {order}) AS ID, {', '.join(cols)} "
        f"FROM (SELECT DISTINCT {', '.join(cols)} FROM staged))"
    )


def _dimension_sql(table: str) -> str:
    return f"WITH {REGISTRY_STAGED_CTES}, {_dim_cte(table)}\nSELECT * FROM {table}"


DIM_CAR_INFO_SQL = _dimension_sql("DimCarInfo")
DIM_CAR_BRAND_SQL = _dimension_sql("DimCarBrand")
DIM_CAR_COLOR_SQL = _dimension_sql("DimCarColor")
DIM_CAR_KIND_SQL = _dimension_sql("DimCarKind")
DIM_CAR_BODY_SQL = _dimension_sql("DimCarBody")
DIM_CAR_PURPOSE_SQL = _dimension_sql("DimCarPurpose")
DIM_CAR_FUEL_SQL = _dimension_sql("DimCarFuel")
DIM_OPERATION_SQL = _dimension_sql("DimOperation")
DIM_CUSTOMER_SQL = _dimension_sql("DimCustomer")
DIM_DEPARTMENT_SQL = _dimension_sql("DimDepartment")

DIM_DATE_SQL = """SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS ID,
  CAST(day(d) AS INTEGER) AS DAY, CAST(month(d) AS INTEGER) AS MONTH, CAST(year(d) AS INTEGER) AS YEAR
FROM (SELECT CAST(unnest(generate_series(DATE '2012-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""

DIM_CAR_BRAND_FOLDED_SQL = f"""WITH {REGISTRY_STAGED_CTES},
classes AS (
  SELECT min(BRAND) AS BRAND, min(MODEL) AS MODEL FROM staged
  GROUP BY lower(rtrim(BRAND, ' ')), lower(rtrim(MODEL, ' '))
)
SELECT row_number() OVER (ORDER BY BRAND NULLS FIRST, MODEL NULLS FIRST) AS ID, BRAND, MODEL FROM classes"""

_FACT_KEYS = ", ".join(f"{t}.ID AS {key}" for t, (key, _) in _DIMS.items())


def _fact_sql(keep_unmatched: bool) -> str:
    joins = "\n".join(
        f"JOIN {t} ON " + " AND ".join(f"s.{c} IS NOT DISTINCT FROM {t}.{c}" for c in cols)
        for t, (_, cols) in _DIMS.items()
    )
    date_id = (
        "CASE WHEN s.D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31' "
        "THEN CAST(date_diff('day', DATE '2012-01-01', s.D_REG) + 1 AS BIGINT) END"
    )
    where = "" if keep_unmatched else "WHERE s.D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'"
    ctes = ",\n".join(_dim_cte(t) for t in _DIMS)
    return f"""WITH {REGISTRY_STAGED_CTES},
{ctes}
SELECT {_FACT_KEYS}, {date_id} AS DATE_ID, s.N_REG_NEW
FROM staged s
{joins}
{where}"""


REGISTRY_FACT_SQL = _fact_sql(False)
REGISTRY_FACT_KEEP_UNMATCHED_SQL = _fact_sql(True)

REGISTRY_FACT_RECONCILIATION_SQL = f"""WITH {REGISTRY_STAGED_CTES},
reasons AS (
  SELECT CASE WHEN D_REG IS NULL THEN 'date_null'
    WHEN D_REG NOT BETWEEN DATE '2012-01-01' AND DATE '2040-12-31' THEN 'date_out_of_range'
    ELSE 'loaded' END AS reason
  FROM staged
)
SELECT reason, count(*) AS rows FROM reasons GROUP BY reason"""

_DIM_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT {', '.join(cols)} FROM staged)"
    for t, (_, cols) in _DIMS.items()
)

REGISTRY_STAR_SQL = f"""WITH {REGISTRY_STAGED_CTES}
{_DIM_COUNTS}
UNION ALL SELECT 'DimDate', 10593
UNION ALL SELECT 'MeasureCarProperties', count(*) FROM staged
  WHERE D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'"""

# Merging later files into a star built from earlier ones ends with the same
# members and fact rows as building the star from all files at once.
REGISTRY_INCREMENTAL_MERGE_SQL = REGISTRY_STAR_SQL

REGISTRY_STAR_INTEGRITY_SQL = """SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule,
  CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS bad_rows WHERE false"""

_STAR_CTES = ",\n".join(_dim_cte(t) for t in _DIMS)

REGISTRATIONS_BY_MONTH_AND_FUEL_SQL = f"""WITH {REGISTRY_STAGED_CTES}
SELECT CAST(year(D_REG) AS INTEGER) AS YEAR, CAST(month(D_REG) AS INTEGER) AS MONTH, FUEL,
  count(*) AS registrations
FROM staged WHERE D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'
GROUP BY ALL"""

TOP_MODELS_PER_DEPARTMENT_SQL = f"""WITH {REGISTRY_STAGED_CTES},
pairs AS (
  SELECT DEP_CODE, DEP, BRAND, MODEL, count(*) AS registrations FROM staged
  WHERE D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'
  GROUP BY ALL
)
SELECT DEP_CODE, DEP, CAST(rank AS INTEGER) AS rank, BRAND, MODEL, registrations FROM (
  SELECT *, row_number() OVER (PARTITION BY DEP_CODE, DEP
    ORDER BY registrations DESC, BRAND NULLS FIRST, MODEL NULLS FIRST) AS rank FROM pairs)
WHERE rank <= 5"""

VEHICLE_REGISTRATION_HISTORY_SQL = f"""WITH {REGISTRY_STAGED_CTES}
SELECT VIN, count(*) AS registrations, min(D_REG) AS first_date, max(D_REG) AS last_date,
  count(DISTINCT N_REG_NEW) AS plates, count(DISTINCT DEP_CODE) AS departments
FROM staged WHERE VIN IS NOT NULL
GROUP BY VIN"""

REGISTRY_VIN_CONFLICTS_SQL = f"""WITH {REGISTRY_STAGED_CTES},
variants AS (
  SELECT VIN, CAPACITY, OWN_WEIGHT, TOTAL_WEIGHT, MAKE_YEAR, count(*) AS n FROM staged
  WHERE VIN IS NOT NULL GROUP BY ALL
)
SELECT VIN, count(*) AS variants, sum(n) AS registrations FROM variants
GROUP BY VIN HAVING count(*) > 1"""

REGISTRY_PLATE_REISSUES_SQL = f"""WITH {REGISTRY_STAGED_CTES}
SELECT N_REG_NEW, count(DISTINCT VIN) AS vins, count(*) AS registrations,
  min(D_REG) AS first_date, max(D_REG) AS last_date
FROM staged WHERE VIN IS NOT NULL AND N_REG_NEW IS NOT NULL
GROUP BY N_REG_NEW HAVING count(DISTINCT VIN) > 1"""

DIM_VEHICLE_VERSIONS_SQL = f"""WITH {REGISTRY_STAGED_CTES},
days AS (
  SELECT VIN, D_REG, {{'p': N_REG_NEW, 'c': COLOR, 'b': BODY, 'u': PURPOSE, 'f': FUEL}} AS state FROM staged
  WHERE VIN IS NOT NULL AND D_REG IS NOT NULL AND src_file <> 'reg_2020.csv'
  QUALIFY row_number() OVER (PARTITION BY VIN, D_REG ORDER BY src_file DESC, src_line DESC) = 1
),
starts AS (
  SELECT *, row_number() OVER w AS nth, lag(state) OVER w AS earlier FROM days
  WINDOW w AS (PARTITION BY VIN ORDER BY D_REG)
)
SELECT VIN, CAST(row_number() OVER w AS INTEGER) AS version, state.p AS N_REG_NEW, state.c AS COLOR, state.b AS BODY,
  state.u AS PURPOSE, state.f AS FUEL, D_REG AS valid_from,
  CAST(lead(D_REG) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(D_REG) OVER w IS NULL AS is_current
FROM starts WHERE nth = 1 OR state IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY VIN ORDER BY D_REG)"""

REGISTRY_DEPARTMENT_DAILY_LOAD_SQL = f"""WITH {REGISTRY_STAGED_CTES},
fact AS (SELECT DEP_CODE, DEP, D_REG FROM staged WHERE D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31')
SELECT DEP_CODE, DEP, D_REG AS day, count(*) AS registrations,
  sum(count(*)) OVER (PARTITION BY DEP_CODE, DEP) / (SELECT count(*) FROM fact) AS centre_share
FROM fact GROUP BY DEP_CODE, DEP, D_REG"""


REGISTRY_FACT_VEHICLE_VERSIONS_SQL = f"""WITH lines AS (
  WITH {REGISTRY_ALL_STAGED_CTES}
  SELECT src_file, src_line, VIN, D_REG FROM staged
  WHERE src_file <> 'reg_2020.csv' AND D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'
),
versions AS ({DIM_VEHICLE_VERSIONS_SQL})
SELECT src_file, src_line, l.VIN, D_REG, version, valid_from
FROM lines l LEFT JOIN versions v ON l.VIN = v.VIN AND D_REG BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')"""

BRAND_MARKET_SHARE_SQL = f"""WITH {REGISTRY_ALL_STAGED_CTES},
lines AS (
  SELECT BRAND, lower(rtrim(BRAND, ' ')) AS key, date_trunc('month', D_REG) AS m FROM staged
  WHERE D_REG BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'
),
names AS (SELECT key, min(BRAND) AS brand FROM lines GROUP BY key),
counts AS (SELECT key, m, count(*) AS n FROM lines GROUP BY ALL),
totals AS (SELECT m, sum(n) AS total FROM counts GROUP BY m)
SELECT brand, strftime(c.m, '%Y-%m') AS month, c.n AS registrations, c.n / t.total AS share,
  CASE WHEN e.total > 0 THEN coalesce(b.n, 0) / e.total END AS share_year_before
FROM counts c JOIN names ON c.key IS NOT DISTINCT FROM names.key JOIN totals t ON t.m = c.m
LEFT JOIN totals e ON e.m = c.m - INTERVAL 1 YEAR
LEFT JOIN counts b ON b.key IS NOT DISTINCT FROM c.key AND b.m = c.m - INTERVAL 1 YEAR"""

VEHICLE_REREGISTRATION_SURVIVAL_SQL = f"""WITH {REGISTRY_ALL_STAGED_CTES},
days AS (
  SELECT VIN, D_REG, FUEL FROM staged WHERE VIN IS NOT NULL AND D_REG IS NOT NULL AND src_file <> 'reg_2020.csv'
  QUALIFY row_number() OVER (PARTITION BY VIN, D_REG ORDER BY src_file DESC, src_line DESC) = 1
),
spells AS (
  SELECT FUEL, D_REG, lead(D_REG) OVER (PARTITION BY VIN ORDER BY D_REG) AS following, max(D_REG) OVER () AS latest FROM days
),
periods AS (SELECT FUEL, date_diff('day', D_REG, coalesce(following, latest)) // 30 AS p, following IS NOT NULL AS ended FROM spells),
every AS (SELECT FUEL, unnest(range(max(p) + 1)) AS p FROM periods GROUP BY FUEL),
counted AS (
  SELECT e.FUEL, e.p, count(*) FILTER (s.p >= e.p) AS at_risk, count(*) FILTER (s.p = e.p AND ended) AS ended
  FROM every e JOIN periods s ON s.FUEL IS NOT DISTINCT FROM e.FUEL GROUP BY ALL
)
SELECT FUEL, CAST(p AS INTEGER) AS period, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY FUEL ORDER BY p) AS surviving
FROM counted"""
