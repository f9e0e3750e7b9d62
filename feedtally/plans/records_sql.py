"""Expected-result SQL (DuckDB dialect) for the registration and reservation reports.

Tests compare the Spark jobs with these statements over tables ``registrations`` and
``reservations``.
"""


def rows_per_date(table: str, out: str) -> str:
    return f"""
SELECT datum AS date, COUNT(*) AS {out} FROM {table}
WHERE datum IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def rows_per_region(table: str, out: str) -> str:
    return f"""
SELECT kraj_nazev AS region, COUNT(*) AS {out} FROM {table}
WHERE kraj_nazev IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def count_matrix_cells(table: str, col: str, col_name: str, zero_fill: bool) -> str:
    value = "COALESCE(cnt.n, 0)" if zero_fill else "cnt.n"
    return f"""
WITH c AS (SELECT datum, {col} AS k FROM {table} WHERE datum IS NOT NULL AND {col} IS NOT NULL),
dates AS (SELECT DISTINCT datum FROM c),
keys AS (SELECT DISTINCT k FROM c),
cnt AS (SELECT datum, k, COUNT(*) AS n FROM c GROUP BY 1, 2)
SELECT d.datum, keys.k AS {col_name}, {value}::BIGINT AS rows
FROM dates d CROSS JOIN keys
LEFT JOIN cnt ON cnt.datum = d.datum AND cnt.k = keys.k
ORDER BY 1, 2
"""


def nonempty_cells(table: str, out: str) -> str:
    return f"""
SELECT datum, kraj_nazev AS region, COUNT(*) AS {out} FROM {table}
WHERE datum IS NOT NULL AND kraj_nazev IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def report_row_counts(table: str) -> str:
    return f"""
SELECT '{table}_by_date.csv' AS report,
       (SELECT COUNT(DISTINCT datum) FROM {table}) AS n_rows
UNION ALL SELECT '{table}_by_region.csv', (SELECT COUNT(DISTINCT kraj_nazev) FROM {table})
UNION ALL SELECT '{table}_by_date_and_region.csv',
       (SELECT COUNT(DISTINCT datum) FROM {table} WHERE kraj_nazev IS NOT NULL)
"""


REGISTRATIONS_AS_STORED = "SELECT * FROM registrations"
RESERVATIONS_AS_STORED = "SELECT * FROM reservations"

REGISTRATIONS_PER_DATE = rows_per_date("registrations", "total_registrations")
REGISTRATIONS_PER_REGION = rows_per_region("registrations", "total_registrations")
REGISTRATION_CELLS_BY_DATE_AND_REGION = count_matrix_cells(
    "registrations", "kraj_nazev", "region", zero_fill=False
)
REGISTRATION_CELLS_BY_DATE_AND_AGE_GROUP = count_matrix_cells(
    "registrations", "vekova_skupina", "vekova_skupina", zero_fill=True
)
RESERVATIONS_PER_DATE = rows_per_date("reservations", "total_reservations")
RESERVATIONS_PER_REGION = rows_per_region("reservations", "total_reservations")
RESERVATION_CELLS_BY_DATE_AND_REGION = count_matrix_cells(
    "reservations", "kraj_nazev", "region", zero_fill=False
)
RESERVATION_CELLS_BY_DATE_AND_CALENDAR = count_matrix_cells(
    "reservations", "kalendar_ockovani", "kalendar_ockovani", zero_fill=False
)
REGISTRATION_REPORT_ROW_COUNTS = report_row_counts("registrations")
RESERVATION_REPORT_ROW_COUNTS = report_row_counts("reservations")

RUNNING_REGISTRATIONS = """
WITH daily AS (SELECT datum AS date, COUNT(*) AS n FROM registrations
               WHERE datum IS NOT NULL GROUP BY 1)
SELECT date, SUM(n) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS total_registrations
FROM daily ORDER BY 1
"""

RUNNING_REGISTRATIONS_BY_REGION = """
WITH c AS (SELECT kraj_nazev AS region, datum AS date, COUNT(*) AS registrations
           FROM registrations WHERE datum IS NOT NULL AND kraj_nazev IS NOT NULL GROUP BY 1, 2)
SELECT region, date, registrations,
       SUM(registrations) OVER (PARTITION BY region ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS total_registrations
FROM c ORDER BY 1, 2
"""

BLOCKED_REGISTRATIONS_BY_REASON = """
WITH t AS (SELECT kraj_nazev AS region, COUNT(*) AS total FROM registrations
           WHERE kraj_nazev IS NOT NULL GROUP BY 1),
b AS (SELECT kraj_nazev AS region, duvod_blokace AS reason, COUNT(*) AS n_blocked
      FROM registrations WHERE kraj_nazev IS NOT NULL AND zablokovano = '1' GROUP BY 1, 2)
SELECT b.region, b.reason, b.n_blocked, b.n_blocked::DOUBLE / t.total AS share
FROM b JOIN t ON b.region = t.region
ORDER BY b.region, b.reason NULLS FIRST
"""

_DMY = "'^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$'"

RESERVATION_LAG_DISTRIBUTION = f"""
WITH r AS (SELECT datum, datum_rezervace AS t FROM registrations
           WHERE rezervace = '1' AND datum IS NOT NULL),
p AS (
    SELECT datum, CASE
        WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND CAST(substr(t, 1, 4) AS INTEGER) >= 1
            THEN TRY_CAST(t AS DATE)
        WHEN regexp_matches(t, {_DMY})
             AND CAST(regexp_extract(t, {_DMY}, 3) AS INTEGER) >= 1
            THEN TRY_CAST(regexp_extract(t, {_DMY}, 3) || '-'
                          || lpad(regexp_extract(t, {_DMY}, 2), 2, '0') || '-'
                          || lpad(regexp_extract(t, {_DMY}, 1), 2, '0') AS DATE)
        END AS d
    FROM r
)
SELECT (d - datum)::INTEGER AS lag_days, COUNT(*) AS n_registrations
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

RESERVATION_RATE_BY_REGION_AND_AGE = """
SELECT kraj_nazev AS region, vekova_skupina AS age_group, COUNT(*) AS registrations,
       COUNT(*) FILTER (WHERE rezervace = '1') AS reserved,
       (COUNT(*) FILTER (WHERE rezervace = '1'))::DOUBLE / COUNT(*) AS share
FROM registrations WHERE kraj_nazev IS NOT NULL AND vekova_skupina IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REGISTRATIONS_PER_SITE = """
SELECT ockovaci_misto_id, MIN(ockovaci_misto_nazev) AS ockovaci_misto_nazev,
       MIN(kraj_nuts_kod) AS kraj_nuts_kod, COUNT(*) AS total_registrations
FROM registrations GROUP BY 1 ORDER BY total_registrations DESC, ockovaci_misto_id
"""

CAPACITY_BY_DATE_AND_REGION = """
SELECT datum, kraj_nazev AS region,
       SUM(COALESCE(volna_kapacita, 0))::BIGINT AS free_capacity,
       SUM(COALESCE(maximalni_kapacita, 0))::BIGINT AS max_capacity,
       COUNT(DISTINCT ockovaci_misto_id) AS n_sites,
       COUNT(*) FILTER (WHERE volna_kapacita < 0) AS n_negative,
       COUNT(*) FILTER (WHERE volna_kapacita > maximalni_kapacita) AS n_over
FROM reservations WHERE kraj_nazev IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

_QUOTED_REGION = """CASE WHEN regexp_matches(region, '[,"\\r\\n]')
                   OR regexp_matches(region, '^\\s|\\s$')
              THEN '"' || replace(region, '"', '""') || '"' ELSE region END"""

REGISTRATION_MATRIX_FILE_LINES = f"""
WITH c AS (SELECT datum, kraj_nazev AS region FROM registrations
           WHERE datum IS NOT NULL AND kraj_nazev IS NOT NULL),
regions AS (SELECT DISTINCT region FROM c),
dates AS (SELECT DISTINCT datum FROM c),
cnt AS (SELECT datum, region, COUNT(*) AS n FROM c GROUP BY 1, 2),
cells AS (SELECT d.datum, r.region, cnt.n FROM dates d CROSS JOIN regions r
          LEFT JOIN cnt ON cnt.datum = d.datum AND cnt.region = r.region),
body AS (SELECT datum, strftime(datum, '%Y-%m-%d') || ',' ||
                string_agg(COALESCE(CAST(n AS VARCHAR), ''), ',' ORDER BY region) AS text
         FROM cells GROUP BY datum)
SELECT 1::INTEGER AS line_no,
       'datum,' || (SELECT string_agg({_QUOTED_REGION}, ',' ORDER BY region) FROM regions) AS text
UNION ALL
SELECT (row_number() OVER (ORDER BY datum) + 1)::INTEGER, text FROM body
ORDER BY line_no
"""

ALL_FEEDS_REPORT_ROW_COUNTS = f"""
WITH clean AS (
    SELECT d.* FROM doses d JOIN vaccine_names v ON d.vakcina = v.raw_name
    WHERE d.vakcina IS NOT NULL
)
SELECT 'doses' AS feed, 'by_manufacturer.csv' AS report,
       (SELECT COUNT(*) FROM (SELECT DISTINCT c.datum, v.label FROM clean c
                              JOIN vaccine_names v ON c.vakcina = v.raw_name)) AS n_rows
UNION ALL SELECT 'doses', 'by_date_and_region.csv',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE kraj_nazev IS NOT NULL)
UNION ALL SELECT 'doses', 'by_region.csv', (SELECT COUNT(DISTINCT kraj_nazev) FROM clean)
UNION ALL SELECT 'doses', 'aggregation.csv',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE poradi_davky IS NOT NULL)
UNION ALL SELECT 'registrations', report, n_rows FROM ({report_row_counts("registrations")})
UNION ALL SELECT 'reservations', report, n_rows FROM ({report_row_counts("reservations")})
"""

NONEMPTY_REGISTRATION_CELLS = nonempty_cells("registrations", "total_registrations")

UTILIZATION_BY_DATE_AND_REGION = """
SELECT datum, kraj_nazev AS region,
       SUM(maximalni_kapacita - volna_kapacita)::BIGINT AS booked,
       SUM(maximalni_kapacita)::BIGINT AS capacity, COUNT(*) AS n_rows,
       CASE WHEN SUM(maximalni_kapacita) <> 0
            THEN SUM(maximalni_kapacita - volna_kapacita)::DOUBLE / SUM(maximalni_kapacita)
       END AS utilization
FROM reservations
WHERE kraj_nazev IS NOT NULL AND volna_kapacita IS NOT NULL AND maximalni_kapacita IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REGISTRATIONS_PER_PRIORITY_GROUP = """
SELECT prioritni_skupina AS priority_group, COUNT(*) AS registrations,
       COUNT(*) FILTER (WHERE rezervace = '1') AS reserved,
       COUNT(*) FILTER (WHERE zablokovano = '1') AS blocked
FROM registrations GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

REGISTRATIONS_PER_WEEK_AND_REGION = """
SELECT date_trunc('week', datum)::DATE AS week, kraj_nazev AS region,
       COUNT(*) AS total_registrations
FROM registrations WHERE datum IS NOT NULL AND kraj_nazev IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

CAPACITY_SERIES_WITH_WEEKLY_MEANS = """
WITH daily AS (
    SELECT datum, SUM(COALESCE(volna_kapacita, 0)) AS f, SUM(COALESCE(maximalni_kapacita, 0)) AS m
    FROM reservations WHERE datum IS NOT NULL GROUP BY 1
)
SELECT datum, f::BIGINT AS free_capacity, m::BIGINT AS max_capacity,
       AVG(f) OVER w AS free_mean_7d, AVG(m) OVER w AS max_mean_7d
FROM daily
WINDOW w AS (ORDER BY datum RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
ORDER BY datum
"""
