"""Expected-result SQL (DuckDB dialect) for the dose reports, over tables ``doses`` and
``vaccine_names``. Tests compare the Spark jobs with these statements.

Every statement starts from the clean rows: rows with a vaccine, joined to their label.
"""

CLEAN_DOSES = """
WITH clean AS (
    SELECT d.*, v.label, v.single_dose
    FROM doses d JOIN vaccine_names v ON d.vakcina = v.raw_name
    WHERE d.vakcina IS NOT NULL
)"""

CLEAN_DOSE_ROWS = """
SELECT
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.id), d.id) AS id,
    d.datum,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.vakcina), d.vakcina) AS vakcina,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.vakcina_kod), d.vakcina_kod)
        AS vakcina_kod,
    d.poradi_davky,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.kraj_nazev), d.kraj_nazev)
        AS kraj_nazev,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.kraj_nuts_kod), d.kraj_nuts_kod)
        AS kraj_nuts_kod,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.orp_bydliste), d.orp_bydliste)
        AS orp_bydliste,
    COALESCE((SELECT label FROM vaccine_names WHERE raw_name = d.orp_bydliste_kod),
             d.orp_bydliste_kod) AS orp_bydliste_kod,
    d.pocet_davek
FROM doses d
WHERE d.vakcina IS NOT NULL
"""

VACCINE_COLUMN_RECODED = """
SELECT d.id, d.datum, COALESCE(v.label, d.vakcina) AS vakcina, d.vakcina_kod, d.poradi_davky,
       d.kraj_nazev, d.kraj_nuts_kod, d.orp_bydliste, d.orp_bydliste_kod, d.pocet_davek
FROM doses d LEFT JOIN vaccine_names v ON d.vakcina = v.raw_name
"""

DAILY_DOSES_PER_LABEL_WITH_RUNNING_TOTAL = CLEAN_DOSES + """,
daily AS (
    SELECT datum AS date, label AS vaccine, SUM(COALESCE(pocet_davek, 0)) AS pocet_davek
    FROM clean GROUP BY 1, 2
)
SELECT date, vaccine, pocet_davek::BIGINT AS pocet_davek,
       SUM(pocet_davek) OVER (PARTITION BY vaccine ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS total_vaccinations
FROM daily ORDER BY date, vaccine
"""


def _date_region_cells(measure: str, out: str) -> str:
    return CLEAN_DOSES + f""",
c AS (SELECT * FROM clean WHERE kraj_nazev IS NOT NULL),
dates AS (SELECT DISTINCT datum FROM c),
regions AS (SELECT DISTINCT kraj_nazev AS region FROM c),
cells AS (SELECT datum, kraj_nazev AS region, {measure} AS v FROM c GROUP BY 1, 2)
SELECT d.datum, r.region, COALESCE(cells.v, 0)::BIGINT AS {out}
FROM dates d CROSS JOIN regions r
LEFT JOIN cells ON cells.datum = d.datum AND cells.region = r.region
ORDER BY 1, 2
"""


DOSE_ROWS_BY_DATE_AND_REGION = _date_region_cells("COUNT(*)", "rows")
DOSE_SUMS_BY_DATE_AND_REGION = _date_region_cells("SUM(COALESCE(pocet_davek, 0))", "doses")

DOSES_PER_REGION = CLEAN_DOSES + """
SELECT kraj_nazev AS region, SUM(COALESCE(pocet_davek, 0))::BIGINT AS pocet_davek,
       SUM(COALESCE(pocet_davek, 0))::BIGINT AS total_vaccinations
FROM clean WHERE kraj_nazev IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_PER_LABEL = CLEAN_DOSES + """,
per AS (
    SELECT datum, label,
           SUM(CASE WHEN poradi_davky = 1 THEN COALESCE(pocet_davek, 0) ELSE 0 END) AS s1,
           SUM(CASE WHEN poradi_davky = 2 THEN COALESCE(pocet_davek, 0) ELSE 0 END) AS s2,
           SUM(CASE WHEN poradi_davky = 3 THEN COALESCE(pocet_davek, 0) ELSE 0 END) AS s3,
           SUM(CASE WHEN poradi_davky = 4 THEN COALESCE(pocet_davek, 0) ELSE 0 END) AS s4
    FROM clean WHERE poradi_davky IS NOT NULL GROUP BY 1, 2
),
flagged AS (
    SELECT *, label IN (SELECT label FROM vaccine_names WHERE single_dose) AS single FROM per
),
daily AS (
    SELECT datum, string_agg(label, ', ' ORDER BY label) AS vaccine,
           SUM(s1) AS pv,
           SUM(CASE WHEN single THEN s1 ELSE s2 END) AS pfv,
           SUM(s3) AS b1, SUM(s4) AS b2,
           SUM(CASE WHEN single THEN s1 ELSE s1 + s2 END) AS adm
    FROM flagged GROUP BY datum
)"""

_RUNNING = "OVER (ORDER BY datum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

NATIONAL_CUMULATIVE_SERIES = _PER_LABEL + f"""
SELECT strftime(datum, '%Y-%m-%d') AS date, vaccine,
       SUM(pv) {_RUNNING}::BIGINT AS people_vaccinated,
       SUM(pfv) {_RUNNING}::BIGINT AS people_fully_vaccinated,
       SUM(b1) {_RUNNING}::BIGINT AS people_boosted_1,
       SUM(b2) {_RUNNING}::BIGINT AS people_boosted_2,
       (SUM(pv) {_RUNNING} + SUM(pfv) {_RUNNING})::BIGINT AS total_vaccinations
FROM daily ORDER BY datum
"""

NATIONAL_CUMULATIVE_SERIES_ADMINISTERED = _PER_LABEL + f"""
SELECT strftime(datum, '%Y-%m-%d') AS date, vaccine,
       SUM(pv) {_RUNNING}::BIGINT AS people_vaccinated,
       SUM(pfv) {_RUNNING}::BIGINT AS people_fully_vaccinated,
       SUM(b1) {_RUNNING}::BIGINT AS people_boosted_1,
       SUM(b2) {_RUNNING}::BIGINT AS people_boosted_2,
       SUM(adm) {_RUNNING}::BIGINT AS total_vaccinations
FROM daily ORDER BY datum
"""

NATIONAL_DAILY_MEASURES = _PER_LABEL + """
SELECT datum AS date, vaccine, pv::BIGINT AS people_vaccinated,
       pfv::BIGINT AS people_fully_vaccinated, b1::BIGINT AS people_boosted_1,
       b2::BIGINT AS people_boosted_2, (pv + pfv)::BIGINT AS total_vaccinations
FROM daily ORDER BY datum
"""

SINGLE_DOSE_COMPLETION = _PER_LABEL + """
SELECT datum, label AS vakcina, s1::BIGINT AS dose_1, s2::BIGINT AS dose_2, single,
       (CASE WHEN single THEN s1 ELSE s2 END)::BIGINT AS fully,
       (CASE WHEN single THEN s1 ELSE s1 + s2 END)::BIGINT AS administered
FROM flagged ORDER BY datum, vakcina
"""

RUNNING_DOSE_ROWS_BY_REGION = CLEAN_DOSES + """,
c AS (SELECT datum, kraj_nazev AS region, COUNT(*) AS n
      FROM clean WHERE kraj_nazev IS NOT NULL GROUP BY 1, 2)
SELECT datum AS date, region,
       SUM(n) OVER (PARTITION BY region ORDER BY datum
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_vaccinations
FROM c ORDER BY 1, 2
"""

DOSES_BY_DATE_LABEL_AND_DOSE_NUMBER = CLEAN_DOSES + """,
c AS (SELECT * FROM clean WHERE poradi_davky IS NOT NULL),
pairs AS (SELECT DISTINCT datum, label FROM c),
nums AS (SELECT DISTINCT poradi_davky FROM c),
agg AS (SELECT datum, label, poradi_davky, SUM(COALESCE(pocet_davek, 0)) AS doses
        FROM c GROUP BY 1, 2, 3)
SELECT p.datum, p.label AS vakcina, n.poradi_davky, agg.doses::BIGINT AS doses
FROM pairs p CROSS JOIN nums n
LEFT JOIN agg ON agg.datum = p.datum AND agg.label = p.label AND agg.poradi_davky = n.poradi_davky
ORDER BY 1, 2, 3
"""

DOSES_BY_REGION_AND_DOSE_NUMBER = CLEAN_DOSES + """,
c AS (SELECT * FROM clean WHERE kraj_nazev IS NOT NULL AND poradi_davky IS NOT NULL),
regions AS (SELECT DISTINCT kraj_nazev AS region FROM c),
nums AS (SELECT DISTINCT poradi_davky FROM c),
agg AS (SELECT kraj_nazev AS region, poradi_davky, SUM(COALESCE(pocet_davek, 0)) AS doses
        FROM c GROUP BY 1, 2)
SELECT r.region, n.poradi_davky, agg.doses::BIGINT AS doses
FROM regions r CROSS JOIN nums n
LEFT JOIN agg ON agg.region = r.region AND agg.poradi_davky = n.poradi_davky
ORDER BY 1, 2
"""

ROWS_WITHOUT_VACCINE_PER_DATE = """
SELECT datum,
       COUNT(*) FILTER (WHERE vakcina IS NULL) AS n_rows,
       SUM(CASE WHEN vakcina IS NULL THEN COALESCE(pocet_davek, 0) ELSE 0 END)::BIGINT AS doses,
       (COUNT(*) FILTER (WHERE vakcina IS NULL))::DOUBLE / COUNT(*) AS share
FROM doses GROUP BY datum
HAVING COUNT(*) FILTER (WHERE vakcina IS NULL) > 0
ORDER BY datum
"""

DOSES_BY_REGIME = CLEAN_DOSES + """
SELECT datum, single_dose, poradi_davky, COUNT(*) AS n_rows,
       SUM(COALESCE(pocet_davek, 0))::BIGINT AS doses
FROM clean WHERE poradi_davky IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

DOSES_BY_NORMALIZED_REGION = CLEAN_DOSES + """,
per_text AS (SELECT kraj_nazev, SUM(COALESCE(pocet_davek, 0)) AS p
             FROM clean WHERE kraj_nazev IS NOT NULL GROUP BY 1),
keyed AS (SELECT trim(nfc_normalize(kraj_nazev)) AS region, p FROM per_text)
SELECT region, SUM(p)::BIGINT AS pocet_davek, COUNT(*) AS n_variants
FROM keyed WHERE region IS NOT NULL AND region <> ''
GROUP BY 1 ORDER BY 1
"""

UNKNOWN_VACCINE_NAMES = """
SELECT vakcina, COUNT(*) AS n_rows FROM doses
WHERE vakcina IS NOT NULL AND vakcina NOT IN (SELECT raw_name FROM vaccine_names)
GROUP BY 1 ORDER BY 1
"""

FIRST_DATE_OF_NATIONAL_SERIES = CLEAN_DOSES + """
SELECT MIN(datum) AS first_date, DATE '2020-12-27' AS expected,
       COALESCE(MIN(datum) = DATE '2020-12-27', false) AS ok
FROM clean WHERE poradi_davky IS NOT NULL
"""

LABELS_PER_REGION = CLEAN_DOSES + """,
pairs AS (SELECT DISTINCT kraj_nazev AS region, label FROM clean WHERE kraj_nazev IS NOT NULL)
SELECT region, string_agg(label, ', ' ORDER BY label) AS vaccines, COUNT(*) AS n_labels
FROM pairs GROUP BY 1 ORDER BY 1
"""

DOSES_BY_DISTRICT_AND_DOSE_NUMBER = CLEAN_DOSES + """
SELECT orp_bydliste_kod, poradi_davky, SUM(COALESCE(pocet_davek, 0))::BIGINT AS pocet_davek,
       COUNT(*) AS n_rows
FROM clean WHERE orp_bydliste_kod IS NOT NULL AND poradi_davky IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

RUNNING_DOSES_BY_DISTRICT = CLEAN_DOSES + """,
daily AS (SELECT orp_bydliste_kod, datum AS date, SUM(COALESCE(pocet_davek, 0)) AS pocet_davek
          FROM clean WHERE orp_bydliste_kod IS NOT NULL GROUP BY 1, 2)
SELECT orp_bydliste_kod, date, pocet_davek::BIGINT AS pocet_davek,
       SUM(pocet_davek) OVER (PARTITION BY orp_bydliste_kod ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS total_vaccinations
FROM daily ORDER BY 1, 2
"""

REPEATED_IDS = """
SELECT id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (datum, vakcina, vakcina_kod, poradi_davky, kraj_nazev, kraj_nuts_kod,
                       orp_bydliste, orp_bydliste_kod, pocet_davek)) = 1 AS identical,
       CASE WHEN COUNT(DISTINCT (datum, vakcina, vakcina_kod, poradi_davky, kraj_nazev,
                                 kraj_nuts_kod, orp_bydliste, orp_bydliste_kod,
                                 pocet_davek)) = 1
            THEN (COUNT(*) - 1) * MIN(COALESCE(pocet_davek, 0)) END::BIGINT AS extra_doses
FROM doses GROUP BY id HAVING COUNT(*) > 1 ORDER BY id
"""

ONE_ROW_PER_ID = """
SELECT DISTINCT * FROM doses ORDER BY id
"""

SHARED_DOSE_AGGREGATE = CLEAN_DOSES + """
SELECT datum, label AS vaccine, poradi_davky, kraj_nazev,
       SUM(COALESCE(pocet_davek, 0))::BIGINT AS dose_sum, COUNT(*) AS n_rows
FROM clean GROUP BY 1, 2, 3, 4
"""

DOSE_REPORT_ROW_COUNTS = CLEAN_DOSES + """
SELECT 'by_manufacturer.csv' AS report,
       (SELECT COUNT(*) FROM (SELECT DISTINCT datum, label FROM clean)) AS n_rows
UNION ALL SELECT 'by_date_and_region.csv',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE kraj_nazev IS NOT NULL)
UNION ALL SELECT 'by_region.csv', (SELECT COUNT(DISTINCT kraj_nazev) FROM clean)
UNION ALL SELECT 'aggregation.csv',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE poradi_davky IS NOT NULL)
"""

SHARED_AGGREGATE_REPORT_ROW_COUNTS = CLEAN_DOSES + """
SELECT 'doses_by_manufacturer' AS report,
       (SELECT COUNT(*) FROM (SELECT DISTINCT datum, label FROM clean)) AS n_rows
UNION ALL SELECT 'doses_by_date_and_region',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE kraj_nazev IS NOT NULL)
       * (SELECT COUNT(DISTINCT kraj_nazev) FROM clean)
UNION ALL SELECT 'doses_by_region', (SELECT COUNT(DISTINCT kraj_nazev) FROM clean)
UNION ALL SELECT 'doses_national_series',
       (SELECT COUNT(DISTINCT datum) FROM clean WHERE poradi_davky IS NOT NULL)
"""

_QUOTED_REGION = """CASE WHEN regexp_matches(region, '[,"\\r\\n]')
                   OR regexp_matches(region, '^\\s|\\s$')
              THEN '"' || replace(region, '"', '""') || '"' ELSE region END"""

REGION_REPORT_FILE_LINES = CLEAN_DOSES + f""",
r AS (SELECT kraj_nazev AS region, SUM(COALESCE(pocet_davek, 0))::BIGINT AS p
      FROM clean WHERE kraj_nazev IS NOT NULL GROUP BY 1)
SELECT 1::INTEGER AS line_no, 'region,pocet_davek,total_vaccinations' AS text
UNION ALL
SELECT (row_number() OVER (ORDER BY region) + 1)::INTEGER,
       {_QUOTED_REGION} || ',' || CAST(p AS VARCHAR) || ',' || CAST(p AS VARCHAR)
FROM r
ORDER BY line_no
"""

FEED_VALIDATION = """
WITH cols AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS c
    FROM information_schema.columns GROUP BY 1
),
known AS (
    SELECT d.*, d.vakcina IN (SELECT raw_name FROM vaccine_names) AS is_known FROM doses d
)
SELECT 'doses' AS feed, 'columns' AS "check",
       COALESCE((SELECT c FROM cols WHERE table_name = 'doses') =
           ['id', 'datum', 'vakcina', 'vakcina_kod', 'poradi_davky', 'kraj_nazev',
            'kraj_nuts_kod', 'orp_bydliste', 'orp_bydliste_kod', 'pocet_davek'], false) AS ok
UNION ALL
SELECT 'registrations', 'columns',
       COALESCE((SELECT c FROM cols WHERE table_name = 'registrations') =
           ['datum', 'ockovaci_misto_id', 'ockovaci_misto_nazev', 'kraj_nuts_kod', 'kraj_nazev',
            'vekova_skupina', 'povolani', 'stat', 'rezervace', 'datum_rezervace',
            'zavora_status', 'prioritni_skupina', 'zablokovano', 'duvod_blokace'], false)
UNION ALL
SELECT 'reservations', 'columns',
       COALESCE((SELECT c FROM cols WHERE table_name = 'reservations') =
           ['datum', 'ockovaci_misto_id', 'ockovaci_misto_nazev', 'kraj_nuts_kod', 'kraj_nazev',
            'volna_kapacita', 'maximalni_kapacita', 'kalendar_ockovani'], false)
UNION ALL
SELECT 'doses', 'vaccine_names',
       (SELECT COUNT(*) FROM known WHERE vakcina IS NOT NULL AND NOT is_known) = 0
UNION ALL
SELECT 'doses', 'first_date',
       COALESCE((SELECT MIN(datum) FROM known WHERE is_known AND poradi_davky IS NOT NULL)
                = DATE '2020-12-27', false)
"""

NONEMPTY_DOSE_ROW_CELLS = CLEAN_DOSES + """
SELECT datum, kraj_nazev AS region, COUNT(*) AS n_rows
FROM clean WHERE kraj_nazev IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

DOSES_PER_VACCINE_CODE = CLEAN_DOSES + """
SELECT vakcina_kod, label AS vaccine, COUNT(*) AS n_rows,
       SUM(COALESCE(pocet_davek, 0))::BIGINT AS pocet_davek
FROM clean GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

DOSES_PER_REGION_CODE = CLEAN_DOSES + """,
per_text AS (SELECT kraj_nuts_kod, kraj_nazev, SUM(COALESCE(pocet_davek, 0)) AS p
             FROM clean WHERE kraj_nuts_kod IS NOT NULL GROUP BY 1, 2)
SELECT kraj_nuts_kod, SUM(p)::BIGINT AS pocet_davek, COUNT(kraj_nazev) AS n_names,
       COALESCE(string_agg(kraj_nazev, ' | ' ORDER BY kraj_nazev), '') AS names
FROM per_text GROUP BY 1 ORDER BY 1
"""

DOSES_PER_WEEK_AND_REGION = CLEAN_DOSES + """
SELECT date_trunc('week', datum)::DATE AS week, kraj_nazev AS region,
       SUM(COALESCE(pocet_davek, 0))::BIGINT AS pocet_davek, COUNT(*) AS n_rows
FROM clean WHERE datum IS NOT NULL AND kraj_nazev IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

CLEAN_DOSES_NUMBERED_WITH_RUNNING_TOTAL = f"""
WITH clean AS ({CLEAN_DOSE_ROWS.strip().rstrip(';')}),
numbered AS (
  SELECT *, ROW_NUMBER() OVER w AS row_no, SUM(COALESCE(pocet_davek, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS total
  FROM clean WINDOW w AS (ORDER BY datum, id))
SELECT ((row_no - 1) // 20000 + 1)::INT AS file_no, row_no, id, datum, vakcina, vakcina_kod, poradi_davky, kraj_nazev, kraj_nuts_kod,
  orp_bydliste, orp_bydliste_kod, pocet_davek, total::BIGINT AS total_vaccinations
FROM numbered
"""
