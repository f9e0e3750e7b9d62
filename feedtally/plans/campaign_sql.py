"""Expected-result SQL (DuckDB dialect) for the sheets that compare the feeds.

Tests compare the Spark jobs with these statements over the feed tables.
"""

WAITING_BY_DATE_AND_REGION = r"""
WITH r AS (
  SELECT datum, kraj_nuts_kod AS k, rezervace = '1' AS reserved,
    COALESCE(
      CASE WHEN regexp_full_match(datum_rezervace, '\d{4}-\d{2}-\d{2}') AND datum_rezervace >= '0001'
        THEN TRY_CAST(datum_rezervace AS DATE) END,
      CASE WHEN regexp_full_match(datum_rezervace, '\d{1,2}\.\d{1,2}\.\d{4}') AND datum_rezervace NOT LIKE '%.0000'
        THEN TRY_STRPTIME(datum_rezervace, '%d.%m.%Y')::DATE END) AS leaves
  FROM registrations WHERE datum IS NOT NULL),
people AS (SELECT datum, k, CASE WHEN reserved THEN leaves END AS leaves FROM r
  WHERE NOT COALESCE(reserved, FALSE) OR leaves > datum),
j AS (SELECT datum, k, COUNT(*) AS n FROM people GROUP BY ALL),
l AS (SELECT leaves AS datum, k, COUNT(*) AS n FROM people WHERE leaves IS NOT NULL GROUP BY ALL),
days AS (SELECT datum, k FROM j UNION SELECT datum, k FROM l)
SELECT d.datum, d.k AS kraj_nuts_kod,
  COALESCE((SELECT n FROM j WHERE j.datum = d.datum AND j.k = d.k), 0)::BIGINT AS joined,
  COALESCE((SELECT n FROM l WHERE l.datum = d.datum AND l.k = d.k), 0)::BIGINT AS left,
  (COALESCE((SELECT SUM(n) FROM j WHERE j.datum <= d.datum AND j.k = d.k), 0)
   - COALESCE((SELECT SUM(n) FROM l WHERE l.datum <= d.datum AND l.k = d.k), 0))::BIGINT AS waiting
FROM days d
"""

CAMPAIGN_BY_DATE_AND_REGION = """
WITH d AS (SELECT datum, kraj_nuts_kod, SUM(COALESCE(pocet_davek, 0)) AS n FROM doses WHERE vakcina IS NOT NULL GROUP BY ALL),
r AS (SELECT datum, kraj_nuts_kod, COUNT(*) AS n FROM registrations GROUP BY ALL),
s AS (SELECT datum, kraj_nuts_kod, SUM(COALESCE(volna_kapacita, 0)) AS free, SUM(COALESCE(maximalni_kapacita, 0)) AS most
  FROM reservations GROUP BY ALL)
SELECT datum, kraj_nuts_kod, COALESCE(d.n, 0)::BIGINT AS doses, COALESCE(r.n, 0)::BIGINT AS registrations,
  s.free::BIGINT AS free_capacity, s.most::BIGINT AS max_capacity
FROM d FULL JOIN r USING (datum, kraj_nuts_kod) FULL JOIN s USING (datum, kraj_nuts_kod)
WHERE datum IS NOT NULL AND kraj_nuts_kod IS NOT NULL
"""

COVERAGE_BY_REGION_AND_AGE = """
WITH c AS (
  SELECT p.kraj_nuts_kod, p.vekova_skupina, ANY_VALUE(p.pocet_obyvatel) AS population,
    COALESCE(SUM(d.pocet_davek) FILTER (d.poradi_davky = 1), 0)::BIGINT AS people_vaccinated,
    COALESCE(SUM(d.pocet_davek) FILTER ((d.poradi_davky = 2 AND NOT v.single_dose) OR (d.poradi_davky = 1 AND v.single_dose)), 0)::BIGINT
      AS people_fully_vaccinated
  FROM population p
  LEFT JOIN dose_demographics d ON d.kraj_nuts_kod = p.kraj_nuts_kod AND d.vekova_skupina = p.vekova_skupina AND d.vakcina IS NOT NULL
  LEFT JOIN vaccine_names v ON v.raw_name = d.vakcina
  GROUP BY 1, 2)
SELECT *, people_vaccinated * 100 / NULLIF(population, 0)::DOUBLE AS vaccinated_per_hundred,
  people_fully_vaccinated * 100 / NULLIF(population, 0)::DOUBLE AS fully_vaccinated_per_hundred
FROM c
"""

EXPORTS_RECONCILED = """
WITH a AS (SELECT datum, kraj_nuts_kod, SUM(COALESCE(pocet_davek, 0)) AS n FROM doses GROUP BY ALL),
o AS (SELECT datum, kraj_nuts_kod, SUM(COALESCE(pocet_davek, 0)) AS n FROM (SELECT DISTINCT ON (id) * FROM doses) GROUP BY ALL),
m AS (SELECT datum, kraj_nuts_kod, SUM(COALESCE(pocet_davek, 0)) AS n FROM (SELECT DISTINCT ON (row_id) * FROM dose_demographics) GROUP BY ALL),
k AS (SELECT datum, kraj_nuts_kod FROM a UNION SELECT datum, kraj_nuts_kod FROM m)
SELECT k.datum, k.kraj_nuts_kod, COALESCE(o.n, 0)::BIGINT AS doses, COALESCE(m.n, 0)::BIGINT AS demographics,
  (COALESCE(o.n, 0) - COALESCE(m.n, 0))::BIGINT AS difference, COALESCE(a.n - o.n, 0)::BIGINT AS repeated_doses
FROM k
LEFT JOIN a ON a.datum = k.datum AND a.kraj_nuts_kod IS NOT DISTINCT FROM k.kraj_nuts_kod
LEFT JOIN o ON o.datum = k.datum AND o.kraj_nuts_kod IS NOT DISTINCT FROM k.kraj_nuts_kod
LEFT JOIN m ON m.datum = k.datum AND m.kraj_nuts_kod IS NOT DISTINCT FROM k.kraj_nuts_kod
"""

CUMULATIVE_DOSES_BY_AGE = """
WITH d AS (
  SELECT datum AS date, vekova_skupina AS age_group, COALESCE(pocet_davek, 0) AS n, poradi_davky AS k, single_dose AS s
  FROM dose_demographics JOIN vaccine_names ON raw_name = vakcina
  WHERE poradi_davky IS NOT NULL AND vekova_skupina IS NOT NULL),
g AS (SELECT DISTINCT date, age_group FROM d),
c AS (SELECT g.date, g.age_group,
    COALESCE(SUM(n) FILTER (k = 1), 0)::BIGINT AS people_vaccinated,
    COALESCE(SUM(n) FILTER (k = 2 AND NOT s OR k = 1 AND s), 0)::BIGINT AS people_fully_vaccinated,
    COALESCE(SUM(n) FILTER (k = 3), 0)::BIGINT AS people_boosted_1,
    COALESCE(SUM(n) FILTER (k = 4), 0)::BIGINT AS people_boosted_2
  FROM g JOIN (SELECT date, age_group, k, s, SUM(n) AS n FROM d GROUP BY ALL) d ON d.age_group = g.age_group AND d.date <= g.date GROUP BY 1, 2)
SELECT *, people_vaccinated + people_fully_vaccinated AS total_vaccinations FROM c
"""
