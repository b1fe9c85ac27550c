"""Reference SQL (DuckDB dialect) for the crash jobs, used to test them."""

_VEHICLES = """
vehicles AS (
  SELECT case_id, v.vehicle_no, v.maker, v.model_year, v.travel_speed, v.speed_limit
  FROM (SELECT case_id, unnest(vehicles) AS v FROM crashes) WHERE v IS NOT NULL),
valid_vehicles AS (
  SELECT * FROM vehicles
  WHERE travel_speed IS NOT NULL AND travel_speed NOT IN (998, 999)
    AND speed_limit IS NOT NULL AND speed_limit NOT IN (98, 99))"""

_PERSONS = """
persons AS (SELECT * FROM crash_persons WHERE age IS NOT NULL AND age NOT IN (998, 999))"""

MONTHLY_RATIO = """
SELECT CAST(month(crash_ts) AS INTEGER) AS month, count(*) AS num_crashes, sum(fatalities) / count(*)::DOUBLE AS ratio
FROM crashes GROUP BY 1"""

DATES_OVER_RATIO = """
SELECT CAST(crash_ts AS DATE) AS date FROM crashes GROUP BY 1 HAVING sum(fatalities) / count(*)::DOUBLE > 1.3"""

RATIO_BY_DRUNK_FLAG = """
SELECT coalesce(drunk_drivers > 0, false) AS drunk, count(*) AS num_crashes,
       sum(fatalities) / count(*)::DOUBLE AS ratio
FROM crashes GROUP BY 1"""

MONTHLY_DARK_SHARE = """
SELECT CAST(month(crash_ts) AS INTEGER) AS month,
       100.0 * count(*) FILTER (WHERE light_condition IN ('Dark - Not Lighted', 'Dark - Lighted',
                                                          'Dark - Unknown Lighting')) / count(*) AS pct_dark
FROM crashes GROUP BY 1"""

SPEEDING_RATIO = "WITH " + _VEHICLES + """
SELECT count(*) AS num_valid,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE travel_speed > speed_limit) / count(*)::DOUBLE END AS ratio
FROM valid_vehicles"""

SPEEDING_BY_MAKER = "WITH " + _VEHICLES + """
SELECT maker, count(*) AS num_valid, count(*) FILTER (WHERE travel_speed > speed_limit) / count(*)::DOUBLE AS ratio
FROM valid_vehicles WHERE maker IS NOT NULL GROUP BY maker HAVING count(*) >= 100"""

TOP_PER_PERSON_TYPE = "WITH " + _PERSONS + """
SELECT * FROM (
  SELECT person_type, CAST(row_number() OVER (PARTITION BY person_type ORDER BY count(*) DESC, age) AS INTEGER)
         AS rank, age, count(*) AS num_persons
  FROM persons GROUP BY person_type, age) WHERE rank < 5"""

PERSONS_BY_MAKER = "WITH " + _VEHICLES + """
SELECT v.maker, p.person_type, count(*) AS num_persons
FROM crash_persons p JOIN vehicles v ON p.case_id = v.case_id AND p.vehicle_no = v.vehicle_no
GROUP BY v.maker, p.person_type"""

AGE_HISTOGRAM = "WITH " + _PERSONS + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS bin, count(*) AS num_persons FROM persons GROUP BY 1"""

AGE_HISTOGRAM_BY_TYPE = "WITH " + _PERSONS + """
SELECT person_type, CAST(floor(age / 10) * 10 AS INTEGER) AS bin, count(*) AS num_persons FROM persons
WHERE person_type IN ('Driver', 'Passenger', 'Pedestrian', 'Bicyclist') GROUP BY 1, 2"""

RATIO_BY_AGE_BIN = "WITH " + _PERSONS + """,
bins AS (SELECT DISTINCT case_id, CAST(floor(age / 10) * 10 AS INTEGER) AS bin FROM persons
         WHERE person_type = 'Driver')
SELECT b.bin, count(*) AS num_crashes, sum(c.fatalities) / count(*)::DOUBLE AS ratio
FROM bins b JOIN crashes c ON b.case_id = c.case_id GROUP BY b.bin"""

RATIO_BY_YEAR_GROUP = "WITH " + _VEHICLES + """,
per_vehicle AS (
  SELECT v.case_id, v.vehicle_no, v.model_year, count(*) AS persons
  FROM vehicles v JOIN crash_persons p ON p.case_id = v.case_id AND p.vehicle_no = v.vehicle_no
  GROUP BY v.case_id, v.vehicle_no, v.model_year)
SELECT CAST(floor(model_year / 5) * 5 AS INTEGER) AS year_group, count(*) AS num_vehicles,
       sum(persons) / count(*)::DOUBLE AS ratio
FROM per_vehicle WHERE model_year IS NOT NULL AND model_year NOT IN (9998, 9999) GROUP BY 1"""
