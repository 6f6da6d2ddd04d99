"""Reference SQL (DuckDB dialect) stating what each report returns.

The statements read the input tables as views named ``dose_records``,
``regions``, ``population_sheet``, ``census_sheet`` and ``case_releases``.
They are written independently of the Spark plans, in plain SQL over the
same inputs, so that tests can compare the two results row by row. Reports
whose result is approximate or depends on written state have no statement.
"""

from __future__ import annotations

DOSE_NUMBERS = range(1, 8)  # dose numbers present in the shipped tables

# ------------------------------------------------------------------ shared CTEs

REGION_DIMENSION_CTE = """
dim AS (
  SELECT CAST(region_code AS INTEGER) AS region_code, region_name, region_key,
    CASE WHEN CAST(region_code AS INTEGER) = 0 THEN '合計'
         WHEN CAST(region_code AS INTEGER) = 1 THEN region_name
         WHEN CAST(region_code AS INTEGER) = 13 THEN region_name || '都'
         WHEN CAST(region_code AS INTEGER) IN (26, 27) THEN region_name || '府'
         ELSE region_name || '県' END AS official_name
  FROM regions
)"""

POPULATION_CTE = REGION_DIMENSION_CTE + """,
pop AS (
  SELECT p.official_name, d.region_code, p.population, p.male, p.female, p.households
  FROM (
    SELECT pref_name AS official_name,
      max(CASE WHEN sex = '計' THEN persons END) AS population,
      max(CASE WHEN sex = '男' THEN persons END) AS male,
      max(CASE WHEN sex = '女' THEN persons END) AS female,
      max(CASE WHEN sex = '計' THEN households END) AS households
    FROM population_sheet WHERE sex IS NOT NULL
    GROUP BY pref_name
    HAVING count(*) FILTER (WHERE sex = '計') > 0
  ) p LEFT JOIN dim d ON d.official_name = p.official_name
),
popc AS (SELECT region_code, population FROM pop WHERE region_code IS NOT NULL)"""

CHECKED_LINES_CTE = """
lines AS (
  SELECT * FROM dose_records
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at) = 1
),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE) END AS day,
    CASE WHEN length(prefecture) <= 2 AND regexp_full_match(prefecture, '[0-9]{1,2}')
          AND TRY_CAST(prefecture AS INTEGER) BETWEEN 1 AND 47
         THEN TRY_CAST(prefecture AS INTEGER) END AS region_code
  FROM lines
),
classified AS (
  SELECT *,
    CASE WHEN day IS NULL THEN 'bad_date'
         WHEN region_code IS NULL THEN 'bad_region'
         WHEN status IS NULL OR status < 1 THEN 'bad_dose'
         WHEN "count" IS NULL THEN 'null_count' END AS reason
  FROM checked
),
facts AS (
  SELECT source_file, line_no, day, region_code, status AS dose, "count" AS n,
         gender, age, medical_worker, loaded_at
  FROM classified WHERE reason IS NULL
)"""

DAILY_CTE = CHECKED_LINES_CTE + """,
daily AS (SELECT day, region_code, dose, CAST(sum(n) AS BIGINT) AS n FROM facts GROUP BY day, region_code, dose)"""

SERIES_CTE = DAILY_CTE + "," + POPULATION_CTE + """,
with_nation AS (
  SELECT day, region_code, dose, n FROM daily
  UNION ALL SELECT day, 0, dose, CAST(sum(n) AS BIGINT) FROM daily GROUP BY day, dose
),
grid AS (
  SELECT d.day, c.region_code, s.dose
  FROM (SELECT DISTINCT day FROM daily) d
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS region_code FROM range(0, 48)) c
  CROSS JOIN (SELECT DISTINCT dose FROM daily) s
),
dense AS (
  SELECT g.day, g.region_code, g.dose, COALESCE(w.n, 0) AS n
  FROM grid g LEFT JOIN with_nation w USING (day, region_code, dose)
),
series AS (
  SELECT s.day, s.region_code, s.dose, s.n, s.cum_n,
    CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
         ELSE CAST(s.cum_n AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 END AS pct
  FROM (
    SELECT day, region_code, dose, n,
      CAST(sum(n) OVER (PARTITION BY region_code, dose ORDER BY day
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_n
    FROM dense
  ) s LEFT JOIN popc p USING (region_code)
)"""


def _dose_list(fmt: str, sep: str = ",\n  ") -> str:
    return sep.join(fmt.format(d=d) for d in DOSE_NUMBERS)


def _pct(num: str) -> str:
    return (f"CASE WHEN population IS NULL OR population = 0 THEN NULL "
            f"ELSE CAST({num} AS DOUBLE) / CAST(population AS DOUBLE) * 100 END")


RANKING_CTE = DAILY_CTE + "," + POPULATION_CTE + f""",
tot AS (
  SELECT region_code, dose, CAST(sum(n) AS BIGINT) AS n FROM daily GROUP BY region_code, dose
  UNION ALL SELECT 0, dose, CAST(sum(n) AS BIGINT) FROM daily GROUP BY dose
),
wide AS (
  SELECT region_code,
  {_dose_list("CAST(COALESCE(sum(n) FILTER (WHERE dose = {d}), 0) AS BIGINT) AS dose_{d}")}
  FROM tot GROUP BY region_code
),
base AS (
  SELECT d.region_code, d.official_name, p.population, {_dose_list("w.dose_{d}", ", ")}
  FROM dim d LEFT JOIN wide w USING (region_code) LEFT JOIN popc p USING (region_code)
),
pcts AS (
  SELECT *, {_dose_list(_pct("dose_{d}") + " AS pct_{d}")}
  FROM base
),
ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY pct_3 DESC NULLS LAST, pct_2 DESC NULLS LAST,
                                 pct_1 DESC NULLS LAST, region_code) AS INTEGER) AS position,
    region_code, official_name, population,
    {_dose_list("dose_{d}", ", ")},
    {_dose_list("pct_{d}", ", ")},
    (SELECT max(day) FROM facts) AS as_of
  FROM pcts
)"""

CASE_CELLS_CTE = """
cells_raw AS (
  SELECT source_file,
    CAST(strptime(regexp_extract(source_file, '([0-9]{8})[^/0-9]*$', 1), '%Y%m%d') AS DATE) AS release,
    "Date" AS raw_date,
    CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match("Date", '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN CAST(try_strptime("Date", '%Y/%m/%d') AS DATE) END AS day,
    * EXCLUDE (source_file, "Date")
  FROM case_releases
),
cells_all AS (
  SELECT source_file, release, raw_date, day, region_key, CAST(cases AS BIGINT) AS cases
  FROM cells_raw UNPIVOT INCLUDE NULLS
       (cases FOR region_key IN (COLUMNS(* EXCLUDE (source_file, release, raw_date, day))))
  WHERE region_key IN (SELECT region_key FROM regions)
),
cells AS (SELECT * FROM cells_all WHERE day IS NOT NULL),
merged AS (
  SELECT day, region_key, arg_max_null(cases, release) AS cases, max(release) AS release
  FROM (SELECT day, region_key, release, max(cases) AS cases FROM cells GROUP BY ALL)
  GROUP BY day, region_key
)"""

TREND_CTE = CASE_CELLS_CTE + """,
trend_base AS (
  SELECT region_key, day, cases,
    cases - lag(cases) OVER w AS day_change,
    CAST(trunc(avg(cases) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) + 0.5) AS BIGINT) AS mean_7,
    CAST(trunc(avg(cases) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) + 0.5) AS BIGINT) AS prior_mean_7
  FROM merged WINDOW w AS (PARTITION BY region_key ORDER BY day)
),
trend AS (
  SELECT region_key, day, cases, CAST(day_change AS BIGINT) AS day_change, mean_7, prior_mean_7,
    mean_7 - prior_mean_7 AS week_change,
    CASE WHEN day_change > 0 THEN '↑ ' || format('{:,}', day_change)
         WHEN day_change < 0 THEN '↓ ' || format('{:,}', -day_change)
         WHEN day_change = 0 THEN '変化なし' END AS day_label,
    CASE WHEN mean_7 - prior_mean_7 > 0 THEN '↑ ' || format('{:,}', mean_7 - prior_mean_7)
         WHEN mean_7 - prior_mean_7 < 0 THEN '↓ ' || format('{:,}', prior_mean_7 - mean_7)
         WHEN mean_7 - prior_mean_7 = 0 THEN '変化なし' END AS week_label
  FROM trend_base
)"""

CENSUS_BANDS = ["age_00_04", "age_05_09", "age_10_14", "age_15_19", "age_20_24", "age_25_29",
                "age_30_34", "age_35_39", "age_40_44", "age_45_49", "age_50_54", "age_55_59",
                "age_60_64", "age_65_69", "age_70_74", "age_75_79", "age_80_84", "age_85_89",
                "age_90_94", "age_95_99", "age_100_up"]

CENSUS_LONG_CTE = f"""
census_rows AS (
  SELECT *, CASE WHEN pref_name = '合計' THEN 'nation' WHEN muni_name = '-' THEN 'prefecture'
                 ELSE 'municipality' END AS level
  FROM census_sheet WHERE sex IS NOT NULL
),
census_long AS (
  SELECT sheet_row, area_code, level, pref_name, muni_name, sex,
    CAST(b.ord AS INTEGER) AS band_ord,
    CASE WHEN b.ord < 20 THEN CAST(b.ord * 5 AS VARCHAR) || '歳～' || CAST(b.ord * 5 + 4 AS VARCHAR) || '歳'
         ELSE '100歳以上' END AS band,
    CAST(COALESCE(list_extract([{", ".join(CENSUS_BANDS)}], b.ord + 1), 0) AS BIGINT) AS people
  FROM census_rows CROSS JOIN (SELECT range AS ord FROM range(0, 21)) b
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


# ------------------------------------------------------------------ statements

COVERAGE_BY_AGE_GROUP = _with(CHECKED_LINES_CTE + "," + REGION_DIMENSION_CTE + "," + CENSUS_LONG_CTE + """,
per_region AS (SELECT region_code, age, dose, CAST(sum(n) AS BIGINT) AS cum_n FROM facts GROUP BY ALL),
with_nation AS (
  SELECT * FROM per_region
  UNION ALL SELECT 0, age, dose, CAST(sum(cum_n) AS BIGINT) FROM per_region GROUP BY age, dose
),
combos AS (SELECT DISTINCT age, dose FROM with_nation),
grid AS (SELECT c.region_code, k.age, k.dose
         FROM (SELECT CAST(range AS INTEGER) AS region_code FROM range(0, 48)) c CROSS JOIN combos k),
pops AS (
  SELECT d.region_code, g.age, g.population FROM (
    SELECT pref_name, CASE WHEN band_ord <= 12 THEN '-64' ELSE '65-' END AS age, sum(people) AS population
    FROM census_long WHERE level IN ('nation', 'prefecture') AND sex = '計' GROUP BY ALL
  ) g JOIN dim d ON d.official_name = g.pref_name
)""", """
SELECT g.region_code, g.age, g.dose, CAST(COALESCE(w.cum_n, 0) AS BIGINT) AS cum_n,
  CAST(p.population AS BIGINT) AS population,
  CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
       ELSE CAST(COALESCE(w.cum_n, 0) AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 END AS pct
FROM grid g
LEFT JOIN with_nation w ON w.region_code = g.region_code AND w.age IS NOT DISTINCT FROM g.age AND w.dose = g.dose
LEFT JOIN pops p ON p.region_code = g.region_code AND p.age = g.age""")

DOSE_MIX_BY_SEX = _with(CHECKED_LINES_CTE + """,
per AS (
  SELECT region_code, CAST(date_trunc('month', day) AS DATE) AS month, dose, gender,
         CAST(sum(n) AS BIGINT) AS n
  FROM facts GROUP BY ALL
),
with_nation AS (
  SELECT * FROM per
  UNION ALL SELECT 0, month, dose, gender, CAST(sum(n) AS BIGINT) FROM per GROUP BY month, dose, gender
)""", """
SELECT region_code, month, dose, gender, n,
  CASE WHEN sum(n) OVER (PARTITION BY region_code, month, dose) = 0 THEN NULL
       ELSE CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY region_code, month, dose) AS DOUBLE) END AS share
FROM with_nation""")

REGION_DOSE_LAG = _with(DAILY_CTE + """,
firsts AS (
  SELECT region_code, dose, min(day) AS first_day FROM daily GROUP BY ALL
  UNION ALL SELECT 0, dose, min(day) FROM daily GROUP BY dose
),
lags AS (
  SELECT region_code, dose, first_day,
    CAST(first_day - min(first_day) FILTER (WHERE dose = 1) OVER (PARTITION BY region_code) AS INTEGER) AS lag_days
  FROM firsts
)""", """
SELECT l.region_code, l.dose, l.first_day, l.lag_days, n.lag_days AS nation_lag_days,
  l.lag_days - n.lag_days AS lag_vs_nation
FROM lags l LEFT JOIN (SELECT dose, lag_days FROM lags WHERE region_code = 0) n USING (dose)""")

LOAD_REGION_DIMENSION = _with(REGION_DIMENSION_CTE, "SELECT region_code, region_name, region_key, official_name FROM dim")

INGEST_POPULATION_SHEET = _with(POPULATION_CTE, "SELECT * FROM pop")

INGEST_DOSE_RECORDS = _with(CHECKED_LINES_CTE, "SELECT * FROM facts")

QUARANTINE_DOSE_RECORDS = _with(CHECKED_LINES_CTE, """
SELECT source_file, line_no, reason, date AS raw_date, prefecture AS raw_prefecture
FROM classified WHERE reason IS NOT NULL""")

QUARANTINE_SUMMARY = _with(CHECKED_LINES_CTE, """
SELECT CAST(loaded_at AS DATE) AS arrival_date, reason, count(*) AS lines
FROM classified WHERE reason IS NOT NULL GROUP BY ALL""")

DOSE_FILE_AUDIT = _with(CHECKED_LINES_CTE, """
SELECT c.source_file, r.first_loaded_at, count(*) AS lines, r.n_rows - count(*) AS replayed_rows,
  count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
  CAST(COALESCE(sum("count") FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS doses,
  min(day) FILTER (WHERE reason IS NULL) AS min_day,
  max(day) FILTER (WHERE reason IS NULL) AS max_day
FROM classified c
JOIN (SELECT source_file, count(*) AS n_rows, min(loaded_at) AS first_loaded_at
      FROM dose_records GROUP BY source_file) r USING (source_file)
GROUP BY c.source_file, r.first_loaded_at, r.n_rows""")

LATE_ARRIVALS = _with(CHECKED_LINES_CTE, """
SELECT CAST(loaded_at AS DATE) AS arrival_date,
  CAST(CAST(loaded_at AS DATE) - day AS INTEGER) AS lag_days,
  count(*) AS lines, CAST(sum(n) AS BIGINT) AS doses
FROM facts GROUP BY ALL""")

REDELIVERED_RECORDS = _with(CHECKED_LINES_CTE, """
SELECT day, region_code, gender, age, medical_worker, dose, n, count(*) AS copies,
  min(source_file) AS first_file, max(source_file) AS last_file,
  CAST(n * (count(*) - 1) AS BIGINT) AS extra_doses
FROM facts GROUP BY day, region_code, gender, age, medical_worker, dose, n
HAVING count(*) >= 2""")

RESUME_DOSE_INGEST = INGEST_DOSE_RECORDS

DOSE_COUNT = _with(CHECKED_LINES_CTE, """
SELECT CAST(count(DISTINCT dose) AS INTEGER) AS dose_count, list_sort(list(DISTINCT dose)) AS doses FROM facts""")

DATE_BOUNDS = _with(CHECKED_LINES_CTE, """
SELECT min(day) AS first_day, max(day) AS last_day,
  CAST(min(day) - DATE '1970-01-01' AS INTEGER) AS first_epoch,
  CAST(max(day) - DATE '1970-01-01' AS INTEGER) AS last_epoch
FROM facts""")

DATE_AXIS = _with(CHECKED_LINES_CTE, """
SELECT day, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS day_index,
  CAST(day - DATE '1970-01-01' AS INTEGER) AS epoch_day,
  strftime(day, '%Y-%m-%d') AS day_text, strftime(day, '%y-%m-%d') AS short_text
FROM (SELECT DISTINCT day FROM facts)""")

COVERAGE_SERIES = _with(SERIES_CTE, "SELECT * FROM series")

COVERAGE_RANKING = _with(RANKING_CTE, "SELECT * FROM ranking")

COVERAGE_TABLE_TEXT = _with(RANKING_CTE, f"""
SELECT position, region_code, official_name AS name,
  {_dose_list("format('{{:,}}', dose_{d}) AS dose_{d}_text", ", ")},
  {_dose_list("format('{{:.1f}}', pct_{d}) || '%' AS pct_{d}_text", ", ")},
  format('{{:,}}', CAST(trunc(population / 10000) AS BIGINT)) || '万' AS population_man,
  strftime(as_of, '%Y-%m-%d') AS as_of_text, strftime(as_of, '%y-%m-%d') AS as_of_short
FROM ranking""")

REGION_SERIES = _with(SERIES_CTE, "SELECT day, region_code, dose, cum_n AS value FROM series")

DAILY_DOSE_MATRIX = _with(SERIES_CTE, f"""
SELECT day, region_code,
  {_dose_list("max(n) FILTER (WHERE dose = {d}) AS n_{d}", ", ")},
  {_dose_list("max(cum_n) FILTER (WHERE dose = {d}) AS cum_{d}", ", ")}
FROM series GROUP BY day, region_code""")

COVERAGE_RANK_HISTORY = _with(SERIES_CTE, """
SELECT day, region_code,
  CAST(row_number() OVER (PARTITION BY day ORDER BY pct_3 DESC NULLS LAST, pct_2 DESC NULLS LAST,
                          pct_1 DESC NULLS LAST, region_code) AS INTEGER) AS position,
  pct_1, pct_2, pct_3
FROM (
  SELECT day, region_code,
    max(pct) FILTER (WHERE dose = 1) AS pct_1,
    max(pct) FILTER (WHERE dose = 2) AS pct_2,
    max(pct) FILTER (WHERE dose = 3) AS pct_3
  FROM series GROUP BY day, region_code
)""")

COVERAGE_MILESTONES = _with(SERIES_CTE, """
SELECT s.region_code, s.dose, t.threshold,
  min(s.day) FILTER (WHERE s.pct >= t.threshold) AS first_day,
  arg_min(s.cum_n, s.day) FILTER (WHERE s.pct >= t.threshold) AS cum_n
FROM series s CROSS JOIN (SELECT unnest([50.0, 70.0, 80.0]) AS threshold) t
GROUP BY s.region_code, s.dose, t.threshold""")

DOSE_WEEK_CHANGE = _with(SERIES_CTE, """
SELECT region_code, dose, max(day) AS day,
  CAST(trunc(avg(n) FILTER (WHERE rn <= 7) + 0.5) AS BIGINT) AS mean_7,
  CAST(trunc(avg(n) FILTER (WHERE rn BETWEEN 8 AND 14) + 0.5) AS BIGINT) AS prior_mean_7,
  CAST(trunc(avg(n) FILTER (WHERE rn <= 7) + 0.5) AS BIGINT)
    - CAST(trunc(avg(n) FILTER (WHERE rn BETWEEN 8 AND 14) + 0.5) AS BIGINT) AS week_change
FROM (SELECT *, row_number() OVER (PARTITION BY region_code, dose ORDER BY day DESC) AS rn FROM series)
GROUP BY region_code, dose""")

MISSING_REGION_DAYS = _with(DAILY_CTE, """
SELECT c.region_code, f.dose,
  (SELECT count(DISTINCT day) FROM daily WHERE day >= f.first_day) AS observed_days,
  (SELECT count(DISTINCT day) FROM daily WHERE day >= f.first_day)
    - COALESCE(s.fact_days, 0) AS days_without_facts,
  s.last_fact_day
FROM (SELECT dose, min(day) AS first_day FROM daily GROUP BY dose) f
CROSS JOIN (SELECT CAST(range AS INTEGER) AS region_code FROM range(1, 48)) c
LEFT JOIN (SELECT region_code, dose, count(*) AS fact_days, max(day) AS last_fact_day
           FROM daily GROUP BY region_code, dose) s
  ON s.region_code = c.region_code AND s.dose = f.dose""")

DOSE_DAY_LOOKUP = _with(SERIES_CTE, """
SELECT region_code, day, dose, n, cum_n, pct FROM series""")

UPDATE_COVERAGE_SERIES = _with(SERIES_CTE, """
SELECT * FROM series
WHERE day >= (
  SELECT min(day) FROM facts
  WHERE loaded_at > (SELECT max(loaded_at) FROM dose_records
                     WHERE loaded_at < (SELECT max(loaded_at) FROM dose_records))
)""")

INGEST_CASE_RELEASES = _with(CASE_CELLS_CTE, "SELECT day, region_key, cases, release FROM merged")

CASE_TABLE_AS_OF_RELEASE = INGEST_CASE_RELEASES

CASE_REVISIONS = _with(CASE_CELLS_CTE, """
SELECT day, region_key, old_release, release AS new_release, old_cases, cases AS new_cases
FROM (
  SELECT day, region_key, release, cases,
    lag(release) OVER w AS old_release, lag(cases) OVER w AS old_cases
  FROM (SELECT day, region_key, release, max(cases) AS cases FROM cells GROUP BY ALL)
  WINDOW w AS (PARTITION BY day, region_key ORDER BY release)
)
WHERE old_release IS NOT NULL AND old_cases IS DISTINCT FROM cases""")

CASE_RELEASE_AUDIT = _with(CASE_CELLS_CTE + """,
revisions AS (
  SELECT release, count(*) AS revised_cells FROM (
    SELECT release, cases, lag(release) OVER w AS old_release, lag(cases) OVER w AS old_cases
    FROM (SELECT day, region_key, release, max(cases) AS cases FROM cells GROUP BY ALL)
    WINDOW w AS (PARTITION BY day, region_key ORDER BY release)
  ) WHERE old_release IS NOT NULL AND old_cases IS DISTINCT FROM cases
  GROUP BY release
),
files AS (
  SELECT source_file, max(release) AS release, count(*) AS rows,
    count(*) FILTER (WHERE day IS NULL) AS bad_dates, min(day) AS first_day, max(day) AS last_day
  FROM (SELECT DISTINCT source_file, release, raw_date, day FROM cells_all) GROUP BY source_file
),
blanks AS (SELECT source_file, count(*) FILTER (WHERE cases IS NULL) AS blank_cells
           FROM cells_all GROUP BY source_file)""", """
SELECT f.source_file, f.release, f.rows, f.bad_dates, f.first_day, f.last_day,
  CAST(COALESCE(b.blank_cells, 0) AS BIGINT) AS blank_cells,
  CAST(COALESCE(r.revised_cells, 0) AS BIGINT) AS revised_cells
FROM files f LEFT JOIN blanks b USING (source_file) LEFT JOIN revisions r USING (release)""")

CASE_RATE_PER_100K = _with(CASE_CELLS_CTE + "," + POPULATION_CTE + """,
rated AS (
  SELECT m.region_key, m.day, m.cases, p.population,
    CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
         ELSE CAST(m.cases AS DOUBLE) * 100000.0 / CAST(p.population AS DOUBLE) END AS rate
  FROM merged m
  LEFT JOIN (SELECT d.region_key, c.population FROM dim d JOIN popc c USING (region_code)) p USING (region_key)
)""", """
SELECT region_key, day, cases, population, rate,
  avg(rate) OVER (PARTITION BY region_key ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rate_mean_7
FROM rated""")

CASE_TREND_SERIES = _with(TREND_CTE, "SELECT * FROM trend")

CASE_SUMMARY = _with(TREND_CTE, """
SELECT * FROM trend QUALIFY row_number() OVER (PARTITION BY region_key ORDER BY day DESC) = 1""")

PERIOD_SLICE = _with(CASE_CELLS_CTE, """
SELECT region_key, day, cases, row_num FROM (
  SELECT region_key, day, cases,
    CAST(row_number() OVER (PARTITION BY region_key ORDER BY day) - 1 AS INTEGER) AS row_num,
    count(*) OVER (PARTITION BY region_key) AS l
  FROM merged
) WHERE l <= 365
   OR (row_num >= floor((l - 365) * 100 / 100) + 365 - 365 AND row_num < floor((l - 365) * 100 / 100) + 365)""")

CASE_PEAK_DAYS = _with(CASE_CELLS_CTE, """
SELECT region_key, CAST(rnk AS INTEGER) AS rank, day, cases FROM (
  SELECT region_key, day, cases,
    row_number() OVER (PARTITION BY region_key ORDER BY cases DESC, day ASC) AS rnk
  FROM merged WHERE cases IS NOT NULL
) WHERE rnk <= 5""")

NATIONAL_CASE_GAP = _with(CASE_CELLS_CTE, """
SELECT day, all_cases, region_sum, blank_regions, all_cases - region_sum AS gap FROM (
  SELECT day,
    max(cases) FILTER (WHERE region_key = 'ALL') AS all_cases,
    CAST(COALESCE(sum(cases) FILTER (WHERE region_key <> 'ALL'), 0) AS BIGINT) AS region_sum,
    CAST(count(*) FILTER (WHERE region_key <> 'ALL' AND cases IS NULL) AS INTEGER) AS blank_regions
  FROM merged GROUP BY day
)""")

CASE_DAY_LOOKUP = _with(CASE_CELLS_CTE, "SELECT region_key, day, cases FROM merged")

INGEST_CENSUS_SHEET = _with(CENSUS_LONG_CTE, "SELECT * FROM census_long")

PYRAMID_ALL_AREAS = _with(CENSUS_LONG_CTE, """
SELECT area_code, min(level) AS level, min(pref_name) AS pref_name, min(muni_name) AS muni_name,
  band_ord, band,
  CAST(COALESCE(max(people) FILTER (WHERE sex = '男'), 0) AS BIGINT) AS male,
  CAST(COALESCE(max(people) FILTER (WHERE sex = '女'), 0) AS BIGINT) AS female,
  CAST(COALESCE(max(people) FILTER (WHERE sex = '計'), 0) AS BIGINT) AS both_sexes
FROM census_long GROUP BY area_code, CASE WHEN area_code IS NULL THEN row(pref_name, muni_name) END, band_ord, band""")

POPULATION_PYRAMID = _with(REGION_DIMENSION_CTE + "," + CENSUS_LONG_CTE, """
SELECT scope, area_code, band_ord, band,
  max(people) FILTER (WHERE sex = '男') AS male, max(people) FILTER (WHERE sex = '女') AS female
FROM (
  SELECT 'nation' AS scope, * FROM census_long WHERE level = 'nation'
  UNION ALL
  SELECT 'local' AS scope, * FROM census_long
  WHERE muni_name = '-' AND pref_name = (SELECT official_name FROM dim WHERE region_code = 13)
) WHERE sex IN ('男', '女')
GROUP BY scope, area_code, band_ord, band""")

AGE_BAND_SHARES = _with(CENSUS_LONG_CTE, """
SELECT area_code, sex, band_ord, people,
  CASE WHEN sum(people) OVER (PARTITION BY sheet_row) = 0 THEN NULL
       ELSE CAST(people AS DOUBLE) / CAST(sum(people) OVER (PARTITION BY sheet_row) AS DOUBLE) END AS share
FROM census_long""")

CENSUS_CONSISTENCY_CHECK = _with(CENSUS_LONG_CTE + f""",
by_sex AS (
  SELECT area_code, band_ord,
    max(people) FILTER (WHERE sex = '男') AS male, max(people) FILTER (WHERE sex = '女') AS female,
    max(people) FILTER (WHERE sex = '計') AS both_sexes
  FROM census_long GROUP BY area_code, CASE WHEN area_code IS NULL THEN row(pref_name, muni_name) END, band_ord
)""", f"""
SELECT 'row_total' AS "check", area_code, sex, CAST(NULL AS INTEGER) AS band_ord, total AS actual,
  CAST({" + ".join(f"COALESCE({c}, 0)" for c in CENSUS_BANDS)} AS BIGINT) AS expected
FROM census_rows
WHERE total IS DISTINCT FROM CAST({" + ".join(f"COALESCE({c}, 0)" for c in CENSUS_BANDS)} AS BIGINT)
UNION ALL
SELECT 'sex_split', area_code, '計', band_ord, both_sexes, male + female
FROM by_sex WHERE both_sexes IS NOT NULL AND male IS NOT NULL AND female IS NOT NULL
  AND both_sexes <> male + female
UNION ALL
SELECT 'subtotal', s.area_code, s.sex, s.band_ord, s.people, CAST(COALESCE(m.expected, 0) AS BIGINT)
FROM (SELECT * FROM census_long WHERE level = 'prefecture') s
LEFT JOIN (SELECT pref_name, sex, band_ord, sum(people) AS expected FROM census_long
           WHERE level = 'municipality' GROUP BY ALL) m USING (pref_name, sex, band_ord)
WHERE s.people <> COALESCE(m.expected, 0)
UNION ALL
SELECT 'nation', n.area_code, n.sex, n.band_ord, n.people, CAST(COALESCE(r.expected, 0) AS BIGINT)
FROM (SELECT * FROM census_long WHERE level = 'nation') n
LEFT JOIN (SELECT sex, band_ord, sum(people) AS expected FROM census_long
           WHERE level = 'prefecture' GROUP BY ALL) r USING (sex, band_ord)
WHERE n.people <> COALESCE(r.expected, 0)""")

POPULATION_RECONCILIATION = """
SELECT COALESCE(p.name, c.name) AS name, COALESCE(p.sex, c.sex) AS sex, p.persons, c.census_total,
  p.persons - c.census_total AS difference
FROM (SELECT pref_name AS name, sex, max(persons) AS persons FROM population_sheet
      WHERE sex IS NOT NULL GROUP BY ALL) p
FULL OUTER JOIN (SELECT pref_name AS name, sex, max(total) AS census_total FROM census_sheet
                 WHERE sex IS NOT NULL AND muni_name = '-' GROUP BY ALL) c
  ON p.name = c.name AND p.sex = c.sex
"""

MUNICIPALITY_NAME_CLASHES = _with(CENSUS_LONG_CTE, """
SELECT muni_name, CAST(count(DISTINCT pref_name) AS INTEGER) AS regions,
  list_sort(list(DISTINCT area_code) FILTER (WHERE area_code IS NOT NULL)) AS area_codes
FROM census_rows WHERE level = 'municipality'
GROUP BY muni_name HAVING count(DISTINCT pref_name) >= 2""")

UNMATCHED_NAMES = _with(REGION_DIMENSION_CTE, """
SELECT 'population_sheet' AS source, pref_name AS name, count(*) AS rows FROM population_sheet
WHERE sex IS NOT NULL AND pref_name NOT IN (SELECT official_name FROM dim) GROUP BY pref_name
UNION ALL
SELECT 'census_sheet', pref_name, count(*) FROM census_sheet
WHERE sex IS NOT NULL AND pref_name NOT IN (SELECT official_name FROM dim) GROUP BY pref_name
UNION ALL
SELECT 'regions', official_name, 0 FROM dim
WHERE official_name NOT IN (SELECT pref_name FROM population_sheet WHERE sex = '計')""")

RESOLVE_REGION = _with(REGION_DIMENSION_CTE, """
SELECT n.name, d.region_code, d.region_key, d.region_code IS NOT NULL AS matched
FROM (SELECT DISTINCT name FROM (
        SELECT region_name AS name FROM dim UNION ALL SELECT official_name FROM dim
        UNION ALL SELECT pref_name FROM population_sheet WHERE pref_name IS NOT NULL AND sex IS NOT NULL)
      WHERE name IS NOT NULL) n
LEFT JOIN dim d ON d.region_name = n.name""")


COVERAGE_GAP_TO_NATION = _with(SERIES_CTE + """,
nation AS (SELECT day, dose, pct FROM series WHERE region_code = 0),
nation_days AS (
  SELECT a.day, a.dose, a.pct, min(b.day) AS nation_day
  FROM nation a LEFT JOIN nation b ON a.dose = b.dose AND b.pct >= a.pct GROUP BY a.day, a.dose, a.pct
),
levels AS (SELECT DISTINCT dose, pct FROM nation),
region_days AS (
  SELECT s.region_code, l.dose, l.pct, min(s.day) AS region_day
  FROM levels l JOIN series s ON s.dose = l.dose AND s.pct >= l.pct GROUP BY s.region_code, l.dose, l.pct
)""", """
SELECT n.day, CAST(r.code AS INTEGER) AS region_code, n.dose, n.pct AS nation_pct, n.nation_day, d.region_day,
  CAST(d.region_day - n.nation_day AS INTEGER) AS lag_days
FROM nation_days n CROSS JOIN range(1, 48) r(code)
LEFT JOIN region_days d ON d.region_code = r.code AND d.dose = n.dose AND d.pct = n.pct""")

WEEKLY_CASES_AND_COVERAGE = _with(SERIES_CTE + "," + CASE_CELLS_CTE + """,
weeks AS (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week_start FROM merged),
last_days AS (
  SELECT week_start, (SELECT max(day) FROM series WHERE day <= week_start + 6) AS day FROM weeks
),
weekly AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, region_code, CAST(sum(cases) AS BIGINT) AS cases
  FROM merged JOIN dim USING (region_key) GROUP BY ALL
)""", """
SELECT l.week_start, CAST(r.code AS INTEGER) AS region_code, any_value(w.cases) AS cases,
  any_value(CASE WHEN p.population <> 0 THEN w.cases / CAST(p.population AS DOUBLE) * 100000 END) AS cases_per_100k,
  max(s.pct) FILTER (WHERE s.dose = 1) AS pct_1, max(s.pct) FILTER (WHERE s.dose = 2) AS pct_2,
  max(s.pct) FILTER (WHERE s.dose = 3) AS pct_3
FROM last_days l CROSS JOIN range(0, 48) r(code)
LEFT JOIN weekly w ON w.week_start = l.week_start AND w.region_code = r.code
LEFT JOIN popc p ON p.region_code = r.code
LEFT JOIN series s ON s.day = l.day AND s.region_code = r.code
GROUP BY l.week_start, r.code""")

MUNICIPAL_CTE = CENSUS_LONG_CTE + """,
areas AS (
  SELECT area_code, pref_name, muni_name, band_ord, band, people FROM census_long
  WHERE level = 'municipality' AND sex = '計' AND area_code IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY area_code ORDER BY sheet_row) = 1
),
counted AS (
  SELECT date, area_code, status AS dose, age_band, "count" AS n FROM municipal_dose_records
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND status >= 1 AND "count" IS NOT NULL AND area_code IN (SELECT area_code FROM areas)
),
municipal AS (
  SELECT a.area_code, a.pref_name, a.muni_name, d.dose, a.band_ord, CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS doses, a.people
  FROM areas a CROSS JOIN (SELECT DISTINCT dose FROM counted) d
  LEFT JOIN counted c ON c.area_code = a.area_code AND c.dose = d.dose AND c.age_band = a.band
  GROUP BY ALL
  UNION ALL
  SELECT a.area_code, a.pref_name, a.muni_name, c.dose, NULL, CAST(sum(c.n) AS BIGINT), NULL
  FROM counted c JOIN areas a ON a.area_code = c.area_code AND a.band_ord = 0
  WHERE c.age_band IS NULL OR c.age_band NOT IN (SELECT band FROM areas)
  GROUP BY ALL
)"""

MUNICIPAL_COVERAGE = _with(MUNICIPAL_CTE, """
SELECT *, CASE WHEN people <> 0 THEN doses / CAST(people AS DOUBLE) * 100 END AS pct FROM municipal""")

AGE_STANDARDISED_COVERAGE = _with(MUNICIPAL_CTE + """,
given AS (SELECT pref_name, dose, band_ord, sum(doses) AS doses FROM municipal GROUP BY ALL),
bands AS (
  SELECT r.pref_name, d.dose, COALESCE(g.doses, 0) AS doses, r.people, n.people AS nation
  FROM census_long r CROSS JOIN (SELECT DISTINCT dose FROM municipal) d
  LEFT JOIN given g ON g.pref_name = r.pref_name AND g.dose = d.dose AND g.band_ord = r.band_ord
  LEFT JOIN census_long n ON n.level = 'nation' AND n.sex = '計' AND n.band_ord = r.band_ord
  WHERE r.level = 'prefecture' AND r.sex = '計'
)""", """
SELECT pref_name, dose,
  CAST(sum(doses) FILTER (WHERE people <> 0) AS DOUBLE) / sum(people) FILTER (WHERE people <> 0) * 100 AS pct,
  sum(CAST(doses AS DOUBLE) / people * nation) FILTER (WHERE people <> 0)
    / sum(nation) FILTER (WHERE people <> 0) * 100 AS standardised_pct
FROM bands GROUP BY pref_name, dose""")

PRESSURE = " + ".join(f"{weight} * lag(cases, {back}) OVER w" for back, weight in enumerate([0.1, 0.2, 0.25, 0.2, 0.12, 0.08, 0.05], 1))

REPRODUCTION_NUMBER = _with(CASE_CELLS_CTE + f""",
pressed AS (SELECT region_key, day, cases, {PRESSURE} AS pressure FROM merged WINDOW w AS (PARTITION BY region_key ORDER BY day)),
summed AS (
  SELECT region_key, day, cases,
    sum(cases) FILTER (WHERE cases IS NOT NULL AND pressure IS NOT NULL) OVER last_7 AS n,
    sum(pressure) FILTER (WHERE cases IS NOT NULL AND pressure IS NOT NULL) OVER last_7 AS p
  FROM pressed WINDOW last_7 AS (PARTITION BY region_key ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)""", "SELECT region_key, day, cases, CASE WHEN p >= 0.001 THEN n / CAST(p AS DOUBLE) END AS r FROM summed")

CASE_LEAD_LAG = _with(TREND_CTE + """,
means AS (SELECT region_key, day, CAST(mean_7 AS DOUBLE) AS mean FROM trend WHERE region_key <> 'ALL'),
keys AS (SELECT DISTINCT region_key FROM means),
moved AS (SELECT region_key, day + CAST(lag AS INTEGER) AS day, lag, mean FROM means, range(-28, 29) AS lags(lag) WHERE mean IS NOT NULL),
compared AS (
  SELECT a.region_key, b.region_key AS other_key, a.lag, count(*) AS days,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS r
  FROM moved a JOIN means b ON a.day = b.day AND a.region_key < b.region_key AND b.mean IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT * FROM (SELECT *, max(r) OVER (PARTITION BY region_key, other_key) AS highest FROM compared WHERE r IS NOT NULL)
  WHERE r >= highest - 1e-9
  QUALIFY row_number() OVER (PARTITION BY region_key, other_key ORDER BY abs(lag), lag DESC) = 1
)""", """
SELECT k.region_key, o.region_key AS other_key, CAST(lag AS INTEGER) AS lag_days, r AS correlation, days
FROM keys k JOIN keys o ON k.region_key < o.region_key
LEFT JOIN best b ON b.region_key = k.region_key AND b.other_key = o.region_key""")

NOWCAST_DAILY_DOSES = _with(CHECKED_LINES_CTE + """,
today AS (SELECT max(day) + 1 AS as_of FROM facts),
arrivals AS (
  SELECT day, region_code, dose, n, as_of - day AS open, greatest(CAST(loaded_at AS DATE) - day, 0) AS age,
    CAST(loaded_at AS DATE) <= as_of AS known
  FROM facts, today
),
ages AS (SELECT open, age, sum(n) AS n FROM arrivals WHERE known GROUP BY ALL),
growth AS (
  SELECT a, sum(n) FILTER (WHERE age <= a) AS total, sum(n) FILTER (WHERE age < a) AS before
  FROM range(1, (SELECT max(open) + 1 FROM ages)) AS r(a) JOIN ages ON open >= a GROUP BY a
),
factors AS (
  SELECT open, product(CASE WHEN total > 0 AND before > 0 THEN CAST(total AS DOUBLE) / before ELSE 1 END) AS factor
  FROM (SELECT DISTINCT open FROM arrivals) JOIN growth ON a > open GROUP BY open
),
figures AS (SELECT * FROM arrivals UNION ALL SELECT * REPLACE (0 AS region_code) FROM arrivals)""", """
SELECT day, region_code, dose, CAST(COALESCE(sum(n) FILTER (WHERE known), 0) AS BIGINT) AS reported,
  COALESCE(sum(n) FILTER (WHERE known), 0) * COALESCE(any_value(factor), 1.0) AS estimate, CAST(sum(n) AS BIGINT) AS final
FROM figures LEFT JOIN factors USING (open) GROUP BY day, region_code, dose""")

DOSE_DEMAND_PLAN = _with(CENSUS_LONG_CTE + """,
areas AS (
  SELECT DISTINCT area_code, pref_name, muni_name FROM census_long
  WHERE level = 'municipality' AND sex = '計' AND area_code IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY area_code ORDER BY sheet_row) = 1
),
given AS (
  SELECT area_code, status AS dose, CAST(date AS DATE) AS day, "count" AS n FROM municipal_dose_records
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND status >= 1 AND "count" IS NOT NULL AND area_code IN (SELECT area_code FROM areas)
),
today AS (SELECT max(day) AS as_of FROM given),
due AS (SELECT area_code, dose + 1 AS dose, day + CASE dose WHEN 1 THEN 21 ELSE 90 END AS due_on, n FROM given),
weeks AS (
  SELECT a.*, d.dose, CAST(week AS INTEGER) AS week, as_of, CAST(as_of + CAST(7 * week - 6 AS INTEGER) AS DATE) AS first_day
  FROM areas a, (SELECT DISTINCT dose FROM given WHERE dose > 1) d, range(0, 14) AS w(week), today
),
summed AS (
  SELECT w.area_code, w.dose, w.week, sum(n) AS n FROM weeks w JOIN due USING (area_code, dose)
  WHERE CASE WHEN week = 0 THEN due_on <= as_of ELSE due_on BETWEEN first_day AND first_day + 6 END GROUP BY ALL
),
had AS (SELECT area_code, dose, sum(n) AS n FROM given GROUP BY ALL)""", """
SELECT w.area_code, w.pref_name, w.muni_name, w.dose, w.week, CASE WHEN w.week > 0 THEN w.first_day END AS first_day,
  CAST(CASE WHEN w.week = 0 THEN greatest(COALESCE(s.n, 0) - COALESCE(h.n, 0), 0) ELSE COALESCE(s.n, 0) END AS BIGINT) AS due
FROM weeks w LEFT JOIN summed s USING (area_code, dose, week) LEFT JOIN had h ON h.area_code = w.area_code AND h.dose = w.dose""")


def _unusual_days(cte: str, series: str, keys: str, value: str) -> str:
    return _with(cte + f""",
judged AS (
  SELECT {keys}, day, {value}, median({value}) OVER w AS expected, count({value}) OVER w AS known FROM {series}
  WINDOW w AS (PARTITION BY {keys}, dayofweek(day) ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING)
),
scored AS (
  SELECT *, ({value} - expected) / greatest(1.2533::DOUBLE * avg(abs({value} - expected)) OVER (
    PARTITION BY {keys} ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING), sqrt(greatest(expected, 1))) AS score
  FROM judged
)""", f"""
SELECT {keys}, day, {value}, expected, score,
  CASE WHEN {value} = 0 THEN 'missing' WHEN {value} < expected THEN 'low' ELSE 'high' END AS kind
FROM scored WHERE abs(score) >= 5 AND known >= 5""")


UNUSUAL_DOSE_DAYS = _unusual_days(SERIES_CTE, "series", "region_code, dose", "n")

UNUSUAL_CASE_DAYS = _unusual_days(CASE_CELLS_CTE, "merged", "region_key", "cases")

UP_TO_DATE_COVERAGE = _with(SERIES_CTE + """,
old AS (
  SELECT s.day, s.region_code, s.dose, s.cum_n, o.cum_n AS long_ago
  FROM series s ASOF LEFT JOIN series o
    ON s.region_code = o.region_code AND s.dose = o.dose AND s.day - 180 >= o.day
),
people AS (
  SELECT o.day, o.region_code, CAST(COALESCE(sum(o.cum_n) FILTER (o.dose = 1), 0) AS BIGINT) AS vaccinated,
    CAST(sum(greatest(COALESCE(o.long_ago, 0) - COALESCE(n.cum_n, 0), 0)) AS BIGINT) AS lapsed
  FROM old o LEFT JOIN series n ON n.day = o.day AND n.region_code = o.region_code AND n.dose = o.dose + 1
  GROUP BY o.day, o.region_code
)""", """
SELECT day, region_code, vaccinated, lapsed, greatest(vaccinated - lapsed, 0) AS up_to_date,
  CASE WHEN population <> 0 THEN greatest(vaccinated - lapsed, 0) / CAST(population AS DOUBLE) * 100 END AS pct
FROM people LEFT JOIN popc USING (region_code)""")

DOSE_SOURCE_COMPARISON = _with(DAILY_CTE + "," + MUNICIPAL_CTE + """,
regional AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, region_code, dose, CAST(sum(n) AS BIGINT) AS regional FROM daily GROUP BY ALL
),
by_area AS (
  SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, CAST(area_code[1:2] AS INTEGER) AS region_code,
    dose, CAST(sum(n) AS BIGINT) AS municipal
  FROM counted GROUP BY ALL
)""", """
SELECT month, region_code, dose, regional, municipal, municipal - regional AS difference,
  CASE WHEN regional <> 0 THEN municipal / CAST(regional AS DOUBLE) * 100 END AS municipal_pct
FROM regional FULL JOIN by_area USING (month, region_code, dose)""")

STATEMENTS = {
    "unusual_dose_days": UNUSUAL_DOSE_DAYS,
    "unusual_case_days": UNUSUAL_CASE_DAYS,
    "up_to_date_coverage": UP_TO_DATE_COVERAGE,
    "dose_source_comparison": DOSE_SOURCE_COMPARISON,
    "reproduction_number": REPRODUCTION_NUMBER,
    "case_lead_lag": CASE_LEAD_LAG,
    "nowcast_daily_doses": NOWCAST_DAILY_DOSES,
    "dose_demand_plan": DOSE_DEMAND_PLAN,
    "coverage_gap_to_nation": COVERAGE_GAP_TO_NATION,
    "weekly_cases_and_coverage": WEEKLY_CASES_AND_COVERAGE,
    "municipal_coverage": MUNICIPAL_COVERAGE,
    "age_standardised_coverage": AGE_STANDARDISED_COVERAGE,
    "coverage_by_age_group": COVERAGE_BY_AGE_GROUP,
    "dose_mix_by_sex": DOSE_MIX_BY_SEX,
    "region_dose_lag": REGION_DOSE_LAG,
    "load_region_dimension": LOAD_REGION_DIMENSION,
    "ingest_population_sheet": INGEST_POPULATION_SHEET,
    "ingest_dose_records": INGEST_DOSE_RECORDS,
    "quarantine_dose_records": QUARANTINE_DOSE_RECORDS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "dose_file_audit": DOSE_FILE_AUDIT,
    "late_arrivals": LATE_ARRIVALS,
    "redelivered_records": REDELIVERED_RECORDS,
    "resume_dose_ingest": RESUME_DOSE_INGEST,
    "dose_count": DOSE_COUNT,
    "date_bounds": DATE_BOUNDS,
    "date_axis": DATE_AXIS,
    "coverage_series": COVERAGE_SERIES,
    "coverage_ranking": COVERAGE_RANKING,
    "coverage_table_text": COVERAGE_TABLE_TEXT,
    "region_series": REGION_SERIES,
    "daily_dose_matrix": DAILY_DOSE_MATRIX,
    "coverage_rank_history": COVERAGE_RANK_HISTORY,
    "coverage_milestones": COVERAGE_MILESTONES,
    "dose_week_change": DOSE_WEEK_CHANGE,
    "missing_region_days": MISSING_REGION_DAYS,
    "dose_day_lookup": DOSE_DAY_LOOKUP,
    "update_coverage_series": UPDATE_COVERAGE_SERIES,
    "ingest_case_releases": INGEST_CASE_RELEASES,
    "case_table_as_of_release": CASE_TABLE_AS_OF_RELEASE,
    "case_revisions": CASE_REVISIONS,
    "case_release_audit": CASE_RELEASE_AUDIT,
    "case_summary": CASE_SUMMARY,
    "case_rate_per_100k": CASE_RATE_PER_100K,
    "case_trend_series": CASE_TREND_SERIES,
    "period_slice": PERIOD_SLICE,
    "case_peak_days": CASE_PEAK_DAYS,
    "national_case_gap": NATIONAL_CASE_GAP,
    "case_day_lookup": CASE_DAY_LOOKUP,
    "ingest_census_sheet": INGEST_CENSUS_SHEET,
    "population_pyramid": POPULATION_PYRAMID,
    "pyramid_all_areas": PYRAMID_ALL_AREAS,
    "age_band_shares": AGE_BAND_SHARES,
    "census_consistency_check": CENSUS_CONSISTENCY_CHECK,
    "population_reconciliation": POPULATION_RECONCILIATION,
    "municipality_name_clashes": MUNICIPALITY_NAME_CLASHES,
    "unmatched_names": UNMATCHED_NAMES,
    "resolve_region": RESOLVE_REGION,
    # end-to-end jobs return the report they refresh
    "refresh_vaccination_views": COVERAGE_RANKING,
    "refresh_case_views": CASE_SUMMARY,
    "refresh_census_views": PYRAMID_ALL_AREAS,
}


def all_statements() -> dict[str, str]:
    return dict(STATEMENTS)
