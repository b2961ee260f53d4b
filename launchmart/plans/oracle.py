"""DuckDB statements of what the exactly-defined jobs return.

They are independent, plain-SQL restatements of each job over the stored
tables registered as views under their own names (``bronze_launches``,
``vehicle_seed``, ...). Tests run them in DuckDB and compare with the Spark
jobs. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

ISO_UTC = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)"
INT_TEXT = r"-?\d+(\.0+)?"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{ISO_UTC}') THEN (TRY_CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"


def _int(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{INT_TEXT}') THEN TRY_CAST(regexp_replace({c}, '\\.0+$', '') AS {t}) END"


SILVER_TYPED = {
    "net": _ts("net"),
    "last_updated": _ts("last_updated"),
    "status_id": _int("status_id", "INTEGER"),
    "provider_id": _int("provider_id", "BIGINT"),
    "mission_id": _int("mission_id", "BIGINT"),
    "orbit_id": _int("orbit_id", "BIGINT"),
    "pad_id": _int("pad_id", "BIGINT"),
    "ingest_date": "CASE WHEN regexp_full_match(ingest_date, '\\d{8}') THEN CAST(try_strptime(ingest_date, '%Y%m%d') AS DATE) END",
}

COLUMNS = (
    "launch_id name slug net net_precision_name last_updated status_id status_name provider_id provider_name "
    "config_id config_name mission_id mission_name orbit_id orbit_name pad_id pad_name source_file ingest_date"
).split()

_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in COLUMNS if c not in ("launch_id", "last_updated", "ingest_date", "source_file"))

# One row per launch id: newest version as text, then lineage, then the rest.
CURRENT_CTE = f"""current_launches AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY launch_id ORDER BY last_updated DESC NULLS LAST,
      ingest_date ASC NULLS FIRST, source_file ASC NULLS FIRST, {_TIE}) AS _rn
    FROM bronze_launches WHERE launch_id IS NOT NULL) WHERE _rn = 1)"""

_typed_cols = ",\n    ".join(f"{SILVER_TYPED[c]} AS {c}" if c in SILVER_TYPED else c for c in COLUMNS)
_failed = ", ".join(f"CASE WHEN r.{c} IS NOT NULL AND t.{c} IS NULL THEN '{c}' END" for c in SILVER_TYPED)

SILVER_CTE = f"""{CURRENT_CTE},
typed AS (SELECT
    {_typed_cols}
  FROM current_launches),
silver_launches AS (
  SELECT t.*,
    CASE WHEN t.status_id IN (3, 9) THEN 'success' WHEN t.status_id = 4 THEN 'failure'
         WHEN t.status_id = 7 THEN 'partial_failure' WHEN t.status_id IN (1, 2, 5, 6, 8) THEN 'censored'
         ELSE 'invalid' END AS outcome,
    coalesce(t.status_id IN (3, 9, 4, 7), false) AS is_outcome_known,
    list_filter([{_failed}], lambda x: x IS NOT NULL) AS failed_casts
  FROM typed t JOIN current_launches r USING (launch_id))"""

SCOPED_CTE = f"""{SILVER_CTE},
seed_class AS (
  SELECT config_id, CASE WHEN min(lower(trim(vehicle_class))) = max(lower(trim(vehicle_class)))
    THEN min(lower(trim(vehicle_class))) ELSE 'unclassified' END AS vehicle_class
  FROM vehicle_seed GROUP BY config_id),
scoped0 AS (
  SELECT s.*, coalesce(c.vehicle_class, 'unclassified') AS vehicle_class
  FROM silver_launches s LEFT JOIN seed_class c USING (config_id)),
scoped AS (
  SELECT *, (vehicle_class = 'orbital' AND coalesce(trim(orbit_name) <> 'Suborbital', true)) AS in_scope,
    CASE WHEN vehicle_class = 'orbital' AND coalesce(trim(orbit_name) <> 'Suborbital', true) THEN 'orbital'
         WHEN vehicle_class = 'orbital' THEN 'suborbital_override' ELSE vehicle_class END AS scope_reason
  FROM scoped0)"""

FLIGHTS_CTE = f"""{SCOPED_CTE},
base AS (SELECT launch_id, config_id, net, outcome, is_outcome_known AND net IS NOT NULL AS is_flight
  FROM scoped WHERE in_scope AND config_id IS NOT NULL),
numbered AS (
  SELECT launch_id, config_id, net, outcome,
    CAST(row_number() OVER (PARTITION BY config_id ORDER BY net, launch_id) AS INTEGER) AS flight_number
  FROM base WHERE is_flight),
flights AS (
  SELECT launch_id, config_id, net, outcome, flight_number,
    (epoch_us(net) - epoch_us(lag(net) OVER (PARTITION BY config_id ORDER BY flight_number))) / 86400e6 AS days_since_previous,
    (epoch_us(net) - epoch_us(first_value(net) OVER (PARTITION BY config_id ORDER BY flight_number))) / 86400e6 AS days_since_first
  FROM numbered
  UNION ALL
  SELECT launch_id, config_id, net, outcome, NULL, NULL, NULL FROM base WHERE NOT is_flight)"""

CONFIG_DIM_CTE = """config_dimension AS (
  SELECT CAST(id AS BIGINT) AS id, CAST(id AS VARCHAR) AS config_id, name, full_name, variant, active, is_placeholder,
    reusable, leo_capacity, gto_capacity, launch_mass, apogee,
    CASE WHEN regexp_full_match(maiden_flight, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(maiden_flight, '%Y-%m-%d') AS DATE) END AS maiden_flight,
    total_launch_count, successful_launches, failed_launches
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC) AS _rn FROM launcher_configs) WHERE _rn = 1)"""


def _wilson(s: str, n: str, sign: str) -> str:
    p = f"({s}::DOUBLE / {n})"
    return (
        f"CASE WHEN {n} > 0 THEN ({p} + 3.8416 / (2 * {n}) {sign} 1.96 * sqrt({p} * (1 - {p}) / {n} + 3.8416 / (4.0 * {n} * {n})))"
        f" / (1 + 3.8416 / {n}) END"
    )


def _reliability(keys: list[str], source: str = "scoped", keep_nulls: bool = False) -> str:
    by = ", ".join(keys)
    present = "true" if keep_nulls else " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""WITH {SCOPED_CTE},
c AS (SELECT {by}, count(*) FILTER (WHERE outcome = 'success') AS successes,
        count(*) FILTER (WHERE outcome = 'failure') AS failures,
        count(*) FILTER (WHERE outcome = 'partial_failure') AS partial_failures,
        count(*) FILTER (WHERE outcome = 'censored') AS censored
      FROM {source} WHERE in_scope AND {present} GROUP BY {by}),
n AS (SELECT *, successes + failures + partial_failures AS n FROM c)
SELECT {by}, successes, failures, partial_failures, censored, n,
  CASE WHEN n > 0 THEN successes::DOUBLE / n END AS success_rate,
  CASE WHEN n > 0 THEN failures::DOUBLE / n END AS failure_rate,
  CASE WHEN n > 0 THEN partial_failures::DOUBLE / n END AS partial_rate,
  {_wilson('successes', 'n', '-')} AS wilson_low,
  {_wilson('successes', 'n', '+')} AS wilson_high
FROM n"""


CURRENT_LAUNCHES_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current_launches"

SILVER_LAUNCHES_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver_launches"

SCOPED_LAUNCHES_SQL = f"""WITH {SCOPED_CTE}
SELECT launch_id, config_id, net, net_precision_name, provider_id, orbit_name, outcome, is_outcome_known,
  vehicle_class, in_scope, scope_reason FROM scoped"""

VEHICLE_RELIABILITY_SQL = _reliability(["config_id"])
PROVIDER_RELIABILITY_SQL = _reliability(["provider_id"])

VEHICLE_FLIGHT_NUMBERS_SQL = f"WITH {FLIGHTS_CTE} SELECT * FROM flights"

MATURATION_CURVE_SQL = f"""WITH {FLIGHTS_CTE},
cum AS (SELECT config_id, flight_number, days_since_first,
   sum(CASE WHEN outcome = 'success' THEN 1 ELSE 0 END) OVER w AS successes,
   sum(CASE WHEN outcome = 'failure' THEN 1 ELSE 0 END) OVER w AS failures,
   sum(CASE WHEN outcome = 'partial_failure' THEN 1 ELSE 0 END) OVER w AS partial_failures
 FROM flights WHERE flight_number IS NOT NULL
 WINDOW w AS (PARTITION BY config_id ORDER BY flight_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT config_id, flight_number, CAST(successes AS BIGINT) AS successes, CAST(failures AS BIGINT) AS failures,
  CAST(partial_failures AS BIGINT) AS partial_failures, CAST(flight_number AS BIGINT) AS n,
  successes::DOUBLE / flight_number AS success_rate,
  {_wilson('successes', 'flight_number', '-')} AS wilson_low,
  {_wilson('successes', 'flight_number', '+')} AS wilson_high,
  CASE WHEN flight_number > 1 THEN days_since_first / (flight_number - 1) END AS mean_days_between
FROM cum"""

RELIABILITY_BY_FLIGHT_SQL = f"""WITH {FLIGHTS_CTE},
c AS (SELECT flight_number, count(*) AS vehicles,
   count(*) FILTER (WHERE outcome = 'success') AS successes,
   count(*) FILTER (WHERE outcome = 'failure') AS failures,
   count(*) FILTER (WHERE outcome = 'partial_failure') AS partial_failures
 FROM flights WHERE flight_number IS NOT NULL GROUP BY flight_number),
n AS (SELECT *, successes + failures + partial_failures AS n FROM c)
SELECT flight_number, vehicles, successes, failures, partial_failures, n,
  CASE WHEN n > 0 THEN successes::DOUBLE / n END AS success_rate,
  {_wilson('successes', 'n', '-')} AS wilson_low, {_wilson('successes', 'n', '+')} AS wilson_high
FROM n"""

VEHICLE_CADENCE_RAMP_SQL = f"""WITH {FLIGHTS_CTE}
SELECT config_id, min(net) AS first_flight,
  count(*) FILTER (WHERE days_since_first < 365.25) AS year1,
  count(*) FILTER (WHERE days_since_first >= 365.25 AND days_since_first < 730.5) AS year2,
  count(*) FILTER (WHERE days_since_first >= 730.5 AND days_since_first < 1095.75) AS year3,
  count(*) AS total
FROM flights WHERE flight_number IS NOT NULL GROUP BY config_id"""

VEHICLE_CLASS_SUMMARY_SQL = f"""WITH {SCOPED_CTE}
SELECT vehicle_class, count(DISTINCT config_id) AS configs, count(*) AS launches,
  count(*) FILTER (WHERE in_scope) AS in_scope
FROM scoped GROUP BY vehicle_class"""

MISSING_ORBIT_RATE_BY_DECADE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade, count(*) AS launches,
  count(*) FILTER (WHERE orbit_name IS NULL) AS missing_orbit,
  count(*) FILTER (WHERE orbit_name = 'Unknown') AS unknown_orbit,
  (count(*) FILTER (WHERE orbit_name IS NULL))::DOUBLE / count(*) AS missing_rate
FROM silver_launches WHERE net IS NOT NULL GROUP BY 1"""

MISSING_ORBIT_RATE_BY_PROVIDER_DECADE_SQL = f"""WITH {SILVER_CTE}
SELECT provider_id, CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade, count(*) AS launches,
  count(*) FILTER (WHERE orbit_name IS NULL) AS missing_orbit,
  count(*) FILTER (WHERE orbit_name = 'Unknown') AS unknown_orbit,
  (count(*) FILTER (WHERE orbit_name IS NULL))::DOUBLE / count(*) AS missing_rate
FROM silver_launches WHERE net IS NOT NULL AND provider_id IS NOT NULL GROUP BY 1, 2"""

COARSE_DATE_SHARE_BY_DECADE_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade, net_precision_name, count(*) AS launches
      FROM silver_launches WHERE net IS NOT NULL GROUP BY 1, 2)
SELECT decade, net_precision_name, launches, launches::DOUBLE / sum(launches) OVER (PARTITION BY decade) AS share FROM c"""

IN_SCOPE_ORBIT_BREAKDOWN_SQL = f"""WITH {SCOPED_CTE},
s AS (SELECT * FROM scoped WHERE in_scope),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE orbit_name IS NOT NULL AND orbit_name <> 'Unknown') AS covered FROM s)
SELECT orbit_name, count(*) AS launches, count(*)::DOUBLE / any_value(t.total) AS share,
  any_value(t.covered)::DOUBLE / any_value(t.total) AS coverage
FROM s, t GROUP BY orbit_name"""

_FLIGHT_FILTER = "in_scope AND is_outcome_known AND net IS NOT NULL"

ORBIT_BREAKDOWN_BY_YEAR_SQL = f"""WITH {SCOPED_CTE},
c AS (SELECT CAST(year(net) AS INTEGER) AS year, orbit_name, count(*) AS launches FROM scoped WHERE {_FLIGHT_FILTER} GROUP BY 1, 2)
SELECT year, orbit_name, launches, launches::DOUBLE / sum(launches) OVER (PARTITION BY year) AS share,
  (sum(CASE WHEN orbit_name IS NOT NULL AND orbit_name <> 'Unknown' THEN launches ELSE 0 END) OVER (PARTITION BY year))::DOUBLE
    / sum(launches) OVER (PARTITION BY year) AS coverage
FROM c"""

ORBIT_FILTER_BIAS_SQL = f"""WITH {SCOPED_CTE}
SELECT provider_id, CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade, count(*) AS in_scope,
  count(*) FILTER (WHERE orbit_name IS NULL) AS lost,
  (count(*) FILTER (WHERE orbit_name IS NULL))::DOUBLE / count(*) AS lost_share
FROM scoped WHERE in_scope AND net IS NOT NULL AND provider_id IS NOT NULL GROUP BY 1, 2"""

SEED_ORBIT_EVIDENCE_SQL = f"""WITH {SCOPED_CTE},
c AS (SELECT config_id, any_value(vehicle_class) AS vehicle_class, count(*) AS launches,
   count(*) FILTER (WHERE trim(orbit_name) = 'Suborbital') AS suborbital_orbit,
   count(*) FILTER (WHERE orbit_name IS NOT NULL AND trim(orbit_name) <> 'Suborbital' AND orbit_name <> 'Unknown') AS other_orbit,
   count(*) FILTER (WHERE orbit_name IS NULL OR orbit_name = 'Unknown') AS no_orbit
 FROM scoped WHERE config_id IS NOT NULL GROUP BY config_id)
SELECT *, (vehicle_class = 'orbital' AND suborbital_orbit > 0) OR (vehicle_class = 'suborbital' AND other_orbit > 0) AS conflict FROM c"""

_PRECISION_RANK = (
    "CASE net_precision_name WHEN 'Second' THEN 0 WHEN 'Minute' THEN 1 WHEN 'Hour' THEN 2 WHEN 'Day' THEN 3 "
    "WHEN 'Month' THEN 4 WHEN 'Year' THEN 5 ELSE 6 END"
)

LAUNCH_CADENCE_MONTHLY_SQL = f"""WITH {SCOPED_CTE},
k AS (SELECT CAST(date_trunc('month', net) AS DATE) AS month FROM scoped WHERE {_FLIGHT_FILTER} AND {_PRECISION_RANK} <= 4),
c AS (SELECT month, count(*) AS launches FROM k GROUP BY month),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
SELECT spine.month, coalesce(c.launches, 0) AS launches FROM spine LEFT JOIN c USING (month)"""

LAUNCH_CADENCE_YEARLY_BY_PROVIDER_SQL = f"""WITH {SCOPED_CTE},
c AS (SELECT provider_id, CAST(year(net) AS INTEGER) AS year, count(*) AS launches
      FROM scoped WHERE {_FLIGHT_FILTER} AND provider_id IS NOT NULL GROUP BY 1, 2),
years AS (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM c),
providers AS (SELECT DISTINCT provider_id FROM c)
SELECT p.provider_id, y.year, coalesce(c.launches, 0) AS launches
FROM providers p CROSS JOIN years y LEFT JOIN c ON c.provider_id = p.provider_id AND c.year = y.year"""

PROVIDER_MARKET_SHARE_YEARLY_SQL = f"""WITH {SCOPED_CTE},
c AS (SELECT CAST(year(net) AS INTEGER) AS year, provider_id, count(*) AS launches
      FROM scoped WHERE {_FLIGHT_FILTER} AND provider_id IS NOT NULL GROUP BY 1, 2)
SELECT year, provider_id, launches, launches::DOUBLE / sum(launches) OVER (PARTITION BY year) AS share,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY launches DESC) AS INTEGER) AS rank
FROM c"""

RUNNER_UP_THRESHOLDS_SQL = f"""WITH m AS ({PROVIDER_MARKET_SHARE_YEARLY_SQL})
SELECT year, count(*) AS providers, CAST(sum(launches) AS BIGINT) AS total,
  max(launches) FILTER (WHERE rank = 1) AS first_launches,
  max(launches) FILTER (WHERE rank = 2) AS second_launches,
  max(launches) FILTER (WHERE rank = 3) AS third_launches
FROM m GROUP BY year"""

CONFIG_DIMENSION_SQL = f"WITH {CONFIG_DIM_CTE} SELECT * FROM config_dimension"

CONFIG_DISPLAY_NAMES_SQL = f"""WITH {CONFIG_DIM_CTE}
SELECT id, name, regexp_replace(regexp_replace(lower(name), '^\\s+|\\s+$', '', 'g'), '[ \\-]+', ' ', 'g') AS normalized_name
FROM config_dimension"""

DUPLICATE_CONFIG_NAMES_SQL = f"""WITH n AS ({CONFIG_DISPLAY_NAMES_SQL})
SELECT normalized_name, list_sort(list_distinct(list(id))) AS ids, CAST(count(DISTINCT id) AS INTEGER) AS n_ids,
  list_sort(list_distinct(list(name))) AS names
FROM n WHERE normalized_name IS NOT NULL GROUP BY normalized_name HAVING count(DISTINCT id) >= 2"""

CONFIG_FAMILY_BRIDGE_SQL = """WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC) AS _rn FROM launcher_configs) WHERE _rn = 1),
f AS (SELECT id AS config_id, unnest(families) AS f FROM l)
SELECT config_id, f.id AS family_id, min(f.name) AS family_name FROM f WHERE f.id IS NOT NULL GROUP BY 1, 2"""

CONFIG_CAPACITY_PROFILE_SQL = f"""WITH {CONFIG_DIM_CTE}
SELECT count(*) AS configs, count(*) FILTER (WHERE leo_capacity IS NULL) AS null_capacity,
  count(*) FILTER (WHERE leo_capacity = 0) AS zero_capacity, count(*) FILTER (WHERE leo_capacity > 0) AS positive_capacity,
  count(*) FILTER (WHERE apogee > 0) AS positive_apogee, count(*) FILTER (WHERE is_placeholder) AS placeholders
FROM config_dimension"""

FIRST_NULL_CAPACITY_CONFIGS_SQL = f"""WITH {CONFIG_DIM_CTE}
SELECT id, name, gto_capacity, apogee FROM config_dimension WHERE leo_capacity IS NULL ORDER BY id LIMIT 30"""

ZERO_CAPACITY_CONFIGS_SQL = f"""WITH {CONFIG_DIM_CTE}
SELECT id, name, leo_capacity, apogee FROM config_dimension WHERE leo_capacity = 0"""

FLOWN_CONFIGS_WITHOUT_CAPACITY_SQL = f"""WITH {CURRENT_CTE}, {CONFIG_DIM_CTE},
flown AS (SELECT DISTINCT config_id FROM current_launches WHERE config_id IS NOT NULL)
SELECT count(*) FILTER (WHERE d.config_id IS NOT NULL AND d.leo_capacity IS NULL) AS n_configs,
  count(*) FILTER (WHERE d.config_id IS NULL) AS missing_configs
FROM flown f LEFT JOIN config_dimension d USING (config_id)"""

CONFIG_TALLY_DISCREPANCY_SQL = f"""WITH {SILVER_CTE}, {CONFIG_DIM_CTE},
c AS (SELECT config_id, count(*) AS counted, count(*) FILTER (WHERE outcome = 'success') AS counted_successes,
        count(*) FILTER (WHERE outcome = 'failure') AS counted_failures
      FROM silver_launches WHERE config_id IS NOT NULL GROUP BY config_id),
j AS (SELECT d.id, d.total_launch_count AS listed_total, coalesce(c.counted, 0) AS counted,
        d.successful_launches AS listed_successes, coalesce(c.counted_successes, 0) AS counted_successes,
        d.failed_launches AS listed_failures, coalesce(c.counted_failures, 0) AS counted_failures
      FROM config_dimension d LEFT JOIN c USING (config_id))
SELECT * FROM j WHERE listed_total IS DISTINCT FROM counted OR listed_successes IS DISTINCT FROM counted_successes
  OR listed_failures IS DISTINCT FROM counted_failures"""

LAUNCHES_WITH_CONFIG_DETAILS_SQL = f"""WITH {CURRENT_CTE}, {CONFIG_DIM_CTE}
SELECT c.launch_id, c.config_id, c.config_name, d.leo_capacity, d.apogee, d.is_placeholder
FROM current_launches c LEFT JOIN config_dimension d USING (config_id)"""

LAUNCHES_PER_CONFIG_SQL = f"""WITH {CURRENT_CTE}
SELECT config_id, config_name, count(*) AS launches FROM current_launches
WHERE config_id IS NOT NULL AND config_name IS NOT NULL GROUP BY 1, 2"""

SEED_WORKSHEET_SQL = f"""WITH {CURRENT_CTE}, {CONFIG_DIM_CTE},
p AS (SELECT config_id, config_name, count(*) AS launch_count FROM current_launches
      WHERE config_id IS NOT NULL AND config_name IS NOT NULL GROUP BY 1, 2)
SELECT p.config_id, p.config_name, p.launch_count, d.leo_capacity, d.apogee, d.is_placeholder,
  '' AS vehicle_class, '' AS notes
FROM p LEFT JOIN config_dimension d USING (config_id)
ORDER BY launch_count DESC, config_id, config_name"""

TOP_CONFIGS_SQL = f"""WITH p AS ({LAUNCHES_PER_CONFIG_SQL})
SELECT CAST(row_number() OVER (ORDER BY launches DESC, config_id, config_name) AS INTEGER) AS rank, config_id, config_name, launches
FROM p ORDER BY launches DESC, config_id, config_name LIMIT 15"""

SEED_COVERAGE_GAPS_SQL = f"""WITH {CURRENT_CTE},
f AS (SELECT config_id, count(*) AS launches FROM current_launches WHERE config_id IS NOT NULL GROUP BY config_id),
s AS (SELECT config_id, count(*) AS seed_rows, list_sort(list_distinct(list(lower(trim(vehicle_class))))) AS classes
      FROM vehicle_seed GROUP BY config_id)
SELECT f.config_id, f.launches, CAST(coalesce(s.seed_rows, 0) AS INTEGER) AS seed_rows,
  coalesce(s.classes, CAST([] AS VARCHAR[])) AS classes
FROM f LEFT JOIN s USING (config_id) WHERE coalesce(s.seed_rows, 0) <> 1"""

_LATEST = "arg_min_null({v}, (coalesce(-epoch_us(last_updated), 9223372036854775807), launch_id))"

GOLD_DIM_PROVIDER_SQL = f"""WITH {SILVER_CTE}
SELECT provider_id, {_LATEST.format(v='provider_name')} AS provider_name, count(*) AS launches,
  min(net) AS first_net, max(net) AS last_net
FROM silver_launches WHERE provider_id IS NOT NULL GROUP BY provider_id"""

GOLD_DIM_PAD_SQL = f"""WITH {SILVER_CTE}
SELECT pad_id, {_LATEST.format(v='pad_name')} AS pad_name, count(*) AS launches
FROM silver_launches WHERE pad_id IS NOT NULL GROUP BY pad_id"""

GOLD_DIM_ORBIT_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT orbit_id, count(*) AS launches FROM silver_launches WHERE orbit_id IS NOT NULL GROUP BY orbit_id)
SELECT CAST(o.id AS INTEGER) AS id, o.name, o.abbrev, coalesce(c.launches, 0) AS launches
FROM launch_orbits o LEFT JOIN c ON c.orbit_id = o.id"""

GOLD_DIM_STATUS_SQL = """SELECT CAST(id AS INTEGER) AS id, name, abbrev, description,
  CASE WHEN id IN (3, 9) THEN 'success' WHEN id = 4 THEN 'failure' WHEN id = 7 THEN 'partial_failure'
       WHEN id IN (1, 2, 5, 6, 8) THEN 'censored' ELSE 'invalid' END AS outcome,
  coalesce(id IN (3, 9, 4, 7), false) AS is_outcome_known
FROM launch_statuses"""

GOLD_DIM_DATE_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT CAST(net AS DATE) AS date, count(*) AS launches FROM silver_launches WHERE net IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c)
SELECT s.date, CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
  CAST(month(s.date) AS INTEGER) AS month, CAST(day(s.date) AS INTEGER) AS day_of_month,
  CAST(isodow(s.date) AS INTEGER) AS day_of_week, CAST(floor(year(s.date) / 10) * 10 AS INTEGER) AS decade,
  coalesce(c.launches, 0) AS launches
FROM spine s LEFT JOIN c USING (date)"""

GOLD_FCT_LAUNCHES_SQL = f"""WITH {SCOPED_CTE}
SELECT launch_id, net, CAST(net AS DATE) AS net_date, net_precision_name, config_id, provider_id, pad_id, orbit_id,
  status_id, outcome, is_outcome_known, vehicle_class, in_scope, scope_reason FROM scoped"""

GOLD_DIM_VEHICLE_SQL = f"""WITH {SCOPED_CTE}, {CONFIG_DIM_CTE},
v AS (SELECT config_id, {_LATEST.format(v='config_name')} AS config_name, any_value(vehicle_class) AS vehicle_class,
        count(*) AS launches FROM scoped WHERE config_id IS NOT NULL GROUP BY config_id)
SELECT v.config_id, v.config_name,
  regexp_replace(regexp_replace(lower(v.config_name), '^\\s+|\\s+$', '', 'g'), '[ \\-]+', ' ', 'g') AS normalized_name,
  v.vehicle_class,
  d.leo_capacity, d.apogee, d.is_placeholder, d.maiden_flight, v.launches
FROM v LEFT JOIN config_dimension d USING (config_id)"""

_FAILED_CAST_RULES = "".join(
    f",\n  ('failed_cast', '{c}', (SELECT count(*) FROM silver_launches WHERE list_contains(failed_casts, '{c}')))"
    for c in SILVER_TYPED
)

BRONZE_QUALITY_CHECKS_SQL = f"""WITH {SILVER_CTE},
dup AS (SELECT launch_id, count(*) AS n FROM bronze_launches WHERE launch_id IS NOT NULL GROUP BY launch_id)
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations FROM (VALUES
  ('not_null', 'launch_id', (SELECT count(*) FROM bronze_launches WHERE launch_id IS NULL)),
  ('unique', 'launch_id', (SELECT coalesce(sum(n), 0) FROM dup WHERE n >= 2)),
  ('not_null', 'last_updated', (SELECT count(*) FROM silver_launches WHERE last_updated IS NULL)),
  ('accepted_values', 'status_id', (SELECT count(*) FROM silver_launches WHERE outcome = 'invalid')),
  ('foreign_key', 'status_id', (SELECT count(*) FROM silver_launches WHERE status_id IS NOT NULL
      AND status_id NOT IN (SELECT id FROM launch_statuses))),
  ('foreign_key', 'orbit_id', (SELECT count(*) FROM silver_launches WHERE orbit_id IS NOT NULL
      AND orbit_id NOT IN (SELECT id FROM launch_orbits))),
  ('foreign_key', 'config_id', (SELECT count(*) FROM silver_launches WHERE config_id IS NOT NULL
      AND config_id NOT IN (SELECT config_id FROM vehicle_seed WHERE config_id IS NOT NULL))){_FAILED_CAST_RULES}
) AS t(rule, column_name, violations)"""

_CAST_FAILURE_ROWS = "\n  UNION ALL ".join(
    f"SELECT r.launch_id, '{c}' AS column_name, r.{c} AS raw_value FROM current_launches r JOIN silver_launches s "
    f"USING (launch_id) WHERE list_contains(s.failed_casts, '{c}')"
    for c in SILVER_TYPED
)

SILVER_CAST_FAILURES_SQL = f"""WITH {SILVER_CTE}
{_CAST_FAILURE_ROWS}"""

MISSION_ORBIT_COVERAGE_SQL = f"""WITH {CURRENT_CTE}
SELECT count(*) FILTER (WHERE mission_id IS NULL) AS no_mission,
  count(*) FILTER (WHERE mission_id IS NOT NULL AND orbit_id IS NULL) AS mission_no_orbit,
  count(*) FILTER (WHERE mission_id IS NOT NULL AND orbit_id IS NOT NULL) AS with_orbit,
  count(*) AS total
FROM current_launches"""

ORBIT_HISTOGRAM_SQL = f"""WITH {CURRENT_CTE}
SELECT orbit_name, count(*) AS launches FROM current_launches WHERE orbit_name IS NOT NULL
GROUP BY orbit_name ORDER BY launches DESC, orbit_name"""

LOAD_HISTORY_SUMMARY_SQL = """SELECT status, count(*) AS loads, CAST(sum(rows_in_source) AS BIGINT) AS rows_in_source,
  CAST(sum(rows_inserted) AS BIGINT) AS rows_inserted, CAST(sum(rows_updated) AS BIGINT) AS rows_updated,
  count(*) FILTER (WHERE rows_inserted = 0 AND rows_updated = 0) AS no_change_loads,
  arg_max(run_id, (run_timestamp, run_id)) AS latest_run_id, max(run_timestamp) AS latest_run_timestamp
FROM load_audit GROUP BY status"""

PROVIDER_RELIABILITY_BY_DECADE_SQL = _reliability(
    ["provider_id", "decade"], "(SELECT *, CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade FROM scoped)"
)

VEHICLE_SUCCESS_STREAKS_SQL = f"""WITH {FLIGHTS_CTE},
f AS (SELECT config_id, flight_number, outcome = 'success' AS ok FROM flights WHERE flight_number IS NOT NULL),
runs AS (SELECT config_id, flight_number - row_number() OVER (PARTITION BY config_id ORDER BY flight_number) AS island
         FROM f WHERE ok),
longest AS (SELECT config_id, max(n) AS longest_streak FROM (SELECT config_id, island, count(*) AS n FROM runs GROUP BY 1, 2) GROUP BY 1),
per AS (SELECT config_id, count(*) AS flights, max(CASE WHEN NOT ok THEN flight_number END) AS last_setback_flight FROM f GROUP BY 1)
SELECT per.config_id, per.flights, CAST(coalesce(longest.longest_streak, 0) AS BIGINT) AS longest_streak,
  CAST(per.flights - coalesce(per.last_setback_flight, 0) AS BIGINT) AS current_streak, per.last_setback_flight
FROM per LEFT JOIN longest USING (config_id)"""

ORBIT_CLASS_RELIABILITY_SQL = _reliability(["orbit_name"], keep_nulls=True)

PROVIDER_ENTRY_COHORTS_SQL = f"""WITH {SCOPED_CTE},
per AS (SELECT provider_id, CAST(floor(year(net) / 10) * 10 AS INTEGER) AS decade,
          count(*) FILTER (WHERE outcome = 'success') AS s, count(*) FILTER (WHERE outcome = 'failure') AS f,
          count(*) FILTER (WHERE outcome = 'partial_failure') AS p
        FROM scoped WHERE in_scope AND is_outcome_known AND net IS NOT NULL AND provider_id IS NOT NULL
        GROUP BY 1, 2),
entry AS (SELECT provider_id, min(decade) AS cohort FROM per GROUP BY 1),
c AS (SELECT cohort, decade, count(*) AS providers, sum(s) AS successes, sum(f) AS failures, sum(p) AS partial_failures
      FROM per JOIN entry USING (provider_id) GROUP BY 1, 2)
SELECT cohort, decade, CAST((decade - cohort) / 10 AS INTEGER) AS decades_since_entry, providers,
  CAST(successes + failures + partial_failures AS BIGINT) AS flights, CAST(successes AS BIGINT) AS successes,
  CAST(failures AS BIGINT) AS failures, CAST(partial_failures AS BIGINT) AS partial_failures,
  successes::DOUBLE / (successes + failures + partial_failures) AS success_rate,
  {_wilson('successes', '(successes + failures + partial_failures)', '-')} AS wilson_low,
  {_wilson('successes', '(successes + failures + partial_failures)', '+')} AS wilson_high
FROM c"""

VEHICLE_FAMILY_RELIABILITY_SQL = f"""WITH {SCOPED_CTE},
per AS (SELECT config_id, count(*) FILTER (WHERE outcome = 'success') AS s, count(*) FILTER (WHERE outcome = 'failure') AS f,
          count(*) FILTER (WHERE outcome = 'partial_failure') AS p, count(*) FILTER (WHERE outcome = 'censored') AS c
        FROM scoped WHERE in_scope AND config_id IS NOT NULL GROUP BY 1),
bridge AS ({CONFIG_FAMILY_BRIDGE_SQL}),
fam AS (SELECT b.family_id, min(b.family_name) AS family_name, count(*) AS configs, CAST(sum(s) AS BIGINT) AS successes,
          CAST(sum(f) AS BIGINT) AS failures, CAST(sum(p) AS BIGINT) AS partial_failures, CAST(sum(c) AS BIGINT) AS censored
        FROM per JOIN bridge b ON CAST(b.config_id AS VARCHAR) = per.config_id GROUP BY 1)
SELECT *, successes + failures + partial_failures AS n,
  CASE WHEN successes + failures + partial_failures > 0 THEN successes::DOUBLE / (successes + failures + partial_failures) END AS success_rate,
  {_wilson('successes', '(successes + failures + partial_failures)', '-')} AS wilson_low,
  {_wilson('successes', '(successes + failures + partial_failures)', '+')} AS wilson_high
FROM fam"""

ORACLE_SQL = {
    "current_launches": CURRENT_LAUNCHES_SQL,
    "silver_launches": SILVER_LAUNCHES_SQL,
    "scoped_launches": SCOPED_LAUNCHES_SQL,
    "vehicle_reliability": VEHICLE_RELIABILITY_SQL,
    "provider_reliability": PROVIDER_RELIABILITY_SQL,
    "vehicle_flight_numbers": VEHICLE_FLIGHT_NUMBERS_SQL,
    "maturation_curve": MATURATION_CURVE_SQL,
    "reliability_by_flight": RELIABILITY_BY_FLIGHT_SQL,
    "vehicle_cadence_ramp": VEHICLE_CADENCE_RAMP_SQL,
    "vehicle_class_summary": VEHICLE_CLASS_SUMMARY_SQL,
    "missing_orbit_rate_by_decade": MISSING_ORBIT_RATE_BY_DECADE_SQL,
    "missing_orbit_rate_by_provider_decade": MISSING_ORBIT_RATE_BY_PROVIDER_DECADE_SQL,
    "coarse_date_share_by_decade": COARSE_DATE_SHARE_BY_DECADE_SQL,
    "in_scope_orbit_breakdown": IN_SCOPE_ORBIT_BREAKDOWN_SQL,
    "orbit_breakdown_by_year": ORBIT_BREAKDOWN_BY_YEAR_SQL,
    "orbit_filter_bias": ORBIT_FILTER_BIAS_SQL,
    "seed_orbit_evidence": SEED_ORBIT_EVIDENCE_SQL,
    "launch_cadence_monthly": LAUNCH_CADENCE_MONTHLY_SQL,
    "launch_cadence_yearly_by_provider": LAUNCH_CADENCE_YEARLY_BY_PROVIDER_SQL,
    "provider_market_share_yearly": PROVIDER_MARKET_SHARE_YEARLY_SQL,
    "runner_up_thresholds": RUNNER_UP_THRESHOLDS_SQL,
    "config_dimension": CONFIG_DIMENSION_SQL,
    "config_display_names": CONFIG_DISPLAY_NAMES_SQL,
    "duplicate_config_names": DUPLICATE_CONFIG_NAMES_SQL,
    "config_family_bridge": CONFIG_FAMILY_BRIDGE_SQL,
    "config_capacity_profile": CONFIG_CAPACITY_PROFILE_SQL,
    "first_null_capacity_configs": FIRST_NULL_CAPACITY_CONFIGS_SQL,
    "zero_capacity_configs": ZERO_CAPACITY_CONFIGS_SQL,
    "flown_configs_without_capacity": FLOWN_CONFIGS_WITHOUT_CAPACITY_SQL,
    "config_tally_discrepancy": CONFIG_TALLY_DISCREPANCY_SQL,
    "launches_with_config_details": LAUNCHES_WITH_CONFIG_DETAILS_SQL,
    "launches_per_config": LAUNCHES_PER_CONFIG_SQL,
    "top_configs": TOP_CONFIGS_SQL,
    "seed_worksheet": SEED_WORKSHEET_SQL,
    "seed_coverage_gaps": SEED_COVERAGE_GAPS_SQL,
    "gold_fct_launches": GOLD_FCT_LAUNCHES_SQL,
    "gold_dim_vehicle": GOLD_DIM_VEHICLE_SQL,
    "gold_dim_provider": GOLD_DIM_PROVIDER_SQL,
    "gold_dim_pad": GOLD_DIM_PAD_SQL,
    "gold_dim_orbit": GOLD_DIM_ORBIT_SQL,
    "gold_dim_status": GOLD_DIM_STATUS_SQL,
    "gold_dim_date": GOLD_DIM_DATE_SQL,
    "bronze_quality_checks": BRONZE_QUALITY_CHECKS_SQL,
    "silver_cast_failures": SILVER_CAST_FAILURES_SQL,
    "mission_orbit_coverage": MISSION_ORBIT_COVERAGE_SQL,
    "orbit_histogram": ORBIT_HISTOGRAM_SQL,
    "load_history_summary": LOAD_HISTORY_SUMMARY_SQL,
    "provider_reliability_by_decade": PROVIDER_RELIABILITY_BY_DECADE_SQL,
    "vehicle_success_streaks": VEHICLE_SUCCESS_STREAKS_SQL,
    "orbit_class_reliability": ORBIT_CLASS_RELIABILITY_SQL,
    "provider_entry_cohorts": PROVIDER_ENTRY_COHORTS_SQL,
    "vehicle_family_reliability": VEHICLE_FAMILY_RELIABILITY_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
