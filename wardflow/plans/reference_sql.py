"""Reference SQL (DuckDB dialect) stating what the jobs in ``queries`` return.

Each constant is one self-contained query over the tables registered as views
under their own names. They are written in the plain relational form - range
joins, correlated lookups, window functions over whole partitions - so that they
check the Spark plans, which use exploded equi-joins and pre-aggregation instead.
The test suite runs both and compares the results.
"""

from __future__ import annotations

# Trust-day pivot, daily search signals by range join, regional context, the
# capacity view with its rates and windows, and the two region-day views.
_CAPACITY_CTES = """
td AS (
  SELECT f.date, f.org_key, o.trust_code, o.trust_name, o.region_name,
    max(CASE WHEN lower(trim(f.metric_name)) = 'beds_open' THEN f.metric_value END) AS ga_beds_open,
    max(CASE WHEN lower(trim(f.metric_name)) = 'beds_occupied' THEN f.metric_value END) AS ga_beds_occupied,
    max(CASE WHEN lower(trim(f.metric_name)) = 'cc_adult_beds_open' THEN f.metric_value END) AS cc_beds_open,
    max(CASE WHEN lower(trim(f.metric_name)) = 'cc_adult_beds_occupied' THEN f.metric_value END) AS cc_beds_occupied,
    max(CASE WHEN lower(trim(f.metric_name)) = 'flu_beds_occupied' THEN f.metric_value END) AS flu_beds_occupied
  FROM daily_pressure f JOIN organisations o ON f.org_key = o.org_key
  GROUP BY f.date, f.org_key, o.trust_code, o.trust_name, o.region_name
),
cal AS (SELECT DISTINCT date FROM daily_pressure),
sig AS (
  SELECT c.date,
    max(CASE WHEN lower(trim(s.keyword)) = 'a&e wait times' THEN s.search_volume END) AS trend_ae_wait,
    max(CASE WHEN lower(trim(s.keyword)) = 'cold and flu' THEN s.search_volume END) AS trend_cold_flu
  FROM cal c LEFT JOIN search_trends s ON s.date <= c.date AND c.date < s.date + 7
  GROUP BY c.date
),
ctx AS (
  SELECT rd.date, rd.region_name, avg(w.temp_mean) AS region_temp_mean, avg(w.rain_sum) AS region_rain_sum,
    any_value(sig.trend_ae_wait) AS trend_ae_wait, any_value(sig.trend_cold_flu) AS trend_cold_flu
  FROM (SELECT DISTINCT date, region_name FROM td) rd
  LEFT JOIN region_cities rc ON rc.region_name = rd.region_name
  LEFT JOIN weather_daily w ON w.city = rc.city AND w.date = rd.date
  LEFT JOIN sig ON sig.date = rd.date
  GROUP BY rd.date, rd.region_name
),
hc0 AS (
  SELECT td.*,
    CASE WHEN td.ga_beds_open > 0 THEN td.ga_beds_occupied / td.ga_beds_open ELSE 0.0 END AS ga_occupancy_rate,
    CASE WHEN td.cc_beds_open > 0 THEN td.cc_beds_occupied / td.cc_beds_open ELSE 0.0 END AS cc_occupancy_rate,
    td.flu_beds_occupied * CAST(1.05 AS DOUBLE) AS simulated_flu_beds_spike,
    ctx.region_temp_mean, ctx.region_rain_sum, ctx.trend_ae_wait, ctx.trend_cold_flu
  FROM td LEFT JOIN ctx ON ctx.date = td.date AND ctx.region_name = td.region_name
),
hc AS (
  SELECT hc0.*,
    CAST(CASE WHEN ga_occupancy_rate > CAST(0.85 AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS is_high_pressure_event,
    avg(ga_occupancy_rate) OVER (PARTITION BY trust_code ORDER BY date, org_key
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ga_occupancy_7day_avg,
    lag(ga_beds_occupied) OVER (PARTITION BY trust_code ORDER BY date, org_key) AS ga_occupied_lag_1
  FROM hc0
),
sp AS (
  SELECT date, region_name,
    sum(ga_beds_open) AS Region_Beds_Open, sum(ga_beds_occupied) AS Region_Beds_Occupied,
    CASE WHEN sum(ga_beds_open) > 0 THEN sum(ga_beds_occupied) / sum(ga_beds_open) ELSE 0.0 END AS Region_Occupancy_Rate,
    CAST(sum(is_high_pressure_event) AS BIGINT) AS Count_Trusts_High_Pressure,
    count(*) AS Count_Trusts_Reporting,
    sum(is_high_pressure_event) / count(*) AS Pct_Trusts_Under_Pressure,
    avg(region_temp_mean) AS Region_Avg_Temp_C, max(trend_ae_wait) AS Region_AE_Wait_Trend
  FROM hc GROUP BY date, region_name
),
tc AS (
  SELECT date, region_name,
    sum(flu_beds_occupied) AS Total_Flu_Patients, sum(cc_beds_occupied) AS Total_Critical_Care_Patients,
    sum(ga_beds_occupied) AS Total_GA_Patients, avg(region_temp_mean) AS Avg_Temp_C, avg(region_rain_sum) AS Avg_Rain_mm,
    max(trend_cold_flu) AS Trend_Cold_Flu, max(trend_ae_wait) AS Trend_AE_Wait
  FROM hc GROUP BY date, region_name
)
"""

_SUNDAY_WEEK = "(dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1"

_WEEKLY_PIVOT_CTE = """
wk AS (
  SELECT date AS week_start_date,
    max(CASE WHEN lower(trim(keyword)) = 'a&e wait times' THEN search_volume END) AS trend_ae_wait,
    max(CASE WHEN lower(trim(keyword)) = 'cold and flu' THEN search_volume END) AS trend_cold_flu,
    max(CASE WHEN lower(trim(keyword)) = 'emergency room' THEN search_volume END) AS trend_emergency,
    max(CASE WHEN lower(trim(keyword)) = 'fever' THEN search_volume END) AS trend_fever,
    max(CASE WHEN lower(trim(keyword)) = 'flu symptoms' THEN search_volume END) AS trend_flu_symptoms
  FROM search_trends GROUP BY date
),
w2d AS (
  SELECT c.date, wk.* FROM (SELECT DISTINCT date FROM daily_pressure) c
  JOIN wk ON wk.week_start_date <= c.date AND c.date < wk.week_start_date + 7
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


TRUST_DAY_METRICS_PIVOT = _with(_CAPACITY_CTES) + """
SELECT date, org_key, trust_code, trust_name, region_name, ga_beds_open, ga_beds_occupied, cc_beds_open,
  cc_beds_occupied, flu_beds_occupied FROM td
"""

WEEKLY_TRENDS_PIVOT = _with(_WEEKLY_PIVOT_CTE) + "SELECT * FROM wk"

TRENDS_WEEKLY_TO_DAILY = _with(_WEEKLY_PIVOT_CTE) + """
SELECT date, week_start_date, trend_ae_wait, trend_cold_flu, trend_emergency, trend_fever, trend_flu_symptoms FROM w2d
"""

DAILY_KEYWORD_SIGNALS = _with(_CAPACITY_CTES) + "SELECT date, trend_ae_wait, trend_cold_flu FROM sig"

REGIONAL_CONTEXT = _with(_CAPACITY_CTES) + """
SELECT date, region_name, region_temp_mean, region_rain_sum, trend_ae_wait, trend_cold_flu FROM ctx
"""

HOSPITAL_CAPACITY_VIEW = _with(_CAPACITY_CTES) + """
SELECT date, trust_code, trust_name, region_name, ga_beds_open, ga_beds_occupied, ga_occupancy_rate,
  is_high_pressure_event, ga_occupancy_7day_avg, ga_occupied_lag_1, cc_beds_open, cc_beds_occupied,
  cc_occupancy_rate, flu_beds_occupied, simulated_flu_beds_spike,
  CASE WHEN region_name IS NULL THEN NULL ELSE region_temp_mean END AS region_temp_mean,
  CASE WHEN region_name IS NULL THEN NULL ELSE region_rain_sum END AS region_rain_sum,
  CASE WHEN region_name IS NULL THEN NULL ELSE trend_ae_wait END AS trend_ae_wait,
  CASE WHEN region_name IS NULL THEN NULL ELSE trend_cold_flu END AS trend_cold_flu
FROM hc
"""

DASHBOARD_CAPACITY_VIEW = _with(_CAPACITY_CTES) + """
SELECT date, trust_code, trust_name, region_name,
  ga_beds_open AS Beds_Open_General_Acute, ga_beds_occupied AS Beds_Occupied_General_Acute,
  ga_occupancy_rate AS Occupancy_Rate_General_Acute, is_high_pressure_event AS Flag_High_Pressure_Event,
  ga_occupancy_7day_avg AS Occupancy_Rate_7Day_Avg, cc_beds_open AS Beds_Open_Critical_Care,
  cc_beds_occupied AS Beds_Occupied_Critical_Care, cc_occupancy_rate AS Occupancy_Rate_Critical_Care,
  flu_beds_occupied AS Beds_Occupied_Flu, simulated_flu_beds_spike AS Simulated_Flu_Spike_5Pct,
  region_temp_mean AS Weather_Temp_Mean_C, region_rain_sum AS Weather_Rain_Sum_mm,
  trend_ae_wait AS Google_Trend_AE_Wait_Score, trend_cold_flu AS Google_Trend_Cold_Flu_Score
FROM hc
"""

FEATURE_TABLE_EXTRACT = _with(_CAPACITY_CTES) + """
SELECT date, trust_code, region_name, ga_beds_occupied, ga_beds_open, ga_occupancy_rate, is_high_pressure_event,
  ga_occupancy_7day_avg, ga_occupied_lag_1, region_temp_mean, trend_cold_flu,
  flu_beds_occupied AS current_flu_beds, flu_beds_occupied * CAST(1.05 AS DOUBLE) AS simulated_flu_beds_spike
FROM hc ORDER BY trust_code, date
"""

SEASONAL_PRESSURE_VIEW = _with(_CAPACITY_CTES) + "SELECT * FROM sp"

TREND_CORRELATION_VIEW = _with(_CAPACITY_CTES) + "SELECT * FROM tc"

SYSTEM_DAILY_OVERVIEW = _with(_CAPACITY_CTES) + """
SELECT date, sum(ga_beds_open) AS System_Total_Beds, sum(ga_beds_occupied) AS System_Occupied_Beds,
  sum(ga_beds_occupied) / NULLIF(sum(ga_beds_open), 0) AS System_Occupancy_Rate,
  CAST(sum(is_high_pressure_event) AS BIGINT) AS Trusts_Under_Pressure,
  count(DISTINCT trust_code) AS Total_Trusts_Reporting, sum(cc_beds_occupied) AS CC_Patients,
  sum(flu_beds_occupied) AS Flu_Patients, avg(region_temp_mean) AS Avg_Temperature_C,
  max(trend_cold_flu) AS Flu_Search_Trend
FROM hc GROUP BY date ORDER BY date DESC
"""

WEEKLY_REGION_PRESSURE_RANKING = _with(_CAPACITY_CTES, f"""
ws AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST({_SUNDAY_WEEK} AS INTEGER) AS week_num, region_name,
    avg(Region_Occupancy_Rate) AS Avg_Weekly_Occupancy,
    CAST(sum(Count_Trusts_High_Pressure) AS BIGINT) AS Total_High_Pressure_Days
  FROM sp GROUP BY 1, 2, 3
)""") + """
SELECT year, week_num, region_name, Avg_Weekly_Occupancy, Total_High_Pressure_Days,
  CAST(rank() OVER (PARTITION BY year, week_num ORDER BY round(Avg_Weekly_Occupancy, 9) DESC) AS INTEGER) AS Pressure_Rank,
  CAST(dense_rank() OVER (PARTITION BY year, week_num ORDER BY Total_High_Pressure_Days DESC) AS INTEGER)
    AS High_Pressure_Days_Rank
FROM ws
"""

_WEEKLY_SYSTEM_CTE = f"""
wsys AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST({_SUNDAY_WEEK} AS INTEGER) AS week_num,
    min(date) AS week_start_date, sum(Region_Beds_Occupied) AS Total_Weekly_Occupied,
    avg(Region_Occupancy_Rate) AS Avg_Weekly_Occupancy
  FROM sp GROUP BY 1, 2
),
wow AS (
  SELECT *, lag(Total_Weekly_Occupied) OVER (ORDER BY year, week_num) AS Prev_Week_Occupied,
    lag(Avg_Weekly_Occupancy) OVER (ORDER BY year, week_num) AS Prev_Week_Occupancy
  FROM wsys
)
"""

WEEK_OVER_WEEK_OCCUPANCY = _with(_CAPACITY_CTES, _WEEKLY_SYSTEM_CTE) + """
SELECT year, week_num, week_start_date, Total_Weekly_Occupied, Avg_Weekly_Occupancy, Prev_Week_Occupied,
  Prev_Week_Occupancy, Total_Weekly_Occupied - Prev_Week_Occupied AS WoW_Change_Occupied,
  CASE WHEN Prev_Week_Occupied > 0 THEN (Total_Weekly_Occupied - Prev_Week_Occupied) * 100.0 / Prev_Week_Occupied
       ELSE 0.0 END AS WoW_Pct_Change
FROM wow
"""

WEEKLY_RATE_CHANGE = _with(_CAPACITY_CTES, _WEEKLY_SYSTEM_CTE) + """
SELECT year, week_num, week_start_date, Avg_Weekly_Occupancy, Prev_Week_Occupancy,
  (Avg_Weekly_Occupancy - Prev_Week_Occupancy) * 100.0 AS Rate_Change_Points
FROM wow
"""

TRUST_VS_REGIONAL_AVERAGE = _with(_CAPACITY_CTES) + """
SELECT h.date, h.trust_code, h.trust_name, h.region_name, h.ga_occupancy_rate AS Trust_Occupancy,
  s.Region_Occupancy_Rate AS Regional_Average, h.ga_occupancy_rate - s.Region_Occupancy_Rate AS Variance_From_Regional_Avg,
  CASE WHEN h.ga_occupancy_rate > s.Region_Occupancy_Rate + CAST(0.05 AS DOUBLE) THEN 'Above Average (+5%)'
       WHEN h.ga_occupancy_rate < s.Region_Occupancy_Rate - CAST(0.05 AS DOUBLE) THEN 'Below Average (-5%)'
       ELSE 'Within Normal Range' END AS Performance_Status
FROM hc h JOIN sp s ON s.date = h.date AND s.region_name = h.region_name
WHERE h.ga_occupancy_rate IS NOT NULL AND h.region_name IS NOT NULL
"""

_EARLY_WARNING_CTE = """
ew0 AS (
  SELECT date, region_name, Total_Flu_Patients, Trend_Cold_Flu AS Current_Trend,
    lag(Trend_Cold_Flu, 7) OVER (PARTITION BY region_name ORDER BY date) AS Trend_Cold_Flu_7Days_Prior,
    lag(Trend_Cold_Flu, 14) OVER (PARTITION BY region_name ORDER BY date) AS Trend_Cold_Flu_14Days_Prior
  FROM tc
),
ew AS (
  SELECT *, CASE WHEN Trend_Cold_Flu_7Days_Prior > CAST(1.2 AS DOUBLE) * Trend_Cold_Flu_14Days_Prior
                 THEN 'Trend Spike Detected 7 Days Prior' ELSE 'No Early Warning' END AS Early_Warning_Signal
  FROM ew0 WHERE Trend_Cold_Flu_14Days_Prior IS NOT NULL
)
"""

SEARCH_EARLY_WARNING = _with(_CAPACITY_CTES, _EARLY_WARNING_CTE) + "SELECT * FROM ew"

EARLY_WARNING_ACCURACY = _with(_CAPACITY_CTES, _EARLY_WARNING_CTE, """
ev AS (
  SELECT e.region_name, e.Early_Warning_Signal = 'Trend Spike Detected 7 Days Prior' AS predicted,
    e.Total_Flu_Patients > CAST(1.2 AS DOUBLE) * p.Total_Flu_Patients AS surge
  FROM ew e JOIN tc p ON p.region_name = e.region_name AND p.date = e.date - 7
  WHERE e.region_name IS NOT NULL AND e.Total_Flu_Patients IS NOT NULL AND p.Total_Flu_Patients IS NOT NULL
)""") + """
SELECT region_name, count(*) AS evaluated,
  count(*) FILTER (WHERE predicted AND surge) AS true_pos,
  count(*) FILTER (WHERE predicted AND NOT surge) AS false_pos,
  count(*) FILTER (WHERE NOT predicted AND surge) AS false_neg,
  count(*) FILTER (WHERE NOT predicted AND NOT surge) AS true_neg,
  (count(*) FILTER (WHERE predicted AND surge) + count(*) FILTER (WHERE NOT predicted AND NOT surge)) / count(*) AS accuracy,
  count(*) FILTER (WHERE predicted AND surge) / NULLIF(count(*) FILTER (WHERE predicted), 0) AS precision,
  count(*) FILTER (WHERE predicted AND surge) / NULLIF(count(*) FILTER (WHERE surge), 0) AS recall
FROM ev GROUP BY region_name
"""

LAGGED_ROWS_VS_CALENDAR = _with(_CAPACITY_CTES, """
lags AS (
  SELECT date, region_name,
    lag(Trend_Cold_Flu, 7) OVER r AS trend_7_rows, lag(Trend_Cold_Flu, 14) OVER r AS trend_14_rows,
    (SELECT Trend_Cold_Flu FROM tc b WHERE b.region_name IS NOT DISTINCT FROM tc.region_name AND b.date = tc.date - 7) AS trend_7_days,
    (SELECT Trend_Cold_Flu FROM tc b WHERE b.region_name IS NOT DISTINCT FROM tc.region_name AND b.date = tc.date - 14) AS trend_14_days,
    CAST(date - lag(date, 7) OVER r AS INTEGER) AS days_spanned
  FROM tc WINDOW r AS (PARTITION BY region_name ORDER BY date)
),
warned AS (
  SELECT *,
    CASE WHEN trend_14_rows IS NOT NULL THEN coalesce(trend_7_rows > CAST(1.2 AS DOUBLE) * trend_14_rows, false) END AS warning_rows,
    CASE WHEN trend_14_days IS NOT NULL THEN coalesce(trend_7_days > CAST(1.2 AS DOUBLE) * trend_14_days, false) END AS warning_days
  FROM lags
)""") + "SELECT *, warning_rows IS DISTINCT FROM warning_days AS is_shifted FROM warned"

TRUST_SERVICE_PRESSURE = """
WITH beds AS (
  SELECT * FROM (VALUES (1, 'beds_open', 'beds_occupied'), (2, 'cc_adult_beds_open', 'cc_adult_beds_occupied'),
                        (6, 'cc_paed_beds_open', 'cc_paed_beds_occupied')) v(service_key, free, used)
),
day AS (
  SELECT f.date, f.org_key, o.trust_code, b.service_key,
    max(CASE WHEN lower(trim(f.metric_name)) = b.free THEN f.metric_value END) AS free,
    max(CASE WHEN lower(trim(f.metric_name)) = b.used THEN f.metric_value END) AS used
  FROM daily_pressure f JOIN organisations o ON o.org_key = f.org_key
  JOIN beds b ON lower(trim(f.metric_name)) IN (b.free, b.used)
  GROUP BY ALL
),
rated AS (SELECT *, used / free AS rate FROM day WHERE free > 0 AND used IS NOT NULL)
SELECT r.trust_code, CAST(r.service_key AS BIGINT) AS service_key, any_value(s.service_category) AS service_category, count(*) AS days,
  avg(rate) AS mean_rate, count(*) FILTER (WHERE rate > CAST(0.85 AS DOUBLE)) AS days_above, max(rate) AS peak_rate,
  arg_max(date, (rate, -(date - DATE '1970-01-01'))) AS peak_date
FROM rated r LEFT JOIN services s ON s.service_key = r.service_key
GROUP BY r.trust_code, r.service_key
"""

INFECTION_BED_BURDEN = """
WITH day AS (
  SELECT f.date, f.org_key, o.region_name, lower(trim(f.metric_name)) AS metric_name, max(f.metric_value) AS beds
  FROM daily_pressure f JOIN organisations o ON o.org_key = f.org_key
  GROUP BY ALL
)
SELECT i.date, i.region_name, i.metric_name, count(*) AS trust_days, sum(i.beds) AS infection_beds, sum(b.beds) AS beds_open,
  sum(i.beds) / sum(b.beds) AS share
FROM day i JOIN day b ON b.date = i.date AND b.org_key = i.org_key AND b.metric_name = 'beds_open' AND b.beds > 0
WHERE i.metric_name IN ('flu_beds_occupied', 'rsv_beds_occupied', 'norovirus_beds_closed') AND i.beds IS NOT NULL
GROUP BY i.date, i.region_name, i.metric_name
"""

TRUST_REPORTING_GAPS = """
WITH cal AS (SELECT date, row_number() OVER (ORDER BY date) AS pos FROM (SELECT DISTINCT date FROM daily_pressure)),
codes AS (SELECT DISTINCT trust_code FROM organisations),
told AS (
  SELECT DISTINCT o.trust_code, f.date FROM daily_pressure f JOIN organisations o ON o.org_key = f.org_key
  WHERE f.metric_value IS NOT NULL
),
grid AS (
  SELECT c.trust_code, cal.date, cal.pos, told.date IS NOT NULL AS reported
  FROM codes c CROSS JOIN cal LEFT JOIN told ON told.trust_code = c.trust_code AND told.date = cal.date
),
runs AS (
  SELECT trust_code, count(*) AS gap FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY trust_code ORDER BY pos) AS run FROM grid WHERE NOT reported)
  GROUP BY trust_code, run
)
SELECT g.trust_code, count(*) FILTER (WHERE reported) AS days_reported, count(*) FILTER (WHERE NOT reported) AS days_missing,
  count(*) FILTER (WHERE reported) / count(*) AS reported_share,
  coalesce((SELECT max(gap) FROM runs r WHERE r.trust_code = g.trust_code), 0) AS longest_gap,
  max(date) FILTER (WHERE reported) AS last_report
FROM grid g GROUP BY g.trust_code
"""

TEMPERATURE_BAND_IMPACT = _with(_CAPACITY_CTES) + """
SELECT CASE WHEN Avg_Temp_C < 0 THEN '< 0°C (Freezing)' WHEN Avg_Temp_C < 5 THEN '0-5°C (Very Cold)'
            WHEN Avg_Temp_C < 10 THEN '5-10°C (Cold)' WHEN Avg_Temp_C < 15 THEN '10-15°C (Mild)'
            ELSE '> 15°C (Warm)' END AS Temperature_Band,
  count(*) AS Observation_Count, avg(Total_Critical_Care_Patients) AS Avg_CC_Patients,
  avg(Total_Flu_Patients) AS Avg_Flu_Patients, avg(Total_GA_Patients) AS Avg_GA_Patients
FROM tc WHERE Avg_Temp_C IS NOT NULL GROUP BY 1 ORDER BY Avg_CC_Patients DESC
"""

HEADLINE_KPIS = _with(_CAPACITY_CTES, """
pt AS (SELECT trust_code, avg(ga_occupancy_rate) AS m FROM hc GROUP BY trust_code),
pk AS (
  SELECT Region_Occupancy_Rate, region_name, date FROM sp
  WHERE region_name IS NOT NULL AND Region_Occupancy_Rate IS NOT NULL
  ORDER BY Region_Occupancy_Rate DESC, date, region_name LIMIT 1
)""") + """
SELECT (SELECT avg(ga_occupancy_rate) FROM hc) AS mean_occupancy,
  (SELECT count(*) FROM pt) AS trusts,
  (SELECT count(*) FROM pt WHERE m > CAST(0.92 AS DOUBLE)) AS trusts_above,
  (SELECT count(*) FROM pt WHERE m > CAST(0.92 AS DOUBLE)) / (SELECT count(*) FROM pt) AS share_trusts_above,
  (SELECT Region_Occupancy_Rate FROM pk) AS peak_regional_rate,
  (SELECT region_name FROM pk) AS peak_region,
  (SELECT date FROM pk) AS peak_date
"""

REGIONAL_RISK_LABELS = _with(_CAPACITY_CTES) + """
SELECT region_name, avg(Region_Occupancy_Rate) AS mean_rate, count(*) AS days,
  count(*) FILTER (WHERE Region_Occupancy_Rate > CAST(0.92 AS DOUBLE)) AS days_above,
  CASE WHEN avg(Region_Occupancy_Rate) > CAST(0.95 AS DOUBLE) THEN 'Critical'
       WHEN avg(Region_Occupancy_Rate) > CAST(0.92 AS DOUBLE) THEN 'High'
       WHEN avg(Region_Occupancy_Rate) > CAST(0.90 AS DOUBLE) THEN 'Elevated' ELSE 'Moderate' END AS risk_level
FROM sp WHERE region_name IS NOT NULL GROUP BY region_name
"""

OVERLOAD_ALERTS = _with(_CAPACITY_CTES) + """
SELECT a.date, a.region_name, a.Region_Occupancy_Rate,
  (SELECT b.region_name FROM sp b WHERE b.date = a.date AND b.region_name IS NOT NULL
     AND b.Region_Occupancy_Rate IS NOT NULL ORDER BY b.Region_Occupancy_Rate, b.region_name LIMIT 1) AS relief_region,
  (SELECT min(b.Region_Occupancy_Rate) FROM sp b WHERE b.date = a.date AND b.region_name IS NOT NULL) AS relief_rate
FROM sp a WHERE a.region_name IS NOT NULL AND a.Region_Occupancy_Rate > CAST(0.95 AS DOUBLE)
"""

COLD_SNAP_TRIGGERS = _with(_CAPACITY_CTES, """
ser AS (
  SELECT region_name, date, region_temp_mean, region_temp_mean < 5 AS cold,
    row_number() OVER (PARTITION BY region_name ORDER BY date) AS rn
  FROM ctx WHERE region_name IS NOT NULL AND region_temp_mean IS NOT NULL
),
starts AS (
  SELECT s.* FROM ser s LEFT JOIN ser p ON p.region_name = s.region_name AND p.rn = s.rn - 1
  WHERE s.cold AND (p.cold IS NULL OR NOT p.cold)
)""") + """
SELECT st.region_name, st.date AS spell_start, st.date - 5 AS action_date,
  (SELECT count(*) FROM ser x WHERE x.region_name = st.region_name AND x.rn >= st.rn AND x.cold
     AND NOT EXISTS (SELECT 1 FROM ser y WHERE y.region_name = st.region_name AND y.rn > st.rn AND y.rn <= x.rn
                     AND NOT y.cold)) AS spell_rows,
  (SELECT min(x.region_temp_mean) FROM ser x WHERE x.region_name = st.region_name AND x.rn >= st.rn AND x.cold
     AND NOT EXISTS (SELECT 1 FROM ser y WHERE y.region_name = st.region_name AND y.rn > st.rn AND y.rn <= x.rn
                     AND NOT y.cold)) AS min_temp
FROM starts st
"""

COLD_SNAP_DISCHARGE_PLAN = f"""
WITH snaps AS ({COLD_SNAP_TRIGGERS}),
day AS (
  SELECT date, org_key,
    max(metric_value) FILTER (WHERE lower(trim(metric_name)) = 'beds_open') AS beds_open,
    max(metric_value) FILTER (WHERE lower(trim(metric_name)) = 'beds_occupied') AS beds_occupied,
    max(metric_value) FILTER (WHERE lower(trim(metric_name)) = 'long_stay_21plus') AS long_stay_patients
  FROM daily_pressure GROUP BY date, org_key
  HAVING beds_open > 0 AND beds_occupied IS NOT NULL
)
SELECT s.region_name, s.spell_start, s.action_date, o.org_key, o.trust_code, d.date AS report_date, d.beds_open, d.beds_occupied,
  d.long_stay_patients, greatest(d.beds_occupied - floor(85 * d.beds_open / 100), 0) AS discharges_needed
FROM snaps s JOIN organisations o ON o.region_name = s.region_name JOIN day d ON d.org_key = o.org_key
WHERE d.date = (SELECT max(x.date) FROM day x WHERE x.org_key = o.org_key AND x.date <= s.action_date)
"""

# Senders and receivers laid end to end; a transfer is where two stretches overlap.
TRUST_TRANSFER_PLAN = _with(_CAPACITY_CTES, """
gap AS (
  SELECT date, region_name, org_key, trust_code, ga_beds_occupied - floor(95 * ga_beds_open / 100) AS excess,
    floor(85 * ga_beds_open / 100) - ga_beds_occupied AS room
  FROM td WHERE region_name IS NOT NULL AND ga_beds_open > 0 AND ga_beds_occupied >= 0
),
snd AS (SELECT *, sum(excess) OVER (PARTITION BY date, region_name ORDER BY excess DESC, org_key ROWS UNBOUNDED PRECEDING) AS until
        FROM gap WHERE excess > 0),
rcv AS (SELECT *, sum(room) OVER (PARTITION BY date, region_name ORDER BY room DESC, org_key ROWS UNBOUNDED PRECEDING) AS until
        FROM gap WHERE room > 0)""") + """
SELECT s.date, s.region_name, s.org_key AS from_org_key, s.trust_code AS from_trust_code, r.org_key AS to_org_key,
  r.trust_code AS to_trust_code, least(s.until, r.until) - greatest(s.until - s.excess, r.until - r.room) AS patients
FROM snd s JOIN rcv r ON r.date = s.date AND r.region_name = s.region_name AND s.until - s.excess < r.until AND r.until - r.room < s.until
UNION ALL
SELECT s.date, s.region_name, s.org_key, s.trust_code, NULL, NULL, least(s.excess, s.until - coalesce(t.room, 0))
FROM snd s LEFT JOIN (SELECT date, region_name, sum(room) AS room FROM rcv GROUP BY ALL) t
  ON t.date = s.date AND t.region_name = s.region_name
WHERE s.until > coalesce(t.room, 0)
"""

SEASON_WEEKDAY_PRESSURE = _with(_CAPACITY_CTES) + """
SELECT CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
  CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS trust_days, avg(ga_occupancy_rate) AS mean_rate,
  avg(is_high_pressure_event) AS high_pressure_share
FROM hc GROUP BY 1, 2
"""

YEAR_OVER_YEAR_PRESSURE = _with(_CAPACITY_CTES, """
mo AS (
  SELECT region_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    avg(Region_Occupancy_Rate) AS mean_rate
  FROM sp WHERE region_name IS NOT NULL GROUP BY 1, 2, 3
)""") + """
SELECT a.region_name, a.year, a.month, a.mean_rate, b.mean_rate AS prev_year_rate,
  (a.mean_rate - b.mean_rate) * 100.0 AS change_points
FROM mo a LEFT JOIN mo b ON b.region_name = a.region_name AND b.month = a.month AND b.year = a.year - 1
"""

_LAG_PAIRS = """
SELECT x.region_name, CAST(l.lag AS INTEGER) AS lag_days,
  count(*) FILTER (WHERE x.{x} IS NOT NULL AND y.{y} IS NOT NULL) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE x.{x} IS NOT NULL AND y.{y} IS NOT NULL) >= 2
        AND stddev_samp(x.{x}) FILTER (WHERE y.{y} IS NOT NULL) <> 0
        AND stddev_samp(y.{y}) FILTER (WHERE x.{x} IS NOT NULL) <> 0
       THEN covar_samp(x.{x}, y.{y}) / (stddev_samp(x.{x}) FILTER (WHERE y.{y} IS NOT NULL)
                                       * stddev_samp(y.{y}) FILTER (WHERE x.{x} IS NOT NULL)) END AS correlation,
  CASE WHEN count(*) FILTER (WHERE x.{x} IS NOT NULL AND y.{y} IS NOT NULL) >= 2
        AND var_samp(x.{x}) FILTER (WHERE y.{y} IS NOT NULL) <> 0
       THEN covar_samp(x.{x}, y.{y}) / var_samp(x.{x}) FILTER (WHERE y.{y} IS NOT NULL) END AS slope
FROM tc x CROSS JOIN (SELECT unnest({lags}) AS lag) l
LEFT JOIN tc y ON y.region_name = x.region_name AND y.date = x.date + CAST(l.lag AS INTEGER)
WHERE x.region_name IS NOT NULL
GROUP BY x.region_name, l.lag
"""

TEMPERATURE_CC_LAG_CORRELATION = _with(_CAPACITY_CTES) + _LAG_PAIRS.format(
    x="Avg_Temp_C", y="Total_Critical_Care_Patients", lags="[3, 4, 5]"
)

SEARCH_FLU_LAG_CORRELATION = _with(_CAPACITY_CTES) + _LAG_PAIRS.format(
    x="Trend_Cold_Flu", y="Total_Flu_Patients", lags="[7]"
)

SMOOTHED_DAILY_SIGNALS = _with(_WEEKLY_PIVOT_CTE) + """
SELECT d.date, avg(s.trend_ae_wait) AS trend_ae_wait_7d, avg(s.trend_cold_flu) AS trend_cold_flu_7d
FROM (SELECT DISTINCT date FROM w2d) d JOIN w2d s ON s.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date
"""

CALENDAR_7DAY_OCCUPANCY = _with(_CAPACITY_CTES, """
r AS (
  SELECT date, org_key, trust_code,
    CASE WHEN ga_beds_open > 0 THEN ga_beds_occupied / ga_beds_open ELSE 0.0 END AS rate
  FROM td
)""") + """
SELECT a.date, a.org_key, a.trust_code, a.rate,
  (SELECT avg(b.rate) FROM r b WHERE b.trust_code = a.trust_code AND b.date BETWEEN a.date - 6 AND a.date)
    AS rate_7day_calendar,
  avg(a.rate) OVER (PARTITION BY a.trust_code ORDER BY a.date, a.org_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS rate_7day_rows,
  (SELECT count(DISTINCT b.date) FROM r b WHERE b.trust_code = a.trust_code AND b.date BETWEEN a.date - 6 AND a.date)
    AS days_in_window
FROM r a
"""

IMPUTE_REGIONAL_MEAN = _with(_CAPACITY_CTES) + """
SELECT a.date, a.org_key, a.trust_code, a.region_name,
  coalesce(a.ga_beds_occupied, CASE WHEN a.region_name IS NOT NULL THEN
    (SELECT avg(b.ga_beds_occupied) FROM td b WHERE b.date = a.date AND b.region_name = a.region_name) END)
    AS ga_beds_occupied,
  a.ga_beds_occupied IS NULL AND a.region_name IS NOT NULL AND EXISTS (
    SELECT 1 FROM td b WHERE b.date = a.date AND b.region_name = a.region_name AND b.ga_beds_occupied IS NOT NULL)
    AS is_imputed
FROM td a
"""

MASTER_LINKED_FACTS = _with(_WEEKLY_PIVOT_CTE) + """
SELECT f.date, o.trust_code, o.trust_name, o.region_name, f.metric_name, f.metric_value,
  w.temp_mean, w.rain_sum, w.wind_speed_max, d.trend_ae_wait, d.trend_cold_flu, d.trend_fever
FROM daily_pressure f
LEFT JOIN organisations o ON o.org_key = f.org_key
LEFT JOIN region_cities rc ON rc.region_name = o.region_name
LEFT JOIN weather_daily w ON w.city = rc.city AND w.date = f.date
LEFT JOIN w2d d ON d.date = f.date
"""

_WIDE = """
SELECT f.date, f.org_key, o.trust_code, o.region_name, {cols}
FROM daily_pressure f JOIN organisations o ON o.org_key = f.org_key
WHERE lower(trim(f.metric_name)) IN ({names})
GROUP BY f.date, f.org_key, o.trust_code, o.region_name
"""


def _wide(metrics: list[str]) -> str:
    cols = ", ".join(
        f"CAST(trunc(max(CASE WHEN lower(trim(f.metric_name)) = '{m}' THEN f.metric_value END)) AS BIGINT) AS {m}"
        for m in metrics
    )
    return _WIDE.format(cols=cols, names=", ".join(f"'{m}'" for m in metrics))


FACT_GA_BEDS_BUILD = "WITH g AS (" + _wide(["beds_open", "beds_unavailable_non_covid", "beds_occupied"]) + """)
SELECT date, org_key, trust_code, region_name, beds_open, beds_unavailable_non_covid, beds_occupied,
  CASE WHEN beds_open > 0 AND beds_occupied IS NOT NULL THEN beds_occupied / beds_open END AS occupancy_rate
FROM g
"""

FACT_CC_ADULT_BUILD = _wide(["cc_adult_beds_open", "cc_adult_beds_occupied"])

FACT_FLU_BEDS_BUILD = _wide(["flu_beds_occupied", "flu_cc_beds_occupied"])

DIM_DATE_BUILD = """
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week,
  CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
  isodow(date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT date FROM daily_pressure)
"""

# ---------------------------------------------------------------------------
# Quality checks
# ---------------------------------------------------------------------------

_WIDE_CTES = (
    "ga AS (" + _wide(["beds_open", "beds_unavailable_non_covid", "beds_occupied"]) + "),\n"
    "cc AS (" + _wide(["cc_adult_beds_open", "cc_adult_beds_occupied"]) + "),\n"
    "fl AS (" + _wide(["flu_beds_occupied", "flu_cc_beds_occupied"]) + ")"
)

FACT_SUMMARY = _with(_WIDE_CTES) + """
SELECT 'daily_pressure' AS table_name, count(*) AS total_records, count(DISTINCT date) AS distinct_dates,
  min(date) AS min_date, max(date) AS max_date, count(DISTINCT trust_code) AS distinct_trusts,
  count(DISTINCT region_name) AS distinct_regions, count(DISTINCT lower(trim(metric_name))) AS distinct_metrics
FROM daily_pressure
UNION ALL SELECT 'fact_ga_beds', count(*), count(DISTINCT date), min(date), max(date), count(DISTINCT trust_code),
  count(DISTINCT region_name), 4 FROM ga
UNION ALL SELECT 'fact_flu_beds', count(*), count(DISTINCT date), min(date), max(date), count(DISTINCT trust_code),
  count(DISTINCT region_name), 2 FROM fl
UNION ALL SELECT 'fact_cc_adult', count(*), count(DISTINCT date), min(date), max(date), count(DISTINCT trust_code),
  count(DISTINCT region_name), 2 FROM cc
"""

EXTERNAL_SUMMARY = """
SELECT 'weather_daily' AS table_name, count(*) AS total_records, count(DISTINCT date) AS distinct_dates,
  min(date) AS min_date, max(date) AS max_date, count(DISTINCT city) AS distinct_cities, 0 AS distinct_keywords
FROM weather_daily
UNION ALL
SELECT 'search_trends', count(*), count(DISTINCT date), min(date), max(date), 0, count(DISTINCT lower(trim(keyword)))
FROM search_trends
"""

DATE_ALIGNMENT = """
SELECT 'capacity' AS source, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS days
FROM daily_pressure
UNION ALL SELECT 'weather', min(date), max(date), count(DISTINCT date) FROM weather_daily
UNION ALL SELECT 'search', min(date), max(date), count(DISTINCT date) FROM search_trends
"""

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM {t}"""
    for t, c in [("weather_daily", c) for c in (
        "latitude", "longitude", "temp_max", "temp_min", "temp_mean", "precipitation_sum", "rain_sum",
        "snowfall_sum", "precipitation_hours", "wind_speed_max")] + [("daily_pressure", "metric_value")]
)

VALUE_COUNTS = """
SELECT * FROM (
  SELECT 'city' AS column_name, city AS value, count(*) AS n FROM weather_daily WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'keyword', keyword, count(*) FROM search_trends WHERE keyword IS NOT NULL GROUP BY keyword
) ORDER BY column_name, n DESC, value
"""

DISTINCT_VALUES = """
SELECT list, CAST(row_number() OVER (PARTITION BY list ORDER BY value ASC NULLS FIRST) AS INTEGER) AS position, value
FROM (
  SELECT DISTINCT 'metric_name' AS list, metric_name AS value FROM daily_pressure
  UNION ALL SELECT DISTINCT 'region_name', region_name FROM organisations
  UNION ALL SELECT DISTINCT 'city', city FROM weather_daily
)
"""

ORPHAN_KEY_COUNTS = _with(_WIDE_CTES, "dd AS (SELECT DISTINCT date FROM daily_pressure)") + """
SELECT 'FK Check' AS check_type, 'daily_pressure' AS table_name, 'org_key -> organisations' AS relation,
  count(*) AS mismatched_count
FROM daily_pressure f LEFT JOIN organisations d ON f.org_key = d.org_key WHERE d.org_key IS NULL
UNION ALL SELECT 'FK Check', 'daily_pressure', 'service_key -> services', count(*)
FROM daily_pressure f LEFT JOIN services d ON f.service_key = d.service_key WHERE d.service_key IS NULL
UNION ALL SELECT 'FK Check', 'daily_pressure', 'date -> dim_date', count(*)
FROM daily_pressure f LEFT JOIN dd d ON f.date = d.date WHERE d.date IS NULL
UNION ALL SELECT 'FK Check', 'fact_ga_beds', 'org_key', count(*)
FROM ga f LEFT JOIN organisations d ON f.org_key = d.org_key WHERE d.org_key IS NULL
UNION ALL SELECT 'FK Check', 'fact_ga_beds', 'date', count(*) FROM ga f LEFT JOIN dd d ON f.date = d.date WHERE d.date IS NULL
UNION ALL SELECT 'FK Check', 'fact_flu_beds', 'org_key', count(*)
FROM fl f LEFT JOIN organisations d ON f.org_key = d.org_key WHERE d.org_key IS NULL
UNION ALL SELECT 'FK Check', 'fact_flu_beds', 'date', count(*) FROM fl f LEFT JOIN dd d ON f.date = d.date WHERE d.date IS NULL
UNION ALL SELECT 'FK Check', 'fact_cc_adult', 'org_key', count(*)
FROM cc f LEFT JOIN organisations d ON f.org_key = d.org_key WHERE d.org_key IS NULL
UNION ALL SELECT 'FK Check', 'fact_cc_adult', 'date', count(*) FROM cc f LEFT JOIN dd d ON f.date = d.date WHERE d.date IS NULL
"""

NULL_NEGATIVE_AUDIT = _with(_WIDE_CTES) + """
SELECT 'daily_pressure' AS table_name, count(*) AS total_rows,
  CAST(sum(CASE WHEN metric_value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_metrics,
  CAST(sum(CASE WHEN metric_value < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_metrics
FROM daily_pressure
UNION ALL SELECT 'fact_ga_beds', count(*),
  CAST(sum(CASE WHEN beds_open IS NULL OR beds_occupied IS NULL THEN 1 ELSE 0 END) AS BIGINT),
  CAST(sum(CASE WHEN beds_open < 0 OR beds_occupied < 0 THEN 1 ELSE 0 END) AS BIGINT) FROM ga
UNION ALL SELECT 'fact_flu_beds', count(*),
  CAST(sum(CASE WHEN flu_beds_occupied IS NULL OR flu_cc_beds_occupied IS NULL THEN 1 ELSE 0 END) AS BIGINT),
  CAST(sum(CASE WHEN flu_beds_occupied < 0 OR flu_cc_beds_occupied < 0 THEN 1 ELSE 0 END) AS BIGINT) FROM fl
UNION ALL SELECT 'fact_cc_adult', count(*),
  CAST(sum(CASE WHEN cc_adult_beds_open IS NULL OR cc_adult_beds_occupied IS NULL THEN 1 ELSE 0 END) AS BIGINT),
  CAST(sum(CASE WHEN cc_adult_beds_open < 0 OR cc_adult_beds_occupied < 0 THEN 1 ELSE 0 END) AS BIGINT) FROM cc
"""

FACT_QUARANTINE = """
WITH checked AS (
  SELECT f.*, concat_ws(',',
    CASE WHEN NOT EXISTS (SELECT 1 FROM organisations o WHERE o.org_key = f.org_key) THEN 'org_key' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM services s WHERE s.service_key = f.service_key) THEN 'service_key' END,
    CASE WHEN f.metric_value IS NULL THEN 'missing_value' END,
    CASE WHEN f.metric_value < 0 THEN 'negative_value' END,
    CASE WHEN EXISTS (SELECT 1 FROM organisations o WHERE o.org_key = f.org_key)
          AND lower(trim(f.metric_name)) IN ('beds_occupied', 'cc_adult_beds_occupied')
          AND f.metric_value > (SELECT max(x.metric_value) FROM daily_pressure x WHERE x.date = f.date AND x.org_key = f.org_key
                                AND lower(trim(x.metric_name)) = replace(lower(trim(f.metric_name)), 'occupied', 'open'))
         THEN 'over_capacity' END) AS reasons
  FROM daily_pressure f
)
SELECT * FROM checked WHERE reasons != ''
"""

KEY_UNIQUENESS = """
SELECT 'organisations' AS table_name, count(*) AS total, count(DISTINCT trust_code) AS unique_codes FROM organisations
UNION ALL SELECT 'services', count(*), count(DISTINCT service_category) FROM services
"""

CAPACITY_CONSISTENCY = _with(_WIDE_CTES) + """
SELECT 'fact_ga_beds' AS table_name, count(*) AS total_issues,
  CAST(sum(CASE WHEN beds_occupied > beds_open THEN 1 ELSE 0 END) AS BIGINT) AS occupancy_exceeds_capacity,
  max(CASE WHEN beds_open > 0 THEN beds_occupied * 100.0 / beds_open ELSE 0.0 END) AS max_occupancy_rate
FROM ga WHERE beds_open IS NOT NULL AND beds_occupied IS NOT NULL
UNION ALL
SELECT 'fact_cc_adult', count(*),
  CAST(sum(CASE WHEN cc_adult_beds_occupied > cc_adult_beds_open THEN 1 ELSE 0 END) AS BIGINT),
  max(CASE WHEN cc_adult_beds_open > 0 THEN cc_adult_beds_occupied * 100.0 / cc_adult_beds_open ELSE 0.0 END)
FROM cc WHERE cc_adult_beds_open IS NOT NULL AND cc_adult_beds_occupied IS NOT NULL
"""

ONE_TO_ONE_VIOLATIONS = """
SELECT 'Duplicate Names for Code' AS issue_type, trust_code AS value, count(DISTINCT trust_name) AS n
FROM organisations WHERE trust_name IS NOT NULL GROUP BY trust_code HAVING count(DISTINCT trust_name) > 1
UNION ALL
SELECT 'Duplicate Codes for Name', trust_name, count(DISTINCT trust_code)
FROM organisations WHERE trust_code IS NOT NULL GROUP BY trust_name HAVING count(DISTINCT trust_code) > 1
"""

NULLS_BY_REGION = """
SELECT 'Nulls by Region' AS analysis_type, region_name, count(*) AS null_count
FROM daily_pressure WHERE metric_value IS NULL GROUP BY region_name ORDER BY null_count DESC, region_name
"""

NULLS_BY_DATE = """
SELECT 'Nulls by Date' AS analysis_type, strftime(date, '%Y-%m-%d') AS date_str, count(*) AS null_count
FROM daily_pressure WHERE metric_value IS NULL GROUP BY date HAVING count(*) > 50 ORDER BY null_count DESC, date_str
"""

MAPPING_COMPLETENESS = """
SELECT r.region_name AS region, rc.city AS mapped_city,
  CASE WHEN rc.city IS NULL THEN 'NO MAPPING' ELSE 'MAPPED' END AS status
FROM (SELECT DISTINCT region_name FROM organisations) r LEFT JOIN region_cities rc ON rc.region_name = r.region_name
ORDER BY CASE WHEN rc.city IS NULL THEN 0 ELSE 1 END, region NULLS FIRST
"""

TRUSTS_PER_REGION = """
SELECT region_name, count(DISTINCT trust_code) AS trust_count FROM organisations GROUP BY region_name
ORDER BY trust_count DESC, region_name NULLS FIRST
"""

WEATHER_COVERAGE = """
SELECT o.region_name, count(DISTINCT o.trust_code) AS trust_count,
  CASE WHEN (SELECT count(*) FROM city_regions c WHERE c.region_name = o.region_name) > 0
       THEN 'Covered - ' || (SELECT string_agg(c.city, '/' ORDER BY c.city) FROM city_regions c
                             WHERE c.region_name = o.region_name)
       WHEN (SELECT count(*) FROM region_cities r WHERE r.region_name = o.region_name) > 0
       THEN 'Missing - Using ' || (SELECT min(r.city) FROM region_cities r WHERE r.region_name = o.region_name)
            || ' as proxy'
       ELSE 'Unknown Coverage' END AS weather_coverage_status
FROM organisations o GROUP BY o.region_name ORDER BY trust_count DESC, o.region_name NULLS FIRST
"""

WEATHER_RECORDS_BY_REGION = """
SELECT c.region_name, w.city, count(*) AS weather_records
FROM weather_daily w JOIN city_regions c ON c.city = w.city GROUP BY c.region_name, w.city ORDER BY 1, 2
"""

WEATHER_TRAILING_WINDOW = """
SELECT * FROM weather_daily WHERE date BETWEEN DATE '2025-11-21' - 730 AND DATE '2025-11-21'
"""

DATE_COLUMN_AUDIT = """
SELECT 'daily_pressure' AS table_name, 'date' AS column_name, 'date' AS data_type, count(date) AS non_null,
  CAST(0 AS BIGINT) AS unparseable FROM daily_pressure
UNION ALL
SELECT 'daily_pressure', 'date_key', 'int', count(date_key),
  count(*) FILTER (WHERE date_key IS NOT NULL AND (NOT regexp_full_match(CAST(date_key AS VARCHAR), '[0-9]{8}')
                   OR try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NULL))
FROM daily_pressure
UNION ALL SELECT 'weather_daily', 'date', 'date', count(date), 0 FROM weather_daily
UNION ALL SELECT 'search_trends', 'date', 'date', count(date), 0 FROM search_trends
UNION ALL
SELECT 'sheet_cells', 'text', 'string', count(text),
  count(*) FILTER (WHERE text IS NOT NULL AND (NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                   OR try_strptime(substr(text, 1, 10), '%Y-%m-%d') IS NULL))
FROM sheet_cells WHERE cell_type = 'date'
"""

CSV_EXPORT_ROUNDTRIP = "SELECT org_key, trust_code, trust_name, region_name FROM organisations"

PARQUET_EXPORT_ROUNDTRIP = (
    "SELECT date, date_key, org_key, service_key, trust_code, region_name, metric_name, metric_value FROM daily_pressure"
)

WAREHOUSE_PUBLISH = _with(_CAPACITY_CTES) + """
SELECT 'hospital_capacity' AS view_name, count(*) AS row_count FROM hc
UNION ALL SELECT 'dashboard_capacity', count(*) FROM hc
UNION ALL SELECT 'seasonal_pressure', count(*) FROM sp
UNION ALL SELECT 'trend_correlation', count(*) FROM tc
"""

# ---------------------------------------------------------------------------
# Landed payloads
# ---------------------------------------------------------------------------

WEATHER_PAYLOAD_INGEST = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id) AS k FROM weather_payloads) WHERE k = 1),
ax AS (
  SELECT *, CASE WHEN step > 0 AND time_end > time THEN CAST(ceil((time_end - time) / step) AS INTEGER) ELSE 0 END AS n
  FROM p
),
ok AS (
  SELECT * FROM ax WHERE len(variables) = 8
    AND coalesce(list_bool_and(list_transform(variables, lambda a: coalesce(len(a) = n, false))), true)
),
pts AS (SELECT *, unnest(range(n)) AS i FROM ok),
vals AS (
  SELECT DATE '1970-01-01' + CAST(floor((time + i * step) / 86400) AS INTEGER) AS date, city, latitude, longitude,
    fetch_id, fetched_at, i,
    variables[1][i + 1] AS temp_max, variables[2][i + 1] AS temp_min, variables[3][i + 1] AS temp_mean,
    variables[4][i + 1] AS precipitation_sum, variables[5][i + 1] AS rain_sum, variables[6][i + 1] AS snowfall_sum,
    variables[7][i + 1] AS precipitation_hours, variables[8][i + 1] AS wind_speed_max
  FROM pts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, fetch_id DESC, i) AS r FROM vals
)
SELECT date, city, latitude, longitude,
  CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
  CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
  CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END AS temp_mean,
  CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precipitation_sum,
  CASE WHEN isnan(rain_sum) THEN NULL ELSE rain_sum END AS rain_sum,
  CASE WHEN isnan(snowfall_sum) THEN NULL ELSE snowfall_sum END AS snowfall_sum,
  CASE WHEN isnan(precipitation_hours) THEN NULL ELSE precipitation_hours END AS precipitation_hours,
  CASE WHEN isnan(wind_speed_max) THEN NULL ELSE wind_speed_max END AS wind_speed_max,
  fetch_id
FROM ranked WHERE r = 1
"""

TRENDS_PAYLOAD_INGEST = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id) AS k FROM trend_payloads) WHERE k = 1),
pts AS (
  SELECT fetch_id, fetched_at, lower(trim(keyword)) AS keyword, unnest(points) AS pt,
    unnest(range(len(points))) AS pos
  FROM p WHERE len(points) > 0
),
ranked AS (
  SELECT pt.date AS date, keyword, pt.value AS search_volume, fetch_id,
    row_number() OVER (PARTITION BY keyword, pt.date ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS r
  FROM pts
)
SELECT date, keyword, search_volume, fetch_id FROM ranked WHERE r = 1
"""

SEARCH_INTEREST_RESCALED = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, lower(trim(keyword)) AS keyword, points FROM trend_payloads),
listed AS (SELECT fetch_id, keyword, fetched_at, unnest(points) AS pt, unnest(range(len(points))) AS pos FROM p WHERE len(points) > 0),
pts AS (
  SELECT fetch_id, keyword, fetched_at, pt.date AS date, pt.value AS value, coalesce(pt.isPartial, false) AS part
  FROM listed WHERE pt.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, pt.date ORDER BY pos DESC) = 1
),
f AS (
  SELECT keyword, fetch_id, row_number() OVER (PARTITION BY keyword ORDER BY fetched_at DESC, fetch_id DESC) AS k
  FROM pts GROUP BY keyword, fetch_id, fetched_at HAVING max(value) > 0
),
pair AS (
  SELECT o.fetch_id AS older, n.fetch_id AS newer, sum(o.value) AS own, sum(n.value) AS other
  FROM pts o JOIN pts n ON n.keyword = o.keyword AND n.date = o.date AND n.fetch_id != o.fetch_id
  WHERE o.value IS NOT NULL AND n.value IS NOT NULL AND NOT o.part AND NOT n.part
  GROUP BY ALL HAVING sum(o.value) > 0 AND sum(n.value) > 0
),
walk AS (
  SELECT keyword, k, fetch_id AS linked, CAST(1 AS DOUBLE) AS scale FROM f WHERE k = 1
  UNION ALL
  SELECT f.keyword, f.k, CASE WHEN pair.older IS NULL THEN w.linked ELSE f.fetch_id END,
    CASE WHEN pair.older IS NULL THEN w.scale ELSE w.scale * pair.other / pair.own END
  FROM walk w JOIN f ON f.keyword = w.keyword AND f.k = w.k + 1 LEFT JOIN pair ON pair.older = f.fetch_id AND pair.newer = w.linked
)
SELECT pts.date, pts.keyword, pts.value * w.scale AS search_interest, pts.fetch_id, w.scale
FROM pts JOIN f ON f.fetch_id = pts.fetch_id JOIN walk w ON w.keyword = f.keyword AND w.k = f.k AND w.linked = f.fetch_id
WHERE pts.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pts.keyword, pts.date ORDER BY f.k) = 1
"""

# ---------------------------------------------------------------------------
# Workbook extraction
# ---------------------------------------------------------------------------

_WORKBOOK_CTES = """
fc AS (SELECT file, count(*) AS n FROM sheet_cells GROUP BY file),
same AS (
  SELECT a.file AS f1, b.file AS f2 FROM fc a JOIN fc b ON a.n = b.n
  WHERE (SELECT count(*) FROM sheet_cells x JOIN sheet_cells y
           ON y.file = b.file AND x.sheet = y.sheet AND x.row_idx = y.row_idx AND x.col_idx = y.col_idx
          AND x.cell_type = y.cell_type AND x.text = y.text
         WHERE x.file = a.file) = a.n
),
dup AS (SELECT f1 AS file, min(f2) AS kept_file, count(*) AS copies FROM same GROUP BY f1),
cells AS (
  SELECT c.* FROM sheet_cells c JOIN dup d ON d.file = c.file AND d.kept_file = c.file
  WHERE c.sheet IN ('Total G&A beds', 'Adult G&A beds', 'Adult critical care', 'Flu', 'RSV')
),
hdr AS (
  SELECT h.file, h.sheet, h.col_idx, trim(h.text, E' \\t\\r\\n') AS header,
    (SELECT try_strptime(substr(d.text, 1, 10), '%Y-%m-%d')::DATE FROM cells d
      WHERE d.file = h.file AND d.sheet = h.sheet AND d.row_idx = 13 AND d.cell_type = 'date'
        AND d.col_idx >= 5 AND d.col_idx <= h.col_idx ORDER BY d.col_idx DESC LIMIT 1) AS date
  FROM cells h WHERE h.row_idx = 14 AND h.col_idx >= 5
),
hm AS (SELECT * FROM hdr WHERE header <> '' AND date IS NOT NULL),
tr AS (
  SELECT file, sheet, row_idx,
    max(CASE WHEN col_idx = 1 THEN text END) AS region,
    max(CASE WHEN col_idx = 3 THEN text END) AS trust_code,
    max(CASE WHEN col_idx = 4 THEN text END) AS trust_name
  FROM cells WHERE row_idx >= 15 AND col_idx IN (1, 3, 4) GROUP BY file, sheet, row_idx
),
kept_rows AS (
  SELECT * FROM tr WHERE trust_code IS NOT NULL AND trust_name IS NOT NULL AND upper(trim(trust_name, E' \\t\\r\\n')) <> 'ENGLAND'
),
mc AS (
  SELECT c.file, c.sheet, c.row_idx, c.col_idx, c.text, k.region, k.trust_code, k.trust_name, hm.date,
    c.sheet || '_' || hm.header AS metric,
    CASE WHEN regexp_full_match(trim(c.text, E' \\t\\r\\n'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CAST(trim(c.text, E' \\t\\r\\n') AS DOUBLE) END AS value
  FROM cells c
  JOIN kept_rows k ON k.file = c.file AND k.sheet = c.sheet AND k.row_idx = c.row_idx
  JOIN hm ON hm.file = c.file AND hm.sheet = c.sheet AND hm.col_idx = c.col_idx
  WHERE c.row_idx >= 15 AND c.col_idx >= 5
),
ex AS (
  SELECT CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS snapshot_date, date, region,
    trust_code, trust_name, metric, value, sheet, file
  FROM mc WHERE value IS NOT NULL
)
"""

WORKBOOK_DUPLICATES = _with(_WORKBOOK_CTES) + """
SELECT file, kept_file, file <> kept_file AS is_copy, copies FROM dup
"""

SITREP_WORKBOOK_EXTRACT = _with(_WORKBOOK_CTES) + """
SELECT snapshot_date, date, region, trust_code, trust_name, metric, value FROM ex
"""

SITREP_REJECTED_VALUES = _with(_WORKBOOK_CTES) + """
SELECT file, sheet, row_idx, col_idx, trust_code, metric, date, text FROM mc WHERE value IS NULL
"""

EXTRACTION_SUMMARY = _with(_WORKBOOK_CTES) + """
SELECT count(*) AS records, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS days,
  count(DISTINCT trust_name) AS trusts, count(DISTINCT metric) AS metrics_count,
  (SELECT string_agg(m, chr(10) ORDER BY m) FROM (SELECT DISTINCT metric AS m FROM ex)) AS metrics,
  (SELECT string_agg(r, chr(10) ORDER BY r) FROM (SELECT DISTINCT region AS r FROM ex WHERE region IS NOT NULL)) AS regions
FROM ex
"""

_DIMS_CTES = """
latest AS (
  SELECT trust_code, trust_name, region,
    row_number() OVER (PARTITION BY trust_code ORDER BY snapshot_date DESC, trust_name, region NULLS LAST) AS r
  FROM ex
),
dorg AS (
  SELECT row_number() OVER (ORDER BY trust_code) AS org_key, trust_code, trust_name, region AS region_name
  FROM latest WHERE r = 1
),
dsvc AS (
  SELECT row_number() OVER (ORDER BY sheet) AS service_key, sheet AS service_category
  FROM (SELECT DISTINCT sheet FROM ex)
)
"""

DIM_ORGANISATION_BUILD = _with(_WORKBOOK_CTES, _DIMS_CTES) + "SELECT org_key, trust_code, trust_name, region_name FROM dorg"

ORGANISATION_DIMENSION_MERGE = _with(_WORKBOOK_CTES, """
landed AS (
  SELECT trust_code, min(trust_name) AS trust_name, min(region) AS region
  FROM (SELECT *, rank() OVER (PARTITION BY trust_code ORDER BY snapshot_date DESC NULLS LAST) AS r FROM ex) WHERE r = 1
  GROUP BY trust_code
)""") + """
SELECT o.org_key, o.trust_code, CASE WHEN l.trust_code IS NULL THEN o.trust_name ELSE l.trust_name END AS trust_name,
  coalesce(l.region, o.region_name) AS region_name
FROM organisations o LEFT JOIN landed l
  ON l.trust_code = o.trust_code AND o.org_key = (SELECT max(x.org_key) FROM organisations x WHERE x.trust_code = o.trust_code)
UNION ALL
SELECT row_number() OVER (ORDER BY trust_code)
    + coalesce((SELECT max(k) FROM (SELECT org_key AS k FROM organisations UNION ALL SELECT org_key FROM daily_pressure)), 0),
  trust_code, trust_name, region
FROM landed WHERE trust_code NOT IN (SELECT trust_code FROM organisations)
"""

DIM_SERVICE_BUILD = _with(_WORKBOOK_CTES, _DIMS_CTES) + "SELECT service_key, service_category FROM dsvc"

_CANONICAL_CASE = """CASE metric
    WHEN 'Total G&A beds_Open' THEN 'beds_open' WHEN 'Total G&A beds_Occupied' THEN 'beds_occupied'
    WHEN 'Total G&A beds_Unavailable (non-COVID)' THEN 'beds_unavailable_non_covid'
    WHEN 'Adult G&A beds_Open' THEN 'adult_ga_beds_open' WHEN 'Adult G&A beds_Occupied' THEN 'adult_ga_beds_occupied'
    WHEN 'Adult critical care_Open' THEN 'cc_adult_beds_open'
    WHEN 'Adult critical care_Occupied' THEN 'cc_adult_beds_occupied'
    WHEN 'Flu_G&A beds occupied' THEN 'flu_beds_occupied' WHEN 'Flu_CC beds occupied' THEN 'flu_cc_beds_occupied'
    WHEN 'RSV_Beds occupied' THEN 'rsv_beds_occupied'
    ELSE lower(regexp_replace(metric, '[^A-Za-z0-9]+', '_', 'g')) END"""

STAR_SCHEMA_REFRESH = _with(_WORKBOOK_CTES, _DIMS_CTES) + f"""
SELECT e.date, CAST(strftime(e.date, '%Y%m%d') AS INTEGER) AS date_key, d.org_key, s.service_key, e.trust_code,
  d.region_name, {_CANONICAL_CASE} AS metric_name, e.value AS metric_value
FROM ex e LEFT JOIN dorg d ON d.trust_code = e.trust_code LEFT JOIN dsvc s ON s.service_category = e.sheet
"""

NATIONAL_TOTAL_RECONCILIATION = _with(_WORKBOOK_CTES, """
national AS (
  SELECT file, sheet, min(row_idx) AS row_idx FROM cells
  WHERE row_idx >= 15 AND col_idx = 4 AND upper(trim(text, E' \\t\\r\\n')) = 'ENGLAND' GROUP BY file, sheet
),
printed AS (
  SELECT c.file, c.sheet, c.col_idx, hm.date, c.sheet || '_' || hm.header AS metric,
    CASE WHEN regexp_full_match(trim(c.text, E' \\t\\r\\n'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CAST(trim(c.text, E' \\t\\r\\n') AS DOUBLE) END AS national_total
  FROM cells c
  JOIN national n ON n.file = c.file AND n.sheet = c.sheet AND n.row_idx = c.row_idx
  JOIN hm ON hm.file = c.file AND hm.sheet = c.sheet AND hm.col_idx = c.col_idx
)""") + """
SELECT p.file, p.sheet, p.col_idx, p.date, p.metric, p.national_total, coalesce(sum(m.value), 0.0) AS trust_total,
  count(m.value) AS trusts, p.national_total - coalesce(sum(m.value), 0.0) AS difference
FROM printed p LEFT JOIN mc m ON m.file = p.file AND m.sheet = p.sheet AND m.col_idx = p.col_idx
GROUP BY p.file, p.sheet, p.col_idx, p.date, p.metric, p.national_total
"""

PUBLISHED_FIGURE_REVISIONS = _with(_WORKBOOK_CTES, """
fig AS (
  SELECT date, trust_code, metric, snapshot_date, max(value) AS value FROM ex
  WHERE snapshot_date IS NOT NULL GROUP BY ALL
)""") + """
SELECT n.date, n.trust_code, n.metric, n.snapshot_date, o.snapshot_date AS previous_snapshot, o.value AS previous_value,
  n.value, n.value - o.value AS change
FROM fig n JOIN fig o ON o.date = n.date AND o.trust_code = n.trust_code AND o.metric = n.metric
  AND o.snapshot_date = (SELECT max(b.snapshot_date) FROM fig b WHERE b.date = n.date AND b.trust_code = n.trust_code
                         AND b.metric = n.metric AND b.snapshot_date < n.snapshot_date)
WHERE n.value <> o.value
"""

PRESSURE_FACT_MERGE = _with(_WORKBOOK_CTES, f"""
nw AS (SELECT snapshot_date, date, trust_code, {_CANONICAL_CASE} AS metric_name, value FROM ex),
best AS (
  SELECT date, trust_code, lower(trim(metric_name)) AS mkey,
    arg_max(metric_name, (snapshot_date, value)) AS metric_name, arg_max(value, (snapshot_date, value)) AS value
  FROM nw GROUP BY 1, 2, 3
),
ko AS (
  SELECT trust_code, arg_max(org_key, org_key) AS org_key, arg_max(region_name, org_key) AS region_name
  FROM organisations GROUP BY trust_code
)""") + """
SELECT f.date, f.date_key, f.org_key, f.service_key, f.trust_code, f.region_name, f.metric_name, f.metric_value
FROM daily_pressure f
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.date = f.date AND b.trust_code = f.trust_code
                  AND b.mkey = lower(trim(f.metric_name)))
UNION ALL
SELECT b.date, CAST(strftime(b.date, '%Y%m%d') AS INTEGER), k.org_key,
  CASE WHEN b.metric_name LIKE 'beds\\_%' ESCAPE '\\' OR b.metric_name LIKE 'adult\\_ga\\_%' ESCAPE '\\' THEN 1
       WHEN b.metric_name LIKE 'cc\\_adult\\_%' ESCAPE '\\' THEN 2 WHEN b.metric_name LIKE 'flu\\_%' ESCAPE '\\' THEN 3
       WHEN b.metric_name LIKE 'rsv\\_%' ESCAPE '\\' THEN 4 END,
  b.trust_code, k.region_name, b.metric_name, b.value
FROM best b LEFT JOIN ko k ON k.trust_code = b.trust_code
"""

# The dashboard view over warehouse tables into which all landings were merged.
DAILY_DASHBOARD_REFRESH = f"""
WITH merged_fact AS ({PRESSURE_FACT_MERGE}),
landed_weather AS ({WEATHER_PAYLOAD_INGEST}),
landed_trends AS ({TRENDS_PAYLOAD_INGEST}),
merged_weather AS (
  SELECT * FROM weather_daily w WHERE NOT EXISTS (SELECT 1 FROM landed_weather l WHERE l.city = w.city AND l.date = w.date)
  UNION ALL BY NAME SELECT * EXCLUDE (fetch_id) FROM landed_weather
),
merged_trends AS (
  SELECT * FROM search_trends t
  WHERE NOT EXISTS (SELECT 1 FROM landed_trends l WHERE l.keyword = lower(trim(t.keyword)) AND l.date = t.date)
  UNION ALL BY NAME SELECT * EXCLUDE (fetch_id) FROM landed_trends
)
SELECT * FROM ({DASHBOARD_CAPACITY_VIEW.replace("daily_pressure", "merged_fact").replace("weather_daily", "merged_weather")
                .replace("search_trends", "merged_trends")})
"""

INGEST_SUMMARY = _with(_WORKBOOK_CTES) + f"""
SELECT 'capacity' AS source, count(*) AS rows, 7 AS columns, min(date) AS start_date, max(date) AS end_date,
  CAST(NULL AS VARCHAR) AS items, CASE WHEN count(*) = 0 THEN 'EMPTY' ELSE 'OK' END AS status FROM ex
UNION ALL
SELECT 'weather', count(*), 13, min(date), max(date),
  CASE WHEN count(*) > 0 THEN (SELECT string_agg(DISTINCT city, ', ' ORDER BY city) FROM ({WEATHER_PAYLOAD_INGEST})) END,
  CASE WHEN count(*) = 0 THEN 'EMPTY' ELSE 'OK' END FROM ({WEATHER_PAYLOAD_INGEST})
UNION ALL
SELECT 'search', count(*), 4, min(date), max(date),
  CASE WHEN count(*) > 0 THEN (SELECT string_agg(DISTINCT keyword, ', ' ORDER BY keyword) FROM ({TRENDS_PAYLOAD_INGEST})) END,
  CASE WHEN count(*) = 0 THEN 'EMPTY' ELSE 'OK' END FROM ({TRENDS_PAYLOAD_INGEST})
"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str)
    }

# Columns of the profiled warehouse tables, in order, with the type each is read as.
PROFILED_COLUMNS = {
    "daily_pressure": [("date", "date"), ("date_key", "int"), ("org_key", "bigint"), ("service_key", "bigint"),
                       ("trust_code", "string"), ("region_name", "string"), ("metric_name", "string"),
                       ("metric_value", "double")],
    "organisations": [("org_key", "bigint"), ("trust_code", "string"), ("trust_name", "string"),
                      ("region_name", "string")],
    "services": [("service_key", "bigint"), ("service_category", "string")],
    "region_cities": [("region_name", "string"), ("city", "string")],
    "city_regions": [("city", "string"), ("region_name", "string")],
    "weather_daily": [("date", "date"), ("city", "string"), ("latitude", "double"), ("longitude", "double"),
                      ("temp_max", "double"), ("temp_min", "double"), ("temp_mean", "double"),
                      ("precipitation_sum", "double"), ("rain_sum", "double"), ("snowfall_sum", "double"),
                      ("precipitation_hours", "double"), ("wind_speed_max", "double")],
    "search_trends": [("date", "date"), ("search_volume", "bigint"), ("keyword", "string")],
}

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{ty}' AS data_type, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"CAST(max(length({c})) AS INTEGER)" if ty == "string" else "CAST(NULL AS INTEGER)")
    + f" AS max_length FROM {t}"
    for t, cols in PROFILED_COLUMNS.items()
    for i, (c, ty) in enumerate(cols)
)

SHEET_EXTRACTION_REPORT = _with(_WORKBOOK_CTES) + """
SELECT p.file, p.sheet, coalesce(h.c, 0) AS "columns", coalesce(t.c, 0) AS trust_rows,
  coalesce(m.e, 0) AS extracted, coalesce(m.r, 0) AS rejected,
  CASE WHEN coalesce(m.e, 0) > 0 THEN 'OK' ELSE 'SKIPPED' END AS status
FROM (SELECT DISTINCT file, sheet FROM cells) p
LEFT JOIN (SELECT file, sheet, count(*) AS c FROM hm GROUP BY file, sheet) h ON h.file = p.file AND h.sheet = p.sheet
LEFT JOIN (SELECT file, sheet, count(*) AS c FROM kept_rows GROUP BY file, sheet) t ON t.file = p.file AND t.sheet = p.sheet
LEFT JOIN (SELECT file, sheet, count(value) AS e, count(*) FILTER (WHERE value IS NULL) AS r FROM mc GROUP BY file, sheet) m
  ON m.file = p.file AND m.sheet = p.sheet
"""


def _latest_rows(table: str, n: int = 5) -> str:
    others = [c for c, _ in PROFILED_COLUMNS[table] if c != "date"]
    order = ", ".join(["date DESC NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in others])
    text = " || ' | ' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in others)
    return (
        f"SELECT * FROM (SELECT '{table}' AS table_name, "
        f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, date, {text} AS row_text "
        f"FROM {table}) WHERE rank <= {n}"
    )


LATEST_ROWS_PREVIEW = "\nUNION ALL\n".join(_latest_rows(t) for t in ("daily_pressure", "weather_daily", "search_trends"))
