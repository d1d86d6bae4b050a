"""DuckDB reference SQL for the only ``learning`` query with a fixed expected result."""

from epiloom.plans.common_sql import RATES_CTE

# Solved by partialling out (Frisch-Waugh-Lovell): each slope is fitted to the predictor residualized on the other one.
CASE_RATE_REGRESSION = f"""
WITH {RATES_CTE},
simple AS (
    SELECT regr_slope(vaccination_rate, male_share) AS v_on_m,
        regr_slope(male_share, vaccination_rate) AS m_on_v,
        count(*) > 2 AND count(DISTINCT male_share) > 1 AND count(DISTINCT vaccination_rate) > 1
            AND regr_r2(male_share, vaccination_rate) < 1 - 1e-12 AS is_unique
    FROM rates),
slopes AS (
    SELECT regr_slope(case_rate, vaccination_rate - v_on_m * male_share) AS v,
        regr_slope(case_rate, male_share - m_on_v * vaccination_rate) AS m
    FROM rates, simple WHERE is_unique),
fit AS (
    SELECT avg(case_rate - v * vaccination_rate - m * male_share) AS intercept,
        any_value(v) AS vaccination_rate, any_value(m) AS male_share, count(*) AS n_locations,
        1 - var_pop(case_rate - v * rates.vaccination_rate - m * rates.male_share)
            / nullif(var_pop(case_rate), 0) AS r_squared
    FROM rates, slopes)
SELECT term, coefficient, n_locations, r_squared
FROM fit UNPIVOT INCLUDE NULLS (coefficient FOR term IN (intercept, vaccination_rate, male_share))
"""
