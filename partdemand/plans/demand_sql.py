"""DuckDB SQL for the `demand` queries."""

from partdemand.plans.shared_sql import OFFERS, SCORES, SERIES, TODAY, build_score_query

_HALF_YEAR_CTES = f"""{SERIES},
half_year AS (
    SELECT part_id, search_date, searches, search_date >= as_of - 7 AS in_7d,
           search_date >= as_of - INTERVAL 3 MONTH AS in_3m, true AS in_6m
    FROM series
    WHERE search_date BETWEEN as_of - INTERVAL 6 MONTH AND as_of
)"""

_SMOOTHED_CTES = f"""{_HALF_YEAR_CTES},
smoothed AS (
    SELECT *, list_reduce(list(searches::DOUBLE) OVER (PARTITION BY part_id ORDER BY search_date),
                          lambda y, x: (29 * y + 2 * x) / 31) AS ewma
    FROM half_year
)"""

_CHART_CTES = f"""
chart_points AS (
    SELECT part_id, captured_at, captured_at::DATE AS as_of, search_date, max(searches) AS searches
    FROM demand
    WHERE searches IS NOT NULL
    GROUP BY ALL
),
charts AS (
    SELECT part_id, captured_at, rating
    FROM (SELECT DISTINCT part_id, captured_at FROM demand)
    LEFT JOIN ({build_score_query('chart_points', 'part_id, captured_at')}) USING (part_id, captured_at)
)"""

SCORE_DEMAND = f"""
WITH {SCORES}
SELECT part_id, zero_share_3m, zero_share_7d, dormant, rating FROM scores
"""

DORMANCY = (
    f"WITH {SCORES} SELECT part_id, zero_share_3m, zero_share_7d, dormant FROM scores"
)

MERGE_DEMAND_HISTORY = f"WITH {SERIES} SELECT * EXCLUDE (as_of) FROM series"

DEMAND_FOR_STOCKED_PARTS = f"""
WITH {SERIES}, {OFFERS}
SELECT part_id, search_date, searches
FROM series
WHERE part_id IN (SELECT part_id FROM current_offers)
"""

DEMAND_HISTORY = f"""
{DEMAND_FOR_STOCKED_PARTS} AND search_date BETWEEN as_of - INTERVAL 12 MONTH AND as_of
"""

TRAILING_WINDOWS = f"WITH {_HALF_YEAR_CTES} SELECT * FROM half_year"

TRAILING_WINDOW_TOTALS = f"""
WITH {_HALF_YEAR_CTES}
SELECT part_id, count(*) FILTER (in_7d) AS points_7d, count(*) FILTER (in_3m) AS points_3m,
       count(*) AS points_6m,
       coalesce(sum(searches) FILTER (in_7d), 0)::BIGINT AS searches_7d,
       coalesce(sum(searches) FILTER (in_3m), 0)::BIGINT AS searches_3m,
       sum(searches)::BIGINT AS searches_6m,
       avg(searches) FILTER (in_7d) / nullif(avg(searches), 0) AS momentum
FROM half_year
GROUP BY part_id
"""

SEARCH_COUNT_DISTRIBUTION = f"""
WITH {_HALF_YEAR_CTES}
SELECT part_id, window_name, searches, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY part_id, window_name) AS share
FROM (
    SELECT *, '3m' AS window_name FROM half_year WHERE in_3m
    UNION ALL
    SELECT *, '7d' FROM half_year WHERE in_7d
)
GROUP BY part_id, window_name, searches
"""

EWMA_SERIES = (
    f"WITH {_SMOOTHED_CTES} SELECT part_id, search_date, searches, ewma FROM smoothed"
)

HOT_SPELLS = f"""
WITH {_SMOOTHED_CTES}
SELECT part_id, min(search_date) AS first_date, max(search_date) AS last_date, count(*) AS points,
       max(ewma) AS peak_ewma, bool_or(search_date = final_date) AS ongoing
FROM (
    SELECT *, max(search_date) OVER (PARTITION BY part_id) AS final_date,
           count(*) FILTER (round(ewma, 6) <= 1)
               OVER (PARTITION BY part_id ORDER BY search_date) AS cold_points_before
    FROM smoothed
)
WHERE round(ewma, 6) > 1
GROUP BY part_id, cold_points_before
"""

DEMAND_SPIKES = f"""
WITH {SERIES},
baselines AS (
    SELECT *, count(*) OVER before AS n, sum(searches) OVER before AS total,
           sum(searches::HUGEINT * searches) OVER before AS squares
    FROM series
    WINDOW before AS (PARTITION BY part_id ORDER BY search_date
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT part_id, search_date, searches, n AS baseline_points, total / n AS baseline_mean
FROM baselines
WHERE searches >= 10 AND n >= 14 AND n * searches > total
  AND (n * searches - total) * (n * searches - total) > 16 * (n * squares - total * total)
"""

FILL_DEMAND_GAPS = f"""
WITH {SCORES},
covered AS (
    SELECT part_id, as_of, unnest(generate_series(
               greatest(min(search_date), as_of - INTERVAL 6 MONTH),
               least(greatest(max(search_date), last_capture), as_of)::TIMESTAMP,
               INTERVAL 1 DAY))::DATE AS search_date
    FROM series
    JOIN (SELECT part_id, max(captured_at)::DATE AS last_capture FROM demand GROUP BY part_id)
        USING (part_id)
    GROUP BY part_id, as_of, last_capture
),
filled AS (
    SELECT part_id, as_of, search_date, coalesce(series.searches, 0) AS searches,
           series.searches IS NULL AS added
    FROM covered LEFT JOIN series USING (part_id, as_of, search_date)
)
SELECT part_id, days_added, scores.rating AS rating_before, refilled.rating AS rating_after
FROM (SELECT part_id, count(*) FILTER (added) AS days_added FROM filled GROUP BY part_id)
JOIN ({build_score_query('filled', 'part_id')}) refilled USING (part_id)
LEFT JOIN scores USING (part_id)
"""

RATING_HISTORY = f"""
WITH {_CHART_CTES}
SELECT *, lag(rating) OVER (PARTITION BY part_id ORDER BY captured_at) AS previous_rating
FROM charts
"""

RATING_AT_REQUEST = f"""
WITH {_CHART_CTES}
SELECT request_id, watchlist.part_id, requested_at, captured_at AS chart_at, rating
FROM watchlist
LEFT JOIN charts ON charts.part_id = watchlist.part_id AND captured_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY captured_at DESC) = 1
"""

RATING_BACKTEST = f"""
WITH {SERIES},
dated AS (
    SELECT part_id, search_date, searches,
           last_day({TODAY} - to_months(unnest([1, 2, 3, 4, 5, 6]))) AS as_of
    FROM series
),
outcomes AS (
    SELECT part_id, as_of, avg(searches) AS outcome
    FROM dated
    WHERE search_date - as_of BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT as_of,
       CASE WHEN dormant THEN 'dormant' WHEN round(rating, 6) > 1 THEN 'hot'
            ELSE 'quiet' END AS band,
       count(*) AS part_count, avg(rating) AS mean_rating, avg(outcome) AS mean_outcome,
       avg(abs(rating - outcome)) AS mean_abs_error, count(*) FILTER (outcome > 1) AS hot_after
FROM ({build_score_query('dated', 'part_id, as_of')}) JOIN outcomes USING (part_id, as_of)
GROUP BY ALL
"""

DORMANCY_THRESHOLD_SWEEP = f"""
WITH {_SMOOTHED_CTES},
parts AS (
    SELECT count(*) FILTER (in_3m AND searches = 0) AS zeros_3m, count(*) FILTER (in_3m) AS all_3m,
           count(*) FILTER (in_7d AND searches = 0) AS zeros_7d, count(*) FILTER (in_7d) AS all_7d,
           arg_max(ewma, search_date) AS level
    FROM smoothed
    GROUP BY part_id
)
SELECT quarter_pct, week_pct, count(level) AS dormant_parts,
       count(*) FILTER (round(level, 6) > 1) AS silenced_hot_parts
FROM (
    SELECT quarter_pct, unnest([50, 71, 85]) AS week_pct
    FROM (SELECT unnest([80, 85, 90, 95]) AS quarter_pct)
)
LEFT JOIN parts ON 100 * zeros_3m > quarter_pct * all_3m AND 100 * zeros_7d > week_pct * all_7d
GROUP BY ALL
"""

FIT_SMOOTHING_SPAN = f"""
WITH {_HALF_YEAR_CTES},
trials AS (
    SELECT part_id, list([searches::DOUBLE, 0] ORDER BY search_date) AS points,
           unnest([7, 14, 30, 60, 90]) AS span
    FROM half_year
    GROUP BY part_id
    HAVING count(*) >= 30
),
losses AS (
    SELECT part_id, span,
           list_reduce(points, lambda so_far, x: [
               so_far[1] + 2 / (span + 1) * (x[1] - so_far[1]), so_far[2] + (x[1] - so_far[1]) ** 2
           ])[2] / (len(points) - 1) AS loss
    FROM trials
)
SELECT part_id, min(span) FILTER (is_best) AS best_span,
       arg_min(loss, span) FILTER (is_best) AS best_loss,
       max(loss) FILTER (span = 30) AS default_loss
FROM (SELECT *, loss <= min(loss) OVER (PARTITION BY part_id) * (1 + 1e-9) AS is_best FROM losses)
GROUP BY part_id
"""

MEASURE_CHART_REVISIONS = """
WITH points AS (
    SELECT part_id, search_date, captured_at, max(searches) AS shown
    FROM demand
    WHERE search_date IS NOT NULL AND searches IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, first_value(shown) OVER newest_first AS final
    FROM points
    WINDOW newest_first AS (PARTITION BY part_id, search_date ORDER BY captured_at DESC)
    QUALIFY row_number() OVER newest_first > 1
)
SELECT (captured_at::DATE - search_date)::INT AS age_days, count(*) AS points,
       count(DISTINCT part_id) AS part_count,
       count(*) FILTER (final > shown) AS raised_points,
       count(*) FILTER (final < shown) AS lowered_points,
       try_cast(sum(shown) AS BIGINT) AS shown_searches,
       try_cast(sum(final) AS BIGINT) AS final_searches,
       sum(shown) / nullif(sum(final), 0) AS completeness
FROM compared
GROUP BY age_days
"""
