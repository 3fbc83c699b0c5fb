"""DuckDB SQL that restates the analysis, for differential tests.

Each constant is one query written as plain SQL over the tables
(expenditure_records, group_rules, excluded_codes, line_offsets) registered
as views under their names.  The SQL shares one chain of common table
expressions, ``WELFARE_CHAIN``, which follows the written definitions
directly: decimal sums, ``quantile_cont`` for medians and the poverty line,
and window functions for ranks.  It is an independent statement of the
results, not a copy of the Spark plans, and is meant for small inputs.
"""

from __future__ import annotations

ONE_STATE = "region = 26"
EVERY_STATE = "region IS NOT NULL"

WELFARE_CHAIN = """
WITH
records AS (
  SELECT DISTINCT record_id, household_id, region, item_code, item_name,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         collected_at, received_at
  FROM expenditure_records
),
prefixes AS (
  SELECT unnest(range(prefix_low, prefix_high + 1)) AS prefix, group_name FROM group_rules
),
state AS (
  SELECT record_id, household_id, region, item_code, item_name, amount
  FROM records WHERE __STATE__
),
classified AS (
  SELECT s.*, CAST(floor(s.item_code / 100000) AS BIGINT) AS prefix,
         coalesce(p.group_name, 'Outras Despesas') AS group_name
  FROM state s LEFT JOIN prefixes p ON CAST(floor(s.item_code / 100000) AS BIGINT) = p.prefix
),
refined AS (
  SELECT * FROM classified
  WHERE item_code IS NULL OR item_code NOT IN (SELECT item_code FROM excluded_codes)
),
tagged AS (
  SELECT 'raw' AS basket, * FROM classified
  UNION ALL
  SELECT 'refined' AS basket, * FROM refined
),
hh_groups AS (
  SELECT basket, region, household_id, group_name,
         coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS amt
  FROM tagged WHERE household_id IS NOT NULL GROUP BY ALL
),
basket_groups AS (SELECT DISTINCT region, basket, group_name FROM hh_groups),
welfare0 AS (
  SELECT basket, household_id, region, CAST(sum(amt) AS DOUBLE) AS nominal
  FROM hh_groups GROUP BY ALL
),
welfare1 AS (SELECT *, nominal / CAST(0.94 AS DOUBLE) AS real FROM welfare0),
welfare AS (
  SELECT basket, household_id, region, nominal, real,
         CASE WHEN real + 1 > 0 THEN ln(real + 1) END AS log_real
  FROM welfare1
),
med AS (
  SELECT region, basket, count(*) AS households, quantile_cont(log_real, 0.5) AS median_log
  FROM welfare WHERE log_real IS NOT NULL GROUP BY ALL
),
mad AS (
  SELECT w.region, w.basket, quantile_cont(abs(w.log_real - m.median_log), 0.5) AS mad
  FROM welfare w JOIN med m USING (region, basket)
  WHERE w.log_real IS NOT NULL GROUP BY ALL
),
bounds AS (
  SELECT m.region, m.basket, m.households, m.median_log, d.mad,
         CAST(1.4826 AS DOUBLE) * d.mad AS sigma,
         m.median_log - CAST(3 AS DOUBLE) * (CAST(1.4826 AS DOUBLE) * d.mad) AS lower,
         m.median_log + CAST(3 AS DOUBLE) * (CAST(1.4826 AS DOUBLE) * d.mad) AS upper
  FROM med m JOIN mad d USING (region, basket)
),
kept AS (
  SELECT w.* FROM welfare w JOIN bounds b USING (region, basket)
  WHERE w.log_real >= b.lower AND w.log_real <= b.upper
),
lines AS (
  SELECT region, basket, count(*) AS households, quantile_cont(real, 0.35) AS line
  FROM kept GROUP BY ALL
),
refined_line AS (SELECT region, line FROM lines WHERE basket = 'refined'),
kept_refined AS (SELECT * FROM kept WHERE basket = 'refined'),
head AS (
  SELECT k.region, k.basket, l.line, count(*) AS households,
         count(*) FILTER (WHERE k.real <= l.line) AS real_poor,
         count(*) FILTER (WHERE k.nominal <= l.line) AS nominal_poor
  FROM kept k JOIN lines l USING (region, basket) GROUP BY ALL
),
kept_groups AS (
  SELECT g.region, g.basket, g.group_name, sum(g.amt) AS amt
  FROM hh_groups g JOIN kept k USING (basket, region, household_id) GROUP BY ALL
),
shares0 AS (
  SELECT b.region, b.basket, b.group_name, CAST(coalesce(k.amt, 0) AS DOUBLE) AS amt
  FROM basket_groups b LEFT JOIN kept_groups k USING (region, basket, group_name)
),
group_shares AS (
  SELECT region, basket, group_name,
         CASE WHEN sum(amt) OVER (PARTITION BY region, basket) = 0 THEN NULL
              ELSE amt / sum(amt) OVER (PARTITION BY region, basket) END AS share
  FROM shares0
),
ranked_groups AS (
  SELECT region, basket,
         CAST(row_number() OVER (PARTITION BY region, basket
                                 ORDER BY share DESC NULLS LAST, group_name) AS INTEGER)
           AS group_rank,
         group_name, share
  FROM group_shares
),
item_amounts AS (
  SELECT region, basket, group_name, item_code, item_name,
         coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS amt
  FROM tagged GROUP BY ALL
),
item_shares AS (
  SELECT region, basket, group_name, item_code, item_name, CAST(amt AS DOUBLE) AS amount,
         CASE WHEN sum(amt) OVER (PARTITION BY region, basket, group_name) = 0 THEN NULL
              ELSE 100 * CAST(amt AS DOUBLE)
                   / CAST(sum(amt) OVER (PARTITION BY region, basket, group_name) AS DOUBLE)
         END AS share_pct
  FROM item_amounts
),
poor AS (
  SELECT k.household_id, k.region, k.nominal, k.real
  FROM kept_refined k JOIN refined_line l USING (region) WHERE k.real <= l.line
),
poor_count AS (SELECT region, count(*) AS n FROM poor GROUP BY ALL),
poor_groups AS (
  SELECT b.region, b.group_name,
         CAST(coalesce(sum(g.amt), 0) AS DOUBLE) / CAST(pc.n AS DOUBLE) AS mean_amount
  FROM basket_groups b
  LEFT JOIN (SELECT h.* FROM hh_groups h JOIN poor p USING (household_id, region)
             WHERE h.basket = 'refined') g USING (region, group_name)
  LEFT JOIN poor_count pc USING (region)
  WHERE b.basket = 'refined' GROUP BY b.region, b.group_name, pc.n
),
poor_group_composition AS (
  SELECT region, group_name, mean_amount,
         CASE WHEN sum(mean_amount) OVER (PARTITION BY region) > 0
              THEN mean_amount / sum(mean_amount) OVER (PARTITION BY region) ELSE 0 END
           AS share_of_total
  FROM poor_groups
),
poor_records AS (
  SELECT r.* FROM refined r JOIN poor p USING (household_id, region)
),
poor_item_means AS (
  SELECT region, item_code, count(*) AS records,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE)
           / CAST(count(amount) AS DOUBLE) AS mean_amount
  FROM poor_records WHERE item_code IS NOT NULL GROUP BY ALL
),
catalogue AS (
  SELECT region, group_name, item_code, count(*) AS records,
         arg_min_null(item_name, record_id) AS item_name
  FROM refined WHERE item_code IS NOT NULL GROUP BY ALL
),
poor_item_composition AS (
  SELECT c.region, c.group_name, c.item_code, c.item_name, m.mean_amount,
         CASE WHEN g.mean_amount > 0 THEN m.mean_amount / g.mean_amount ELSE 0 END
           AS share_of_group,
         CASE WHEN t.total > 0 THEN m.mean_amount / t.total ELSE 0 END AS share_of_total
  FROM catalogue c
  LEFT JOIN poor_item_means m USING (region, item_code)
  LEFT JOIN poor_group_composition g USING (region, group_name)
  LEFT JOIN (SELECT region, sum(mean_amount) AS total FROM poor_group_composition
             GROUP BY ALL) t USING (region)
),
offsets AS (SELECT position, "offset" FROM line_offsets),
sensitivity AS (
  SELECT l.region, o.position, o."offset", l.line * (1 + o."offset") AS threshold
  FROM refined_line l, offsets o
),
sensitivity_counts AS (
  SELECT s.region, s.position, s."offset", s.threshold,
         100 * CAST(count(*) FILTER (WHERE k.real <= s.threshold) AS DOUBLE) / count(*)
           AS real_pct,
         100 * CAST(count(*) FILTER (WHERE k.nominal <= s.threshold) AS DOUBLE) / count(*)
           AS nominal_pct
  FROM sensitivity s JOIN kept_refined k USING (region) GROUP BY ALL
),
line_sensitivity AS (
  SELECT region, CAST(position AS INTEGER) AS position, "offset",
         CASE WHEN "offset" = 0 THEN 'P35'
              ELSE printf('%+d%%', CAST(trunc("offset" * 100) AS INTEGER)) END AS label,
         threshold, real_pct, nominal_pct, real_pct - nominal_pct AS diff_pp
  FROM sensitivity_counts
),
band AS (
  SELECT l.region, p.point,
         CASE WHEN p.point = 10 THEN 1.2 * l.line
              ELSE 0.8 * l.line + p.point * (1.2 * l.line - 0.8 * l.line) / 10 END AS threshold
  FROM refined_line l, (SELECT unnest(range(0, 11)) AS point) p
),
band_counts AS (
  SELECT b.region, CAST(b.point AS INTEGER) AS point, b.threshold,
         CAST(count(*) FILTER (WHERE k.real <= b.threshold) AS DOUBLE) / count(*) AS real_share,
         CAST(count(*) FILTER (WHERE k.nominal <= b.threshold) AS DOUBLE) / count(*)
           AS nominal_share,
         100 * CAST(count(*) FILTER (WHERE k.real <= b.threshold) AS DOUBLE) / count(*)
           AS real_pct,
         100 * CAST(count(*) FILTER (WHERE k.nominal <= b.threshold) AS DOUBLE) / count(*)
           AS nominal_pct
  FROM band b JOIN kept_refined k USING (region) GROUP BY ALL
),
ranked_kept AS (
  SELECT region, basket, household_id, nominal, real,
         row_number() OVER (PARTITION BY region, basket ORDER BY real, household_id) AS position,
         count(*) OVER (PARTITION BY region, basket) AS n
  FROM kept
),
density_grid AS (
  SELECT region, basket, count(*) AS n, stddev_samp(real) * pow(count(*), -0.2) AS h,
         min(real) AS lo, max(real) AS hi
  FROM kept GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(real) > 0
),
density_points AS (
  SELECT g.region, g.basket, p.point, g.n, g.h,
         CASE WHEN p.point = 199 THEN g.hi + 3 * g.h
              ELSE (g.lo - 3 * g.h)
                   + p.point * (((g.hi + 3 * g.h) - (g.lo - 3 * g.h)) / 199) END AS x
  FROM density_grid g, (SELECT unnest(range(0, 200)) AS point) p
),
density AS (
  SELECT d.region, d.basket, CAST(d.point AS INTEGER) AS point, d.x,
         sum(exp(-0.5 * ((d.x - k.real) / d.h) * ((d.x - k.real) / d.h)))
           / (d.n * d.h * sqrt(2 * pi())) AS density
  FROM density_points d JOIN kept k USING (region, basket)
  GROUP BY d.region, d.basket, d.point, d.x, d.n, d.h
)
"""


def _sql(body: str, state: str = ONE_STATE) -> str:
    return WELFARE_CHAIN.replace("__STATE__", state) + body


LOAD_EXPENDITURE_RECORDS_SQL = _sql("SELECT * FROM records")
REGION_RECORDS_SQL = _sql("SELECT * FROM state")
CLASSIFIED_RECORDS_SQL = _sql("SELECT * FROM classified")
REFINED_RECORDS_SQL = _sql("SELECT * FROM refined")
HOUSEHOLD_MATRIX_SQL = _sql("""
SELECT w.basket, w.household_id, w.region, b.group_name,
       CAST(coalesce(g.amt, 0) AS DOUBLE) AS amount
FROM welfare w JOIN basket_groups b USING (region, basket)
LEFT JOIN hh_groups g USING (basket, region, household_id, group_name)
""")
HOUSEHOLD_WELFARE_SQL = _sql("SELECT * FROM welfare")
OUTLIER_BOUNDS_SQL = _sql(
    "SELECT basket, households, median_log, mad, sigma, lower, upper FROM bounds")
KEPT_HOUSEHOLDS_SQL = _sql("SELECT * FROM kept")
TRIMMED_HOUSEHOLDS_SQL = _sql("""
SELECT w.*, CASE WHEN w.log_real IS NULL OR b.lower IS NULL THEN 'undefined'
                 WHEN w.log_real < b.lower THEN 'low' ELSE 'high' END AS side
FROM welfare w LEFT JOIN bounds b USING (region, basket)
WHERE b.lower IS NULL OR w.log_real IS NULL OR w.log_real < b.lower OR w.log_real > b.upper
""")
POVERTY_LINE_SQL = _sql("SELECT basket, line FROM lines")
POVERTY_LINE_BY_REGION_SQL = _sql("SELECT region, basket, line FROM lines", EVERY_STATE)
AUDIT_COUNTS_SQL = _sql("""
SELECT t.basket, t.records,
       CASE WHEN t.basket = 'refined' THEN r.records - t.records ELSE 0 END AS records_removed,
       coalesce(h.households, 0) AS households, coalesce(k.kept, 0) AS households_kept
FROM (SELECT region, basket, count(*) AS records FROM tagged GROUP BY ALL) t
JOIN (SELECT region, count(*) AS records FROM classified GROUP BY ALL) r USING (region)
LEFT JOIN (SELECT region, basket, count(*) AS households FROM welfare GROUP BY ALL) h
  USING (region, basket)
LEFT JOIN (SELECT region, basket, count(*) AS kept FROM kept GROUP BY ALL) k
  USING (region, basket)
""")
HEADCOUNT_AT_LINE_SQL = _sql("""
SELECT basket, line, households, real_poor, nominal_poor,
       100 * CAST(real_poor AS DOUBLE) / households AS real_pct,
       100 * CAST(nominal_poor AS DOUBLE) / households AS nominal_pct
FROM head
""")
_SUMMARY_BODY = """
SELECT {region}h.basket, t.records, h.households, coalesce(k.kept, 0) AS kept,
       b.median_log, b.mad, b.lower, b.upper, l.line,
       coalesce(hd.real_poor, 0) AS real_poor, coalesce(hd.nominal_poor, 0) AS nominal_poor
FROM (SELECT region, basket, count(*) AS households FROM welfare GROUP BY ALL) h
JOIN (SELECT region, basket, count(*) AS records FROM tagged GROUP BY ALL) t
  USING (region, basket)
LEFT JOIN (SELECT region, basket, count(*) AS kept FROM kept GROUP BY ALL) k
  USING (region, basket)
LEFT JOIN bounds b USING (region, basket)
LEFT JOIN lines l USING (region, basket)
LEFT JOIN head hd USING (region, basket)
"""
BASKET_SUMMARY_SQL = _sql(_SUMMARY_BODY.format(region=""))
BASKET_SUMMARY_BY_REGION_SQL = _sql(_SUMMARY_BODY.format(region="h.region, "), EVERY_STATE)
POVERTY_LINE_PERCENTILES_SQL = _sql("""
SELECT q.basket, CAST(q.percentile AS INTEGER) AS percentile, q.value,
       CAST(count(*) FILTER (WHERE k.real <= q.value) AS DOUBLE) / count(*) AS real_share
FROM (SELECT region, basket,
             unnest([15, 20, 25, 30, 35, 40, 45, 50, 55]) AS percentile, unnest(qs) AS value
      FROM (SELECT region, basket,
                   quantile_cont(real, [0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55]) AS qs
            FROM kept GROUP BY region, basket)) q
JOIN kept k USING (region, basket)
GROUP BY q.basket, q.percentile, q.value
""")
_SENSITIVITY_COLUMNS = "position, \"offset\", label, threshold, real_pct, nominal_pct, diff_pp"
LINE_SENSITIVITY_SQL = _sql(f"SELECT {_SENSITIVITY_COLUMNS} FROM line_sensitivity")
LINE_SENSITIVITY_BY_REGION_SQL = _sql(
    f"SELECT region, {_SENSITIVITY_COLUMNS} FROM line_sensitivity", EVERY_STATE)
LINE_SENSITIVITY_FORMATTED_SQL = _sql("""
SELECT position, label, printf('%.2f', threshold) AS threshold_text,
       printf('%.1f', real_pct) AS real_text, printf('%.1f', nominal_pct) AS nominal_text,
       printf('%.1f', diff_pp) AS diff_text
FROM line_sensitivity
""")
_BAND_COLUMNS = "point, threshold, real_pct, nominal_pct, real_pct - nominal_pct AS diff_pp"
LINE_BAND_SQL = _sql(f"SELECT {_BAND_COLUMNS} FROM band_counts")
LINE_BAND_BY_REGION_SQL = _sql(f"SELECT region, {_BAND_COLUMNS} FROM band_counts", EVERY_STATE)
LINE_BAND_FORMATTED_SQL = _sql("""
SELECT point, 'R$' || printf('%.2f', threshold) AS value_text,
       printf('%.2f', real_pct) AS real_text, printf('%.2f', nominal_pct) AS nominal_text,
       printf('%.2f', (real_share - nominal_share) * 100) AS diff_text
FROM band_counts
""")
BAND_EXTENT_SQL = _sql("""
SELECT 0.8 * l.line AS low, l.line, 1.2 * l.line AS high,
       CAST(count(*) FILTER (WHERE k.real <= 0.8 * l.line) AS DOUBLE) / count(*) AS low_share,
       CAST(count(*) FILTER (WHERE k.real <= l.line) AS DOUBLE) / count(*) AS line_share,
       CAST(count(*) FILTER (WHERE k.real <= 1.2 * l.line) AS DOUBLE) / count(*) AS high_share
FROM refined_line l JOIN kept_refined k USING (region) GROUP BY l.line
""")
GROUP_SHARES_SQL = _sql("SELECT basket, group_rank, group_name, share FROM ranked_groups")
GROUP_SHARES_BY_REGION_SQL = _sql(
    "SELECT region, basket, group_rank, group_name, share FROM ranked_groups", EVERY_STATE)
GROUP_SHARES_FORMATTED_SQL = _sql("""
SELECT basket, group_rank, group_name, printf('%.2f', 100 * share) || '%' AS share_text
FROM ranked_groups
""")
ITEM_TOTALS_SQL = _sql("""
SELECT basket, group_name, item_code, item_name, amount FROM item_shares
WHERE item_code IS NOT NULL AND item_name IS NOT NULL
""")
ITEM_SHARES_SQL = _sql("""
SELECT basket, group_name, item_code, item_name, amount, share_pct FROM item_shares
WHERE item_code IS NOT NULL AND item_name IS NOT NULL
""")
ITEM_SHARES_BY_REGION_SQL = _sql("""
SELECT region, basket, group_name, item_code, item_name, amount, share_pct FROM item_shares
WHERE item_code IS NOT NULL AND item_name IS NOT NULL
""", EVERY_STATE)
_COMPARE_BODY = """
SELECT {region}coalesce(r.group_name, f.group_name) AS group_name,
       CAST(printf('%.2f', 100 * r.share) AS DOUBLE) AS raw_pct,
       CAST(printf('%.2f', 100 * f.share) AS DOUBLE) AS refined_pct
FROM (SELECT * FROM ranked_groups WHERE basket = 'raw') r
FULL OUTER JOIN (SELECT * FROM ranked_groups WHERE basket = 'refined') f
  ON r.region = f.region AND r.group_name = f.group_name
"""
COMPARE_BASKETS_SQL = _sql(_COMPARE_BODY.format(region=""))
COMPARE_BASKETS_BY_REGION_SQL = _sql(
    _COMPARE_BODY.format(region="coalesce(r.region, f.region) AS region, "), EVERY_STATE)
ITEM_CATALOGUE_SQL = _sql("SELECT group_name, item_code, records FROM catalogue")
ITEM_LABELS_SQL = _sql("SELECT item_code, item_name FROM catalogue")
POOR_HOUSEHOLDS_SQL = _sql("SELECT * FROM poor")
POOR_RECORDS_SQL = _sql("""
SELECT record_id, household_id, region, item_code, item_name, amount, group_name
FROM poor_records
""")
POOR_GROUP_COMPOSITION_SQL = _sql(
    "SELECT group_name, mean_amount, share_of_total FROM poor_group_composition")
POOR_GROUP_COMPOSITION_BY_REGION_SQL = _sql(
    "SELECT region, group_name, mean_amount, share_of_total FROM poor_group_composition",
    EVERY_STATE)
POOR_ITEM_MEANS_SQL = _sql("SELECT item_code, records, mean_amount FROM poor_item_means")
_COMPOSITION_COLUMNS = ("group_name, item_code, item_name, mean_amount, share_of_group, "
                        "share_of_total")
POOR_ITEM_COMPOSITION_SQL = _sql(f"SELECT {_COMPOSITION_COLUMNS} FROM poor_item_composition")
POOR_ITEM_COMPOSITION_BY_REGION_SQL = _sql(
    f"SELECT region, {_COMPOSITION_COLUMNS} FROM poor_item_composition", EVERY_STATE)
SPENDING_ECDF_SQL = _sql("""
SELECT 'real' AS series, position, real AS value, CAST(position AS DOUBLE) / n AS proportion
FROM ranked_kept WHERE basket = 'refined'
UNION ALL
SELECT 'nominal', position, nominal, CAST(position AS DOUBLE) / n
FROM (SELECT nominal, n, row_number() OVER (ORDER BY nominal, household_id) AS position
      FROM ranked_kept WHERE basket = 'refined')
""")
SPENDING_DENSITY_SQL = _sql("""
SELECT d.basket, d.point, d.x, d.density, l.line
FROM density d JOIN lines l USING (region, basket)
""")
SPENDING_DENSITY_BY_REGION_SQL = _sql("""
SELECT d.region, d.basket, d.point, d.x, d.density, l.line
FROM density d JOIN lines l USING (region, basket)
""", EVERY_STATE)
SPENDING_GINI_SQL = _sql("""
SELECT basket, count(*) AS households, avg(real) AS mean_real,
       CASE WHEN avg(real) > 0
            THEN sum((2 * position - n - 1) * real) / (CAST(n AS DOUBLE) * n * avg(real)) END
         AS gini
FROM ranked_kept GROUP BY basket, n
""")
SPENDING_DECILE_SHARES_SQL = _sql("""
SELECT basket, CAST(ceil(10.0 * position / n) AS INTEGER) AS decile, count(*) AS households,
       sum(real) AS real_total,
       sum(real) / sum(sum(real)) OVER (PARTITION BY basket) AS share
FROM ranked_kept GROUP BY basket, ceil(10.0 * position / n)
""")
EXCLUSION_IMPACT_SQL = _sql("""
SELECT e.item_code, coalesce(p.group_name, 'Outras Despesas') AS group_name,
       count(c.record_id) AS records,
       count(DISTINCT CASE WHEN c.household_id IS NOT NULL
                           THEN (c.household_id, c.region) END) AS households,
       CAST(coalesce(sum(CAST(c.amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
FROM excluded_codes e
LEFT JOIN prefixes p ON CAST(floor(e.item_code / 100000) AS BIGINT) = p.prefix
LEFT JOIN classified c ON c.item_code = e.item_code
GROUP BY e.item_code, p.group_name
""")
RECORD_QUALITY_AUDIT_SQL = _sql("""
SELECT 'copy_rows' AS check_name,
       (SELECT count(*) FROM expenditure_records)
         - (SELECT count(DISTINCT record_id) FROM expenditure_records) AS rows
UNION ALL SELECT 'null_household_id', count(*) FILTER (WHERE household_id IS NULL) FROM records
UNION ALL SELECT 'null_region', count(*) FILTER (WHERE region IS NULL) FROM records
UNION ALL SELECT 'null_item_code', count(*) FILTER (WHERE item_code IS NULL) FROM records
UNION ALL SELECT 'null_item_name', count(*) FILTER (WHERE item_name IS NULL) FROM records
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM records
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM records
UNION ALL SELECT 'zero_amount', count(*) FILTER (WHERE amount = 0) FROM records
UNION ALL SELECT 'null_collected_at', count(*) FILTER (WHERE collected_at IS NULL) FROM records
UNION ALL SELECT 'unmatched_prefix', count(*) FILTER (
    WHERE item_code IS NOT NULL
      AND CAST(floor(item_code / 100000) AS BIGINT) NOT IN (SELECT prefix FROM prefixes))
  FROM records
UNION ALL SELECT 'late_arrival', count(*) FILTER (
    WHERE received_at - collected_at > INTERVAL 30 DAY) FROM records
""")
LATE_RECORD_AUDIT_SQL = _sql("""
SELECT region, CAST(date_trunc('month', collected_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS records,
       count(*) FILTER (WHERE received_at - collected_at > INTERVAL 30 DAY) AS late_records,
       max(epoch_us(received_at) - epoch_us(collected_at)) / 86400000000.0 AS max_delay_days
FROM records GROUP BY ALL
""")
ITEM_LABEL_CONFLICTS_SQL = _sql("""
SELECT item_code, count(DISTINCT item_name) AS label_count,
       list_sort(list(DISTINCT item_name)) AS labels, count(*) AS records
FROM records WHERE item_code IS NOT NULL AND item_name IS NOT NULL
GROUP BY item_code HAVING count(DISTINCT item_name) >= 2
""")


# Groups learnt from labels: naive Bayes over the distinct words of a label
# (add-one smoothing), trained on records whose seven-digit code a rule
# covers, applied to the other records.  Words are the label in lower case
# with accents removed, split on anything but a-z and 0-9, two characters
# or longer.
ITEM_GROUP_FROM_LABEL_SQL = _sql("""
, coded AS (
  SELECT r.record_id, r.household_id, r.region, r.item_code, r.item_name, r.amount,
         p.group_name AS rule_group
  FROM records r LEFT JOIN prefixes p
    ON r.item_code BETWEEN 1000000 AND 9999999
   AND CAST(floor(r.item_code / 100000) AS BIGINT) = p.prefix
),
words AS (
  SELECT label, list_distinct(list_filter(string_split(trim(regexp_replace(
           translate(regexp_replace(lower(label), '\\p{M}+', '', 'g'),
                     'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny'),
           '[^a-z0-9]+', ' ', 'g')), ' '), lambda w: w != '')) AS tokens
  FROM (SELECT DISTINCT item_name AS label FROM coded WHERE item_name IS NOT NULL)
),
train AS (
  SELECT t.rule_group AS g, w.tokens FROM coded t JOIN words w ON t.item_name = w.label
  WHERE t.rule_group IS NOT NULL
),
token_counts AS (
  SELECT token, g, count(*) AS n
  FROM (SELECT unnest(tokens) AS token, g FROM train) GROUP BY token, g
),
vocab AS (SELECT count(DISTINCT token) AS v FROM token_counts),
per_group AS (
  SELECT d.g, d.docs, d.docs / sum(d.docs) OVER () AS prior,
         coalesce(c.tokens, 0) + (SELECT v FROM vocab) AS denom
  FROM (SELECT g, count(*) AS docs FROM train GROUP BY g) d
  LEFT JOIN (SELECT g, sum(n) AS tokens FROM token_counts GROUP BY g) c USING (g)
),
unknown AS (SELECT * FROM coded WHERE rule_group IS NULL),
label_tokens AS (
  SELECT label, unnest(tokens) AS token FROM words
  WHERE label IN (SELECT item_name FROM unknown)
),
known AS (SELECT DISTINCT token FROM token_counts),
scores AS (
  SELECT l.label, p.g,
         ln(p.prior) + sum(ln((coalesce(c.n, 0) + 1) / p.denom)) AS score,
         count(*) AS matched
  FROM label_tokens l JOIN known k USING (token) CROSS JOIN per_group p
  LEFT JOIN token_counts c ON c.token = l.token AND c.g = p.g
  GROUP BY l.label, p.g, p.prior
),
best AS (
  SELECT label, g, score, max(score) OVER (PARTITION BY label) AS top,
         row_number() OVER (PARTITION BY label ORDER BY score DESC, g) AS pick
  FROM scores
),
predicted AS (
  SELECT label, arg_max(g, -pick) AS g, 1.0 / sum(exp(score - top)) AS confidence
  FROM best GROUP BY label
)
SELECT u.record_id, u.household_id, u.region, u.item_code, u.item_name, u.amount,
       coalesce(p.g, 'Outras Despesas') AS group_name,
       CASE WHEN p.g IS NULL THEN 'default' ELSE 'label' END AS source,
       p.confidence
FROM unknown u LEFT JOIN predicted p ON u.item_name = p.label
""", EVERY_STATE)


def all_queries() -> dict[str, str]:
    """Query name to SQL, for every query stated here."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
