-- uses: shock_panel
WITH t AS (SELECT region, item, coalesce(sum(abs(shock)), 0.0) AS abs_total FROM shock_panel GROUP BY region, item)
SELECT region, item, abs_total, abs_total / nullif(sum(abs_total) OVER (PARTITION BY region), 0) AS share FROM t
