-- uses: shock_summary
SELECT CAST(row_number() OVER (ORDER BY mean_abs_shock DESC NULLS LAST, region) AS INTEGER) AS rank,
       region, mean_abs_shock, max_shock, shock_days
FROM shock_summary
ORDER BY mean_abs_shock DESC NULLS LAST, region
LIMIT 20
