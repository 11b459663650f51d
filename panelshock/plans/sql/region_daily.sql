-- uses: shock_panel
SELECT day, region, avg(abs(shock)) AS shock_index, max(signal) AS signal
FROM shock_panel
GROUP BY day, region
