-- uses: price_silver
WITH monthly AS (
    SELECT region, item, CAST(date_trunc('month', day) AS DATE) AS month, avg(price) AS mean_price
    FROM price_silver GROUP BY ALL
), grown AS (
    SELECT m.*,
           CASE WHEN m.mean_price > 0 AND a.mean_price > 0 THEN pow(m.mean_price / a.mean_price, 1 / 3.0::DOUBLE) - 1 END AS growth_3,
           CASE WHEN m.mean_price > 0 AND b.mean_price > 0 THEN pow(m.mean_price / b.mean_price, 1 / 12.0::DOUBLE) - 1 END AS growth_12
    FROM monthly m
    LEFT JOIN monthly a ON a.region = m.region AND a.item = m.item AND a.month = m.month - INTERVAL 3 MONTH
    LEFT JOIN monthly b ON b.region = m.region AND b.item = m.item AND b.month = m.month - INTERVAL 12 MONTH
), season AS (
    SELECT region, item, month(month) AS of_year, avg(growth_3) AS mean_3, stddev_samp(growth_3) AS spread_3,
           avg(growth_12) AS mean_12, stddev_samp(growth_12) AS spread_12
    FROM grown GROUP BY ALL
), scored AS (
    SELECT g.*, 0.4::DOUBLE * CASE WHEN spread_3 >= 1e-9 THEN (growth_3 - mean_3) / spread_3 END
                + 0.6::DOUBLE * CASE WHEN spread_12 >= 1e-9 THEN (growth_12 - mean_12) / spread_12 END AS score
    FROM grown g JOIN season s ON s.region = g.region AND s.item = g.item AND s.of_year = month(g.month)
)
SELECT region, item, month, mean_price, growth_3, growth_12, score, score >= 1 AS abnormal FROM scored
