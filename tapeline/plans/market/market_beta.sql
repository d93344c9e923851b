WITH points AS (
    SELECT symbol, greatest(-5, least(5, change_pct)) AS own,
           avg(own) OVER (PARTITION BY window_start
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                          EXCLUDE CURRENT ROW) AS market
    FROM {{five_minute_changes}}
)
SELECT symbol, count(*) AS window_count,
       if(var_pop(market) >= 1e-12, regr_slope(own, market), NULL) AS beta,
       if(var_pop(market) >= 1e-12, regr_intercept(own, market), NULL) AS alpha,
       if(least(var_pop(market), var_pop(own)) >= 1e-12, corr(own, market) ^ 2, NULL) AS r_squared
FROM points
WHERE market IS NOT NULL
GROUP BY symbol
HAVING window_count >= 10
