WITH kept AS (
    SELECT *, (company_name, industry, exchange_name) AS profile
    FROM company_profiles
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol, fetched_at)
), marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER history AS opens
    FROM kept
    WINDOW history AS (PARTITION BY symbol ORDER BY fetched_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY symbol ORDER BY fetched_at) AS version FROM marked
)
SELECT symbol,
       min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
       company_name, industry, exchange_name,
       count(*) AS fetch_count
FROM numbered
GROUP BY symbol, version, company_name, industry, exchange_name
