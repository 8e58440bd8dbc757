WITH seen AS (
    SELECT date FROM date_dimension
    UNION ALL SELECT CAST(make_timestamp(start_time * 1000000) AS DATE) FROM match_league_stag
), calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM seen
)
SELECT date, coalesce(d.date_key, CAST(strftime(date, '%Y%m%d') AS BIGINT)) AS date_key,
       d.date_key IS NULL AS is_new
FROM calendar LEFT JOIN date_dimension d USING (date)
