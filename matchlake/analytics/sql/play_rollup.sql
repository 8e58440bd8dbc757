WITH plays AS (
    SELECT DISTINCT * FROM match_stage
), described AS (
    SELECT p.*, tier, CAST(date_trunc('month', make_timestamp(start_time * 1000000)) AS DATE) AS month,
           2 - CAST(isradiant AS INTEGER) AS map_id
    FROM plays p LEFT JOIN match_league_stag USING (match_id) LEFT JOIN league_stag USING (leagueid)
)
SELECT CAST(grouping(tier, month, map_id) AS INTEGER) AS level, tier, month, map_id,
       count(*) AS plays, count(DISTINCT match_id) AS matches, count(*) FILTER (win = 1) AS wins,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills, avg(gold_per_min) AS avg_gold_per_min
FROM described GROUP BY CUBE (tier, month, map_id) HAVING count(*) > 0
