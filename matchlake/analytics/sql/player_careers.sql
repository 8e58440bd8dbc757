WITH plays AS (
    SELECT DISTINCT * FROM match_stage
), favourites AS (
    SELECT account_id, hero_id AS top_hero_id FROM plays WHERE hero_id IS NOT NULL
    GROUP BY account_id, hero_id
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, hero_id) = 1
), totals AS (
    SELECT account_id, count(*) AS plays, count(DISTINCT match_id) AS matches,
           count(DISTINCT hero_id) AS heroes, count(*) FILTER (win = 1) AS wins,
           CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills,
           CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
           avg(gold_per_min) AS avg_gold_per_min
    FROM plays WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, personaname, plays, matches, heroes, wins, kills, deaths, assists,
       (kills + assists) / greatest(deaths, 1) AS kda, avg_gold_per_min, top_hero_id
FROM totals LEFT JOIN favourites USING (account_id) LEFT JOIN people_stag USING (account_id)
