WITH plays AS (
    SELECT DISTINCT * FROM match_stage
), measured AS (
    SELECT leagueid, account_id, unnest(['kills', 'assists', 'hero_damage']) AS measure,
           unnest([kills, assists, hero_damage]) AS amount
    FROM plays JOIN match_league_stag USING (match_id) WHERE account_id <> 4294967295
), totals AS (
    SELECT leagueid, measure, account_id, CAST(sum(amount) AS BIGINT) AS total, count(*) AS plays
    FROM measured WHERE amount IS NOT NULL GROUP BY leagueid, measure, account_id
)
SELECT leagueid, measure,
       CAST(row_number() OVER (PARTITION BY leagueid, measure ORDER BY total DESC, plays, account_id)
            AS INTEGER) AS place,
       account_id, total, plays
FROM totals QUALIFY place <= 5
