WITH sided AS (
    SELECT *, 2 - CAST(isradiant AS INTEGER) AS map_id FROM match_stage
), facts AS (
    SELECT s.account_id, [s.radiant_team_id, s.dire_team_id][map_id] AS team_id, hero_id, date_key,
           s.match_id, map_id, win AS win_count, lose AS lose_count, kills, deaths AS death,
           assists AS assist, gold_per_min, xp_per_min, last_hits AS last_hit, denies AS deny_hit,
           hero_damage
    FROM sided s
    LEFT JOIN match_league_stag m ON m.match_id = s.match_id
    LEFT JOIN date_dimension ON date = CAST(make_timestamp(start_time * 1000000) AS DATE)
)
SELECT * FROM facts
QUALIFY account_id IS NULL OR match_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY account_id, match_id
    ORDER BY team_id DESC, hero_id DESC, map_id DESC, win_count DESC, lose_count DESC, kills DESC,
             death DESC, assist DESC, gold_per_min DESC, xp_per_min DESC, last_hit DESC,
             deny_hit DESC, hero_damage DESC
)
