WITH leads AS (
    SELECT m.*, CAST(nth - 1 AS INTEGER) AS minute,
           CAST(TRY_CAST(regexp_extract(e ->> '$', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS BIGINT) AS lead
    FROM match_league_stag m,
         unnest(json_extract(radiant_gold_adv, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE radiant_win IS NOT NULL
), worst AS (
    SELECT leagueid, match_id, minute, CASE WHEN radiant_win THEN -lead ELSE lead END AS deficit,
           CASE WHEN radiant_win THEN radiant_team_id ELSE dire_team_id END AS winner_team_id
    FROM leads WHERE deficit > 0
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY deficit DESC, minute) = 1
)
SELECT leagueid,
       CAST(row_number() OVER (PARTITION BY leagueid ORDER BY deficit DESC, match_id) AS INTEGER)
           AS place,
       match_id, winner_team_id, deficit, minute
FROM worst QUALIFY place <= 3
