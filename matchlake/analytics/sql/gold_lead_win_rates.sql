WITH leads AS (
    SELECT m.*, CAST(nth - 1 AS INTEGER) AS minute,
           CAST(TRY_CAST(regexp_extract(e ->> '$', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS BIGINT) AS lead
    FROM match_league_stag m,
         unnest(json_extract(radiant_gold_adv, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE radiant_win IS NOT NULL
)
SELECT minute, abs(lead) // 2000 * 2000 AS lead_bucket, count(*) AS matches,
       count(*) FILTER (radiant_win = (lead > 0)) AS leader_wins, leader_wins / matches AS win_rate
FROM leads WHERE lead <> 0 GROUP BY minute, lead_bucket
