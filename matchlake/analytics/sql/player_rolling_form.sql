WITH appearances AS (
    SELECT account_id, match_id, start_time, max(win) AS win, max(gold_per_min) AS gold_per_min
    FROM match_stage JOIN match_league_stag USING (match_id)
    WHERE account_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
)
SELECT account_id, match_id, row_number() OVER recent AS match_number,
       start_time - lag(start_time) OVER recent AS rest_seconds,
       avg(win) OVER recent AS form_win_rate, avg(gold_per_min) OVER recent AS form_gold_per_min
FROM appearances
WINDOW recent AS (
    PARTITION BY account_id ORDER BY start_time, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
