SELECT leagueid, CAST(make_timestamp(start_time * 1000000) AS DATE) AS day, count(*) AS matches,
       count(*) FILTER (radiant_win) AS radiant_wins,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS play_seconds,
       count(*) FILTER (created > make_timestamp(start_time * 1000000) + INTERVAL 72 HOURS)
           AS late_matches
FROM match_league_stag WHERE start_time IS NOT NULL GROUP BY leagueid, day
