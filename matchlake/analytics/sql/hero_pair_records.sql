WITH entries AS (
    SELECT DISTINCT match_id, isradiant, hero_id, isradiant = radiant_win AS won
    FROM match_stage JOIN match_league_stag USING (match_id) WHERE won IS NOT NULL
)
SELECT a.hero_id, b.hero_id AS other_hero_id,
       CASE WHEN a.isradiant = b.isradiant THEN 'with' ELSE 'against' END AS relation,
       count(*) AS games, count(*) FILTER (a.won) AS wins, avg(CAST(a.won AS INTEGER)) AS win_rate
FROM entries a JOIN entries b ON a.match_id = b.match_id AND a.hero_id <> b.hero_id
GROUP BY ALL
