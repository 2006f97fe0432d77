-- uses: visits
WITH RECURSIVE steps AS (
    SELECT lag(organization) OVER (PARTITION BY patient_id ORDER BY started_at, encounter_id) AS origin, organization
    FROM visits
    WHERE patient_id IS NOT NULL AND organization IS NOT NULL AND started_at IS NOT NULL
), moves AS (
    SELECT * FROM steps WHERE origin <> organization
), facilities AS (
    SELECT
        organization,
        (SELECT count(*) FROM moves WHERE moves.organization = seen.organization) AS moves_in,
        (SELECT count(*) FROM moves WHERE moves.origin = seen.organization) AS moves_out,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT organization FROM steps) AS seen
), shares AS (
    SELECT origin, organization, 1 / count(*) OVER (PARTITION BY origin) AS share FROM moves
    UNION ALL
    SELECT giver.organization, taker.organization, if(giver.moves_out = 0, 1 / giver.n, 0)
    FROM facilities AS giver
    JOIN facilities AS taker ON giver.moves_out = 0 OR giver.organization = taker.organization
), scores (iteration, origin, score) AS (
    SELECT 0, organization, 1 / n FROM facilities
    UNION ALL
    SELECT iteration + 1, organization, 0.15 / (SELECT max(n) FROM facilities) + 0.85 * sum(score * share)
    FROM scores
    JOIN shares USING (origin)
    WHERE iteration < 20
    GROUP BY iteration, organization
)
SELECT organization, moves_in, moves_out, score
FROM facilities
JOIN scores ON origin = organization AND iteration = 20
