-- uses: changed_visits
SELECT * EXCLUDE (changed_at, cost) FROM changed_visits
