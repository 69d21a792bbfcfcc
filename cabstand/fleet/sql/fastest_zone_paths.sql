WITH RECURSIVE best (from_zone, to_zone, best_seconds, legs) USING KEY (from_zone, to_zone) AS (
    SELECT from_zone, to_zone, seconds, 1 FROM regular_legs
    UNION ALL
    SELECT p.from_zone, l.to_zone, min(p.best_seconds + l.seconds), min(p.legs + 1)
    FROM best p
    JOIN regular_legs l ON l.from_zone = p.to_zone AND l.to_zone <> p.from_zone
    LEFT JOIN recurring.best known ON known.from_zone = p.from_zone AND known.to_zone = l.to_zone
    WHERE known.best_seconds IS NULL OR p.best_seconds + l.seconds < known.best_seconds
    GROUP BY 1, 2
)
SELECT from_zone, to_zone, best_seconds, legs, seconds AS direct_seconds
FROM best LEFT JOIN regular_legs USING (from_zone, to_zone)
