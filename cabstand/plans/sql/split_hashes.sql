-- Spark's hash(date, zone): 32-bit Murmur3 with seed 42, in which the date's hash seeds the zone's
-- and a null zone is skipped. Rotations are written as multiplication and division.
WITH words AS (
    SELECT DISTINCT pickup_date, pulocationid, 4294967296::HUGEINT AS m FROM trip_features
), mixed AS (
    SELECT *,
        (pickup_date - DATE '1970-01-01' + m) * 3432918353 % m AS day_word,
        (pulocationid + m) * 3432918353 % m AS zone_word
    FROM words
), d1 AS (
    SELECT *, xor(42::HUGEINT, (day_word * 32768 % m + day_word // 131072) * 461845907 % m) AS h
    FROM mixed
),
d2 AS (SELECT * REPLACE (xor(((h * 8192 % m + h // 524288) * 5 + 3864292196) % m, 4) AS h) FROM d1),
d3 AS (SELECT * REPLACE (xor(h, h // 65536) * 2246822507 % m AS h) FROM d2),
d4 AS (SELECT * REPLACE (xor(h, h // 8192) * 3266489909 % m AS h) FROM d3),
z1 AS (
    SELECT * EXCLUDE (h), xor(d4.h, d4.h // 65536) AS seed,
        xor(seed, (zone_word * 32768 % m + zone_word // 131072) * 461845907 % m) AS h
    FROM d4
),
z2 AS (SELECT * REPLACE (xor(((h * 8192 % m + h // 524288) * 5 + 3864292196) % m, 4) AS h) FROM z1),
z3 AS (SELECT * REPLACE (xor(h, h // 65536) * 2246822507 % m AS h) FROM z2),
z4 AS (SELECT * REPLACE (xor(h, h // 8192) * 3266489909 % m AS h) FROM z3)
SELECT pickup_date, pulocationid, (coalesce(xor(h, h // 65536), seed) + m // 2) % m - m // 2 AS split_hash
FROM z4
