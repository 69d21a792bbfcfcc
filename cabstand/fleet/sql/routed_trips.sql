-- Valid trips of which both zones are known.
SELECT * FROM trip_features WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
