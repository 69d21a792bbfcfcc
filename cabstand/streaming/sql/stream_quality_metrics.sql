SELECT source_file, count(*) AS received_rows, count(*) - count(vendorid) AS missing_vendor,
    count(vendorid) FILTER (NOT is_valid) AS dropped_rows, count(*) FILTER (is_valid) AS kept_rows,
    count(*) FILTER (is_valid AND (tip_amount >= 0 AND tip_amount < 100
                                   AND total_amount > 0 AND total_amount < 1000) IS NOT TRUE) AS warned_rows,
    dropped_rows / nullif(count(vendorid), 0) * 100 AS dropped_pct
FROM derived_trips
GROUP BY 1
