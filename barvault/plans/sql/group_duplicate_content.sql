-- Content hashes held by two or more reports, keeping all report ids and sources.
SELECT content_hash, count(*) AS n, list_sort(list(report_id)) AS report_ids,
       list_sort(list(DISTINCT source_code)) AS sources, count(DISTINCT source_code) >= 2 AS cross_source
FROM event_reports GROUP BY content_hash HAVING count(*) >= 2
