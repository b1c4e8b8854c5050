SELECT device_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (device_id, browser_type, browser_version_major, browser_version_minor,
                            browser_version_patch, device_type, os_type, os_version_major)) AS BIGINT)
         AS n_distinct,
       list_sort(list(DISTINCT browser_type) FILTER (WHERE browser_type IS NOT NULL)) AS browser_types
FROM devices GROUP BY device_id
HAVING count(DISTINCT (device_id, browser_type, browser_version_major, browser_version_minor,
                       browser_version_patch, device_type, os_type, os_version_major)) > 1
