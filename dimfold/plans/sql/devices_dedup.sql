SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY
    browser_type NULLS LAST, browser_version_major NULLS LAST, browser_version_minor NULLS LAST,
    browser_version_patch NULLS LAST, device_type NULLS LAST, os_type NULLS LAST,
    os_version_major NULLS LAST) AS rk
  FROM devices) WHERE rk = 1
