-- One row per delivered rental file with landing time and rows.
SELECT file_name, min(file_time) AS file_time, count(*) AS rows FROM etlwypo GROUP BY 1
