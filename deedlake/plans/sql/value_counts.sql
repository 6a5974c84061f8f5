SELECT column_name, value, count(*) AS n FROM ${cells} WHERE column_name IN ('waterfront', 'view') GROUP BY ALL
UNION ALL
SELECT 'waterfront_flag', waterfront::VARCHAR, count(*) FROM ${typed} GROUP BY ALL
