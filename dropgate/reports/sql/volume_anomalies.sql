WITH {{deliveries}}
SELECT batch_date,
       file_name,
       n_rows,
       median(n_rows) OVER recent AS usual_rows,
       CASE WHEN n_rows < usual_rows / 2 THEN 'low' WHEN n_rows > usual_rows * 1.5 THEN 'high'
            ELSE 'normal' END AS flag
FROM deliveries
WINDOW recent AS (PARTITION BY file_name ORDER BY batch_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3
