SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%bank3%' THEN 'bank3'
            WHEN lower(file_name) LIKE '%bank1%' OR lower(file_name) LIKE '%contacorrente%' THEN 'bank1'
            WHEN lower(file_name) LIKE '%bank2%' OR lower(file_name) LIKE '%recebimentos%' THEN 'bank2' END AS source
FROM download_files
