SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%.crdownload' OR lower(file_name) LIKE '%.part' OR lower(file_name) LIKE '%.tmp' THEN 'partial'
            WHEN size_bytes = 0 OR head = '' THEN 'empty'
            WHEN starts_with(trim(head), '<') OR lower(content_type) = 'text/html' THEN 'html'
            WHEN NOT coalesce(contains(lower(content_type), 'csv'), false) AND NOT lower(file_name) LIKE '%.csv' THEN 'not_csv'
            ELSE 'accepted' END AS status
FROM download_files
