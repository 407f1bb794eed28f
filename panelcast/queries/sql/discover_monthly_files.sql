WITH named AS (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM workbook_files)
SELECT file_path, file_name,
       CASE WHEN starts_with(file_name, '~$') THEN 'lock_file'
            WHEN length(file_name) != 9 OR NOT ends_with(file_name, '.xlsx') THEN 'ignored'
            WHEN NOT regexp_matches(file_name, '^(0[1-9]|1[0-2])[0-9]{2}') THEN 'bad_name'
            ELSE 'selected' END AS status,
       CASE WHEN status = 'selected'
            THEN make_date(2000 + file_name[3:4]::INTEGER, file_name[1:2]::INTEGER, 1) END AS date,
       octet_length(content) AS n_bytes
FROM named
