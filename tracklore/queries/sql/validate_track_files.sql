-- uses: checked_csv_records
SELECT file_name, bool_and(verdict != 'bad_header') AS header_ok, count(*) - 1 AS records,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'accepted' AND incomplete) AS incomplete
FROM checked_csv_records GROUP BY file_name
