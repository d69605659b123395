-- uses: extract_select
SELECT extraction_date, unnest(['SYS-A', 'SYS-B', 'SYS-C', 'SYS-D', 'UK']) AS source_system
FROM extract_select WHERE status = 'chosen'
EXCEPT
SELECT extraction_date, source_system FROM extract_select WHERE status = 'chosen'
