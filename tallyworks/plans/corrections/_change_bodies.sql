SELECT *, CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body,
       CASE WHEN file_name GLOB 'invoice_calendar_*.json' THEN 'calendar'
            WHEN file_name GLOB 'invoice_production_overrides_*.json' THEN 'credit' END AS kind
FROM change_files
