SELECT 'invoices' AS table_name, name AS column_name, value AS text FROM (
    UNPIVOT invoices ON source_system, document_type, user_id, team_member, original_team_member,
        document_number, vendor_name, company_code, country, reference, session_name, supplier_number, payment_block)
UNION ALL SELECT 'absences', name, value FROM (UNPIVOT absences ON team_member, absence_type, origin)
UNION ALL SELECT 'credit_overrides', name, value FROM (
    UNPIVOT credit_overrides ON override_id, from_member, to_member, work_type, country, company_code,
        document_type, reference, reason, created_by)
UNION ALL SELECT 'open_emails', name, value FROM (
    UNPIVOT open_emails ON email_key, sender_email, sender_name, subject, owner_name, folder_path, sla_status)
UNION ALL SELECT 'email_actions', name, value FROM (
    UNPIVOT email_actions ON action_key, email_key, sender_email, sender_name, subject, owner_name,
        action_type, folder_path)
