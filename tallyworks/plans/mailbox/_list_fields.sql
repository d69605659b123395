-- Each list's fields in routing order, with their aliases by preference; '*' marks a required one.
WITH lists(list_no, list_name, fields) AS (VALUES
    (1, 'SLA_Folder_Summary_FAST', ['folder_path* folderpath folder', 'owner_name owner ownerdisplay',
        'open_count opencount emailcount totalitemcount',
        'unread_count unreadcount unreademailcount unreaditemcount',
        'oldest_received_at oldestreceivedat oldestemailreceived']),
    (2, 'SLA_Folder_Summary_Daily_History', ['snapshot_date* snapshotdate date',
        'folder_path* folderpath folder', 'owner_name owner ownerdisplay', 'open_count opencount emailcount',
        'unread_count unreadcount unreademailcount', 'net_change netchange netchangesincelastrun']),
    (3, 'SLA_Weekly_Owner_Summary', ['week_start* weekstart weekstartdate', 'week_end* weekend weekenddate',
        'owner_name* owner ownerdisplay', 'open_count opencount latestemailcount', 'folder_count foldercount',
        'start_count startofweekemailcount startcount', 'net_change netchangethisweek netchange',
        'start_unread_count startofweekunreadcount startunreadcount',
        'unread_count latestunreadcount unreadcount', 'net_unread_change netunreadchangethisweek netunreadchange',
        'last_snapshot_at lastsnapshotat snapshotat', 'weekly_status weeklystatus status']),
    (4, 'SLA_Email_Tracker', ['email_key emailkey itememailkey', 'received_at* receivedat',
        'sender_email senderemail from fromemail', 'sender_name sendername fromname',
        'subject subject emailsubject', 'owner_name owner ownerdisplay assignedto', 'folder_path folderpath',
        'sla_status slastatus status']),
    (5, 'SLA_Action_Log', ['action_key actionkey', 'email_key emailkey itememailkey', 'received_at* receivedat',
        'actioned_at* actionedat', 'sender_email senderemail from fromemail', 'sender_name sendername fromname',
        'subject subject emailsubject', 'owner_name owner ownerdisplay actionedby',
        'action_type action actiondetectionmethod actiontype', 'folder_path folderpath']),
    (6, 'SLA_Folder_Audit_State', ['folder_path* folderpath folder',
        'last_seen_at lastseenat lastauditat lastsuccessat',
        'oldest_received_at oldestreceivedat oldestemailreceived', 'open_count opencount openemailcountlastrun'])
)
SELECT list_no, list_name, rtrim(words[1], '*') AS field, words[1] LIKE '%*' AS is_required, words[2:] AS aliases
FROM (
    SELECT *, string_split(unnest(list_append(fields,
        'source_updated_at sourceupdatedat modified updated snapshotat lastauditat')), ' ') AS words
    FROM lists
)
