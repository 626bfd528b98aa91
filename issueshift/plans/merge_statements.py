"""DuckDB statements of what merges into an empty database write, for the tests."""

_BUGS = "bugs AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM bug)"

#: Without user ids, whose numbering is free.
MERGED_HISTORY_SQL = f"""
WITH {_BUGS}, rows AS (SELECT DISTINCT * FROM bug_history)
SELECT row_number() OVER (ORDER BY r.id) AS id, r.id AS source_id, coalesce(b.new_id, 0) AS bug_id, field_name,
       old_value, new_value, type, date_modified
FROM rows r LEFT JOIN bugs b ON b.id = r.bug_id
"""

MERGED_RELATIONS_SQL = f"""
WITH {_BUGS}, notes AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM (SELECT DISTINCT id FROM bugnote)),
rows AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) AS rank FROM link)
SELECT r.table_name AS "table", CASE WHEN r.table_name <> 'bug_monitor' THEN rank END AS id,
       CASE WHEN r.table_name <> 'bug_monitor' THEN r.type END AS type, coalesce(b.new_id, 0) AS bug_id,
       CASE WHEN r.table_name = 'bug_relationship' THEN coalesce(o.new_id, 0) END AS other_bug_id,
       CASE WHEN r.table_name = 'bug_revision' THEN coalesce(n.new_id, 0) END AS note_id,
       CASE WHEN r.table_name = 'bug_monitor' THEN coalesce(a.username, '') END AS watcher
FROM rows r LEFT JOIN bugs b ON b.id = r.bug_id LEFT JOIN bugs o ON o.id = r.destination_bug_id
LEFT JOIN notes n ON n.id = r.bugnote_id LEFT JOIN account a ON a.id = r.user_id
WHERE r.table_name IN ('bug_relationship', 'bug_revision', 'bug_monitor')
"""

MERGED_FIELD_VALUES_SQL = f"""
WITH {_BUGS}, fields AS (SELECT id, name, 1 + row_number() OVER (ORDER BY id) AS new_id FROM custom_field),
uses AS (SELECT field_id, arg_min(sequence, project_id) AS sequence FROM link WHERE table_name = 'custom_field_project'
         GROUP BY field_id)
SELECT coalesce(f.new_id, 0) AS field_id, f.name, CASE WHEN f.id IS NOT NULL THEN u.sequence END AS sequence,
       coalesce(b.new_id, 0) AS bug_id, l.value
FROM link l LEFT JOIN fields f ON f.id = l.field_id LEFT JOIN uses u ON u.field_id = l.field_id
LEFT JOIN bugs b ON b.id = l.bug_id WHERE l.table_name = 'custom_field_string'
UNION ALL
SELECT 1, 'Project', 0, b.new_id, coalesce(p.name, '')
FROM bug JOIN bugs b ON b.id = bug.id LEFT JOIN project p ON p.id = bug.project_id
"""

MERGED_TAG_LINKS_SQL = f"""
WITH {_BUGS}, named AS (SELECT name, 0 AS kind, id FROM project UNION ALL SELECT name, 1, id FROM tag),
firsts AS (SELECT name, min((kind, id)) AS first FROM named GROUP BY name),
tags AS (SELECT name, row_number() OVER (ORDER BY first) AS tag_id FROM firsts),
pairs AS (
  SELECT l.bug_id, t.name FROM link l LEFT JOIN tag t ON t.id = l.tag_id WHERE l.table_name = 'bug_tag'
  UNION ALL SELECT bug.id, p.name FROM bug JOIN project p ON p.id = bug.project_id)
SELECT DISTINCT coalesce(b.new_id, 0) AS bug_id, coalesce(t.tag_id, 0) AS tag_id, p.name
FROM pairs p LEFT JOIN bugs b ON b.id = p.bug_id LEFT JOIN tags t ON t.name = p.name
"""
