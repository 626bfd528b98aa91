"""DuckDB SQL that states the result of reports directly, used to test them.

Each statement reads the tables as views named after them and returns the same
columns as the report of the same name.
"""

from .. import vocab

# Bug code -> ticket label expressions shared by several statements.
_STATUS = ("CASE {c} WHEN 10 THEN 'new' WHEN 30 THEN 'new' WHEN 40 THEN 'new' WHEN 20 THEN 'assigned' "
           "WHEN 50 THEN 'assigned' WHEN 60 THEN 'assigned' WHEN 80 THEN 'closed' WHEN 90 THEN 'closed' END")
_RESOLUTION = ("CASE {c} WHEN 10 THEN '' WHEN 30 THEN '' WHEN 80 THEN '' WHEN 20 THEN 'fixed' "
               "WHEN 40 THEN 'invalid' WHEN 70 THEN 'invalid' WHEN 50 THEN 'wontfix' WHEN 90 THEN 'wontfix' "
               "WHEN 60 THEN 'duplicate' END")
_SEVERITY = ("CASE {c} WHEN 10 THEN 'feature' WHEN 20 THEN 'trivial' WHEN 30 THEN 'text' WHEN 40 THEN 'tweak' "
             "WHEN 50 THEN 'minor' WHEN 60 THEN 'major' WHEN 70 THEN 'crash' WHEN 80 THEN 'block' END")
_PRIORITY = ("CASE {c} WHEN 10 THEN 'none' WHEN 20 THEN 'low' WHEN 30 THEN 'normal' WHEN 40 THEN 'high' "
             "WHEN 50 THEN 'urgent' WHEN 60 THEN 'immediate' END")
_KNOWN = ("status IN (10,20,30,40,50,60,80,90) AND resolution IN (10,20,30,40,50,60,70,80,90) "
          "AND severity IN (10,20,30,40,50,60,70,80) AND priority IN (10,20,30,40,50,60)")

_ENC_STATUS = ("CASE {c} WHEN 'new' THEN 10 WHEN 'reopened' THEN 20 WHEN 'accepted' THEN 30 "
               "WHEN 'assigned' THEN 50 WHEN 'closed' THEN 90 END")
_ENC_RESOLUTION = ("CASE WHEN {c} IS NULL OR {c} = '' THEN 10 WHEN {c} = 'fixed' THEN 20 "
                   "WHEN {c} = 'worksforme' THEN 40 WHEN {c} = 'duplicate' THEN 60 WHEN {c} = 'invalid' THEN 70 "
                   "WHEN {c} = 'wontfix' THEN 90 END")
_ENC_SEVERITY = ("CASE WHEN {c} IS NULL THEN 50 WHEN {c} = 'feature' THEN 10 WHEN {c} = 'trivial' THEN 20 "
                 "WHEN {c} = 'text' THEN 30 WHEN {c} = 'tweak' THEN 40 WHEN {c} = 'minor' THEN 50 "
                 "WHEN {c} = 'major' THEN 60 WHEN {c} = 'crash' THEN 70 WHEN {c} = 'block' THEN 80 END")
_ENC_PRIORITY = ("CASE {c} WHEN 'none' THEN 10 WHEN 'trivial' THEN 20 WHEN 'minor' THEN 20 WHEN 'low' THEN 20 "
                 "WHEN 'normal' THEN 30 WHEN 'high' THEN 40 WHEN 'major' THEN 50 WHEN 'urgent' THEN 50 "
                 "WHEN 'critical' THEN 60 WHEN 'immediate' THEN 60 END")

# Text holding a character that is not Unicode white space.
_NON_BLANK = r"[^\s\p{Z}\x{85}]"

BUG_LABELS_SQL = f"""
SELECT id, {_STATUS.format(c='status')} AS status, {_RESOLUTION.format(c='resolution')} AS resolution,
       {_SEVERITY.format(c='severity')} AS severity, {_PRIORITY.format(c='priority')} AS priority
FROM bug WHERE {_KNOWN}
"""

TICKET_CODES_SQL = f"""
SELECT * FROM (
  SELECT id, {_ENC_STATUS.format(c='status')} AS status, {_ENC_RESOLUTION.format(c='resolution')} AS resolution,
         {_ENC_SEVERITY.format(c='severity')} AS severity, {_ENC_PRIORITY.format(c='priority')} AS priority
  FROM ticket)
WHERE status IS NOT NULL AND resolution IS NOT NULL AND severity IS NOT NULL AND priority IS NOT NULL
"""

TICKET_TYPE_SQL = """
SELECT b.id, c.name AS component,
       CASE WHEN c.name = 'Features' OR b.severity = 10 THEN 'enhancement' ELSE 'defect' END AS type
FROM bug b JOIN category c ON b.category_id = c.id
"""

REOPENED_STATUS_SQL = f"""
SELECT id, CASE WHEN resolution = 30 THEN 'reopened' ELSE {_STATUS.format(c='status')} END AS status FROM bug
"""

VERSION_MILESTONE_SQL = """
SELECT id, version, CASE WHEN target_version IS NULL OR target_version = '' THEN version
                         ELSE target_version END AS milestone FROM bug
"""

FEATURE_SEVERITY_SQL = f"""
SELECT id, CASE WHEN contains(type, 'feature') THEN 10 ELSE {_ENC_SEVERITY.format(c='severity')} END AS severity
FROM ticket
"""

_DESCRIPTION = ("coalesce(t.description, '') "
                f"|| CASE WHEN regexp_matches(coalesce(t.steps_to_reproduce, ''), '{_NON_BLANK}') "
                "THEN chr(10) || chr(10) || '=== Steps to Reproduce ===' || chr(10) || t.steps_to_reproduce ELSE '' END "
                f"|| CASE WHEN regexp_matches(coalesce(t.additional_information, ''), '{_NON_BLANK}') "
                "THEN chr(10) || chr(10) || '=== Additional Information ===' || chr(10) || t.additional_information ELSE '' END")

COMPOSED_DESCRIPTION_SQL = f"SELECT t.id, {_DESCRIPTION} AS description FROM bug_text t"

PREFORMATTED_DESCRIPTION_SQL = (f"SELECT t.id, '{{{{{{' || chr(10) || {_DESCRIPTION} || chr(10) || '}}}}}}' "
                                "AS description FROM bug_text t")

BASE_TICKETS_SQL = f"""
WITH exported AS (
  SELECT b.*, c.name AS component FROM bug b JOIN category c ON b.category_id = c.id WHERE {_KNOWN.replace('status', 'b.status').replace('resolution', 'b.resolution').replace('severity', 'b.severity').replace('priority', 'b.priority')}
), numbered AS (
  SELECT e.*, row_number() OVER (ORDER BY e.id) AS ticket_id FROM exported e
)
SELECT n.ticket_id AS id,
       CASE WHEN n.component = 'Features' OR n.severity = 10 THEN 'enhancement' ELSE 'defect' END AS type,
       n.date_submitted * 1000000 AS time, n.last_updated * 1000000 AS changetime, n.component,
       {_SEVERITY.format(c='n.severity')} AS severity, {_PRIORITY.format(c='n.priority')} AS priority,
       coalesce(h.username, '') AS owner, coalesce(r.username, '') AS reporter, '' AS cc, n.version,
       CASE WHEN n.target_version IS NULL OR n.target_version = '' THEN n.version ELSE n.target_version END AS milestone,
       CASE WHEN n.resolution = 30 THEN 'reopened' ELSE {_STATUS.format(c='n.status')} END AS status,
       {_RESOLUTION.format(c='n.resolution')} AS resolution, n.summary,
       CASE WHEN t.id IS NULL THEN '' ELSE {_DESCRIPTION} END AS description, '' AS keywords
FROM numbered n
LEFT JOIN bug_text t ON n.bug_text_id = t.id
LEFT JOIN account h ON n.handler_id = h.id AND n.handler_id <> 0
LEFT JOIN account r ON n.reporter_id = r.id AND n.reporter_id <> 0
"""

KEYWORD_PIECES_SQL = """
SELECT id, pos - 1 AS pos, keyword FROM (
  SELECT id, unnest(string_split(keywords, ' ')) AS keyword,
         unnest(range(1, len(string_split(keywords, ' ')) + 1)) AS pos
  FROM ticket WHERE keywords IS NOT NULL)
WHERE keyword <> ''
"""

RENAMED_FIELDS_SQL = """
SELECT id, CASE lower(field_name) WHEN 'handler_id' THEN 'owner' WHEN 'name' THEN 'component'
                                  WHEN 'version' THEN 'product_version' WHEN 'milestone' THEN 'product_version'
                                  ELSE lower(field_name) END AS field
FROM bug_history
"""

KEPT_FIELDS_SQL = """
SELECT * FROM bug_history
WHERE field_name IS NOT NULL
  AND lower(field_name) NOT IN ('', 'project_id', 'reproducibility', 'view_state', 'os', 'os_build', 'duplicate_id')
  AND NOT starts_with(lower(field_name), 'doba')
"""


def _decoded(source: str) -> str:
    """Decoded history values of the rows of ``source``."""
    code = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    old, new = code.format(v="h.old_value"), code.format(v="h.new_value")
    uid_old = "CASE WHEN regexp_full_match(h.old_value, '[+-]?[0-9]+') THEN TRY_CAST(h.old_value AS BIGINT) END"
    uid_new = "CASE WHEN regexp_full_match(h.new_value, '[+-]?[0-9]+') THEN TRY_CAST(h.new_value AS BIGINT) END"
    return f"""
SELECT id, bug_id, field, old_value, new_value, user_id, date_modified FROM (
  SELECT h.id, h.bug_id, lower(h.field_name) AS field, h.user_id, h.date_modified,
    CASE lower(h.field_name)
      WHEN 'status' THEN coalesce({_STATUS.format(c=old)}, h.old_value)
      WHEN 'priority' THEN {_PRIORITY.format(c=old)}
      WHEN 'resolution' THEN {_RESOLUTION.format(c=old)}
      WHEN 'severity' THEN {_SEVERITY.format(c=old)}
      WHEN 'handler_id' THEN coalesce(uo.username, '')
      ELSE h.old_value END AS old_value,
    CASE lower(h.field_name)
      WHEN 'status' THEN coalesce({_STATUS.format(c=new)}, h.new_value)
      WHEN 'priority' THEN {_PRIORITY.format(c=new)}
      WHEN 'resolution' THEN {_RESOLUTION.format(c=new)}
      WHEN 'severity' THEN {_SEVERITY.format(c=new)}
      WHEN 'handler_id' THEN coalesce(un.username, '')
      ELSE h.new_value END AS new_value,
    CASE WHEN lower(h.field_name) IN ('priority', 'resolution', 'severity') THEN
      (CASE lower(h.field_name) WHEN 'priority' THEN {_PRIORITY.format(c=old)} WHEN 'resolution' THEN {_RESOLUTION.format(c=old)}
            ELSE {_SEVERITY.format(c=old)} END) IS NOT NULL AND
      (CASE lower(h.field_name) WHEN 'priority' THEN {_PRIORITY.format(c=new)} WHEN 'resolution' THEN {_RESOLUTION.format(c=new)}
            ELSE {_SEVERITY.format(c=new)} END) IS NOT NULL
    ELSE true END AS ok
  FROM ({source}) h
  LEFT JOIN account uo ON lower(h.field_name) = 'handler_id' AND uo.id = {uid_old} AND {uid_old} <> 0
  LEFT JOIN account un ON lower(h.field_name) = 'handler_id' AND un.id = {uid_new} AND {uid_new} <> 0)
WHERE ok
"""


DECODED_VALUES_SQL = f"SELECT id, bug_id, field, old_value, new_value FROM ({_decoded('SELECT * FROM bug_history')})"

CHANGED_VALUES_SQL = (f"SELECT id, bug_id, field, old_value, new_value FROM ({_decoded(KEPT_FIELDS_SQL)}) "
                      "WHERE old_value IS DISTINCT FROM new_value")

_EXPORTED_HISTORY = f"""
SELECT h.* FROM bug_history h WHERE h.bug_id IN (
  SELECT b.id FROM bug b JOIN category c ON b.category_id = c.id WHERE {_KNOWN.replace('status', 'b.status').replace('resolution', 'b.resolution').replace('severity', 'b.severity').replace('priority', 'b.priority')})
"""

DECOLLIDED_CHANGES_SQL = f"""
WITH kept AS ({_decoded(KEPT_FIELDS_SQL.replace('FROM bug_history', 'FROM (' + _EXPORTED_HISTORY + ')'))}),
changed AS (SELECT id, bug_id, field, date_modified AS time FROM kept WHERE old_value IS DISTINCT FROM new_value),
numbered AS (SELECT *, row_number() OVER (PARTITION BY bug_id, field ORDER BY time, id) AS i FROM changed)
SELECT id, bug_id, field, time, new_time, new_time <> time AS moved FROM (
  SELECT *, i + max(time - i) OVER (PARTITION BY bug_id, field ORDER BY i
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_time
  FROM numbered)
"""

_WORDS = r"regexp_extract_all(coalesce(h.new_value, ''), '[^\s\p{Z}\x{85}]+')"

CHANGESET_COMMENTS_SQL = f"""
SELECT h.id, h.bug_id, h.date_modified AS time, coalesce(u.username, '') AS author, 'comment' AS field,
       '' AS oldvalue,
       {_WORDS}[1] || ' [/browser/?rev=' || {_WORDS}[3] || ' ' || {_WORDS}[2] || '] [' || {_WORDS}[3] || ']' AS newvalue
FROM bug_history h LEFT JOIN account u ON h.user_id = u.id AND h.user_id <> 0
WHERE lower(h.field_name) = 'source_changeset_attached' AND len({_WORDS}) = 3
"""

NOTE_COMMENTS_SQL = """
SELECT n.id AS note_id, n.bug_id, n.date_submitted AS time, coalesce(u.username, '') AS author,
       'comment' AS field, '' AS oldvalue, coalesce(t.note, '') AS newvalue
FROM bugnote n JOIN bugnote_text t ON n.bugnote_text_id = t.id
LEFT JOIN account u ON n.reporter_id = u.id AND n.reporter_id <> 0
"""

LINKED_NOTES_SQL = f"""
WITH ev AS (
  SELECT h.id, h.bug_id, h.user_id, h.date_modified,
         {_WORDS}[1] || ' [/browser/?rev=' || {_WORDS}[3] || ' ' || {_WORDS}[2] || '] [' || {_WORDS}[3] || ']' AS link
  FROM bug_history h WHERE lower(h.field_name) = 'source_changeset_attached' AND len({_WORDS}) = 3),
notes AS (SELECT n.*, t.note, row_number() OVER () AS rid FROM bugnote n JOIN bugnote_text t ON n.bugnote_text_id = t.id),
best AS (
  SELECT n.rid, min(e.id) AS event_id FROM notes n JOIN ev e
    ON e.bug_id = n.bug_id AND e.user_id = n.reporter_id AND abs(e.date_modified - n.date_submitted) < 2
  GROUP BY n.rid)
SELECT n.id AS note_id, n.bug_id, b.event_id,
       CASE WHEN b.event_id IS NULL THEN coalesce(n.note, '')
            ELSE coalesce(n.note, '') || chr(10) || chr(10) || e.link END AS text
FROM notes n LEFT JOIN best b ON n.rid = b.rid LEFT JOIN (SELECT DISTINCT id, link FROM ev) e ON e.id = b.event_id
"""

LOGINS_SQL = """
SELECT b.id, coalesce(r.username, '') AS reporter, coalesce(o.username, '') AS owner
FROM bug b LEFT JOIN account r ON b.reporter_id = r.id AND b.reporter_id <> 0
LEFT JOIN account o ON b.handler_id = o.id AND b.handler_id <> 0
"""

BUG_CATEGORY_SQL = "SELECT b.id, b.category_id, c.name AS component FROM bug b JOIN category c ON b.category_id = c.id"

BUG_TEXT_SQL = """
SELECT b.id, CASE WHEN t.id IS NULL THEN '' ELSE t.description END AS description,
       CASE WHEN t.id IS NULL THEN '' ELSE t.steps_to_reproduce END AS steps_to_reproduce,
       CASE WHEN t.id IS NULL THEN '' ELSE t.additional_information END AS additional_information
FROM bug b LEFT JOIN bug_text t ON b.bug_text_id = t.id
"""

ATTACHMENT_AUTHORS_SQL = """
SELECT f.id AS file_id, coalesce(u.username, '') AS author
FROM bug_file f
LEFT JOIN (SELECT bug_id, old_value, arg_min(user_id, id) AS user_id FROM bug_history WHERE type = 9
           GROUP BY bug_id, old_value) up ON up.bug_id = f.bug_id AND up.old_value = f.filename
LEFT JOIN account u ON u.id = up.user_id AND up.user_id <> 0
"""

FIRST_FILE_SQL = """
SELECT bug_id, filename, min(id) AS file_id, count(*) AS count FROM bug_file GROUP BY bug_id, filename
"""

DISTINCT_VERSIONS_SQL = "SELECT DISTINCT version AS name FROM project_version WHERE version IS NOT NULL"

COMPONENTS_SQL = """
SELECT c.name, coalesce(u.username, '') AS owner
FROM (SELECT name, arg_min(user_id, id) AS user_id FROM category GROUP BY name) c
LEFT JOIN account u ON u.id = c.user_id AND c.user_id <> 0
"""

MILESTONES_SQL = """
SELECT version AS name, date_order * 1000000 AS due,
       CASE WHEN coalesce(released, 0) <> 0 OR coalesce(obsolete, 0) <> 0 THEN date_order * 1000000 END AS completed
FROM (SELECT *, row_number() OVER (PARTITION BY version ORDER BY id) AS rn FROM project_version
      WHERE version IS NOT NULL) WHERE rn = 1
"""

SEQUENCE_SQL = """
SELECT id, bug_id, row_number() OVER (PARTITION BY bug_id ORDER BY date_modified, id) AS seq FROM bug_history
"""

TICKET_KEYS_SQL = """
SELECT id AS old_id, (SELECT coalesce(max(id), 0) FROM ticket) + row_number() OVER (ORDER BY id) AS new_id FROM bug
"""

REMAPPED_NOTES_SQL = """
WITH bm AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM (SELECT DISTINCT id FROM bug WHERE id IS NOT NULL)),
     am AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM (SELECT DISTINCT id FROM account WHERE id IS NOT NULL))
SELECT n.id, coalesce(bm.new_id, 0) AS bug_id, coalesce(am.new_id, 0) AS reporter_id
FROM bugnote n LEFT JOIN bm ON n.bug_id = bm.old_id LEFT JOIN am ON n.reporter_id = am.old_id
"""

SELF_REFERENCE_SQL = """
SELECT b.id + 1000000 AS new_id,
       CASE WHEN b.duplicate_id > 0 AND d.id IS NOT NULL THEN d.id + 1000000 ELSE 0 END AS duplicate_id
FROM bug b LEFT JOIN (SELECT DISTINCT id FROM bug) d ON b.duplicate_id = d.id
"""

COPIED_HISTORY_SQL = """
WITH bm AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM (SELECT DISTINCT id FROM bug WHERE id IS NOT NULL)),
     am AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM (SELECT DISTINCT id FROM account WHERE id IS NOT NULL))
SELECT row_number() OVER (ORDER BY h.id) AS id, coalesce(bm.new_id, 0) AS bug_id, coalesce(am.new_id, 0) AS user_id,
       h.field_name, h.old_value, h.new_value, h.type, h.date_modified
FROM bug_history h LEFT JOIN bm ON h.bug_id = bm.old_id LEFT JOIN am ON h.user_id = am.old_id
"""

NATURAL_KEY_SQL = """
WITH tgt AS (SELECT name, min(id) AS tid FROM category WHERE project_id = 1 GROUP BY name),
firsts AS (SELECT name, min(id) AS first_id FROM category GROUP BY name),
new AS (SELECT f.name, f.first_id, (SELECT max(id) FROM category) + row_number() OVER (ORDER BY f.first_id) AS nid
        FROM firsts f WHERE f.name NOT IN (SELECT name FROM tgt))
SELECT c.id AS old_id, coalesce(t.tid, n.nid) AS new_id, (t.tid IS NULL AND c.id = n.first_id) AS inserted
FROM category c LEFT JOIN tgt t ON c.name = t.name LEFT JOIN new n ON c.name = n.name
"""

COLLAPSED_PROJECTS_SQL = """
SELECT old_id, 100 AS new_id FROM (SELECT id AS old_id FROM project UNION SELECT 0)
"""

REMAINING_DIMENSIONS_SQL = """
SELECT 'category' AS "table", id, project_id, name FROM category WHERE project_id IS DISTINCT FROM 1 OR project_id IS NULL
UNION ALL
SELECT 'project_version', id, project_id, version FROM project_version WHERE project_id IS DISTINCT FROM 1 OR project_id IS NULL
"""

NOTES_OUTSIDE_PROJECT_SQL = """
SELECT * FROM bugnote WHERE bug_id IS NULL OR bug_id NOT IN (SELECT id FROM bug WHERE project_id = 1 AND id IS NOT NULL)
"""

CATEGORIES_USED_ELSEWHERE_SQL = """
SELECT * FROM category WHERE name IN (SELECT name FROM category WHERE project_id IS NOT NULL AND project_id <> 1)
"""

SELECTED_BUGS_SQL = """
SELECT id, project_id, category_id, summary FROM bug
WHERE project_id IN (SELECT id FROM project WHERE name IN ('Atlas Core', 'Helix'))
"""

MICROS_SQL = "SELECT id, date_submitted * 1000000 AS time, last_updated * 1000000 AS changetime FROM bug"

SECONDS_SQL = """
SELECT id, CAST(floor(time / 1000000.0) AS BIGINT) AS date_submitted,
       CAST(floor(changetime / 1000000.0) AS BIGINT) AS last_updated FROM ticket
"""

DEFAULTS_SQL = """
SELECT 'ticket' AS "table", id AS ticket, NULL::BIGINT AS time, NULL::VARCHAR AS field,
       CASE WHEN description IS NULL OR description = '' THEN '--' ELSE description END AS value,
       NULL::VARCHAR AS oldvalue, NULL::VARCHAR AS newvalue FROM ticket
UNION ALL
SELECT 'ticket_change', ticket, time, field, NULL, coalesce(oldvalue, ''), coalesce(newvalue, '') FROM ticket_change
"""

LATIN1_SQL = r"SELECT id, regexp_replace(description, '[^\x{00}-\x{FF}]', '?', 'g') AS description, summary FROM ticket"

ORPHANS_SQL = """
SELECT 'bug.category_id' AS "check", category_id AS value, count(*) AS n FROM bug
 WHERE category_id <> 0 AND category_id NOT IN (SELECT id FROM category WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug.bug_text_id', bug_text_id, count(*) FROM bug
 WHERE bug_text_id <> 0 AND bug_text_id NOT IN (SELECT id FROM bug_text WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug.reporter_id', reporter_id, count(*) FROM bug
 WHERE reporter_id <> 0 AND reporter_id NOT IN (SELECT id FROM account WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug.handler_id', handler_id, count(*) FROM bug
 WHERE handler_id <> 0 AND handler_id NOT IN (SELECT id FROM account WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug.duplicate_id', duplicate_id, count(*) FROM bug
 WHERE duplicate_id <> 0 AND duplicate_id NOT IN (SELECT id FROM bug WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bugnote.bug_id', bug_id, count(*) FROM bugnote
 WHERE bug_id <> 0 AND bug_id NOT IN (SELECT id FROM bug WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bugnote.bugnote_text_id', bugnote_text_id, count(*) FROM bugnote
 WHERE bugnote_text_id <> 0 AND bugnote_text_id NOT IN (SELECT id FROM bugnote_text WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug_history.bug_id', bug_id, count(*) FROM bug_history
 WHERE bug_id <> 0 AND bug_id NOT IN (SELECT id FROM bug WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bug_file.bug_id', bug_id, count(*) FROM bug_file
 WHERE bug_id <> 0 AND bug_id NOT IN (SELECT id FROM bug WHERE id IS NOT NULL) GROUP BY 2
"""

PROJECT_FIELD_SQL = """
SELECT 1 AS field_id, 100 AS project_id, b.id AS bug_id, coalesce(p.name, '') AS value
FROM bug b LEFT JOIN project p ON b.project_id = p.id
UNION ALL SELECT 1, 100, NULL, NULL
"""

PROJECT_TAGS_SQL = """
WITH used AS (SELECT id, name, row_number() OVER (ORDER BY id) AS tag_id FROM project)
SELECT 'tag' AS kind, tag_id, name, 'Project was: ' || name AS description, NULL::BIGINT AS bug_id,
       0 AS user_id, 1735689600 AS date FROM used
UNION ALL
SELECT 'link', u.tag_id, NULL, NULL, b.id, 0, 1735689600 FROM bug b JOIN used u ON b.project_id = u.id
"""

RESOLVED_PROJECTS_SQL = """
SELECT 'Helix' AS name, (SELECT min(id) FROM project WHERE name = 'Helix') AS project_id, false AS created
UNION ALL SELECT 'Nimbus', (SELECT max(id) + 1 FROM project), true
"""

_NAMES = """
SELECT reporter AS name FROM ticket UNION ALL SELECT owner FROM ticket UNION ALL SELECT author FROM ticket_change
UNION ALL SELECT oldvalue FROM ticket_change WHERE field IN ('owner', 'reporter')
UNION ALL SELECT newvalue FROM ticket_change WHERE field IN ('owner', 'reporter')
"""

USERS_BY_NAME_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM ({_NAMES}) WHERE name IS NOT NULL AND name <> ''),
ex AS (SELECT username, min(id) AS uid FROM account GROUP BY username),
m AS (SELECT n.name, ex.uid FROM names n LEFT JOIN ex ON n.name = ex.username)
SELECT m.name, m.uid AS user_id, false AS created, a.realname, a.email FROM m JOIN account a ON a.id = m.uid
UNION ALL
SELECT name, (SELECT max(id) FROM account) + row_number() OVER (ORDER BY name), true, 'N. N.', 'noreply@localhost'
FROM m WHERE uid IS NULL
"""

USERS_BY_IDENTITY_SQL = """
WITH ref AS (
  SELECT DISTINCT uid FROM (
    SELECT reporter_id AS uid FROM bug UNION ALL SELECT handler_id FROM bug UNION ALL SELECT reporter_id FROM bugnote
    UNION ALL SELECT user_id FROM bug_history UNION ALL SELECT user_id FROM bug_file UNION ALL SELECT user_id FROM category)
  WHERE uid IS NOT NULL AND uid <> 0),
src AS (SELECT a.* FROM account a WHERE a.id IN (SELECT uid FROM ref)),
tgt AS (SELECT email, username, min(id) AS mid FROM account WHERE email IS NOT NULL GROUP BY email, username),
m AS (SELECT s.id, t.mid FROM src s LEFT JOIN tgt t ON s.email = t.email AND s.username = t.username)
SELECT id AS old_id, mid AS new_id, false AS created FROM m WHERE mid IS NOT NULL
UNION ALL
SELECT id, (SELECT max(id) FROM account) + row_number() OVER (ORDER BY id), true FROM m WHERE mid IS NULL
"""

CATEGORIES_FOR_COMPONENTS_SQL = """
WITH p AS (SELECT min(id) AS pid FROM project WHERE name = 'Helix'),
names AS (SELECT coalesce(component, '') AS name, min(id) AS first_ticket FROM ticket GROUP BY 1),
ex AS (SELECT name, min(id) AS cid FROM category WHERE project_id = (SELECT pid FROM p) GROUP BY name),
m AS (SELECT n.name, n.first_ticket, ex.cid FROM names n LEFT JOIN ex ON n.name = ex.name)
SELECT name, cid AS category_id, false AS created FROM m WHERE cid IS NOT NULL
UNION ALL
SELECT name, (SELECT max(id) FROM category) + row_number() OVER (ORDER BY first_ticket, name), true
FROM m WHERE cid IS NULL
"""

SESSIONS_SQL = """
SELECT username AS sid, 1 AS authenticated, last_visit FROM account
WHERE username IS NOT NULL AND username <> '' AND id IN (
  SELECT uid FROM (SELECT reporter_id AS uid FROM bug UNION ALL SELECT handler_id FROM bug
                   UNION ALL SELECT reporter_id FROM bugnote UNION ALL SELECT user_id FROM bug_history)
  WHERE uid IS NOT NULL AND uid <> 0)
"""

SESSION_ATTRIBUTES_SQL = f"""
SELECT sid, authenticated, 'name' AS name, coalesce(a.realname, '') AS value FROM ({SESSIONS_SQL}) s
  JOIN account a ON a.username = s.sid
UNION ALL
SELECT sid, authenticated, 'email', coalesce(a.email, '') FROM ({SESSIONS_SQL}) s JOIN account a ON a.username = s.sid
"""

GUARD_SQL = "SELECT count(*) AS issues, count(*) = 0 AS allowed FROM ticket"

EXPORT_KEY_MAP_SQL = f"""
SELECT b.id AS bug_id, (SELECT coalesce(max(id), 0) FROM ticket) + row_number() OVER (ORDER BY b.id) AS ticket_id
FROM bug b JOIN category c ON b.category_id = c.id
WHERE {_KNOWN.replace('status', 'b.status').replace('resolution', 'b.resolution').replace('severity', 'b.severity').replace('priority', 'b.priority')}
"""

TICKET_TEXT_SQL = f"""
WITH kept AS (
  SELECT id FROM ticket t
  WHERE ({_ENC_STATUS.format(c='t.status')}) IS NOT NULL AND ({_ENC_RESOLUTION.format(c='t.resolution')}) IS NOT NULL
    AND (contains(t.type, 'feature') OR ({_ENC_SEVERITY.format(c='t.severity')}) IS NOT NULL)
    AND ({_ENC_PRIORITY.format(c='t.priority')}) IS NOT NULL)
SELECT (SELECT max(id) FROM bug_text) + row_number() OVER (ORDER BY t.id) AS id, t.id AS ticket_id,
       CASE WHEN t.description IS NULL OR t.description = '' THEN '--'
            ELSE regexp_replace(t.description, '[^\\x{{00}}-\\x{{FF}}]', '?', 'g') END AS description,
       '' AS steps_to_reproduce, '' AS additional_information
FROM ticket t WHERE t.id IN (SELECT id FROM kept)
"""

QUARANTINE_SQL_TEMPLATE = """
SELECT '{table}' AS "table", NULL::BIGINT AS id, 'null_key' AS rule, count(*) AS n FROM {table} WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{table}', id, 'repeated_row', CAST(sum(c - 1) AS BIGINT)
FROM (SELECT *, count(*) AS c FROM {table} WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(c - 1) > 0
UNION ALL
SELECT '{table}', id, 'conflicting_key', CAST(sum(c) AS BIGINT)
FROM (SELECT *, count(*) AS c FROM {table} WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) > 1
"""

_QUARANTINE_TABLES = ("bug", "bug_text", "category", "project", "account", "bugnote", "bugnote_text",
                      "bug_history", "bug_file", "project_version")

QUARANTINE_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + QUARANTINE_SQL_TEMPLATE.format(table=t) + ")" for t in _QUARANTINE_TABLES)

_TICKET_COLUMNS = ("id, type, time, changetime, component, severity, priority, owner, reporter, cc, "
                   "version, milestone, status, resolution, summary, description, keywords")

TICKET_QUARANTINE_SQL = f"""
SELECT 'ticket' AS "table", NULL::BIGINT AS ticket, NULL::BIGINT AS time, NULL::VARCHAR AS field,
       'null_key' AS rule, count(*) AS n
FROM ticket WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'ticket', id, NULL, NULL, 'conflicting_key', CAST(sum(c) AS BIGINT)
FROM (SELECT {_TICKET_COLUMNS}, count(*) AS c FROM ticket WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_change', ticket, time, field, 'null_key', count(*)
FROM ticket_change WHERE ticket IS NULL OR time IS NULL OR field IS NULL GROUP BY ticket, time, field
UNION ALL
SELECT 'ticket_change', ticket, time, field, 'conflicting_key', CAST(sum(c) AS BIGINT)
FROM (SELECT ticket, time, author, field, oldvalue, newvalue, count(*) AS c FROM ticket_change
      WHERE ticket IS NOT NULL AND time IS NOT NULL AND field IS NOT NULL GROUP BY ALL)
GROUP BY ticket, time, field HAVING count(*) > 1
UNION ALL
SELECT 'ticket_change', c.ticket, c.time, c.field, 'orphan', count(*)
FROM ticket_change c
WHERE c.ticket IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticket t WHERE t.id = c.ticket)
GROUP BY c.ticket, c.time, c.field
"""

# The ticket table appended to itself: every row twice.
SELF_APPENDED_TICKETS_SQL = f"""
SELECT {_TICKET_COLUMNS} FROM ticket
UNION ALL
SELECT {_TICKET_COLUMNS} FROM ticket
"""

# The enum table after its priority slice is replaced by the ranked priorities: ranked
# severities and priorities ('1' for the highest code) and one row per bug status code.
REPLACED_ENUM_SLICE_SQL = f"""
SELECT 'severity' AS type, {_SEVERITY.format(c='code')} AS name,
       CAST(row_number() OVER (ORDER BY code DESC) AS VARCHAR) AS value
FROM range(10, 90, 10) r(code)
UNION ALL
SELECT 'priority', {_PRIORITY.format(c='code')}, CAST(row_number() OVER (ORDER BY code DESC) AS VARCHAR)
FROM range(10, 70, 10) r(code)
UNION ALL
SELECT DISTINCT 'status', CAST(status AS VARCHAR), CAST(status AS VARCHAR) FROM bug WHERE status IS NOT NULL
"""

CLEANED_TABLES_SQL = """
SELECT name AS "table", 0::BIGINT AS rows
FROM (VALUES ('bug'), ('bug_text'), ('bugnote'), ('bugnote_text'), ('bug_history'), ('bug_file')) t(name)
"""

# Stored files of exported bugs (new ticket ids as in the export), lowest file id per
# (ticket, filename).
_EXPORTED_FILES = f"""
WITH exported AS (
  SELECT b.id, row_number() OVER (ORDER BY b.id) AS ticket_id
  FROM bug b JOIN category c ON b.category_id = c.id WHERE {_KNOWN.replace('status', 'b.status')
      .replace('resolution', 'b.resolution').replace('severity', 'b.severity').replace('priority', 'b.priority')}
), stored AS (
  SELECT f.*, e.ticket_id FROM bug_file f JOIN exported e ON f.bug_id = e.id WHERE f.content IS NOT NULL
), kept AS (
  SELECT s.* FROM stored s
  WHERE s.id = (SELECT min(s2.id) FROM stored s2 WHERE s2.ticket_id = s.ticket_id AND s2.filename = s.filename)
)
"""


def _storage_path(ticket_id: str, filename: str) -> str:
    h = f"sha1(CAST({ticket_id} AS VARCHAR))"
    return (f"'files/attachments/ticket/' || substr({h}, 1, 3) || '/' || {h} || '/' || sha1({filename}) "
            f"|| regexp_extract({filename}, '[^/.][^/]*(\\.[^./]*)$', 1)")


ATTACHMENT_PATHS_SQL = _EXPORTED_FILES + f"""
SELECT id AS file_id, ticket_id, {_storage_path('ticket_id', 'filename')} AS path FROM stored
"""

ATTACHMENT_ROWS_SQL = _EXPORTED_FILES + """
SELECT 'ticket' AS type, k.ticket_id AS id, k.filename, k.filesize AS size, k.date_added * 1000000 AS time,
       k.description, coalesce(u.username, '') AS author, '127.0.0.1' AS ipnr
FROM kept k
LEFT JOIN (SELECT bug_id, old_value, arg_min(user_id, id) AS user_id FROM bug_history WHERE type = 9
           GROUP BY bug_id, old_value) up ON up.bug_id = k.bug_id AND up.old_value = k.filename
LEFT JOIN account u ON u.id = up.user_id AND up.user_id <> 0
"""

# Files written by the blob sink, each at the path of (file id, filename): the lowest id
# of a path is written with all its bytes; later rows of the same path are not.
FILE_MANIFEST_SQL = f"""
SELECT id, path, CASE WHEN first THEN octet_length(content) END AS bytes, first AS ok
FROM (SELECT id, content, {_storage_path('id', 'filename')} AS path,
             row_number() OVER (PARTITION BY {_storage_path('id', 'filename')} ORDER BY id) = 1 AS first
      FROM bug_file WHERE content IS NOT NULL)
"""

def _floor_seconds(c: str) -> str:
    """Epoch microseconds in ``c`` floored to seconds, in integer arithmetic."""
    return f"(({c} - ((({c}) % 1000000) + 1000000) % 1000000) // 1000000)"


# Accounts for every non-empty username: the lowest existing id, else a new id above the
# largest account id, numbered in name order.  ``{names}`` lists the names mentioned.
_USER_MAP = """
ex AS (SELECT username, min(id) AS uid FROM account GROUP BY username),
m AS (SELECT n.name, ex.uid FROM (SELECT DISTINCT name FROM {names} WHERE name IS NOT NULL AND name <> '') n
      LEFT JOIN ex ON n.name = ex.username),
users AS (SELECT name, uid AS user_id FROM m WHERE uid IS NOT NULL
          UNION ALL
          SELECT name, (SELECT max(id) FROM account) + row_number() OVER (ORDER BY name) FROM m WHERE uid IS NULL)
"""

_MENTIONED = """(
  SELECT reporter AS name FROM {t} UNION ALL SELECT owner FROM {t} UNION ALL SELECT author FROM {c}
  UNION ALL SELECT oldvalue FROM {c} WHERE field IN ('owner', 'reporter')
  UNION ALL SELECT newvalue FROM {c} WHERE field IN ('owner', 'reporter'))"""

# Tickets an import keeps: known status, resolution and priority, and a known severity unless the
# type contains 'feature' (severity 10).  New bug ids follow the largest bug id in ticket-id order.
_IMPORT_TICKETS = f"""
coded AS (
  SELECT t.*, {_ENC_STATUS.format(c='t.status')} AS status_code,
         {_ENC_RESOLUTION.format(c='t.resolution')} AS resolution_code,
         CASE WHEN contains(t.type, 'feature') THEN 10 ELSE {_ENC_SEVERITY.format(c='t.severity')} END AS severity_code,
         {_ENC_PRIORITY.format(c='t.priority')} AS priority_code
  FROM ticket t),
kept AS (SELECT * FROM coded WHERE status_code IS NOT NULL AND resolution_code IS NOT NULL
         AND severity_code IS NOT NULL AND priority_code IS NOT NULL),
bug_map AS (SELECT id AS ticket, (SELECT coalesce(max(id), 0) FROM bug) + row_number() OVER (ORDER BY id) AS bug_id,
                   (SELECT coalesce(max(id), 0) FROM bug_text) + row_number() OVER (ORDER BY id) AS text_id
            FROM kept)
"""

_IMPORTED_BUG_ROWS = f"""
WITH {_IMPORT_TICKETS},
{_USER_MAP.format(names=_MENTIONED.format(t='ticket', c='ticket_change'))},
p AS (SELECT min(id) AS pid FROM project WHERE name = 'Helix'),
comp AS (SELECT coalesce(component, '') AS name, min(id) AS first_ticket FROM ticket GROUP BY 1),
cex AS (SELECT name, min(id) AS cid FROM category WHERE project_id = (SELECT pid FROM p) GROUP BY name),
cm AS (SELECT comp.name, comp.first_ticket, cex.cid FROM comp LEFT JOIN cex ON comp.name = cex.name),
cats AS (SELECT name, cid AS category_id FROM cm WHERE cid IS NOT NULL
         UNION ALL
         SELECT name, (SELECT max(id) FROM category) + row_number() OVER (ORDER BY first_ticket, name) FROM cm WHERE cid IS NULL)
SELECT b.bug_id AS id, (SELECT pid FROM p) AS project_id, coalesce(r.user_id, 0) AS reporter_id,
       coalesce(o.user_id, 0) AS handler_id, c.category_id, b.text_id AS bug_text_id,
       k.priority_code AS priority, k.severity_code AS severity, k.status_code AS status,
       k.resolution_code AS resolution, k.version, k.milestone AS target_version, k.summary,
       {_floor_seconds('k.time')} AS date_submitted, {_floor_seconds('k.changetime')} AS last_updated,
       k.id AS ticket_id
FROM kept k JOIN bug_map b ON b.ticket = k.id
LEFT JOIN users r ON r.name = k.reporter
LEFT JOIN users o ON o.name = k.owner
LEFT JOIN cats c ON c.name = coalesce(k.component, '')
"""

_BUG_ROW_COLUMNS = ("category_id, bug_text_id, priority, severity, status, resolution, version, "
                    "target_version, summary, date_submitted, last_updated")

IMPORTED_BUGS_SQL = (f"SELECT id, project_id, reporter_id, handler_id, {_BUG_ROW_COLUMNS} "
                     f"FROM ({_IMPORTED_BUG_ROWS})")

# The same rows as the import shapes them, with the unused keys and the source ticket.
SHAPED_BUGS_SQL = (f"SELECT id, project_id, reporter_id, handler_id, 0 AS duplicate_id, 0 AS profile_id, "
                   f"{_BUG_ROW_COLUMNS}, ticket_id FROM ({_IMPORTED_BUG_ROWS})")

# Users of the import reports that show one step on its own: every name the ticket
# database mentions.
_ALL_USERS = _USER_MAP.format(names=_MENTIONED.format(t="ticket", c="ticket_change"))

# Type-0 history rows from routed changes of the tickets an import keeps.
_ROUTED = f"""
routed AS (
  SELECT c.*,
         CASE c.field
           WHEN 'owner' THEN CAST(coalesce(uo.user_id, 0) AS VARCHAR)
           WHEN 'reporter' THEN CAST(coalesce(uo.user_id, 0) AS VARCHAR)
           WHEN 'resolution' THEN CAST({_ENC_RESOLUTION.format(c='c.oldvalue')} AS VARCHAR)
           WHEN 'status' THEN CAST({_ENC_STATUS.format(c='c.oldvalue')} AS VARCHAR)
           WHEN 'priority' THEN CAST({_ENC_PRIORITY.format(c='c.oldvalue')} AS VARCHAR)
           WHEN 'severity' THEN CAST({_ENC_SEVERITY.format(c='c.oldvalue')} AS VARCHAR)
           ELSE coalesce(c.oldvalue, '') END AS old_value,
         CASE c.field
           WHEN 'owner' THEN CAST(coalesce(un.user_id, 0) AS VARCHAR)
           WHEN 'reporter' THEN CAST(coalesce(un.user_id, 0) AS VARCHAR)
           WHEN 'resolution' THEN CAST({_ENC_RESOLUTION.format(c='c.newvalue')} AS VARCHAR)
           WHEN 'status' THEN CAST({_ENC_STATUS.format(c='c.newvalue')} AS VARCHAR)
           WHEN 'priority' THEN CAST({_ENC_PRIORITY.format(c='c.newvalue')} AS VARCHAR)
           WHEN 'severity' THEN CAST({_ENC_SEVERITY.format(c='c.newvalue')} AS VARCHAR)
           ELSE coalesce(c.newvalue, '') END AS new_value,
         coalesce(ua.user_id, 0) AS user_id
  FROM ticket_change c
  LEFT JOIN users uo ON uo.name = c.oldvalue
  LEFT JOIN users un ON un.name = c.newvalue
  LEFT JOIN users ua ON ua.name = c.author
  WHERE c.field IN ('resolution', 'status', 'priority', 'severity', 'owner', 'reporter', 'milestone',
                    'summary', 'version', 'fixed_in_version')),
field_rows AS (SELECT b.bug_id, r.user_id,
       CASE r.field WHEN 'owner' THEN 'handler_id' WHEN 'reporter' THEN 'reporter_id'
                    WHEN 'milestone' THEN 'target_version' ELSE r.field END AS field_name,
       r.old_value, r.new_value, 0 AS type, {_floor_seconds('r.time')} AS date_modified, r.ticket, r.time, r.field
FROM routed r JOIN bug_map b ON b.ticket = r.ticket
WHERE r.old_value IS NOT NULL AND r.new_value IS NOT NULL)
"""

ROUTED_CHANGES_SQL = f"""
WITH {_IMPORT_TICKETS}, {_ALL_USERS}, {_ROUTED}
SELECT * EXCLUDE (ticket, time, field) FROM field_rows
"""

# Each comment of an existing ticket as a note, its text and a note-added history row;
# (ticket, time) is unique among comments, so it orders them.
SPLIT_COMMENTS_SQL = f"""
WITH {_IMPORT_TICKETS}, {_ALL_USERS},
comments AS (
  SELECT c.*, row_number() OVER (ORDER BY c.ticket, c.time) AS rank
  FROM ticket_change c WHERE c.field = 'comment' AND c.ticket IN (SELECT id FROM kept))
SELECT (SELECT coalesce(max(id), 0) FROM bugnote) + rank AS note_id,
       (SELECT coalesce(max(id), 0) FROM bugnote_text) + rank AS text_id,
       b.bug_id, coalesce(u.user_id, 0) AS reporter_id, {_floor_seconds('c.time')} AS date,
       coalesce(regexp_replace(c.newvalue, '[^\\x{{00}}-\\x{{FF}}]', '?', 'g'), '') AS note,
       2 AS history_type, CAST((SELECT coalesce(max(id), 0) FROM bugnote) + rank AS VARCHAR) AS history_old_value
FROM comments c JOIN bug_map b ON b.ticket = c.ticket LEFT JOIN users u ON u.name = c.author
"""

# All history rows of an import, numbered in the order of the changes they come from.
IMPORTED_HISTORY_SQL = f"""
WITH {_IMPORT_TICKETS}, {_ALL_USERS}, {_ROUTED},
comments AS (
  SELECT c.*, (SELECT coalesce(max(id), 0) FROM bugnote) + row_number() OVER (ORDER BY c.ticket, c.time) AS note_id
  FROM ticket_change c WHERE c.field = 'comment' AND c.ticket IN (SELECT id FROM kept)),
history AS (
  SELECT * FROM field_rows
  UNION ALL
  SELECT b.bug_id, coalesce(u.user_id, 0), '', CAST(note_id AS VARCHAR), '', 2, {_floor_seconds('c.time')}, c.ticket, c.time, c.field
  FROM comments c JOIN bug_map b ON b.ticket = c.ticket LEFT JOIN users u ON u.name = c.author)
SELECT (SELECT coalesce(max(id), 0) FROM bug_history) + row_number() OVER (ORDER BY ticket, time, field) AS id,
       * EXCLUDE (ticket, time, field) FROM history
"""

# What an import leaves out: labels without a code, and changes that name no imported ticket or
# hold such a label.
IMPORT_AUDIT_SQL = f"""
WITH {_IMPORT_TICKETS}, {_ALL_USERS}, {_ROUTED}
{" UNION ALL ".join(
    f"SELECT 'ticket' AS \"table\", id AS ticket, NULL::BIGINT AS time, '{c}' AS field, 'unknown_label' AS kind, {c} AS detail "
    f"FROM coded WHERE {c}_code IS NULL" for c in ("status", "resolution", "priority", "severity"))}
UNION ALL
SELECT 'ticket_change', c.ticket, c.time, c.field,
       CASE WHEN c.ticket NOT IN (SELECT id FROM ticket) THEN 'missing_ticket' ELSE 'rejected_ticket' END, NULL
FROM ticket_change c
WHERE c.ticket NOT IN (SELECT id FROM kept)
  AND c.field IN ('comment', 'resolution', 'status', 'priority', 'severity', 'owner', 'reporter', 'milestone',
                  'summary', 'version', 'fixed_in_version')
UNION ALL
SELECT 'ticket_change', ticket, time, field, 'unknown_label', CASE WHEN old_value IS NULL THEN oldvalue ELSE newvalue END
FROM routed WHERE ticket IN (SELECT id FROM kept) AND (old_value IS NULL OR new_value IS NULL)
"""

# One tag per distinct keyword piece, numbered by (first ticket using it, position there).
_KEYWORD_TAGS = f"""
pieces AS ({KEYWORD_PIECES_SQL}),
firsts AS (SELECT keyword, min(struct_pack(id := id, pos := pos)) AS first FROM pieces GROUP BY keyword),
tags AS (SELECT keyword AS name, row_number() OVER (ORDER BY first) AS tag_id, first.id AS ticket FROM firsts)
"""

KEYWORD_TAGS_SQL = f"""
WITH {_ALL_USERS}, {_KEYWORD_TAGS}
SELECT g.name, g.tag_id, coalesce(u.user_id, 0) AS user_id, {_floor_seconds('t.time')} AS date_created,
       {_floor_seconds('t.time')} AS date_updated
FROM tags g JOIN ticket t ON t.id = g.ticket LEFT JOIN users u ON u.name = t.reporter
"""

TAG_LINKS_SQL = f"""
WITH {_IMPORT_TICKETS}, {_ALL_USERS}, {_KEYWORD_TAGS}
SELECT DISTINCT b.bug_id, g.tag_id, coalesce(u.user_id, 0) AS user_id, {_floor_seconds('t.time')} AS date_attached
FROM pieces p JOIN ticket t ON t.id = p.id JOIN bug_map b ON b.ticket = p.id JOIN tags g ON g.name = p.keyword
LEFT JOIN users u ON u.name = t.reporter
"""

EXPORTED_ATTACHMENTS_SQL = _EXPORTED_FILES + f"""
SELECT 'ticket' AS type, k.ticket_id AS id, k.filename, k.filesize AS size, k.date_added * 1000000 AS time,
       k.description, coalesce(u.username, '') AS author, '127.0.0.1' AS ipnr,
       {_storage_path('k.ticket_id', 'k.filename')} AS path
FROM kept k
LEFT JOIN (SELECT bug_id, old_value, arg_min(user_id, id) AS user_id FROM bug_history WHERE type = 9
           GROUP BY bug_id, old_value) up ON up.bug_id = k.bug_id AND up.old_value = k.filename
LEFT JOIN account u ON u.id = up.user_id AND up.user_id <> 0
"""

# Bugs copied into project 1 of an empty target: ids ranked by source id; accounts referenced
# by bugs and categories numbered in source-id order; categories sharing a name share the id
# ranked by their lowest source id; text ids ranked; unknown, NULL or 0 keys become 0.
MERGED_BUGS_SQL = """
WITH users AS (
  SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM account
  WHERE id <> 0 AND id IN (SELECT reporter_id FROM bug UNION SELECT handler_id FROM bug UNION SELECT user_id FROM category)
), names AS (
  SELECT name, row_number() OVER (ORDER BY min(id)) AS new_id FROM category GROUP BY name
), cats AS (
  SELECT c.id AS old_id, n.new_id FROM category c JOIN names n ON n.name = c.name
), texts AS (
  SELECT DISTINCT id AS old_id, dense_rank() OVER (ORDER BY id) AS new_id FROM bug_text WHERE id IS NOT NULL
), bugs AS (
  SELECT b.*, dense_rank() OVER (ORDER BY b.id) AS new_id FROM bug b
)
SELECT b.new_id AS id, b.id AS source_id, 1 AS project_id, coalesce(r.new_id, 0) AS reporter_id,
       coalesce(h.new_id, 0) AS handler_id,
       CASE WHEN b.duplicate_id > 0 THEN coalesce(d.new_id, 0) ELSE 0 END AS duplicate_id, 0 AS profile_id,
       coalesce(c.new_id, 0) AS category_id, coalesce(t.new_id, 0) AS bug_text_id,
       b.priority, b.severity, b.status, b.resolution, b.version, b.target_version, b.summary,
       b.date_submitted, b.last_updated
FROM bugs b
LEFT JOIN users r ON r.old_id = b.reporter_id
LEFT JOIN users h ON h.old_id = b.handler_id
LEFT JOIN (SELECT DISTINCT id, new_id FROM bugs) d ON d.id = b.duplicate_id
LEFT JOIN cats c ON c.old_id = b.category_id
LEFT JOIN texts t ON t.old_id = b.bug_text_id
"""

def _status_keyword(v: str) -> str:
    """Keyword of a status code given as text (20 FEEDBACK, 30 ACKNOWLEDGED, 40 CONFIRMED,
    60 QA, 80 RESOLVED); NULL for other codes and non-integers."""
    code = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    return (f"CASE {code} WHEN 20 THEN 'FEEDBACK' WHEN 30 THEN 'ACKNOWLEDGED' WHEN 40 THEN 'CONFIRMED' "
            f"WHEN 60 THEN 'QA' WHEN 80 THEN 'RESOLVED' END")


# The keyword list of each bug folded event by event over its status history in
# (date_modified, id) order, one recursion step per event.
_KEYWORD_FOLD = f"""
WITH RECURSIVE ev AS (
  SELECT bug_id, id, user_id, date_modified, {_status_keyword('old_value')} AS r, {_status_keyword('new_value')} AS a,
         row_number() OVER (PARTITION BY bug_id ORDER BY date_modified, id) AS i
  FROM bug_history WHERE lower(field_name) = 'status'
), fold AS (
  SELECT bug_id, 0::BIGINT AS i, []::VARCHAR[] AS s, NULL::VARCHAR[] AS old,
         NULL::BIGINT AS id, NULL::BIGINT AS user_id, NULL::BIGINT AS time
  FROM (SELECT DISTINCT bug_id FROM ev)
  UNION ALL
  SELECT bug_id, i,
         CASE WHEN a IS NOT NULL AND NOT list_contains(kept, a) THEN list_append(kept, a) ELSE kept END,
         CASE WHEN r IS NOT NULL AND NOT list_contains(s, r) THEN list_append(s, r) ELSE s END,
         id, user_id, date_modified
  FROM (SELECT e.*, f.s, list_filter(f.s, lambda x: x IS DISTINCT FROM e.r) AS kept
        FROM fold f JOIN ev e ON e.bug_id = f.bug_id AND e.i = f.i + 1)
)
SELECT f.bug_id, f.id, f.time, coalesce(u.username, '') AS author, 'keywords' AS field,
       array_to_string(f.old, ' ') AS oldvalue, array_to_string(f.s, ' ') AS newvalue, f.i AS seq
FROM fold f LEFT JOIN account u ON u.id = f.user_id AND f.user_id <> 0
WHERE f.i > 0 AND f.old <> f.s
"""

STATUS_KEYWORD_CHANGES_SQL = f"SELECT bug_id, id, time, author, field, oldvalue, newvalue FROM ({_KEYWORD_FOLD})"

# The four kinds of change row of the export, tagged with rank (0 notes, 1 changeset
# comments, 2 keyword changes, 3 decoded field changes) and their source id.
CHANGE_LOG_SQL = f"""
SELECT bug_id, time, author, field, oldvalue, newvalue, 0 AS rank, note_id AS source_id FROM ({NOTE_COMMENTS_SQL})
UNION ALL
SELECT bug_id, time, author, field, oldvalue, newvalue, 1, id FROM ({CHANGESET_COMMENTS_SQL})
UNION ALL
SELECT bug_id, time, author, field, oldvalue, newvalue, 2, id FROM ({STATUS_KEYWORD_CHANGES_SQL})
UNION ALL
SELECT d.bug_id, d.date_modified, coalesce(u.username, ''),
       CASE d.field WHEN 'handler_id' THEN 'owner' WHEN 'name' THEN 'component'
                    WHEN 'version' THEN 'product_version' WHEN 'milestone' THEN 'product_version'
                    ELSE d.field END,
       d.old_value, d.new_value, 3, d.id
FROM ({_decoded(KEPT_FIELDS_SQL)}) d LEFT JOIN account u ON u.id = d.user_id AND d.user_id <> 0
WHERE d.old_value IS DISTINCT FROM d.new_value
"""

_REPLAYED = ("type", "component", "severity", "priority", "owner", "reporter", "cc", "version", "milestone",
             "status", "resolution", "summary", "description", "keywords")

# Base tickets with every text column that the change log names as a field replaced by its
# latest change.  De-collision keeps the order of each (bug, field) group, so the latest by
# new time is the latest by (time, rank, source id).
EXPORTED_TICKETS_SQL = f"""
WITH base AS ({BASE_TICKETS_SQL}),
tmap AS (
  SELECT b.id AS bug_id, row_number() OVER (ORDER BY b.id) AS ticket_id
  FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
latest AS (
  SELECT t.ticket_id, l.field,
         arg_max(l.newvalue, struct_pack(t := l.time, r := l.rank, s := l.source_id)) AS v
  FROM ({CHANGE_LOG_SQL}) l JOIN tmap t ON t.bug_id = l.bug_id
  WHERE l.field IN ({", ".join(f"'{c}'" for c in _REPLAYED)})
  GROUP BY t.ticket_id, l.field)
SELECT b.id, {", ".join(
    f"CASE WHEN bool_or(l.field = '{c}') THEN max(l.v) FILTER (WHERE l.field = '{c}') ELSE any_value(b.{c}) END AS {c}"
    if c in _REPLAYED else f"any_value(b.{c}) AS {c}"
    for c in ("type", "time", "changetime", "component", "severity", "priority", "owner", "reporter", "cc",
              "version", "milestone", "status", "resolution", "summary", "description", "keywords"))}
FROM base b LEFT JOIN latest l ON l.ticket_id = b.id
GROUP BY b.id
"""

REPLAYED_FIELDS_SQL = f"""
SELECT id, status, resolution, priority, severity, owner, component, summary, keywords, milestone, version
FROM ({EXPORTED_TICKETS_SQL})
"""

# Rows an export produces: tickets, comments (note and changeset comments), changes (keyword
# and field changes) of exported bugs, and attachment rows.
MIGRATION_TOTALS_SQL = f"""
WITH exported AS (
  SELECT b.id FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
log AS (SELECT rank FROM ({CHANGE_LOG_SQL}) WHERE bug_id IN (SELECT id FROM exported))
SELECT 'tickets' AS kind, count(*) AS rows FROM exported
UNION ALL SELECT 'comments', count(*) FILTER (WHERE rank <= 1) FROM log
UNION ALL SELECT 'changes', count(*) FILTER (WHERE rank >= 2) FROM log
UNION ALL SELECT 'attachments', count(*) FROM ({EXPORTED_ATTACHMENTS_SQL})
"""

# Codes that change when exported tickets are imported back: per field, (code before,
# code after, bugs); a ticket the import rejects gives a NULL code after.
ROUNDTRIP_CHANGES_SQL = f"""
WITH exported AS ({EXPORTED_TICKETS_SQL}),
tmap AS (
  SELECT b.id AS bug_id, b.status, b.resolution, b.severity, b.priority,
         row_number() OVER (ORDER BY b.id) AS ticket_id
  FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
coded AS (
  SELECT t.id, {_ENC_STATUS.format(c='t.status')} AS status,
         {_ENC_RESOLUTION.format(c='t.resolution')} AS resolution,
         CASE WHEN contains(t.type, 'feature') THEN 10 ELSE {_ENC_SEVERITY.format(c='t.severity')} END AS severity,
         {_ENC_PRIORITY.format(c='t.priority')} AS priority
  FROM exported t),
back AS (SELECT * FROM coded WHERE status IS NOT NULL AND resolution IS NOT NULL AND severity IS NOT NULL
         AND priority IS NOT NULL),
j AS (SELECT m.*, k.status AS status_back, k.resolution AS resolution_back, k.severity AS severity_back,
             k.priority AS priority_back
      FROM tmap m LEFT JOIN back k ON k.id = m.ticket_id)
{" UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST({c} AS VARCHAR) AS before, CAST({c}_back AS VARCHAR) AS after, count(*) AS bugs "
    f"FROM j WHERE {c} IS DISTINCT FROM {c}_back GROUP BY {c}, {c}_back"
    for c in ("status", "resolution", "severity", "priority"))}
"""

# The export's final change log: note comments with changeset links appended, changeset
# comments, keyword changes and field changes of exported bugs, each moved to the next free
# second of its (bug, field) in (time, rank, source id, fold position) order, with ticket
# ids and microsecond times.
_EXPORT_LOG = f"""
WITH tmap AS (
  SELECT b.id AS bug_id, row_number() OVER (ORDER BY b.id) AS ticket_id
  FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
ev AS (
  SELECT h.id, h.bug_id, h.user_id, h.date_modified,
         {_WORDS}[1] || ' [/browser/?rev=' || {_WORDS}[3] || ' ' || {_WORDS}[2] || '] [' || {_WORDS}[3] || ']' AS link
  FROM bug_history h WHERE lower(h.field_name) = 'source_changeset_attached' AND len({_WORDS}) = 3),
notes AS (SELECT n.*, t.note, row_number() OVER () AS rid FROM bugnote n JOIN bugnote_text t ON n.bugnote_text_id = t.id),
best AS (
  SELECT n.rid, min(e.id) AS event_id FROM notes n JOIN ev e
    ON e.bug_id = n.bug_id AND e.user_id = n.reporter_id AND abs(e.date_modified - n.date_submitted) < 2
  GROUP BY n.rid),
linked AS (
  SELECT n.bug_id, n.date_submitted AS time, coalesce(u.username, '') AS author, 'comment' AS field,
         '' AS oldvalue,
         CASE WHEN b.event_id IS NULL THEN coalesce(n.note, '')
              ELSE coalesce(n.note, '') || chr(10) || chr(10) || e.link END AS newvalue,
         0 AS rank, n.id AS source_id
  FROM notes n LEFT JOIN best b ON n.rid = b.rid LEFT JOIN (SELECT DISTINCT id, link FROM ev) e ON e.id = b.event_id
  LEFT JOIN account u ON u.id = n.reporter_id AND n.reporter_id <> 0),
log AS (
  SELECT *, 0 AS sub FROM linked
  UNION ALL
  SELECT bug_id, time, author, field, oldvalue, newvalue, rank, source_id, 0 FROM ({CHANGE_LOG_SQL}) WHERE rank IN (1, 3)
  UNION ALL
  SELECT bug_id, time, author, field, oldvalue, newvalue, 2, id, seq FROM ({_KEYWORD_FOLD})),
numbered AS (
  SELECT l.*, m.ticket_id,
         row_number() OVER (PARTITION BY l.bug_id, l.field ORDER BY l.time, l.rank, l.source_id, l.sub) AS i
  FROM log l JOIN tmap m ON m.bug_id = l.bug_id)
SELECT *, i + max(time - i) OVER (PARTITION BY bug_id, field ORDER BY i
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_time
FROM numbered
"""

EXPORT_CHANGE_LOG_SQL = f"""
SELECT ticket_id AS ticket, new_time * 1000000 AS time, author, field, oldvalue, newvalue
FROM ({_EXPORT_LOG})
"""

def _unknown_label(field: str, v: str) -> str:
    """True when the history value ``v`` of a priority, resolution or severity change has no
    label."""
    code = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    return (f"(CASE {field} WHEN 'priority' THEN {_PRIORITY.format(c=code)} "
            f"WHEN 'resolution' THEN {_RESOLUTION.format(c=code)} "
            f"ELSE {_SEVERITY.format(c=code)} END) IS NULL")


# Every bug, history row, note or file an export rejects, drops or moves: bugs without a
# category, bugs and field changes with unknown codes (naming the columns or the field),
# changes moved by de-collision (with their original second) and same-named files that are
# not the lowest id; one row per (table, source id, kind).
MIGRATION_AUDIT_SQL = f"""
WITH joined AS (SELECT b.* FROM bug b JOIN category c ON b.category_id = c.id),
exported AS (
  SELECT id FROM joined
  WHERE status IN (10,20,30,40,50,60,80,90) AND resolution IN (10,20,30,40,50,60,70,80,90)
    AND severity IN (10,20,30,40,50,60,70,80) AND priority IN (10,20,30,40,50,60)),
kept_history AS (
  SELECT h.id, lower(h.field_name) AS field, h.old_value, h.new_value FROM bug_history h
  WHERE h.bug_id IN (SELECT id FROM exported) AND h.field_name IS NOT NULL
    AND lower(h.field_name) NOT IN ('', 'project_id', 'reproducibility', 'view_state', 'os', 'os_build', 'duplicate_id')
    AND NOT starts_with(lower(h.field_name), 'doba')),
stored AS (SELECT f.id, f.bug_id, f.filename FROM bug_file f
           WHERE f.content IS NOT NULL AND f.bug_id IN (SELECT id FROM exported)),
findings AS (
  SELECT 'bug' AS "table", b.id AS source_id, 'no_category' AS kind, '' AS detail FROM bug b
  WHERE NOT EXISTS (SELECT 1 FROM category c WHERE c.id = b.category_id)
  UNION ALL
  SELECT 'bug', id, 'unknown_code',
         concat_ws(',', CASE WHEN status NOT IN (10,20,30,40,50,60,80,90) THEN 'status' END,
                        CASE WHEN resolution NOT IN (10,20,30,40,50,60,70,80,90) THEN 'resolution' END,
                        CASE WHEN severity NOT IN (10,20,30,40,50,60,70,80) THEN 'severity' END,
                        CASE WHEN priority NOT IN (10,20,30,40,50,60) THEN 'priority' END)
  FROM joined WHERE id NOT IN (SELECT id FROM exported)
  UNION ALL
  SELECT 'bug_history', id, 'unknown_code', field FROM kept_history
  WHERE field IN ('priority', 'resolution', 'severity')
    AND ({_unknown_label('field', 'old_value')} OR {_unknown_label('field', 'new_value')})
  UNION ALL
  SELECT CASE WHEN rank = 0 THEN 'bugnote' ELSE 'bug_history' END, source_id, 'time_shift', CAST(time AS VARCHAR)
  FROM ({_EXPORT_LOG}) WHERE new_time <> time
  UNION ALL
  SELECT 'bug_file', s.id, 'file_duplicate', '' FROM stored s
  WHERE s.id > (SELECT min(s2.id) FROM stored s2 WHERE s2.bug_id = s.bug_id AND s2.filename = s.filename))
SELECT "table", source_id, kind, min(detail) AS detail FROM findings GROUP BY "table", source_id, kind
"""

# Sessions of everyone whom exported bugs, their notes with a text, their history and the
# components name, with two attributes each.
EXPORT_SESSIONS_SQL = """
WITH exported AS (
  SELECT b.id, b.reporter_id, b.handler_id FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
history AS (SELECT * FROM bug_history WHERE bug_id IN (SELECT id FROM exported)),
handlers AS (SELECT unnest([old_value, new_value]) AS v FROM history WHERE lower(field_name) = 'handler_id'),
named AS (
  SELECT reporter_id AS uid FROM exported UNION ALL SELECT handler_id FROM exported
  UNION ALL SELECT reporter_id FROM bugnote
  WHERE bug_id IN (SELECT id FROM exported) AND bugnote_text_id IN (SELECT id FROM bugnote_text)
  UNION ALL SELECT user_id FROM history
  UNION ALL SELECT TRY_CAST(v AS BIGINT) FROM handlers WHERE regexp_full_match(v, '[+-]?[0-9]+')
  UNION ALL SELECT arg_min(user_id, id) FROM category GROUP BY name),
users AS (
  SELECT * FROM account a WHERE username <> '' AND id IN (SELECT uid FROM named WHERE uid IS NOT NULL AND uid <> 0)
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY id) = 1)
SELECT 'session' AS "table", username AS sid, 1 AS authenticated, last_visit * 1000000 AS last_visit,
       NULL::VARCHAR AS name, NULL::VARCHAR AS value FROM users
UNION ALL SELECT 'session_attribute', username, 1, NULL, 'name', coalesce(realname, '') FROM users
UNION ALL SELECT 'session_attribute', username, 1, NULL, 'email', coalesce(email, '') FROM users
"""

# Rows of every table a whole export writes (the enum table holds the 8 ranked severities
# and 6 ranked priorities).
EXPORT_TABLE_COUNTS_SQL = f"""
WITH exported AS (
  SELECT b.id FROM bug b JOIN category c ON b.category_id = c.id
  WHERE b.status IN (10,20,30,40,50,60,80,90) AND b.resolution IN (10,20,30,40,50,60,70,80,90)
    AND b.severity IN (10,20,30,40,50,60,70,80) AND b.priority IN (10,20,30,40,50,60)),
sessions AS (
  SELECT sid FROM ({EXPORT_SESSIONS_SQL}) WHERE "table" = 'session')
SELECT 'ticket' AS "table", count(*) AS rows FROM exported
UNION ALL SELECT 'ticket_change', count(*) FROM ({EXPORT_CHANGE_LOG_SQL})
UNION ALL SELECT 'attachment', count(*) FROM ({EXPORTED_ATTACHMENTS_SQL})
UNION ALL SELECT 'component', count(*) FROM ({COMPONENTS_SQL})
UNION ALL SELECT 'version', count(*) FROM ({DISTINCT_VERSIONS_SQL})
UNION ALL SELECT 'milestone', count(*) FROM ({MILESTONES_SQL})
UNION ALL SELECT 'enum', 14
UNION ALL SELECT 'session', count(*) FROM sessions
UNION ALL SELECT 'session_attribute', 2 * count(*) FROM sessions
UNION ALL SELECT 'audit', count(*) FROM ({MIGRATION_AUDIT_SQL})
"""

def _routed_value(v: str) -> str:
    """A routed change value as the import encodes it; NULL when a coded value is unknown."""
    return (f"CASE c.field WHEN 'resolution' THEN CAST({_ENC_RESOLUTION.format(c=v)} AS VARCHAR) "
            f"WHEN 'status' THEN CAST({_ENC_STATUS.format(c=v)} AS VARCHAR) "
            f"WHEN 'priority' THEN CAST({_ENC_PRIORITY.format(c=v)} AS VARCHAR) "
            f"WHEN 'severity' THEN CAST({_ENC_SEVERITY.format(c=v)} AS VARCHAR) ELSE coalesce({v}, '') END")


# Rows of every table a whole import appends, and of its audit.
IMPORT_TABLE_COUNTS_SQL = f"""
WITH {_IMPORT_TICKETS},
kept_changes AS (SELECT * FROM ticket_change WHERE ticket IN (SELECT id FROM kept)),
{_ALL_USERS},
p AS (SELECT min(id) AS pid FROM project WHERE name = 'Helix'),
comp AS (SELECT DISTINCT coalesce(component, '') AS name FROM ticket),
new_comp AS (SELECT name FROM comp WHERE name NOT IN (
  SELECT name FROM category WHERE project_id = (SELECT pid FROM p))),
pieces AS (SELECT id, keyword FROM ({KEYWORD_PIECES_SQL}) WHERE id IN (SELECT id FROM kept)),
routed AS (
  SELECT {_routed_value('c.oldvalue')} AS old_code, {_routed_value('c.newvalue')} AS new_code
  FROM kept_changes c
  WHERE c.field IN ('resolution', 'status', 'priority', 'severity', 'owner', 'reporter', 'milestone',
                    'summary', 'version', 'fixed_in_version')),
comments AS (SELECT count(*) AS n FROM kept_changes WHERE field = 'comment')
SELECT 'project' AS "table", 1 AS rows
UNION ALL SELECT 'account', count(*) FROM m WHERE uid IS NULL
UNION ALL SELECT 'category', count(*) FROM new_comp
UNION ALL SELECT 'bug', count(*) FROM kept
UNION ALL SELECT 'bug_text', count(*) FROM kept
UNION ALL SELECT 'bugnote', n FROM comments
UNION ALL SELECT 'bugnote_text', n FROM comments
UNION ALL SELECT 'bug_history', (SELECT count(*) FROM routed WHERE old_code IS NOT NULL AND new_code IS NOT NULL)
                                + (SELECT n FROM comments)
UNION ALL SELECT 'tag', count(DISTINCT keyword) FROM pieces
UNION ALL SELECT 'bug_tag', count(*) FROM (SELECT DISTINCT id, keyword FROM pieces)
UNION ALL SELECT 'audit', count(*) FROM ({IMPORT_AUDIT_SQL})
"""

# Growth of a bug database by a whole import.
IMPORT_GROWTH_SQL = f"""
WITH added AS ({IMPORT_TABLE_COUNTS_SQL}),
before AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS name, count(*) AS n FROM {t}" for t in (
      "project", "account", "category", "bug", "bug_text", "bugnote", "bugnote_text", "bug_history", "tag"))}
  UNION ALL SELECT 'bug_tag', count(*) FROM link WHERE table_name = 'bug_tag'),
new_tags AS (SELECT count(DISTINCT p.keyword) AS n FROM ({KEYWORD_PIECES_SQL}) p
             WHERE p.id IN (SELECT ticket_id FROM ({TICKET_TEXT_SQL})) AND p.keyword NOT IN (SELECT name FROM tag)),
gains AS (SELECT b.name, b.n, CASE b.name WHEN 'project' THEN 0 WHEN 'tag' THEN (SELECT n FROM new_tags) ELSE a.rows END AS added
          FROM before b JOIN added a ON a."table" = b.name)
SELECT name AS "table", n AS rows_before, added AS rows_added, n + added AS rows_after FROM gains
"""

# Changes that share (bug, field, second): the lowest id, or one of its copies, is kept.
COLLIDING_CHANGES_SQL = f"""
SELECT id, bug_id, field, time, row_number() OVER (PARTITION BY bug_id, field, time ORDER BY id) = 1 AS kept
FROM ({DECOLLIDED_CHANGES_SQL})
"""

# Changeset comments of exported bugs with the lowest note of the same second that links the event.
REPEATED_LINKS_SQL = f"""
WITH notes AS (
  SELECT l.event_id, n.date_submitted AS time, min(n.id) AS note_id
  FROM ({LINKED_NOTES_SQL}) l JOIN bugnote n ON n.id = l.note_id WHERE l.event_id IS NOT NULL GROUP BY ALL)
SELECT DISTINCT c.id, c.bug_id, c.newvalue AS comment, n.note_id, n.note_id IS NULL AS kept,
       CASE WHEN n.note_id IS NOT NULL THEN 'linked_changeset' END AS audit
FROM ({CHANGESET_COMMENTS_SQL}) c JOIN ({_EXPORTED_HISTORY}) h ON h.id = c.id
LEFT JOIN notes n ON n.event_id = c.id AND n.time = c.time
"""

# Tables of a merge target emptied for project Helix: issues of all projects go, the rest by project.
CLEANED_MERGE_TARGET_SQL = f"""
WITH p AS (SELECT id FROM project WHERE name = 'Helix'),
fields AS (SELECT * FROM link WHERE table_name = 'custom_field_project')
{" UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows_before, 0 AS rows_after FROM {t}" for t in (
    "bug", "bug_text", "bugnote", "bugnote_text", "bug_history", "bug_file", "tag"))}
{"".join(f" UNION ALL SELECT '{t}', count(*), 0 FROM link WHERE table_name = '{t}'" for t in (
    "bug_monitor", "bug_relationship", "bug_revision", "bug_tag"))}
UNION ALL SELECT 'category', count(*), count(*) FILTER (WHERE project_id NOT IN (SELECT id FROM p)) FROM category
UNION ALL SELECT 'project_version', count(*), count(*) FILTER (WHERE project_id NOT IN (SELECT id FROM p)) FROM project_version
UNION ALL SELECT 'custom_field_project', count(*), count(*) FILTER (WHERE project_id NOT IN (SELECT id FROM p)) FROM fields
UNION ALL SELECT 'custom_field_string', count(*), count(*) FILTER (WHERE bug_id NOT IN (
    SELECT id FROM bug WHERE project_id IN (SELECT id FROM p))) FROM link WHERE table_name = 'custom_field_string'
UNION ALL SELECT 'custom_field', count(*), count(*) FILTER (WHERE id IN (
    SELECT field_id FROM fields WHERE project_id NOT IN (SELECT id FROM p))) FROM custom_field
"""

# A stopped export redone into a fresh folder: every table equals one uninterrupted run's.
RERUN_TABLES_SQL = f'SELECT "table", rows, true AS same FROM ({EXPORT_TABLE_COUNTS_SQL})'

# Rows of every table a whole merge writes into an empty target: each account referenced
# by bugs, notes, history, files or categories; one category per name and one version per
# version name; every row of the keyed tables; the Project custom field, its link and one
# value per bug; no username clashes.
MERGE_TABLE_COUNTS_SQL = """
WITH referenced AS (
  SELECT DISTINCT uid FROM (
    SELECT reporter_id AS uid FROM bug UNION ALL SELECT handler_id FROM bug
    UNION ALL SELECT reporter_id FROM bugnote UNION ALL SELECT user_id FROM bug_history
    UNION ALL SELECT user_id FROM bug_file UNION ALL SELECT user_id FROM category)
  WHERE uid IS NOT NULL AND uid <> 0)
SELECT 'account' AS "table", count(*) AS rows FROM account WHERE id IN (SELECT uid FROM referenced)
UNION ALL SELECT 'category', count(*) FROM (SELECT DISTINCT name FROM category)
UNION ALL SELECT 'project_version', count(*) FROM (SELECT DISTINCT version FROM project_version)
UNION ALL SELECT 'bug_text', count(*) FROM bug_text
UNION ALL SELECT 'bug', count(*) FROM bug
UNION ALL SELECT 'bugnote_text', count(*) FROM bugnote_text
UNION ALL SELECT 'bugnote', count(DISTINCT id) FROM bugnote
UNION ALL SELECT 'bug_file', count(*) FROM bug_file
UNION ALL SELECT 'bug_history', count(DISTINCT id) FROM bug_history
UNION ALL SELECT 'custom_field', 1
UNION ALL SELECT 'custom_field_project', 1
UNION ALL SELECT 'custom_field_string', count(*) FROM bug
UNION ALL SELECT 'audit', 0
"""


def _unknown_values(job: str, table: str, rows: str, field: str, known: str) -> str:
    """Counts of values of ``rows`` (with columns f and v) under ``field`` for which ``known`` fails."""
    return (f"""SELECT '{job}' AS job, '{table}' AS "table", '{field}' AS field, v AS value, count(*) AS rows """
            f"FROM {rows} WHERE f = '{field}' AND NOT coalesce({known}, false) GROUP BY v")


def _either(values) -> str:
    return ", ".join(repr(v) for v in values)


_EXPORT_KNOWN = {c: f"CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS int) END IN ({_either(m)})"
                 for c, m in vocab.DECODE_MAPS.items()}
_IMPORT_KNOWN = {c: f"v IN ({_either(m)})" for c, m in vocab.ENCODE_MAPS.items()}
_IMPORT_KNOWN["resolution"] += " OR v IS NULL"
_IMPORT_KNOWN["severity"] += " OR v IS NULL"

UNKNOWN_CODES_SQL = f"""
WITH bugs AS (SELECT DISTINCT b.* FROM bug b JOIN category c ON c.id = b.category_id),
bug_values AS ({" UNION ALL ".join(f"SELECT '{c}' AS f, {c}::varchar AS v FROM bugs" for c in vocab.DECODE_MAPS)}),
history AS (SELECT DISTINCT * FROM bug_history WHERE bug_id IN (SELECT id FROM bugs)),
history_values AS (SELECT h.*, lower(field_name) AS f, old_value AS v FROM history h
                   UNION SELECT h.*, lower(field_name), new_value FROM history h),
tickets AS (SELECT DISTINCT * FROM ticket),
ticket_values AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS f, {c} AS v FROM tickets" + (" WHERE NOT coalesce(contains(type, 'feature'), false)" if c == "severity" else "")
    for c in vocab.ENCODE_MAPS)}),
changes AS (SELECT DISTINCT * FROM ticket_change WHERE ticket IN (SELECT id FROM ticket)),
change_values AS (SELECT c.*, field AS f, oldvalue AS v FROM changes c UNION SELECT c.*, field, newvalue FROM changes c)
{" UNION ALL ".join([
    *(_unknown_values("export", "bug", "bug_values", c, k) for c, k in _EXPORT_KNOWN.items()),
    *(_unknown_values("export", "bug_history", "history_values", c, k) for c, k in _EXPORT_KNOWN.items() if c != "status"),
    *(_unknown_values("import", "ticket", "ticket_values", c, k) for c, k in _IMPORT_KNOWN.items()),
    *(_unknown_values("import", "ticket_change", "change_values", c, k) for c, k in _IMPORT_KNOWN.items())])}
"""


ORACLES: dict[str, str] = {
    "decode_enums": BUG_LABELS_SQL,
    "unknown_codes": UNKNOWN_CODES_SQL,
    "encode_enums": TICKET_CODES_SQL,
    "derive_ticket_type": TICKET_TYPE_SQL,
    "derive_reopened_status": REOPENED_STATUS_SQL,
    "derive_version_milestone": VERSION_MILESTONE_SQL,
    "derive_feature_severity": FEATURE_SEVERITY_SQL,
    "compose_descriptions": COMPOSED_DESCRIPTION_SQL,
    "preformat_text": PREFORMATTED_DESCRIPTION_SQL,
    "shape_tickets": BASE_TICKETS_SQL,
    "explode_keywords": KEYWORD_PIECES_SQL,
    "rename_change_fields": RENAMED_FIELDS_SQL,
    "drop_ignored_changes": KEPT_FIELDS_SQL,
    "decode_change_values": DECODED_VALUES_SQL,
    "drop_noop_changes": CHANGED_VALUES_SQL,
    "decollide_timestamps": DECOLLIDED_CHANGES_SQL,
    "changeset_comments": CHANGESET_COMMENTS_SQL,
    "notes_to_comments": NOTE_COMMENTS_SQL,
    "link_changesets": LINKED_NOTES_SQL,
    "resolve_logins": LOGINS_SQL,
    "join_bug_category": BUG_CATEGORY_SQL,
    "join_bug_text": BUG_TEXT_SQL,
    "attachment_authors": ATTACHMENT_AUTHORS_SQL,
    "first_match": FIRST_FILE_SQL,
    "distinct_versions": DISTINCT_VERSIONS_SQL,
    "components_by_name": COMPONENTS_SQL,
    "milestones_by_version": MILESTONES_SQL,
    "sequence_events": SEQUENCE_SQL,
    "assign_keys": TICKET_KEYS_SQL,
    "remap_foreign_keys": REMAPPED_NOTES_SQL,
    "remap_self_reference": SELF_REFERENCE_SQL,
    "copy_table": COPIED_HISTORY_SQL,
    "merge_on_natural_key": NATURAL_KEY_SQL,
    "collapse_projects": COLLAPSED_PROJECTS_SQL,
    "delete_where": REMAINING_DIMENSIONS_SQL,
    "delete_by_join": NOTES_OUTSIDE_PROJECT_SQL,
    "delete_unreferenced": CATEGORIES_USED_ELSEWHERE_SQL,
    "filter_projects": SELECTED_BUGS_SQL,
    "epochs_to_micros": MICROS_SQL,
    "epochs_to_seconds": SECONDS_SQL,
    "fill_defaults": DEFAULTS_SQL,
    "sanitize_latin1": LATIN1_SQL,
    "orphan_references": ORPHANS_SQL,
    "projects_to_custom_field": PROJECT_FIELD_SQL,
    "projects_to_tags": PROJECT_TAGS_SQL,
    "resolve_project": RESOLVED_PROJECTS_SQL,
    "resolve_users_by_name": USERS_BY_NAME_SQL,
    "resolve_users_by_identity": USERS_BY_IDENTITY_SQL,
    "resolve_categories": CATEGORIES_FOR_COMPONENTS_SQL,
    "provision_sessions": SESSIONS_SQL,
    "unpivot_user_attributes": SESSION_ATTRIBUTES_SQL,
    "guard_empty_target": GUARD_SQL,
    "export_ticket_key_map": EXPORT_KEY_MAP_SQL,
    "split_ticket_text": TICKET_TEXT_SQL,
    "load_bug_database": QUARANTINE_SQL,
    "load_ticket_database": TICKET_QUARANTINE_SQL,
    "sink_append": SELF_APPENDED_TICKETS_SQL,
    "sink_replace_table": DISTINCT_VERSIONS_SQL,
    "sink_replace_where": REPLACED_ENUM_SLICE_SQL,
    "clean_target": CLEANED_TABLES_SQL,
    "attachment_paths": ATTACHMENT_PATHS_SQL,
    "attachment_metadata": ATTACHMENT_ROWS_SQL,
    "sink_attachment_files": FILE_MANIFEST_SQL,
    "import_bug_rows": IMPORTED_BUGS_SQL,
    "route_changes": ROUTED_CHANGES_SQL,
    "split_comments": SPLIT_COMMENTS_SQL,
    "import_history_rows": IMPORTED_HISTORY_SQL,
    "import_audit": IMPORT_AUDIT_SQL,
    "import_into_target": IMPORT_GROWTH_SQL,
    "export_sessions": EXPORT_SESSIONS_SQL,
    "reject_colliding_changes": COLLIDING_CHANGES_SQL,
    "linked_changeset_comments": REPEATED_LINKS_SQL,
    "clean_merge_target": CLEANED_MERGE_TARGET_SQL,
    "resolve_tags": KEYWORD_TAGS_SQL,
    "link_tags": TAG_LINKS_SQL,
    "export_attachments": EXPORTED_ATTACHMENTS_SQL,
    "merge_bug_copy": MERGED_BUGS_SQL,
    "status_keyword_changes": STATUS_KEYWORD_CHANGES_SQL,
    "union_change_log": CHANGE_LOG_SQL,
    "export_ticket_rows": EXPORTED_TICKETS_SQL,
    "replay_changes": REPLAYED_FIELDS_SQL,
    "migration_totals": MIGRATION_TOTALS_SQL,
    "shape_bugs": SHAPED_BUGS_SQL,
    "roundtrip_export_import": ROUNDTRIP_CHANGES_SQL,
    "export_change_log": EXPORT_CHANGE_LOG_SQL,
    "migration_audit": MIGRATION_AUDIT_SQL,
    "export_tickets": EXPORT_TABLE_COUNTS_SQL,
    "import_tickets": IMPORT_TABLE_COUNTS_SQL,
    "rerun_after_stop": RERUN_TABLES_SQL,
    "merge_trackers": MERGE_TABLE_COUNTS_SQL,
}
