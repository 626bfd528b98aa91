"""Fixed vocabularies of the two tracker schemas.

The maps from bug codes to ticket labels and back are not inverses of each other,
so a round trip through both loses information on purpose.
"""

from __future__ import annotations

# Bug status code -> ticket status label.
STATUS_LABELS = {10: "new", 20: "assigned", 30: "new", 40: "new", 50: "assigned",
                 60: "assigned", 80: "closed", 90: "closed"}

# Bug status code -> keyword kept on the ticket to remember the finer bug status.
STATUS_KEYWORDS = {20: "FEEDBACK", 30: "ACKNOWLEDGED", 40: "CONFIRMED", 60: "QA", 80: "RESOLVED"}

# Bug resolution code -> ticket resolution label.
RESOLUTION_LABELS = {10: "", 20: "fixed", 30: "", 40: "invalid", 50: "wontfix", 60: "duplicate",
                     70: "invalid", 80: "", 90: "wontfix"}

# Bug severity code -> ticket severity label.
SEVERITY_LABELS = {10: "feature", 20: "trivial", 30: "text", 40: "tweak", 50: "minor",
                   60: "major", 70: "crash", 80: "block"}

# Bug priority code -> ticket priority label.
PRIORITY_LABELS = {10: "none", 20: "low", 30: "normal", 40: "high", 50: "urgent",
                   60: "immediate"}

# Resolution code that marks a reopened bug.
REOPENED_RESOLUTION = 30

# Ticket status label -> bug status code.
STATUS_CODES = {"new": 10, "reopened": 20, "accepted": 30, "assigned": 50, "closed": 90}

# Ticket resolution label -> bug resolution code ('' and null are 10).
RESOLUTION_CODES = {"": 10, "fixed": 20, "worksforme": 40, "duplicate": 60, "invalid": 70,
                    "wontfix": 90}
RESOLUTION_DEFAULT = 10

# Ticket severity label -> bug severity code (null is 50).
SEVERITY_CODES = {"feature": 10, "trivial": 20, "text": 30, "tweak": 40, "minor": 50,
                  "major": 60, "crash": 70, "block": 80}
SEVERITY_DEFAULT = 50

# Ticket priority label -> bug priority code; none, urgent and immediate close the gap
# with the labels an export emits.
PRIORITY_CODES = {"none": 10, "trivial": 20, "minor": 20, "low": 20, "normal": 30, "high": 40,
                  "major": 50, "urgent": 50, "critical": 60, "immediate": 60}

# Code maps used when decoding bug rows, by column.
DECODE_MAPS = {"status": STATUS_LABELS, "resolution": RESOLUTION_LABELS,
               "severity": SEVERITY_LABELS, "priority": PRIORITY_LABELS}

# Label maps used when encoding ticket rows, by column.
ENCODE_MAPS = {"status": STATUS_CODES, "resolution": RESOLUTION_CODES,
               "severity": SEVERITY_CODES, "priority": PRIORITY_CODES}

# Lower-cased history field names that have no ticket counterpart.
IGNORED_FIELDS = ("", "project_id", "reproducibility", "view_state", "os", "os_build",
                  "duplicate_id")
IGNORED_FIELD_PREFIXES = ("doba",)

# History field name -> ticket change field.
FIELD_RENAMES = {"handler_id": "owner", "name": "component", "version": "product_version",
                 "milestone": "product_version"}

# History field that carries a source-control changeset.
CHANGESET_FIELD = "source_changeset_attached"

# Ticket columns a change log may overwrite when replayed.
REPLAYED_COLUMNS = ("type", "component", "severity", "priority", "owner", "reporter", "cc",
                    "version", "milestone", "status", "resolution", "summary", "description",
                    "keywords")

# Ticket change fields routed into bug history on import, with the history field name.
ROUTED_FIELDS = {"resolution": "resolution", "status": "status", "priority": "priority",
                 "severity": "severity", "owner": "handler_id", "reporter": "reporter_id",
                 "milestone": "target_version", "summary": "summary", "version": "version",
                 "fixed_in_version": "fixed_in_version"}

# History types.
HISTORY_FIELD_CHANGE = 0
HISTORY_NOTE_ADDED = 2
HISTORY_FILE_ADDED = 9

# Defaults for accounts created on import.
NEW_USER_REALNAME = "N. N."
NEW_USER_EMAIL = "noreply@localhost"

# Address recorded on exported attachments.
ATTACHMENT_IPNR = "127.0.0.1"
