"""Storage paths of exported attachments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTACHMENT_ROOT = "files/attachments/ticket/"

# Extension of a file name: the last '.xxx' of the base name, when the dot is not
# its first character.
_EXTENSION = r"[^/.][^/]*(\.[^./]*)$"


def extension(filename: Column) -> Column:
    return F.regexp_extract(F.coalesce(filename, F.lit("")), _EXTENSION, 1)


def attachment_path(ticket_id: Column, filename: Column) -> Column:
    """``files/attachments/ticket/<h[:3]>/<h>/<sha1(filename)><ext>``, h = sha1 of the id text."""
    h = F.sha1(ticket_id.cast("string").cast("binary"))
    f = F.sha1(F.encode(F.coalesce(filename, F.lit("")), "UTF-8"))
    return F.concat(F.lit(ATTACHMENT_ROOT), F.substring(h, 1, 3), F.lit("/"), h, F.lit("/"), f,
                    extension(filename))
