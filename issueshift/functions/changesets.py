"""Changeset events: 'project branch commit' values turned into wiki links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def changeset_words(value: Column) -> Column:
    """The non-blank words of a changeset value."""
    return F.regexp_extract_all(F.coalesce(value, F.lit("")), F.lit(r"(?U)(\S+)"), 1)


def well_formed(value: Column) -> Column:
    """Exactly three words: project, branch, commit."""
    return F.size(changeset_words(value)) == 3


def changeset_link(value: Column) -> Column:
    """``<project> [/browser/?rev=<commit> <branch>] [<commit>]`` for well-formed values, else NULL."""
    words = changeset_words(value)
    project, branch, commit = (F.get(words, i) for i in range(3))
    return F.when(F.size(words) == 3,
                  F.concat(project, F.lit(" [/browser/?rev="), commit, F.lit(" "), branch,
                           F.lit("] ["), commit, F.lit("]")))
