"""issueshift: DataFrame operators and batch jobs for moving issue-tracker data.

The library converts between a normalized bug schema (bugs, notes, history, files,
numeric codes, epoch seconds) and a flat ticket schema (tickets, a change log,
labels, usernames, epoch microseconds), in either direction, and merges one bug
database into a project of another.  Every step is a function from DataFrames to
DataFrames, so Spark plans, shuffles and parallelizes the work.
"""

__version__ = "0.1.0"
