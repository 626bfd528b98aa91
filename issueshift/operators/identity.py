"""Identity resolution: find-or-create projects, users, categories and tags.

Each ``resolve_*`` returns a key map (natural key or old id -> target id) with a
``created`` flag; created rows are what a job appends to the target.
"""

from __future__ import annotations

import secrets
import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from .. import vocab
from ..functions.joins import spread_key
from ..functions.times import micros_to_seconds
from ..session import materialize
from .keys import assign_keys, max_id


class AmbiguousProject(RuntimeError):
    """More than one project carries the requested name."""


def resolve_project(spark: SparkSession, projects: DataFrame, name: str) -> DataFrame:
    """``(name, project_id, created)`` for the project named exactly ``name``.

    A missing project gets ``max(id) + 1``; two or more matches fail the job.
    """
    matches = [r[0] for r in projects.filter(F.col("name") == name).select("id").limit(2).collect()]
    if len(matches) > 1:
        raise AmbiguousProject(f"several projects are named {name!r}")
    if matches:
        row = (name, int(matches[0]), False)
    else:
        row = (name, max_id(projects) + 1, True)
    return spark.createDataFrame([row], "name string, project_id long, created boolean")


def collapse_projects(projects: DataFrame, target_id: int) -> DataFrame:
    """Every source project id, and 0, mapped to the one target project: ``(old_id, new_id)``."""
    ids = projects.select(F.col("id").alias("old_id")).filter(F.col("old_id").isNotNull())
    zero = projects.sparkSession.createDataFrame([(0,)], "old_id long")
    return ids.unionByName(zero).distinct().select(
        F.col("old_id").cast("long"), F.lit(target_id).cast("long").alias("new_id"))


def mentioned_names(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Usernames a ticket database mentions: reporters, owners, change authors, and the
    old and new values of owner and reporter changes (``name``)."""
    people = changes.filter(F.col("field").isin("owner", "reporter"))
    parts = [tickets.select(F.col("reporter").alias("name")),
             tickets.select(F.col("owner").alias("name")),
             changes.select(F.col("author").alias("name")),
             people.select(F.col("oldvalue").alias("name")),
             people.select(F.col("newvalue").alias("name"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_users_by_name(names: DataFrame, users: DataFrame) -> DataFrame:
    """Find or create an account per distinct non-empty name (exact match on username).

    Output ``name, user_id, created, realname, email``: existing accounts keep their id
    (lowest id if a name repeats), new names get dense ids above ``max(account.id)``
    ordered by name, with the placeholder real name and e-mail of created accounts.
    NULL and '' map to 0 and give no row.
    """
    distinct = names.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    existing = users.groupBy(F.col("username").alias("name")).agg(F.min("id").alias("_uid"))
    # Every table of an import looks names up, so the ones that its changes mention are gathered once.
    matched = materialize(distinct.join(existing, "name", "left"))
    new = assign_keys(matched.filter(F.col("_uid").isNull()).select("name"), ["name"],
                      max_id(users), name="user_id")
    old = matched.filter(F.col("_uid").isNotNull()).select("name", F.col("_uid").alias("user_id"))
    return (new.withColumn("created", F.lit(True))
            .withColumn("realname", F.lit(vocab.NEW_USER_REALNAME))
            .withColumn("email", F.lit(vocab.NEW_USER_EMAIL))
            .unionByName(old.join(users.select(F.col("id").alias("user_id"), "realname", "email"),
                                  "user_id", "left").withColumn("created", F.lit(False))))


def user_id_of(df: DataFrame, name_col: str, user_map: DataFrame, out: str,
               row: tuple[str, ...] = ("id",)) -> DataFrame:
    """Add ``out`` = account id of the username in ``name_col`` (0 for NULL, '' or unknown).

    Rows without a name join on a key spread by the columns ``row``, which tell rows apart, so
    they do not gather in one task.
    """
    m = user_map.select(F.col("name").alias(f"_um_{out}"), F.col("user_id").alias(f"_uv_{out}"))
    valid = F.col(name_col).isNotNull() & (F.col(name_col) != "")
    keyed = df.withColumn(f"_uk_{out}",
                          spread_key(F.col(name_col), valid, [F.col(c) for c in row], text=True))
    return (keyed.join(m, valid & (F.col(f"_uk_{out}") == F.col(f"_um_{out}")), "left")
            .withColumn(out, F.coalesce(F.col(f"_uv_{out}"), F.lit(0)).cast("long"))
            .drop(f"_uk_{out}", f"_um_{out}", f"_uv_{out}"))


_COOKIE_ALPHABET = string.ascii_letters + string.digits


@pandas_udf(StructType([StructField("password", StringType()), StructField("cookie_string", StringType())]))
def _random_credentials(ids: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "password": [secrets.token_hex(16) for _ in range(len(ids))],
        "cookie_string": ["".join(secrets.choice(_COOKIE_ALPHABET) for _ in range(64))
                          for _ in range(len(ids))],
    })


_random_credentials = _random_credentials.asNondeterministic()


def provision_credentials(new_users: DataFrame, users: DataFrame, id_col: str = "user_id") -> DataFrame:
    """A random 32-hex password hash and a 64-character cookie per new account.

    Values come from the ``secrets`` module in Arrow batches and are materialized, so
    every consumer sees the same values.  Cookies are checked against each other and
    against the existing accounts; clashing rows draw again.
    Output ``user_id, password, cookie_string``.
    """
    pending = new_users.select(F.col(id_col).alias("user_id")).distinct()
    taken = users.select("cookie_string").filter(F.col("cookie_string").isNotNull())
    done = None
    while True:
        drawn = materialize(pending.withColumn("_c", _random_credentials(F.col("user_id")))
                            .select("user_id", "_c.password", "_c.cookie_string"))
        dupes = drawn.groupBy("cookie_string").count().filter(F.col("count") > 1).select("cookie_string")
        clash = dupes.unionByName(drawn.join(taken, "cookie_string", "left_semi").select("cookie_string"))
        good = drawn.join(clash, "cookie_string", "left_anti").select("user_id", "password",
                                                                      "cookie_string")
        done = good if done is None else done.unionByName(good)
        pending = drawn.join(clash, "cookie_string", "left_semi").select("user_id")
        taken = taken.unionByName(good.select("cookie_string"))
        if pending.isEmpty():
            return done


def resolve_categories(tickets: DataFrame, categories: DataFrame, project_id: int) -> DataFrame:
    """Find or create one category of the project per component name (NULL is '').

    Output ``name, category_id, created``: the lowest-id category of the project with that
    exact name, else ``max(category.id) + rank`` over new names ordered by the lowest
    ticket id using them.
    """
    names = tickets.groupBy(F.coalesce(F.col("component"), F.lit("")).alias("name")).agg(
        F.min("id").alias("_first_ticket"))
    existing = (categories.filter(F.col("project_id") == project_id)
                .groupBy("name").agg(F.min("id").alias("_cid")))
    matched = names.join(existing, "name", "left")
    new = assign_keys(matched.filter(F.col("_cid").isNull()), ["_first_ticket", "name"],
                      max_id(categories), name="category_id")
    old = matched.filter(F.col("_cid").isNotNull()).withColumn("category_id", F.col("_cid"))
    return (new.select("name", "category_id", F.lit(True).alias("created"))
            .unionByName(old.select("name", "category_id", F.lit(False).alias("created"))))


def explode_keywords(tickets: DataFrame) -> DataFrame:
    """One row per non-empty keyword piece: ``id, pos, keyword``.

    Keywords split at each single U+0020 space; ``pos`` counts pieces before empty ones
    are dropped.  Commas, tabs and other white space stay inside pieces.
    """
    return (tickets.select("id", F.posexplode(F.split(F.col("keywords"), " ", -1)).alias("pos", "keyword"))
            .filter(F.col("keyword") != "")
            .select("id", F.col("pos").cast("int"), "keyword"))


def resolve_tags(keywords: DataFrame, tickets: DataFrame, user_map: DataFrame,
                 tags: DataFrame | None = None) -> DataFrame:
    """Find or create one tag per distinct keyword.

    A new tag takes the reporter (account id, 0 for NULL or '') and creation second of
    the first ticket using it; new ids follow the target's maximum in order of
    (first ticket id, position).  Output ``name, tag_id, user_id, date_created,
    date_updated, created``.
    """
    firsts = keywords.groupBy(F.col("keyword").alias("name")).agg(
        F.min(F.struct(F.col("id").alias("ticket"), F.col("pos"))).alias("_first"))
    offset = 0
    if tags is not None:
        existing = tags.groupBy("name").agg(F.min("id").alias("_tid"))
        firsts = firsts.join(existing, "name", "left")
        offset = max_id(tags)
    else:
        firsts = firsts.withColumn("_tid", F.lit(None).cast("long"))
    t = tickets.select(F.col("id").alias("_t_id"), "reporter", "time")
    t = user_id_of(t, "reporter", user_map, "user_id", row=("_t_id",))
    firsts = firsts.join(t, F.col("_first.ticket") == F.col("_t_id"), "left")
    new = assign_keys(firsts.filter(F.col("_tid").isNull()), ["_first"], offset, name="tag_id")
    old = firsts.filter(F.col("_tid").isNotNull()).withColumn("tag_id", F.col("_tid"))
    out = new.withColumn("created", F.lit(True)).unionByName(old.withColumn("created", F.lit(False)))
    date = micros_to_seconds(F.col("time"))
    return out.select("name", "tag_id", "user_id", date.alias("date_created"),
                      date.alias("date_updated"), "created")


def link_tags(keywords: DataFrame, tickets: DataFrame, bug_map: DataFrame, tag_map: DataFrame,
              user_map: DataFrame) -> DataFrame:
    """One ``bug_tag`` row per ticket and distinct keyword, using the new bug id and the
    ticket's reporter and creation second: ``bug_id, tag_id, user_id, date_attached``."""
    pairs = keywords.select("id", "keyword").distinct()
    t = user_id_of(tickets.select("id", "reporter", "time"), "reporter", user_map, "user_id")
    out = (pairs.join(t, "id", "inner")
           .join(bug_map.select(F.col("old_id").alias("id"), F.col("new_id").alias("bug_id")), "id")
           .join(tag_map.select(F.col("name").alias("keyword"), "tag_id"), "keyword"))
    return out.select("bug_id", "tag_id", "user_id", micros_to_seconds(F.col("time")).alias("date_attached"))


def referenced_accounts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-zero account ids that any copied table names."""
    uses = [("bug", "reporter_id"), ("bug", "handler_id"), ("bugnote", "reporter_id"),
            ("bug_history", "user_id"), ("bug_file", "user_id"), ("category", "user_id"),
            ("user_profile", "user_id"), ("bug_monitor", "user_id"), ("tag", "user_id"), ("bug_tag", "user_id")]
    parts = [tables[t].select(F.col(c).cast("long").alias("old_id")) for t, c in uses if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("old_id").isNotNull() & (F.col("old_id") != 0)).distinct()


def resolve_users_by_identity(referenced: DataFrame, source_users: DataFrame,
                              target_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match referenced source accounts to target accounts on e-mail and username together.

    Output ``old_id, new_id, created`` for referenced ids that exist in the source (missing
    ids and 0 map to 0 and get no row); unmatched accounts get new ids above the target's
    maximum in source-id order.  Also returns the username clashes: created accounts whose
    username already exists in the target (``old_id, username``).
    """
    src = source_users.join(referenced.select(F.col("old_id").alias("id")), "id", "left_semi")
    tgt = (target_users.filter(F.col("email").isNotNull())
           .groupBy("email", "username").agg(F.min("id").alias("_match")))
    # Every copied table looks accounts up, so the references of all tables are gathered once.
    matched = materialize(src.join(tgt, ["email", "username"], "left").select("id", "username", "_match"))
    new = assign_keys(matched.filter(F.col("_match").isNull()).select("id", "username"), ["id"],
                      max_id(target_users), name="new_id")
    old = matched.filter(F.col("_match").isNotNull()).select("id", "username",
                                                             F.col("_match").alias("new_id"))
    out = (new.withColumn("created", F.lit(True)).unionByName(old.withColumn("created", F.lit(False))))
    clashes = (out.filter("created").join(target_users.select("username"), "username", "left_semi")
               .select(F.col("id").alias("old_id"), "username"))
    return out.select(F.col("id").alias("old_id"), "new_id", "created"), clashes


def projects_to_tags(bugs: DataFrame, projects: DataFrame, now: int,
                     tags: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One tag per source project (``Project was: <name>``, user 0, dated ``now``), with or
    without bugs, and one link per bug of a known project.  Tags are matched by name in the target.

    Returns ``(tags, links)``: tags ``tag_id, name, description, user_id, date_created,
    date_updated, created``; links ``bug_id, tag_id, user_id, date_attached``.
    """
    used, offset = projects, 0
    if tags is not None:
        existing = tags.groupBy("name").agg(F.min("id").alias("_tid"))
        used = used.join(existing, "name", "left")
        offset = max_id(tags)
    else:
        used = used.withColumn("_tid", F.lit(None).cast("long"))
    new = assign_keys(used.filter(F.col("_tid").isNull()), ["id"], offset, name="tag_id")
    old = used.filter(F.col("_tid").isNotNull()).withColumn("tag_id", F.col("_tid"))
    all_tags = new.withColumn("created", F.lit(True)).unionByName(old.withColumn("created", F.lit(False)))
    tag_rows = all_tags.select("tag_id", "name",
                               F.concat(F.lit("Project was: "), F.col("name")).alias("description"),
                               F.lit(0).cast("long").alias("user_id"),
                               F.lit(now).cast("long").alias("date_created"),
                               F.lit(now).cast("long").alias("date_updated"), "created",
                               F.col("id").alias("project_id"))
    links = bugs.join(tag_rows.select("project_id", "tag_id"), "project_id", "inner").select(
        F.col("id").alias("bug_id"), "tag_id", F.lit(0).cast("long").alias("user_id"),
        F.lit(now).cast("long").alias("date_attached"))
    return tag_rows.drop("project_id"), links


PROJECT_FIELD_NAME = "Project"


def projects_to_custom_field(bugs: DataFrame, projects: DataFrame, target_project: int,
                             fields: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``Project`` custom field that remembers each merged bug's old project.

    Returns ``(field, link, values)``: the field row (reused by name when the target has
    one, else ``max(id) + 1``), its link to the target project at sequence 0, and one value
    per bug holding the source project name ('' when unknown).
    """
    spark = bugs.sparkSession
    field_id, created = 1, True
    if fields is not None:
        found = fields.filter(F.col("name") == PROJECT_FIELD_NAME).agg(F.min("id")).first()[0]
        if found is not None:
            field_id, created = int(found), False
        else:
            field_id = max_id(fields) + 1
    field = spark.createDataFrame([(field_id, PROJECT_FIELD_NAME, 0, "", "", "", created)],
                                  "id long, name string, type int, possible_values string, "
                                  "default_value string, valid_regexp string, created boolean")
    link = spark.createDataFrame([(field_id, target_project, 0)],
                                 "field_id long, project_id long, sequence int")
    names = projects.select(F.col("id").alias("_p_id"), F.col("name").alias("_p_name"))
    values = bugs.join(names, F.col("project_id") == F.col("_p_id"), "left").select(
        F.lit(field_id).cast("long").alias("field_id"), F.col("id").alias("bug_id"),
        F.coalesce(F.col("_p_name"), F.lit("")).alias("value"))
    return field, link, values
