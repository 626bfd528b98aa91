"""Small frames built from dicts, with the declared table schemas."""

from issueshift.schemas import BUG_TABLES, TICKET_TABLES


def table(spark, name, records):
    schema = BUG_TABLES.get(name) or TICKET_TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(full, schema)
