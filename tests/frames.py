"""Small hand-built tables with the declared schemas; absent columns are NULL."""

from carelake.sources import schemas
from carelake.sources.tables import from_frames


def frame(spark, name, rows):
    schema = schemas.ALL_TABLES[name]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows):
    return from_frames(spark, **{name: frame(spark, name, r) for name, r in rows.items()})
