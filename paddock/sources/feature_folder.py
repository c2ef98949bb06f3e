"""Wide feature tables as folders of headered CSV files.

A feature table is exported with one column per indicator key after
`avg_laptime`, so its width depends on the data.  Reading it back takes the
column list from the stored header and gathers every column after
`avg_laptime` into an `indicators` map again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID_COLUMNS = ("circuitId", "constructorId", "raceId", "driverId", "resultId")
LEAD_COLUMNS = ID_COLUMNS + ("target", "age", "avg_laptime")
LEAD_TYPES = {"circuitId": "bigint", "constructorId": "bigint", "raceId": "bigint",
              "driverId": "bigint", "resultId": "bigint", "target": "int", "age": "int",
              "avg_laptime": "double"}

# Keep level texts exactly, surrounding spaces included, in both directions.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def quoted(name: str) -> Column:
    """A column by its literal name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def write_feature_folder(table: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write the map-form table wide: lead columns, then one column per key.

    The write replaces any earlier folder, so a rerun after a stop leaves
    the same folder as one clean run."""
    wide = table.select(*LEAD_COLUMNS, *[F.col("indicators").getItem(k).alias(k) for k in keys])
    write_wide(wide, path)


def write_wide(wide: DataFrame, path: str) -> None:
    """Write an already wide table (lead columns, then indicator columns).

    Readers match header names without regard to case, so two that differ only
    by case are refused here."""
    names: dict[str, str] = {}
    for name in wide.columns:
        if names.setdefault(name.lower(), name) != name:
            raise ValueError(f"columns {names[name.lower()]!r} and {name!r} differ only by case")
    wide.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_feature_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def _strict(c: Column, to: str, name: str) -> Column:
    """Cast text, but fail the job on non-empty text that is not a number."""
    cast = c.try_cast(to)
    return F.when(c.isNotNull() & cast.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed value in column {name}: "), c))
                  ).otherwise(cast)


def read_feature_folder(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a wide feature folder back into the map form.

    With `strict`, malformed text fails the job (the modelling cast);
    otherwise it reads as NULL.  Empty fields are NULL either way."""
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    header = raw.columns
    missing = [c for c in LEAD_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"feature folder {path} lacks columns {missing}")
    keys = header[header.index("avg_laptime") + 1:]

    def typed(name: str, to: str) -> Column:
        c = quoted(name)
        return _strict(c, to, name) if strict else c.try_cast(to)

    lead = [typed(c, LEAD_TYPES[c]).alias(c) for c in LEAD_COLUMNS]
    if keys:
        ind = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                                F.array(*[typed(k, "double") for k in keys]))
    else:
        ind = F.create_map().cast("map<string,double>")
    return raw.select(*lead, ind.alias("indicators"))
