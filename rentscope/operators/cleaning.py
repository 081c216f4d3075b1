"""Generic DataFrame cleaning: column names, nested structs, required columns, text columns.

These are schema-level rewrites planned on the driver from the schema alone; the data work is a
single ``select`` that Spark runs inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rentscope.functions import scrub_cell, strip_whitespace, whole_number_half_even


class MissingColumnsError(KeyError):
    """A required column is absent."""


def normalize_column_names(df: DataFrame, style: str = "sheet") -> DataFrame:
    """Rename columns for storage. ``sheet``: upper case, spaces as '_'. ``json``: strip, upper
    case, '.' as '_'. ``lower``: lower case, spaces and '-' as '_'."""
    def rename(name: str) -> str:
        if style == "sheet":
            return name.upper().replace(" ", "_")
        if style == "json":
            return name.strip().upper().replace(".", "_")
        if style == "lower":
            return re.sub(r"[ -]", "_", name.lower())
        raise ValueError(f"unknown style {style}")

    return df.toDF(*[rename(c) for c in df.columns])


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand nested struct columns into one column per leaf field, named by its dotted path."""
    def leaves(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, StructType):
                yield from leaves(f.dataType, path)
            else:
                yield path

    cols = []
    for path in leaves(df.schema, []):
        ref = F.col(".".join(f"`{p}`" for p in path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def select_required(df: DataFrame, columns: Mapping[str, str] | list[str]) -> DataFrame:
    """Keep exactly the listed columns (renamed when a mapping is given), failing when one is
    absent. Names are matched exactly, so a declared schema cannot hide a missing field."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns absent: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer whitespace (Unicode spaces and tabs included) from every text column."""
    return df.select(*[strip_whitespace(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def coerce_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    """Scrub every non-key text column and parse it to a whole number (halves to even); keys keep
    their scrubbed text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, StringType):
            out.append(c)
        elif f.name in keys:
            out.append(scrub_cell(c).alias(f.name))
        else:
            out.append(whole_number_half_even(scrub_cell(c)).alias(f.name))
    return df.select(*out)
