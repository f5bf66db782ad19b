"""Loading the battle table from quoted CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import BATTLES

# Stands for a quoted empty field ("") while parsing, so that it can be told apart
# from an unquoted empty field (NULL); a field holding exactly this NUL character
# would be read as the empty string.
_QUOTED_EMPTY = "\u0000"


def load_battles_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read battle CSV files with the declared 25-column schema (never inferred).

    Each file starts with a header that names the columns in table order; another order
    or name fails.  ``path`` may be a folder of files.

    Fields may be quoted with ``"``, an inner quote doubled; quoted commas, line breaks
    and leading or trailing blanks are kept as written.  An empty unquoted field is
    NULL, a quoted empty field ``""`` is the empty string, so empty integer fields are
    NULL.  ``multi_line`` allows line breaks inside quoted fields; it reads each file
    in one task, so turn it off for very large files without such fields, which are
    then split across tasks.
    """
    raw = (spark.read.schema(BATTLES)
           .option("header", True)
           .option("enforceSchema", False)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "")
           .option("emptyValue", _QUOTED_EMPTY)
           .option("mode", "FAILFAST")
           .option("encoding", "UTF-8")
           .csv(path))
    # The reader maps a quoted empty field to the marker and an unquoted one to NULL.
    cols = [F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
            .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in BATTLES.fields]
    return raw.select(*cols)
