"""Writing result tables as folders of Parquet or another file format."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, overwrite: bool = False,
                partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Write ``df`` to ``path``; an existing table is replaced only when asked.

    ``fmt`` and ``options`` are those of ``DataFrame.write``.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, overwrite: bool = False,
                   partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Write ``df`` and return the written table, columns in ``df``'s order.

    Reading the written files back cuts the lineage: later steps start from the
    table, not from the plan that produced it.
    """
    write_table(df, path, overwrite, partition_by, fmt, options)
    return spark.read.schema(df.schema).format(fmt).options(**(options or {})).load(path).select(*df.columns)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch to its own ``batch_id=N`` folder, replacing that folder.

    A batch that is run again after a failure writes the same rows to the same folder,
    so the table never holds a batch twice.
    """
    df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/batch_id={batch_id}")


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None where nothing has been written yet."""
    try:
        return read()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_base(spark: SparkSession, out: str) -> Row | None:
    """The last batch that :func:`fold_batches` folded and the folder that holds the result."""
    bases = if_present(lambda: spark.read.schema("last_batch long, folder string").parquet(f"{out}/bases"))
    return bases.orderBy(F.desc("last_batch")).first() if bases else None


def batch_numbers(spark: SparkSession, table: str) -> list[int]:
    """The numbers of the batch folders of ``table``, by their names alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in the same run and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_batches(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Every row of a table written batch by batch: the newest base and the batches after it.

    Folders of batches that the base holds are not opened.
    """
    path, base = f"{out}/{table}", newest_base(spark, out)
    if base is None:
        return spark.read.parquet(path)
    folded = spark.read.parquet(f"{out}/{base.folder}/{table}")
    later = [f"{path}/batch_id={n}" for n in batch_numbers(spark, path) if n > base.last_batch]
    if not later:
        return folded if "batch_id" in folded.columns else folded.withColumn("batch_id", F.lit(None).cast("int"))
    return folded.unionByName(spark.read.option("basePath", path).parquet(*later), allowMissingColumns=True)


def fold_batches(spark: SparkSession, out: str, folds: Mapping[str, Callable[[DataFrame], DataFrame]]) -> int | None:
    """Fold the finished batches of the tables in ``folds`` into a new base, and return the last
    batch that the newest base holds (None when there is none).

    The newest batch of the first table may still be running, so it stays out; all before it are
    complete.  A base counts only once it is listed in ``bases``, after all its tables are
    written, so readers and a fold that was cut short do not disturb each other.  Folders of
    folded batches are no longer read, and may be removed when no reader is left on them.
    """
    base = newest_base(spark, out)
    newest = max(batch_numbers(spark, f"{out}/{next(iter(folds))}"), default=0)
    folded = base.last_batch if base else None
    if not newest or newest - 1 == folded:
        return folded
    last, folder = newest - 1, f"base-{uuid.uuid4().hex[:12]}"
    for table, fold in folds.items():
        rows = read_batches(spark, out, table)
        rows = rows.where(F.col("batch_id").isNull() | (F.col("batch_id") <= last))
        write_table(fold(rows), f"{out}/{folder}/{table}")
    spark.createDataFrame([(last, folder)], "last_batch long, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{out}/bases")
    return last


def for_one_query(out: str, work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``work`` for the micro-batches of a stream, refusing output of another checkpoint.

    Batches are numbered anew with every new checkpoint, so a second one over the same
    ``out`` would replace some batch folders and add to others.  The id that a query keeps
    in its checkpoint is stored beside its tables before the first of them is written.
    """
    checked: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not checked:
            path = f"{out.rstrip('/')}/query"
            known = if_present(lambda: spark.read.text(path))
            owners = [row.value for row in known.collect()] if known else []
            if owners and owners != [query]:
                raise ValueError(f"{out} holds the output of another checkpoint: continue with that one, "
                                 "or write to a new folder")
            if not owners:
                spark.createDataFrame([(query,)], "value string").coalesce(1).write.mode("overwrite").text(path)
            checked.append(query)
        work(batch, batch_id)

    return run
