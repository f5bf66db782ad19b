"""Battle-table jobs: typed scans, per-king counts and rankings.

Every job takes the folder holding the ``battle_records`` table, or reads it from another
store named by ``fmt`` and ``options`` (as ``spark.read.format`` takes them).  King text is
compared exactly (case and trailing blanks make different groups) and NULL is a
group of its own, as ``groupBy`` does.  Rankings sort then limit, which Spark plans
as a per-task top-n, so their cost does not depend on the number of kings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import limit_then_sort, top_n
from tessera.schemas import BATTLE_RECORD, BATTLES
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read
from tessera.sources.tables import read_table, typed

SIDES = ("attacker", "defender")
PREVIEW_ROWS = 20


def battle_records(spark: SparkSession, tables: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """The battle table as stored (Parquet in ``tables``, or another named format)."""
    return read_table(spark, tables, "battle_records", fmt=fmt, options=options)


def battles_table_scan(spark: SparkSession, tables: str, fmt: str = "parquet",
                       options: dict | None = None) -> DataFrame:
    """The whole battle table: every row, all 25 columns in table order, values as
    stored.  The schema comes from the store (Parquet footers, or the connector named
    by ``fmt``); it is checked against the declared one, never inferred from rows."""
    return typed(battle_records(spark, tables, fmt, options), BATTLES)


def battles_typed_scan(spark: SparkSession, tables: str, **store) -> DataFrame:
    """battle_number, year, attacker_king, defender_king; fails before reading any row
    when one of them is missing or has another type."""
    return typed(battle_records(spark, tables, **store), BATTLE_RECORD)


def preview(battles: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The ``rows`` battles with the smallest numbers, in number order, all columns."""
    cols = ["battle_number"] + [c for c in battles.columns if c != "battle_number"]
    return battles.orderBy("battle_number").limit(rows).select(*cols)


def battles_preview(spark: SparkSession, tables: str, **store) -> DataFrame:
    """The first 20 battles by number, all 25 columns, values uncut."""
    return preview(battles_table_scan(spark, tables, **store))


def describe(battles: DataFrame) -> DataFrame:
    """One sentence per battle: 'Battle Number 7 was defended by <king>.'; a NULL king
    is written as the text null."""
    sentence = F.format_string("Battle Number %d was defended by %s.",
                               F.col("battle_number"), F.col("defender_king"))
    return battles.select("battle_number", sentence.alias("description"))


def battles_describe(spark: SparkSession, tables: str, **store) -> DataFrame:
    """One description sentence per battle."""
    return describe(battles_typed_scan(spark, tables, **store))


def counts_by(battles: DataFrame, king_col: str) -> DataFrame:
    """Battles per distinct value of ``king_col`` (exact text; NULL is a group)."""
    return battles.groupBy(king_col).agg(F.count(F.lit(1)).alias("battles"))


def battles_by_attacker(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Battles per attacking king (NULL is a group)."""
    return counts_by(battle_records(spark, tables, **store), "attacker_king")


def battles_by_defender(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Battles per defending king (NULL is a group)."""
    return counts_by(battle_records(spark, tables, **store), "defender_king")


def _rank_order(king_col: str) -> list[Column]:
    return [F.desc("battles"), F.asc_nulls_last(king_col)]


def top_kings(battles: DataFrame, king_col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent kings in ``king_col``: rank, king, battles."""
    return top_n(counts_by(battles, king_col), _rank_order(king_col), n)


def battles_top_attackers(spark: SparkSession, tables: str, n: int = 10, **store) -> DataFrame:
    """The ``n`` kings who attacked most often, ranked (ties by king, NULL last)."""
    return top_kings(battle_records(spark, tables, **store), "attacker_king", n)


def battles_top_defenders(spark: SparkSession, tables: str, n: int = 10, **store) -> DataFrame:
    """The ``n`` kings who were attacked most often, ranked."""
    return top_kings(battle_records(spark, tables, **store), "defender_king", n)


def rankings(battles: DataFrame, n: int = 10) -> DataFrame:
    """Both rankings as one table: side, rank, king, battles."""
    parts = [top_kings(battles, f"{side}_king", n)
             .select(F.lit(side).alias("side"), "rank", F.col(f"{side}_king").alias("king"),
                     "battles")
             for side in SIDES]
    return parts[0].unionByName(parts[1])


def battles_limit_then_sort(spark: SparkSession, tables: str, n: int = 10, **store) -> DataFrame:
    """The literal ranking: per side take ``n`` king groups in king order (NULL last),
    then number those by battles descending, ties in king order."""
    battles = battle_records(spark, tables, **store)
    parts = []
    for side in SIDES:
        king = f"{side}_king"
        order = [F.asc_nulls_last(king)]
        picked = limit_then_sort(counts_by(battles, king), order,
                                 [F.desc("battles"), F.asc_nulls_last(king)], n)
        parts.append(picked.select(F.lit(side).alias("side"), "position",
                                   F.col(king).alias("king"), "battles"))
    return parts[0].unionByName(parts[1])


def battles_report(spark: SparkSession, tables: str, n: int = 10, out: str | None = None,
                   show: bool = True, **store) -> DataFrame:
    """The whole battles job.

    Checks the four typed columns, writes one description sentence per battle to a
    table at ``out`` (descriptions are never collected to the driver), shows the
    first 20 battles and both rankings, and returns the rankings.
    """
    battles = battle_records(spark, tables, **store)
    records = typed(battles, BATTLE_RECORD)
    out = out or run_dir(spark, "battles_report")
    write_and_read(spark, describe(records), f"{out}/descriptions")
    # Written once, then shown and returned from the table, so nothing is recomputed.
    result = write_and_read(spark, rankings(battles, n), f"{out}/rankings")
    if show:
        preview(battles).show(PREVIEW_ROWS, truncate=False)
        result.orderBy("side", "rank").show(2 * n, truncate=False)
    return result


def battles_king_involvement(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Per non-NULL king: battles as attacker, as defender, the sum, and on both sides."""
    b = battle_records(spark, tables, **store)
    both = (F.col("attacker_king") == F.col("defender_king")).cast("int")
    roles = b.select(F.inline(F.array(
        F.struct(F.col("attacker_king").alias("king"), F.lit(1).alias("a"),
                 F.lit(0).alias("d"), F.coalesce(both, F.lit(0)).alias("both")),
        F.struct(F.col("defender_king").alias("king"), F.lit(0).alias("a"),
                 F.lit(1).alias("d"), F.lit(0).alias("both")))))
    per_king = roles.where(F.col("king").isNotNull()).groupBy("king").agg(
        F.sum("a").cast("bigint").alias("as_attacker"),
        F.sum("d").cast("bigint").alias("as_defender"),
        F.sum("both").cast("bigint").alias("both_sides"))
    return per_king.select("king", "as_attacker", "as_defender",
                           (F.col("as_attacker") + F.col("as_defender")).alias("total"),
                           "both_sides")


def battles_attacker_outcomes(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Per attacking king: battles, wins, losses and others (NULL outcome included)."""
    outcome = F.col("attacker_outcome")
    per_king = battle_records(spark, tables, **store).groupBy("attacker_king").agg(
        F.count(F.lit(1)).alias("battles"),
        F.count_if(outcome == "win").alias("wins"),
        F.count_if(outcome == "loss").alias("losses"))
    return per_king.withColumn("unknown", F.col("battles") - F.col("wins") - F.col("losses"))


def commanders(names: Column) -> Column:
    """Distinct commander names of a comma-joined list, blanks trimmed, empties dropped."""
    pieces = F.transform(F.split(names, ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def battles_commander_counts(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Battles per (side, commander); a name listed twice in one battle counts once."""
    b = battle_records(spark, tables, **store)
    sides = b.select(F.inline(F.array(
        *[F.struct(F.lit(side).alias("side"),
                   commanders(F.col(f"{side}_commander")).alias("names")) for side in SIDES])))
    named = sides.select("side", F.explode("names").alias("commander"))
    return named.groupBy("side", "commander").agg(F.count(F.lit(1)).alias("battles"))


def battles_duplicate_entries(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Battles entered more than once under different numbers.

    Copies agree in all 24 columns besides battle_number (NULL equal to NULL).  The
    groups are counted with a partial aggregate, then the rows of groups with copies
    are found by a null-safe join on those columns; a huge group is split across
    tasks by adaptive skew-join handling instead of landing in one task.
    """
    b = battle_records(spark, tables, **store)
    content = [c for c in b.columns if c != "battle_number"]
    groups = (b.groupBy(*content)
              .agg(F.min("battle_number").alias("first_number"),
                   F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in content], "first_number")
    cond = [b[c].eqNullSafe(g[f"_g_{c}"]) for c in content]
    return b.join(g, cond, "inner").select("battle_number", "first_number")


def battles_project(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Number, year and both kings of every battle (column pruning reaches the scan)."""
    return battle_records(spark, tables, **store).select("battle_number", "year", "attacker_king",
                                                "defender_king")


def unify_kings(battles: DataFrame) -> DataFrame:
    """Both king columns with one spelling per king.

    Names that differ only in case and outer spaces mean one king, who gets the most frequent
    trimmed spelling of both columns (ties: the smallest).  Spellings are counted before they
    are joined back, so the joined table holds one row per king.
    """
    kings = [f"{side}_king" for side in SIDES]
    spellings = (battles.select(F.explode(F.array(*kings)).alias("name"))
                 .select(F.trim("name").alias("name")).where(F.col("name").isNotNull())
                 .groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    chosen = spellings.groupBy(F.lower("name").alias("_king")).agg(
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("_name"))
    columns = battles.columns
    for king in kings:
        named = battles.withColumn("_king", F.lower(F.trim(king))).join(chosen, "_king", "left")
        battles = named.withColumn(king, F.col("_name")).select(*columns)
    return battles


def clean(battles: DataFrame) -> DataFrame:
    """Battles with one spelling per king, each once: of rows equal in everything but their
    number, the one with the smallest number.  Cleaning again changes nothing."""
    content = [c for c in battles.columns if c != "battle_number"]
    return (unify_kings(battles).groupBy(*content).agg(F.min("battle_number").alias("battle_number"))
            .select(*battles.columns))


def battles_clean_table(spark: SparkSession, tables: str, out: str | None = None,
                        out_fmt: str = "parquet", out_options: dict | None = None, **store) -> DataFrame:
    """Write the cleaned battle table to ``out`` and return it."""
    return write_and_read(spark, clean(battles_table_scan(spark, tables, **store)),
                          out or run_dir(spark, "battles_clean_table"), fmt=out_fmt, options=out_options)


def houses(side: str) -> Column:
    """The distinct houses on one side of a battle, outer spaces removed, empties dropped."""
    names = F.transform(F.array(*[f"{side}_{i}" for i in range(1, 5)]), lambda h: F.trim(h))
    return F.array_distinct(F.filter(names, lambda h: h != ""))


def battles_house_relations(spark: SparkSession, tables: str, **store) -> DataFrame:
    """For every two houses that met in a battle: battles on the same side and on opposite
    sides, over the cleaned table.  A battle has at most eight houses, so at most 28 pairs."""
    sides = clean(battles_table_scan(spark, tables, **store)).select(
        houses("attacker").alias("a"), houses("defender").alias("d"))
    met = (sides.withColumn("house_a", F.explode(F.array_union("a", "d")))
           .withColumn("house_b", F.explode(F.array_union("a", "d")))
           .where(F.col("house_a") < F.col("house_b")))

    def on(side: str, house: str) -> Column:
        return F.array_contains(F.col(side), F.col(house))

    return met.groupBy("house_a", "house_b").agg(
        F.count_if((on("a", "house_a") & on("a", "house_b")) | (on("d", "house_a") & on("d", "house_b")))
        .alias("allied"),
        F.count_if((on("a", "house_a") & on("d", "house_b")) | (on("d", "house_a") & on("a", "house_b")))
        .alias("opposed"))
