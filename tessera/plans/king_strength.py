"""Kings ranked by whom they beat."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.battles import battles_table_scan, clean
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read


def decided(battles: DataFrame) -> DataFrame:
    """``winner``, ``loser`` and the number ``n`` of battles that the one won against the other."""
    won = F.col("attacker_outcome") == "win"
    known = battles.where(F.col("attacker_outcome").isin("win", "loss") & (F.col("attacker_king") != F.col("defender_king")))
    return known.groupBy(F.when(won, F.col("attacker_king")).otherwise(F.col("defender_king")).alias("winner"),
                         F.when(won, F.col("defender_king")).otherwise(F.col("attacker_king")).alias("loser")).agg(
        F.count("*").alias("n"))


def king_strength(results: DataFrame, work: str) -> DataFrame:
    """``king``, ``battles``, ``wins`` and ``strength`` from the counts that :func:`decided` gives.

    The chance that a beats b is s(a) / (s(a) + s(b)).  Each king also has one win and one loss against an
    imagined king of strength 1, so that those who never lost, or never met the others, have a strength too.

    That is a logistic regression on who took part: the winner counts 1, the loser -1, and a king's weight is
    the logarithm of that king's strength.  The battles with the imagined king share one more weight.  Without it, the
    common level of all kings, which only those few battles fix, would be found slowly and roughly.
    """
    results = write_and_read(results.sparkSession, results, f"{work}/results")
    sides = results.select("n", F.explode(F.array(
        F.struct(F.col("winner").alias("king"), F.col("n").alias("won")),
        F.struct(F.col("loser").alias("king"), F.lit(0).cast("long").alias("won")))).alias("side"))
    kings = sides.groupBy("side.king").agg(F.sum("n").alias("battles"), F.sum("side.won").alias("wins"))
    kings = write_and_read(results.sparkSession, kings, f"{work}/kings")
    if kings.isEmpty():
        return kings.withColumn("strength", F.lit(1.0))
    numbers = StringIndexer(inputCol="king", outputCol="number", stringOrderType="alphabetAsc").fit(kings)
    level = len(numbers.labels)

    @F.udf(VectorUDT())
    def met(winner, loser):
        other = {level: 1.0} if loser is None else {int(loser): -1.0}
        return Vectors.sparse(level + 1, {int(winner): 1.0} | other)

    numbered = numbers.setInputCol("winner").setOutputCol("w").transform(results)
    numbered = numbers.setInputCol("loser").setOutputCol("l").transform(numbered)
    imagined = numbers.setInputCol("king").setOutputCol("w").transform(kings).withColumn(
        "features", met("w", F.lit(None).cast("double")))
    both = F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")
    rows = numbered.select(met("w", "l").alias("features"), F.lit(1.0).alias("label"), F.col("n").cast("double").alias("weight")) \
        .unionByName(imagined.select("features", both, F.lit(1.0).alias("weight")))
    # a model just fitted refers to its session, which can't always be sent to tasks; one that was loaded doesn't
    LogisticRegression(weightCol="weight", fitIntercept=False, maxIter=1000, tol=1e-14).fit(rows).save(f"{work}/model")
    model = LogisticRegressionModel.load(f"{work}/model")
    return model.transform(imagined).select(
        "king", "battles", "wins", F.exp(vector_to_array("rawPrediction")[1]).alias("strength"))


def battles_king_strength(spark: SparkSession, tables: str, **store) -> DataFrame:
    """Kings by strength in battle, where beating a strong king counts for more than beating a weak one."""
    return king_strength(decided(clean(battles_table_scan(spark, tables, **store))), run_dir(spark, "battles_king_strength"))
