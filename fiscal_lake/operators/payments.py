"""Paid amounts over time: the payment calendar of each year, and what a running year will come to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, snapshot_stamp, snapshot_year


def monthly_payments(cleaned: DataFrame, files: DataFrame) -> DataFrame:
    """What each parent body had paid at every download of a year, and since the download before.

    ``cleaned`` are the cleaned rows of every file, repeats or not, ``files`` the distinct file names. Amounts
    accumulate over a year, so only their changes are summed: an agency missing from a file keeps its
    last amount without a row for it. An agency counts under the parent code of its newest file that has one.
    """
    amounts = (
        cleaned.where((F.col("ano") == snapshot_year("arquivo")) & F.col("codigo_orgao").isNotNull())
        .groupBy("ano", "codigo_orgao", "arquivo")
        .agg(F.max("pago").alias("pago"), F.min("codigo_orgao_superior").alias("parent"))
    )
    agency = Window.partitionBy("ano", "codigo_orgao")
    before = F.lag("pago", 1, 0).over(agency.orderBy("arquivo"))
    newest = F.max(F.when(F.col("parent").isNotNull(), F.struct("arquivo", "parent"))).over(agency)
    changes = (
        amounts.select("ano", "arquivo", newest["parent"].alias("codigo_orgao_superior"), (F.col("pago") - before).alias("change"))
        .groupBy("ano", "codigo_orgao_superior", "arquivo")
        .agg(F.sum("change").cast(SUM_TYPE).alias("change"))
    )
    # A parent has a row for each later file of the year, also for those that change nothing.
    first = changes.groupBy("ano", "codigo_orgao_superior").agg(F.min("arquivo").alias("first"))
    of_year = files.select("arquivo", snapshot_year("arquivo").alias("ano"))
    unchanged = first.join(of_year, "ano").where(F.col("arquivo") >= F.col("first"))
    rows = changes.unionByName(
        unchanged.select("ano", "codigo_orgao_superior", "arquivo", F.lit(0).cast(SUM_TYPE).alias("change"))
    )
    per_file = rows.groupBy("ano", "codigo_orgao_superior", "arquivo").agg(F.sum("change").cast(SUM_TYPE).alias("pago_periodo"))
    so_far = Window.partitionBy("ano", "codigo_orgao_superior").orderBy("arquivo")
    stamp = snapshot_stamp("arquivo")
    year, month = F.substring(stamp, 1, 4).cast("int"), F.substring(stamp, 5, 2).cast("int")
    return per_file.select(
        "ano",
        "codigo_orgao_superior",
        "arquivo",
        ((year - F.col("ano")) * 12 + month - 1).alias("mes"),
        F.sum("pago_periodo").over(so_far).cast(SUM_TYPE).alias("acumulado"),
        "pago_periodo",
    )


def year_end_projection(payments: DataFrame, files: DataFrame) -> DataFrame:
    """Each parent body's final paid total, projected from the share it had paid by that month in earlier years.

    ``payments`` are the rows of :func:`monthly_payments`. The greatest year of any file is still
    running and has no final total to compare with.
    """
    # A parent has a row for every file since its first, so its newest row is that of the year's newest file.
    months = payments.groupBy("ano", "codigo_orgao_superior", "mes").agg(
        F.max_by("acumulado", "arquivo").alias("acumulado"), F.max("arquivo").alias("arquivo")
    )
    final = F.max(F.struct("arquivo", "acumulado")).over(Window.partitionBy("ano", "codigo_orgao_superior"))["acumulado"]
    share = F.col("acumulado").cast("double") / F.col("final").cast("double")
    shares = months.withColumn("final", final).withColumn("share", F.when((F.col("acumulado") > 0) & (F.col("final") > 0), share))
    earlier = Window.partitionBy("codigo_orgao_superior", "mes").orderBy("ano").rowsBetween(Window.unboundedPreceding, -1)
    running = files.agg(F.max(snapshot_year("arquivo"))).scalar()
    projected = (
        shares.where(F.col("mes").between(1, 12))
        .withColumn("anos_base", F.count("share").over(earlier).cast("int"))
        .withColumn("projecao", F.col("acumulado").cast("double") / F.avg("share").over(earlier))
        .where(F.col("anos_base") > 0)
        .withColumn("realizado", F.when(F.col("ano") < running, F.col("final")))
    )
    error = (F.col("projecao") / F.col("realizado").cast("double") - 1) * 100
    return projected.select(
        "ano",
        "mes",
        "codigo_orgao_superior",
        "acumulado",
        "anos_base",
        "projecao",
        "realizado",
        F.when(F.col("realizado") != 0, error).alias("erro_pct"),
    )


def unusual_payments(cleaned: DataFrame, limit: float = 3.5) -> DataFrame:
    """Payments far outside their agency's own usual range, by distance from the median.

    ``cleaned`` are the cleaned rows of every file. A payment is what was paid to an agency code between two
    files of a year, or up to the first. The score measures its distance from the code's median by the median of such
    distances, so single outliers don't hide themselves. Where more than half of the payments are equal, every other one
    is unusual, and has no score.
    """
    amounts = (
        cleaned.where((F.col("ano") == snapshot_year("arquivo")) & F.col("codigo_orgao").isNotNull())
        .groupBy("ano", "codigo_orgao", "arquivo")
        .agg(F.max("pago").alias("pago"))
    )
    before = F.lag("pago", 1, 0).over(Window.partitionBy("ano", "codigo_orgao").orderBy("arquivo"))
    paid = amounts.select("codigo_orgao", "ano", "arquivo", (F.col("pago") - before).cast("decimal(19,2)").alias("pago_periodo"))
    medians = paid.groupBy("codigo_orgao").agg(F.count(F.lit(1)).alias("periodos"), F.median("pago_periodo").cast("double").alias("mediana"))
    distance = F.col("pago_periodo").cast("double") - F.col("mediana")
    measured = paid.join(medians, "codigo_orgao").withColumn("distance", distance)
    spreads = measured.groupBy("codigo_orgao").agg(F.median(F.abs("distance")).alias("desvio"))
    scored = measured.join(spreads, "codigo_orgao").withColumn("escore", F.when(F.col("desvio") > 0, 0.6745 * F.col("distance") / F.col("desvio")))
    return scored.where((F.abs("escore") > limit) | (F.col("escore").isNull() & (F.col("distance") != 0))).select(
        "codigo_orgao", "ano", "arquivo", "pago_periodo", "periodos", "mediana", "desvio", "escore"
    )


def parent_change_drivers(silver: DataFrame) -> DataFrame:
    """Why each parent body paid more or less than in the year before: agencies that are new, ended, moved, grew or shrank.

    Each year is compared with the greatest earlier one present. A null code is a value of its own.
    """
    paid = silver.where((F.col("pago") > 0) & F.col("ano").isNotNull())
    sums = paid.groupBy("ano", "codigo_orgao", "codigo_orgao_superior").agg(F.sum("pago").alias("total"))
    in_order = Window.orderBy("ano")  # one row per year
    years = paid.select("ano").distinct().select("ano", F.lag("ano").over(in_order).alias("before"), F.lead("ano").over(in_order).alias("after"))
    nothing = F.lit(None).cast("decimal(28,2)")
    # Each sum counts once as the later one of its own year, and once as the earlier one of the next.
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("ano")).alias("ano"), F.col("total").alias("later"), nothing.alias("earlier")),
        F.struct(F.col("after").alias("ano"), nothing.alias("later"), F.col("total").alias("earlier")),
    )
    both = sums.join(years, "ano").select("codigo_orgao", "codigo_orgao_superior", F.inline(sides)).where(F.col("ano").isNotNull())
    pairs = both.groupBy("ano", "codigo_orgao", "codigo_orgao_superior").agg(F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    agency = Window.partitionBy("ano", "codigo_orgao")  # one row per parent of an agency
    reason = (
        F.when(F.col("earlier").isNull(), F.when(F.max("earlier").over(agency).isNotNull(), "recebida").otherwise("nova"))
        .when(F.col("later").isNull(), F.when(F.max("later").over(agency).isNotNull(), "cedida").otherwise("encerrada"))
        .when(F.col("later") > F.col("earlier"), "aumento")
        .when(F.col("later") < F.col("earlier"), "queda")
        .otherwise("igual")
    )
    change = F.coalesce("later", F.lit(0)) - F.coalesce("earlier", F.lit(0))
    return (
        pairs.select("ano", "codigo_orgao_superior", reason.alias("motivo"), change.alias("change"))
        .groupBy("ano", "codigo_orgao_superior", "motivo")
        .agg(F.count(F.lit(1)).alias("agencias"), F.sum("change").cast("decimal(28,2)").alias("variacao"))
    )
