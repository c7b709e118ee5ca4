"""Which access patterns go together in a phase."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.operators import filters
from phasewise.session import checkpoint_dir


def _reaches(part: Column, whole: Column, limit: Fraction) -> Column:
    """Whether ``part / whole >= limit``, in whole numbers."""
    return part * F.lit(limit.denominator) >= whole * F.lit(limit.numerator)


def pattern_association_rules(phases: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules from a set of patterns, of any size, to one more in the same phase:
    ``if_patterns, then_pattern, phases, confidence, lift``.

    Every active phase counts, also one without patterns. ``phases`` hold both
    sides, ``confidence`` is their share of those that hold the set, and
    ``lift`` is how many times the pattern's own share that is. Rules need at
    least ``min_support`` of all phases and ``min_confidence``; the limits are
    taken as the decimal numbers they are written as, and equality counts.

    Frequent sets come from Spark's parallel FP-growth, which merges equal
    phases into trees before its shuffle.
    """
    support, confidence = Fraction(str(min_support)), Fraction(str(min_confidence))
    tokens = F.array_distinct(F.filter(F.coalesce("patterns", F.array().cast("array<string>")), lambda p: p.isNotNull()))
    # Kept by Spark SQL, whose rows are far smaller than the objects FP-growth would keep.
    rows = filters.active_phases(phases).select(tokens.alias("items")).persist()
    total, held = rows.agg(F.count(F.lit(1)), F.count(F.when(F.size("items") > 0, 1))).first()
    least = max(1, -(-support.numerator * total // support.denominator))
    if held < least:
        rows.unpersist()
        return phases.sparkSession.createDataFrame(
            [], "if_patterns string, then_pattern string, phases long, confidence double, lift double")

    checkpoint_dir(phases.sparkSession)
    # Half a phase below the least count, so that no rounding can exclude it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(rows)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rows.unpersist()
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("phases"), F.explode("items").alias("then_pattern")) \
        .select(F.array_remove("items", F.col("then_pattern")).alias("items"), "then_pattern", "phases")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_pattern"), F.col("freq").alias("then_phases"))
    share = F.col("phases") / F.col("freq")
    return rules.join(sets, "items").join(single, "then_pattern").where(_reaches(F.col("phases"), F.col("freq"), confidence)).select(
        F.array_join("items", ",").alias("if_patterns"), "then_pattern", "phases", share.alias("confidence"),
        (share / (F.col("then_phases") / F.lit(total))).alias("lift"))
