"""People who were entered twice, found by weighing what two entries have in common.

Blocking. Entries meet when two values agree: phone, birth date, address, or the first
or last letters of the name, of which one survives any single typing error. Where more
than ``CROWD`` entries share such a combination, a further value has to agree, so a
frequent surname or a placeholder date makes no huge block.

Weighing. Each field of a pair agrees, nearly agrees, differs or is unknown. How often
this happens by chance is measured on random pairs; how often it happens between two
entries of one person is learned from the pairs that met, by expectation-maximisation
over the counts of the patterns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce as fold
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import birth_date, reduced
from ..sources.tables import stored_rows
from .joins import grouped_apart

#: Different entries that may share a combination of values and still all be compared.
CROWD = 100
#: Letters at the start and at the end of a name that entries can meet on.
NAME_ENDS = 4
FIELDS = ("name", "phone", "birth", "address")
#: Steps of the estimation.
ROUNDS = 50


def _fields(persons: DataFrame) -> DataFrame:
    """What is compared, with NULL for everything that is no evidence."""
    values = {
        "name": reduced(F.col("full_name")), "phone": F.regexp_replace("phone", "[^0-9]", ""),
        "birth": birth_date(F.trim("dob")).cast("string"), "address": reduced(F.col("address"))}
    return persons.select("person_id", *(F.nullif(v, F.lit("")).alias(c) for c, v in values.items()))


def _meeting_values() -> dict[str, Column]:
    return {"phone": F.col("phone"), "birth": F.col("birth"), "address": F.col("address"),
            "start": F.left("name", F.lit(NAME_ENDS)), "end": F.right("name", F.lit(NAME_ENDS))}


def _blocks(entries: DataFrame, size: int) -> DataFrame:
    """``(block, person_id, of)``: an entry once for every combination of ``size`` of its values.

    ``of`` names the combinations of two values that a larger one refines.
    """
    values = _meeting_values()

    def named(names: tuple[str, ...]) -> Column:
        return F.xxhash64(F.lit("+".join(names)), *(values[n] for n in names))

    def useful(size: int, names: Iterable[str]) -> list[tuple[str, ...]]:
        return [c for c in combinations(names, size) if c != ("start", "end")]

    keys = []
    for names in useful(size, values):
        known = fold(Column.__and__, (values[n].isNotNull() for n in names))
        keys.append(F.when(known, F.struct(named(names).alias("block"), F.array(*map(named, useful(2, names))).alias("of"))))
    return entries.select("person_id", F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("k")).select(
        F.col("k.block").alias("block"), "person_id", F.col("k.of").alias("of"))


def _meeting_pairs(entries: DataFrame) -> DataFrame:
    """``(a, b)`` of different entries that share a combination of values which is not crowded."""
    pairs = []
    blocks = stored_rows(_blocks(entries, 2).select("block", "person_id"), "persons")
    for size in (3, 4, 5, None):
        sizes = stored_rows(grouped_apart(
            blocks, ["block"], F.count("*").alias("size"), F.min("person_id").alias("first")).filter("size > 1"), "persons")
        rows = blocks.join(sizes.filter(F.col("size") <= CROWD).select("block"), "block", "left_semi")
        pairs.append(rows.select("block", F.col("person_id").alias("a")).join(
            rows.select("block", F.col("person_id").alias("b")), "block").filter("a < b").select("a", "b"))
        crowded = sizes.filter(F.col("size") > CROWD)
        if crowded.isEmpty():
            break
        if size is None:
            # All five values agree and still many entries differ: each is compared with the first.
            pairs.append(blocks.join(crowded, "block").filter("person_id > first").select(
                F.col("first").alias("a"), F.col("person_id").alias("b")))
            break
        if size == 3:
            coarse = crowded.select(F.col("block").alias("two"))
        # Only entries of crowded blocks meet again, by one value more.
        again = entries.join(blocks.join(crowded, "block").select("person_id").distinct(), "person_id", "left_semi")
        finer = _blocks(again, size).withColumn("two", F.explode("of")).join(coarse, "two", "left_semi")
        blocks = stored_rows(finer.select("block", "person_id").distinct(), "persons")
    return fold(DataFrame.unionByName, pairs).distinct()


def _compared(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """``pairs`` with the agreement of each field: 2 equal, 1 one letter apart, 0 different."""
    for side in ("a", "b"):
        pairs = pairs.join(entries.select(
            F.col("person_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in FIELDS)), side)

    def agreement(c: str) -> Column:
        a, b = F.col(f"{c}_a"), F.col(f"{c}_b")
        near = F.levenshtein(a, b, 1) == 1 if c == "name" else F.lit(False)
        return F.when(a.isNotNull() & b.isNotNull(), F.when(a == b, 2).when(near, 1).otherwise(0)).alias(c)

    return pairs.select("a", "b", *map(agreement, FIELDS))


def _counted(compared: DataFrame) -> dict[tuple, int]:
    """Number of pairs of each pattern; there are at most 108 patterns."""
    return {tuple(r[c] for c in FIELDS): r["count"] for r in compared.groupBy(*FIELDS).count().collect()}


def _shares(counts: dict[tuple, float], field: int, floor: float) -> dict[int, float]:
    """How often a field has each agreement, among pairs where it is known."""
    levels = (0, 1, 2) if FIELDS[field] == "name" else (0, 2)
    found = {level: floor + sum(n for p, n in counts.items() if p[field] == level) for level in levels}
    return {level: n / sum(found.values()) for level, n in found.items()}


def match_probabilities(met: dict[tuple, int], chance: dict[tuple, int], all_pairs: float) -> dict[tuple, float]:
    """The probability that a pair is one person, for each pattern of agreement.

    ``met`` counts the patterns of the pairs that met, ``chance`` those of random pairs.
    """
    by_chance = [_shares(chance, i, 0.5) for i in range(len(FIELDS))]
    in_match = [{0: 0.02, 1: 0.18, 2: 0.8} if c == "name" else {0: 0.1, 2: 0.9} for c in FIELDS]
    share, found = min(0.5, sum(met.values()) / 2 / all_pairs), {}
    for _ in range(ROUNDS):
        for pattern in met:
            weight = math.log(share / (1 - share)) + sum(
                math.log(in_match[i][level] / by_chance[i][level])
                for i, level in enumerate(pattern) if level is not None)
            found[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, weight))))
        matches = {p: n * found[p] for p, n in met.items()}
        share = min(0.5, max(sum(matches.values()), 0.5) / all_pairs)
        in_match = [_shares(matches, i, 0.5) for i in range(len(FIELDS))]
    return found


def link_double_entries(persons: DataFrame, least: float = 0.5) -> DataFrame:
    """``(person_a, person_b, match_probability)`` of entries judged to be one person.

    ``persons`` has ``person_id``, ``full_name``, ``dob``, ``phone`` and ``address``. Case,
    spaces, punctuation and the layout of dates do not matter; NULL, blank and impossible
    values are no evidence. Entries that are equal in all of this are each linked to the
    smallest id among them, which alone is compared with others, so copies do not
    multiply.
    """
    spark = persons.sparkSession
    everyone = stored_rows(_fields(persons), "persons")
    known = fold(Column.__add__, (F.col(c).isNotNull().cast("int") for c in FIELDS))
    classes = stored_rows(grouped_apart(everyone.filter(known >= 2), [*FIELDS], F.min("person_id").alias("person_id")), "persons")
    same = fold(Column.__and__, (everyone[c].eqNullSafe(classes[c]) for c in FIELDS))
    copies = everyone.join(classes, same & (everyone["person_id"] > classes["person_id"])).select(
        classes["person_id"].alias("a"), everyone["person_id"].alias("b"))
    met = stored_rows(_compared(_meeting_pairs(classes).unionByName(copies), everyone), "persons")

    many = everyone.count()
    # About as many random pairs as entries: a few entries in each of many hash buckets.
    dealt = everyone.select(F.pmod(F.xxhash64("person_id"), F.lit(max(1, many // 2))).alias("bucket"), "person_id")
    random = dealt.select("bucket", F.col("person_id").alias("a")).join(
        dealt.select("bucket", F.col("person_id").alias("b")), "bucket").filter("a < b").select("a", "b")
    found = match_probabilities(_counted(met), _counted(_compared(random, everyone)), max(1.0, many * (many - 1) / 2))
    judged = spark.createDataFrame([(*p, v) for p, v in found.items() if v >= least],
                                   ", ".join(f"{c} int" for c in FIELDS) + ", match_probability double")
    alike = fold(Column.__and__, (met[c].eqNullSafe(judged[c]) for c in FIELDS))
    return met.join(F.broadcast(judged), alike).select(  # at most 108 rows
        F.col("a").alias("person_a"), F.col("b").alias("person_b"), "match_probability")
