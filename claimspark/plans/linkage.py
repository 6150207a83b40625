"""Patients registered more than once under different ids.

Records are compared on family name, given name, birth date, gender and
address.  Each field of a pair agrees, nearly agrees, differs or is missing.
How often each happens between two random records is counted; how often it
happens between two records of one person is learned from the candidate pairs
by expectation-maximisation (Fellegi and Sunter's model), so nobody has to label
pairs or set weights.  Pairs whose probability reaches a threshold are linked,
and linked records form a person.

Only records that share a block are compared: the exact values of some fields
and the first letters of others.  Records with equal fields are one profile,
however many there are, so copies are never paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions import hash_key_filled
from claimspark.operators.graph import connected_components
from claimspark.session import store

FIELDS = ("family", "given", "birth_date", "gender", "address")
DIFFERS, NEAR, AGREES, MISSING = range(4)

_NAMES = "array<struct<family: string, given: array<string>>>"
_ADDRESSES = "array<struct<line: array<string>, city: string, state: string, postalCode: string>>"


def patient_records(patients: DataFrame) -> DataFrame:
    """``(record_id, family, given, birth_date, gender, address)`` of conformed patients: first name, first address."""
    name = F.get(F.from_json("patient_name", _NAMES), 0)
    address = F.get(F.from_json("address_json", _ADDRESSES), 0)
    return patients.select(
        F.col("patient_id").alias("record_id"), name["family"].alias("family"), F.get(name["given"], 0).alias("given"), "birth_date", "gender",
        F.concat_ws(" ", address["line"], address["city"], address["state"], address["postalCode"]).alias("address"),
    )


def _plain(c: str) -> Column:
    """Letters and digits in lower case, anything between them as one space; null if none are left."""
    text = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    return F.when(text != "", text)


def _profiles(records: DataFrame) -> DataFrame:
    """``(record_id, profile, <fields>)``, one row per record id."""
    plain = records.filter(F.col("record_id").isNotNull()).select(
        "record_id", F.struct(*(F.col(f) if f == "birth_date" else _plain(f).alias(f) for f in FIELDS)).alias("fields")
    )
    one_copy = plain.groupBy("record_id").agg(F.min("fields").alias("fields"))
    return one_copy.select("record_id", hash_key_filled(*(f"fields.{f}" for f in FIELDS)).alias("profile"), "fields.*")


def _blocks() -> Column:
    """Keys under which records of one person meet, whichever two fields were written differently; null if a part is missing."""
    first = lambda name: F.left(name, F.lit(1))
    day = F.date_format("birth_date", "MM-dd")
    return F.array(
        F.concat(F.col("birth_date").cast("string"), F.lit("|"), first("family"), F.lit("|"), first("given")),
        F.concat("family", F.lit("|"), "given", F.lit("|"), day),
        F.concat("address", F.lit("|"), "given"),
    )


def _comparison(a: str, b: str) -> dict[str, Column]:
    """How each field of records ``a`` and ``b`` compares."""
    pair = lambda field: (F.col(f"{a}.{field}"), F.col(f"{b}.{field}"))

    def level(field: str, near: Column, agrees: Column | None = None) -> Column:
        x, y = pair(field)
        same = x == y if agrees is None else agrees
        return F.when(x.isNull() | y.isNull(), MISSING).when(same, AGREES).when(near, NEAR).otherwise(DIFFERS).alias(field)

    one_letter_apart = lambda x, y: F.levenshtein(x, y, 1) >= 0
    family, given, birth = pair("family"), pair("given"), pair("birth_date")
    is_initial = F.least(*(F.length(g) for g in given)) == 1
    same_first = F.left(given[0], F.lit(1)) == F.left(given[1], F.lit(1))
    same_day = (F.month(birth[0]) == F.month(birth[1])) & (F.day(birth[0]) == F.day(birth[1]))
    near_year = same_day & (F.abs(F.year(birth[0]) - F.year(birth[1])) <= 1)
    return {
        "family": level("family", one_letter_apart(*family)),
        # Two equal initials are no more than near.
        "given": level("given", F.when(is_initial, same_first).otherwise(one_letter_apart(*given)), (given[0] == given[1]) & ~is_initial),
        "birth_date": level("birth_date", near_year | one_letter_apart(*(d.cast("string") for d in birth))),
        "gender": level("gender", F.lit(False)),
        "address": level("address", F.lit(False)),
    }


def _random_pairs(profiles: DataFrame, count: int, rounds: int = 8) -> DataFrame:
    """About ``rounds`` pairs per profile, of profiles that a hash throws together."""
    slots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(rounds)), lambda r: F.struct(r.alias("r"), F.pmod(F.xxhash64("profile", r), F.lit(max(count // 2, 1))).alias("slot"))))
    placed = profiles.select("profile", F.struct(*FIELDS).alias("fields"), slots.alias("at"))
    left, right = (placed.select("at", F.col("profile").alias(f"id_{s}"), F.col("fields").alias(s)) for s in "ab")
    return left.join(right, "at").filter(F.col("id_a") < F.col("id_b"))


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pairs of profiles that share a block, each once, and each profile of several records with itself."""
    fields = profiles.select("profile", "records", F.struct(*FIELDS).alias("fields"), _blocks().alias("keys"))
    keyed = fields.select("*", F.posexplode("keys").alias("block", "key")).filter(F.col("key").isNotNull())
    side = lambda rows, s: [F.col("profile").alias(f"id_{s}"), F.col("records").alias(f"n_{s}"), F.col("fields").alias(s)]
    left, right = (keyed.select("block", "key", F.col("keys").alias(f"keys_{s}"), *side(keyed, s)) for s in "ab")
    met_before = F.lit(False)
    for block in range(2):
        shared = F.coalesce(F.get("keys_a", F.lit(block)) == F.get("keys_b", F.lit(block)), F.lit(False))
        met_before = met_before | ((F.col("block") > block) & shared)
    pairs = left.join(right, ["block", "key"]).filter((F.col("id_a") < F.col("id_b")) & ~met_before)
    copies = fields.filter(F.col("records") > 1).select(*side(fields, "a"), *side(fields, "b"))
    weight = F.when(F.col("id_a") == F.col("id_b"), F.col("n_a") * (F.col("n_a") - 1) / 2).otherwise(F.col("n_a") * F.col("n_b"))
    both = pairs.select("id_a", "n_a", "a", "id_b", "n_b", "b").unionByName(copies)
    return both.select("id_a", "id_b", weight.cast("double").alias("pairs"), *_comparison("a", "b").values())


def _shares(patterns: Iterable[tuple[tuple[int, ...], float]]) -> list[list[float]]:
    """Per field, the share of each level among the pairs in which the field is not missing; none is quite 0."""
    totals = [[0.5] * MISSING for _ in FIELDS]
    for levels, weight in patterns:
        for field, level in enumerate(levels):
            if level != MISSING:
                totals[field][level] += weight
    return [[x / sum(field) for x in field] for field in totals]


def learn_weights(candidates: list[tuple[tuple[int, ...], float]], random: list[tuple[tuple[int, ...], float]], all_pairs: float, steps: int = 50) -> tuple[float, list[list[float]]]:
    """The log odds that any two records are one person, and what each field's level adds to them.

    ``candidates`` and ``random`` hold how many pairs show each combination of
    levels.  Pairs outside the candidates count as different people.
    """
    between_others = _shares(random)
    # To begin with, records of one person mostly agree.
    within = [[0.05, 0.15, 0.8] for _ in FIELDS]
    matches = max(sum(w for _, w in candidates) / 2, 0.5)
    for _ in range(steps):
        prior = math.log(matches / max(all_pairs - matches, 1.0))
        weights = [[math.log(m / u) for m, u in zip(*field, strict=True)] + [0.0] for field in zip(within, between_others, strict=True)]
        odds = [prior + sum(w[level] for w, level in zip(weights, levels, strict=True)) for levels, _ in candidates]
        likely = [(levels, n / (1 + math.exp(-min(max(o, -500.0), 500.0)))) for (levels, n), o in zip(candidates, odds, strict=True)]
        matches = max(sum(n for _, n in likely), 0.5)
        within = _shares(likely)
    return prior, weights


def link_patients(records: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """``(record_id, person_id)`` for each record id; records taken to be one person share ``person_id``.

    ``records`` holds ``record_id`` and the compared fields, of which any may be
    null; a record that has too few to be told apart is a person of its own.
    Rows without a ``record_id`` are left out; of rows that repeat one, a single
    copy counts.  Other columns are ignored.  The work grows with the pairs of
    distinct profiles that share a block.
    """
    known = store(_profiles(records), "patient-records")
    profiles = store(known.groupBy("profile", *FIELDS).agg(F.count(F.lit(1)).alias("records")), "patient-profiles")
    pairs = store(_candidate_pairs(profiles), "patient-pairs")

    # Combinations of levels are few, however many pairs there are.
    def patterns(rows: DataFrame, weight: Column) -> list[tuple[tuple[int, ...], float]]:
        return [(tuple(r)[:-1], r.n) for r in rows.groupBy(*FIELDS).agg(F.sum(weight).cast("double").alias("n")).collect()]

    sizes = profiles.agg(F.count(F.lit(1)).alias("profiles"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")).first()
    random = _random_pairs(profiles, sizes.profiles).select(*_comparison("a", "b").values())
    prior, weights = learn_weights(patterns(pairs, F.col("pairs")), patterns(random, F.lit(1)), sizes.records * (sizes.records - 1) / 2)

    log_odds = F.lit(prior)
    for field, of_level in zip(FIELDS, weights, strict=True):
        log_odds = log_odds + F.get(F.array(*map(F.lit, of_level)), F.col(field))
    links = store(pairs.filter(log_odds >= math.log(min_probability / (1 - min_probability))).select("id_a", "id_b"), "patient-links")
    persons = connected_components(links, "id_a", "id_b").withColumnRenamed("node", "profile")
    # Copies of a profile are one person only if what they agree on is enough to tell.
    alike = links.filter(F.col("id_a") == F.col("id_b")).select(F.col("id_a").alias("profile"), F.lit(True).alias("alike"))
    of_profile = profiles.select("profile", "records").join(persons, "profile", "left").join(alike, "profile", "left").select(
        "profile", F.when((F.col("records") == 1) | F.col("alike"), F.coalesce("component", "profile")).alias("person")
    )
    return known.select("record_id", "profile").join(of_profile, "profile").select("record_id", F.coalesce("person", "record_id").alias("person_id"))


def pair_quality(linked: DataFrame, known: DataFrame) -> DataFrame:
    """One row with the ``precision`` and ``recall`` of ``linked (record_id, person_id)`` over pairs of records.

    ``known (record_id, true_id)`` tells who the records belong to.  Pairs are
    counted from the sizes of groups, never listed.
    """
    groups = linked.join(known, "record_id").groupBy("person_id", "true_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = lambda rows: rows.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0.0)).alias("pairs"))
    summed = lambda key: groups.groupBy(key).agg(F.sum("n").alias("n"))
    found, true, both = (pairs(rows).first().pairs for rows in (summed("person_id"), summed("true_id"), groups))
    share = lambda part, whole: part / whole if whole else None
    return linked.sparkSession.createDataFrame(
        [(int(found), int(true), share(both, found), share(both, true))], "linked_pairs long, true_pairs long, precision double, recall double"
    )
