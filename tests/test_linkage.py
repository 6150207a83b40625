"""Patients under several ids; all people below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from claimspark.plans import linkage

SCHEMA = "record_id string, family string, given string, birth_date date, gender string, address string"


def made_up_people(count: int):
    rng = random.Random(5)
    name = lambda: "".join(rng.choice(("ba", "ro", "mi", "tel", "sa", "ku", "den", "lo")) for _ in range(3))
    return [
        (name(), name(), dt.date(1940, 1, 1) + dt.timedelta(days=rng.randrange(25_000)), rng.choice(("female", "male")), f"{rng.randrange(900)} {name()} road")
        for _ in range(count)
    ]


def test_records_of_one_person_are_linked_and_odd_records_stay_alone(spark):
    rows, truth = [], {}
    for i, (family, given, born, gender, address) in enumerate(made_up_people(150)):
        copies = [
            (family.upper(), given, born, gender, address + " "),
            (family, given[0], born, gender, None) if i % 2 else (family[0] + family[2:], given, born, None, address),
        ]
        for k, fields in enumerate([(family, given, born, gender, address), *copies]):
            rows.append((f"{i}-{k}", *fields))
            truth[f"{i}-{k}"] = i
    # The same record twice, records without anything to tell them by, and one without an id.
    odd = [rows[0], ("empty-1", None, None, None, None, None), ("empty-2", " ", "", None, None, "-"), ("g-1", None, None, None, "male", None), ("g-2", None, None, None, "male", None)]
    records = spark.createDataFrame([*rows, *odd, (None, *rows[0][1:])], SCHEMA).selectExpr("*", "1 AS person_id", "2 AS profile")
    linked = linkage.link_patients(records).collect()
    person = {r.record_id: r.person_id for r in linked}
    assert len(linked) == len(person) == len(truth) + 4 and None not in person.values()
    alone = [person[r] for r in ("empty-1", "empty-2", "g-1", "g-2")]
    assert len(set(alone)) == 4 and not set(alone) & {person[r] for r in truth}

    together = lambda groups: {(a, b) for a, b in itertools.combinations(sorted(truth), 2) if groups[a] == groups[b]}
    found, true = together(person), together(truth)
    assert len(found & true) >= 0.98 * len(found) and len(found & true) >= 0.95 * len(true)
    known = spark.createDataFrame([(r, str(t)) for r, t in truth.items()], "record_id string, true_id string")
    quality = linkage.pair_quality(spark.createDataFrame(linked), known).first()
    assert tuple(quality) == (len(found), len(true), len(found & true) / len(found), len(found & true) / len(true))


def test_no_records_and_one_record(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    assert linkage.link_patients(nobody).count() == 0
    assert linkage.pair_quality(linkage.link_patients(nobody), nobody.selectExpr("record_id", "family AS true_id")).first().precision is None
    assert linkage.link_patients(spark.createDataFrame([("r", "a", "b", None, None, None)], SCHEMA)).count() == 1
