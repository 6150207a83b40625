"""Small landed-bundle tables built in the tests.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

P1 = "11111111-0000-4000-8000-000000000001"
P2 = "22222222-0000-4000-8000-000000000002"
ORG = "33333333-0000-4000-8000-000000000003"
DOC = "44444444-0000-4000-8000-000000000004"
ENC = "55555555-0000-4000-8000-000000000005"

BUNDLE_SCHEMA = (
    "file_path string, family string, delivery_id bigint, sender_id string, "
    "landed_ts timestamp, content string"
)


def claim(cid, status="active", total=100.0, patient=P1, provider=ORG, items=None, created="2020-01-02T10:00:00Z",
          start="2020-01-01T09:00:00-05:00", end="2020-01-03"):
    res = {"resourceType": "Claim", "status": status,
           "type": {"coding": [{"system": "urn:example:claim-type", "code": "oral"}]},
           "patient": {"reference": f"urn:uuid:{patient}", "display": "Pat Example"},
           "provider": {"display": "Clinic Example", "reference": f"urn:uuid:{provider}"},
           "billablePeriod": {"start": start, "end": end}, "created": created}
    if cid is not None:
        res["id"] = cid
    if total is not None:
        res["total"] = {"value": total, "currency": "USD"}
    if items is not None:
        res["item"] = items
    return res


def item(seq, net, adjudications=None, code="0123"):
    it = {"sequence": seq, "productOrService": {"coding": [{"code": code, "display": "Visit"}]},
          "servicedPeriod": {"start": "2020-01-01", "end": "2020-01-02"}}
    if net is not None:
        it["net"] = {"value": net, "currency": "USD"}
    if adjudications is not None:
        it["adjudication"] = adjudications
    return it


def bundle(resources, indent=None, ascii_only=False):
    entries = [{"fullUrl": f"urn:uuid:{r.get('id', 'x')}", "resource": r,
                "request": {"method": "POST", "url": r["resourceType"]}} for r in resources]
    return json.dumps({"resourceType": "Bundle", "id": "b", "type": "transaction", "entry": entries},
                      indent=indent, ensure_ascii=ascii_only)


def ts(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, day, 12, 0, 0)


def sample_bundle_rows():
    """Five landed files: a copy, a re-send, a pretty-printed file with escaped
    text, a truncated file and an empty file."""
    first = bundle([
        {"resourceType": "Patient", "id": P1, "name": [{"family": "Zoë"}], "birthDate": "1980",
         "gender": "female", "address": [{"city": "A"}]},
        {"resourceType": "Organization", "id": ORG, "name": "Clinic Example", "address": [{"city": "B"}]},
        {"resourceType": "Practitioner", "id": DOC, "name": [{"family": "Doc"}], "gender": "male"},
        {"resourceType": "Encounter", "id": ENC, "status": "finished", "type": [{"text": "visit"}],
         "subject": {"reference": f"urn:uuid:{P1}"}, "serviceProvider": {"reference": f"urn:uuid:{ORG}"},
         "period": {"start": "2020-01-01T09:00:00-05:00", "end": "junk"}},
        claim("c1", items=[item(1, 60.0, [{"category": {"coding": [{"code": "submitted"}]},
                                            "amount": {"value": 60.0}}]),
                           item(2, 40.0)]),
        claim(None),
        claim(""),
        claim("c2", total="12.5", patient="Patient/123", items=[]),
        claim("c3", total="x", provider=DOC, items=[item(1, None), item(1, 5.0)], created="2020-02-01"),
        {"resourceType": "ExplanationOfBenefit", "id": "e1", "total": [{"amount": {"value": 1}}]},
    ])
    resend = bundle([claim("c1", status="cancelled", total=90.0), claim("c4", total=-3.0)],
                    indent=2, ascii_only=True)
    same_time_greater_path = bundle([claim("c4", total=7.0)])
    return [
        ("landing/d1/a.json", "fhir_r4", 1, ORG, ts(1), first),
        ("landing/d1/a.json", "fhir_r4", 1, ORG, ts(1), first),
        ("landing/d2/b.json", "fhir_r4", 2, ORG, ts(2), resend),
        ("landing/d2/c.json", "fhir_r4", 2, ORG, ts(2), same_time_greater_path),
        ("landing/d3/t.json", "fhir_r4", 3, ORG, ts(3), first[: len(first) // 2]),
        ("landing/d3/e.json", "fhir_r4", 3, ORG, ts(3), ""),
        ("landing/d4/old.json", "fhir_stu3", 4, ORG, ts(4), bundle([{"resourceType": "Patient", "id": "p"}])),
    ]
