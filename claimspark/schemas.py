"""Declared schemas for the landed inputs.

Bundles are parsed in two stages.  The envelope keeps every ``resource`` and
``request`` as JSON text (a string-typed field captures any JSON value as
compact text), so one pass explodes a bundle of any mix of resource types.
Each conform job then applies the narrow schema of its own resource type.
Object- or array-valued fields that are published as JSON text (claim
``type``, names, addresses) are declared as strings for the same reason.
"""

# Bundle envelope; ``_corrupt_record`` receives the text of files that do not parse.
BUNDLE_ENVELOPE = (
    "resourceType STRING, id STRING, type STRING, "
    "entry ARRAY<STRUCT<fullUrl: STRING, resource: STRING, request: STRING>>, "
    "_corrupt_record STRING"
)

# Fields shared by every resource, read once per entry.
RESOURCE_HEADER = "resourceType STRING, id STRING"

_CODING = "ARRAY<STRUCT<system: STRING, code: STRING, display: STRING>>"
_MONEY = "STRUCT<value: STRING, currency: STRING>"
_PERIOD = "STRUCT<start: STRING, `end`: STRING>"

CLAIM = (
    "id STRING, status STRING, type STRING, created STRING, "
    "patient STRUCT<display: STRING, reference: STRING>, "
    "provider STRUCT<display: STRING, reference: STRING>, "
    f"billablePeriod {_PERIOD}, total {_MONEY}, "
    "item ARRAY<STRUCT<"
    "sequence: STRING, "
    f"productOrService: STRUCT<coding: {_CODING}>, "
    f"servicedPeriod: {_PERIOD}, net: {_MONEY}, "
    f"adjudication: ARRAY<STRUCT<category: STRUCT<coding: {_CODING}>, amount: {_MONEY}>>>>"
)

# What older claims write on their items where newer ones have a claim-level field.
DSTU2_ITEMS = "item ARRAY<STRUCT<serviceDate: STRING, net: STRUCT<value: STRING>>>"

PATIENT = "id STRING, gender STRING, birthDate STRING, name STRING, address STRING"

PRACTITIONER = "id STRING, name STRING, gender STRING"

ORGANIZATION = "id STRING, name STRING, address STRING"

ENCOUNTER = (
    "id STRING, status STRING, type STRING, "
    "subject STRUCT<reference: STRING>, serviceProvider STRUCT<reference: STRING>, "
    f"period {_PERIOD}"
)

# Column order of the procedures CSV extract.
PROCEDURE_COLUMNS = [
    "DATE",
    "PATIENT",
    "ENCOUNTER",
    "CODE",
    "DESCRIPTION",
    "BASE_COST",
    "REASONCODE",
    "REASONDESCRIPTION",
]

# Column order of the payers CSV extract.
PAYER_COLUMNS = [
    "Id",
    "NAME",
    "ADDRESS",
    "CITY",
    "STATE_HEADQUARTERED",
    "ZIP",
    "PHONE",
    "AMOUNT_COVERED",
    "AMOUNT_UNCOVERED",
    "REVENUE",
]
