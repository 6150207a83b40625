"""Records from C-CDA documents: the procedures they report, with their patients.

Documents are parsed one by one in the tasks that hold them.  Elements are
known by their namespace, whatever prefix a sender gives it.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.sources.landing import CCDA_SOURCE

_IN_NAMESPACE = {"": "urn:hl7-org:v3"}
_PATIENT = ".//recordTarget/patientRole"
_CONTENT = "error string, patient_id string, family_name string, procedures array<struct<code: string, description: string>>"


def _content(text: str | None) -> dict:
    """What one document says, or why it cannot be read."""
    try:
        root = ET.fromstring(text or "")
    except (ET.ParseError, ValueError) as error:
        return {"error": f"{type(error).__name__}: {error}", "patient_id": None, "family_name": None, "procedures": []}
    patient = root.find(f"{_PATIENT}/id", _IN_NAMESPACE)
    family = root.find(f"{_PATIENT}/patient/name//family", _IN_NAMESPACE)
    codes = [p.find("code", _IN_NAMESPACE) for p in root.iter("{urn:hl7-org:v3}procedure")]
    return {
        "error": None,
        "patient_id": None if patient is None else patient.get("extension"),
        "family_name": None if family is None else "".join(family.itertext()),
        "procedures": [{"code": c.get("code"), "description": c.get("displayName")} for c in codes if c is not None],
    }


def _document_content(content: str) -> Column:
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_content(t) for t in texts], columns=["error", "patient_id", "family_name", "procedures"])

    return F.pandas_udf(read, _CONTENT)(content)


def ccda_procedures(documents: DataFrame) -> DataFrame:
    """One row per procedure with a code, numbered from 1 within its document.

    Repeated procedures stay separate; a document that is not well-formed XML
    gives no row (see :func:`ccda_failures`).
    """
    read = documents.select("file_path", "landed_ts", _document_content("content").alias("d"))
    return read.select("file_path", "landed_ts", "d", F.posexplode("d.procedures").alias("place", "procedure")).select(
        F.col("file_path").alias("_source_file"),
        (F.col("place") + 1).cast("bigint").alias("procedure_number"),
        F.col("d.patient_id").alias("patient_id"),
        F.col("d.family_name").alias("family_name"),
        F.col("procedure.code").alias("procedure_code"),
        F.col("procedure.description").alias("procedure_description"),
        F.col("landed_ts").alias("_ingest_ts"),
        F.lit(CCDA_SOURCE).alias("_record_source"),
    )


def ccda_failures(documents: DataFrame) -> DataFrame:
    """Documents that are not well-formed XML, with the reason, so that they can be requested again."""
    read = documents.select("file_path", "landed_ts", _document_content("content")["error"].alias("reason"))
    return read.filter(F.col("reason").isNotNull())
