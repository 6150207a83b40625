"""The layered datasets of the claims model (silver, gold, features, reports,
governance, analytics) and the ``Lakehouse`` that wires them together."""

from claimspark.plans.lakehouse import Lakehouse

__all__ = ["Lakehouse"]
