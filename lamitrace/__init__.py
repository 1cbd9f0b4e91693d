"""Material traceability on Spark.

Cleans raw ERP material-movement extracts, traces a material family through
its lots into the production orders that consumed it, rebuilds the actual and
planned recipes of those orders, classifies the interlayers of laminated
products, and answers exploration questions (top-N rollups, monthly pivots,
order and lot drill-downs).

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's own functions, so Catalyst and AQE choose the physical plan.
"""

from lamitrace.config import Family, LayerRules

__all__ = ["Family", "LayerRules"]
