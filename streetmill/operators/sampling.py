"""Systematic sampling of every k-th element in document order, independent of ids and input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streetmill.model import ELEMENT_KINDS
from streetmill.operators.ordering import with_ordinal
from streetmill.operators.shaping import filter_by_kind

DEFAULT_STEP = 30


def sample_positions(elements: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Return the ``element_pos`` and ``ordinal`` of every ``step``-th node, way or relation, starting with the first.

    Only the positions are sorted and numbered; the caller joins the sampled positions back to the wide rows.
    """
    if step < 1:
        raise ValueError(f"the sampling step must be at least 1, not {step}")
    positions = filter_by_kind(elements, *ELEMENT_KINDS).select("element_pos")
    return with_ordinal(positions, ["element_pos"]).filter(col("ordinal") % step == 0)
