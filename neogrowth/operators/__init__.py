"""General DataFrame operators: audited filters, ambiguous-key removal, existence flags,
weekly resampling and size-checked dimension joins.  They take column names as
arguments and work on any table."""

from neogrowth.operators.audit import drop_nulls_audited, null_audit
from neogrowth.operators.dimension import join_dimension
from neogrowth.operators.keys import drop_ambiguous_keys, flag_by_existence
from neogrowth.operators.timeseries import gap_fill, period_mean

__all__ = [
    "drop_nulls_audited",
    "null_audit",
    "join_dimension",
    "drop_ambiguous_keys",
    "flag_by_existence",
    "gap_fill",
    "period_mean",
]
