"""Column-level helpers built from Spark's own functions (JVM side, codegen friendly)."""

from tellerflow.functions.money import exact_mean, r2, r2_mean
from tellerflow.functions.text import NULL_TOKENS, normalize_header_name, nullify_tokens
from tellerflow.functions.ids import format_id, id_suffix

__all__ = ["exact_mean", "r2", "r2_mean", "NULL_TOKENS", "normalize_header_name", "nullify_tokens",
           "format_id", "id_suffix"]
