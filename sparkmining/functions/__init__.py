"""Column expressions shared by the readers, operators and writers."""

from sparkmining.functions.formatting import half_up_thousandths, plain_decimal
from sparkmining.functions.parsing import (
    doc_name,
    finite_decimal,
    java_trim,
    strip_one_cr,
)

__all__ = [
    "doc_name",
    "finite_decimal",
    "half_up_thousandths",
    "java_trim",
    "plain_decimal",
    "strip_one_cr",
]
