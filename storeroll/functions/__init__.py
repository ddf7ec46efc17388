"""Column expressions shared by the operators and reports."""
from storeroll.functions.names import file_extension

__all__ = [
    "file_extension",
]
