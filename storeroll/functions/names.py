"""File-name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_extension(name: Column) -> Column:
    """Lower-case extension of a file name: the text after its last '.'.

    Leading and trailing blanks are removed first; a name without '.' gives
    '' and a null name gives null, so 'A.TIF' and 'a.tif ' share 'tif'.
    """
    clean = F.lower(F.trim(name))
    return F.when(F.instr(clean, ".") > 0, F.substring_index(clean, ".", -1)).otherwise(
        F.when(clean.isNotNull(), F.lit(""))
    )
