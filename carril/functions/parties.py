"""Party type of a tax id and rule-based product resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carril.functions.codes import code

# Party types: F person, J company, E foreigner.
PERSON, COMPANY, FOREIGNER = "F", "J", "E"


def party_type(tax_id: Column | str) -> Column:
    """Leading X, Y or Z is a foreigner, another letter a company, anything else a person."""
    t = code(tax_id)
    return (F.when(t.rlike("^[XYZ]"), F.lit(FOREIGNER))
            .when(t.rlike("^[A-Z]"), F.lit(COMPANY))
            .otherwise(F.lit(PERSON)))


def classify_parties(df: DataFrame, tax_id_col: str, out_col: str = "party_type",
                     sex_col: str | None = None) -> DataFrame:
    """Add the party type; companies have no sex, so ``sex_col`` (if given) becomes 0."""
    out = df.withColumn(out_col, party_type(tax_id_col))
    if sex_col:
        out = out.withColumn(sex_col, F.when(F.col(out_col) == COMPANY, F.lit(0)).otherwise(F.col(sex_col)))
    return out
