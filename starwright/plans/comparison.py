"""What one day's extracts changed in the dimensions, value by value."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.sources.tables import Sources

PLACE = ("country", "region", "city", "postal_code")
COMPARED = {
    "supplier": ("supplier_id", ("company_name", "contact_name", "contact_title", "phone", "address", *PLACE)),
    "customer": ("customer_id", ("company_name", "contact_name", "contact_title", "phone", *PLACE)),
    "product": ("product_id", ("product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price", "discontinued")),
    "employee": ("employee_id", ("last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", *PLACE)),
}


def compare_extracts(extracts: DataFrame, key: str, attributes: tuple[str, ...], day: dt.date) -> DataFrame:
    """Differences between each id's extract of ``day`` and its latest earlier one: ``change``, ``attribute`` and both values as text.

    One grouping finds both extracts of an id, and most rows are reduced before the shuffle.
    """
    values = F.struct("extracted_on", *[F.col(c).cast("string").alias(c) for c in attributes])
    both = extracts.where(F.col("extracted_on") <= F.lit(day)).groupBy(key).agg(
        F.max(F.when(F.col("extracted_on") < F.lit(day), values)).alias("old"), F.max(F.when(F.col("extracted_on") == F.lit(day), values)).alias("new"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing").otherwise("changed")
    differences = F.filter(
        F.array(*[F.struct(F.lit(c).alias("attribute"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in attributes]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("attribute", "old_value", "new_value")]))
    rows = F.when(change == "changed", differences).otherwise(nothing)
    return both.select(F.rtrim(F.col(key).cast("string")).alias("business_id"), change.alias("change"), F.inline(rows))


def dimension_changes(sources: Sources, day: dt.date) -> DataFrame:
    tables = {"supplier": sources.suppliers, "customer": sources.customers, "product": sources.products, "employee": sources.employees}
    parts = [
        compare_extracts(tables[name].select(key, "extracted_on", *columns), key, columns, day).select(F.lit(name).alias("dimension"), "*")
        for name, (key, columns) in COMPARED.items()
    ]
    return reduce(DataFrame.unionAll, parts)
