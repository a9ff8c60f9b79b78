"""What monthly trip files show when set side by side: changed column types, and figures that later files moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.schemas import SERVICE_TIMES
from farebox.sources import csv_lines as L

#: Written types from narrow to wide, each with a bit of its own.
WRITTEN_TYPES = {"empty": 1, "integer": 2, "decimal": 4, "timestamp": 8, "text": 16}


def _fitting_types(value: Column) -> Column:
    """Bits of all written types that a field, null if empty, fits."""
    fits = {"empty": value.isNull(), "integer": value.rlike("^-?[0-9]+$"), "decimal": value.rlike(r"^-?[0-9]+(\.[0-9]+)?$"),
            "timestamp": C.parse_time(value, trimmed=True).isNotNull()}
    bits = [F.when(F.coalesce(fits[name], F.lit(True)), bit).otherwise(0) for name, bit in WRITTEN_TYPES.items() if name != "text"]
    return reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(WRITTEN_TYPES["text"]))


def column_type_drift(lines: DataFrame, services=("yellow", "green")) -> DataFrame:
    """The narrowest type that fits each column of a month's files as written, and the month's change of it.

    A month's type is what remains of the fitting types over all its fields: one ``bit_and``
    per column, reduced before the shuffle.  A month in which a column is empty neither
    changes its type nor counts as the previous one.
    """
    months = []
    for service in services:
        layout = L.service_layout(service)
        parsed = L.parse_lines(L.select_files(lines, service), layout).parsed
        fields = parsed.where(F.col(L.REASON).isNull()).select(
            L.file_month().alias("file_month"), F.transform(F.split("line", ",", -1), C.empty_as_null).alias("fields"))
        types = fields.groupBy("file_month").agg(*[
            F.bit_and(_fitting_types(F.get("fields", F.lit(i)))).alias(name) for i, (name, _) in enumerate(layout)])
        months.append(types.select(F.lit(service).alias("service"), "file_month", F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("fits")) for name, _ in layout]))))
    written = reduce(lambda choice, name: choice.when(F.col("fits").bitwiseAND(WRITTEN_TYPES[name]) != 0, name), WRITTEN_TYPES, F)
    typed = reduce(DataFrame.union, months).withColumn("written_type", written)
    known = F.when(F.col("written_type") != "empty", F.col("written_type"))
    earlier = Window.partitionBy("service", "column_name").orderBy("file_month").rowsBetween(Window.unboundedPreceding, -1)
    return typed.withColumn("previous_type", F.last(known, ignorenulls=True).over(earlier)).select(
        "service", "file_month", "column_name", "written_type", "previous_type",
        F.coalesce(known != F.col("previous_type"), F.lit(False)).alias("changed"))


def revenue_restatements(loaded: dict[str, DataFrame]) -> DataFrame:
    """Trips and revenue of each pickup month as first loaded, and after files of later months brought more.

    ``loaded`` has each service's loaded trips with the name of the file that brought them.
    """
    services = []
    for service, trips in loaded.items():
        month = C.month_start(SERVICE_TIMES[service][0])
        rows = trips.select(month.alias("pickup_month"), "total_amount", L.file_month("filename").alias("file_month")).where(
            "pickup_month IS NOT NULL")
        first = F.col("file_month") <= F.date_format("pickup_month", "yyyy-MM")
        services.append(rows.groupBy(F.lit(service).alias("service"), "pickup_month").agg(
            F.count_if(first).alias("first_trips"), C.exact_sum(F.when(first, F.col("total_amount"))).alias("first_revenue"),
            F.count("*").alias("final_trips"), C.exact_sum("total_amount").alias("final_revenue"),
            F.max("file_month").alias("last_file_month")))
    return reduce(DataFrame.union, services)
