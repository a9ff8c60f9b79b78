"""Warehouse models: staging, dimensions, facts and marts.

::

    green  -> stage_green  -+-> fact_trips -> monthly_zone_revenue,
    yellow -> stage_yellow -+      ^          quarterly_revenue_yoy,
    zones  -> dim_zones -----------+          fare_percentiles
                                   v
    fhv    -> stage_fhv ------> fhv_trips_fact -> travel_time_p90

Each model is a function from DataFrames to a DataFrame; materializing it
as a table or a view is the caller's choice (see ``operators.layout``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import relational as R
from farebox.schemas import MONEY_COLUMNS, STAGED_COLUMNS


MONEY_TYPE = "decimal(18,4)"

# --------------------------------------------------------------------------
# staging
# --------------------------------------------------------------------------

def stage_trips(raw: DataFrame, pickup_col: str, dropoff_col: str,
                trip_type=None, ehail_fee=None) -> DataFrame:
    """Clean raw cab trips into the staged shape (21 columns).

    Drops rows without a vendor; keeps one row per (vendor, pickup time),
    the first by the remaining input columns in file order, ascending with
    nulls first; adds ``tripid``; converts ids and counts to integers (a
    value that does not convert is null); makes money and distance exact
    decimals; replaces a null payment type by 0 and describes the input
    payment type.  ``trip_type`` and ``ehail_fee`` override those columns
    for services that lack them.
    """
    keyed = raw.where(F.col("VendorID").isNotNull())
    keys = ["VendorID", pickup_col]
    rest = [c for c in raw.columns if c not in keys]
    survivors = R.first_by_key(keyed, keys, rest)

    types = dict(raw.dtypes)

    def num(c):
        if c not in types:
            return F.lit(None).cast("bigint")
        if types[c] in ("int", "bigint", "smallint", "tinyint"):
            return F.col(c).cast("bigint")
        return C.text_to_int(c)

    trip_type_col = (F.lit(trip_type).cast("bigint") if trip_type is not None
                     else num("trip_type"))
    ehail_col = (F.lit(ehail_fee).cast(MONEY_TYPE) if ehail_fee is not None
                 else C.money("ehail_fee"))
    vendor = num("VendorID")
    out = survivors.select(
        C.surrogate_key(vendor, C.time_text(pickup_col)).alias("tripid"),
        vendor.alias("vendorid"),
        num("RatecodeID").alias("ratecodeid"),
        num("PULocationID").alias("pickup_locationid"),
        num("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup_col).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff_col).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        num("passenger_count").alias("passenger_count"),
        C.money("trip_distance").alias("trip_distance"),
        trip_type_col.alias("trip_type"),
        *[(ehail_col if m == "ehail_fee" else C.money(m)).alias(m) for m in MONEY_COLUMNS],
        F.coalesce(num("payment_type"), F.lit(0).cast("bigint")).alias("payment_type"),
        C.payment_description("payment_type").alias("payment_type_description"),
    )
    return out.select(*STAGED_COLUMNS)


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips."""
    return stage_trips(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: trip type 1 and e-hail fee 0 on every row."""
    return stage_trips(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                       trip_type=1, ehail_fee=0)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: rows with a dispatching base, renamed; no dedup."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("bigint").alias("sr_flag"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_num"),
    )


# --------------------------------------------------------------------------
# dimensions and facts
# --------------------------------------------------------------------------

def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: 'Boro' becomes 'Green' in the service zone."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def _named_zones(dim: DataFrame, excluded_boroughs) -> DataFrame:
    return dim.where(~F.col("borough").isin(list(excluded_boroughs)))


def _zone_roles():
    return {
        "pickup": ("pickup_locationid", {"borough": "pickup_borough", "zone": "pickup_zone"}),
        "dropoff": ("dropoff_locationid", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
    }


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
    "dropoff_zone", "pickup_datetime", "dropoff_datetime", "pickup_year",
    "pickup_month", "pickup_quarter", "pickup_quarter_year", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_description",
]


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame,
               excluded_boroughs=("Unknown",)) -> DataFrame:
    """Staged green and yellow trips, tagged, with both zones named.

    Trips whose pickup or dropoff id is null, unmatched, or in an excluded
    borough drop out.  Adds pickup year, month, quarter and 'yyyy-Qn'.
    """
    trips = R.union_tagged({"Green": green, "Yellow": yellow}, "service_type")
    named = R.join_roles(trips, _named_zones(dim, excluded_boroughs), "locationid",
                         _zone_roles())
    ts = F.col("pickup_datetime")
    out = named.withColumns({
        "pickup_year": F.year(ts).cast("bigint"),
        "pickup_month": F.month(ts).cast("bigint"),
        "pickup_quarter": F.quarter(ts).cast("bigint"),
    }).withColumn("pickup_quarter_year",
                  F.concat(F.col("pickup_year").cast("string"), F.lit("-Q"),
                           F.col("pickup_quarter").cast("string")))
    return out.select(*FACT_COLUMNS)


FHV_FACT_COLUMNS = [
    "dispatching_base_num", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "pickup_year", "pickup_month", "pickup_quarter", "dropoff_datetime",
    "affiliated_base_num", "pickup_borough", "pickup_zone", "dropoff_borough",
    "dropoff_zone",
]


def fhv_trips_fact(fhv: DataFrame, dim: DataFrame, excluded_boroughs=("Unknown",)) -> DataFrame:
    """Staged for-hire trips with both zones named and pickup calendar parts."""
    named = R.join_roles(fhv, _named_zones(dim, excluded_boroughs), "locationid",
                         _zone_roles())
    ts = F.col("pickup_datetime")
    return named.withColumns({
        "pickup_year": F.year(ts).cast("bigint"),
        "pickup_month": F.month(ts).cast("bigint"),
        "pickup_quarter": F.quarter(ts).cast("bigint"),
    }).select(*FHV_FACT_COLUMNS)


# --------------------------------------------------------------------------
# marts
# --------------------------------------------------------------------------

def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Sums are exact decimals converted to double at the end; an all-null sum
    stays null.  Ids sharing a zone name are merged.
    """
    sums = [F.sum(m).cast("double").alias(
        "revenue_monthly_fare" if m == "fare_amount" else f"revenue_monthly_{m}")
        for m in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "ehail_fee", "improvement_surcharge", "total_amount"]]
    return (fact
            .groupBy(F.col("pickup_zone").alias("revenue_zone"),
                     C.month_start("pickup_datetime").alias("revenue_month"),
                     "service_type")
            .agg(*sums,
                 F.count("tripid").alias("total_monthly_trips"),
                 F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")))


def quarterly_revenue_yoy(fact: DataFrame, years=(2019, 2020)) -> DataFrame:
    """Quarterly revenue per service against the same quarter a year earlier.

    Only quarters whose previous-year quarter exists give a row; growth in
    percent is null when the previous revenue is 0.
    """
    rev = (fact.where(F.col("pickup_year").isin(list(years)))
           .groupBy("pickup_year", "pickup_quarter", "service_type")
           .agg(F.sum("total_amount").alias("revenue")))
    paired = R.join_prior_period(rev, ["pickup_quarter", "service_type"], "pickup_year",
                                 "revenue")
    growth = F.col("revenue") - F.col("previous_revenue")
    return paired.select(
        "pickup_year", "pickup_quarter", "service_type",
        F.col("revenue").cast("double").alias("current_quarter_revenue"),
        F.col("previous_revenue").cast("double").alias("previous_quarter_revenue"),
        growth.cast("double").alias("revenue_growth"),
        F.try_divide(growth.cast("double") * 100, F.col("previous_revenue").cast("double"))
        .alias("yoy_growth_percentage"),
    ).orderBy("pickup_year", "pickup_quarter", "service_type")


def _paid_trips(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                      & F.lower(F.col("payment_type_description")).isin("cash", "credit card"))


def fare_percentiles(fact: DataFrame, month: str = "2020-04",
                     ps=(0.97, 0.95, 0.90)) -> DataFrame:
    """Exact continuous fare percentiles per service for one month of paid trips.

    A grouped ``percentile`` (linear interpolation between closest ranks)
    rather than a window plus DISTINCT: one partial aggregate per task, one
    row per service.
    """
    trips = _paid_trips(fact).where(C.month_range("pickup_datetime", month))
    pct = F.percentile(F.col("fare_amount").cast("double"), F.array(*[F.lit(p) for p in ps]))
    out = trips.groupBy("service_type").agg(pct.alias("_p"))
    return out.select("service_type", F.lit(month).alias("year_month"),
                      *[F.col("_p")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)])


def approx_fare_percentiles(fact: DataFrame, ps=(0.50, 0.90, 0.95, 0.97),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate fare percentiles per service and month, over every month.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does
    not grow with the group; each value is an input fare whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    trips = _paid_trips(fact)
    pct = F.percentile_approx(F.col("fare_amount").cast("double"),
                              [float(p) for p in ps], accuracy)
    out = (trips.groupBy("service_type",
                         F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"))
           .agg(pct.alias("_p")))
    return out.select("service_type", "year_month",
                      *[F.col("_p")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)])


def travel_time_p90(fhv_fact: DataFrame, year: int = 2019, month: int = 11,
                    pickup_zones=("Saltmarsh Airfield", "Gallery Row", "Eastbank North"),
                    p: float = 0.9) -> DataFrame:
    """p90 of for-hire travel seconds per (pickup id, dropoff id) for one month.

    Trips start in one of ``pickup_zones`` and end in a zone of another
    name.  Routes are ranked by p90, descending with nulls last, within each
    pickup zone name; ids sharing a name stay apart.
    """
    trips = (fhv_fact
             .where(C.month_range("pickup_datetime", f"{year:04d}-{month:02d}")
                    & F.col("pickup_zone").isin(list(pickup_zones))
                    & (F.col("pickup_zone") != F.col("dropoff_zone")))
             .withColumn("trip_duration", C.trip_seconds("pickup_datetime", "dropoff_datetime")))
    per_route = (trips.groupBy("pickup_year", "pickup_month", "pickup_locationid",
                               "dropoff_locationid", "dropoff_zone", "pickup_zone")
                 .agg(F.percentile(F.col("trip_duration").cast("double"), F.lit(p)).alias("p90")))
    ranked = R.rank_within(per_route, ["pickup_zone"], [F.col("p90").desc_nulls_last()],
                           "p90_rank")
    return ranked.select("pickup_year", "pickup_month", "pickup_locationid",
                         "dropoff_locationid", "dropoff_zone", "pickup_zone", "p90",
                         F.col("p90_rank").cast("int").alias("p90_rank"))


# --------------------------------------------------------------------------
# data tests
# --------------------------------------------------------------------------

#: Relation names the data tests report under, per model.
TEST_MODEL_NAMES = {
    "stage_green": "stg_green_tripdata",
    "stage_yellow": "stg_yellow_tripdata",
    "monthly_zone_revenue": "dm_monthly_zone_revenue",
}


def quality_report(staged: dict[str, DataFrame], zones: DataFrame, mart: DataFrame,
                   error_tests=("relationships_stg_green_tripdata_dropoff_locationid",
                                "not_null_dm_monthly_zone_revenue_revenue_monthly_total_amount"),
                   accepted=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Run the declared tests and give each its failures, severity and status.

    ``staged`` maps 'stage_green' / 'stage_yellow' to their models.  The
    relationship parent is the raw zone lookup.  Per staged model, one pass
    (with the size-checked zone ids broadcast) counts null trip ids,
    orphan pickup and dropoff ids and distinct unaccepted payment types; a
    second, grouped pass counts duplicated trip ids.
    """
    rows = []
    zone_ids = R.broadcast_if_small(
        zones.select(F.col("LocationID").cast("bigint").alias("_zid")).distinct())

    def row(test, model_key, column, failures):
        model = TEST_MODEL_NAMES[model_key]
        name = f"{test}_{model}_{column}"
        severity = "error" if name in error_tests else "warn"
        return F.struct(F.lit(name).alias("test_name"), F.lit(model).alias("model"),
                        F.lit(column).alias("column_name"),
                        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
                        F.lit(severity).alias("severity"))

    for key, df in staged.items():
        pu = zone_ids.select(F.col("_zid").alias("_pu"))
        do = zone_ids.select(F.col("_zid").alias("_do"))
        flagged = (df.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
                   .join(pu, F.col("pickup_locationid") == F.col("_pu"), "left")
                   .join(do, F.col("dropoff_locationid") == F.col("_do"), "left"))
        unaccepted = F.when(F.col("payment_type").isNotNull()
                            & ~F.col("payment_type").isin(list(accepted)), F.col("payment_type"))
        one_pass = flagged.agg(
            row("not_null", key, "tripid", F.count_if(F.col("tripid").isNull())).alias("a"),
            row("relationships", key, "pickup_locationid",
                F.count_if(F.col("pickup_locationid").isNotNull() & F.col("_pu").isNull())).alias("b"),
            row("relationships", key, "dropoff_locationid",
                F.count_if(F.col("dropoff_locationid").isNotNull() & F.col("_do").isNull())).alias("c"),
            row("accepted_values", key, "payment_type", F.count_distinct(unaccepted)).alias("d"))
        rows.append(one_pass.select(F.explode(F.array("a", "b", "c", "d")).alias("t")).select("t.*"))
        dups = (df.where(F.col("tripid").isNotNull()).groupBy("tripid").count()
                .where(F.col("count") > 1))
        rows.append(dups.agg(row("unique", key, "tripid", F.count(F.lit(1))).alias("t"))
                    .select("t.*"))
    rows.append(mart.agg(row("not_null", "monthly_zone_revenue", "revenue_monthly_total_amount",
                             F.count_if(F.col("revenue_monthly_total_amount").isNull()))
                         .alias("t")).select("t.*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                          .otherwise(F.col("severity")))


def month_over_month_revenue(mart: DataFrame) -> DataFrame:
    """Each zone's monthly revenue against the month before, per service.

    Months are numbered ``year * 12 + month`` so that January pairs with the
    previous December; a month whose previous month has no row gives none.
    Growth in percent is null when the previous revenue is 0.
    """
    numbered = mart.select(
        "revenue_zone", "service_type", "revenue_month",
        (F.year("revenue_month") * 12 + F.month("revenue_month")).alias("month_index"),
        F.col("revenue_monthly_total_amount").alias("revenue"))
    paired = R.join_prior_period(numbered, ["revenue_zone", "service_type"], "month_index",
                                 "revenue")
    change = F.col("revenue") - F.col("previous_revenue")
    return paired.select(
        "revenue_zone", "service_type", "revenue_month", "revenue",
        F.col("previous_revenue").alias("previous_month_revenue"),
        change.alias("revenue_change"),
        F.when(F.col("previous_revenue") != 0,
               change * 100 / F.col("previous_revenue")).alias("change_percentage"))
