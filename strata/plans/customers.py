"""What customers did over time, and how groups of them spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, money_or_zero, ratio2, round2
from strata.plans.retail import CLIENTS, SOURCE_ORDER


def clients_history(valid_clients: DataFrame) -> DataFrame:
    """Every version of each customer's details, with the time for which it held.

    A row starts a version if any detail differs from the customer's row just before it in source order;
    so a return to older details is a new version and an equal repeat is none.
    """
    details = [c for c in CLIENTS.data_columns if c != CLIENTS.key]
    in_order = Window.partitionBy(CLIENTS.key).orderBy(*SOURCE_ORDER)
    now = F.struct(*details)
    first = F.row_number().over(in_order) == 1
    starts = valid_clients.withColumn("_starts", first | ~F.lag(now).over(in_order).eqNullSafe(now)).where("_starts")
    until = F.lead("landed_at").over(in_order)
    last = F.row_number().over(Window.partitionBy(CLIENTS.key).orderBy(*[F.desc(c) for c in SOURCE_ORDER])) == 1
    return starts.select(CLIENTS.key, F.row_number().over(in_order).alias("version_no"), *details,
                         F.col("landed_at").alias("valid_from"), until.alias("valid_to"), last.alias("is_current"))


def active_customers(sales: DataFrame, calendar: DataFrame, days: int = 30) -> DataFrame:
    """For every date of the calendar: customers who bought in the last ``days`` days, and new ones.

    Each customer's purchase days are merged into periods of activity; a period adds one customer on its
    first day and takes one away after its last.  So no row is copied for every day that it counts on, and
    the running sum goes over one row per day.
    """
    bought = sales.select("id_client", F.col("date_achat").alias("date")).distinct()
    per_customer = Window.partitionBy("id_client").orderBy("date")
    since, until = F.datediff("date", F.lag("date").over(per_customer)), F.datediff(F.lead("date").over(per_customer), "date")
    periods = bought.select("date", since.alias("since"), until.alias("until"))
    begins, ends = F.coalesce(F.col("since") > days, F.lit(True)), F.coalesce(F.col("until") > days, F.lit(True))
    steps = periods.select(F.explode(F.array_compact(F.array(
        F.when(begins, F.struct("date", F.lit(1).alias("step"), F.col("since").isNull().cast("int").alias("new"))),
        F.when(ends, F.struct(F.date_add("date", days).alias("date"), F.lit(-1).alias("step"), F.lit(0).alias("new")))))).alias("s"))
    by_day = steps.groupBy("s.date").agg(F.sum("s.step").alias("step"), F.sum("s.new").alias("new"))
    every_day = calendar.select("date").join(by_day, "date", "left")
    active = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("date"))
    return every_day.select("date", active.alias("active_customers"), F.coalesce("new", F.lit(0)).alias("new_customers"))


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The median of a non-negative exact amount in each group; the mean of the middle two of an even number.

    Amounts are counted in a few thousand bands first, and only the bands that hold the middle are sorted,
    so a group of any size fits.  The group may be NULL.
    """
    banded = rows.groupBy(group, value).agg(F.count("*").alias("n")).withColumn("band", F.floor(F.log2(F.col(value).cast("double") + 1) * 64))
    in_order = Window.partitionBy(group).orderBy("band")
    bands = banded.groupBy(group, "band").agg(F.sum("n").alias("size"))
    bands = bands.select(group, "band", (F.sum("size").over(in_order) - F.col("size")).alias("before"), F.sum("size").over(in_order).alias("upto"),
                         F.sum("size").over(Window.partitionBy(group)).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1       # places of the middle two
    middle = bands.where((F.col("before") < high) & (F.col("upto") >= low)).withColumnsRenamed({group: "_group", "band": "_band"})
    inside = banded.join(middle, F.col(group).eqNullSafe(F.col("_group")) & (F.col("band") == F.col("_band")))
    place = F.col("before") + F.sum("n").over(Window.partitionBy(group, "band").orderBy(value))
    placed = inside.select(group, value, "total", place.alias("last"), (place - F.col("n")).alias("skipped"))
    at = [F.max(F.when((F.col("skipped") < x) & (F.col("last") >= x), F.col(value))) for x in (low, high)]
    return placed.groupBy(group).agg(((at[0] + at[1]) / 2).cast("double").alias("median"))


def spend_by_promo_code(clients: DataFrame, sales: DataFrame, promos: DataFrame) -> DataFrame:
    """What the holders of each promotion code spend; the row without a code is of customers without any.

    Purchases are added up per customer before codes come in, so a customer with several codes, or several
    promotions of one, never counts a purchase twice under a code.
    """
    spent = sales.groupBy("id_client").agg(exact_sum(F.col("montant")).alias("spent"))
    codes = promos.select("id_client", "promo_name").distinct()
    rows = clients.select("id_client").join(codes, "id_client", "left").join(spent, "id_client", "left")
    rows = rows.select("promo_name", F.col("spent").isNotNull().alias("bought"), F.coalesce("spent", F.lit(0).cast("decimal(28,6)")).alias("spent"))
    sums = rows.groupBy("promo_name").agg(F.count("*").alias("customers"), F.count_if("bought").alias("buyers"), F.sum("spent").alias("total"))
    medians = exact_medians(rows, "promo_name", "spent").withColumnRenamed("promo_name", "_name")
    return sums.join(medians, F.col("promo_name").eqNullSafe(F.col("_name"))).select(
        "promo_name", "customers", "buyers", money_or_zero(F.col("total")).alias("revenue"),
        ratio2(F.col("total"), F.col("customers")).alias("revenue_per_customer"), F.col("median").alias("median_spend"))


def _values_at(rows: DataFrame, value: str, places: list[Column]) -> DataFrame:
    """One row with an array: the values at these places (from 1) of all rows in ascending order.

    A place is a function of ``total``, the number of rows.  Equal values are counted first, then bands of
    neighbouring values; only bands that hold a wanted place are sorted, each in its own task.
    """
    v = F.col(value).cast("double")
    counted = rows.groupBy(value).agg(F.count("*").alias("n")).withColumn("band", F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * 256))
    bands = counted.groupBy("band").agg(F.sum("n").alias("size"))
    upto = F.sum("size").over(Window.orderBy("band"))                       # one row per band: a few thousand
    bands = bands.select("band", (upto - F.col("size")).alias("before"), upto.alias("upto"), F.sum("size").over(Window.partitionBy()).alias("total"))
    wanted = bands.select("*", F.posexplode(F.array(*places)).alias("k", "place")).where("before < place and place <= upto")
    wanted = wanted.groupBy("band", "before").agg(F.collect_list(F.struct("k", "place")).alias("wanted"))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("band").orderBy(value))
    placed = counted.join(wanted, "band").select(value, "wanted", last.alias("last"), (last - F.col("n")).alias("skipped"))
    found = placed.select(value, "last", "skipped", F.inline("wanted")).where("skipped < place and place <= last")
    return found.agg(F.transform(F.sort_array(F.collect_list(F.struct("k", value))), lambda x: x[value]).alias("cuts"))


def customer_segments(sales: DataFrame, as_of: date, groups: int = 5) -> DataFrame:
    """Scores from 1 to ``groups`` of every buyer: how recently, how often and for how much they bought.

    A score is 1 plus the whole part of ``groups`` times the share of buyers who are strictly worse, so equal
    buyers score alike.  That is 1 plus the number of cuts below the buyer's value, where the cuts are the values
    at each ``groups``-th of the order; so buyers are never sorted as a whole.
    """
    total = F.sum(F.col("montant").cast("decimal(18,6)"))
    buyers = sales.groupBy("id_client").agg(F.max("pays").alias("pays"), F.max("date_achat").alias("last"), F.count("*").alias("orders"), total.alias("total"))
    buyers = buyers.withColumn("recency_days", F.datediff(F.lit(as_of), "last")).withColumn("recent", -F.col("recency_days"))
    places = [F.ceil(F.col("total") * k / groups) for k in range(1, groups)]

    names = {"recent": "recency_score", "orders": "frequency_score", "total": "monetary_score"}
    scored = buyers.select("*", *[_values_at(buyers.select(value), value, places).scalar().alias(f"_{name}") for value, name in names.items()])

    def score(value: str) -> Column:
        return (1 + F.size(F.filter(f"_{names[value]}", lambda cut: cut < F.col(value)))).cast("int").alias(names[value])

    return scored.select("id_client", "pays", "recency_days", "orders", round2(F.col("total")).alias("revenue"), *[score(value) for value in names])
