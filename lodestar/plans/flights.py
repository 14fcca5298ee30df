"""On-time flight records: worst airports, carriers ranked after removing airport
effects, and delay summaries.

Flights are reduced to sums per route first.  The per-airport averages follow from
these and are joined back to the routes, not to the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.labels import null_to
from lodestar.operators.ranking import top_k
from lodestar.session import checkpoint_root
from lodestar.sources.text import read_csv, write_tsv

DEFAULT_PENALTY = 300.0


def route_sums(flights: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``(unique_carrier, origin_airport_id, dest_airport_id, n, dep, arr)``: flights and summed delays.

    A missing departure delay counts 0, a missing arrival delay ``penalty`` minutes.  All results of the
    flights job follow from these sums, so flights are read once and joins touch routes only.
    """
    return flights.groupBy("unique_carrier", "origin_airport_id", "dest_airport_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(null_to("dep_delay_new", 0.0)).alias("dep"),
        F.sum(null_to("arr_delay_new", penalty)).alias("arr"))


def _mean_by_airport(routes: DataFrame, key: str, delay: str, name: str) -> DataFrame:
    return routes.groupBy(F.col(key).alias("airport")).agg((F.sum(delay) / F.sum("n")).alias(name))


def _departure_averages(routes: DataFrame) -> DataFrame:
    """``(airport, avg_departure_delay)`` by origin."""
    return _mean_by_airport(routes, "origin_airport_id", "dep", "avg_departure_delay")


def _arrival_averages(routes: DataFrame, arrival_key: str) -> DataFrame:
    """``(airport, avg_arrival_delay)``.

    Grouped by the flight's origin (``arrival_key='origin'``, the report's
    long-standing behaviour) or by its destination (``arrival_key='dest'``).
    """
    key = {"origin": "origin_airport_id", "dest": "dest_airport_id"}[arrival_key]
    return _mean_by_airport(routes, key, "arr", "avg_arrival_delay")


def _worst(averages: DataFrame, delay: str, k: int) -> DataFrame:
    ranked = top_k(averages, k, [F.col(delay).desc(), F.col("airport").asc_nulls_first()])
    return ranked.select(F.col("rank").cast("int"), "airport", delay)


def worst_departures(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` origins with the highest average departure delay, ranked."""
    return _worst(_departure_averages(route_sums(flights)), "avg_departure_delay", k)


def worst_arrivals(flights: DataFrame, k: int = 20, penalty: float = DEFAULT_PENALTY,
                   arrival_key: str = "origin") -> DataFrame:
    """The ``k`` airports with the highest average arrival delay, ranked."""
    return _worst(_arrival_averages(route_sums(flights, penalty), arrival_key), "avg_arrival_delay", k)


def _ranked_carriers(routes: DataFrame, arrival_key: str) -> DataFrame:
    # The mean of arr - A - D over a route's n flights is (sum arr - n*A - n*D) / n.
    dep = _departure_averages(routes).withColumnRenamed("airport", "origin_airport_id")
    arr = _arrival_averages(routes, arrival_key).withColumnRenamed("airport", "dest_airport_id")
    matched = routes.join(dep, "origin_airport_id").join(arr, "dest_airport_id")
    excess = F.col("arr") - F.col("n") * (F.col("avg_arrival_delay") + F.col("avg_departure_delay"))
    return matched.groupBy("unique_carrier").agg((F.sum(excess) / F.sum("n")).alias("normalized_arrival_delay"))


def ranked_carriers(flights: DataFrame, penalty: float = DEFAULT_PENALTY,
                    arrival_key: str = "origin") -> DataFrame:
    """``(unique_carrier, normalized_arrival_delay)``.

    Each flight is matched to its origin's average departure delay and to the
    average arrival delay of the airport equal to its destination; the carrier's
    score is the mean of ``arr - avg_arrival_delay - avg_departure_delay`` over
    its matched flights.  Flights without a match on either side drop out.
    """
    return airline_delay_report(flights, penalty=penalty, arrival_key=arrival_key)["ranked_carriers"]


def airline_delay_report(flights: DataFrame, k: int = 20, penalty: float = DEFAULT_PENALTY,
                         arrival_key: str = "origin") -> dict[str, DataFrame]:
    """The three outputs of the flights job.

    The flights are read once, when this is called: their route sums are kept as a checkpoint.
    """
    checkpoint_root(flights.sparkSession)
    routes = route_sums(flights, penalty).checkpoint()
    return {
        "worst_departures": _worst(_departure_averages(routes), "avg_departure_delay", k),
        "worst_arrivals": _worst(_arrival_averages(routes, arrival_key), "avg_arrival_delay", k),
        "ranked_carriers": _ranked_carriers(routes, arrival_key),
    }


def carrier_month_delays(flights: DataFrame) -> DataFrame:
    """Per carrier and month: flights, cancellations and mean signed delays."""
    cancelled = F.sum(F.when(F.col("cancelled") == 1, 1).otherwise(0)).cast("long")
    return (flights.groupBy("unique_carrier", "year", "month")
            .agg(F.count(F.lit(1)).alias("flights"), cancelled.alias("cancelled"),
                 F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay"))
            .select("unique_carrier", "year", "month", "flights", "cancelled",
                    (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                    "avg_dep_delay", "avg_arr_delay"))


def route_delays(flights: DataFrame) -> DataFrame:
    """Per (origin, dest): flights, completed flights and mean arrival delay."""
    done = (F.col("cancelled") == 0) & F.col("arr_delay_new").isNotNull()
    return (flights.where(F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
            .groupBy(F.col("origin_airport_id").alias("origin"), F.col("dest_airport_id").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum(F.when(done, 1).otherwise(0)).cast("long").alias("completed"),
                 F.avg(F.when(done, F.col("arr_delay_new"))).alias("avg_arr_delay_new")))


def delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ``arr_delay_new`` per carrier.

    ``percentile_approx`` keeps a bounded summary per group and task; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("arr_delay_new", [0.5, 0.9, 0.99], accuracy)
    return (flights.where(F.col("arr_delay_new").isNotNull())
            .groupBy("unique_carrier")
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
            .select("unique_carrier", "flights",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


# ---------------------------------------------------------------- table entries

def _flights(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "flights")


def airline_delay_report_tables(spark: SparkSession, root: str) -> DataFrame:
    return ranked_carriers(_flights(spark, root))


def worst_departures_tables(spark: SparkSession, root: str) -> DataFrame:
    return worst_departures(_flights(spark, root))


def worst_arrivals_tables(spark: SparkSession, root: str) -> DataFrame:
    return worst_arrivals(_flights(spark, root))


def carrier_month_delays_tables(spark: SparkSession, root: str) -> DataFrame:
    return carrier_month_delays(_flights(spark, root))


def route_delays_tables(spark: SparkSession, root: str) -> DataFrame:
    return route_delays(_flights(spark, root))


def delay_quantiles_tables(spark: SparkSession, root: str) -> DataFrame:
    return delay_quantiles(_flights(spark, root))


# ---------------------------------------------------------------- command

def run_airline_delay_report(spark: SparkSession, input_path: str, output_path: str,
                             k: int = 20, penalty: float = DEFAULT_PENALTY,
                             arrival_key: str = "origin", replace: bool = False) -> None:
    """Read flights CSV (with header) and write the three outputs as TSV folders
    ``worst_departures``, ``worst_arrivals`` and ``ranked_carriers`` below
    ``output_path``."""
    flights = read_csv(spark, input_path, schemas.FLIGHTS, header=True)
    out = airline_delay_report(flights, k, penalty, arrival_key)
    write_tsv(out["worst_departures"].orderBy("rank").drop("rank"), f"{output_path}/worst_departures", replace=replace)
    write_tsv(out["worst_arrivals"].orderBy("rank").drop("rank"), f"{output_path}/worst_arrivals", replace=replace)
    write_tsv(out["ranked_carriers"].orderBy(F.col("normalized_arrival_delay").asc(),
                                             F.col("unique_carrier").asc_nulls_first()),
              f"{output_path}/ranked_carriers", replace=replace)
