"""Models over whole tables: expected flight delays, expected song hotness and groups of similar songs.

All use Spark's own learners, which read the rows where they lie and gather only sums on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.sources.text import read_csv, read_tsv, write_tsv

FLIGHT_FEATURES = ("unique_carrier", "origin_airport_id", "dest_airport_id", "month")
HOTNESS_FEATURES = ("artist_hotness", "artist_familiarity", "duration", "tempo", "loudness", "year")
AUDIO_FEATURES = ("tempo", "loudness", "duration")


# ---------------------------------------------------------------- flight delays

def _flight_cells(flights: DataFrame) -> DataFrame:
    """Flights and their mean arrival delay for each combination of features.

    The features are all that the model knows of a flight, so a fit to these rows, weighted by their arrivals,
    is the fit to all flights.
    """
    return flights.groupBy(*[F.col(c).cast("string").alias(c) for c in FLIGHT_FEATURES]).agg(
        F.count(F.lit(1)).alias("flights"), F.count("arr_delay").cast("double").alias("arrivals"),
        F.avg("arr_delay").alias("avg_arrival_delay"))


def train_delays(flights: DataFrame, prior_flights: float = 20.0) -> PipelineModel | None:
    """Fit the arrival delay as a sum of effects of carrier, origin, destination and month.

    An effect counts as if ``prior_flights`` more flights without it had been seen, so rare airports stay near the
    average.  Flights without arrival delay (cancelled or diverted) are left out; None if there are no others.
    """
    cells = _flight_cells(flights).where("arrivals > 0").persist()
    mean = F.sum(F.expr("arrivals * avg_arrival_delay")) / F.sum("arrivals")
    squares = F.sum(F.expr("arrivals * avg_arrival_delay * avg_arrival_delay")) / F.sum("arrivals")
    n, spread = cells.agg(F.sum("arrivals"), F.sqrt(F.greatest(squares - mean * mean, F.lit(0.0)))).first()
    if not n:
        return None
    indexes, flags = ([f"{c}_{kind}" for c in FLIGHT_FEATURES] for kind in ("index", "flags"))
    # The learner divides its penalty by the delays' spread.
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(FLIGHT_FEATURES), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LinearRegression(labelCol="avg_arrival_delay", weightCol="arrivals", predictionCol="expected_delay",
                         standardization=False, regParam=prior_flights / n * (spread or 1.0)),
    ]).fit(cells)
    cells.unpersist()
    return model


def expected_delays(flights: DataFrame, prior_flights: float = 20.0) -> DataFrame:
    """Expected arrival delay of every carrier, route and month that has flights, beside the mean seen.

    The expectation also draws on other routes and months, so it is of use where few flights were seen, or none
    arrived.  It is null if no flight at all has an arrival delay.
    """
    model = train_delays(flights, prior_flights)
    cells = _flight_cells(flights)
    scored = model.transform(cells) if model else cells.withColumn("expected_delay", F.lit(None).cast("double"))
    return scored.select("unique_carrier", "origin_airport_id", "dest_airport_id", F.col("month").cast("int").alias("month"),
                         "flights", "avg_arrival_delay", "expected_delay")


# ---------------------------------------------------------------- songs

def _number(column: str) -> Column:
    """A finite number or null; ``nan``, empty and other text are missing."""
    value = F.col(column).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _numbers(songs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature as a number ``x_<feature>``, and ``m_<feature>``: 1 if it is missing.  Year 0 is unknown."""
    value = {c: F.when(_number(c) > 0, _number(c)) if c in ("year", "duration", "tempo") else _number(c) for c in features}
    return songs.select("*", *[v.alias(f"x_{c}") for c, v in value.items()],
                        *[v.isNull().cast("double").alias(f"m_{c}") for c, v in value.items()])


def _known_features(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that some row has; the others say nothing and have no median."""
    filled = rows.agg(*[F.count(f"x_{c}") for c in features]).first()
    return [c for c, n in zip(features, filled) if n]


def train_hotness(songs: DataFrame, features: Sequence[str] = HOTNESS_FEATURES, trees: int = 20) -> PipelineModel | None:
    """Learn a song's hotness from its artist and sound, from songs whose hotness is known.

    A missing feature counts as the median, with a flag that says so.  None if no song has hotness and a feature.
    """
    known = _numbers(songs.where(_number("song_hotness").isNotNull()), features).withColumn("label", _number("song_hotness"))
    used = _known_features(known, features)
    if not used:
        return None
    return Pipeline(stages=[
        Imputer(inputCols=[f"x_{c}" for c in used], outputCols=[f"f_{c}" for c in used], strategy="median"),
        VectorAssembler(inputCols=[f"{kind}_{c}" for c in used for kind in "fm"], outputCol="features"),
        GBTRegressor(maxIter=trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=7, predictionCol="expected_hotness"),
    ]).fit(known)


def expected_hotness(songs: DataFrame, features: Sequence[str] = HOTNESS_FEATURES) -> DataFrame:
    """``(track_id, song_hotness, expected_hotness)`` for every song, also those whose hotness is unknown."""
    model = train_hotness(songs, features)
    scored = (model.transform(_numbers(songs, features)) if model
              else songs.withColumn("expected_hotness", F.lit(None).cast("double")))
    return scored.select("track_id", "song_hotness", "expected_hotness")


def song_clusters(songs: DataFrame, k: int = 8, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """``(track_id, cluster, <features>)``: each song's group among ``k`` groups of songs that sound alike.

    Features count in units of their spread; a missing one counts as the median.  Clusters are numbered from
    0; there are fewer if there are fewer different songs.
    """
    rows = _numbers(songs.select("track_id", *features), features)
    used = _known_features(rows, features)
    values = [F.col(f"x_{c}").alias(c) for c in features]
    if not used:
        return rows.select("track_id", F.lit(0).alias("cluster"), *values)
    model = Pipeline(stages=[
        Imputer(inputCols=[f"x_{c}" for c in used], outputCols=[f"f_{c}" for c in used], strategy="median"),
        VectorAssembler(inputCols=[f"f_{c}" for c in used], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=7, maxIter=50, initSteps=5, predictionCol="cluster"),
    ]).fit(rows)
    return model.transform(rows).select("track_id", "cluster", *values)


# ---------------------------------------------------------------- table entries

def expected_delays_tables(spark: SparkSession, root: str) -> DataFrame:
    return expected_delays(tables.load(spark, root, "flights", *FLIGHT_FEATURES, "arr_delay"))


def expected_hotness_tables(spark: SparkSession, root: str) -> DataFrame:
    return expected_hotness(tables.load(spark, root, "songs", "track_id", "song_hotness", *HOTNESS_FEATURES))


def song_clusters_tables(spark: SparkSession, root: str) -> DataFrame:
    return song_clusters(tables.load(spark, root, "songs", "track_id", *AUDIO_FEATURES))


# ---------------------------------------------------------------- commands

def run_flight_delay_model(spark: SparkSession, input_path, output_path: str, prior_flights: float = 20.0,
                           replace: bool = False) -> None:
    """Read flights CSV (with header) and write the expected delay of each carrier, route and month as TSV."""
    write_tsv(expected_delays(read_csv(spark, input_path, schemas.FLIGHTS, header=True), prior_flights), output_path, replace=replace)


def run_song_hotness_model(spark: SparkSession, input_path, output_path: str, replace: bool = False) -> None:
    """Read the 54-column song TSV and write each song's known and expected hotness as TSV."""
    write_tsv(expected_hotness(read_tsv(spark, input_path, schemas.SONGS)), output_path, replace=replace)


def run_song_clusters(spark: SparkSession, input_path, output_path: str, k: int = 8, replace: bool = False) -> None:
    """Read the 54-column song TSV and write each song's cluster and audio features as TSV."""
    write_tsv(song_clusters(read_tsv(spark, input_path, schemas.SONGS), k), output_path, replace=replace)
