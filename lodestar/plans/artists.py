"""Artists that are alike in the terms that describe them.

Artists whose terms stand in the same proportions are one profile, so however many share one, they are compared
once.  Of each profile only the most similar others are kept while all are compared, so that terms that nearly all
artists have make no table of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.operators.cosine import most_similar
from lodestar.operators.ranking import top_k_per_group
from lodestar.session import checkpoint_root
from lodestar.sources.text import read_tsv, write_tsv


def similar_artists(songs: DataFrame, k: int = 10, common: int = 64) -> DataFrame:
    """For each artist the ``k`` most similar others: ``(artist_id, rank, similar_artist_id, similarity)``.

    An artist's weight for a term is the number of their songs that list it in ``artist_terms``, a comma-separated
    text in which ``nan`` and empty items do not count; the similarity is the cosine of two artists' weights.  It is
    exact, and the highest possible at each rank.  Artists without shared terms are never similar.  A term is common
    if more than ``common`` of the profiles compared at a time have it, which changes only how it is multiplied.
    """
    spark = songs.sparkSession
    checkpoint_root(spark)
    terms = F.array_remove(F.array_remove(F.array_distinct(F.split("artist_terms", ",")), ""), "nan")
    weights = (songs.where("artist_id IS NOT NULL").select("artist_id", F.explode(terms).alias("term"))
               .groupBy("artist_id", "term").agg(F.count(F.lit(1)).alias("weight")))
    artists = weights.groupBy("artist_id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("terms"),
                                               F.sum(F.col("weight") * F.col("weight")).alias("square"))
    # Equal shares of the squared length mean equal proportions.
    shape = F.transform("terms", lambda t: F.struct(t["term"], t["weight"] * t["weight"] / F.col("square")))
    artists = artists.withColumn("profile", F.sha2(F.to_json(shape), 256)).checkpoint()
    # Numbered in the order of their first artists, so that ties between profiles go to the smaller artist id.  As
    # many parts as tasks run at once are enough, as each gives a list of the best for every profile.
    profiles = (artists.groupBy("profile").agg(F.min("artist_id").alias("artist_id"), F.min_by(F.struct("terms", "square"), "artist_id").alias("first"))
                .repartitionByRange(spark.sparkContext.defaultParallelism, "artist_id").sortWithinPartitions("artist_id")
                .select("profile", F.monotonically_increasing_id().alias("id"), F.col("first.terms.term").alias("terms"),
                        F.col("first.terms.weight").alias("weights"), "first.square").checkpoint())
    members = artists.select("artist_id", "profile").join(profiles.select("profile", "id"), "profile").select("artist_id", "id").checkpoint()
    # More of a profile's artists are never needed, as all of them are equally similar to any other.
    shown = top_k_per_group(members, ["id"], k + 1, [F.col("artist_id")], rank_col="_n").select(
        F.col("id").alias("other"), F.col("artist_id").alias("similar_artist_id"))

    # One more than asked for, as an artist's own row may be among them.
    itself = profiles.select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    found = itself.unionByName(most_similar(profiles, k + 1, common)).join(shown, "other")
    best = top_k_per_group(found, ["id"], k + 1, [F.desc("similarity"), F.col("similar_artist_id")], rank_col="_n").drop("_n", "other")
    each = members.join(best, "id").where("artist_id <> similar_artist_id")
    return top_k_per_group(each, ["artist_id"], k, [F.desc("similarity"), F.col("similar_artist_id")]).select(
        "artist_id", F.col("rank").cast("int").alias("rank"), "similar_artist_id", F.least("similarity", F.lit(1.0)).alias("similarity"))


def similar_artists_tables(spark, root):
    return similar_artists(tables.load(spark, root, "songs", "artist_id", "artist_terms"))


def run_similar_artists(spark: SparkSession, input_path, output_path: str, k: int = 10, replace: bool = False) -> None:
    """Read the 54-column song TSV and write each artist's most similar artists as TSV to ``output_path``."""
    found = similar_artists(read_tsv(spark, input_path, schemas.SONGS), k)
    write_tsv(found.orderBy("artist_id", "rank"), output_path, replace=replace)
