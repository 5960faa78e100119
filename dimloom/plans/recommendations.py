"""Songs that each listener is likely to play next, among those not heard yet.

A listener's next song is taken to come from all plays, by its share in them, or from an
artist heard before, by that artist's share in the listener's plays and the song's share
in the artist's. How often the second holds is learned: it is the weight that makes the
first plays of the newest days likeliest, given the plays before them.

No listener is compared with all songs. The best n new ones lie among the n most played
songs that the listener does not know, or among the n most played unknown songs of an artist heard before.
Candidates therefore grow with what was played, not with listeners times songs, and a listener who
knows many songs has no more of them than one who knows few.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.ordering import sequence_ids
from dimloom.workspace import ensure_checkpoint_dir

RECENT = timedelta(days=7)
WEIGHTS = [step / 20 for step in range(20)]


def _heard(plays: DataFrame) -> DataFrame:
    """``plays`` counted by listener and song."""
    return plays.groupBy("user_id", "song_id", "artist_id").agg(F.count("*").alias("heard"))


def _songs(heard: DataFrame) -> DataFrame:
    """Each song's plays, its share in all plays (``general``) and in those of its artist (``within``)."""
    songs = heard.groupBy("song_id", "artist_id").agg(F.sum("heard").alias("plays"))
    artists = songs.groupBy("artist_id").agg(F.sum("plays").alias("of_artist"))
    total = songs.agg(F.sum("plays").alias("of_all"))  # one row
    shares = songs.join(artists, "artist_id").join(F.broadcast(total))
    return shares.select("song_id", "artist_id", "plays", (F.col("plays") / F.col("of_all")).alias("general"), (F.col("plays") / F.col("of_artist")).alias("within"))


def _tastes(heard: DataFrame) -> DataFrame:
    """The share of each artist in a listener's plays (``taste``) and the songs known of that artist."""
    artists = heard.groupBy("user_id", "artist_id").agg(F.sum("heard").alias("of_artist"), F.count("*").alias("known"))
    listeners = artists.groupBy("user_id").agg(F.sum("of_artist").alias("of_all"))
    return artists.join(listeners, "user_id").select("user_id", "artist_id", "known", (F.col("of_artist") / F.col("of_all")).alias("taste"))


def _reach(known: DataFrame, listener: list[str], place: str, n: int) -> DataFrame:
    """How far down the list that ``place`` numbers from 1 the first ``n`` unknown songs reach, for each ``listener``.

    ``known`` holds the places of the known songs. The j-th of them has place - j unknown songs before it, so those with less
    than ``n`` are passed on the way.
    """
    order = F.row_number().over(Window.partitionBy(*listener).orderBy(place))
    passed = known.withColumn("unknown", F.col(place) - order)
    return passed.groupBy(*listener).agg((F.count_if(F.col("unknown") < n) + n).alias("reach"), F.max("of_artist").alias("of_artist"))


def _likelihood(weight: float) -> Column:
    return (1 - weight) * F.col("general") + weight * F.coalesce("taste", F.lit(0.0)) * F.col("within")


def artist_weight(plays: DataFrame) -> float:
    """How much a listener's artists count, learned from first plays of the newest days; 0 if there are none."""
    last = plays.agg(F.max("start_time")).first()[0]
    if last is None:
        return 0.0
    before = _heard(plays.where(F.col("start_time") <= F.lit(last - RECENT)))
    new = _heard(plays.where(F.col("start_time") > F.lit(last - RECENT))).join(before, ["user_id", "song_id"], "left_anti")
    told = new.select("user_id", "song_id").join(_songs(before), "song_id").join(_tastes(before), ["user_id", "artist_id"], "left")
    fits = told.agg(*(F.sum(F.log(_likelihood(w))).alias(str(i)) for i, w in enumerate(WEIGHTS))).first()
    return max(zip(fits, WEIGHTS), key=lambda fit: (fit[0], -fit[1]))[1] if fits[0] is not None else 0.0


def recommend_songs(plays: DataFrame, n: int = 10) -> DataFrame:
    """``user_id``, ``rank`` from 1 and ``song_id``: the ``n`` likeliest new songs of each listener, or all if fewer.

    ``plays`` holds ``user_id``, ``start_time``, ``song_id`` and ``artist_id``; plays without a
    song are ignored, and a song without an artist counts as the only one of its own. Equally
    likely songs are ranked by id.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    artist = F.coalesce("artist_id", "song_id").alias("artist_id")
    plays = plays.where("song_id IS NOT NULL AND user_id IS NOT NULL").select("user_id", "start_time", "song_id", artist).checkpoint()
    weight = artist_weight(plays)
    heard = _heard(plays)
    tastes = _tastes(heard)
    most_played = [F.desc("plays"), F.col("song_id")]
    songs = sequence_ids(_songs(heard), most_played, "place")
    artists = Window.partitionBy("artist_id")
    songs = songs.withColumns({"artist_place": F.row_number().over(artists.orderBy(*most_played)), "of_artist": F.count("*").over(artists)})
    # A number of parts that is asked for stays: these narrow rows would be merged into a few tasks, which then make many times as many candidates.
    parts = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = heard.join(songs.select("song_id", "place", "artist_place", "of_artist"), "song_id").repartition(parts, "user_id")

    def places(last: Column) -> Column:
        return F.explode(F.sequence(F.lit(1).cast("long"), last))

    general = _reach(known, ["user_id"], "place", n).select("user_id", places(F.col("reach")).alias("place"))
    general = general.join(songs, "place").select("user_id", "song_id")
    of_artists = _reach(known, ["user_id", "artist_id"], "artist_place", n)
    of_artists = of_artists.select("user_id", "artist_id", places(F.least("reach", "of_artist")).alias("artist_place"))
    of_artists = of_artists.join(songs, ["artist_id", "artist_place"]).select("user_id", "song_id")
    new = general.union(of_artists).distinct().join(heard, ["user_id", "song_id"], "left_anti")
    scored = new.join(songs, "song_id").join(tastes, ["user_id", "artist_id"], "left").withColumn("likelihood", _likelihood(weight))
    best = Window.partitionBy("user_id").orderBy(F.desc("likelihood"), "song_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("user_id", "rank", "song_id")
