"""Movies that resemble each other by people, genres and plot keywords."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.combine import attach_scalars
from marquee.session import _context, new_work_folder
from marquee.sources.tables import read_table, write_table

#: Movies that share tags are all compared in groups of up to this size.
GROUP = 100
#: Pairs take disk until the best are known, so the movies of a large table look for
#: similar ones in up to so many parts, each of this many movies at least.
PARTS = 8
PART = 50_000
#: Spark's setting for removing shuffled rows as soon as the query that made them ends.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bounds are taken this much too wide, as sums of weights depend on their order.
ROUNDING = 1 - 1e-9
MEMBER = ("movie", "total", "least", "held", "reach", "ids", "weights")


def movie_tags(movies: DataFrame) -> DataFrame:
    """The ``ids`` of each movie's tags; rows with one ``movie_link`` are one movie, and
    rows without it are left out.  Tags are the director, the actors, genres and plot
    keywords."""

    def tags(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.xxhash64(F.concat(F.lit(f"{kind} "), v)))

    none = F.array().cast("array<string>")
    every = F.concat(
        tags("director", F.array("director_name")),
        tags("actor", F.array("actor_1_name", "actor_2_name", "actor_3_name")),
        tags("genre", F.coalesce(F.split("genres", r"\|"), none)),
        tags("keyword", F.coalesce(F.split("plot_keywords", r"\|"), none)),
    )
    known = movies.where("movie_link is not null").select("movie_link", F.array_sort(F.array_distinct(every)).alias("ids"))
    return known.groupBy("movie_link").agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))


def weighted_tags(tagged: DataFrame) -> DataFrame:
    """The ``ids`` and ``weights`` of each movie's tags, rarest first, with the number of
    movies that have them (``uses``) and the weights' ``total``.  A tag that n movies
    have weighs ln(movies / n)."""
    each = tagged.select("movie", F.explode("ids").alias("id"))
    counts = attach_scalars(each.groupBy("id").agg(F.count("*").alias("n")), tagged.agg(F.count("*").alias("movies")))
    counted = F.struct("n", "id", F.ln(F.col("movies") / F.col("n")).alias("weight"))
    tags = each.join(counts, "id").groupBy("movie").agg(F.array_sort(F.collect_list(counted)).alias("tags"))
    weights = F.col("tags.weight")
    return tags.select("movie", F.col("tags.id").alias("ids"), weights.alias("weights"), F.col("tags.n").alias("uses"), _sum(weights).alias("total"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _stored(df: DataFrame, folder: str = "") -> DataFrame:
    """Write a step's rows; what was shuffled for them is removed at once."""
    spark = df.sparkSession
    before = spark.conf.get(TIDY, None)
    spark.conf.set(TIDY, "true")
    try:
        return write_table(df, folder or new_work_folder(spark, "similar-movies"))
    finally:
        spark.conf.unset(TIDY) if before is None else spark.conf.set(TIDY, before)


def _stored_for_now(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """A step's written rows, and what removes them once no later step needs them."""
    folder = new_work_folder(df.sparkSession, "similar-movies")
    table = _stored(df, folder)

    def remove() -> None:
        context = _context(df.sparkSession)
        if context is None:  # a remote session can't remove files
            return
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    return table, remove


def _with_one_more_tag(groups: DataFrame) -> DataFrame:
    """Split each group by a further tag of its movies.  ``ids`` and ``weights`` are a
    movie's tags after it, so that no set of tags is met in two orders; ``held`` is
    the weight of the group's tags, and ``reach`` adds that of the tags after them."""
    split = groups.select("*", F.posexplode("ids").alias("at", "tag"))
    after = [F.slice(c, F.col("at") + 2, F.size(c)).alias(c) for c in ("ids", "weights")]
    held = (F.col("held") + F.get("weights", F.col("at"))).alias("held")
    kept = [c for c in groups.columns if c not in ("key", "held", "reach", "ids", "weights")]
    split = split.select(*kept, "at", F.xxhash64("key", "tag").alias("key"), held, *after)
    return split.withColumn("reach", F.col("held") + _sum(F.col("weights")))


def _reaches(shared: str, least: str, other_total: Column) -> Column:
    """Whether sharing a weight with a movie of this total can make a similarity of ``least``."""
    return F.col(shared) >= ROUNDING * F.col(least) * (F.col("total") + F.greatest(other_total, shared) - F.col(shared))


def _similarities(pairs: DataFrame) -> DataFrame:
    """The similarity by the group's tags and those after them, where it is high enough
    for the movie.  It is too low for a pair that also shares a tag before these; the
    pair then meets in another group as well, and its highest value is right."""
    pairs = pairs.where((F.col("movie") != F.col("other.movie")) & _reaches("reach", "least", F.col("other.total")))
    also = F.zip_with("ids", "weights", lambda tag, weight: F.when(F.array_contains("other.ids", tag), weight).otherwise(0.0))
    # shared / (total + other total - shared), with shared worked out once
    similarity = 1 / (F.try_divide(F.col("total") + F.col("other.total"), F.col("held") + _sum(also)) - 1)
    found = pairs.select("movie", F.col("other.movie").alias("similar"), F.col("other.total").alias("other_total"), similarity.alias("similarity"), "least")
    return found.where((F.col("similarity") > 0) & (F.col("similarity") >= ROUNDING * F.col("least"))).drop("least")


def _met(members: DataFrame) -> DataFrame:
    """The members of each group in one row; for groups of a limited size."""
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(tasks, "key").groupBy("key").agg(F.collect_list(F.struct(*[c for c in members.columns if c not in ("key", "size")])).alias("met"))


def _all_pairs(met: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """Each movie of a group, or of one part of the movies, with each of the group's movies."""
    one = met.select("met", F.explode(F.filter("met", lambda m: m.movie % parts == part)).alias("one"))
    return one.select("one", F.explode("met").alias("other")).select("one.*", "other")


def _with_lightest(asking: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """Each asking movie with the ``n`` movies of its group whose tags weigh least."""
    lightest = Window.partitionBy("key").orderBy("total", "movie")
    few = members.withColumn("place", F.row_number().over(lightest)).where(F.col("place") <= n)
    return asking.join(few.select("key", F.struct("movie", "total", "ids").alias("other")), "key")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar of the movies found for each movie, with their ``place``."""
    order = Window.partitionBy("movie").orderBy(F.desc("similarity"), "other_total", "similar")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _once(found: DataFrame) -> DataFrame:
    """Each pair once, with the highest similarity found for it, which is the right one."""
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    highest = F.max("similarity").alias("similarity")
    return found.repartition(tasks, "movie").groupBy("movie", "similar").agg(F.first("other_total").alias("other_total"), highest)


def similar_movies(movies: DataFrame, k: int = 10, group: int = GROUP) -> DataFrame:
    """The ``k`` most similar other movies of each movie: the weight of the tags that
    both have over the weight of those that either has.  Movies without a common tag
    of some weight are never similar, so a movie may have fewer than ``k``.

    The result is exact without comparing all movies that share a common tag.  First,
    all movies that share a tag of at most ``group`` movies are compared.  The least
    similarity of a movie's ``k`` best then bounds what is still worth finding among
    those that share only commoner tags.  Their groups are split by further tags until
    they have at most ``group`` movies, and leave out movies whose tags can't make such a
    similarity in them.  Of the movies that share only the tags of a larger group, the
    ones with the lightest tags are the most similar to any of them, so k + 1 will do.
    """
    group = max(group, k + 1)
    # Numbered in the order of their links, which decides between equals.
    tagged = _stored(movie_tags(movies).orderBy("movie_link").withColumn("movie", F.monotonically_increasing_id()))
    known = _stored(weighted_tags(tagged))
    start = {"key": F.lit(0).cast("long"), "least": F.lit(0.0), "held": F.lit(0.0), "reach": F.col("total")}

    every = known.withColumns(start | {"every": F.col("ids")})
    rare = _with_one_more_tag(every).where(F.get("uses", F.col("at")).between(2, group))
    met, remove = _stored_for_now(_met(rare.select("key", *MEMBER, F.slice("every", F.lit(1), F.col("at")).alias("skipped"))))
    parts, found = min(PARTS, 1 + known.count() // PART), []
    for part in range(parts):
        pairs = _all_pairs(met, part, parts)
        # A pair counts where it shares its first tag, so that none takes two places.
        found.append(_stored(_best(_similarities(pairs.where(~F.arrays_overlap("skipped", "other.skipped"))), k)))
    remove()

    n_rare = F.size(F.filter("uses", lambda n: n <= group))
    n_common = F.greatest(F.size(F.filter("weights", lambda weight: weight > 0)) - n_rare, F.lit(0))
    common = {c: F.slice(c, n_rare + 1, n_common) for c in ("ids", "weights")}
    groups = known.withColumns(start | common).select("key", *MEMBER).where(F.size("ids") > 0)
    enough = reduce(DataFrame.union, found).where(F.col("place") == k).select("movie", F.col("similarity").alias("enough"))
    groups, remove = _stored_for_now(groups.join(enough, "movie", "left").withColumn("least", F.coalesce("enough", "least")).drop("enough"))
    # Movies that still lack similar ones would keep every group whole.
    members = _with_one_more_tag(groups)
    found.append(_stored(_best(_once(_similarities(_with_lightest(members.where("least = 0"), members, k + 1))), k)))
    enough = found[-1].where(F.col("place") == k).select("movie", F.col("similarity").alias("enough"))
    groups = groups.join(enough, "movie", "left").withColumn("least", F.greatest("enough", "least")).drop("enough")
    groups = groups.withColumns({"lightest": F.lit(0.0), "worst": F.lit(0.0)})

    while not groups.isEmpty():
        members = _with_one_more_tag(groups).where(_reaches("reach", "worst", F.col("lightest"))).select("key", *MEMBER)
        sizes = members.groupBy("key").agg(F.count("*").alias("size"), F.min("total").alias("lightest"), F.min("least").alias("worst"))
        sizes = _stored(sizes.where("size > 1"))
        members, remove_members = _stored_for_now(members.join(sizes, "key").where(_reaches("reach", "worst", F.col("lightest"))))
        remove()
        remove = remove_members
        small, large = members.where(F.col("size") <= group), members.where(F.col("size") > group)
        found.append(_stored(_once(_similarities(_all_pairs(_met(small.select("key", *MEMBER)))))))
        asking = large.where(_reaches("held", "least", F.col("lightest")))
        found.append(_stored(_once(_similarities(_with_lightest(asking, large, k + 1)))))
        groups = large.where(F.size("ids") > 0)
    remove()

    columns = ("movie", "similar", "other_total", "similarity")
    best = _best(_once(reduce(DataFrame.union, [f.select(*columns) for f in found])), k)
    links = tagged.select("movie", "movie_link")
    best = best.join(links, "movie").select("movie_link", "similar", "similarity")
    return best.join(links.select(F.col("movie").alias("similar"), F.col("movie_link").alias("similar_link")), "similar").select("movie_link", "similar_link", "similarity")


def similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar others of every movie in the catalog."""
    return similar_movies(read_table(spark, folder, "movie_metadata"))
