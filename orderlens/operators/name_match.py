"""Catalog products behind mistyped names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import WHITESPACE, strip_whitespace

#: Typing errors that a match may have.
FARTHEST = 2


def comparable_name(name: Column) -> Column:
    """Names are compared in lower case, with single blanks inside and none around."""
    blank = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
    return F.lower(F.regexp_replace(strip_whitespace(name), blank, " "))


def _piece(length: Column, number: Column) -> tuple[Column, Column]:
    """First character (from 1) and length of a piece when a name of that length is cut into FARTHEST + 1 even pieces."""
    start = F.floor(length * number / (FARTHEST + 1)).cast("int")
    return start + 1, F.floor(length * (number + 1) / (FARTHEST + 1)).cast("int") - start


def match_products(typed: DataFrame, products: DataFrame) -> DataFrame:
    """The products nearest to each ``typed_name`` by edit distance, up to two errors; ties are all listed.

    Cut a catalog name into three pieces: two errors leave one of them whole,
    moved by two characters at most.  So a typed name is compared only with names
    that have a piece in common with it at nearly the same place, found by an
    equality join, and no pair within reach is missed.
    """
    names = typed.where("typed_name is not null").select("typed_name", comparable_name(F.col("typed_name")).alias("typed")).distinct()
    catalog = products.select("product_id", comparable_name(F.col("product_name")).alias("listed"))
    number = F.explode(F.sequence(F.lit(0), F.lit(FARTHEST)))

    listed = catalog.select("listed").distinct().withColumn("length", F.length("listed")).withColumn("number", number)
    start, size = _piece(F.col("length"), F.col("number"))
    listed = listed.select("listed", "length", "number", F.substring("listed", start, size).alias("piece"))

    near = F.explode(F.sequence(F.greatest(F.length("typed") - FARTHEST, F.lit(0)), F.length("typed") + FARTHEST))
    keys = names.select("typed").distinct().withColumn("length", near).withColumn("number", number)
    start, size = _piece(F.col("length"), F.col("number"))
    keys = keys.withColumn("size", size).withColumn("start", F.explode(F.sequence(F.greatest(start - FARTHEST, F.lit(1)), start + FARTHEST)))
    piece = F.substring("typed", F.col("start"), F.col("size"))
    keys = keys.select("typed", "length", "number", piece.alias("piece")).distinct()

    distance = F.levenshtein("typed", "listed", FARTHEST)
    pairs = keys.join(listed, ["length", "number", "piece"]).select("typed", "listed").distinct().withColumn("distance", distance).where("distance >= 0")
    nearest = pairs.groupBy("typed").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["typed", "distance"])
    return names.join(best, "typed").join(catalog, "listed").select("typed_name", "product_id", "distance")
