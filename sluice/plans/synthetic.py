"""Synthetic customers and products for demonstrations and load tests, one for each key of a table.

Take the keys of an existing table, or ``spark.range(n)`` for as many as you like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.synthetic import random_below, random_choice, shuffled_key
from sluice.session import new_run_dir
from sluice.sources.stored import overwrite_table
from sluice.sources.tables import read_table

# Postal abbreviations of the 50 US states.
STATES = ("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC "
          "SD TN TX UT VT VA WA WV WI WY").split()
FIRST_NAMES = ("Ada Amir Anna Ben Carla Chen David Elena Emma Farid Grace Hugo Ines Ivan Jamal Julia Kofi Lena Luis Maya Mina Noah "
               "Olga Omar Paul Priya Rosa Sam Sofia Tara Tom Uma Vera Wei Yara Zoe").split()
LAST_NAMES = ("Adler Baker Becker Castro Cole Dunn Ellis Fischer Garcia Hahn Hughes Ito Jensen Kaya Keller Khan Lopez Marsh Meyer Moreau "
              "Nguyen Novak Okafor Park Patel Quinn Rossi Sato Silva Stone Torres Turner Vogel Walsh Weber Young").split()
DEPARTMENTS = "Automotive Baby Beauty Books Clothing Electronics Games Garden Grocery Health Home Music Outdoors Shoes Sports Tools Toys".split()
LOOKS = "Compact Elegant Fresh Handmade Light Modern Plain Refined Rustic Sleek Small Smart Soft Sturdy".split()
MATERIALS = "Bamboo Bronze Ceramic Concrete Cotton Glass Granite Leather Linen Metal Paper Plastic Rubber Steel Wooden Wool".split()
THINGS = "Bag Ball Bench Bowl Chair Clock Cup Hat Keyboard Knife Lamp Mirror Mouse Pen Shelf Shirt Table Towel Vase Wallet".split()
OFFERS = "BONUS DEAL EXTRA GIFT OFFER SAVE SPECIAL TREAT".split()
FIRMS = ["Group", "Inc", "Ltd", "and Sons", "and Partners", "Works"]


def synthetic_customers(keys: DataFrame, seed: int = 1, key: str = "id") -> DataFrame:
    """One invented customer for each row of ``keys``, which depends on the seed and the row's key only."""
    k = F.col(key)
    first, last = random_choice(k, seed, "first", FIRST_NAMES), random_choice(k, seed, "last", LAST_NAMES)
    phone = F.format_string("(%03d) 555-%04d", 201 + random_below(k, seed, "area", 789), random_below(k, seed, "phone", 10_000))
    named = keys.select(k.cast("long").alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
                        phone.alias("phone_no"), random_choice(k, seed, "state", STATES).alias("state"))
    email = F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), F.col("customer_id").cast("string"), F.lit("@example.com"))
    return named.select("customer_id", "first_name", "last_name", "phone_no", email.alias("email"), "state")


def synthetic_catalogue(keys: DataFrame, seed: int = 1, key: str = "id") -> DataFrame:
    """One invented product for each row of ``keys``. Different keys have different promotion codes."""
    k = F.col(key)

    def phrase(*parts: tuple[str, list[str]]) -> Column:
        return F.concat_ws(" ", *(random_choice(k, seed, field, words) for field, words in parts))

    code = F.conv(F.hex(shuffled_key(k, seed, "promotion")), 16, 36)
    return keys.select(
        k.cast("long").alias("id"), random_choice(k, seed, "department", DEPARTMENTS).alias("department"),
        phrase(("look", LOOKS), ("material", MATERIALS), ("thing", THINGS)).alias("productname"),
        phrase(("owner", LAST_NAMES), ("firm", FIRMS)).alias("companyname"),
        (1 + random_below(k, seed, "price", 1000)).alias("price"),
        F.concat_ws("-", random_choice(k, seed, "offer", OFFERS), code).alias("promotioncode"))


def customers_by_state(spark: SparkSession, base: str, seed: int = 1, table: str | None = None) -> DataFrame:
    """Store one synthetic customer for each row of ``customer``, and count them by state."""
    made = synthetic_customers(read_table(spark, base, "customer"), seed, "c_custkey")
    stored = overwrite_table(made, table or new_run_dir(spark, "synthetic-customers"))
    return stored.groupBy("state").agg(F.count(F.lit(1)).alias("customers"))


def synthetic_products(spark: SparkSession, base: str, seed: int = 1, table: str | None = None) -> DataFrame:
    """Store one synthetic product for each row of ``part``."""
    made = synthetic_catalogue(read_table(spark, base, "part"), seed, "p_partkey")
    return overwrite_table(made, table or new_run_dir(spark, "synthetic-products"))
